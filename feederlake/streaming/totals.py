"""Running totals of the event and reading streams for a control room dashboard."""

import json
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    from_json,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from feederlake.functions.basics import fill_null
from feederlake.functions.events import is_severe
from feederlake.schemas import BROKER_ORDER, EVENTS, READINGS, Feed
from feederlake.sources.codec import decode
from feederlake.sources.lake import Lake
from feederlake.sources.topics import Topic


class LiveTotals(ABC):
    """A single-row streaming aggregate, written to a JSON file on every micro-batch."""

    name: str
    feed: Feed

    def __init__(self, lake: Lake, topic: Topic):
        self._lake, self._topic = lake, topic
        self._file = lake.live(self.name) / "totals.json"

    @abstractmethod
    def totals(self, decoded_df: DataFrame) -> DataFrame:
        """Aggregate decoded messages into a single row of totals."""

    def writer(self) -> DataStreamWriter:
        """Build the stream writer to pass to `running` or `run_until_drained`."""
        return (
            self.totals(decode(self._topic.stream(), self.feed))
            .writeStream.outputMode("complete")
            .option("checkpointLocation", self._lake.progress(self.name).path)
            .foreachBatch(
                lambda totals_df, _batch_id: self._file.write_json(
                    totals_df.collect()[0].asDict()
                )
            )
        )

    def read(self) -> DataFrame:
        """Return the current totals, or zeros before the first batch."""
        zero_totals_df = self.totals(decode(self._topic.snapshot().limit(0), self.feed))
        if (stored_totals := self._file.read_json()) is None:
            return zero_totals_df
        return self._lake.spark.range(1).select(
            inline(
                array(from_json(lit(json.dumps(stored_totals)), zero_totals_df.schema))
            )
        )


class EventTotals(LiveTotals):
    """Totals of events, alarms and affected customers, plus the latest event in broker order."""

    name = "event_totals"
    feed = EVENTS

    def totals(self, decoded_df: DataFrame) -> DataFrame:
        is_event = isnotnull("evento_id")
        customers_affected = F.sum(when(is_event, col("clientes_afetados")))
        detail_columns = ("tipo_evento", "severidade", "municipio", "alimentador_id")
        latest_event = F.max(when(is_event, struct(*BROKER_ORDER, *detail_columns)))
        return decoded_df.agg(
            count("*").alias("messages"),
            count_if(is_event).alias("event_count"),
            count_if(is_event & is_severe()).alias("alarm_count"),
            fill_null(customers_affected, 0).alias("customers_affected"),
            latest_event.tipo_evento.alias("last_type"),
            latest_event.severidade.alias("last_severity"),
            latest_event.municipio.alias("last_town"),
            latest_event.alimentador_id.alias("last_feeder"),
        )


class ReadingTotals(LiveTotals):
    """Totals of readings and meter-reported flags."""

    name = "reading_totals"
    feed = READINGS

    def totals(self, decoded_df: DataFrame) -> DataFrame:
        is_reading = isnotnull("leitura_id")
        return decoded_df.agg(
            count("*").alias("messages"),
            count_if(is_reading).alias("readings"),
            count_if(is_reading & col("is_anomalia_consumo")).alias("anomalies"),
            count_if(is_reading & col("is_tensao_critica")).alias("critical_voltage"),
            count_if(is_reading & col("is_possivel_fraude")).alias("possible_frauds"),
        )
