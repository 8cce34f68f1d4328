"""Live views of outages, voltage quality and protection alarms."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from feederlake.functions.events import is_severe
from feederlake.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    is_at_most_after,
    parse_time,
    time_bucket_index,
    slot_start,
)
from feederlake.plans.events import with_durations
from feederlake.plans.readings import with_supply_quality
from feederlake.policy import DEFAULT_POLICY, READING_SLOT_SECONDS, Policy
from feederlake.schemas import (
    ALARMS,
    BROKER_ORDER,
    EVENTS,
    OUTAGE_START,
    READINGS,
    Feed,
)
from feederlake.sources.codec import decode
from feederlake.sources.lake import Lake
from feederlake.sources.topics import Topic
from feederlake.streaming.cells import CELL_KEY_COLUMNS, CellMonitor


def filter_on_time_messages(
    decoded_df: DataFrame, feed: Feed, time_column: str, max_delay_seconds: int
) -> DataFrame:
    """Keep messages with an ID, a feeder and an event time that reached the broker on time."""
    parsed_df = decoded_df.withColumn(time_column, parse_time(col(feed.time_field)))
    is_on_time = is_at_most_after(
        col("_kafka_timestamp"), col(time_column), max_delay_seconds
    )
    return parsed_df.dropna(subset=[feed.id_field, "alimentador_id"]).filter(is_on_time)


class OutageTracker(CellMonitor):
    """Tracks outages as closed, open or expired (no end event within the maximum duration)."""

    name = "outage_tracker"
    identity = ("evento_id",)
    time = "ts_evento"
    depends_on = (0, 1)

    def __init__(
        self,
        lake: Lake,
        events: Topic,
        policy: Policy = DEFAULT_POLICY,
        max_delay_seconds: int = DAY_SECONDS,
    ):
        self._policy = policy
        on_time_df = filter_on_time_messages(
            decode(events.stream(), EVENTS), EVENTS, self.time, max_delay_seconds
        )
        detail_columns = (
            "tipo_evento",
            "alimentador_id",
            "clientes_afetados",
            "duracao_estimada_min",
        )
        messages_df = on_time_df.select(
            *self.identity, self.time, *detail_columns, *BROKER_ORDER
        )
        super().__init__(
            lake,
            messages_df,
            col("alimentador_id"),
            self.time,
            policy.max_outage_seconds,
        )

    def results(self, deduped_df: DataFrame) -> Mapping[str, DataFrame]:
        starts_df = with_durations(deduped_df, self._policy).filter(
            col("tipo_evento") == OUTAGE_START
        )
        outages_df = starts_df.select(
            "evento_id",
            "alimentador_id",
            col("ts_evento").alias("ts_inicio"),
            "ts_fim",
            "duracao_interrupcao_min",
            "clientes_afetados",
            *CELL_KEY_COLUMNS,
        )
        max_event_time_df = deduped_df.groupBy(*CELL_KEY_COLUMNS).agg(
            F.max("ts_evento").alias("latest")
        )
        return {"outages": outages_df, "clock": max_event_time_df}

    def read(self) -> DataFrame:
        # An outage can expire just because event time advances, so evaluate expiry at read time.
        max_event_time = self.stored("clock").agg(F.max("latest")).scalar()
        is_within_timeout = is_at_most_after(
            max_event_time, col("ts_inicio"), self._policy.max_outage_seconds
        )
        state = (
            when(isnotnull("ts_fim"), "closed")
            .when(is_within_timeout, "open")
            .otherwise("expired")
        )
        return self.stored("outages").withColumn("outage_state", state)


class VoltageMonitor(CellMonitor):
    """Aggregates voltage quality per feeder in 15-minute buckets."""

    name = "feeder_voltage"
    identity = ("leitura_id",)
    time = "ts_leitura"

    def __init__(
        self, lake: Lake, readings: Topic, max_delay_seconds: int = HOUR_SECONDS
    ):
        decoded_df = decode(readings.stream(), READINGS)
        on_time_df = with_supply_quality(
            filter_on_time_messages(decoded_df, READINGS, self.time, max_delay_seconds)
        )
        detail_columns = ("alimentador_id", "classe_tensao_aneel", "desvio_tensao_pct")
        messages_df = on_time_df.select(
            *self.identity, self.time, *detail_columns, *BROKER_ORDER
        )
        super().__init__(
            lake, messages_df, col("alimentador_id"), self.time, READING_SLOT_SECONDS
        )

    def results(self, deduped_df: DataFrame) -> Mapping[str, DataFrame]:
        bucket_start = slot_start(col("period"), READING_SLOT_SECONDS)
        voltage_class = col("classe_tensao_aneel")
        buckets_df = deduped_df.groupBy(
            "alimentador_id", bucket_start.alias("slot_start"), *CELL_KEY_COLUMNS
        ).agg(
            count("*").alias("readings"),
            count_if(voltage_class == "CRITICA").alias("critical_readings"),
            count_if(voltage_class == "PRECARIA").alias("precarious_readings"),
            F.max("desvio_tensao_pct").alias("max_deviation_pct"),
        )
        return {"slots": buckets_df}

    def read(self) -> DataFrame:
        return self.stored("slots")


class AlarmMatcher(CellMonitor):
    """Joins severe events to their alarms, flagging missing relay alarms and orphaned alarms."""

    name = "alarm_matching"
    identity = ("kind", "record_id")
    time = "_kafka_timestamp"
    depends_on = (-1, 0, 1)

    def __init__(
        self,
        lake: Lake,
        events: Topic,
        alarms: Topic,
        tolerance_seconds: int = 600,
        period_seconds: int = 6 * HOUR_SECONDS,
    ):
        self._max_apart_seconds = tolerance_seconds
        self.period_seconds = max(period_seconds, tolerance_seconds)
        severe_events_df = self._side(
            decode(events.stream(), EVENTS).filter(is_severe()), EVENTS, "evento_id"
        )
        alarms_df = self._side(
            decode(alarms.stream(), ALARMS), ALARMS, "evento_id_origem"
        )
        subject = coalesce("cause", "record_id")
        super().__init__(
            lake,
            severe_events_df.union(alarms_df),
            subject,
            self.time,
            self.period_seconds,
        )

    @staticmethod
    def _side(decoded_df: DataFrame, feed: Feed, join_key: str) -> DataFrame:
        return decoded_df.filter(isnotnull(feed.id_field)).select(
            lit(feed.kind).alias("kind"),
            col(feed.id_field).alias("record_id"),
            col(join_key).alias("cause"),
            *BROKER_ORDER,
        )

    def results(self, deduped_df: DataFrame) -> Mapping[str, DataFrame]:
        events_df = deduped_df.filter(col("kind") == EVENTS.kind).selectExpr(
            "record_id AS evento_id", f"{self.time} AS event_time"
        )
        alarms_df = deduped_df.filter(col("kind") == ALARMS.kind).selectExpr(
            "record_id AS alarme_id", f"{self.time} AS alarm_time", "cause"
        )
        time_columns = ("event_time", "alarm_time")
        is_within_tolerance = is_at_most_after(
            greatest(*time_columns), least(*time_columns), self._max_apart_seconds
        )

        # Use a left join plus an anti join: Spark cannot split skewed partitions in a full outer
        # join, and many alarms may reference the same event.
        joined_df = alarms_df.join(
            events_df, [col("cause") == col("evento_id"), is_within_tolerance], "left"
        )
        unmatched_events_df = events_df.join(
            joined_df.select("evento_id").distinct(), "evento_id", "left_anti"
        )
        outcome = (
            when(isnull("alarme_id"), "no_alarm")
            .when(isnull("evento_id"), "no_event")
            .otherwise("matched")
        )
        period = time_bucket_index(coalesce(*time_columns), self.period_seconds)
        subject = coalesce("evento_id", "cause", "alarme_id")
        matches_df = joined_df.unionByName(
            unmatched_events_df, allowMissingColumns=True
        ).select(
            "evento_id",
            "alarme_id",
            outcome.alias("outcome"),
            *time_columns,
            subject.alias("subject"),
            period.alias("period"),
        )
        return {"matches": matches_df}

    def read(self) -> DataFrame:
        return self.stored("matches")
