"""Topic ingestion into the raw tables, with exactly-once semantics per checkpoint."""

import time
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    floor,
    lit,
    make_date,
    timestamp_micros,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feederlake.schemas import Feed
from feederlake.sources.codec import decode, with_load_lineage
from feederlake.sources.lake import RAW_TABLES, Lake
from feederlake.sources.topics import Topic
from feederlake.streaming.running import TRIGGER_SECONDS, run_until_drained, running

_OFFSETS_PER_FILE = 100_000


def _now_micros() -> int:
    return time.time_ns() // 1000


@dataclass(frozen=True)
class _CheckpointMetadata:
    """Start times of a checkpoint and any unfinished drain, and the last attempted batch ID."""

    first_started: int
    drain_started: int | None = None
    last_batch: int | None = None


class RawLoader:
    """Decodes a topic's messages and appends them all to a raw table with lineage columns.

    Spark replays a batch that was written but not committed. Each batch ID is therefore saved in
    the checkpoint directory before the write, so that a replay can skip rows already written.
    """

    def __init__(
        self, lake: Lake, feed: Feed, topic: Topic, progress_name: str | None = None
    ):
        self.lake = lake
        self.feed = feed
        self.topic = topic
        self.table = lake.raw(feed)
        self.progress = lake.progress(progress_name or RAW_TABLES[feed])
        self._notes_file = self.progress / "notes.json"

    def drain(self, time_limit: float | None = None) -> None:
        """Ingest the backlog and stop.

        The whole backlog shares one `_ingest_timestamp`, even if the load is resumed, so batch
        boundaries never affect which record deduplication keeps.
        """
        self.lake.ensure_layers()
        metadata = self._notes()
        start_micros = metadata.drain_started or _now_micros()
        self._note(replace(metadata, drain_started=start_micros))
        run_until_drained(self._writer(timestamp_micros(lit(start_micros))), time_limit)
        self._note(replace(self._notes(), drain_started=None))
        self.lake.register(RAW_TABLES[self.feed])

    @contextmanager
    def following(
        self, every_seconds: int = TRIGGER_SECONDS
    ) -> Iterator[StreamingQuery]:
        """Ingest new messages until the context exits. Each batch gets its own ingest timestamp."""
        self.lake.ensure_layers()
        self._note(replace(self._notes(), drain_started=None))
        with running(self._writer(current_timestamp()), every_seconds) as query:
            yield query

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append one batch of raw rows."""
        metadata = self._notes()
        if metadata.last_batch == batch_id:
            batch_df = self._not_yet_stored(batch_df, batch_id, metadata.first_started)
        self._note(replace(metadata, last_batch=batch_id))
        self.table.append(
            batch_df, piece=floor(col("_kafka_offset") / _OFFSETS_PER_FILE)
        )

    def _notes(self) -> _CheckpointMetadata:
        payload = self._notes_file.read_json()
        return (
            _CheckpointMetadata(**payload)
            if payload
            else _CheckpointMetadata(_now_micros())
        )

    def _note(self, metadata: _CheckpointMetadata) -> None:
        self._notes_file.write_json(asdict(metadata))

    def _writer(self, ingest_timestamp: Column) -> DataStreamWriter:
        def write_batch(decoded_df: DataFrame, batch_id: int) -> None:
            self.store(
                with_load_lineage(decoded_df, ingest_timestamp, batch_id), batch_id
            )

        writer = decode(self.topic.stream(), self.feed).writeStream.foreachBatch(
            write_batch
        )
        return writer.option("checkpointLocation", self.progress.path)

    def _not_yet_stored(
        self, batch_df: DataFrame, batch_id: int, since_micros: int
    ) -> DataFrame:
        """Drop rows already written by a previous attempt at this batch.

        Rows ingested before `since_micros` are ignored, as earlier checkpoints used the same IDs.
        """
        partition_date = make_date("_ano", "_mes", "_dia")
        min_date = batch_df.agg(F.min(partition_date)).first()[0]
        existing_df = self.table.read().filter(
            (partition_date >= min_date)
            & (col("_batch_id") == batch_id)
            & (col("_ingest_timestamp") >= timestamp_micros(lit(since_micros)))
        )
        return batch_df.join(
            existing_df, ["_kafka_partition", "_kafka_offset"], "left_anti"
        )


@contextmanager
def following(
    lake: Lake, topics: Mapping[Feed, Topic], every_seconds: int = TRIGGER_SECONDS
) -> Iterator[list[StreamingQuery]]:
    """Ingest multiple topics concurrently until the context exits."""
    with ExitStack() as stack:
        yield [
            stack.enter_context(RawLoader(lake, feed, topic).following(every_seconds))
            for feed, topic in topics.items()
        ]
