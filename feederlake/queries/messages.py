"""Message ingestion, validation and publishing."""

import os
import sys
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from feederlake.grid import Grid
from feederlake.jobs.publishing import publish_alarms, publish_records
from feederlake.jobs.screening import FeedValidation
from feederlake.jobs.stages import run_concurrently
from feederlake.operators.profiles import union_with_label
from feederlake.reports import controls
from feederlake.reports import raw as raw_reports
from feederlake.schemas import ALARMS, EVENTS, READINGS, Feed
from feederlake.session import new_workspace_path
from feederlake.sources import codec
from feederlake.sources.lake import Lake
from feederlake.sources.topics import (
    SERVERS_ENV_VAR,
    TOPIC_NAMES,
    Broker,
    FileTopic,
    Topic,
)
from feederlake.streaming.ingest import RawLoader, following
from feederlake.streaming.running import await_queries


def _ingest(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    loader = RawLoader(Lake(spark), feed, Grid(spark, folder).topic(feed))
    loader.drain()
    return loader.table.read().drop("_ingest_timestamp", "_batch_id")


def ingest_events(spark: SparkSession, folder: str) -> DataFrame:
    """Decode pending event messages and write them to the raw event table with lineage."""
    return _ingest(spark, folder, EVENTS)


def ingest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Decode pending reading messages and write them to the raw reading table with lineage."""
    return _ingest(spark, folder, READINGS)


def ingest_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Decode pending protection alarms and write them to the raw alarm table with lineage."""
    return _ingest(spark, folder, ALARMS)


def follow_live_broker(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    broker: Broker | None = None,
    seconds: float = 0,
    batch_size: int | None = None,
) -> DataFrame:
    """Stream events and readings into the raw tables and return row counts per partition.

    Ingest the entire backlog first, in as many batches as needed. Then trigger every 30 seconds
    for `seconds`, at least once. A later call with the same `target` resumes the stream.
    If `broker` is omitted, use the one set in the environment, or else the messages in `folder`.
    """
    grid = Grid(spark, folder)
    lake = Lake(spark, target)
    if broker is None and os.environ.get(SERVERS_ENV_VAR):
        broker = Broker.from_environment()
    get_topic = partial(broker.topic, spark) if broker else grid.topic
    topics = {feed: get_topic(feed, batch_size) for feed in (EVENTS, READINGS)}
    run_concurrently(
        spark, [RawLoader(lake, feed, topic).drain for feed, topic in topics.items()]
    )
    with following(lake, topics) as queries:
        await_queries(queries, seconds)
    return controls.raw_partition_counts(lake)


def topic_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the backlog and missing offsets of each topic partition.

    Three event messages are written to standard error as a preview.
    """
    grid = Grid(spark, folder)
    snapshots = {
        feed: grid.topic(feed).snapshot() for feed in (EVENTS, READINGS, ALARMS)
    }
    for message in raw_reports.preview_messages(snapshots[EVENTS]).collect():
        print(
            f"Event message with key {message.msg_key}: {message.msg_value}",
            file=sys.stderr,
        )
    return raw_reports.summarize_backlog(reduce(DataFrame.union, snapshots.values()))


def validate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine event and reading messages that fail schema validation and return the reasons."""
    lake = Lake(spark)

    def validate_feed(feed: Feed, topic: Topic) -> tuple[str, DataFrame]:
        validation = FeedValidation(lake, feed)
        validation.run(topic.snapshot())
        return feed.kind, validation.quarantine()

    tasks = [
        partial(validate_feed, *source) for source in Grid(spark, folder).topics.items()
    ]
    quarantined_df = union_with_label("kind", dict(run_concurrently(spark, tasks)))
    return quarantined_df.select(
        "kind", "msg_partition", "msg_offset", "record_id", "reason"
    )


def _create_topic(spark: SparkSession, feed: Feed) -> FileTopic:
    return FileTopic(
        spark, f"{new_workspace_path(spark, 'outbox')}/{TOPIC_NAMES[feed]}"
    )


def publish_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the latest row of each event and reading as keyed JSON, and read it back as text."""

    def publish_feed(feed: Feed, raw_df: DataFrame) -> tuple[str, DataFrame]:
        topic = _create_topic(spark, feed)
        publish_records(raw_df, feed, topic)
        record_id = from_json("msg_value", f"{feed.id_field} string")[feed.id_field]
        messages_df = codec.as_text(topic.snapshot())
        return feed.kind, messages_df.select(
            record_id.alias("record_id"), "msg_key", "msg_value"
        )

    tasks = [
        partial(publish_feed, *source)
        for source in Grid(spark, folder).raw_tables.items()
    ]
    return union_with_label("kind", dict(run_concurrently(spark, tasks)))


def derive_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a protection alarm for each critical or high-severity event, and read them back."""
    topic = _create_topic(spark, ALARMS)
    publish_alarms(Grid(spark, folder).raw_events, topic)
    excluded_columns = ("evento_id_origem", "timestamp_ingestao", "fonte_sistema")
    detail_columns = [name for name in ALARMS.fields if name not in excluded_columns]
    return codec.parse_messages(topic.snapshot(), ALARMS).select(
        "evento_id_origem", *detail_columns
    )
