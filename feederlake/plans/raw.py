"""Deduplicate raw records, and summarize or filter them by ingestion batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros

from feederlake.operators.dedup import latest_per_key, latest_per_key_low_shuffle
from feederlake.schemas import LOAD_ORDER, Feed

_BATCH_KEY = ["_ingest_timestamp", "_batch_id"]


def get_latest_records(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the most recently loaded record for each id. Null ids are treated as a single key."""
    return latest_per_key(raw, [feed.id_field], LOAD_ORDER)


def get_latest_full_records(raw: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate like `get_latest_records`, shuffling only duplicates.

    Use this on a materialized table when all columns are needed.
    """
    return latest_per_key_low_shuffle(raw, [feed.id_field], LOAD_ORDER)


def summarize_batches(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the feed's `kind` and the row count (`size`) for each batch in `raw`."""
    return raw.groupBy(lit(feed.kind).alias("kind"), *_BATCH_KEY).agg(
        count("*").alias("size")
    )


def filter_by_batches(raw: DataFrame, feed: Feed, batches: DataFrame) -> DataFrame:
    """Filter raw rows to the given batches, skipping files loaded before the earliest batch."""
    feed_batches = batches.filter(col("kind") == feed.kind)
    min_ingest_micros = feed_batches.agg(
        unix_micros(F.min("_ingest_timestamp"))
    ).first()[0]
    pruned = raw.filter(
        col("_ingest_timestamp") >= timestamp_micros(lit(min_ingest_micros))
    )
    return pruned.join(feed_batches, _BATCH_KEY, "left_semi").select(*raw.columns)
