"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, xxhash64

from feederlake.operators.lookups import KeyBloomFilter
from feederlake.session import materialize


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to `order_by`, treating null as a regular key value.

    Spark applies the window group limit before and after the shuffle, so each task shuffles one row
    per key regardless of the number of duplicates. The leading hash speeds up sorting when keys
    share a long prefix.
    """
    row_number = F.row_number().over(
        Window.partitionBy(xxhash64(*key), *key).orderBy(*order_by)
    )
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key."""
    return first_per_key(df, key, [desc(name) for name in order_by])


def latest_per_key_low_shuffle(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate wide rows like `latest_per_key`, shuffling only potential duplicates.

    Potential duplicates are found by counting key hashes. `df` is read three times, so it must be
    materialized.
    """
    hashed = df.withColumn("_hash", xxhash64(*key))
    duplicate_hashes = materialize(hashed.groupBy("_hash").count().filter("count > 1"))
    candidates, unique_rows = KeyBloomFilter(duplicate_hashes, ["_hash"]).split(hashed)
    return unique_rows.drop("_hash").union(
        latest_per_key(candidates.drop("_hash"), key, order_by)
    )
