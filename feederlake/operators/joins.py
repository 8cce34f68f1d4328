"""Null-safe and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lead


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on the `key` columns using null-safe equality, keeping the left side's key columns.

    No broadcast hint is added: Spark broadcasts a side that is small enough, and otherwise splits
    skewed partitions.
    """
    renamed = right.withColumnsRenamed({name: f"_right_{name}" for name in key})
    join_conditions = [col(name).eqNullSafe(col(f"_right_{name}")) for name in key]
    return left.join(renamed, join_conditions, how).drop(
        *(f"_right_{name}" for name in key)
    )


def semi_join(df: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is present in `keys`."""
    return null_safe_join(df, keys.select(*key).distinct(), key, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not present in `keys`."""
    return null_safe_join(df, keys.select(*key).distinct(), key, "left_anti")


def union_keys(key: Sequence[str], left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct keys present in either DataFrame."""
    return left.select(*key).union(right.select(*key)).distinct()


def as_of_join(
    df: DataFrame, schedule: DataFrame, key: str, at: Column, since: str
) -> DataFrame:
    """Join each row to the `schedule` entry for its key that is effective at time `at`.

    An entry is valid from its `since` value until the key's next entry, so each row matches at most
    one. Unmatched rows get nulls. Intended for short schedules, such as prices or yearly limits.
    """
    next_start = lead(since).over(Window.partitionBy(key).orderBy(since))
    intervals = schedule.withColumn("_until", next_start)
    intervals = intervals.withColumnsRenamed({key: "_key", since: "_since"})
    valid_to = col("_until")
    join_conditions = [
        col(key) == col("_key"),
        at >= col("_since"),
        valid_to.isNull() | (at < valid_to),
    ]
    return df.join(intervals, join_conditions, "left").drop("_key", "_since", "_until")
