"""Skew-resistant lag, running total and median over ordered series.

A window partitioned only by key would send all rows of a high-volume meter or feeder to one task.
Instead, each series is split into chunks, such as hours, which are scanned independently and
materialized. A second, small window over per-chunk summaries computes the carry-over between them.
"""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    isnull,
    last,
    max_by,
    percentile_approx,
    size,
    struct,
    xxhash64,
)

from feederlake.functions.basics import fill_null
from feederlake.operators.joins import null_safe_join
from feederlake.session import materialize, small_scan_partitions


@dataclass(frozen=True)
class SeriesSpec:
    """Partitioning, ordering and chunking of rows into series.

    Attributes:
        key: Columns that identify a series. Null is treated as a regular key value.
        order: Sort order within a series, ascending with nulls first.
        stretch: Chunk index, such as the hour. Must be non-decreasing in the sort order.
        home: Co-location columns, constant within each series. Series with the same values are
            scanned and stored together using range partitioning.
        tasks: Total number of range partitions. Required when `home` is set.
    """

    key: Sequence[str]
    order: Sequence[Column | str]
    stretch: Column
    home: Sequence[str] = ()
    tasks: int | None = None

    @property
    def stretch_key(self) -> list[str]:
        """The columns that identify a chunk in the scanned DataFrame."""
        return [*self.key, "_stretch"]


def with_previous(
    df: DataFrame, output_col: str, value: Column, series: SeriesSpec
) -> DataFrame:
    """Add the previous row's `value` within each series. `value` must be a non-null struct."""
    scanned = _scan_chunks(df, output_col, last(value), series)
    last_value = max_by(value, struct(*series.order))
    carryover = _aggregate_preceding_chunks(
        scanned, last_value, last, series
    ).withColumnRenamed("_carry", output_col)
    first_rows = null_safe_join(
        scanned.filter(isnull(output_col)).drop(output_col),
        carryover,
        series.stretch_key,
    )
    return (
        scanned.filter(isnotnull(output_col))
        .unionByName(materialize(first_rows))
        .drop("_stretch")
    )


def with_preceding_sum(
    df: DataFrame, output_col: str, value: Column, series: SeriesSpec
) -> DataFrame:
    """Add the sum of `value` over the preceding rows in each series, or zero if there are none."""
    scanned = _scan_chunks(df, output_col, F.sum(value), series)
    joined = null_safe_join(
        scanned,
        _aggregate_preceding_chunks(scanned, F.sum(value), F.sum, series),
        series.stretch_key,
    )
    total = fill_null("_carry", 0) + fill_null(output_col, 0)
    return joined.withColumn(output_col, total).drop("_stretch", "_carry")


def compute_exact_medians(
    df: DataFrame, value_col: str, key: Sequence[str], stretches: int = 64
) -> DataFrame:
    """Compute the exact `median` of non-null values per key, averaging the middle two if needed.

    Spark's built-in median collects each group in one task. Here, approximate quantiles split each
    group into `stretches` chunks, which are ranked in parallel. `df` is read twice.
    """
    values = df.select(*key, col(value_col).alias("value")).dropna(subset="value")
    probabilities = [i / stretches for i in range(1, stretches)]
    sketches = values.groupBy(*key).agg(
        percentile_approx("value", probabilities, 10 * stretches).alias("cuts"),
        count("*").alias("size"),
    )
    frequencies = null_safe_join(
        values.groupBy(*key, "value").count(), materialize(sketches), key
    )
    chunk_index = size(F.filter("cuts", lambda boundary: boundary < col("value")))
    series = SeriesSpec(key, ["value"], col("below"))
    ranked = with_preceding_sum(
        frequencies.withColumn("below", chunk_index).drop("cuts"),
        "before",
        col("count"),
        series,
    )
    is_middle = (col("size") / 2).between(col("before"), col("before") + col("count"))
    return ranked.filter(is_middle).groupBy(*key).agg(avg("value").alias("median"))


def _preceding_rows_window(
    key: Sequence[Column | str], order_by: Sequence[Column | str]
) -> WindowSpec:
    window = Window.partitionBy(xxhash64(*key), *key).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _scan_chunks(
    df: DataFrame, output_col: str, agg_expr: Column, series: SeriesSpec
) -> DataFrame:
    partition_cols = [*series.home, *series.stretch_key]
    chunked = df.withColumn("_stretch", series.stretch)
    if series.home:
        chunked = chunked.repartitionByRange(series.tasks, *partition_cols)
    with small_scan_partitions(df.sparkSession) if series.home else nullcontext():
        return materialize(
            chunked.withColumn(
                output_col,
                agg_expr.over(_preceding_rows_window(partition_cols, series.order)),
            )
        )


def _aggregate_preceding_chunks(
    scanned: DataFrame,
    summary_expr: Column,
    agg_func: Callable[[str], Column],
    series: SeriesSpec,
) -> DataFrame:
    """For each chunk, apply `agg_func` to the summaries of the preceding chunks in its series."""
    summaries = scanned.groupBy(*series.stretch_key).agg(summary_expr.alias("summary"))
    carryover = agg_func("summary").over(
        _preceding_rows_window(series.key, ["_stretch"])
    )
    return summaries.select(*series.stretch_key, carryover.alias("_carry"))
