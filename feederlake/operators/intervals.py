"""Time-based matching that avoids range joins, whose cost is quadratic per key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    inline,
    isnotnull,
    last,
    lit,
    struct,
    when,
    xxhash64,
)

from feederlake.functions.basics import fill_null, build_struct
from feederlake.functions.times import seconds_between, time_bucket_index
from feederlake.operators.ordered import SeriesSpec, with_preceding_sum


def with_next_end(
    df: DataFrame,
    output_col: str,
    *,
    key: str,
    row_id: str,
    time: str,
    is_start: Column,
    is_end: Column,
    max_seconds: int,
) -> DataFrame:
    """Match each start event to its key's first end event at or after it (forward as-of join).

    `output_col` is a struct of the end event's `time` and `row_id`. It is null for non-start rows,
    for a null key or time, and when the end is more than `max_seconds` later. Timestamp ties are
    broken by the smallest ID, and one end may match several starts. `row_id` must be unique.

    Rows are grouped into time buckets of `max_seconds`, and each end is replicated to the previous
    bucket. Each start then only searches its own bucket, which spreads a hot key over many tasks.
    """
    is_eligible = fill_null(
        (is_start | is_end) & isnotnull(key) & isnotnull(time), False
    )
    bucket_offsets = when(is_eligible & is_end, lit([0, 1])).otherwise(lit([0]))
    bucket = time_bucket_index(col(time), max(max_seconds, 1)) - col("_lent")
    # Partition ineligible rows by their unique ID to avoid skew.
    partition_cols = (
        when(is_eligible, col(key)),
        when(is_eligible, bucket),
        when(~is_eligible, col(row_id)),
    )
    lookahead_window = (
        Window.partitionBy(xxhash64(*partition_cols), *partition_cols)
        .orderBy(desc(time), desc(is_end), desc(row_id))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_end = last(when(is_end, struct(time, row_id)), ignorenulls=True).over(
        lookahead_window
    )
    matched = df.withColumn("_lent", explode(bucket_offsets)).withColumn(
        output_col, next_end
    )
    within_tolerance = seconds_between(col(time), col(output_col)[time]) <= max_seconds
    original_rows = matched.filter(col("_lent") == 0).drop("_lent")
    return original_rows.withColumn(
        output_col, when(is_start & within_tolerance, col(output_col))
    )


def with_covering_count(
    points: DataFrame,
    intervals: DataFrame,
    output_col: str,
    *,
    key: str,
    at: Column,
    start: Column,
    end: Column,
    stretch: int,
) -> DataFrame:
    """For each point, count the intervals with the same key where `start <= at <= end`.

    Uses a sweep line per key: interval boundaries become +1 and -1 deltas, and each point takes the
    running total. A null key or position matches nothing. `stretch` is the width of the position
    range that a task scans as one chunk.
    """
    start_order, point_order, end_order = range(3)
    start_event = build_struct(_position=start, _turn=start_order, _change=1)
    end_event = build_struct(_position=end, _turn=end_order, _change=-1)
    deltas = (
        intervals.filter(col(key).isNotNull() & (start <= end))
        .select(key, inline(array(start_event, end_event)))
        .groupBy(key, "_position", "_turn")
        .agg(F.sum("_change").alias("_change"))
    )
    point_events = points.withColumns({"_position": at, "_turn": lit(point_order)})
    sweep_events = point_events.unionByName(deltas, allowMissingColumns=True)
    series = SeriesSpec(
        [key], ["_position", "_turn"], floor(col("_position") / stretch)
    )
    counted = with_preceding_sum(sweep_events, output_col, col("_change"), series)
    return counted.filter(col("_turn") == point_order).select(
        *points.columns, output_col
    )
