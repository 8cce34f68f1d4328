"""Peer-group baselines and z-scores.

Group statistics are aggregated and joined back, so no group has to fit in a single task.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_samp, when

from feederlake.functions.basics import fill_null
from feederlake.operators.joins import null_safe_join
from feederlake.operators.lookups import materialize_lookup
from feederlake.session import materialize


def with_peer_zscore(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Add `peer_mean`, `peer_stddev` (sample) and the absolute `z_score` of `value_col`.

    The score is rounded to two decimals and is zero for groups with no variance. `df` is read
    twice, so it should be materialized.
    """
    stats = {"peer_mean": avg(value_col), "peer_stddev": stddev_samp(value_col)}
    baselines = df.groupBy(*group_cols).agg(
        *(stat.alias(name) for name, stat in stats.items())
    )
    stddev = col("peer_stddev")
    abs_deviation = F.abs(col(value_col) - col("peer_mean"))
    z_score = when(stddev > 0, F.round(abs_deviation / stddev, 2)).otherwise(0.0)
    joined = null_safe_join(df.drop(*stats), materialize_lookup(baselines), group_cols)
    return joined.withColumn("z_score", z_score)


def compute_sigma_clipped_baselines(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    num_stddevs: float = 3.0,
    max_passes: int = 10,
) -> DataFrame:
    """Compute each group's `mean` and `stddev` after iterative outlier removal (sigma clipping).

    Each pass permanently removes values more than `num_stddevs` sample standard deviations from the
    mean of the remaining values. `size` and `kept` are the counts before and after clipping;
    `passes` is the number of passes that removed at least one value.

    A group's remaining values always form an interval, so their min and max capture all earlier
    passes and determine convergence. Each pass aggregates only the groups that have not converged.
    """
    values = df.select(*group_cols, col(value_col).alias("value")).dropna(
        subset="value"
    )

    def is_inlier(col_name: str) -> Column:
        stddev = col("stddev")
        return ~fill_null(
            (stddev > 0) & (F.abs(col(col_name) - col("mean")) > stddev * num_stddevs),
            False,
        )

    def compute_stats(
        remaining: DataFrame, original_count: Column, num_passes: int
    ) -> DataFrame:
        baselines = remaining.groupBy(*group_cols).agg(
            original_count.alias("size"),
            count("*").alias("kept"),
            lit(num_passes).alias("passes"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("stddev"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        return materialize(baselines)

    has_converged = is_inlier("low") & is_inlier("high")
    is_retained = col("value").between(col("low"), col("high")) & is_inlier("value")
    stats = compute_stats(values, count("*"), 0)
    converged = []
    while len(converged) < max_passes and not stats.filter(~has_converged).isEmpty():
        converged.append(stats.filter(has_converged))
        remaining = null_safe_join(
            values, stats.filter(~has_converged), group_cols, "inner"
        ).filter(is_retained)
        stats = compute_stats(remaining, F.max("size"), len(converged))
    return reduce(DataFrame.union, converged, stats).drop("low", "high")
