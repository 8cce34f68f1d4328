"""Range partitioning and tiling that bound task size despite skewed ids or group sizes."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_set,
    count,
    explode,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from feederlake.llm.runtime import stored

MAX_RANGES = 1 << 17
_SAMPLES_PER_RANGE = 16


def compute_id_bounds(documents: DataFrame, rows_per_range: int) -> list[int]:
    """Return inclusive `doc_id` upper bounds for ranges of about `rows_per_range` documents.

    The bounds come from a hash-based sample, so they do not depend on the input partitioning.
    The number of ranges is capped at about `MAX_RANGES`; beyond that, each range gets larger.
    """
    n_documents, max_id = documents.agg(count("doc_id"), F.max("doc_id")).first()
    if not n_documents:
        return []
    n_ranges = min(math.ceil(n_documents / rows_per_range), MAX_RANGES)
    stride = math.ceil(n_documents / (n_ranges * _SAMPLES_PER_RANGE))
    sampled = documents.select("doc_id").filter(xxhash64("doc_id") % stride == 0)
    sample_ids = sampled.agg(sort_array(collect_set("doc_id"))).first()[0]
    quantiles = [
        sample_ids[len(sample_ids) * i // n_ranges]
        for i in range(1, n_ranges)
        if sample_ids
    ]
    return sorted({*quantiles, max_id})


def range_partition_id(doc_id: Column, bounds: list[int]) -> Column:
    """Count the sorted `bounds` below `doc_id` using binary search. Null ids map to partition 0."""
    if not bounds:
        return lit(0)
    bounds_col = bounds_array(bounds)
    steps = lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return index + when(get(bounds_col, index + step - 1) < doc_id, step).otherwise(
            0
        )

    return aggregate(steps, lit(0), advance)


def bounds_array(bounds: list[int]) -> Column:
    """Return the bounds as a single constant array column."""
    return from_json(lit(str(bounds)), "array<long>")


def assign_tiles(
    df: DataFrame, id_col: str, row_cost: Column, capacity: int
) -> DataFrame:
    """Replicate rows into tiles so each probe/non-probe pair in a `group` shares exactly one `tile`.

    `is_probe` marks the probe side. Each side of a tile has a total `row_cost` of at most roughly
    `capacity`, so large groups are spread across tasks. Groups missing either side are dropped.

    `df` is scanned twice. Group sizes are materialized before being joined back, because Spark only
    splits a skewed join key when neither side of the join is aggregated in the same stage.
    """
    is_probe = col("is_probe")
    block_counts = df.groupBy("group").agg(
        ceil(F.sum(when(is_probe, row_cost)) / capacity).alias("_probe_blocks"),
        ceil(F.sum(when(~is_probe, row_cost)) / capacity).alias("_other_blocks"),
    )
    same_side_blocks = when(is_probe, col("_probe_blocks")).otherwise(
        col("_other_blocks")
    )
    opposite_side_blocks = when(is_probe, col("_other_blocks")).otherwise(
        col("_probe_blocks")
    )
    replicated = df.join(stored(block_counts.dropna()), "group").select(
        *df.columns,
        pmod(xxhash64(id_col), same_side_blocks).alias("_own"),
        explode(sequence(lit(0), opposite_side_blocks - 1)).alias("_facing"),
    )
    tile_coords = when(is_probe, array("_own", "_facing")).otherwise(
        array("_facing", "_own")
    )
    return replicated.select(*df.columns, xxhash64("group", tile_coords).alias("tile"))
