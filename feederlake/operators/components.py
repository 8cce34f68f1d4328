"""Connected components via partition-local union-find and recursive graph contraction."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, min_by, struct, xxhash64

from feederlake.session import materialize

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, tile: Sequence[str] = (), edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in `edges` with its `component`, identified by its lowest-hash node.

    `edges` must be materialized and have the string columns `src` and `dst`. Each task merges about
    `edges_per_task` edges into trees. Nodes shared by several trees link their roots, forming a
    smaller graph for the next iteration. Roots are chosen by hash, so even a long chain shrinks by
    a constant factor per iteration. Edges with the same `tile` column values are co-located if they
    fit in one task, which reduces the number of iterations without affecting the result.
    """
    num_partitions = math.ceil(edges.count() / edges_per_task)
    ranked = edges.withColumns(
        {f"{endpoint}_rank": xxhash64(endpoint) for endpoint in ("src", "dst")}
    )
    if num_partitions <= 1:
        return materialize(_find_local_roots(ranked.coalesce(1)))

    endpoint_ranks = greatest("src_rank", "dst_rank"), least("src_rank", "dst_rank")
    local_roots = materialize(
        _find_local_roots(
            ranked.repartitionByRange(num_partitions, *tile, *endpoint_ranks)
        )
    )
    min_root = min_by("component", struct(xxhash64("component"), "component"))
    roots = local_roots.groupBy("node").agg(min_root.alias("root"))
    root_edges = local_roots.join(roots, "node").selectExpr(
        "component AS src", "root AS dst"
    )
    merged = connected_components(
        materialize(root_edges.filter("src != dst").distinct()), (), edges_per_task
    )
    joined = roots.join(merged.withColumnRenamed("node", "root"), "root", "left")
    return materialize(
        joined.select("node", coalesce("component", "root").alias("component"))
    )


def _find_local_roots(edges: DataFrame) -> DataFrame:
    """Return each node's root within every partition that contains the node."""

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batch_list := list(batches)):
            return
        src, dst, src_rank, dst_rank = pa.concat_batches(batch_list).columns
        endpoints = pa.record_batch(
            {
                "rank": pa.concat_arrays([src_rank, dst_rank]),
                "node": pa.concat_arrays([src, dst]),
            }
        )
        order = pc.sort_indices(
            endpoints, [("rank", "ascending"), ("node", "ascending")]
        ).to_numpy()
        nodes = endpoints["node"].take(order).dictionary_encode()
        endpoint_ids = np.empty(len(order), np.int64)
        endpoint_ids[order] = nodes.indices
        endpoint_ids = endpoint_ids.reshape(2, -1)
        roots = np.arange(len(nodes.dictionary))
        while (endpoint_ids[0] != endpoint_ids[1]).any():
            np.minimum.at(roots, endpoint_ids.max(axis=0), endpoint_ids.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            endpoint_ids = roots[endpoint_ids]
        yield pa.record_batch(
            {"node": nodes.dictionary, "component": nodes.dictionary.take(roots)}
        )

    projected = edges.select("src", "dst", "src_rank", "dst_rank")
    return projected.mapInArrow(find_roots, "node string, component string")
