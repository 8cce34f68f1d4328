"""Approximate nearest neighbour search by cosine similarity, using multi-probe p-stable LSH.

For unit vectors, minimising Euclidean distance maximises cosine similarity. Each vector is hashed
into one bucket per table, and each query probes the buckets most likely to hold its neighbours.
Candidates from all tables are merged and reranked by exact cosine similarity.

The number of probes needed depends on the data, so exact neighbours are first computed for a
bounded sample of queries. The probe count is then tuned to reach the target recall on that sample.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    dense_rank,
    desc,
    exists,
    forall,
    isnotnull,
    lit,
    min_by,
    row_number,
    size,
    xxhash64,
)

from feederlake.llm.arrays import (
    group_sorted_batches,
    concat_ranges,
    mix64,
    find_run_starts,
    iter_run_slices,
    assign_shards,
)
from feederlake.llm.partitioning import assign_tiles
from feederlake.llm.runtime import Batches, map_batches, stored
from feederlake.llm.stable_hashing import HashFamily

# Hash slot width in standard deviations, and the resulting collision probability for random points.
_SLOT_DEVIATIONS = 3
_RANDOM_COLLISION_PROBABILITY = 0.63
_QUERY_BATCH_SIZE = 256
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SearchConfig:
    """Settings for nearest neighbour search.

    LSH parameters are tuned to reach `recall` on a hash-based sample of at most `sample_queries`
    queries. If `max_probes` probes per table are not enough, coarser buckets are used. Each task
    compares up to roughly `tile_rows` vectors with up to the same number of queries.
    """

    neighbours: int = 5
    recall: float = 0.97
    sample_queries: int = 256
    tables: int = 4
    bucket_rows: int = 32
    max_probes: int = 1024
    tile_rows: int = 16_000


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's neighbours as `query_id`, 1-based `rank`, `vec_id` and cosine `score`.

    Both inputs need `vec_id` and `embedding` columns. A query never matches its own id, and ties
    go to the smaller id. Queries with too few candidates fall back to brute-force search.

    Rows are dropped if their id or vector is null, or if the vector is zero or has a null or
    non-finite component. Shorter vectors are zero-padded. For duplicate ids, the lexicographically
    smallest vector is used. Other columns are ignored. If either input is empty, so is the output.
    """
    # Among identical vectors, only the k + 1 with the smallest ids can appear in any query's top k.
    duplicate_rank = row_number().over(Window.partitionBy("embedding").orderBy("id"))
    corpus = (
        _clean_vectors(vectors)
        .withColumn("copy", duplicate_rank)
        .filter(col("copy") <= config.neighbours + 1)
    )
    corpus = stored(corpus.drop("copy"))
    queries = stored(_clean_vectors(queries))
    n_vectors = corpus.count()
    dimensions = corpus.union(queries).agg(F.max(size("embedding"))).first()[0] or 1
    exact_family = HashFamily(dimensions)

    family = _fit_hash_family(corpus, queries, n_vectors, exact_family, config)
    results = stored(
        _search_buckets(
            corpus, queries, family, math.ceil(n_vectors / config.tile_rows), config
        )
    )
    complete_ids = results.filter(col("rank") == config.neighbours).select("query_id")
    incomplete_queries = stored(
        queries.join(complete_ids.toDF("id"), "id", "left_anti")
    )
    if not incomplete_queries.isEmpty():
        fallback = _search_buckets(corpus, incomplete_queries, exact_family, 1, config)
        results = results.join(complete_ids, "query_id", "left_semi").unionByName(
            stored(fallback)
        )
    return results.orderBy("query_id", "rank")


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall(
        embedding, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return (
        vectors.filter(
            isnotnull("vec_id")
            & is_finite
            & exists(embedding, lambda value: value != 0)
        )
        .groupBy(col("vec_id").cast("long").alias("id"))
        .agg(F.min(embedding).alias("embedding"))
    )


def _fit_hash_family(
    corpus: DataFrame,
    queries: DataFrame,
    n_vectors: int,
    exact_family: HashFamily,
    config: SearchConfig,
) -> HashFamily:
    """Find the most selective hash family and fewest probes that meet the recall on a sample.

    If there are too few queries to estimate recall, the sample is padded with corpus vectors.
    """
    combined = queries.withColumn("filler", lit(False)).union(
        corpus.withColumn("filler", lit(True))
    )
    sample = combined.orderBy("filler", xxhash64("id")).limit(config.sample_queries)
    sample = stored(
        sample.groupBy("id").agg(min_by("embedding", "filler").alias("embedding"))
    )
    ground_truth = _search_buckets(corpus, sample, exact_family, 1, config)
    pairs = (
        corpus.toDF("vec_id", "neighbour")
        .join(broadcast(ground_truth), "vec_id")
        .join(broadcast(sample.toDF("query_id", "query")), "query_id")
        .toArrow()
        .sort_by([("query_id", "ascending"), ("rank", "ascending")])
    )
    if not len(pairs):
        return exact_family
    _, first_idx, query_idx = np.unique(
        pairs["query_id"], return_index=True, return_inverse=True
    )
    query_vectors = _normalize_vectors(
        pairs["query"].take(first_idx).combine_chunks(), exact_family.dimensions
    )
    neighbour_vectors = _normalize_vectors(
        pairs["neighbour"].combine_chunks(), exact_family.dimensions
    )

    def meets_recall(family: HashFamily, probes: int) -> bool:
        retrieved = np.zeros(len(neighbour_vectors), bool)
        for table in range(family.tables):
            probed_buckets = replace(family, probes=probes).probe_sequence(
                query_vectors, table
            )[query_idx]
            retrieved |= (
                probed_buckets == family.buckets(neighbour_vectors, table)[:, None]
            ).any(axis=1)
        return bool(retrieved.mean() >= config.recall)

    width = _SLOT_DEVIATIONS * max(
        math.sqrt(neighbour_vectors.var(axis=0).sum()), _ROUNDING_TOLERANCE
    )
    max_projections = math.ceil(
        math.log(config.bucket_rows / n_vectors)
        / math.log(_RANDOM_COLLISION_PROBABILITY)
    )
    for projections in range(max_projections, 0, -1):
        family = replace(
            exact_family, tables=config.tables, projections=projections, width=width
        )
        if meets_recall(family, config.max_probes):
            min_probes = bisect_left(
                range(config.max_probes), True, 1, key=partial(meets_recall, family)
            )
            return replace(family, probes=min_probes)
    return exact_family


def _search_buckets(
    corpus: DataFrame,
    queries: DataFrame,
    family: HashFamily,
    cells: int,
    config: SearchConfig,
) -> DataFrame:
    """Return the nearest corpus vectors in the buckets that each query probes.

    Each table's buckets are hash-partitioned into `cells`, so that a query is shuffled once per
    cell rather than once per bucket.
    """
    combined = corpus.withColumn("is_probe", lit(False)).union(
        queries.withColumn("is_probe", lit(True))
    )
    schema = f"{combined.schema.toDDL().replace(' NOT NULL', '')}, group long, buckets array<long>"
    assigned = map_batches(
        combined, partial(_assign_to_cells, family, max(cells, 1)), schema
    )
    tiles = (
        assign_tiles(assigned, "id", lit(1), config.tile_rows)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    candidates = map_batches(
        tiles,
        partial(_rerank, family.dimensions, config.neighbours),
        "query_id long, vec_id long, score double",
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        candidates.select(
            "query_id", dense_rank().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= config.neighbours)
        .distinct()
    )


def _scale_vectors(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to doubles, scaling each by a power of two to avoid overflow when squared."""
    lengths = embeddings.value_lengths().to_numpy()
    vectors = np.zeros((len(embeddings), dimensions))
    vectors[np.arange(dimensions) < lengths[:, None]] = embeddings.flatten().to_numpy()
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize_vectors(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    vectors = _scale_vectors(embeddings, dimensions)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _assign_to_cells(
    family: HashFamily, cells: int, batches: Batches
) -> Iterator[tuple]:
    """Replicate each vector or query to every cell it hashes to, with its buckets in that cell."""
    for batch in batches:
        for run in iter_run_slices(batch["is_probe"].to_numpy(zero_copy_only=False)):
            is_query = batch["is_probe"][run.start].as_py()
            chunk_size = _QUERY_BATCH_SIZE if is_query else len(batch)
            for start in range(run.start, run.stop, chunk_size):
                chunk = batch[start : min(start + chunk_size, run.stop)]
                vectors = _normalize_vectors(chunk["embedding"], family.dimensions)
                for table in range(family.tables):
                    keys = (family.probe_sequence if is_query else family.buckets)(
                        vectors, table
                    )
                    row_idx = np.repeat(np.arange(len(chunk)), keys.size // len(chunk))
                    cell_ids = assign_shards(
                        mix64(keys.ravel().view(np.uint64)), cells
                    ).view(np.int64)
                    order = np.lexsort((cell_ids, row_idx))
                    starts = find_run_starts(row_idx[order], cell_ids[order])
                    buckets = pa.ListArray.from_arrays(
                        [*starts, keys.size], keys.ravel()[order]
                    )
                    replicated = chunk.take(row_idx[order][starts])
                    yield *replicated.columns, table * cells + cell_ids[order][
                        starts
                    ], buckets


def _rerank(dimensions: int, k: int, batches: Batches) -> Iterator[tuple]:
    """Yield each query's top `k` candidates per tile, ranked by exact cosine similarity."""
    for tile_batches in group_sorted_batches(batches, "tile"):
        tile = pa.concat_batches(list(tile_batches))
        ids = tile["id"].to_numpy()
        vectors = _scale_vectors(tile["embedding"], dimensions)
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        query_idx, corpus_idx = _select_top_candidates(
            tile, vectors / norms[:, None], k
        )
        # Rounding in matrix products depends on position. Recompute the scores so that identical
        # vectors score identically.
        scores = (vectors[query_idx] * vectors[corpus_idx]).sum(axis=1) / (
            norms[query_idx] * norms[corpus_idx]
        )
        order = np.lexsort((ids[corpus_idx], -scores, query_idx))
        starts = find_run_starts(query_idx[order])
        top_k = order[
            concat_ranges(starts, np.minimum(np.diff(starts, append=len(order)), k))
        ]
        yield ids[query_idx[top_k]], ids[corpus_idx[top_k]], scores[top_k]


def _select_top_candidates(
    tile: pa.RecordBatch, unit_vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return paired query and candidate indices for each query's top `k`, including ties."""
    ids = tile["id"].to_numpy()
    is_probe = tile["is_probe"].to_numpy(zero_copy_only=False)
    keys = tile["buckets"].flatten().to_numpy()
    order = np.argsort(keys)
    row_idx = np.repeat(
        np.arange(len(tile)), tile["buckets"].value_lengths().to_numpy()
    )[order]
    top_scores = np.full((len(tile), k), -2.0)
    candidates = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    for bucket in iter_run_slices(keys[order]):
        members = row_idx[bucket]
        corpus_rows = members[~is_probe[members]]
        query_rows = members[is_probe[members]]
        for start in range(
            0, len(query_rows) if len(corpus_rows) else 0, _QUERY_BATCH_SIZE
        ):
            query_batch = query_rows[start : start + _QUERY_BATCH_SIZE]
            scores = unit_vectors[query_batch] @ unit_vectors[corpus_rows].T
            scores[ids[query_batch, None] == ids[corpus_rows]] = -np.inf
            top_scores[query_batch] = np.partition(
                np.hstack([top_scores[query_batch], scores]), -k
            )[:, -k:]
            i, j = np.nonzero(
                scores >= top_scores[query_batch, :1] - _ROUNDING_TOLERANCE
            )
            candidates.append((query_batch[i], corpus_rows[j], scores[i, j]))
    query_idx, corpus_idx, scores = map(np.concatenate, zip(*candidates))
    in_top_k = scores >= top_scores[query_idx, 0] - _ROUNDING_TOLERANCE
    return query_idx[in_top_k], corpus_idx[in_top_k]
