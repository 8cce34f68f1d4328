"""Near-duplicate detection using weighted MinHash LSH over TF-IDF word shingles.

Two documents share an edge if their weighted Jaccard similarity meets the threshold. Each cluster
is a connected component of the resulting graph.

1. Compute the document frequency of every shingle in the corpus.
2. Prune documents with too much weight in unique shingles to match any other document.
3. Compute MinHash signatures and LSH band keys for each remaining distinct text.
4. Verify every member of an LSH bucket against its pivot, the member with the highest fraction of
   shared weight. This resolves a group of duplicates in linear time.
5. If a bucket still spans several clusters, verify the members outside its largest cluster against
   all other members, in tiles. This covers every candidate without materializing the pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    length,
    lit,
    pmod,
    row_number,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from feederlake.llm.arrays import (
    ODD_MULTIPLIER,
    Words,
    flatten,
    group_sorted_batches,
    concat_ranges,
    mix64,
    objects,
    find_run_starts,
    assign_shards,
)
from feederlake.llm.expressions import row_key, text, text_bytes
from feederlake.llm.packets import PACKETS_SCHEMA, ShardRouter, receive_shard, unpack
from feederlake.llm.partitioning import assign_tiles
from feederlake.llm.runtime import (
    Batches,
    compute_corpus_size,
    map_batches,
    stored,
    estimate_task_count,
)
from feederlake.llm.weighted_sampling import band_keys, draw_samples
from feederlake.operators.components import connected_components

_VECTORS_SCHEMA = "node string, shingles binary, weights binary, total double, shared double, buckets array<long>"
_ROUNDING_TOLERANCE = 1e-6
# Fixed per-document overhead when sizing tiles, measured in shingles.
_ROW_LOAD = 1000


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity and partitioning settings for near-duplicate detection.

    `block_bytes` and `tile_shingles` only control task size and do not affect the results. With
    the default bands, a pair with similarity 0.8 shares a bucket with probability 0.99994.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_samples: int = 6
    block_bytes: int = 6 << 20
    tile_shingles: int = 500_000


def cluster_near_duplicates(
    documents: DataFrame, near: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return each input row's `doc_id`, with the smallest id in its cluster as `class_id`.

    Text is split on whitespace and ASCII letters are lowercased. A shingle's weight is its count
    in the document times 1 + log(N / df) / log(N). This IDF factor stays between 1 and 2, so a very
    large cluster is still detected even though its shingles have a high document frequency.

    A text shorter than a shingle counts as one shingle, so null, empty and blank texts form one
    cluster. Repeated rows are duplicates. Rows with a null id are clustered but never supply the
    cluster id, and rows that share an id are clustered by their own texts. Other columns are
    ignored. Empty input produces empty output.
    """
    return _find_representatives(documents, near).select(
        "doc_id", col("leader.doc_id").alias("class_id")
    )


def drop_near_duplicates(
    documents: DataFrame, near: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, as is. See `cluster_near_duplicates`."""
    representative_keys = stored(
        _find_representatives(documents, near)
        .filter("row = leader.row")
        .select("row")
        .distinct()
    )
    return (
        documents.select(row_key().alias("row"), struct("*").alias("document"))
        .withColumn(
            "repeat", row_number().over(Window.partitionBy("row").orderBy("row"))
        )
        .filter("repeat = 1")
        .join(representative_keys, "row", "left_semi")
        .select("document.*")
    )


def _node_id() -> Column:
    """Hash the text into a graph node id, so that exact duplicates share a node."""
    return substring(sha2(text(), 256), 1, 32).alias("node")


def _find_representatives(documents: DataFrame, near: NearDuplicateConfig) -> DataFrame:
    """Return each document's `doc_id` and `row` key, and its cluster representative as `leader`."""
    vectors = stored(_build_weighted_vectors(documents, near))
    members = documents.select(
        "doc_id", row_key().alias("row"), _node_id().alias("label")
    )
    labelled = stored(_relabel(members, _find_components(vectors, near)))
    sort_key = struct(isnull("doc_id"), "doc_id", "row")
    representatives = labelled.groupBy("label").agg(F.min(sort_key).alias("leader"))
    # Materialize first: Spark only splits a skewed join key (here, a very large cluster) if the
    # other side is not aggregated in the same stage.
    return labelled.join(stored(representatives), "label")


@dataclass(frozen=True)
class _Shingles:
    """Sparse matrix with a `count` per `document` and `shingle`, an index into `distinct` hashes."""

    distinct: np.ndarray
    document: np.ndarray
    shingle: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "_Shingles":
        words = Words.of(texts, fold_case=True)
        word_hashes, starts = words.spaced(words.hashes(), gap=shingle_size, filler=0)
        hashes = np.zeros(len(word_hashes) - shingle_size + 1, np.uint64)
        for offset in range(shingle_size):
            hashes += word_hashes[offset : offset + len(hashes)]
            hashes *= ODD_MULTIPLIER
        sizes = np.maximum(words.counts - shingle_size + 1, 1)
        distinct, entries = np.unique(
            mix64(hashes[concat_ranges(starts, sizes)]), return_inverse=True
        )
        entries |= np.repeat(np.arange(len(texts)) << 32, sizes)
        entries, count = np.unique(entries, return_counts=True)
        return cls(
            distinct, (entries >> 32).astype(np.int32), entries.astype(np.int32), count
        )


def _build_weighted_vectors(
    documents: DataFrame, near: NearDuplicateConfig
) -> DataFrame:
    """Compute shared shingles, weights and LSH buckets for each text that may have a match.

    Documents are hash-partitioned into blocks. Each block emits one partial count per shingle and
    receives the global document frequency of those that occur in more than one document.
    """
    n_documents, corpus_bytes = compute_corpus_size(documents)
    n_tasks = estimate_task_count(
        documents.sparkSession, corpus_bytes, near.block_bytes
    )
    shingle_router = ShardRouter(
        n_tasks, lambda columns: assign_shards(columns[0], n_tasks)
    )
    block_router = ShardRouter(n_tasks, lambda columns: columns[2])
    block_id = (
        pmod(xxhash64("doc_id", text()), lit(n_tasks)).cast("int").alias("target")
    )
    texts = documents.select(block_id, _node_id(), text_bytes().alias("text"))

    def emit_partial_counts(batches: Batches) -> Iterator[tuple]:
        for block_batches in group_sorted_batches(batches, "target"):
            rows = pa.concat_batches(list(block_batches))
            shingles = _Shingles.of(rows["text"], near.shingle_words)
            block_ids = np.full(
                len(shingles.distinct), rows["target"][0].as_py(), np.uint32
            )
            yield shingle_router.pack(
                [shingles.distinct, np.bincount(shingles.shingle), block_ids]
            )

    def merge_partial_counts(batches: Batches) -> Iterator[tuple]:
        for _, (hashes, counts, block_ids) in receive_shard(batches, 3):
            _, inverse = np.unique(hashes, return_inverse=True)
            doc_freqs = np.bincount(inverse, counts).astype(np.uint64)[inverse]
            is_shared = doc_freqs > 1
            yield block_router.pack(
                [hashes[is_shared], doc_freqs[is_shared], block_ids[is_shared]]
            )

    partitioned = texts.drop("node").repartitionById(n_tasks, col("target"))
    partial_counts = shingle_router.deliver(
        map_batches(partitioned, emit_partial_counts, PACKETS_SCHEMA)
    )
    global_counts = stored(
        block_router.relay(
            map_batches(partial_counts, merge_partial_counts, PACKETS_SCHEMA)
        )
    )
    combined = texts.unionByName(
        global_counts, allowMissingColumns=True
    ).repartitionById(n_tasks, col("target"))
    return map_batches(
        combined, partial(_vectorize_block, near, n_documents), _VECTORS_SCHEMA
    ).dropDuplicates(["node"])


def _vectorize_block(
    near: NearDuplicateConfig, n_documents: int, batches: Batches
) -> Iterator[tuple]:
    """Yield `_VECTORS_SCHEMA` columns from one block's texts and global document frequencies."""
    for block_batches in group_sorted_batches(batches, "target"):
        rows = pa.concat_batches(list(block_batches))
        packets = objects(rows["packet"].drop_null())
        if not packets:
            return
        rows = rows.filter(pc.is_valid(rows["text"]))
        shingles = _Shingles.of(rows["text"], near.shingle_words)
        shared_hashes, shared_freqs, _ = unpack(packets)
        doc_freqs = np.ones(len(shingles.distinct))
        doc_freqs[np.searchsorted(shingles.distinct, shared_hashes)] = shared_freqs
        idf = 2 - np.log(doc_freqs) / np.log(n_documents)
        weights = (shingles.count * idf[shingles.shingle]).astype(np.float32)
        is_shared = (doc_freqs > 1)[shingles.shingle]

        totals = np.bincount(shingles.document, weights)
        shared_ratios = np.bincount(shingles.document, weights * is_shared) / totals
        offsets = [*find_run_starts(shingles.document), len(weights)]
        nodes = objects(rows["node"])
        candidates = {
            nodes[i]: i
            for i in np.flatnonzero(
                shared_ratios >= near.threshold - _ROUNDING_TOLERANCE
            )
        }
        vectors = []
        for node, idx in candidates.items():
            doc_slice = slice(offsets[idx], offsets[idx + 1])
            doc_hashes = shingles.distinct[shingles.shingle[doc_slice]]
            shared_mask = is_shared[doc_slice]
            signature = draw_samples(
                doc_hashes, weights[doc_slice], near.bands * near.band_samples
            )
            serialized = (
                doc_hashes[shared_mask].tobytes(),
                weights[doc_slice][shared_mask].tobytes(),
            )
            vectors.append(
                (
                    node,
                    *serialized,
                    totals[idx],
                    shared_ratios[idx],
                    band_keys(signature, near.bands),
                )
            )
        if vectors:
            yield tuple(zip(*vectors))


def _find_components(vectors: DataFrame, near: NearDuplicateConfig) -> DataFrame:
    """Return the connected `component` of each `node` that has at least one edge."""

    def verify_and_cluster(candidates: DataFrame) -> DataFrame:
        tiles = assign_tiles(candidates, "node", col("size"), near.tile_shingles)
        tile_vectors = tiles.join(
            vectors.select("node", "shingles", "weights", "total"), "node"
        )
        partitioned = tile_vectors.repartition("tile").sortWithinPartitions("tile")
        edges = map_batches(
            partitioned,
            partial(_verify_candidate_pairs, near.threshold),
            "src string, dst string",
        )
        return connected_components(stored(edges), ["src"])

    entries = vectors.select(
        "node",
        "shared",
        (length("shingles") / 8 + _ROW_LOAD).alias("size"),
        explode("buckets").alias("bucket"),
    )
    buckets = entries.groupBy("bucket").agg(
        F.max(struct("shared", "node"))["node"].alias("pivot"),
        bit_xor(xxhash64("node")).alias("group"),
        F.count("*").alias("members"),
    )
    # Buckets from different bands often have identical members, so deduplicate them by `group`.
    unique_buckets = buckets.filter("members > 1").dropDuplicates(["group"])
    members = stored(
        entries.join(unique_buckets, "bucket").select("group", "pivot", "node", "size")
    )
    members = members.withColumn("label", col("node"))

    pivot_groups = members.withColumns(
        {"group": xxhash64("pivot"), "is_probe": expr("node = pivot")}
    )
    first_pass = verify_and_cluster(pivot_groups.drop("pivot").distinct())

    members = _relabel(members.drop("pivot"), first_pass)
    unresolved_groups = stored(
        members.groupBy("group", "label")
        .count()
        .groupBy("group")
        .agg(
            F.max(struct("count", "label"))["label"].alias("largest"),
            F.count("*").alias("classes"),
        )
        .filter("classes > 1")
    )
    if unresolved_groups.isEmpty():
        return first_pass
    unresolved_members = stored(members.join(unresolved_groups, "group"))
    probe_flags = when(expr("label = largest"), lit([False])).otherwise(
        lit([False, True])
    )
    second_pass = verify_and_cluster(
        unresolved_members.select(
            *members.columns, explode(probe_flags).alias("is_probe")
        )
    )
    relabelled = _relabel(
        first_pass.withColumnRenamed("component", "label"), second_pass
    )
    return (
        relabelled.selectExpr("node", "label AS component")
        .unionByName(second_pass)
        .distinct()
    )


def _relabel(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each `label` with its component, leaving unmatched labels unchanged."""
    joined = df.join(components.withColumnRenamed("node", "label"), "label", "left")
    return joined.withColumn("label", coalesce("component", "label")).drop("component")


def _verify_candidate_pairs(threshold: float, batches: Batches) -> Iterator[tuple]:
    """Yield the edges of a spanning forest that connects near-duplicate labels in each tile."""
    for tile_batches in group_sorted_batches(batches, "tile"):
        tile = pa.concat_batches(list(tile_batches))
        shingle_bytes, offsets = flatten(tile["shingles"])
        offsets = offsets // 8
        distinct, shingles = np.unique(
            shingle_bytes.view(np.uint64), return_inverse=True
        )
        weights = flatten(tile["weights"])[0].view(np.float32)
        totals = tile["total"].to_numpy()
        shared_totals = np.add.reduceat(weights, offsets[:-1], dtype=np.float64)
        labels, label_ids = np.unique(objects(tile["label"]), return_inverse=True)
        is_probe = tile["is_probe"].to_numpy(zero_copy_only=False)

        edges = []
        for probe in np.flatnonzero(is_probe):
            min_overlap = (totals + totals[probe]) * (
                threshold / (1 + threshold) - _ROUNDING_TOLERANCE
            )
            is_candidate = (
                ~is_probe
                & (label_ids != label_ids[probe])
                & (np.minimum(shared_totals, shared_totals[probe]) >= min_overlap)
            )
            if not is_candidate.any():
                continue
            probe_slice = slice(offsets[probe], offsets[probe + 1])
            probe_vector = np.zeros(len(distinct), np.float32)
            probe_vector[shingles[probe_slice]] = weights[probe_slice]
            overlap = np.add.reduceat(
                np.minimum(probe_vector[shingles], weights),
                offsets[:-1],
                dtype=np.float64,
            )
            matched_ids = np.unique(label_ids[is_candidate & (overlap >= min_overlap)])
            edges += [
                (labels[label_ids[probe]], label) for label in labels[matched_ids]
            ]
            label_ids[np.isin(label_ids, matched_ids)] = label_ids[probe]
        if edges:
            yield tuple(zip(*edges))
