"""Test near-duplicate clustering against brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from feederlake.llm.minhash_dedup import (
    NearDuplicateConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from feederlake.llm.weighted_sampling import draw_samples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
)


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(["x", "y", f"z{seed}"])
    return " ".join(words)


def brute_force_deduplicate(rows):
    doc_words = [(text or "").encode().lower().split() for _, text in rows]
    shingle_counts = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in doc_words
    ]
    doc_freq = Counter(shingle for counts in shingle_counts for shingle in counts)
    weights = [
        {s: n * (2 - math.log(doc_freq[s], len(rows))) for s, n in counts.items()}
        for counts in shingle_counts
    ]
    totals, clusters = [sum(doc_weights.values()) for doc_weights in weights], list(
        range(len(rows))
    )
    for i, j in combinations(range(len(rows)), 2):
        overlap = sum(
            min(weights[i][s], weights[j][s])
            for s in weights[i].keys() & weights[j].keys()
        )
        if overlap / (totals[i] + totals[j] - overlap) >= 0.8:
            clusters = [
                clusters[i] if label == clusters[j] else label for label in clusters
            ]
    for (doc_id, _), cluster in zip(rows, clusters):
        member_ids = [
            other_id
            for (other_id, _), label in zip(rows, clusters)
            if label == cluster and other_id is not None
        ]
        yield doc_id, min(member_ids, default=None)


def test_sample_collision_rate_approximates_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    elements = rng.integers(2**63, size=700).astype(np.uint64)
    weights_a, weights_b = rng.uniform(1, 9, (2, 700)).astype(np.float32)
    collision_rate = np.mean(
        draw_samples(elements, weights_a, 2000)
        == draw_samples(elements[:600], weights_b[:600], 2000)
    )
    weights_b[600:] = 0
    assert collision_rate == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.04,
    )


@pytest.mark.parametrize(
    "near",
    [
        NearDuplicateConfig(),
        NearDuplicateConfig(tile_shingles=1500, block_bytes=40_000),
    ],
)
def test_clusters_match_brute_force_connected_components(spark, near):
    base_text = generate_text("crowd", 150)
    edit_chain = [generate_text("chain", 200)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 3))
    texts = (
        [apply_random_edits(base_text, n, n % 6) for n in range(90)]
        + edit_chain
        + [generate_text(n, 100) for n in range(30)]
    )
    texts += [apply_random_edits(base_text, 7, 6)] * 5 + [
        "Two Words",
        "two\nwords",
        "two words more",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    expected = to_sorted_tuples(brute_force_deduplicate(rows))
    assert (
        to_sorted_tuples(
            cluster_near_duplicates(make_documents_df(spark, rows), near).collect()
        )
        == expected
    )
    assert (102, 90) in expected and (901, 900) in expected


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    base_text = generate_text(1, 300)
    other_text = generate_text(2, 300)
    docs_df = make_documents_df(
        spark,
        [
            (5, base_text),
            (3, apply_random_edits(base_text, 0, 2)),
            (None, base_text),
            (7, other_text),
            (7, other_text),
            (8, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert to_sorted_tuples(deduplicated_df.collect()) == to_sorted_tuples(
        docs_df.filter("doc_id IN (3, 7, 8)").distinct().collect()
    )
