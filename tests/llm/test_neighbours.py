"""Test approximate nearest neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from feederlake.llm.neighbours import SearchConfig, find_nearest_neighbours
from feederlake.llm.stable_hashing import HashFamily


def table(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).selectExpr("*", "'x' AS id", "1 AS score")


def cosine_similarity(left, right):
    return sum(a * b for a, b in zip(left, right)) / (
        math.hypot(*left) * math.hypot(*right)
    )


@pytest.mark.parametrize("spread", [0.15, 30], ids=["clustered", "unstructured"])
def test_recall_is_high_and_scores_are_exact(spark, spread):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 24))[
        rng.integers(40, size=3000)
    ] + spread * rng.normal(size=(3000, 24))
    vectors_df = table(spark, list(enumerate(points.tolist())))
    config = SearchConfig(sample_queries=100, tile_rows=500)
    actual = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 5 = 0"), config
    ).collect()

    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    scores = unit_vectors @ unit_vectors.T - 9 * np.eye(3000)
    expected = {
        (query, row)
        for query in range(0, 3000, 5)
        for row in np.argsort(-scores[query])[:5]
    }
    assert [(row.query_id, row.rank) for row in actual] == [
        (q, r) for q in range(0, 3000, 5) for r in range(1, 6)
    ]
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.9 * len(
        expected
    )
    assert all(
        row.score == pytest.approx(scores[row.query_id, row.vec_id], abs=1e-12)
        for row in actual
    )


def test_ties_between_identical_vectors_are_broken_by_smallest_id(spark):
    points = np.random.default_rng(1).normal(size=(900, 8))
    points[::3] = points[0]
    vectors_df = table(spark, list(enumerate(points.tolist())))
    queries_df = vectors_df.filter("vec_id IN (3, 600)")
    actual = find_nearest_neighbours(
        vectors_df, queries_df, SearchConfig(tile_rows=100)
    ).collect()
    assert [row.vec_id for row in actual] == [0, 6, 9, 12, 15, 0, 3, 6, 9, 12]


def test_skips_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid_vectors = {0: [1.0, 2.0], 1: [1e300, 1e300], 2: [-3.0], 3: [2.0, 4.0]}
    invalid_rows = [
        (4, None),
        (5, []),
        (6, [0.0, -0.0]),
        (7, [1.0, None]),
        (8, [math.nan, 1.0]),
        (9, [-math.inf, 1.0]),
    ]
    vectors_df = table(
        spark,
        [
            *valid_vectors.items(),
            (3, valid_vectors[3]),
            (None, [1.0, 2.0]),
            *invalid_rows,
        ],
    )
    actual = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id > 3")
    ).collect()
    assert list(map(tuple, actual)) == [
        (
            0,
            rank,
            vec_id,
            pytest.approx(cosine_similarity(valid_vectors[0], valid_vectors[vec_id])),
        )
        for rank, vec_id in enumerate([3, 1, 2], 1)
    ]


def test_probes_start_at_query_bucket_are_unique_and_decrease_in_hit_rate():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(4000, 16))
    family = HashFamily(16, projections=6, width=12, probes=60)
    probes = family.probe_sequence(points, 0)
    assert np.array_equal(probes[:, 0], family.buckets(points, 0))
    assert (np.diff(np.sort(probes)) != 0).all()
    nearby_points = points + 0.7 * rng.normal(size=points.shape)
    hits = (probes == family.buckets(nearby_points, 0)[:, None]).sum(axis=0)
    assert hits[0] > hits[1:4].mean() > hits[4:15].mean() > hits[15:].mean()
