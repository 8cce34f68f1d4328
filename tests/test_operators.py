"""Tests for generic operators against brute-force Python reference implementations."""

import random
import statistics

import pytest
from pyarrow import parquet
from pyspark.sql.functions import col, collect_list, desc, floor, lit, struct

from feederlake.operators.components import connected_components
from feederlake.operators.dedup import latest_per_key
from feederlake.operators.intervals import with_covering_count, with_next_end
from feederlake.operators.joins import semi_join, as_of_join, anti_join
from feederlake.operators.ordered import (
    SeriesSpec,
    compute_exact_medians,
    with_previous,
    with_preceding_sum,
)
from feederlake.operators.peers import compute_sigma_clipped_baselines, with_peer_zscore
from feederlake.operators.ranking import top_k
from tests.builders import at, collect_by_key, make_df


def random_skewed_key(rng):
    return rng.choice(["hot", "hot", None, f"cold{rng.randrange(40)}"])


def test_latest_per_key_treats_null_as_one_key(spark):
    schema = {"key": "string", "load": "int", "offset": "int"}
    df = make_df(
        spark,
        schema,
        [("a", 1, 9), ("a", 2, 1), ("a", 2, 1), (None, 1, 1), (None, 1, 2)],
    )
    latest_df = latest_per_key(df, ["key"], ["load", "offset"])
    assert collect_by_key(latest_df, "key", "load", "offset") == {
        "a": (2, 1),
        None: (1, 2),
    }


def test_lag_and_preceding_sum_match_reference(spark):
    rng = random.Random(1)
    rows = [
        (n, random_skewed_key(rng), rng.choice([None, n - 99, n])) for n in range(300)
    ]
    expected = {}
    for row_id, key, _ in rows:
        preceding = [value for _, other_key, value in rows[:row_id] if other_key == key]
        expected[row_id] = (
            (preceding[-1],) if preceding else None,
            sum(filter(None, preceding)),
        )

    series = SeriesSpec(["key"], ["number"], floor(col("number") / 7))
    unordered_rows = rng.sample(rows, len(rows))
    df = make_df(
        spark, {"number": "int", "key": "string", "value": "int"}, unordered_rows
    )
    result_df = with_previous(df, "last", struct("value"), series)
    result_df = with_preceding_sum(result_df, "total", col("value"), series)
    assert collect_by_key(result_df, "number", "last", "total") == expected


def test_skewed_series_is_distributed_across_tasks(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(8000).withColumn("key", floor(col("id") / 9000))
    series = SeriesSpec(["key"], ["id"], floor(col("id") / 100))
    totals_df = with_preceding_sum(df, "before", lit(1), series)
    assert totals_df.filter("before = id").count() == 8000
    rows_per_task = [
        parquet.read_metadata(path).num_rows for path in totals_df.inputFiles()
    ]
    assert sum(rows_per_task) == 8000 and max(rows_per_task) < 2500


def test_medians_are_exact(spark):
    rng = random.Random(5)
    rows = [
        (
            random_skewed_key(rng),
            rng.choice([None, 3.0, rng.uniform(0, 9), rng.uniform(0, 9)]),
        )
        for _ in range(900)
    ]
    groups = {
        key: [x for other_key, x in rows if other_key == key and x is not None]
        for key, _ in rows
    }
    medians_df = compute_exact_medians(
        make_df(spark, {"key": "string", "x": "double"}, rows),
        "x",
        ["key"],
        stretches=8,
    )
    assert collect_by_key(medians_df, "key", "median") == {
        key: statistics.median(values) for key, values in groups.items() if values
    }


def test_next_end_matches_range_join(spark):
    rng = random.Random(2)
    rows = [
        (
            row_id,
            random_skewed_key(rng),
            rng.choice("SSEX"),
            rng.choice([None, *range(60)]),
        )
        for row_id in range(400)
    ]
    expected = {}
    for row_id, key, kind, second in rows:
        is_valid_start = kind == "S" and key is not None and second is not None
        ends = [
            (s, n)
            for n, k, t, s in rows
            if is_valid_start and (k, t) == (key, "E") and s is not None
        ]
        ends_in_range = [end for end in ends if 0 <= end[0] - second <= 2]
        expected[row_id] = min(ends_in_range)[1] if ends_in_range else None

    schema = {"number": "int", "key": "string", "kind": "string", "time": "timestamp"}
    timestamped_rows = [
        (*row[:3], None if row[3] is None else at(seconds=row[3])) for row in rows
    ]
    paired_df = with_next_end(
        make_df(spark, schema, timestamped_rows),
        "end",
        key="key",
        row_id="number",
        time="time",
        is_start=col("kind") == "S",
        is_end=col("kind") == "E",
        max_seconds=2,
    )
    assert collect_by_key(paired_df, "number", "end.number") == expected


def test_covering_count_matches_range_join(spark):
    rng = random.Random(3)
    positions = [None, *range(20)]
    points = [
        (row_id, random_skewed_key(rng), rng.choice(positions)) for row_id in range(200)
    ]
    intervals = [
        (random_skewed_key(rng), rng.choice(positions), rng.choice(positions))
        for _ in range(200)
    ]
    non_null_intervals = [interval for interval in intervals if None not in interval]
    expected = {
        row_id: sum(
            x is not None and k == key and low <= x <= high
            for k, low, high in non_null_intervals
        )
        for row_id, key, x in points
    }
    counts_df = with_covering_count(
        make_df(spark, {"number": "int", "key": "string", "x": "int"}, points),
        make_df(spark, {"key": "string", "low": "int", "high": "int"}, intervals),
        "covering",
        key="key",
        stretch=3,
        at=col("x"),
        start=col("low"),
        end=col("high"),
    )
    assert collect_by_key(counts_df, "number", "covering") == expected


def test_peer_zscore(spark):
    groups = {None: [1.0, 2.0, 3.0, None], "alone": [5.0], "equal": [0.1] * 30}
    rows = [
        (f"{group}{i}", group, x)
        for group, values in groups.items()
        for i, x in enumerate(values)
    ]
    df = make_df(spark, {"id": "string", "peers": "string", "x": "double"}, rows)
    scores = collect_by_key(with_peer_zscore(df, "x", ["peers"]), "id", "z_score")
    assert [scores.pop(f"None{index}") for index in range(4)] == [1.0, 0.0, 1.0, None]
    assert list(scores.values()) == [0.0] * 31


def reference_sigma_clip(values, max_passes):
    size, passes = len(values), 0
    while passes < max_passes and len(values) > 1:
        mean, stddev = statistics.mean(values), statistics.stdev(values)
        inliers = [value for value in values if abs(value - mean) <= 3 * stddev]
        if len(inliers) == len(values):
            break
        values, passes = inliers, passes + 1
    stddev = statistics.stdev(values) if len(values) > 1 else None
    return size, len(values), passes, statistics.mean(values), stddev


def test_sigma_clipping_stops_at_convergence_or_max_passes(spark):
    inliers = [1.0, 2.0, 3.0] * 10
    groups = {
        "calm": inliers,
        None: [*inliers, 50.0, -9000.0],
        "endless": [*inliers, *(100.0**power for power in range(1, 7))],
        "flat": [4.0] * 20 + [90.0],
        "alone": [7.0],
    }
    rows = [(group, x) for group, values in groups.items() for x in values] + [
        ("unknown", None)
    ]
    df = make_df(spark, {"peers": "string", "x": "double"}, rows)
    baselines_df = compute_sigma_clipped_baselines(df, "x", ["peers"], max_passes=3)
    actual = collect_by_key(
        baselines_df, "peers", "size", "kept", "passes", "mean", "stddev"
    )
    assert actual == {
        group: pytest.approx(reference_sigma_clip(values, 3))
        for group, values in groups.items()
    }


@pytest.mark.parametrize("task_edges", [30, 1000])
def test_connected_components_handles_long_chains_across_tiles(spark, task_edges):
    rng = random.Random(4)
    chains = [
        [f"{prefix}{i:03d}" for i in range(size)]
        for prefix, size in zip("abc", (150, 2, 30))
    ]
    edges = [
        (src, dst, rng.randrange(9))
        for chain in chains
        for src, dst in zip(chain, chain[1:])
    ]
    edges_df = make_df(spark, {"src": "string", "dst": "string", "tile": "int"}, edges)
    by_component = connected_components(edges_df, ["tile"], task_edges).groupBy(
        "component"
    )
    assert (
        sorted(
            sorted(row[1]) for row in by_component.agg(collect_list("node")).collect()
        )
        == chains
    )


def test_semi_and_anti_joins_are_null_safe(spark):
    df = make_df(spark, {"key": "string"}, [("a",), ("",), (None,)])
    keys_df = make_df(spark, {"key": "string"}, [(None,), (None,), ("a",)])
    assert {row.key for row in semi_join(df, keys_df, ["key"]).collect()} == {"a", None}
    assert [row.key for row in anti_join(df, keys_df, ["key"]).collect()] == [""]


def test_as_of_join_matches_latest_effective_record(spark):
    schema = {"kind": "string", "since": "int", "price": "int"}
    schedule_df = make_df(spark, schema, [("a", 10, 1), ("a", 20, 2)])
    rows = [
        ("a", 9),
        ("a", 10),
        ("a", 19),
        ("a", 20),
        ("a", None),
        ("b", 15),
        (None, 16),
    ]
    df = make_df(spark, {"kind": "string", "day": "int"}, rows)
    prices = collect_by_key(
        as_of_join(df, schedule_df, "kind", col("day"), "since"), "day", "price"
    )
    assert prices == {9: None, 10: 1, 19: 1, 20: 2, None: None, 15: None, 16: None}


def test_top_k_assigns_consecutive_ranks_to_ties(spark):
    df = make_df(spark, {"x": "int"}, [(1,), (None,), (5,), (5,)])
    assert top_k(df, [desc("x")], 3).collect() == [(1, 5), (2, 5), (3, 1)]
