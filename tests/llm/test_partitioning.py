"""Test shard routing, range partitioning and the splitting of skewed groups across tasks."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from feederlake.llm.packets import PACKETS_SCHEMA, ShardRouter, receive_shard, unpack
from feederlake.llm.partitioning import (
    compute_id_bounds,
    range_partition_id,
    assign_tiles,
)
from feederlake.llm.runtime import map_batches


@pytest.mark.parametrize("fan_out", [512, 3])
def test_routes_rows_to_correct_shard_with_single_or_multiple_shuffles(spark, fan_out):
    router = ShardRouter(11, lambda columns: columns[0] % 10, fan_out)

    def send(batches):
        for batch in batches:
            numbers = batch["id"].to_numpy().astype(np.uint64)
            yield router.pack([numbers, numbers**5])

    def receive(batches):
        for shard, (numbers, powers) in receive_shard(batches, 2):
            yield [shard] * len(numbers), numbers.tolist(), powers.tolist()

    packets_df = router.deliver(
        map_batches(spark.range(3000, numPartitions=3), send, PACKETS_SCHEMA)
    )
    actual = map_batches(
        packets_df, receive, "shard int, number long, power long"
    ).collect()
    assert sorted(map(tuple, actual)) == sorted((n % 10, n, n**5) for n in range(3000))


@pytest.mark.parametrize("shards", [256, 257, 65_536, 65_537, 200_000, 2**31 - 1])
def test_packet_targets_are_correct_in_every_shuffle_for_any_shard_count(shards):
    router = ShardRouter(shards, lambda columns: columns[0])
    shard_ids = sorted(
        {shard % shards for shard in (0, 7, 255, 256, 65_535, 65_536, 65_543, -1)}
    )
    columns = [np.array(shard_ids[::-1], np.uint64)]
    for span in router._spans():
        targets, packets = router._pack(columns, span)
        actual = [
            (n, target)
            for target, packet in zip(targets, packets)
            for n in unpack([packet])[0]
        ]
        assert sorted(actual) == [(shard, shard // span) for shard in shard_ids]
        columns = unpack(packets)


def test_range_partitions_are_balanced_for_skewed_ids(spark):
    ids_df = spark.range(6000).selectExpr(
        "IF(id < 4000, id, id * id * id * id) AS doc_id"
    )
    assignments = ids_df.select(
        "doc_id", range_partition_id(col("doc_id"), compute_id_bounds(ids_df, 500))
    ).collect()
    partition_ids = [partition_id for _, partition_id in sorted(assignments)]
    assert (
        partition_ids == sorted(partition_ids)
        and max(Counter(partition_ids).values()) < 1000
    )


def test_tiles_are_bounded_and_cover_each_probe_row_pair_in_a_group_once(spark):
    df = spark.range(400).selectExpr(
        "id", "IF(id < 390, 0, id % 2 + 1) AS group", "id % 4 = 0 AS is_probe"
    )
    tiles = defaultdict(lambda: ([], []))
    for row in assign_tiles(df, "id", lit(1), capacity=40).collect():
        tiles[row.tile][row.is_probe].append(row.id)
    all_rows = df.collect()
    expected_pairs = [
        (a.id, b.id)
        for a, b in product(all_rows, all_rows)
        if a.group == b.group and b.is_probe > a.is_probe
    ]
    assert (
        sorted(pair for sides in tiles.values() for pair in product(*sides))
        == expected_pairs
    )
    assert max(len(side) for sides in tiles.values() for side in sides) < 60


def test_tiling_uses_skew_join_for_hot_key(spark, settings, capsys):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id DIV 6) AS group", "id % 2 = 0 AS is_probe"
    )
    tiles_df = assign_tiles(df, "id", lit(1), 2000)
    tiles_df.collect()
    tiles_df.explain()
    assert "skew=true" in capsys.readouterr().out
