"""Shuffle small per-word integer records by packing many of them into each Spark row.

With one row per n-gram, the shuffle would be many times larger than the text. Instead, each task
packs records for the same partition into one compressed binary value (a packet).
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from feederlake.llm.arrays import (
    iter_block_slices,
    group_sorted_batches,
    objects,
    find_run_starts,
    iter_run_slices,
)
from feederlake.llm.runtime import Batches, map_batches

type Columns = list[np.ndarray]

PACKETS_SCHEMA = "target int, packet binary"
FAN_OUT = 512


@dataclass(frozen=True)
class ShardRouter:
    """Routes rows of unsigned integers to `shards` partitions using the `shard` function.

    Each task writes to at most `fan_out` targets to keep packets large. With more shards than that,
    each target covers a range of shards, and additional shuffles repack into narrower ranges.
    """

    shards: int
    shard: Callable[[Columns], np.ndarray]
    fan_out: int = FAN_OUT

    def pack(self, columns: Columns) -> tuple[list[int], list[bytes]]:
        """Serialize rows into `PACKETS_SCHEMA` columns for the first shuffle."""
        return self._pack(columns, self._spans()[0])

    def relay(self, packets: DataFrame) -> DataFrame:
        """Shuffle and repack until each packet's `target` is a single shard."""
        for span in self._spans()[1:]:
            salt = pmod(xxhash64("packet"), lit(span * self.fan_out))
            partitioned = packets.repartition(
                self.shards, "target", salt
            ).sortWithinPartitions("target")
            packets = map_batches(
                partitioned, partial(self._repack, span), PACKETS_SCHEMA
            )
        return packets

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Repartition packets by shard, adding a null packet to each so no partition is empty."""
        shard_ids = packets.sparkSession.range(self.shards, numPartitions=1)
        placeholders = shard_ids.select(col("id").cast("int"), lit(None).cast("binary"))
        return (
            self.relay(packets)
            .union(placeholders)
            .repartitionById(self.shards, col("target"))
        )

    def _spans(self) -> list[int]:
        """Return the number of shards per target at each shuffle stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.shards:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _repack(self, span: int, batches: Batches) -> Iterator[tuple]:
        for group in group_sorted_batches(batches, "target"):
            for batch in group:
                for block_slice in iter_block_slices(batch["packet"]):
                    yield self._pack(
                        unpack(objects(batch["packet"][block_slice])), span
                    )

    def _pack(self, columns: Columns, span: int) -> tuple[list[int], list[bytes]]:
        """Build one packet per target, compressing by byte plane and omitting leading zero bytes.

        The first column is delta-encoded, which gives small values if the rows are sorted by it.
        """
        targets = self.shard(columns) // np.uint64(span)
        # Downcast to the narrowest dtype that fits every target to speed up the sort.
        targets = targets.astype(np.min_scalar_type(targets.max(initial=0)))
        order = np.argsort(targets, kind="stable")
        targets = targets[order]
        widths = [
            max(1, (int(column.max(initial=0)).bit_length() + 7) // 8)
            for column in columns
        ]
        first_column, *other_columns = (column[order] for column in columns)
        deltas = first_column - np.roll(first_column, 1)
        starts = find_run_starts(targets)
        deltas[starts] = first_column[starts]
        planes = []
        for column, width in zip([deltas, *other_columns], widths):
            column_bytes = column.view(np.uint8).reshape(-1, column.itemsize)
            planes.extend(np.ascontiguousarray(column_bytes[:, :width].T))

        compressor = zstandard.ZstdCompressor(level=1)
        target_ids, packets = [], []
        for run in iter_run_slices(targets):
            stream = compressor.compressobj(size=len(planes) * (run.stop - run.start))
            chunks = [bytes([len(widths), *widths])]
            for plane in planes:
                chunks += stream.compress(plane[run]), stream.flush(
                    zstandard.COMPRESSOBJ_FLUSH_BLOCK
                )
            target_ids.append(int(targets[run.start]))
            packets.append(b"".join([*chunks, stream.flush()]))
        return target_ids, packets


def unpack(packets: Iterable[bytes]) -> Columns:
    """Decode and concatenate packets into columns, each using the narrowest dtype that fits."""
    decompressor = zstandard.ZstdDecompressor()
    decoded = []
    for packet in packets:
        widths = packet[1 : 1 + packet[0]]
        payload = packet[1 + packet[0] :]
        planes = iter(
            np.frombuffer(decompressor.decompress(payload), np.uint8).reshape(
                sum(widths), -1
            )
        )
        columns = []
        for width in widths:
            itemsize = 1 << (width - 1).bit_length()
            column_planes = [next(planes) for _ in range(width)]
            column_planes += [np.zeros_like(column_planes[0])] * (itemsize - width)
            columns.append(
                np.stack(column_planes, axis=1).view(f"<u{itemsize}").ravel()
            )
        columns[0] = np.cumsum(columns[0], dtype=columns[0].dtype) & (
            256 ** widths[0] - 1
        )
        decoded.append(columns)
    return [np.concatenate(column) for column in zip(*decoded)]


def receive_shard(batches: Batches, n_columns: int) -> Iterator[tuple[int, Columns]]:
    """Yield this partition's shard id and its decoded rows as `n_columns` arrays."""
    for group in group_sorted_batches(batches, "target"):
        shard_batches = list(group)
        packets = (
            packet
            for batch in shard_batches
            for packet in objects(batch["packet"].drop_null())
        )
        yield shard_batches[0]["target"][0].as_py(), unpack(packets) or [
            np.zeros(0, np.uint8)
        ] * n_columns
