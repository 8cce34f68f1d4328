"""Read-only lookup tables from 64-bit hashes to rows of counts, as memory-mapped sorted arrays.

A table is partitioned by hash range into shards, each written by one task. Within a shard, the next
bits of a hash select a small bucket via `starts`, and the following 32 bits are searched for in the
bucket's sorted `keys`. Rows of counts have low cardinality, so they are dictionary-encoded.
"""

import os
import uuid
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import SparkFiles

from feederlake.llm.arrays import (
    hash_rows,
    lengths_to_offsets,
    approximate_argsort,
    find_run_starts,
    iter_run_slices,
    assign_shards,
)

_SLICE_ENTRIES = 16
_MAX_OPEN_SHARDS = 20_000


@dataclass(frozen=True)
class Shard:
    """The arrays backing one shard. Row 0 of `values` is an all-zero default for missing hashes."""

    starts: np.ndarray
    keys: np.ndarray
    codes: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class ShardedHashTable:
    """A lookup table with `width` counts per hash. `folder` must be accessible to all executors."""

    folder: str
    shards: int
    width: int

    def write(
        self, shard_id: int, hashes: np.ndarray, counts: list[np.ndarray]
    ) -> None:
        """Write one shard atomically, so that retried or speculative tasks are safe."""
        num_buckets = 1 << (len(hashes) // _SLICE_ENTRIES).bit_length()
        bucket_ids, keys = self._split(hashes, num_buckets)
        order = np.argsort(bucket_ids << 32 | keys, kind="stable")
        codes, unique_row_hashes = pd.factorize(hash_rows(*counts))
        values = np.zeros((len(unique_row_hashes) + 1, self.width), np.uint64)
        for column_idx, column in enumerate(counts):
            values[codes + 1, column_idx] = column
        arrays = {
            "starts": lengths_to_offsets(
                np.bincount(bucket_ids, minlength=num_buckets)
            ).astype(np.uint32),
            "keys": keys[order],
            "codes": (codes + 1).astype(np.min_scalar_type(len(unique_row_hashes)))[
                order
            ],
            "values": values.ravel().astype(np.min_scalar_type(values.max())),
        }
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(array)], array)
                for name, array in arrays.items()
            }
        )
        filesystem, path = _resolve(self._file(shard_id))
        tmp_path = f"{path}.{uuid.uuid4().hex}.draft"
        filesystem.create_dir(os.path.dirname(path))
        with filesystem.open_output_stream(tmp_path) as file, pa.ipc.new_file(
            file, batch.schema
        ) as writer:
            writer.write(batch)
        filesystem.move(tmp_path, path)

    def open(self, shard_id: int) -> Shard:
        """Memory-map one shard, so that all workers on a host share its pages."""
        return _mmap_shard(self._file(shard_id), self.width)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return one row of counts per hash, with zeros for missing hashes."""
        counts, row_idx = self.look_up_distinct(hashes)
        return counts.take(row_idx, axis=0)

    def look_up_distinct(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return rows of counts and each hash's row index. Duplicate hashes usually share a row."""
        order = approximate_argsort(hashes)
        run_starts = find_run_starts(hashes[order])
        row_idx = np.empty_like(order)
        row_idx[order] = np.repeat(
            np.arange(len(run_starts)), np.diff(run_starts, append=len(order))
        )
        hashes = hashes[order[run_starts]]
        shard_ids = assign_shards(hashes, self.shards)
        counts = np.zeros((len(hashes), self.width), np.int64)
        for rows in iter_run_slices(shard_ids):
            shard = self.open(int(shard_ids[rows.start]))
            if len(shard.keys):
                counts[rows] = shard.values.take(
                    self._codes(shard, hashes[rows]), axis=0
                )
        return counts, row_idx

    def _codes(self, shard: Shard, hashes: np.ndarray) -> np.ndarray:
        """Find each hash's dictionary code with a vectorized binary search of its bucket."""
        bucket_ids, keys = self._split(hashes, len(shard.starts) - 1)
        pos = shard.starts[bucket_ids].astype(np.int64)
        last_pos = shard.starts[bucket_ids + 1].astype(np.int64) - 1
        is_nonempty = pos <= last_pos
        for bit in reversed(range(int((last_pos - pos).max(initial=0)).bit_length())):
            probe_pos = np.minimum(pos + (1 << bit), last_pos)
            np.maximum(pos, probe_pos * (shard.keys.take(probe_pos) <= keys), out=pos)
        pos = np.minimum(pos, last_pos)
        return shard.codes[pos] * (is_nonempty & (shard.keys[pos] == keys))

    def _split(
        self, hashes: np.ndarray, num_buckets: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's bucket and key in its shard. `num_buckets` must be a power of two."""
        bucket_and_key = hashes * np.uint64(self.shards) >> np.uint64(
            33 - num_buckets.bit_length()
        )
        return (bucket_and_key >> np.uint64(32)).view(np.int64), bucket_and_key.astype(
            np.uint32
        )

    def _file(self, shard_id: int) -> str:
        return f"{self.folder}/{shard_id:06d}.arrow"


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI or local path to an Arrow filesystem and path."""
    if ":" not in uri:
        return fs.LocalFileSystem(), os.path.abspath(uri)
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@lru_cache(maxsize=_MAX_OPEN_SHARDS)
def _mmap_shard(uri: str, width: int) -> Shard:
    """Memory-map a shard, first downloading it to the executor's SparkFiles directory if remote."""
    filesystem, path = _resolve(uri)
    if not isinstance(filesystem, fs.LocalFileSystem):
        remote_path = path
        path = os.path.join(
            SparkFiles.getRootDirectory(), xxhash.xxh3_128_hexdigest(uri.encode())
        )
        if not os.path.exists(path):
            tmp_path = f"{path}.{uuid.uuid4().hex}.draft"
            fs.copy_files(remote_path, tmp_path, filesystem, fs.LocalFileSystem())
            os.replace(tmp_path, path)
    with pa.memory_map(path) as file:
        batch = pa.ipc.open_file(file).get_batch(0)
    starts, keys, codes, values = (column.values.to_numpy() for column in batch.columns)
    return Shard(starts, keys, codes, values.reshape(-1, width))
