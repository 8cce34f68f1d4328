"""Executor-side array utilities for batching, word splitting and hashing."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

BLOCK_BYTES = 4 << 20
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHORT_WORD_BYTES = 32


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def iter_run_slices(keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of equal keys."""
    return (
        slice(*bounds)
        for bounds in pairwise([*find_run_starts(keys).tolist(), len(keys)])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of unsigned integers."""
    hashes = np.full(len(columns[0]), ODD_MULTIPLIER)
    for column in columns:
        hashes += column
        hashes *= ODD_MULTIPLIER
    return mix64(hashes)


def approximate_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort 64-bit keys ignoring their lowest bits, which is much faster than a full argsort."""
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    indexed_keys = keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)
    return (np.sort(indexed_keys) & index_mask).view(np.int64)


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Return each hash's shard id, splitting the hash space into `num_shards` equal ranges."""
    return (hashes >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)


def flatten(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' bytes and the offsets of each string."""
    strings = strings.cast(pa.large_binary())
    _, offsets, content = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `content` at the given element offsets into an Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets * content.itemsize), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sliding_uint64(content: np.ndarray) -> np.ndarray:
    """Return the eight-byte window starting at each position as a little-endian integer."""
    return np.ndarray(
        len(content), "<u8", np.append(content, np.zeros(8, np.uint8)), strides=(1,)
    )


def objects(column: pa.Array) -> list:
    """Convert an Arrow array to a Python list, several times faster than `to_pylist`."""
    return column.to_numpy(zero_copy_only=False).tolist()


def iter_block_slices(
    strings: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of about `block_bytes` each, without splitting a string."""
    return iter_run_slices(flatten(strings)[1][:-1] // block_bytes)


def rebatch_by_size(
    batches: Iterator[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split the batches so that each holds up to about `block_bytes` of `text`."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_block_slices(batch["text"], block_bytes)
    )


def group_sorted_batches(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield one group of batches per `key` value. The input must be sorted by `key`."""
    parts = (
        batch[rows]
        for batch in batches
        for rows in iter_run_slices(batch[key].to_numpy())
    )
    return (group for _, group in groupby(parts, lambda part: part[key][0].as_py()))


@dataclass(frozen=True)
class Words:
    """Word spans in the `content` buffer of a batch of texts, with word `counts` per text."""

    content: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, fold_case: bool = False) -> "Words":
        """Split texts on ASCII whitespace, lowercasing A-Z if `fold_case` is set."""
        content, offsets = flatten(texts)
        if fold_case:
            content = content | (
                (content >= ord("A")) & (content <= ord("Z"))
            ) * np.uint8(0x20)
        is_word_byte = (content != ord(" ")) & (
            (content < ord("\t")) | (content > ord("\r"))
        )
        continues_word = np.zeros(len(content) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            content, starts, ends - starts, np.diff(np.searchsorted(starts, offsets))
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Short words are hashed in vectorized eight-byte steps."""
        windows = sliding_uint64(self.content)
        hashes = self.lengths.astype(np.uint64) * ODD_MULTIPLIER
        pending = slice(None)
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            excess_bits = (
                np.maximum(offset + 8 - self.lengths[pending], 0).view(np.uint64) << 3
            )
            hashes[pending] = mix64(
                hashes[pending] ^ windows[self.starts[pending] + offset] << excess_bits
            )
            pending = np.flatnonzero(self.lengths > offset + 8)
        for word_idx, start, length in zip(
            pending, self.starts[pending], self.lengths[pending]
        ):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.content[start : start + length]
            )
        return hashes

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Factorize the word hashes, returning each word's code and the distinct hashes."""
        return pd.factorize(self.hashes(), size_hint=len(self.starts) // 4)

    def spaced(
        self, values: np.ndarray, gap: int, filler: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return `values` padded with `gap` fillers around each text, and each text's offset."""
        starts = lengths_to_offsets(self.counts + gap) + gap
        sequence = np.full(starts[-1], filler, values.dtype)
        sequence[concat_ranges(starts[:-1], self.counts)] = values
        return sequence, starts[:-1]
