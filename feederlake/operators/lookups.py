"""Lookups of a small key set in a large table with minimal shuffling.

A row that takes 35 bytes on disk takes about 200 in a shuffle and 560 during a sort. The small side
is therefore broadcast: directly if its measured size is small enough, otherwise as a Bloom filter.
The broadcast size is capped in both cases, and the cap never affects results.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

from feederlake.functions.basics import fill_null
from feederlake.operators.joins import null_safe_join
from feederlake.session import materialize

BROADCAST_BYTES = 64 << 20
FILTER_WORDS = 1 << 20

_KEYS_PER_WORD = 4


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it is within the size limit."""
    materialized = materialize(df)
    return broadcast(materialized) if _fits_broadcast(materialized) else materialized


class KeyBloomFilter:
    """A Bloom filter over a DataFrame's keys, treating null as a regular key value.

    Keys are hashed, so the key column types must match those of the DataFrame being filtered.
    `keys` is read more than once, so it must be materialized.
    """

    def __init__(self, keys: DataFrame, key: Sequence[str]):
        self._hash = xxhash64(*key)
        self._size = min(math.ceil((keys.count() + 1) / _KEYS_PER_WORD), FILTER_WORDS)
        word_index, bitmask = self._position(self._hash)
        words = keys.groupBy(word_index.alias("_word")).agg(
            bit_or(bitmask).alias("_bits")
        )
        self._words = broadcast(words)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches."""
        word_index, bitmask = self._position(self._hash)
        probed = df.join(self._words, word_index == col("_word"), "left")
        might_match = fill_null("_bits", 0).bitwiseAND(bitmask) == bitmask
        return tuple(
            probed.filter(condition).drop("_word", "_bits")
            for condition in (might_match, ~might_match)
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass the filter, which may include false positives."""
        return self.split(df)[0]

    def _position(self, key_hash: Column) -> tuple[Column, Column]:
        """Map a hash to the index of a 64-bit filter word and a mask of three bit positions."""
        one = lit(1).cast("long")
        first_bit, second_bit, third_bit = (
            call_function(
                "shiftleft", one, shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            )
            for shift in (0, 6, 12)
        )
        word_index = pmod(shiftright(key_hash, 18), lit(self._size))
        return word_index, first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)


class KeySet:
    """A materialized set of distinct keys for exact, null-safe filtering."""

    def __init__(self, keys: DataFrame, key: Sequence[str]):
        self._key, self._filter = key, None
        self._keys = materialize(keys.select(*key).distinct())
        if _fits_broadcast(self._keys):
            self._keys = broadcast(self._keys)
        else:
            self._filter = KeyBloomFilter(self._keys, key)

    def having(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        candidates = self._filter.candidates(df) if self._filters(df) else df
        return null_safe_join(candidates, self._keys, self._key, "left_semi")

    def lacking(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set. Materialize `df`: it may be read twice."""
        if not self._filters(df):
            return null_safe_join(df, self._keys, self._key, "left_anti")
        candidates, unmatched = self._filter.split(df)
        return unmatched.union(
            null_safe_join(candidates, self._keys, self._key, "left_anti")
        )

    def _filters(self, df: DataFrame) -> bool:
        return (
            self._filter is not None
            and df.select(*self._key).dtypes == self._keys.dtypes
        )


def _fits_broadcast(df: DataFrame) -> bool:
    """Check if a flat DataFrame fits a broadcast by in-memory size; file size is a poor proxy."""
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    string_bytes = (
        fill_null(octet_length(name), 0)
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    row_bytes = sum(string_bytes, lit(8 + 8 * len(df.columns)))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES
