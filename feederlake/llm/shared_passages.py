"""Find passages shared across documents, using a minimum word count rather than a byte length.

A *window* is any `length` consecutive words of a document.

1. Key each window by its minimizer (the lowest hash of its word n-grams), so identical windows get
   the same key. Consecutive windows usually share a key, and each such run forms an *excerpt*.
2. Prune excerpts whose key occurs in only one document, as they cannot contain a shared window.
3. Hash every window in the remaining excerpts and count the documents per hash.
"""

import re
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, greatest, lit

from feederlake.llm.arrays import (
    Words,
    rebatch_by_size,
    flatten,
    hash_rows,
    concat_ranges,
    objects,
    lengths_to_offsets,
    find_run_starts,
)
from feederlake.llm.expressions import row_key, text_bytes
from feederlake.llm.runtime import Batches, map_batches, stored

MIN_SHARED_WORDS = 51

_SCAN_BYTES = 1 << 18
_WORD = re.compile(rb"\S+")

# `is_first` flags a key's first row in each document, which avoids a distinct count of documents.
_EXCERPTS_SCHEMA = "row string, start long, end long, key long, is_first boolean"
_WINDOWS_SCHEMA = "row string, start long, end long, key binary, is_first boolean"


def find_shared_spans(documents: DataFrame, length: int) -> DataFrame:
    """Return byte ranges (`row`, `start`, `end`) of windows that also occur in another document.

    Words are split on ASCII whitespace. Matching is case-sensitive but ignores the type and amount
    of whitespace. Ranges may overlap. Null text is treated as empty, and duplicate rows count as
    separate documents.
    """
    return _find_shared_windows(
        documents, _find_candidate_excerpts(documents, length), length
    )


def count_shared_bytes(documents: DataFrame, length: int) -> DataFrame:
    """Count the bytes covered by `find_shared_spans` as `n_shared`, for each `row` that has any.

    An excerpt that is byte-identical in two documents is counted in full. Window-level comparison
    runs only for keys that also have an excerpt unique to one document, and uses just two
    representative documents for each duplicated excerpt.
    """
    excerpts = stored(_find_candidate_excerpts(documents, length, digests=True))
    row_bounds = F.min("row").alias("low"), F.max("row").alias("high")
    variants = stored(excerpts.groupBy("key", "digest").agg(*row_bounds))
    is_duplicate = col("low") != col("high")
    unresolved_keys = stored(variants.where(~is_duplicate).select("key").distinct())
    excerpts_with_bounds = excerpts.join(variants, ["key", "digest"])
    candidates = excerpts_with_bounds.where("row IN (low, high)").join(
        unresolved_keys, "key", "left_semi"
    )
    windows = _find_shared_windows(documents, candidates, length)
    spans = windows.union(
        excerpts_with_bounds.where(is_duplicate).select(*windows.columns)
    )

    preceding_spans = (
        Window.partitionBy("row")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    added_bytes = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_spans)), lit(0)
    )
    spans_by_row = spans.withColumn("added", added_bytes).groupBy("row")
    return stored(spans_by_row.agg(F.sum("added").alias("n_shared")))


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(row_key().alias("row"), text_bytes().alias("text"))


def _find_candidate_excerpts(
    documents: DataFrame, length: int, digests: bool = False
) -> DataFrame:
    """Return excerpts whose key occurs in multiple documents, with an optional content `digest`."""
    if length < 1:
        raise ValueError("length must be positive")
    schema = f"{_EXCERPTS_SCHEMA}, digest long" if digests else _EXCERPTS_SCHEMA
    excerpts = map_batches(
        _texts(documents), partial(_extract_excerpts, length, digests), schema
    )
    return _filter_cross_document_spans(excerpts)


def _find_shared_windows(
    documents: DataFrame, excerpts: DataFrame, length: int
) -> DataFrame:
    """Return the windows in `excerpts` that also occur in another document's excerpts."""
    excerpts_by_row = excerpts.groupBy("row").agg(
        collect_set(array("start", "end")).alias("excerpts")
    )
    candidate_documents = _texts(documents).join(stored(excerpts_by_row), "row")
    windows = map_batches(
        candidate_documents, partial(_hash_windows, length), _WINDOWS_SCHEMA
    )
    return stored(_filter_cross_document_spans(windows).select("row", "start", "end"))


def _filter_cross_document_spans(spans: DataFrame) -> DataFrame:
    """Keep spans whose key occurs in at least two documents.

    The counts are materialized so that Spark can split skewed keys in the join.
    """
    spans = stored(spans)
    shared_keys = stored(
        spans.where("is_first").groupBy("key").count().where("count > 1")
    )
    return spans.join(shared_keys.select("key"), "key").drop("is_first")


def _extract_excerpts(length: int, digests: bool, batches: Batches) -> Iterator[tuple]:
    """Yield the excerpts of each text, with the minimizer of their windows as `key`."""
    # Longer n-grams would produce more excerpts, while shorter ones would prune fewer.
    ngram_size = max(length * 2 // 5, 1)
    for batch in rebatch_by_size(batches, _SCAN_BYTES):
        words = Words.of(batch["text"])
        window_counts = np.maximum(words.counts - length + 1, 0)
        if not window_counts.any():
            continue
        window_starts = concat_ranges(
            lengths_to_offsets(words.counts)[:-1], window_counts
        )
        doc_indices = np.repeat(np.arange(len(batch)), window_counts)
        ngram_hashes = hash_rows(
            *sliding_window_view(words.hashes(), ngram_size).T
        ).view(np.int64)
        keys = reduce(
            np.minimum, sliding_window_view(ngram_hashes, length - ngram_size + 1).T
        )[window_starts]

        run_starts = find_run_starts(doc_indices, keys)
        doc_indices = doc_indices[run_starts]
        keys = keys[run_starts]
        first_word = window_starts[run_starts]
        last_word = (
            first_word + np.diff(run_starts, append=len(window_starts)) + (length - 2)
        )
        content, offsets = flatten(batch["text"])
        starts = words.starts[first_word]
        ends = words.starts[last_word] + words.lengths[last_word]
        columns = (
            batch["row"].take(doc_indices),
            starts - offsets[doc_indices],
            ends - offsets[doc_indices],
            keys,
            ~pd.DataFrame({"number": doc_indices, "key": keys}).duplicated().to_numpy(),
        )
        if digests:
            text, byte_ranges = memoryview(content), zip(starts.tolist(), ends.tolist())
            hashes = [
                xxhash.xxh3_64_intdigest(text[start:end]) for start, end in byte_ranges
            ]
            columns += (np.array(hashes, np.uint64).view(np.int64),)
        yield columns


def _hash_windows(length: int, batches: Batches) -> Iterator[tuple]:
    """Yield every window in each row's `excerpts`, with a 128-bit hash of its words as `key`."""
    for batch in rebatch_by_size(batches, _SCAN_BYTES):
        windows = []
        columns = (
            objects(batch["row"]),
            objects(batch["text"]),
            batch["excerpts"].to_pylist(),
        )
        for row, text, excerpts in zip(*columns):
            seen_keys = set()
            for start, end in excerpts:
                words = text[start:end].split()
                word_spans = [word.span() for word in _WORD.finditer(text, start, end)]
                for i, (first, last) in enumerate(
                    zip(word_spans, word_spans[length - 1 :])
                ):
                    key = xxhash.xxh3_128_digest(b" ".join(words[i : i + length]))
                    windows.append((row, first[0], last[1], key, key not in seen_keys))
                    seen_keys.add(key)
        if windows:
            yield tuple(zip(*windows))
