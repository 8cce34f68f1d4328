"""Document fingerprinting with winnowing (Schleimer, Wilkerson and Aiken, 2003).

Compute a rolling hash of each word k-gram, then select the minimum hash and its position from every
`window_size` consecutive hashes, taking the rightmost on ties. Texts sharing `k + window_size - 1`
consecutive words are guaranteed to share a hash; matches shorter than `k` words are never detected.

Implemented entirely as Column expressions, so no shuffle or Python worker is needed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_repeat,
    array_union,
    coalesce,
    concat,
    concat_ws,
    element_at,
    flatten,
    greatest,
    least,
    lit,
    regexp_replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from feederlake.llm.expressions import let, text

GRAM_WORDS = 4
WINDOW = 6

# Kana and ideographs are written without spaces, so treat each character as a word.
_CJK_PATTERN = r"[\x{3040}-\x{9FFF}]"
_SCAN_CHUNK_SIZE = 32


def fingerprint_documents(
    documents: DataFrame, k: int = GRAM_WORDS, window_size: int = WINDOW
) -> DataFrame:
    """Add the `fingerprint` of each row's text, replacing any existing column of that name.

    Rows are processed independently, so duplicate rows and null ids pass through and empty input
    produces empty output. The fingerprint is empty if and only if the text is null or blank.
    """
    return documents.withColumn("fingerprint", winnow(text(), k, window_size))


def winnow(text_col: Column, k: int = GRAM_WORDS, window_size: int = WINDOW) -> Column:
    """Return the selected k-grams in order, each as its first word's 0-based `position` and `hash`.

    Whitespace is normalized. A text with fewer than `k` words is treated as a single k-gram, and
    fewer than `window_size` k-grams are treated as a single window.
    """
    if not 0 < k < 64 or window_size < 1:
        raise ValueError("k must be from 1 to 63 and the window at least 1")

    def select_minima(hashes: Column) -> Column:
        return transform(
            _window_minima(hashes, window_size),
            lambda position: struct(
                position.alias("position"), hashes[position].alias("hash")
            ),
        )

    def fingerprint_words(words: Column) -> Column:
        return when(
            size(words) > 0, let(rolling_hashes(words, k), select_minima)
        ).otherwise(array())

    return let(word_hashes(text_col), fingerprint_words)


def word_hashes(text_col: Column) -> Column:
    """Return a 64-bit hash of each word in the text."""
    normalized = regexp_replace(
        regexp_replace(text_col, r"[\t-\r]", " "), _CJK_PATTERN, " $0 "
    )
    hashes = transform(split(normalized, " "), lambda word: xxhash64(word))
    return array_remove(hashes, xxhash64(lit("")))


def rolling_hashes(words: Column, k: int) -> Column:
    """Return the cyclic polynomial hash of each k-gram, or of all words if there are fewer than `k`.

    The hashes satisfy the recurrence `h[i] = rot(h[i-1], 1) ^ rot(w[i-1], k) ^ w[i+k-1]`. Array
    scans are slow in Spark, so the same values are built from overlapping halves in log k passes.
    """

    def combine_hashes(
        heads: Column, head_length: int, tails: Column, tail_length: int
    ) -> Column:
        num_ngrams = size(tails) - head_length
        return zip_with(
            F.slice(heads, 1, num_ngrams),
            F.slice(tails, head_length + 1, num_ngrams),
            lambda head, tail: _rotate_left(head, tail_length).bitwiseXOR(tail),
        )

    def hash_ngrams(padded: Column, length: int) -> Column:
        if length == 1:
            return padded
        if length % 2:
            return combine_hashes(
                hash_ngrams(padded, length - 1), length - 1, padded, 1
            )
        half = length // 2
        return let(
            hash_ngrams(padded, half),
            lambda hashes: combine_hashes(hashes, half, hashes, half),
        )

    padding = array_repeat(lit(0).cast("long"), k - size(words))
    return let(concat(padding, words), lambda padded: hash_ngrams(padded, k))


def _window_minima(hashes: Column, window_size: int) -> Column:
    """Return the distinct positions of each sliding window's rightmost minimum."""

    def find_window_argmin(end: Column) -> Column:
        return aggregate(
            sequence(end, greatest(end - (window_size - 1), lit(0))),
            end,
            lambda min_pos, i: when(hashes[i] < hashes[min_pos], i).otherwise(min_pos),
        )

    def slide_window(positions: Column, end: Column) -> Column:
        min_pos = element_at(positions, -1)
        return (
            when(hashes[end] <= hashes[min_pos], concat(positions, array(end)))
            .when(
                min_pos <= end - window_size,
                concat(positions, array(find_window_argmin(end))),
            )
            .otherwise(positions)
        )

    last = size(hashes) - 1
    return array_distinct(
        _chunked_scan(
            least(lit(window_size - 1), last), last, find_window_argmin, slide_window
        )
    )


def _chunked_scan(
    first: Column,
    last: Column,
    init_fn: Callable[[Column], Column],
    step_fn: Callable[[Column, Column], Column],
) -> Column:
    """Build an array by folding `step_fn` over `first..last`.

    Appending copies the array, so restart every `_SCAN_CHUNK_SIZE` positions to keep the cost linear.
    """

    def scan_chunk(start: Column) -> Column:
        remaining = sequence(start + 1, least(start + (_SCAN_CHUNK_SIZE - 1), last))
        positions = when(start < last, remaining).otherwise(array())
        return aggregate(positions, array(init_fn(start)), step_fn)

    return flatten(transform(sequence(first, last, lit(_SCAN_CHUNK_SIZE)), scan_chunk))


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    union_size = size(array_union(left["hash"], right["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated `position:hash` entries with hexadecimal hashes."""
    entries = transform(
        fingerprint,
        lambda entry: concat_ws(":", entry["position"], F.hex(entry["hash"])),
    )
    return array_join(entries, ",")
