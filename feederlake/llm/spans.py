"""Find, format and mask text spans using built-in Spark functions.

A span is a struct with `start` and `end` in code points (end exclusive) and a `kind`. All
operations are roughly linear in the text length, regardless of the number of spans.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from feederlake.llm.expressions import let, prefix_scan

CONTEXT_CHARS = 40
_UTF32_MARK = b"\x00\x00\xfe\xff"


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches (`start`, `end`, `value`, `context`).

    The context is the text on either side, up to `CONTEXT_CHARS` or the neighbouring match.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            width = lit(CONTEXT_CHARS)
            context = concat_ws(" ", right(gaps[i], width), left(gaps[i + 1], width))
            return struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                context.alias("context"),
            )

        offset_deltas = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(prefix_scan(offset_deltas, operator.add), build_match)

    def locate_matches_or_empty(values: Column) -> Column:
        matches = let(split(text, pattern), lambda gaps: locate_matches(values, gaps))
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches_or_empty)


def merge_and_sort_spans(spans_by_kind: list[Column]) -> Column:
    """Concatenate span arrays and sort by start offset, breaking ties by input order."""

    def add_sort_key(span: Column, i: Column) -> Column:
        return struct(
            span["start"].alias("start"), i.alias("order"), span.alias("span")
        )

    return sort_array(transform(concat(*spans_by_kind), add_sort_key))["span"]


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    """Keep the spans whose `kind` is in `kinds`."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column, *extra_fields: str) -> Column:
    """Format spans as comma-separated `kind:start:end` entries, each followed by `extra_fields`."""
    fields = ("kind", "start", "end", *extra_fields)
    entries = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(entries, ",")


def mask_spans(
    text: Column, spans: Column, mask_fn: Callable[[Column], Column]
) -> Column:
    """Replace each span in `text` with `mask_fn(span)`. Overlapping spans share the first mask.

    Spans must be sorted by start offset. The text is sliced as UTF-32 for constant-time indexing.
    """

    def apply_masks(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = substring(utf32_bytes, start * 4 + 1, (end - start) * 4)
            return decode(concat(lit(_UTF32_MARK), slice_bytes), "UTF-32")

        def mask_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), mask_fn(span)),
            )

        trailing_text = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, mask_segment), ""), trailing_text)

    masked_text = let(
        encode(text, "UTF-32"),
        lambda utf32_bytes: let(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: apply_masks(utf32_bytes, max_ends),
        ),
    )
    return when(size(spans) > 0, masked_text).otherwise(text)
