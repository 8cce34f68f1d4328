"""Exact substring deduplication using a distributed merge sort of suffixes.

A *window* is any `min_length` consecutive bytes of a document. The result is exact: a byte is
removed if and only if a window covering it also occurs at another position.

1. Select an *anchor* near the start of each window using only its content, so equal windows get the
   same relative anchor. Adjacent windows usually share an anchor, and together form an *excerpt*.
   Sorting only the suffixes at anchors therefore misses no duplicates.
2. Count prefix hashes to filter out suffixes whose prefix is unique in the corpus.
3. Sort the remaining suffixes into front-coded runs, shuffle them, and merge them with loser trees.
4. Identify equal windows by combining the common prefix lengths of adjacent suffixes in the merged
   order with the bytes before their anchors.

A passage that occurs in many documents would skew one task with too many suffixes. Excerpts with
such hot keys are deduplicated and reprocessed with denser anchors, which distinguish them by a
longer prefix.
"""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    sha2,
    struct,
    substring,
    transform,
    when,
)

from feederlake.llm.arrays import (
    ODD_MULTIPLIER,
    iter_block_slices,
    rebatch_by_size,
    sliding_uint64,
    flatten,
    objects,
    find_run_starts,
)
from feederlake.llm.expressions import row_key, text_bytes
from feederlake.llm.runtime import Batches, map_batches, stored, estimate_task_count
from feederlake.llm.shared_passages import count_shared_bytes, find_shared_spans
from feederlake.llm.sorted_runs import merge_runs, common_prefix_lengths

MIN_REPEAT_BYTES = 400
MAX_SUFFIXES_PER_GROUP = 20_000

_SUFFIXES_PER_TASK = 50_000
_SCAN_BYTES = 1 << 16
_MATCH_CELLS = 1 << 16

_SPANS_SCHEMA = "row string, start long, end long"
_EXCERPTS_SCHEMA = "row string, offset long, start int, anchor int, end int, key long"
_SUFFIX_SCHEMA = "shared int, rest binary, before binary, row string, anchor long"
_RUNS_SCHEMA = f"target int, run array<struct<{_SUFFIX_SCHEMA}>>"


def find_repeated_spans(
    documents: DataFrame,
    min_length: int = MIN_REPEAT_BYTES,
    max_group_size: int = MAX_SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Return the repeated byte ranges (`start`, `end`) of each document `row`. Ranges may overlap.

    `max_group_size` caps the same-prefix suffixes sent to one task; it does not affect the result.
    """
    if min_length < 1 or max_group_size < 2:
        raise ValueError("length must be positive and group_suffixes at least 2")
    segments = documents.select(
        row_key().alias("row"),
        lit(0).cast("long").alias("offset"),
        text_bytes().alias("text"),
    )
    span_dfs = []
    for level in itertools.count():
        sampler = _SuffixSampler(min_length, reach=min_length * 3 // 4 // 8**level)
        excerpts = stored(map_batches(segments, sampler.excerpts, _EXCERPTS_SCHEMA))
        local_duplicates = excerpts.filter("key IS NULL")
        span_dfs.append(
            local_duplicates.selectExpr(
                "row", "offset + start AS start", "offset + end AS end"
            )
        )
        keyed_excerpts = excerpts.filter("key IS NOT NULL")
        key_counts = stored(keyed_excerpts.groupBy("key").count().filter("count > 1"))
        candidates = stored(keyed_excerpts.join(key_counts, "key"))
        is_hot_key = col("count") > max_group_size
        num_sortable, num_deferred = candidates.agg(
            count_if(~is_hot_key), count_if(is_hot_key)
        ).first()
        if num_sortable:
            num_partitions = estimate_task_count(
                documents.sparkSession, num_sortable, _SUFFIXES_PER_TASK
            )
            sortable_segments = _attach_excerpts(
                candidates.filter(~is_hot_key), segments
            )
            span_dfs.append(
                stored(sampler.merge_sort(sortable_segments, num_partitions))
            )
        if not num_deferred:
            return reduce(DataFrame.unionByName, span_dfs)
        duplicate_spans, segments = _deduplicate_excerpts(
            _attach_excerpts(candidates.filter(is_hot_key), segments)
        )
        span_dfs.append(duplicate_spans)


def remove_repeats(
    documents: DataFrame,
    min_length: int = MIN_REPEAT_BYTES,
    max_group_size: int = MAX_SUFFIXES_PER_GROUP,
    shared_words: int | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, `kept` UTF-8 bytes, and `n_removed` bytes across `n_spans` spans.

    All occurrences of a repeat are removed, including the first and those within one document. Null
    text is treated as empty, and text shorter than `min_length` is unchanged. Duplicate rows count
    as repeats. Null and duplicate ids are allowed, other columns are ignored, and empty input
    produces empty output.

    If `shared_words` is set, `n_shared` counts the input bytes in passages of at least that many
    words that also occur in another document, whether or not they are long enough to be removed.
    """
    spans = find_repeated_spans(documents, min_length, max_group_size)
    shared_counts = (
        None if shared_words is None else count_shared_bytes(documents, shared_words)
    )
    texts = documents.select("doc_id", "text")
    deduplicated = _remove_spans(
        texts, spans, whole_characters=False, figures=shared_counts
    )
    remaining_bytes = coalesce(
        "cut.kept", col("document.text").cast("binary"), lit(b"")
    )
    columns = (
        "document.doc_id",
        remaining_bytes.alias("kept"),
        "cut.n_removed",
        "cut.n_spans",
    )
    if shared_counts is not None:
        columns += (coalesce("n_shared", lit(0)).alias("n_shared"),)
    return deduplicated.select(*columns)


def deduplicate_substrings(
    documents: DataFrame,
    min_length: int = MIN_REPEAT_BYTES,
    max_group_size: int = MAX_SUFFIXES_PER_GROUP,
    shared_words: int | None = None,
) -> DataFrame:
    """Remove repeated substrings, as defined by `remove_repeats`, from each document's `text`.

    A character is removed if any of its bytes is. All rows and other columns are preserved, and
    text without repeats, including null, is unchanged.

    If `shared_words` is set, passages of at least that many words are also removed from all
    documents that share them. Both kinds of repeat are detected in the original text.
    """
    spans = find_repeated_spans(documents, min_length, max_group_size)
    if shared_words is not None:
        spans = spans.unionByName(find_shared_spans(documents, shared_words))
    deduplicated = _remove_spans(documents, spans, whole_characters=True)
    remaining_text = coalesce(col("cut.kept").cast("string"), "document.text")
    return deduplicated.select(
        col("document").withField("text", remaining_text).alias("edited")
    ).select("edited.*")


def _remove_spans(
    documents: DataFrame,
    spans: DataFrame,
    whole_characters: bool,
    figures: DataFrame | None = None,
) -> DataFrame:
    """Return each input row as a `document` struct, with the span removal result in `cut`.

    Optional metrics in `figures` are joined on `row`. Only texts with spans are sent to Python.
    """

    @arrow_udf("kept binary, n_removed long, n_spans long")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        result_type = pa.struct(
            {"kept": pa.binary(), "n_removed": pa.int64(), "n_spans": pa.int64()}
        )
        for texts, span_lists in batches:
            for block_slice in iter_block_slices(texts):
                pairs = zip(
                    objects(texts[block_slice]),
                    _to_nested_tuples(span_lists[block_slice]),
                )
                results = [
                    (
                        _remove_byte_ranges(*pair, whole_characters)
                        if pair[1]
                        else (None, 0, 0)
                    )
                    for pair in pairs
                ]
                yield pa.array(results, result_type)

    spans_by_row = spans.groupBy("row").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    if figures is not None:
        spans_by_row = spans_by_row.join(figures, "row", "full")
    keyed_documents = documents.select(
        row_key().alias("row"), struct("*").alias("document")
    )
    affected_text = when(isnotnull("spans"), col("document.text").cast("binary"))
    joined = keyed_documents.join(spans_by_row, "row", "left")
    return joined.withColumn("cut", remove_spans_udf(affected_text, "spans")).drop(
        "row", "spans"
    )


@dataclass(frozen=True)
class _SuffixSampler:
    """Suffix sampler that anchors each `length`-byte window at most `reach` bytes from its start."""

    length: int
    reach: int

    @property
    def prefix(self) -> int:
        """Minimum common prefix length, in bytes, of the suffixes of two equal windows."""
        return self.length - self.reach

    def excerpts(self, batches: Batches) -> Iterator[tuple]:
        """Yield the excerpts of each text segment, with a hash of the suffix's prefix as `key`.

        An excerpt already seen in the segment is emitted as a known duplicate with a null key. This
        stops long periodic text, where every position is an anchor, from overloading later stages.
        """
        for block in rebatch_by_size(batches):
            records = []
            for block_slice in iter_block_slices(block["text"], _SCAN_BYTES):
                texts = block["text"][block_slice]
                content, offsets = flatten(texts)
                anchors = self._anchors(content)
                for row_index, (text, offset) in enumerate(
                    zip(objects(texts), offsets), block_slice.start
                ):
                    if len(text) >= self.length:
                        text_anchors = anchors[
                            offset : offset + len(text) - self.length + 1
                        ]
                        records += self._excerpts_of(
                            row_index, text, text_anchors, offset
                        )
            if records:
                row_indices, *columns = zip(*records)
                yield *block.select(["row", "offset"]).take(
                    list(row_indices)
                ).columns, *columns

    def merge_sort(self, segments: DataFrame, num_partitions: int) -> DataFrame:
        """Merge sort the suffixes of the segments' `excerpts` and return the repeated spans."""
        runs = map_batches(
            segments,
            lambda batches: self._sorted_runs(batches, num_partitions),
            _RUNS_SCHEMA,
        )
        return map_batches(
            runs.repartitionById(num_partitions, col("target")),
            self._merge,
            _SPANS_SCHEMA,
        )

    def _anchors(self, content: np.ndarray) -> np.ndarray:
        """Return each window's minimizer: the position within `reach` with the lowest n-gram hash."""
        num_windows = max(len(content) - self.length + 1, 0)
        ngrams = sliding_uint64(content)
        unused_bits = np.uint64(8 * max(8 - self.prefix, 0))
        position_mask = np.uint64(0xFFFFFFFF)
        anchors = np.empty(num_windows, np.int64)
        for start in range(0, num_windows, _SCAN_BYTES):
            end = min(start + _SCAN_BYTES, num_windows)
            minima = (
                ~ngrams[start : end + self.reach] << unused_bits
            ) * ODD_MULTIPLIER & ~position_mask
            minima |= np.arange(start, end + self.reach, dtype=np.uint64)
            covered = 0
            while step := min(covered + 1, self.reach - covered):
                minima = np.minimum(minima[:-step], minima[step:])
                covered += step
            anchors[start:end] = minima & position_mask
        return anchors

    def _excerpts_of(
        self, row_index: int, text: bytes, anchors: np.ndarray, offset: int
    ) -> list[tuple]:
        starts = find_run_starts(anchors)
        ends = np.append(starts[1:], len(anchors)) + (self.length - 1)
        first_seen = {}
        duplicate_spans = set()
        records = []
        for start, anchor, end in np.stack(
            [starts, anchors[starts] - offset, ends], 1
        ).tolist():
            first_span = first_seen.setdefault(text[start:end], (start, end))
            if first_span[0] == start:
                key = xxhash.xxh3_64_intdigest(text[anchor : anchor + self.prefix]) >> 1
                records.append((row_index, start, anchor, end, key))
            else:
                duplicate_spans.update((first_span, (start, end)))
        return records + [
            (row_index, start, None, end, None)
            for start, end in _merge_overlapping_spans(duplicate_spans)
        ]

    def _sorted_runs(self, batches: Batches, num_partitions: int) -> Iterator[tuple]:
        """Yield one sorted, front-coded run per target partition for each block of text."""
        for block in rebatch_by_size(batches):
            suffixes_by_partition = {}
            columns = (objects(block[name]) for name in ("row", "offset", "text"))
            for row_id, offset, text, excerpts in zip(
                *columns, _to_nested_tuples(block["excerpts"])
            ):
                for start, anchor, end, key in excerpts:
                    suffix = (
                        text[anchor:end],
                        text[start:anchor],
                        row_id,
                        offset + anchor,
                    )
                    suffixes_by_partition.setdefault(key % num_partitions, []).append(
                        suffix
                    )
            runs = []
            for run in map(sorted, suffixes_by_partition.values()):
                lcp_lengths = common_prefix_lengths([suffix[0] for suffix in run])
                runs.append(
                    [
                        (n, suffix_bytes[n:], *payload)
                        for n, (suffix_bytes, *payload) in zip(lcp_lengths, run)
                    ]
                )
            yield list(suffixes_by_partition), runs

    def _merge(self, batches: Batches) -> Iterator[tuple]:
        """Merge the sorted runs and match suffixes in chunks that keep equal prefixes together."""
        runs = [
            ((entry[0], entry[1], entry[2:]) for entry in run)
            for batch in batches
            for run in _to_nested_tuples(batch["run"])
        ]
        chunk = []
        flush_threshold = _MATCH_CELLS // (self.reach + 1)
        prefix_length = self.prefix
        for lcp_length, _, payload in merge_runs(runs):
            if lcp_length < prefix_length and len(chunk) > flush_threshold:
                yield self._match(chunk)
                chunk = []
            chunk.append((lcp_length, *payload))
        if chunk:
            yield self._match(chunk)

    def _match(self, suffixes: list[tuple]) -> tuple:
        """Return the span covered by each excerpt's repeated windows.

        Windows starting `lead` bytes before two anchors are equal if the excerpts match for `lead`
        bytes backwards and `length - lead` bytes forwards. Matches in each direction form a run in
        sorted order, so equal windows share both run ids and no pairwise comparison is needed.
        """
        forward_lcp, left_contexts, row_ids, anchors = zip(*suffixes)
        num_suffixes = len(suffixes)
        reversed_contexts = [context[::-1] for context in left_contexts]
        order = sorted(range(num_suffixes), key=reversed_contexts.__getitem__)
        backward_lcp = np.array(
            common_prefix_lengths([reversed_contexts[i] for i in order])
        )
        forward_lcp, order = np.array(forward_lcp), np.array(order)

        bits = num_suffixes.bit_length()
        is_repeated = np.zeros((self.reach + 1, num_suffixes), bool)
        for leads in np.array_split(
            np.arange(self.reach + 1), is_repeated.size // _MATCH_CELLS + 1
        ):
            forward_run_ids = np.cumsum(
                forward_lcp < self.length - leads[:, None], axis=1
            )[:, order]
            backward_run_ids = np.cumsum(backward_lcp < leads[:, None], axis=1)
            window_keys = np.sort(
                (backward_run_ids << bits | forward_run_ids) << bits | order, axis=1
            )
            equals_next = (window_keys[:, 1:] ^ window_keys[:, :-1]) >> bits == 0
            has_duplicate = np.pad(equals_next, ((0, 0), (1, 0))) | np.pad(
                equals_next, ((0, 0), (0, 1))
            )
            is_repeated[leads[:, None], window_keys & ((1 << bits) - 1)] = has_duplicate

        matched_indices = np.flatnonzero(is_repeated.any(axis=0))
        min_lead = is_repeated.argmax(axis=0)[matched_indices]
        max_lead = self.reach - is_repeated[::-1].argmax(axis=0)[matched_indices]
        anchors = np.array(anchors)[matched_indices]
        starts = anchors - max_lead
        ends = anchors - min_lead + self.length
        return [row_ids[i] for i in matched_indices], starts, ends


def _attach_excerpts(excerpts: DataFrame, segments: DataFrame) -> DataFrame:
    """Join each text segment to an array of its `excerpts`, dropping segments that have none."""
    excerpt_set = collect_set(struct("start", "anchor", "end", "key")).alias("excerpts")
    return segments.join(
        excerpts.groupBy("row", "offset").agg(excerpt_set), ["row", "offset"]
    )


def _deduplicate_excerpts(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spans of all duplicated excerpts, and one new segment per distinct excerpt."""
    excerpt_structs = transform(
        "excerpts",
        lambda excerpt: struct(
            (col("offset") + excerpt["start"]).alias("start"),
            (col("offset") + excerpt["end"]).alias("end"),
            substring(
                "text", excerpt["start"] + 1, excerpt["end"] - excerpt["start"]
            ).alias("text"),
        ),
    )
    excerpts = stored(
        segments.select("row", inline(excerpt_structs)).withColumn(
            "digest", sha2("text", 256)
        )
    )
    distinct_excerpts = stored(
        excerpts.groupBy("digest", "text").agg(
            F.min(struct("row", col("start").alias("offset"))).alias("first"),
            count("*").alias("copies"),
        )
    )
    duplicates = excerpts.join(
        distinct_excerpts.filter("copies > 1"), "digest", "left_semi"
    )
    return duplicates.select("row", "start", "end"), distinct_excerpts.select(
        "first.*", "text"
    )


def _to_nested_tuples(list_array: pa.Array) -> list[list[tuple]]:
    """Convert an Arrow array of struct lists to Python lists of tuples."""
    entries = list(zip(*map(objects, list_array.flatten().flatten())))
    offsets = list_array.offsets.to_numpy()
    return [
        entries[start:end] for start, end in itertools.pairwise(offsets - offsets[0])
    ]


def _merge_overlapping_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Sort the spans and merge any that overlap or are adjacent."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _remove_byte_ranges(
    text: bytes, spans: list[tuple], whole_characters: bool
) -> tuple[bytes, int, int]:
    """Return the remaining text, the number of bytes removed, and the number of merged spans."""

    def align_to_char_boundary(position: int, step: int) -> int:
        while (
            whole_characters
            and 0 < position < len(text)
            and text[position] & 0xC0 == 0x80
        ):
            position += step
        return position

    removed_spans = _merge_overlapping_spans(
        (align_to_char_boundary(start, -1), align_to_char_boundary(end, 1))
        for start, end in _merge_overlapping_spans(spans)
    )
    boundaries = [0, *itertools.chain.from_iterable(removed_spans), len(text)]
    remaining = b"".join(
        text[start:end] for start, end in itertools.batched(boundaries, 2)
    )
    return remaining, len(text) - len(remaining), len(removed_spans)
