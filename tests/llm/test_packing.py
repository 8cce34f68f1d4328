"""Test that sequence packing preserves all tokens in order and finds minimum-cost splits."""

from itertools import combinations, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, strategies

from feederlake.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_splits,
    pack_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
)

ROWS = [(i * 7919 % 1000 - 500, generate_text(i, 5 + i * 13 % 700)) for i in range(150)]


@given(
    strategies.lists(
        strategies.tuples(strategies.integers(1, 10), strategies.integers(0, 15)),
        min_size=1,
        max_size=9,
    )
)
def test_splits_have_minimum_cost(segments):
    positions = [0, *np.cumsum([length for length, _ in segments]).tolist()]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in segments)]))

    def compute_cost(splits):
        sizes = [end - start for start, end in pairwise(splits)]
        return (
            sum(10 - size for size in sizes) + sum(map(penalties.get, splits))
            if max(sizes) <= 10
            else 1e9
        )

    candidates = (
        c for size in range(len(positions)) for c in combinations(positions[1:-1], size)
    )
    min_cost = min(
        compute_cost([0, *inner_splits, positions[-1]]) for inner_splits in candidates
    )
    assert (
        compute_cost(find_optimal_splits(positions, list(penalties.values()), 10))
        == min_cost
    )


@pytest.mark.parametrize(
    "packing",
    [PackingConfig(), PackingConfig(100, documents_per_range=20, stretch_tokens=9000)],
)
def test_packing_preserves_tokens_and_document_order(spark, library, packing):
    rows = sorted(
        ROWS + EDGE_CASE_ROWS,
        key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode()),
    )
    docs_df = make_documents_df(spark, ROWS + EDGE_CASE_ROWS)
    chunks = pack_documents(docs_df, packing=packing).collect()
    chunks.sort(key=lambda chunk: (chunk.sequence_id, chunk.offset))

    remaining = iter(chunks)
    for doc_id, text in rows:
        token_ids = [*library.encode(text or "").ids, 1]
        start = 0
        while start < len(token_ids):
            chunk = next(remaining)
            assert (chunk.doc_id, chunk.start, chunk.doc_tokens) == (
                doc_id,
                start,
                len(token_ids),
            )
            assert (
                np.frombuffer(chunk.ids, "<u4").tolist()
                == token_ids[start : start + chunk.length]
            )
            start += chunk.length
    assert next(remaining, None) is None

    sizes = []
    for _, sequence_chunks in groupby(chunks, lambda chunk: chunk.sequence_id):
        sizes.append(0)
        for chunk in sequence_chunks:
            assert chunk.offset == sizes[-1]
            sizes[-1] += chunk.length
    assert max(sizes) <= packing.length
    assert sum(sizes) / (len(sizes) * packing.length) > (
        0.985 if packing == PackingConfig() else 0.85
    )


def test_long_document_is_split_at_sentence_boundaries(spark, library):
    docs_df = make_documents_df(spark, ["One two three four five six. " * 30])
    chunks = (
        pack_documents(docs_df, packing=PackingConfig(length=30))
        .sort("start")
        .collect()
    )
    texts = [
        library.decode(np.frombuffer(chunk.ids, "<u4").tolist()) for chunk in chunks
    ]
    assert len(texts) > 3 and all(text.endswith("six.") for text in texts[:-1])


def test_packing_is_independent_of_row_order_and_partitioning(spark):
    packing = PackingConfig(length=256, documents_per_range=40)
    baseline_df, reordered_df = (
        pack_documents(make_documents_df(spark, r, n), packing=packing)
        for r, n in ((ROWS, 1), (ROWS[::-1], 5))
    )
    assert to_sorted_tuples(baseline_df.collect()) == to_sorted_tuples(
        reordered_df.collect()
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    def to_bytes(*token_ids):
        return np.array(token_ids, "<u4").tobytes()

    rows = [
        (0, 2, 1, to_bytes(7)),
        (0, 0, 2, to_bytes(5, 6)),
        (1, 0, 4, to_bytes(1, 2, 3, 4)),
    ]
    chunks_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    assert to_sorted_tuples(
        assemble_sequences(chunks_df, length=6, pad_id=9).collect()
    ) == [
        (0, 3, to_bytes(5, 6, 7, 9, 9, 9)),
        (1, 4, to_bytes(1, 2, 3, 4)),
    ]
