"""Tests that winnowing matches a reference implementation and meets its detection guarantee."""

import pytest
from pyspark.sql.functions import col

from feederlake.llm.expressions import text
from feederlake.llm.winnowing import (
    fingerprint_documents,
    jaccard_similarity,
    winnow,
    word_hashes,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text

MASK = 2**64 - 1


def rotate_left(value, bits):
    return ((value & MASK) << bits | (value & MASK) >> (64 - bits)) & MASK


def compute_reference_fingerprints(words, k, window):
    hashes, rolling_hash = [], 0
    for i, word in enumerate(words):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ word & MASK
            ^ (rotate_left(words[i - k], k) if i >= k else 0)
        )
        if i >= min(k, len(words)) - 1:
            hashes.append(rolling_hash - (rolling_hash >> 63 << 64))
    windows = (
        range(len(hashes))[start : start + window]
        for start in range(max(len(hashes) - window + 1, 1))
    )
    selected_positions = {
        min(reversed(positions), key=hashes.__getitem__)
        for positions in windows
        if positions
    }
    return [(position, hashes[position]) for position in sorted(selected_positions)]


@pytest.mark.parametrize(("k", "window"), [(4, 6), (5, 2), (1, 1)])
def test_selects_rightmost_minimum_hash_per_window(spark, k, window):
    texts = [
        generate_text(size, size) for size in (*range(12), 36, 37, 38, 39, 40, 41, 300)
    ] + ["la " * 50, "a b " * 40]
    fingerprints_df = fingerprint_documents(
        make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS]), k, window
    )
    rows = fingerprints_df.select(
        "text", word_hashes(text()).alias("words"), "fingerprint"
    ).collect()
    assert len(rows) == len(texts) + len(EDGE_CASE_ROWS)
    for row in rows:
        if "数" not in (row.text or ""):
            assert len(row.words) == len((row.text or "").split())
        assert list(map(tuple, row.fingerprint)) == compute_reference_fingerprints(
            row.words, k, window
        )


def test_detects_nine_word_overlap_at_aligned_positions(spark):
    texts = [
        f"{generate_text((n, seed_offset).__repr__(), prefix_length)} {generate_text(n, 9)} {generate_text(-n - seed_offset, 20)}"
        for n in range(1, 60)
        for seed_offset, prefix_length in ((0, 7), (100, 19))
    ]
    fingerprints = [
        row.fingerprint
        for row in fingerprint_documents(make_documents_df(spark, texts))
        .sort("doc_id")
        .collect()
    ]
    for first, second in zip(fingerprints[::2], fingerprints[1::2]):
        assert {(position + 12, hash_value) for position, hash_value in first} & set(
            map(tuple, second)
        )


def test_jaccard_similarity_reflects_text_overlap(spark):
    base = generate_text(1, 600)
    pairs = [
        (base, base.replace(" ", " \n\t")),
        (base, base[:2400] + generate_text(2, 200)),
        (base, generate_text(3, 600)),
    ]
    pairs += [
        ("", " "),
        ("", "word"),
        ("数据管道很长也很宽" * 3, "另一条" + "数据管道很长也很宽" * 3),
    ]
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    similarities = [
        row[0]
        for row in pairs_df.select(
            jaccard_similarity(winnow(col("a")), winnow(col("b")))
        ).collect()
    ]
    assert similarities[:5] == [1, pytest.approx(0.45, abs=0.15), 0, 1, 0]
    assert similarities[5] > 0.3
