"""Tests for substring deduplication against a brute-force sliding-window reference."""

import os
import random
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given, strategies

from feederlake.llm import sorted_runs
from feederlake.llm.suffix_dedup import deduplicate_substrings, remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
)


def brute_force_deduplicate(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, removed in zip(text, removal_mask) if not removed
        )
        yield doc_id, kept_bytes, sum(removal_mask), sum(
            removed for removed, _ in groupby(removal_mask)
        )


def front_encode(strings):
    strings = sorted(strings)
    return [
        (n, s[n:], s)
        for n, s in zip(sorted_runs.common_prefix_lengths(strings), strings)
    ]


@given(
    strategies.lists(
        strategies.lists(strategies.text("ab\0", max_size=6).map(str.encode))
    )
)
def test_merge_runs_sorts_and_reports_common_prefix_lengths(runs):
    merged = list(sorted_runs.merge_runs([front_encode(run) for run in runs]))
    expected = sorted(string for run in runs for string in run)
    assert (
        [string for _, string, _ in merged] == [item for *_, item in merged] == expected
    )
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *expected], expected)
    ]
    assert [n for n, *_ in merged] == prefix_lengths


def test_merge_runs_does_not_recompare_known_prefixes(monkeypatch):
    runs = [
        front_encode(b"x" * 500 + b"%03d" % n for n in range(k, 400, 4))
        for k in range(4)
    ]
    original_common_prefix = sorted_runs.common_prefix
    bytes_compared = []

    def spy_common_prefix(first, second, known_length):
        bytes_compared.append(
            original_common_prefix(first, second, known_length) - known_length
        )
        return known_length + bytes_compared[-1]

    monkeypatch.setattr(sorted_runs, "common_prefix", spy_common_prefix)
    assert len(list(sorted_runs.merge_runs(runs))) == 400
    assert sum(bytes_compared) < 4 * 500 + 3 * 400


def test_matches_brute_force_at_length_threshold_and_on_edge_cases(spark):
    at_threshold = "x" + generate_text(1, 90).encode("ascii", "ignore").decode()[:399]
    short, long = "y" * 399, generate_text(2, 300)
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{short}6",
        f"7{short}8",
        long + generate_text(3, 50) + long,
    ]
    texts += [
        generate_text(4, 200),
        generate_text(5, 80) + long[200:900],
        "ab" * 250,
        at_threshold[:200],
        at_threshold[200:],
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = remove_repeats(make_documents_df(spark, rows)).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force_deduplicate(rows, 400)
    )
    assert {row.doc_id: row.kept for row in actual}[0] == b"12"


@pytest.mark.parametrize(("length", "group_suffixes"), [(1, 1000), (12, 1000), (16, 3)])
def test_matches_brute_force_on_two_letter_alphabet(spark, length, group_suffixes):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 70))) for _ in range(40)]
    rows = list(
        enumerate(
            texts
            + [text[:20] + "abbabaababbbaabbbaba" + text[20:] for text in texts[:9]]
        )
    )
    actual_df = remove_repeats(make_documents_df(spark, rows), length, group_suffixes)
    assert to_sorted_tuples(actual_df.collect()) == to_sorted_tuples(
        brute_force_deduplicate(rows, length)
    )


def test_deduplication_preserves_valid_utf8_and_other_columns(spark):
    passage = generate_text(6, 100)
    documents_df = make_documents_df(
        spark, [f"a{passage}éz", f"b{passage}èy", None, "short"]
    )
    deduplicated_df = deduplicate_substrings(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert [
        (row.text, row.cut) for row in deduplicated_df.sort("doc_id").collect()
    ] == [(text, "other") for text in ("az", "by", None, "short")]
