"""Test shared passage detection against a brute-force search of all sliding word windows."""

import random
import re
from collections import Counter, defaultdict

import pytest

from feederlake.llm.expressions import row_key
from feederlake.llm.shared_passages import count_shared_bytes, find_shared_spans
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text


def brute_force_shared_spans(docs_df, length):
    windows, doc_freq = [], Counter()
    for key, text in docs_df.select(row_key(), "text").collect():
        matches = list(re.finditer(rb"\S+", (text or "").encode()))
        words = [match[0] for match in matches]
        doc_windows = [
            (
                tuple(words[i : i + length]),
                (key, matches[i].start(), matches[i + length - 1].end()),
            )
            for i in range(len(words) - length + 1)
        ]
        doc_freq.update({window for window, _ in doc_windows})
        windows += doc_windows
    return {span for window, span in windows if doc_freq[window] > 1}


@pytest.mark.parametrize("length", [1, 9, 51])
def test_shared_spans_match_brute_force(spark, length):
    rng = random.Random(length)
    source_words = generate_text("source", 900).split()
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 70))) for _ in range(20)]
    for i in range(30):
        start = rng.randrange(800)
        separator = rng.choice([" ", "\n", " \t\v\f\r"])
        passage = separator.join(source_words[start : start + rng.randint(45, 110)])
        texts.append(
            f"{generate_text(i, i % 3 * 20)} {passage} {generate_text(-i, i % 2)}"
        )
    texts += ["x " * 500, "x " * 51, "y z " * 300, f"{generate_text('own', 60)} " * 2]
    docs_df = make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    assert set(
        map(tuple, find_shared_spans(docs_df, length).collect())
    ) == brute_force_shared_spans(docs_df, length)


@pytest.mark.parametrize("length", [9, 51])
def test_shared_bytes_are_counted_once_for_exact_and_near_duplicates(spark, length):
    rng = random.Random(length)
    source_words = generate_text("source", 600).split()
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 70))) for _ in range(20)]
    for i in range(30):
        start = rng.randrange(500)
        separator = rng.choice([" ", "\n", " \t"])
        texts.append(
            f"{generate_text(i, 20)} {separator.join(source_words[start : start + 45 + 2 * i])}"
        )
    repeated_words = generate_text("spaced", 200).split()
    texts += [" ".join(source_words[:300])] * 4 + [
        " ".join(repeated_words),
        " ".join([*repeated_words, "\n".join(repeated_words)]),
    ]
    docs_df = make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    shared_offsets = defaultdict(set)
    for key, start, end in brute_force_shared_spans(docs_df, length):
        shared_offsets[key].update(range(start, end))
    expected = {key: len(offsets) for key, offsets in shared_offsets.items()}
    assert dict(count_shared_bytes(docs_df, length).collect()) == expected
