"""Test the Kneser-Ney language model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow import fs

from feederlake.llm import hash_arrays
from feederlake.llm.arrays import assign_shards
from feederlake.llm.kneser_ney import score_texts, train_language_model
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.discounts = {
            n: self.estimate(Counter(counts.values()))
            for n, counts in self.counts.items()
        }
        self.total = Counter()
        self.freed = defaultdict(float)
        for n, counts in self.counts.items():
            for ngram, count in counts.items():
                self.total[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[n][min(count, 3)]

    @staticmethod
    def estimate(n):
        if all(n[k] for k in (1, 2, 3, 4)):
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def grams(self, text):
        padded = ["start"] * (self.order - 1) + tokens(text)
        return list(zip(*(padded[i:] for i in range(self.order))))

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        backoff_prob = self.chance(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        if not self.total[ngram[:-1]]:
            return backoff_prob
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (discounted_count + self.freed[ngram[:-1]] * backoff_prob) / self.total[
            ngram[:-1]
        ]


def generate_markov_text(seed):
    """Generate text in which each word depends on the previous word."""
    rng, word_id, words = random.Random(seed), 0, []
    for _ in range(rng.randint(0, 120)):
        word_id = (word_id * 7 + int(rng.paretovariate(0.9))) % 400
        words.append(f"{rng.choice('wW')}{word_id}")
    return " ".join(words)


@pytest.mark.parametrize("order", [1, 3, 5])
def test_scores_match_reference_model(spark, order):
    train_rows = [(n, generate_markov_text(n)) for n in range(100)] + EDGE_CASE_ROWS
    rows = train_rows + [
        (n, generate_markov_text(n) + " Éunseen") for n in range(100, 130)
    ]
    model = train_language_model(make_documents_df(spark, train_rows), order)
    actual = score_texts(make_documents_df(spark, rows), model).collect()

    reference = ReferenceKneserNey([text for _, text in train_rows], order)
    token_counts = Counter(token for _, text in train_rows for token in tokens(text))
    assert (model.n_tokens, model.n_distinct) == (
        token_counts.total(),
        len(token_counts),
    )
    for row, (doc_id, text) in zip(actual, rows, strict=True):
        doc_tokens, denominator = tokens(text), token_counts.total() + 0.5 * (
            len(token_counts) + 1
        )
        assert row[:3] == (
            doc_id,
            len(doc_tokens),
            sum(token in token_counts for token in doc_tokens),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((token_counts[t] + 0.5) / denominator) for t in doc_tokens)
        )
        assert row.score == pytest.approx(
            sum(math.log10(reference.chance(g)) for g in reference.grams(text))
        )

    context = reference.grams(generate_markov_text(1))[6][:-1]
    probabilities = [
        reference.chance((*context, token)) for token in [*token_counts, "unknown"]
    ]
    assert sum(probabilities) == pytest.approx(1)
    if order > 1:
        assert sum(row.score - row.base_score for row in actual[-30:]) > 0


def test_model_trained_on_empty_corpus_can_score(spark):
    model = train_language_model(make_documents_df(spark, []))
    assert tuple(score_texts(make_documents_df(spark, ["a b"]), model).first()) == (
        0,
        3,
        0,
        0,
        0,
        1,
    )


@pytest.mark.parametrize("remote", [False, True])
def test_lookup_returns_stored_counts_and_zero_for_missing_hashes(
    tmp_path, monkeypatch, remote
):
    if remote:
        filesystem = fs.SubTreeFileSystem("/", fs.LocalFileSystem())
        monkeypatch.setattr(hash_arrays, "_resolve", lambda uri: (filesystem, uri))
        monkeypatch.setattr(
            hash_arrays.SparkFiles, "getRootDirectory", lambda: str(tmp_path)
        )
    hashes = np.random.default_rng(0).integers(2**63, size=6000, dtype=np.uint64)
    table = hash_arrays.ShardedHashTable(str(tmp_path / "table"), shards=4, width=1)
    counts = hashes % 999 + 1
    for shard in range(4):
        indices = np.flatnonzero(assign_shards(hashes[:5000], 4) == shard)
        table.write(shard, hashes[indices], [counts[indices]])
    assert table.look_up(np.append(hashes, ~hashes))[:, 0].tolist() == [
        *counts[:5000],
        *[0] * 7000,
    ]
