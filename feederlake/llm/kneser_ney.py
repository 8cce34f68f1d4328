"""An n-gram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end token appended. Every n-gram
in the training corpus is counted, without pruning.

Counts are aggregated from the highest order down. Each distinct n-gram adds one to the continuation
count of its suffix, and its own count to the statistics of its context; both are (n-1)-grams. Tasks
pre-aggregate before the shuffle, and data is sharded by the hash of the full n-gram, so frequent
words and contexts do not cause skew. Scoring memory-maps the stored counts and needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feederlake.llm.arrays import (
    Words,
    rebatch_by_size,
    hash_rows,
    concat_ranges,
    approximate_argsort,
    find_run_starts,
    assign_shards,
)
from feederlake.llm.expressions import text_bytes
from feederlake.llm.hash_arrays import ShardedHashTable
from feederlake.llm.packets import PACKETS_SCHEMA, Columns, ShardRouter, receive_shard
from feederlake.llm.runtime import (
    Batches,
    compute_corpus_size,
    map_batches,
    stored,
    estimate_task_count,
)
from feederlake.session import new_workspace_path

ORDER = 3
SHARD_BYTES = 5 << 20

SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, score double, perplexity double"
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_UNKNOWN, _START, _END, _FIRST_WORD = range(4)
# Per context: its own count, its successors' total count, and how many have counts of 1, 2 and 3+.
_NUM_STATISTICS = 5
_LEADING_BITS = 20


@dataclass(frozen=True)
class LanguageModel:
    """References to the stored count tables, with the model's discounts and corpus statistics.

    `vocabulary` maps each word to its count and id. `grams` and `discounts` have one entry per
    order, starting with unigrams. `root` holds the statistics of the empty context.
    """

    vocabulary: ShardedHashTable
    grams: tuple[ShardedHashTable, ...]
    discounts: tuple[tuple[float, ...], ...]
    root: tuple[int, ...]
    n_texts: int
    n_tokens: int

    @property
    def n_distinct(self) -> int:
        """The number of distinct training tokens."""
        return sum(self.root[1:])


def train_language_model(
    documents_df: DataFrame,
    order: int = ORDER,
    output_dir: str | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> LanguageModel:
    """Train a model and write its counts to a new `output_dir`, by default in the shared workspace.

    Null texts are treated as empty, and duplicate rows are all counted. With empty input, the model
    contains only the unknown token, which then has probability 1.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = documents_df.sparkSession
    output_dir = output_dir or new_workspace_path(spark, "language-model")
    texts_df = documents_df.select(text_bytes().alias("text"))
    n_texts, corpus_bytes = compute_corpus_size(texts_df)
    shards = estimate_task_count(spark, corpus_bytes, shard_bytes)
    vocabulary = ShardedHashTable(
        f"{output_dir}/words",
        estimate_task_count(spark, corpus_bytes, 4 * shard_bytes),
        2,
    )
    ngram_tables = tuple(
        ShardedHashTable(
            f"{output_dir}/{n}-grams", shards, 1 if n == order else _NUM_STATISTICS
        )
        for n in range(1, order + 1)
    )

    vocabulary_router = ShardRouter(
        vocabulary.shards, lambda columns: assign_shards(columns[0], vocabulary.shards)
    )
    packets_df = vocabulary_router.deliver(
        map_batches(
            texts_df, partial(_emit_word_counts, vocabulary_router), PACKETS_SCHEMA
        )
    )
    shard_totals_df = map_batches(
        packets_df, partial(_write_vocabulary_shard, vocabulary), "words long"
    )
    n_words = stored(shard_totals_df).agg(F.sum("words")).first()[0]

    packets_df = map_batches(
        texts_df, partial(_emit_ngram_counts, vocabulary, order, shards), PACKETS_SCHEMA
    )
    for n in range(order, 0, -1):
        shuffled_df = _build_ngram_router(n, shards).deliver(packets_df)
        packets_df = map_batches(
            shuffled_df,
            partial(_write_ngram_shard, ngram_tables[n - 1], n),
            PACKETS_SCHEMA,
        )
    # The unigram step emits no rows, so this only triggers execution of the lazy plan.
    stored(packets_df)

    histograms = _compute_counts_of_counts(spark, ngram_tables)
    total, n1, n2, *higher_bins = histograms[0]
    root_stats = total, n1, n2, sum(higher_bins)
    discounts = tuple(_estimate_discounts(*histogram[1:5]) for histogram in histograms)
    return LanguageModel(
        vocabulary, ngram_tables, discounts, root_stats, n_texts, n_words + n_texts
    )


def score_texts(documents_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id` and language model scores for each input row.

    `score` is the text's log10 probability, and `perplexity` is its per-token perplexity.
    `base_score` is the log10 probability under a baseline unigram model with add-0.5 smoothing.
    `n_known` is how many of the `n_tokens` were seen in training. A null or empty text is scored
    as just the end token. Duplicate rows and null ids are preserved, other columns are ignored,
    and empty input produces empty output.
    """

    def score_partition(batches: Batches) -> Iterator[tuple]:
        for batch in rebatch_by_size(batches):
            yield batch["doc_id"], *_score_batch(model, batch["text"])

    texts_df = documents_df.select(
        col("doc_id").cast("long"), text_bytes().alias("text")
    )
    return map_batches(texts_df, score_partition, SCORES_SCHEMA)


def _emit_word_counts(router: ShardRouter, batches: Batches) -> Iterator[tuple]:
    for batch in rebatch_by_size(batches):
        hashes = Words.of(batch["text"], fold_case=True).hashes()
        yield router.pack(list(np.unique(hashes, return_counts=True)))


def _write_vocabulary_shard(
    vocabulary: ShardedHashTable, batches: Batches
) -> Iterator[tuple]:
    """Write one vocabulary shard. Frequent words get small ids to reduce n-gram shuffle size."""
    for shard_id, (hashes, counts) in receive_shard(batches, 2):
        hashes, counts = _sum_by_key(
            [hashes.astype(np.uint64)], [counts], np.argsort(hashes)
        )
        ranks = np.empty(len(hashes), np.uint64)
        ranks[np.argsort(counts, kind="stable")[::-1]] = np.arange(len(hashes))
        vocabulary.write(
            shard_id,
            hashes,
            [counts, ranks * vocabulary.shards + (shard_id + _FIRST_WORD)],
        )
        yield ([int(counts.sum())],)


def _build_token_sequence(
    words: Words, ids: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the id sequence, with start padding and an end token per text, and token positions."""
    sequence, starts = words.spaced(ids.astype(np.uint64), gap=order, filler=_START)
    sequence[starts + words.counts] = _END
    return sequence, concat_ranges(starts, words.counts + 1)


def _build_ngram_router(n: int, shards: int) -> ShardRouter:
    return ShardRouter(
        shards, lambda columns: assign_shards(hash_rows(*columns[:n]), shards)
    )


def _emit_ngram_counts(
    vocabulary: ShardedHashTable, order: int, shards: int, batches: Batches
) -> Iterator[tuple]:
    for batch in rebatch_by_size(batches):
        words = Words.of(batch["text"], fold_case=True)
        codes, hashes = words.distinct()
        sequence, positions = _build_token_sequence(
            words, vocabulary.look_up(hashes)[:, 1][codes], order
        )
        ngrams = [sequence[positions - lag] for lag in reversed(range(order))]
        yield _build_ngram_router(order, shards).pack(
            _preaggregate_ngrams(ngrams, [np.ones(len(positions), np.uint8)])
        )


def _write_ngram_shard(
    table: ShardedHashTable, n: int, batches: Batches
) -> Iterator[tuple]:
    """Aggregate and write one n-gram shard, then emit its contributions to the next lower order."""
    for shard_id, columns in receive_shard(batches, n + table.width):
        columns[:] = _sum_by_key(
            columns[:n], columns[n:], np.argsort(hash_rows(*columns[:n]))
        )
        ngrams, counts = columns[:n], columns[n]
        table.write(shard_id, hash_rows(*ngrams), columns[n:])
        if n > 1:
            router = _build_ngram_router(n - 1, table.shards)
            *suffixes, continuation_counts = _preaggregate_ngrams(
                ngrams[1:], [counts > 0]
            )
            zeros = np.zeros(len(continuation_counts), np.uint8)
            yield router.pack(
                [*suffixes, continuation_counts, *[zeros] * (_NUM_STATISTICS - 1)]
            )
            context_stats = [counts, counts == 1, counts == 2, counts > 2]
            yield router.pack(
                _preaggregate_ngrams(
                    ngrams[:-1], [np.zeros(len(counts), np.uint8), *context_stats]
                )
            )


def _preaggregate_ngrams(ngrams: Columns, values: Columns) -> Columns:
    """Pre-aggregate n-grams before the shuffle, sorting by first word for the best compression.

    The sort is approximate, so a few duplicates may remain. They are summed after the shuffle.
    """
    first_ids = np.minimum(ngrams[0].astype(np.uint64), (1 << _LEADING_BITS) - 1)
    sort_keys = first_ids << np.uint64(64 - _LEADING_BITS) | hash_rows(
        *ngrams
    ) >> np.uint64(_LEADING_BITS)
    return _sum_by_key(ngrams, values, approximate_argsort(sort_keys))


def _sum_by_key(keys: Columns, values: Columns, order: np.ndarray) -> Columns:
    """Reorder rows by `order`, then return the keys and summed values of each run of equal keys."""
    keys = [key[order] for key in keys]
    starts = find_run_starts(*keys)
    ends = np.append(starts, len(order))[1:] - 1
    sums = (
        np.diff(np.cumsum(value[order], dtype=np.int64)[ends], prepend=0)
        for value in values
    )
    downcast_sums = [
        total.astype(np.min_scalar_type(total.max(initial=0))) for total in sums
    ]
    return [*(key[starts] for key in keys), *downcast_sums]


def _compute_counts_of_counts(
    spark: SparkSession, ngram_tables: tuple[ShardedHashTable, ...]
) -> list[list[int]]:
    """Return each order's total count and its number of n-grams with counts 1, 2, 3, 4 and 5+."""

    def compute_histograms(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for shard_id in batch["id"].to_pylist():
                for order, table in enumerate(ngram_tables):
                    shard = table.open(shard_id)
                    counts = shard.values[:, 0].astype(np.int64)
                    ngrams_per_code = np.bincount(shard.codes, minlength=len(counts))
                    histogram = np.bincount(
                        np.minimum(counts, 5), ngrams_per_code, 6
                    ).astype(np.int64)
                    histogram[0] = counts @ ngrams_per_code
                    yield [order] * len(histogram), range(len(histogram)), histogram

    histograms_df = map_batches(
        spark.range(ngram_tables[0].shards),
        compute_histograms,
        "order int, place int, amount long",
    )
    sums = histograms_df.groupBy("order", "place").sum("amount").collect()
    return [
        [row[2] for row in sorted(sums) if row.order == order]
        for order in range(len(ngram_tables))
    ]


def _estimate_discounts(*histogram: int) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the counts of counts n1 to n4."""
    if not all(histogram):
        return _FALLBACK_DISCOUNTS
    scale = histogram[0] / (histogram[0] + 2 * histogram[1])
    estimates = tuple(
        k - (k + 1) * scale * histogram[k] / histogram[k - 1] for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def _score_batch(model: LanguageModel, texts: pa.Array) -> tuple:
    words = Words.of(texts, fold_case=True)
    codes, hashes = words.distinct()
    word_freqs, ids = model.vocabulary.look_up(hashes).take(codes, axis=0).T
    sequence, positions = _build_token_sequence(words, ids, len(model.grams))
    token_freqs = words.spaced(word_freqs, gap=len(model.grams), filler=model.n_texts)[
        0
    ][positions]

    probs = np.full(len(positions), 1 / (model.n_distinct + 1))
    context_stats, context_idx = np.array([model.root]), 0
    for n, (table, discounts) in enumerate(zip(model.grams, model.discounts), start=1):
        ngram_hashes = hash_rows(
            *(np.roll(sequence, lag) for lag in reversed(range(n)))
        )
        counts, row_idx = table.look_up_distinct(ngram_hashes)
        discounted = (
            counts[:, 0] - np.array([0, *discounts])[np.minimum(counts[:, 0], 3)]
        )
        totals = np.maximum(context_stats[:, 0], 1)
        backoff_mass = sum(
            discount * context_stats[:, k]
            for k, discount in enumerate(discounts, start=1)
        )
        # Unseen contexts back off entirely to the next lower order.
        backoff_mass[context_stats[:, 0] == 0] = 1
        probs = (
            discounted[row_idx[positions]] + backoff_mass[context_idx] * probs
        ) / totals[context_idx]
        context_stats, context_idx = counts[:, 1:], row_idx[positions - 1]

    n_tokens = words.counts + 1
    sum_per_text = partial(np.add.reduceat, indices=np.cumsum(n_tokens) - n_tokens)
    baseline_probs = (token_freqs + 0.5) / (
        model.n_tokens + 0.5 * (model.n_distinct + 1)
    )
    score = sum_per_text(np.log10(probs))
    n_known = sum_per_text((token_freqs > 0).astype(np.int64))
    return (
        n_tokens,
        n_known,
        sum_per_text(np.log10(baseline_probs)),
        score,
        10 ** (-score / n_tokens),
    )
