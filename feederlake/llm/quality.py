"""A linear text classifier on subword embeddings (Joulin et al., "Bag of tricks", 2017).

Words, character n-grams and word bigrams are hashed into one embedding table. A word vector is the
mean of the word's own embedding and those of its n-grams. A document vector is the mean of its word
and bigram vectors. A softmax layer gives the label probabilities. Text is the only input.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from feederlake.llm.arrays import (
    ODD_MULTIPLIER,
    Words,
    iter_block_slices,
    rebatch_by_size,
    flatten,
    hash_rows,
    concat_ranges,
    lengths_to_offsets,
)
from feederlake.llm.expressions import text_bytes
from feederlake.llm.runtime import Batches, map_batches, distribute_package

_NGRAM_LENGTHS = (2, 3, 4)
_BLOCK_BYTES = 1 << 20
# All repeated-word bigrams ("the the") share this bucket, so repetition is learned as one feature.
_DOUBLED_WORD = 0


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and sample limits for classifier training.

    Training uses a hash-based sample of at most `max_rows` labelled documents, and stops adding
    documents once `max_bytes` is reached. Texts are never truncated. Each of the `steps` SGD
    updates uses one document drawn at random from the sample.
    """

    max_rows: int = 4000
    max_bytes: int = 32 << 20
    bucket_bits: int = 18
    dimensions: int = 8
    steps: int = 12_000
    learning_rate: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class Classifier:
    """Model weights: `embeddings` (buckets x dimensions) and `output` (dimensions x labels)."""

    embeddings: np.ndarray
    output: np.ndarray


@dataclass(frozen=True)
class _Features:
    """Hashed features for a batch: `subwords` per distinct word and `pairs` (bigrams) per text.

    `index` maps each word occurrence to its position in the batch vocabulary. A text of n words has
    n + 1 bigrams, because it is padded with start and end tokens.
    """

    words: Words
    index: np.ndarray
    subwords: np.ndarray
    subword_offsets: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, bucket_bits: int) -> "_Features":
        shift = np.uint64(64 - bucket_bits)
        words = Words.of(texts)
        index, hashes = words.distinct()
        occurrence = np.empty(len(hashes), np.int64)
        occurrence[index] = np.arange(len(index))

        vocab_bytes = words.content[
            concat_ranges(words.starts[occurrence], words.lengths[occurrence])
        ]
        offsets = lengths_to_offsets(words.lengths[occurrence])
        vocab_text = (
            np.insert(vocab_bytes, offsets, ord(" ")).tobytes().decode(errors="replace")
        )
        code_points = np.frombuffer(vocab_text.encode("utf-32-le"), np.uint32)
        spaces = np.flatnonzero(code_points == ord(" "))
        # One row per character, with buckets for the word (column 0) and n-grams starting there.
        buckets = np.zeros((len(code_points), 1 + len(_NGRAM_LENGTHS)), np.int32)
        is_valid = np.zeros(buckets.shape, bool)
        buckets[spaces[:-1], 0], is_valid[spaces[:-1], 0] = hashes >> shift, True
        max_lengths = np.append(
            np.repeat(spaces[1:], np.diff(spaces)) - np.arange(spaces[-1]) + 1, 0
        )
        ngram_hashes = np.zeros(len(code_points), np.uint64)
        for length in range(1, max(_NGRAM_LENGTHS) + 1):
            ngram_hashes = (
                ngram_hashes + np.roll(code_points, 1 - length)
            ) * ODD_MULTIPLIER
            if length in _NGRAM_LENGTHS:
                column = 1 + _NGRAM_LENGTHS.index(length)
                buckets[:, column], is_valid[:, column] = (
                    ngram_hashes >> shift,
                    max_lengths >= length,
                )
        subword_counts = 1 + sum(
            np.maximum(np.diff(spaces) + 2 - length, 0) for length in _NGRAM_LENGTHS
        )

        padded_hashes, _ = words.spaced(hashes[index], gap=1, filler=0)
        first = padded_hashes[:-1]
        second = padded_hashes[1:]
        bigrams = (hash_rows(first, second) >> shift).astype(np.int32)
        bigrams[(first == second) & (first != 0)] = _DOUBLED_WORD
        return cls(
            words, index, buckets[is_valid], lengths_to_offsets(subword_counts), bigrams
        )

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average `bucket_values` over the words and bigrams of each text."""
        word_counts = self.words.counts
        sums = np.add.reduceat(bucket_values[self.subwords], self.subword_offsets[:-1])
        vocab_means = sums / np.diff(self.subword_offsets)
        word_means, starts = self.words.spaced(vocab_means[self.index], gap=1, filler=0)
        return np.add.reduceat(
            word_means[1:] + bucket_values[self.pairs], starts - 1
        ) / (2 * word_counts + 1)

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct buckets and weights, using the same weighting as `means`."""
        offsets = lengths_to_offsets(self.words.counts)
        subword_counts = np.diff(self.subword_offsets)
        for doc_index, (start, end) in enumerate(zip(offsets, offsets[1:])):
            word_ids, frequencies = np.unique(self.index[start:end], return_counts=True)
            sizes = subword_counts[word_ids]
            subwords = self.subwords[
                concat_ranges(self.subword_offsets[word_ids], sizes)
            ]
            bigrams = self.pairs[start + doc_index : end + doc_index + 1]
            weights = np.concatenate(
                [np.repeat(frequencies / sizes, sizes), np.ones(len(bigrams))]
            )
            buckets, inverse = np.unique(
                np.concatenate([subwords, bigrams]), return_inverse=True
            )
            yield buckets, (np.bincount(inverse, weights) / weights.sum()).astype(
                np.float32
            )


def train_classifier(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Classifier:
    """Train a binary classifier on the documents labelled 0 or 1 in `labels` (`doc_id`, `label`).

    Other labels, null labels and null IDs are ignored. Rows are deduplicated, and an ID with both
    labels contributes an example for each. With no examples, the classifier scores every text 0.5.
    Training runs on a bounded sample in one task and is independent of the input partitioning.
    """
    sample_hash = xxhash64("doc_id", lit(config.seed))
    sampled_labels = (
        labels.filter(col("label").isin(0, 1))
        .select("doc_id", col("label").cast("int"))
        .distinct()
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sample_hash, "label")
        .limit(config.max_rows)
    )
    examples = (
        documents.select("doc_id", text_bytes().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .distinct()
        .repartition(1)
        .sortWithinPartitions(sample_hash, "label", "text")
    )

    def fit_partition(batches: Batches) -> Iterator[tuple]:
        model = _fit_sgd(list(_featurize_within_limits(batches, config)), config)
        yield [model.embeddings.tobytes()], [model.output.tobytes()]

    model_row = map_batches(
        examples, fit_partition, "embeddings binary, output binary"
    ).first()
    if model_row is None:
        return _fit_sgd([], config)
    return Classifier(
        np.frombuffer(model_row.embeddings, np.float32).reshape(-1, config.dimensions),
        np.frombuffer(model_row.output, np.float32).reshape(config.dimensions, -1),
    )


def score_documents(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """Add or replace a `score` column holding the probability of label 1.

    Null text is scored as an empty string. Duplicate rows and null IDs pass through, and empty
    input gives empty output.
    """
    return documents.withColumn(
        "score", quality_score(documents.sparkSession, classifier)
    )


def quality_score(spark: SparkSession, classifier: Classifier) -> Column:
    """Return a column with the probability that `text` has label 1.

    Averaging commutes with the output layer, so only one log-odds value per bucket is broadcast.
    """
    distribute_package(spark)
    log_odds = classifier.embeddings @ (
        classifier.output[:, 1] - classifier.output[:, 0]
    )
    broadcast_log_odds = spark.sparkContext.broadcast(log_odds.astype(np.float64))
    bucket_bits = len(log_odds).bit_length() - 1

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_block_slices(texts, _BLOCK_BYTES):
                logits = _Features.of(texts[row_slice], bucket_bits).means(
                    broadcast_log_odds.value
                )
                yield pa.array(0.5 + 0.5 * np.tanh(logits / 2))

    return score(text_bytes())


def _featurize_within_limits(
    batches: Batches, config: TrainingConfig
) -> Iterator[tuple]:
    """Yield (buckets, weights, label) for each example until the row or byte limit is reached."""
    num_rows = num_bytes = 0
    for batch in rebatch_by_size(batches, _BLOCK_BYTES):
        if num_rows >= config.max_rows or num_bytes >= config.max_bytes:
            continue
        bags = _Features.of(batch["text"], config.bucket_bits).bags()
        lengths = np.diff(flatten(batch["text"])[1])
        for bag, label, length in zip(bags, batch["label"].to_pylist(), lengths):
            if num_rows < config.max_rows and num_bytes < config.max_bytes:
                yield *bag, label
            num_rows = num_rows + 1
            num_bytes = num_bytes + length


def _fit_sgd(examples: list[tuple], config: TrainingConfig) -> Classifier:
    """Minimize cross-entropy loss with SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(config.seed)
    shape = 1 << config.bucket_bits, config.dimensions
    embeddings = (rng.random(shape, np.float32) * 2 - 1) / config.dimensions
    output = np.zeros((config.dimensions, 2), np.float32)

    example_indices = rng.integers(len(examples), size=config.steps) if examples else []
    for step, example_index in enumerate(example_indices):
        buckets, weights, label = examples[example_index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        logits = hidden @ output
        gradient = np.exp(logits - logits.max())
        gradient /= gradient.sum()
        gradient[label] -= 1
        gradient *= config.learning_rate * (1 - step / len(example_indices))
        embeddings[buckets] = vectors - np.outer(weights, output @ gradient)
        output -= np.outer(hidden, gradient)
    return Classifier(embeddings, output)
