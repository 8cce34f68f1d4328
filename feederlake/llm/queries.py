"""Predefined corpus jobs. Each takes a SparkSession and a data directory and reads full tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, length, lit, sha2, size

from feederlake.llm import (
    kneser_ney,
    minhash_dedup,
    neighbours,
    packing,
    pii,
    quality,
    secret_scan,
    suffix_dedup,
    tokenization,
)
from feederlake.llm.shared_passages import MIN_SHARED_WORDS
from feederlake.llm.spans import format_spans, filter_by_kind

MIN_QUALITY = 0.3
_NUM_FOLDS = 5
_QUALITY_FOLD = 0
_LANGUAGE_FOLD = 1
_QUERY_STRIDE = 50


def read_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels` or `embeddings` table from the data directory."""
    return spark.read.parquet(f"{sf_dir}/{table_name}.parquet")


def removed_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document substring deduplication counts and a hash of the remaining text.

    Only duplicates of at least 400 bytes are removed, so a shorter passage is kept even if it has
    over 50 words. `n_shared` counts the bytes in all passages of over 50 words that also occur in
    another document, whether or not they were removed.
    """
    documents = read_table(spark, sf_dir, "documents")
    return suffix_dedup.remove_repeats(documents, shared_words=MIN_SHARED_WORDS).select(
        "doc_id",
        (length("kept") + col("n_removed")).alias("n_bytes"),
        "n_removed",
        "n_spans",
        sha2("kept", 256).alias("kept_sha256"),
        "n_shared",
    )


def token_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token IDs and decoded text."""
    return tokenization.round_trip(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's quality probability. Training excludes the `held_out` documents."""
    documents = read_table(spark, sf_dir, "documents")
    classifier = train_quality_classifier(
        documents, read_table(spark, sf_dir, "labels")
    )
    return quality.score_documents(documents, classifier).select(
        "doc_id",
        _in_fold(_QUALITY_FOLD).alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def train_quality_classifier(
    documents: DataFrame, labels: DataFrame
) -> quality.Classifier:
    """Train a classifier on the `quality` labels, holding out one of five folds for testing."""
    train_labels = labels.filter(~_in_fold(_QUALITY_FOLD)).select(
        "doc_id", col("quality").alias("label")
    )
    return quality.train_classifier(documents, train_labels)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize PII per document: counts for the basic kinds, plus all spans and their scores."""
    detections = pii.detect_pii(read_table(spark, sf_dir, "documents"))
    kinds = [recognizer.kind for recognizer in pii.BASIC_RECOGNIZERS]
    scores = array_join(col("spans.score").cast("array<string>"), ",")
    return detections.select(
        "doc_id", *_span_summary_columns(kinds), scores.alias("scores")
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    pieces = packing.pack_documents(read_table(spark, sf_dir, "documents"))
    return build_piece_manifest(pieces).drop("ids")


def build_piece_manifest(pieces: DataFrame) -> DataFrame:
    """Build a manifest of packed pieces, including a CRC32 checksum of their token IDs."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the smallest ID in its cluster of exact and near duplicates."""
    return minhash_dedup.cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on all but the `held_out` documents."""
    documents = read_table(spark, sf_dir, "documents")
    model = kneser_ney.train_language_model(documents.filter(~_in_fold(_LANGUAGE_FOLD)))
    return kneser_ney.score_texts(documents, model).select(
        "doc_id",
        _in_fold(_LANGUAGE_FOLD).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each ID divisible by 50."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % _QUERY_STRIDE == 0)
    )


def secret_ownership(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect and classify the credentials in each document.

    The table has no repository column, so `doc_id` is the repository and `source` is the owner.
    """
    documents = read_table(spark, sf_dir, "documents")
    detections = secret_scan.scan_secrets(
        documents, repository=col("doc_id"), owner=col("source")
    )
    live_spans = F.filter("spans", lambda span: span["verdict"] == "live")
    return detections.select(
        "doc_id",
        *_span_summary_columns(
            [detector.kind for detector in secret_scan.BASIC_DETECTORS]
        ),
        size(live_spans).cast("long").alias("n_live"),
        format_spans(col("spans"), "verdict", "owners", "repositories").alias(
            "verdicts"
        ),
    )


def _in_fold(fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % _NUM_FOLDS).eqNullSafe(fold)


def _span_summary_columns(kinds: Sequence[str]) -> list[Column]:
    """Build a count column for each of `kinds`, a hash of their spans, and a list of all spans."""
    spans = col("spans")
    return [
        *(
            size(filter_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_by_kind(spans, *kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
