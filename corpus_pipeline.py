"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. Its result is
checkpointed to Parquet, so losing an executor recomputes at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from feederlake.llm.minhash_dedup import drop_near_duplicates
from feederlake.llm.packing import pack_documents
from feederlake.llm.pii import redact_pii
from feederlake.llm.quality import quality_score
from feederlake.llm.queries import (
    MIN_QUALITY,
    build_piece_manifest,
    train_quality_classifier,
    read_table,
)
from feederlake.llm.runtime import stored
from feederlake.llm.shared_passages import MIN_SHARED_WORDS
from feederlake.llm.suffix_dedup import deduplicate_substrings


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on `labels`. Null text scores as empty."""
    classifier = train_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(quality_score(spark, classifier) >= MIN_QUALITY)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, near-duplicates and repeated rows, keeping the smallest id of each.

    Null and empty texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove remaining 400-byte duplicate substrings and cross-document passages over 50 words.

    All rows are preserved, and null text stays null.
    """
    return _refresh_char_count(
        deduplicate_substrings(docs, shared_words=MIN_SHARED_WORDS)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. All rows are preserved, and null text stays null."""
    return _refresh_char_count(redact_pii(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the pieces with their ids.

    Null or empty text becomes a single end-of-text token.
    """
    return build_piece_manifest(pack_documents(docs))


STAGES = [
    ("quality_classifier", keep_good),
    ("minhash_near_dedup", keep_one_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input yields empty output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from the edited text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", coalesce(length("text").cast("long"), "n_chars"))
