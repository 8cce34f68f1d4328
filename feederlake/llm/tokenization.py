"""Encode documents to token ids and decode them back to text.

Ids are stored in the format training jobs read: one binary value of little-endian unsigned 32-bit
integers per document. Encoding and decoding are both row-wise and need no shuffle.
"""

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, length, lit, substring

from feederlake.llm.arrays import iter_block_slices, cut
from feederlake.llm.byte_pairs import Decoder, Encoder, validate_tokenizer_definition
from feederlake.llm.expressions import text_bytes
from feederlake.llm.runtime import distribute_package

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: bytes) -> Encoder:
    """Return this worker's cached encoder, whose chunk cache is reused across tasks."""
    return Encoder(tokenizer_json)


@lru_cache(maxsize=1)
def decoder_for(tokenizer_json: bytes) -> Decoder:
    """Return this worker's cached decoder."""
    return Decoder(tokenizer_json)


def broadcast_tokenizer(spark: SparkSession, tokenizer_file: str | None) -> Broadcast:
    """Validate and broadcast a tokenizer JSON file, defaulting to the one in `TOKENIZER_DIR`."""
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    with open(path, "rb") as file:
        tokenizer_json = file.read()
    validate_tokenizer_definition(json.loads(tokenizer_json))
    distribute_package(spark)
    return spark.sparkContext.broadcast(tokenizer_json)


def encode(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize `text` into an `ids` column, replacing any existing column of that name.

    Null or empty text produces no ids. Special tokens in the text map to their ids, but none are
    inserted. Duplicate rows and null document ids pass through; empty input produces empty output.
    """
    tokenizer_bc = broadcast_tokenizer(documents.sparkSession, tokenizer_file)

    @arrow_udf("binary")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block_slice in iter_block_slices(texts):
                yield cut(
                    *encoder_for(tokenizer_bc.value).encode(texts[block_slice])
                ).cast(pa.binary())

    return documents.withColumn("ids", encode_udf(text_bytes()))


def decode(df: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Decode `ids` into a `text` column, replacing any existing column of that name.

    Null or empty ids decode to an empty string. Special tokens are included, unknown ids and
    trailing bytes after the last complete id are skipped, and truncated characters become U+FFFD.
    """
    tokenizer_bc = broadcast_tokenizer(df.sparkSession, tokenizer_file)

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed_ids in batches:
            for block_slice in iter_block_slices(packed_ids):
                yield decoder_for(tokenizer_bc.value).decode(packed_ids[block_slice])

    ids = coalesce("ids", lit(b""))
    return df.withColumn(
        "text", decode_udf(substring(ids, 1, length(ids) - length(ids) % 4))
    )


def round_trip(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Compute `decode(encode(documents))` using one Python worker per task instead of two."""
    tokenizer_bc = broadcast_tokenizer(documents.sparkSession, tokenizer_file)

    @arrow_udf("ids binary, text string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block_slice in iter_block_slices(texts):
                ids = cut(
                    *encoder_for(tokenizer_bc.value).encode(texts[block_slice])
                ).cast(pa.binary())
                decoded = decoder_for(tokenizer_bc.value).decode(ids)
                yield pa.StructArray.from_arrays([ids, decoded], ["ids", "text"])

    result = round_trip_udf(text_bytes())
    return documents.withColumns({"ids": result["ids"], "text": result["text"]})
