"""Pack documents into fixed-length training sequences, preserving document order.

Dynamic programming chooses the split points that minimise padding plus a penalty for splitting a
document: a small one at a sentence boundary and a larger one mid-sentence. Id ranges are packed
independently and in parallel, and each range is processed in chunks of bounded size.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from feederlake.llm.arrays import (
    rebatch_by_size,
    cut,
    group_sorted_batches,
    objects,
    lengths_to_offsets,
)
from feederlake.llm.byte_pairs import ID_TYPE, Encoder
from feederlake.llm.expressions import text_bytes
from feederlake.llm.partitioning import compute_id_bounds, range_partition_id
from feederlake.llm.runtime import Batches, map_batches
from feederlake.llm.tokenization import decoder_for, encoder_for, broadcast_tokenizer

PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)
_SENTENCE_ENDS = tuple(mark.encode() for mark in ".!?\n。")
_CLOSING_PUNCTUATION = b"\"')]"


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing. Penalties are measured in padding tokens.

    Mid-sentence splits are allowed at `inner_cuts` evenly spaced positions per sequence, so padding
    averages at most `inner_penalty` tokens per sequence, excluding the end of each chunk.
    """

    length: int = 2048
    end_id: int = 1
    sentence_penalty: int = 4
    inner_penalty: int = 24
    inner_cuts: int = 32
    documents_per_range: int = 2000
    stretch_tokens: int = 1 << 22


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize each document, append the EOS token, and split it into pieces of packed sequences.

    Returns one row per piece: `doc_id`; `start` and `length` within the document's `doc_tokens`
    tokens; `sequence_id` and the `offset` within that sequence; and the token `ids` as
    little-endian uint32 values. Sequence ids increase with `doc_id`, are not consecutive, and do
    not depend on the input partitioning.

    Null or empty text produces only the EOS token (`end_id`). All rows are packed, including
    duplicates. Null ids sort first, and rows with the same id are ordered by text. Other columns
    are ignored. Empty input produces empty output.
    """
    tokenizer_bc = broadcast_tokenizer(documents.sparkSession, tokenizer_file)
    texts = documents.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    bounds = compute_id_bounds(texts, packing.documents_per_range)
    sorted_texts = (
        texts.withColumn("range", range_partition_id(col("doc_id"), bounds))
        .repartitionById(max(len(bounds), 1), col("range"))
        .sortWithinPartitions("doc_id", "text")
    )

    def pack_partition(batches: Batches) -> Iterator[tuple]:
        for range_batches in group_sorted_batches(batches, "range"):
            first_batch = next(range_batches)
            sequence_id = first_batch["range"][0].as_py() << 32
            encoder = encoder_for(tokenizer_bc.value)
            is_sentence_end = _build_sentence_end_mask(tokenizer_bc.value)
            for doc_ids, token_ids, offsets in _encode_document_chunks(
                chain([first_batch], range_batches), encoder, packing
            ):
                positions, penalties = _find_candidate_splits(
                    is_sentence_end[token_ids], offsets, packing
                )
                splits = np.array(
                    find_optimal_splits(
                        positions.tolist(), penalties.tolist(), packing.length
                    )
                )
                yield _pieces(doc_ids, token_ids, offsets, splits, sequence_id)
                sequence_id += len(splits) - 1

    return map_batches(sorted_texts, pack_partition, PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, length: int = PackingConfig.length, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with `n_tokens` and the token `ids`.

    Sequences are padded to `length` unless their token count is a power of two, in which case they
    already fit a batch with a shorter sequence length.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(sorted_pieces, lit(b""), lambda acc, piece: concat(acc, piece)).alias(
            "ids"
        ),
    )
    padded = rpad("ids", length * ID_TYPE.itemsize, lit(pad_id.to_bytes(4, "little")))
    return sequences.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded)
    )


def find_optimal_splits(
    positions: list[int], penalties: list[int], length: int
) -> list[int]:
    """Choose the split `positions`, including both endpoints, that minimise padding plus penalties.

    Total padding is `length` per sequence minus a constant, so the optimal cost at each position
    depends on the minimum cost over the preceding `length` tokens. A monotonic queue tracks this
    sliding-window minimum.
    """
    queue = deque([(0, positions[0], None)])
    for position, penalty in zip(positions[1:], penalties[1:]):
        while queue[0][1] < position - length:
            queue.popleft()
        previous = queue[0]
        cost = previous[0] + length + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, previous))

    splits, node = [], queue[-1]
    while node:
        _, position, node = node
        splits.append(position)
    return splits[::-1]


@lru_cache(maxsize=1)
def _build_sentence_end_mask(tokenizer_definition: bytes) -> np.ndarray:
    """Return a boolean mask of sentence-ending tokens, indexed by token id."""
    tokens = objects(decoder_for(tokenizer_definition).table)
    return np.array(
        [
            token.rstrip(_CLOSING_PUNCTUATION).endswith(_SENTENCE_ENDS)
            for token in tokens
        ]
    )


def _encode_document_chunks(
    batches: Batches, encoder: Encoder, packing: PackingConfig
) -> Iterator[tuple]:
    """Yield doc ids, concatenated token ids and offsets for each chunk of whole documents."""
    doc_ids, encoded_docs, n_tokens = [], [], 0

    def build_chunk() -> tuple:
        offsets = lengths_to_offsets([len(token_ids) for token_ids in encoded_docs])
        return pa.array(doc_ids, pa.int64()), np.concatenate(encoded_docs), offsets

    for batch in rebatch_by_size(batches):
        token_ids, offsets = encoder.encode(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], packing.end_id)
        doc_boundaries = offsets[1:-1] + np.arange(1, len(batch))
        for doc_id, doc_token_ids in zip(
            batch["doc_id"].to_pylist(), np.split(token_ids, doc_boundaries)
        ):
            if n_tokens >= packing.stretch_tokens:
                yield build_chunk()
                doc_ids, encoded_docs, n_tokens = [], [], 0
            doc_ids.append(doc_id)
            encoded_docs.append(doc_token_ids)
            n_tokens += len(doc_token_ids)
    yield build_chunk()


def _find_candidate_splits(
    is_sentence_end: np.ndarray, offsets: np.ndarray, packing: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where a sequence may end, and the penalty for splitting at each."""
    no_split = -1
    penalties = np.full(len(is_sentence_end) + 1, no_split, np.int32)
    for i in range(packing.inner_cuts):
        start = packing.length * i // packing.inner_cuts
        penalties[start :: packing.length] = packing.inner_penalty
    penalties[1:-1][
        is_sentence_end[:-1] & ~is_sentence_end[1:]
    ] = packing.sentence_penalty
    penalties[offsets] = 0
    positions = np.flatnonzero(penalties != no_split)
    return positions, penalties[positions]


def _pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    splits: np.ndarray,
    first_sequence_id: int,
) -> tuple:
    """Build `PIECES_SCHEMA` columns by splitting at every document and sequence boundary."""
    boundaries = np.union1d(offsets, splits)
    starts = boundaries[:-1]
    doc_idx = np.searchsorted(offsets, starts, side="right") - 1
    sequence_idx = np.searchsorted(splits, starts, side="right") - 1
    return (
        doc_ids.take(doc_idx),
        starts - offsets[doc_idx],
        np.diff(boundaries),
        np.diff(offsets)[doc_idx],
        first_sequence_id + sequence_idx,
        starts - splits[sequence_idx],
        cut(token_ids, boundaries),
    )
