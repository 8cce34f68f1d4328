"""Tests for the backtracking encoder against the tokenizers library and a naive BPE reference."""

import json
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from feederlake.llm.arrays import flatten
from feederlake.llm.backtracking import BacktrackingEncoder
from feederlake.llm.byte_pairs import Encoder, validate_tokenizer_definition
from feederlake.llm.tokenization import decode, encode, round_trip
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85  　.,'!@<|>1a×éß数😀",
    *("  ", "'s", "'ll", "the", "Zz", "<|endoftext|>", "<|endoftext", "42", "́"),
]


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return Encoder(tokenizer_file.read_bytes())


def split(ids, offsets):
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(max_examples=300, deadline=None)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(FRAGMENTS)).map("".join)
        | strategies.text(),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_matches_library_on_edge_cases(encoder, library, texts):
    assert split(*encoder.encode(pa.array(texts))) == [
        library.encode(text).ids for text in texts
    ]


def test_token_ids_are_independent_of_next_text_in_batch(encoder, library):
    endings = [first + second for first in FRAGMENTS for second in FRAGMENTS]
    texts = [
        text
        for ending in endings
        for next_text in ("0", "|>", " a")
        for text in (ending, next_text)
    ]
    assert split(*encoder.encode(pa.array(texts))) == [
        library.encode(text).ids for text in texts
    ]


def test_encoding_matches_library_on_large_batch_of_unseen_words(encoder, library):
    rng = random.Random(0)
    texts = [
        generate_text(1, 5000),
        "".join(rng.choices(FRAGMENTS, k=20_000)),
        generate_text(2, 900).replace(" ", ""),
    ]
    texts.append(" ".join(char * size for char in "-=a0é" for size in range(1, 300, 7)))
    assert split(*encoder.encode(pa.array(texts))) == [
        library.encode(text).ids for text in texts
    ]


@pytest.mark.parametrize("seed", range(5))
def test_backtracking_matches_naive_bpe_on_random_merge_tables(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens[:12], k=2)
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)

    def encode_naive_bpe(piece):
        parts = [bytes([byte]) for byte in piece]
        while candidates := [
            (merges.index(p), i)
            for i, p in enumerate(zip(parts, parts[1:]))
            if p in merges
        ]:
            i = min(candidates)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    pieces = [bytes(rng.choices(b"ab", k=rng.randint(1, 90))) for _ in range(250)]
    bpe_encoder = BacktrackingEncoder(merges)
    encoded = split(*bpe_encoder.encode(*flatten(pa.array(pieces))))
    assert [[bpe_encoder.tokens[rank] for rank in ranks] for ranks in encoded] == list(
        map(encode_naive_bpe, pieces)
    )


def test_edge_case_rows_round_trip(spark, library, capsys):
    encoded_df = encode(make_documents_df(spark, EDGE_CASE_ROWS))
    actual = decode(encoded_df.drop("text")).select("doc_id", "ids", "text").collect()
    expected = [
        (doc_id, np.array(library.encode(text or "").ids, "<u4").tobytes(), text or "")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    round_trip_df = round_trip(make_documents_df(spark, EDGE_CASE_ROWS)).select(
        "doc_id", "ids", "text"
    )
    assert to_sorted_tuples(round_trip_df.collect()) == to_sorted_tuples(expected)
    round_trip_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_decode_handles_null_and_malformed_ids(spark, library):
    partial_char_ids = library.encode("😀").ids[:1]
    rows = [
        (None,),
        (struct.pack("<I", *partial_char_ids),),
        (struct.pack("<3I", 64, 10**9, 50256) + b"x",),
    ]
    decoded_df = decode(spark.createDataFrame(rows, "ids binary").coalesce(1))
    assert [row.text for row in decoded_df.collect()] == [
        "",
        library.decode(partial_char_ids),
        "a<|endoftext|>",
    ]


def test_rejects_tokenizer_with_normalizer(tokenizer_file):
    definition = json.loads(tokenizer_file.read_bytes()) | {
        "normalizer": {"type": "Lowercase"}
    }
    with pytest.raises(ValueError, match="byte-level"):
        validate_tokenizer_definition(definition)
