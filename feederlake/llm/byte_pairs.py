"""Byte-level BPE encoding and decoding for Hugging Face `tokenizers` JSON definitions."""

import json
import re
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from feederlake.llm.arrays import cut, flatten, objects
from feederlake.llm.backtracking import BacktrackingEncoder

ID_TYPE = np.dtype("<u4")
_CHUNK_CACHE_SIZE = 400_000

# Vocabulary files store printable bytes as themselves and map the rest to U+0100 and above.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_ESCAPED = {
    0x100 + n: byte for n, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}

# Matches chunks the pre-tokenizer never splits: Latin letters with an optional leading space.
_LATIN_WORD = r"^ ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])*$"


def validate_tokenizer_definition(definition: dict) -> None:
    """Raise ValueError if the tokenizer definition uses options this encoder does not support."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model_supported = model["type"] == "BPE" and not any(
        model.get(option)
        for option in (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
    )
    pre_tokenizer_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    added_tokens_supported = not any(
        token[option]
        for token in definition["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    )
    if definition["normalizer"] or not (
        model_supported and pre_tokenizer_supported and added_tokens_supported
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")


def _token_to_bytes(token: str) -> bytes:
    """Convert a vocabulary entry to its raw bytes."""
    return token.translate(_ESCAPED).encode("latin-1")


class Encoder:
    """Encodes texts as token ids."""

    def __init__(self, definition_json: bytes):
        definition = json.loads(definition_json)
        merges = (
            m.split(" ") if isinstance(m, str) else m
            for m in definition["model"]["merges"]
        )
        self._merger = BacktrackingEncoder(
            (_token_to_bytes(left), _token_to_bytes(right)) for left, right in merges
        )
        vocabulary = {
            _token_to_bytes(token): id_
            for token, id_ in definition["model"]["vocab"].items()
        }
        self._ids = np.array(
            [vocabulary[token] for token in self._merger.tokens], ID_TYPE
        )

        self._added = {
            token["content"].encode(): token["id"].to_bytes(ID_TYPE.itemsize, "little")
            for token in definition["added_tokens"]
        }
        alternatives = b"|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(b"(%s)" % (alternatives or b"(?!)"))
        self._splitter = ByteLevel(add_prefix_space=False)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, returning the concatenated token ids and each text's offsets."""
        content, offsets = flatten(texts)
        split_points = self._safe_cuts(content, offsets)
        chunks = cut(content, split_points).dictionary_encode()
        ids, id_offsets = flatten(self._recall(chunks.dictionary).take(chunks.indices))
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(split_points, offsets)] // ID_TYPE.itemsize,
        )

    def _safe_cuts(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find offsets where the pre-tokenizer regex is guaranteed to split, without running it.

        Splits fall before a space or around a newline that precedes a word, and between a letter
        and punctuation. The resulting chunks repeat so often that few need encoding.
        """
        is_text_boundary = np.zeros(len(content) + 1, bool)
        is_text_boundary[offsets] = True
        byte, next_byte = content[:-1], content[1:]
        # Multi-byte UTF-8 whitespace starts with 0xC2 or 0xE1 to 0xE3.
        precedes_word = (
            (next_byte > ord(" "))
            & (next_byte != 0xC2)
            & ((next_byte < 0xE1) | (next_byte > 0xE3))
        )
        # A text's trailing whitespace never precedes a word, however the next text starts.
        precedes_word &= ~is_text_boundary[1:-1]
        newline_split = (byte == ord("\n")) & precedes_word
        is_lowercase = (byte >= ord("a")) & (byte <= ord("z"))
        is_split = np.zeros_like(is_text_boundary)
        is_split[:-2] = newline_split | (byte == ord(" ")) & precedes_word
        is_split[1:-1] |= newline_split | is_lowercase & (next_byte >= ord("!")) & (
            next_byte <= ord("@")
        )
        for added_match in self._added_pattern.finditer(content.data):
            is_split[max(added_match.start() - 1, 0) : added_match.end()] = False
        return np.flatnonzero(is_split | is_text_boundary)

    def _recall(self, chunks: pa.Array) -> pa.Array:
        """Return the packed token ids of each chunk, encoding only cache misses.

        Frequent chunks tend to appear early, so the newer half is evicted when the cache is full.
        """
        cached = pa.array(
            list(map(self._known.get, objects(chunks))), pa.large_binary()
        )
        cache_misses = chunks.filter(cached.is_null())
        encoded = self._encode_chunks(cache_misses)
        self._known.update(zip(objects(cache_misses), objects(encoded)))
        if len(self._known) > _CHUNK_CACHE_SIZE:
            self._known = dict(islice(self._known.items(), _CHUNK_CACHE_SIZE // 2))
        return pc.replace_with_mask(cached, cached.is_null(), encoded)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks as packed token ids, pre-tokenizing any that are not a plain Latin word."""
        needs_split = pc.invert(pc.match_substring_regex(chunks, _LATIN_WORD))
        for added_token in filter(re.compile(_LATIN_WORD.encode()).match, self._added):
            needs_split = pc.or_(needs_split, pc.match_substring(chunks, added_token))
        piece_groups = list(map(self._pieces, objects(chunks.filter(needs_split))))
        pieces = [piece for group in piece_groups for piece in group]
        chunks_and_pieces = pa.concat_arrays(
            [chunks, pa.array(pieces, pa.large_binary())]
        )
        tokens, offsets = self._merger.encode(*flatten(chunks_and_pieces))
        packed_ids = cut(self._ids[tokens], offsets)
        piece_ids = map(self._added.get, pieces, objects(packed_ids[len(chunks) :]))
        joined_ids = pa.array(
            [b"".join(islice(piece_ids, len(group))) for group in piece_groups],
            pa.large_binary(),
        )
        return pc.replace_with_mask(packed_ids[: len(chunks)], needs_split, joined_ids)

    def _pieces(self, chunk: bytes) -> list[bytes]:
        """Pre-tokenize a chunk, keeping added tokens intact."""
        pieces = []
        for part in self._added_pattern.split(chunk):
            if part in self._added:
                pieces.append(part)
            else:
                pre_tokens = self._splitter.pre_tokenize_str(
                    part.decode(errors="replace")
                )
                pieces += [_token_to_bytes(piece) for piece, _ in pre_tokens]
        return pieces


class Decoder:
    """Decodes token ids. `table` stores the bytes of all tokens in one buffer, indexed by id."""

    def __init__(self, definition_json: bytes):
        definition = json.loads(definition_json)
        vocabulary = definition["model"]["vocab"]
        tokens = {id_: _token_to_bytes(token) for token, id_ in vocabulary.items()}
        tokens |= {
            token["id"]: token["content"].encode()
            for token in definition["added_tokens"]
        }
        entries = [tokens.get(id_, b"") for id_ in range(max(tokens) + 2)]
        self.table = pa.array(entries, pa.large_binary())

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode ids to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        content, offsets = flatten(packed_ids)
        ids = np.minimum(content.view(ID_TYPE), len(self.table) - 1)
        decoded, token_offsets = flatten(self.table.take(ids))
        texts = objects(cut(decoded, token_offsets[offsets // ID_TYPE.itemsize]))
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())
