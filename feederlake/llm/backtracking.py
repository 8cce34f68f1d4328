"""Linear-time byte-pair encoding (BPE) by backtracking over longest matches.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that the pair's concatenated bytes encode to those same two tokens. The encoder therefore
takes the longest token at each position, tries shorter ones if it is incompatible with the previous
token, and backtracks if none is valid. Dead-end positions are never revisited.

Tokens are identified by rank: the 256 single bytes first, then merged tokens in merge order.
"""

from collections.abc import Iterable

import numpy as np
import pandas as pd

from feederlake.llm.arrays import concat_ranges, lengths_to_offsets

_NONE = -1
_LANE_BYTES = 64
# With fewer unfinished pieces than this, vectorized operations are slower than a plain loop.
_MIN_VECTORIZED_LANES = 100


class LongestMatchAutomaton:
    """An Aho-Corasick automaton over the reversed tokens.

    When a text is scanned backwards, the state gives the longest token starting at each position.
    """

    def __init__(self, tokens: list[bytes]):
        self._longest_token = max(map(len, tokens))
        ranks = {token: rank for rank, token in enumerate(tokens)}
        suffixes = {
            token[start:] for token in tokens for start in range(len(token) + 1)
        }
        states = {
            suffix: state for state, suffix in enumerate(sorted(suffixes, key=len))
        }
        edges = [_NONE]
        failure_links = [0]
        matches = [_NONE]
        for suffix in list(states)[1:]:
            prefix = suffix[:-1]
            while prefix not in states:
                prefix = prefix[:-1]
            edges.append(states[suffix[1:]] << 8 | suffix[0])
            failure_links.append(states[prefix])
            matches.append(ranks.get(suffix, matches[states[prefix]]))
        self._edges = pd.Index(edges)
        self._fallbacks = np.array(failure_links)
        self._matches = np.array(matches)

    def find(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest token at each byte that fits in its piece, vectorized across lanes."""
        num_lanes = -(-np.diff(offsets) // _LANE_BYTES)
        start = np.repeat(offsets[:-1], num_lanes) + _LANE_BYTES * concat_ranges(
            0, num_lanes
        )
        pos = (
            np.minimum(
                start + _LANE_BYTES + self._longest_token,
                np.repeat(offsets[1:], num_lanes),
            )
            - 1
        )
        state = np.zeros(len(start), np.int64)
        state_by_pos = np.zeros(len(content) + 1, np.int64)
        while len(start):
            next_state = self._edges.get_indexer(state << 8 | content[pos])
            has_transition = next_state != _NONE
            state = np.where(has_transition, next_state, self._fallbacks[state])
            state_by_pos[np.where(pos < start + _LANE_BYTES, pos, len(content))] = state
            pos -= has_transition
            active = np.flatnonzero(pos >= start)
            start = start[active]
            pos = pos[active]
            state = state[active]
        return self._matches[state_by_pos[:-1]]


class BacktrackingEncoder:
    """Encodes pre-tokenized pieces of text using an ordered list of BPE merges."""

    def __init__(self, merges: Iterable[tuple[bytes, bytes]]):
        self._parts = [(byte, byte) for byte in range(256)]
        self._merged: dict[tuple[int, int], int] = {}
        ranks = {bytes([byte]): byte for byte in range(256)}
        for left, right in merges:
            pair = ranks.get(left), ranks.get(right)
            # Skip unreachable merges, whose two tokens can never be adjacent.
            if None not in pair and self._compatible(*pair):
                ranks[left + right] = self._merged[pair] = len(self._parts)
                self._parts.append(pair)

        self.tokens = list(ranks)
        self._matches = LongestMatchAutomaton(self.tokens)
        self._lefts, self._rights = np.array(self._parts).T.copy()
        self._pairs = pd.Index((self._lefts << 32 | self._rights)[256:])
        self._lengths = np.array([len(token) for token in ranks])
        token_prefixes = (
            (token[:n] for n in range(len(token) - 1, 0, -1)) for token in ranks
        )
        self._shorter = np.array(
            [
                next((ranks[p] for p in prefixes if p in ranks), _NONE)
                for prefixes in token_prefixes
            ]
        )

    def encode(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens of all pieces and each piece's token offset. Pieces must be non-empty.

        Each step is vectorized across pieces. The few remaining long ones are encoded individually.
        """
        longest_matches = self._matches.find(content, offsets)
        # Both arrays are indexed by the position of a token's last byte.
        path = np.full(len(content), _NONE)
        dead_ends = np.zeros(len(content), bool)
        start, stop = offsets[:-1], offsets[1:]
        pos, token = start, longest_matches[start]
        while len(start) >= _MIN_VECTORIZED_LANES:
            end = pos + self._lengths[token]
            prev_token = path[pos - 1]
            is_valid = ~dead_ends[end - 1]
            to_check = np.flatnonzero(is_valid & (pos > start))
            is_valid[to_check] = self._all_compatible(
                prev_token[to_check], token[to_check]
            )
            path[end[is_valid] - 1] = token[is_valid]
            pos = np.where(is_valid, end, pos)
            token = np.where(
                is_valid, longest_matches.take(end, mode="clip"), self._shorter[token]
            )

            to_backtrack = np.flatnonzero(token == _NONE)
            dead_ends[pos[to_backtrack] - 1], path[pos[to_backtrack] - 1] = True, _NONE
            token[to_backtrack] = prev_token[to_backtrack]
            pos[to_backtrack] -= self._lengths[prev_token[to_backtrack]]
            active = np.flatnonzero(pos < stop)
            start = start[active]
            stop = stop[active]
            pos = pos[active]
            token = token[active]

        for piece_start, piece_stop in zip(start, stop):
            tokens = self._encode_one(longest_matches[piece_start:piece_stop].tolist())
            path[piece_start:piece_stop] = _NONE
            path[piece_start + np.cumsum(self._lengths[tokens]) - 1] = tokens
        return path[path != _NONE], lengths_to_offsets(path != _NONE)[offsets]

    def _encode_one(self, longest_matches: list[int]) -> list[int]:
        tokens, dead_ends = [], set()
        pos, token = 0, longest_matches[0]
        while True:
            end = pos + self._lengths.item(token)
            if end not in dead_ends and (
                not tokens or self._compatible(tokens[-1], token)
            ):
                tokens.append(token)
                if end == len(longest_matches):
                    return tokens
                pos, token = end, longest_matches[end]
            elif (token := self._shorter.item(token)) == _NONE:
                dead_ends.add(pos)
                token = tokens.pop()
                pos -= self._lengths.item(token)

    def _compatible(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the boundary between two tokens.

        Undo the merges that built them in reverse order. At each step, the pair at the boundary
        must not have a merge that would have been applied earlier. Ties go to the leftmost merge.
        """
        rank_limit = len(self._parts)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left < 256 and right < 256:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False

    def _all_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Vectorized version of `_compatible`, returning one boolean per pair."""
        compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        rank_limit = len(self._parts)
        while len(pair_idx):
            merge_idx = self._pairs.get_indexer(left << 32 | right)
            crosses_boundary = (merge_idx != _NONE) & (merge_idx + 256 < rank_limit)
            compatible[pair_idx[crosses_boundary]] = False
            active = np.flatnonzero(~crosses_boundary & ((left | right) >= 256))
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
            split_left = left > right
            rank_limit = np.maximum(left, right + 1)
            left = np.where(split_left, self._rights[left], left)
            right = np.where(split_left, right, self._lefts[right])
        return compatible
