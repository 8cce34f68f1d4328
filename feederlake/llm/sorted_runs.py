"""K-way merge of front-coded sorted runs using a longest common prefix (LCP) aware loser tree.

Based on Bingmann, Sanders and Schimek, "Communication-efficient string sorting", 2020.
"""

from collections.abc import Iterable, Iterator, Sequence

_EXHAUSTED = -1


def common_prefix(first: bytes, second: bytes, known: int = 0) -> int:
    """Return the LCP length of two byte strings, assuming the first `known` bytes match."""
    end = min(len(first), len(second))
    left, right = first[known:end], second[known:end]
    if left == right:
        return end
    return end - ((int.from_bytes(left) ^ int.from_bytes(right)).bit_length() + 7) // 8


def common_prefix_lengths(strings: Sequence[bytes]) -> list[int]:
    """Return each string's LCP length with its predecessor. Front coding omits these bytes."""
    return list(map(common_prefix, [b"", *strings], strings))


def merge_runs[T](
    runs: Sequence[Iterable[tuple[int, bytes, T]]],
) -> Iterator[tuple[int, bytes, T]]:
    """Merge sorted runs of (LCP length, suffix, item), yielding (LCP length, full string, item).

    Each tree node stores the losing run and its LCP length with the winner. Along the path from the
    winner's leaf to the root, these lengths are relative to the last emitted string. The string
    with the longer LCP sorts first, so bytes are compared only on a tie, starting after the LCP.
    """
    iterators = [iter(run) for run in runs]
    num_runs = len(iterators)
    strings = [b""] * num_runs
    items = [None] * num_runs

    def advance(run: int) -> int:
        lcp, suffix, items[run] = next(iterators[run], (_EXHAUSTED, b"", None))
        strings[run] = strings[run][:lcp] + suffix
        return lcp

    def replay_to_root(run: int) -> tuple[int, int] | None:
        """Advance a run and replay its matches. While building the tree, stop at an empty node."""
        lcp, node = advance(run), (num_runs + run) // 2
        while node:
            if losers[node] is None:
                losers[node] = run, lcp
                return None
            other_run, other_lcp = losers[node]
            if other_lcp > lcp:
                losers[node], run, lcp = (run, lcp), other_run, other_lcp
            elif other_lcp == lcp != _EXHAUSTED:
                current, other = strings[run], strings[other_run]
                pair_lcp = common_prefix(current, other, lcp)
                if other[pair_lcp : pair_lcp + 1] < current[pair_lcp : pair_lcp + 1]:
                    run, other_run = other_run, run
                losers[node] = other_run, pair_lcp
            node //= 2
        return run, lcp

    losers: list[tuple[int, int] | None] = [None] * num_runs
    winner = 0, _EXHAUSTED
    for run in range(num_runs):
        winner = replay_to_root(run)
    while winner[1] != _EXHAUSTED:
        run, lcp = winner
        yield lcp, strings[run], items[run]
        winner = replay_to_root(run)
