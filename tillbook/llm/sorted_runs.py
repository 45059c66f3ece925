"""Front coding and loser tree merging for sorted runs of byte strings.

Front coding stores each string as the length of its longest common prefix (LCP) with the previous
string, plus the remaining bytes. The merge reuses these LCP lengths, as in Bingmann, Sanders and
Schimek, "Communication-Efficient String Sorting" (2020).
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import Any

# (LCP length with the previous string, string, payload)
RunEntry = tuple[int, bytes, Any]

_EXHAUSTED: RunEntry = (-1, b"", None)


def common_prefix(first: bytes, second: bytes, known_lcp: int = 0) -> int:
    """Return the LCP length, skipping the first ``known_lcp`` bytes, which must already match."""
    end = min(len(first), len(second))
    difference = int.from_bytes(first[known_lcp:end]) ^ int.from_bytes(
        second[known_lcp:end]
    )
    return end - (difference.bit_length() + 7) // 8


def front_code(strings: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Yield (LCP length with the previous string, remaining bytes) for each sorted string."""
    previous = b""
    for string in strings:
        lcp = common_prefix(previous, string)
        yield lcp, string[lcp:]
        previous = string


def merge_runs(runs: Sequence[Iterator[RunEntry]]) -> Iterator[RunEntry]:
    """Merge sorted runs into one, with each LCP length relative to the previous output string.

    Each tree node stores the loser of its comparison and that loser's LCP with the winner. After
    the overall winner is emitted, its successor and all losers on its path have LCPs relative to
    it. The string with the longer LCP sorts first, so bytes are compared only to break ties,
    starting after the known prefix.
    """
    if not runs:
        return
    heads = [next(run, _EXHAUSTED) for run in runs]
    lcps = [head[0] for head in heads]

    def break_tie(left: int, right: int) -> tuple[int, int]:
        first, second = heads[left][1], heads[right][1]
        lcp = common_prefix(first, second, lcps[left])
        if first[lcp : lcp + 1] > second[lcp : lcp + 1]:
            left, right = right, left
        lcps[right] = lcp
        return left, right

    def compare_heads(left: int, right: int) -> tuple[int, int]:
        if lcps[left] == lcps[right] >= 0:
            return break_tie(left, right)
        return (left, right) if lcps[left] > lcps[right] else (right, left)

    n_leaves = len(runs)
    winners = [0] * n_leaves + list(range(n_leaves))
    losers = [0] * n_leaves
    for node in range(n_leaves - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )

    winner = winners[1]
    while lcps[winner] >= 0:
        yield lcps[winner], heads[winner][1], heads[winner][2]
        heads[winner] = next(runs[winner], _EXHAUSTED)
        lcps[winner] = heads[winner][0]
        node = (n_leaves + winner) // 2
        while node:
            winner, losers[node] = compare_heads(winner, losers[node])
            node //= 2
