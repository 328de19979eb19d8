"""Front coding for sorted runs of byte strings, and a k-way merge using a loser tree.

A front-coded string is stored as the length of its longest common prefix (LCP) with the previous
string, plus the remaining suffix. The merge follows Bingmann, Eberle and Sanders, "Engineering
Parallel String Sorting" (2017).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

_EXHAUSTED = -1


def common_prefix(left: bytes, right: bytes, known_lcp: int = 0) -> int:
    """Return the LCP length, skipping the first ``known_lcp`` bytes, which are assumed equal."""
    end = min(len(left), len(right))
    if known_lcp == end or left[known_lcp] != right[known_lcp]:
        return known_lcp
    diff_bits = int.from_bytes(left[known_lcp:end]) ^ int.from_bytes(
        right[known_lcp:end]
    )
    return end - (diff_bits.bit_length() + 7) // 8


def front_code(strings: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Encode sorted strings as (LCP length, suffix) pairs."""
    previous = b""
    for string in strings:
        lcp = common_prefix(previous, string)
        yield lcp, string[lcp:]
        previous = string


def front_decode(encoded: Iterable[tuple[int, bytes]]) -> Iterator[bytes]:
    """Decode one front-coded run, or several concatenated runs, into full strings."""
    string = b""
    for lcp, suffix in encoded:
        string = string[:lcp] + suffix
        yield string


def merge_runs(
    runs: Sequence[Iterable[tuple[int, bytes]]],
) -> Iterator[tuple[int, int]]:
    """Merge front-coded runs, yielding each string's run index and LCP with the previous string.

    Each tree node stores the loser of a comparison, whose LCP with the winner is cached. Any two
    strings being compared therefore have known LCPs with the same smaller string. If the LCPs
    differ, the longer one wins without reading any bytes; otherwise comparison resumes at the LCP.
    """
    num_runs = len(runs)
    readers = [iter(run) for run in runs]
    heads, lcps = [b""] * num_runs, [0] * num_runs

    def advance(run: int) -> None:
        lcps[run], suffix = next(readers[run], (_EXHAUSTED, b""))
        heads[run] = heads[run][: lcps[run]] + suffix

    def compare_heads(left: int, right: int) -> tuple[int, int]:
        if lcps[left] != lcps[right] or lcps[left] == _EXHAUSTED:
            return (left, right) if lcps[left] > lcps[right] else (right, left)
        lcp = common_prefix(heads[left], heads[right], lcps[left])
        if heads[left][lcp : lcp + 1] > heads[right][lcp : lcp + 1]:
            left, right = right, left
        lcps[right] = lcp
        return left, right

    for run in range(num_runs):
        advance(run)
    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )

    winner = winners[1] if num_runs else None
    while num_runs and lcps[winner] != _EXHAUSTED:
        yield winner, lcps[winner]
        advance(winner)
        node = (num_runs + winner) // 2
        while node:
            winner, losers[node] = compare_heads(winner, losers[node])
            node //= 2
