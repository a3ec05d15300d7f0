"""Front coding and longest-common-prefix (LCP) aware merging of sorted runs of byte strings."""

from collections.abc import Iterable, Iterator, Sequence

_EXHAUSTED = (b"", -1)
_INITIAL_COMPARE_BYTES = 16


def common_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Return the LCP length. The first ``known`` bytes are assumed to match and are skipped."""
    min_length = min(len(left), len(right))
    for end in (min(known + _INITIAL_COMPARE_BYTES, min_length), min_length):
        left_chunk = left[known:end]
        right_chunk = right[known:end]
        if left_chunk != right_chunk:
            return (
                end
                - (
                    (
                        int.from_bytes(left_chunk) ^ int.from_bytes(right_chunk)
                    ).bit_length()
                    + 7
                )
                // 8
            )
        known = end
    return min_length


def common_prefix_lengths(strings: Sequence[bytes]) -> list[int]:
    """Return each string's LCP length with the previous string."""
    return list(map(common_prefix, [b"", *strings], strings))


def front_code(strings: Sequence[bytes]) -> tuple[list[int], list[bytes]]:
    """Encode each string as its LCP length with the previous string and the remaining suffix."""
    lcps = common_prefix_lengths(strings)
    return lcps, [string[lcp:] for string, lcp in zip(strings, lcps)]


def front_decode(
    shared: Iterable[int], tails: Iterable[bytes]
) -> Iterator[tuple[bytes, int]]:
    """Decode a front-coded run, yielding each string with its LCP length."""
    string = b""
    for lcp, tail in zip(shared, tails):
        string = string[:lcp] + tail
        yield string, lcp


def merge_runs(
    runs: Sequence[Iterator[tuple[bytes, int]]],
) -> Iterator[tuple[int, int]]:
    """Merge sorted runs, yielding each string's run index and LCP length with the previous string.

    Each node of the loser tree stores the loser of its comparison and that loser's LCP with the
    winner. All entries on the path of the last output therefore have an LCP relative to that
    output. Of two entries, the one with the longer LCP sorts first. Bytes are compared only on a
    tie, starting from the end of the known prefix.
    """
    num_runs = len(runs)
    first_entries = [next(run, _EXHAUSTED) for run in runs]
    heads = [string for string, _ in first_entries]

    def compare(
        left: tuple[int, int], right: tuple[int, int]
    ) -> tuple[tuple[int, int], ...]:
        """Return the winner and loser of two ``(run index, LCP length)`` entries."""
        (left_run, left_lcp), (right_run, right_lcp) = left, right
        if left_lcp != right_lcp or left_lcp < 0:
            return (left, right) if left_lcp > right_lcp else (right, left)
        left_head = heads[left_run]
        right_head = heads[right_run]
        lcp = common_prefix(left_head, right_head, left_lcp)
        if left_head[lcp : lcp + 1] <= right_head[lcp : lcp + 1]:
            return left, (right_run, lcp)
        return right, (left_run, lcp)

    losers = [(0, -1)] * num_runs
    winners = losers + [(run, lcp) for run, (_, lcp) in enumerate(first_entries)]
    for node in reversed(range(1, num_runs)):
        winners[node], losers[node] = compare(winners[2 * node], winners[2 * node + 1])

    winner = winners[1] if runs else (0, -1)
    while winner[1] >= 0:
        yield winner
        run = winner[0]
        heads[run], lcp = next(runs[run], _EXHAUSTED)
        winner, node = (run, lcp), (num_runs + run) // 2
        while node:
            winner, losers[node] = compare(winner, losers[node])
            node //= 2
