"""Sorted runs of strings, front-coded for exchange and merged without comparing known prefixes again."""

from __future__ import annotations

import numpy as np


def common_prefixes(rows: np.ndarray) -> np.ndarray:
    """Length of the prefix each row of bytes shares with the row before it (0 for the first)."""
    differs = np.ones((len(rows), rows.shape[1] + 1), bool)
    differs[1:, :-1] = rows[1:] != rows[:-1]
    differs[0, 0] = True
    return differs.argmax(axis=1)


def front_coded(rows: np.ndarray) -> tuple[bytes, bytes]:
    """A sorted run as shared-prefix lengths and the remaining bytes of each row (of at most 255 bytes)."""
    shared = common_prefixes(rows)
    return shared.astype(np.uint8).tobytes(), rows[np.arange(rows.shape[1]) >= shared[:, None]].tobytes()


def decoded(shared: bytes, rest: bytes, width: int) -> list[bytes]:
    """The strings of a front-coded run."""
    out, at, row = [], 0, b""
    for prefix in shared:
        end = at + width - prefix
        row = row[:prefix] + rest[at:end]
        out.append(row)
        at = end
    return out


def _mismatch(a: bytes, b: bytes, start: int) -> int:
    """First position from ``start`` on where two strings of equal length differ, or their length."""
    if a[start:] == b[start:]:
        return len(a)
    step = 16
    while a[start:start + step] == b[start:start + step]:
        start += step
    while a[start] == b[start]:
        start += 1
    return start


def merge_runs(runs: list[tuple[list[bytes], bytes]]) -> tuple[list[tuple[int, int]], list[int]]:
    """Merge sorted runs of (strings, shared-prefix lengths) with a loser tree.

    Returns the (run, position) of every string in order, and the length of
    the prefix it shares with the one before.  Every contender carries the
    length of its common prefix with the last string put out: the one with the
    longer prefix is smaller, and only equal prefixes are compared, from where
    they end.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    position = [0] * size
    # A contender is (known prefix, run); a finished run has prefix -1 and loses to all others.
    known = [0 if i < len(runs) and runs[i][0] else -1 for i in range(size)]

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs; the loser's known prefix becomes the one shared with the winner."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if known[a] < 0:
            return a, b
        left, right = runs[a][0][position[a]], runs[b][0][position[b]]
        at = _mismatch(left, right, known[a])
        if at == len(left) or left[at] < right[at]:
            known[b] = at
            return a, b
        known[a] = at
        return b, a

    losers, winners = [0] * size, [0] * (2 * size)
    winners[size:] = range(size)
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best, order, shared = winners[1], [], []
    while known[best] >= 0:
        order.append((best, position[best]))
        shared.append(known[best])
        position[best] += 1
        strings, prefixes = runs[best]
        known[best] = prefixes[position[best]] if position[best] < len(strings) else -1
        node = (size + best) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
    return order, shared
