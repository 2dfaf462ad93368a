"""Hashes of many byte spans of one text at once.

A text's polynomial prefix hash (modulo 2**64) gives the hash of any span in
constant time, so words, shingles and byte windows are all hashed with a few
array operations.  Equal bytes hash equally in every process.
"""

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers[base]
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
    _powers[base] = known
    return known[:n]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running hash of the bytes; entry i covers the first i bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_KEYS[data] * _powers_of(_BASE, len(data)), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``data[start:end]`` for every pair, independent of where it stands."""
    return mix((prefix[ends] - prefix[starts]) * _powers_of(_INVERSE, len(prefix))[starts])


def run_hash(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive hashes."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = out * np.uint64(_BASE) + hashes[k:k + n]
    return mix(out)


#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
IN_WORD = np.ones(256, bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False


def spans(data: np.ndarray, member: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes for which ``member`` is true."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = member[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]
