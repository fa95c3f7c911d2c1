"""Vectorised 64-bit hashes of the words of a text column."""

from __future__ import annotations

import numpy as np

#: Any odd number serves as base: it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

#: Lower-case form of each byte, changing A-Z only.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Classes of bytes for ``words``: 0 separates words, and a change of class starts one.
PLAIN_WORDS = np.ones(256, np.uint8)
PLAIN_WORDS[[9, 10, 11, 12, 13, 32]] = 0
#: As above, but runs of letters and digits apart from runs of ASCII punctuation.
WORDS_AND_MARKS = PLAIN_WORDS.copy()
for _low, _high in ((33, 48), (58, 65), (91, 97), (123, 127)):
    WORDS_AND_MARKS[_low:_high] = 2


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, one to one, so that near inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, in order, and how many words each row has.

    ``data`` holds the rows' bytes, ``offsets`` where each row starts (and the
    last ends). Words are runs of bytes of one non-zero class within a row.
    """
    rows = len(offsets) - 1
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(rows, np.int64)
    kind = classes[data]
    change = np.empty(len(data) + 1, bool)
    change[0] = change[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[offsets] = True
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    real = kind[starts] != 0
    starts, ends = starts[real], ends[real]
    codes = _BYTE_CODES[LOWER[data] if lower else data]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes * _powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts])
    return hashes, np.diff(np.searchsorted(starts, offsets))


def shingles(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words of each row, and how many a row has.

    A row with fewer words, but at least one, has its whole sequence as its only run.
    """
    ends = np.cumsum(counts)
    starts = ends - counts
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.repeat(starts - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
    stop = np.repeat(ends, n)
    out = np.zeros(len(first), np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    for j in range(size):
        out = mix(out + np.uint64(j + 1)) * np.uint64(_BASE) + np.where(first + j < stop, padded[first + j], np.uint64(0))
    return mix(out), n
