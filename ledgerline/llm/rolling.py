"""Vectorised 64-bit hashes of byte strings and words, for use inside tasks."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
CODES = np.random.default_rng(20240229).integers(1, 2**64, 256, np.uint64)
LOWER_CODES = CODES.copy()
LOWER_CODES[65:91] = CODES[97:123]


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, BASE, np.uint64)
    down = np.full(size, pow(BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, at least `size` of each."""
    return _powers(1 << max(20, (size - 1).bit_length()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over the whole word."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


class Prefixes:
    """Prefix sums over a byte array from which any substring's hash follows."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = CODES):
        up, self.down = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * up[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]

    def of_length(self, size: int) -> np.ndarray:
        """The hash of the `size` bytes that start at each position."""
        n = len(self.sums) - size
        return (self.sums[size:] - self.sums[:n]) * self.down[:n]


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of every word; A-Z count as a-z, ASCII white space separates."""
    gap = SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], gap, [True])).view(np.int8)))
    start, end = edges[::2], edges[1::2]
    return start, mix(Prefixes(data, LOWER_CODES).of(start, end))
