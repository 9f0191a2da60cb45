"""Hashes of every window of bytes or words in a batch of texts, with numpy."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

#: Odd multipliers of the rolling hashes over bytes and over words.
BYTE_FACTOR, WORD_FACTOR = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@lru_cache(2)
def _byte_values(lower: bool) -> np.ndarray:
    """A random 64-bit value per byte; A-Z share those of a-z on request."""
    values = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64)
    return values[LOWER] if lower else values


def byte_hashes(data: np.ndarray) -> np.ndarray:
    """The values that a rolling hash over bytes adds up."""
    return _byte_values(False)[data]


def _power(factor: int, n: int) -> np.ndarray:
    """Powers 0 to n - 1, made anew each time: that is faster than holding them costs in memory."""
    out = np.full(n, factor, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, out=out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RollingHash:
    """Hashes of any stretch of a sequence, from one pass over it."""

    def __init__(self, values: np.ndarray, factor: int):
        self.inverse = pow(factor, -1, 1 << 64)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power(factor, len(values)), out=self.sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal stretches get equal hashes wherever they start."""
        return mix((self.sums[ends] - self.sums[starts]) * _power(self.inverse, len(self.sums))[starts])

    def windows(self, size: int) -> np.ndarray:
        """The hash of the window at every start that has ``size`` values after it."""
        n = max(0, len(self.sums) - size)
        return mix((self.sums[size:] - self.sums[:n]) * _power(self.inverse, len(self.sums))[:n])


@dataclass
class Words:
    """The words of a batch of texts, numbered through all texts."""

    joined: bytes
    starts: np.ndarray
    ends: np.ndarray
    #: Word number at which each text starts, and the total.
    edges: np.ndarray
    hashes: np.ndarray

    def room(self) -> np.ndarray:
        """For each word, the number of words from it to the end of its text."""
        counts = np.diff(self.edges)
        return np.repeat(self.edges[1:], counts) - np.arange(self.edges[-1])


def split_words(texts: list[bytes | None], lower: bool = False) -> Words:
    """Splits UTF-8 texts at ASCII white space and hashes each word."""
    texts = [text or b"" for text in texts]
    joined = b" ".join([*texts, b""])
    data = np.frombuffer(joined, np.uint8)
    white = np.concatenate([[True], WHITE[data]])
    change = np.flatnonzero(white[1:] != white[:-1])
    starts, ends = change[::2], change[1::2]
    text_starts = np.concatenate([[0], np.cumsum([len(text) + 1 for text in texts])])
    hashes = RollingHash(_byte_values(lower)[data], BYTE_FACTOR).between(starts, ends)
    return Words(joined, starts, ends, np.searchsorted(starts, text_starts), hashes)
