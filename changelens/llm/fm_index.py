"""FM-index over integer symbols: backward search on a wavelet matrix, in numpy for many patterns at once."""

from __future__ import annotations

import numpy as np


class Bits:
    """A packed bit string with the number of ones before every 64th bit."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(64 + -len(bits) % 64, bool)), bitorder="little")
        self._words = packed.view("<u8")
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self._words), dtype=np.int64)])[:-1].astype(np.uint32)
        self.zeros = int(len(bits) - bits.sum())

    def ones(self, at: np.ndarray) -> np.ndarray:
        """Ones before each place."""
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[word].astype(np.int64) + np.bitwise_count(self._words[word] & below)


class FMIndex:
    """Finds patterns of up to ``depth`` symbols (a power of two) in ``text``, an array of integers from 0 on."""

    def __init__(self, text: np.ndarray, depth: int):
        size = int(text.max()) + 1 if len(text) else 1
        order = suffix_order(text, depth)
        last = text[order - 1]  # the symbol before each suffix
        self.begin = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=size))])
        self._levels = []
        for bit in range(size.bit_length() - 1, -1, -1):
            ones = (last >> bit & 1).astype(bool)
            self._levels.append((bit, Bits(ones)))
            last = np.concatenate([last[~ones], last[ones]])
        symbols = np.arange(size)
        self._base = self._moved(symbols, np.zeros(size, np.int64))

    def _moved(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, bits in self._levels:
            ones = bits.ones(at)
            at = np.where(symbols >> bit & 1, bits.zeros + ones, at - ones)
        return at

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of the patterns with one more symbol in front."""
        start = self.begin[symbols] - self._base[symbols]
        return start + self._moved(symbols, low), start + self._moved(symbols, high)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by their first ``depth`` symbols, by doubling the sorted length."""
    rank, length = text.astype(np.int64), 1
    while True:
        ahead = np.concatenate([rank[length:], np.zeros(min(length, len(rank)), np.int64)])[: len(rank)]
        key = rank * (int(rank.max(initial=0)) + 1) + ahead
        length *= 2
        if length >= depth:
            return np.argsort(key, kind="stable")
        rank = np.unique(key, return_inverse=True)[1]
