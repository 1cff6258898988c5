"""Elias-Fano coding of non-decreasing integers, with random access by sampled select."""

from __future__ import annotations

import struct

import numpy as np

#: A position of the high-bit string is kept for every so many values.
SAMPLE = 256
_HEAD = struct.Struct("<QqBQ")


def encode(values: np.ndarray) -> bytes:
    """About 2 + log2(range / count) bits a value: low bits as they are, high bits in unary."""
    values = np.asarray(values, np.int64)
    if not len(values):
        return _HEAD.pack(0, 0, 0, 0)
    first = int(values[0])
    rest = (values - first).astype(np.uint64)
    width = max(0, int(rest[-1] // np.uint64(len(rest))).bit_length() - 1)
    ones = (rest >> np.uint64(width)).astype(np.int64) + np.arange(len(rest))
    high = np.zeros(int(ones[-1]) + 1, np.uint8)
    high[ones] = 1
    low = ((rest[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
    samples = ones[::SAMPLE].astype("<u4")
    return b"".join((
        _HEAD.pack(len(values), first, width, len(high)), samples.tobytes(),
        np.packbits(low, bitorder="little").tobytes(), np.packbits(high, bitorder="little").tobytes(),
    ))


class EliasFano:
    """Reads what :func:`encode` wrote, whole or one value at a time."""

    def __init__(self, data: bytes):
        self._count, self._first, self._width, self._bits = _HEAD.unpack_from(data)
        at = _HEAD.size
        n = -(-self._count // SAMPLE)
        self._samples = np.frombuffer(data, "<u4", n, at)
        at += 4 * n
        n = -(-self._count * self._width // 8)
        self._low = np.frombuffer(data, np.uint8, n, at)
        self._high = np.frombuffer(data, np.uint8, -(-self._bits // 8), at + n)

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, i: int) -> int:
        """Value ``i``: find its one in the high bits from the nearest sample, then add its low bits."""
        if not 0 <= i < self._count:
            raise IndexError(i)
        byte = int(self._samples[i // SAMPLE]) // 8
        left = i % SAMPLE + int(np.bitwise_count(self._high[byte] & ((1 << int(self._samples[i // SAMPLE]) % 8) - 1)))
        while left >= (here := int(np.bitwise_count(self._high[byte]))):
            left, byte = left - here, byte + 1
        one = 8 * byte + int(np.flatnonzero(np.unpackbits(self._high[byte : byte + 1], bitorder="little"))[left])
        bits = np.arange(i * self._width, (i + 1) * self._width)
        low = sum(int(self._low[b // 8] >> (b % 8) & 1) << k for k, b in enumerate(bits.tolist()))
        return self._first + ((one - i) << self._width) + low

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self._high, count=self._bits, bitorder="little")) - np.arange(self._count)
        low = np.unpackbits(self._low, count=self._count * self._width, bitorder="little").reshape(self._count, self._width)
        return self._first + (ones << self._width) + low.astype(np.int64) @ (1 << np.arange(self._width, dtype=np.int64))
