"""Elias-Fano coding of non-decreasing integer sequences.

Each value is split: its low bits are stored as they are, its high bits as the
number of zeros before its one in a bit string.  A sequence of n values up to u
takes about n * (2 + log2(u / n)) bits.  Every ``SAMPLE``-th one has its
position noted, so a single value is found by reading a few bytes from there.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLE = 256
HEADER = struct.Struct("<QqBxxxI")  # values, smallest value, low bits, bytes of the high bits


def encode(values: np.ndarray) -> bytes:
    """``values``: int64, non-decreasing, possibly empty."""
    count = len(values)
    base = int(values[0]) if count else 0
    offsets = (values - base).astype(np.uint64)
    width = max(0, int(offsets[-1]).bit_length() - count.bit_length()) if count else 0
    ones = (offsets >> np.uint64(width)).astype(np.int64) + np.arange(count)
    high = np.zeros(int(ones[-1]) + 1 if count else 0, dtype=np.uint8)
    high[ones] = 1
    low = (offsets[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    packed = np.packbits(high, bitorder="little").tobytes()
    return b"".join((
        HEADER.pack(count, base, width, len(packed)),
        ones[::SAMPLE].astype("<u4").tobytes(),
        packed,
        np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
    ))


class Sequence:
    """Reads an encoded sequence: one value by ``select``, all by ``values``."""

    def __init__(self, data: bytes) -> None:
        self.count, self.base, self.width, size = HEADER.unpack_from(data)
        samples = -(-self.count // SAMPLE)
        self.samples = np.frombuffer(data, "<u4", samples, HEADER.size)
        start = HEADER.size + 4 * samples
        self.high = np.frombuffer(data, np.uint8, size, start)
        self.low = np.frombuffer(data, np.uint8, -(-self.count * self.width // 8), start + size)

    def select(self, i: int) -> int:
        """The value at position ``i``."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        position, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte = position // 8
        left += int(np.unpackbits(self.high[byte : byte + 1], bitorder="little")[: position % 8].sum())
        while left >= (ones := int(self.high[byte]).bit_count()):
            left, byte = left - ones, byte + 1
        bits = np.flatnonzero(np.unpackbits(self.high[byte : byte + 1], bitorder="little"))
        first = i * self.width
        tail = np.unpackbits(self.low[first // 8 : (first + self.width + 7) // 8], bitorder="little")
        low = sum(int(b) << k for k, b in enumerate(tail[first % 8 : first % 8 + self.width]))
        return self.base + ((byte * 8 + int(bits[left]) - i) << self.width) + low

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count]
        low = np.unpackbits(self.low, count=self.count * self.width, bitorder="little").reshape(self.count, self.width)
        high = (ones - np.arange(self.count)).astype(np.uint64) << np.uint64(self.width)
        scale = np.uint64(1) << np.arange(self.width, dtype=np.uint64)
        return (high + (low * scale).sum(axis=1, dtype=np.uint64)).astype(np.int64) + self.base
