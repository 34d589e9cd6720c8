"""Rolling hashes of word runs, computed for many texts at once.

Words are what stands between ASCII white space, as UTF-8 bytes.  Both the
bytes of a word and the words of a run are hashed as polynomials modulo 2**64
(Rabin-Karp): with running sums over all bytes or words, the hash of any stretch
is one difference and one product.  Two different runs share a hash with a
chance of about 2**-64.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95  # odd, so they have inverses


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and its inverse modulo 2**64 for i below ``size``."""

    def row(factor: int) -> np.ndarray:
        steps = np.full(size, factor, dtype=np.uint64)
        steps[:1] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return row(base), row(pow(base, -1, 1 << 64))


def powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    forward, back = _powers(base, 1 << max(16, size.bit_length()))
    return forward[:size], back[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def stretches(values: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``values[start:end]``."""
    forward, back = powers(base, len(values))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * forward, dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin and end among them."""
    data = np.frombuffer(b" ".join([*texts, b""]), dtype=np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(blank, prepend=True))  # the last byte is blank: each word starts and ends
    starts, ends = edges[::2], edges[1::2]
    text_starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)))
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return stretches(data.astype(np.uint64), BYTE_BASE, starts, ends), np.searchsorted(starts, text_starts)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` consecutive words."""
    starts = np.arange(max(0, len(words) - length + 1))
    return stretches(words, WORD_BASE, starts, starts + length) if len(starts) else np.zeros(0, np.uint64)
