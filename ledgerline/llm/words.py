"""Encoding texts word by word, each distinct word once."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Memo(dict):
    """A dictionary that computes missing values and never outgrows ``limit``.

    When full it starts afresh: words of natural text repeat so often that the
    common ones are back at once, and results never depend on what it holds.
    """

    def __init__(self, compute: Callable[[Hashable], object], limit: int) -> None:
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key: Hashable) -> object:
        value = self.compute(key)
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value


def portions(texts: pa.Array, size: int = 1 << 22) -> Iterator[pa.Array]:
    """Consecutive texts of about ``size`` characters in all, one at least, so that
    what is held for a batch does not depend on how long its texts are."""
    lengths = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
    portion = np.cumsum(lengths, dtype=np.int64) // size
    edges = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(texts)]
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        if end > start:
            yield texts.slice(start, end - start)


def encode_words(texts: pa.Array, encode: Callable[[str], bytes], skip_first: bool = False) -> list[bytes]:
    """The codes of each text's words, cut at single spaces and joined again.

    ``skip_first`` leaves out the first word of each text, for codes that depend
    on the space before a word.
    """
    words = pc.split_pattern(texts, " ")
    known = words.flatten().dictionary_encode()
    codes = pa.array(map(encode, known.dictionary.to_pylist()), pa.large_binary())
    packed = codes.take(known.indices)
    places = np.frombuffer(packed.buffers()[1], np.int64, len(packed) + 1) if len(packed) else np.zeros(1, np.int64)
    data = memoryview(packed.buffers()[2] or b"")
    ends = words.offsets.to_numpy() - words.offsets[0].as_py()
    starts, stops = places[ends[:-1] + skip_first], places[ends[1:]]
    return [bytes(data[a:b]) for a, b in zip(starts.tolist(), stops.tolist(), strict=True)]
