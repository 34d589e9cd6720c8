"""Byte-level BPE encoding and decoding of a text column.

Text is cut into pre-tokens by a split pattern.  A pre-token that is itself in
the vocabulary is resolved by a minimal perfect hash; every other one starts as
single bytes linked to their neighbours, and a heap yields the adjacent pair of
lowest rank until no pair is left in the vocabulary.  No special tokens are
recognised: their strings are ordinary text.

Defined cases: null text encodes like empty text, to an empty array; texts of
any length are encoded whole; other columns pass through unchanged.  Letter and
number classes are those of the ``regex`` package's Unicode tables.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import Memo, encode_words, portions

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEMO_WORDS = 1 << 19  # per Python worker; a word and its ids take about 200 bytes


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a rank file: base64 token, space, rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PerfectHash:
    """Minimal perfect hash of byte strings: n keys in exactly n slots.

    Keys fall into small buckets; each bucket, largest first, gets the first
    seed that sends all its keys to free slots.  Buckets with one key name one
    of the slots left over.
    """

    def __init__(self, keys: list[bytes]) -> None:
        self.size = len(keys)
        buckets: dict[int, list[int]] = {}
        for i, key in enumerate(keys):
            buckets.setdefault(xxhash.xxh3_64_intdigest(key) % max(1, self.size), []).append(i)
        self.seeds = [0] * self.size  # above 0: a seed; below 0: -1 - slot
        self.keys: list[bytes] = [b""] * self.size
        self.order = [0] * self.size  # slot -> position of its key in ``keys``
        free = [True] * self.size
        for bucket, members in sorted(buckets.items(), key=lambda item: -len(item[1])):
            if len(members) == 1:
                break
            seed = 1
            while True:
                slots = {xxhash.xxh3_64_intdigest(keys[i], seed) % self.size for i in members}
                if len(slots) == len(members) and all(free[s] for s in slots):
                    break
                seed += 1
            self.seeds[bucket] = seed
            for i in members:
                self._place(xxhash.xxh3_64_intdigest(keys[i], seed) % self.size, i, keys, free)
        left = (slot for slot in range(self.size) if free[slot])
        for bucket, members in buckets.items():
            if len(members) == 1:
                slot = next(left)
                self.seeds[bucket] = -1 - slot
                self._place(slot, members[0], keys, free)

    def _place(self, slot: int, i: int, keys: list[bytes], free: list[bool]) -> None:
        free[slot], self.keys[slot], self.order[slot] = False, keys[i], i

    def find(self, key: bytes) -> int:
        """Position of ``key`` among the keys, or -1."""
        if not self.size:
            return -1
        seed = self.seeds[xxhash.xxh3_64_intdigest(key) % self.size]
        slot = -1 - seed if seed < 0 else xxhash.xxh3_64_intdigest(key, seed) % self.size
        return self.order[slot] if self.keys[slot] == key else -1


class ByteBpe:
    """Encoder and decoder of one vocabulary; ids are packed as little-endian uint32."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks, self.pattern = ranks, pattern
        self.whole = PerfectHash(list(ranks))
        self.ids = np.fromiter(ranks.values(), dtype="<u4", count=len(ranks))
        self._prepare()

    def _prepare(self) -> None:
        self.split = regex.compile(self.pattern).findall
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.blank_run = regex.compile(r"\s[ ]").search
        self.pre_tokens = Memo(self._pre_token, MEMO_WORDS)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("split", "tokens", "blank_run", "pre_tokens")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()

    def encode(self, texts: list[str]) -> list[bytes]:
        """White space after anything else always starts a new pre-token, so a text
        whose spaces all stand alone can be cut at them and encoded by word."""
        whole = [self.blank_run(text) is not None for text in texts]
        rest = encode_words(pa.array(["" if w else t for w, t in zip(whole, texts, strict=True)], pa.large_string()), self._word, skip_first=True)
        return [self._pieces(t if w else t.partition(" ")[0]) + r for w, t, r in zip(whole, texts, rest, strict=True)]

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of every text; null is empty."""
        for portion in portions(texts):
            yield from self.encode(portion.fill_null("").to_pylist())

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))

    def _pieces(self, text: str) -> bytes:
        return b"".join(map(self.pre_tokens.__getitem__, self.split(text)))

    def _word(self, word: str) -> bytes:
        """Ids of a word and the space before it."""
        if word.isalpha():
            return self.pre_tokens[" " + word]
        if word[:-1].isalpha():
            return self.pre_tokens[" " + word[:-1]] + self.pre_tokens[word[-1]]
        return self._pieces(" " + word)

    def _pre_token(self, piece: str) -> bytes:
        raw = piece.encode("utf-8")
        found = self.whole.find(raw)
        return self.ids[found].tobytes() if found >= 0 else np.array(self.merge(raw), dtype="<u4").tobytes()

    def merge(self, raw: bytes) -> list[int]:
        """Tokens are known by where they start: ``end`` holds where each stops
        (0 once merged away), ``before`` where its left neighbour starts.  A heap
        entry is stale when the two tokens no longer span what it names."""
        rank, size = self.ranks.get, len(raw)
        end, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(r, i, i + 2) for i in range(size - 1) if (r := rank(raw[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, start, stop = heappop(heap)
            middle = end[start]
            if not middle or middle >= stop or end[middle] != stop:
                continue
            end[start], end[middle] = stop, 0
            if stop < size:
                before[stop] = start
                if (r := rank(raw[start : end[stop]])) is not None:
                    heappush(heap, (r, start, end[stop]))
            if start and (r := rank(raw[before[start] : stop])) is not None:
                heappush(heap, (r, before[start], stop))
        ids, start = [], 0
        while start < size:
            ids.append(self.ranks[raw[start : end[start]]])
            start = end[start]
        return ids


def id_lists(packed: list[bytes]) -> pa.Array:
    """Packed little-endian uint32 ids as an array of integer lists."""
    offsets = np.concatenate(([0], np.cumsum([len(p) // 4 for p in packed], dtype=np.int64))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), dtype="<i4")))


def id_rows(lists: pa.Array) -> Iterator[np.ndarray]:
    """The ids of each row; none for null."""
    offsets, ids = lists.offsets.to_numpy(), lists.values.to_numpy()
    for i, known in enumerate(lists.is_valid().to_pylist()):
        yield ids[offsets[i] : offsets[i + 1]] if known else ids[:0]


def joined(parts: pa.LargeBinaryArray) -> bytes:
    """The bytes of all parts in one piece, as Arrow already holds them."""
    _, offsets, data = parts.buffers()
    return data.to_pybytes()[: np.frombuffer(offsets, np.int64)[len(parts)]] if len(parts) else b""


def encode_text(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text.

    The vocabulary is read once, where the job is defined, and broadcast; its
    size is that of the rank file (some tens of thousands of tokens).
    """
    shared = df.sparkSession.sparkContext.broadcast(ByteBpe(read_ranks(ranks_path)))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return id_lists(list(shared.value.encode_all(texts)))

    return df.withColumn(ids, encode(F.col(text)))


def decode_ids(df: DataFrame, ranks_path: str, ids: str = "token_ids", raw: str = "decoded") -> DataFrame:
    """Add the bytes that token ids stand for; null ids give empty bytes."""
    ranks = read_ranks(ranks_path)
    by_rank = pa.array(sorted(ranks, key=ranks.get), pa.large_binary())
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("ranks must count up from 0")
    shared = df.sparkSession.sparkContext.broadcast(by_rank)

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        tokens = [shared.value.take(pa.array(row)) for row in id_rows(lists)]
        return pa.array([joined(t) for t in tokens], pa.binary())

    return df.withColumn(raw, decode(F.col(ids)))


def digest_tokens(df: DataFrame, ranks_path: str, text: str = "text", digests: str = "tokens") -> DataFrame:
    """Encode each whole text, decode its ids again, and add ``n_tokens``,
    ``ids_sha256`` (of the ids as little-endian unsigned 32-bit integers) and
    ``decoded_sha256`` as one struct.  Ids and bytes never leave the function, so
    each text is encoded once and nothing larger than a digest is returned."""
    shared = df.sparkSession.sparkContext.broadcast(ByteBpe(read_ranks(ranks_path)))

    @F.arrow_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
    def digest(texts: pa.Array) -> pa.Array:
        coder, sizes, ids, decoded = shared.value, [], [], []
        for packed in coder.encode_all(texts):
            sizes.append(len(packed) // 4)
            ids.append(hashlib.sha256(packed).hexdigest())
            decoded.append(hashlib.sha256(coder.decode(packed)).hexdigest())
        columns = [pa.array(sizes, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "ids_sha256", "decoded_sha256"])

    return df.withColumn(digests, digest(F.col(text)))
