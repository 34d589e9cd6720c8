"""Removing passages that already occur earlier in the corpus.

A window is a run of consecutive words of one document.  Every window has a
Rabin-Karp hash; Spark brings equal hashes of the whole corpus together, and
each word of a window that also starts earlier (in a document of smaller id, or
further up in the same one) goes.  Overlapping windows merge into maximal spans.

The corpus is cut into blocks of consecutive documents of bounded size.  A block
sends each distinct hash once, so a passage that half the corpus shares costs
one entry a block; hashes go out sorted, as differences, and split by range.
What comes back for each is one bit: seen in an earlier block or not.

Defined cases: null text has no words; documents without an id come first;
documents with the same id follow the order of their texts; texts shorter than a
window are kept whole.  Documents of one id must fit in a task's memory.
"""

from __future__ import annotations

import math
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shingles import run_hashes, word_hashes
from ledgerline.session import shuffle_partitions

BLOCK_BYTES = 8 << 20
RANGE_BYTES = 32 << 20  # of text whose hashes one task compares, about a sixth as many hashes
HASH_TEXTS = 1 << 20  # bytes hashed at a time, to keep helper arrays small
RESULT = "key long, text string, n_words long, n_removed long, spans array<struct<start:long,end:long>>"
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
EARLIEST = -(1 << 63)  # stands for a missing id


def _windows(texts: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows, the word each starts at, and the word each text starts at."""
    hashes, places, bounds, words, start = [], [], [np.zeros(1, np.int64)], 0, 0
    while start < len(texts):
        stop, size = start, 0
        while stop < len(texts) and (stop == start or size + len(texts[stop]) <= HASH_TEXTS):
            size += len(texts[stop])
            stop += 1
        own, ends = word_hashes(texts[start:stop])
        runs = run_hashes(own, window)
        text = np.searchsorted(ends, np.arange(len(runs)), side="right")
        inside = np.flatnonzero(np.arange(len(runs)) + window <= ends[np.minimum(text, len(ends) - 1)])
        hashes.append(runs[inside])
        places.append(inside + words)
        bounds.append(ends[1:] + words)
        words, start = words + len(own), stop
    return np.concatenate(hashes), np.concatenate(places), np.concatenate(bounds)


def _ordered(block: pa.Table) -> tuple[pa.Table, list[bytes]]:
    block = block.sort_by([("key", "ascending"), ("text", "ascending")])
    return block, [(t or "").encode() for t in block["text"].to_pylist()]


def _pack(sorted_hashes: np.ndarray) -> bytes:
    """Differences of ascending hashes, in as few bytes each as the largest needs."""
    steps = np.diff(sorted_hashes, prepend=np.uint64(0))
    width = max(1, -(-int(steps[1:].max(initial=0)).bit_length() // 8))
    rest = steps[1:].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    return bytes([width]) + steps[:1].astype("<u8").tobytes() + rest.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    width = data[0]
    rest = np.frombuffer(data, np.uint8, offset=9).reshape(-1, width)
    steps = np.zeros((len(rest) + 1, 8), np.uint8)
    steps[0], steps[1:, :width] = np.frombuffer(data, np.uint8, 8, 1), rest
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64)


def remove_repeats(df: DataFrame, window: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, its kept words joined by single spaces, how
    many words it had and lost, and the spans of words removed (end exclusive)."""
    rows = df.select(F.coalesce(F.col(key).cast("long"), F.lit(EARLIEST)).alias("key"), F.col(text).alias("text"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    ranges = 1 << max(0, math.ceil(math.log2(max(1, size / RANGE_BYTES))))
    shift = np.uint64(64 - int(math.log2(ranges)))
    cuts = rows.agg(F.percentile_approx("key", [i / blocks for i in range(1, blocks)] or [0.5], F.lit(max(10_000, 10 * blocks)))).first()[0]
    limits = np.array(sorted(set(cuts or [])), dtype=np.int64)

    @F.arrow_udf("int")
    def block_of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(limits, keys.to_numpy(zero_copy_only=False)), pa.int32())

    # Read twice, shuffled once: both uses below share this exchange.
    placed = rows.withColumn("block", block_of("key")).repartition(shuffle_partitions(df.sparkSession), "block")

    def send(block: pa.Table) -> pa.Table:
        number = block["block"][0].as_py()
        hashes = np.unique(_windows(_ordered(block)[1], window)[0])
        part = (hashes >> shift).astype(np.int64) if ranges > 1 else np.zeros(len(hashes), np.int64)
        edges = np.flatnonzero(np.diff(part, prepend=-1, append=ranges))
        out = [(int(part[a]), number, _pack(hashes[a:b])) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        columns = list(zip(*out, strict=True)) or [(), (), ()]
        return pa.table({"part": pa.array(columns[0], pa.int32()), "block": pa.array(columns[1], pa.int32()), "hashes": pa.array(columns[2], pa.binary())})

    def compare(part: pa.Table) -> pa.Table:
        part = part.sort_by("block")
        each = [_unpack(h) for h in part["hashes"].to_pylist()]
        every = np.concatenate(each)
        order = np.argsort(every, kind="stable")
        seen = np.zeros(len(every), bool)
        seen[order[1:]] = every[order[1:]] == every[order[:-1]]
        bits = [np.packbits(s).tobytes() for s in np.split(seen, np.cumsum([len(e) for e in each])[:-1])]
        return pa.table({"block": part["block"], "part": part["part"], "size": pa.array([len(e) for e in each], pa.int32()), "seen": pa.array(bits, pa.binary())})

    def cut(block: pa.Table, marks: pa.Table) -> pa.Table:
        block, texts = _ordered(block)
        hashes, places, bounds = _windows(texts, window)
        marks = marks.sort_by("part")
        seen = [np.unpackbits(np.frombuffer(b, np.uint8), count=n) for n, b in zip(marks["size"].to_pylist(), marks["seen"].to_pylist(), strict=True)]
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        later = np.ones(len(hashes), bool)
        later[first] = False
        if len(hashes):
            later |= np.concatenate(seen)[which].astype(bool)
        covered = np.zeros(int(bounds[-1]) + 1, np.int64)
        np.add.at(covered, places[later], 1)
        np.add.at(covered, places[later] + window, -1)
        keep = np.cumsum(covered)[:-1] == 0
        kept, removed, spans = [], [], []
        for words, a, b in zip(map(bytes.split, texts), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            own = keep[a:b]
            gone = b - a - int(np.count_nonzero(own))
            edges = np.flatnonzero(np.diff(~own, prepend=False, append=False)).tolist() if gone else []
            kept.append(b" ".join(compress(words, own.tolist()) if gone else words).decode())
            removed.append(gone)
            spans.append([{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2], strict=True)])
        return pa.table({
            "key": block["key"], "text": pa.array(kept, pa.string()), "n_words": pa.array(np.diff(bounds)),
            "n_removed": pa.array(removed, pa.int64()), "spans": pa.array(spans, SPANS),
        })

    sent = placed.groupBy("block").applyInArrow(send, "part int, block int, hashes binary")
    marks = sent.groupBy("part").applyInArrow(compare, "block int, part int, size int, seen binary")
    done = placed.groupBy("block").cogroup(marks.groupBy("block")).applyInArrow(cut, RESULT)
    return done.withColumn("key", F.nullif("key", F.lit(EARLIEST))).withColumnRenamed("key", key)
