"""Classes of texts that are nearly the same.

Texts are compared as weighted sets of shingles (five words in a row).  A
shingle weighs as often as it occurs times how rare its words are in the whole
corpus.  Improved consistent weighted sampling draws from each set shingles that
two sets share with a chance equal to their weighted Jaccard similarity; groups
of draws form bands, and texts with a band in common are candidates.  Candidates
count as near only when their exact weighted Jaccard similarity, from the whole
texts, reaches the threshold.  Classes are the connected components.

Exact copies count once.  In a bucket of candidates each text is first compared
with one leader, the text that meets most others.  Two texts that are not both
near the leader can hardly be near each other by what they share with it: they
must also share shingles that the leader lacks.  What is still in different
classes is therefore dealt anew into buckets by the rarest of those shingles, and
only inside these are texts compared with each other.  A large group of copies
that each have their own changes so stays linear in its size.

Defined cases: a text of fewer than five words is one shingle; null texts and
texts without words are classes of their own, shared by exact copies only;
documents without an id belong to classes like all others, and a class of such
documents only has no id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import component_labels, packed
from ledgerline.llm.shingles import mix, run_hashes, word_hashes
from ledgerline.llm.words import portions
from ledgerline.session import materialize

SHINGLE_WORDS = 5
BANDS, ROWS = 12, 3  # at a similarity of 0.8, two texts share a band with a chance of 0.9997
WORD_CELLS = 1 << 18  # counters of document frequency; words that share one look a little more common
SLICE = 1 << 14
HASHED_AT_ONCE = 1 << 19  # characters; hashing takes about 50 bytes for each
VARIATES = 1 << 14  # random numbers kept for each draw; shingles are dealt over them
SLACK = 1e-6  # relative; covers rounding where a bound may only leave out what it is sure of


def word_weights(df: DataFrame, text: str) -> np.ndarray:
    """Inverse document frequency for every cell of hashed words, over all texts.

    The table has a fixed size, so it fits the driver and a broadcast.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, texts = np.zeros(WORD_CELLS + 1, np.int64), 0
        for batch in batches:
            for portion in portions(batch.column(0), HASHED_AT_ONCE):
                words, ends = word_hashes([(t or "").encode() for t in portion.to_pylist()])
                owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
                pairs = np.unique(owner * WORD_CELLS + (words % np.uint64(WORD_CELLS)).astype(np.int64))
                cells[:-1] += np.bincount(pairs % WORD_CELLS, minlength=WORD_CELLS)
            texts += len(batch)
        if texts:
            cells[-1] = texts
            parts = [cells[i : i + SLICE] for i in range(0, WORD_CELLS + 1, SLICE)]
            counts = pa.array([p.astype("<i8").tobytes() for p in parts], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), counts], names=["slice", "counts"])

    def add(part: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, "<i8") for c in part["counts"].to_pylist())
        return pa.table({"slice": part["slice"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    layout = "slice int, counts binary"
    slices = df.select(text).mapInArrow(count, layout).groupBy("slice").applyInArrow(add, layout).collect()
    if not slices:
        return np.ones(WORD_CELLS, np.float32)
    cells = np.concatenate([np.frombuffer(r["counts"], "<i8") for r in sorted(slices, key=lambda r: r["slice"])])
    return np.log1p(cells[-1] / np.maximum(cells[:-1], 1)).astype(np.float32)


def weighted_shingles(words: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of a text, ascending by hash, what each weighs, and how often it occurs."""
    length = min(SHINGLE_WORDS, len(words))
    if not length:
        return np.zeros(0, np.uint64), np.zeros(0, np.float32), np.zeros(0, np.int64)
    hashes, first, times = np.unique(run_hashes(words, length), return_index=True, return_counts=True)
    sums = np.concatenate(([0.0], np.cumsum(weights[(words % np.uint64(WORD_CELLS)).astype(np.int64)], dtype=np.float64)))
    return hashes, (times * (sums[first + length] - sums[first]) / length).astype(np.float32), times


class Sampler:
    """Improved consistent weighted sampling with ``BANDS * ROWS`` draws."""

    def __init__(self) -> None:
        draws, random = BANDS * ROWS, np.random.default_rng(5)
        self.factor = random.integers(1 << 63, size=(draws, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.row = np.arange(draws)[:, None] * VARIATES
        gamma = random.gamma(2.0, size=(2, draws * VARIATES))
        self.rate, self.log_c = gamma[0].astype(np.float32), np.log(gamma[1]).astype(np.float32)
        self.shift = random.random(draws * VARIATES, dtype=np.float32)

    def bands(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        cell = ((hashes[None, :] * self.factor) >> np.uint64(64 - VARIATES.bit_length() + 1)).astype(np.int64) + self.row
        rate, shift = self.rate[cell], self.shift[cell]
        level = np.floor(np.log(weights)[None, :] / rate + shift)
        drawn = np.argmin(self.log_c[cell] - rate * (level - shift + 1), axis=1)
        picked = mix(hashes[drawn] + level[np.arange(len(drawn)), drawn].astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        rows = picked.reshape(BANDS, ROWS)
        band = np.arange(BANDS, dtype=np.uint64)
        for i in range(ROWS):
            band = mix(band * np.uint64(31) + rows[:, i])
        return band.view(np.int64)


def _bands(df: DataFrame, weights: Broadcast) -> DataFrame:
    """``copy`` (digest of the text), ``id``, and as ``drawn`` the bands of every
    document and what all its shingles weigh."""

    @F.arrow_udf("struct<bands:array<long>,weight:double>")
    def draw(texts: pa.Array) -> pa.Array:
        sampler, bands, totals = Sampler(), [], []
        for portion in portions(texts, HASHED_AT_ONCE):
            words, ends = word_hashes([(t or "").encode() for t in portion.to_pylist()])
            for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                hashes, weighs, _ = weighted_shingles(words[a:b], weights.value)
                bands.append(sampler.bands(hashes, weighs) if b > a else None)
                totals.append(float(weighs.sum(dtype=np.float64)))
        return pa.StructArray.from_arrays([pa.array(bands, pa.list_(pa.int64())), pa.array(totals, pa.float64())], ["bands", "weight"])

    return df.select("copy", "id", draw("text").alias("drawn"))


def _shingler(weights: np.ndarray) -> Callable[[str], tuple[np.ndarray, np.ndarray, np.ndarray, float]]:
    """Weighted shingles of a text and their sum; the last texts read are kept, for
    pairs that share one mostly follow each other."""

    @lru_cache(maxsize=32)
    def read(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        hashes, weighs, times = weighted_shingles(word_hashes([text.encode()])[0], weights)
        return hashes, weighs, times, float(weighs.sum(dtype=np.float64))

    return read


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    left, right = (texts.select(F.col("copy").alias(side), F.col("text").alias(f"{side}_text")) for side in ("a", "b"))
    return pairs.join(left, "a").join(right, "b")


def _near(pairs: DataFrame, texts: DataFrame, weights: Broadcast, similarity: float) -> DataFrame:
    """The pairs whose weighted Jaccard similarity reaches the threshold."""

    @F.arrow_udf("double")
    def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
        read, out = _shingler(weights.value), []
        for a, b in zip(left, right, strict=True):
            (h1, w1, _, all1), (h2, w2, _, all2) = read(a.as_py()), read(b.as_py())
            _, i, j = np.intersect1d(h1, h2, assume_unique=True, return_indices=True)
            shared = float(np.minimum(w1[i], w2[j]).sum(dtype=np.float64))
            out.append(shared / (all1 + all2 - shared))
        return pa.array(out, pa.float64())

    return _with_texts(pairs, texts).where(jaccard("a_text", "b_text") >= similarity).select("a", "b")


def _against_leader(pairs: DataFrame, texts: DataFrame, weights: Broadcast, similarity: float) -> DataFrame:
    """For text ``a`` and leader ``b``: their similarity, the weight they share, and
    as ``own`` the rarest shingles of which ``a`` has more than the leader, each with
    the weight that ``a`` has more in it and all later ones (``rest``).

    A text near ``a`` shares at least ``similarity`` of its weight, so of shingles
    in one fixed order it cannot miss all that come before the rest of that weight.
    """

    @F.arrow_udf("struct<jaccard:double,shared:double,own:array<struct<shingle:long,rest:float>>>")
    def compare(members: pa.Array, leaders: pa.Array) -> pa.Array:
        read, jaccards, shares, owns, rests, ends = _shingler(weights.value), [], [], [], [], [0]
        for a, b in zip(members, leaders, strict=True):
            (h1, w1, times, all1), (h2, w2, _, all2) = read(a.as_py()), read(b.as_py())
            _, i, j = np.intersect1d(h1, h2, assume_unique=True, return_indices=True)
            more = w1.astype(np.float64)
            more[i] -= np.minimum(w1[i], w2[j])
            shared = all1 - float(more.sum())
            own = np.flatnonzero(more > SLACK * w1)
            own = own[np.lexsort((h1[own], -np.round(w1[own] / times[own], 3)))]
            before = np.cumsum(more[own]) - more[own]
            jaccards.append(shared / (all1 + all2 - shared))
            shares.append(shared)
            first = before <= (1 - similarity + SLACK) * all1
            owns.append(h1[own[first]].view(np.int64))
            rests.append((all1 - shared - before[first]).astype(np.float32))
            ends.append(ends[-1] + len(owns[-1]))
        each = [pa.array(np.concatenate([np.zeros(0, kind), *parts])) for kind, parts in ((np.int64, owns), (np.float32, rests))]
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(each, ["shingle", "rest"]))
        return pa.StructArray.from_arrays([pa.array(jaccards, pa.float64()), pa.array(shares, pa.float64()), lists], ["jaccard", "shared", "own"])

    return _with_texts(pairs, texts).select("a", "b", compare("a_text", "b_text").alias("found")).select("a", "b", "found.*")


def _may_be_near(weight: str, other: str, similarity: float) -> Column:
    """Two sets cannot be more similar than their total weights are."""
    return F.least(weight, other) >= F.greatest(weight, other) * (similarity - SLACK)


def _may_share_enough(similarity: float) -> Column:
    """Two texts of one bucket share at most what both share with their leader, and of
    other shingles what follows the first that they have in common."""
    most = F.least("shared", "other_shared") + F.least("rest", "other_rest")
    return most >= (F.col("weight") + F.col("other_weight")) * (similarity / (1 + similarity) - SLACK)


def _ordered(one: str, other: str) -> list[Column]:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def _classed(members: DataFrame, classes: DataFrame) -> DataFrame:
    return members.join(classes, F.col("copy") == F.col("node"), "left").select(*members.columns, F.coalesce("component", "copy").alias("class"))


def _open(classed: DataFrame) -> DataFrame:
    """The buckets that hold several classes."""
    return classed.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.min("weight").alias("lightest")).where("low != high")


def _dealt_anew(members: DataFrame, texts: DataFrame, weights: Broadcast, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Classes after comparing each bucket with its leader, and smaller buckets that
    still hold every near pair of different classes."""
    met = members.groupBy("copy").agg(F.sum("n").alias("met"))
    rank = F.struct("met", "copies", -F.col("weight"), "copy")  # changes make a text rarer and heavier than its source
    leaders = members.join(met, "copy").groupBy("bucket").agg(F.max(rank).alias("first")).select("bucket", F.col("first.copy").alias("leader"))
    led = packed(materialize(members.join(leaders, "bucket").select("bucket", "copy", "weight", "leader"), "led"))
    pairs = led.where("copy != leader").select(F.col("copy").alias("a"), F.col("leader").alias("b")).distinct()
    compared = materialize(_against_leader(pairs, texts, weights, similarity), "leaders")
    near = compared.where(F.col("jaccard") >= similarity).select(*_ordered("a", "b")).distinct()
    classes = component_labels(packed(materialize(near, "near")), "a", "b")

    placed = _classed(led, classes)
    placed = placed.join(_open(placed).select("bucket", "lightest"), "bucket")
    used = placed.select(F.col("copy").alias("a"), F.col("leader").alias("b"), "weight").distinct()
    by_own = used.join(compared.select("a", "b", "shared", "own"), ["a", "b"]).select(F.col("a").alias("copy"), "b", "weight", "shared", F.inline("own"))
    by_own = by_own.select(F.xxhash64("b", "shingle").alias("bucket"), "copy", "weight", "shared", "rest")

    # Without such shingles two texts share no more than the lesser does with the leader:
    # that makes them near only if the other text is light enough.
    most = F.coalesce("shared", "weight") * ((1 + similarity) / similarity + SLACK) - F.col("weight")
    reach = placed.join(compared.select(F.col("a").alias("copy"), F.col("b").alias("leader"), "shared"), ["copy", "leader"], "left").withColumn("most", most)
    leader_class = _classed(led.select(F.col("leader").alias("copy")).distinct(), classes).select(F.col("copy").alias("leader"), F.col("class").alias("leader_class"))
    apart = reach.join(leader_class, "leader").where("class != leader_class and most >= lightest")
    other = reach.select("bucket", *[F.col(c).alias(f"other_{c}") for c in ("copy", "weight", "most", "class")])
    light = apart.join(other, "bucket").where("class != other_class and most >= other_weight and other_most >= weight")
    light = light.select(F.least("copy", "other_copy").alias("a"), F.greatest("copy", "other_copy").alias("b"), F.struct("copy", "weight").alias("one"), F.struct(F.col("other_copy").alias("copy"), F.col("other_weight").alias("weight")).alias("two"))
    by_pair = light.select(F.xxhash64("a", "b").alias("bucket"), F.inline(F.array("one", "two"))).distinct()
    by_pair = by_pair.select("*", F.col("weight").alias("shared"), F.lit(0.0).cast("float").alias("rest"))
    return classes, packed(materialize(by_own.unionByName(by_pair), "dealt"))


def near_duplicates(df: DataFrame, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: ``key``, ``copy`` (digest of its text),
    ``class_id`` (smallest key of its class) and ``kept``, true for the document
    of that key, or for one text of a class without keys."""
    rows = df.select(F.md5(F.coalesce(text, F.lit(""))).alias("copy"), F.col(key).alias("id"), F.col(text).alias("text"))
    weights = df.sparkSession.sparkContext.broadcast(word_weights(df, text))
    drawn = materialize(_bands(rows, weights), "bands").select("copy", "id", "drawn.*")
    each = drawn.where(F.col("bands").isNotNull()).groupBy("copy").agg(F.first("bands").alias("bands"), F.first("weight").alias("weight"), F.count("*").alias("copies"))
    members = each.select("copy", "weight", "copies", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = packed(materialize(members.join(shared, "bucket"), "buckets"))
    texts = materialize(rows.join(members.select("copy").distinct(), "copy", "left_semi").select("copy", "text").dropDuplicates(["copy"]), "candidates")

    classes, members = _dealt_anew(members, texts, weights, similarity)
    columns = ["copy", "weight", "shared", "rest", "class"]
    for compare_all in (False, True):
        placed = _classed(members, classes)
        placed = placed.join(_open(placed).select("bucket"), "bucket")
        if compare_all:
            other = placed.select("bucket", *[F.col(c).alias(f"other_{c}") for c in columns])
        else:
            leader = F.min_by(F.struct(*columns), F.xxhash64("copy")).alias("leader")
            other = placed.groupBy("bucket").agg(leader).select("bucket", *[F.col(f"leader.{c}").alias(f"other_{c}") for c in columns])
        pairs = placed.join(other, "bucket").where("class < other_class" if compare_all else "class != other_class")
        pairs = pairs.where(_may_be_near("weight", "other_weight", similarity) & _may_share_enough(similarity))
        pairs = materialize(pairs.select(*_ordered("copy", "other_copy")).distinct(), "pairs")
        if pairs.isEmpty():
            continue
        found = materialize(_near(pairs, texts, weights, similarity), "near")
        known = classes.select(F.col("node").alias("a"), F.col("component").alias("b"))  # links that hold the same classes together
        classes = component_labels(packed(known.unionByName(found)), "a", "b")

    placed = drawn.select("copy", "id").join(classes, F.col("copy") == F.col("node"), "left").select("copy", "id", F.coalesce("component", "copy").alias("class"))
    first = placed.groupBy("class").agg(F.min(F.struct(F.col("id").isNull(), "id", "copy")).alias("first"))
    return placed.join(first, "class").select(
        F.col("id").alias(key), "copy", F.col("first.id").alias("class_id"),
        (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("copy") == F.col("first.copy"))).alias("kept"),
    )


def keep_one(df: DataFrame, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``df`` with one document left of every class."""
    kept = near_duplicates(df, similarity, key, text).where("kept").select(F.col(key).alias("_kept_id"), F.col("copy").alias("_kept_copy")).distinct()
    copy = F.md5(F.coalesce(text, F.lit("")))
    same = (copy == F.col("_kept_copy")) & F.col(key).eqNullSafe(F.col("_kept_id"))
    return df.join(kept, same).dropDuplicates(["_kept_copy", "_kept_id"]).drop("_kept_copy", "_kept_id")
