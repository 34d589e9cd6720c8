"""Nearest neighbours of query vectors by multiprobe hashing.

Every row is indexed in several tables of quantised random projections.  A query
looks into its own bucket of each table and then into neighbouring ones, in order
of the estimated chance that they hold neighbours.  All rows found this way are
ranked by exact Euclidean distance.  How likely a row at a given distance is to be
found follows from the buckets visited.  Where fewer than k rows were found, or the
last of them is so far away that others as close may have been missed, the query is
compared with all rows instead.

Buckets are dealt over shards; a query goes once to each shard that holds one of
its buckets, with the list of those.  Buckets larger than ``BUCKET_ROWS`` are
split over several shards.  A shard returns at most k rows for each query.

Defined cases: vectors that are null, zero or hold null or non-finite components
take no part, nor do rows without an id; a query is never its own neighbour;
equal distances go to the smaller id; with fewer than k candidates all are
returned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.projections import Tables, length_of, matrix, usable
from ledgerline.session import materialize

SHARD_ROWS = 1 << 15
BUCKET_ROWS = 1 << 13
QUERY_BYTES = 1 << 25  # of queries that meet all rows in one pass
PAIRS = 1 << 18  # compared at once
FOUND = "query_id long, vec_id long, score double"


def closest(ids: np.ndarray, own: np.ndarray, far: np.ndarray, held: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query, row and distance of the k rows closest to each query, none beyond ``far``."""
    squares = (own**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1)
    near, other = squares - 2 * own @ vectors.T, ids[:, None] != held
    limit, wide = far**2, np.isinf(far)
    if len(held) > k + 1 and wide.any():
        limit[wide] = np.partition(near[wide], k, axis=1)[:, k]  # one may be the query itself
    # The products are rounded, so what they let through is measured again.
    query, row = np.nonzero((near <= limit[:, None] + 1e-11 * squares) & other)
    distance = np.sqrt(((vectors[row] - own[query]) ** 2).sum(axis=1))
    order = np.lexsort((held[row], distance, query))
    query = query[order]
    first = np.arange(len(query)) - np.searchsorted(query, query) < k
    return ids[query[first]], held[row[order][first]], distance[order][first]


def compare_all(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``queries`` (``id``, ``vector``, ``far``) against every row, a share of them in each pass."""

    def one_pass(asked: pa.Table) -> DataFrame:
        shared = rows.sparkSession.sparkContext.broadcast((asked["id"].to_numpy(), matrix(asked["vector"]), asked["far"].to_numpy()))

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    held, vectors, tile = batch["id"].to_numpy(), matrix(batch["vector"]), max(1, PAIRS // len(batch))
                    starts = range(0, len(shared.value[0]), tile)
                    found = [closest(*(part[i : i + tile] for part in shared.value), held, vectors, k) for i in starts]
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names=["query_id", "vec_id", "score"])

        return materialize(rows.select("id", "vector").mapInArrow(compare, FOUND), "compared")

    passes = max(1, math.ceil(queries.count() * 8 * length_of(queries, "vector") / QUERY_BYTES))
    share = F.pmod(F.xxhash64("id"), F.lit(passes))
    return reduce(DataFrame.union, [one_pass(queries.where(share == i).toArrow()) for i in range(passes)])


def nearest(
    df: DataFrame,
    is_query: Column,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
    tables: int = 8,
    directions: int = 8,
    width: float = 2.0,
    probes: int = 200,
    recall: float = 0.95,
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the distance).

    A neighbour is found with a chance of ``recall`` or more.  The settings of the
    hashing decide how many queries that takes a comparison with all rows.
    """
    rows = df.where(usable(vector) & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("asks"))
    rows = materialize(rows, "vectors")
    size = length_of(rows, "vector")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    count, shortest, longest = rows.agg(F.count("*"), F.min(norm), F.max(norm)).first()
    shared = df.sparkSession.sparkContext.broadcast(Tables(max(1, size), tables, directions, width))
    shards = max(1, math.ceil(count * tables / SHARD_ROWS))

    def unit(vectors: pa.Array) -> np.ndarray:
        x = matrix(vectors)
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    @F.arrow_udf("array<long>")
    def buckets(vectors: pa.Array) -> pa.Array:
        codes = shared.value.codes(np.floor(shared.value.places(unit(vectors))))
        return pa.array(list(codes), pa.list_(pa.int64()))

    @F.arrow_udf("struct<buckets:array<long>,reach:double>")
    def probed(vectors: pa.Array) -> pa.Array:
        hashing, codes, reach = shared.value, [], []
        lengths = np.linalg.norm(matrix(vectors), axis=1).tolist()
        for place, length in zip(hashing.places(unit(vectors)), lengths, strict=True):
            steps = np.stack([hashing.probes(table, probes) for table in place], axis=1)
            codes.append(hashing.codes(steps).ravel())
            # Of the rows in a direction that far from the query's, the closest is at a right angle, if rows are that long.
            apart = hashing.reach(place, steps.swapaxes(0, 1), recall)
            other = min(max(length * (1 - apart**2 / 2), shortest), longest)
            reach.append(math.sqrt((length - other) ** 2 + apart**2 * length * other))
        return pa.StructArray.from_arrays([pa.array(codes, pa.list_(pa.int64())), pa.array(reach, pa.float64())], names=["buckets", "reach"])

    index = rows.select("id", "vector", F.explode(buckets("vector")).alias("bucket"))
    large = materialize(
        index.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > BUCKET_ROWS).select("bucket", F.ceil(F.col("n") / BUCKET_ROWS).cast("int").alias("parts")), "large-buckets"
    )
    shard = F.pmod(F.xxhash64("bucket", "part"), F.lit(shards)).cast("int").alias("shard")
    parts = F.coalesce("parts", F.lit(1))
    index = index.join(large, "bucket", "left").withColumn("part", F.pmod(F.xxhash64("id"), parts)).select(shard, "bucket", "id", "vector")
    asks = rows.where("asks").select("id", probed("vector").alias("probed"))
    asked = asks.select("id", "probed.reach", F.explode("probed.buckets").alias("bucket")).join(large, "bucket", "left")
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), (parts - 1).cast("long")))).select(shard, "bucket", "id", "reach")
    asked = asked.groupBy("shard", "id").agg(F.collect_set("bucket").alias("buckets"), F.first("reach").alias("reach")).join(rows.select("id", "vector"), "id")
    asked = asked.select(F.col("shard").alias("home"), F.col("id").alias("query"), F.col("vector").alias("own"), "buckets", "reach")

    def search(queries: pa.Table, held: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(queries) and len(held):
            held = held.sort_by("bucket")
            codes, ids, vectors = held["bucket"].to_numpy(), held["id"].to_numpy(), matrix(held["vector"])
            for query, own, wanted, reach in zip(*(queries[c].to_pylist() if c != "own" else matrix(queries[c]) for c in ("query", "own", "buckets", "reach")), strict=True):
                starts, ends = (np.searchsorted(codes, wanted, side=side) for side in ("left", "right"))
                picked = np.concatenate([np.arange(a, b) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
                picked = picked[ids[picked] != query].astype(np.int64)
                _, first = np.unique(ids[picked], return_index=True)  # a row comes once for each table
                picked = picked[first]
                distance = np.sqrt(((vectors[picked] - own) ** 2).sum(axis=1))
                best = np.lexsort((ids[picked], distance))[:k]
                found.append((np.full(len(best), query), ids[picked][best], distance[best], np.full(len(best), reach)))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.zeros(0)] * 4
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
        return pa.table([pa.array(c).cast(t) for c, t in zip(columns, kinds, strict=True)], names=["query_id", "vec_id", "score", "reach"])

    def ranked(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    found = asked.groupBy("home").cogroup(index.groupBy("shard")).applyInArrow(search, f"{FOUND}, reach double")
    found = materialize(ranked(found), "found")
    ends = found.groupBy("query_id").agg(F.count("*").alias("n"), F.max("score").alias("last"), F.first("reach").alias("reach"))
    full = F.coalesce(F.col("n") >= k, F.lit(False))
    unsure = rows.where("asks").join(ends, F.col("id") == F.col("query_id"), "left").where(~full | (F.col("last") >= F.col("reach")))
    unsure = materialize(unsure.select("id", "vector", F.when(full, F.col("last")).otherwise(float("inf")).alias("far")), "unsure-queries")
    columns = ["query_id", "rank", "vec_id", "score"]
    sure = found.join(unsure.select("id"), F.col("query_id") == F.col("id"), "left_anti").select(columns)
    return sure if unsure.isEmpty() else sure.union(ranked(compare_all(rows, unsure, k)).select(columns))
