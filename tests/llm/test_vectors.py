"""Vector links and search against comparing every pair."""

import math

import numpy as np

from ledgerline.llm import near_vectors, vector_search
from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def made_up(seed=4):
    random = np.random.default_rng(seed)
    base = random.normal(size=(150, 16))
    near = base[:40] + random.normal(scale=0.03, size=(40, 16))
    vectors = np.concatenate([base, near, np.repeat(base[:1], 30, axis=0)])
    rows = [(i, v.tolist(), i % 2 if i < 190 else 0, "x") for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [None, *[1.0] * 15], [math.nan] * 16, [math.inf] * 16]
    return rows, rows + [(1000 + 100 * i, v, 0, "x") for i, v in enumerate(odd)] + [(2000, rows[0][1], None, "x")]


def test_links(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CHUNK", 8)  # large buckets are split
    good, rows = made_up()
    unit = np.array([r[1] for r in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in good])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :])
    reach = np.linalg.matrix_power(near.astype(float), 8) > 0
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i in range(len(good)):
        first = int(np.flatnonzero(reach[i])[0])
        assert got[i] == (near[i].sum() - 1, first, first == i)
    assert all(got[r[0]] == (0, r[0], True) for r in rows[len(good) :])


def test_links_of_repeated_ids(spark):
    """Rows that share an id but not their vector count on their own."""
    one, other, third = [1.0, 0.0, 0.1], [0.0, 1.0, 0.0], [1.0, 0.01, 0.1]
    rows = [(7, one), (7, other), (7, other), (5, third), (9, [0.0, 0.0, 1.0])]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, label int")
    got = sorted(tuple(r) for r in near_vectors.near_vectors(df).collect())
    assert got == [(5, 1, 5, True), (7, 1, 5, False), (7, 1, 7, True), (7, 1, 7, True), (9, 0, 9, True)]


def test_search(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BUCKET_ROWS", 10)
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 200)
    good, rows = made_up()
    vectors, hits = np.array([r[1] for r in good]), 0
    df = spark.createDataFrame(rows[:-1], SCHEMA)
    found = vector_search.nearest(df, F.col("vec_id") % 10 == 0, k=5).orderBy("query_id", "rank").collect()
    assert {r.query_id for r in found} == set(range(0, len(good), 10))
    for query in range(0, len(good), 10):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        own = [r for r in found if r.query_id == query]
        assert [r.rank for r in own] == [1, 2, 3, 4, 5] and all(abs(r.score - distance[r.vec_id]) < 1e-12 for r in own)
        distance[query] = np.inf
        hits += len({r.vec_id for r in own} & set(np.lexsort((np.arange(len(good)), distance))[:5].tolist()))
    assert hits >= 0.9 * 5 * len(range(0, len(good), 10))
    assert vector_search.nearest(df.limit(0), F.lit(True)).count() == 0
    assert near_vectors.near_vectors(df.limit(0)).count() == 0


def test_search_finds_every_neighbour(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BYTES", 16 * 8 * 10)  # several passes
    random = np.random.default_rng(5)
    lone = random.normal(size=(8, 16))
    tight = random.normal(size=16) + random.normal(scale=0.01, size=(600, 16))
    for vectors in (lone, np.concatenate([lone, tight, np.repeat(tight[:1], 20, axis=0)])):
        df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        got = {(r.query_id, r["rank"]): r.vec_id for r in vector_search.nearest(df, F.col("vec_id") < 30, k=10).collect()}
        expected = {}
        for query in range(min(30, len(vectors))):
            distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
            order = [i for i in np.lexsort((np.arange(len(vectors)), distance)).tolist() if i != query][:10]
            expected |= {(query, rank): i for rank, i in enumerate(order, 1)}
        assert got == expected
