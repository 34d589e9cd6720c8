"""Links between embeddings of almost the same direction.

Normalised vectors fall into buckets of quantised random projections, in several
tables.  Vectors of one group (label) that share a bucket are compared by exact
cosine.  A pair counts in the first table in which it meets, so the number of
links is exact without any list of pairs.

Equal vectors are compared once and counted as often as they occur.  Large
buckets are cut into chunks, and every two chunks are compared in a task of
their own; a task returns counts and a spanning forest of the links it saw.

Defined cases: vectors that are null, zero or hold null or non-finite
components, and vectors without a label, have no links and stand alone;
rows that repeat an id are separate vectors with that id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import component_labels
from ledgerline.llm.projections import Tables, length_of, matrix, usable
from ledgerline.session import materialize

TABLES, DIRECTIONS, WIDTH = 20, 12, 2.0  # two vectors at cosine 0.98 meet in some table with a chance of 0.9999
CHUNK = 512


def _forest(near: np.ndarray) -> np.ndarray:
    """The smallest position each row reaches over a symmetric matrix of links."""
    label = np.arange(len(near))
    while True:
        least = np.minimum(label, np.where(near, label[None, :], len(near)).min(axis=1))
        least = least[least]
        if np.array_equal(least, label):
            return label
        label = least


def _compare(batches: Iterator[pa.RecordBatch], least_cosine: float) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by (bucket, i, j): one run is one pair of chunks to compare."""

    def runs() -> Iterator[pa.Table]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            keys = np.stack([rows[c].to_numpy() for c in ("bucket", "i", "j")])
            edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                yield rows.slice(a, b - a)
            rest = rows.slice(edges[-1])
        if rest is not None:
            yield rest

    held: list[list[np.ndarray]] = []

    def flush() -> pa.RecordBatch:
        columns = [np.concatenate(c) for c in zip(*held, strict=True)]
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["node", "other", "links"])

    for run in runs():
        if len(run) < 2:
            continue
        nodes, times = run["node"].to_numpy(), run["times"].to_numpy()
        vectors, codes, table = matrix(run["vector"]), matrix_of_codes(run["codes"]), run["table"][0].as_py()
        near = vectors @ vectors.T >= least_cosine
        for earlier in range(table):
            near &= codes[:, earlier][:, None] != codes[:, earlier][None, :]
        if run["i"][0].as_py() != run["j"][0].as_py():
            chunk = run["chunk"].to_numpy()
            near &= chunk[:, None] != chunk[None, :]
        np.fill_diagonal(near, False)
        links = near @ times
        linked = np.flatnonzero(links)
        if len(linked):
            held.append([nodes[linked], nodes[_forest(near)[linked]], links[linked]])
        if len(held) >= 1000:
            yield flush()
    if held:
        yield flush()


def matrix_of_codes(codes: pa.ChunkedArray) -> np.ndarray:
    return codes.combine_chunks().flatten().to_numpy().reshape(len(codes), -1)


def near_vectors(df: DataFrame, cosine: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per row of ``df``: ``key``, ``n_links``, ``component_id`` (smallest
    key reachable over links) and ``kept`` (the key is that of its component)."""
    rows = df.select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    rows = rows.withColumn("compared", usable("vector") & F.col("label").isNotNull() & F.col("id").isNotNull())
    part = rows.where("compared")
    size = length_of(part, "vector")
    alone = df.select(key, F.lit(0).cast("long").alias("n_links"), F.col(key).alias("component_id"), F.lit(True).alias("kept"))
    if not size:
        return alone
    tables = df.sparkSession.sparkContext.broadcast(Tables(size, TABLES, DIRECTIONS, WIDTH))

    @F.arrow_udf("struct<vector:array<double>,codes:array<long>>")
    def place(vectors: pa.Array) -> pa.Array:
        unit = matrix(vectors)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        codes = tables.value.codes(np.floor(tables.value.places(unit)))
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]) for x in (unit, codes)]
        kinds = (pa.list_(pa.float64()), pa.list_(pa.int64()))
        return pa.StructArray.from_arrays([x.cast(k) for x, k in zip(lists, kinds, strict=True)], ["vector", "codes"])

    distinct = part.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("times"))
    # Ids may repeat with other vectors, so nodes get numbers of their own, fixed once stored.
    nodes = materialize(
        distinct.select(F.monotonically_increasing_id().alias("node"), "label", "first", "times", F.col("vector").alias("original"), place("vector").alias("placed")), "vectors"
    )
    met = nodes.select("node", "label", F.posexplode("placed.codes").alias("table", "code"))
    met = met.select("node", "table", F.xxhash64("label", "table", "code").alias("bucket"))
    sizes = met.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket", F.ceil(F.col("n") / CHUNK).cast("int").alias("chunks"))
    split = met.join(sizes, "bucket").withColumn("chunk", F.pmod(F.xxhash64("node"), "chunks").cast("int"))
    other = split.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    units = other.select("node", "table", "bucket", "chunk", F.least("chunk", "with").alias("i"), F.greatest("chunk", "with").alias("j"))
    units = units.join(nodes.select("node", "times", "placed.*"), "node").repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")
    found = materialize(units.mapInArrow(lambda batches: _compare(batches, cosine), "node long, other long, links long"), "vector-links")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = component_labels(found, "node", "other").join(nodes.select("node", "first"), "node")
    smallest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = classes.join(smallest, "component").select("node", "component_id")
    known = nodes.join(links, "node", "left").join(classes, "node", "left").select(
        "label", F.col("original").alias("vector"), (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"),
        F.coalesce("component_id", "first").alias("component_id"),
    )
    joined = rows.alias("r").join(known.alias("k"), F.col("r.compared") & (F.col("r.label") == F.col("k.label")) & (F.col("r.vector") == F.col("k.vector")), "left")
    component = F.coalesce("component_id", "id")
    return joined.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
