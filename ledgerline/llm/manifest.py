"""A Merkle tree over the records of a dataset, and a proof for every record.

A level of the tree is kept as one string of hexadecimal digests, each 64
characters wide.  Parents are hashes of fixed-width substrings, three digests
each, and what stands beside a digest in its substring are its siblings.  A row
holds a block of 729 nodes, which six levels turn into a single one; the nodes
that are left of the blocks form the next, shorter table, and so on up to the
root of each group.  The roots of the groups, in their order, are the nodes of a
last tree.

Defined cases: a null field differs from an empty one; a null group comes first;
repeated records are leaves of their own, ordered by digest where they tie; a
single leaf is its own root and has no siblings; an empty table gives no rows.
Extra columns pass through whatever their names.  Records are hashed before any
row moves, so neither blocks nor shuffles hold texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ids import with_sequential_ids
from ledgerline.session import materialize

FAN = 3
DEPTH = 6  # levels within a block: 3^6 digests are 47 kB of text
BLOCK = FAN**DEPTH
WIDTH = 64
SIBLINGS = "array<struct<before:string,after:string>>"


def digest_of(*fields: str | Column) -> Column:
    """Digest of one record: every field as its length in bytes, a colon and its value, or ``-`` for null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (FAN * WIDTH)).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substr(level, i * FAN * WIDTH + 1, F.lit(FAN * WIDTH)), 256)), "")


def _siblings(level: Column, height: Column, place: Column) -> Column:
    """What stands before and after a leaf's ancestor in its run of a level."""
    node = F.floor(place / F.pow(F.lit(FAN), height)).cast("int")
    run = F.substr(level, F.floor(node / FAN).cast("int") * FAN * WIDTH + 1, F.lit(FAN * WIDTH))
    split = node % FAN * WIDTH
    return F.struct(F.substr(run, F.lit(1), split).alias("before"), F.substr(run, split + WIDTH + 1, F.lit(FAN * WIDTH)).alias("after"))


def _climb(nodes: DataFrame) -> DataFrame:
    """Blocks of ``nodes`` (group, place, size, node, row) with all their levels,
    the root of their group and the siblings between the block and that root."""
    members = F.array_sort(F.collect_list(F.struct("place", "node", "row")))
    blocks = nodes.groupBy("group", "size", F.floor(F.col("place") / BLOCK).alias("block")).agg(members.alias("members"))
    leaves = F.array_join(F.col("members.node"), "")
    height = sum((F.col("size") > FAN**j).cast("int") for j in range(DEPTH))  # a lone node is not hashed again
    steps = F.slice(F.array(*map(F.lit, range(DEPTH))), F.lit(1), height)
    levels = F.aggregate(steps, F.array(leaves), lambda low, _: F.concat(low, F.array(_parents(F.element_at(low, -1)))))
    blocks = materialize(blocks.withColumn("levels", levels), "hash-levels")
    tops = blocks.select(
        "group", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"),
        F.element_at("levels", -1).alias("node"), F.struct("block").alias("row"),
    )
    if blocks.where(F.col("size") > BLOCK).isEmpty():
        above = tops.select("group", "row.block", F.col("node").alias("root"), F.array().cast(SIBLINGS).alias("path"))
    else:
        above = _rows(_climb(tops)).select("group", "row.block", "root", "path")
    above = above.select(F.col("group").alias("_group"), F.col("block").alias("_block"), "root", "path")
    same = F.col("group").eqNullSafe(F.col("_group")) & (F.col("block") == F.col("_block"))
    return blocks.join(above, same).select("group", "block", "members", "levels", "root", "path")


def _rows(blocks: DataFrame) -> DataFrame:
    """The nodes of the blocks again, each with its own siblings up to the root."""
    nodes = blocks.select("*", F.explode("members").alias("member"))
    place = F.col("member.place") % BLOCK
    below = F.slice("levels", F.lit(1), F.size("levels") - 1)
    own = F.transform(below, lambda level, height: _siblings(level, height, place))
    return nodes.select("group", "member.node", "member.row", "root", F.concat(own, F.col("path")).alias("path"))


def prove(records: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """Add ``subroot`` (of the record's group), ``root`` and ``proof``, the
    siblings from the leaf to the root, to records that carry their digest in
    ``leaf``.  Pass the columns to keep only: a block holds 729 whole rows."""
    columns = records.columns
    rows = records.select(
        F.col(group).alias("group"), F.col(order).alias("order"), F.col(leaf).alias("node"), F.struct(*columns).alias("row")
    )
    groups = _climb(_placed(rows))
    subroots = groups.where("block = 0").select(
        F.lit(0).alias("group"), F.col("group").alias("order"), F.col("root").alias("node"), F.struct("group").alias("row")
    )
    tops = _rows(_climb(_placed(subroots))).select(
        F.col("row.group").alias("_group"), F.col("root").alias("_root"), F.col("path").alias("_path")
    )
    joined = groups.join(tops, F.col("group").eqNullSafe(F.col("_group")))
    whole = joined.withColumn("path", F.concat("path", "_path")).withColumn("root", F.struct(F.col("root").alias("sub"), F.col("_root").alias("top")))
    return _rows(whole).select("row.*", F.col("root.sub").alias("subroot"), F.col("root.top").alias("root"), F.col("path").alias("proof"))


def _placed(rows: DataFrame) -> DataFrame:
    """Places from 0 within each group, and the group's size."""
    numbered = with_sequential_ids(rows, [F.col(c).asc_nulls_first() for c in ("group", "order", "node")], "id")
    groups = numbered.groupBy(F.col("group").alias("_group")).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("size"))
    sized = numbered.join(groups, F.col("group").eqNullSafe(F.col("_group")))
    return sized.select("group", (F.col("id") - F.col("first")).alias("place"), "size", "node", "row")


def proof_digest(proof: Column) -> Column:
    """One digest for all siblings of a proof, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its siblings; a record is genuine if it equals the published root."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))
