"""The trie of all conversations: one node for every distinct run of first turns.

The trie is built by van Emde Boas recursion.  Conversations are cut at half of
the greatest depth; the first halves spell an upper trie, the second halves a
forest of lower tries, each named after the prefix it was cut from.  Equal
pieces of one trie count as one from there on.  All halves have the same height,
so each step cuts every trie and forest at once, until a piece is a single turn:
a node.  On the way back, the totals of each lower trie are grafted onto the
prefix it was cut from and that prefix's ancestors in the upper trie.

A prefix is named by 128 bits that combine the digests of its turns with their
positions, so a name follows from any cut alike.

Defined cases: turns are ordered by ``turn``, null first, then by role and text;
a null role or text equals an empty one; a repeated turn is a turn of its own;
conversations without turns end at the root if their ids are given; an empty
table gives no nodes; extra columns are ignored.  A conversation's turns travel
as digests, 24 bytes a turn in one row, never as texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize

NAME = ["a", "b"]
TURNS = "array<struct<a:bigint,b:bigint,bytes:bigint>>"
IDS_IN_A_BLOCK = 1 << 16


def _after(name: Column, turn: Column) -> Column:
    return F.struct(name["a"].bitwiseXOR(turn["a"]).alias("a"), name["b"].bitwiseXOR(turn["b"]).alias("b"))


def _name(start: Column, turns: Column) -> Column:
    """Name of the prefix that ``turns`` extend ``start`` to."""
    return F.aggregate(turns, start, _after)


def _sequences(turns: DataFrame) -> DataFrame:
    """The turns of each conversation as digests that depend on their position."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256))
    one = F.struct("turn", content.alias("content"), F.octet_length(text).cast("long").alias("bytes"))
    ordered = F.array_sort(F.collect_list(one))

    def placed(turn: Column, i: Column) -> Column:
        return F.struct(
            F.xxhash64(i, turn["content"]).alias("a"), F.xxhash64(turn["content"], i).alias("b"), turn["bytes"].alias("bytes")
        )

    return turns.groupBy("conv_id").agg(ordered.alias("turns")).select("conv_id", F.transform("turns", placed).alias("turns"))


def _distinct(pieces: DataFrame) -> DataFrame:
    """Equal pieces of one trie become one that stands for all their conversations."""
    return pieces.groupBy("start", "top", "turns").agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("goes_on").alias("goes_on")
    )


def _grow(pieces: DataFrame, height: int) -> DataFrame:
    """Nodes of all tries that the pieces spell, with totals of each node's
    subtree within its own trie."""
    if height == 1:
        turn = F.col("turns")[0]
        return pieces.select(
            _after(F.col("top"), turn).alias("name"), F.col("top").alias("parent"), (F.col("start") + 1).alias("depth"),
            "conv_id", "n_convs", (~F.col("goes_on")).cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * turn["bytes"]).alias("saved_tokens"),
        )
    half = height // 2
    first = F.slice("turns", F.lit(1), F.lit(half))
    rest = F.slice("turns", F.lit(half + 1), F.lit(half))
    longer = F.size("turns") > half
    upper = F.struct(F.col("start").alias("start"), F.col("top").alias("top"), first.alias("turns"), (longer | F.col("goes_on")).alias("goes_on"))
    lower = F.struct((F.col("start") + half).alias("start"), _name(F.col("top"), first).alias("top"), rest.alias("turns"), F.col("goes_on"))
    both = pieces.select("n_convs", "conv_id", F.explode(F.when(longer, F.array(upper, lower)).otherwise(F.array(upper))).alias("piece"))
    halves = materialize(_distinct(both.select("piece.*", "n_convs", "conv_id")), "trie-pieces")
    nodes = materialize(_grow(halves, half), "trie-nodes")

    roots = nodes.where((F.col("depth") - 1) % height == half)  # first nodes of the lower tries
    grafts = roots.groupBy("parent").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    ancestors = F.transform(F.sequence(F.lit(1), F.lit(half)), lambda n: _name(F.col("top"), F.slice("turns", F.lit(1), n)))
    cut = halves.where((F.col("start") % height == 0) & (F.size("turns") == half) & F.col("goes_on"))
    paths = cut.select(_name(F.col("top"), F.col("turns")).alias("parent"), ancestors.alias("ancestors"))
    added = grafts.join(paths, "parent").select(F.explode("ancestors").alias("name"), "n_leaves", "saved_tokens")
    everything = nodes.unionByName(added, allowMissingColumns=True)
    return everything.groupBy("name").agg(
        *(F.max(c).alias(c) for c in ("parent", "depth", "conv_id", "n_convs")),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"),
    )


def _digest_lists(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each name's blocks of ids, which arrive sorted by name and block."""
    name, digest = None, None
    for part in parts:
        done = []
        for a, b, ids in zip(part["a"], part["b"], part["ids"], strict=True):
            if (a, b) != name:
                if digest:
                    done.append((*name, digest.hexdigest()))
                name, digest = (a, b), hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
    if digest:
        yield pd.DataFrame([(*name, digest.hexdigest())], columns=["a", "b", "ends_sha256"])


def _ends(ends: DataFrame) -> DataFrame:
    """Digest of the ids of all conversations that end at each node.

    Ids are joined block by block in many tasks.  Only the digest itself has to
    read a node's blocks in order, which it does as a stream.
    """
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    blocks = ends.groupBy("name", F.floor(F.col("conv_id") / IDS_IN_A_BLOCK).alias("block")).agg(ids.alias("ids"))
    streams = blocks.select("name.*", "block", "ids").repartition(*NAME).sortWithinPartitions(*NAME, "block")
    return streams.mapInPandas(_digest_lists, "a long, b long, ends_sha256 string").select(F.struct(*NAME).alias("name"), "ends_sha256")


def build(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Nodes of the trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` may list ids (conv_id) that have no turns.  A node has the
    smallest id of the conversations that start with it, its depth, its parent's
    smallest id, the numbers of conversations, children and leaves below it, the
    bytes of text that sharing its subtree saves, and a digest of the ids that
    end there.
    """
    sequences = _sequences(turns)
    if conversations is not None:
        empty = conversations.select("conv_id").distinct().join(turns.select("conv_id").distinct(), "conv_id", "left_anti")
        sequences = sequences.unionByName(empty.withColumn("turns", F.array().cast(TURNS)))
    sequences = materialize(sequences, "turn-digests")
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    longest = sequences.agg(F.max(F.size("turns"))).first()[0]
    if longest is None:
        longest = 0
    pieces = sequences.where(F.size("turns") > 0).select(
        F.lit(0).alias("start"), root.alias("top"), "turns", F.lit(1).cast("long").alias("n_convs"), "conv_id", F.lit(False).alias("goes_on")
    )
    nodes = materialize(_grow(_distinct(pieces), 1 << max(0, longest - 1).bit_length()), "trie")

    top = nodes.where("depth = 1").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    members = sequences.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    first = members.crossJoin(top).select(  # two single rows
        root.alias("name"), F.lit(None).cast("struct<a:bigint,b:bigint>").alias("parent"), F.lit(0).alias("depth"), "conv_id", "n_convs",
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
    )
    whole = nodes.unionByName(first)
    parents = whole.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.groupBy(F.col("parent").alias("name")).agg(F.count(F.lit(1)).alias("n_children"))
    ends = _ends(sequences.select(_name(root, F.col("turns")).alias("name"), "conv_id"))
    joined = whole.join(parents, "parent", "left").join(children, "name", "left").join(ends, "name", "left")
    return joined.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
