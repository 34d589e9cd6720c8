"""Documents dealt to shards by a tree of weighted hash draws.

A tree has regions, racks and shards.  At each level every child draws a number
from its name and the document's key, scaled by the child's weight (the sum of
the shards below it), and the smallest draw wins.  A document costs one draw for
each child on its way down, however many shards the other branches hold.

A changed weight moves documents only into a branch that became heavier or out
of one that became lighter; what stays in a branch keeps its place there.  A
shard that joins as a region of its own therefore takes documents only into
itself and moves none between the others.

Defined cases: equal keys share a shard, null is a key like any other; a text
that is null has no bytes; an empty table gives no rows; other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ids import with_ids_within


class Shard(NamedTuple):
    region: str
    rack: str
    shard: int
    weight: float = 1.0


def even_tree(shards: int, planned: int | None = None, rack: int = 2, region: int = 4) -> list[Shard]:
    """Equal shards in racks of 2 and regions of 4.  Shards beyond the planned
    number joined later, each as a region of its own."""
    first = min(shards, planned or shards)
    grouped = [Shard(f"region {i // region}", f"rack {i // rack}", i) for i in range(first)]
    return grouped + [Shard(f"added {i}", f"added {i}", i) for i in range(first, shards)]


def _children(tree: Iterable[Shard]) -> dict[str, dict[str, float]]:
    """Weights of the children of every branch, by path."""
    branches: dict[str, dict[str, float]] = {}
    for leaf in tree:
        if leaf.weight < 0:
            raise ValueError(f"shard {leaf.shard} has a negative weight")
        path = ""
        for name in (leaf.region, leaf.rack, str(leaf.shard)):
            below = branches.setdefault(path, {})
            below[f"{path}/{name}"] = below.get(f"{path}/{name}", 0.0) + leaf.weight
            path = f"{path}/{name}"
    return branches


def shard_of(key: Column, tree: Iterable[Shard]) -> Column:
    """The shard that a key belongs to."""
    branches = {path: {c: w for c, w in below.items() if w > 0} for path, below in _children(tree).items()}
    if not branches.get(""):
        raise ValueError("a tree needs a shard with a weight above zero")
    names = F.create_map(*(part for path, below in branches.items() for part in (F.lit(path), _options(below))))

    def draw(child: Column) -> Column:
        uniform = (F.pmod(F.xxhash64(child["name"], key), F.lit(1 << 52)) + 0.5) / (1 << 52)
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["name"].alias("name"))

    def descend(path: Column, _: Column) -> Column:
        return F.array_min(F.transform(F.element_at(names, path), draw))["name"]

    leaf = F.aggregate(F.array(F.lit("region"), F.lit("rack"), F.lit("shard")), F.lit(""), descend)
    return F.substring_index(leaf, "/", -1).cast("int")


def _options(below: dict[str, float]) -> Column:
    options = [F.struct(F.lit(name).alias("name"), F.lit(weight).alias("weight")) for name, weight in below.items()]
    return F.array(*options) if options else F.array().cast("array<struct<name:string,weight:double>>")


def place(df: DataFrame, tree: list[Shard], key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard from 0, by key.
    Numbering splits every shard over many tasks."""
    placed = with_ids_within(df.withColumn("shard", shard_of(F.col(key), tree)), ["shard"], [F.col(key).asc_nulls_first()], "slot")
    return placed.withColumn("slot", F.col("slot") - 1)
