"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledgerline.session import materialize

ROWS_A_TASK = 1_000_000


def packed(stored: DataFrame) -> DataFrame:
    """A stored table in as few tasks as its rows need.  What fits one task is then
    joined and grouped without any shuffle, which saves small tables most of
    their time."""
    return stored.coalesce(1 + stored.count() // ROWS_A_TASK)


def _links(*pairs: tuple[str, str]) -> Column:
    """One row for each pair of columns; unlike a union, this keeps the partitioning."""
    return F.inline(F.array(*[F.struct(F.col(a).alias("high"), F.col(b).alias("low")) for a, b in pairs]))


def _toward_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Connect every node's neighbours with the smallest node among them.

    With ``both_ways`` a node sees all neighbours and moves the larger ones;
    without, it sees only smaller ones and moves itself along.
    """
    seen = links.select(_links(("high", "low"), ("low", "high"))) if both_ways else links
    least = seen.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("least"))
    moved = seen.join(least, "high")
    if both_ways:  # smaller neighbours stay where they are
        moved = moved.withColumn("low", F.greatest("low", "high"))
    return moved.select(_links(("low", "least"), ("high", "least"))).where("high > low").distinct()


def _stored(links: DataFrame) -> tuple[DataFrame, Row]:
    """The links written and packed, and what tells them from others."""
    links = materialize(links, "links")
    tell = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return links.coalesce(1 + tell["n"] // ROWS_A_TASK), tell


def component_labels(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every linked node.

    Alternates two moves (large star and small star) that keep components whole
    and end with every node linked to the smallest one of its component; that
    takes a number of passes that grows with the logarithm of the graph.
    """
    a, b = F.col(left), F.col(right)
    now = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    (now, tell), before = _stored(now), None
    while tell != before:
        before = tell
        now, tell = _stored(_toward_smallest(_toward_smallest(now, both_ways=True), both_ways=False))
    return now.select(_links(("high", "low"), ("low", "low"))).select(F.col("high").alias("node"), F.col("low").alias("component")).distinct()
