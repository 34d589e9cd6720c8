"""Sampling a corpus so that sources, languages and topics get their target shares.

Documents fall into cells, one for each source, language and topic.  Iterative
proportional fitting rakes a sampling probability for every cell: again and
again, each source's probabilities are scaled until its expected tokens match
its target, then each language's, then each topic's.  No probability exceeds 1,
so a share larger than what there is takes everything there is.  Documents are
then drawn with the probability of their cell.

Only cells are raked, and they are few however many documents there are.

Defined cases: a missing source, language or topic is a value like any other;
null text has no tokens; equal keys are drawn alike, and reruns draw the same
documents; an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import materialize

SWEEPS_A_PASS = 4
CELLS_A_TASK = 1_000_000


def add_topics(df: DataFrame, topics: int = 8, cells: int = 512, text: str = "text") -> DataFrame:
    """Add ``topic``, the closest of ``topics`` clusters of word frequencies, and
    ``tokens``, the number of words.  Clusters are fitted on all documents that have
    words, exact copies counted once; every document is then assigned."""
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+"), lambda w: w != "")
    counts = HashingTF(inputCol="_words", outputCol="_counts", numFeatures=cells)
    scale = Normalizer(inputCol="_counts", outputCol="_features")
    tokens = F.size("_words").cast("long")
    spoken = df.select(F.col(text), words.alias("_words")).where(F.size("_words") > 0)
    if spoken.isEmpty():
        return df.withColumn("_words", words).withColumn("tokens", tokens).withColumn("topic", F.lit(0)).drop("_words")
    # In a fixed order, so that reruns start from the same centres.
    each = counts.transform(spoken).select(F.md5(text).alias("_digest"), "_counts").groupBy("_digest").agg(F.first("_counts").alias("_counts"))
    each = materialize(scale.transform(each.sortWithinPartitions("_digest")).select("_features"), "topic-features")
    clusters = KMeans(k=topics, seed=3, maxIter=10, featuresCol="_features", predictionCol="topic").fit(each)
    assigned = clusters.transform(scale.transform(counts.transform(df.drop("topic", "tokens").withColumn("_words", words))))
    return assigned.withColumn("tokens", tokens).drop("_words", "_counts", "_features")


def cell_probabilities(
    df: DataFrame,
    by: tuple[str, ...] = ("source", "lang", "topic"),
    targets: Mapping[str, Mapping[str, float]] | None = None,
    kept_share: float = 0.5,
    evenness: float = 0.3,
    tolerance: float = 0.002,
    passes: int = 6,
) -> DataFrame:
    """The columns ``by`` and ``probability`` for every cell of ``df``.

    ``targets`` maps a column to the shares of its values, which add up to 1.
    Without it a column's shares are its present ones raised to ``1 -
    evenness``, which lifts rare values.  ``kept_share`` is the part of all
    tokens to keep.  Raking stops once every margin is met within ``tolerance``
    of all tokens or, where limits keep them from that, no longer gets closer.
    """
    cells = materialize(df.groupBy(*by).agg(F.sum("tokens").cast("double").alias("tokens")), "cells")
    size = cells.agg(F.sum("tokens").alias("tokens"), F.count("*").alias("cells")).first()
    total, tasks = size["tokens"] or 1.0, 1 + size["cells"] // CELLS_A_TASK
    for column in by:
        sums = cells.groupBy(column).agg((F.sum("tokens") / total).alias("share"))
        if targets and column in targets:
            wanted = F.create_map(*[F.lit(x) for pair in targets[column].items() for x in pair])
            sums = sums.withColumn("share", F.coalesce(wanted[F.col(column).cast("string")], F.lit(0.0)))
        else:
            sums = sums.withColumn("share", F.pow("share", F.lit(1 - evenness)))
            sums = sums.withColumn("share", F.col("share") / (sums.agg(F.sum("share")).first()[0] or 1.0))
        sums = sums.select(F.col(column).alias("value"), (F.col("share") * total * kept_share).alias(f"_{column}"))
        cells = cells.join(sums, F.col(column).eqNullSafe(F.col("value"))).drop("value")
    cells = cells.withColumn("probability", F.lit(float(kept_share)))
    before = float("inf")
    for _ in range(passes):
        cells = cells.coalesce(tasks)  # in a single task, windows need no shuffle
        for column in by * SWEEPS_A_PASS:
            expected = F.sum(F.col("tokens") * F.col("probability")).over(Window.partitionBy(column))
            scaled = F.col("probability") * F.col(f"_{column}") / expected
            cells = cells.withColumn("probability", F.when(expected > 0, F.least(F.lit(1.0), scaled)).otherwise(F.col("probability")))
        cells = materialize(cells, "raked-cells")
        kept = F.sum(F.col("tokens") * F.col("probability"))
        gaps = [cells.groupBy(c).agg(F.abs(kept - F.first(f"_{c}")).alias("gap")).agg(F.max("gap")).first()[0] or 0.0 for c in by]
        if max(gaps) <= tolerance * total or before - max(gaps) <= tolerance * total / 10:
            break
        before = max(gaps)
    return cells.select(*by, "probability")


def draw(df: DataFrame, key: str = "doc_id", by: tuple[str, ...] = ("source", "lang", "topic"), seed: int = 1, **raking: object) -> DataFrame:
    """Add ``probability`` and ``drawn`` to every document of ``df``, which has
    ``tokens`` and the columns ``by``."""
    cells = cell_probabilities(df, by, **raking)
    cells = cells.select("probability", *[F.col(c).alias(f"_{c}") for c in by])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by]
    joined = df.drop("probability", "drawn").join(cells, same, "left").drop(*[f"_{c}" for c in by])
    chance = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 53)) / float(1 << 53)
    return joined.withColumn("drawn", chance < F.col("probability"))
