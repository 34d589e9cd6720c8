"""Toxicity scores from a factorization machine over hashed terms.

The terms of a text are its lower-cased words and the first letters of longer
ones, so that inflected forms share a term.  Terms are hashed to 64 bits; those
that tell toxic from other texts best become the features of a factorization
machine, which weighs every feature and, through small vectors, every pair of
features: an insult next to the mention of a group can count for more than the
two apart.

Defined cases: null text scores like empty text, which has no feature; repeated
rows are learnt once and scored each; labels that are null are left out; other
columns pass through.  Where the labelled rows lack one of the two labels there is
nothing to tell apart, and every text gets their share of toxic rows (0 without rows).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize

WORD_BREAK = r"[^\p{L}\p{N}]+"
STEM_LETTERS = 5


def hashed_terms(text: Column) -> Column:
    """The distinct terms of a text as hexadecimal hashes."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), WORD_BREAK))
    stems = F.transform(F.filter(words, lambda w: F.length(w) > STEM_LETTERS), lambda w: F.concat(F.lit("^"), F.substring(w, 1, STEM_LETTERS)))
    return F.transform(F.array_distinct(F.concat(words, stems)), lambda t: F.hex(F.xxhash64(t)))


@dataclass
class ToxicityModel:
    terms: CountVectorizerModel | None
    machine: FMClassificationModel | None
    share: float  # of toxic rows among those it learnt from

    def score(self, df: DataFrame, text: str = "text", score: str = "score") -> DataFrame:
        """Add the probability, from 0 to 1, that a text is toxic."""
        if self.machine is None:
            return df.withColumn(score, F.lit(self.share))
        own = {"terms": "_toxicity_terms", "features": "_toxicity_features", "raw": "_toxicity_raw", "odds": "_toxicity_odds"}
        found = self.terms.setInputCol(own["terms"]).setOutputCol(own["features"]).transform(df.withColumn(own["terms"], hashed_terms(F.col(text))))
        machine = self.machine.setFeaturesCol(own["features"]).setProbabilityCol(own["odds"]).setRawPredictionCol("").setPredictionCol("")
        return machine.transform(found).withColumn(score, vector_to_array(own["odds"])[1]).drop(*own.values())


def fit(
    labelled: DataFrame,
    text: str = "text",
    label: str = "toxic",
    max_rows: int = 20_000,
    features: int = 1_024,
    least_documents: int = 5,
    factors: int = 4,
    steps: int = 150,
    text_hash: str | None = None,
) -> ToxicityModel:
    """Learn from labelled rows (1: toxic, 0: not).

    The training sample has about ``max_rows`` distinct texts, or all if there are
    fewer.  They are those with the smallest hashes, so a rerun learns the same and
    every task finds its part of the sample alone.  Every row can be scored
    afterwards.  Terms are ranked by the chi-squared statistic of term and label.

    ``text_hash`` names a column with the ``xxhash64`` of the text.  Where texts and
    labels are joined, a hash taken before the join lets all but the sampled texts
    stay where they are.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(
        F.col(label).cast("double").alias("label"), F.col(text).alias("text"), (F.col(text_hash) if text_hash else F.xxhash64(text)).alias("hash")
    )
    distinct = rows.agg(F.approx_count_distinct("hash")).first()[0]
    below = int(min(1.0, max_rows / max(1, distinct)) * (1 << 32))
    terms = rows.where(F.pmod("hash", F.lit(1 << 32)) < below).select("label", "hash", hashed_terms(F.col("text")).alias("terms"))
    sample = materialize(terms.dropDuplicates(["label", "hash"]).select("label", "terms"), "labelled-terms")
    total = sample.agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).first()
    n, toxic = total["n"], total["toxic"] or 0.0
    if not 0 < toxic < n:
        return ToxicityModel(None, None, toxic / max(1, n))
    counts = sample.select("label", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"), F.sum("label").alias("hits"))
    gap = F.col("hits") * n - F.col("df") * toxic
    chosen = (
        counts.where((F.col("df") >= least_documents) & (F.col("df") < n))
        .select("term", (gap * gap / (F.col("df") * (n - F.col("df")))).alias("weight"))
        .orderBy(F.desc("weight"), "term")
        .limit(features)
    )
    vocabulary = [row["term"] for row in chosen.collect()] or ["-"]  # at most ``features`` terms
    vectors = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="terms", outputCol="features")
    vectors.setBinary(True)
    # Toxic rows are usually few: repeat them until both labels weigh alike.
    copies = max(1, round((n - toxic) / toxic / 2))
    balanced = vectors.transform(sample).withColumn("copy", F.explode(F.sequence(F.lit(1), F.when(F.col("label") == 1, copies).otherwise(1))))
    machine = FMClassifier(factorSize=factors, maxIter=steps, stepSize=0.1, initStd=0.01, regParam=1e-4, seed=7)
    training = balanced.select("label", "features").cache()
    try:
        return ToxicityModel(vectors, machine.fit(training), toxic / n)
    finally:
        training.unpersist()
