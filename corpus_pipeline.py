"""From raw documents to training tokens, in five stages.

Each stage takes the session, the documents that its predecessor kept and the
folder of tables, and returns documents; the last one returns their token ids.
``run`` applies them in turn, with a stored table between any two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe, disclosure, mixing, near_text, queries
from ledgerline.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score 0.5 or more for toxicity."""
    model = queries.toxicity_model(docs, queries.table(spark, sf_dir, "labels"))
    return model.score(docs, score="_toxicity").where(F.col("_toxicity") < 0.5).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-identical texts."""
    return near_text.keep_one(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and words that disclose it, by their kind."""
    hidden = disclosure.find_personal_data(docs).withColumn("text", disclosure.hide(F.col("text"), F.col("spans")))
    return hidden.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that rare sources, languages and topics weigh more."""
    return mixing.draw(mixing.add_topics(docs)).where("drawn").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return byte_bpe.encode_text(docs, queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")).select("doc_id", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
