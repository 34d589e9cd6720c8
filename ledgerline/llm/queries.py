"""The corpus operators applied to the tables of one folder.

Each function takes the session and the folder that holds ``documents``,
``labels``, ``embeddings`` or ``conversations`` as Parquet and returns one row
per document, vector or query, with digests where the full output is large.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe, disclosure, mixing, near_text, near_vectors, passages, shards, token_files, toxicity, vector_search
from ledgerline.session import checkpoint_dir, materialize


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, decoded again, as counts and digests."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return byte_bpe.digest_tokens(documents, tokenizer_file("byte_bpe_multi_50k.tiktoken")).select("doc_id", "tokens.*")


def held_out(key: str = "doc_id") -> Column:
    """A fifth of all documents, by checksum of their id, is kept from training."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    marks = labels.where(~held_out()).select("doc_id", "toxic")
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return toxicity.fit(texts.join(marks, "doc_id"), text_hash="text_hash")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity_model(documents, table(spark, folder, "labels"))
    return model.score(documents).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum, read back from binary token files."""
    target = f"{checkpoint_dir(spark).rstrip('/')}/token-files"
    shards = token_files.write(table(spark, folder, "documents"), target, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read(shards)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words seen before."""
    kept = passages.remove_repeats(table(spark, folder, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-identical texts each document belongs to."""
    return near_text.near_duplicates(table(spark, folder, "documents")).select("doc_id", "class_id", "kept")


def link_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embeddings with the same label and a cosine of 0.98 or more."""
    return near_vectors.near_vectors(table(spark, folder, "embeddings"), cosine=0.98)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return vector_search.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    found = disclosure.find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in disclosure.PATTERNS]
    base = F.sha2(disclosure.span_list(F.col("base")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, disclosure.span_list(F.col("spans")).alias("spans"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability of every document, and whether it is drawn."""
    documents = mixing.add_topics(table(spark, folder, "documents").select("doc_id", "text", "source", "lang")).drop("text")
    return mixing.draw(materialize(documents, "topics"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of documents, and where each document goes once a seventeenth joins."""
    no_null = F.coalesce("text", F.lit(""))
    documents = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(no_null) + 1).cast("long").alias("size"), F.crc32(no_null).alias("text_crc32")
    )
    placed = shards.place(documents, shards.even_tree(16))
    grown = shards.shard_of(F.col("doc_id"), shards.even_tree(17, planned=16))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard"))
