"""Turns raw documents into training tokens.

Each stage takes (spark, docs, folder) and works on all that the stage before it
kept; ``run`` writes every stage's documents as Parquet and reads them again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcure.llm import bpe, decontaminate, jaccard_join, language_id, secret_scan
from fieldcure.operators.components import saved
from fieldcure.session import work_dir


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters or in none of the languages that the documents are labelled with."""
    return language_id.in_known_languages(docs, language_id.fit_filters(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    A document without an id is compared under a key from its text, in the upper
    half of the positive numbers, so that documents with ids are kept before it.
    """
    from_text = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    keyed = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), from_text))
    groups = jaccard_join.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text")).groupBy(F.col("doc_id").alias("rep"))
    groups = groups.agg(F.max(F.col("doc_id") == F.col("class_id")).alias("stays"), F.count("*").alias("rows"))
    # Most documents stay and come once: they are passed on without a shuffle of their text.
    unsure = saved(groups.filter("not stays or rows > 1"))
    some, others = jaccard_join.parted(keyed, unsure, "_key")
    gone = unsure.filter("not stays").select(F.col("rep").alias("_key"))
    return some.join(gone, "_key", "left_anti").dropDuplicates(["doc_id", "text"]).unionByName(others).drop("_key")


def no_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def no_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Masks secrets in the texts and keeps every document."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encodes every text: doc_id, n_tokens, ids (little-endian unsigned 32-bit integers)."""
    encoded = bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language_id", known_languages),
    ("near_duplicates", one_of_each_group),
    ("decontamination", no_benchmark_passages),
    ("secrets", no_secrets),
    ("bpe", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs all stages over the folder's documents and returns what the last one wrote."""
    docs, root = spark.read.parquet(f"{folder}/documents.parquet"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
