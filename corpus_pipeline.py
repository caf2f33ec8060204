"""Preparing a text corpus for training: filter, remove copies and leaks, tokenise.

``STAGES`` lists the steps in order; each takes the session, the documents kept so
far and the folder of tables, and returns a DataFrame.  :func:`run` applies them to
``documents``, writing each step's result to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm import bpe, decontamination, exact_dedup, ngram_join, quality
from clinlake.llm.frames import keep_rows, labelled_texts
from clinlake.session import store

#: Documents that score less are dropped.
LEAST_QUALITY = 0.7


def good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{base}/labels.parquet")
    labelled = labelled_texts(docs, labels, "quality", F.lit(True), quality.TRAINING_ROWS)
    return keep_rows(docs, quality.quality_judge(labelled, LEAST_QUALITY))


def distinct_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_dedup.drop_exact_duplicates(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents in which no benchmark item is found."""
    benchmark = spark.read.parquet(f"{base}/benchmark.parquet")
    for judge in decontamination.leak_judges(benchmark):
        docs = keep_rows(docs, judge)
    return docs


def tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers, and the text they decode to."""
    return bpe.encode(docs, with_decoded=True).withColumn("n_tokens", F.expr("octet_length(input_ids) div 4"))


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_texts),
    ("n-gram Jaccard join", distinct_documents),
    ("benchmark decontamination", without_benchmarks),
    ("BPE encoding and decoding", tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Token ids and decoded text of the documents that pass every stage."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs, _ = store(stage(spark, docs, base), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base)
