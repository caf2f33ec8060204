"""The text operators applied to a folder of tables.

Each function takes the session and a folder that holds ``documents``, ``labels``,
``pages`` and ``benchmark`` as ``<name>.parquet``, runs its operator over the whole
table and returns one row per document (or page).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm import bpe, decontamination, exact_dedup, language_model, license_scan, ngram_join, quality, sharding
from clinlake.llm import suffix_dedup, toxicity, url_templates
from clinlake.llm.frames import labelled_texts


#: Hosts and paths whose verdict is given; the longest that fits decides.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
             "com/fr/": "allow", "com/de/": "block"}


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def id_share(parts: int) -> Column:
    """Which of ``parts`` shares a document falls in, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 75 % or more."""
    return ngram_join.near_duplicates(_table(spark, base, "documents"))


def duplicate_texts(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents with the same text; the latest id stays."""
    found = exact_dedup.exact_duplicates(_table(spark, base, "documents"), keep="largest")
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of each document; a third of the labels is held out to measure it."""
    docs, labels = _table(spark, base, "documents"), _table(spark, base, "labels")
    labelled = labelled_texts(docs, labels, "toxic", id_share(3) != 1, toxicity.TRAINING_ROWS)
    return toxicity.toxicity(docs, labelled).select(
        "doc_id", (id_share(3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")


def token_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Each document encoded into BPE tokens and decoded again."""
    return bpe.encode(_table(spark, base, "documents"), with_decoded=True).select(
        "doc_id", F.expr("octet_length(input_ids) div 4").alias("n_tokens"),
        F.sha2("input_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of each document; a quarter of the labels is held out to measure it."""
    docs, labels = _table(spark, base, "documents"), _table(spark, base, "labels")
    labelled = labelled_texts(docs, labels, "quality", id_share(4) != 2, quality.TRAINING_ROWS)
    return quality.quality_scores(docs, labelled).select(
        "doc_id", (id_share(4) == 2).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items found in documents, also with other numbers, names or units."""
    return decontamination.benchmark_leaks(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def document_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document's text is; a fifth of the documents is held out from learning."""
    return language_model.text_likelihood(_table(spark, base, "documents"), id_share(5) != 1).select(
        "doc_id", (id_share(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by its path template."""
    return url_templates.judge_urls(_table(spark, base, "pages"), URL_RULES)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Documents in 16 shards of nearly equal bytes; copies of a text share a shard."""
    return sharding.balanced_shards(_table(spark, base, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Documents without the passages of 100 bytes or more that occur earlier in the corpus."""
    return suffix_dedup.remove_repeats(_table(spark, base, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Licences that each document names or quotes the notice of."""
    return license_scan.scan(_table(spark, base, "documents"))
