"""Jobs on the whole document tree that silver keeps: JSON, and the files embedded in documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.text import nonempty
from clinlake.operators.tree import tree_json
from clinlake.plans import corpus
from clinlake.session import scratch_dir

VERSION = ["file_path", "file_modification_time"]


def document_json(spark: SparkSession, base: str) -> DataFrame:
    """Every clinical document's whole tree as one JSON value, for questions that no extractor foresaw."""
    silver = corpus.clinical(corpus.parsed_versions(spark, base))
    return silver.select(*VERSION, tree_json(F.col("elements")).alias("document"))


def attachments(silver: DataFrame) -> DataFrame:
    """Base64 elements of each version in document order, with their text and decoded ``content``.

    ``content`` is NULL where the text is empty or no valid base64.
    """
    coded = F.filter("elements", lambda e: e["attributes"]["representation"] == "B64")
    found = silver.select(*VERSION, F.posexplode(F.transform(coded, lambda e: F.struct(
        nonempty(e["attributes"]["mediaType"]).alias("media_type"), F.array_join(e["text"], "").alias("text")))).alias("n", "e"))
    bare = F.regexp_replace("e.text", r"\s+", "")
    valid = bare.rlike("^[A-Za-z0-9+/]+={0,2}$") & (F.length(bare) % 4 == 0)
    return found.select(*VERSION, (F.col("n") + 1).alias("attachment_position"), "e.media_type", "e.text",
                        F.when(valid, F.try_to_binary(bare, F.lit("base64"))).alias("content"))


def store_attachments(silver: DataFrame, path: str) -> DataFrame:
    """Write the files embedded in documents under ``path``; return one row for each place that holds one.

    ``path/contents`` has each distinct content once, in the order of its ``sha256``, so that a reader who
    asks for a digest opens few files.  ``path/undecodable`` keeps the text of what is no valid base64.
    """
    spark = silver.sparkSession
    digest = F.sha2("content", 256).alias("sha256")
    attachments(silver).write.parquet(f"{path}/found")
    found = spark.read.parquet(f"{path}/found")
    (found.filter("content is not null").select(digest, "content").dropDuplicates(["sha256"])
     .repartitionByRange("sha256").sortWithinPartitions("sha256").write.parquet(f"{path}/contents"))
    found.filter("content is null").drop("content").write.parquet(f"{path}/undecodable")
    return found.select(*VERSION, "attachment_position", "media_type", F.octet_length("content").cast("long").alias("byte_count"),
                        digest)


def embedded_attachments(spark: SparkSession, base: str) -> DataFrame:
    """Scanned and attached files of clinical documents: where each is, its type, size and digest."""
    silver = corpus.clinical(corpus.parsed_versions(spark, base))
    return store_attachments(silver, scratch_dir(spark, "attachments"))
