"""Bronze and silver jobs over a landing listing and the ingest log.

``base`` is the folder holding the listing ``doc_files`` and the ingest log
``ingested_files``.  Jobs that write put their tables in fresh folders of the
shared checkpoint area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.text import landing_source
from clinlake.operators.parse import SILVER_COLS, to_silver
from clinlake.operators.schema import CORRUPT_FIELD
from clinlake.plans import corpus
from clinlake.plans import extraction as E
from clinlake.plans.publish import BRONZE_TABLE, SILVER_TABLE, publish_table
from clinlake.session import scratch_dir
from clinlake.sources import bronze as B
from clinlake.sources.landing import LINEAGE, read_listing, table_path


def listing(spark: SparkSession, base: str) -> DataFrame:
    return read_listing(spark, table_path(base, "doc_files"))


def ingest_log(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(table_path(base, "ingested_files")).select(*B.LOG_COLS)


# --------------------------------------------------------------------------- jobs

def _publish(spark: SparkSession, df: DataFrame, layer: tuple[str, str, str]) -> DataFrame:
    name, quality, comment = layer
    return publish_table(spark, df, name, quality, comment, scratch_dir(spark, name))


def bronze_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Load every listed file version into the bronze table, tagged and commented."""
    versions = B.listed_versions(spark, table_path(base, "doc_files"))
    return _publish(spark, B.stamped(versions), BRONZE_TABLE)


def bronze_incremental_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Append only versions earlier loads have not ingested, and extend the ingest log."""
    log = ingest_log(spark, base)
    appended = B.stamped(B.listed_versions(spark, table_path(base, "doc_files"), log))
    out = scratch_dir(spark, "bronze_append")
    appended.write.parquet(out)
    written = spark.read.parquet(out)
    B.log_rows(written, B.next_batch_id(log)).write.parquet(out + "_log")
    return written


def pending_file_versions(spark: SparkSession, base: str) -> DataFrame:
    """Versions waiting to be loaded, new files told from overwrites."""
    lst = spark.read.parquet(table_path(base, "doc_files")).select(
        "file_path", "file_modification_time", "file_size")
    return B.pending_versions(lst, ingest_log(spark, base))


def removed_source_files(spark: SparkSession, base: str) -> DataFrame:
    """Loaded paths that no longer appear anywhere in the listing."""
    lst = spark.read.parquet(table_path(base, "doc_files")).select("file_path")
    return B.removed_paths(lst, ingest_log(spark, base))


def ingest_batch_summary(spark: SparkSession, base: str) -> DataFrame:
    """Files, bytes, replays, overwrites and delay of each earlier load batch."""
    return B.batch_summary(ingest_log(spark, base))


def bronze_appends_only(spark: SparkSession, base: str, after_batch: int | None = None) -> DataFrame:
    """Log rows of the commits that only appended, skipping those that rewrote rows.

    A reader that goes on where it stopped passes the last batch it took as ``after_batch``.
    """
    return B.append_only_commits(ingest_log(spark, base), after_batch)


def _bronze_and_silver(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Both layers as written; silver is parsed from the bronze table, not from the listing."""
    bronze = bronze_ingest(spark, base)
    return bronze, _publish(spark, to_silver(bronze), SILVER_TABLE)


def silver_parse(spark: SparkSession, base: str) -> DataFrame:
    """Parse bronze into the silver table (tree kept, raw text only for malformed rows)."""
    _, silver = _bronze_and_silver(spark, base)
    return silver.select(*SILVER_COLS)


def reconcile(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Per source: row counts of both layers, outcomes, and rows missing on either side.

    Rows are matched one to one on all file columns, so a silver row that was
    lost counts as missing and one that was written twice as extra, even where
    their numbers cancel out.
    """
    rows = (bronze.select(*LINEAGE, F.lit(1).alias("b"), F.lit(0).alias("s"), F.lit(0).alias("bad"))
            .unionByName(silver.select(*LINEAGE, F.lit(0).alias("b"), F.lit(1).alias("s"),
                                       F.col("malformed").cast("int").alias("bad"))))
    per_file = rows.groupBy(*LINEAGE).agg(*[F.sum(c).alias(c) for c in ["b", "s", "bad"]])
    return per_file.groupBy(landing_source("file_path").alias("source")).agg(
        F.sum("b").alias("bronze_rows"), F.sum("s").alias("silver_rows"),
        F.sum(F.col("s") - F.col("bad")).alias("parsed"), F.sum("bad").alias("quarantined"),
        F.sum(F.greatest(F.col("b") - F.col("s"), F.lit(0))).alias("missing"),
        F.sum(F.greatest(F.col("s") - F.col("b"), F.lit(0))).alias("extra"))


def bronze_silver_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Check, per source, that every row of the written bronze table is in silver exactly once."""
    return reconcile(*_bronze_and_silver(spark, base))


def ingest_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per source: versions, repeats, overwrites, malformed, foreign and empty files."""
    raw = listing(spark, base).withColumn("source", landing_source("file_path"))
    listed = raw.groupBy("source").agg(F.count(F.lit(1)).alias("listed_rows"),
                                       F.count_distinct("file_path").alias("paths"))
    parsed = corpus.distinct_versions_of(
        corpus.typed_versions(spark, base).select(
            *E.VERSION_ID, "file_size", "malformed", "is_clinical",
            (F.length(F.col(CORRUPT_FIELD)) == 0).alias("is_empty"))
    ).withColumn("source", landing_source("file_path"))
    per_path = (parsed.groupBy("source", "file_path").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("source").agg(F.count(F.when(F.col("n") >= 2, 1)).alias("overwritten_paths")))
    versions = parsed.groupBy("source").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("malformed"), 1)).alias("malformed"),
        F.count(F.when(~F.col("malformed") & ~F.col("is_clinical"), 1)).alias("foreign"),
        F.count(F.when(F.col("is_empty"), 1)).alias("empty"),
        F.sum("file_size").alias("bytes"))
    # Files outside any source folder have a NULL source and form a group of their own.
    out = listed
    for part, key in [(versions, "version_source"), (per_path, "path_source")]:
        out = out.join(part.withColumnRenamed("source", key), F.col("source").eqNullSafe(F.col(key)))
    return out.select("source", "listed_rows", "versions",
                      (F.col("listed_rows") - F.col("versions")).alias("repeated_rows"),
                      "paths", F.col("overwritten_paths").cast("long"),
                      F.col("malformed").cast("long"), F.col("foreign").cast("long"),
                      F.col("empty").cast("long"), "bytes")


def duplicate_contents(lst: DataFrame) -> DataFrame:
    """Byte-identical non-empty contents delivered under two or more paths.

    Rows are first grouped by a content hash, without moving the text; only
    rows of hashes seen under two or more paths are then grouped by the text
    itself, so the result is exact while the shuffle carries little text.
    """
    rows = (lst.filter(F.length("value") > 0)
            .select("file_path", "file_size", "file_modification_time", "value",
                    F.sha2("value", 256).alias("h")))
    candidates = (rows.groupBy("h").agg(F.count_distinct("file_path").alias("n"))
                  .filter(F.col("n") >= 2).select("h"))
    dup = rows.join(candidates, "h", "left_semi")
    grouped = dup.groupBy("value").agg(
        F.sort_array(F.collect_set("file_path")).alias("paths"),
        F.max("file_size").alias("file_size"),
        F.min("file_modification_time").alias("first_time"))
    return (grouped.filter(F.size("paths") >= 2)
            .select(F.col("paths")[0].alias("canonical_path"), "paths",
                    F.size("paths").cast("long").alias("path_count"),
                    F.col("file_size").cast("long"), "first_time"))


def duplicate_file_contents(spark: SparkSession, base: str) -> DataFrame:
    """Group byte-identical non-empty contents delivered under different paths."""
    return duplicate_contents(listing(spark, base))


def published_quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    """Versions and bytes per load day and outcome: malformed, foreign, no_facts, with_facts."""
    parsed = corpus.distinct_versions_of(corpus.typed_versions(spark, base).select(
        *E.VERSION_ID, "file_size", "malformed", "is_clinical"))
    facts = (E.version_fact_counts(spark, base).groupBy(*E.VERSION_ID)
             .agg(F.sum("reference_facts").alias("reference_facts")))
    joined = parsed.select(*E.VERSION_ID, "file_size", "malformed", "is_clinical").join(
        facts, E.VERSION_ID, "left")
    outcome = (F.when(F.col("malformed"), "malformed")
               .when(~F.col("is_clinical"), "foreign")
               .when(F.coalesce(F.col("reference_facts"), F.lit(0)) == 0, "no_facts")
               .otherwise("with_facts"))
    return (joined.withColumn("day", F.to_date("file_modification_time"))
            .withColumn("outcome", outcome)
            .groupBy("day", "outcome")
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("file_size").alias("bytes")))


# --------------------------------------------------------------------------- reference SQL
# Relational statements of four jobs above, over the tables registered as views
# under their names; the tests compare each job with its statement.

PENDING_FILE_VERSIONS_SQL = """
WITH pairs AS (
  SELECT file_path, file_modification_time, max(file_size) AS file_size
  FROM doc_files GROUP BY file_path, file_modification_time
), loaded AS (
  SELECT DISTINCT file_path, file_modification_time FROM ingested_files
), per_path AS (
  SELECT file_path, max(file_modification_time) AS last_loaded_time
  FROM ingested_files GROUP BY file_path
)
SELECT p.file_path, p.file_modification_time, p.file_size,
       CASE WHEN pp.last_loaded_time IS NULL THEN 'new' ELSE 'overwritten' END AS change,
       pp.last_loaded_time
FROM pairs p
LEFT JOIN per_path pp ON p.file_path = pp.file_path
WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.file_path = p.file_path
                  AND l.file_modification_time = p.file_modification_time)
"""

REMOVED_SOURCE_FILES_SQL = """
SELECT file_path,
       count(DISTINCT file_modification_time) AS versions,
       max(file_modification_time) AS last_modification_time,
       max(load_datetime) AS last_load_datetime
FROM ingested_files
WHERE file_path NOT IN (SELECT file_path FROM doc_files)
GROUP BY file_path
"""

INGEST_BATCH_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM ingested_files),
versions AS (SELECT DISTINCT file_path, file_modification_time, batch_id FROM ingested_files),
over AS (
  SELECT v.batch_id, count(*) AS overwrites FROM versions v
  WHERE EXISTS (SELECT 1 FROM ingested_files e WHERE e.file_path = v.file_path
                AND e.batch_id < v.batch_id
                AND e.file_modification_time < v.file_modification_time)
  GROUP BY v.batch_id
), base AS (
  SELECT batch_id, max(load_datetime) AS load_datetime, count(*) AS rows,
         count(DISTINCT (file_path, file_modification_time)) AS versions,
         max(floor((epoch_us(load_datetime) - epoch_us(file_modification_time)) / 1000000))
           AS max_delay_seconds
  FROM ingested_files GROUP BY batch_id
), dd AS (
  SELECT batch_id, count(*) AS distinct_rows, sum(file_size) AS bytes FROM d GROUP BY batch_id
)
SELECT b.batch_id, b.load_datetime, b.rows, b.versions, b.rows - dd.distinct_rows AS replayed_rows,
       dd.bytes, coalesce(o.overwrites, 0) AS overwrites,
       CAST(b.max_delay_seconds AS BIGINT) AS max_delay_seconds
FROM base b JOIN dd USING (batch_id) LEFT JOIN over o USING (batch_id)
"""

DUPLICATE_FILE_CONTENTS_SQL = """
SELECT list_sort(list(DISTINCT file_path))[1] AS canonical_path,
       list_sort(list(DISTINCT file_path)) AS paths,
       count(DISTINCT file_path) AS path_count,
       max(file_size) AS file_size,
       min(file_modification_time) AS first_time
FROM doc_files
WHERE length(value) > 0
GROUP BY value
HAVING count(DISTINCT file_path) >= 2
"""
