"""Structured Streaming jobs: bronze, silver and fact tables kept current as files arrive.

Every query keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off:

* bronze - the listing stream, de-duplicated on the version key (path, time,
  content hash) in the state store, appended by the exactly-once file sink;
* silver - the bronze folder read as a stream of appended files, parsed once
  per row, appended by the file sink;
* fact tables - silver read as a stream; each micro-batch appends its facts to
  the table's changes, which readers merge into its last whole state
  (:mod:`clinlake.streaming.fact_tables`);
* monitors - running counts per source and hour or day, kept in the state
  store with no watermark, so late listings update their own window.

Runs use ``trigger(availableNow=True)``: all input present at start, in
bounded micro-batches, then stop - the same code runs continuously with a
processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.text import landing_source
from clinlake.operators.parse import is_malformed
from clinlake.plans import ingest as I
from clinlake.plans import tables as T
from clinlake.session import apply_required_conf, scratch_dir
from clinlake.sources import bronze as B
from clinlake.sources.landing import stream_listing
from clinlake.streaming import fact_tables, snapshots

LISTING_FILE = "doc_files.parquet"
BRONZE_SCHEMA = ("value string, file_path string, file_name string, file_size bigint, "
                 "file_block_start bigint, file_block_length bigint, "
                 "file_modification_time timestamp, load_datetime timestamp")


def _run(query) -> None:
    """Run an available-now query to completion and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _versions_stream(spark: SparkSession, listing_dir: str, glob: str,
                     max_files: int | None = None) -> DataFrame:
    stream = stream_listing(spark, listing_dir, glob, max_files)
    return (stream.withColumn("content_hash", F.sha2("value", 256))
            .dropDuplicates(["file_path", "file_modification_time", "content_hash"]))


# --------------------------------------------------------------------------- bronze, silver

def append_table(df: DataFrame, path: str, checkpoint: str):
    """Append a stream to a Parquet table, exactly once, until the input is drained."""
    return (df.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(path))


def to_bronze_stream(documents: DataFrame) -> DataFrame:
    """Versions of a document stream, each once, stamped with the micro-batch time."""
    return (documents.withColumn("content_hash", F.sha2("value", 256))
            .dropDuplicates(["file_path", "file_modification_time", "content_hash"])
            .withColumn("load_datetime", F.current_timestamp())
            .select(*B.BRONZE_COLS))


def start_bronze_stream(spark: SparkSession, listing_dir: str, bronze_dir: str, checkpoint: str,
                        glob: str = "*.parquet", max_files: int | None = None):
    """Stream listed versions into bronze once each; overwrites are new versions."""
    listing = stream_listing(spark, listing_dir, glob, max_files)
    return append_table(to_bronze_stream(listing), bronze_dir, checkpoint)


def stream_table(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """Read the appended files of a Parquet table incrementally."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def start_silver_stream(spark: SparkSession, bronze_dir: str, silver_dir: str, checkpoint: str,
                        max_files: int | None = None):
    """Parse each appended bronze row once into silver."""
    apply_required_conf(spark)
    silver = I.to_silver(stream_table(spark, bronze_dir, BRONZE_SCHEMA, max_files))
    return append_table(silver, silver_dir, checkpoint)


def _bronze_and_silver(spark: SparkSession, base: str, root: str) -> tuple[str, str]:
    bronze_dir, silver_dir = f"{root}/bronze", f"{root}/silver"
    _run(start_bronze_stream(spark, base, bronze_dir, f"{root}/_checkpoints/bronze",
                             glob=LISTING_FILE))
    _run(start_silver_stream(spark, bronze_dir, silver_dir, f"{root}/_checkpoints/silver"))
    return bronze_dir, silver_dir


def bronze_ingest_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream the listing into bronze, each version once, restartable."""
    root = scratch_dir(spark, "bronze_stream")
    _run(start_bronze_stream(spark, base, f"{root}/bronze", f"{root}/_checkpoints/bronze",
                             glob=LISTING_FILE))
    return spark.read.parquet(f"{root}/bronze").select(*B.BRONZE_COLS)


def silver_parse_stream(spark: SparkSession, base: str) -> DataFrame:
    """Keep silver current from the bronze stream, each bronze row parsed once."""
    root = scratch_dir(spark, "silver_stream")
    _, silver_dir = _bronze_and_silver(spark, base, root)
    return spark.read.parquet(silver_dir).select(*I.SILVER_COLS)


# --------------------------------------------------------------------------- fact tables

def start_fact_stream(spark: SparkSession, silver_dir: str, silver_schema, table_root: str,
                      checkpoint: str, kind: str, max_files: int | None = None):
    """Append the facts of new silver rows to the changes of a fact table."""
    apply_required_conf(spark)
    silver = stream_table(spark, silver_dir, silver_schema, max_files)
    return append_table(fact_tables.changes_of(silver, kind), f"{table_root}/changes", checkpoint)


def _fact_stream(spark: SparkSession, base: str, kind: str, initial: DataFrame) -> DataFrame:
    root = scratch_dir(spark, f"{kind}_stream")
    _, silver_dir = _bronze_and_silver(spark, base, root)
    table_root = f"{root}/{kind}"
    fact_tables.seed_table(initial, table_root)
    silver_schema = spark.read.parquet(silver_dir).schema
    _run(start_fact_stream(spark, silver_dir, silver_schema, table_root,
                           f"{root}/_checkpoints/{kind}", kind))
    return fact_tables.current_table(spark, table_root, kind)


def observations_gold_stream(spark: SparkSession, base: str) -> DataFrame:
    """Keep the observations table current as files stream in."""
    table = _fact_stream(spark, base, "observations", T.prior_observations(spark, base))
    return table.select("title", "document_date", "author_org", "obs_id", "file_name",
                        "file_modification_time", "data_type", "obs_code", "obs_value",
                        "obs_status", "insert_date")


def procedures_gold_stream(spark: SparkSession, base: str) -> DataFrame:
    """Keep the procedures table current as files stream in."""
    table = _fact_stream(spark, base, "procedures", T.prior_procedures(spark, base))
    return table.select("title", "document_date", "author_org", "proc_id", "file_name",
                        "file_modification_time", "data_type", "proc_code", "proc_status",
                        "proc_date")


# --------------------------------------------------------------------------- monitors

def _complete_to_snapshots(agg: DataFrame, table_root: str, checkpoint: str):
    return (agg.writeStream.outputMode("complete")
            .foreachBatch(lambda df, batch_id: snapshots.write_snapshot(df, table_root, batch_id))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def arrivals_per_hour_stream(spark: SparkSession, base: str) -> DataFrame:
    """Rows, versions and bytes arriving per source and hour; late rows update their hour."""
    apply_required_conf(spark)
    root = scratch_dir(spark, "arrivals")
    listed = (stream_listing(spark, base, LISTING_FILE)
              .select(landing_source("file_path").alias("source"),
                      F.date_trunc("hour", "file_modification_time").alias("window_start"))
              .groupBy("source", "window_start").agg(F.count(F.lit(1)).alias("listed_rows")))
    versions = (_versions_stream(spark, base, LISTING_FILE)
                .select(landing_source("file_path").alias("source"),
                        F.date_trunc("hour", "file_modification_time").alias("window_start"),
                        "file_size")
                .groupBy("source", "window_start").agg(F.count(F.lit(1)).alias("versions"),
                                                       F.sum("file_size").alias("bytes")))
    _run(_complete_to_snapshots(listed, f"{root}/listed", f"{root}/_checkpoints/listed"))
    _run(_complete_to_snapshots(versions, f"{root}/versions", f"{root}/_checkpoints/versions"))
    rows = snapshots.read_latest(spark, f"{root}/listed")
    vers = snapshots.read_latest(spark, f"{root}/versions")
    return (rows.join(vers, ["source", "window_start"], "left")
            .select("source", "window_start", "listed_rows",
                    F.coalesce("versions", F.lit(0)).cast("long").alias("versions"),
                    F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes")))


def malformed_rate_stream(spark: SparkSession, base: str) -> DataFrame:
    """Daily share of malformed versions per source, repeated listings counted once."""
    apply_required_conf(spark)
    root = scratch_dir(spark, "malformed_rate")
    per_day = (stream_listing(spark, base, LISTING_FILE)
               .select(*B.PAIR, F.sha2("value", 256).alias("content_hash"),
                       is_malformed(F.col("value")).alias("bad"))
               .dropDuplicates([*B.PAIR, "content_hash"])
               .select(landing_source("file_path").alias("source"),
                       F.to_date("file_modification_time").alias("day"), "bad")
               .groupBy("source", "day").agg(F.count(F.lit(1)).alias("versions"),
                                             F.count(F.when(F.col("bad"), 1)).alias("malformed")))
    _run(_complete_to_snapshots(per_day, f"{root}/rate", f"{root}/_checkpoints/rate"))
    out = snapshots.read_latest(spark, f"{root}/rate")
    return out.select("source", "day", "versions", "malformed",
                      (F.col("malformed") / F.col("versions")).alias("rate"))
