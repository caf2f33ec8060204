"""The bronze layer: raw file versions with lineage and load time, and the ingest log.

A file *version* is ``(file_path, file_modification_time, value)``.  The ingest
log records which ``(file_path, file_modification_time)`` pairs earlier loads
took, under an increasing ``batch_id``.  All comparisons are joins and
groupings on those keys; file contents are never compared through the log.

Text stays where it is read: repeated and loaded versions of a stored listing are
found by narrow keys, and only the places of those rows are sent to the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.operators.parse import distinct_versions
from clinlake.session import store
from clinlake.sources.landing import LINEAGE

BRONZE_COLS = ["value", *LINEAGE, "load_datetime"]
LOG_COLS = ["file_path", "file_name", "file_size", "file_modification_time",
            "load_datetime", "batch_id"]
PAIR = ["file_path", "file_modification_time"]


#: Where a row of a stored listing lies, and how many such places are sent to every executor
#: at most; more are joined by a shuffle.
PLACE = ["_file", "_row"]
BROADCAST_PLACES = 500_000


def stamped(versions: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Bronze rows of distinct versions, stamped with this run's load time."""
    stamp = load_time if load_time is not None else F.current_timestamp()
    return versions.withColumn("load_datetime", stamp).select(*BRONZE_COLS)


def to_bronze(listing: DataFrame, load_time: Column | None = None) -> DataFrame:
    """One bronze row per distinct version of any frame, stamped with this run's load time."""
    return stamped(distinct_versions(listing), load_time)


def _at(rows: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """``rows`` at some places (``left_semi``) or at all others (``left_anti``)."""
    places, _ = store(places.select(*PLACE), "listing-places")
    return rows.join(F.broadcast(places) if places.count() <= BROADCAST_PLACES else places, PLACE, how)


def listed_versions(spark: SparkSession, path: str, log: DataFrame | None = None) -> DataFrame:
    """Distinct versions of the listing stored at ``path``, without those that ``log`` holds."""
    rows = spark.read.parquet(path).select(*LINEAGE, "value", F.col("_metadata.file_path").alias("_file"),
                                           F.col("_metadata.row_index").alias("_row"))
    if log is not None:
        rows = _at(rows, rows.select(*PAIR, *PLACE).join(log.select(*PAIR).distinct(), PAIR, "left_anti"), "left_semi")
    same = Window.partitionBy(*PAIR, "_hash").orderBy(*PLACE)
    repeats = (rows.select(*PAIR, *PLACE, F.sha2("value", 256).alias("_hash"))
               .withColumn("_n", F.row_number().over(same)).filter("_n > 1"))
    return _at(rows, repeats, "left_anti").drop(*PLACE)


def unloaded_versions(listing: DataFrame, log: DataFrame) -> DataFrame:
    """Distinct versions of any frame whose (path, time) pair the log does not hold."""
    loaded = log.select(*PAIR).distinct()
    return distinct_versions(listing.join(loaded, PAIR, "left_anti"))


def pending_versions(listing: DataFrame, log: DataFrame) -> DataFrame:
    """Versions waiting to be loaded, as (path, time) pairs, without reading contents.

    ``change`` is ``new`` when the path was never loaded, else ``overwritten``;
    ``last_loaded_time`` is the latest loaded time of the path.
    """
    pairs = listing.groupBy(*PAIR).agg(F.max("file_size").alias("file_size"))
    loaded_pairs = log.select(*PAIR).distinct()
    per_path = log.groupBy("file_path").agg(
        F.max("file_modification_time").alias("last_loaded_time"))
    pending = pairs.join(loaded_pairs, PAIR, "left_anti")
    return (pending.join(per_path, "file_path", "left")
            .withColumn("change", F.when(F.col("last_loaded_time").isNull(), F.lit("new"))
                        .otherwise(F.lit("overwritten")))
            .select("file_path", "file_modification_time", "file_size", "change",
                    "last_loaded_time"))


def removed_paths(listing: DataFrame, log: DataFrame) -> DataFrame:
    """Loaded paths that no longer occur anywhere in the listing."""
    listed = listing.select("file_path").distinct()
    gone = log.join(listed, "file_path", "left_anti")
    return gone.groupBy("file_path").agg(
        F.count_distinct("file_modification_time").alias("versions"),
        F.max("file_modification_time").alias("last_modification_time"),
        F.max("load_datetime").alias("last_load_datetime"))


def next_batch_id(log: DataFrame) -> int:
    """One more than the largest batch id in the log (1 for an empty log)."""
    latest = log.agg(F.max("batch_id")).first()[0]
    return int(latest or 0) + 1


def log_rows(appended: DataFrame, batch_id: int) -> DataFrame:
    """Ingest-log rows for ``appended`` bronze rows, under ``batch_id``."""
    return appended.withColumn("batch_id", F.lit(batch_id).cast("long")).select(*LOG_COLS)


def batch_summary(log: DataFrame) -> DataFrame:
    """Per load batch: rows, versions, replays, bytes, overwrites and largest delay."""
    distinct_rows = log.select(*LOG_COLS).distinct()
    earliest_path = (log.groupBy("file_path", "batch_id")
                     .agg(F.min("file_modification_time").alias("min_time")))
    # A version overwrites when its path was loaded with an earlier time in a smaller batch.
    versions = log.select(*PAIR, "batch_id").distinct()
    earlier = (versions.alias("v")
               .join(earliest_path.alias("p"),
                     (F.col("v.file_path") == F.col("p.file_path"))
                     & (F.col("p.batch_id") < F.col("v.batch_id"))
                     & (F.col("p.min_time") < F.col("v.file_modification_time")), "left_semi"))
    overwrites = earlier.groupBy("batch_id").agg(F.count(F.lit(1)).alias("overwrites"))
    per_batch = log.groupBy("batch_id").agg(
        F.max("load_datetime").alias("load_datetime"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(*PAIR).alias("versions"),
        F.max(F.floor((F.unix_micros(F.col("load_datetime"))
                       - F.unix_micros(F.col("file_modification_time"))) / 1_000_000)
              ).cast("long").alias("max_delay_seconds"))
    distinct_stats = distinct_rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("distinct_rows"), F.sum("file_size").alias("bytes"))
    return (per_batch.join(distinct_stats, "batch_id")
            .join(overwrites, "batch_id", "left")
            .select("batch_id", "load_datetime", "rows", "versions",
                    (F.col("rows") - F.col("distinct_rows")).alias("replayed_rows"),
                    "bytes", F.coalesce("overwrites", F.lit(0)).cast("long").alias("overwrites"),
                    "max_delay_seconds"))


def append_only_commits(log: DataFrame, after_batch: int | None = None) -> DataFrame:
    """Rows of load batches that only appended new versions.

    A batch that re-loaded a version an earlier batch already held rewrote
    existing rows; such commits are skipped whole, as a change-skipping
    incremental reader does.  Replayed copies of a row count once.  With
    ``after_batch`` only later batches are returned; whether they rewrote rows is
    still judged against the whole log.
    """
    first_batch = log.groupBy(*PAIR).agg(F.min("batch_id").alias("first_batch"))
    rewriting = (log.join(first_batch, PAIR)
                 .filter(F.col("batch_id") > F.col("first_batch"))
                 .select("batch_id").distinct())
    wanted = log if after_batch is None else log.filter(F.col("batch_id") > after_batch)
    return wanted.join(rewriting, "batch_id", "left_anti").select(*LOG_COLS).distinct()
