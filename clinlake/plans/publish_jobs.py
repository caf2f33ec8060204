"""Jobs that run the four layers end to end: publishing and incremental refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators.upsert import change_feed
from clinlake.plans import facts as FX
from clinlake.plans import ingest as I
from clinlake.plans import tables as T
from clinlake.plans.publish import (BRONZE_TABLE, OBSERVATIONS_TABLE, PROCEDURES_TABLE,
                                    SILVER_TABLE, publish_table)
from clinlake.session import scratch_dir
from clinlake.sources import bronze as B
from clinlake.sources.landing import table_path

SUMMARY_SCHEMA = "table_name string, quality string, comment string, row_count bigint"
REFRESH_SCHEMA = "table_name string, rows_added bigint, rows_replaced bigint"


def _insert_log(df: DataFrame, cols: list[str]) -> DataFrame:
    """Change history of an append-only layer: every row is an insert."""
    return df.select(F.lit("insert").alias("change_type"), *cols)


def published_tables(spark: SparkSession, base: str) -> DataFrame:
    """Publish bronze, silver and both fact tables as named, tagged, commented tables."""
    root = scratch_dir(spark, "published")
    rows = []

    def publish(layer: tuple[str, str, str], df: DataFrame) -> DataFrame:
        table = publish_table(spark, df, *layer, f"{root}/{layer[0]}")
        rows.append((*layer, table.count()))
        return table

    # Each layer is computed from the table written before it.
    bronze = B.stamped(B.listed_versions(spark, table_path(base, "doc_files")))
    silver = publish(SILVER_TABLE, I.to_silver(publish(BRONZE_TABLE, bronze)))
    target_obs = T.prior_observations(spark, base)
    target_proc = T.prior_procedures(spark, base)
    publish(OBSERVATIONS_TABLE, T.refresh_observations(target_obs, FX.observations_union_reference(silver)))
    publish(PROCEDURES_TABLE, T.refresh_procedures(target_proc, FX.procedures_union_reference(silver)))
    # Row-level change history of each table, next to it.
    _insert_log(spark.table(BRONZE_TABLE[0]), B.PAIR).write.parquet(
        f"{root}/{BRONZE_TABLE[0]}_changes")
    _insert_log(spark.table(SILVER_TABLE[0]), B.PAIR).write.parquet(
        f"{root}/{SILVER_TABLE[0]}_changes")
    change_feed(T.reduce_observations_target(target_obs), spark.table(OBSERVATIONS_TABLE[0]),
                T.OBS_KEY, FX.OBS_TABLE_COLS, ignore=["insert_date"]).write.parquet(
        f"{root}/{OBSERVATIONS_TABLE[0]}_changes")
    change_feed(T.reduce_procedures_target(target_proc), spark.table(PROCEDURES_TABLE[0]),
                T.PROC_KEY, FX.PROC_TABLE_COLS).write.parquet(
        f"{root}/{PROCEDURES_TABLE[0]}_changes")
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def _counts(feed: DataFrame) -> tuple[int, int]:
    row = feed.agg(F.count(F.when(F.col("change_type") == "insert", 1)).alias("added"),
                   F.count(F.when(F.col("change_type") == "update_postimage", 1)).alias("replaced")
                   ).first()
    return int(row["added"]), int(row["replaced"])


def refresh_layers(spark: SparkSession, unloaded: DataFrame, log: DataFrame,
                   target_obs: DataFrame, target_proc: DataFrame, out_root: str) -> list[tuple]:
    """Bring bronze, silver and both fact tables up to date with versions that the log lacks.

    New table versions are written into fresh folders under ``out_root``, so a
    run stopped midway leaves the tables it started from as they were.
    """
    bronze_dir = f"{out_root}/bronze"
    B.stamped(unloaded).write.parquet(bronze_dir)
    bronze = spark.read.parquet(bronze_dir)
    silver_dir = f"{out_root}/silver"
    I.to_silver(bronze).write.parquet(silver_dir)
    silver = spark.read.parquet(silver_dir)

    obs_dir, proc_dir = f"{out_root}/observations", f"{out_root}/procedures"
    T.refresh_observations(target_obs, FX.observations_union_reference(silver)).write.parquet(obs_dir)
    T.refresh_procedures(target_proc, FX.procedures_union_reference(silver)).write.parquet(proc_dir)
    log_dir = f"{out_root}/ingest_log"
    B.log_rows(bronze, B.next_batch_id(log)).write.parquet(log_dir)

    obs_feed = change_feed(T.reduce_observations_target(target_obs), spark.read.parquet(obs_dir),
                           T.OBS_KEY, FX.OBS_TABLE_COLS, ignore=["insert_date"])
    proc_feed = change_feed(T.reduce_procedures_target(target_proc), spark.read.parquet(proc_dir),
                            T.PROC_KEY, FX.PROC_TABLE_COLS)
    obs_feed.write.parquet(obs_dir + "_changes")
    proc_feed.write.parquet(proc_dir + "_changes")
    n_bronze = spark.read.parquet(bronze_dir).count()
    n_silver = spark.read.parquet(silver_dir).count()
    obs_added, obs_replaced = _counts(spark.read.parquet(obs_dir + "_changes"))
    proc_added, proc_replaced = _counts(spark.read.parquet(proc_dir + "_changes"))
    return [(BRONZE_TABLE[0], n_bronze, 0), (SILVER_TABLE[0], n_silver, 0),
            (OBSERVATIONS_TABLE[0], obs_added, obs_replaced),
            (PROCEDURES_TABLE[0], proc_added, proc_replaced)]


def medallion_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Run the four layers for unloaded files and report rows added and replaced."""
    log = I.ingest_log(spark, base)
    rows = refresh_layers(spark, B.listed_versions(spark, table_path(base, "doc_files"), log), log,
                          T.prior_observations(spark, base), T.prior_procedures(spark, base),
                          scratch_dir(spark, "medallion"))
    return spark.createDataFrame(rows, REFRESH_SCHEMA)
