"""Erasing patients from every layer, on request.

Erased are all documents that name one of the patients, and the malformed versions of the same files,
which may name them too.  Facts that an erased document had replaced come back from the documents that
stay.  What remains of the erased versions is a log of digests, by which later loads leave them out.

Each table is written anew without the erased rows, in one pass that moves none of its text; several
patients are best erased together.  Tables written in the same run are deleted once they are replaced;
older ones are for their owner to delete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators.extract import patient_identifiers
from clinlake.operators.parse import to_silver
from clinlake.operators.upsert import latest_by_key
from clinlake.plans import corpus
from clinlake.plans import facts as FX
from clinlake.plans import tables as T
from clinlake.session import apply_required_conf, discard, scratch_dir
from clinlake.sources import bronze as B
from clinlake.sources.landing import table_path

BRONZE, SILVER = "bronze_ingest", "silver_parse"
#: For each fact table: its facts in silver, the preferred types of equally new ones, and its columns.
GOLD = {
    "observations_gold_complete": (FX.observations_union_complete, T.COMPLETE_OBS_ORDER, T.OBS_COMPLETE_COLS),
    "procedures_gold_complete": (FX.procedures_union_complete, T.COMPLETE_PROC_ORDER, T.PROC_COMPLETE_COLS),
}


def version_digest(content_hash: Column) -> Column:
    """One digest for a file version, which tells nothing of its path or text."""
    time = F.unix_micros("file_modification_time").cast("string")
    return F.sha2(F.concat_ws("|", "file_path", time, content_hash), 256)


def _facts(silver: DataFrame, name: str) -> DataFrame:
    return GOLD[name][0](silver)


def _latest(facts: DataFrame, name: str) -> DataFrame:
    _, preferred, columns = GOLD[name]
    return latest_by_key(facts, T.COMPLETE_KEY, T.complete_order(preferred)).select(*columns)


def write_layers(versions: DataFrame, path: str) -> None:
    """Bronze, silver and the complete fact tables of some file versions, and bronze's change history."""
    spark = versions.sparkSession
    B.stamped(versions).write.parquet(f"{path}/{BRONZE}")
    to_silver(spark.read.parquet(f"{path}/{BRONZE}")).write.parquet(f"{path}/{SILVER}")
    silver = spark.read.parquet(f"{path}/{SILVER}")
    for name in GOLD:
        _latest(_facts(silver, name), name).write.parquet(f"{path}/{name}")
    _history(silver, "insert", 1).write.parquet(f"{path}/{BRONZE}_changes")


def _history(versions: DataFrame, change: str, commit: int) -> DataFrame:
    return versions.select(F.lit(change).alias("change_type"), F.lit(commit).cast("long").alias("commit_version"),
                           version_digest(F.col("content_hash")).alias("version_sha256"))


def most_documented_patient(silver: DataFrame) -> list[str]:
    """The patient with the most documents, the first in binary order of several."""
    patients = corpus.clinical(silver).select(F.get(patient_identifiers(F.col("doc")), 0).alias("id")).filter("id is not null")
    return [r["id"] for r in patients.groupBy("id").count().orderBy(F.desc("count"), "id").limit(1).collect()]


def versions_of(silver: DataFrame, patient_ids: list[str]) -> DataFrame:
    """Versions that name one of the patients, and the malformed versions of the same files."""
    asked = F.array(*[F.lit(p) for p in patient_ids]).cast("array<string>")
    named = corpus.clinical(silver).filter(F.arrays_overlap(patient_identifiers(F.col("doc")), asked)).select(*corpus.VERSION_ID)
    broken = silver.filter("malformed").select(*corpus.VERSION_ID).join(named.select("file_path").distinct(), "file_path", "left_semi")
    return named.unionByName(broken.select(*corpus.VERSION_ID)).distinct()


def without(rows: DataFrame, erased: DataFrame, content_hash: Column) -> DataFrame:
    """``rows`` of file versions that are not in the log ``erased`` of digests."""
    log = erased.select(F.col("version_sha256").alias("_version")).distinct()
    log = F.broadcast(log) if log.count() <= B.BROADCAST_PLACES else log
    return rows.join(log, version_digest(content_hash) == F.col("_version"), "left_anti")


def erase(spark: SparkSession, old: str, new: str, patient_ids: list[str]) -> None:
    """Write the layers under ``old`` to ``new`` without the patients; ``new/erased`` is the log of digests.

    The change history gets a commit of deletes, so readers that take appended rows only pass over it.
    """
    read = lambda name: spark.read.parquet(f"{old}/{name}")
    silver = read(SILVER)
    gone = versions_of(silver, patient_ids)
    gone.select(version_digest(F.col("content_hash")).alias("version_sha256")).write.parquet(f"{new}/erased")
    log = spark.read.parquet(f"{new}/erased")
    without(read(BRONZE), log, F.sha2("value", 256)).write.parquet(f"{new}/{BRONZE}")
    without(silver, log, F.col("content_hash")).write.parquet(f"{new}/{SILVER}")
    kept = spark.read.parquet(f"{new}/{SILVER}")
    erased = silver.join(gone, corpus.VERSION_ID, "left_semi")
    for name in GOLD:
        keys = _facts(erased, name).select(*[F.col(k).alias(f"gone_{k}") for k in T.COMPLETE_KEY]).distinct()
        same = [F.col(k).eqNullSafe(F.col(f"gone_{k}")) for k in T.COMPLETE_KEY]
        again = _latest(_facts(kept, name).join(keys, same, "left_semi"), name)
        read(name).join(keys, same, "left_anti").unionByName(again).write.parquet(f"{new}/{name}")
    changes = read(f"{BRONZE}_changes")
    commit = (changes.agg(F.max("commit_version")).first()[0] or 0) + 1
    deletes = log.select(F.lit("delete").alias("change_type"), F.lit(commit).cast("long").alias("commit_version"), "version_sha256")
    changes.unionByName(deletes).write.parquet(f"{new}/{BRONZE}_changes")


def patient_erasure(spark: SparkSession, base: str, patient_ids: list[str] | None = None) -> DataFrame:
    """Erase patients (by default the one with the most documents) from all four tables; rows before and after."""
    apply_required_conf(spark)
    old, new = scratch_dir(spark, "layers"), scratch_dir(spark, "layers")
    write_layers(B.listed_versions(spark, table_path(base, "doc_files")), old)
    if patient_ids is None:
        patient_ids = most_documented_patient(spark.read.parquet(f"{old}/{SILVER}"))
    erase(spark, old, new, patient_ids)
    count = lambda path, name: spark.read.parquet(f"{path}/{name}").count()
    rows = [(name, count(old, name), count(new, name)) for name in (BRONZE, SILVER, *GOLD)]
    discard(spark, old)
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long")
