"""The observations and procedures fact tables: refresh, rebuild, history, audits.

The fact tables are keyed latest-wins tables.  A refresh upserts the facts
selected from the parsed files into the existing table
(:func:`clinlake.operators.upsert.upsert_latest`), writes the new table version
and its row-level change log into fresh folders of the shared checkpoint area,
and returns the table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators import extract as X
from clinlake.operators.upsert import CHANGED_AT, change_feed, latest_by_key, preference, upsert_latest
from clinlake.plans import extraction as E
from clinlake.plans import facts as FX
from clinlake.session import scratch_dir
from clinlake.sources.landing import table_path

OBS_KEY = ["title", "document_date", "author_org", "obs_id"]
PROC_KEY = ["title", "document_date", "author_org", "proc_id"]
COMPLETE_KEY = ["title", "document_date", "author_org", "patient_id", "fact_key"]

DEFAULT_AS_OF = dt.datetime(2025, 6, 30, 23, 59, 59, tzinfo=dt.timezone.utc)


# Ties left after the ordering rules are broken by a hash of the row without its
# load stamp, so every run (and the change feed) picks the same row.
OBS_TIEBREAK = [c for c in FX.OBS_TABLE_COLS if c != "insert_date"]


def _obs_order() -> list[Column]:
    return [preference("data_type", [X.LAB_RESULTS]), F.col("insert_date").desc_nulls_last()]


def _obs_upsert_order() -> list[Column]:
    """As above, but changes of different runs don't compare by their load time."""
    loaded = F.when(F.col(CHANGED_AT).isNull(), F.col("insert_date"))
    return [preference("data_type", [X.LAB_RESULTS]), loaded.desc_nulls_last()]


def _proc_order() -> list[Column]:
    return [preference("data_type", [X.SURGICAL_PROCEDURE])]


def prior_observations(spark: SparkSession, base: str) -> DataFrame:
    """The existing observations table."""
    return spark.read.parquet(table_path(base, "prior_observations")).select(*FX.OBS_TABLE_COLS)


def prior_procedures(spark: SparkSession, base: str) -> DataFrame:
    """The existing procedures table."""
    return spark.read.parquet(table_path(base, "prior_procedures")).select(*FX.PROC_TABLE_COLS)


# --------------------------------------------------------------------------- upserts

def refresh_observations(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert observation facts: latest file wins per key, changes beat the target
    on equal time, LAB_RESULTS beats VITAL_SIGNS, later insert_date beats earlier."""
    return upsert_latest(target, changes, OBS_KEY, "file_modification_time", _obs_upsert_order(),
                         tiebreak=OBS_TIEBREAK)


def refresh_procedures(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert procedure facts: latest file wins per key, changes beat the target on
    equal time, SURGICAL_PROCEDURE beats the other branches."""
    return upsert_latest(target, changes, PROC_KEY, "file_modification_time", _proc_order())


def reduce_observations_target(target: DataFrame) -> DataFrame:
    """The existing table reduced to one row per key by the refresh's own rule."""
    order = [F.col("file_modification_time").desc_nulls_last(), *_obs_order()]
    return latest_by_key(target, OBS_KEY, order, OBS_TIEBREAK)


def reduce_procedures_target(target: DataFrame) -> DataFrame:
    order = [F.col("file_modification_time").desc_nulls_last(), *_proc_order()]
    return latest_by_key(target, PROC_KEY, order)


def _observation_changes(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    changes = E.observations_reference_frame(spark, base)
    if as_of is not None:
        changes = changes.filter(F.col("file_modification_time") <= F.lit(as_of))
    return changes.withColumn("insert_date", F.current_timestamp()).select(*FX.OBS_TABLE_COLS)


def _procedure_changes(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    changes = E.procedures_reference_frame(spark, base)
    if as_of is not None:
        changes = changes.filter(F.col("file_modification_time") <= F.lit(as_of))
    return changes.select(*FX.PROC_TABLE_COLS)


def _write_version(spark: SparkSession, df: DataFrame, name: str) -> str:
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return path


def observations_gold(spark: SparkSession, base: str) -> DataFrame:
    """Refresh the observations table from all files; write it and its change log."""
    target = prior_observations(spark, base)
    refreshed = refresh_observations(target, _observation_changes(spark, base))
    table_dir = _write_version(spark, refreshed, "observations_gold")
    table = spark.read.parquet(table_dir)
    history = change_feed(reduce_observations_target(target), table, OBS_KEY,
                          FX.OBS_TABLE_COLS, ignore=["insert_date"])
    history.write.parquet(table_dir + "_changes")
    return table.select(*FX.OBS_TABLE_COLS)


def procedures_gold(spark: SparkSession, base: str) -> DataFrame:
    """Refresh the procedures table from all files; write it and its change log."""
    target = prior_procedures(spark, base)
    refreshed = refresh_procedures(target, _procedure_changes(spark, base))
    table_dir = _write_version(spark, refreshed, "procedures_gold")
    table = spark.read.parquet(table_dir)
    history = change_feed(reduce_procedures_target(target), table, PROC_KEY, FX.PROC_TABLE_COLS)
    history.write.parquet(table_dir + "_changes")
    return table.select(*FX.PROC_TABLE_COLS)


OBS_FEED_COLS = ["change_type", "title", "document_date", "author_org", "obs_id", "file_name",
                 "file_modification_time", "data_type", "obs_code", "obs_value", "obs_status"]
PROC_FEED_COLS = ["change_type", "title", "document_date", "author_org", "proc_id", "file_name",
                  "file_modification_time", "data_type", "proc_code", "proc_status", "proc_date"]


def observations_change_feed(spark: SparkSession, base: str) -> DataFrame:
    """Inserts and updates between the existing observations table and its refresh."""
    target = prior_observations(spark, base)
    after = refresh_observations(target, _observation_changes(spark, base))
    feed = change_feed(reduce_observations_target(target), after, OBS_KEY, FX.OBS_TABLE_COLS,
                       ignore=["insert_date"])
    return feed.select(*OBS_FEED_COLS)


def procedures_change_feed(spark: SparkSession, base: str) -> DataFrame:
    """Inserts and updates between the existing procedures table and its refresh."""
    target = prior_procedures(spark, base)
    after = refresh_procedures(target, _procedure_changes(spark, base))
    feed = change_feed(reduce_procedures_target(target), after, PROC_KEY, FX.PROC_TABLE_COLS)
    return feed.select(*PROC_FEED_COLS)


def observations_as_of(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The observations table as it stood at ``as_of`` (UTC)."""
    target = prior_observations(spark, base).filter(
        F.col("file_modification_time") <= F.lit(as_of))
    refreshed = refresh_observations(target, _observation_changes(spark, base, as_of))
    return refreshed.select("file_name", "file_modification_time", "title", "document_date",
                            "author_org", "data_type", "obs_code", "obs_name", "obs_date",
                            "obs_value", "obs_unit", "obs_status", "obs_id")


def procedures_as_of(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The procedures table as it stood at ``as_of`` (UTC)."""
    target = prior_procedures(spark, base).filter(
        F.col("file_modification_time") <= F.lit(as_of))
    refreshed = refresh_procedures(target, _procedure_changes(spark, base, as_of))
    return refreshed.select("file_name", "file_modification_time", "title", "document_date",
                            "author_org", "data_type", "proc_code", "proc_name", "proc_date",
                            "proc_status", "proc_id")


def latest_observation_per_key(spark: SparkSession, base: str) -> DataFrame:
    """The existing observations table reduced to its latest row per key."""
    order = [F.col("file_modification_time").desc_nulls_last(),
             F.col("insert_date").desc_nulls_last(), preference("data_type", [X.LAB_RESULTS])]
    return latest_by_key(prior_observations(spark, base), OBS_KEY, order)


def latest_procedure_per_key(spark: SparkSession, base: str) -> DataFrame:
    """The existing procedures table reduced to its latest row per key."""
    order = [F.col("file_modification_time").desc_nulls_last(),
             preference("data_type", [X.SURGICAL_PROCEDURE])]
    return latest_by_key(prior_procedures(spark, base), PROC_KEY, order)


# --------------------------------------------------------------------------- complete tables

OBS_COMPLETE_COLS = [
    "file_path", "file_modification_time", "title", "patient_id", "patient_first_name",
    "patient_last_name", "patient_gender", "patient_dob", "patient_zip", "document_date",
    "author_org", "section_code", "section_title", "data_type", "fact_key", "obs_code",
    "obs_name", "obs_date", "obs_value", "obs_unit", "obs_status", "obs_id", "obs_id_extension"]

PROC_COMPLETE_COLS = [
    "file_path", "file_modification_time", "title", "patient_id", "patient_first_name",
    "patient_last_name", "patient_zip", "document_date", "author_org", "section_code",
    "data_type", "fact_key", "proc_code", "proc_name", "proc_code_system", "proc_date",
    "proc_status", "proc_id", "proc_id_extension", "proc_text_ref", "proc_mood"]


COMPLETE_OBS_ORDER = [X.LAB_RESULTS]
COMPLETE_PROC_ORDER = [X.SURGICAL_PROCEDURE]


def complete_order(preferred: list[str]) -> list[Column]:
    """Latest version first, then the preferred fact types."""
    return [F.col("file_modification_time").desc_nulls_last(), preference("data_type", preferred)]


def coded_observations(spark: SparkSession, base: str) -> DataFrame:
    """Every coded observation of every version, with its fact key."""
    return (E.observations_complete_frame(spark, base).filter(F.col("obs_code").isNotNull())
            .withColumn("fact_key", FX.fact_key("obs_id", "obs_id_extension")))


def coded_procedures(spark: SparkSession, base: str) -> DataFrame:
    """Every coded procedure of every version, with its fact key."""
    return (E.procedures_complete_frame(spark, base).filter(F.col("proc_code").isNotNull())
            .withColumn("fact_key", FX.fact_key("proc_id", "proc_id_extension")))


def observations_complete_table(spark: SparkSession, base: str) -> DataFrame:
    """Every coded observation, latest version per (title, date, org, patient, fact key)."""
    return latest_by_key(coded_observations(spark, base), COMPLETE_KEY, complete_order(COMPLETE_OBS_ORDER)
                         ).select(*OBS_COMPLETE_COLS, "fact_position")


def procedures_complete_table(spark: SparkSession, base: str) -> DataFrame:
    """Every coded procedure, latest version per (title, date, org, patient, fact key)."""
    return latest_by_key(coded_procedures(spark, base), COMPLETE_KEY, complete_order(COMPLETE_PROC_ORDER)
                         ).select(*PROC_COMPLETE_COLS)


def observations_gold_complete(spark: SparkSession, base: str) -> DataFrame:
    """Build and write the complete observations table; return it read back."""
    path = _write_version(spark, observations_complete_table(spark, base).drop("fact_position"),
                          "observations_gold_complete")
    return spark.read.parquet(path)


def procedures_gold_complete(spark: SparkSession, base: str) -> DataFrame:
    """Build and write the complete procedures table; return it read back."""
    path = _write_version(spark, procedures_complete_table(spark, base),
                          "procedures_gold_complete")
    return spark.read.parquet(path)


# --------------------------------------------------------------------------- audits

def ignored_late_changes(spark: SparkSession, base: str) -> DataFrame:
    """Change rows the upsert ignored because a newer row already held their key."""
    target = prior_observations(spark, base)
    changes = _observation_changes(spark, base)
    gold = refresh_observations(target, changes)
    c = changes.select(*OBS_KEY, "file_name", "file_modification_time", "data_type").alias("c")
    g = gold.select(*[F.col(k).alias(f"g_{k}") for k in OBS_KEY],
                    F.col("file_name").alias("winning_file_name"),
                    F.col("file_modification_time").alias("winning_time"))
    cond = None
    for k in OBS_KEY:
        term = F.col(f"c.{k}").eqNullSafe(F.col(f"g_{k}"))
        cond = term if cond is None else cond & term
    joined = c.join(g, cond, "inner").filter(F.col("winning_time") > F.col("c.file_modification_time"))
    return joined.select(*[F.col(f"c.{k}") for k in OBS_KEY], "c.file_name",
                         "c.file_modification_time", "c.data_type", "winning_file_name",
                         "winning_time").distinct()


def reference_key_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Keys of the observations upsert that different facts share."""
    rows = E.observations_reference_frame(spark, base)
    fact = F.struct("patient_first_name", "patient_last_name", "patient_dob", "obs_code",
                    "obs_date", "obs_value")
    grouped = rows.groupBy(*OBS_KEY).agg(
        F.count_distinct(fact).alias("facts"),
        F.count_distinct("file_name").alias("files"))
    return (grouped.filter(F.col("facts") >= 2)
            .withColumn("null_id", F.col("obs_id").isNull())
            .select(*OBS_KEY, "facts", "files", "null_id"))


def facts_removed_on_resend(spark: SparkSession, base: str) -> DataFrame:
    """Facts an earlier version of a file carried that its latest version dropped."""
    frame = E.observations_complete_frame(spark, base)
    facts = (frame.filter(F.col("obs_id").isNotNull() & F.col("obs_code").isNotNull())
             .select("file_path", "file_modification_time", "data_type", "obs_id",
                     "obs_id_extension", "obs_code"))
    header = E.header_frame(spark, base)
    paths = (header.groupBy("file_path")
             .agg(F.count_distinct("file_modification_time", "content_hash").alias("versions"),
                  F.max("file_modification_time").alias("latest_time"))
             .filter(F.col("versions") >= 2))
    marked = (facts.join(paths, "file_path")
              .withColumn("is_latest", F.col("file_modification_time") == F.col("latest_time")))
    fact_key = ["file_path", "data_type", "obs_id", "obs_id_extension"]
    earlier = F.when(~F.col("is_latest"), F.struct("file_modification_time", "obs_code"))
    per_fact = (marked.groupBy(*fact_key)
                .agg(F.max(F.col("is_latest").cast("int")).alias("in_latest"),
                     F.max(earlier).alias("last_earlier"),
                     F.max("latest_time").alias("latest_time")))
    return (per_fact.filter((F.col("in_latest") == 0) & F.col("last_earlier").isNotNull())
            .select(*fact_key, F.col("last_earlier.obs_code").alias("obs_code"),
                    F.col("last_earlier.file_modification_time").alias("last_seen_time"),
                    "latest_time"))


# --------------------------------------------------------------------------- reference SQL
# Relational statements of the two key reductions over the existing tables,
# registered as views under their names; tests compare each job with its
# statement on tables without unresolved ties.

LATEST_OBSERVATION_PER_KEY_SQL = """
SELECT * FROM prior_observations
QUALIFY row_number() OVER (
  PARTITION BY title, document_date, author_org, obs_id
  ORDER BY file_modification_time DESC NULLS LAST, insert_date DESC NULLS LAST,
           CASE WHEN data_type = 'LAB_RESULTS' THEN 0 ELSE 1 END) = 1
"""

LATEST_PROCEDURE_PER_KEY_SQL = """
SELECT * FROM prior_procedures
QUALIFY row_number() OVER (
  PARTITION BY title, document_date, author_org, proc_id
  ORDER BY file_modification_time DESC NULLS LAST,
           CASE WHEN data_type = 'SURGICAL_PROCEDURE' THEN 0 ELSE 1 END) = 1
"""
