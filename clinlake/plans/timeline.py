"""A patient's facts day by day, for chart review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators import extract as X
from clinlake.operators.upsert import latest_with_ties
from clinlake.plans import tables as T


def _facts(rows: DataFrame, prefix: str, kind: Column, value: Column, unit: Column) -> DataFrame:
    return rows.select("patient_id", F.struct(
        F.col(f"{prefix}_date").alias("recorded_at"), kind.alias("kind"),
        F.col(f"{prefix}_code").alias("code"), F.col(f"{prefix}_name").alias("name"),
        value.alias("value"), unit.alias("unit"), F.col(f"{prefix}_status").alias("status")).alias("fact"))


def patient_timeline(spark: SparkSession, base: str) -> DataFrame:
    """One row per patient and clinical day with every fact recorded that day, sorted.

    Facts come from the latest version of each, as in the complete fact tables;
    rows tied for a key all count.  The same fact in several documents, or a lab
    result listed among the vital signs too, shows once.  Facts without a date
    share one row per patient.  A day's facts are made distinct in each map task
    before they are shuffled.
    """
    known = F.col("patient_id").isNotNull()
    obs = latest_with_ties(T.coded_observations(spark, base).filter(known), T.COMPLETE_KEY,
                           T.complete_order(T.COMPLETE_OBS_ORDER))
    procs = latest_with_ties(T.coded_procedures(spark, base).filter(known), T.COMPLETE_KEY,
                             T.complete_order(T.COMPLETE_PROC_ORDER))
    obs_kind = F.when(F.col("data_type").isin(X.VITAL_SIGNS, X.LAB_RESULTS), "OBSERVATION").otherwise(
        F.col("data_type"))
    proc_kind = F.when(F.col("proc_mood") == "INT", "PLANNED").otherwise("PROCEDURE")
    none = F.lit(None).cast("string")
    facts = _facts(obs, "obs", obs_kind, F.col("obs_value"), F.col("obs_unit")).unionByName(
        _facts(procs, "proc", proc_kind, none, none))
    return (facts.groupBy("patient_id", F.to_date("fact.recorded_at").alias("clinical_date"))
            .agg(F.sort_array(F.collect_set("fact")).alias("facts"))
            .select("patient_id", "clinical_date", F.size("facts").cast("long").alias("fact_count"), "facts"))
