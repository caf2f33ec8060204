"""What each document has said of a fact over time, for audits and disputes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.plans import extraction as E

STATE = ["file_path", "patient_id", "data_type", "code", "name", "fact_date", "value", "unit", "status",
         "fact_id", "fact_id_extension"]


def stated_facts(spark: SparkSession, base: str) -> DataFrame:
    """Observations and procedures of every version in the same columns (:data:`STATE` and the time)."""
    def columns(prefix: str, *measured: str) -> list:
        own = {"code": "code", "name": "name", "fact_date": "date", "status": "status", "fact_id": "id",
               "fact_id_extension": "id_extension"} | {m: m for m in measured}
        return ["file_path", "file_modification_time", "patient_id", "data_type",
                *[F.col(f"{prefix}_{source}").alias(name) for name, source in own.items()]]
    observations = E.observations_union_complete(spark, base).select(*columns("obs", "value", "unit"))
    return observations.unionByName(E.procedures_union_complete(spark, base).select(*columns("proc")), allowMissingColumns=True)


def states(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Unbroken runs of a path's versions in which a fact stands in the same state.

    ``versions`` has ``file_path, file_modification_time``; a run ends at the path's next version.
    """
    path = Window.partitionBy("file_path").orderBy("file_modification_time")
    times = versions.select("file_path", "file_modification_time").distinct().withColumns(
        {"turn": F.row_number().over(path), "next": F.lead("file_modification_time").over(path)})
    held = facts.distinct().join(times, ["file_path", "file_modification_time"])
    run = F.col("turn") - F.row_number().over(Window.partitionBy(*STATE).orderBy("turn"))
    return (held.withColumn("run", run).groupBy(*STATE, "run")
            .agg(F.min("file_modification_time").alias("valid_from"), F.max_by("next", "turn").alias("valid_to")).drop("run"))


def fact_history(spark: SparkSession, base: str) -> DataFrame:
    """Every state that each document has given for a fact, with the times between which it held."""
    return states(stated_facts(spark, base), E.header_frame(spark, base)).select(*STATE, "valid_from", "valid_to")
