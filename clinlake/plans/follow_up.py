"""Problems and planned procedures, followed over every document that reports on them.

Both jobs read the listing and the later follow-up files together.  Entries are
exploded into narrow rows before anything is shuffled, and each key is reduced in
the map tasks first, so repeated or very frequent keys stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.dates import hl7_timestamp
from clinlake.functions.text import nonempty
from clinlake.operators.extract import patient_identifiers
from clinlake.operators.paths import first_element_with, first_value, occurrences
from clinlake.plans import corpus

PROBLEM_SECTION, PLAN_SECTION = "11450-4", "18776-5"
SECTION = "component/structuredBody/component/section"
PLAN_ID = ["patient_id", "proc_id", "proc_id_extension"]


def all_documents(spark: SparkSession, base: str) -> DataFrame:
    """Clinical versions of the listing and of the later follow-up files."""
    return corpus.clinical(corpus.typed_versions(spark, base).unionByName(corpus.typed_versions(spark, base, "followup_files")))


def _entries(spark: SparkSession, base: str, kind: str) -> DataFrame:
    """One row per ``kind`` element (``act`` or ``procedure``) directly under a section's entry."""
    versions = all_documents(spark, base)
    found = F.flatten(F.transform(occurrences(F.col("doc"), SECTION), lambda s: F.transform(
        occurrences(s, f"entry/{kind}"),
        lambda e: F.struct(first_value(s, "code/@code").alias("section_code"), e.alias("e")))))
    return versions.select(
        *corpus.VERSION_ID, F.get(patient_identifiers(F.col("doc")), 0).alias("patient_id"),
        hl7_timestamp(first_value(F.col("doc"), "effectiveTime/@value")).alias("document_date"),
        F.posexplode(found).alias("position", "found")).select("*", "found.*").drop("found")


def _latest_first(column: str) -> list[Column]:
    """Sort keys that put the latest time lowest and NULL last."""
    return [F.col(column).isNull(), -F.unix_micros(column)]


def _smallest_first(column: str) -> list[Column]:
    """Sort keys that put the smallest value lowest and NULL last."""
    return [F.col(column).isNull(), F.col(column)]


def _order(*keys: Column) -> Column:
    return F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)])


def problem_list(spark: SparkSession, base: str) -> DataFrame:
    """Each patient's problems with the status that the latest document gives them.

    A problem is known by its name, whatever its case, or else by its code.  One that
    newer documents no longer list keeps its last status.  Where documents of the same
    date and file time disagree, active wins.
    """
    act = F.col("e")
    named = F.filter(F.transform(
        occurrences(act, "entryRelationship/observation"),
        lambda o: F.lower(F.coalesce(first_value(o, "value/@displayName"), first_value(o, "value/@code")))),
        lambda name: name.isNotNull())
    rows = (_entries(spark, base, "act")
            .filter((F.col("section_code") == PROBLEM_SECTION) & F.col("patient_id").isNotNull())
            .select("patient_id", "file_path", "file_modification_time", "document_date",
                    first_value(act, "statusCode/@code").alias("status"),
                    hl7_timestamp(first_value(act, "effectiveTime/low/@value")).alias("low"),
                    hl7_timestamp(first_value(act, "effectiveTime/high/@value")).alias("high"),
                    F.explode(named).alias("problem")))
    newest = _order(*_latest_first("document_date"), *_latest_first("file_modification_time"),
                    ~F.col("status").eqNullSafe("active"), *_smallest_first("status"))
    return rows.groupBy("patient_id", "problem").agg(
        F.min_by("status", newest).alias("status"),
        F.min("low").alias("onset"), F.max("high").alias("ended"),
        F.min("document_date").alias("first_documented"), F.max("document_date").alias("last_documented"),
        F.count_distinct("file_path").alias("documents"))


def planned_procedures(spark: SparkSession, base: str) -> DataFrame:
    """Planned procedures as last listed, and whether a later file reports them as done.

    A plan and its completion share the patient and the procedure's id.  Plans without an
    id cannot be followed: each listing is a row of its own, with ``done`` NULL.
    """
    proc = F.col("e")
    chosen = first_element_with(proc["id"], "@root")
    rows = (_entries(spark, base, "procedure")
            .select(*corpus.VERSION_ID, "position", "patient_id",
                    nonempty(chosen["_root"]).alias("proc_id"),
                    nonempty(chosen["_extension"]).alias("proc_id_extension"),
                    first_value(proc, "code/@code").alias("proc_code"),
                    first_value(proc, "code/@displayName").alias("proc_name"),
                    hl7_timestamp(F.coalesce(first_value(proc, "effectiveTime/@value"),
                                             first_value(proc, "effectiveTime/low/@value"))).alias("due_date"),
                    first_value(proc, "statusCode/@code").alias("plan_status"),
                    nonempty(proc["_moodCode"]).alias("mood"), "section_code"))
    plans = rows.filter((F.col("section_code") == PLAN_SECTION) & (F.col("mood") == "INT"))
    shown = ["proc_code", "proc_name", "due_date", "plan_status"]
    newest = _order(*_latest_first("file_modification_time"),
                    *[k for c in ("due_date", "proc_code", "proc_name", "plan_status") for k in _smallest_first(c)])
    followed = (plans.filter(F.col("proc_id").isNotNull()).groupBy(*PLAN_ID)
                .agg(F.min_by(F.struct(*shown), newest).alias("plan"),
                     F.min("file_modification_time").alias("planned_at"))
                .select(*PLAN_ID, "plan.*", "planned_at"))

    reports = (rows.filter((F.col("mood") == "EVN") & (F.col("plan_status") == "completed") & F.col("proc_id").isNotNull())
               .groupBy(*[F.col(c).alias(f"done_{c}") for c in PLAN_ID], F.col("file_modification_time").alias("reported_at"))
               .agg(F.min("due_date").alias("date")))
    same = [F.col(c).eqNullSafe(F.col(f"done_{c}")) for c in PLAN_ID]
    done = (followed.select(*PLAN_ID, "planned_at").join(reports, [*same, F.col("reported_at") > F.col("planned_at")])
            .groupBy(*[f"done_{c}" for c in PLAN_ID]).agg(F.min("date").alias("done_date"), F.lit(True).alias("done")))
    followed = followed.join(done, same, "left").select(
        *PLAN_ID, *shown, F.coalesce("done", F.lit(False)).alias("done"), "done_date")

    unnamed = (corpus.distinct_versions_of(plans.filter(F.col("proc_id").isNull()), "position")
               .select(*PLAN_ID, *shown, F.lit(None).cast("boolean").alias("done"),
                       F.lit(None).cast("timestamp").alias("done_date")))
    return followed.unionByName(unnamed)
