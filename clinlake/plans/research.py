"""Extracts for research and care quality: facts without identities, and gaps in diabetes control."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.text import plain_decimal
from clinlake.operators import extract as X
from clinlake.operators.upsert import latest_with_ties
from clinlake.plans import facts as FX
from clinlake.plans import linkage
from clinlake.plans import tables as T
from clinlake.plans.follow_up import all_documents, problem_list

#: Drawn anew in every run; extracts that shall fit together are given a secret of their own.
_SECRET_OF_RUN = secrets.token_hex(32)


def keyed_digest(text: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a text in hexadecimal: without the secret it can't be worked out for a known text."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)


def deidentify(facts: DataFrame, secret: str) -> DataFrame:
    """Replace identity, dates and place of ``patient_id, patient_dob, patient_zip, date`` and clinical columns.

    A patient's dates all move by the same 1 to 365 days, back or forth; ages above 89 become 90.
    """
    draw = F.conv(F.left(keyed_digest(F.concat(F.lit("days "), "patient_id"), secret), F.lit(12)), 16, 10).cast("long") % 730
    days = F.when(draw < 365, draw - 365).otherwise(draw - 364).cast("int")
    of_year = lambda c: F.month(c) * 100 + F.dayofmonth(c)
    age = F.year("date") - F.year("patient_dob") - (of_year("date") < of_year("patient_dob")).cast("int")
    zip3 = F.when(F.col("patient_zip").rlike(r"^[0-9]{5}(-[0-9]{4})?\z"), F.left("patient_zip", F.lit(3)))
    return facts.select(keyed_digest(F.concat(F.lit("person "), "patient_id"), secret).alias("person_key"),
                        "data_type", "code", "name", "value", "unit", "status",
                        F.timestamp_add("DAY", days, F.col("date")).alias("event_time"),
                        F.when(age > 89, 90).otherwise(age).alias("age_years"), zip3.alias("zip3"))


def deidentified_facts(spark: SparkSession, base: str, secret: str | None = None) -> DataFrame:
    """All current facts without names, identifiers, addresses or true dates.

    The same secret gives the same keys and dates; without one, they are good for this run only.
    """
    def current(facts: DataFrame, preferred: list[str], prefix: str, value: Column, unit: Column) -> DataFrame:
        own = lambda name: F.col(f"{prefix}_{name}").alias(name)
        return latest_with_ties(facts.filter("patient_id is not null"), T.COMPLETE_KEY, T.complete_order(preferred)).select(
            "patient_id", "patient_dob", "patient_zip", "data_type", own("code"), own("name"), own("status"), own("date"),
            value.alias("value"), unit.alias("unit"))
    none = F.lit(None).cast("string")
    facts = current(T.coded_observations(spark, base), T.COMPLETE_OBS_ORDER, "obs", F.col("obs_value"), F.col("obs_unit")).unionByName(
        current(T.coded_procedures(spark, base), T.COMPLETE_PROC_ORDER, "proc", none, none))
    return deidentify(facts, _SECRET_OF_RUN if secret is None else secret)


def control_gaps(people: DataFrame, tests: DataFrame, limit: float) -> DataFrame:
    """For each of ``people`` (``person_id``): number, time and value of the latest of ``tests``, and what is wanting.

    ``tests`` has ``person_id, obs_date, value``; of several values at one time the highest counts.
    """
    found = tests.groupBy("person_id").agg(F.count_distinct("obs_date").alias("tests"), F.max(F.struct("obs_date", "value")).alias("last"))
    gap = F.when(F.col("last").isNull(), "missing").when(F.col("last.value") > limit, "high").otherwise("none")
    return people.select("person_id").distinct().join(found, "person_id", "left").select(
        "person_id", F.coalesce("tests", F.lit(0)).cast("long").alias("tests"), F.col("last.obs_date").alias("last_test"),
        F.col("last.value").alias("last_value"), gap.alias("gap"))


def diabetes_control_gaps(spark: SparkSession, base: str, problem: str = "type 2 diabetes", code: str = "91010-3",
                          year: int = 2025, limit: float = 7) -> DataFrame:
    """People with active diabetes whose long-term blood sugar was too high or not tested in a year.

    Tests count for the person, whichever organisation made them.
    """
    documents = all_documents(spark, base)
    people = linkage.link_identifiers(linkage._identifier_versions(documents)).select(
        F.col("identifier").alias("patient_id"), "person_id")
    ill = problem_list(spark, base).filter((F.col("problem") == problem) & (F.col("status") == "active"))
    tests = (FX.observation_facts(documents, [X.LAB_RESULTS], with_header=True)
             .filter((F.col("obs_code") == code) & (F.year("obs_date") == year))
             .select("patient_id", "obs_date", plain_decimal("obs_value").alias("value")).filter("value is not null"))
    return control_gaps(ill.join(people, "patient_id"), tests.join(people, "patient_id"), limit)
