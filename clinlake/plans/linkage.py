"""Patient record linkage across organisations, and care shared between them.

Identifiers (``root^extension`` of each patientRole id) are linked when they
appear in the same version, or when versions carrying them agree on family
name, given name and birth date.  Links are built as stars - every member of a
version or demographic group is tied to one representative - so a large group
costs edges linear in its size, never quadratic.  Persons are the connected
components (:mod:`clinlake.operators.components`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.text import normalize_org, strip_ws
from clinlake.operators import extract as X
from clinlake.operators.components import connected_components
from clinlake.plans import corpus
from clinlake.plans import extraction as E


def _identifier_versions(parsed: DataFrame) -> DataFrame:
    doc = F.col("doc")
    h = X.header_columns(doc, X.COMPLETE)
    raw = corpus.clinical(parsed).select(
        X.patient_identifiers(doc).alias("ids"),
        h["patient_first_name"].alias("patient_first_name"),
        h["patient_last_name"].alias("patient_last_name"),
        h["patient_dob"].alias("patient_dob"))
    finished = X.finish_columns(raw, X.COMPLETE)
    demo = F.when(F.col("patient_last_name").isNotNull() & F.col("patient_first_name").isNotNull()
                  & F.col("patient_dob").isNotNull(),
                  F.struct(F.lower(strip_ws("patient_last_name")).alias("family"),
                           F.lower(strip_ws("patient_first_name")).alias("given"),
                           F.to_date("patient_dob").alias("dob")))
    return finished.select("ids", demo.alias("demo")).filter(F.size("ids") > 0)


def link_identifiers(versions: DataFrame) -> DataFrame:
    """``identifier, person_id, person_size`` from versions with ``ids`` and ``demo``."""
    vertices = versions.select(F.explode("ids").alias("id")).distinct()
    same_version = versions.select(F.col("ids")[0].alias("src"), F.explode("ids").alias("dst"))
    members = (versions.filter(F.col("demo").isNotNull())
               .select("demo", F.explode("ids").alias("id")).distinct())
    representatives = members.groupBy("demo").agg(F.min("id").alias("rep"))
    same_person = (members.join(representatives, "demo")
                   .select(F.col("rep").alias("src"), F.col("id").alias("dst")))
    labels = connected_components(vertices, same_version.unionByName(same_person))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("person_size"))
    return (labels.join(sizes, "component")
            .select(F.col("id").alias("identifier"), F.col("component").alias("person_id"),
                    "person_size"))


def patient_record_linkage(spark: SparkSession, base: str) -> DataFrame:
    """Link patient identifiers of different organisations that belong to one person."""
    versions = _identifier_versions(corpus.typed_versions(spark, base))
    return link_identifiers(versions)


def org_pairs(person_orgs: DataFrame) -> DataFrame:
    """Persons seen by both organisations of each pair.

    Persons are first grouped by their set of organisations (a partial
    aggregation that leaves one row per distinct set); pairs are expanded
    from those few sets, weighted by how many persons share each set.
    """
    sets = (person_orgs.groupBy("person_id").agg(F.sort_array(F.collect_set("org")).alias("orgs"))
            .filter(F.size("orgs") >= 2)
            .groupBy("orgs").agg(F.count(F.lit(1)).alias("persons")))
    pairs = F.flatten(F.transform(
        "orgs", lambda a, i: F.transform(F.slice("orgs", i + 2, F.size("orgs") - i - 1),
                                         lambda b: F.struct(a.alias("org_a"), b.alias("org_b")))))
    return (sets.select(F.explode(pairs).alias("p"), "persons")
            .groupBy("p.org_a", "p.org_b").agg(F.sum("persons").alias("persons")))


def shared_patients_by_org_pair(spark: SparkSession, base: str) -> DataFrame:
    """Linked persons seen by both organisations of each pair."""
    people = patient_record_linkage(spark, base)
    h = (E.header_frame(spark, base)
         .filter(F.col("patient_id").isNotNull() & F.col("author_org").isNotNull())
         .select("patient_id", normalize_org("author_org_raw").alias("org")))
    person_orgs = (h.join(people, h["patient_id"] == people["identifier"])
                   .select("person_id", "org").distinct())
    return org_pairs(person_orgs).select("org_a", "org_b", F.col("persons").cast("long"))
