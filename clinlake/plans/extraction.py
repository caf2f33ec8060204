"""Extraction jobs over a listing folder: headers, sections, facts, dates, quarantine.

Each public job takes ``(spark, base)`` - ``base`` being the folder holding the
listing table ``doc_files`` - and returns a DataFrame.  The shared fact frames
are computed from the parsed corpus once per application
(:func:`clinlake.plans.corpus.derived`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.text import strip_ws
from clinlake.operators import extract as X
from clinlake.operators.paths import occurrences
from clinlake.operators.parse import root_element, root_namespace, CDA_NAMESPACE, CDA_ROOT
from clinlake.operators.schema import CORRUPT_FIELD, XML_OPTIONS, schema_for_paths
from clinlake.plans import corpus
from clinlake.plans import facts as FX
from clinlake.session import scratch_dir

VERSION_ID = ["file_path", "file_modification_time", "content_hash"]


# --------------------------------------------------------------------------- shared frames

def header_frame(spark: SparkSession, base: str) -> DataFrame:
    """Complete-mode header of every clinical version, plus ``content_hash`` and raw org name."""
    def build(parsed: DataFrame) -> DataFrame:
        h = X.header_columns(F.col("doc"), X.COMPLETE)
        cols = FX.HEADER_COLS + ["author_org_raw"]
        raw = corpus.clinical(parsed).select(*VERSION_ID, "file_name", "file_size",
                                             *[h[c].alias(c) for c in cols])
        return corpus.distinct_versions_of(X.finish_columns(raw, X.COMPLETE))
    return corpus.derived(spark, base, "header", build)


def observations_complete_frame(spark: SparkSession, base: str) -> DataFrame:
    """Every complete-mode observation fact (NULL codes included) with its header."""
    def build(parsed: DataFrame) -> DataFrame:
        return _with_hash(parsed, FX.observation_facts, X.COMPLETE)
    return corpus.derived(spark, base, "observations_complete", build)


def procedures_complete_frame(spark: SparkSession, base: str) -> DataFrame:
    """Every complete-mode procedure fact (NULL codes included) with its header."""
    def build(parsed: DataFrame) -> DataFrame:
        return _with_hash(parsed, FX.procedure_facts, X.COMPLETE)
    return corpus.derived(spark, base, "procedures_complete", build)


def observations_reference_frame(spark: SparkSession, base: str) -> DataFrame:
    """Reference-selected observation facts with a code (no ``insert_date``)."""
    def build(parsed: DataFrame) -> DataFrame:
        df = _with_hash(parsed, FX.observation_facts, X.REFERENCE)
        return df.filter(F.col("obs_code").isNotNull())
    return corpus.derived(spark, base, "observations_reference", build)


def procedures_reference_frame(spark: SparkSession, base: str) -> DataFrame:
    """Reference-selected procedure facts with a code."""
    def build(parsed: DataFrame) -> DataFrame:
        df = _with_hash(parsed, FX.procedure_facts, X.REFERENCE)
        return df.filter(F.col("proc_code").isNotNull())
    return corpus.derived(spark, base, "procedures_reference", build)


def _with_hash(parsed: DataFrame, extractor, mode: str) -> DataFrame:
    """Facts with the hash of their version.

    The corpus holds each version once, so facts stay where they are read, those of a version together.
    """
    return extractor(parsed.withColumnRenamed("content_hash", "_content_hash"), mode=mode,
                     with_header=True, keep_extra=["_content_hash"]
                     ).withColumnRenamed("_content_hash", "content_hash")


# --------------------------------------------------------------------------- jobs

def document_header(spark: SparkSession, base: str) -> DataFrame:
    """One row of patient, address, title, date and author per clinical version."""
    return header_frame(spark, base).select(*FX.VERSION_COLS, *FX.HEADER_COLS)


def document_sections(spark: SparkSession, base: str) -> DataFrame:
    """One row per section of each clinical version, with code, title and entry count."""
    return FX.document_sections(corpus.typed_versions(spark, base))


def _extractor(spark: SparkSession, base: str, kind: str) -> DataFrame:
    if kind in X.OBSERVATION_EXTRACTORS:
        frame = observations_complete_frame(spark, base)
        cols = FX.EXTRACTOR_COLS_OBS
    else:
        frame = procedures_complete_frame(spark, base)
        cols = FX.EXTRACTOR_COLS_PROC
    return frame.filter(F.col("data_type") == kind).select(*cols)


def vital_signs(spark: SparkSession, base: str) -> DataFrame:
    """Every panel observation of every clinical document, tagged VITAL_SIGNS."""
    return _extractor(spark, base, X.VITAL_SIGNS)


def lab_results(spark: SparkSession, base: str) -> DataFrame:
    """Panel observations of the laboratory result sections."""
    return _extractor(spark, base, X.LAB_RESULTS)


def medications(spark: SparkSession, base: str) -> DataFrame:
    """Medication administration entries: drug, start date, dose and status."""
    return _extractor(spark, base, X.MEDICATIONS)


def allergies(spark: SparkSession, base: str) -> DataFrame:
    """Allergens of allergy acts, with onset, allergy type and status."""
    return _extractor(spark, base, X.ALLERGIES)


def direct_procedures(spark: SparkSession, base: str) -> DataFrame:
    """The procedure of every section holding exactly one entry."""
    return _extractor(spark, base, X.DIRECT_PROCEDURE)


def multi_entry_procedures(spark: SparkSession, base: str) -> DataFrame:
    """Every procedure of sections holding two or more entries."""
    return _extractor(spark, base, X.MULTI_ENTRY_PROCEDURE)


def surgical_procedures(spark: SparkSession, base: str) -> DataFrame:
    """Every procedure of history-of-procedures sections."""
    return _extractor(spark, base, X.SURGICAL_PROCEDURE)


def observations_union_complete(spark: SparkSession, base: str) -> DataFrame:
    """All coded observation facts with header columns, every repeated element read."""
    frame = observations_complete_frame(spark, base)
    return (frame.filter(F.col("obs_code").isNotNull())
            .withColumn("fact_key", FX.fact_key("obs_id", "obs_id_extension"))
            .select(*FX.OBS_UNION_COMPLETE_COLS))


def procedures_union_complete(spark: SparkSession, base: str) -> DataFrame:
    """All coded procedure facts with header columns, every repeated element read."""
    frame = procedures_complete_frame(spark, base)
    return (frame.filter(F.col("proc_code").isNotNull())
            .withColumn("fact_key", FX.fact_key("proc_id", "proc_id_extension"))
            .select(*FX.PROC_UNION_COMPLETE_COLS))


def observations_union_reference(spark: SparkSession, base: str) -> DataFrame:
    """Observation facts as the fact table's four branches select them, copies kept."""
    return (observations_reference_frame(spark, base)
            .withColumn("insert_date", F.current_timestamp())
            .select(*FX.OBS_TABLE_COLS))


def procedures_union_reference(spark: SparkSession, base: str) -> DataFrame:
    """Procedure facts as the fact table's three branches select them, copies kept."""
    return procedures_reference_frame(spark, base).select(*FX.PROC_TABLE_COLS)


def hl7_timestamps(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct clinical date text, read under the 14-digit and the complete rule."""
    return FX.hl7_timestamps(corpus.parsed_versions(spark, base))


def quarantined(parsed: DataFrame) -> DataFrame:
    """Malformed versions with their raw text kept for repair."""
    bad = parsed.filter(F.col("malformed")).select(*VERSION_ID, "file_size", CORRUPT_FIELD)
    return corpus.distinct_versions_of(bad).select(
        "file_path", "file_modification_time", "file_size", CORRUPT_FIELD)


def malformed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine versions whose text is not well-formed XML.

    The quarantine is written to its own table, apart from parsed documents,
    and read back.
    """
    out = scratch_dir(spark, "quarantine")
    quarantined(corpus.typed_versions(spark, base)).write.parquet(out)
    return spark.read.parquet(out)


def foreign_documents(spark: SparkSession, base: str) -> DataFrame:
    """Well-formed files whose root is not an HL7 v3 ClinicalDocument."""
    parsed = corpus.typed_versions(spark, base)
    foreign = (parsed.filter(~F.col("malformed") & ~F.col("is_clinical"))
               .select(*VERSION_ID, "root_element"))
    return corpus.distinct_versions_of(foreign).select(
        "file_path", "file_modification_time", "root_element")


def postal_codes(spark: SparkSession, base: str) -> DataFrame:
    """How each version's postal code is cleaned for each fact table and mode."""
    parsed = corpus.clinical(corpus.typed_versions(spark, base))
    doc = F.col("doc")
    addrs = occurrences(doc, "recordTarget/patientRole/addr")
    first_addr = F.get(addrs, 0)
    first_pc = F.get(first_addr["postalCode"], 0)
    with_pc = F.get(F.filter(addrs, lambda a: F.size(a["postalCode"]) > 0), 0)
    pc_complete = F.get(with_pc["postalCode"], 0)
    complete_text = strip_ws(pc_complete["_text"])
    ref_obs = X.header_columns(doc, X.REFERENCE, "observations")["patient_zip"]
    ref_proc = X.header_columns(doc, X.REFERENCE, "procedures")["patient_zip"]
    raw = parsed.filter(F.size(addrs) > 0).select(
        "file_path", "file_modification_time", "content_hash",
        first_pc["_text"].alias("raw_zip"),
        strip_ws(first_pc["_nullFlavor"]).alias("null_flavor"),
        ref_obs.alias("observations_zip"),
        ref_proc.alias("procedures_zip"),
        F.when(strip_ws(pc_complete["_nullFlavor"]).isNull()
               | (strip_ws(pc_complete["_nullFlavor"]) == ""),
               F.upper(complete_text)).alias("complete_zip"))
    empty_to_null = {c: F.when(F.length(F.col(c)) > 0, F.col(c))
                     for c in ["raw_zip", "null_flavor", "observations_zip", "procedures_zip",
                               "complete_zip"]}
    return corpus.distinct_versions_of(raw.withColumns(empty_to_null)).drop("content_hash")


DEFAULT_PATHS = [
    "title",
    "effectiveTime/@value",
    "recordTarget/patientRole/patient/name/family",
    "author/assignedAuthor/representedOrganization/name",
    "component/structuredBody/component/section/code/@code",
]


def path_values(versions: DataFrame, paths: list[str]) -> DataFrame:
    """Read ``a/b/@c`` paths from every clinical version of a listing as text.

    A schema holding just the requested branches is built from the paths, so
    Spark's XML reader fills nothing else.  One row per version and path:
    the first value in document order and the number of nodes with a value.
    """
    tree = F.from_xml(F.col("value"), schema_for_paths(paths), XML_OPTIONS)
    parsed = versions.select("file_path", "file_modification_time", "value",
                             tree.alias("t"))
    clinical = parsed.filter(
        F.col("t")[CORRUPT_FIELD].isNull()
        & (root_element(F.col("value")) == CDA_ROOT)
        & (F.coalesce(root_namespace(F.col("value")) == CDA_NAMESPACE, F.lit(False))))
    # Repeated listings are dropped after the narrow parse, so the text never shuffles.
    clinical = (clinical.withColumn("_h", F.sha2("value", 256)).drop("value")
                .dropDuplicates(["file_path", "file_modification_time", "_h"]))
    items = []
    for path in paths:
        reached = occurrences(F.col("t"), path)
        if not path.split("/")[-1].startswith("@"):
            reached = F.transform(reached, lambda e: e["_text"])
        present = F.filter(F.transform(reached, lambda v: strip_ws(v)), lambda v: F.length(v) > 0)
        items.append(F.struct(F.lit(path).alias("path"), F.get(present, 0).alias("value"),
                              F.size(present).cast("int").alias("occurrences")))
    return (clinical.select("file_path", "file_modification_time",
                            F.explode(F.array(*items)).alias("p"))
            .select("file_path", "file_modification_time", "p.path", "p.value", "p.occurrences"))


def xml_path_values(spark: SparkSession, base: str, paths: list[str] | None = None) -> DataFrame:
    """Chosen element or attribute paths of every clinical version, as text."""
    return path_values(corpus.listing(spark, base), paths or DEFAULT_PATHS)


ALL_KINDS = list(X.OBSERVATION_EXTRACTORS) + list(X.PROCEDURE_EXTRACTORS)


def _coded(frame: DataFrame, code: str, complete: int) -> DataFrame:
    return frame.filter(F.col(code).isNotNull()).select(
        *VERSION_ID, "data_type", F.lit(None).cast("long").alias("file_size"),
        F.lit(complete).alias("c"), F.lit(1 - complete).alias("r"))


def version_fact_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per well-formed version and fact type: coded facts under both selection modes.

    One row per version and each of the seven types.  Every version
    contributes a zero row per type and every coded fact a one; a single
    grouping (combined map-side) adds them up - no joins.  Complete counts are
    zero for versions that are not clinical documents, which have no
    complete-mode facts.
    """
    def build(parsed: DataFrame) -> DataFrame:
        versions = corpus.well_formed(parsed).select(
            *VERSION_ID, F.explode(F.array(*[F.lit(k) for k in ALL_KINDS])).alias("data_type"),
            "file_size", F.lit(0).alias("c"), F.lit(0).alias("r"))
        rows = versions.unionByName(_coded(observations_complete_frame(spark, base), "obs_code", 1)) \
            .unionByName(_coded(procedures_complete_frame(spark, base), "proc_code", 1)) \
            .unionByName(_coded(observations_reference_frame(spark, base), "obs_code", 0)) \
            .unionByName(_coded(procedures_reference_frame(spark, base), "proc_code", 0))
        return rows.groupBy(*VERSION_ID, "data_type").agg(
            F.max("file_size").alias("file_size"),
            F.sum("c").cast("long").alias("complete_facts"),
            F.sum("r").cast("long").alias("reference_facts"))
    return corpus.derived(spark, base, "version_fact_counts", build)


def document_fact_counts(spark: SparkSession, base: str) -> DataFrame:
    """Facts of each type per version under both modes, exposing silently dropped facts."""
    counts = version_fact_counts(spark, base)
    return counts.select("file_path", "file_modification_time", "data_type", "complete_facts",
                         "reference_facts",
                         (F.col("complete_facts") - F.col("reference_facts")).alias("dropped"))
