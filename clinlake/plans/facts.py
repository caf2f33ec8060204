"""Header, section and fact tables derived from parsed versions.

All functions take the parsed corpus (:func:`clinlake.plans.corpus.parsed_versions`)
and return DataFrames; none of them shuffles - each document's facts are
numbered by their array index and exploded in place.
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions.dates import hl7_precision, hl7_timestamp, hl7_timestamp_reference
from clinlake.functions.text import nonempty
from clinlake.operators.extract import (COMPLETE, OBS_FIELDS, OBSERVATION_EXTRACTORS,
                                        PROC_FIELDS, PROCEDURE_EXTRACTORS, REFERENCE,
                                        finish_columns, header_columns, numbered, sections)
from clinlake.plans.corpus import clinical, well_formed

VERSION_COLS = ["file_path", "file_modification_time"]

HEADER_COLS = ["title", "patient_id", "patient_first_name", "patient_last_name",
               "patient_gender", "patient_dob", "patient_street", "patient_city",
               "patient_state", "patient_zip", "document_date", "author_org"]

REFERENCE_HEADER_COLS = ["title", "patient_first_name", "patient_last_name", "patient_gender",
                         "patient_dob", "patient_street", "patient_city", "patient_state",
                         "patient_zip", "document_date", "author_org"]

FACT_SECTION_COLS = ["section_code", "section_title"]


def _doc() -> Column:
    return F.col("doc")


def document_header(parsed: DataFrame, extra: list[str] = ()) -> DataFrame:
    """One row per clinical version: patient, address, title, date and author."""
    h = header_columns(_doc(), COMPLETE)
    cols = HEADER_COLS + list(extra)
    raw = clinical(parsed).select(*VERSION_COLS, "content_hash", *[h[c].alias(c) for c in cols])
    return finish_columns(raw, COMPLETE).dropDuplicates([*VERSION_COLS, "content_hash"]).drop(
        "content_hash")


def document_sections(parsed: DataFrame) -> DataFrame:
    """One row per section of each clinical version, with code, title and entry count."""
    return (clinical(parsed)
            .select(*VERSION_COLS, "content_hash", F.explode(sections(_doc(), COMPLETE)).alias("sec"))
            .select(*VERSION_COLS, "content_hash", "sec.section_position", "sec.section_code",
                    "sec.section_display_name", "sec.section_title", "sec.entry_count")
            .dropDuplicates([*VERSION_COLS, "content_hash", "section_position"])
            .drop("content_hash"))


_BUILT: dict[tuple, object] = {}


def _built(key: tuple, build):
    """Column expressions are built once per application and reused.

    The extraction expressions are large; building them through Py4J costs
    seconds, which a streaming job would otherwise pay on every micro-batch.
    """
    full = (SparkContext._active_spark_context.applicationId, *key)
    if full not in _BUILT:
        _BUILT[full] = build()
    return _BUILT[full]


def _facts(parsed: DataFrame, extractors: dict, mode: str, header: dict[str, Column] | None,
           keep: list[str]) -> DataFrame:
    """Explode the concatenated fact arrays of the chosen extractors once."""
    header = header or {}
    secs_col = _built(("sections", mode), lambda: sections(_doc(), mode))
    # The header is finished once for each document, not for each of its facts.
    with_secs = finish_columns(parsed.select(*keep, *[c.alias(n) for n, c in header.items()],
                                             secs_col.alias("_secs")), mode)

    def build_facts() -> Column:
        secs = F.col("_secs")
        arrays = [numbered(fn(secs, mode)) for fn in extractors.values()]
        return arrays[0] if len(arrays) == 1 else F.concat(*arrays)
    facts = _built(("facts", mode, tuple(extractors)), build_facts)
    carried = keep + list(header)
    raw = with_secs.select(*carried, F.explode(facts).alias("_f")).select(*carried, "_f.*")
    return finish_columns(raw, mode, carried)


def _header(mode: str, table: str) -> dict[str, Column]:
    return _built(("header", mode, table), lambda: header_columns(_doc(), mode, table))


def observation_facts(parsed: DataFrame, kinds: list[str] | None = None,
                      mode: str = COMPLETE, with_header: bool = False,
                      table: str = "observations", keep_extra: list[str] = ()) -> DataFrame:
    """Observation facts of the chosen kinds, one row per fact, in document order."""
    kinds = kinds or list(OBSERVATION_EXTRACTORS)
    extractors = {k: OBSERVATION_EXTRACTORS[k] for k in kinds}
    base = clinical(parsed) if mode == COMPLETE else well_formed(parsed)
    header = _header(mode, table) if with_header else None
    return _facts(base, extractors, mode, header, VERSION_COLS + ["file_name", *keep_extra])


def procedure_facts(parsed: DataFrame, kinds: list[str] | None = None,
                    mode: str = COMPLETE, with_header: bool = False,
                    keep_extra: list[str] = ()) -> DataFrame:
    """Procedure facts of the chosen kinds, one row per fact, in document order."""
    kinds = kinds or list(PROCEDURE_EXTRACTORS)
    extractors = {k: PROCEDURE_EXTRACTORS[k] for k in kinds}
    base = clinical(parsed) if mode == COMPLETE else well_formed(parsed)
    header = _header(mode, "procedures") if with_header else None
    return _facts(base, extractors, mode, header, VERSION_COLS + ["file_name", *keep_extra])


EXTRACTOR_COLS_OBS = VERSION_COLS + FACT_SECTION_COLS + ["data_type", "fact_position"] + OBS_FIELDS
EXTRACTOR_COLS_PROC = VERSION_COLS + FACT_SECTION_COLS + ["data_type", "fact_position"] + PROC_FIELDS


def fact_key(id_col: str, ext_col: str) -> Column:
    """``id^extension`` (extension empty when NULL), or ``#type#position`` without an id."""
    return F.when(F.col(id_col).isNotNull(),
                  F.concat(F.col(id_col), F.lit("^"), F.coalesce(F.col(ext_col), F.lit("")))
                  ).otherwise(F.concat(F.lit("#"), F.col("data_type"), F.lit("#"),
                                       F.col("fact_position").cast("string")))


OBS_UNION_COMPLETE_COLS = [
    "file_path", "file_modification_time", "title", "patient_id", "patient_first_name",
    "patient_last_name", "patient_zip", "document_date", "author_org", "section_code",
    "data_type", "fact_key", "obs_code", "obs_name", "obs_date", "obs_value", "obs_unit",
    "obs_status", "obs_id", "obs_id_extension"]

PROC_UNION_COMPLETE_COLS = [
    "file_path", "file_modification_time", "title", "patient_id", "document_date",
    "author_org", "section_code", "data_type", "fact_key", "proc_code", "proc_name",
    "proc_code_system", "proc_date", "proc_status", "proc_id", "proc_id_extension",
    "proc_text_ref", "proc_class", "proc_mood", "proc_template_id"]


def observations_union_complete(parsed: DataFrame) -> DataFrame:
    """Every coded observation fact with its header, every repeated element read."""
    facts = observation_facts(parsed, mode=COMPLETE, with_header=True)
    return (facts.filter(F.col("obs_code").isNotNull())
            .withColumn("fact_key", fact_key("obs_id", "obs_id_extension")))


def procedures_union_complete(parsed: DataFrame) -> DataFrame:
    """Every coded procedure fact with its header, every repeated element read."""
    facts = procedure_facts(parsed, mode=COMPLETE, with_header=True)
    return (facts.filter(F.col("proc_code").isNotNull())
            .withColumn("fact_key", fact_key("proc_id", "proc_id_extension")))


OBS_TABLE_COLS = [
    "file_name", "file_modification_time", "title", "patient_first_name", "patient_last_name",
    "patient_gender", "patient_dob", "patient_street", "patient_city", "patient_state",
    "patient_zip", "document_date", "author_org", "section_title", "section_code",
    "section_display_name", "data_type", "obs_code", "obs_name", "obs_date", "obs_value",
    "obs_unit", "obs_status", "obs_id", "insert_date"]

PROC_TABLE_COLS = [
    "file_name", "file_modification_time", "title", "patient_first_name", "patient_last_name",
    "patient_gender", "patient_dob", "patient_street", "patient_city", "patient_state",
    "patient_zip", "document_date", "author_org", "section_title", "section_code",
    "section_display_name", "data_type", "proc_code", "proc_name", "proc_code_system",
    "proc_date", "proc_status", "proc_id", "proc_text_ref", "proc_class", "proc_mood",
    "proc_template_id"]


def observations_union_reference(parsed: DataFrame, insert_date: Column | None = None) -> DataFrame:
    """Observation facts as the fact table's four branches select them, copies kept."""
    facts = observation_facts(parsed, mode=REFERENCE, with_header=True,
                              table="observations")
    stamp = insert_date if insert_date is not None else F.current_timestamp()
    return (facts.filter(F.col("obs_code").isNotNull())
            .withColumn("insert_date", stamp)
            .select(*OBS_TABLE_COLS))


def procedures_union_reference(parsed: DataFrame) -> DataFrame:
    """Procedure facts as the fact table's three branches select them, copies kept."""
    facts = procedure_facts(parsed, mode=REFERENCE, with_header=True)
    return facts.filter(F.col("proc_code").isNotNull()).select(*PROC_TABLE_COLS)


def _date_texts(elements: Column) -> Column:
    """``@value`` of every effectiveTime, low, high, birthTime and author time element of a document tree."""
    local = lambda e: F.substring_index(e["name"], ":", -1)
    by_author = lambda e: (local(e) == "time") & (local(F.get(elements, e["parent"])) == "author")
    dated = F.filter(elements, lambda e: local(e).isin("effectiveTime", "low", "high", "birthTime") | by_author(e))
    return F.transform(dated, lambda e: e["attributes"]["value"])


def hl7_timestamps(parsed: DataFrame) -> DataFrame:
    """Every distinct date text of the clinical versions, read under both rules."""
    texts = (clinical(parsed)
             .select(*VERSION_COLS, "content_hash", _date_texts(F.col("elements")).alias("texts"))
             .dropDuplicates([*VERSION_COLS, "content_hash"])
             .select(F.explode("texts").alias("raw"))
             .select(nonempty("raw").alias("raw_text"))
             .filter(F.col("raw_text").isNotNull()))
    counted = texts.groupBy("raw_text").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.select(
        "raw_text",
        hl7_timestamp_reference("raw_text").alias("reference_ts"),
        hl7_timestamp("raw_text").alias("complete_ts"),
        hl7_precision("raw_text").alias("precision"),
        "occurrences")
