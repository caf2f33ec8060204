"""Reports over headers and the complete fact tables: patients, labs, volumes, quality.

Every report is a grouping or window over the shared frames; groupings use
partial (map-side) aggregation, and ``max_by``/``min_by`` pick "the row with
the latest ..." without a window, so a hot key (one large organisation) is
pre-reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.functions.text import landing_source, normalize_org, plain_decimal, strip_ws
from clinlake.operators import extract as X
from clinlake.plans import corpus
from clinlake.plans import extraction as E
from clinlake.plans import tables as T

DEFAULT_VITAL_CODES = ("90001-3", "90002-1", "90003-9", "90004-7", "90006-2")


def _headers(spark: SparkSession, base: str) -> DataFrame:
    return E.header_frame(spark, base)


# --------------------------------------------------------------------------- patients

def patient_index(spark: SparkSession, base: str) -> DataFrame:
    """One row per patient identifier: current demographics and document span."""
    h = _headers(spark, base).filter(F.col("patient_id").isNotNull())
    demo = F.struct("patient_first_name", "patient_last_name", "patient_gender",
                    "patient_dob", "patient_zip")
    order = F.struct(F.col("document_date").isNotNull(), "document_date", "file_modification_time",
                     "content_hash")
    agg = h.groupBy("patient_id").agg(
        F.max_by(demo, order).alias("d"),
        F.count_distinct("file_path").alias("documents"),
        F.count(F.lit(1)).alias("versions"),
        F.min("document_date").alias("first_document_date"),
        F.max("document_date").alias("last_document_date"),
        F.count_distinct(strip_ws("author_org")).alias("author_orgs"))
    return agg.select("patient_id", "d.*", "documents", "versions", "first_document_date",
                      "last_document_date", "author_orgs")


def care_episodes(spark: SparkSession, base: str, gap_days: int = 30) -> DataFrame:
    """Each patient's versions grouped into episodes split by gaps over ``gap_days``."""
    h = (_headers(spark, base)
         .filter(F.col("patient_id").isNotNull() & F.col("document_date").isNotNull())
         .select("patient_id", "document_date", "file_path", "file_modification_time",
                 "content_hash"))
    w = Window.partitionBy("patient_id").orderBy("document_date", "file_modification_time",
                                                 "content_hash")
    prev = F.lag("document_date").over(w)
    starts = h.withColumn("_new", F.when(
        prev.isNull() | (F.col("document_date") > prev + F.expr(f"INTERVAL {int(gap_days)} DAYS")),
        1).otherwise(0))
    numbered = starts.withColumn("episode", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    return numbered.groupBy("patient_id", "episode").agg(
        F.min("document_date").alias("start_date"),
        F.max("document_date").alias("end_date"),
        F.count_distinct("file_path").alias("documents"),
        F.count(F.lit(1)).alias("versions"))


def patient_demographic_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Patient identifiers whose versions disagree on birth date, gender or family name."""
    h = _headers(spark, base).filter(F.col("patient_id").isNotNull())
    attrs = F.array(
        F.struct(F.lit("dob").alias("attribute"),
                 F.date_format(F.to_date("patient_dob"), "yyyy-MM-dd").alias("value")),
        F.struct(F.lit("gender").alias("attribute"), F.col("patient_gender").alias("value")),
        F.struct(F.lit("family_name").alias("attribute"),
                 F.lower(strip_ws("patient_last_name")).alias("value")))
    long = (h.select("patient_id", F.explode(attrs).alias("a"))
            .select("patient_id", "a.attribute", "a.value")
            .filter(F.col("value").isNotNull()))
    agg = long.groupBy("patient_id", "attribute").agg(
        F.sort_array(F.collect_set("value")).alias("values"),
        F.count(F.lit(1)).alias("versions"))
    return agg.filter(F.size("values") >= 2)


# --------------------------------------------------------------------------- facts

def _complete_obs(spark: SparkSession, base: str) -> DataFrame:
    return T.observations_complete_table(spark, base)


def vitals_wide(spark: SparkSession, base: str,
                codes: tuple[str, ...] = DEFAULT_VITAL_CODES) -> DataFrame:
    """One row per version with a double column per chosen vital-sign code."""
    rows = (E.observations_complete_frame(spark, base)
            .filter((F.col("data_type") == X.VITAL_SIGNS)
                    & (F.col("section_code") == X.VITAL_SIGNS_SECTION)
                    & F.col("obs_code").isin(*codes))
            .withColumn("value", plain_decimal("obs_value")))
    order = F.struct(F.col("obs_date").isNotNull(), F.col("obs_date"), -F.col("fact_position"))
    aggs = [F.min("obs_date").alias("first_obs_date")]
    for code in codes:
        hit = (F.col("obs_code") == code) & F.col("value").isNotNull()
        aggs.append(F.max_by(F.when(hit, F.col("value")), F.when(hit, order))
                    .alias("c_" + code.replace("-", "_")))
    return (rows.groupBy("file_path", "file_modification_time", "content_hash").agg(*aggs)
            .drop("content_hash"))


def _numeric_labs(spark: SparkSession, base: str) -> DataFrame:
    return (_complete_obs(spark, base)
            .filter(F.col("data_type") == X.LAB_RESULTS)
            .withColumn("value", plain_decimal("obs_value"))
            .filter(F.col("value").isNotNull()))


def lab_value_stats(spark: SparkSession, base: str) -> DataFrame:
    """Count, range, mean, standard deviation and patients of numeric labs per code and unit."""
    labs = _numeric_labs(spark, base).withColumn("obs_unit", strip_ws("obs_unit"))
    return labs.groupBy("obs_code", "obs_unit").agg(
        F.count(F.lit(1)).alias("facts"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"), F.stddev_samp("value").alias("stddev_value"),
        F.count_distinct("patient_id").alias("patients"))


def approx_lab_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentiles of numeric labs per code, in one pass."""
    labs = _numeric_labs(spark, base)
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    agg = labs.groupBy("obs_code").agg(F.count(F.lit(1)).alias("facts"), q.alias("q"))
    return agg.select("obs_code", "facts", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def latest_vitals_per_patient(spark: SparkSession, base: str) -> DataFrame:
    """Latest value of each vital sign per patient, from vital-sign sections."""
    rows = _complete_obs(spark, base).filter(
        (F.col("data_type") == X.VITAL_SIGNS) & (F.col("section_code") == X.VITAL_SIGNS_SECTION)
        & F.col("patient_id").isNotNull() & F.col("obs_date").isNotNull())
    row = F.struct("obs_name", "obs_date", "obs_value", "obs_unit")
    order = F.struct("obs_date", "file_modification_time", "fact_key")
    agg = rows.groupBy("patient_id", "obs_code").agg(
        F.max_by(row, order).alias("r"), F.count(F.lit(1)).alias("readings"))
    return agg.select("patient_id", "obs_code", "r.*", "readings")


def lab_result_trend(spark: SparkSession, base: str) -> DataFrame:
    """Each patient's numeric labs in time order with the previous value and the change."""
    labs = _numeric_labs(spark, base).filter(
        F.col("patient_id").isNotNull() & F.col("obs_date").isNotNull())
    w = Window.partitionBy("patient_id", "obs_code").orderBy("obs_date", "fact_key")
    prev = F.lag("value").over(w)
    return labs.select("patient_id", "obs_code", F.row_number().over(w).cast("int").alias("seq"),
                       "obs_date", "fact_key", "value", "obs_unit",
                       prev.alias("previous_value"), (F.col("value") - prev).alias("change"))


def active_medications(spark: SparkSession, base: str) -> DataFrame:
    """Medications whose latest recorded status is active, per patient."""
    meds = _complete_obs(spark, base).filter(
        (F.col("data_type") == X.MEDICATIONS) & F.col("patient_id").isNotNull())
    row = F.struct("obs_name", F.col("obs_value").alias("dose"), "obs_status", "document_date")
    active = F.coalesce(F.lower(strip_ws("obs_status")) == "active", F.lit(False))
    order = F.struct(F.col("document_date").isNotNull(), "document_date",
                     "file_modification_time", active, "fact_key")
    agg = meds.groupBy("patient_id", "obs_code").agg(
        F.max_by(row, order).alias("r"), F.min("obs_date").alias("first_start"))
    return (agg.filter(F.lower(strip_ws("r.obs_status")) == "active")
            .select("patient_id", "obs_code", "r.obs_name", "r.dose", "first_start",
                    F.col("r.document_date").alias("last_documented")))


def patient_allergy_list(spark: SparkSession, base: str) -> DataFrame:
    """Each patient's allergens with allergy types and earliest onset."""
    rows = _complete_obs(spark, base).filter(
        (F.col("data_type") == X.ALLERGIES) & F.col("patient_id").isNotNull())
    order = F.struct(F.col("document_date").isNotNull(), "document_date", "obs_name")
    return rows.groupBy("patient_id", "obs_code").agg(
        F.max_by("obs_name", order).alias("obs_name"),
        F.sort_array(F.collect_set("obs_value")).alias("allergy_types"),
        F.min("obs_date").alias("earliest_onset"),
        F.count_distinct("file_path").alias("documents"))


def procedure_history(spark: SparkSession, base: str) -> DataFrame:
    """Each patient's performed procedures: how often and when."""
    rows = T.procedures_complete_table(spark, base).filter(
        F.col("patient_id").isNotNull() & (F.col("proc_mood") == "EVN"))
    return rows.groupBy("patient_id", "proc_code").agg(
        F.count_distinct("fact_key").alias("occurrences"),
        F.count("proc_date").alias("dated"),
        F.min("proc_date").alias("first_date"), F.max("proc_date").alias("last_date"),
        F.sort_array(F.collect_set("proc_code_system")).alias("code_systems"))


def top_codes_per_type(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The most frequent codes of each fact type, ties at the boundary kept."""
    obs = _complete_obs(spark, base).select("data_type", F.col("obs_code").alias("code"),
                                            F.col("obs_name").alias("name"))
    procs = T.procedures_complete_table(spark, base).select(
        "data_type", F.col("proc_code").alias("code"), F.col("proc_name").alias("name"))
    rows = obs.unionByName(procs)
    per_name = rows.groupBy("data_type", "code", "name").agg(F.count(F.lit(1)).alias("n"))
    # Most frequent name first, then the smallest name; NULL names never win.
    name_order = F.when(F.col("name").isNotNull(), F.struct(-F.col("n"), F.col("name")))
    per_code = per_name.groupBy("data_type", "code").agg(
        F.sum("n").alias("facts"), F.min_by("name", name_order).alias("name"))
    w = Window.partitionBy("data_type").orderBy(F.col("facts").desc())
    return (per_code.withColumn("rank", F.rank().over(w).cast("int"))
            .filter(F.col("rank") <= top)
            .select("data_type", "code", "name", "facts", "rank"))


def unit_inconsistencies(spark: SparkSession, base: str) -> DataFrame:
    """Observation codes reported with more than one unit, with each unit's share."""
    rows = (E.observations_complete_frame(spark, base)
            .filter((F.col("data_type") == X.VITAL_SIGNS) & F.col("obs_value").isNotNull()
                    & F.col("obs_code").isNotNull())
            .withColumn("obs_unit", strip_ws("obs_unit")))
    per_unit = rows.groupBy("obs_code", "obs_unit").agg(F.count(F.lit(1)).alias("facts"))
    w = Window.partitionBy("obs_code")
    return (per_unit.withColumn("units", F.count(F.lit(1)).over(w))
            .withColumn("total", F.sum("facts").over(w))
            .filter(F.col("units") >= 2)
            .select("obs_code", "obs_unit", "facts",
                    (F.col("facts") / F.col("total")).alias("share")))


# --------------------------------------------------------------------------- volumes, quality

def monthly_document_volume(spark: SparkSession, base: str) -> DataFrame:
    """Documents, versions and patients per organisation and month of document date."""
    h = _headers(spark, base)
    return (h.withColumn("org", normalize_org("author_org_raw"))
            .withColumn("month", F.trunc(F.to_date("document_date"), "month"))
            .groupBy("org", "month").agg(
                F.count_distinct("file_path").alias("documents"),
                F.count(F.lit(1)).alias("versions"),
                F.count_distinct("patient_id").alias("patients")))


def approx_distinct_patients_per_org(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct patients per organisation (HyperLogLog++), exact version counts."""
    h = _headers(spark, base).filter(F.col("patient_id").isNotNull())
    return (h.withColumn("org", normalize_org("author_org_raw"))
            .groupBy("org").agg(
                F.approx_count_distinct("patient_id", rsd).cast("double").alias("patients_estimate"),
                F.count(F.lit(1)).alias("versions")))


def org_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Organisation names that differ only in case or spacing."""
    h = _headers(spark, base).filter(F.col("author_org_raw").isNotNull())
    per_raw = (h.groupBy(F.col("author_org_raw").alias("author_org"))
               .agg(F.count(F.lit(1)).alias("versions"))
               .withColumn("normalized_org", normalize_org("author_org")))
    w = Window.partitionBy("normalized_org")
    return (per_raw.withColumn("variants", F.count(F.lit(1)).over(w))
            .filter(F.col("variants") >= 2)
            .select("normalized_org", "author_org", "versions"))


def header_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Per source: versions missing or failing each key or reported header field."""
    h = _headers(spark, base).withColumn("source", landing_source("file_path"))

    def missing(c: str) -> Column:
        return F.count(F.when(F.col(c).isNull(), 1))
    return h.groupBy("source").agg(
        F.count(F.lit(1)).alias("versions"),
        missing("title").alias("no_title"), missing("patient_id").alias("no_patient_id"),
        missing("patient_last_name").alias("no_family_name"),
        missing("author_org").alias("no_author_org"),
        missing("document_date").alias("bad_document_date"),
        missing("patient_dob").alias("bad_dob"), missing("patient_zip").alias("no_zip"))


def delivery_lag_profile(spark: SparkSession, base: str) -> DataFrame:
    """How late versions arrive relative to their document date, per source."""
    h = _headers(spark, base).withColumn("source", landing_source("file_path"))
    lag_s = (F.unix_micros("file_modification_time") - F.unix_micros("document_date")) / 1_000_000
    hour, day = 3600, 86400
    bucket = (F.when(F.col("document_date").isNull(), "unknown")
              .when(lag_s < 0, "negative")
              .when(lag_s <= hour, "hour").when(lag_s <= day, "day")
              .when(lag_s <= 30 * day, "month").when(lag_s <= 365 * day, "year")
              .otherwise("older"))
    return (h.withColumn("bucket", bucket).withColumn("lag_s", lag_s)
            .groupBy("source", "bucket").agg(
                F.count(F.lit(1)).alias("versions"),
                F.floor(F.max("lag_s") / day).cast("long").alias("max_lag_days")))


def resent_documents(spark: SparkSession, base: str) -> DataFrame:
    """Files delivered in two or more versions: time span and fact counts first and last."""
    parsed = corpus.distinct_versions_of(
        corpus.typed_versions(spark, base).select(*E.VERSION_ID))
    facts = (E.version_fact_counts(spark, base).groupBy(*E.VERSION_ID)
             .agg(F.sum("complete_facts").alias("facts")))
    versions = (parsed.select(*E.VERSION_ID).join(facts, E.VERSION_ID, "left")
                .withColumn("facts", F.coalesce("facts", F.lit(0)).cast("long")))
    per_time = versions.groupBy("file_path", "file_modification_time").agg(
        F.count(F.lit(1)).alias("n"), F.max("facts").alias("facts"))
    return (per_time.groupBy("file_path").agg(
        F.sum("n").alias("versions"),
        F.min("file_modification_time").alias("first_time"),
        F.max("file_modification_time").alias("last_time"),
        F.min_by("facts", "file_modification_time").alias("first_facts"),
        F.max_by("facts", "file_modification_time").alias("last_facts"),
        F.max(F.col("n") >= 2).alias("same_time_versions"))
        .filter(F.col("versions") >= 2)
        .withColumn("versions", F.col("versions").cast("long")))


def stratified_document_sample(spark: SparkSession, base: str, fraction: float = 0.01,
                               seed: int = 42) -> DataFrame:
    """A reproducible sample of clinical versions from every source, at least one each.

    Each version is kept independently when a seeded hash of its identity falls
    below ``fraction``; a source that would get none keeps its smallest-hash
    version.  No window over a source (one source may hold a large share).
    """
    h = _headers(spark, base).withColumn("source", landing_source("file_path"))
    u = (F.abs(F.xxhash64(F.lit(seed), "file_path", "file_modification_time", "content_hash"))
         % F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    scored = h.select("source", "file_path", "file_modification_time", "document_date",
                      u.alias("u"))
    minimum = scored.groupBy(F.col("source").alias("of_source")).agg(F.min("u").alias("min_u"))
    kept = (scored.join(minimum, F.col("source").eqNullSafe(F.col("of_source")))
            .filter((F.col("u") < fraction) | (F.col("u") == F.col("min_u"))))
    return kept.select("source", "file_path", "file_modification_time", "document_date")
