"""When medications were taken: intervals of the current medication facts, and times with many at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.functions.dates import hl7_timestamp
from clinlake.operators import extract as X
from clinlake.operators.paths import first_value, occurrences
from clinlake.operators.upsert import latest_with_ties
from clinlake.plans import corpus
from clinlake.plans import extraction as E
from clinlake.plans import linkage
from clinlake.plans import tables as T

#: What a medication's ``effectiveTime`` elements say, whichever of them says it.
TIMES = {"start": "effectiveTime/low/@value", "end": "effectiveTime/high/@value",
         "period_value": "effectiveTime/period/@value", "period_unit": "effectiveTime/period/@unit"}
OUTPUT = ["patient_id", "file_path", "file_modification_time", "fact_key", "obs_code", "obs_name", "obs_status",
          "dose", "start_date", "end_date", "period_value", "period_unit"]


def medication_times(documents: DataFrame) -> DataFrame:
    """Version, ``fact_position`` and times of each medication entry, numbered as the medication facts are."""
    entries = occurrences(F.col("doc"), "component/structuredBody/component/section/entry/substanceAdministration")
    times = F.transform(entries, lambda m: F.struct(*[first_value(m, path).alias(name) for name, path in TIMES.items()]))
    return documents.select(*corpus.VERSION_ID, F.posexplode(times).alias("n", "t")).select(
        *corpus.VERSION_ID, (F.col("n") + 1).alias("fact_position"), hl7_timestamp("t.start").alias("start_date"),
        hl7_timestamp("t.end").alias("end_date"), "t.period_value", "t.period_unit")


def medication_periods(spark: SparkSession, base: str) -> DataFrame:
    """Start, end and dosing interval of each current medication; facts that tie for a key all count."""
    facts = latest_with_ties(T.coded_observations(spark, base), T.COMPLETE_KEY, T.complete_order(T.COMPLETE_OBS_ORDER))
    times = medication_times(corpus.clinical(corpus.typed_versions(spark, base)))
    return (facts.filter(F.col("data_type") == X.MEDICATIONS).withColumn("dose", F.col("obs_value"))
            .join(times, [*corpus.VERSION_ID, "fact_position"]).select(*OUTPUT).distinct())


def busy_periods(taken: DataFrame, least: int) -> DataFrame:
    """Longest periods in which a person took ``least`` or more drugs at every moment.

    ``taken`` has ``person_id, obs_code, start, end``; the end is not part of the interval.
    """
    # A drug's intervals that overlap or touch become one, so it counts once at any moment.
    before = Window.partitionBy("person_id", "obs_code").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    in_turn = Window.partitionBy("person_id", "obs_code").orderBy("start", "end")
    apart = F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True)).cast("int")
    drugs = (taken.withColumn("apart", apart).withColumn("run", F.sum("apart").over(in_turn))
             .groupBy("person_id", "obs_code", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    steps = (drugs.select("person_id", F.explode(F.array(
                F.struct(F.col("start").alias("at"), F.lit(1).alias("step")),
                F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))).alias("e"))
             .groupBy("person_id", "e.at").agg(F.sum("e.step").alias("step")))
    time = Window.partitionBy("person_id").orderBy("at")
    levels = steps.withColumns({"taken": F.sum("step").over(time), "until": F.lead("at").over(time)})
    pauses = F.sum((F.col("taken") < least).cast("int")).over(time)
    periods = (levels.withColumn("pauses", pauses).filter(F.col("taken") >= least).groupBy("person_id", "pauses")
               .agg(F.min("at").alias("period_start"), F.max("until").alias("period_end"), F.max("taken").cast("int").alias("most_drugs")))
    during = (F.col("start") < F.col("period_end")) & (F.col("end") > F.col("period_start"))
    return (periods.join(drugs, "person_id").filter(during).groupBy("person_id", "period_start", "period_end", "most_drugs")
            .agg(F.sort_array(F.collect_set("obs_code")).alias("drugs")))


def polypharmacy_periods(spark: SparkSession, base: str, least: int = 5) -> DataFrame:
    """When people took many medications at once, whichever organisations prescribed them.

    A medication without a known end was taken until the date of the document that lists it.
    """
    people = linkage.patient_record_linkage(spark, base).select(F.col("identifier").alias("patient_id"), "person_id")
    version = ["file_path", "file_modification_time"]
    written = E.header_frame(spark, base).groupBy(*version).agg(F.max("document_date").alias("document_date"))
    taken = (medication_periods(spark, base).join(written, version).join(people, "patient_id")
             .select("person_id", "obs_code", F.col("start_date").alias("start"),
                     F.coalesce("end_date", "document_date").alias("end")))
    return busy_periods(taken.filter(F.col("start") < F.col("end")), least)
