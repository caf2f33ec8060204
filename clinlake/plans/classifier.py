"""Suggest LOINC section codes from section titles and narrative text.

A Spark ML pipeline - hashed term frequencies, IDF weights and a multinomial
logistic regression - is trained on the coded sections of all versions outside
a fixed hold-out tenth (chosen by a hash of the file path, independent of
content) and scores every section.  Title words and narrative words are kept
apart as features, so the model can weigh a title word differently from the
same word in free text.  Training and scoring are distributed; nothing is
collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators import extract as X
from clinlake.plans import corpus

HOLDOUT_BUCKETS = 10


def _words(text: F.Column, prefix: str) -> F.Column:
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: F.length(w) >= 2),
                       lambda w: F.concat(F.lit(prefix), w))


def section_texts(parsed: DataFrame) -> DataFrame:
    """Sections of clinical versions with their title and narrative words.

    ``tokens`` holds title words prefixed ``t:`` and narrative words (markup
    removed) prefixed ``n:``.
    """
    secs = corpus.clinical(parsed).select(
        "file_path", "file_modification_time", "content_hash",
        F.explode(X.sections(F.col("doc"), X.COMPLETE)).alias("sec"))
    narrative = F.concat_ws(" ", F.coalesce(F.col("sec.s.text"), F.array()))
    plain = F.regexp_replace(narrative, r"<[^>]*>", " ")
    rows = secs.select(
        "file_path", "file_modification_time", "content_hash", F.col("sec.section_position"),
        F.col("sec.section_code"),
        F.concat(_words(F.col("sec.section_title"), "t:"), _words(plain, "n:")).alias("tokens"))
    return corpus.distinct_versions_of(rows, "section_position").drop("content_hash")


def held_out(path_col: str = "file_path") -> F.Column:
    """True for the fixed tenth of file paths kept out of training."""
    return F.pmod(F.xxhash64(F.col(path_col)), F.lit(HOLDOUT_BUCKETS)) == 0


def train_and_score(sections: DataFrame, num_features: int = 1 << 15,
                    max_iter: int = 15) -> DataFrame:
    """Fit on labelled training sections, score all sections."""
    data = sections.withColumn("held_out", held_out())
    train = data.filter(~F.col("held_out") & F.col("section_code").isNotNull())
    indexer = StringIndexer(inputCol="section_code", outputCol="label", handleInvalid="skip")
    pipeline = Pipeline(stages=[
        indexer,
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=1),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                           regParam=1e-3, family="multinomial"),
    ])
    model = pipeline.fit(train)
    labels = model.stages[0].labelsArray[0]
    scoring = model.copy()
    # Score every section, labelled or not: the indexer stage is not needed.
    scored = data
    for stage in scoring.stages[1:]:
        scored = stage.transform(scored)
    to_code = IndexToString(inputCol="prediction", outputCol="predicted_code", labels=labels)
    scored = to_code.transform(scored)
    return scored.select(
        "file_path", "file_modification_time", F.col("section_position").cast("int"),
        "section_code", "predicted_code",
        F.array_max(vector_to_array("probability")).alias("confidence"), "held_out")


def section_code_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Learn section codes from titles and narrative; suggest codes for every section."""
    texts = corpus.derived(spark, base, "section_texts", section_texts)
    return train_and_score(texts)
