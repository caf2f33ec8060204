"""Small DataFrame helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.session import store

#: Rows and bytes of one Arrow batch: what a Python worker holds of its input at a time.
BATCH_ROWS, BATCH_BYTES = 4096, 16 << 20
#: Up to so many 64-bit ids are sent to every executor; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def bound_batches(spark: SparkSession) -> None:
    """Keep Arrow batches small enough for long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def pick(df: DataFrame, *names: str) -> DataFrame:
    """The first column of each exact name, whatever similar or repeated names stand beside it."""
    own = list(df.columns)
    by_place = df.toDF(*[f"_{i}" for i in range(len(own))])
    return by_place.select(*[F.col(f"_{own.index(n)}").alias(n) for n in names])


def keep_ids(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among the distinct ``ids`` (a stored, counted frame)."""
    wanted = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return df.join(wanted, column, "left_semi")


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column, rows: int) -> DataFrame:
    """``text, label`` (0 or 1) of at most ``rows`` labelled documents, chosen by hash of their id.

    ``learn_from`` is a condition on ``doc_id``.  Labels that contradict each other are averaged.
    """
    known = (pick(labels, "doc_id", label).filter(F.col(label).isNotNull() & learn_from)
             .groupBy("doc_id").agg((F.avg(label) >= 0.5).cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return pick(docs, "doc_id", "text").join(F.broadcast(known), "doc_id").select(
        F.coalesce("text", F.lit("")).alias("text"), "label")


def keep_rows(docs: DataFrame, judge: Callable[[], Callable[[pa.Array], np.ndarray]]) -> DataFrame:
    """Rows of ``docs``, with all columns, whose text passes; ``judge()`` makes the test in each task."""
    bound_batches(docs.sparkSession)
    names = list(docs.columns)
    text = names.index("text")
    by_place = docs.toDF(*[f"_{i}" for i in range(len(names))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = judge()
        for batch in batches:
            yield batch.filter(pa.array(passes(batch.column(text)), pa.bool_()))

    return by_place.mapInArrow(run, by_place.schema).toDF(*names)


def drop_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is not among the distinct, stored ``ids``."""
    names = list(docs.columns)
    own = names.index("doc_id")
    gone = ids.select(F.col("doc_id").alias("gone"))
    gone = F.broadcast(gone) if gone.count() <= BROADCAST_IDS else gone
    by_place = docs.toDF(*[f"_{i}" for i in range(len(names))])
    return by_place.join(gone, F.col(f"_{own}").eqNullSafe(F.col("gone")), "left_anti").toDF(*names)


def in_order(df: DataFrame, *order: str) -> DataFrame:
    """Rows of ``df`` stored in the order of some columns, with a number ``row`` that grows along it.

    Ranges of rows go to different tasks, equal ones too.  The numbers have gaps: the first 31 bits
    tell the range, the others the place in it.
    """
    rows, _ = store(df.withColumn("row", F.monotonically_increasing_id()), "rows")
    order = [*order, "row"]
    found, _ = store(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("row", F.monotonically_increasing_id()), "rows-in-order")
    return found
