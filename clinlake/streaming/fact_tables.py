"""Fact tables kept current by appended changes.

A table has a complete state and, beside it, the facts of each micro-batch, which the exactly-once
file sink appends.  Readers merge the two (:func:`current_table`): the latest fact of each key wins,
in whatever order or split the facts arrived.  No micro-batch rewrites the table; :func:`compact`
writes a new state once the changes since the last one have grown to a share of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators.upsert import CHANGED_AT
from clinlake.plans import facts as FX
from clinlake.plans import tables as T
from clinlake.streaming import snapshots

#: Changes are merged into a new state when they are at least this share of its rows.
COMPACT_SHARE = 0.25

FACTS = {"observations": FX.observations_union_reference, "procedures": FX.procedures_union_reference}
REFRESH = {"observations": T.refresh_observations, "procedures": T.refresh_procedures}


def seed_table(initial: DataFrame, root: str) -> None:
    """Write the state that a fact table starts from, unless it has one."""
    if not snapshots.committed_versions(initial.sparkSession, f"{root}/states"):
        snapshots.write_snapshot(initial.withColumn(CHANGED_AT, F.lit(None).cast("timestamp")), f"{root}/states", 0)


def changes_of(silver: DataFrame, kind: str) -> DataFrame:
    """The facts of silver rows as changes to a table of ``kind`` ``observations`` or ``procedures``."""
    return FACTS[kind](silver).withColumn(CHANGED_AT, F.current_timestamp())


def _state_and_changes(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    state = snapshots.read_latest(spark, f"{root}/states")
    changes = spark.read.schema(state.schema).parquet(f"{root}/changes")
    # Changes of that very moment may be in the state or not; to merge them again does no harm.
    merged = state.agg(F.max(CHANGED_AT)).first()[0]
    return state, changes if merged is None else changes.filter(F.col(CHANGED_AT) >= F.lit(merged))


def current_table(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The table as of the last committed micro-batch."""
    return REFRESH[kind](*_state_and_changes(spark, root))


def compact(spark: SparkSession, root: str, kind: str, share: float = COMPACT_SHARE) -> bool:
    """Merge the changes into a new state if they are many; earlier states stay for those who read them."""
    state, changes = _state_and_changes(spark, root)
    if changes.count() <= share * state.count():
        return False
    latest = snapshots.committed_versions(spark, f"{root}/states")[-1]
    snapshots.write_snapshot(REFRESH[kind](state, changes), f"{root}/states", latest + 1)
    return True
