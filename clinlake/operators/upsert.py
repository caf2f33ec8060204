"""Keyed latest-wins tables without a transactional table format.

* :func:`latest_by_key` keeps one row per key: the greatest by an ordering.
* :func:`upsert_latest` applies a batch of changes to a target table
  (SCD type 1: insert new keys, replace rows by newer ones, ignore older late
  arrivals, never delete).  Each row remembers when it was taken from changes
  (:data:`CHANGED_AT`), so a row of an earlier batch still counts as a change:
  replaying a batch, or splitting the input anywhere, gives the same table.
* :func:`change_feed` derives row-level inserts, updates and deletes between
  two versions of a keyed table.

Keys are compared null-safe: NULL matches NULL, as in grouping.  The ranking
uses a window with a rank-1 filter, which Spark plans as a partial
``WindowGroupLimit`` before the shuffle, so a hot key is cut down to one row
per map task before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Column of an upserted table: when the row was taken from changes; NULL for the rows it started from.
CHANGED_AT = "changed_at"


def preference(col: str, ranked: Sequence[str]) -> Column:
    """Rank of ``col`` in ``ranked`` (first is preferred); others rank last."""
    expr = F.lit(len(ranked))
    for i, value in reversed(list(enumerate(ranked))):
        expr = F.when(F.col(col) == value, F.lit(i)).otherwise(expr)
    return expr


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  tiebreak: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the first row under ``order`` (put the winner first).

    Remaining ties are broken by a hash of the ``tiebreak`` columns (default:
    all columns), so the result is repeatable.
    """
    cols = list(tiebreak) if tiebreak is not None else df.columns
    w = Window.partitionBy(*keys).orderBy(*order, F.xxhash64(*cols).desc())
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def latest_with_ties(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Every row that shares the first place of its key under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def upsert_latest(target: DataFrame, changes: DataFrame, keys: Sequence[str],
                  sequence: str, extra_order: Sequence[Column] = (),
                  tiebreak: Sequence[str] | None = None) -> DataFrame:
    """Latest-wins upsert of ``changes`` into ``target`` (no deletes).

    Per key the row with the greatest ``sequence`` wins; on equal sequence a change beats a row that
    the table started from, then ``extra_order`` decides, then a hash of the ``tiebreak`` columns.
    The result has the columns of ``target`` and :data:`CHANGED_AT`; pass it on to the next upsert.
    """
    cols = [c for c in target.columns if c != CHANGED_AT]
    changed = F.col(CHANGED_AT) if CHANGED_AT in target.columns else F.lit(None).cast("timestamp")
    now = F.col(CHANGED_AT) if CHANGED_AT in changes.columns else F.current_timestamp()
    unioned = target.select(*cols, changed.alias(CHANGED_AT)).unionByName(changes.select(*cols, now.alias(CHANGED_AT)))
    # Of rows that are equal in all this, the first to arrive stays, so a replay changes nothing.
    order = [F.col(sequence).desc_nulls_last(), F.col(CHANGED_AT).isNull(), *extra_order,
             F.xxhash64(*(tiebreak or cols)).desc(), F.col(CHANGED_AT)]
    return latest_by_key(unioned, keys, order, tiebreak or cols)


def change_feed(before: DataFrame, after: DataFrame, keys: Sequence[str],
                columns: Sequence[str], ignore: Sequence[str] = ()) -> DataFrame:
    """Row-level changes from ``before`` to ``after`` (both one row per key).

    Emits ``insert`` for keys only after, ``delete`` for keys only before, and
    an ``update_preimage`` / ``update_postimage`` pair for keys whose rows
    differ in any column except ``ignore``.  Output columns: ``change_type``
    then ``columns``.
    """
    compared = [c for c in columns if c not in ignore and c not in keys]
    b = before.select(*[F.col(c).alias(f"b_{c}") for c in columns], F.lit(True).alias("_b"))
    a = after.select(*[F.col(c).alias(f"a_{c}") for c in columns], F.lit(True).alias("_a"))
    cond = None
    for k in keys:
        c = F.col(f"b_{k}").eqNullSafe(F.col(f"a_{k}"))
        cond = c if cond is None else cond & c
    joined = b.join(a, cond, "full_outer")
    differs = F.lit(False)
    for c in compared:
        differs = differs | ~F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
    before_img = F.struct(*[F.col(f"b_{c}").alias(c) for c in columns])
    after_img = F.struct(*[F.col(f"a_{c}").alias(c) for c in columns])

    def tagged(kind: str, img: Column) -> Column:
        return F.struct(F.lit(kind).alias("change_type"), img.alias("img"))

    # Unchanged keys map to an empty array of the same element type.
    nothing = F.filter(F.array(tagged("unchanged", after_img)), lambda e: F.lit(False))
    events = (F.when(F.col("_b").isNull(), F.array(tagged("insert", after_img)))
              .when(F.col("_a").isNull(), F.array(tagged("delete", before_img)))
              .when(differs, F.array(tagged("update_preimage", before_img),
                                     tagged("update_postimage", after_img)))
              .otherwise(nothing))
    return (joined.select(F.explode(events).alias("e"))
            .select(F.col("e.change_type").alias("change_type"), "e.img.*"))


def appends_only(changes: DataFrame, commit: str = "commit_version",
                 change_type: str = "change_type") -> DataFrame:
    """Rows of the commits that only inserted, from a row-level change log.

    A commit holding any update or delete row rewrote existing rows; an
    incremental reader that skips such commits takes none of its rows.
    """
    rewriting = (changes.filter(F.col(change_type) != "insert")
                 .select(commit).distinct())
    return changes.join(rewriting, commit, "left_anti")
