"""Exact duplicate texts by a distributed sort on their content.

Sampled splitters deal texts out by range of their first characters (then a hash
of the whole text, then ``doc_id``), each range is sorted externally, and equal
texts stand next to each other, where neighbours are compared in full.  Because
``doc_id`` takes part in the ranges, one text with very many copies is spread over
several tasks; the few runs that touch the edge of a range are put together by
their digest afterwards (at most a handful for each range).

Null counts as the empty text.  Rows that repeat both id and text are copies like
any others: one row of each group is kept.  A null ``doc_id`` counts as the lowest.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.frames import bound_batches, drop_ids, pick
from clinlake.session import store

#: Characters of a text that the ranges are dealt out by.
HEAD = 48
_NO_ID = -(1 << 63)
_SCHEMA = "doc_id long, text_sha256 string, first boolean, run_keep long, run_size long, edge boolean"
_NAMES = ["doc_id", "text_sha256", "first", "run_keep", "run_size", "edge"]


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each row of a sorted range, with its run of equal texts.

    Runs wait until the hash of the text changes, since the last hash of a range
    may go on in the next one.
    """
    waiting: list[tuple[str, list[np.ndarray]]] = []
    last_text, last_hash, first_hash = None, None, None

    def told(runs, edge) -> pa.RecordBatch:
        ids = [np.concatenate(parts) for _, parts in runs]
        sizes = np.array([len(i) for i in ids])
        first = np.zeros(sizes.sum(), bool)
        first[np.cumsum(sizes) - sizes] = True
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(ids)), pa.array([d for d, _ in runs]).take(pa.array(np.repeat(np.arange(len(runs)), sizes))),
             pa.array(first), pa.array(np.repeat([i[0] for i in ids], sizes)),
             pa.array(np.repeat(sizes, sizes)), pa.array(np.full(len(first), edge))], names=_NAMES)

    for batch in batches:
        if not batch.num_rows:
            continue
        # The ids are copied, since a view of them would keep the texts of its batch in memory.
        text, ids = batch.column("text"), batch.column("doc_id").to_numpy().copy()
        hashes = batch.column("text_hash").to_numpy()
        same = np.zeros(batch.num_rows, bool)
        same[0] = last_text is not None and last_text.equals(text[0])
        same[1:] = pc.equal(text.slice(1), text.slice(0, len(text) - 1)).to_numpy(zero_copy_only=False)
        first_hash = hashes[0] if first_hash is None else first_hash
        starts = np.flatnonzero(~same).tolist()
        if same[0]:
            waiting[-1][1].append(ids[:starts[0] if starts else None])
        done = []
        for a, b in pairwise([*starts, len(ids)]):
            if waiting and last_hash != hashes[a]:
                if last_hash == first_hash:
                    yield told(waiting, True)
                else:
                    done += waiting
                waiting = []
            waiting.append((sha256(text[a].as_buffer()).hexdigest(), [ids[a:b]]))
            last_hash = hashes[a]
        if done:
            yield told(done, False)
        last_text = text[len(text) - 1]
    if waiting:
        yield told(waiting, True)


def exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for each row of ``docs``.

    ``keep`` says which ``doc_id`` of equal texts stays: the smallest or the largest.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    bound_batches(docs.sparkSession)
    rows = pick(docs, "doc_id", "text").select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("doc_id", "text", F.xxhash64("text").alias("text_hash"),
                       F.substring("text", 1, HEAD).alias("head"))
    by_id = F.col("doc_id").desc() if keep == "largest" else F.col("doc_id").asc()
    runs = (rows.repartitionByRange("head", "text_hash", "doc_id")
            .sortWithinPartitions("head", "text_hash", "text", by_id)
            .select("doc_id", "text", "text_hash").mapInArrow(_sorted_runs, _SCHEMA))
    runs, _ = store(runs, "text-runs")
    best = F.max if keep == "largest" else F.min
    joined = (runs.filter("edge and first").groupBy("text_sha256")
              .agg(best("run_keep").alias("keep_id"), F.sum("run_size").alias("group_size")))
    keep_id = F.coalesce("keep_id", "run_keep")
    real = lambda c: F.when(c != _NO_ID, c)
    return (runs.join(F.broadcast(joined), "text_sha256", "left")
            .select(real(F.col("doc_id")).alias("doc_id"), real(keep_id).alias("keep_id"),
                    F.coalesce("group_size", "run_size").alias("group_size"),
                    (F.col("first") & (F.col("doc_id") == keep_id)).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """``docs`` with all its columns and one row of each distinct text."""
    found, _ = store(exact_duplicates(docs, keep), "exact-duplicates")
    ids, _ = store(found.groupBy("doc_id").agg(F.max("kept").alias("stays"), F.min("kept").alias("all_stay")),
                   "duplicate-ids")
    left = drop_ids(docs, ids.filter("not stays").select("doc_id"))
    mixed = ids.filter("stays and not all_stay").select("doc_id")
    if mixed.isEmpty():
        return left
    # An id that both stays and goes: its rows are told apart by their text, then made distinct.
    names = list(docs.columns)
    place = {n: f"_{names.index(n)}" for n in ("doc_id", "text")}
    rows = left.toDF(*[f"_{i}" for i in range(len(names))]).withColumn(
        "sha", F.sha2(F.coalesce(place["text"], F.lit("")), 256))
    again = mixed.withColumnRenamed("doc_id", "again")
    same = F.col(place["doc_id"]).eqNullSafe(F.col("again"))
    stays = found.filter("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_sha"))
    one = (rows.join(again, same, "left_semi")
           .join(stays, F.col(place["doc_id"]).eqNullSafe(F.col("kept_id")) & (F.col("sha") == F.col("kept_sha")), "left_semi")
           .dropDuplicates([place["doc_id"], "sha"]))
    return rows.join(again, same, "left_anti").unionByName(one).drop("sha").toDF(*names)
