"""Dealing documents into shards of nearly equal bytes, copies of a text together.

Documents with the same text form a group that is never split.  Groups are dealt
out by Karmarkar-Karp differencing: every group starts as a partial partition with
all its bytes in one lane, and the two partial partitions with the largest spread
are combined, the heaviest lane of one with the lightest of the other, until one
is left.  Tasks do this for their own groups, a bounded number at a time; the few
lane sums that remain are combined in the same way on the driver.

Balance is limited only by a group that alone outweighs a shard.  Null texts have
no bytes; each document counts one byte more than its text.  Rows that repeat an
id are dealt out like any others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.frames import pick
from clinlake.session import store

SHARDS = 16
#: Groups combined at a time in a task, and documents numbered together.
GROUPS_TOGETHER, NUMBERED_TOGETHER = 50_000, 20_000


def difference(partials: np.ndarray) -> np.ndarray:
    """The final lane of each lane of each partial partition (rows of lane sums)."""
    n, lanes = partials.shape
    members: list = [None] * lanes
    heap = []
    for i, row in enumerate(partials):
        order = np.argsort(-row, kind="stable").tolist()
        sums = row[order].tolist()
        heap.append((sums[-1] - sums[0], i, sums, [(i, lane) for lane in order]))
    heapq.heapify(heap)
    made = n
    while len(heap) > 1:
        _, _, sums, own = heapq.heappop(heap)
        _, _, more, others = heap[0]
        joined = sorted(((a + b, k) for k, (a, b) in enumerate(zip(sums, reversed(more), strict=True))), reverse=True)
        members = [[own[k], others[lanes - 1 - k]] for _, k in joined]
        sums = [s for s, _ in joined]
        heapq.heapreplace(heap, (sums[-1] - sums[0], made, sums, members))
        made += 1
    final = np.zeros((n, lanes), np.int32)
    for lane, tree in enumerate(heap[0][3] if heap else ()):
        todo = [tree]
        while todo:
            node = todo.pop()
            if isinstance(node, tuple):
                final[node] = lane
            else:
                todo += node
    return final


def _combine_groups(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            partials = np.zeros((batch.num_rows, shards), np.int64)
            partials[:, 0] = batch.column("bytes").to_numpy()
            lane = difference(partials)[:, 0]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(lane), part)), pa.array(lane)], names=["text_key", "bytes", "part", "lane"])
            part += 1
    return run


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for each row; slots count from 0 in each shard."""
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows, _ = store(pick(docs, "doc_id", "text").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.unhex(F.md5(text)).alias("text_key")), "document-sizes")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(GROUPS_TOGETHER))
    groups, _ = store(rows.groupBy("text_key").agg(F.sum("size").alias("bytes"))
                      .mapInArrow(_combine_groups(shards), "text_key binary, bytes long, part long, lane int"), "text-groups")
    lanes = groups.groupBy("part", "lane").agg(F.sum("bytes").alias("bytes")).toPandas()
    parts = np.unique(lanes["part"])
    partials = np.zeros((len(parts), shards), np.int64)
    at = np.searchsorted(parts, lanes["part"])
    partials[at, lanes["lane"]] = lanes["bytes"]
    final = difference(partials)
    places = spark.createDataFrame(
        [(int(p), lane, int(final[i, lane])) for i, p in enumerate(parts) for lane in range(shards)],
        "part long, lane int, shard int")
    placed, _ = store(rows.join(groups.join(places, ["part", "lane"]).select("text_key", "shard"), "text_key")
                      .drop("text_key"), "sharded")

    pieces = max(shards, placed.count() // NUMBERED_TOGETHER)
    numbered = placed.withColumn("piece", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(pieces)))
    sizes = numbered.groupBy("shard", "piece").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.selectExpr("shard", "piece", "sum(n) over (partition by shard order by piece) - n as before")
    within = F.expr("row_number() over (partition by shard, piece order by doc_id, text_crc32)")
    return (numbered.withColumn("within", within).join(before, ["shard", "piece"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within") - 1).alias("slot")))
