"""Removing passages that repeat earlier text, anywhere in the corpus.

A byte goes when a string of 100 bytes that covers it also starts earlier: in a
document with a smaller ``doc_id``, or further up in the same one.  Matches are
exact, never cross documents, and are judged on the texts as given.

A suffix array of the whole corpus would be many times its size, so only suffixes
that can repeat are sorted:

1. Each 100-byte string is represented by the smallest hash of its 32-byte parts
   (leftmost on ties), which depends on its content alone.  Neighbouring strings
   mostly share that anchor, so one row stands for a run of them, about one for
   35 bytes, with a hash of the whole run.
2. Rows are sorted by anchor.  Where the whole run occurred before, all of it is
   removed; an anchor seen once costs nothing more.
3. For anchors whose surroundings differ, the bytes around them are fetched and
   their suffixes sorted deep-shallow: by eight-byte words down to a shallow depth,
   and from there like a blind trie, which looks only at words where the members
   of a group differ.  Of each set of equal strings the earliest stays.
4. An anchor with more rows than are sorted together, such as a line that very many
   documents share, is split: each 100-byte string around it is a row of its own,
   dealt by its hash, so equal strings meet but no task holds the whole anchor.

Null texts are empty.  ``doc_id`` should name one text: rows that repeat an id and
text get equal results and do not remove each other.  A null id counts as lowest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.arrays import RangeHash, blocks, byte_codes, group_runs
from clinlake.llm.frames import bound_batches, keep_ids, pick
from clinlake.session import store

LENGTH, ANCHOR = 100, 32
#: Eight-byte words compared for all suffixes before only differing ones are.
SHALLOW = 4
#: Suffixes sorted together in a task.
SORTED_TOGETHER = 200_000
_NO_ID = -(1 << 63)
_BITS = 10  # bytes before and after an anchor are below 2**10


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the leftmost smallest value in each window of ``width``."""
    place, reach = np.arange(len(values), dtype=np.int32), 1
    while reach < width:
        step = min(reach, width - reach)
        left = values[:-step] <= values[step:]
        place = np.where(left, place[:-step], place[step:])
        values = np.where(left, values[:-step], values[step:])
        reach += step
    return place


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            if len(block.data) < LENGTH:
                continue
            ranges = RangeHash(byte_codes(block.data))
            hashes = ranges.windows(ANCHOR)
            place = _smallest(hashes, LENGTH - ANCHOR + 1)
            row = np.repeat(np.arange(block.n), np.diff(block.offsets))[:len(place)]
            whole = np.arange(len(place)) + LENGTH <= block.offsets[row + 1]
            begins = whole.copy()
            begins[1:] &= (place[1:] != place[:-1]) | ~whole[:-1] | (row[1:] != row[:-1])
            ends = whole.copy()
            ends[:-1] &= begins[1:] | ~whole[1:]
            first, last = np.flatnonzero(begins), np.flatnonzero(ends)
            at, own = place[first].astype(np.int64), row[first]
            before, after = at - first, last + LENGTH - at
            around = ranges(first, last + LENGTH) + (before.astype(np.uint64) << np.uint64(32))
            where = (at - block.offsets[own] << 2 * _BITS) + (before << _BITS) + after
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[at].view(np.int64)), pa.array(around.view(np.int64)),
                 batch.column("doc_id").slice(block.first, block.n).take(pa.array(own)), pa.array(where)],
                names=["anchor", "around", "doc_id", "place"])


def _unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    low = (1 << _BITS) - 1
    return place >> 2 * _BITS, place >> _BITS & low, place & low


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated runs as spans, and the first of each run whose anchor has others (sorted input).

    ``anchor`` is null for spans.  Only the last row, and a first run that may
    still turn out to be alone, are kept between batches.
    """
    names = ["doc_id", "anchor", "place"]
    last = alone = None  # anchor, run, id and place of the row before; a first run not yet told
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, around, ids, place = (batch.column(i).to_numpy() for i in range(4))
        new_anchor = np.ones(len(anchor), bool)
        new_anchor[1:] = anchor[1:] != anchor[:-1]
        new_anchor[0] = last is None or last[0] != anchor[0]
        first = new_anchor.copy()
        first[1:] |= around[1:] != around[:-1]
        first[0] |= last is not None and last[1] != around[0]
        # A row that repeats both id and place is the same occurrence, given twice.
        again = ~first
        again[1:] &= (ids[1:] != ids[:-1]) | (place[1:] != place[:-1])
        again[0] &= last is not None and (last[2] != ids[0] or last[3] != place[0])
        at = np.flatnonzero(first)
        group = np.cumsum(new_anchor)[at]
        mixed = np.zeros(len(at), bool)
        mixed[1:] = group[1:] == group[:-1]
        mixed[:-1] |= mixed[1:]
        told = []
        if len(at) and not new_anchor[at[0]] and group[0] == 0:  # joins the anchor of the last batch
            mixed[group == 0] = True
            if alone is not None:
                told, alone = [alone], None
        if new_anchor.any():
            alone = None
            if not mixed[-1] and group[-1]:
                i = at[-1]
                alone = ids[i], anchor[i], place[i]
        spans, found = np.flatnonzero(again), at[mixed]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([ids[spans], ids[found], np.array([t[0] for t in told], np.int64)])),
             pa.concat_arrays([pa.nulls(len(spans), pa.int64()), pa.array(anchor[found]), pa.array([int(t[1]) for t in told], pa.int64())]),
             pa.array(np.concatenate([place[spans], place[found], np.array([t[2] for t in told], np.int64)]))], names=names)
        last = anchor[-1], around[-1], ids[-1], place[-1]


def _surroundings(crowded):
    """The bytes around each anchor that is not among the ``crowded``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                wanted = batch.column("wanted")[i].values
                anchor, place = wanted.field("anchor"), wanted.field("place")
                if len(crowded.value):
                    other = pa.array(~np.isin(anchor.to_numpy(), crowded.value))
                    anchor, place = anchor.filter(other), place.filter(other)
                at, before, after = (x.tolist() for x in _unpack(place.to_numpy()))
                data = batch.column("text")[i].as_buffer().to_pybytes()
                yield pa.RecordBatch.from_arrays(
                    [anchor, pa.repeat(batch.column("doc_id")[i], len(place)), place,
                     pa.array([data[a - b:a + c] for a, b, c in zip(at, before, after, strict=True)], pa.binary())],
                    names=["anchor", "doc_id", "place", "bytes"])
    return run


def _strings_around(crowded):
    """Each 100-byte string around the ``crowded`` anchors, as a run of its own known by its hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                wanted = batch.column("wanted")[i].values
                place = wanted.field("place").to_numpy()[np.isin(wanted.field("anchor").to_numpy(), crowded.value)]
                if not len(place):
                    continue
                at, before, after = _unpack(place)
                many = before + after - LENGTH + 1
                own = np.repeat(np.arange(len(many)), many)
                left = before[own] - (np.arange(len(own)) - np.repeat(np.cumsum(many) - many, many))
                data = np.frombuffer(batch.column("text")[i].as_buffer(), np.uint8)
                string = pa.array(RangeHash(byte_codes(data)).windows(LENGTH)[at[own] - left].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [string, string, pa.repeat(batch.column("doc_id")[i], len(own)),
                     pa.array((at[own] << 2 * _BITS) + (left << _BITS) + LENGTH - left)],
                    names=["anchor", "around", "doc_id", "place"])
    return run


def equal_suffixes(words: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal suffixes of a group together, and where each set of equals starts.

    ``words`` holds each suffix as a row of eight-byte words; ``group`` is a number.
    """
    order = np.lexsort((*(words[:, i] for i in range(SHALLOW - 1, -1, -1)), group))
    differs = np.ones(len(order), bool)
    differs[1:] = group[order[1:]] != group[order[:-1]]
    for i in range(SHALLOW):
        differs[1:] |= words[order[1:], i] != words[order[:-1], i]
    open_ = np.arange(len(order))  # places in the order whose group may still branch
    while len(open_):
        starts = np.flatnonzero(differs[open_])
        sizes = np.diff(np.append(starts, len(open_)))
        own = np.repeat(np.arange(len(starts)), sizes)
        rows = words[order[open_], SHALLOW:]
        branches = np.logical_or.reduceat(rows != rows[starts[own]], starts)
        inner = branches.any(1)
        if not inner.any():
            break
        column = branches.argmax(1)
        keep = inner[own]
        open_, own = open_[keep], own[keep]
        key = rows[keep, column[own]]
        by_key = np.lexsort((key, own))
        order[open_] = order[open_][by_key]
        key = key[by_key]
        differs[open_[1:]] |= (key[1:] != key[:-1]) & (own[1:] == own[:-1])
    return order, np.flatnonzero(differs)


def _repeated_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in group_runs(batches, "anchor"):
        anchor = table["anchor"].to_numpy()
        cuts = np.append(np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1]))), len(anchor))
        limit, i = SORTED_TOGETHER // (LENGTH - ANCHOR), 0
        while i < len(cuts) - 1:  # whole anchors, as many as are sorted together
            j = max(i + 1, int(np.searchsorted(cuts, cuts[i] + limit, "right")) - 1)
            yield _sort_suffixes(table.slice(cuts[i], cuts[j] - cuts[i]))
            i = j


def _sort_suffixes(table: pa.Table) -> pa.RecordBatch:
    anchor, ids, place = (table[c].to_numpy() for c in ("anchor", "doc_id", "place"))
    at, before, after = _unpack(place)
    data = np.frombuffer(b"".join(table["bytes"].to_pylist()) + bytes(8), np.uint8)
    base = np.cumsum(before + after) - before - after
    many = before + after - LENGTH + 1
    own = np.repeat(np.arange(len(many)), many)
    shift = np.arange(len(own)) - np.repeat(np.cumsum(many) - many, many)
    start = base[own] + shift
    # Eight bytes from each place on as one number; the last word of a suffix overlaps the one before.
    word = np.lib.stride_tricks.sliding_window_view(data, 8)
    steps = [*range(0, LENGTH - 7, 8), LENGTH - 8]
    words = np.stack([np.ascontiguousarray(word[start + s]).view(np.uint64)[:, 0] for s in steps], axis=1)
    # Equal strings have their anchor at the same distance.
    group = np.cumsum(np.concatenate(([0], anchor[1:] != anchor[:-1])))[own] * (1 << _BITS) + before[own] - shift
    order, starts = equal_suffixes(words, group)
    by_start = np.lexsort((at, ids))
    later = (np.diff(ids[by_start]) != 0) | (np.diff(at[by_start]) != 0)
    when = np.empty(len(ids), np.int64)
    when[by_start] = np.concatenate(([0], np.cumsum(later)))
    earliest = np.minimum.reduceat(when[own][order], starts)
    sizes = np.diff(np.append(starts, len(order)))
    repeated = np.zeros(len(order), bool)
    repeated[order] = when[own][order] != np.repeat(earliest, sizes)
    # Neighbouring repeated strings of one row make one span.
    begins, ends = repeated.copy(), repeated.copy()
    joined = own[1:] == own[:-1]
    begins[1:] &= ~(repeated[:-1] & joined)
    ends[:-1] &= ~(repeated[1:] & joined)
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    i = own[first]
    left = before[i] - shift[first]
    right = shift[last] + LENGTH - before[i]
    # The span may begin after its anchor's run does, never after the anchor itself.
    return pa.RecordBatch.from_arrays([pa.array(ids[i]), pa.array((at[i] << 2 * _BITS) + (left << _BITS) + right)],
                                      names=["doc_id", "place"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    for batch in batches:
        for first in range(0, batch.num_rows, 512):
            part = batch.slice(first, 512)
            rows = []
            for text, spans in zip(part.column("text"), part.column("spans"), strict=True):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                size, kept, removed, runs, reached = len(data), [], 0, 0, 0
                if spans.is_valid:
                    at, before, after = _unpack(spans.values.to_numpy())
                    start = at - before
                    order = np.argsort(start, kind="stable")
                    start, end = start[order], np.minimum(np.maximum.accumulate((at + after)[order]), size)
                    new = np.flatnonzero(np.concatenate(([True], start[1:] > end[:-1])))
                    for a, b in zip(start[new].tolist(), end[np.append(new[1:], len(end)) - 1].tolist(), strict=True):
                        if b > a:
                            kept.append(data[reached:a])
                            reached, removed, runs = b, removed + b - a, runs + 1
                kept.append(data[reached:])
                rows.append((size, removed, runs, b"".join(kept)))
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.binary()], strict=True))],
                names=names)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` (the remaining bytes) for each row of ``docs``."""
    bound_batches(docs.sparkSession)
    docs = pick(docs, "doc_id", "text").withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)))
    run = "anchor long, around long, doc_id long, place long"

    def compared(rows: DataFrame) -> DataFrame:
        return (rows.repartition("anchor").sortWithinPartitions("anchor", "around", "doc_id", "place")
                .mapInArrow(_compare_runs, "doc_id long, anchor long, place long"))

    runs, _ = store(compared(docs.mapInArrow(_anchors, run)), "repeated-runs")
    differing = runs.filter("anchor is not null")
    crowded = (differing.groupBy("anchor").count().filter(F.col("count") > SORTED_TOGETHER // (LENGTH - ANCHOR))
               .select("anchor").toArrow()["anchor"].to_numpy())
    wanted, _ = store(differing.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "place")).alias("wanted")),
                      "anchors-to-compare")

    def with_text(wanted: DataFrame) -> DataFrame:
        return (keep_ids(docs, wanted.select("doc_id"), "doc_id").filter("text is not null")
                .join(wanted, "doc_id").select("doc_id", "text", "wanted"))

    sent = docs.sparkSession.sparkContext.broadcast(crowded)
    mixed = with_text(wanted).mapInArrow(_surroundings(sent), "anchor long, doc_id long, place long, bytes binary")
    partly = (mixed.repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(_repeated_suffixes, "doc_id long, place long"))
    if len(crowded):
        split = compared(with_text(wanted).mapInArrow(_strings_around(sent), run))
        partly = partly.unionByName(split.filter("anchor is null").select("doc_id", "place"))
    spans = (runs.filter("anchor is null").select("doc_id", "place").unionByName(partly)
             .groupBy("doc_id").agg(F.collect_list("place").alias("spans")))
    return (docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans")
            .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumn("doc_id", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id"))))
