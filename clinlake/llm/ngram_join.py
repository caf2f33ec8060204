"""Near-duplicate documents: a Jaccard self-join of word n-gram sets with prefix trees.

Two documents link when their sets of distinct five-word shingles have a Jaccard
similarity of at least 75 %; groups are the connected components of all links.
The join is exact but for hashing (shingles and sets are 64-bit hashes):

1. One pass hashes each text's set and counts shingles that recur in many
   documents.  The most frequent ones get a place at the end of the global order.
2. Similar sets must share a shingle among the first ``n - ceil(0.75 n) + 1`` of
   each, in that order.  Those prefixes, rare shingles first, are grouped by
   shingle; documents that share one get a common group label.  Most documents
   share none and are done.  Longer sets also carry a parity bitmap, whose distance to
   another is never more than that of the sets; a set too far from all others of its
   group is dropped before any shingles are sent.
3. Within a group the sets are stored in a prefix tree, and each is compared with
   the whole tree at once: overlaps of common beginnings are counted once, and a
   subtree is left when even its remaining length could not reach the threshold.
   Only the grouping is wanted, so members of what is already the largest
   component need no search of their own.

Groups with very many shingles are split into blocks that meet pairwise, so no
task holds more than two blocks whatever a group's size.

Null and empty texts have no shingles and link with nothing.  Each input row gives
one row; rows that repeat a ``doc_id`` are documents of their own with that id.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.arrays import RangeHash, blocks, group_runs, mix, word_hashes
from clinlake.llm.frames import bound_batches, drop_ids, keep_ids, pick
from clinlake.operators.components import component_stars
from clinlake.session import store

WORDS = 5
PERCENT = 75
#: Shingles whose order follows their frequency; all others follow in order of their hash.
FREQUENT_SHINGLES = 1 << 18
#: Shingles counted together in a task, and shingles of one block of a group.
COUNTED_TOGETHER, BLOCK_SHINGLES = 1 << 21, 1 << 20
#: Sets of at least so many shingles are compared by bitmap first.
BITMAP_FROM = 256


def shingle_sets(texts: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    for block in blocks(texts):
        hashes, firsts = word_hashes(block)
        ranges = RangeHash(hashes)
        shingles = ranges.windows(words)
        for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
            if b - a >= words:
                found = np.sort(shingles[a:b - words + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif b > a:
                yield mix(ranges(np.array([a]), np.array([b])) + np.uint64(b - a))
            else:
                yield hashes[:0]


def _set_id(shingles: np.ndarray) -> int | None:
    if not len(shingles):
        return None
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def overlap_needed(a: int, b: int, percent: int = PERCENT) -> int:
    """Least intersection of sets of ``a`` and ``b`` members that links them."""
    return -(-percent * (a + b) // (100 + percent))


def parity_bitmap(shingles: np.ndarray) -> bytes | None:
    """One bit for each value of the last bits of a hash: whether an odd number of shingles has it."""
    if len(shingles) < BITMAP_FROM:
        return None
    width = 1 << len(shingles).bit_length()
    odd = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def may_link(sizes: np.ndarray, bitmaps: list[bytes | None], percent: int = PERCENT) -> np.ndarray:
    """Which sets of a group could link with another of it, by their bitmaps."""
    keep = np.array([b is None for b in bitmaps])
    widths = np.array([len(b or b"") for b in bitmaps])
    for width in np.unique(widths[widths > 0]):
        # Sets of like size have this width or twice as much; halves of a longer map add up.
        own, longer = np.flatnonzero(widths == width), np.flatnonzero(widths == 2 * width)
        maps = [np.frombuffer(bitmaps[i], np.uint64) for i in own]
        for i in longer:
            whole = np.frombuffer(bitmaps[i], np.uint64)
            maps.append(whole[:len(whole) // 2] ^ whole[len(whole) // 2:])
        ids, table = np.concatenate((own, longer)), np.stack(maps)
        if keep.any() and width * 4 <= BITMAP_FROM:
            keep[own] = True  # their partner may be too short for a bitmap
        for k, i in enumerate(own):
            apart = np.bitwise_count(table ^ table[k]).sum(1, dtype=np.int64)
            total = sizes[ids] + sizes[i]
            near = apart <= total + 2 * (-percent * total // (100 + percent))
            near[k] = False
            if near.any():
                keep[ids[near]] = keep[i] = True
    return keep


class PrefixTree:
    """Sets of ascending codes, stored so that common beginnings are kept once."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        keys = [s.astype(">u4").tobytes() for s in sets]
        self.order = sorted(range(len(sets)), key=keys.__getitem__)
        self.rows = [sets[i] for i in self.order]
        sizes = np.array([len(r) for r in self.rows])
        shared = np.zeros(len(sets), np.int64)
        for i in range(1, len(sets)):
            n = min(sizes[i - 1], sizes[i])
            differ = self.rows[i - 1][:n] != self.rows[i][:n]
            shared[i] = differ.argmax() if differ.any() else n
        # Each node: its codes, depth at its end, least and most size below it, children or row.
        self.nodes: list[tuple] = []
        todo = [(0, len(sets), 0, -1)]
        children: list[list[int]] = []
        while todo:
            low, high, depth, parent = todo.pop()
            end = int(sizes[low]) if high - low == 1 else int(shared[low + 1:high].min())
            below = sizes[low:high]
            children.append([])
            if parent >= 0:
                children[parent].append(len(self.nodes))
            here = len(self.nodes)
            self.nodes.append((self.rows[low][depth:end], end, int(below.min()), int(below.max()),
                               children[here], self.order[low] if high - low == 1 else -1))
            if high - low > 1:
                cuts = [low, *(np.flatnonzero(shared[low + 1:high] == end) + low + 1).tolist(), high]
                todo += [(a, b, end, here) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def similar(self, codes: np.ndarray, marked: np.ndarray, percent: int) -> list[int]:
        """Numbers of the stored sets that link with ``codes`` (flagged in ``marked``)."""
        size = len(codes)
        found, todo = [], [(0, 0, size)]
        while todo:
            at, got, left = todo.pop()
            edge, end, least, most, below, row = self.nodes[at]
            if len(edge):
                got += int(np.count_nonzero(marked[edge]))
                left = size - int(np.searchsorted(codes, edge[-1], "right"))
            if got + min(left, most - end) < overlap_needed(size, least, percent):
                continue
            if row >= 0:
                found.append(row)
            else:
                todo += [(child, got, left) for child in below]
        return found


def link_sets(sets: list[np.ndarray], percent: int = PERCENT) -> list[int]:
    """For each set the number of one set of its component, by exact comparison."""
    flat = np.concatenate(sets)
    _, codes, counts = np.unique(flat, return_inverse=True, return_counts=True)
    place = np.empty(len(counts), np.int64)
    place[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    cuts = np.cumsum([len(s) for s in sets])[:-1]
    coded = [np.sort(c) for c in np.split(place[codes], cuts)]
    tree, marked = PrefixTree(coded), np.zeros(len(counts), bool)
    parent, size = list(range(len(sets))), [1] * len(sets)

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    largest, waiting = -1, list(range(len(sets)))
    while waiting:
        later = []
        for i in waiting:
            if root(i) == largest:
                later.append(i)
                continue
            marked[coded[i]] = True
            for j in tree.similar(coded[i], marked, percent):
                a, b = root(i), root(j)
                if a != b:
                    parent[b] = a
                    size[a] += size[b]
            marked[coded[i]] = False
            if largest < 0 or size[root(i)] > size[root(largest)]:
                largest = root(i)
            largest = root(largest)
        if len(later) == len(waiting):
            break
        waiting = later
    return [root(i) for i in range(len(sets))]


_SET_ROWS = "doc_id long, n_shingles long, set_id long, shingle long, seen long, label long, bitmap binary"


def _hash_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        counted = 0
        none = pa.scalar(None, pa.int64())

        def recurring() -> pa.RecordBatch:
            flat = np.concatenate([*held.values()])
            ids = np.repeat(np.fromiter(held, np.int64, len(held)), [len(s) for s in held.values()])
            order = np.argsort(flat)
            flat, ids = flat[order], ids[order]
            starts = np.flatnonzero(np.concatenate(([True], flat[1:] != flat[:-1])))
            seen = np.diff(np.append(starts, len(flat)))
            label = np.minimum.reduceat(ids, starts)
            again = seen > 1
            empty = pa.repeat(none, int(again.sum()))
            return pa.RecordBatch.from_arrays(
                [empty, empty, empty, pa.array(flat[starts][again].view(np.int64)),
                 pa.array(seen[again]), pa.array(label[again]), pa.nulls(len(empty), pa.binary())], names=_names(_SET_ROWS))

        for batch in batches:
            sizes, ids, bitmaps = [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                key = _set_id(shingles)
                sizes.append(len(shingles))
                bitmaps.append(parity_bitmap(shingles))
                ids.append(key)
                if key is not None and key not in held:
                    held[key] = shingles
                    counted += len(shingles)
                    if counted >= COUNTED_TOGETHER:
                        yield recurring()
                        held.clear()
                        counted = 0
            empty = pa.repeat(none, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 empty, empty, empty, pa.array(bitmaps, pa.binary())], names=_names(_SET_ROWS))
        if held:
            yield recurring()
    return run


def _names(schema: str) -> list[str]:
    return [part.split()[0] for part in schema.split(", ")]


def _frequent(recurring: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Most frequent shingles in order of hash: hash, place in the global order, group label."""
    counts = recurring.groupBy("shingle").agg(F.sum("seen").alias("seen"), F.min("label").alias("label"))
    counts, _ = store(counts, "shingle-counts")
    least, total = 1 << 62, 0
    for seen, n in (counts.groupBy(F.floor(F.log2("seen") * 8).alias("level")).count()
                    .orderBy(F.desc("level")).toLocalIterator()):
        total += n
        if total > FREQUENT_SHINGLES:
            break
        least = seen
    rows = counts.filter(F.floor(F.log2("seen") * 8) >= least).toArrow()
    shingle = rows["shingle"].to_numpy().view(np.uint64)
    order = np.lexsort((shingle, rows["seen"].to_numpy()))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    by_hash = np.argsort(shingle)
    return shingle[by_hash], place[by_hash], rows["label"].to_numpy()[by_hash]


def _prefixes(frequent, words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, place, label = frequent.value
        done: set[int] = set()
        for batch in batches:
            keys, ids, sizes = [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                key = _set_id(shingles)
                if key is None or key in done:
                    continue
                if len(done) < 1_000_000:
                    done.add(key)
                n = len(shingles)
                first = n - -(-percent * n // 100) + 1
                if len(common):
                    at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
                    often = common[at] == shingles
                    found = shingles[~often][:first].view(np.int64)
                    if len(found) < first:
                        at = at[often]
                        at = at[np.argsort(place[at])][:first - len(found)]
                        found = np.concatenate((found, np.unique(label[at])))
                else:
                    found = shingles[:first].view(np.int64)
                keys.append(found)
                ids.append(key)
                sizes.append(n)
            if keys:
                each = [len(k) for k in keys]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys)), pa.array(np.repeat(np.array(ids, np.int64), each)),
                     pa.array(np.repeat(np.array(sizes, np.int32), each))], names=["key", "set_id", "n"])
    return run


def _shared_keys(percent: int):
    """Members of each key that several sets of like size have, under the smallest of them.

    Input is sorted by key and size.  Where sizes leave a gap that no link can
    bridge, a new group begins; sets that are alone then are dropped.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = pivot = None
        for batch in batches:
            if not batch.num_rows:
                continue
            key, n, ids = (batch.column(c).to_numpy() for c in ("key", "n", "set_id"))
            n = n.astype(np.int64)
            if last is not None:  # the group that the last batch ended in may go on
                key, n, ids = np.append(last[0], key), np.append(last[1], n), np.append(last[2], ids)
            first = np.ones(len(key), bool)
            first[1:] = (key[1:] != key[:-1]) | (100 * n[:-1] < percent * n[1:])
            pivots = ids[first]
            if last is not None:
                pivots[0] = pivot
            of = pivots[np.cumsum(first) - 1]
            other = ids != of
            other[0] &= last is None
            member = np.unique(np.stack((of[other], ids[other], n[other])), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in member], names=["pivot", "set_id", "n"])
            last, pivot = (key[-1], n[-1], ids[-1]), of[-1]
    return run


def _packed_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                sets = [*shingle_sets(batch.column("text").slice(start, 256), words)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_id(s) for s in sets], pa.int64()),
                     pa.array([s.tobytes() for s in sets], pa.binary())], names=["set_id", "shingles"])
    return run


def _drop_distant(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in group_runs(batches, "task"):
            task, sizes = table["task"].to_numpy(), table["n_shingles"].to_numpy()
            bitmaps = table["bitmap"].to_pylist()
            cuts = [0, *(np.flatnonzero(task[1:] != task[:-1]) + 1).tolist(), len(task)]
            keep = [may_link(sizes[a:b], bitmaps[a:b], percent) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield from table.select(["task", "set_id"]).filter(pa.array(np.concatenate(keep))).combine_chunks().to_batches()
    return run


def _link_groups(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in group_runs(batches, "task"):
            task = table["task"].to_numpy()
            ids = table["set_id"].to_numpy()
            packed = table["shingles"]
            cuts = [0, *(np.flatnonzero(task[1:] != task[:-1]) + 1).tolist(), len(task)]
            src, dst = [], []
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if b - a < 2:
                    continue
                sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in packed.slice(a, b - a)]
                for i, j in enumerate(link_sets(sets, percent)):
                    if i != j:
                        src.append(ids[a + i])
                        dst.append(ids[a + j])
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())],
                                             names=["src", "dst"])
    return run


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` reachable over links, the row's own included.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    docs = pick(docs, "doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long"))
    hashed, _ = store(docs.mapInArrow(_hash_sets(words), _SET_ROWS), "shingle-sets")
    sets = hashed.filter(F.col("n_shingles").isNotNull()).select("doc_id", "n_shingles", "set_id")
    frequent = spark.sparkContext.broadcast(_frequent(hashed.filter(F.col("shingle").isNotNull())))

    keys = docs.mapInArrow(_prefixes(frequent, words, percent), "key long, set_id long, n int")
    members = (keys.repartition("key").sortWithinPartitions("key", "n", "set_id")
               .mapInArrow(_shared_keys(percent), "pivot long, set_id long, n long").distinct())
    members, _ = store(members, "shingle-groups")
    groups = (members.groupBy("pivot").agg(F.sum("n").alias("total"))
              .withColumn("parts", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int")))
    # A pivot belongs to its own group; its size only matters for the number of blocks.
    members = members.select("pivot", "set_id").unionByName(
        groups.select("pivot", F.col("pivot").alias("set_id")))
    part = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    tasks = (members.join(groups, "pivot").withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select(F.xxhash64("pivot", F.least("part", "other"), F.greatest("part", "other"))
                     .alias("task"), "set_id"))
    of_set = (hashed.filter("set_id is not null").groupBy("set_id")
              .agg(F.first("n_shingles").alias("n_shingles"), F.first("bitmap").alias("bitmap")))
    tasks, _ = store(tasks.join(of_set, "set_id").select("task", "set_id", "n_shingles", "bitmap")
                     .repartition("task").sortWithinPartitions("task")
                     .mapInArrow(_drop_distant(percent), "task long, set_id long"), "shingle-tasks")
    chosen = (sets.join(tasks.select("set_id").distinct(), "set_id", "left_semi")
              .groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct())
    chosen, _ = store(chosen, "shingle-members")
    packed = keep_ids(docs, chosen, "doc_id").mapInArrow(_packed_sets(words), "set_id long, shingles binary")
    links = (tasks.join(packed, "set_id").repartition("task").sortWithinPartitions("task")
             .mapInArrow(_link_groups(percent), "src long, dst long"))
    stars = component_stars(links)

    known = (sets.filter(F.col("set_id").isNotNull()).groupBy("set_id").agg(F.min("doc_id").alias("least"))
             .join(stars.withColumnRenamed("id", "set_id"), "set_id", "left")
             .withColumn("component", F.coalesce("component", "set_id")))
    smallest = known.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = known.join(smallest, "component").select("set_id", "component_id")
    return (sets.join(labels, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns; of each group the document with the smallest id stays.

    Rows that share an id are judged one by one.
    """
    repeated = pick(docs, "doc_id").groupBy("doc_id").count().filter("count > 1")
    if repeated.isEmpty():
        found = near_duplicates(docs).filter("component_id < doc_id").select("doc_id").distinct()
        gone, _ = store(found, "near-duplicates")
        return drop_ids(docs, gone)
    names = list(docs.columns)
    own, text = (f"_{names.index(n)}" for n in ("doc_id", "text"))
    rows, _ = store(docs.toDF(*[f"_{i}" for i in range(len(names))])
                    .withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    groups = (near_duplicates(rows.select(F.col("row").alias("doc_id"), F.col(text).alias("text")))
              .withColumnRenamed("doc_id", "row").join(rows.select("row", F.col(own).alias("own")), "row"))
    groups, _ = store(groups, "near-duplicate-rows")
    stay = groups.groupBy("component_id").agg(F.min(F.struct("own", "row"))["row"].alias("row"))
    return rows.join(stay.select("row"), "row", "left_semi").drop("row").toDF(*names)
