"""Benchmark questions that leaked into documents, also with other numbers or names.

Benchmark items and documents are turned into templates: numbers, names
(capitalised words inside a sentence) and units after a number become typed
placeholders.  A capitalised word that opens a sentence may be a name or not, so
there is a second template in which it is one; a window counts if it is found by either.  Windows of template words are hashed; document windows are looked
up among those of the benchmark.  Where they meet, the slots are compared: each
value of the item must always stand for the same value in the document, so a
question with other figures is caught, while text that merely has numbers in the
same places is not.  Different values may become equal.  A document leaks an item when consistent windows cover at
least half of the item, or when it repeats a long run of the item's exact words, or
all of them.

The benchmark is sent to the tasks in blocks of bounded size, and each block is
held against every document, so no document text is shuffled.  Items of fewer than
``LEAST_WORDS`` words match by their exact words only, and those of one or two words,
which any text may use, only as a sentence or line of their own.  Null texts are empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.arrays import Block, RangeHash, blocks, byte_codes, mix, runs_of
from clinlake.llm.frames import bound_batches, pick

WINDOW, LEAST_WORDS = 8, 5
#: Words of a window that may be placeholders, and share of an item that has to be found.
PLACEHOLDERS, COVERAGE = 6, 0.5
#: Consecutive exact words of an item that are a leak whatever their share of it.
VERBATIM = 13
#: Items of fewer words have to stand by themselves.
PHRASE = 3
#: Bytes of benchmark text held by a task at a time.
BLOCK_BYTES = 8 << 20
UNITS = """mm cm m km in ft yd mi mg g kg t lb lbs oz ml l gal s sec min h hr hrs ms hz khz mhz w kw v a j kj pa
 millimetres centimetres metres meters kilometres kilometers inches feet yards miles grams kilograms tons tonnes
 pounds ounces litres liters gallons seconds minutes hours days weeks months years percent dollars cents euros
 degrees celsius fahrenheit watts volts joules newtons bytes""".split()

_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_DIGIT, _IN_NUMBER = np.zeros(256, bool), np.zeros(256, bool)
_DIGIT[48:58] = _IN_NUMBER[list(b".,")] = True
_STOP = np.zeros(256, bool)
_STOP[[10, *b".!?:\""]] = True
#: Place of the exact words among the codes.
EXACT = 2
_NUMBER, _NAME, _UNIT = (mix(np.array([i], np.uint64))[0] for i in (11, 12, 13))


def _hash_all(words: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    return np.sort(RangeHash(byte_codes(data, fold_case=True))(ends - [len(w) for w in words], ends))


@dataclass
class Template:
    """Words of a block of texts: their hashes, codes by kind of template (the last are the exact words),
    which of them open a sentence, byte ranges, and each text's first word."""

    value: np.ndarray
    codes: tuple[np.ndarray, ...]
    opens: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray


def template(block: Block, units: np.ndarray) -> Template:
    data = block.data
    inside = _LETTER[data]
    # A comma or point between digits belongs to the number, unless a text ends there.
    joint = np.flatnonzero(_IN_NUMBER[data[1:-1]] & _DIGIT[data[:-2]] & _DIGIT[data[2:]]) + 1
    inside[joint[~np.isin(joint, block.offsets) & ~np.isin(joint + 1, block.offsets)]] = True
    starts, ends, firsts = runs_of(inside, block.offsets)
    value = RangeHash(byte_codes(data, fold_case=True))(starts, ends)
    if not len(value):
        return Template(value, (value, value, value), np.zeros(0, bool), starts, ends, firsts)
    stops = np.concatenate(([0], np.cumsum(_STOP[data])))
    opens = np.ones(len(value), bool)
    opens[1:] = stops[starts[1:]] > stops[ends[:-1]]
    opens[firsts[:-1][np.diff(firsts) > 0]] = True
    first, second = data[starts], data[np.minimum(starts + 1, len(data) - 1)]
    number = (first >= 48) & (first < 58)
    small = (second >= 97) & (ends - starts > 1)
    capital = (first >= 65) & (first < 91) & small | (first == 0xC3) & (second >= 0x80) & (second < 0x9F)
    unit = np.zeros(len(value), bool)
    after = np.flatnonzero(number[:-1]) + 1
    unit[after] = np.isin(value[after], units)
    codes = tuple(np.select([number, name, unit], [_NUMBER, _NAME, _UNIT], value) for name in (capital & ~opens, capital))
    return Template(value, (*codes, value), opens, starts, ends, firsts)


def _is_slot(code: np.ndarray) -> np.ndarray:
    return (code == _NUMBER) | (code == _NAME) | (code == _UNIT)


class Benchmark:
    """Template windows of some benchmark items, in order of their hash."""

    def __init__(self, ids: list, texts: pa.Array) -> None:
        self.units, self.ids = _hash_all(UNITS), ids
        self.values, self.codes, found = [], [], {}
        for block in blocks(texts):
            t = template(block, self.units)
            self.values += np.split(t.value, t.firsts[1:-1])
            self.codes += zip(*(np.split(c, t.firsts[1:-1]) for c in t.codes), strict=True)
        self.windows = np.zeros(len(ids), np.int64)
        for item, codes in enumerate(self.codes):
            width = min(WINDOW, len(codes[0]))
            if not width:
                continue
            at = np.arange(len(codes[EXACT]) - width + 1)
            found.setdefault((EXACT, width), []).append((RangeHash(codes[EXACT]).windows(width), np.full(len(at), item), at))
            if width < LEAST_WORDS:
                continue
            for kind, code in enumerate(codes[:EXACT]):
                slots = np.concatenate(([0], np.cumsum(_is_slot(code))))
                at = np.flatnonzero(slots[width:] - slots[:-width] <= PLACEHOLDERS * width // WINDOW)
                # The first template has the fewest placeholders, so its windows include those of the other.
                self.windows[item] = max(self.windows[item], len(at))
                found.setdefault((kind, width), []).append((RangeHash(code).windows(width)[at], np.full(len(at), item), at))
        self.lookup = {}
        for key, parts in found.items():
            hashes, items, places = map(np.concatenate, zip(*parts, strict=True))
            order = np.argsort(hashes, kind="stable")
            if len(order):
                self.lookup[key] = hashes[order], items[order], places[order]

    def _consistent(self, kind: int, item: int, shift: int, places: np.ndarray, width: int, values: np.ndarray) -> tuple[bool, bool]:
        """Whether each value of the item always stands for the same one, and whether any of them differs."""
        covered = np.unique(places[:, None] + np.arange(width))
        covered = covered[_is_slot(self.codes[item][kind][covered])]
        ours, theirs = self.values[item][covered], values[covered + shift]
        pairs = len(np.unique(np.stack((ours, theirs)), axis=1).T)
        return pairs == len(np.unique(ours)), bool((ours != theirs).any())

    def _verbatim(self, item: int, places: np.ndarray, width: int) -> float:
        """Share of the item's windows in its longest exact run, or 0 if that is neither long nor the whole item."""
        run = max(len(r) for r in np.split(places, np.flatnonzero(np.diff(places) != 1) + 1))
        windows = len(self.values[item]) - width + 1
        return run / windows if run == windows or run + width - 1 >= VERBATIM else 0.0

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, object, float, bool, int, int]]:
        """Row, item id, share of the item, whether slots were changed, and first and last byte."""
        for block in blocks(texts):
            t = template(block, self.units)
            ranges = [RangeHash(code) for code in t.codes]
            hits: dict[tuple[int, int], dict] = {}
            for (kind, width), (hashes, items, places) in self.lookup.items():
                windows = ranges[kind].windows(width)
                low = np.minimum(np.searchsorted(hashes, windows), len(hashes) - 1)
                at = np.flatnonzero(hashes[low] == windows)
                row = np.searchsorted(t.firsts, at, "right") - 1
                inside = at + width <= t.firsts[row + 1]
                if width < PHRASE:
                    alone = np.append(t.opens, True)
                    inside &= alone[at] & alone[np.minimum(at + width, len(t.opens))]
                at, row, low = at[inside], row[inside], low[at[inside]]
                many = np.searchsorted(hashes, windows[at], "right") - low
                entry = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
                at, row = np.repeat(at, many), np.repeat(row, many)
                item, place = items[entry], places[entry]
                order = np.lexsort((place, at - place, item, row))
                row, item, place, shift = row[order], item[order], place[order], (at - place)[order]
                cuts = np.flatnonzero((np.diff(row) != 0) | (np.diff(item) != 0) | (np.diff(shift) != 0)) + 1
                for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(row)], strict=True):
                    if a == b:
                        continue
                    if kind == EXACT:
                        share = self._verbatim(item[a], place[a:b], width)
                        fits, changed = share > 0, False
                    else:
                        share = 0.0
                        fits, changed = self._consistent(kind, item[a], shift[a], place[a:b], width, t.value)
                    if fits:
                        hit = hits.setdefault((int(row[a]), int(item[a])),
                                              {"places": set(), "verbatim": 0.0, "changed": False, "from": 1 << 62, "to": 0})
                        hit["verbatim"] = max(hit["verbatim"], share)
                        if kind != EXACT:
                            hit["places"].update(place[a:b].tolist())
                        hit["changed"] |= changed
                        hit["from"] = min(hit["from"], int(t.starts[shift[a] + place[a]]))
                        hit["to"] = max(hit["to"], int(t.ends[shift[a] + place[b - 1] + width - 1]))
            for (row, item), hit in hits.items():
                share = len(hit["places"]) / max(self.windows[item], 1)
                if share >= COVERAGE or hit["verbatim"]:
                    share = max(share, hit["verbatim"])
                    base = int(block.offsets[row])
                    yield block.first + row, self.ids[item], share, hit["changed"], hit["from"] - base, hit["to"] - base


def _blocks_of(benchmark: DataFrame) -> Iterator[Benchmark]:
    items = (pick(benchmark, "item_id", "text").filter(F.col("item_id").isNotNull() & F.col("text").isNotNull())
             .select(F.col("item_id").cast("long").alias("item_id"), "text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // BLOCK_BYTES)
    for part in range(parts):
        table = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        yield Benchmark(table["item_id"].to_pylist(), table["text"].combine_chunks())


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, coverage, reworded, start, end``: a row per document and item it leaks.

    ``reworded`` tells that numbers, names or units were changed; ``start`` and
    ``end`` are offsets in the document's UTF-8 bytes.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    rows = pick(docs, "doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long"))
    schema = "doc_id long, item_id long, coverage double, reworded boolean, start long, end long"

    def search(items: Benchmark) -> DataFrame:
        sent = spark.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [*sent.value.leaks(batch.column("text"))]
                if found:
                    at, *columns = zip(*found, strict=True)
                    types = [pa.int64(), pa.float64(), pa.bool_(), pa.int64(), pa.int64()]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(at)), *map(pa.array, columns, types)],
                        names=["doc_id", "item_id", "coverage", "reworded", "start", "end"])
        return rows.mapInArrow(run, schema)

    found = [search(items) for items in _blocks_of(benchmark)]
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)


def leak_judges(benchmark: DataFrame) -> list[Callable[[], Callable[[pa.Array], np.ndarray]]]:
    """For each block of the benchmark, what tells which texts leak nothing of it."""
    def judge(sent):
        def clean(texts: pa.Array) -> np.ndarray:
            fine = np.ones(len(texts), bool)
            fine[[row for row, *_ in sent.value.leaks(texts)]] = False
            return fine
        return lambda: clean
    return [judge(benchmark.sparkSession.sparkContext.broadcast(items)) for items in _blocks_of(benchmark)]
