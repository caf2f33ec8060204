"""A document quality classifier: a factorisation machine over words and structure.

Each document is a sparse vector of hashed words (by their share of the text) and
of binned measures of its make-up: length, shares of capitals, digits, symbols and
line breaks, repeated words and lines.  The machine adds a weight for each feature
and, for each pair, the product of two short factor vectors.  By the identity
``sum over pairs = (square of the sum - sum of the squares) / 2`` a score costs
time linear in the features present.

Training is logistic regression by Adam steps on a bounded sample of labelled
documents; scoring reads every whole text once and shuffles nothing.  Null and
empty texts get a score like any others; without labelled rows every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.arrays import RangeHash, blocks, byte_codes, runs_of, word_hashes
from clinlake.llm.frames import bound_batches, pick

#: Labelled documents to learn from, at most.
TRAINING_ROWS = 6000
WORD_BUCKETS = 1 << 15
FACTORS = 8
BINS = 12

_KINDS = np.zeros((256, 8), np.float32)  # capitals, small letters, digits, !, |, other symbols, line breaks, above ASCII
_KINDS[65:91, 0] = _KINDS[97:123, 1] = _KINDS[48:58, 2] = 1
_KINDS[33, 3] = _KINDS[124, 4] = _KINDS[10, 6] = _KINDS[128:, 7] = 1
_KINDS[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in "!|.,'"], 5] = 1
MEASURES = _KINDS.shape[1] + 4
FEATURES = WORD_BUCKETS + MEASURES * BINS


@dataclass
class Rows:
    """Sparse rows: feature numbers and values, and where each row starts."""

    index: np.ndarray
    value: np.ndarray
    start: np.ndarray


def _repeats(hashes: np.ndarray) -> float:
    return 1 - len(np.unique(hashes)) / len(hashes) if len(hashes) else 0.0


def features(texts: pa.Array) -> Iterator[Rows]:
    for block in blocks(texts):
        sizes = np.diff(block.offsets)
        owner = np.repeat(np.arange(block.n) * 256, sizes)
        bytes_seen = np.bincount(owner + block.data, minlength=block.n * 256).reshape(block.n, 256)
        shares = bytes_seen @ _KINDS / np.maximum(sizes, 1)[:, None]
        words, first_word = word_hashes(block)
        starts, ends, first_line = runs_of(block.data != 10, block.offsets)
        lines = RangeHash(byte_codes(block.data))(starts, ends)
        buckets = (words & np.uint64(WORD_BUCKETS - 1)).astype(np.int64)
        index, value, measures = [], [], np.empty((block.n, MEASURES))
        measures[:, :-4] = np.sqrt(shares) * (BINS - 1) * 1.5
        for i in range(block.n):
            own = buckets[first_word[i]:first_word[i + 1]]
            found, count = np.unique(own, return_counts=True)
            index += [found, WORD_BUCKETS + np.arange(MEASURES) * BINS]
            value.append(count / np.sqrt(np.square(count).sum() or 1))
            measures[i, -4] = np.log2(sizes[i] + 1) * 0.6
            measures[i, -3] = (1 - len(found) / max(len(own), 1)) * BINS
            measures[i, -2] = _repeats(lines[first_line[i]:first_line[i + 1]]) * BINS
            measures[i, -1] = len(own) and sizes[i] / len(own)
            index[-1] = index[-1] + np.clip(measures[i], 0, BINS - 1).astype(np.int64)
            value.append(np.ones(MEASURES))
        lengths = [len(a) + len(b) for a, b in zip(index[::2], index[1::2], strict=True)]
        yield Rows(np.concatenate(index), np.concatenate(value).astype(np.float32),
                   np.concatenate(([0], np.cumsum(lengths))))


class FactorisationMachine:
    """Weights, factors and bias; ``factors`` holds the weight of each feature in column 0."""

    def __init__(self, n_features: int, n_factors: int = FACTORS) -> None:
        self.bias = np.float32(0)
        self.factors = np.random.default_rng(1).normal(0, 0.02, (n_features, n_factors + 1)).astype(np.float32)
        self.factors[:, 0] = 0

    def _sums(self, rows: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.factors[rows.index] * rows.value[:, None]
        sums = np.add.reduceat(terms, rows.start[:-1])
        squares = np.add.reduceat(np.square(terms[:, 1:]), rows.start[:-1])
        return terms, sums, self.bias + sums[:, 0] + (np.square(sums[:, 1:]) - squares).sum(1) / 2

    def probability(self, rows: Rows) -> np.ndarray:
        return 1 / (1 + np.exp(-self._sums(rows)[2].astype(np.float64)))

    def train(self, rows: Rows, labels: np.ndarray, epochs: int = 12, batch: int = 256,
              rate: float = 0.02, decay: float = 1e-4) -> None:
        order, rng, step = np.arange(len(labels)), np.random.default_rng(2), 0
        mean, spread = np.zeros_like(self.factors), np.zeros_like(self.factors)
        share = min(max(labels.mean(), 0.01), 0.99)
        self.bias = np.float32(np.log(share / (1 - share)))
        for _ in range(epochs):
            rng.shuffle(order)
            for at in range(0, len(order), batch):
                chosen = order[at:at + batch]
                lengths = rows.start[chosen + 1] - rows.start[chosen]
                start = np.concatenate(([0], np.cumsum(lengths)))
                places = np.repeat(rows.start[chosen] - start[:-1], lengths) + np.arange(start[-1])
                part = Rows(rows.index[places], rows.value[places], start)
                terms, sums, score = self._sums(part)
                error = (1 / (1 + np.exp(-score)) - labels[chosen]) / len(chosen)
                own = np.repeat(np.arange(len(chosen)), lengths)
                slope = np.ones_like(terms)
                slope[:, 1:] = sums[own, 1:] - terms[:, 1:]
                slope *= (error[own] * part.value)[:, None]
                by_feature = np.argsort(part.index, kind="stable")
                found, first = np.unique(part.index[by_feature], return_index=True)
                gradient = np.add.reduceat(slope[by_feature], first) + decay * self.factors[found]
                step += 1
                mean[found] = 0.9 * mean[found] + 0.1 * gradient
                spread[found] = 0.99 * spread[found] + 0.01 * np.square(gradient)
                self.factors[found] -= rate * (mean[found] / (1 - 0.9**step)) / (np.sqrt(spread[found] / (1 - 0.99**step)) + 1e-8)
                self.bias -= np.float32(rate * error.sum())


def fit(labelled: DataFrame) -> FactorisationMachine | None:
    """Learn from ``text, label`` rows (a bounded sample, collected)."""
    table = labelled.select("text", "label").toArrow().combine_chunks()
    if not table.num_rows:
        return None
    parts = [*features(table["text"].combine_chunks())]
    starts = np.cumsum([0, *(p.start[-1] for p in parts)])
    rows = Rows(np.concatenate([p.index for p in parts]), np.concatenate([p.value for p in parts]),
                np.concatenate([*(p.start[:-1] + s for p, s in zip(parts, starts[:-1], strict=True)), starts[-1:]]))
    machine = FactorisationMachine(FEATURES)
    machine.train(rows, table["label"].to_numpy().astype(np.float32))
    return machine


def quality_scores(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id, score`` of each row of ``docs``: how likely its label is 1."""
    spark = docs.sparkSession
    bound_batches(spark)
    model = spark.sparkContext.broadcast(fit(labelled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = model.value
        for batch in batches:
            found = ([machine.probability(rows) for rows in features(batch.column("text"))]
                     if machine else [np.full(batch.num_rows, 0.5)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(found) if found else [], pa.float64())],
                                             names=["doc_id", "score"])

    rows = pick(docs, "doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long"))
    return rows.mapInArrow(run, "doc_id long, score double")


def quality_judge(labelled: DataFrame, least: float) -> Callable[[], Callable[[pa.Array], np.ndarray]]:
    """What tells which texts score ``least`` or more; without labelled rows, all do."""
    model = labelled.sparkSession.sparkContext.broadcast(fit(labelled))

    def good(texts: pa.Array) -> np.ndarray:
        if model.value is None or not len(texts):
            return np.ones(len(texts), bool)
        return np.concatenate([model.value.probability(rows) for rows in features(texts)]) >= least
    return lambda: good
