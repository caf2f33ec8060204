"""Toxic spans and document scores from a linear-chain conditional random field.

Documents are labelled as a whole, so token labels are derived first: a greedy
cover picks the word that explains most toxic documents not yet explained and is
hardly seen in clean ones, until no word explains several more.  Those words are
the labelled tokens.  A two-state chain is then trained on windows of tokens: its
features are how strongly a word and its neighbours go with toxic documents, and
one weight ties adjacent labels together.

Forward and backward passes give each token's marginal probability.  A document's
score is the probability that at least one of its tokens is toxic (``1 - product of
(1 - marginal)``); runs of likely tokens are its offending spans.  The passes run
over many documents at once, one position at a time.

Null and empty texts score 0; without labelled toxic documents all scores are 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.arrays import Block, RangeHash, blocks, byte_codes, runs_of
from clinlake.llm.frames import bound_batches, pick

#: Labelled documents to learn from, at most.
TRAINING_ROWS = 12_000
#: Toxic documents that a word must explain, as a number and as a share of them all, and
#: how frequent it may be in clean documents, against toxic ones.
LEAST_SUPPORT, LEAST_SHARE, CLEAN_SHARE = 4, 0.01, 0.1
#: Words after which a document counts as explained.
EXPLAINED_BY = 5
WINDOW = 64
_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end (bytes) of each run of letters and digits, and each text's first token."""
    starts, ends, firsts = runs_of(_LETTER[block.data], block.offsets)
    return RangeHash(byte_codes(block.data, fold_case=True))(starts, ends), starts, ends, firsts


def marginals(odds: np.ndarray, firsts: np.ndarray, tie: float) -> tuple[np.ndarray, np.ndarray]:
    """Probability of label 1 at each token, and of 1 at both it and the token before it.

    ``odds`` are each token's own odds, ``tie`` the factor of two adjacent ones.
    Sequences start at ``firsts`` (with the end appended).
    """
    lengths = np.diff(firsts)
    order = np.argsort(-lengths, kind="stable")
    start, length = firsts[:-1][order], lengths[order]
    active = np.searchsorted(-length, -np.arange(1, (length[0] if len(length) else 0) + 1), "right")
    forward, backward = odds.copy(), np.ones_like(odds)
    for t in range(1, len(active)):
        at = start[:active[t]] + t
        before = forward[at - 1]
        forward[at] = odds[at] * (1 + tie * before) / (1 + before)
    for t in range(len(active) - 1, 0, -1):
        at = start[:active[t]] + t
        after = odds[at] * backward[at]
        backward[at - 1] = (1 + tie * after) / (1 + after)
    both = np.zeros_like(odds)
    after = odds * backward
    joint = tie * forward[:-1] * after[1:]
    both[1:] = joint / (1 + forward[:-1] + after[1:] + joint)
    both[firsts[:-1][lengths > 0]] = 0
    product = forward * backward
    return product / (1 + product), both


@dataclass
class SpanTagger:
    """Known words (sorted hashes) with their strength, weights of the features, and the tie."""

    words: np.ndarray
    strength: np.ndarray
    weights: np.ndarray
    tie: float

    def inputs(self, hashes: np.ndarray) -> np.ndarray:
        """Bias and the strengths of the token, the one before and the one after."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        own = np.where(self.words[at] == hashes, self.strength[at], 0)
        out = np.zeros((len(own), 4))
        out[:, 0], out[:, 1], out[1:, 2], out[:-1, 3] = 1, own, own[:-1], own[1:]
        return out

    def tag(self, hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        return marginals(np.exp(np.clip(self.inputs(hashes) @ self.weights, -30, 30)), firsts, np.exp(self.tie))[0]


def toxic_words(toxic: list[np.ndarray], clean: list[np.ndarray]) -> dict[int, float]:
    """Words that explain the toxic documents, each with its log-odds; sets of word hashes given."""
    if not toxic:
        return {}
    flat = np.concatenate(toxic)
    words, code = np.unique(flat, return_inverse=True)
    seen = np.bincount(code, minlength=len(words))
    also = np.zeros(len(words))
    for part in clean:
        at = np.minimum(np.searchsorted(words, part), len(words) - 1)
        also[at[words[at] == part]] += 1
    rate = (seen + 0.5) / (len(toxic) + 1)
    clean_rate = (also + 0.5) / (len(clean) + 1)
    least = max(LEAST_SUPPORT, LEAST_SHARE * len(toxic))
    fits = (seen >= least) & (clean_rate <= CLEAN_SHARE * rate)
    document = np.repeat(np.arange(len(toxic)), [len(t) for t in toxic])
    document, code = document[fits[code]], code[fits[code]]
    explained, chosen = np.zeros(len(toxic)), {}
    while len(code):
        support = np.bincount(code, minlength=len(words))
        best = int(support.argmax())
        if support[best] < least:
            break
        chosen[int(words[best])] = float(np.log(rate[best] / clean_rate[best]))
        explained[document[code == best]] += 1
        left = (code != best) & (explained[document] < EXPLAINED_BY)
        document, code = document[left], code[left]
    return chosen


def fit(labelled: DataFrame, steps: int = 80, rate: float = 0.3) -> SpanTagger | None:
    """Learn from ``text, label`` rows (a bounded sample, collected)."""
    table = labelled.select("text", "label").toArrow().combine_chunks()
    labels = table["label"].to_numpy()
    texts = []
    for block in blocks(table["text"].combine_chunks()) if table.num_rows else ():
        hashes, _, _, firsts = tokens(block)
        texts += np.split(hashes, firsts[1:-1])
    sets = [np.unique(t) for t in texts]
    words = toxic_words([s for s, y in zip(sets, labels, strict=True) if y],
                        [s for s, y in zip(sets, labels, strict=True) if not y])
    if not words:
        return None
    known = np.array(sorted(words), np.uint64)
    tagger = SpanTagger(known, np.array([words[w] for w in known.tolist()]), np.array([-6.0, 1, 0, 0]), 0.0)
    # Windows that hold a labelled token, and as many without one, evenly spread.
    flat, lengths = np.concatenate(texts), np.array([len(t) for t in texts])
    per_text = -(-lengths // WINDOW)
    base = np.repeat(np.cumsum(lengths) - lengths, per_text)
    start = base + WINDOW * (np.arange(per_text.sum()) - np.repeat(np.cumsum(per_text) - per_text, per_text))
    size = np.diff(np.append(start, len(flat)))
    marked = np.add.reduceat(np.isin(flat, known), start) > 0
    plain = np.flatnonzero(~marked)
    chosen = np.concatenate((np.flatnonzero(marked), plain[::max(1, len(plain) // int(marked.sum()))]))
    firsts = np.concatenate(([0], np.cumsum(size[chosen])))
    flat = flat[np.repeat(start[chosen] - firsts[:-1], size[chosen]) + np.arange(firsts[-1])]
    inputs, target = tagger.inputs(flat), np.isin(flat, known).astype(float)
    together = np.zeros_like(target)
    together[1:] = target[1:] * target[:-1]
    together[firsts[:-1]] = 0
    moment, spread = np.zeros(5), np.zeros(5)
    for step in range(1, steps + 1):
        p, both = marginals(np.exp(np.clip(inputs @ tagger.weights, -30, 30)), firsts, np.exp(tagger.tie))
        slope = np.append((target - p) @ inputs - 0.01 * tagger.weights, (together - both).sum() - 0.01 * tagger.tie)
        moment, spread = 0.9 * moment + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        move = rate * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
        tagger.weights, tagger.tie = tagger.weights + move[:4], float(np.clip(tagger.tie + move[4], -5, 5))
    return tagger


def toxicity(docs: DataFrame, labelled: DataFrame, likely: float = 0.5) -> DataFrame:
    """``doc_id, score, spans`` of each row of ``docs``.

    ``spans`` lists start and end (offsets in the UTF-8 bytes) of runs of tokens
    whose probability is at least ``likely``.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    model = spark.sparkContext.broadcast(fit(labelled))
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = model.value
        for batch in batches:
            scores, spans = np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
            for block in blocks(batch.column("text"), 8 << 20) if tagger else ():
                hashes, starts, ends, firsts = tokens(block)
                if not len(hashes):
                    continue
                p = tagger.tag(hashes, firsts)
                clean = np.concatenate(([0], np.cumsum(np.log1p(-np.minimum(p, 1 - 1e-12)))))
                scores[block.first:block.first + block.n] = -np.expm1(clean[firsts[1:]] - clean[firsts[:-1]])
                a, b, first_span = runs_of(p >= likely, firsts)
                owner = np.searchsorted(first_span, np.arange(len(a)), "right") - 1
                base = block.offsets[owner]
                for i, s, e in zip(owner.tolist(), (starts[a] - base).tolist(), (ends[b - 1] - base).tolist(), strict=True):
                    spans[block.first + i].append({"start": s, "end": e})
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.clip(scores, 0, 1)), pa.array(spans, span)],
                                             names=["doc_id", "score", "spans"])

    rows = pick(docs, "doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long"))
    return rows.mapInArrow(run, "doc_id long, score double, spans array<struct<start: long, end: long>>")
