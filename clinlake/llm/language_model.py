"""Text likelihood from a log-bilinear neural model and corpus-wide word counts.

The model changes a word's share of the corpus by what the five words before it say.
Vectors of the context words, weighted by position, add up to a prediction; its product
with the word's own vector, plus its bias, is the logarithm of the word's factor.
Noise-contrastive estimation learns the factors from every word of the training
documents, against noise words drawn as often as they occur.  Each task trains on the
documents it reads, all from the same start, and each parameter is averaged by how often
it was in use; so scores depend a little on how the documents are split into tasks.

Shares times factors become probabilities in two steps that each add up to one
(:class:`Vocabulary`): the word's class, then the word within it.  In every context, the
probabilities of all known words and of one unknown word therefore add up to one.

A word's vectors are the sum of two rows of a table, chosen by its hash, so that words
which share one row differ in the other.

Word counts come from all training documents.  The most frequent words, a fixed
number, are sent to the tasks; occurrences of the rarer ones are joined with their
counts by a shuffle.  Null texts are empty and consist of the end sign alone.  Repeated
rows count and are scored as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.arrays import SPACE, Block, RangeHash, blocks, byte_codes, mix, runs_of
from clinlake.llm.frames import bound_batches, pick
from clinlake.session import store

#: Rows of each half of the table of word vectors.
ROWS, DIMENSIONS, CONTEXT = 1 << 15, 16, 5
#: Words of one step of learning; each group of so many has noise words of its own.
STEP, GROUP, NOISE = 4096, 64, 32
#: Words that noise is drawn from, and table rows sent together.
POOL, SENT_ROWS = 1 << 18, 1 << 10
#: Words whose counts every task holds, and words counted together in a task.
FREQUENT_WORDS, COUNTED_TOGETHER = 1 << 18, 1 << 22
#: Words that are a class of their own, words in classes of similar ones, and the most words of such a class.
ALONE, GROUPED, CLASS_WORDS = 256, 1 << 16, 256
END = int(mix(np.array([77], np.uint64))[0])


def word_stream(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end sign, and where each text starts."""
    starts, ends, firsts = runs_of(~SPACE[block.data], block.offsets)
    place = np.arange(len(starts)) + np.repeat(np.arange(block.n), np.diff(firsts))
    firsts = firsts + np.arange(len(firsts))
    words = np.full(firsts[-1], END, np.uint64)
    words[place] = RangeHash(byte_codes(block.data, fold_case=True))(starts, ends)
    return words, firsts


class LogBilinear:
    """Vectors of words as context and as prediction, biases, and weights of the context's positions.

    ``table`` has a row for each of them: context vector, own vector and bias; the
    last ``CONTEXT`` rows begin with the weights of the positions, nearest first.
    """

    def __init__(self) -> None:
        shape = 2 * ROWS + CONTEXT, 2 * DIMENSIONS + 1
        self.table = np.zeros(shape, np.float32)
        self.table[:-CONTEXT, :DIMENSIONS] = np.random.default_rng(3).normal(0, 0.2, (2 * ROWS, DIMENSIONS))
        self.table[-CONTEXT:, :DIMENSIONS] = 0.5
        self.speed = np.full(shape, 1, np.float32)
        self.used = np.zeros(shape[0])

    @staticmethod
    def rows(words: np.ndarray) -> np.ndarray:
        """The two rows of each word."""
        low = np.uint64(ROWS - 1)
        return np.stack((words & low, (words >> np.uint64(32) & low) + np.uint64(ROWS))).astype(np.int64)

    def _guess(self, context: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Predictions for the last ``len(place)`` words of a stream with these context vectors.

        A text's first word follows the end sign of the text before, and nothing beyond it counts.
        """
        n, out = len(place), np.zeros((len(place), DIMENSIONS), np.float32)
        for j, weight in enumerate(self.table[-CONTEXT:, :DIMENSIONS]):
            shifted = context[len(context) - n - 1 - j:len(context) - 1 - j] * weight
            shifted[place < j] = 0
            out += shifted
        return out

    def own(self, words: np.ndarray) -> np.ndarray:
        """Each word's own vector and bias."""
        one, two = self.rows(words)
        return self.table[one, DIMENSIONS:] + self.table[two, DIMENSIONS:]

    def guesses(self, words: np.ndarray, firsts: np.ndarray, size: int = 1 << 16) -> Iterator[np.ndarray]:
        """What the words before each word predict, for ``size`` words at a time."""
        stream, place = _with_lead(words, firsts)
        vectors = self.table[:, :DIMENSIONS].copy()
        for a in range(0, len(words), size):
            one, two = self.rows(stream[a:a + size + CONTEXT])
            yield self._guess(vectors.take(one, axis=0) + vectors.take(two, axis=0), place[a:a + size])

    def learn(self, words: np.ndarray, firsts: np.ndarray, pool: np.ndarray, rng: np.random.Generator) -> None:
        """Learn from every word; ``pool`` holds words as often as they occur."""
        stream, place = _with_lead(words, firsts)
        for a in range(0, len(words), STEP):
            here = place[a:a + STEP]
            groups = -(-len(here) // GROUP)
            self._step(stream[a:a + len(here) + CONTEXT], here, pool[rng.integers(0, len(pool), groups * NOISE)])

    def _step(self, stream: np.ndarray, place: np.ndarray, noise: np.ndarray, rate: float = 0.1) -> None:
        n, size = len(place), DIMENSIONS
        kinds, own = np.unique(np.concatenate((stream, noise)), return_inverse=True)
        rows = self.rows(kinds)
        numbers = self.table.take(rows[0], axis=0) + self.table.take(rows[1], axis=0)
        context, target, noise = numbers[own[:n + CONTEXT], :size], numbers[own[CONTEXT:n + CONTEXT], size:], numbers[own[n + CONTEXT:], size:]
        guess = self._guess(context, place)
        up = 1 / (1 + np.exp(np.einsum("ij,ij->i", guess, target[:, :-1]) + target[:, -1] - np.float32(np.log(NOISE))))
        # Groups of words against their own noise words; the last group is filled up with words that do not count.
        full = np.zeros((len(noise) // NOISE * GROUP, size + 1), np.float32)
        full[:n, :-1], full[:n, -1] = guess, 1
        full, noise = full.reshape(-1, GROUP, size + 1), noise.reshape(-1, NOISE, size + 1)
        false = 1 / (1 + np.exp(np.float32(np.log(NOISE)) - full @ noise.transpose(0, 2, 1)))
        slopes = np.zeros((len(own), 2 * size + 1), np.float32)
        slopes[CONTEXT:n + CONTEXT, size:-1], slopes[CONTEXT:n + CONTEXT, -1] = guess * up[:, None], up
        slopes[n + CONTEXT:, size:] = -(false.transpose(0, 2, 1) @ full).reshape(-1, size + 1)
        back = target[:, :-1] * up[:, None] - (false @ noise).reshape(-1, size + 1)[:n, :-1]
        weights, by_context = np.zeros((CONTEXT, 2 * size + 1), np.float32), np.zeros_like(context)
        for j in range(CONTEXT):
            back[place < j] = 0  # as for all positions further back
            before = slice(CONTEXT - 1 - j, CONTEXT - 1 - j + n)
            weights[j, :size] = np.einsum("ij,ij->j", back, context[before]) / n
            by_context[before] += back * self.table[j - CONTEXT, :size]
        slopes[:n + CONTEXT, :size] = by_context
        by_word, times = _sums(slopes, own, len(kinds)), np.bincount(own)
        touched, row = np.unique(rows, return_inverse=True)
        row = row.ravel()
        slope = _sums_of_few(np.concatenate((by_word, by_word)), row, len(touched))
        self.used[touched] += np.bincount(row, np.concatenate((times, times)))
        self.used[-CONTEXT:] += n
        touched, slope = np.append(touched, np.arange(-CONTEXT, 0) + len(self.table)), np.concatenate((slope, weights))
        speed = self.speed.take(touched, axis=0) + np.square(slope)
        self.speed[touched] = speed
        np.sqrt(speed, out=speed)
        slope /= speed
        slope *= np.float32(rate)
        slope += self.table.take(touched, axis=0)
        self.table[touched] = slope


class Vocabulary:
    """Frequent words in classes, which turn the model's factors into probabilities.

    The most frequent words are classes of their own, the next ones share classes with
    similar words, and all others form the last class, within which each has its share.
    A class of several words is predicted from the mean and spread of their vectors.
    ``total`` and ``distinct`` count all words of the training documents.
    """

    def __init__(self, model: LogBilinear, words: np.ndarray, count: np.ndarray, total: int, distinct: int,
                 alone: int = ALONE, grouped: int = GROUPED) -> None:
        order = np.argsort(words)
        self.model, self.words, count = model, words[order], count[order]
        self.log_all = np.log(total + 0.5 * (distinct + 1))
        self.log_count = np.log(count + 0.5)
        own = model.own(self.words).astype(float)
        own[:, -1] += self.log_count - self.log_all
        frequent_first = np.lexsort((self.words, -count))
        single, similar, rest = np.split(frequent_first, (alone, alone + grouped))
        groups = _similar(similar, own[:, :-1]) if len(similar) else []
        self.members = [own[g].T.astype(np.float32) for g in groups]
        left = max(1 - np.exp(self.log_count[frequent_first[:alone + grouped]] - self.log_all).sum(), 0.5 / np.exp(self.log_all))
        self.log_left = np.log(left)
        last = _summary(own[rest]) if len(rest) else np.zeros(2 * DIMENSIONS + 1)
        # The words at hand stand for all of the last class.
        last[-1] += self.log_left - (np.log(np.exp(self.log_count[rest] - self.log_all).sum()) if len(rest) else 0)
        classes = [np.column_stack((own[single, :-1], np.zeros((len(single), DIMENSIONS)), own[single, -1]))]
        classes += [_summary(own[g])[None] for g in groups] + [last[None]]
        self.classes = np.concatenate(classes).T.astype(np.float32)
        self.of = np.full(len(words) + 1, self.classes.shape[1] - 1)  # words not at hand are in the last class, too
        self.member = np.zeros(len(words) + 1, np.int64)
        self.of[single], self.first_group = np.arange(len(single)), len(single)
        for i, g in enumerate(groups):
            self.of[g], self.member[g] = len(single) + i, np.arange(len(g))

    def find(self, words: np.ndarray) -> np.ndarray:
        """Place of each word in ``self.words``, or their number for words that aren't there."""
        at = np.searchsorted(self.words, words)
        return np.where(np.append(self.words, np.uint64(0))[at] == words, at, len(self.words))

    def change(self, words: np.ndarray, firsts: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Natural logarithm of each word's probability over its share of the corpus; ``at`` as found."""
        share = np.append(self.log_count - self.log_all, 0)[at]
        share[self.of[at] == self.classes.shape[1] - 1] = self.log_left
        out, a = -share, 0
        for guess in self.model.guesses(words, firsts):
            own, member = self.of[at[a:a + len(guess)]], self.member[at[a:a + len(guess)]]
            out[a:a + len(guess)] += self._log_class(guess, own) + self._log_member(guess, own, member)
            a += len(guess)
        return out

    def _log_class(self, guess: np.ndarray, own: np.ndarray, size: int = 1 << 8) -> np.ndarray:
        # So few rows at a time that their scores stay in the processor's cache.
        out, one = np.empty(len(guess)), np.ones(size, np.float32)
        for a in range(0, len(guess), size):
            part = guess[a:a + size]
            out[a:a + size] = _log_share(np.column_stack((part, part * part, one[:len(part)])), self.classes, own[a:a + size])
        return out

    def _log_member(self, guess: np.ndarray, own: np.ndarray, member: np.ndarray) -> np.ndarray:
        out = np.zeros(len(guess))
        order = np.argsort(own, kind="stable")
        guess = np.column_stack((guess, np.ones(len(guess), np.float32))).take(order, axis=0)
        cuts = np.searchsorted(own[order], np.arange(len(self.members) + 1) + self.first_group)
        for vectors, a, b in zip(self.members, cuts[:-1], cuts[1:], strict=True):
            if a < b:
                here = order[a:b]
                out[here] = _log_share(guess[a:b], vectors, member[here])
        return out


def _log_share(rows: np.ndarray, vectors: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Logarithm of one cell's share of each row of ``rows @ vectors``, whose cells are logarithms."""
    scores = rows @ vectors
    own = scores[np.arange(len(scores)), chosen]
    with np.errstate(over="ignore", divide="ignore"):
        total = np.exp(scores, out=scores) @ np.ones(scores.shape[1], np.float32)
        out = own - np.log(total)
    extreme = np.flatnonzero((total < 1e-30) | (total > 1e30))
    if len(extreme):  # such sums are out of range unless each row's largest cell is taken out first
        scores = rows[extreme] @ vectors
        top = scores.max(axis=1)
        out[extreme] = own[extreme] - top - np.log(np.exp(scores - top[:, None]).sum(axis=1))
    return out


def _similar(places: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    """Groups of at most ``CLASS_WORDS`` places: halves along the axis where the vectors differ most, and so on."""
    if len(places) <= CLASS_WORDS:
        return [places]
    along = vectors[places, vectors[places].var(axis=0).argmax()]
    places = places[np.argsort(along, kind="stable")]
    return _similar(places[:len(places) // 2], vectors) + _similar(places[len(places) // 2:], vectors)


def _summary(own: np.ndarray) -> np.ndarray:
    """Mean of some words' vectors, half their variance, and the logarithm of the words' sum."""
    top = own[:, -1].max()
    weight = np.exp(own[:, -1] - top)
    total = weight.sum()
    mean = weight @ own[:, :-1] / total
    return np.concatenate((mean, weight @ np.square(own[:, :-1] - mean) / total / 2, [top + np.log(total)]))


def _with_lead(words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words after end signs, so that each has a context, and each word's place in its text."""
    place = np.arange(len(words)) - np.repeat(firsts[:-1], np.diff(firsts))
    return np.concatenate((np.full(CONTEXT, END, np.uint64), words)), place


def _sums(values: np.ndarray, key: np.ndarray, keys: int) -> np.ndarray:
    """The sum of the rows of each key from 0 up to ``keys``."""
    width = values.shape[1]
    cells = (key[:, None] * width + np.arange(width)).ravel()
    return np.bincount(cells, values.ravel(), keys * width).reshape(keys, width).astype(np.float32)


def _sums_of_few(values: np.ndarray, key: np.ndarray, keys: int) -> np.ndarray:
    """As :func:`_sums`, but faster where each key occurs and hardly any does so twice."""
    own, one = np.arange(len(key)), np.empty(keys, np.int64)
    one[key] = own
    out, others = values.take(one, axis=0), np.flatnonzero(one[key] != own)
    np.add.at(out, key[others], values[others])
    return out


_GATHERED = "word long, n long, part int, sums binary"


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts, and at the end what was learnt in this task: parameters times their use, and their use."""
    names = ["word", "n", "part", "sums"]
    model, rng = LogBilinear(), np.random.default_rng(4)
    pool, seen, held, counted = np.zeros(0, np.uint64), 0, [], 0

    def counts() -> pa.RecordBatch:
        words, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n), pa.nulls(len(n), pa.int32()),
                                           pa.nulls(len(n), pa.binary())], names=names)

    for batch in batches:
        for block in blocks(batch.column("text")):
            words, firsts = word_stream(block)
            held.append(words)
            counted += len(words)
            seen += len(words)
            if len(pool) < POOL:
                pool = np.concatenate((pool, words))
            else:  # each word of the task so far is equally likely to be in the pool
                chosen = words[rng.random(len(words)) < len(pool) / seen]
                pool[rng.integers(0, len(pool), len(chosen))] = chosen
            model.learn(words, firsts, pool, rng)
            if counted >= COUNTED_TOGETHER:
                yield counts()
                held, counted = [], 0
    if held:
        yield counts()
    if seen:
        sums = np.column_stack((model.table * model.used[:, None], model.used)).astype(np.float32)
        parts = [sums[a:a + SENT_ROWS].tobytes() for a in range(0, len(sums), SENT_ROWS)]
        none = pa.nulls(len(parts), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], names=names)


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of each part over all tasks."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, sums in zip(batch.column("part").to_pylist(), batch.column("sums"), strict=True):
            total[part] = total.get(part, 0) + np.frombuffer(sums.as_buffer(), np.float32).astype(float)
    yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int32()), pa.array([t.astype(np.float32).tobytes() for t in total.values()], pa.binary())],
                                     names=["part", "sums"])


def _averaged(gathered: DataFrame) -> LogBilinear:
    model = LogBilinear()
    sums = "part int, sums binary"
    parts = (gathered.filter("part is not null").select("part", "sums").mapInArrow(_add, sums)
             .repartition("part").mapInArrow(_add, sums).toArrow())
    for part, sums in zip(parts["part"].to_pylist(), parts["sums"].to_pylist(), strict=True):
        sums = np.frombuffer(sums, np.float32).reshape(-1, model.table.shape[1] + 1)
        used = np.flatnonzero(sums[:, -1])
        model.table[part * SENT_ROWS + used] = sums[used, :-1] / sums[used, -1:]
    return model


_SCORED = "row long, doc_id long, n_tokens long, n_known long, log_counts double, log_change double, word long, n long"


def _score(sent):
    names = [part.split()[0] for part in _SCORED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = sent.value
        log_count = np.append(vocabulary.log_count, 0) / np.log(10)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for block in blocks(batch.column("text")):
                words, firsts = word_stream(block)
                at = vocabulary.find(words)
                known = at < len(vocabulary.words)
                change = vocabulary.change(words, firsts, at) / np.log(10)
                sums = lambda x: np.add.reduceat(x, firsts[:-1])
                own = row + np.arange(block.n)
                ids = batch.column("doc_id").slice(block.first, block.n)
                none = pa.nulls(block.n, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own), ids, pa.array(np.diff(firsts)), pa.array(sums(known.astype(np.int64))),
                     pa.array(sums(log_count[at])),
                     pa.array(sums(change)), none, none], names=names)
                rare = np.flatnonzero(~known)
                if len(rare):
                    owner = np.repeat(own, np.diff(firsts))[rare]
                    none, nothing = pa.nulls(len(rare), pa.int64()), pa.nulls(len(rare), pa.float64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(owner), none, none, none, nothing, nothing,
                         pa.array(words[rare].view(np.int64)), pa.array(np.ones(len(rare), np.int64))], names=names)
                row += block.n
    return run


def text_likelihood(docs: DataFrame, learn_from: Column) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for each row of ``docs``.

    ``learn_from`` (a condition on ``doc_id``) chooses the training documents.
    ``score`` is the model's log10 probability of the text, ``base_score`` that of
    independent words with half a count added to each.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    # A task has one core: more threads for its matrix products would only wait for each other.
    spark.sparkContext.environment["OPENBLAS_NUM_THREADS"] = "1"
    rows = pick(docs, "doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long"))
    gathered, _ = store(rows.filter(learn_from).select("text").mapInArrow(_gather, _GATHERED), "word-counts")
    counts, _ = store(gathered.filter("word is not null").groupBy("word")
                      .agg(F.sum("n").alias("n")), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    model = _averaged(gathered)

    level, least, held = F.floor(F.log2("n") * 8), 1 << 62, 0
    for step, n in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).toLocalIterator():
        held += n
        if held > FREQUENT_WORDS:
            break
        least = step
    frequent = counts.filter(level >= least).select("word", "n").toArrow()
    vocabulary = Vocabulary(model, frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy(), total, distinct)
    sent = spark.sparkContext.broadcast(vocabulary)
    scored, _ = store(rows.mapInArrow(_score(sent), _SCORED), "word-scores")

    rare = (scored.filter("word is not null").select("row", "word")
            .join(counts.filter(level < least).select("word", F.col("n").alias("count")), "word", "left")
            .groupBy("row").agg(F.count("count").alias("rare_known"),
                                F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("rare_log")))
    base = (F.col("log_counts") + F.coalesce("rare_log", F.lit(0.0))
            - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1))))
    return (scored.filter("word is null").join(rare, "row", "left")
            .select("doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    base.alias("base_score"), (base + F.col("log_change")).alias("score")))
