"""The language model tells single words apart and learns from every one."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from clinlake.llm import language_model


def test_words_with_the_same_ending_are_told_apart(spark):
    # Made-up texts: what follows depends on a whole word, not on its last letters.
    rng = random.Random(1)
    pairs = ["walking slowly", "talking loudly", "looking closely"]
    rows = [(i, " ".join(rng.choice(pairs) for _ in range(400))) for i in range(3, 3000)]
    rows += [(1, " ".join(pairs * 5)), (2, " ".join(["walking loudly", "talking closely", "looking slowly"] * 5))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.text_likelihood(docs, F.col("doc_id") > 2).filter("doc_id < 3").collect()}
    assert abs(got[1].base_score - got[2].base_score) < 1e-6
    assert got[1].score > got[2].score + 5


def test_probabilities_of_all_words_add_up_to_one():
    # Random word hashes and parameters; some words alone, some in classes, some only counted, one unknown.
    rng = np.random.default_rng(2)
    model = language_model.LogBilinear()
    model.table += rng.normal(0, 0.5, model.table.shape).astype(np.float32)
    words = rng.integers(1, 1 << 62, 1500).astype(np.uint64)
    count = rng.integers(1, 500, 1500)
    held = count > 20
    vocabulary = language_model.Vocabulary(model, words[held], count[held], count.sum(), 1500, alone=20, grouped=900)
    shares = np.append(count + 0.5, 0.5) / (count.sum() + 0.5 * 1501)
    for _ in range(5):
        before = rng.choice(words, 6)
        texts = np.column_stack((np.tile(before, (1501, 1)), np.append(words, np.uint64(5)))).ravel()
        change = vocabulary.change(texts, np.arange(0, len(texts) + 1, 7), vocabulary.find(texts))[6::7]
        assert abs((shares * np.exp(change)).sum() - 1) < 1e-4
        assert np.abs(change).max() > 0.5


def test_shares_are_right_however_large_or_small_the_cells_are():
    # Random rows, shifted so far that plain sums of the cells would be infinite or nothing.
    rng = np.random.default_rng(3)
    shift = np.array([0, 60, 300, -60, -300, 0], np.float32)
    rows = np.column_stack((rng.normal(0, 1, (6, 4)), shift)).astype(np.float32)
    vectors = np.concatenate((rng.normal(0, 1, (4, 50)), np.ones((1, 50)))).astype(np.float32)
    chosen = rng.integers(0, 50, 6)
    exact = rows[:, :4].astype(float) @ vectors[:4]
    want = exact[np.arange(6), chosen] - np.log(np.exp(exact).sum(axis=1))
    assert np.abs(language_model._log_share(rows, vectors, chosen) - want).max() < 1e-3


def test_rows_of_keys_that_few_share_are_added_up():
    rng = np.random.default_rng(4)
    key = rng.permutation(np.concatenate((np.arange(40), [3, 3, 7, 39])))
    values = rng.normal(0, 1, (44, 5)).astype(np.float32)
    want = np.zeros((40, 5))
    for k, v in zip(key, values, strict=True):
        want[k] += v
    assert np.abs(language_model._sums_of_few(values, key, 40) - want).max() < 1e-5
