"""Shingle sets of texts as short as one shingle."""

from __future__ import annotations

import pyarrow as pa

from clinlake.llm.ngram_join import drop_near_duplicates, shingle_sets


def test_a_text_of_five_words_shares_its_shingle_with_longer_ones():
    five, six, four = (s.tolist() for s in shingle_sets(pa.array(["test " * 5, "test " * 6, "test " * 4])))
    assert five == six != four


def test_rows_that_share_an_id_are_judged_by_their_text(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text, "a"), (2, text + " more", "b"), (2, "something else that is only here", "c"), (2, None, "d"), (0, "", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, TEXT string")
    assert sorted(r[2] for r in drop_near_duplicates(docs).collect()) == ["a", "c", "d", "e"]
