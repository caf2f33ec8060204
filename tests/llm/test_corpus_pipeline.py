"""The last step of the corpus pipeline."""

from __future__ import annotations

import corpus_pipeline


def test_tokens_come_with_the_text_they_decode_to(spark):
    docs = spark.createDataFrame([(1, "Plain words, and ünïcode."), (2, "")], "doc_id long, text string")
    _, last = corpus_pipeline.STAGES[-1]
    assert {r.doc_id: r.decoded for r in last(spark, docs, "").collect()} == {1: "Plain words, and ünïcode.", 2: ""}


def test_one_of_very_many_copies_stays(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "if(id < 3, 'rare ' || id, 'common') as text")
    left = dict(corpus_pipeline.STAGES)["exact dedup"](spark, docs, "")
    assert sorted(map(tuple, left.collect())) == [(0, "rare 0"), (1, "rare 1"), (2, "rare 2"), (3, "common")]
