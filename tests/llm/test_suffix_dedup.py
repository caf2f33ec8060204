"""Passages around a line that very many documents share."""

from __future__ import annotations

import random

from clinlake.llm import suffix_dedup


def test_a_crowded_anchor_is_split_and_gives_the_same_result(spark, monkeypatch):
    # Made-up texts: one line of 60 bytes between words that some of the documents share.
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=40)) for _ in range(6)]
    line = "".join(rng.choices("klmnopqrst", k=60))
    rows = [(i, f"{i:09d}" + rng.choice(words) + line + rng.choice(words) + f"{i:09d}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    result = lambda: sorted(map(tuple, suffix_dedup.remove_repeats(docs).collect()))
    whole, most = result(), []
    sort = suffix_dedup._strings_around
    monkeypatch.setattr(suffix_dedup, "_strings_around", lambda sent: most.append(len(sent.value)) or sort(sent))
    monkeypatch.setattr(suffix_dedup, "SORTED_TOGETHER", 68 * 20)
    assert result() == whole
    assert most and most[0] > 0
    assert sum(r[2] for r in whole) > 0
