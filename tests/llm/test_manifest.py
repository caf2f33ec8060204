"""The manifest's digests and proofs against trees built by hand in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from clinlake.llm import manifest

SCHEMA = "doc_id long, lang string, text string, DOC_ID string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def build(spark, rows):
    docs = spark.createDataFrame([(*r, "other") for r in rows], SCHEMA)
    return manifest.build(docs, ["doc_id", "lang", "text"])


@pytest.mark.parametrize("n", [1, 2, 3, 257, 1025])
def test_root_and_proofs_of_groups_of_any_size(spark, n):
    rows = [(i, "en", f"text {i}") for i in range(n)] + [(5, None, None), (None, "de", ""), (7, "de", "é" * 9)]
    made = build(spark, rows)
    groups = [[r for r in rows if r[1] == lang] for lang in (None, "de", "en")]
    groups[1].sort(key=lambda r: r[0] or 0)
    subroots = [root_of([leaf(*r) for r in g]) for g in groups]
    assert made.root == root_of(subroots)
    found = manifest.proofs(made).select("id", "leaf", "subroot", manifest.folded(F.col("leaf"), F.col("path")).alias("root"),
                                         manifest.folded(F.lit(leaf("x")), F.col("path")).alias("wrong")).collect()
    assert sorted((r["leaf"], r["subroot"]) for r in found) == sorted(
        (leaf(*r), s) for g, s in zip(groups, subroots) for r in g)
    assert {r["root"] for r in found} == {made.root}
    assert made.root not in {r["wrong"] for r in found}


def test_proofs_of_chosen_leaves_only(spark):
    made = build(spark, [(i, "en", "same") for i in range(700)])
    asked = made.rows.leaves.filter("id in (0, 255, 256, 699)")
    found = manifest.proofs(made, asked).withColumn("root", manifest.folded(F.col("leaf"), F.col("path"))).collect()
    assert sorted(r["id"] for r in found) == [0, 255, 256, 699]
    assert {r["root"] for r in found} == {made.root}
    assert {len(r["path"]) for r in found} == {10}


def test_rows_that_are_equal_and_an_empty_table(spark):
    made = build(spark, [(1, "en", "twice")] * 600)
    assert made.root == root_of([leaf(1, "en", "twice")] * 600)
    assert manifest.proofs(made).count() == 600
    none = build(spark, [])
    assert none.root is None and manifest.proofs(none).count() == 0


def test_a_very_long_text(spark):
    rows = [(1, "en", "long " * 1_000_000), (2, "en", "")]
    assert build(spark, rows).root == root_of([leaf(*r) for r in rows])
