"""Variant trees, change-log filtering and quarantine split."""

from __future__ import annotations

from clinlake.operators.parse import split_malformed, variant_paths, with_variant_tree
from clinlake.operators.upsert import appends_only


def test_variant_tree_is_null_for_malformed_and_reads_paths(spark):
    # Made-up documents for the test.
    df = spark.createDataFrame([("<R><title>t</title><a code='X'/></R>",), ("<R><title>",)],
                               "value string")
    out = variant_paths(with_variant_tree(df), {"title": "title", "code": "a._code"}).collect()
    assert (out[0].title, out[0].code) == ("t", "X")
    assert out[1].parsed_xml is None and out[1].title is None


def test_appends_only_skips_rewriting_commits(spark):
    log = spark.createDataFrame(
        [(1, "insert", "a"), (2, "insert", "b"), (2, "update_postimage", "a"), (3, "insert", "c")],
        "commit_version int, change_type string, key string")
    assert sorted(r.key for r in appends_only(log).collect()) == ["a", "c"]


def test_split_malformed(spark):
    silver = spark.createDataFrame([(True,), (False,), (False,)], "malformed boolean")
    good, bad = split_malformed(silver)
    assert (good.count(), bad.count()) == (2, 1)
