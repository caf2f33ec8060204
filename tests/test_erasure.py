"""Erasing patients: the tables equal those built without them, and no written file holds their text."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clinlake.operators.upsert import appends_only
from clinlake.plans import erasure
from clinlake.session import discard
from tests.test_edge_documents import BASE

# Made-up documents: the second version of a file belongs to another patient and replaced a fact of the first.
ERASED = BASE.replace("Sam", "Forgetmenow").replace('extension="p1"/>', 'extension="p1"/><id root="example-patients" extension="p2"/>')
FILES = [("a.xml", 1, BASE), ("a.xml", 2, ERASED), ("a.xml", 3, "<broken>Forgetmenow"), ("b.xml", 1, "<broken>"),
         ("c.xml", 1, BASE.replace("p1", "p3"))]


@pytest.fixture()
def layers(spark, tmp_path):
    versions = spark.createDataFrame(
        [(f"file:///in/{n}", n, len(v), 0, len(v), t, v) for n, t, v in FILES],
        "file_path string, file_name string, file_size long, file_block_start long, file_block_length long, t int, value string"
    ).withColumn("file_modification_time", F.timestamp_seconds(F.col("t") * 86400)).drop("t")
    erasure.write_layers(versions, str(tmp_path / "old"))
    return versions, str(tmp_path)


def rows(spark, path: str, name: str) -> list:
    table = spark.read.parquet(f"{path}/{name}")
    return sorted((str(r) for r in table.drop("load_datetime", "bz_load_datetime", "elements").collect()))


def test_tables_equal_those_built_without_the_patient(spark, layers):
    versions, root = layers
    erasure.erase(spark, f"{root}/old", f"{root}/new", ["example-patients^p2"])
    log = spark.read.parquet(f"{root}/new/erased")
    assert log.count() == 2
    left = erasure.without(versions, log, F.sha2("value", 256))  # as a later load would take them
    assert sorted(r.file_name for r in left.collect()) == ["a.xml", "b.xml", "c.xml"]
    erasure.write_layers(left, f"{root}/expected")
    for name in (erasure.BRONZE, erasure.SILVER, *erasure.GOLD):
        assert rows(spark, f"{root}/new", name) == rows(spark, f"{root}/expected", name), name
    for folder, _, names in os.walk(f"{root}/new"):
        for name in names:
            if name.endswith(".parquet"):
                assert "Forgetmenow" not in str(pq.read_table(os.path.join(folder, name)).to_pylist())
    # A reader of appended rows passes over the erasure, and over nothing else.
    changes = spark.read.parquet(f"{root}/new/{erasure.BRONZE}_changes")
    assert {r.commit_version for r in changes.collect()} == {1, 2}
    assert {r.commit_version for r in appends_only(changes).collect()} == {1}


def test_erasing_again_or_an_unknown_patient_changes_nothing(spark, layers):
    _, root = layers
    erasure.erase(spark, f"{root}/old", f"{root}/once", ["example-patients^p2"])
    erasure.erase(spark, f"{root}/once", f"{root}/twice", ["example-patients^p2", "nobody"])
    for name in (erasure.BRONZE, erasure.SILVER, *erasure.GOLD):
        assert rows(spark, f"{root}/once", name) == rows(spark, f"{root}/twice", name)


def test_counts_over_a_listing(spark, odd_dir):
    found = {r.table_name: (r.rows_before, r.rows_after) for r in erasure.patient_erasure(spark, odd_dir).collect()}
    assert list(found) == [erasure.BRONZE, erasure.SILVER, *erasure.GOLD]
    assert all(before > after > 0 for before, after in found.values())
    assert found[erasure.BRONZE] == found[erasure.SILVER]


def test_only_own_folders_are_deleted(spark, tmp_path):
    with pytest.raises(ValueError):
        discard(spark, str(tmp_path))
