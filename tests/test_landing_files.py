"""Reading real landing files: whole text, lineage, new and overwritten files."""

from __future__ import annotations

import os
import tempfile
import time

from pyspark.sql import functions as F

from clinlake.sources import landing as L


def _write(folder, name, text, mtime):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    os.utime(path, (mtime, mtime))
    return path


def test_read_documents_whole_text_and_lineage(spark):
    folder = tempfile.mkdtemp(prefix="clinlake-files-")
    os.makedirs(os.path.join(folder, "org_a"))
    # Made-up document bodies for the test.
    text = "<ClinicalDocument>\n<title>one</title>\n</ClinicalDocument>\n"
    _write(os.path.join(folder, "org_a"), "a doc.xml", text, 1_700_000_000)
    _write(folder, "b.xml", "<x/>", 1_700_000_100)
    rows = {r.file_name: r for r in L.read_documents(spark, folder).collect()}
    assert set(rows) == {"a doc.xml", "b.xml"}
    a = rows["a doc.xml"]
    assert a.value == text
    assert a.file_size == len(text.encode()) and a.file_block_start == 0
    assert "a%20doc.xml" in a.file_path


def test_changed_documents_picks_new_and_overwritten(spark):
    folder = tempfile.mkdtemp(prefix="clinlake-changed-")
    _write(folder, "a.xml", "<a>1</a>", 1_700_000_000)
    _write(folder, "b.xml", "<b>1</b>", 1_700_000_000)
    bronze = L.read_documents(spark, folder).cache()
    bronze.count()
    assert L.changed_documents(spark, folder, bronze).count() == 0
    time.sleep(0.01)
    _write(folder, "a.xml", "<a>2</a>", 1_700_000_500)
    _write(folder, "c.xml", "<c>1</c>", 1_700_000_600)
    changed = {r.file_name: r.value for r in L.changed_documents(spark, folder, bronze).collect()}
    assert changed == {"a.xml": "<a>2</a>", "c.xml": "<c>1</c>"}


def test_empty_files_are_read_and_followed(spark):
    folder = tempfile.mkdtemp(prefix="clinlake-empty-")
    _write(folder, "full.xml", "<a/>", 1_700_000_000)
    _write(folder, "é 0%.xml", "", 1_700_000_100)
    first = L.read_documents(spark, folder).cache()
    assert {(r.file_name, r.value, r.file_size) for r in first.collect()} == {("full.xml", "<a/>", 4), ("é 0%.xml", "", 0)}
    assert L.changed_documents(spark, folder, first).count() == 0
    _write(folder, "é 0%.xml", "<b/>", 1_700_000_200)
    _write(folder, "full.xml", "", 1_700_000_300)
    changed = L.changed_documents(spark, folder, first).collect()
    assert {(r.file_name, r.value) for r in changed} == {("full.xml", ""), ("é 0%.xml", "<b/>")}
    paths = {r.file_name: r.file_path for r in first.collect()}
    assert {r.file_name: r.file_path for r in changed} == paths


def test_stream_documents_takes_each_file_once(spark):
    folder = tempfile.mkdtemp(prefix="clinlake-stream-")
    out = tempfile.mkdtemp(prefix="clinlake-stream-out-")
    _write(folder, "a.xml", "<a/>", 1_700_000_000)

    def run():
        q = (L.stream_documents(spark, folder).writeStream.format("parquet")
             .option("checkpointLocation", out + "/ckpt").trigger(availableNow=True)
             .start(out + "/data"))
        q.awaitTermination()
    run()
    _write(folder, "b.xml", "<b/>", 1_700_000_100)
    run()
    run()
    got = spark.read.parquet(out + "/data").groupBy("file_name").agg(F.count("*").alias("n"))
    assert {r.file_name: r.n for r in got.collect()} == {"a.xml": 1, "b.xml": 1}


def test_changed_documents_east_of_utc(spark):
    folder = tempfile.mkdtemp(prefix="clinlake-zone-")
    _write(folder, "a.xml", "<a/>", 1_700_000_000)
    none = spark.createDataFrame([], "file_path string, file_modification_time timestamp")
    zone = os.environ.get("TZ", "UTC")
    try:
        os.environ["TZ"] = "Europe/Berlin"
        time.tzset()
        assert L.changed_documents(spark, folder, none).count() == 1
    finally:
        os.environ["TZ"] = zone
        time.tzset()


def test_many_small_files_share_tasks_and_are_listed_once(spark):
    folder = tempfile.mkdtemp(prefix="clinlake-many-")
    for i in range(600):
        _write(folder, f"{i}.xml", f"<a>{i}</a>", 1_700_000_000 + i)
    with open(os.path.join(folder, "latin.xml"), "wb") as file:
        file.write("<a>é</a>".encode("latin-1"))  # made up for the test: not UTF-8
    none = spark.createDataFrame([], "file_path string, file_modification_time timestamp")
    changed = L.changed_documents(spark, folder, none)
    assert changed.count() == 601
    assert changed.rdd.getNumPartitions() <= 5 * spark.sparkContext.defaultParallelism
    as_bytes = lambda df: {(r.file_name, bytes(r.v)) for r in df.select("file_name", F.col("value").cast("binary").alias("v")).collect()}
    assert as_bytes(changed) == as_bytes(L.read_documents(spark, folder))
    # Of the files as new as the oldest change, those already held are left out.
    held = changed.filter("file_name != '300.xml'")
    assert [r.value for r in L.changed_documents(spark, folder, held).collect()] == ["<a>300</a>"]
