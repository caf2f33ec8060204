"""Ingest-log and listing jobs against their relational statements (DuckDB) and rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
import pytest

from clinlake.plans import ingest as I
from clinlake.plans import tables as T

TABLES = ["doc_files", "ingested_files", "prior_observations", "prior_procedures"]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def _duck(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


CASES = [
    ("pending_file_versions", I.pending_file_versions, I.PENDING_FILE_VERSIONS_SQL),
    ("removed_source_files", I.removed_source_files, I.REMOVED_SOURCE_FILES_SQL),
    ("ingest_batch_summary", I.ingest_batch_summary, I.INGEST_BATCH_SUMMARY_SQL),
    ("duplicate_file_contents", I.duplicate_file_contents, I.DUPLICATE_FILE_CONTENTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_dir, odd_dir, name, job, sql, which):
    base = small_dir if which == "small" else odd_dir
    cols, rows = _duck(base, sql)
    expected = Counter(tuple(_norm(v) for v in r) for r in rows)
    got = Counter(tuple(_norm(r[c]) for c in cols) for r in job(spark, base).collect())
    assert got == expected


@pytest.mark.parametrize("job,sql", [
    (T.latest_observation_per_key, T.LATEST_OBSERVATION_PER_KEY_SQL),
    (T.latest_procedure_per_key, T.LATEST_PROCEDURE_PER_KEY_SQL)])
def test_latest_per_key_matches_sql(spark, small_dir, job, sql):
    cols, rows = _duck(small_dir, sql)
    expected = Counter(tuple(_norm(v) for v in r) for r in rows)
    got = Counter(tuple(_norm(r[c]) for c in cols) for r in job(spark, small_dir).collect())
    assert got == expected


def test_bronze_keeps_every_distinct_version(spark, small_dir):
    bronze = I.bronze_ingest(spark, small_dir)
    _, rows = _duck(small_dir, "SELECT count(*) FROM (SELECT DISTINCT file_path, "
                               "file_modification_time, value FROM doc_files)")
    assert bronze.count() == rows[0][0]
    assert bronze.select("load_datetime").distinct().count() == 1
    quality = {r["key"]: r["value"] for r in spark.sql(
        "SHOW TBLPROPERTIES ccda_ingest_bronze").collect()}
    assert quality["quality"] == "bronze"


def test_incremental_ingest_appends_only_unloaded_versions(spark, small_dir):
    appended = I.bronze_incremental_ingest(spark, small_dir)
    _, rows = _duck(small_dir, """
        SELECT count(*) FROM (SELECT DISTINCT d.file_path, d.file_modification_time, d.value
        FROM doc_files d WHERE NOT EXISTS (SELECT 1 FROM ingested_files i
          WHERE i.file_path = d.file_path AND i.file_modification_time = d.file_modification_time))""")
    assert appended.count() == rows[0][0]


def test_silver_parse_flags_each_bronze_row_once(spark, odd_dir):
    silver = I.silver_parse(spark, odd_dir)
    recon = I.bronze_silver_reconciliation(spark, odd_dir).collect()
    assert sum(r["bronze_rows"] for r in recon) == silver.count()
    for r in recon:
        assert r["missing"] == 0 and r["extra"] == 0
        assert r["parsed"] + r["quarantined"] == r["silver_rows"] == r["bronze_rows"]
    bad = silver.filter("malformed")
    assert bad.filter("_corrupt_record IS NULL").count() == 0
    assert silver.filter("NOT malformed AND _corrupt_record IS NOT NULL").count() == 0


def test_silver_takes_load_times_from_the_written_bronze_table(spark, tiny_dir):
    silver = I.silver_parse(spark, tiny_dir)
    bronze = spark.table("ccda_ingest_bronze")
    assert ({r[0] for r in silver.select("bz_load_datetime").distinct().collect()}
            == {r[0] for r in bronze.select("load_datetime").distinct().collect()})


def test_reconciliation_finds_a_lost_and_a_doubled_row_of_one_source(spark):
    def row(name, *more):
        return (f"file:///landing/clinical/north/2025/01/{name}", name, 3, 0, 3, dt.datetime(2025, 1, 1), *more)
    cols = ("file_path string, file_name string, file_size long, file_block_start long, "
            "file_block_length long, file_modification_time timestamp")
    bronze = spark.createDataFrame([row("a.xml"), row("b.xml"), row("c.xml")], cols)
    silver = spark.createDataFrame([row("b.xml", True), row("c.xml", False), row("c.xml", False)],
                                   cols + ", malformed boolean")
    assert [r.asDict() for r in I.reconcile(bronze, silver).collect()] == [
        {"source": "north", "bronze_rows": 3, "silver_rows": 3, "parsed": 2, "quarantined": 1,
         "missing": 1, "extra": 1}]


def test_appended_rows_after_a_batch(spark, small_dir):
    rows = [tuple(_norm(v) for v in r) for r in _duck(small_dir, """
        SELECT DISTINCT file_path, file_modification_time, batch_id FROM ingested_files""")[1]]
    first = {}
    for path, time, batch in rows:
        first[path, time] = min(batch, first.get((path, time), batch))
    rewriting = {b for p, t, b in rows if b > first[p, t]}
    start = sorted({b for _, _, b in rows})[len({b for _, _, b in rows}) // 2]
    for after in [None, start]:
        expected = {r for r in rows if r[2] not in rewriting and (after is None or r[2] > after)}
        got = {(r.file_path, _norm(r.file_modification_time), r.batch_id)
               for r in I.bronze_appends_only(spark, small_dir, after).collect()}
        assert got == expected and got
