"""Streams: restarts, replays and micro-batch splits give the batch results."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from clinlake.plans import ingest as I
from clinlake.plans import tables as T
from clinlake.sources import bronze as B
from clinlake.streaming import jobs as S
from clinlake.streaming import fact_tables, snapshots


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


@pytest.fixture(scope="module")
def landing(odd_dir):
    """The listing cut into five files in listing order, delivered in two waves."""
    table = pq.read_table(f"{odd_dir}/doc_files.parquet")
    root = tempfile.mkdtemp(prefix="clinlake-landing-")
    waves = [os.path.join(root, "wave1"), os.path.join(root, "wave2")]
    for w in waves:
        os.makedirs(w)
    n = table.num_rows
    cuts = [0, n // 5, 2 * n // 5, 3 * n // 5, 4 * n // 5, n]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        target = waves[0] if i < 3 else waves[1]
        pq.write_table(table.slice(a, b - a), os.path.join(target, f"part{i}.parquet"))
    return root, waves


def test_bronze_stream_restarts_without_duplicates(spark, odd_dir, landing):
    root, waves = landing
    inbox = os.path.join(root, "inbox")
    os.makedirs(inbox, exist_ok=True)
    out = tempfile.mkdtemp(prefix="clinlake-bronze-")
    bronze, ckpt = f"{out}/bronze", f"{out}/ckpt"
    for name in sorted(os.listdir(waves[0])):
        os.link(os.path.join(waves[0], name), os.path.join(inbox, name))
    _run(S.start_bronze_stream(spark, inbox, bronze, ckpt, max_files=1))
    first = spark.read.parquet(bronze).count()
    for name in sorted(os.listdir(waves[1])):
        os.link(os.path.join(waves[1], name), os.path.join(inbox, name))
    _run(S.start_bronze_stream(spark, inbox, bronze, ckpt, max_files=1))
    _run(S.start_bronze_stream(spark, inbox, bronze, ckpt, max_files=1))
    streamed = spark.read.parquet(bronze)
    batch = B.to_bronze(I.listing(spark, odd_dir))
    key = ["file_path", "file_modification_time", "value"]
    assert first > 0
    assert streamed.count() == batch.count()
    assert streamed.select(*key).subtract(batch.select(*key)).count() == 0
    assert streamed.groupBy(*key).count().filter("count > 1").count() == 0


def test_fact_stream_matches_batch_refresh(spark, odd_dir, landing):
    root, waves = landing
    inbox = os.path.join(root, "inbox_facts")
    os.makedirs(inbox, exist_ok=True)
    for w in waves:
        for name in sorted(os.listdir(w)):
            os.link(os.path.join(w, name), os.path.join(inbox, name))
    out = tempfile.mkdtemp(prefix="clinlake-facts-")
    _run(S.start_bronze_stream(spark, inbox, f"{out}/bronze", f"{out}/c1", max_files=2))
    _run(S.start_silver_stream(spark, f"{out}/bronze", f"{out}/silver", f"{out}/c2", max_files=2))
    table_root = f"{out}/observations"
    schema = spark.read.parquet(f"{out}/silver").schema
    batches = {"observations": T.observations_gold(spark, odd_dir), "procedures": T.procedures_gold(spark, odd_dir)}
    for kind, initial in (("observations", T.prior_observations(spark, odd_dir)), ("procedures", T.prior_procedures(spark, odd_dir))):
        table_root = f"{out}/{kind}"
        fact_tables.seed_table(initial, table_root)
        run = lambda: _run(S.start_fact_stream(spark, f"{out}/silver", schema, table_root, f"{out}/c-{kind}", kind, max_files=1))
        run()
        cols = [c for c in batches[kind].columns if c != "insert_date"]
        expected = sorted(batches[kind].select(*cols).collect(), key=repr)
        streamed = fact_tables.current_table(spark, table_root, kind)
        assert sorted(streamed.select(*cols).collect(), key=repr) == expected
        # A run without new input, and a merge of the changes into a new state, leave the same rows.
        run()
        assert fact_tables.compact(spark, table_root, kind, share=0)
        merged = fact_tables.current_table(spark, table_root, kind)
        assert sorted(merged.collect(), key=repr) == sorted(streamed.collect(), key=repr)
        assert len(snapshots.committed_versions(spark, f"{table_root}/states")) == 2


@pytest.fixture(scope="module")
def tables_in_parts(tiny_dir):
    """The same tables, each a folder of three files instead of one file."""
    root = tempfile.mkdtemp(prefix="clinlake-parts-")
    for name in ("doc_files", "prior_observations", "prior_procedures"):
        table = pq.read_table(f"{tiny_dir}/{name}.parquet")
        os.makedirs(f"{root}/{name}.parquet")
        size = -(-table.num_rows // 3)
        for i in range(3):
            pq.write_table(table.slice(i * size, size), f"{root}/{name}.parquet/part-{i}.parquet")
    return root


@pytest.mark.parametrize("job", [
    S.arrivals_per_hour_stream,
    S.bronze_ingest_stream,
    S.malformed_rate_stream,
    S.observations_gold_stream,
    S.procedures_gold_stream,
    S.silver_parse_stream,
])
def test_streams_read_tables_in_parts(spark, tiny_dir, tables_in_parts, job):
    rows = lambda base: sorted(
        job(spark, base).drop("load_datetime", "bz_load_datetime", "insert_date").collect(), key=repr)
    assert rows(tiny_dir) == rows(tables_in_parts) != []
