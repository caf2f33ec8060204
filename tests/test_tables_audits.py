"""Change feeds, audits, the medallion refresh and published tables."""

from __future__ import annotations

import tempfile
from collections import defaultdict

from clinlake.plans import extraction as E
from clinlake.plans import ingest as I
from clinlake.plans import publish_jobs as P
from clinlake.plans import tables as T
from clinlake.plans.publish import table_tags
from clinlake.sources import bronze as B


def _key(r, cols):
    return tuple(r[c] for c in cols)


def test_change_feed_replays_to_gold(spark, small_dir):
    before = {_key(r, T.OBS_KEY): r.asDict() for r in
              T.reduce_observations_target(T.prior_observations(spark, small_dir)).collect()}
    feed = T.observations_change_feed(spark, small_dir).collect()
    state = dict(before)
    for r in feed:
        if r.change_type in ("insert", "update_postimage"):
            state[_key(r, T.OBS_KEY)] = r.asDict()
        assert r.change_type != "delete"
    gold = {_key(r, T.OBS_KEY): r for r in T.observations_gold(spark, small_dir).collect()}
    assert set(state) == set(gold)
    cols = ["file_name", "file_modification_time", "data_type", "obs_code", "obs_value"]
    for k, r in gold.items():
        assert tuple(state[k][c] for c in cols) == tuple(r[c] for c in cols)


def test_ignored_late_changes(spark, small_dir):
    gold = {_key(r, T.OBS_KEY): r for r in T.observations_gold(spark, small_dir).collect()}
    changes = E.observations_reference_frame(spark, small_dir).collect()
    expected = set()
    for c in changes:
        g = gold[_key(c, T.OBS_KEY)]
        if g.file_modification_time > c.file_modification_time:
            expected.add((*_key(c, T.OBS_KEY), c.file_name, c.file_modification_time, c.data_type,
                          g.file_name, g.file_modification_time))
    got = {tuple(r) for r in T.ignored_late_changes(spark, small_dir).collect()}
    assert got == expected


def test_reference_key_collisions(spark, small_dir):
    facts, files = defaultdict(set), defaultdict(set)
    for r in E.observations_reference_frame(spark, small_dir).collect():
        k = _key(r, T.OBS_KEY)
        facts[k].add((r.patient_first_name, r.patient_last_name, r.patient_dob, r.obs_code,
                      r.obs_date, r.obs_value))
        files[k].add(r.file_name)
    expected = {k: (len(v), len(files[k])) for k, v in facts.items() if len(v) >= 2}
    got = {_key(r, T.OBS_KEY): (r.facts, r.files) for r in
           T.reference_key_collisions(spark, small_dir).collect()}
    assert got == expected


def test_medallion_refresh_then_nothing_new(spark, small_dir):
    out = tempfile.mkdtemp(prefix="clinlake-medallion-")
    listing = I.listing(spark, small_dir)
    log = I.ingest_log(spark, small_dir)
    rows = P.refresh_layers(spark, B.unloaded_versions(listing, log), log, T.prior_observations(spark, small_dir),
                            T.prior_procedures(spark, small_dir), out + "/run1")
    first = {r[0]: r for r in rows}
    pending = I.pending_file_versions(spark, small_dir).count()
    assert first["ccda_ingest_bronze"][1] >= pending > 0
    log2 = log.unionByName(spark.read.parquet(out + "/run1/ingest_log"))
    rows = P.refresh_layers(spark, B.unloaded_versions(listing, log2), log2, spark.read.parquet(out + "/run1/observations"),
                            spark.read.parquet(out + "/run1/procedures"), out + "/run2")
    assert all(r[1] == 0 and r[2] == 0 for r in rows), rows


def test_published_tables_carry_tags(spark, tiny_dir):
    summary = {r.table_name: r for r in P.published_tables(spark, tiny_dir).collect()}
    assert set(summary) == {"ccda_ingest_bronze", "ccda_variant_silver", "ccda_observations_gold",
                            "ccda_procedure_gold"}
    for name, r in summary.items():
        quality, comment = table_tags(spark, name)
        assert (quality, comment) == (r.quality, r.comment)
        assert spark.table(name).count() == r.row_count
