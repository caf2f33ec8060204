"""Latest-wins upserts: rules, order and replay independence, and the fact-table refresh."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clinlake.operators.upsert import CHANGED_AT, change_feed, latest_by_key, preference, upsert_latest
from clinlake.plans import extraction as E
from clinlake.plans import tables as T

SCHEMA = "k1 string, k2 string, seq int, kind string, payload string"


def test_latest_by_key_null_safe_and_preference(spark):
    rows = [("a", None, 1, "X", "old"), ("a", None, 2, "X", "new"),
            (None, None, 5, "X", "n1"), (None, None, 5, "LAB", "n2"),
            ("b", "c", 3, "X", "only")]
    df = spark.createDataFrame(rows, SCHEMA)
    out = latest_by_key(df, ["k1", "k2"], [F.col("seq").desc(), preference("kind", ["LAB"])])
    got = {(r.k1, r.k2): r.payload for r in out.collect()}
    assert got == {("a", None): "new", (None, None): "n2", ("b", "c"): "only"}


def test_upsert_ignores_older_late_changes_and_never_deletes(spark):
    target = spark.createDataFrame([("a", "x", 5, "X", "t"), ("z", "x", 1, "X", "kept")], SCHEMA)
    changes = spark.createDataFrame([("a", "x", 4, "X", "late"), ("b", "x", 1, "X", "new"),
                                     ("z", "x", 1, "X", "tie-change")], SCHEMA)
    out = upsert_latest(target, changes, ["k1", "k2"], "seq")
    got = {r.k1: r.payload for r in out.collect()}
    # Equal sequence: the change wins over the target row.
    assert got == {"a": "t", "b": "new", "z": "tie-change"}


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from(["x", None]),
              st.integers(0, 5), st.sampled_from(["X", "LAB"]), st.text("pq", max_size=2)),
    min_size=1, max_size=25)


@settings(max_examples=8, deadline=None, phases=[Phase.explicit, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, cuts=st.lists(st.integers(0, 25), max_size=3), seed=st.randoms())
def test_upsert_is_order_split_and_replay_free(spark, rows, cuts, seed):
    # Any split, also between rows of one key and sequence, gives the same table.
    keys, order = ["k1", "k2"], [preference("kind", ["LAB"])]
    start = spark.createDataFrame([("a", "x", 3, "LAB", "table"), ("b", None, 3, "X", "table")], SCHEMA)
    whole = upsert_latest(start, spark.createDataFrame(rows, SCHEMA), keys, "seq", order)
    expected = sorted(map(tuple, whole.drop(CHANGED_AT).collect()), key=repr)

    shuffled = list(rows)
    seed.shuffle(shuffled)
    bounds = sorted({min(c, len(shuffled)) for c in cuts} | {0, len(shuffled)})
    batches = [shuffled[a:b] for a, b in zip(bounds, bounds[1:]) if b > a]
    batches.append(batches[0])  # a replayed batch
    state = start
    for batch in batches:
        state = upsert_latest(state, spark.createDataFrame(batch, SCHEMA), keys, "seq", order)
        state = spark.createDataFrame(state.collect(), state.schema)
    assert sorted(map(tuple, state.drop(CHANGED_AT).collect()), key=repr) == expected


def test_change_feed_kinds(spark):
    before = spark.createDataFrame([("a", "x", 1, "X", "p"), ("b", "x", 1, "X", "same"),
                                    ("d", None, 1, "X", "gone")], SCHEMA)
    after = spark.createDataFrame([("a", "x", 2, "X", "q"), ("b", "x", 1, "X", "same"),
                                   ("c", "x", 1, "X", "ins")], SCHEMA)
    feed = change_feed(before, after, ["k1", "k2"], ["k1", "k2", "seq", "kind", "payload"])
    got = sorted((r.change_type, r.k1, r.payload) for r in feed.collect())
    assert got == [("delete", "d", "gone"), ("insert", "c", "ins"),
                   ("update_postimage", "a", "q"), ("update_preimage", "a", "p")]


def _rank_key(row, from_change):
    t = row["file_modification_time"]
    return (t, from_change, 1 if row["data_type"] == "LAB_RESULTS" else 0,
            row["insert_date"] or dt.datetime.min)


def test_observations_gold_matches_brute_force(spark, small_dir):
    prior = [r.asDict() for r in T.prior_observations(spark, small_dir).collect()]
    changes = [r.asDict() for r in E.observations_reference_frame(spark, small_dir).collect()]
    groups = defaultdict(list)
    for r in prior:
        groups[tuple(r[k] for k in T.OBS_KEY)].append((_rank_key(r, 0), r))
    for r in changes:
        r = dict(r, insert_date=None)
        groups[tuple(r[k] for k in T.OBS_KEY)].append(((r["file_modification_time"], 1,
                                                        1 if r["data_type"] == "LAB_RESULTS" else 0,
                                                        dt.datetime.max), r))
    cols = [c for c in T.prior_observations(spark, small_dir).columns if c != "insert_date"]
    expected = {}
    for key, cands in groups.items():
        best = max(c[0] for c in cands)
        winners = {tuple(r[c] for c in cols) for rank, r in cands if rank == best}
        expected[key] = winners
    gold = T.observations_gold(spark, small_dir).collect()
    assert len(gold) == len(expected)
    for r in gold:
        key = tuple(r[k] for k in T.OBS_KEY)
        assert tuple(r[c] for c in cols) in expected[key]
