"""The complete fact tables and the patient timeline against a plain-Python reading of each document."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from clinlake.plans import tables as T
from clinlake.plans.timeline import patient_timeline
from tests import cda_oracle as O

OBS = {"VITAL_SIGNS": 1, "LAB_RESULTS": 0, "MEDICATIONS": 1, "ALLERGIES": 1}
PROCS = {"DIRECT_PROCEDURE": 1, "MULTI_ENTRY_PROCEDURE": 1, "SURGICAL_PROCEDURE": 0}
KEY = ["title", "document_date", "author_org", "patient_id", "fact_key"]


def _norm(v):
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v


def _winners(base: str, kinds: dict[str, int], prefix: str) -> dict[tuple, list[dict]]:
    """For each key all facts of the latest version, preferred types first; more than one where tied."""
    rows = {(r["file_path"], r["file_modification_time"], r["value"])
            for r in pq.read_table(f"{base}/doc_files.parquet").to_pylist()}
    best: dict[tuple, tuple] = {}
    for path, time, text in rows:
        bad, root = O.parse(text)
        if bad or not O.is_clinical(text):
            continue
        head = O.header(root)
        for kind, rank in kinds.items():
            for fact in O.complete_facts(root, kind):
                if fact[f"{prefix}_code"] is None:
                    continue
                fid, ext = fact[f"{prefix}_id"], fact[f"{prefix}_id_extension"]
                key = f"{fid}^{ext or ''}" if fid is not None else f"#{kind}#{fact['fact_position']}"
                row = {k: _norm(v) for k, v in {**head, **fact, "file_path": path, "fact_key": key,
                                                "file_modification_time": time}.items()}
                at, order = tuple(row[c] for c in KEY), (row["file_modification_time"], -rank)
                if at not in best or order > best[at][0]:
                    best[at] = (order, [row])
                elif order == best[at][0]:
                    best[at][1].append(row)
    return {k: v for k, (_, v) in best.items()}


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, small_dir, odd_dir):
    base = small_dir if request.param == "small" else odd_dir
    return base, _winners(base, OBS, "obs"), _winners(base, PROCS, "proc")


def test_complete_tables(spark, case):
    base, obs, procs = case
    for job, expected in [(T.observations_gold_complete, obs), (T.procedures_gold_complete, procs)]:
        table = job(spark, base)
        cols = table.columns
        got = {}
        for r in table.collect():
            key = tuple(_norm(r[c]) for c in KEY)
            assert key not in got
            got[key] = tuple(_norm(r[c]) for c in cols)
        assert set(got) == set(expected)
        for key, row in got.items():
            assert row in {tuple(e[c] for c in cols) for e in expected[key]}


def test_patient_timeline(spark, case):
    base, obs, procs = case
    days = defaultdict(set)

    def add(row, prefix, kind, value, unit):
        at = row[f"{prefix}_date"]
        days[row["patient_id"], at and at.date()].add(
            (at, kind, row[f"{prefix}_code"], row[f"{prefix}_name"], value, unit, row[f"{prefix}_status"]))
    for row in (r for rows in obs.values() for r in rows):
        kind = "OBSERVATION" if row["data_type"] in ("VITAL_SIGNS", "LAB_RESULTS") else row["data_type"]
        add(row, "obs", kind, row["obs_value"], row["obs_unit"])
    for row in (r for rows in procs.values() for r in rows):
        add(row, "proc", "PLANNED" if row["proc_mood"] == "INT" else "PROCEDURE", None, None)
    expected = {k: sorted(v, key=lambda f: [(x is not None, x) if isinstance(x, dt.datetime)
                                            else (x is not None, (x or "").encode()) for x in f])
                for k, v in days.items() if k[0] is not None}
    got = patient_timeline(spark, base).collect()
    assert len(got) == len(expected)
    for r in got:
        assert [tuple(_norm(x) for x in f) for f in r.facts] == expected[r.patient_id, r.clinical_date]
        assert r.fact_count == len(r.facts)
