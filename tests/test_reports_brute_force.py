"""Reports recomputed by brute force in Python from the header and fact frames."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict

import pytest

from clinlake.plans import extraction as E
from clinlake.plans import reports as R
from clinlake.plans import tables as T


@pytest.fixture(scope="module")
def base(small_dir):
    return small_dir


@pytest.fixture(scope="module")
def headers(spark, base):
    return [r.asDict() for r in E.header_frame(spark, base).collect()]


@pytest.fixture(scope="module")
def obs(spark, base):
    return [r.asDict() for r in T.observations_complete_table(spark, base).collect()]


def _source(path):
    return path.split("/landing/clinical/")[1].split("/")[0]


def _norm_org(name):
    return None if name is None else " ".join(name.split()).lower()


def _num(v):
    if v is None or not re.fullmatch(r"[+-]?\d+(\.\d+)?", v.strip()):
        return None
    return float(v)


def test_patient_index(spark, base, headers):
    per = defaultdict(list)
    for h in headers:
        if h["patient_id"] is not None:
            per[h["patient_id"]].append(h)
    got = {r.patient_id: r for r in R.patient_index(spark, base).collect()}
    assert set(got) == set(per)
    for pid, rows in per.items():
        r = got[pid]
        dates = [x["document_date"] for x in rows if x["document_date"] is not None]
        assert r.versions == len(rows)
        assert r.documents == len({x["file_path"] for x in rows})
        assert r.first_document_date == (min(dates) if dates else None)
        assert r.last_document_date == (max(dates) if dates else None)
        assert r.author_orgs == len({x["author_org"] for x in rows if x["author_org"] is not None})
        best = max(rows, key=lambda x: (x["document_date"] is not None,
                                        x["document_date"] or dt.datetime.min,
                                        x["file_modification_time"]))
        ties = [x for x in rows if (x["document_date"], x["file_modification_time"])
                == (best["document_date"], best["file_modification_time"])]
        assert (r.patient_last_name, r.patient_dob) in {(x["patient_last_name"], x["patient_dob"])
                                                        for x in ties}


def test_care_episodes(spark, base, headers):
    per = defaultdict(list)
    for h in headers:
        if h["patient_id"] is not None and h["document_date"] is not None:
            per[h["patient_id"]].append(h)
    expected = {}
    for pid, rows in per.items():
        rows.sort(key=lambda x: x["document_date"])
        episode, prev, members = 0, None, defaultdict(list)
        for x in rows:
            if prev is None or x["document_date"] - prev > dt.timedelta(days=30):
                episode += 1
            members[episode].append(x)
            prev = x["document_date"]
        for e, xs in members.items():
            expected[(pid, e)] = (xs[0]["document_date"], xs[-1]["document_date"],
                                  len({x["file_path"] for x in xs}), len(xs))
    got = {(r.patient_id, r.episode): (r.start_date, r.end_date, r.documents, r.versions)
           for r in R.care_episodes(spark, base).collect()}
    assert got == expected


def test_lab_value_stats(spark, base, obs):
    groups = defaultdict(list)
    for r in obs:
        v = _num(r["obs_value"])
        if r["data_type"] == "LAB_RESULTS" and v is not None:
            unit = r["obs_unit"].strip() if r["obs_unit"] is not None else None
            groups[(r["obs_code"], unit)].append((v, r["patient_id"]))
    got = {(r.obs_code, r.obs_unit): r for r in R.lab_value_stats(spark, base).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        xs = [v for v, _ in vals]
        r = got[k]
        assert r.facts == len(xs) and r.min_value == min(xs) and r.max_value == max(xs)
        assert math.isclose(r.mean_value, sum(xs) / len(xs), rel_tol=1e-9)
        if len(xs) == 1:
            assert r.stddev_value is None
        assert r.patients == len({p for _, p in vals if p is not None})


def test_top_codes_per_type(spark, base, obs):
    procs = [r.asDict() for r in T.procedures_complete_table(spark, base).collect()]
    counts = defaultdict(lambda: defaultdict(int))
    names = defaultdict(lambda: defaultdict(int))
    for r in obs:
        counts[r["data_type"]][r["obs_code"]] += 1
        if r["obs_name"] is not None:
            names[(r["data_type"], r["obs_code"])][r["obs_name"]] += 1
    for r in procs:
        counts[r["data_type"]][r["proc_code"]] += 1
        if r["proc_name"] is not None:
            names[(r["data_type"], r["proc_code"])][r["proc_name"]] += 1
    expected = {}
    for t, codes in counts.items():
        for c, n in codes.items():
            rank = 1 + sum(1 for m in codes.values() if m > n)
            if rank <= 10:
                ns = names[(t, c)]
                name = min(ns, key=lambda x: (-ns[x], x)) if ns else None
                expected[(t, c)] = (name, n, rank)
    got = {(r.data_type, r.code): (r.name, r.facts, r.rank)
           for r in R.top_codes_per_type(spark, base).collect()}
    assert got == expected


def test_active_medications_and_allergies(spark, base, obs):
    meds = defaultdict(list)
    for r in obs:
        if r["data_type"] == "MEDICATIONS" and r["patient_id"] is not None:
            meds[(r["patient_id"], r["obs_code"])].append(r)
    active = set()
    for k, rows in meds.items():
        key = lambda x: (x["document_date"] is not None, x["document_date"] or dt.datetime.min,
                         x["file_modification_time"])
        top = max(key(x) for x in rows)
        latest = [(x["obs_status"] or "").strip().lower() == "active" for x in rows if key(x) == top]
        # Of rows tied on date and time (one drug listed twice in a version) an active one wins.
        if any(latest):
            active.add(k)
    got = {(r.patient_id, r.obs_code) for r in R.active_medications(spark, base).collect()}
    assert got == active

    allergy = defaultdict(list)
    for r in obs:
        if r["data_type"] == "ALLERGIES" and r["patient_id"] is not None:
            allergy[(r["patient_id"], r["obs_code"])].append(r)
    got = {(r.patient_id, r.obs_code): r for r in R.patient_allergy_list(spark, base).collect()}
    assert set(got) == set(allergy)
    for k, rows in allergy.items():
        r = got[k]
        assert r.allergy_types == sorted({x["obs_value"] for x in rows if x["obs_value"] is not None})
        onsets = [x["obs_date"] for x in rows if x["obs_date"] is not None]
        assert r.earliest_onset == (min(onsets) if onsets else None)
        assert r.documents == len({x["file_path"] for x in rows})


def test_volume_quality_and_lag(spark, base, headers):
    vol = defaultdict(lambda: [set(), 0, set()])
    comp = defaultdict(lambda: [0] * 8)
    lag = defaultdict(lambda: [0, None])
    for h in headers:
        org = _norm_org(h["author_org_raw"])
        month = h["document_date"].date().replace(day=1) if h["document_date"] else None
        v = vol[(org, month)]
        v[0].add(h["file_path"])
        v[1] += 1
        if h["patient_id"] is not None:
            v[2].add(h["patient_id"])
        c = comp[_source(h["file_path"])]
        for i, col in enumerate(["title", "patient_id", "patient_last_name", "author_org",
                                 "document_date", "patient_dob", "patient_zip"]):
            c[i + 1] += h[col] is None
        c[0] += 1
        if h["document_date"] is None:
            bucket, days = "unknown", None
        else:
            secs = (h["file_modification_time"] - h["document_date"]).total_seconds()
            bucket = ("negative" if secs < 0 else "hour" if secs <= 3600 else "day" if secs <= 86400
                      else "month" if secs <= 30 * 86400 else "year" if secs <= 365 * 86400
                      else "older")
            days = math.floor(secs / 86400)
        entry = lag[(_source(h["file_path"]), bucket)]
        entry[0] += 1
        if days is not None:
            entry[1] = days if entry[1] is None else max(entry[1], days)
    got = {(r.org, r.month): (r.documents, r.versions, r.patients)
           for r in R.monthly_document_volume(spark, base).collect()}
    assert got == {k: (len(v[0]), v[1], len(v[2])) for k, v in vol.items()}
    got = {r.source: [r.versions, r.no_title, r.no_patient_id, r.no_family_name, r.no_author_org,
                      r.bad_document_date, r.bad_dob, r.no_zip]
           for r in R.header_completeness(spark, base).collect()}
    assert got == dict(comp)
    got = {(r.source, r.bucket): [r.versions, r.max_lag_days]
           for r in R.delivery_lag_profile(spark, base).collect()}
    assert got == {k: v for k, v in lag.items()}


def test_org_variants_and_conflicts(spark, base, headers):
    raw = defaultdict(int)
    for h in headers:
        if h["author_org_raw"] is not None:
            raw[h["author_org_raw"]] += 1
    groups = defaultdict(set)
    for name in raw:
        groups[_norm_org(name)].add(name)
    expected = {n: (_norm_org(n), c) for n, c in raw.items() if len(groups[_norm_org(n)]) >= 2}
    got = {r.author_org: (r.normalized_org, r.versions) for r in R.org_name_variants(spark, base).collect()}
    assert got == expected

    attrs = defaultdict(lambda: defaultdict(list))
    for h in headers:
        if h["patient_id"] is None:
            continue
        if h["patient_dob"] is not None:
            attrs[(h["patient_id"], "dob")]["v"].append(h["patient_dob"].strftime("%Y-%m-%d"))
        if h["patient_gender"] is not None:
            attrs[(h["patient_id"], "gender")]["v"].append(h["patient_gender"])
        if h["patient_last_name"] is not None:
            attrs[(h["patient_id"], "family_name")]["v"].append(h["patient_last_name"].strip().lower())
    expected = {k: (sorted(set(v["v"])), len(v["v"])) for k, v in attrs.items() if len(set(v["v"])) >= 2}
    got = {(r.patient_id, r.attribute): (r["values"], r.versions)
           for r in R.patient_demographic_conflicts(spark, base).collect()}
    assert got == expected


def test_latest_vitals_and_lab_trend(spark, base, obs):
    vitals, labs = defaultdict(list), defaultdict(list)
    for r in obs:
        if r["patient_id"] is None or r["obs_date"] is None:
            continue
        key = (r["patient_id"], r["obs_code"])
        if r["data_type"] == "VITAL_SIGNS" and r["section_code"] == "8716-3":
            vitals[key].append(r)
        if r["data_type"] == "LAB_RESULTS" and _num(r["obs_value"]) is not None:
            labs[key].append(r)
    columns = ["obs_name", "obs_date", "obs_value", "obs_unit"]
    got = {(r.patient_id, r.obs_code): r for r in R.latest_vitals_per_patient(spark, base).collect()}
    assert set(got) == set(vitals) and got
    for key, rows in vitals.items():
        newest = max((r["obs_date"], r["file_modification_time"]) for r in rows)
        allowed = {tuple(r[c] for c in columns) for r in rows if (r["obs_date"], r["file_modification_time"]) == newest}
        assert tuple(got[key][c] for c in columns) in allowed and got[key].readings == len(rows)
    expected = set()
    for key, rows in labs.items():
        before = None
        for seq, r in enumerate(sorted(rows, key=lambda r: (r["obs_date"], r["fact_key"].encode())), 1):
            value = _num(r["obs_value"])
            expected.add((*key, seq, r["obs_date"], value, before, None if before is None else value - before))
            before = value
    trend = R.lab_result_trend(spark, base).select("patient_id", "obs_code", "seq", "obs_date", "value", "previous_value", "change")
    # The order of facts of one moment and key is settled by the key, unless several share it.
    assert {tuple(r) for r in trend.collect()} == expected


def test_procedure_history(spark, base):
    per = defaultdict(list)
    for r in T.procedures_complete_table(spark, base).collect():
        if r.patient_id is not None and r.proc_mood == "EVN":
            per[(r.patient_id, r.proc_code)].append(r)
    got = {(r.patient_id, r.proc_code): tuple(r)[2:] for r in R.procedure_history(spark, base).collect()}
    expected = {}
    for key, rows in per.items():
        dates = [r.proc_date for r in rows if r.proc_date is not None]
        systems = sorted({r.proc_code_system for r in rows if r.proc_code_system is not None})
        expected[key] = (len({r.fact_key for r in rows}), len(dates), min(dates, default=None), max(dates, default=None), systems)
    assert got == expected and got


def test_units_and_facts_removed_on_resend(spark, base, headers):
    facts = [r for r in E.observations_complete_frame(spark, base).collect() if r.obs_code is not None]
    units = defaultdict(lambda: defaultdict(int))
    for r in facts:
        if r.data_type == "VITAL_SIGNS" and r.obs_value is not None:  # every lab result is among them, too
            units[r.obs_code][r.obs_unit] += 1
    expected = {(code, unit): (n, n / sum(of.values())) for code, of in units.items() if len(of) > 1 for unit, n in of.items()}
    got = {(r.obs_code, r.obs_unit): (r.facts, pytest.approx(r.share)) for r in R.unit_inconsistencies(spark, base).collect()}
    assert got == expected and got

    times, carried = defaultdict(list), defaultdict(set)
    for h in headers:
        times[h["file_path"]].append(h["file_modification_time"])
    for r in facts:
        if r.obs_id is not None:
            carried[(r.file_path, r.data_type, r.obs_id, r.obs_id_extension)].add(r.file_modification_time)
    removed = {(*fact, max(at), max(times[fact[0]])) for fact, at in carried.items() if max(times[fact[0]]) not in at}
    found = T.facts_removed_on_resend(spark, base).drop("obs_code").collect()
    assert {tuple(r) for r in found} == removed and len(found) == len(removed) > 0


def test_procedures_table_by_brute_force_and_as_of(spark, base):
    changes = [(1, r.asDict()) for r in E.procedures_reference_frame(spark, base).collect()]
    rows = [(0, r.asDict()) for r in T.prior_procedures(spark, base).collect()] + changes

    def check(table, rows):
        best = defaultdict(list)
        for changed, r in rows:
            rank = (r["file_modification_time"], changed, r["data_type"] == "SURGICAL_PROCEDURE")
            best[tuple(r[k] for k in T.PROC_KEY)].append((rank, r))
        found = table.collect()
        assert len(found) == len(best) > 0
        for row in found:
            candidates = best[tuple(row[k] for k in T.PROC_KEY)]
            top = max(rank for rank, _ in candidates)
            assert tuple(row) in {tuple(r[c] for c in table.columns) for rank, r in candidates if rank == top}

    check(T.procedures_gold(spark, base), rows)
    moment = T.DEFAULT_AS_OF.replace(tzinfo=None)
    check(T.procedures_as_of(spark, base), [(c, r) for c, r in rows if r["file_modification_time"] <= moment])
