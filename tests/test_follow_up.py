"""Problems and planned procedures against a plain-Python reading of each document."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from clinlake.plans.follow_up import planned_procedures, problem_list
from tests import cda_oracle as O


def _plain(v):
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v


def _last(v):
    """Sorts None after everything else."""
    return (v is None, v.encode() if isinstance(v, str) else v or 0)


def _date(text):
    return _plain(O.complete_ts(text))


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, small_dir, odd_dir):
    base = small_dir if request.param == "small" else odd_dir
    versions = {(r["file_path"], _plain(r["file_modification_time"]), r["value"])
                for name in ("doc_files", "followup_files")
                for r in pq.read_table(f"{base}/{name}.parquet").to_pylist()}
    return base, [(path, time, O.parse(text)[1]) for path, time, text in versions if O.is_clinical(text)]


def test_problem_list(spark, case):
    base, versions = case
    entries = defaultdict(list)
    for path, time, root in versions:
        head = O.header(root)
        for section in O.sections(root):
            if O.first(section, "code/@code") != "11450-4" or head["patient_id"] is None:
                continue
            for act in O.nodes(section, "entry/act"):
                for seen in O.nodes(act, "entryRelationship/observation"):
                    name = O.first(seen, "value/@displayName") or O.first(seen, "value/@code")
                    if name:
                        entries[head["patient_id"], name.lower()].append((
                            _plain(head["document_date"]), time, O.first(act, "statusCode/@code"), path,
                            _date(O.first(act, "effectiveTime/low/@value")), _date(O.first(act, "effectiveTime/high/@value"))))
    expected = set()
    for key, rows in entries.items():
        newest = max((r[0] or dt.datetime.min, r[1]) for r in rows)
        states = [r[2] for r in rows if (r[0] or dt.datetime.min, r[1]) == newest]
        dates, lows, highs = ([r[i] for r in rows if r[i]] for i in (0, 4, 5))
        expected.add((*key, min(states, key=lambda s: (s != "active", _last(s))), min(lows, default=None),
                      max(highs, default=None), min(dates, default=None), max(dates, default=None), len({r[3] for r in rows})))
    got = [tuple(map(_plain, r)) for r in problem_list(spark, base).collect()]
    assert expected and len(got) == len(expected) and set(got) == expected


def test_planned_procedures(spark, case):
    base, versions = case
    plans, reports, expected = defaultdict(list), defaultdict(list), Counter()
    for _, time, root in versions:
        patient = O.header(root)["patient_id"]
        for section in O.sections(root):
            for proc in O.nodes(section, "entry/procedure"):
                key = (patient, *O.first_id(proc))
                date = _date(O.first(proc, "effectiveTime/@value") or O.first(proc, "effectiveTime/low/@value"))
                row = (O.first(proc, "code/@code"), O.first(proc, "code/@displayName"), date, O.first(proc, "statusCode/@code"))
                mood = O.clean(proc.attrs.get("moodCode"))
                if mood == "INT" and O.first(section, "code/@code") == "18776-5":
                    if key[1] is None:
                        expected[(*key, *row, None, None)] += 1
                    else:
                        plans[key].append((time, row))
                elif mood == "EVN" and row[3] == "completed":
                    reports[key].append((time, date))
    for key, listed in plans.items():
        newest = max(time for time, _ in listed)
        row = min((r for time, r in listed if time == newest),
                  key=lambda r: ((r[2] is None, r[2] or dt.datetime.min), _last(r[0]), _last(r[1]), _last(r[3])))
        later = [date for time, date in reports[key] if time > min(t for t, _ in listed)]
        expected[(*key, *row, bool(later), min((d for d in later if d), default=None))] += 1
    got = Counter(tuple(map(_plain, r)) for r in planned_procedures(spark, base).collect())
    assert any(row[7] for row in expected) and got == expected
