"""Extractors, header and sections against a plain-Python reading of every document."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest

from clinlake.plans import extraction as E
from tests import cda_oracle as O

KINDS = ["VITAL_SIGNS", "LAB_RESULTS", "MEDICATIONS", "ALLERGIES",
         "DIRECT_PROCEDURE", "MULTI_ENTRY_PROCEDURE", "SURGICAL_PROCEDURE"]
JOBS = {"VITAL_SIGNS": E.vital_signs, "LAB_RESULTS": E.lab_results, "MEDICATIONS": E.medications,
        "ALLERGIES": E.allergies, "DIRECT_PROCEDURE": E.direct_procedures,
        "MULTI_ENTRY_PROCEDURE": E.multi_entry_procedures,
        "SURGICAL_PROCEDURE": E.surgical_procedures}


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _versions(base):
    table = pq.read_table(f"{base}/doc_files.parquet").to_pylist()
    seen = {}
    for r in table:
        seen[(r["file_path"], r["file_modification_time"], r["value"])] = r
    return list(seen.values())


def _rows(df, cols):
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, small_dir, odd_dir):
    base = small_dir if request.param == "small" else odd_dir
    docs = []
    for v in _versions(base):
        bad, root = O.parse(v["value"])
        docs.append((v, bad, root, (not bad) and O.is_clinical(v["value"])))
    return base, docs


def test_malformed_and_foreign(spark, case):
    base, docs = case
    expected_bad = Counter((v["file_path"], _norm(v["file_modification_time"]))
                           for v, bad, _, _ in docs if bad)
    got = _rows(E.malformed_documents(spark, base), ["file_path", "file_modification_time"])
    assert got == expected_bad
    expected_foreign = Counter((v["file_path"], _norm(v["file_modification_time"]))
                               for v, bad, _, clin in docs if not bad and not clin)
    got = _rows(E.foreign_documents(spark, base), ["file_path", "file_modification_time"])
    assert got == expected_foreign


def test_document_header(spark, case):
    base, docs = case
    cols = ["file_path", "file_modification_time", "title", "patient_id", "patient_first_name",
            "patient_last_name", "patient_gender", "patient_dob", "patient_street",
            "patient_city", "patient_state", "patient_zip", "document_date", "author_org"]
    expected = Counter()
    for v, _, root, clin in docs:
        if clin:
            h = O.header(root)
            expected[tuple(_norm(x) for x in [v["file_path"], v["file_modification_time"],
                                              *[h[c] for c in cols[2:]]])] += 1
    assert _rows(E.document_header(spark, base), cols) == expected


def test_document_sections(spark, case):
    base, docs = case
    expected = Counter()
    for v, _, root, clin in docs:
        if clin:
            for i, s in enumerate(O.sections(root)):
                expected[(v["file_path"], _norm(v["file_modification_time"]), i + 1,
                          O.first(s, "code/@code"), O.first(s, "title"), len(s.kids("entry")))] += 1
    got = _rows(E.document_sections(spark, base),
                ["file_path", "file_modification_time", "section_position", "section_code",
                 "section_title", "entry_count"])
    assert got == expected


@pytest.mark.parametrize("kind", KINDS)
def test_complete_extractor(spark, case, kind):
    base, docs = case
    df = JOBS[kind](spark, base)
    cols = [c for c in df.columns]
    expected = Counter()
    for v, _, root, clin in docs:
        if not clin:
            continue
        for r in O.complete_facts(root, kind):
            r = dict(r, file_path=v["file_path"], file_modification_time=v["file_modification_time"])
            expected[tuple(_norm(r.get(c)) for c in cols)] += 1
    assert _rows(df, cols) == expected


def test_observations_union_reference(spark, case):
    base, docs = case
    cols = ["file_modification_time", "data_type", "section_code", "obs_code", "obs_name",
            "obs_date", "obs_value", "obs_unit", "obs_status", "obs_id"]
    expected = Counter()
    for v, bad, root, _ in docs:
        if bad:
            continue
        for r in O.reference_observations(root):
            r = dict(r, file_modification_time=v["file_modification_time"])
            expected[tuple(_norm(r.get(c)) for c in cols)] += 1
    assert _rows(E.observations_union_reference(spark, base), cols) == expected


def test_procedures_union_reference(spark, case):
    base, docs = case
    cols = ["file_modification_time", "data_type", "section_code", "proc_code", "proc_date",
            "proc_id", "proc_text_ref", "proc_template_id"]
    expected = Counter()
    for v, bad, root, _ in docs:
        if bad:
            continue
        for r in O.reference_procedures(root):
            r = dict(r, file_modification_time=v["file_modification_time"])
            expected[tuple(_norm(r.get(c)) for c in cols)] += 1
    assert _rows(E.procedures_union_reference(spark, base), cols) == expected


def test_document_fact_counts(spark, case):
    base, docs = case
    expected = Counter()
    for v, bad, root, clin in docs:
        if bad:
            continue
        ref = Counter(r["data_type"] for r in O.reference_observations(root) + O.reference_procedures(root))
        for kind in KINDS:
            code = "obs_code" if kind in KINDS[:4] else "proc_code"
            complete = sum(1 for r in O.complete_facts(root, kind) if r[code] is not None) if clin else 0
            expected[(v["file_path"], _norm(v["file_modification_time"]), kind, complete,
                      ref[kind], complete - ref[kind])] += 1
    got = _rows(E.document_fact_counts(spark, base),
                ["file_path", "file_modification_time", "data_type", "complete_facts",
                 "reference_facts", "dropped"])
    assert got == expected
