"""Reports against brute-force recomputation from the shared frames, and bounds checks."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from clinlake.plans import classifier, extraction as E, linkage, reports as R


def test_shared_patients_pairs(spark, small_dir):
    people = {r.identifier: r.person_id for r in linkage.patient_record_linkage(spark, small_dir).collect()}
    orgs = defaultdict(set)
    for h in E.header_frame(spark, small_dir).collect():
        if h.patient_id is not None and h.author_org is not None:
            name = " ".join(h.author_org_raw.split()).lower()
            orgs[people[h.patient_id]].add(name)
    expected = defaultdict(int)
    for s in orgs.values():
        s = sorted(s)
        for i, a in enumerate(s):
            for b in s[i + 1:]:
                expected[(a, b)] += 1
    got = {(r.org_a, r.org_b): r.persons for r in R_shared(spark, small_dir)}
    assert got == dict(expected)


def R_shared(spark, base):
    return linkage.shared_patients_by_org_pair(spark, base).collect()


def test_approx_distinct_within_bounds(spark, small_dir):
    exact = defaultdict(set)
    for h in E.header_frame(spark, small_dir).collect():
        if h.patient_id is not None:
            org = None if h.author_org_raw is None else " ".join(h.author_org_raw.split()).lower()
            exact[org].add(h.patient_id)
    for r in R.approx_distinct_patients_per_org(spark, small_dir).collect():
        n = len(exact[r.org])
        if n < 40:
            assert abs(r.patients_estimate - n) <= 2
        else:
            assert abs(r.patients_estimate - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, small_dir):
    labs = defaultdict(list)
    for r in R._numeric_labs(spark, small_dir).select("obs_code", "value").collect():
        labs[r.obs_code].append(r.value)
    for r in R.approx_lab_quantiles(spark, small_dir).collect():
        values = sorted(labs[r.obs_code])
        n = len(values)
        assert r.facts == n
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def test_stratified_sample_bounds_and_repeatability(spark, small_dir):
    per_source = defaultdict(int)
    for h in E.header_frame(spark, small_dir).collect():
        per_source[h.file_path.split("/landing/clinical/")[1].split("/")[0]] += 1
    first = R.stratified_document_sample(spark, small_dir).collect()
    again = R.stratified_document_sample(spark, small_dir).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    got = defaultdict(int)
    for r in first:
        got[r.source] += 1
    for source, n in per_source.items():
        k = got[source]
        assert k >= 1
        assert abs(k - 0.01 * n) <= 3 * math.sqrt(0.0099 * n) + 1


@pytest.mark.parametrize("base_name", ["small_dir"])
def test_section_classifier_holdout_accuracy(spark, request, base_name):
    base = request.getfixturevalue(base_name)
    out = classifier.section_code_classifier(spark, base)
    held = out.filter("held_out AND section_code IS NOT NULL").collect()
    assert held, "hold-out must not be empty"
    right = sum(1 for r in held if r.predicted_code == r.section_code)
    assert right / len(held) >= 0.95
    assert out.filter("confidence < 0 OR confidence > 1").count() == 0
