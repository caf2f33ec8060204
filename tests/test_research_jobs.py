"""Medication periods, fact history and research extracts against plain recomputation on small, made-up rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clinlake.operators.parse import parse_documents
from clinlake.plans import history, medications, research

DAY0 = dt.datetime(2024, 1, 1)
day = lambda n: None if n is None else DAY0 + dt.timedelta(days=n)


@pytest.mark.parametrize("periodic_first", [False, True])
def test_medication_times_in_either_order(spark, periodic_first):
    times = ['<effectiveTime type="IVL_TS"><low value="20240105"/><high value="20240110"/></effectiveTime>',
             '<effectiveTime type="PIVL_TS"><period value="12" unit="h"/></effectiveTime>']
    text = ('<ClinicalDocument xmlns="urn:hl7-org:v3"><component><structuredBody><component><section>'
            f'<entry><substanceAdministration>{"".join(times[::-1] if periodic_first else times)}</substanceAdministration></entry>'
            '<entry><substanceAdministration><effectiveTime><low value="20241301"/></effectiveTime></substanceAdministration></entry>'
            "</section></component></structuredBody></component></ClinicalDocument>")
    documents = parse_documents(spark.createDataFrame([("p", None, text)], "file_path string, file_modification_time timestamp, value string"))
    rows = medications.medication_times(documents).orderBy("fact_position").collect()
    assert [tuple(r)[3:] for r in rows] == [
        (1, dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 10), "12", "h"), (2, None, None, None, None)]


def test_periods_with_many_drugs_day_by_day(spark):
    rng = random.Random(2)
    rows = []
    for person in "abcdef":
        for _ in range(rng.randint(1, 14)):
            start = rng.randrange(40)
            rows.append((person, rng.choice("UVWXYZ"), day(start), day(start + rng.randint(1, 15))))
    expected = set()
    for person in "abcdef":
        taken = [{drug for p, drug, a, b in rows if p == person and a <= day(n) < b} for n in range(60)]
        n = 0
        while n < 60:
            first = n
            while n < 60 and len(taken[n]) >= 3:
                n += 1
            if n > first:
                expected.add((person, day(first), day(n), max(map(len, taken[first:n])), tuple(sorted(set().union(*taken[first:n])))))
            n += n == first
    taken = spark.createDataFrame(rows, "person_id string, obs_code string, start timestamp, end timestamp")
    found = {(*tuple(r)[:4], tuple(r.drugs)) for r in medications.busy_periods(taken, 3).collect()}
    assert found == expected and expected


def test_states_end_return_and_stay(spark):
    # Versions of a file on days 0 to 4: the fact is active, active, changed, gone and active again.
    fact = lambda n, status: ("f", day(n), "p", "LAB_RESULTS", "c", "n", None, "1", None, status, None, None)
    facts = [fact(0, "active"), fact(0, "active"), fact(1, "active"), fact(2, "amended"), fact(4, "active")]
    names = ["file_path", "file_modification_time", *history.STATE[1:]]
    schema = ", ".join(f"{n} {'timestamp' if n in ('file_modification_time', 'fact_date') else 'string'}" for n in names)
    versions = spark.createDataFrame([("f", day(n)) for n in (0, 1, 1, 2, 3, 4)] + [("g", day(9))],
                                     "file_path string, file_modification_time timestamp")
    found = history.states(spark.createDataFrame(facts, schema), versions).select("status", "valid_from", "valid_to").collect()
    assert {tuple(r) for r in found} == {("active", day(0), day(2)), ("amended", day(2), day(3)), ("active", day(4), None)}
    assert len(found) == 3


def test_deidentified_facts_with_two_secrets(spark):
    born = dt.datetime(1930, 6, 15)
    rows = [("p1", born, "02134-1234", dt.datetime(2000, 6, 14, 8)), ("p1", born, "K1A 0B1", dt.datetime(2024, 1, 1)),
            ("p2", None, "02134", dt.datetime(2000, 6, 15)), ("p2", born, None, None)]
    facts = spark.createDataFrame([(*r, *"tcnvus") for r in rows], "patient_id string, patient_dob timestamp, patient_zip string, "
                                  "date timestamp, data_type string, code string, name string, value string, unit string, status string")
    one, again, other = (research.deidentify(facts, secret).collect() for secret in ("first", "first", "second" * 20))
    assert one == again
    assert one[0].person_key == hmac.new(b"first", b"person p1", hashlib.sha256).hexdigest()
    assert other[0].person_key == hmac.new(b"second" * 20, b"person p1", hashlib.sha256).hexdigest()
    assert len({r.person_key for r in one + other}) == 4
    assert [r.age_years for r in one] == [69, 90, None, None]
    assert [r.zip3 for r in one] == ["021", None, "021", None]
    moved = defaultdict(set)
    for (patient, _, _, date), row in zip(rows, one):
        if date:
            moved[patient].add(row.event_time - date)
    assert all(len(days) == 1 and 1 <= abs(next(iter(days)).days) <= 365 and next(iter(days)).seconds == 0 for days in moved.values())


def test_shifts_keep_within_a_year_and_never_stand_still(spark):
    facts = spark.range(5000).select(F.col("id").cast("string").alias("patient_id"), F.lit(DAY0).alias("date"), F.lit(DAY0).alias("patient_dob"),
                                     *[F.lit("x").alias(c) for c in ("patient_zip", "data_type", "code", "name", "value", "unit", "status")])
    days = {(r.event_time - DAY0).days for r in research.deidentify(facts, "s").collect()}
    assert min(days) == -365 and max(days) == 365 and 0 not in days


def test_control_gaps_over_all_organisations(spark):
    people = spark.createDataFrame([("a",), ("a",), ("b",), ("c",)], "person_id string")
    tests = spark.createDataFrame([("a", day(1), 9.0), ("a", day(5), 6.0), ("a", day(5), 7.0), ("b", day(2), 7.1), ("z", day(2), 9.9)],
                                  "person_id string, obs_date timestamp, value double")
    found = {tuple(r) for r in research.control_gaps(people, tests, 7).collect()}
    assert found == {("a", 2, day(5), 7.0, "none"), ("b", 1, day(2), 7.1, "high"), ("c", 0, None, None, "missing")}
