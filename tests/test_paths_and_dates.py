"""Dates, postal codes, path reads and the path inventory against plain-Python readings."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clinlake.operators import paths as P
from clinlake.plans import extraction as E
from clinlake.plans import inventory
from tests import cda_oracle as O


def _docs(base):
    seen = {}
    for r in pq.read_table(f"{base}/doc_files.parquet").to_pylist():
        seen[(r["file_path"], r["file_modification_time"], r["value"])] = r
    out = []
    for r in seen.values():
        bad, root = O.parse(r["value"])
        if not bad and O.is_clinical(r["value"]):
            out.append((r, root))
    return out


def _walk(node, parents=()):
    yield node, parents
    for c in node.children:
        yield from _walk(c, parents + (node.tag,))


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, small_dir, odd_dir):
    base = small_dir if request.param == "small" else odd_dir
    return base, _docs(base)


def _naive(v):
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v is not None else None


def test_hl7_timestamps(spark, case):
    base, docs = case
    texts = Counter()
    for _, root in docs:
        for node, parents in _walk(root):
            timed = node.tag in ("effectiveTime", "low", "high", "birthTime") or (
                node.tag == "time" and parents and parents[-1] == "author")
            if timed and O.clean(node.attrs.get("value")) is not None:
                texts[O.clean(node.attrs["value"])] += 1
    got = {r.raw_text: r for r in E.hl7_timestamps(spark, base).collect()}
    assert set(got) == set(texts)
    for text, n in texts.items():
        r = got[text]
        assert r.occurrences == n
        assert r.complete_ts == _naive(O.complete_ts(text))
        assert r.reference_ts == _naive(O.reference_ts(text))


def test_timestamp_rules_on_made_up_texts(spark):
    cases = {"1980": dt.datetime(1980, 1, 1), "198002": dt.datetime(1980, 2, 1),
             "19800229": dt.datetime(1980, 2, 29), "20230229": None, "20241305000000": None,
             "20240105093000-0500": dt.datetime(2024, 1, 5, 14, 30),
             "20240105093000.123+0100": dt.datetime(2024, 1, 5, 8, 30),
             "202401050930": dt.datetime(2024, 1, 5, 9, 30), "2024-01-05": None, "abc": None}
    from clinlake.functions.dates import hl7_timestamp
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ts for r in df.select("t", hl7_timestamp("t").alias("ts")).collect()}
    assert got == cases


def test_postal_codes(spark, case):
    base, docs = case
    expected = Counter()
    for r, root in docs:
        addrs = O.nodes(root, "recordTarget/patientRole/addr")
        if not addrs:
            continue
        pcs = addrs[0].kids("postalCode")
        raw = "".join(pcs[0].text) if pcs else None
        raw = raw if raw else None
        flavor = O.clean(pcs[0].attrs.get("nullFlavor")) if pcs else None
        with_pc = [a for a in addrs if a.kids("postalCode")]
        pc = with_pc[0].kids("postalCode")[0] if with_pc else None
        complete = None
        if pc is not None and O.clean(pc.attrs.get("nullFlavor")) is None and pc.value():
            complete = pc.value().upper()
        expected[(r["file_path"], raw, flavor, complete)] += 1
    got = Counter((x.file_path, x.raw_zip, x.null_flavor, x.complete_zip)
                  for x in E.postal_codes(spark, base).collect())
    assert got == expected


def test_xml_path_values(spark, case):
    base, docs = case
    expected = Counter()
    for r, root in docs:
        for path in E.DEFAULT_PATHS:
            reached = O.nodes(root, path)
            if path.split("/")[-1].startswith("@"):
                vals = [O.clean(v) for v in reached]
            else:
                vals = [n.value() for n in reached]
            vals = [v for v in vals if v is not None]
            expected[(r["file_path"], path, vals[0] if vals else None, len(vals))] += 1
    got = Counter((x.file_path, x.path, x.value, x.occurrences)
                  for x in E.xml_path_values(spark, base).collect())
    assert got == expected


def test_path_inventory_counts(spark, small_dir):
    docs = _docs(small_dir)
    nodes, documents = Counter(), Counter()
    for r, _ in docs:
        source = r["file_path"].split("/landing/clinical/")[1].split("/")[0]
        counts = inventory.node_paths(r["value"])
        for path, n in counts.items():
            nodes[(source, path)] += n
            documents[(source, path)] += 1
    got = {(x.source, x.node_path): (x.documents, x.nodes)
           for x in inventory.xml_path_inventory(spark, small_dir).collect()}
    assert got == {k: (documents[k], nodes[k]) for k in nodes}
    assert any(p.endswith("/@type") or p.endswith("/@xsi:type") for _, p in got)


def test_exact_value_grows_with_the_path_only(spark):
    short, long_ = (str(P.exact_value(F.col("d"), path + "/@h")) for path in ("a/b/c", "a/b/c/d/e/f"))
    assert long_.count("size(") == 6 and len(long_) < 5 * len(short)


def test_first_value_looks_past_empty_occurrences(spark):
    row = spark.range(1).select(F.from_json(F.lit('{"a": [{"b": null}, {"b": [{"_c": " "}, {"_c": " x "}]}]}'),
                                            "a array<struct<b: array<struct<_c: string>>>>").alias("d"))
    assert row.select(P.first_value(F.col("d"), "a/b/@c")).first()[0] == "x"
