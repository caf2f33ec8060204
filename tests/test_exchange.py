"""FHIR bundles: references, required fields, and every coded fact of the documents in them."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from clinlake.operators.parse import parse_documents
from clinlake.plans import exchange, extraction

REQUIRED = {"Composition": ["status", "type", "author", "title"], "Observation": ["status", "code"], "Patient": [], "Organization": ["name"],
            "MedicationStatement": ["status", "medicationCodeableConcept", "subject"], "AllergyIntolerance": ["clinicalStatus", "patient"],
            "Condition": ["subject"], "Procedure": ["status", "subject"], "ServiceRequest": ["status", "intent", "subject"]}


def references(node):
    if isinstance(node, dict):
        assert node, "FHIR has no empty objects"
        if "reference" in node:
            yield node["reference"]
        node = list(node.values())
    if isinstance(node, list):
        assert node, "FHIR has no empty lists"
        for child in node:
            yield from references(child)


def checked(bundle: str) -> list[dict]:
    """Resources of a bundle, after a look at their form."""
    entries = json.loads(bundle)["entry"]
    urls = [e["fullUrl"] for e in entries]
    assert len(set(urls)) == len(urls) and entries[0]["resource"]["resourceType"] == "Composition"
    for entry in entries:
        resource = entry["resource"]
        assert entry["fullUrl"] == "urn:uuid:" + resource["id"]
        assert all(name in resource for name in REQUIRED[resource["resourceType"]])
        assert set(references(resource)) <= set(urls)
    return [e["resource"] for e in entries]


def test_every_coded_fact_is_in_its_bundle(spark, odd_dir, tiny_dir):
    for base in (odd_dir, tiny_dir):
        got = Counter()
        for row in exchange.fhir_bundles(spark, base).collect():
            resources = checked(row.bundle)
            assert row.resources == len(resources)
            for r in resources:
                concept = r.get("code") or r.get("medicationCodeableConcept")
                if concept and "coding" in concept and r["resourceType"] != "Condition":
                    got[row.file_path, row.file_modification_time, concept["coding"][0]["code"]] += 1
        # Laboratory results are measurements of panels, and surgery is among the procedures: both are listed twice as facts.
        kept = ["file_path", "file_modification_time"]
        facts = extraction.observations_union_complete(spark, base).filter("data_type <> 'LAB_RESULTS'").select(*kept, "obs_code").unionAll(
            extraction.procedures_union_complete(spark, base).filter("data_type <> 'SURGICAL_PROCEDURE'").select(*kept, "proc_code"))
        assert got == Counter(tuple(r) for r in facts.collect())


def test_one_document_in_detail(spark):
    # A made-up document: a planned procedure, a problem, a measurement without a code and one in words.
    text = """<ClinicalDocument xmlns="urn:hl7-org:v3"><recordTarget><patientRole><id root="1.2" extension="7"/><patient>
<name><given>Ann</given><given>B</given></name><birthTime value="1980"/></patient></patientRole></recordTarget><component><structuredBody>
<component><section><code code="11450-4" codeSystem="2.16.840.1.113883.6.1"/><entry><act><statusCode code="active"/>
<entryRelationship><observation><value code="5" displayName="Asthma"/></observation></entryRelationship></act></entry></section></component>
<component><section><title>Plan</title><entry><procedure moodCode="INT"><code code="9" codeSystem="1.2.3"/><effectiveTime value="202503"/></procedure></entry>
<entry><organizer><component><observation><code nullFlavor="UNK"/><effectiveTime value="20250102030405+0100"/><value value="1.5" unit="mg"/></observation></component>
<component><observation><code code="c"/><value displayName="positive"/></observation></component></organizer></entry></section></component>
<component><section><title>Empty</title></section></component></structuredBody></component></ClinicalDocument>"""
    rows = [("p", dt.datetime(2025, 1, 1), text), ("q", None, text), ("r", None, '<ClinicalDocument xmlns="urn:hl7-org:v3"/>')]
    documents = parse_documents(spark.createDataFrame(rows, "file_path string, file_modification_time timestamp, value string"))
    first, second, bare = [checked(r.bundle) for r in exchange.to_bundles(documents).orderBy("file_path").collect()]
    kinds = {r["resourceType"]: r for r in first}
    assert [r["resourceType"] for r in bare] == ["Composition", "Patient"]
    assert kinds["Patient"]["birthDate"] == "1980" and kinds["Patient"]["name"] == [{"given": ["Ann", "B"]}]
    assert kinds["Condition"]["code"]["text"] == "Asthma"
    assert kinds["ServiceRequest"]["occurrenceDateTime"] == "2025-03"
    assert kinds["ServiceRequest"]["code"]["coding"] == [{"system": "urn:oid:1.2.3", "code": "9"}]
    measured, worded = [r for r in first if r["resourceType"] == "Observation"]
    assert measured["code"] == {"text": "unknown"} and measured["effectiveDateTime"] == "2025-01-02T02:04:05Z"
    assert measured["valueQuantity"] == {"value": 1.5, "unit": "mg"} and worded["valueString"] == "positive"
    assert "emptyReason" in kinds["Composition"]["section"][2]
    # The person is the same in both files, what the files say about them is not.
    assert {r["id"] for r in first} & {r["id"] for r in second} == {kinds["Patient"]["id"]}
