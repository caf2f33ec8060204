"""Hand-written documents, one change each, checked in both selection modes.

All documents, names and identifiers here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from clinlake.plans import extraction as E
from clinlake.plans import tables as T

BASE = """<?xml version="1.0"?>
<ClinicalDocument xmlns="urn:hl7-org:v3">
  <title>Visit summary</title>
  <effectiveTime value="20240105093000"/>
  <recordTarget><patientRole>
    <id root="example-patients" extension="p1"/>
    <addr>
      <streetAddressLine>1 Main St</streetAddressLine>
      <city>Exampleton</city><state>MA</state><postalCode>02134</postalCode>
    </addr>
    <patient>
      <name><given>Sam</given><family>Sample</family></name>
      <administrativeGenderCode code="UN"/>
      <birthTime value="19800229000000"/>
    </patient>
  </patientRole></recordTarget>
  <author><assignedAuthor><representedOrganization>
    <name>Example Clinic</name>
  </representedOrganization></assignedAuthor></author>
  <component><structuredBody>
    <component><section>
      <code code="30954-2" displayName="Diagnostic results"/><title>Results</title>
      <entry><organizer>
        <component><observation>
          <id root="lab-1"/><code code="2345-7" displayName="Glucose"/>
          <statusCode code="completed"/><effectiveTime value="20240105081500"/>
          <value value="92" unit="mg/dL"/>
        </observation></component>
        <component><observation>
          <id root="lab-2"/><code code="2160-0" displayName="Creatinine"/>
          <statusCode code="completed"/><effectiveTime value="20240105081500"/>
          <value value="1.10" unit="mg/dL"/>
        </observation></component>
      </organizer></entry>
    </section></component>
    <component><section>
      <code code="10160-0" displayName="Medication use"/><title>Medications</title>
      <entry><substanceAdministration>
        <id root="med-1"/><statusCode code="active"/>
        <effectiveTime><low value="20231201000000"/></effectiveTime>
        <doseQuantity value="2"/>
        <consumable><manufacturedProduct><manufacturedMaterial>
          <code code="M100" displayName="Example tablet"/>
        </manufacturedMaterial></manufacturedProduct></consumable>
      </substanceAdministration></entry>
    </section></component>
    <component><section>
      <code code="48765-2" displayName="Allergy list"/><title>Allergies</title>
      <entry><act>
        <id root="alg-1"/><statusCode code="active"/>
        <effectiveTime><low value="20100601000000"/></effectiveTime>
        <entryRelationship><observation>
          <value displayName="Food allergy"/>
          <participant><participantRole><playingEntity>
            <code code="A200" displayName="Peanut"/>
          </playingEntity></participantRole></participant>
        </observation></entryRelationship>
      </act></entry>
    </section></component>
    <component><section>
      <code code="47519-4" displayName="History of procedures"/><title>Surgeries</title>
      <entry><procedure classCode="PROC" moodCode="EVN">
        <templateId root="2.16.840.1.113883.10.20.22.4.14"/><id root="proc-1"/>
        <code code="P300" displayName="Appendectomy" codeSystem="2.16.840.1.113883.6.96"/>
        <text><reference value="#proc1"/></text>
        <statusCode code="completed"/><effectiveTime value="20150310140000"/>
      </procedure></entry>
    </section></component>
  </structuredBody></component>
</ClinicalDocument>
"""

LAB = BASE[BASE.index("    <component><section>\n      <code code=\"30954-2\""):
           BASE.index("    <component><section>\n      <code code=\"10160-0\"")]
MED_ENTRY = BASE[BASE.index("      <entry><substanceAdministration>"):
                 BASE.index("    </section></component>\n    <component><section>\n      <code code=\"48765-2\"")]
PROC_ENTRY = BASE[BASE.index("      <entry><procedure"):BASE.index("    </section></component>\n  </structuredBody>")]

VARIANTS = {
    "base": BASE,
    "one_section": BASE.replace(BASE[BASE.index("    <component><section>\n      <code code=\"10160-0\""):
                                     BASE.index("  </structuredBody>")], ""),
    "one_component": BASE.replace(BASE[BASE.index("        <component><observation>\n          <id root=\"lab-2\""):
                                       BASE.index("      </organizer></entry>")], ""),
    "two_panels": BASE.replace("      </organizer></entry>\n",
                               "      </organizer></entry>\n" + LAB[LAB.index("      <entry><organizer>"):
                                                                   LAB.index("    </section></component>")]
                               .replace("lab-1", "lab-3").replace("lab-2", "lab-4"), 1),
    "two_medications": BASE.replace(MED_ENTRY, MED_ENTRY + MED_ENTRY.replace("med-1", "med-2")),
    "allergy_without_participant": BASE.replace(
        "        </observation></entryRelationship>\n      </act></entry>",
        "        </observation></entryRelationship>\n        <entryRelationship><observation>"
        "<value displayName=\"Other\"/></observation></entryRelationship>\n      </act></entry>"),
    "two_procedures": BASE.replace(PROC_ENTRY, PROC_ENTRY + PROC_ENTRY.replace("proc-1", "proc-2")),
    "two_addr": BASE.replace("    <patient>\n", "    <addr><city>Other</city></addr>\n    <patient>\n"),
    "two_given": BASE.replace("<given>Sam</given>", "<given>Sam</given><given>Q</given>"),
    "null_zip": BASE.replace("<postalCode>02134</postalCode>", "<postalCode nullFlavor=\"UNK\"/>"),
    "lower_zip": BASE.replace("<postalCode>02134</postalCode>", "<postalCode> k1a 0b1 </postalCode>"),
    "offset_date": BASE.replace('<effectiveTime value="20240105093000"/>',
                                '<effectiveTime value="20240105093000-0500"/>'),
    "bad_month": BASE.replace('<effectiveTime value="20240105093000"/>',
                              '<effectiveTime value="20241305000000"/>'),
    "no_med_code": BASE.replace('<code code="M100" displayName="Example tablet"/>', ""),
    "truncated": BASE[:-40],
    "bare_amp": BASE.replace("Example Clinic", "Example & Clinic"),
    "plain_text": "Error: document not available",
    "foreign": "<Bundle xmlns=\"http://hl7.org/fhir\"><title>x</title></Bundle>",
    "trailing_text": BASE + "trailing junk",
}


@pytest.fixture(scope="module")
def edge_dir():
    root = tempfile.mkdtemp(prefix="clinlake-edge-")
    when = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    names = list(VARIANTS)
    rows = {
        "file_path": [f"file:///landing/clinical/test_org/2024/02/{n}.xml" for n in names],
        "file_name": [f"{n}.xml" for n in names],
        "file_size": [len(VARIANTS[n].encode()) for n in names],
        "file_block_start": [0] * len(names),
        "file_block_length": [len(VARIANTS[n].encode()) for n in names],
        "file_modification_time": [when] * len(names),
        "value": [VARIANTS[n] for n in names],
    }
    pq.write_table(pa.table(rows), os.path.join(root, "doc_files.parquet"))
    return root


def _by_file(df, col="file_path"):
    out = {}
    for r in df.collect():
        name = r[col].rsplit("/", 1)[-1].removesuffix(".xml")
        out.setdefault(name, []).append(r)
    return out


def test_malformed_and_foreign(spark, edge_dir):
    bad = {r.file_path.rsplit("/", 1)[-1] for r in E.malformed_documents(spark, edge_dir).collect()}
    assert bad == {"truncated.xml", "bare_amp.xml", "plain_text.xml"}
    foreign = {r.root_element for r in E.foreign_documents(spark, edge_dir).collect()}
    assert foreign == {"Bundle"}


def test_complete_mode_reads_every_repeat(spark, edge_dir):
    facts = _by_file(E.observations_union_complete(spark, edge_dir))
    kinds = {k: sorted(r.data_type for r in v) for k, v in facts.items()}
    assert kinds["base"] == ["ALLERGIES", "LAB_RESULTS", "LAB_RESULTS", "MEDICATIONS",
                             "VITAL_SIGNS", "VITAL_SIGNS"]
    assert kinds["one_section"] == ["LAB_RESULTS", "LAB_RESULTS", "VITAL_SIGNS", "VITAL_SIGNS"]
    assert kinds["one_component"].count("LAB_RESULTS") == 1
    assert kinds["two_panels"].count("LAB_RESULTS") == 4
    assert kinds["two_medications"].count("MEDICATIONS") == 2
    assert kinds["allergy_without_participant"].count("ALLERGIES") == 1
    assert "MEDICATIONS" not in kinds["no_med_code"]
    assert kinds["trailing_text"] == kinds["base"]
    procs = _by_file(E.procedures_union_complete(spark, edge_dir))
    assert sorted(r.data_type for r in procs["two_procedures"]) == [
        "MULTI_ENTRY_PROCEDURE", "MULTI_ENTRY_PROCEDURE", "SURGICAL_PROCEDURE", "SURGICAL_PROCEDURE"]


def test_reference_mode_drops_by_repetition(spark, edge_dir):
    facts = _by_file(E.observations_union_reference(spark, edge_dir), "file_name")
    kinds = {k: sorted(r.data_type for r in v) for k, v in facts.items()}
    assert kinds["base"] == ["ALLERGIES", "LAB_RESULTS", "LAB_RESULTS", "MEDICATIONS",
                             "VITAL_SIGNS", "VITAL_SIGNS"]
    assert "one_section" not in kinds
    assert "LAB_RESULTS" not in kinds["one_component"]
    assert "LAB_RESULTS" not in kinds["two_panels"]
    assert "MEDICATIONS" not in kinds["two_medications"]
    assert "ALLERGIES" not in kinds["allergy_without_participant"]
    procs = _by_file(E.procedures_union_reference(spark, edge_dir), "file_name")
    assert sorted(r.data_type for r in procs["base"]) == ["DIRECT_PROCEDURE", "SURGICAL_PROCEDURE"]
    assert sorted(r.data_type for r in procs["two_procedures"]) == [
        "MULTI_ENTRY_PROCEDURE", "MULTI_ENTRY_PROCEDURE"]
    # Written text is kept: leading zeros and decimals survive.
    base = facts["base"]
    assert {r.patient_zip for r in base} == {"02134"}
    assert "1.10" in {r.obs_value for r in base}
    assert {r.patient_street for r in facts["two_addr"]} == {None}
    assert {r.patient_first_name for r in facts["two_given"]} == {"Sam"}
    assert {r.patient_zip for r in facts["null_zip"]} == {None}
    assert {r.patient_zip for r in facts["lower_zip"]} == {"k1a 0b1"}
    assert {r.patient_zip for r in procs["lower_zip"]} == {"K1A 0B1"}
    assert {r.document_date for r in facts["offset_date"]} == {None}


def test_complete_header_rules(spark, edge_dir):
    h = {k: v[0] for k, v in _by_file(E.document_header(spark, edge_dir)).items()}
    assert h["base"].patient_zip == "02134"
    assert h["base"].patient_id == "example-patients^p1"
    assert h["two_addr"].patient_street == "1 Main St"
    assert h["null_zip"].patient_zip is None
    assert h["lower_zip"].patient_zip == "K1A 0B1"
    assert h["offset_date"].document_date == dt.datetime(2024, 1, 5, 14, 30)
    assert h["bad_month"].document_date is None
    assert h["base"].patient_dob == dt.datetime(1980, 2, 29)
