"""Document header, sections and the clinical fact extractors.

Every extractor works on one parsed document at a time and returns an
*array* of fact structs in document order.  A query concatenates the arrays it
needs and explodes them once, so

* the document is scanned once however many fact kinds are read,
* a fact's position within its document is the array index - no shuffle or
  window is needed to number facts,
* nothing leaves the JVM.

Two selection modes exist:

``complete``
    every repeated element is read; a path through repeated elements takes the
    first occurrence that has a value; dates of any HL7 precision are parsed.
``reference``
    the fact tables' original selection: stepping through a repeated element
    gives NULL, a lone section yields nothing, panels need two or more
    components, and only 14-digit dates are read.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinlake.functions.dates import to_timestamp_mode
from clinlake.functions.text import nonempty, scrub_null_flavor_text, strip_ws
from clinlake.operators.paths import (exact_value, first_element_with, first_value,
                                      first_where, occurrences, one, or_empty)

COMPLETE = "complete"
REFERENCE = "reference"
MODES = (COMPLETE, REFERENCE)

# Section codes (LOINC) the extractors select on.
VITAL_SIGNS_SECTION = "8716-3"
LAB_SECTIONS = ("30954-2", "11502-2", "33747-0")
SURGICAL_SECTION = "47519-4"

# Fact type tags written to ``data_type``.
VITAL_SIGNS = "VITAL_SIGNS"
LAB_RESULTS = "LAB_RESULTS"
MEDICATIONS = "MEDICATIONS"
ALLERGIES = "ALLERGIES"
DIRECT_PROCEDURE = "DIRECT_PROCEDURE"
MULTI_ENTRY_PROCEDURE = "MULTI_ENTRY_PROCEDURE"
SURGICAL_PROCEDURE = "SURGICAL_PROCEDURE"
OBSERVATION_TYPES = (VITAL_SIGNS, LAB_RESULTS, MEDICATIONS, ALLERGIES)
PROCEDURE_TYPES = (DIRECT_PROCEDURE, MULTI_ENTRY_PROCEDURE, SURGICAL_PROCEDURE)

OBS_FIELDS = ["obs_code", "obs_name", "obs_date", "obs_value", "obs_unit",
              "obs_status", "obs_id", "obs_id_extension"]
PROC_FIELDS = ["proc_code", "proc_name", "proc_code_system", "proc_date", "proc_status",
               "proc_id", "proc_id_extension", "proc_text_ref", "proc_class",
               "proc_mood", "proc_template_id"]
SECTION_FIELDS = ["section_position", "section_code", "section_title", "section_display_name"]


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")


# --------------------------------------------------------------------------- header

def _identifier(id_el: Column) -> tuple[Column, Column]:
    return nonempty(id_el["_root"]), nonempty(id_el["_extension"])


def _raw_identifier(id_el: Column) -> tuple[Column, Column]:
    return strip_ws(id_el["_root"]), strip_ws(id_el["_extension"])


def identifier_text(root: Column, extension: Column) -> Column:
    """``root^extension``, or the root alone when there is no extension."""
    return F.when(root.isNotNull(),
                  F.when(extension.isNull(), root).otherwise(F.concat(root, F.lit("^"), extension)))


def patient_identifiers(doc: Column) -> Column:
    """Every patientRole id with a root, as ``root^extension`` text, in document order."""
    ids = occurrences(doc, "recordTarget/patientRole/id")
    texts = F.transform(ids, lambda i: identifier_text(*_identifier(i)))
    return F.filter(texts, lambda t: t.isNotNull())


def header_columns(doc: Column, mode: str = COMPLETE, table: str = "observations") -> dict[str, Column]:
    """Patient, address, title, date and author of one document, as raw text.

    Dates are returned as their trimmed text; :func:`finish_columns` turns
    them into timestamps and empty text into NULL.  In ``reference`` mode the postal code follows the fact tables' original
    rule: NULL for ``nullFlavor`` (or text mentioning it), trimmed, and
    upper-cased only for the procedures table.
    """
    _check_mode(mode)
    if mode == COMPLETE:
        pid = F.get(patient_identifiers(doc), 0)
        postal = F.get(occurrences(doc, "recordTarget/patientRole/addr/postalCode"), 0)
        zip_text = nonempty(postal["_text"])
        zip_code = F.when(nonempty(postal["_nullFlavor"]).isNull(), F.upper(zip_text))
        orgs = occurrences(doc, "author/assignedAuthor/representedOrganization/name")
        return {
            "title": first_value(doc, "title"),
            "patient_id": pid,
            "patient_first_name": first_value(doc, "recordTarget/patientRole/patient/name/given"),
            "patient_last_name": first_value(doc, "recordTarget/patientRole/patient/name/family"),
            "patient_gender": first_value(doc, "recordTarget/patientRole/patient/administrativeGenderCode/@code"),
            "patient_dob": first_value(doc, "recordTarget/patientRole/patient/birthTime/@value"),
            "patient_street": first_value(doc, "recordTarget/patientRole/addr/streetAddressLine"),
            "patient_city": first_value(doc, "recordTarget/patientRole/addr/city"),
            "patient_state": first_value(doc, "recordTarget/patientRole/addr/state"),
            "patient_zip": zip_code,
            "document_date": first_value(doc, "effectiveTime/@value"),
            "author_org": first_value(doc, "author/assignedAuthor/representedOrganization/name"),
            "author_org_raw": first_where(orgs, lambda o: nonempty(o).isNotNull()),
        }
    role = one(one(doc["recordTarget"])["patientRole"])
    addr = one(role["addr"])
    postal = F.get(addr["postalCode"], 0)
    zip_text = scrub_null_flavor_text(nonempty(postal["_text"]))
    zip_code = F.when(nonempty(postal["_nullFlavor"]).isNull(),
                      F.upper(zip_text) if table == "procedures" else zip_text)
    return {
        "title": exact_value(doc, "title"),
        "patient_first_name": exact_value(doc, "recordTarget/patientRole/patient/name/given"),
        "patient_last_name": exact_value(doc, "recordTarget/patientRole/patient/name/family"),
        "patient_gender": exact_value(doc, "recordTarget/patientRole/patient/administrativeGenderCode/@code"),
        "patient_dob": exact_value(doc, "recordTarget/patientRole/patient/birthTime/@value"),
        "patient_street": exact_value(doc, "recordTarget/patientRole/addr/streetAddressLine"),
        "patient_city": exact_value(doc, "recordTarget/patientRole/addr/city"),
        "patient_state": exact_value(doc, "recordTarget/patientRole/addr/state"),
        "patient_zip": zip_code,
        "document_date": exact_value(doc, "effectiveTime/@value"),
        "author_org": exact_value(doc, "author/assignedAuthor/representedOrganization/name"),
    }


# --------------------------------------------------------------------------- sections

def sections(doc: Column, mode: str = COMPLETE) -> Column:
    """Array of ``struct(section_position, section_code, section_title,
    section_display_name, entry_count, s)`` in document order."""
    _check_mode(mode)
    if mode == COMPLETE:
        raw = occurrences(doc, "component/structuredBody/component/section")
        return F.transform(raw, lambda s, i: _section_struct(s, i + 1, mode))
    body = one(one(doc["component"])["structuredBody"])
    comps = body["component"]
    singles = F.when(F.size(comps) >= 2, F.transform(comps, lambda c: one(c["section"])))
    kept = F.filter(or_empty(singles), lambda s: s.isNotNull())
    return F.transform(kept, lambda s, i: _section_struct(s, i + 1, mode))


def _section_struct(s: Column, position: Column, mode: str) -> Column:
    if mode == COMPLETE:
        code = first_value(s, "code/@code")
        title = first_value(s, "title")
        display = first_value(s, "code/@displayName")
    else:
        code = exact_value(s, "code/@code")
        title = exact_value(s, "title")
        display = exact_value(s, "code/@displayName")
    entries = s["entry"]
    count = F.when(entries.isNull(), F.lit(0)).otherwise(F.size(entries))
    return F.struct(position.cast("int").alias("section_position"), code.alias("section_code"),
                    title.alias("section_title"), display.alias("section_display_name"),
                    count.cast("int").alias("entry_count"), s.alias("s"))


# --------------------------------------------------------------------------- fact fields

def _obs_struct(data_type: str, sec: Column, **fields: Column) -> Column:
    cols = [sec[f].alias(f) for f in SECTION_FIELDS]
    cols.append(F.lit(data_type).alias("data_type"))
    for name in OBS_FIELDS:
        cols.append(fields.get(name, F.lit(None).cast("string")).alias(name))
    return F.struct(*cols)


def _proc_struct(data_type: str, sec: Column, **fields: Column) -> Column:
    cols = [sec[f].alias(f) for f in SECTION_FIELDS]
    cols.append(F.lit(data_type).alias("data_type"))
    for name in PROC_FIELDS:
        cols.append(fields.get(name, F.lit(None).cast("string")).alias(name))
    return F.struct(*cols)


def _first_id(node: Column) -> tuple[Column, Column]:
    chosen = first_element_with(node["id"], "@root")
    return _raw_identifier(chosen)


def _panel_fields(o: Column, mode: str) -> dict[str, Column]:
    if mode == COMPLETE:
        root, ext = _first_id(o)
        return dict(
            obs_code=first_value(o, "code/@code"), obs_name=first_value(o, "code/@displayName"),
            obs_date=first_value(o, "effectiveTime/@value"),
            obs_value=first_value(o, "value/@value"), obs_unit=first_value(o, "value/@unit"),
            obs_status=first_value(o, "statusCode/@code"), obs_id=root, obs_id_extension=ext)
    return dict(
        obs_code=exact_value(o, "code/@code"), obs_name=exact_value(o, "code/@displayName"),
        obs_date=exact_value(o, "effectiveTime/@value"),
        obs_value=exact_value(o, "value/@value"), obs_unit=exact_value(o, "value/@unit"),
        obs_status=exact_value(o, "statusCode/@code"), obs_id=exact_value(o, "id/@root"))


def _medication_fields(sa: Column, mode: str) -> dict[str, Column]:
    material = "consumable/manufacturedProduct/manufacturedMaterial/code"
    if mode == COMPLETE:
        root, ext = _first_id(sa)
        timed = first_where(sa["effectiveTime"], lambda e: F.size(e["low"]) > 0)
        return dict(
            obs_code=first_value(sa, material + "/@code"),
            obs_name=first_value(sa, material + "/@displayName"),
            obs_date=first_value(timed, "low/@value"),
            obs_value=first_value(sa, "doseQuantity/@value"), obs_unit=F.lit("dose"),
            obs_status=first_value(sa, "statusCode/@code"), obs_id=root, obs_id_extension=ext)
    return dict(
        obs_code=exact_value(sa, material + "/@code"),
        obs_name=exact_value(sa, material + "/@displayName"),
        obs_date=exact_value(sa, "effectiveTime/low/@value"),
        obs_value=exact_value(sa, "doseQuantity/@value"), obs_unit=F.lit("dose"),
        obs_status=exact_value(sa, "statusCode/@code"), obs_id=exact_value(sa, "id/@root"))


def _allergy_fields(act: Column, rel_obs: Column, entity: Column, mode: str) -> dict[str, Column]:
    root, ext = _first_id(act)
    return dict(
        obs_code=first_value(entity, "code/@code"), obs_name=first_value(entity, "code/@displayName"),
        obs_date=first_value(act, "effectiveTime/low/@value"),
        obs_value=first_value(rel_obs, "value/@displayName"), obs_unit=F.lit("allergy"),
        obs_status=first_value(act, "statusCode/@code"), obs_id=root, obs_id_extension=ext)


def _allergy_fields_reference(act: Column) -> dict[str, Column]:
    entity_path = "entryRelationship/observation/participant/participantRole/playingEntity/code"
    return dict(
        obs_code=exact_value(act, entity_path + "/@code"),
        obs_name=exact_value(act, entity_path + "/@displayName"),
        obs_date=exact_value(act, "effectiveTime/low/@value"),
        obs_value=exact_value(act, "entryRelationship/observation/value/@displayName"),
        obs_unit=F.lit("allergy"),
        obs_status=exact_value(act, "statusCode/@code"), obs_id=exact_value(act, "id/@root"))


def _procedure_fields(p: Column, mode: str) -> dict[str, Column]:
    if mode == COMPLETE:
        root, ext = _first_id(p)
        return dict(
            proc_code=first_value(p, "code/@code"), proc_name=first_value(p, "code/@displayName"),
            proc_code_system=first_value(p, "code/@codeSystem"),
            proc_date=first_value(p, "effectiveTime/@value"),
            proc_status=first_value(p, "statusCode/@code"), proc_id=root, proc_id_extension=ext,
            proc_text_ref=F.coalesce(first_value(p, "text/@reference"),
                                     first_value(p, "text/reference/@value")),
            proc_class=strip_ws(p["_classCode"]), proc_mood=strip_ws(p["_moodCode"]),
            proc_template_id=first_value(p, "templateId/@root"))
    return dict(
        proc_code=exact_value(p, "code/@code"), proc_name=exact_value(p, "code/@displayName"),
        proc_code_system=exact_value(p, "code/@codeSystem"),
        proc_date=exact_value(p, "effectiveTime/@value"),
        proc_status=exact_value(p, "statusCode/@code"), proc_id=exact_value(p, "id/@root"),
        proc_text_ref=exact_value(p, "text/@reference"),
        proc_class=strip_ws(p["_classCode"]), proc_mood=strip_ws(p["_moodCode"]),
        proc_template_id=exact_value(p, "templateId/@root"))


# --------------------------------------------------------------------------- extractors
# Each takes the sections array of one document and returns an array of fact
# structs in document order.

def _per_section(secs: Column, facts_of) -> Column:
    return F.flatten(F.transform(or_empty(secs), lambda sec: or_empty(facts_of(sec))))


def vital_signs_facts(secs: Column, mode: str = COMPLETE) -> Column:
    """Panel observations of any section, tagged VITAL_SIGNS."""
    return _panel_facts(secs, VITAL_SIGNS, mode)


def lab_results_facts(secs: Column, mode: str = COMPLETE) -> Column:
    """Panel observations of the laboratory result sections, tagged LAB_RESULTS."""
    labs = F.filter(secs, lambda s: s["section_code"].isin(*LAB_SECTIONS))
    return _panel_facts(labs, LAB_RESULTS, mode)


def _panel_facts(secs: Column, tag: str, mode: str) -> Column:
    if mode == COMPLETE:
        return _per_section(secs, lambda sec: F.transform(
            occurrences(sec["s"], "entry/organizer/component/observation"),
            lambda o: _obs_struct(tag, sec, **_panel_fields(o, mode))))

    def reference_panel(sec: Column) -> Column:
        organizer = one(one(sec["s"]["entry"])["organizer"])
        comps = F.when(F.size(organizer["component"]) >= 2, organizer["component"])
        observations = F.filter(F.transform(or_empty(comps), lambda c: one(c["observation"])),
                                lambda o: o.isNotNull())
        return F.transform(observations, lambda o: _obs_struct(tag, sec, **_panel_fields(o, mode)))
    return _per_section(secs, reference_panel)


def medications_facts(secs: Column, mode: str = COMPLETE) -> Column:
    """``substanceAdministration`` entries of any section, tagged MEDICATIONS."""
    if mode == COMPLETE:
        return _per_section(secs, lambda sec: F.transform(
            occurrences(sec["s"], "entry/substanceAdministration"),
            lambda sa: _obs_struct(MEDICATIONS, sec, **_medication_fields(sa, mode))))

    def reference_medication(sec: Column) -> Column:
        sa = one(one(sec["s"]["entry"])["substanceAdministration"])
        fact = _obs_struct(MEDICATIONS, sec, **_medication_fields(sa, mode))
        return F.filter(F.array(F.when(sa.isNotNull(), fact)), lambda f: f.isNotNull())
    return _per_section(secs, reference_medication)


def allergies_facts(secs: Column, mode: str = COMPLETE) -> Column:
    """Allergens of allergy acts in any section, tagged ALLERGIES."""
    if mode == COMPLETE:
        def per_section(sec: Column) -> Column:
            def per_relationship(act: Column, rel: Column) -> Column:
                entities = occurrences(rel, "participant/participantRole/playingEntity")
                return F.transform(entities, lambda pe: _obs_struct(
                    ALLERGIES, sec, **_allergy_fields(act, rel, pe, mode)))

            def per_act(act: Column) -> Column:
                rels = occurrences(act, "entryRelationship/observation")
                return F.flatten(F.transform(rels, lambda rel: per_relationship(act, rel)))

            return F.flatten(F.transform(occurrences(sec["s"], "entry/act"), per_act))
        return _per_section(secs, per_section)

    def reference_allergy(sec: Column) -> Column:
        act = one(one(sec["s"]["entry"])["act"])
        fact = _obs_struct(ALLERGIES, sec, **_allergy_fields_reference(act))
        return F.filter(F.array(F.when(act.isNotNull(), fact)), lambda f: f.isNotNull())
    return _per_section(secs, reference_allergy)


def _entry_procedure(entry: Column) -> Column:
    return F.get(entry["procedure"], 0)


def direct_procedures_facts(secs: Column, mode: str = COMPLETE) -> Column:
    """The procedure of each section holding exactly one entry."""
    return _single_entry_procedures(secs, DIRECT_PROCEDURE, mode, surgical_only=False)


def surgical_procedures_facts(secs: Column, mode: str = COMPLETE) -> Column:
    """Procedures of history-of-procedures sections.

    ``complete`` reads every entry of such a section; ``reference`` only the
    procedure of a single-entry section.
    """
    if mode == REFERENCE:
        return _single_entry_procedures(secs, SURGICAL_PROCEDURE, mode, surgical_only=True)
    surgical = F.filter(secs, lambda s: s["section_code"] == SURGICAL_SECTION)
    return _per_section(surgical, lambda sec: _entry_procedures(sec, SURGICAL_PROCEDURE, mode))


def multi_entry_procedures_facts(secs: Column, mode: str = COMPLETE) -> Column:
    """Each procedure entry of sections holding two or more entries."""
    multi = F.filter(secs, lambda s: s["entry_count"] >= 2)
    return _per_section(multi, lambda sec: _entry_procedures(sec, MULTI_ENTRY_PROCEDURE, mode))


def _single_entry_procedures(secs: Column, tag: str, mode: str, surgical_only: bool) -> Column:
    def keep(s: Column) -> Column:
        cond = s["entry_count"] == 1
        if surgical_only:
            cond = cond & (s["section_code"] == SURGICAL_SECTION)
        return cond
    chosen = F.filter(secs, keep)

    def per_section(sec: Column) -> Column:
        entry = F.get(sec["s"]["entry"], 0)
        proc = _entry_procedure(entry) if mode == COMPLETE else one(entry["procedure"])
        fact = _proc_struct(tag, sec, **_procedure_fields(proc, mode))
        return F.filter(F.array(F.when(proc.isNotNull(), fact)), lambda f: f.isNotNull())
    return _per_section(chosen, per_section)


def _entry_procedures(sec: Column, tag: str, mode: str) -> Column:
    entries = or_empty(sec["s"]["entry"])
    if mode == COMPLETE:
        procs = F.transform(entries, _entry_procedure)
    else:
        procs = F.transform(entries, lambda e: one(e["procedure"]))
    present = F.filter(procs, lambda p: p.isNotNull())
    return F.transform(present, lambda p: _proc_struct(tag, sec, **_procedure_fields(p, mode)))


OBSERVATION_EXTRACTORS = {
    VITAL_SIGNS: vital_signs_facts,
    LAB_RESULTS: lab_results_facts,
    MEDICATIONS: medications_facts,
    ALLERGIES: allergies_facts,
}

PROCEDURE_EXTRACTORS = {
    DIRECT_PROCEDURE: direct_procedures_facts,
    MULTI_ENTRY_PROCEDURE: multi_entry_procedures_facts,
    SURGICAL_PROCEDURE: surgical_procedures_facts,
}


HEADER_DATES = ("patient_dob", "document_date")
FACT_DATES = ("obs_date", "proc_date")


def finish_columns(df, mode: str, finished: Collection[str] = ()):
    """Turn raw extracted text into published values, in a flat projection.

    Empty text becomes NULL and date columns become timestamps under the
    mode's rule.  Columns ``finished`` earlier are passed on.
    """
    out = []
    for name, dtype in df.dtypes:
        if dtype != "string" or name in finished:
            out.append(F.col(name))
            continue
        clean = F.when(F.length(F.col(name)) > 0, F.col(name))
        if name in HEADER_DATES or name in FACT_DATES:
            out.append(to_timestamp_mode(clean, mode).alias(name))
        else:
            out.append(clean.alias(name))
    return df.select(*out)


def numbered(facts: Column) -> Column:
    """Add ``fact_position``: the 1-based index of each fact in the array."""
    return F.transform(facts, lambda f, i: f.withField("fact_position", (i + 1).cast("int")))
