"""Clinical documents as FHIR R4 document bundles, for exchange with systems that don't read CDA.

Every document version becomes one bundle: a ``Composition`` with the document's sections,
the ``Patient``, the author's ``Organization``, and a resource for each measurement, medication,
allergy, problem, procedure and planned procedure.  Resources refer to each other by ids made
from what they stand for, so a document gives the same ids whenever it is converted, and a patient
or an organisation has one id in all documents.  Everything happens within a document's own row:
nothing is shuffled.

Dates keep their precision (a year stays a year); instants are in UTC.  Elements without a code are
converted too, under their name or as ``unknown``.  A status that FHIR has no word for becomes
``unknown``; an allergy or problem without a known one counts as active.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.dates import hl7_precision, hl7_timestamp
from clinlake.functions.text import nonempty, normalize_org, plain_decimal
from clinlake.operators.extract import LAB_SECTIONS, VITAL_SIGNS_SECTION, patient_identifiers
from clinlake.operators.paths import first_element_with, first_value, first_where, occurrences, values
from clinlake.plans import corpus
from clinlake.plans.follow_up import PROBLEM_SECTION, SECTION

#: FHIR's names of code systems, by object identifier.
CODE_SYSTEMS = {
    "2.16.840.1.113883.6.1": "http://loinc.org",
    "2.16.840.1.113883.6.12": "http://www.ama-assn.org/go/cpt",
    "2.16.840.1.113883.6.88": "http://www.nlm.nih.gov/research/umls/rxnorm",
    "2.16.840.1.113883.6.90": "http://hl7.org/fhir/sid/icd-10-cm",
    "2.16.840.1.113883.6.96": "http://snomed.info/sct",
    "2.16.840.1.113883.6.103": "http://hl7.org/fhir/sid/icd-9-cm",
}
GENDERS = {"F": "female", "M": "male", "UN": "other"}
#: Status of an act in CDA, and what FHIR calls it for each kind of resource.
OBSERVATION_STATUS = {"completed": "final", "active": "registered", "aborted": "cancelled", "cancelled": "cancelled"}
MEDICATION_STATUS = {"completed": "completed", "active": "active", "aborted": "stopped", "suspended": "on-hold"}
PROCEDURE_STATUS = {"completed": "completed", "active": "in-progress", "aborted": "stopped", "cancelled": "not-done"}
REQUEST_STATUS = {"completed": "completed", "active": "active", "aborted": "revoked", "cancelled": "revoked", "suspended": "on-hold"}
CLINICAL_STATUS = {"completed": "inactive", "aborted": "inactive"}
PERIOD_UNITS = ("s", "min", "h", "d", "wk", "mo", "a")


def _named(value: Column, names: dict[str, str], other: Column | str) -> Column:
    """The name that ``names`` gives a value, or else ``other``."""
    pairs = F.create_map(*[F.lit(text) for pair in names.items() for text in pair])
    return F.coalesce(F.try_element_at(pairs, value), other if isinstance(other, Column) else F.lit(other))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _object(**fields: Column) -> Column:
    """A struct of the fields, NULL when all of them are: FHIR has no empty objects."""
    whole = F.struct(*[value.alias(name) for name, value in fields.items()])
    return _with(whole, lambda s: F.when(reduce(or_, [s[name].isNotNull() for name in fields]), s))


def _list(items: Column) -> Column:
    """The array, NULL when it is empty: FHIR has no empty lists."""
    return _with(items, lambda all_items: F.when(F.size(all_items) > 0, all_items))


def stable_id(*parts: Column | str) -> Column:
    """A UUID made from the parts: the same parts always give the same one."""
    digest = F.md5(F.encode(F.to_json(F.array(*[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts])), "UTF-8"))
    return F.regexp_replace(digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-8$3-8$4-$5")


def fhir_time(text: Column) -> Column:
    """HL7 time text as a FHIR date or instant of the same precision; NULL where it is no time."""
    def written(t: Column) -> Column:
        digits = hl7_precision(t)
        date = F.concat_ws("-", F.substring(t, 1, 4), F.when(digits >= 6, F.substring(t, 5, 2)), F.when(digits >= 8, F.substring(t, 7, 2)))
        return _with(hl7_timestamp(t), lambda at: F.when(
            at.isNotNull(), F.when(digits >= 12, F.date_format(at, "yyyy-MM-dd'T'HH:mm:ss'Z'")).otherwise(date)))
    return _with(text, written)


def _concept(codes: Column) -> Column:
    """A coded concept from a repeatable code element: its first code, and always a text."""
    def concept(parts: Column) -> Column:
        code, name, system = parts["code"], parts["name"], parts["system"]
        system = _named(system, CODE_SYSTEMS, F.when(system.rlike(r"^[0-2](\.[0-9]+)+$"), F.concat(F.lit("urn:oid:"), system)))
        coding = F.when(code.isNotNull(), F.array(F.struct(system.alias("system"), code.alias("code"), name.alias("display"))))
        return F.struct(coding.alias("coding"), F.coalesce(name, code, F.lit("unknown")).alias("text"))
    chosen = _with(codes, lambda all_codes: F.coalesce(first_element_with(all_codes, "@code"), first_element_with(all_codes, "@displayName")))
    return _with(_with(chosen, lambda c: F.struct(nonempty(c["_code"]).alias("code"), nonempty(c["_displayName"]).alias("name"),
                                                  nonempty(c["_codeSystem"]).alias("system"))), concept)


def _status_concept(system: str, code: Column) -> Column:
    return F.struct(F.array(F.struct(F.lit(f"http://terminology.hl7.org/CodeSystem/{system}").alias("system"), code.alias("code"))).alias("coding"))


def _identifiers(ids: Column) -> Column:
    """All ids with a root; one without an extension is itself the value."""
    def identifier(i: Column) -> Column:
        root, own = F.concat(F.lit("urn:oid:"), nonempty(i["_root"])), nonempty(i["_extension"])
        return F.struct(F.when(own.isNull(), "urn:ietf:rfc:3986").otherwise(root).alias("system"), F.coalesce(own, root).alias("value"))
    return _list(F.transform(F.filter(ids, lambda i: nonempty(i["_root"]).isNotNull()), identifier))


def _reference(own_id: Column) -> Column:
    return F.struct(F.concat(F.lit("urn:uuid:"), own_id).alias("reference"))


def _resource(kind: str, own_id: Column, **fields: Column) -> Column:
    """``id`` and ``json`` of a resource; fields that are NULL are left out."""
    body = F.struct(F.lit(kind).alias("resourceType"), own_id.alias("id"), *[value.alias(name) for name, value in fields.items()])
    return F.struct(own_id.alias("id"), F.to_json(body).alias("json"))


def _status(act: Column) -> Column:
    return F.lower(first_value(act, "statusCode/@code"))


def _period(act: Column) -> Column:
    return _object(start=fhir_time(first_value(act, "effectiveTime/low/@value")), end=fhir_time(first_value(act, "effectiveTime/high/@value")))


def _quantity(amount: Column) -> Column:
    number = F.struct(plain_decimal(amount["_value"]).alias("value"), nonempty(amount["_unit"]).alias("unit"))
    return _with(number, lambda n: F.when(n["value"].isNotNull(), n))


def _observation(own_id: Column, o: Column, section_code: Column) -> Column:
    value = _with(F.coalesce(first_element_with(o["value"], "@value"), F.get(o["value"], 0)), lambda v: F.struct(
        _quantity(v).alias("number"), F.coalesce(*[nonempty(v[part]) for part in ("_value", "_displayName", "_code", "_text")]).alias("words")))
    category = (F.when(section_code.isin(*LAB_SECTIONS), "laboratory").when(section_code == VITAL_SIGNS_SECTION, "vital-signs"))
    return _with(value, lambda v: _resource(
        "Observation", own_id, identifier=_identifiers(o["id"]), status=_named(_status(o), OBSERVATION_STATUS, "unknown"),
        category=F.when(category.isNotNull(), F.array(_status_concept("observation-category", category))),
        code=_concept(o["code"]), subject=_reference(F.col("patient_key")), effectiveDateTime=fhir_time(first_value(o, "effectiveTime/@value")),
        valueQuantity=v["number"], valueString=F.when(v["number"].isNull(), v["words"])))


def _medication(own_id: Column, m: Column) -> Column:
    every = first_where(occurrences(m, "effectiveTime/period"), lambda p: plain_decimal(p["_value"]).isNotNull() & p["_unit"].isin(*PERIOD_UNITS))
    repeat = F.when(every.isNotNull(), F.struct(F.struct(
        F.lit(1).alias("frequency"), plain_decimal(every["_value"]).alias("period"), every["_unit"].alias("periodUnit")).alias("repeat")))
    dose = _quantity(first_element_with(m["doseQuantity"], "@value"))
    dosage = _object(timing=repeat, doseAndRate=F.when(dose.isNotNull(), F.array(F.struct(dose.alias("doseQuantity")))))
    return _resource(
        "MedicationStatement", own_id, identifier=_identifiers(m["id"]), status=_named(_status(m), MEDICATION_STATUS, "unknown"),
        medicationCodeableConcept=_concept(occurrences(m, "consumable/manufacturedProduct/manufacturedMaterial/code")),
        subject=_reference(F.col("patient_key")), effectivePeriod=_period(m), dosage=F.when(dosage.isNotNull(), F.array(dosage)))


def _allergy(own_id: Column, act: Column, allergen: Column) -> Column:
    return _resource(
        "AllergyIntolerance", own_id, identifier=_identifiers(act["id"]),
        clinicalStatus=_status_concept("allergyintolerance-clinical", _named(_status(act), CLINICAL_STATUS, "active")),
        code=_concept(allergen["code"]), patient=_reference(F.col("patient_key")), onsetDateTime=fhir_time(first_value(act, "effectiveTime/low/@value")))


def _problem(own_id: Column, act: Column, observation: Column) -> Column:
    return _resource(
        "Condition", own_id, identifier=_identifiers(act["id"]),
        clinicalStatus=_status_concept("condition-clinical", _named(_status(act), CLINICAL_STATUS, "active")),
        code=_concept(F.transform(observation["value"], lambda v: F.struct(
            v["_code"].alias("_code"), v["_displayName"].alias("_displayName"), F.lit(None).cast("string").alias("_codeSystem")))),
        subject=_reference(F.col("patient_key")), onsetDateTime=fhir_time(first_value(act, "effectiveTime/low/@value")))


def _procedure(own_id: Column, p: Column) -> Column:
    at = F.coalesce(fhir_time(first_value(p, "effectiveTime/@value")), fhir_time(first_value(p, "effectiveTime/low/@value")))
    common = {"identifier": _identifiers(p["id"]), "code": _concept(p["code"]), "subject": _reference(F.col("patient_key"))}
    planned = _resource("ServiceRequest", own_id, status=_named(_status(p), REQUEST_STATUS, "unknown"), intent=F.lit("plan"),
                        occurrenceDateTime=at, **common)
    done = _resource("Procedure", own_id, status=_named(_status(p), PROCEDURE_STATUS, "unknown"), performedDateTime=at, **common)
    return F.when(nonempty(p["_moodCode"]) == "INT", planned).otherwise(done)


def _section_resources(section: Column, place: Column) -> Column:
    """Resources of all entries of one section."""
    code = first_value(section, "code/@code")

    def each(items: Column, kind: str, build) -> Column:
        return F.transform(items, lambda item, i: _with(stable_id(kind, F.col("file_path"), place, i), lambda own: build(own, item)))

    related = F.flatten(F.transform(occurrences(section, "entry/act"), lambda act: F.transform(
        occurrences(act, "entryRelationship/observation"), lambda o: F.struct(act.alias("act"), o.alias("observation")))))
    allergens = F.flatten(F.transform(related, lambda r: F.transform(
        occurrences(r["observation"], "participant/participantRole/playingEntity"), lambda e: F.struct(r["act"].alias("act"), e.alias("allergen")))))
    problems = F.filter(related, lambda r: (code == PROBLEM_SECTION) & (F.size(r["observation"]["value"]) > 0))
    return F.concat(
        each(occurrences(section, "entry/organizer/component/observation"), "observation", lambda own, o: _observation(own, o, code)),
        each(occurrences(section, "entry/substanceAdministration"), "medication", _medication),
        each(allergens, "allergy", lambda own, a: _allergy(own, a["act"], a["allergen"])),
        each(problems, "problem", lambda own, r: _problem(own, r["act"], r["observation"])),
        each(occurrences(section, "entry/procedure"), "procedure", _procedure))


def _patient(doc: Column) -> Column:
    role = "recordTarget/patientRole"
    of = lambda path: first_value(doc, f"{role}/{path}")
    gender = F.upper(of("patient/administrativeGenderCode/@code"))
    name = _object(family=of("patient/name/family"), given=_list(values(F.get(occurrences(doc, f"{role}/patient/name"), 0), "given")))
    address = _object(line=_list(values(F.get(occurrences(doc, f"{role}/addr"), 0), "streetAddressLine")), city=of("addr/city"),
                      state=of("addr/state"), postalCode=nonempty(F.get(occurrences(doc, f"{role}/addr/postalCode"), 0)["_text"]))
    return _resource("Patient", F.col("patient_key"), identifier=_identifiers(occurrences(doc, f"{role}/id")),
                     name=F.when(name.isNotNull(), F.array(name)), gender=F.when(gender.isNotNull(), _named(gender, GENDERS, "unknown")),
                     birthDate=F.left(fhir_time(of("patient/birthTime/@value")), F.lit(10)),
                     address=F.when(address.isNotNull(), F.array(address)))


def _composition(doc: Column) -> Column:
    """The document itself: its sections list the resources of their entries."""
    at = fhir_time(first_value(doc, "effectiveTime/@value"))
    no_date = F.struct(F.array(F.struct(F.lit("http://hl7.org/fhir/StructureDefinition/data-absent-reason").alias("url"),
                                        F.lit("unknown").alias("valueCode"))).alias("extension"))
    sections = F.transform("sections", lambda s: F.struct(
        s["title"].alias("title"), s["code"].alias("code"), _list(F.transform(s["resources"], lambda r: _reference(r["id"]))).alias("entry"),
        F.when(F.size(s["resources"]) == 0, _status_concept("list-empty-reason", F.lit("unavailable"))).alias("emptyReason")))
    author = F.struct(F.concat(F.lit("urn:uuid:"), F.col("author_key")).alias("reference"),
                      F.coalesce("author", F.lit("unknown")).alias("display"))
    title = first_value(doc, "title")
    return _resource("Composition", stable_id("composition", F.col("file_path")), status=F.lit("final"),
                     type=F.struct(F.coalesce(title, F.lit("unknown")).alias("text")), subject=_reference(F.col("patient_key")),
                     date=at, _date=F.when(at.isNull(), no_date), author=F.array(author),
                     title=F.coalesce(title, F.lit("Clinical document")), section=_list(sections))


def to_bundles(documents: DataFrame) -> DataFrame:
    """``file_path, file_modification_time, bundle_id, resources, bundle`` for each clinical version.

    ``bundle`` is the JSON text, ``resources`` the number of resources in it.
    """
    doc = F.col("doc")
    author = first_value(doc, "author/assignedAuthor/representedOrganization/name")
    patient = F.get(patient_identifiers(doc), 0)
    version = ["file_path", "file_modification_time"]
    keyed = documents.select(
        *version, "content_hash", "doc", author.alias("author"),
        F.when(author.isNotNull(), stable_id("organization", normalize_org(author))).alias("author_key"),
        F.when(patient.isNull(), stable_id("patient of", F.col("file_path"))).otherwise(stable_id("patient", patient)).alias("patient_key"))
    read = keyed.withColumn("sections", F.transform(occurrences(doc, SECTION), lambda s, i: F.struct(
        first_value(s, "title").alias("title"), _concept(s["code"]).alias("code"), _section_resources(s, i).alias("resources"))))
    organization = F.when(F.col("author").isNotNull(), _resource("Organization", F.col("author_key"), name=F.col("author")))
    found = read.select(
        *version, stable_id("bundle", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (*version, "content_hash")]).alias("bundle_id"),
        F.concat(F.filter(F.array(_composition(doc), _patient(doc), organization), lambda r: r.isNotNull()),
                 F.flatten(F.transform("sections", lambda s: s["resources"]))).alias("found"))
    entry = lambda r: F.concat(F.lit('{"fullUrl":"urn:uuid:'), r["id"], F.lit('","resource":'), r["json"], F.lit("}"))
    head = F.to_json(F.struct(
        F.lit("Bundle").alias("resourceType"), F.col("bundle_id").alias("id"), F.lit("document").alias("type"),
        F.struct(F.lit("urn:ietf:rfc:3986").alias("system"), F.concat(F.lit("urn:uuid:"), F.col("bundle_id")).alias("value")).alias("identifier"),
        F.date_format("file_modification_time", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("timestamp")))
    bundle = F.concat(F.regexp_replace(head, r"\}$", ""), F.lit(',"entry":['), F.array_join(F.transform("found", entry), ","), F.lit("]}"))
    return found.select(*version, "bundle_id", F.size("found").cast("long").alias("resources"), bundle.alias("bundle"))


def fhir_bundles(spark: SparkSession, base: str) -> DataFrame:
    """Every clinical document version as a FHIR R4 document bundle."""
    return to_bundles(corpus.clinical(corpus.typed_versions(spark, base)))
