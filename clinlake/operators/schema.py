"""Typed schema of the parts of an HL7 CDA R2 document the jobs read.

Spark's XML reader fills this schema directly, so one pass over the text
yields every field the fact tables need.  Design rules:

* every element is an ``array`` - a lone element becomes a one-item array and
  a repeated one keeps all its occurrences in document order (an element
  declared as a single struct would silently keep only the last one);
* every leaf is a ``string`` - ``02134`` stays ``02134`` and ``1.50`` stays
  ``1.50``; nothing is inferred;
* attributes carry the ``_`` prefix, element text the ``_text`` field (the
  default ``_VALUE`` would collide with the ``value`` attribute);
* the corrupt-record field marks text that is not well-formed XML.
"""

from __future__ import annotations

from pyspark.sql.types import ArrayType, StringType, StructField, StructType

CORRUPT_FIELD = "_corrupt_record"

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "attributePrefix": "_",
    "valueTag": "_text",
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
}


def text_el() -> ArrayType:
    """A repeatable element read as its text."""
    return ArrayType(StringType())


def el(*attrs: str, **children) -> ArrayType:
    """A repeatable element with the given attributes (``_name``) and child elements."""
    fields = [StructField(a, StringType()) for a in attrs]
    fields += [StructField(name, dtype) for name, dtype in children.items()]
    return ArrayType(StructType(fields))


def _id() -> ArrayType:
    return el("_root", "_extension", "_nullFlavor")


def _code() -> ArrayType:
    return el("_code", "_displayName", "_codeSystem", "_nullFlavor")


def _status() -> ArrayType:
    return el("_code")


def _time_point() -> ArrayType:
    return el("_value", "_nullFlavor")


def _effective_time() -> ArrayType:
    return el("_value", "_nullFlavor", low=_time_point(), high=_time_point(), period=el("_value", "_unit"))


def _value() -> ArrayType:
    return el("_value", "_unit", "_displayName", "_code", "_type", "_nullFlavor", "_text")


def _panel_observation() -> ArrayType:
    return el(id=_id(), code=_code(), statusCode=_status(),
              effectiveTime=_effective_time(), value=_value())


def _substance_administration() -> ArrayType:
    return el(
        id=_id(), statusCode=_status(), effectiveTime=_effective_time(),
        doseQuantity=el("_value", "_unit"),
        consumable=el(manufacturedProduct=el(manufacturedMaterial=el(code=_code()))),
    )


def _act() -> ArrayType:
    relationship_observation = el(
        value=_value(),
        participant=el(participantRole=el(playingEntity=el(code=_code()))),
    )
    return el(id=_id(), statusCode=_status(), effectiveTime=_effective_time(),
              entryRelationship=el(observation=relationship_observation))


def _procedure() -> ArrayType:
    return el(
        "_classCode", "_moodCode",
        templateId=el("_root", "_extension"), id=_id(), code=_code(),
        text=el("_reference", reference=el("_value")),
        statusCode=_status(), effectiveTime=_effective_time(),
    )


def _section() -> ArrayType:
    entry = el(
        organizer=el(component=el(observation=_panel_observation())),
        substanceAdministration=_substance_administration(),
        act=_act(),
        procedure=_procedure(),
    )
    # ``text`` is the narrative block; read as a string it keeps its inner markup.
    return el(code=_code(), title=text_el(), text=text_el(), entry=entry)


def cda_schema() -> StructType:
    """Schema of a parsed clinical document (the root element's children)."""
    patient = el(
        name=el(given=text_el(), family=text_el()),
        administrativeGenderCode=_code(),
        birthTime=_time_point(),
    )
    addr = el(streetAddressLine=text_el(), city=text_el(), state=text_el(),
              postalCode=el("_nullFlavor", "_text"))
    patient_role = el(id=_id(), addr=addr, patient=patient)
    author = el(time=_time_point(),
                assignedAuthor=el(representedOrganization=el(name=text_el())))
    body = el(structuredBody=el(component=el(section=_section())))
    return StructType([
        StructField("title", text_el()),
        StructField("effectiveTime", _effective_time()),
        StructField("recordTarget", el(patientRole=patient_role)),
        StructField("author", author),
        StructField("component", body),
        StructField(CORRUPT_FIELD, StringType()),
    ])


def schema_for_paths(paths: list[str]) -> StructType:
    """A minimal typed schema reading the given ``a/b/@c`` paths (root excluded).

    Used for ad-hoc path questions: Spark's XML reader fills only the
    requested branches.  Every element is a repeatable array; an element that
    is the last step is read as a struct with its text in ``_text``.
    """
    tree: dict = {}
    for path in paths:
        node = tree
        for step in path.split("/"):
            node = node.setdefault(step, {})

    def build(node: dict) -> StructType:
        fields = [StructField("_text", StringType())]
        for name, child in node.items():
            if name.startswith("@"):
                fields.append(StructField("_" + name[1:], StringType()))
            else:
                fields.append(StructField(name, ArrayType(build(child))))
        return StructType(fields)

    root = build(tree)
    return StructType([f for f in root.fields if f.name != "_text"]
                      + [StructField(CORRUPT_FIELD, StringType())])
