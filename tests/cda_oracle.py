"""A plain-Python reading of clinical documents, used to check the Spark jobs.

It walks each document with the standard library's expat parser into a small
tree and applies the extraction rules directly, one document at a time.  It
shares no code with the library.
"""

from __future__ import annotations

import datetime as dt
import re
from xml.parsers import expat

UTC = dt.timezone.utc
WS = " \t\n\r\f\x0b"


class Node:
    __slots__ = ("tag", "attrs", "children", "text")

    def __init__(self, tag, attrs):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.text = []

    def kids(self, name):
        return [c for c in self.children if c.tag == name]

    def value(self):
        t = "".join(self.text).strip(WS)
        return t or None


def parse(text: str):
    """(malformed, root Node or None). Text after a complete root is allowed."""
    if text is None:
        return True, None
    parser = expat.ParserCreate()
    stack: list[Node] = []
    state = {"root": None, "closed": False}

    def start(name, attrs):
        node = Node(name.rsplit(":", 1)[-1], {k.rsplit(":", 1)[-1] if not k.startswith("xmlns") else k: v
                                              for k, v in attrs.items()})
        if stack:
            stack[-1].children.append(node)
        elif state["root"] is None:
            state["root"] = node
        stack.append(node)

    def end(name):
        stack.pop()
        if not stack:
            state["closed"] = True
            raise StopIteration

    def chars(data):
        if stack:
            stack[-1].text.append(data)

    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = chars
    try:
        parser.Parse(text, True)
    except StopIteration:
        pass
    except expat.ExpatError:
        if not state["closed"]:
            return True, None
    if not state["closed"]:
        return True, None
    return False, state["root"]


def root_info(text: str):
    m = re.match(r"^(?:\s|﻿|<\?[\s\S]*?\?>|<!--[\s\S]*?-->)*<(?:([\w.\-]+):)?([\w.\-]+)([^>]*)>", text)
    if not m:
        return None, None
    prefix, local, attrs = m.group(1), m.group(2), m.group(3)
    if prefix:
        ns = re.search(r"xmlns:" + re.escape(prefix) + r"""\s*=\s*["']([^"']*)["']""", attrs)
    else:
        ns = re.search(r"""(?:^|\s)xmlns\s*=\s*["']([^"']*)["']""", attrs)
    return local, (ns.group(1) if ns else None)


def is_clinical(text: str) -> bool:
    bad, _ = parse(text)
    if bad:
        return False
    local, ns = root_info(text)
    return local == "ClinicalDocument" and ns == "urn:hl7-org:v3"


# --------------------------------------------------------------------------- reading

def nodes(node, path):
    """All nodes (or attribute values) the path reaches, in document order."""
    cur = [node]
    for step in path.split("/"):
        if step.startswith("@"):
            name = step[1:]
            return [n.attrs.get(name) for n in cur]
        cur = [c for n in cur for c in n.kids(step)]
    return cur


def clean(v):
    if v is None:
        return None
    v = v.strip(WS)
    return v or None


def first(node, path):
    reached = nodes(node, path)
    if path.split("/")[-1].startswith("@"):
        vals = [clean(v) for v in reached]
    else:
        vals = [n.value() for n in reached]
    for v in vals:
        if v is not None:
            return v
    return None


def exact(node, path):
    steps = path.split("/")
    cur = node
    for i, step in enumerate(steps):
        last = i == len(steps) - 1
        if step.startswith("@"):
            return clean(cur.attrs.get(step[1:]))
        kids = cur.kids(step)
        if last:
            return kids[0].value() if kids else None
        if len(kids) != 1:
            return None
        cur = kids[0]
    return None


def complete_ts(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4,14})(\.\d+)?([+-]\d{4})?", text)
    if not m:
        return None
    digits = m.group(1) + "00000101000000"[len(m.group(1)):]
    try:
        local = dt.datetime(int(digits[0:4]), int(digits[4:6]), int(digits[6:8]),
                            int(digits[8:10]), int(digits[10:12]), int(digits[12:14]))
    except ValueError:
        return None
    off = m.group(3) or "+0000"
    sign = 1 if off[0] == "+" else -1
    delta = dt.timedelta(hours=int(off[1:3]), minutes=int(off[3:5]))
    return (local - sign * delta).replace(tzinfo=UTC)


def reference_ts(text):
    if text is None or not re.fullmatch(r"\d{14}", text):
        return None
    return complete_ts(text)


def first_id(node):
    for i in node.kids("id"):
        root = clean(i.attrs.get("root"))
        if root is not None:
            return root, clean(i.attrs.get("extension"))
    return None, None


# --------------------------------------------------------------------------- documents

def header(root):
    pid = None
    for i in nodes(root, "recordTarget/patientRole/id"):
        r = clean(i.attrs.get("root"))
        if r is not None:
            e = clean(i.attrs.get("extension"))
            pid = r if e is None else f"{r}^{e}"
            break
    pcs = nodes(root, "recordTarget/patientRole/addr/postalCode")
    zip_code = None
    if pcs and clean(pcs[0].attrs.get("nullFlavor")) is None and pcs[0].value() is not None:
        zip_code = pcs[0].value().upper()
    return {
        "title": first(root, "title"),
        "patient_id": pid,
        "patient_first_name": first(root, "recordTarget/patientRole/patient/name/given"),
        "patient_last_name": first(root, "recordTarget/patientRole/patient/name/family"),
        "patient_gender": first(root, "recordTarget/patientRole/patient/administrativeGenderCode/@code"),
        "patient_dob": complete_ts(first(root, "recordTarget/patientRole/patient/birthTime/@value")),
        "patient_street": first(root, "recordTarget/patientRole/addr/streetAddressLine"),
        "patient_city": first(root, "recordTarget/patientRole/addr/city"),
        "patient_state": first(root, "recordTarget/patientRole/addr/state"),
        "patient_zip": zip_code,
        "document_date": complete_ts(first(root, "effectiveTime/@value")),
        "author_org": first(root, "author/assignedAuthor/representedOrganization/name"),
    }


def sections(root):
    return nodes(root, "component/structuredBody/component/section")


LABS = {"30954-2", "11502-2", "33747-0"}


def _obs_row(sec, tag, o):
    rid, ext = first_id(o)
    return dict(section_code=first(sec, "code/@code"), section_title=first(sec, "title"),
                data_type=tag, obs_code=first(o, "code/@code"),
                obs_name=first(o, "code/@displayName"),
                obs_date=complete_ts(first(o, "effectiveTime/@value")),
                obs_value=first(o, "value/@value"), obs_unit=first(o, "value/@unit"),
                obs_status=first(o, "statusCode/@code"), obs_id=rid, obs_id_extension=ext)


def complete_facts(root, kind):
    """Rows of one complete-mode extractor for one document, with fact_position."""
    rows = []
    for sec in sections(root):
        code = first(sec, "code/@code")
        if kind in ("VITAL_SIGNS", "LAB_RESULTS"):
            if kind == "LAB_RESULTS" and code not in LABS:
                continue
            for o in nodes(sec, "entry/organizer/component/observation"):
                rows.append(_obs_row(sec, kind, o))
        elif kind == "MEDICATIONS":
            for sa in nodes(sec, "entry/substanceAdministration"):
                rid, ext = first_id(sa)
                timed = [e for e in sa.kids("effectiveTime") if e.kids("low")]
                rows.append(dict(
                    section_code=code, section_title=first(sec, "title"), data_type=kind,
                    obs_code=first(sa, "consumable/manufacturedProduct/manufacturedMaterial/code/@code"),
                    obs_name=first(sa, "consumable/manufacturedProduct/manufacturedMaterial/code/@displayName"),
                    obs_date=complete_ts(first(timed[0], "low/@value")) if timed else None,
                    obs_value=first(sa, "doseQuantity/@value"), obs_unit="dose",
                    obs_status=first(sa, "statusCode/@code"), obs_id=rid, obs_id_extension=ext))
        elif kind == "ALLERGIES":
            for act in nodes(sec, "entry/act"):
                rid, ext = first_id(act)
                for rel in nodes(act, "entryRelationship/observation"):
                    for pe in nodes(rel, "participant/participantRole/playingEntity"):
                        rows.append(dict(
                            section_code=code, section_title=first(sec, "title"), data_type=kind,
                            obs_code=first(pe, "code/@code"), obs_name=first(pe, "code/@displayName"),
                            obs_date=complete_ts(first(act, "effectiveTime/low/@value")),
                            obs_value=first(rel, "value/@displayName"), obs_unit="allergy",
                            obs_status=first(act, "statusCode/@code"), obs_id=rid,
                            obs_id_extension=ext))
        else:
            entries = sec.kids("entry")
            if kind == "DIRECT_PROCEDURE":
                chosen = entries if len(entries) == 1 else []
            elif kind == "MULTI_ENTRY_PROCEDURE":
                chosen = entries if len(entries) >= 2 else []
            else:
                chosen = entries if code == "47519-4" else []
            for e in chosen:
                procs = e.kids("procedure")
                if not procs:
                    continue
                p = procs[0]
                rid, ext = first_id(p)
                rows.append(dict(
                    section_code=code, section_title=first(sec, "title"), data_type=kind,
                    proc_code=first(p, "code/@code"), proc_name=first(p, "code/@displayName"),
                    proc_code_system=first(p, "code/@codeSystem"),
                    proc_date=complete_ts(first(p, "effectiveTime/@value")),
                    proc_status=first(p, "statusCode/@code"), proc_id=rid, proc_id_extension=ext,
                    proc_text_ref=first(p, "text/@reference") or first(p, "text/reference/@value"),
                    proc_class=clean(p.attrs.get("classCode")), proc_mood=clean(p.attrs.get("moodCode")),
                    proc_template_id=first(p, "templateId/@root")))
    for i, r in enumerate(rows):
        r["fact_position"] = i + 1
    return rows


def reference_observations(root):
    """Observation rows as the four reference branches select them (coded only)."""
    rows = []
    body = root.kids("component")
    if len(body) != 1:
        return rows
    sb = body[0].kids("structuredBody")
    if len(sb) != 1:
        return rows
    comps = sb[0].kids("component")
    if len(comps) < 2:
        return rows
    for comp in comps:
        secs = comp.kids("section")
        if len(secs) != 1:
            continue
        sec = secs[0]
        code = exact(sec, "code/@code")
        entries = sec.kids("entry")
        one = entries[0] if len(entries) == 1 else None
        if one is not None:
            orgs = one.kids("organizer")
            if len(orgs) == 1 and len(orgs[0].kids("component")) >= 2:
                for c in orgs[0].kids("component"):
                    obs = c.kids("observation")
                    if len(obs) != 1:
                        continue
                    o = obs[0]
                    base = dict(obs_code=exact(o, "code/@code"), obs_name=exact(o, "code/@displayName"),
                                obs_date=reference_ts(exact(o, "effectiveTime/@value")),
                                obs_value=exact(o, "value/@value"), obs_unit=exact(o, "value/@unit"),
                                obs_status=exact(o, "statusCode/@code"), obs_id=exact(o, "id/@root"))
                    rows.append(dict(base, data_type="VITAL_SIGNS", section_code=code))
                    if code in LABS:
                        rows.append(dict(base, data_type="LAB_RESULTS", section_code=code))
            sas = one.kids("substanceAdministration")
            if len(sas) == 1:
                sa = sas[0]
                m = "consumable/manufacturedProduct/manufacturedMaterial/code"
                rows.append(dict(data_type="MEDICATIONS", section_code=code,
                                 obs_code=exact(sa, m + "/@code"), obs_name=exact(sa, m + "/@displayName"),
                                 obs_date=reference_ts(exact(sa, "effectiveTime/low/@value")),
                                 obs_value=exact(sa, "doseQuantity/@value"), obs_unit="dose",
                                 obs_status=exact(sa, "statusCode/@code"), obs_id=exact(sa, "id/@root")))
            acts = one.kids("act")
            if len(acts) == 1:
                a = acts[0]
                pe = "entryRelationship/observation/participant/participantRole/playingEntity/code"
                rows.append(dict(data_type="ALLERGIES", section_code=code,
                                 obs_code=exact(a, pe + "/@code"), obs_name=exact(a, pe + "/@displayName"),
                                 obs_date=reference_ts(exact(a, "effectiveTime/low/@value")),
                                 obs_value=exact(a, "entryRelationship/observation/value/@displayName"),
                                 obs_unit="allergy", obs_status=exact(a, "statusCode/@code"),
                                 obs_id=exact(a, "id/@root")))
    return [r for r in rows if r["obs_code"] is not None]


def reference_procedures(root):
    rows = []
    body = root.kids("component")
    if len(body) != 1 or len(body[0].kids("structuredBody")) != 1:
        return rows
    comps = body[0].kids("structuredBody")[0].kids("component")
    if len(comps) < 2:
        return rows
    for comp in comps:
        secs = comp.kids("section")
        if len(secs) != 1:
            continue
        sec = secs[0]
        code = exact(sec, "code/@code")
        entries = sec.kids("entry")

        def row(p, tag):
            return dict(data_type=tag, section_code=code, proc_code=exact(p, "code/@code"),
                        proc_date=reference_ts(exact(p, "effectiveTime/@value")),
                        proc_id=exact(p, "id/@root"), proc_text_ref=exact(p, "text/@reference"),
                        proc_template_id=exact(p, "templateId/@root"))
        if len(entries) == 1:
            procs = entries[0].kids("procedure")
            if len(procs) == 1:
                rows.append(row(procs[0], "DIRECT_PROCEDURE"))
                if code == "47519-4":
                    rows.append(row(procs[0], "SURGICAL_PROCEDURE"))
        elif len(entries) >= 2:
            for e in entries:
                procs = e.kids("procedure")
                if len(procs) == 1:
                    rows.append(row(procs[0], "MULTI_ENTRY_PROCEDURE"))
    return [r for r in rows if r["proc_code"] is not None]
