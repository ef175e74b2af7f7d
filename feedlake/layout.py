"""Layout documents: checking and parsing.

A layout is a JSON document that cuts a fixed-width line into named fields and
gives each field one data-quality rule and a reaction.  Layouts are small
configuration documents (a handful per sender), so they are checked with plain
Python one document at a time.  The checks run inside Spark tasks
(``operators.layouts``); the driver only ever holds the parsed, valid layouts
it needs to compile Spark expressions.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

# Canonical rule names; layouts may write them in any letter case.
RULES = ("required", "date", "list", "checkStringLengthBounds", "regex", "optional")
_RULE_BY_LOWER = {r.lower(): r for r in RULES}

# Attributes every field entry must carry.
FIELD_ATTRIBUTES = ("fieldName", "position", "length", "validationType", "reactionCode", "reactionType")

# The only reaction that rejects a record; compared exactly.
REJECT_REACTION = "Reject Record"

# The sixteen fields of a member record, in the standard layout's position order.
MEMBER_FIELDS = (
    "memberId",
    "groupId",
    "familyId",
    "firstName",
    "lastName",
    "relationship",
    "sexCode",
    "dateOfBirth",
    "socialSecurityNumber",
    "address1",
    "country",
    "familyType",
    "phoneNumber",
    "effectiveDate",
    "terminationDate",
    "plan",
)

# Member fields that hold yyyy-MM-dd dates and are typed from silver on.
DATE_FIELDS = ("dateOfBirth", "effectiveDate", "terminationDate")

# Problem names reported by layout checks.
PROBLEMS = (
    "bad_json",
    "missing_attribute",
    "duplicate_field_name",
    "bad_position",
    "unknown_rule",
    "bad_list",
    "missing_bound",
    "bad_regex",
)


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def canonical_rule(name) -> str | None:
    """Return the canonical rule name for ``name`` (any case), or None."""
    if not isinstance(name, str):
        return None
    return _RULE_BY_LOWER.get(name.lower())


def _json_text(v) -> str | None:
    """Text of a scalar list element as it compares against field values."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def _member_fields(doc):
    """Field entries of the first record type, or None when the shape is wrong."""
    if not isinstance(doc, dict):
        return None
    rts = doc.get("memberFileLayout")
    if not isinstance(rts, list) or not rts or not isinstance(rts[0], dict):
        return None
    fields = rts[0].get("fields")
    if not isinstance(fields, list) or not all(isinstance(f, dict) for f in fields):
        return None
    return fields


def _load(text):
    try:
        # Numbers are kept as their JSON text so list values compare as written.
        raw = json.loads(text, parse_int=str, parse_float=str)
        doc = json.loads(text)
    except (TypeError, ValueError):
        return None, None
    return doc, raw


def check_layout(text: str | None) -> tuple[list[str], list[str]]:
    """Check one layout document.

    Returns the problems found (sorted, each named once) and the regex patterns
    of its regex rules.  Whether a pattern compiles is decided by the JVM's regex
    engine, which is the one that later evaluates it, so ``bad_regex`` is only
    reported here for values that are not strings.
    """
    doc, _ = _load(text) if text is not None else (None, None)
    fields = _member_fields(doc)
    if fields is None:
        return ["bad_json"], []
    problems: set[str] = set()
    patterns: list[str] = []
    names: set[str] = set()
    for f in fields:
        if any(a not in f for a in FIELD_ATTRIBUTES):
            problems.add("missing_attribute")
        name = f.get("fieldName")
        if name is not None:
            if name in names:
                problems.add("duplicate_field_name")
            names.add(name)
        for key in ("position", "length"):
            if key in f and not (_is_int(f[key]) and f[key] >= 1):
                problems.add("bad_position")
        if "validationType" not in f:
            continue
        rule = canonical_rule(f["validationType"])
        if rule is None:
            problems.add("unknown_rule")
            continue
        values = f.get("validationValues")
        if rule == "list" and not isinstance(values, list):
            problems.add("bad_list")
        elif rule == "checkStringLengthBounds":
            lo = values.get("min") if isinstance(values, dict) else None
            hi = values.get("max") if isinstance(values, dict) else None
            if not (_is_int(lo) and _is_int(hi) and lo <= hi):
                problems.add("missing_bound")
        elif rule == "regex":
            if isinstance(values, str):
                patterns.append(values)
            else:
                problems.add("bad_regex")
    return sorted(problems), patterns


@dataclass(frozen=True)
class FieldSpec:
    """One field of a layout with its rule and reaction."""

    order: int
    name: str
    position: int
    length: int
    rule: str
    list_values: tuple | None
    min_length: int | None
    max_length: int | None
    pattern: str | None
    reaction_code: str
    reaction_type: str

    @property
    def rejects(self) -> bool:
        """True when a failure of this field's rule rejects the record."""
        return self.reaction_type == REJECT_REACTION and self.rule != "optional"

    @property
    def checked(self) -> bool:
        return self.rule != "optional"


@dataclass(frozen=True)
class Layout:
    """A valid layout: the first record type of a layout document."""

    layout_id: int
    client_name: str | None
    record_type: str | None
    fields: tuple[FieldSpec, ...] = field(default_factory=tuple)

    @property
    def record_length(self) -> int:
        return max((f.position + f.length - 1 for f in self.fields), default=0)

    @property
    def field_names(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.fields)

    def field(self, name: str) -> FieldSpec | None:
        for f in self.fields:
            if f.name == name:
                return f
        return None

    @property
    def compat_rejects(self) -> bool:
        """Verdict of the coded policy: only the last listed field decides."""
        return bool(self.fields) and self.fields[-1].rejects


def parse_layout(layout_id: int, text: str) -> Layout:
    """Parse a layout document that passed ``check_layout``."""
    doc, raw = _load(text)
    fields = _member_fields(doc)
    raw_fields = _member_fields(raw)
    if fields is None:
        raise ValueError(f"layout {layout_id}: not a layout document")
    rts = doc["memberFileLayout"]
    specs = []
    for i, (f, rf) in enumerate(zip(fields, raw_fields), start=1):
        rule = canonical_rule(f["validationType"])
        if rule is None:
            raise ValueError(f"layout {layout_id}: unknown rule {f['validationType']!r}")
        values = f.get("validationValues")
        list_values = lo = hi = pattern = None
        if rule == "list":
            list_values = tuple(_json_text(v) if not isinstance(v, str) else v for v in rf["validationValues"])
        elif rule == "checkStringLengthBounds":
            lo, hi = int(values["min"]), int(values["max"])
        elif rule == "regex":
            pattern = values
        specs.append(
            FieldSpec(
                order=i,
                name=f["fieldName"],
                position=int(f["position"]),
                length=int(f["length"]),
                rule=rule,
                list_values=list_values,
                min_length=lo,
                max_length=hi,
                pattern=pattern,
                reaction_code=f["reactionCode"],
                reaction_type=f["reactionType"],
            )
        )
    names = [s.name for s in specs]
    if len(set(names)) != len(names):
        raise ValueError(f"layout {layout_id}: repeated field name")
    return Layout(
        layout_id=layout_id,
        client_name=doc.get("clientName"),
        record_type=rts[0].get("recordType"),
        fields=tuple(specs),
    )


def layout_field_rows(layout_id: int, text: str) -> list[dict]:
    """One dict per field of a parsed layout, as ``layout_fields`` returns them."""
    lay = parse_layout(layout_id, text)
    return [
        {
            "layout_id": layout_id,
            "field_order": f.order,
            "field": f.name,
            "position": f.position,
            "length": f.length,
            "rule": f.rule,
            "list_values": list(f.list_values) if f.list_values is not None else None,
            "min_length": f.min_length,
            "max_length": f.max_length,
            "pattern": f.pattern,
            "reaction_code": f.reaction_code,
            "reaction_type": f.reaction_type,
            "rejects": f.rejects,
        }
        for f in lay.fields
    ]
