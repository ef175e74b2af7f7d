"""Layout document checks and parsing (plain Python, made-up layouts)."""

import json

from feedlake.layout import check_layout, parse_layout


def field(name, pos, length, rule, values=None, code="C", reaction="Reject Record"):
    f = {"fieldName": name, "position": pos, "length": length, "validationType": rule, "reactionCode": code, "reactionType": reaction}
    if values is not None:
        f["validationValues"] = values
    return f


def doc(*fields, extra=None):
    d = {"clientName": "ACME", "memberFileLayout": [{"recordType": "R1", "fields": list(fields)}]}
    if extra:
        d["memberFileLayout"].append(extra)
    return json.dumps(d)


def test_valid_layout_has_no_problems():
    text = doc(field("a", 1, 3, "Required"), field("b", 4, 2, "LIST", [1, "X"]), field("c", 6, 10, "REGEX", "^[0-9]+$"))
    assert check_layout(text) == ([], ["^[0-9]+$"])


def test_each_problem_is_named_once_and_sorted():
    text = doc(
        field("a", 0, 3, "required"),
        field("a", 4, 2, "checkLength"),
        field("c", 6, 2, "checkStringLengthBounds", {"min": 2}),
        field("d", 8, 1, "list", "not-a-list"),
        {"fieldName": "e", "position": 9, "length": 1, "validationType": "optional"},
    )
    problems, _ = check_layout(text)
    assert problems == sorted({"bad_position", "duplicate_field_name", "unknown_rule", "missing_bound", "bad_list", "missing_attribute"})


def test_bad_json_and_wrong_shape():
    assert check_layout("{not json")[0] == ["bad_json"]
    assert check_layout(json.dumps({"memberFileLayout": []}))[0] == ["bad_json"]
    assert check_layout(json.dumps([1, 2]))[0] == ["bad_json"]


def test_bounds_need_min_not_above_max():
    assert check_layout(doc(field("a", 1, 3, "checkStringLengthBounds", {"min": 5, "max": 4})))[0] == ["missing_bound"]
    assert check_layout(doc(field("a", 1, 3, "checkStringLengthBounds", {"min": 5, "max": 5})))[0] == []


def test_parse_keeps_list_numbers_as_json_text_and_order():
    text = doc(field("z", 5, 1, "list", "LIST"), field("y", 1, 4, "optional", reaction="Ignore"), extra={"recordType": "T9", "fields": []})
    text = text.replace('"LIST"', '[1, 2, "X", 1.50]')
    lay = parse_layout(7, text)
    assert lay.field_names == ("z", "y")
    assert lay.field("z").list_values == ("1", "2", "X", "1.50")
    assert lay.record_length == 5
    assert lay.record_type == "R1"
    # The last listed field is optional, so the coded policy never rejects.
    assert not lay.compat_rejects
