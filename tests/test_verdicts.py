"""Verdicts of both policies on a made-up layout and made-up lines."""

import json

import pytest

from feedlake.functions import rules
from feedlake.operators.layouts import LayoutCatalog, layout_validation
from feedlake.operators.validate import FeedValidator
from feedlake.plans import queries
from feedlake.plans.feed import FeedJob

# A made-up three-field layout: listed out of position order, with a
# report-only list rule, a shared code, and an optional last field.
FIELDS = [
    {"fieldName": "groupId", "position": 3, "length": 2, "validationType": "required", "reactionCode": "MISSING", "reactionType": "Reject Record"},
    {"fieldName": "memberId", "position": 1, "length": 2, "validationType": "Required", "reactionCode": "MISSING", "reactionType": "Reject Record"},
    {"fieldName": "relationship", "position": 5, "length": 1, "validationType": "list", "validationValues": [1, 2, "X"], "reactionCode": "REL", "reactionType": "reportAndLoad"},
    {"fieldName": "familyType", "position": 6, "length": 1, "validationType": "optional", "reactionCode": " ", "reactionType": "Reject Record"},
]
ENDS_REJECTING = FIELDS[:3] + [dict(FIELDS[2], fieldName="sexCode", position=7, validationValues=["M", "F"], reactionCode="SEX", reactionType="Reject Record")]


def catalog(spark, fields):
    text = json.dumps({"clientName": "ACME", "memberFileLayout": [{"recordType": "R", "fields": fields}]})
    layouts = spark.createDataFrame([(1, text)], "layout_id bigint, layout_json string")
    return LayoutCatalog.load(layouts)


def judge(spark, fields, lines, policy):
    v = FeedValidator(catalog(spark, fields), policy, fields=[f["fieldName"] for f in fields])
    df = spark.createDataFrame([(1, i + 1, s, 1) for i, s in enumerate(lines)], "delivery_id bigint, line_no int, value string, layout_id bigint")
    rows = v.bronze(df).orderBy("line_no").collect()
    return [(r.validation_status, r.reaction_type, [x.field for x in r.violations]) for r in rows]


def test_documented_policy(spark):
    lines = ["AABB1 ", "AABB9 ", "  BB1 ", "      ", "AA  9"]
    assert judge(spark, FIELDS, lines, "documented") == [
        ("", "Load", []),
        ("REL", "Report", ["relationship"]),
        ("MISSING", "Reject", ["memberId"]),
        # Status is the last failing field in list order: relationship comes after memberId.
        ("REL", "Reject", ["groupId", "memberId", "relationship"]),
        ("REL", "Reject", ["groupId", "relationship"]),
    ]


def test_compat_policy_uses_last_listed_field(spark):
    lines = ["AABB9 ", "  BB1 "]
    # The layout ends in an optional field: the coded policy rejects nothing.
    assert [r[1] for r in judge(spark, FIELDS, lines, "compat")] == ["Report", "Report"]
    # Ending in a rejecting field, even a report-only failure rejects.
    assert [r[1] for r in judge(spark, ENDS_REJECTING, ["AABB9 M", "AABB1 M"], "compat")] == ["Reject", "Load"]
    assert [r[1] for r in judge(spark, ENDS_REJECTING, ["AABB9 M"], "documented")] == ["Report"]


def test_verdict_does_not_depend_on_field_order(spark):
    lines = ["AABB1 ", "AABB9 ", "  BB1 ", "      ", "AA  9"]
    a = [r[1] for r in judge(spark, FIELDS, lines, "documented")]
    b = [r[1] for r in judge(spark, list(reversed(FIELDS)), lines, "documented")]
    assert a == b


def test_empty_code_still_rejects_under_documented_only(spark):
    fields = [dict(FIELDS[1], reactionCode="")]
    assert judge(spark, fields, ["  "], "documented") == [("", "Reject", ["memberId"])]
    assert judge(spark, fields, ["  "], "compat")[0][1] == "Load"


def test_invalid_layouts_are_reported(spark):
    bad = json.dumps({"memberFileLayout": [{"fields": [FIELDS[0], FIELDS[0]]}]})
    regex = json.dumps({"memberFileLayout": [{"fields": [dict(FIELDS[0], validationType="regex", validationValues="([0-9")]}]})
    df = spark.createDataFrame([(1, bad), (2, regex), (3, "nope")], "layout_id bigint, layout_json string")
    got = {r.layout_id: (r.is_valid, list(r.problems)) for r in layout_validation(df).collect()}
    assert got == {1: (False, ["duplicate_field_name"]), 2: (False, ["bad_regex"]), 3: (False, ["bad_json"])}


def test_no_valid_layout_is_an_error(spark):
    df = spark.createDataFrame([(1, "nope")], "layout_id bigint, layout_json string")
    with pytest.raises(ValueError):
        FeedValidator(LayoutCatalog.load(df))


def test_a_filter_on_the_verdict_does_not_cut_lines_again(spark, data_dir):
    rows = (FeedJob.read(spark, f"{data_dir}/sf0.001").gold, queries.policy_verdict_diff(spark, f"{data_dir}/sf0.001"))
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in rows]
    assert [plan.count("regexp_replace") for plan in plans] == [1, 1]


def test_a_stream_builds_its_expressions_once(spark, monkeypatch):
    """Later batches are judged with the expressions of the first, and to the same verdicts."""
    v = FeedValidator(catalog(spark, FIELDS), fields=[f["fieldName"] for f in FIELDS])
    batch = lambda *lines: spark.createDataFrame([(1, i, s, 1) for i, s in enumerate(lines)], "delivery_id bigint, line_no int, value string, layout_id bigint")
    first = v.bronze(batch("AABB1 ", "AABB9 ")).collect()
    built = []
    for name in ("cut_field", "rule_fails"):
        monkeypatch.setattr(rules, name, lambda *args, name=name: built.append(name))
    monkeypatch.setattr(v, "violations", lambda: built.append("violations"))
    later = v.bronze(batch("AABB1 ", "AABB9 ", "  BB1 ")).orderBy("line_no").collect()
    assert not built and later[:2] == sorted(first, key=lambda r: r.line_no)
    assert (later[2].validation_status, later[2].reaction_type) == ("MISSING", "Reject")
