"""Enrollment corrections, outbound files and de-identified extracts.  All members are made up for these tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from feedlake.layout import MEMBER_FIELDS, FieldSpec, Layout
from feedlake.operators import deidentify, enrollment, layout_impact
from feedlake.operators.layouts import newest_layout
from feedlake.operators.members import STATE_COLUMNS, latest_member_state
from feedlake.operators.validate import FeedValidator
from feedlake.plans import queries as q
from feedlake.plans.feed import FeedJob
from feedlake.session import new_run_folder
from feedlake.sinks.fixed_width import write_outbound_files
from feedlake.sources.text import scan_text

from .helpers import assert_same_rows, spark_rows

DAY = dt.timedelta(days=1)
FIRST = dt.date(2024, 1, 1)


def test_uncovered_days_of_dependents(spark):
    rng = random.Random(4)
    day = lambda: rng.choice([None, FIRST + rng.randrange(40) * DAY, FIRST + rng.randrange(40) * DAY, FIRST + rng.randrange(40) * DAY])
    rows = [(rng.choice("AB"), str(i), rng.choice(["", "f1", "f2", "f3", "f4", "f5"]), rng.choice(["1", "1", "2", "X", "x", ""]), day(), day()) for i in range(300)]
    last = dt.date(9999, 12, 31)
    rows += [("C", "s", "f", "1", FIRST, last), ("C", "d", "f", "2", FIRST - DAY, last), ("D", "s", "f", "1", FIRST, FIRST), ("D", "d", "f", "X", FIRST, last)]
    state = spark.createDataFrame(rows, "client_name string, memberId string, familyId string, relationship string, effectiveDate date, terminationDate date")
    found = {}
    for r in enrollment.dependents_without_subscriber(state).collect():
        found.setdefault((r.client_name, r.memberId), []).append((r.uncovered_from, r.uncovered_to, r.subscribers))
    assert found.pop(("C", "d")) == [(FIRST - DAY, FIRST - DAY, 1)]
    assert found.pop(("D", "d")) == [(FIRST + DAY, last, 1)]

    days = lambda a, b: {a + i * DAY for i in range((b - a).days + 1)} if a and b else set()
    for client, member, family, kind, start, end in rows[:-4]:
        if kind not in ("2", "X"):
            continue
        heads = [r for r in rows if r[0] == client and r[2] == family and r[3] == "1" and family]
        open_days = days(start, end) - set().union(*(days(*r[4:]) for r in heads))
        got = sorted(found.pop((client, member), []))
        assert set().union(*(days(a, b) for a, b, _ in got)) == open_days and all(n == len(heads) for *_, n in got)
        assert all(b + DAY < c for (_, b, _), (c, _, _) in zip(got, got[1:]))
    assert not found


def test_month_end_corrections_add_up(spark, data_dir):
    found = q.retroactive_enrollment_adjustments(spark, f"{data_dir}/sf0.001")
    assert found.where("billed_members + added - removed != restated_members or billed_members + restated_members = 0").count() == 0


def test_outbound_files_come_back(spark, data_dir):
    job = FeedJob.read(spark, f"{data_dir}/odd")
    state = latest_member_state(q._records(job))
    layout = newest_layout(job.tables.layouts, job.catalog, "STANDARD")
    path = new_run_folder(spark, "outbound-test")
    odd = state.limit(1).withColumns({"memberId": F.lit("long"), "plan": F.lit("p" * 500), "address1": F.lit("two\nlines")})
    out = write_outbound_files(state.unionByName(odd), layout, path)
    assert [tuple(r.fields) for r in out.set_aside.where("memberId = 'long'").collect()] == [tuple(f.name for f in layout.fields if f.name in ("plan", "address1"))]
    assert out.lines.count() + out.set_aside.count() == state.count() + 1

    lines = out.lines.select(F.lit(1).cast("long").alias("delivery_id"), F.lit(1).alias("line_no"), F.lit(layout.layout_id).alias("layout_id"), "client_name", "value")
    validator = FeedValidator(job.catalog)
    cut = validator.cast_dates(validator.parse(lines, keep=("client_name",)))
    written = state.join(out.set_aside.select("client_name", "memberId"), ["client_name", "memberId"], "left_anti")
    columns = ["client_name", *MEMBER_FIELDS]
    assert_same_rows(spark_rows(cut, columns), spark_rows(written, columns))
    files = scan_text(spark, f"{path}/files")
    assert_same_rows(spark_rows(files, ["client_name", "value"]), spark_rows(out.lines, ["client_name", "value"]))
    assert out.lines.where(F.length("value") != layout.record_length).count() == 0


def field(name, position, length, rule="optional", reaction="Ignore", pattern=None):
    return FieldSpec(1, name, position, length, rule, None, None, None, pattern, "c", reaction)


def test_lines_need_fields_side_by_side(spark):
    state = spark.createDataFrame([("a", "m")], "client_name string, memberId string")
    with pytest.raises(ValueError, match="overlaps"):
        write_outbound_files(state, Layout(3, None, None, (field("memberId", 1, 4), field("plan", 4, 2))), "unused")
    with pytest.raises(ValueError, match="no valid layout"):
        job = spark.createDataFrame([(1, "a", 1)], "layout_id long, client_name string, layout_version int")
        newest_layout(job, type("Catalog", (), {"valid": {}}), "a")


def test_layouts_that_cut_alike():
    layouts = {
        1: Layout(1, None, None, (field("a", 1, 2), field("b", 3, 2))),
        2: Layout(2, None, None, (field("b", 3, 2), field("a", 1, 2, "required", "Reject Record"))),
        3: Layout(3, None, None, (field("a", 1, 2), field("b", 3, 3))),
    }
    assert layout_impact.candidates(layouts) == {1: [2], 2: [1]}


def test_tokens_and_rare_traits(spark):
    rows = [("A|B", "C", "1"), ("A", "B|C", "1"), ("é", "1", "1"), ("X", "1", None), ("X", "2", None), ("X", "3", "2")]
    state = spark.createDataFrame([(c, m, dt.date(1979, 1, 1) if k else None, k) for c, m, k in rows], "client_name string, memberId string, dateOfBirth date, sexCode string")
    state = state.select(*(F.col(c) if c in state.columns else F.lit("same").alias(c) for c in STATE_COLUMNS))
    found = deidentify.deidentified_extract(state, b"made up", k=2).collect()
    assert {r.member_token for r in found} == {deidentify.member_token(b"made up", c, m) for c, m, _ in rows[:5]}
    assert sorted((r.birth_decade or 0, r.sexCode or "") for r in found) == [(0, "")] * 2 + [(1970, "1")] * 3
    assert len({r.member_token for r in found} | {r.member_token for r in deidentify.deidentified_extract(state, b"other", k=1).collect()}) == 11


def test_newest_records_are_found_once_for_dependents(spark):
    state = spark.range(9).select(F.lit("A").alias("client_name"), F.col("id").cast("string").alias("memberId"), F.lit("f").alias("familyId"), F.lit("2").alias("relationship"), F.lit(FIRST).alias("effectiveDate"), F.lit(FIRST).alias("terminationDate"))
    found = enrollment.dependents_without_subscriber(state)
    assert found.count() == 9 and "Range (" not in found._jdf.queryExecution().optimizedPlan().toString()
