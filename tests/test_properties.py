"""Properties of parsing and the shape of the validation plan."""

import io
import json
from contextlib import redirect_stdout

from hypothesis import given, settings
from hypothesis import strategies as st

from feedlake.operators.layouts import LayoutCatalog
from feedlake.operators.validate import FeedValidator

# A made-up layout of three fields with gaps between them.
WIDTHS = {"a": (1, 6), "b": (8, 3), "c": (12, 10)}
LAYOUT = json.dumps(
    {
        "memberFileLayout": [
            {
                "fields": [
                    {"fieldName": n, "position": p, "length": w, "validationType": "optional", "reactionCode": n, "reactionType": "Ignore"}
                    for n, (p, w) in WIDTHS.items()
                ]
            }
        ]
    }
)

# Field values: any text without line breaks, including spaces, multi-byte
# letters and tabs; rendering cuts them to the field's width.
value = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\n\r\x85\u2028\u2029"), max_size=10)


def render(values: dict) -> str:
    line = [" "] * 21
    for n, (p, w) in WIDTHS.items():
        v = values[n][:w]
        line[p - 1 : p - 1 + len(v)] = list(v)
    return "".join(line)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.fixed_dictionaries({n: value for n in WIDTHS}), min_size=1, max_size=20), st.integers(0, 5))
def test_render_then_parse_returns_trimmed_values(spark, rows, pad):
    catalog = LayoutCatalog.load(spark.createDataFrame([(1, LAYOUT)], "layout_id bigint, layout_json string"))
    v = FeedValidator(catalog, fields=list(WIDTHS))
    # Padding a line with spaces never changes a value.
    lines = [(1, i, render(r) + " " * pad, 1) for i, r in enumerate(rows)]
    df = spark.createDataFrame(lines, "delivery_id bigint, line_no int, value string, layout_id bigint")
    got = {r.line_no: tuple(r[n] for n in WIDTHS) for r in v.parse(df).collect()}
    for i, r in enumerate(rows):
        want = tuple(r[n][: WIDTHS[n][1]].strip(" ") for n in WIDTHS)
        assert got[i] == want


def test_validation_is_one_map_stage_without_python(spark, data_dir):
    from feedlake.plans.feed import FeedJob

    job = FeedJob.read(spark, f"{data_dir}/sf0.001")
    buf = io.StringIO()
    with redirect_stdout(buf):
        job.validator.bronze(job.tables.lines.join(job.usable.select("delivery_id", "layout_id"), "delivery_id")).explain("formatted")
    plan = buf.getvalue()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # Lines never shuffle: the manifest side is broadcast, the only exchanges
    # de-duplicate the manifest before it is broadcast.
    assert "BroadcastHashJoin" in plan
    assert plan.count("Exchange") - plan.count("BroadcastExchange") <= 2
