"""Rule predicates and line cutting on hand-made values."""

import pytest
from pyspark.sql import functions as F

from feedlake.functions import rules


def evaluate(spark, values, expr_fn):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return [r[0] for r in df.select(expr_fn(F.col("c"))).collect()]


def test_date_rule(spark):
    good = ["2020-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    bad = ["2021-02-29", "2020-13-01", "2020-1-5", "2020/01/05", "19800412", "", None, "0000-12-31", "２０２０-01-01"]
    assert evaluate(spark, good, rules.date_fails) == [False] * 4
    assert evaluate(spark, bad, rules.date_fails) == [True] * len(bad)
    assert evaluate(spark, ["0000-12-31"], lambda c: rules.date_fails(c, allow_year_zero=True)) == [False]


def test_date_rule_never_raises_under_exception_parser_policy(spark):
    spark.conf.set("spark.sql.legacy.timeParserPolicy", "EXCEPTION")
    try:
        assert evaluate(spark, ["2020-1-5", "04/12/1980", "2020-02-30"], rules.date_fails) == [True, True, True]
    finally:
        spark.conf.unset("spark.sql.legacy.timeParserPolicy")


def test_cast_date(spark):
    import datetime as dt

    out = evaluate(spark, ["2020-02-29", "0000-12-31", "2024-1-5", "1978-02-30", ""], rules.cast_date)
    assert out == [dt.date(2020, 2, 29), None, None, None, None]


def test_list_rule_is_exact_and_null_passes(spark):
    fails = evaluate(spark, ["M", "m", "F ", "X", None], lambda c: rules.list_fails(c, ("M", "F")))
    assert fails == [False, True, True, True, False]
    assert evaluate(spark, ["a", None], lambda c: rules.list_fails(c, ())) == [True, False]


def test_length_bounds_inclusive(spark):
    vals = ["abcd", "abcde", "abcdefghijkl", "abcdefghijklm", "ñññññ", None]
    assert evaluate(spark, vals, lambda c: rules.bounds_fails(c, 5, 12)) == [True, False, False, True, False, False]


def test_regex_matches_anywhere_unless_anchored(spark):
    assert evaluate(spark, ["ab12", "x5551234567", None], lambda c: rules.regex_fails(c, "[0-9]")) == [False, False, False]
    assert evaluate(spark, ["ab12", "x5551234567"], lambda c: rules.regex_fails(c, "^[0-9]{10}$")) == [True, True]


def test_required(spark):
    assert evaluate(spark, ["", None, " x", "\t"], rules.required_fails) == [True, True, False, False]


def test_clean_line_drops_one_bom_and_one_cr(spark):
    vals = ["﻿abc\r", "abc\r\r", "\r", "a\rb", "﻿﻿x"]
    assert evaluate(spark, vals, rules.clean_line) == ["abc", "abc\r", "", "a\rb", "﻿x"]


def test_cut_field_short_line_multibyte_and_tabs(spark):
    line = "Núñez  \tX"
    assert evaluate(spark, [line], lambda c: rules.cut_field(c, 1, 5)) == ["Núñez"]
    assert evaluate(spark, [line], lambda c: rules.cut_field(c, 6, 3)) == ["\t"]
    assert evaluate(spark, [line], lambda c: rules.cut_field(c, 9, 5)) == ["X"]
    assert evaluate(spark, [line], lambda c: rules.cut_field(c, 20, 5)) == [""]
    assert evaluate(spark, ["  a "], lambda c: rules.cut_field(c, 1, 4)) == [" a"]


@pytest.mark.parametrize("value,shape", [("04/12/1980", "99/99/9999"), ("555ABC1234", "999AAA9999"), ("", ""), ("Ñ-1 é", "A-9 A")])
def test_value_shape(spark, value, shape):
    assert evaluate(spark, [value], rules.value_shape) == [shape]


def test_fields_of_single_byte_lines_are_cut_from_their_bytes(spark):
    line = " ab  cd"
    for position, length in ((1, 3), (4, 9), (7, 1), (8, 2), (20, 5)):
        plain, cut = (evaluate(spark, [line, "é" + line, None], lambda c: rules.cut_field(c, position, length, b(c))) for b in (lambda c: None, rules.single_bytes))
        assert cut == plain
    # A value that is only in the bytes shows which of both a field came from.
    assert evaluate(spark, [line, "é" + line], lambda c: rules.cut_field(F.lit("other"), 1, 3, rules.single_bytes(c))) == ["ab", "oth"]
