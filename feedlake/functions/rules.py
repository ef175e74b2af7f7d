"""Rule predicates and field-cutting expressions, all built-in Spark Columns.

Each ``*_fails`` function returns a boolean Column that is true when the value
breaks the rule.  They never return NULL and never raise, also under ANSI mode,
so they are safe on any string column, not only on parsed feed fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.layout import FieldSpec

BOM = "\ufeff"
# Shape a date text must have before it is parsed: four, two and two ASCII
# digits, the year not 0000; the second form also admits year 0000.
DATE_SHAPE = "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"
DATE_SHAPE_ANY_YEAR = "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"
# One byte-order mark at the start, one carriage return at the very end.
LINE_FRAMING = "^\\x{FEFF}|\\r\\z"


def clean_line(value: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return.

    Few lines have either, and only those go through the regular expression.
    """
    framed = F.startswith(value, F.lit(BOM)) | F.endswith(value, F.lit("\r"))
    return F.make_valid_utf8(F.when(framed, F.regexp_replace(value, LINE_FRAMING, "")).otherwise(value))


def single_bytes(line: Column) -> Column:
    """The bytes of a line whose characters are one byte each, else NULL."""
    return F.when(F.length(line) == F.octet_length(line), line.cast("binary"))


def cut_field(line: Column, position: int, length: int, line_bytes: Column | None = None) -> Column:
    """Characters ``position`` .. ``position+length-1`` (1-based code points), spaces trimmed.

    Past the end of a short line the value is ''.  Only U+0020 is trimmed; tabs
    and no-break spaces stay.  Finding a character means walking through all before it,
    so a field is cut from ``line_bytes`` (``single_bytes``) if the line has them.
    """
    field = F.substring(line, position, length)
    if line_bytes is not None:
        field = F.coalesce(F.substring(line_bytes, position, length).cast("string"), field)
    return F.trim(field)


# Each predicate below refers to its input once.  The optimizer inlines parsed
# fields into every filter that is pushed below the parse, so a single
# reference keeps those inlined expressions linear in the number of fields.


def required_fails(c: Column) -> Column:
    return F.coalesce(c, F.lit("")) == ""


def parse_date(c: Column, allow_year_zero: bool = False) -> Column:
    """The day named by a yyyy-MM-dd text, else NULL; never raises.

    The shape is checked by a regular expression first, as a cast also takes texts
    such as 2020-1-5.
    """
    shape = DATE_SHAPE_ANY_YEAR if allow_year_zero else DATE_SHAPE
    return F.regexp_extract(c, shape, 0).try_cast("date")


def date_fails(c: Column, allow_year_zero: bool = False) -> Column:
    """True unless ``c`` is a real yyyy-MM-dd day; year 0000 only passes when allowed."""
    return parse_date(c, allow_year_zero).isNull()


def cast_date(c: Column, allow_year_zero: bool = False) -> Column:
    """The day named by ``c`` where it passes the date rule, else NULL."""
    return parse_date(c, allow_year_zero)


def list_fails(c: Column, values) -> Column:
    allowed = [v for v in values if v is not None]
    if not allowed:
        return c.isNotNull()
    return F.coalesce(~c.isin(allowed), F.lit(False))


def bounds_fails(c: Column, lo: int, hi: int) -> Column:
    # Outside [lo, hi] exactly when |2*len - (lo+hi)| > hi - lo.
    return F.coalesce(F.abs(F.length(c) * 2 - (lo + hi)) > (hi - lo), F.lit(False))


def regex_fails(c: Column, pattern: str) -> Column:
    return F.coalesce(~c.rlike(pattern), F.lit(False))


def rule_fails(spec: FieldSpec, c: Column, allow_year_zero: bool = False) -> Column | None:
    """The failure predicate of one field's rule, or None for optional fields."""
    if spec.rule == "required":
        return required_fails(c)
    if spec.rule == "date":
        return date_fails(c, allow_year_zero)
    if spec.rule == "list":
        return list_fails(c, spec.list_values)
    if spec.rule == "checkStringLengthBounds":
        return bounds_fails(c, spec.min_length, spec.max_length)
    if spec.rule == "regex":
        return regex_fails(c, spec.pattern)
    return None


def rule_key(spec: FieldSpec, allow_year_zero: bool = False) -> tuple:
    """Hashable identity of a rule, so equal rules of different layouts share one branch."""
    return (spec.rule, spec.list_values, spec.min_length, spec.max_length, spec.pattern, allow_year_zero)


def value_shape(c: Column) -> Column:
    """Replace ASCII digits with 9 and Unicode letters with A; keep other characters."""
    return F.regexp_replace(F.regexp_replace(c, "[0-9]", "9"), "\\p{L}", "A")
