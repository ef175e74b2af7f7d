"""Parse and validate feed lines with per-layout built-in expressions.

Every usable line carries its delivery's ``layout_id``.  For each output column
the compiler groups layouts that agree on the expression (same position and
width, same rule and arguments, ...) and emits one ``CASE layout_id`` branch per
group, so the whole of parsing, the rules and both verdicts is map-only and
made of built-in expressions: no shuffle, no UDF.

Two verdict policies are supported:

``documented``
    Each failing rule's own reaction decides: any failing ``Reject Record``
    rule rejects, any other failure reports.  Dates need years 0001-9999.
``compat``
    The status is the last failing field's code, and the layout's last listed
    field alone decides reject or report for every failure, as older loads of
    these feeds did.  Dates of year 0000 pass.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions import rules
from feedlake.layout import DATE_FIELDS, MEMBER_FIELDS, Layout
from feedlake.operators.layouts import LayoutCatalog

POLICIES = ("documented", "compat")

VIOLATION_TYPE = T.StructType(
    [
        T.StructField("field", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("reaction_code", T.StringType()),
        T.StructField("reaction", T.StringType()),
    ]
)
VIOLATIONS_TYPE = T.ArrayType(VIOLATION_TYPE)

KEYS = ("delivery_id", "line_no")
CONTROL_COLUMNS = ("validation_status", "reaction_type", "violations")
LINE, LINE_BYTES, FIELDS = "_line", "_line_bytes", "_fields"
# Columns that stand beside a line's fields at some step.
OWN_COLUMNS = (*KEYS, *CONTROL_COLUMNS, "layout_id", "value", "client_name", "file_name", "business_date", "received_at", "effective_date")


def field_columns(names) -> dict[str, str]:
    """A column name for each field name: the same, unless it can't be used.

    Fields may be named like a column of the library's own, like another field but
    for the case of letters, or with signs that column names can't have.  Those get
    ``field_`` before their letters and digits, and a number where that is taken too.
    """
    columns, taken = {}, {c.lower() for c in OWN_COLUMNS}
    for name in names:
        column, n = name, 1
        if not re.fullmatch("[A-Za-z][A-Za-z0-9_]*", name) or name.lower() in taken:
            column = base = "field_" + re.sub("[^A-Za-z0-9]", "_", name)
            while column.lower() in taken:
                n += 1
                column = f"{base}_{n}"
        taken.add(column.lower())
        columns[name] = column
    return columns


def by_layout(branches: dict[int, tuple], default: Column | None = None) -> Column:
    """``CASE layout_id`` over layouts, one branch per distinct expression.

    ``branches`` maps layout id to ``(key, column)``; layouts with equal keys
    share a branch.  When every layout agrees the CASE disappears.
    """
    groups: dict = defaultdict(list)
    exprs: dict = {}
    for lid, (key, col) in branches.items():
        groups[key].append(lid)
        exprs[key] = col
    if not groups:
        return default if default is not None else F.lit(None)
    if len(groups) == 1 and default is None:
        return next(iter(exprs.values()))
    out = None
    lid_col = F.col("layout_id")
    for key, ids in groups.items():
        cond = lid_col == ids[0] if len(ids) == 1 else lid_col.isin(sorted(ids))
        out = F.when(cond, exprs[key]) if out is None else out.when(cond, exprs[key])
    return out.otherwise(default) if default is not None else out


class FeedValidator:
    """Compiles a layout catalog into parse, rule and verdict expressions.

    Those of whole lines are built once, which takes seconds, and not again for each
    batch of a stream.
    """

    def __init__(self, catalog: LayoutCatalog, policy: str = "documented", fields=MEMBER_FIELDS, flag_prefix: str = "_fails_"):
        if policy not in POLICIES:
            raise ValueError(f"policy must be one of {POLICIES}")
        if not catalog.valid:
            raise ValueError("no valid layout to compile")
        self.catalog = catalog
        self.policy = policy
        self.allow_year_zero = policy == "compat"
        self.fields = tuple(fields)
        extra = []
        for lay in catalog.valid.values():
            extra += [n for n in lay.field_names if n not in self.fields and n not in extra]
        self.all_fields = self.fields + tuple(extra)
        self.columns = field_columns(self.all_fields)
        self.flag_prefix = flag_prefix

    def flag_name(self, name: str) -> str:
        return f"{self.flag_prefix}{self.columns[name]}"

    @property
    def layouts(self) -> dict[int, Layout]:
        return self.catalog.valid

    # ---- parsing -------------------------------------------------------
    @cached_property
    def _cuts(self) -> list[Column]:
        """Each field, cut from a clean line."""
        cols = []
        for name in self.all_fields:
            branches = {}
            for lid, lay in self.layouts.items():
                spec = lay.field(name)
                if spec is not None:
                    branches[lid] = ((spec.position, spec.length), rules.cut_field(F.col(LINE), spec.position, spec.length, F.col(LINE_BYTES)))
            missing = any(lay.field(name) is None for lay in self.layouts.values())
            cols.append(by_layout(branches, F.lit("") if missing else None).alias(self.columns[name]))
        return cols

    def parse(self, lines: DataFrame, keep=()) -> DataFrame:
        """Cut each line into fields: ``delivery_id``, ``line_no``, ``layout_id``, ``keep`` and the fields."""
        keep = tuple(keep)
        base = lines.select(*KEYS, "layout_id", *keep, rules.clean_line(F.col("value")).alias(LINE))
        base = base.withColumn(LINE_BYTES, rules.single_bytes(F.col(LINE)))
        # The optimizer moves no filter below a generated row, so a filter on a verdict reads
        # the fields instead of cutting the line again for each of them.  Spark compiles no
        # expressions inside a generator, so the fields are cut before it.
        cut = base.select(*KEYS, "layout_id", *keep, F.struct(*self._cuts).alias(FIELDS))
        return cut.select(*KEYS, "layout_id", *keep, F.inline_outer(F.array(FIELDS)))

    # ---- rules ---------------------------------------------------------
    def _fails(self, lay: Layout, name: str) -> Column | None:
        spec = lay.field(name)
        if spec is None:
            return None
        return rules.rule_fails(spec, F.col(self.columns[name]), self.allow_year_zero)

    @cached_property
    def _flags(self) -> list[Column]:
        cols = []
        for name in self.all_fields:
            branches = {}
            for lid, lay in self.layouts.items():
                fails = self._fails(lay, name)
                if fails is not None:
                    branches[lid] = (rules.rule_key(lay.field(name), self.allow_year_zero), fails)
            cols.append(by_layout(branches, F.lit(False)).alias(self.flag_name(name)))
        return cols

    def flag(self, parsed: DataFrame) -> DataFrame:
        """Add one boolean ``_fails_<field>`` column per field (false where no rule applies)."""
        return parsed.select("*", *self._flags)

    def rule_rows(self, parsed: DataFrame, rule: str) -> DataFrame:
        """One row per line and per field whose rule is ``rule``: ``field`` and ``fails``."""
        branches = {}
        for lid, lay in self.layouts.items():
            specs = [f for f in lay.fields if f.rule == rule]
            items = []
            for f in specs:
                fails = self._fails(lay, f.name)
                items.append(F.struct(F.lit(f.name).alias("field"), (fails if fails is not None else F.lit(False)).alias("fails")))
            key = tuple((f.name, rules.rule_key(f, self.allow_year_zero)) for f in specs)
            branches[lid] = (key, F.array(*items) if items else F.array().cast("array<struct<field:string,fails:boolean>>"))
        arr = by_layout(branches)
        return parsed.select(*KEYS, F.explode_outer(arr).alias("r")).where(F.col("r").isNotNull()).select(*KEYS, "r.field", "r.fails")

    # ---- verdicts ------------------------------------------------------
    # Verdicts refer to each ``_fails_*`` flag once.  A filter on a verdict is
    # pushed down to the parsed fields and inlines the flags, so one reference per
    # flag keeps that filter the size of the rules themselves.

    def _constant(self, values: dict[int, object], default=None) -> Column:
        """A per-layout constant, as a cheap ``CASE layout_id``."""
        return by_layout({lid: (v, F.lit(v)) for lid, v in values.items()}, None if default is None else F.lit(default))

    def last_failed(self) -> Column:
        """1-based list position of the last failing field, 0 when none fails."""
        parts = []
        for name in self.all_fields:
            orders = {lid: (lay.field(name).order if lay.field(name) is not None else 0) for lid, lay in self.layouts.items()}
            parts.append(F.when(F.col(self.flag_name(name)), self._constant(orders, 0)))
        return F.coalesce(F.greatest(*parts, F.lit(0)), F.lit(0)) if parts else F.lit(0)

    def status(self) -> Column:
        """Reaction code of the last failing field in layout list order, or ''."""
        codes = {
            lid: ((("",) + tuple(f.reaction_code for f in lay.fields)), F.array(*[F.lit(c) for c in ("",) + tuple(f.reaction_code for f in lay.fields)]))
            for lid, lay in self.layouts.items()
        }
        return F.element_at(by_layout(codes), self.last_failed() + 1)

    def _any(self, names) -> Column:
        names = list(names)
        if not names:
            return F.lit(False)
        out = F.col(self.flag_name(names[0]))
        for n in names[1:]:
            out = out | F.col(self.flag_name(n))
        return out

    def reaction(self) -> Column:
        """``Load``, ``Report`` or ``Reject`` under the validator's policy."""
        if self.policy == "compat":
            verdicts = {
                lid: (lay.compat_rejects, F.array(F.lit("Load"), F.lit("Reject" if lay.compat_rejects else "Report")))
                for lid, lay in self.layouts.items()
            }
            return F.element_at(by_layout(verdicts), F.when(F.col("validation_status") == "", 1).otherwise(2))
        parts = []
        for name in self.all_fields:
            sev = {}
            for lid, lay in self.layouts.items():
                f = lay.field(name)
                sev[lid] = 0 if f is None or not f.checked else (2 if f.rejects else 1)
            parts.append(F.when(F.col(self.flag_name(name)), self._constant(sev, 0)))
        severity = F.coalesce(F.greatest(*parts, F.lit(0)), F.lit(0)) if parts else F.lit(0)
        return F.element_at(F.array(F.lit("Load"), F.lit("Report"), F.lit("Reject")), severity + 1)

    # Violation lists are built as ``array_compact(array(when(flag, struct)))``:
    # one small branch per field, which compiles far faster than
    # concatenating per-field arrays.

    def violations(self) -> Column:
        """Every failing field in layout list order as {field, rule, reaction_code, reaction}."""
        branches = {}
        for lid, lay in self.layouts.items():
            checked = [f for f in lay.fields if f.checked]
            key = tuple((f.name, f.rule, f.reaction_code, f.reaction_type) for f in checked)
            parts = [
                F.when(
                    F.col(self.flag_name(f.name)),
                    F.struct(
                        F.lit(f.name).alias("field"),
                        F.lit(f.rule).alias("rule"),
                        F.lit(f.reaction_code).alias("reaction_code"),
                        F.lit(f.reaction_type).alias("reaction"),
                    ),
                )
                for f in checked
            ]
            branches[lid] = (key, F.array_compact(F.array(*parts)) if parts else F.array().cast(VIOLATIONS_TYPE))
        return by_layout(branches)

    def failing_values(self) -> Column:
        """Every failing field with its rule and parsed value, for value-shape profiles."""
        branches = {}
        for lid, lay in self.layouts.items():
            checked = [f for f in lay.fields if f.checked]
            key = tuple((f.name, f.rule) for f in checked)
            parts = [
                F.when(
                    F.col(self.flag_name(f.name)),
                    F.struct(F.lit(f.name).alias("field"), F.lit(f.rule).alias("rule"), F.col(self.columns[f.name]).alias("value")),
                )
                for f in checked
            ]
            empty = F.array().cast("array<struct<field:string,rule:string,value:string>>")
            branches[lid] = (key, F.array_compact(F.array(*parts)) if parts else empty)
        return by_layout(branches)

    def record_length(self) -> Column:
        """Length of a full record under the line's layout."""
        return by_layout({lid: (lay.record_length, F.lit(lay.record_length)) for lid, lay in self.layouts.items()})

    # ---- layers --------------------------------------------------------
    @cached_property
    def _verdict(self) -> tuple[Column, Column]:
        return self.status(), self.reaction()

    @cached_property
    def _violation_list(self) -> Column:
        return self.violations()

    def judge(self, lines: DataFrame, keep=()) -> DataFrame:
        """Parsed fields plus ``_fails_*`` flags, status and reaction of each line."""
        flagged = self.flag(self.parse(lines, keep))
        status, reaction = self._verdict
        return flagged.withColumn("validation_status", status).withColumn("reaction_type", reaction)

    def bronze(self, lines: DataFrame, keep=()) -> DataFrame:
        """Every usable line with its fields, ``validation_status``, ``reaction_type`` and ``violations``."""
        judged = self.judge(lines, keep)
        return judged.select(*KEYS, *keep, *(self.columns[f] for f in self.fields), "validation_status", "reaction_type", self._violation_list.alias("violations"))

    def cast_dates(self, df: DataFrame, date_fields=DATE_FIELDS) -> DataFrame:
        """Type the date fields: the day where the text passes the date rule, else NULL."""
        names = [self.columns.get(f, f) for f in date_fields]
        return df.withColumns({c: rules.cast_date(F.col(c), self.allow_year_zero) for c in names})
