"""Layout checks, the catalog of valid layouts, and layout comparisons.

Checks run in Spark tasks, one document per row; regex patterns are compiled by
the JVM regex engine through ``try_reflect``, the same engine that evaluates
them later, so a pattern is never accepted here and rejected at run time.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.layout import Layout, check_layout, layout_field_rows, parse_layout

_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("layout_id", T.LongType()),
        T.StructField("found", T.ArrayType(T.StringType())),
        T.StructField("patterns", T.ArrayType(T.StringType())),
    ]
)

LAYOUT_FIELDS_SCHEMA = T.StructType(
    [
        T.StructField("layout_id", T.LongType()),
        T.StructField("field_order", T.IntegerType()),
        T.StructField("field", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("length", T.IntegerType()),
        T.StructField("rule", T.StringType()),
        T.StructField("list_values", T.ArrayType(T.StringType())),
        T.StructField("min_length", T.IntegerType()),
        T.StructField("max_length", T.IntegerType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("reaction_code", T.StringType()),
        T.StructField("reaction_type", T.StringType()),
        T.StructField("rejects", T.BooleanType()),
    ]
)


def _check_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        found, patterns = [], []
        for text in pdf["layout_json"]:
            f, p = check_layout(text)
            found.append(f)
            patterns.append(p)
        yield pd.DataFrame({"layout_id": pdf["layout_id"], "found": found, "patterns": patterns})


def layout_validation(layouts: DataFrame) -> DataFrame:
    """One row per layout: ``layout_id``, ``is_valid`` and the sorted ``problems``."""
    checked = layouts.select("layout_id", "layout_json").mapInPandas(_check_batches, _CHECK_SCHEMA)
    bad_regex = F.expr("exists(patterns, x -> try_reflect('java.util.regex.Pattern', 'matches', x, '') IS NULL)")
    problems = F.array_sort(
        F.array_distinct(F.concat("found", F.when(bad_regex, F.array(F.lit("bad_regex"))).otherwise(F.array().cast("array<string>"))))
    )
    return checked.select(
        F.col("layout_id").cast("bigint").alias("layout_id"),
        (F.size(problems) == 0).alias("is_valid"),
        problems.alias("problems"),
    )


def _field_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [f.name for f in LAYOUT_FIELDS_SCHEMA.fields]
    for pdf in batches:
        rows = []
        for lid, text in zip(pdf["layout_id"], pdf["layout_json"]):
            rows.extend(layout_field_rows(int(lid), text))
        yield pd.DataFrame(rows, columns=cols)


def layout_fields(layouts: DataFrame) -> DataFrame:
    """One row per field of each valid layout's first record type."""
    valid = layout_validation(layouts).where("is_valid").select("layout_id")
    docs = layouts.select("layout_id", "layout_json").join(valid, "layout_id", "left_semi")
    return docs.mapInPandas(_field_batches, LAYOUT_FIELDS_SCHEMA)


@dataclass(frozen=True)
class LayoutCatalog:
    """Every layout id with its validity, and the parsed valid layouts.

    Built once per job from the layout table, a small configuration table, so
    that rules compile to built-in Spark expressions before any line is read.
    """

    valid: dict[int, Layout]
    invalid: frozenset[int]

    @property
    def known(self) -> frozenset[int]:
        return frozenset(self.valid) | self.invalid

    @classmethod
    def load(cls, layouts: DataFrame) -> "LayoutCatalog":
        checked = layout_validation(layouts).join(layouts.select("layout_id", "layout_json"), "layout_id")
        valid, invalid = {}, set()
        for r in checked.collect():
            if r.is_valid:
                valid[int(r.layout_id)] = parse_layout(int(r.layout_id), r.layout_json)
            else:
                invalid.add(int(r.layout_id))
        return cls(valid=dict(sorted(valid.items())), invalid=frozenset(invalid))


def newest_layout(layouts: DataFrame, catalog: LayoutCatalog, client_name: str) -> Layout:
    """The valid layout of ``client_name`` with the highest version, and of those the lowest id."""
    own = layouts.where((F.col("client_name") == client_name) & F.col("layout_id").isin(list(catalog.valid)))
    row = own.orderBy(F.col("layout_version").desc_nulls_last(), "layout_id").select("layout_id").first()
    if row is None:
        raise ValueError(f"{client_name} has no valid layout")
    return catalog.valid[row.layout_id]


def layout_version_diff(layouts: DataFrame) -> DataFrame:
    """Field-by-field differences between consecutive valid versions of a layout."""
    valid = layout_validation(layouts).where("is_valid").select("layout_id")
    heads = layouts.join(valid, "layout_id", "left_semi").select("layout_id", "client_name", "record_type", "layout_version")
    owner = ["client_name", "record_type"]
    steps = heads.select(*owner, "layout_version").distinct()
    steps = steps.withColumn("next_version", F.lead("layout_version").over(Window.partitionBy(*owner).orderBy("layout_version")))
    later = heads.select(*owner, F.col("layout_version").alias("next_version"), F.col("layout_id").alias("to_layout_id"))
    # Layouts that share a version are each held against every layout of the next higher one.
    pairs = heads.join(steps, [*owner, "layout_version"]).join(later, [*owner, "next_version"])
    pairs = pairs.select(F.col("layout_id").alias("from_layout_id"), "to_layout_id")
    fields = layout_fields(layouts).select(
        "layout_id",
        "field",
        F.struct("position", "length").alias("place"),
        F.struct("rule", "list_values", "min_length", "max_length", "pattern").alias("rule_def"),
        F.struct("reaction_code", "reaction_type").alias("reaction"),
    )
    a = pairs.join(fields, F.col("layout_id") == F.col("from_layout_id")).select(
        "from_layout_id", "to_layout_id", "field", *[F.col(c).alias(f"a_{c}") for c in ("field", "place", "rule_def", "reaction")]
    )
    b = pairs.join(fields, F.col("layout_id") == F.col("to_layout_id")).select(
        "from_layout_id", "to_layout_id", "field", *[F.col(c).alias(f"b_{c}") for c in ("field", "place", "rule_def", "reaction")]
    )
    joined = a.join(b, ["from_layout_id", "to_layout_id", "field"], "full_outer")
    both = F.col("a_field").isNotNull() & F.col("b_field").isNotNull()
    moved = both & ~F.col("a_place").eqNullSafe(F.col("b_place"))
    rule_changed = both & ~F.col("a_rule_def").eqNullSafe(F.col("b_rule_def"))
    reaction_changed = both & ~F.col("a_reaction").eqNullSafe(F.col("b_reaction"))
    status = F.when(F.col("a_field").isNull(), "added").when(F.col("b_field").isNull(), "removed").otherwise("changed")
    out = joined.select(
        "from_layout_id",
        "to_layout_id",
        "field",
        status.alias("status"),
        moved.alias("moved"),
        rule_changed.alias("rule_changed"),
        reaction_changed.alias("reaction_changed"),
    )
    return out.where((F.col("status") != "changed") | F.col("moved") | F.col("rule_changed") | F.col("reaction_changed"))
