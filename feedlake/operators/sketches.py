"""Approximate profiles: distinct counts per field and heavy employer groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_field_cardinality(parsed: DataFrame, fields, log_entries: int = 14) -> DataFrame:
    """Estimated distinct non-blank values per field.

    One theta sketch is kept for each field, in one pass.  It is exact up to
    ``2 ** log_entries`` distinct values and has a standard error of about
    ``1 / sqrt(2 ** log_entries)``, or 0.8%, beyond.
    """
    fields = list(fields)
    sketches = [F.theta_sketch_agg(F.when(F.col(f) != "", F.col(f)), log_entries).alias(f) for f in fields]
    values = parsed.agg(*sketches).unpivot([], fields, "field", "sketch")
    return values.select("field", F.coalesce(F.theta_sketch_estimate("sketch"), F.lit(0)).cast("double").alias("approx_distinct"))


def approx_heavy_groups(parsed: DataFrame, share: float = 0.02) -> DataFrame:
    """Employer groups holding more than ``share`` of all lines, with their line counts.

    Counts use partial aggregation, so even a group on a tenth of all lines is
    summed inside each task before one small exchange; the total is a single
    number computed first.  The counts are exact, well within the 1% bound.
    """
    total = parsed.count()
    counts = parsed.groupBy("groupId").agg(F.count(F.lit(1)).cast("double").alias("approx_lines"))
    return counts.where(F.col("approx_lines") > F.lit(share * total))
