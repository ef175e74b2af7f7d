"""What a change of rules would do to lines that were loaded before."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions import rules
from feedlake.layout import Layout
from feedlake.operators.validate import FeedValidator, by_layout
from feedlake.session import sized_broadcast

COUNTS = ("lines", "rejected", "candidate_rejected", "newly_rejected", "newly_accepted")


def candidates(layouts: dict[int, Layout]) -> dict[int, list[int]]:
    """For each layout, the others that cut lines into the same fields, in ascending order."""
    places = {i: frozenset((f.name, f.position, f.length) for f in layout.fields) for i, layout in layouts.items()}
    found = {i: [j for j in sorted(layouts) if j != i and places[j] == places[i]] for i in layouts}
    return {i: others for i, others in found.items() if others}


def layout_change_impact(lines: DataFrame, manifest: DataFrame, validator: FeedValidator) -> DataFrame:
    """Per layout, other layout with the same fields, and sender: how verdicts would change.

    Each line is parsed once and judged by its own layout's rules and by those of
    every candidate.  Lines with the same verdicts are counted together before the
    counts are spread over the candidates, so no line is copied.
    """
    layouts, others = validator.layouts, candidates(validator.layouts)
    if not others:
        return lines.sparkSession.createDataFrame([], "layout_id long, candidate_layout_id long, client_name string, " + ", ".join(f"{c} long" for c in COUNTS))

    def rejected(layout: Layout) -> Column:
        return reduce(or_, (rules.rule_fails(f, F.col(validator.columns[f.name])) for f in layout.fields if f.rejects), F.lit(False))

    verdicts = {i: (i, F.array(*(rejected(layouts[j]) for j in [i, *own]))) for i, own in others.items()}
    names = {i: (i, F.array(*(F.lit(j) for j in own))) for i, own in others.items()}
    parsed = validator.parse(lines.where(F.col("layout_id").isin(list(others))))
    alike = parsed.groupBy("delivery_id", "layout_id", by_layout(verdicts).alias("verdicts")).agg(F.count("*").alias("n"))
    alike = alike.join(sized_broadcast(manifest.select("delivery_id", "client_name")), "delivery_id")
    before = F.col("verdicts")[0]
    spread = alike.select("layout_id", "client_name", "n", before.alias("before"), F.posexplode(by_layout(names)).alias("place", "candidate_layout_id"), "verdicts")
    spread = spread.withColumn("after", F.get("verdicts", F.col("place") + 1))

    def total(which: Column) -> Column:
        return F.sum(F.when(which, F.col("n")).otherwise(0))

    before, after = F.col("before"), F.col("after")
    sums = (F.sum("n"), total(before), total(after), total(after & ~before), total(before & ~after))
    grouped = spread.groupBy("layout_id", F.col("candidate_layout_id").cast("long").alias("candidate_layout_id"), "client_name")
    return grouped.agg(*(s.alias(c) for s, c in zip(sums, COUNTS)))
