"""Delivery manifest operators: usable deliveries, quarantine and arrival checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.operators.layouts import LayoutCatalog
from feedlake.session import sized_broadcast, utc_date


def manifest(deliveries: DataFrame) -> DataFrame:
    """The manifest with each delivery once; repeated rows are identical copies."""
    return deliveries.dropDuplicates(["delivery_id"])


def quarantine_reason(catalog: LayoutCatalog, layout_id: str = "layout_id"):
    """Why a delivery cannot be parsed, or NULL when its layout is valid."""
    lid = F.col(layout_id)
    known = sorted(catalog.known)
    return (
        F.when(lid.isNull(), "no_layout")
        .when(~lid.isin(known) if known else F.lit(True), "unknown_layout")
        .when(lid.isin(sorted(catalog.invalid)) if catalog.invalid else F.lit(False), "invalid_layout")
    )


def delivery_quarantine(deliveries: DataFrame, catalog: LayoutCatalog) -> DataFrame:
    """One row per delivery whose layout is missing, unknown or invalid, with the reason."""
    m = manifest(deliveries)
    return m.select(
        "delivery_id", "client_name", "file_name", "layout_id", quarantine_reason(catalog).alias("reason")
    ).where(F.col("reason").isNotNull())


def usable_deliveries(deliveries: DataFrame, catalog: LayoutCatalog) -> DataFrame:
    """Manifest rows, once each, of deliveries whose layout is valid."""
    valid = sorted(catalog.valid)
    cond = F.col("layout_id").isin(valid) if valid else F.lit(False)
    return manifest(deliveries).where(cond)


def usable_lines(lines: DataFrame, deliveries: DataFrame, catalog: LayoutCatalog) -> DataFrame:
    """Lines of usable deliveries, each tagged with its delivery's ``layout_id``.

    The manifest side is about a thousand times smaller than the lines, so it is
    broadcast after a row-count check and the lines never shuffle; a delivery
    holding a third of all lines therefore cannot skew this join.
    """
    keys = usable_deliveries(deliveries, catalog).select("delivery_id", "layout_id")
    return lines.join(sized_broadcast(keys), "delivery_id")


def effective_date():
    """A delivery's effective date: its business date, else the UTC date it arrived."""
    return F.coalesce(F.col("business_date"), utc_date("received_at"))


def late_deliveries(deliveries: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Deliveries that arrived more than ``max_lag_days`` after their business date."""
    m = manifest(deliveries).where(F.col("business_date").isNotNull())
    lag = F.datediff(utc_date("received_at"), F.col("business_date"))
    return m.select(
        "delivery_id", "client_name", "business_date", "received_at", lag.cast("int").alias("lag_days")
    ).where(F.col("lag_days") > max_lag_days)


def file_series(file_name: str = "file_name"):
    """The file name without its last path segment."""
    return F.regexp_extract(F.col(file_name), "^(.*)/[^/]*$", 1)


def out_of_order_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries received after a later-dated delivery of the same file series.

    Each delivery is held against the others of its series: one sender's monthly
    file, so a few dozen at most.  Arrival times are compared as instants.
    """
    m = manifest(deliveries).where(F.col("business_date").isNotNull())
    m = m.select("delivery_id", file_series().alias("series"), "business_date", "received_at")
    others = F.collect_list(F.struct("business_date", "received_at")).over(Window.partitionBy("series"))
    overtakes = lambda o: (o["business_date"] > F.col("business_date")) & (o["received_at"] < F.col("received_at"))
    overtaken = F.size(F.filter("others", overtakes)).cast("long")
    return m.withColumn("others", others).withColumn("overtaken_by", overtaken).drop("others").where("overtaken_by > 0")


def resent_deliveries(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Files delivered again under a new id, and whether their lines are identical.

    Lines of each resent delivery are matched to the original's by ``line_no`` in
    a full outer join keyed on (original id, line_no), which spreads even a very
    large file across many tasks.
    """
    m = manifest(deliveries)
    w = Window.partitionBy("file_name").orderBy("received_at", "delivery_id")
    pairs = m.select(
        "delivery_id", "file_name", F.first("delivery_id").over(w).alias("first_delivery_id")
    ).where(F.col("delivery_id") != F.col("first_delivery_id"))
    pairs = sized_broadcast(pairs)
    again = lines.join(pairs.select("delivery_id", "first_delivery_id"), "delivery_id").select(
        "first_delivery_id", "delivery_id", "line_no", F.col("value").alias("v_again")
    )
    originals = lines.join(
        pairs.select(F.col("first_delivery_id").alias("delivery_id"), F.col("delivery_id").alias("again_id")),
        "delivery_id",
    ).select(F.col("delivery_id").alias("first_delivery_id"), F.col("again_id").alias("delivery_id"), "line_no", F.col("value").alias("v_first"))
    cmp = again.join(originals, ["first_delivery_id", "delivery_id", "line_no"], "full_outer")
    mismatches = cmp.groupBy("delivery_id").agg(
        F.count_if(~F.col("v_again").eqNullSafe(F.col("v_first"))).alias("mismatches")
    )
    return pairs.join(mismatches, "delivery_id", "left").select(
        "delivery_id",
        "file_name",
        "first_delivery_id",
        (F.coalesce(F.col("mismatches"), F.lit(0)) == 0).alias("same_lines"),
    )
