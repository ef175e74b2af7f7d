"""A member-feed job: the input tables, the layout catalog and the derived layers.

``FeedJob`` builds lazily: the layout catalog is checked (one small job over
the layout table) before any line is read, and every layer is a lazy
DataFrame over the raw lines until something writes or collects it.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.layout import DATE_FIELDS, MEMBER_FIELDS
from feedlake.operators import deliveries as dl
from feedlake.operators import refine
from feedlake.operators.layouts import LayoutCatalog
from feedlake.operators.validate import FeedValidator
from feedlake.sources.tables import FeedTables


# Session settings feed jobs rely on.  Validation plans carry one large
# expression per field and verdict; constraint propagation over them costs the
# optimizer seconds per query for no gain (nothing in them is a join key), so
# it is turned off, as Spark documents for plans with many predicates and
# aliases.  Java compiles no method of more than 8000 bytes to machine code, so
# beyond that Spark shall generate code operator by operator, in small methods.
# Adaptive execution re-plans joins and aggregates from runtime sizes and splits
# skewed join partitions.  Lines are small in files but take long to validate, so
# tasks read 16 MB each: a larger feed gets more tasks, not longer ones.  Small files,
# such as most deliveries, share a task, also while their folders are listed.
SESSION_SETTINGS = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def configure(spark: SparkSession) -> None:
    """Apply ``SESSION_SETTINGS`` to ``spark``."""
    for k, v in SESSION_SETTINGS.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)


class FeedJob:
    """Layers of one load over one set of feed tables under one verdict policy."""

    def __init__(self, tables: FeedTables, policy: str = "documented", fields=MEMBER_FIELDS, date_fields=DATE_FIELDS):
        self.tables = tables
        self.policy = policy
        self.fields = tuple(fields)
        self.date_fields = tuple(date_fields)
        configure(tables.lines.sparkSession)

    @classmethod
    def read(cls, spark: SparkSession, folder: str, policy: str = "documented") -> "FeedJob":
        return cls(FeedTables.read(spark, folder), policy)

    @property
    def spark(self) -> SparkSession:
        return self.tables.lines.sparkSession

    def with_policy(self, policy: str) -> "FeedJob":
        other = FeedJob(self.tables, policy, self.fields, self.date_fields)
        if "catalog" in self.__dict__:
            other.__dict__["catalog"] = self.catalog
        return other

    def with_deliveries(self, deliveries: DataFrame) -> "FeedJob":
        """The same job, layouts already checked, with another delivery manifest."""
        other = FeedJob(replace(self.tables, deliveries=deliveries), self.policy, self.fields, self.date_fields)
        other.__dict__.update(catalog=self.catalog, validator=self.validator)
        return other

    @cached_property
    def catalog(self) -> LayoutCatalog:
        return LayoutCatalog.load(self.tables.layouts)

    @cached_property
    def validator(self) -> FeedValidator:
        return FeedValidator(self.catalog, self.policy, self.fields)

    # ---- manifest ------------------------------------------------------
    @property
    def manifest(self) -> DataFrame:
        return dl.manifest(self.tables.deliveries)

    @property
    def quarantine(self) -> DataFrame:
        return dl.delivery_quarantine(self.tables.deliveries, self.catalog)

    @property
    def usable(self) -> DataFrame:
        return dl.usable_deliveries(self.tables.deliveries, self.catalog)

    # ---- lines and layers ----------------------------------------------
    @property
    def lines(self) -> DataFrame:
        """Raw lines of usable deliveries with their ``layout_id``."""
        return dl.usable_lines(self.spread_lines, self.tables.deliveries, self.catalog)

    @cached_property
    def spread_lines(self) -> DataFrame:
        """The raw lines, spread evenly over tasks; those in buckets by delivery stay there."""
        lines = self.tables.lines
        return lines if self.tables.by_delivery else self.spread(lines, lines)

    def spread(self, lines: DataFrame, *read: DataFrame) -> DataFrame:
        """``lines`` in as many parts as tasks read ``read``, the files they come from, or one per core if that is more.

        Validation is CPU-bound per line, and one task reads a whole row group of a
        Parquet file, which may hold a million lines, while other tasks get none.  Raw
        lines are cheap to shuffle, so they are dealt out, which also spreads one very
        large delivery.  Runs of 256 lines stay together, as neighbours have much in
        common and so are written faster.
        """
        parts = sum(r.rdd.getNumPartitions() for r in read)
        return lines.repartition(max(parts, self.spark.sparkContext.defaultParallelism), "delivery_id", F.shiftright("line_no", 8))

    @property
    def parsed(self) -> DataFrame:
        return self.validator.parse(self.lines).drop("layout_id")

    @property
    def judged(self) -> DataFrame:
        """Parsed fields, ``_fails_*`` flags, status and reaction, with ``layout_id``."""
        return self.validator.judge(self.lines)

    @property
    def bronze(self) -> DataFrame:
        return self.validator.bronze(self.lines)

    def silver_of(self, bronze: DataFrame) -> DataFrame:
        return refine.bronze_to_silver(bronze, self.validator, self.date_fields)

    @property
    def silver(self) -> DataFrame:
        return self.silver_of(self.bronze)

    @property
    def gold(self) -> DataFrame:
        return refine.silver_to_gold(self.silver)

    def with_delivery(self, df: DataFrame, *cols: str) -> DataFrame:
        """Attach manifest columns (``client_name``, ``effective_date``, ...) by delivery.

        The manifest is broadcast after a size check, so the (possibly skewed)
        row side never shuffles.
        """
        m = self.manifest.select(
            "delivery_id",
            "client_name",
            "file_name",
            "business_date",
            "received_at",
            dl.effective_date().alias("effective_date"),
        )
        return df.join(dl.sized_broadcast(m.select("delivery_id", *cols)), "delivery_id")
