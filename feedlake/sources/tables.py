"""Readers for the feed tables: layouts, delivery manifest, raw lines and load history."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.sources.text import scan_text

TABLES = ("feed_layouts", "feed_deliveries", "feed_lines", "load_history")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class FeedTables:
    """The four input tables of a member-feed load, read lazily from Parquet."""

    layouts: DataFrame
    deliveries: DataFrame
    lines: DataFrame
    history: DataFrame
    by_delivery: bool = False
    """Whether lines and manifest are stored in buckets by delivery."""

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "FeedTables":
        r = spark.read
        return cls(
            layouts=r.parquet(table_path(folder, "feed_layouts")),
            deliveries=r.parquet(table_path(folder, "feed_deliveries")),
            lines=r.parquet(table_path(folder, "feed_lines")),
            history=r.parquet(table_path(folder, "load_history")),
        )

    def bucketed(self, name: str, folder: str, buckets: int) -> "FeedTables":
        """The same tables, with lines and manifest stored as catalog tables in buckets by delivery.

        For feeds of so many deliveries that their manifest can't be broadcast: lines
        and manifest then join bucket by bucket, and no later job shuffles the lines.
        A bucket is read by one task, so no single delivery should hold a large part
        of the feed; take at least as many buckets as there are cores.  The tables are
        called ``<name>_lines`` and ``<name>_deliveries``, and replace earlier ones.
        """
        spark, stored = self.lines.sparkSession, {}
        for part, order in (("lines", ["delivery_id", "line_no"]), ("deliveries", ["delivery_id"])):
            rows = getattr(self, part).repartition(buckets, "delivery_id")
            writer = rows.write.mode("overwrite").bucketBy(buckets, "delivery_id").sortBy(*order)
            writer.option("path", f"{folder.rstrip('/')}/{part}").saveAsTable(f"{name}_{part}")
            stored[part] = spark.table(f"{name}_{part}")
        return replace(self, by_delivery=True, **stored)

    @classmethod
    def of_text(cls, spark: SparkSession, text_path: str, layout_path: str) -> "FeedTables":
        """The tables of a load from fixed-width text files, all cut by the layout in one JSON file.

        Every file under ``text_path`` is a delivery, with a number made from its
        path; Spark leaves empty files out.  The layout has the id 1.  ``line_no`` ascends in each file's order,
        with gaps where tasks read several files or parts of one.
        """
        layout = spark.read.text(layout_path, wholetext=True).select(F.lit(1).cast("long").alias("layout_id"), F.col("value").alias("layout_json"))
        delivery = F.abs(F.shiftright(F.xxhash64("file_path"), 1)).alias("delivery_id")
        # Lists the files without reading what they hold.
        files = spark.read.format("binaryFile").load(text_path).select("_metadata.file_path", F.col("_metadata.file_modification_time").alias("received_at"))
        return cls(
            layouts=layout,
            deliveries=files.select(delivery, F.lit(None).cast("string").alias("client_name"), F.col("file_path").alias("file_name"), F.lit(1).cast("long").alias("layout_id"), F.lit(None).cast("date").alias("business_date"), "received_at"),
            lines=scan_text(spark, text_path).select(delivery, (F.monotonically_increasing_id() + 1).alias("line_no"), "value"),
            history=spark.createDataFrame([], "run_id long, delivery_id long, stage string, status string, started_at timestamp, finished_at timestamp, error_message string"),
        )
