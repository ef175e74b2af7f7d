"""Tables in hash buckets, of which a change rewrites only those that it touches.

A change writes new copies of the buckets that it touches, and then a list that
names the newest copy of every bucket; this list is what makes it a version of the
table.  Nothing is changed in place, so a change that stops half-way is simply run
again with the same number, and readers of the version before it notice nothing.
Versions are numbered from 0 by the caller.  Copies that no version in use names
can be deleted by whoever keeps the folder.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 256


class BucketedTable:
    """Rows in ``buckets`` parts, by a hash of their ``keys``, in versions."""

    def __init__(self, root: str, keys: Sequence[str], buckets: int = BUCKETS, fmt: str = "parquet"):
        self.root, self.keys, self.buckets, self.fmt = root.rstrip("/"), tuple(keys), buckets, fmt

    def bucket(self) -> Column:
        """The bucket of a row."""
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def buckets_of(self, rows: DataFrame) -> set[int]:
        """The buckets that ``rows`` belong to, ``buckets`` numbers at most."""
        return {r[0] for r in rows.select(self.bucket()).distinct().collect()}

    def _path(self, version: int) -> str:
        return f"{self.root}/data/v={version:010d}"

    def _list(self, version: int) -> str:
        return f"{self.root}/versions/v={version:010d}"

    def bucket_versions(self, spark: SparkSession, version: int) -> dict[int, int]:
        """The version that wrote each bucket's newest copy, as of ``version``; empty buckets have none."""
        return {r.bucket: r.written for r in spark.read.parquet(self._list(version)).collect()} if version >= 0 else {}

    def read(self, spark: SparkSession, version: int, buckets: Collection[int] | None = None) -> DataFrame:
        """All rows of a version, or those of some ``buckets``."""
        written = self.bucket_versions(spark, version)
        paths = [f"{self._path(v)}/bucket={b}" for b, v in sorted(written.items()) if buckets is None or b in buckets]
        none = spark.read.parquet(f"{self.root}/empty")  # knows the columns, also of a table without rows
        return spark.read.schema(none.schema).format(self.fmt).load(paths) if paths else none

    def replace(self, rows: DataFrame, version: int, touched: Collection[int] | None = None, in_buckets: bool = False) -> DataFrame:
        """Store ``rows`` as all that the ``touched`` buckets hold, by default all; the others stay as in ``version - 1``.

        Rows read from a table with the same keys and buckets are ``in_buckets``: they are
        written where they are read, without a shuffle.
        """
        spark = rows.sparkSession
        if version == 0:
            rows.limit(0).write.mode("overwrite").parquet(f"{self.root}/empty")
        rows = rows.withColumn("bucket", self.bucket())
        writer = (rows if in_buckets else rows.repartition("bucket")).write.mode("overwrite").partitionBy("bucket").format(self.fmt)
        (writer.options(ignoreNullFields="false", compression="gzip") if self.fmt == "json" else writer).save(self._path(version))
        stored = spark.read.schema("bucket int").format(self.fmt).load(self._path(version))
        filled = [r.bucket for r in stored.select("bucket").distinct().collect()]
        kept = {} if touched is None else {b: v for b, v in self.bucket_versions(spark, version - 1).items() if b not in touched}
        written = sorted((kept | dict.fromkeys(filled, version)).items())
        spark.createDataFrame(written, "bucket int, written long").coalesce(1).write.mode("overwrite").parquet(self._list(version))
        return self.read(spark, version)

    def change(self, spark: SparkSession, version: int, touched: Collection[int], to: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Make ``version`` from the one before it by changing the rows of the ``touched`` buckets."""
        return self.replace(to(self.read(spark, version - 1, touched)), version, touched)
