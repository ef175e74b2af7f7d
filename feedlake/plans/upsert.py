"""A keyed member table updated by merges, safe to rerun.

Members lie in hash buckets, of which a merge rewrites those that it has records
for (``sinks.buckets``).  Versions are numbered by the caller (a batch number, a
streaming batch id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.members import MEMBER, STATE_COLUMNS, TABLE_COLUMNS, merge_member_state, newest_records
from feedlake.session import checkpoint, sized_broadcast, utc_date
from feedlake.sinks.buckets import BUCKETS, BucketedTable


class MemberTable(BucketedTable):
    """Member records keyed by (client_name, memberId), in versions."""

    def __init__(self, root: str, buckets: int = BUCKETS):
        super().__init__(root, MEMBER, buckets)

    def merge(self, records: DataFrame, version: int) -> DataFrame:
        """Merge ``records`` into version ``version - 1`` and store the result as ``version``."""
        # One row per member, so that neither the buckets nor the merge read the records again.
        return self._merge_newest(checkpoint(merge_member_state(None, records)), version)

    def _merge_newest(self, newest: DataFrame, version: int) -> DataFrame:
        """Merge stored records, one for each member."""
        spark, touched = newest.sparkSession, self.buckets_of(newest)
        if version == 0:
            return self.replace(newest, version)
        return self.change(spark, version, touched, lambda current: merge_member_state(current, newest))

    def merge_in_arrival_batches(self, records: DataFrame, manifest: DataFrame) -> DataFrame:
        """Merge records one arrival quarter at a time; returns the final member table."""
        spark = records.sparkSession
        quarter = F.year(utc_date("received_at")) * 4 + F.quarter(utc_date("received_at"))
        arrivals = manifest.select("delivery_id", quarter.alias("_batch"))
        # One value per calendar quarter of arrivals: a handful of numbers.
        batches = sorted(r["_batch"] for r in arrivals.select("_batch").distinct().collect())
        # Each member's newest record of a quarter is found once for all merges, and stored
        # by quarter, so that a merge reads only its own records.
        tagged = records.join(sized_broadcast(arrivals), "delivery_id")
        newest = newest_records(tagged, TABLE_COLUMNS, "_batch")
        newest.write.mode("overwrite").partitionBy("_batch").parquet(f"{self.root}/arrivals")
        newest = spark.read.schema(newest.schema).parquet(f"{self.root}/arrivals")
        version = -1
        for version, b in enumerate(batches):
            self._merge_newest(newest.where(F.col("_batch") == b).select(*TABLE_COLUMNS), version)
        if version < 0:
            return spark.createDataFrame([], records.select(*STATE_COLUMNS).schema)
        return self.read(spark, version).select(*STATE_COLUMNS)
