"""A loaded feed from which deliveries can be withdrawn.

Layers lie in buckets by delivery and members in buckets by their key, so taking
out a delivery that was sent by mistake rewrites only a few of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators import members as mb
from feedlake.operators import refine
from feedlake.plans.feed import FeedJob
from feedlake.plans.upsert import MemberTable
from feedlake.session import checkpoint, sized_broadcast
from feedlake.sinks.buckets import BucketedTable

LAYERS = ("bronze", "silver", "gold", "documents")


def newest_deliveries(usable: DataFrame) -> DataFrame:
    """``delivery_id`` of each sender's delivery that arrived last, the highest id of equals."""
    newest = usable.groupBy("client_name").agg(F.max(F.struct("received_at", "delivery_id")).alias("newest"))
    return newest.select("newest.delivery_id")


@dataclass(frozen=True)
class LoadedFeed:
    """Bronze, silver, gold, documents and members of a load under one folder, all of the same version."""

    job: FeedJob
    root: str
    version: int = 0

    def layer(self, name: str) -> BucketedTable:
        return BucketedTable(f"{self.root}/{name}", ["delivery_id"], fmt="json" if name == "documents" else "parquet")

    @property
    def members(self) -> MemberTable:
        return MemberTable(f"{self.root}/members")

    def read(self, name: str) -> DataFrame:
        return (self.members if name == "members" else self.layer(name)).read(self.job.spark, self.version)

    def records(self, gold: DataFrame) -> DataFrame:
        """Member records of gold rows, with their place in the record order."""
        return mb.member_records(self.job.with_delivery(gold, "client_name", "effective_date", "received_at"))

    @classmethod
    def load(cls, job: FeedJob, root: str) -> "LoadedFeed":
        """Load all usable deliveries; each layer is made from the one before."""
        feed = cls(job, root)
        bronze = feed.layer("bronze").replace(job.bronze, 0)
        silver = feed.layer("silver").replace(job.silver_of(bronze), 0, in_buckets=True)
        gold = feed.layer("gold").replace(refine.silver_to_gold(silver), 0, in_buckets=True)
        feed.layer("documents").replace(refine.gold_to_documents(gold), 0, in_buckets=True)
        feed.members.merge(feed.records(gold), 0)
        return feed

    def withdraw(self, delivery_ids: DataFrame) -> tuple["LoadedFeed", DataFrame]:
        """The feed as if these deliveries had never been loaded, and the members whose record came from one.

        Each of those members gets its newest record of the other deliveries, or
        leaves the table if there is none.  The version before stays readable, and
        a withdrawal that was stopped can be run again.
        """
        spark, version = self.job.spark, self.version + 1
        ids = checkpoint(delivery_ids.select("delivery_id").distinct())
        gone = sized_broadcast(ids)
        for name in LAYERS:
            layer = self.layer(name)
            layer.change(spark, version, layer.buckets_of(ids), lambda rows: rows.join(gone, "delivery_id", "left_anti"))
        after = LoadedFeed(self.job, self.root, version)

        held = self.read("members").join(gone, "delivery_id", "left_semi").select(*mb.MEMBER, F.col("delivery_id").alias("withdrawn_delivery_id"))
        held = checkpoint(held)
        affected = sized_broadcast(held.select(*mb.MEMBER))
        restored = checkpoint(mb.newest_records(after.records(after.read("gold")).join(affected, list(mb.MEMBER), "left_semi"), mb.TABLE_COLUMNS))
        self.members.change(
            spark, version, self.members.buckets_of(held), lambda rows: rows.join(affected, list(mb.MEMBER), "left_anti").select(*mb.TABLE_COLUMNS).unionByName(restored)
        )
        now = restored.select(*mb.MEMBER, F.col("delivery_id").alias("restored_delivery_id"), F.col("line_no").alias("restored_line_no"))
        return after, held.join(now, list(mb.MEMBER), "left")
