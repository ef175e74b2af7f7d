"""Structured Streaming versions of the load: lines and manifest rows as they arrive.

Lines and manifest rows are two streams that one query reads together, so rows of
either start a batch.  A line is loaded once its delivery's manifest row has come.
Lines that come first wait in files, in buckets by delivery: they are written once,
and the batch with their manifest row reads their buckets.  Nothing but files by
batch number is kept, so a stream grows no state in memory.  The lines that a batch
loads are spread evenly over tasks.

Every stream keeps its progress in a checkpoint folder, so a restart resumes
after the last committed micro-batch.  Outputs are written so that replaying a
batch after a failure cannot double rows:

* layers, quarantine, waiting lines and the manifest go to one folder per batch id,
  overwritten when a batch is replayed, and a batch reads only those before it;
* per-delivery metrics are counts of each batch, in such folders too;
* documents are replaced by their key;
* the member table is versioned by batch id (``plans.upsert.MemberTable``).

The validation itself is the same compiled projection as in batch loads.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedlake.operators import deliveries as dl
from feedlake.operators import members as mb
from feedlake.operators import quality, refine
from feedlake.plans.feed import FeedJob
from feedlake.plans.upsert import MemberTable
from feedlake.session import sized_broadcast
from feedlake.sinks import layers

WAITING_BUCKETS = 64


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id:012d}"


def read_batched(spark, root: str, before: int | None = None) -> DataFrame:
    """All rows written by a per-batch stream sink, or those of batches ``before`` one, without the batch column."""
    rows = spark.read.parquet(root)
    return (rows if before is None else rows.where(F.col("batch_id") < before)).drop("batch_id")


@dataclass(frozen=True)
class Arrived:
    """What a batch lets into the load."""

    job: FeedJob
    """The job with all deliveries announced so far."""
    announced: DataFrame
    """Manifest rows of the deliveries that this batch is the first to announce."""
    lines: DataFrame
    """Lines of announced deliveries that no earlier batch had."""

    @property
    def usable_lines(self) -> DataFrame:
        """The lines whose delivery has a valid layout, with its ``layout_id``."""
        return self.lines.join(sized_broadcast(self.job.usable.select("delivery_id", "layout_id")), "delivery_id")

    @property
    def quarantine(self) -> DataFrame:
        return dl.delivery_quarantine(self.announced, self.job.catalog)


class _Arrivals:
    """Matches the lines and manifest rows of two streams, batch by batch."""

    def __init__(self, job: FeedJob, lines: DataFrame, manifest_rows: DataFrame, folder: str):
        self.job, self.folder = job, folder.rstrip("/")
        self.line_columns, self.manifest_columns = lines.columns, manifest_rows.columns
        self.manifest_schema = manifest_rows.schema
        self.waiting_schema = T.StructType([*lines.schema, T.StructField("batch_id", T.LongType()), T.StructField("bucket", T.IntegerType())])
        sides = [rows.select(F.lit(is_line).alias("is_line"), F.struct(*rows.columns).alias(side)) for rows, is_line, side in ((lines, True, "line"), (manifest_rows, False, "delivery"))]
        self.rows = sides[0].unionByName(sides[1], allowMissingColumns=True)

    def _before(self, spark, name: str, schema: T.StructType, batch_id: int) -> DataFrame:
        """Rows that earlier batches wrote to the folder ``name``."""
        if not batch_id:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self.folder}/{name}").where(F.col("batch_id") < batch_id)

    def match(self, batch: DataFrame, batch_id: int) -> Arrived:
        spark = batch.sparkSession
        known_schema = T.StructType([*self.manifest_schema, T.StructField("batch_id", T.LongType())])
        known = self._before(spark, "manifest", known_schema, batch_id).select(*self.manifest_columns)
        new = dl.manifest(batch.where(~F.col("is_line")).select("delivery.*")).join(known, "delivery_id", "left_anti")
        new = layers.write_layer(new.select(*self.manifest_columns), _batch_folder(f"{self.folder}/manifest", batch_id))
        known = known.unionByName(new)

        bucket = F.pmod(F.xxhash64("delivery_id"), F.lit(WAITING_BUCKETS)).cast("int")
        lines, announced = batch.where("is_line").select("line.*"), sized_broadcast(known.select("delivery_id"))
        early = lines.join(announced, "delivery_id", "left_anti").select(*self.line_columns, bucket.alias("bucket"))
        early.write.mode("overwrite").partitionBy("bucket").parquet(_batch_folder(f"{self.folder}/waiting", batch_id))
        lines, read = lines.join(announced, "delivery_id", "left_semi").select(*self.line_columns), [batch]
        if buckets := [r[0] for r in new.select(bucket).distinct().collect()]:
            waited = self._before(spark, "waiting", self.waiting_schema, batch_id).where(F.col("bucket").isin(buckets))
            released = waited.join(sized_broadcast(new.select("delivery_id")), "delivery_id", "left_semi")
            lines, read = lines.unionByName(released.select(*self.line_columns)), [batch, waited]
        return Arrived(self.job.with_deliveries(known), new, self.job.spread(lines, *read))

    def start(self, write: Callable[[Arrived, int], None], checkpoint: str, trigger: dict | None) -> StreamingQuery:
        return _start(self.rows, lambda batch, batch_id: write(self.match(batch, batch_id), batch_id), checkpoint, trigger)


def _start(rows: DataFrame, write, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    w = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def start_bronze_ingest(
    job: FeedJob, lines: DataFrame, manifest_rows: DataFrame, bronze: str, quarantine: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Validate streamed lines into bronze, and quarantine unusable deliveries as they are announced."""

    def write(arrived: Arrived, batch_id: int) -> None:
        job.validator.bronze(arrived.usable_lines).write.mode("overwrite").parquet(_batch_folder(bronze, batch_id))
        arrived.quarantine.write.mode("overwrite").parquet(_batch_folder(quarantine, batch_id))

    return _Arrivals(job, lines, manifest_rows, f"{bronze}-arrivals").start(write, checkpoint, trigger)


@dataclass(frozen=True)
class FeedFolders:
    """Where ``start_member_feed`` writes to; all but ``documents`` are read with ``read_batched``."""

    bronze: str
    silver: str
    gold: str
    documents: str
    quarantine: str

    @classmethod
    def under(cls, root: str) -> "FeedFolders":
        return cls(*(f"{root}/{name}" for name in ("bronze", "silver", "gold", "documents", "quarantine")))


def start_member_feed(job: FeedJob, lines: DataFrame, manifest_rows: DataFrame, out: FeedFolders, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Load streamed lines into bronze, silver, gold and keyed documents.

    Each layer is made from the stored rows of the one before, so text is parsed once.
    """

    def write(arrived: Arrived, batch_id: int) -> None:
        layers.write_layer(arrived.quarantine, _batch_folder(out.quarantine, batch_id))
        bronze = layers.write_layer(job.validator.bronze(arrived.usable_lines), _batch_folder(out.bronze, batch_id))
        silver = layers.write_layer(job.silver_of(bronze), _batch_folder(out.silver, batch_id))
        gold = layers.write_layer(refine.silver_to_gold(silver), _batch_folder(out.gold, batch_id))
        layers.upsert_documents(refine.gold_to_documents(gold), out.documents)

    return _Arrivals(job, lines, manifest_rows, f"{out.bronze}-arrivals").start(write, checkpoint, trigger)


def start_delivery_metrics(job: FeedJob, lines: DataFrame, manifest_rows: DataFrame, metrics: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per-delivery counts of each batch, to be summed by ``delivery_metrics_result``.

    A batch writes only the deliveries that it has lines of, and no state is kept.
    """
    failing = reduce(add, (F.col(job.validator.flag_name(name)).cast("long") for name in job.validator.all_fields))

    def write(arrived: Arrived, batch_id: int) -> None:
        counts = job.validator.judge(arrived.usable_lines).groupBy("delivery_id").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("reaction_type") == "Load").alias("loaded"),
            F.count_if(F.col("reaction_type") == "Report").alias("reported"),
            F.count_if(F.col("reaction_type") == "Reject").alias("rejected"),
            F.sum(failing).alias("violations"),
        )
        counts.write.mode("overwrite").parquet(_batch_folder(metrics, batch_id))

    return _Arrivals(job, lines, manifest_rows, f"{metrics}-arrivals").start(write, checkpoint, trigger)


def delivery_metrics_result(job: FeedJob, metrics: str) -> DataFrame:
    """The streamed metrics with every usable delivery, empty ones as zeros."""
    names = ["lines", "loaded", "reported", "rejected", "violations"]
    counts = read_batched(job.spark, metrics).groupBy("delivery_id").agg(*(F.sum(n).alias(n) for n in names))
    return quality._zero_filled(counts, job.usable, names)


def start_delivery_quarantine(
    job: FeedJob, manifest_rows: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Quarantine unusable deliveries as manifest rows stream in, each delivery once.

    A delivery that an earlier batch has written is left out, however late its
    copy comes.  Read the result with ``read_batched``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        found = dl.delivery_quarantine(batch, job.catalog)
        if batch_id:
            before = read_batched(job.spark, out, batch_id)
            found = found.join(before, "delivery_id", "left_anti")
        found.write.mode("overwrite").parquet(_batch_folder(out, batch_id))

    return _start(manifest_rows, write, checkpoint, trigger)


def start_gold_upsert(job: FeedJob, lines: DataFrame, manifest_rows: DataFrame, table_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the member table current as lines stream in; version n is written by batch n."""
    table = MemberTable(table_root)

    def write(arrived: Arrived, batch_id: int) -> None:
        gold = refine.silver_to_gold(job.silver_of(job.validator.bronze(arrived.usable_lines)))
        senders = arrived.job.manifest.select("delivery_id", "client_name", "received_at", dl.effective_date().alias("effective_date"))
        table.merge(mb.member_records(gold.join(sized_broadcast(senders), "delivery_id")), batch_id)

    return _Arrivals(job, lines, manifest_rows, f"{table_root}-arrivals").start(write, checkpoint, trigger)


def gold_upsert_result(spark, table_root: str, last_batch_id: int) -> DataFrame:
    return MemberTable(table_root).read(spark, last_batch_id).select(*mb.STATE_COLUMNS)
