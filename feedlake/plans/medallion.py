"""The member-feed load: bronze, silver, gold, documents, audit and metrics.

The raw text is scanned and validated once, for the bronze write; silver,
gold, the audit and the metrics read the stored layers back, so later stages
read only the Parquet columns they need and never repeat the parse.  Each
layer write overwrites its folder, so a rerun after a stop leaves the same
rows; the appending document export runs last.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.layout import DATE_FIELDS
from feedlake.operators import quality, refine
from feedlake.operators.validate import KEYS, by_layout
from feedlake.plans.feed import FeedJob, configure
from feedlake.session import checkpoint, sized_broadcast
from feedlake.sinks import layers
from feedlake.sources.tables import FeedTables

STAGES = ("bronze", "silver", "gold", "documents")

log = logging.getLogger("feedlake.load")


@dataclass(frozen=True)
class LoadFolders:
    """Output folders of one load."""

    bronze: str
    silver: str
    gold: str
    documents: str
    audit: str
    metrics: str
    quarantine: str

    @classmethod
    def under(cls, root: str) -> "LoadFolders":
        return cls(*(f"{root}/{name}" for name in ("bronze", "silver", "gold", "documents", "audit", "metrics", "quarantine")))


def document_schema(gold: DataFrame) -> T.StructType:
    return refine.gold_to_documents(gold).schema


def run_medallion(job: FeedJob, out: LoadFolders) -> DataFrame:
    """Run the whole load and return the gold rows read back from their folder."""
    spark = job.spark
    job.catalog  # every layout is checked before any line is read
    layers.write_layer(job.quarantine, out.quarantine)
    # Run totals are gathered while bronze is written, without another job.
    totals = Observation("bronze_totals")
    observed = job.bronze.observe(
        totals,
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reaction_type") == "Load").alias("loaded"),
        F.count_if(F.col("reaction_type") == "Report").alias("reported"),
        F.count_if(F.col("reaction_type") == "Reject").alias("rejected"),
    )
    bronze = layers.write_layer(observed, out.bronze)
    log.info("bronze written to %s: %s", out.bronze, totals.get)
    silver = layers.write_layer(job.silver_of(bronze), out.silver)
    gold = layers.write_layer(refine.silver_to_gold(spark.read.parquet(out.silver)), out.gold)
    layers.write_layer(quality.validation_audit(bronze), out.audit)
    layers.write_layer(quality.run_metrics(bronze, job.usable), out.metrics)
    # Appends, so it comes last: a rerun after an earlier failure doubles nothing.
    layers.write_documents(refine.gold_to_documents(gold), out.documents)
    return spark.read.parquet(out.gold)


def load_text(spark: SparkSession, text_path: str, layout_path: str, date_fields: Sequence[str] | None, out: LoadFolders, policy: str = "documented") -> DataFrame:
    """Load fixed-width text files, cut by the layout in a JSON file; returns their gold rows.

    ``text_path`` is a file, a folder or a pattern; how lines are spread over files
    changes no record.  All fields of the layout are kept, under their names or, where
    a name can't be a column, one like it (``operators.validate.field_columns``);
    those named in ``date_fields``, or in ``layout.DATE_FIELDS`` if it is None, become
    dates.  The layout is checked before any
    text is read.
    """
    configure(spark)  # before the text files are listed
    job = FeedJob(FeedTables.of_text(spark, text_path, layout_path), policy)
    if not job.catalog.valid:
        raise ValueError(f"not a valid layout: {layout_path}")
    names = job.catalog.valid[1].field_names
    if date_fields is None:
        date_fields = [f for f in DATE_FIELDS if f in names]
    elif unknown := sorted(set(date_fields) - set(names)):
        raise ValueError(f"date columns that {layout_path} doesn't have: {', '.join(unknown)}")
    return run_medallion(FeedJob(job.tables, policy, names, date_fields), out)


# ---- restart after a stop ---------------------------------------------------

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("delivery_id", T.LongType()),
        T.StructField("stage", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("error_message", T.StringType()),
    ]
)


def resume_plan(history: DataFrame, usable: DataFrame) -> DataFrame:
    """Per incomplete usable delivery: the first stage not yet succeeded and failed attempts."""
    done = history.groupBy("delivery_id").agg(
        *[F.max(F.when((F.col("stage") == s) & (F.col("status") == "succeeded"), 1).otherwise(0)).alias(f"_{s}") for s in STAGES],
        F.count_if(F.col("status").isin("failed", "started")).alias("failed_attempts"),
    )
    plan = usable.select("delivery_id").join(done, "delivery_id", "left")
    first_missing = F.coalesce(*[F.when(F.coalesce(F.col(f"_{s}"), F.lit(0)) == 0, F.lit(s)) for s in STAGES])
    return plan.select(
        "delivery_id",
        first_missing.alias("resume_stage"),
        F.coalesce("failed_attempts", F.lit(0)).cast("bigint").alias("failed_attempts"),
    ).where(F.col("resume_stage").isNotNull())


def read_history(spark, base: DataFrame, appended_path: str) -> DataFrame:
    """The given load history plus the records this library appended to ``appended_path``."""
    # Appending no rows creates the folder on the first run, so the read below
    # never depends on whether an earlier run got that far.
    spark.createDataFrame([], HISTORY_SCHEMA).write.mode("append").parquet(appended_path)
    appended = spark.read.schema(HISTORY_SCHEMA).parquet(appended_path)
    return base.select(*HISTORY_SCHEMA.fieldNames()).unionByName(appended)


def _write_partitioned(df: DataFrame, path: str) -> None:
    """Replace exactly the deliveries present in ``df`` under a delivery-partitioned folder."""
    (
        df.withColumn("_delivery", F.col("delivery_id"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_delivery")
        .parquet(path)
    )


def incremental_delivery_load(job: FeedJob, state_root: str) -> DataFrame:
    """Run only the missing stages of each incomplete delivery.

    Layers under ``state_root`` are partitioned by delivery and written with
    dynamic partition overwrite, so each stage writes a delivery at most once
    and a rerun after a stop replaces instead of doubling.  Every stage run
    appends one history record; a second run right after a successful one
    finds nothing to do.  Stages are recomputed from the raw lines of the
    deliveries concerned (the parse is cheap and deterministic), so the result
    does not depend on which earlier outputs survived.
    """
    spark = job.spark
    appended = f"{state_root}/history"
    history = read_history(spark, job.tables.history, appended)
    plan = checkpoint(resume_plan(history, job.usable))
    order = F.when(F.col("resume_stage") == "bronze", 0)
    for i, s in enumerate(STAGES):
        order = order.when(F.col("resume_stage") == s, i)
    plan = plan.withColumn("_from", order)

    lines = job.lines.join(sized_broadcast(plan.select("delivery_id", "_from")), "delivery_id")
    bronze = checkpoint(job.validator.bronze(lines, keep=("_from",)))
    silver = job.silver_of(bronze.drop("_from")).join(sized_broadcast(plan.select("delivery_id", "_from")), "delivery_id")
    written = []
    run_started = int(time.time() * 1_000_000)
    stage_frames = {
        "bronze": bronze,
        "silver": silver,
        "gold": silver,
        "documents": silver,
    }
    for i, stage in enumerate(STAGES):
        rows = stage_frames[stage].where(F.col("_from") <= i)
        started = time.time()
        if stage == "documents":
            docs = refine.gold_to_documents(rows.drop("_from"))
            layers.upsert_documents(docs, f"{state_root}/documents")
        else:
            _write_partitioned(rows.drop("_from"), f"{state_root}/{stage}")
        counts = rows.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("rows_written"))
        runs = plan.where(F.col("_from") <= i).select("delivery_id").join(counts, "delivery_id", "left")
        runs = runs.select(
            "delivery_id", F.lit(stage).alias("stage"), F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written")
        )
        runs = checkpoint(runs)
        written.append(runs)
        finished = time.time()
        record = runs.select(
            # One run id per delivery for this restart, shared by its stages.
            F.xxhash64(F.lit(run_started), "delivery_id").alias("run_id"),
            "delivery_id",
            "stage",
            F.lit("succeeded").alias("status"),
            F.timestamp_micros(F.lit(int(started * 1_000_000))).alias("started_at"),
            F.timestamp_micros(F.lit(int(finished * 1_000_000))).alias("finished_at"),
            F.lit(None).cast("string").alias("error_message"),
        )
        layers.append_layer(record, appended)
    out = written[0]
    for w in written[1:]:
        out = out.unionByName(w)
    return out


def document_upsert(job: FeedJob, store: str, gold: DataFrame | None = None) -> DataFrame:
    """Export gold documents keyed by delivery and line; reruns replace, never duplicate."""
    gold = job.gold if gold is None else gold
    docs = refine.gold_to_documents(gold)
    layers.upsert_documents(docs, store)
    return layers.read_upserted_documents(job.spark, store, docs.schema).select(*docs.columns)


def bronze_with_metadata(job: FeedJob, run_id: int, ingested_at) -> DataFrame:
    """Bronze keys wrapped with source file, record hash, layout labels and run stamp."""
    v = job.validator
    client = by_layout({lid: (lay.client_name, F.lit(lay.client_name)) for lid, lay in v.layouts.items()})
    rtype = by_layout({lid: (lay.record_type, F.lit(lay.record_type)) for lid, lay in v.layouts.items()})
    rows = job.lines.select(
        *KEYS,
        F.sha2(F.col("value"), 256).alias("_record_hash"),
        client.cast("string").alias("_client_name"),
        rtype.cast("string").alias("_record_type"),
    )
    rows = job.with_delivery(rows, "file_name").withColumnRenamed("file_name", "_source_file")
    return rows.select(
        *KEYS,
        "_source_file",
        "_record_hash",
        "_client_name",
        "_record_type",
        F.lit(run_id).cast("bigint").alias("_run_id"),
        F.lit(ingested_at).cast("timestamp").alias("_ingested_at"),
    )
