"""Laws of the load: layer sizes, reruns, document export and restarts."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from feedlake.operators import refine
from feedlake.plans import medallion
from feedlake.plans.feed import FeedJob
from feedlake.sinks import layers

from .helpers import spark_rows


def _folders():
    return medallion.LoadFolders.under(tempfile.mkdtemp(prefix="feedlake-load-"))


def test_medallion_laws_and_rerun(spark, data_dir):
    job = FeedJob.read(spark, f"{data_dir}/odd")
    out = _folders()
    gold = medallion.run_medallion(job, out)
    read = spark.read.parquet
    bronze = read(out.bronze)
    usable_lines = job.lines.count()
    assert bronze.count() == usable_lines
    rejected = bronze.where("reaction_type = 'Reject'").count()
    silver = read(out.silver)
    assert silver.count() + rejected == usable_lines
    assert spark_rows(gold) == spark_rows(silver)
    docs = spark.read.json(out.documents)
    assert docs.count() == gold.count()
    audit = read(out.audit)
    assert audit.count() == bronze.select(F.sum(F.size("violations"))).first()[0]
    metrics = read(out.metrics)
    totals = metrics.agg(*[F.sum(c) for c in ("lines", "loaded", "reported", "rejected")]).first()
    assert totals[0] == usable_lines == totals[1] + totals[2] + totals[3]
    assert read(out.quarantine).count() == job.quarantine.count()
    before = {name: spark_rows(read(getattr(out, name))) for name in ("bronze", "silver", "gold")}
    gold_rows = gold.count()
    medallion.run_medallion(job, out)
    for name, rows in before.items():
        assert spark_rows(read(getattr(out, name))) == rows, name
    # Documents are appended: a rerun holds each document twice.
    assert spark.read.json(out.documents).count() == 2 * gold_rows


def test_documents_keep_nulls_and_iso_dates(spark, data_dir):
    job = FeedJob.read(spark, f"{data_dir}/sf0.001")
    docs = refine.gold_to_documents(job.gold)
    folder = tempfile.mkdtemp(prefix="feedlake-docs-") + "/docs"
    layers.write_documents(docs, folder)
    text = spark.read.text(folder)
    lines = [r.value for r in text.collect()]
    assert len(lines) == job.gold.count()
    assert all('"terminationDate":' in s for s in lines)
    back = layers.read_documents(spark, folder, docs.schema)
    assert back.where("dateOfBirth IS NOT NULL AND dateOfBirth NOT RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}T00:00:00.000Z$'").count() == 0


def test_empty_document_export_succeeds(spark, data_dir):
    job = FeedJob.read(spark, f"{data_dir}/sf0.001")
    docs = refine.gold_to_documents(job.gold).limit(0)
    folder = tempfile.mkdtemp(prefix="feedlake-docs-") + "/docs"
    assert layers.write_documents(docs, folder)
    assert layers.read_documents(spark, folder, docs.schema).count() == 0


def test_iso_text_of_instants_ignores_session_zone(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 5), dt.datetime(2024, 3, 10, 6, 30, 1, 987654))], "d date, t timestamp"
    )
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = refine.format_temporal_iso(spark.createDataFrame(df.collect(), df.schema)).first()
        # The instant was built in UTC above; the New York session must still show UTC.
        expected_t = refine.format_temporal_iso(df).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert out.d == "2024-01-05T00:00:00.000Z"
    assert expected_t == "2024-03-10T06:30:01.987Z"


def test_document_upsert_never_duplicates(spark, data_dir):
    job = FeedJob.read(spark, f"{data_dir}/sf0.001")
    store = tempfile.mkdtemp(prefix="feedlake-store-") + "/docs"
    gold = job.gold
    first = spark_rows(medallion.document_upsert(job, store, gold))
    # A partial rerun (some deliveries only), then a full one.
    some = [r.delivery_id for r in gold.select("delivery_id").distinct().limit(3).collect()]
    medallion.document_upsert(job, store, gold.where(F.col("delivery_id").isin(some)))
    again = medallion.document_upsert(job, store, gold)
    assert spark_rows(again) == first == spark_rows(refine.gold_to_documents(gold))


def test_incremental_load_runs_missing_stages_once(spark, data_dir):
    job = FeedJob.read(spark, f"{data_dir}/sf0.001")
    state = tempfile.mkdtemp(prefix="feedlake-state-")
    plan = {r.delivery_id: r.resume_stage for r in medallion.resume_plan(job.tables.history, job.usable).collect()}
    first = medallion.incremental_delivery_load(job, state).collect()
    assert {r.delivery_id for r in first} == set(plan)
    order = list(medallion.STAGES)
    for r in first:
        assert order.index(r.stage) >= order.index(plan[r.delivery_id])
    lines = {r.delivery_id: r.n for r in job.lines.groupBy("delivery_id").agg(F.count("*").alias("n")).collect()}
    kept = {r.delivery_id: r.n for r in job.silver.groupBy("delivery_id").agg(F.count("*").alias("n")).collect()}
    for r in first:
        want = lines.get(r.delivery_id, 0) if r.stage == "bronze" else kept.get(r.delivery_id, 0)
        assert r.rows_written == want
    assert medallion.incremental_delivery_load(job, state).count() == 0
