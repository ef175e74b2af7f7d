"""Late and early rows in streams, keyed documents, and values at the edges.  All rows are made up for these tests."""

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedlake.operators import deliveries, layouts, members, quality, refine, sketches
from feedlake.plans import queries as q
from feedlake.plans.feed import SESSION_SETTINGS, FeedJob
from feedlake.plans.upsert import MemberTable
from feedlake.session import new_run_folder
from feedlake.sinks import layers
from feedlake.sources.text import scan_text
from feedlake.streaming import feeds

from .helpers import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def job(spark, data_dir):
    return FeedJob.read(spark, f"{data_dir}/sf0.001")


def stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_quarantine_takes_late_manifest_rows_and_each_delivery_once(spark, job):
    root = new_run_folder(spark, "late-manifest")
    template = job.tables.deliveries.limit(1)
    for n, day in enumerate((30, 20, 10, 30)):
        row = template.withColumn("delivery_id", F.lit(900 + day).cast("long")).withColumn("layout_id", F.lit(None).cast("long"))
        row.withColumn("received_at", F.lit(dt.datetime(2025, 6, day))).coalesce(1).write.mode("append").parquet(f"{root}/in")
        feeds.start_delivery_quarantine(job, stream(spark, f"{root}/in", template.schema), f"{root}/out", f"{root}/chk").awaitTermination()
    assert sorted(r.delivery_id for r in feeds.read_batched(spark, f"{root}/out").collect()) == [910, 920, 930]


def test_lines_wait_for_their_manifest_row(spark, job):
    """Lines and manifest rows in any order, the last of them manifest rows without a line; one more run brings nothing."""
    root = new_run_folder(spark, "early-lines")
    lines, sent = job.tables.lines, job.tables.deliveries
    out = feeds.FeedFolders.under(f"{root}/out")
    steps = [(lines.where("delivery_id % 3 > 0"), sent.where("delivery_id % 4 = 0")), (lines.where("delivery_id % 3 = 0"), sent.where("delivery_id % 4 < 2")), (lines.limit(0), sent), (lines.limit(0), sent)]
    for some_lines, some_rows in steps:
        for rows, name in ((some_lines, "lines"), (some_rows, "deliveries")):
            rows.coalesce(1).write.mode("append").parquet(f"{root}/{name}")
        sources = (stream(spark, f"{root}/lines", lines.schema), stream(spark, f"{root}/deliveries", sent.schema))
        feeds.start_member_feed(job, *sources, out, f"{root}/chk").awaitTermination()
    for layer, want in ((out.bronze, job.bronze), (out.silver, job.silver), (out.gold, job.gold), (out.quarantine, job.quarantine)):
        assert_same_rows(spark_rows(feeds.read_batched(spark, layer), want.columns), spark_rows(want))
    documents = refine.gold_to_documents(job.gold)
    assert_same_rows(spark_rows(layers.read_upserted_documents(spark, out.documents, documents.schema), documents.columns), spark_rows(documents))


def test_a_merge_rewrites_only_buckets_with_new_records(spark, tmp_path):
    record = lambda member, day, plan: ("A", member, day, 1, dt.date(2025, 1, day), plan, dt.datetime(2025, 1, day))
    names = ["client_name", "memberId", "delivery_id", "line_no", "effective_date", "plan", "received_at"]

    def records(rows):
        df = spark.createDataFrame(rows, "client_name string, memberId string, delivery_id long, line_no int, effective_date date, plan string, received_at timestamp")
        return df.select(*(F.col(c) if c in names else F.lit("").alias(c) for c in members.TABLE_COLUMNS))

    table = MemberTable(str(tmp_path), buckets=16)
    first = table.merge(records([record(str(i), 1, "old") for i in range(100)]), 0)
    assert first.count() == 100 and table.merge(records([record("7", 2, "new"), record("x", 2, "new")]), 1).count() == 101
    written = table.bucket_versions(spark, 1)
    assert 1 <= sum(v == 1 for v in written.values()) <= 2 and len(written) == 16
    assert table.read(spark, 0).where("plan = 'new'").count() == 0  # readers of the earlier version see no change
    assert {r.memberId for r in table.merge(records([record("7", 1, "late")]), 2).where("plan = 'new'").collect()} == {"7", "x"}
    assert table.merge(records([]), 3).count() == 101
    assert MemberTable(str(tmp_path / "none")).merge(records([]), 0).count() == 0


def test_documents_are_replaced_by_their_whole_key(spark):
    path = new_run_folder(spark, "keyed-documents")
    write = lambda rows: layers.upsert_documents(spark.createDataFrame(rows, "delivery_id long, line_no int, name string"), path, buckets=4)
    write([(1, 1, "a"), (2, 1, "b")])
    write([(1, 2, None)])
    write([(1, 1, "new")] + [(d, 1, "c") for d in range(3, 200)])
    schema = spark.createDataFrame([], "delivery_id long, line_no int, name string").schema
    rows = {(r.delivery_id, r.line_no): r.name for r in layers.read_upserted_documents(spark, path, schema).collect()}
    assert rows == {(1, 1): "new", (1, 2): None, (2, 1): "b"} | {(d, 1): "c" for d in range(3, 200)}
    assert len(list(Path(path.removeprefix("file:")).rglob("part-*.json.gz"))) <= 4


def test_documents_move_once_to_their_folder(spark, monkeypatch):
    """The rows that a second write merges are shuffled by their folder only."""
    path, merged = new_run_folder(spark, "moved-documents"), []
    monkeypatch.setattr(layers, "write_layer", lambda df, to, write=layers.write_layer: merged.append(df) or write(df, to))
    for name in ("a", "b"):
        layers.upsert_documents(spark.createDataFrame([(1, 1, name)], "delivery_id long, line_no int, name string"), path, buckets=4)
    plan = merged[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 1 and "SortMergeJoin" not in plan


def test_a_byte_order_mark_is_no_foreign_letter(job):
    some = job.usable.limit(1)
    lines = some.select("delivery_id", "layout_id", F.explode(F.array(F.lit("﻿plain"), F.lit("café"))).alias("value"))
    row = quality.line_hygiene_counts(lines, some, job.validator).first()
    assert (row.with_bom, row.non_ascii) == (1, 1)


def test_far_instants_keep_their_day(spark):
    when = spark.sql("select timestamp_micros(253402300799999999) as at, timestamp_micros(-1) as before")
    row = when.select(*(refine.iso_text(F.col(c), when.schema[c].dataType).alias(c) for c in when.columns)).first()
    assert tuple(row) == ("9999-12-31T23:59:59.999Z", "1969-12-31T23:59:59.999Z")


def test_arrival_order_across_a_clock_change(spark):
    # 01:50 summer time comes before 01:10 winter time.
    rows = [(1, "in/a/s/1.txt", "2025-11-02", 1762062600), (2, "in/a/s/2.txt", "2025-10-01", 1762063800)]
    sent = spark.createDataFrame(rows, "delivery_id long, file_name string, day string, at long")
    sent = sent.select("delivery_id", F.lit("a").alias("client_name"), "file_name", F.lit(1).cast("long").alias("layout_id"), F.to_date("day").alias("business_date"), F.timestamp_seconds("at").alias("received_at"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [(r.delivery_id, r.overtaken_by) for r in deliveries.out_of_order_deliveries(sent).collect()] == [(2, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_versions_that_two_layouts_share(spark, job):
    valid = layouts.layout_validation(job.tables.layouts).where("is_valid").select("layout_id")
    text = job.tables.layouts.join(valid, "layout_id").first().layout_json
    other = json.loads(text)
    other["memberFileLayout"][0]["fields"].pop()
    rows = [(i, "a", "m", v, dt.datetime(2025, 1, 1), json.dumps(other) if i % 2 else text) for i, v in ((1, 1), (2, 2), (4, 2), (5, 3))]
    found = layouts.layout_version_diff(spark.createDataFrame(rows, job.tables.layouts.select("layout_id", "client_name", "record_type", "layout_version", "published_at", "layout_json").schema))
    assert {(r.from_layout_id, r.to_layout_id) for r in found.collect()} == {(1, 2), (1, 4), (2, 5), (4, 5)}


def test_member_keys_that_join_to_one_text(spark):
    rows = [("A|B", "C", "1"), ("X", "1", "1"), ("A", "B|C", "2"), ("X", "10", "2")]
    found = members.member_identity_clusters(spark.createDataFrame(rows, "client_name string, memberId string, socialSecurityNumber string"))
    assert {(r.client_name, r.memberId, r.cluster_id, r.cluster_size) for r in found.collect()} == {("A|B", "C", "A|B|C", 2), ("X", "1", "A|B|C", 2), ("A", "B|C", "A|B|C", 2), ("X", "10", "A|B|C", 2)}


def test_only_line_feeds_end_lines(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"one\rstill one\r\ntwo\n\nlast")
    assert sorted(r.value for r in scan_text(spark, str(tmp_path)).collect()) == ["", "last", "one\rstill one", "two"]


def test_field_cardinality_is_exact_when_small_and_near_when_large(spark):
    values = spark.range(60_000).select(F.col("id").cast("string").alias("many"), (F.col("id") % 900).cast("string").alias("few"), F.lit("").alias("none"))
    found = {r.field: r.approx_distinct for r in sketches.approx_field_cardinality(values, values.columns).collect()}
    assert found["few"] == 900 and found["none"] == 0 and abs(found["many"] - 60_000) < 3_000


def test_bucketed_lines_join_a_large_manifest_without_a_shuffle(spark, job, monkeypatch):
    name = "made_up_feed"
    stored = FeedJob(job.tables.bucketed(name, new_run_folder(spark, "bucketed"), buckets=32))
    assert_same_rows(spark_rows(stored.bronze), spark_rows(job.bronze))
    # As with a manifest beyond the bound for broadcasts.
    monkeypatch.setattr(deliveries, "sized_broadcast", lambda df: df)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = stored.lines._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        for part in ("lines", "deliveries"):
            spark.sql(f"DROP TABLE {name}_{part}")


def test_tasks_read_no_more_of_a_larger_feed(spark, tmp_path):
    """As each file counts as 16 MB here, a task may read one of them, however many there are."""
    for table in ("feed_layouts", "feed_deliveries", "load_history"):
        spark.range(1).write.parquet(f"{tmp_path}/{table}.parquet")
    files = 4 * spark.sparkContext.defaultParallelism
    spark.range(files).repartition(files, "id").write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/feed_lines.parquet")
    lines = FeedJob.read(spark, str(tmp_path)).tables.lines
    spark.conf.set("spark.sql.files.openCostInBytes", "16m")
    try:
        assert lines.rdd.getNumPartitions() >= files
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_lines_of_one_large_file_are_spread_over_tasks(spark, tmp_path):
    """Nearly all lines lie in one file that one task reads, beside many small files with a task each."""
    for table in ("feed_layouts", "feed_deliveries", "load_history"):
        spark.range(1).write.parquet(f"{tmp_path}/{table}.parquet")
    files = 4 * spark.sparkContext.defaultParallelism
    for rows in (spark.range(10_000 * files).coalesce(1), spark.range(files).repartition(files, "id")):
        rows.select(F.lit(1).alias("delivery_id"), F.col("id").alias("line_no")).write.option("maxRecordsPerFile", 10_000 * files).mode("append").parquet(f"{tmp_path}/feed_lines.parquet")
    job = FeedJob.read(spark, str(tmp_path))
    spark.conf.set("spark.sql.files.openCostInBytes", "16m")
    try:
        sizes = [r["count"] for r in job.spread_lines.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sum(sizes) == 10_001 * files and max(sizes) < sum(sizes) / 10


STARTS = [
    pytest.param(lambda job, lines, sent, out: feeds.start_bronze_ingest(job, lines, sent, *out), id="bronze"),
    pytest.param(lambda job, lines, sent, out: feeds.start_delivery_metrics(job, lines, sent, out[0], out[2]), id="metrics"),
]


@pytest.mark.parametrize("start", STARTS)
def test_streamed_lines_of_one_file_are_spread_over_tasks(spark, job, monkeypatch, start):
    root, judge, sizes = new_run_folder(spark, "one-file"), job.validator.judge, []

    def counting(lines, *keep):
        sizes.extend(r["count"] for r in lines.groupBy(F.spark_partition_id()).count().collect())
        return judge(lines, *keep)

    monkeypatch.setattr(job.validator, "judge", counting)
    tables = (job.tables.lines, job.tables.deliveries)
    for n, rows in enumerate(tables):
        rows.coalesce(1).write.parquet(f"{root}/{n}")
    outputs = [f"{root}/{name}" for name in ("out", "quarantine", "chk")]
    start(job, *(stream(spark, f"{root}/{n}", rows.schema) for n, rows in enumerate(tables)), outputs).awaitTermination()
    assert sum(sizes) == job.lines.count() and max(sizes) < sum(sizes) / 2


def test_documents_of_a_large_file_are_written_by_many_tasks(spark, job, tmp_path, monkeypatch):
    """Nearly all lines lie in one file that one task reads, beside many small files with a task each."""
    monkeypatch.setitem(SESSION_SETTINGS, "spark.sql.files.openCostInBytes", "16m")
    for table in ("layouts", "deliveries"):
        getattr(job.tables, table).write.parquet(f"{tmp_path}/feed_{table}.parquet")
    job.tables.history.write.parquet(f"{tmp_path}/load_history.parquet")
    files = 4 * spark.sparkContext.defaultParallelism
    other = spark.range(files).repartition(files, "id").select((-F.col("id")).alias("delivery_id"), F.lit(1).alias("line_no"), F.lit("").alias("value"))
    for rows in (job.tables.lines.coalesce(1), other):
        rows.write.mode("append").parquet(f"{tmp_path}/feed_lines.parquet")
    documents = q.sink_documents(spark, str(tmp_path))
    sizes = [r["count"] for r in documents.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == job.gold.count() and max(sizes) < sum(sizes) / 2
