"""Withdrawn deliveries leave every layer, and members get their earlier records back."""

from feedlake.operators import refine
from feedlake.operators.members import STATE_COLUMNS, latest_member_state
from feedlake.plans.feed import FeedJob
from feedlake.plans.withdrawal import LoadedFeed, newest_deliveries
from feedlake.session import new_run_folder
from feedlake.sinks.buckets import BucketedTable

from .helpers import assert_same_rows, spark_rows


def test_as_if_the_deliveries_had_never_been_loaded(spark, data_dir):
    job = FeedJob.read(spark, f"{data_dir}/odd")
    feed = LoadedFeed.load(job, new_run_folder(spark, "withdrawal"))
    ids = newest_deliveries(job.usable)
    after, changed = feed.withdraw(ids)
    rest = job.with_deliveries(job.manifest.join(ids, "delivery_id", "left_anti"))
    for name, want in (("bronze", rest.bronze), ("silver", rest.silver), ("gold", rest.gold), ("documents", refine.gold_to_documents(rest.gold))):
        assert_same_rows(spark_rows(after.read(name), want.columns), spark_rows(want))
    state = latest_member_state(after.records(rest.gold))
    assert_same_rows(spark_rows(after.read("members"), STATE_COLUMNS), spark_rows(state))

    before = {(r.client_name, r.memberId): r.delivery_id for r in feed.read("members").collect()}
    now = {(r.client_name, r.memberId): (r.delivery_id, r.line_no) for r in state.collect()}
    gone = {r.delivery_id for r in ids.collect()}
    want = {(*key, old, *now.get(key, (None, None))) for key, old in before.items() if old in gone}
    assert {tuple(r) for r in changed.collect()} == want and any(w[3] is None for w in want) and any(w[3] for w in want)

    again, none = after.withdraw(ids)
    assert none.count() == 0
    for name in ("bronze", "documents", "members"):
        assert_same_rows(spark_rows(again.read(name)), spark_rows(after.read(name)))


def test_rows_in_buckets_stay_there(spark):
    rows = spark.range(300).selectExpr("id % 40 AS delivery_id", "id AS x")
    root = new_run_folder(spark, "in-buckets")
    stored = BucketedTable(f"{root}/a", ["delivery_id"], 8).replace(rows, 0)
    table = BucketedTable(f"{root}/b", ["delivery_id"], 8, "json")
    assert_same_rows(spark_rows(table.replace(stored, 0, in_buckets=True)), spark_rows(rows))
    one = table.read(spark, 0, {3})
    assert one.count() and not one.where(table.bucket() != 3).count()
