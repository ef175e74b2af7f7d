"""Ready-made jobs over a folder of feed tables.

Each function takes a ``SparkSession`` and the folder that holds
``feed_layouts``, ``feed_deliveries``, ``feed_lines`` and ``load_history`` as
Parquet, and returns a DataFrame.  Jobs that write layers write into a fresh
folder under the session's shared checkpoint folder and return what they read
back.
"""

from __future__ import annotations

import os
import secrets
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.layout import DATE_FIELDS, MEMBER_FIELDS
from feedlake.operators import corrections, deidentify, enrollment, layout_impact
from feedlake.operators import deliveries as dl
from feedlake.operators import layouts as lo
from feedlake.operators import members as mb
from feedlake.operators import quality as qa
from feedlake.operators import profiling, refine, sketches
from feedlake.operators.validate import KEYS, FeedValidator
from feedlake.plans import medallion
from feedlake.plans.feed import FeedJob
from feedlake.plans.upsert import MemberTable
from feedlake.plans.withdrawal import LoadedFeed, newest_deliveries
from feedlake.session import new_run_folder
from feedlake.sinks import fixed_width, layers

BRONZE_COLUMNS = (*KEYS, *MEMBER_FIELDS, "validation_status", "reaction_type", "violations")


def _job(spark: SparkSession, folder: str, policy: str = "documented") -> FeedJob:
    return FeedJob.read(spark, folder, policy)


# ---- the load and its layers ------------------------------------------------


def member_feed_medallion(spark: SparkSession, folder: str) -> DataFrame:
    """Whole load under the documented policy; returns gold."""
    job = _job(spark, folder)
    return medallion.run_medallion(job, medallion.LoadFolders.under(new_run_folder(spark, "medallion")))


def member_feed_medallion_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Whole load under the compat policy (the last listed field decides); returns gold."""
    job = _job(spark, folder, "compat")
    return medallion.run_medallion(job, medallion.LoadFolders.under(new_run_folder(spark, "medallion-compat")))


def feed_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Validate layouts, quarantine unusable deliveries, write bronze, read it back."""
    job = _job(spark, folder)
    out = new_run_folder(spark, "bronze")
    layers.write_layer(job.quarantine, f"{out}/quarantine")
    return layers.write_layer(job.bronze, f"{out}/bronze")


def _stored_bronze(spark: SparkSession, job: FeedJob, name: str) -> tuple[DataFrame, str]:
    out = new_run_folder(spark, name)
    return layers.write_layer(job.bronze, f"{out}/bronze"), out


def bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver from stored bronze: kept rows, record fields, typed dates; written and read back."""
    job = _job(spark, folder)
    bronze, out = _stored_bronze(spark, job, "silver")
    return layers.write_layer(job.silver_of(bronze), f"{out}/silver")


def silver_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Gold as a one-to-one copy of stored silver."""
    job = _job(spark, folder)
    bronze, out = _stored_bronze(spark, job, "gold")
    layers.write_layer(job.silver_of(bronze), f"{out}/silver")
    return layers.write_layer(refine.silver_to_gold(spark.read.parquet(f"{out}/silver")), f"{out}/gold")


def gold_to_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Gold rows as flat documents with ISO-8601 dates, appended to a document folder."""
    gold = silver_to_gold(spark, folder)
    docs = refine.gold_to_documents(gold)
    out = new_run_folder(spark, "documents")
    layers.write_documents(docs, out)
    return layers.read_documents(spark, out, docs.schema)


def sink_bronze(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    out = new_run_folder(spark, "sink-bronze")
    return layers.write_layer(job.bronze, out)


def sink_silver(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    out = new_run_folder(spark, "sink-silver")
    return layers.write_layer(job.silver, out)


def sink_gold(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    out = new_run_folder(spark, "sink-gold")
    layers.write_layer(job.silver, f"{out}/silver")
    return layers.write_layer(refine.silver_to_gold(spark.read.parquet(f"{out}/silver")), f"{out}/gold")


def sink_documents(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    docs = refine.gold_to_documents(job.gold)
    out = new_run_folder(spark, "sink-documents")
    layers.write_documents(docs, out)
    return layers.read_documents(spark, out, docs.schema)


def document_upsert(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    return medallion.document_upsert(job, new_run_folder(spark, "document-store"))


def validation_audit(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    bronze, out = _stored_bronze(spark, job, "audit")
    return layers.write_layer(qa.validation_audit(bronze), f"{out}/audit")


def run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    bronze, out = _stored_bronze(spark, job, "metrics")
    return layers.write_layer(qa.run_metrics(bronze, job.usable), f"{out}/metrics")


def bronze_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze keys with source file, record hash, layout labels and a fixed run stamp."""
    job = _job(spark, folder)
    return medallion.bronze_with_metadata(job, run_id=1, ingested_at=datetime(2025, 1, 1, tzinfo=timezone.utc))


def reject_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    rows = qa.reject_quarantine(job.validator.bronze(job.lines, keep=("value",)), job.manifest)
    out = new_run_folder(spark, "reject-quarantine")
    return layers.write_layer(rows, out)


def incremental_delivery_load(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    return medallion.incremental_delivery_load(job, new_run_folder(spark, "incremental"))


def resume_plan(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    return medallion.resume_plan(job.tables.history, job.usable)


# ---- single steps -----------------------------------------------------------


def parse_fixed_width(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).parsed


def _rule(rule: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        job = _job(spark, folder)
        return job.validator.rule_rows(job.validator.parse(job.lines), rule)

    run.__name__ = f"rule_{rule}"
    run.__doc__ = f"One row per line and field whose rule is {rule}, with whether it fails."
    return run


rule_required = _rule("required")
rule_date = _rule("date")
rule_list = _rule("list")
rule_length_bounds = _rule("checkStringLengthBounds")
rule_regex = _rule("regex")
rule_optional = _rule("optional")


def validation_status(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).judged.select(*KEYS, "validation_status")


def disposition_compat(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder, "compat").judged.select(*KEYS, "validation_status", "reaction_type")


def disposition_per_rule(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    return job.bronze.select(*KEYS, "reaction_type", "violations")


def filter_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return refine.filter_rejects(_job(spark, folder).bronze)


def drop_control_columns(spark: SparkSession, folder: str) -> DataFrame:
    return refine.drop_control_columns(refine.filter_rejects(_job(spark, folder).bronze))


def cast_dates(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    return job.validator.cast_dates(job.parsed.select(*KEYS, *DATE_FIELDS))


def format_temporal_iso(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    m = job.manifest.select("delivery_id", "client_name", "file_name", "layout_id", "business_date", "received_at")
    return refine.format_temporal_iso(m)


# ---- layouts and deliveries -------------------------------------------------


def layout_validation(spark: SparkSession, folder: str) -> DataFrame:
    return lo.layout_validation(_job(spark, folder).tables.layouts)


def layout_fields(spark: SparkSession, folder: str) -> DataFrame:
    return lo.layout_fields(_job(spark, folder).tables.layouts)


def layout_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    return lo.layout_version_diff(_job(spark, folder).tables.layouts)


def delivery_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    return layers.write_layer(job.quarantine, new_run_folder(spark, "delivery-quarantine"))


def resent_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    return dl.resent_deliveries(job.tables.deliveries, job.tables.lines)


def late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return dl.late_deliveries(_job(spark, folder).tables.deliveries)


def out_of_order_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return dl.out_of_order_deliveries(_job(spark, folder).tables.deliveries)


# ---- quality reports ----------------------------------------------------------


def field_failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    return qa.field_failure_counts(job.judged, job.usable, job.validator)


def line_hygiene_counts(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    return qa.line_hygiene_counts(job.lines, job.usable, job.validator)


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    return qa.duplicate_lines(_job(spark, folder).lines)


def duplicate_member_ids(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    lines = job.lines.withColumn("_line_hash", qa.line_hash())
    return qa.duplicate_member_ids(job.validator.parse(lines, keep=("_line_hash",)))


def field_profile(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    return qa.field_profile(job.parsed, MEMBER_FIELDS)


def invalid_value_shapes(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    return qa.invalid_value_shapes(job.judged, job.validator)


def reaction_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    return qa.reaction_code_counts(job.with_delivery(job.bronze, "client_name"))


def reject_rate_by_client_month(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    judged = job.judged.select("delivery_id", "reaction_type")
    return qa.reject_rate_by_client_month(job.with_delivery(judged, "client_name", "business_date", "received_at"))


def reject_counts_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return qa.reject_counts_by_group(_job(spark, folder).judged)


def reject_examples_per_code(spark: SparkSession, folder: str) -> DataFrame:
    return qa.reject_examples_per_code(_job(spark, folder).judged)


def stage_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    return qa.stage_duration_stats(_job(spark, folder).tables.history)


def policy_verdict_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose documented verdict differs from the coded one, from one parse."""
    job = _job(spark, folder)
    doc = job.validator
    compat = FeedValidator(job.catalog, "compat", job.fields, flag_prefix="_compat_fails_")
    parsed = doc.parse(job.lines)
    both = compat.flag(doc.flag(parsed))
    both = both.withColumn("documented", doc.reaction())
    both = both.withColumn("validation_status", compat.status()).withColumn("compat", compat.reaction())
    return both.where(F.col("documented") != F.col("compat")).select(*KEYS, "documented", "compat")


# ---- members ------------------------------------------------------------------


def _records(job: FeedJob) -> DataFrame:
    gold = job.gold
    return mb.member_records(job.with_delivery(gold, "client_name", "effective_date", "received_at"))


def latest_member_state(spark: SparkSession, folder: str) -> DataFrame:
    return mb.latest_member_state(_records(_job(spark, folder)))


def gold_upsert_by_member(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    table = MemberTable(new_run_folder(spark, "member-table"))
    return table.merge_in_arrival_batches(_records(job), job.manifest)


def member_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    return mb.member_history_scd2(_records(_job(spark, folder)))


def member_changes_between_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return mb.member_changes_between_deliveries(_records(_job(spark, folder)))


def member_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    return mb.member_field_changes(_records(_job(spark, folder)))


def active_coverage_on_date(spark: SparkSession, folder: str) -> DataFrame:
    return mb.active_coverage_on_date(_records(_job(spark, folder)), date(2025, 6, 30))


def monthly_enrollment_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    return mb.monthly_enrollment_by_plan(_records(_job(spark, folder)))


def group_enrollment_counts(spark: SparkSession, folder: str) -> DataFrame:
    return mb.group_enrollment_counts(mb.latest_member_state(_records(_job(spark, folder))))


def family_roster(spark: SparkSession, folder: str) -> DataFrame:
    return mb.family_roster(mb.latest_member_state(_records(_job(spark, folder))))


def coverage_spans(spark: SparkSession, folder: str) -> DataFrame:
    return mb.coverage_spans(_records(_job(spark, folder)))


def approx_distinct_members_by_client(spark: SparkSession, folder: str) -> DataFrame:
    return mb.approx_distinct_members_by_client(_records(_job(spark, folder)))


def approx_member_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return mb.approx_member_age_quantiles(mb.latest_member_state(_records(_job(spark, folder))))


def member_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return mb.member_identity_clusters(_records(_job(spark, folder)))


def approx_field_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_field_cardinality(_job(spark, folder).parsed, MEMBER_FIELDS)


def approx_heavy_groups(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_heavy_groups(_job(spark, folder).parsed)


# ---- operations profiles ------------------------------------------------------


def layout_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Proposed field boundaries of deliveries without a usable layout, with the closest known layout."""
    job = _job(spark, folder)
    return profiling.layout_inference(job.spread_lines, job.quarantine, lo.layout_fields(job.tables.layouts))


def delivery_anomaly_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries whose defect rates depart from their sender's usual deliveries."""
    job = _job(spark, folder)
    return profiling.delivery_anomalies(profiling.delivery_defect_profile(job.lines, job.validator), job.manifest)


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Uncovered days between each member's coverage spans."""
    return mb.coverage_gaps(mb.coverage_spans(_records(_job(spark, folder))))


# ---- enrollment corrections and outbound data ---------------------------------


def _state(spark: SparkSession, folder: str) -> DataFrame:
    return mb.latest_member_state(_records(_job(spark, folder)))


def retroactive_enrollment_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """Members billed at each month end against those now known to be covered, per employer group."""
    return enrollment.retroactive_adjustments(_records(_job(spark, folder)))


def dependents_without_subscriber(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a spouse or dependent is covered but no subscriber of the family."""
    return enrollment.dependents_without_subscriber(_state(spark, folder))


def open_member_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Members whose newest line was rejected, with its violations and the record still in use."""
    job = _job(spark, folder)
    sent = job.with_delivery(corrections.member_lines(job.lines, job.validator), "client_name", "effective_date", "received_at")
    return corrections.open_member_rejects(sent)


def layout_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each sender another layout's rules would newly reject or accept."""
    job = _job(spark, folder)
    return layout_impact.layout_change_impact(job.lines, job.manifest, job.validator)


def outbound_eligibility_file(spark: SparkSession, folder: str) -> DataFrame:
    """Current member records written as fixed-width files, one folder per sender, in the newest standard layout."""
    job = _job(spark, folder)
    layout = lo.newest_layout(job.tables.layouts, job.catalog, "STANDARD")
    return fixed_width.write_outbound_files(mb.latest_member_state(_records(job)), layout, new_run_folder(spark, "outbound")).lines


def deidentified_member_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Traits of current members who share theirs with at least four others, under keyed tokens.

    The key is in MEMBER_TOKEN_SECRET.  Without it one is drawn for this run, and its
    tokens fit those of no other run.
    """
    secret = os.environ.get("MEMBER_TOKEN_SECRET", "").encode() or secrets.token_bytes(32)
    return deidentify.deidentified_extract(_state(spark, folder), secret, k=5)


def delivery_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """A full load, then each sender's last delivery withdrawn; returns the members whose record came from one."""
    job = _job(spark, folder)
    feed = LoadedFeed.load(job, new_run_folder(spark, "rollback"))
    return feed.withdraw(newest_deliveries(job.usable))[1]
