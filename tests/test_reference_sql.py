"""Jobs against independent DuckDB formulations, row for row, on the given tables."""

import pytest

from feedlake.layout import DATE_FIELDS, MEMBER_FIELDS
from feedlake.plans import queries as q
from feedlake.plans import reference_sql as R

from .helpers import assert_same_rows, duck_rows, spark_rows

SCALES = ["sf0.001", "odd"]


def with_text_dates(df):
    return df.withColumns({f: df[f].cast("string") for f in DATE_FIELDS})


CASES = [
    ("parse_fixed_width", q.parse_fixed_width, R.PARSED_FIELDS_SQL),
    ("rule_required", q.rule_required, R.rule_outcomes_sql("required")),
    ("rule_date", q.rule_date, R.rule_outcomes_sql("date")),
    ("rule_list", q.rule_list, R.rule_outcomes_sql("list")),
    ("rule_length_bounds", q.rule_length_bounds, R.rule_outcomes_sql("checkStringLengthBounds")),
    ("rule_regex", q.rule_regex, R.rule_outcomes_sql("regex")),
    ("rule_optional", q.rule_optional, R.rule_outcomes_sql("optional")),
    ("validation_status", q.validation_status, R.LINE_STATUS_SQL),
    ("validation_audit", q.validation_audit, R.VIOLATIONS_SQL),
    ("run_metrics", q.run_metrics, R.DELIVERY_COUNTS_SQL),
    ("field_failure_counts", q.field_failure_counts, R.FIELD_FAILURES_SQL),
    ("reject_counts_by_group", q.reject_counts_by_group, R.GROUP_VERDICTS_SQL),
    ("delivery_quarantine", q.delivery_quarantine, R.QUARANTINE_SQL),
    ("duplicate_lines", q.duplicate_lines, R.DUPLICATE_LINES_SQL),
    ("late_deliveries", q.late_deliveries, R.LATE_DELIVERIES_SQL),
    ("stage_duration_stats", q.stage_duration_stats, R.STAGE_STATS_SQL),
    ("resume_plan", q.resume_plan, R.RESUME_PLAN_SQL),
    ("bronze_to_silver", q.bronze_to_silver, R.SILVER_ROWS_SQL),
    ("cast_dates", q.cast_dates, R.TYPED_DATES_SQL),
    ("disposition_compat", q.disposition_compat, R.COMPAT_DISPOSITION_SQL),
    ("policy_verdict_diff", q.policy_verdict_diff, R.POLICY_DIFF_SQL),
    ("format_temporal_iso", q.format_temporal_iso, R.ISO_MANIFEST_SQL),
    ("line_hygiene_counts", q.line_hygiene_counts, R.LINE_HYGIENE_SQL),
    ("field_profile", q.field_profile, R.FIELD_PROFILE_SQL),
    ("reject_rate_by_client_month", q.reject_rate_by_client_month, R.REJECT_RATE_SQL),
    ("reaction_code_counts", q.reaction_code_counts, R.REACTION_CODES_SQL),
    ("invalid_value_shapes", q.invalid_value_shapes, R.VALUE_SHAPES_SQL),
    ("duplicate_member_ids", q.duplicate_member_ids, R.DUPLICATE_MEMBERS_SQL),
    ("latest_member_state", q.latest_member_state, R.LATEST_MEMBER_SQL),
    ("gold_upsert_by_member", q.gold_upsert_by_member, R.LATEST_MEMBER_SQL),
    ("active_coverage_on_date", q.active_coverage_on_date, R.ACTIVE_COVERAGE_SQL),
    ("group_enrollment_counts", q.group_enrollment_counts, R.GROUP_ENROLLMENT_SQL),
    ("family_roster", q.family_roster, R.FAMILY_ROSTER_SQL),
    ("bronze_metadata", q.bronze_metadata, R.BRONZE_METADATA_SQL),
    ("reject_examples_per_code", q.reject_examples_per_code, R.REJECT_EXAMPLES_SQL),
    ("coverage_spans", q.coverage_spans, R.COVERAGE_SPANS_SQL),
    ("member_history_scd2", q.member_history_scd2, R.MEMBER_HISTORY_SQL),
    ("monthly_enrollment_by_plan", q.monthly_enrollment_by_plan, R.MONTHLY_ENROLLMENT_SQL),
    ("member_changes_between_deliveries", q.member_changes_between_deliveries, R.MEMBER_CHANGES_SQL),
    ("drop_control_columns", q.drop_control_columns, R.KEPT_FIELDS_SQL),
    ("resent_deliveries", q.resent_deliveries, R.RESENT_SQL),
    ("out_of_order_deliveries", q.out_of_order_deliveries, R.OUT_OF_ORDER_SQL),
    ("member_field_changes", q.member_field_changes, R.FIELD_CHANGES_SQL),
    ("coverage_gaps", q.coverage_gaps, R.COVERAGE_GAPS_SQL),
    ("layout_fields", q.layout_fields, R.LAYOUT_FIELDS_SQL),
    ("reject_quarantine", q.reject_quarantine, R.REJECTED_LINES_SQL),
    ("member_feed_medallion_compat", lambda spark, folder: with_text_dates(q.member_feed_medallion_compat(spark, folder)), R.COMPAT_GOLD_SQL),
    ("retroactive_enrollment_adjustments", q.retroactive_enrollment_adjustments, R.RETROACTIVE_SQL),
    ("open_member_rejects", q.open_member_rejects, R.OPEN_REJECTS_SQL),
    ("layout_change_impact", q.layout_change_impact, R.LAYOUT_IMPACT_SQL),
    ("deidentified_member_extract", lambda spark, folder: q.deidentified_member_extract(spark, folder).drop("member_token"), R.COMMON_TRAITS_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, name, job, sql):
    folder = f"{data_dir}/{scale}"
    df = job(spark, folder)
    assert_same_rows(spark_rows(df), duck_rows(folder, sql, df.columns))


def test_silver_columns_and_types(spark, data_dir):
    df = q.bronze_to_silver(spark, f"{data_dir}/sf0.001")
    assert df.columns == ["delivery_id", "line_no", *MEMBER_FIELDS]
    types = dict(df.dtypes)
    assert all(types[f] == "date" for f in DATE_FIELDS)
    assert types["delivery_id"] == "bigint" and types["line_no"] == "int"
