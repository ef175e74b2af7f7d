"""Data-quality reports over validated lines: audit, metrics, profiles and reject reviews.

All reports aggregate with Spark's partial (map-side) aggregation, so a very
large delivery, sender or employer group is pre-summed in every task before
anything is shuffled.  No report exposes field values except the value shapes,
which keep only the pattern of digits and letters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions import rules
from feedlake.operators.validate import KEYS, FeedValidator, by_layout
from feedlake.session import sized_broadcast, utc_date


def validation_audit(bronze: DataFrame) -> DataFrame:
    """One row per rule violation: keys, the line's reaction, and the violation.

    ``inline_outer`` plus a filter above it keeps the optimizer from pushing a
    size test on ``violations`` below the validation projection.
    """
    out = bronze.select(*KEYS, "reaction_type", F.inline_outer("violations"))
    return out.where(F.col("field").isNotNull()).select(
        *KEYS, "reaction_type", "field", "rule", "reaction_code", "reaction"
    )


def _zero_filled(counts: DataFrame, deliveries: DataFrame, cols) -> DataFrame:
    out = deliveries.select("delivery_id").join(counts, "delivery_id", "left")
    return out.select("delivery_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def run_metrics(bronze: DataFrame, usable: DataFrame) -> DataFrame:
    """Per usable delivery: lines, loaded, reported, rejected and violations."""
    counts = bronze.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reaction_type") == "Load").alias("loaded"),
        F.count_if(F.col("reaction_type") == "Report").alias("reported"),
        F.count_if(F.col("reaction_type") == "Reject").alias("rejected"),
        # Counting one leaf of the violations lets Parquet read that column only.
        F.sum(F.size(F.col("violations.field"))).alias("violations"),
    )
    return _zero_filled(counts, usable, ["lines", "loaded", "reported", "rejected", "violations"])


def field_failure_counts(judged: DataFrame, usable: DataFrame, v: FeedValidator) -> DataFrame:
    """Per usable delivery and checked field of its layout: how many lines fail it.

    One aggregate of per-field sums per delivery, then a small unpivot, instead
    of exploding every line into one row per field.
    """
    sums = judged.groupBy("delivery_id").agg(*[F.sum(F.col(v.flag_name(n)).cast("long")).alias(v.flag_name(n)) for n in v.all_fields])
    failures = F.array(*[F.struct(F.lit(n).alias("field"), F.col(v.flag_name(n)).alias("failures")) for n in v.all_fields])
    per_field = sums.select("delivery_id", F.inline(failures))
    elem = "array<struct<field:string,rule:string>>"
    fields = by_layout(
        {
            lid: (
                tuple((f.name, f.rule) for f in lay.fields if f.checked),
                F.array(*[F.struct(F.lit(f.name).alias("field"), F.lit(f.rule).alias("rule")) for f in lay.fields if f.checked])
                if any(f.checked for f in lay.fields)
                else F.array().cast(elem),
            )
            for lid, lay in v.layouts.items()
        }
    )
    expected = usable.select("delivery_id", "layout_id").select("delivery_id", F.inline(fields))
    out = expected.join(per_field, ["delivery_id", "field"], "left")
    return out.select("delivery_id", "field", "rule", F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"))


def line_hygiene_counts(lines: DataFrame, usable: DataFrame, v: FeedValidator) -> DataFrame:
    """Per usable delivery: counts of framing and encoding defects of its raw lines."""
    clean = rules.clean_line(F.col("value"))
    flags = lines.select(
        "delivery_id",
        F.col("value").startswith(rules.BOM).alias("bom"),
        F.col("value").endswith("\r").alias("cr"),
        (F.trim(clean) == "").alias("blank"),
        (F.length(clean) - v.record_length()).alias("excess"),
        F.col("value").contains("\t").alias("tab"),
        clean.rlike("[^\\x00-\\x7F]").alias("non_ascii"),
    )
    counts = flags.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("bom").alias("with_bom"),
        F.count_if("cr").alias("with_cr"),
        F.count_if("blank").alias("blank"),
        F.count_if(F.col("excess") < 0).alias("short"),
        F.count_if(F.col("excess") > 0).alias("long"),
        F.count_if("tab").alias("with_tab"),
        F.count_if("non_ascii").alias("non_ascii"),
    )
    return _zero_filled(counts, usable, ["lines", "with_bom", "with_cr", "blank", "short", "long", "with_tab", "non_ascii"])


def line_hash(col=None):
    """Lower-case hex SHA-256 of the cleaned line text as UTF-8."""
    return F.sha2(rules.clean_line(F.col("value") if col is None else col), 256)


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Cleaned texts that occur on two or more lines of one delivery, by hash only."""
    hashed = lines.select("delivery_id", "line_no", line_hash().alias("line_hash"))
    grouped = hashed.groupBy("delivery_id", "line_hash").agg(
        F.count(F.lit(1)).alias("occurrences"), F.min("line_no").alias("first_line_no")
    )
    return grouped.where(F.col("occurrences") >= 2)


def duplicate_member_ids(parsed_with_hash: DataFrame) -> DataFrame:
    """Member ids on two or more lines of one delivery, with how many distinct texts."""
    rows = parsed_with_hash.where(F.col("memberId") != "")
    grouped = rows.groupBy("delivery_id", "memberId").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("_line_hash").alias("distinct_lines")
    )
    return grouped.where(F.col("lines") >= 2)


def field_profile(parsed: DataFrame, fields) -> DataFrame:
    """Per field over all parsed lines: blanks, distinct non-blank values, length range."""
    long = parsed.select(*fields).unpivot([], list(fields), "field", "value")
    nb = F.when(F.col("value") != "", F.col("value"))
    return long.groupBy("field").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("value") == "").alias("blank"),
        F.count_distinct(nb).alias("distinct_values"),
        F.min(F.length(nb)).alias("min_length"),
        F.max(F.length(nb)).alias("max_length"),
    )


def invalid_value_shapes(judged: DataFrame, v: FeedValidator) -> DataFrame:
    """Occurrences of each value shape per field and failing rule."""
    failing = judged.select(F.explode_outer(v.failing_values()).alias("f")).where(F.col("f").isNotNull())
    shaped = failing.select("f.field", "f.rule", rules.value_shape(F.col("f.value")).alias("shape"))
    return shaped.groupBy("field", "rule", "shape").agg(F.count(F.lit(1)).alias("occurrences"))


def reaction_code_counts(bronze_with_client: DataFrame) -> DataFrame:
    """Per sender and reaction code: violations, and lines having at least one.

    Codes are de-duplicated within each line before the shuffle, so only one
    aggregation exchange is needed and no distinct count.
    """
    codes = F.transform("violations", lambda x: x["reaction_code"])
    per_line = bronze_with_client.select(
        "client_name", codes.alias("codes"), F.explode_outer(F.array_distinct(codes)).alias("reaction_code")
    )
    per_line = per_line.where(F.col("reaction_code").isNotNull()).select(
        "client_name",
        "reaction_code",
        F.size(F.filter("codes", lambda c: c == F.col("reaction_code"))).alias("n"),
    )
    return per_line.groupBy("client_name", "reaction_code").agg(
        F.sum("n").cast("bigint").alias("violations"), F.count(F.lit(1)).alias("lines")
    )


def reject_rate_by_client_month(judged_with_delivery: DataFrame) -> DataFrame:
    """Lines, rejects, reports and reject rate per sender and business month."""
    month = F.trunc(F.coalesce(F.col("business_date"), utc_date("received_at")), "month")
    g = judged_with_delivery.groupBy("client_name", month.alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reaction_type") == "Reject").alias("rejected"),
        F.count_if(F.col("reaction_type") == "Report").alias("reported"),
    )
    return g.withColumn("reject_rate", F.col("rejected") / F.col("lines"))


def reject_counts_by_group(judged: DataFrame) -> DataFrame:
    """Lines, rejects and reports per employer group ('' is its own group)."""
    return judged.groupBy("groupId").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reaction_type") == "Reject").alias("rejected"),
        F.count_if(F.col("reaction_type") == "Report").alias("reported"),
    )


def reject_examples_per_code(judged: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` rejected lines per validation status, by (delivery_id, line_no).

    Spark keeps at most ``k`` candidates per status in each task before it shuffles
    them, so a status that covers most rejected lines never lands in one task.
    """
    rejected = judged.where(F.col("reaction_type") == "Reject").select("validation_status", *KEYS)
    w = Window.partitionBy("validation_status").orderBy("delivery_id", "line_no")
    ranked = rejected.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("validation_status", "rank", *KEYS)


def reject_quarantine(bronze_with_value: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rejected lines with their raw text, delivery file name and all reasons."""
    rej = bronze_with_value.where(F.col("reaction_type") == "Reject")
    out = rej.join(sized_broadcast(manifest.select("delivery_id", "file_name")), "delivery_id")
    return out.select(*KEYS, "file_name", "value", "validation_status", "violations")


def stage_duration_stats(history: DataFrame) -> DataFrame:
    """Per stage: attempts, successes, failures, cut-off runs and time spent."""
    secs = F.when(
        F.col("finished_at").isNotNull(),
        (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0),
    )
    return history.groupBy("stage").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "succeeded").alias("succeeded"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "started").alias("cut_off"),
        F.coalesce(F.sum(secs), F.lit(0.0)).alias("total_seconds"),
        F.max(secs).alias("max_seconds"),
    )
