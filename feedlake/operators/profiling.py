"""Profiles for operations: field boundaries of unknown feeds, and unusual deliveries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions import rules
from feedlake.functions.splitting import OTHER, SIGNS, SPACE, count_signs, split_columns
from feedlake.operators.validate import FeedValidator
from feedlake.session import sized_broadcast

WIDEST = 2048  # columns of a record; what lies beyond in a line belongs to no field
_FIELDS = "delivery_id long, field_no int, position int, length int, kind string, fill_rate double"


def column_profile(lines: DataFrame) -> DataFrame:
    """Per delivery and column: how many lines hold each sign there, and in how many a word starts.

    Each task sums up the lines of a delivery before anything is shuffled, so a line
    is never taken apart into rows.  ``signs`` and ``starts`` are arrays that add up.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for delivery, texts in batch.groupby("delivery_id")["line"]:
                signs, starts = count_signs(list(texts))
                columns = {"delivery_id": delivery, "position": range(1, len(signs) + 1), "signs": list(signs), "starts": list(starts.T)}
                yield pd.DataFrame(columns)

    texts = lines.select("delivery_id", F.substring(rules.clean_line(F.col("value")), 1, WIDEST).alias("line"))
    counted = texts.mapInPandas(count, "delivery_id long, position int, signs array<long>, starts array<long>")
    total = lambda name, size: F.array(*(F.sum(F.col(name)[i]) for i in range(size))).alias(name)
    return counted.groupBy("delivery_id", "position").agg(total("signs", SIGNS), total("starts", 2))


def infer_fields(lines: DataFrame) -> DataFrame:
    """Proposed fields per delivery: the split of its columns that explains them at the least cost.

    See ``functions.splitting``.  Records are up to ``WIDEST`` characters wide.  Each field gets its 1-based ``position``, ``length``,
    the ``kind`` of most of its signs and the share of lines that fill its first column.
    """
    sizes = lines.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("lines"))

    def split(columns: pd.DataFrame) -> pd.DataFrame:  # one row per column of a delivery's lines
        columns, n = columns.sort_values("position"), int(columns["lines"].iloc[0])
        counts, starts = np.stack(columns["signs"]), np.stack(columns["starts"]).T
        rows = []
        for i, (at, length) in enumerate(split_columns(counts, starts, n), start=1):
            own = counts[at : at + length].sum(axis=0)
            own[SPACE] = 0
            digits, letters = own[48:58].sum(), own[65:91].sum() + own[97:123].sum() + own[OTHER]
            kind = "digits" if digits >= 0.8 * own.sum() else "letters" if letters >= 0.8 * own.sum() else "mixed"
            rows.append((columns["delivery_id"].iloc[0], i, at + 1, length, kind, 1 - (counts[at, SPACE] + n - counts[at].sum()) / n))
        return pd.DataFrame(rows, columns=["delivery_id", "field_no", "position", "length", "kind", "fill_rate"])

    return column_profile(lines).join(sizes, "delivery_id").groupBy("delivery_id").applyInPandas(split, _FIELDS)


def layout_inference(lines: DataFrame, quarantined: DataFrame, layout_fields: DataFrame) -> DataFrame:
    """Proposed fields of each delivery without a usable layout, with the closest known layout.

    The closest layout is the valid layout whose field start positions coincide
    with most proposed starts (Jaccard share of start positions); it is a hint
    for a data steward, not an assignment.
    """
    todo = lines.join(sized_broadcast(quarantined.select("delivery_id")), "delivery_id")
    fields = infer_fields(todo)
    starts = layout_fields.select("layout_id", "position").distinct()
    n_layout = starts.groupBy("layout_id").agg(F.count(F.lit(1)).alias("n_layout"))
    n_found = fields.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("n_found"))
    hits = fields.join(sized_broadcast(starts), "position").groupBy("delivery_id", "layout_id").agg(F.count(F.lit(1)).alias("hits"))
    score = hits.join(n_layout, "layout_id").join(n_found, "delivery_id").select(
        "delivery_id", "layout_id", (F.col("hits") / (F.col("n_layout") + F.col("n_found") - F.col("hits"))).alias("match_score")
    )
    best = score.groupBy("delivery_id").agg(F.max_by(F.struct("layout_id", "match_score"), F.struct("match_score", F.lit(0) - F.col("layout_id"))).alias("b"))
    out = fields.join(best, "delivery_id", "left")
    return out.select(
        "delivery_id", "field_no", "position", "length", "kind", "fill_rate",
        F.col("b.layout_id").alias("closest_layout_id"), F.col("b.match_score").alias("match_score"),
    )


# Defect rates compared with the sender's usual deliveries.
ANOMALY_METRICS = ("reject_rate", "report_rate", "short_rate", "long_rate", "tab_rate", "non_ascii_rate", "blank_rate")


def delivery_defect_profile(lines: DataFrame, v: FeedValidator) -> DataFrame:
    """Per usable delivery: line count and the share of lines with each defect.

    Defect flags and the verdict come from one projection over the lines, so
    the only exchange is the per-delivery aggregate (pre-summed in each task).
    """
    judged = v.judge(lines, keep=("value",))
    clean = rules.clean_line(F.col("value"))
    rec = v.record_length()
    n = F.count(F.lit(1))
    return judged.groupBy("delivery_id").agg(
        n.alias("lines"),
        (F.count_if(F.col("reaction_type") == "Reject") / n).alias("reject_rate"),
        (F.count_if(F.col("reaction_type") == "Report") / n).alias("report_rate"),
        (F.count_if(F.length(clean) < rec) / n).alias("short_rate"),
        (F.count_if(F.length(clean) > rec) / n).alias("long_rate"),
        (F.count_if(F.col("value").contains("\t")) / n).alias("tab_rate"),
        (F.count_if(clean.rlike("[^\\x00-\\x7F]")) / n).alias("non_ascii_rate"),
        (F.count_if(F.trim(clean) == "") / n).alias("blank_rate"),
    )


def delivery_anomalies(profile: DataFrame, manifest: DataFrame, threshold: float = 3.5, floor: float = 0.01) -> DataFrame:
    """Deliveries whose defect rates depart from their sender's usual ones.

    For each metric the sender's median and median absolute deviation over its
    deliveries give a robust z-score, ``(value - median) / (1.4826 * MAD)``, with
    the deviation floored at ``floor`` so a sender that is usually perfect is not
    flagged for a single odd line.  One row per delivery and flagged metric.
    """
    p = profile.join(sized_broadcast(manifest.select("delivery_id", "client_name")), "delivery_id")
    long = p.unpivot(["delivery_id", "client_name", "lines"], list(ANOMALY_METRICS), "metric", "value")
    med = long.groupBy("client_name", "metric").agg(F.percentile_approx("value", 0.5, 10_000).alias("median"))
    dev = long.join(med, ["client_name", "metric"]).withColumn("absdev", F.abs(F.col("value") - F.col("median")))
    mad = dev.groupBy("client_name", "metric").agg(F.percentile_approx("absdev", 0.5, 10_000).alias("mad"))
    scored = dev.join(mad, ["client_name", "metric"]).withColumn(
        "robust_z", (F.col("value") - F.col("median")) / F.greatest(F.lit(1.4826) * F.col("mad"), F.lit(floor))
    )
    return scored.where(F.abs("robust_z") > threshold).select(
        "delivery_id", "client_name", "lines", "metric", "value", F.col("median").alias("sender_median"), "robust_z"
    )
