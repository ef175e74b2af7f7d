"""Member state over gold records: current records, history, changes and coverage.

A member is (client_name of the delivery, memberId).  Records are ordered by
the delivery's effective date (business date, else the UTC arrival date), then
arrival time, delivery id and line number; later wins.  All operators group or
window by member, whose groups are small (one record per delivery of the
member's series), so no task ever holds a hot key; aggregates that count over
employer groups or plans use partial aggregation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.layout import MEMBER_FIELDS
from feedlake.session import checkpoint

MEMBER = ("client_name", "memberId")
ORDER = ("effective_date", "received_at", "delivery_id", "line_no")
PAYLOAD = tuple(f for f in MEMBER_FIELDS if f != "memberId")
STATE_COLUMNS = (*MEMBER, "delivery_id", "line_no", "effective_date", *PAYLOAD)
# A stored member table also keeps the arrival time, the rest of the order key.
TABLE_COLUMNS = (*STATE_COLUMNS, "received_at")


def member_records(gold_with_delivery: DataFrame) -> DataFrame:
    """Gold rows with a non-blank member id, with sender, effective date and arrival."""
    return gold_with_delivery.where(F.col("memberId") != "")


def _order_key() -> Column:
    return F.struct(*[F.col(c) for c in ORDER])


def newest_records(records: DataFrame, cols, *within: str) -> DataFrame:
    """Each member's last record in the record order, or its last one for each value of ``within``."""
    best = records.groupBy(*within, *MEMBER).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols if c not in MEMBER]), _order_key()).alias("s")
    )
    return best.select(*within, *MEMBER, "s.*").select(*within, *cols)


def latest_member_state(records: DataFrame) -> DataFrame:
    """Each member's last record in the record order."""
    return newest_records(records, STATE_COLUMNS)


def merge_member_state(current: DataFrame | None, records: DataFrame) -> DataFrame:
    """Upsert ``records`` into a member table.

    A record replaces the stored one only when it is later in the record order,
    so merging deliveries in any order, or merging one delivery twice, gives
    the same table.  The table keeps ``received_at`` because it is part of that
    order.
    """
    incoming = records.select(*TABLE_COLUMNS)
    both = incoming if current is None else current.select(*TABLE_COLUMNS).unionByName(incoming)
    return newest_records(both, TABLE_COLUMNS)


def _fields_struct(prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{f}").alias(f) for f in MEMBER_FIELDS])


def member_history_scd2(records: DataFrame) -> DataFrame:
    """One row per member version; a version starts when any of the 16 fields changes.

    Built in two levels so that no task holds all records of one member: a
    member's records inside one delivery share everything in the record order
    but the line number, so changes inside a delivery are found by a window
    keyed by (member, delivery); each delivery's first and last record (a
    partial aggregate) then decide, in a window over the member's deliveries
    only, whether the delivery opens a version, how many versions precede it,
    and when the last version it opens ends.
    """
    rec = records.select(*MEMBER, *ORDER, _fields_struct().alias("_f"))
    inner = Window.partitionBy(*MEMBER, "delivery_id").orderBy("line_no")
    changed = F.col("_prev").isNotNull() & ~F.col("_prev").eqNullSafe(F.col("_f"))
    rec = rec.withColumn("_prev", F.lag("_f").over(inner)).withColumn("_chg", changed.cast("int"))
    rec = rec.withColumn("_k", F.sum("_chg").over(inner.rowsBetween(Window.unboundedPreceding, 0)))
    # Both the per-delivery summary and the in-delivery starts read this frame;
    # materialising it once keeps the input (and its shuffle) from running twice.
    # It holds each record's fields once.
    rec = checkpoint(rec.drop("_prev"))

    # Same keys as the window above, so this aggregate needs no further exchange.
    d = rec.groupBy(*MEMBER, "delivery_id").agg(
        F.max("effective_date").alias("effective_date"),
        F.max("received_at").alias("received_at"),
        F.min("line_no").alias("first_line"),
        F.min_by("_f", "line_no").alias("_first"),
        F.max_by("_f", "line_no").alias("_last"),
        F.sum("_chg").alias("n_in"),
    )
    wd = Window.partitionBy(*MEMBER).orderBy("effective_date", "received_at", "delivery_id")
    prev_last = F.lag("_last").over(wd)
    d = d.withColumn("_opens", (prev_last.isNull() | ~prev_last.eqNullSafe(F.col("_first"))).cast("int"))
    d = d.withColumn("n_starts", F.col("_opens") + F.col("n_in"))
    d = d.withColumn("offset", F.coalesce(F.sum("n_starts").over(wd.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    d = d.withColumn(
        "next_eff",
        F.first(F.when(F.col("n_starts") > 0, F.col("effective_date")), ignorenulls=True).over(
            wd.rowsBetween(1, Window.unboundedFollowing)
        ),
    )

    def versions(df: DataFrame, version, line_no, fields) -> DataFrame:
        last = version == F.col("offset") + F.col("n_starts")
        return df.select(
            *MEMBER,
            version.cast("int").alias("version"),
            F.col("effective_date").alias("valid_from"),
            F.when(last, F.col("next_eff")).otherwise(F.col("effective_date")).alias("valid_to"),
            "delivery_id",
            line_no.alias("line_no"),
            *[fields[f].alias(f) for f in PAYLOAD],
        )

    opening = versions(
        d.where(F.col("_opens") == 1), F.col("offset") + 1, F.col("first_line"), {f: F.col(f"_first.{f}") for f in PAYLOAD}
    )
    keys = d.select(*MEMBER, "delivery_id", "effective_date", "_opens", "n_starts", "offset", "next_eff")
    inside = rec.where(F.col("_chg") == 1).select(*MEMBER, "delivery_id", "line_no", "_k", "_f").join(keys, [*MEMBER, "delivery_id"])
    within = versions(
        inside, F.col("offset") + F.col("_opens") + F.col("_k"), F.col("line_no"), {f: F.col(f"_f.{f}") for f in PAYLOAD}
    )
    return opening.unionByName(within)


def _per_delivery_last(records: DataFrame) -> DataFrame:
    """Each member's last record within each delivery."""
    g = records.groupBy(*MEMBER, "delivery_id").agg(
        F.max_by(F.struct(*ORDER, _fields_struct().alias("f")), F.struct(*ORDER)).alias("s")
    )
    return g.select(*MEMBER, "delivery_id", "s.effective_date", "s.received_at", "s.line_no", "s.f")


def _compared(records: DataFrame) -> DataFrame:
    last = _per_delivery_last(records)
    w = Window.partitionBy(*MEMBER).orderBy("effective_date", "received_at", "delivery_id")
    return last.withColumn("prev", F.lag("f").over(w))


def member_changes_between_deliveries(records: DataFrame) -> DataFrame:
    """Per delivery: members that are new, changed or unchanged against earlier deliveries."""
    c = _compared(records)
    return c.groupBy("delivery_id", "client_name").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("prev").isNull()).alias("new_members"),
        F.count_if(F.col("prev").isNotNull() & ~F.col("prev").eqNullSafe(F.col("f"))).alias("changed_members"),
        F.count_if(F.col("prev").isNotNull() & F.col("prev").eqNullSafe(F.col("f"))).alias("unchanged_members"),
    )


def member_field_changes(records: DataFrame) -> DataFrame:
    """Per member and delivery, the names of fields that changed (values left out)."""
    c = _compared(records).where(F.col("prev").isNotNull())
    names = F.array(
        *[F.when(~F.col(f"prev.{f}").eqNullSafe(F.col(f"f.{f}")), F.lit(f)) for f in MEMBER_FIELDS]
    )
    out = c.select(*MEMBER, "delivery_id", F.explode_outer(F.array_compact(names)).alias("field"))
    return out.where(F.col("field").isNotNull())


def is_active(as_of) -> Column:
    d = F.lit(as_of) if not isinstance(as_of, Column) else as_of
    return F.coalesce((F.col("effectiveDate") <= d) & (d <= F.col("terminationDate")), F.lit(False))


def active_coverage_on_date(records: DataFrame, as_of: date = date(2025, 6, 30)) -> DataFrame:
    """Members whose last record known by ``as_of`` covers ``as_of``."""
    known = records.where(F.col("effective_date") <= F.lit(as_of))
    state = latest_member_state(known)
    return state.where(is_active(as_of)).select(*MEMBER, "groupId", "plan", "effectiveDate", "terminationDate")


def _month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d) - 1


def monthly_enrollment_by_plan(
    records: DataFrame, first_month_end: date = date(2024, 1, 31), last_month_end: date = date(2025, 12, 31)
) -> DataFrame:
    """Active members per plan at each month end of the span.

    Each member record is current from its effective date until the member's
    next later-dated record; it is expanded only to the month ends inside that
    interval, so the work is linear in records times months, with no per-month
    re-scan of the data.
    """
    # Records of one delivery share its effective date, so only each delivery's
    # last record per member can ever be current: reduce to those first
    # (partial aggregation), then order a member's deliveries.
    per_delivery = records.groupBy(*MEMBER, "delivery_id").agg(
        F.max("effective_date").alias("effective_date"),
        F.max("received_at").alias("received_at"),
        F.max_by(F.struct("plan", "effectiveDate", "terminationDate"), "line_no").alias("r"),
    )
    w = Window.partitionBy(*MEMBER).orderBy("effective_date", "received_at", "delivery_id")
    cur = per_delivery.select(*MEMBER, "effective_date", "received_at", "delivery_id", "r.*")
    # The record is current for month ends M with effective_date <= M < the next
    # record's effective date.  With month index m of M, that is
    # index(effective_date) <= m <= index(next) - 1.
    cur = cur.withColumn("_next_day", F.lead("effective_date").over(w))
    lo = F.greatest(_month_index(F.col("effective_date")), F.lit(first_month_end.year * 12 + first_month_end.month - 1))
    hi = F.least(
        F.coalesce(_month_index(F.col("_next_day")) - 1, F.lit(last_month_end.year * 12 + last_month_end.month - 1)),
        F.lit(last_month_end.year * 12 + last_month_end.month - 1),
    )
    months = cur.where(lo <= hi).select(
        *MEMBER, "plan", "effectiveDate", "terminationDate", F.explode(F.sequence(lo, hi)).alias("_m")
    )
    month_end = F.last_day(F.make_date((F.col("_m") / 12).cast("int"), (F.col("_m") % 12 + 1).cast("int"), F.lit(1)))
    act = months.select("plan", "effectiveDate", "terminationDate", month_end.alias("month_end")).where(
        is_active(F.col("month_end"))
    )
    return act.groupBy("month_end", "plan").agg(F.count(F.lit(1)).alias("active_members"))


def group_enrollment_counts(state: DataFrame, as_of: date = date(2025, 12, 31)) -> DataFrame:
    """Members and active members per employer group, from current records."""
    return state.groupBy("groupId").agg(
        F.count(F.lit(1)).alias("members"), F.count_if(is_active(as_of)).alias("active_members")
    )


def family_roster(state: DataFrame) -> DataFrame:
    """Members per family by relationship code, from current records."""
    r = F.col("relationship")
    return state.groupBy("client_name", "familyId").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(r == "1").alias("subscribers"),
        F.count_if(r == "2").alias("spouses"),
        F.count_if(r == "X").alias("dependents"),
        F.count_if(~r.isin("1", "2", "X") | r.isNull()).alias("other_codes"),
    )


def coverage_spans(records: DataFrame) -> DataFrame:
    """Each member's coverage ranges merged where they overlap or touch."""
    ranges = records.where(
        F.col("effectiveDate").isNotNull()
        & F.col("terminationDate").isNotNull()
        & (F.col("effectiveDate") <= F.col("terminationDate"))
    ).select(*MEMBER, F.col("effectiveDate").alias("s"), F.col("terminationDate").alias("e"))
    # Repeated ranges (the same record in many deliveries) collapse map-side
    # first, so a member's window holds each distinct range once.
    ranges = ranges.dropDuplicates([*MEMBER, "s", "e"])
    w = Window.partitionBy(*MEMBER).orderBy("s", "e")
    prior_end = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("_new", F.when(prior_end.isNull() | (F.col("s") > F.date_add(prior_end, 1)), 1).otherwise(0))
    spans = starts.withColumn("_span", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return spans.groupBy(*MEMBER, "_span").agg(F.min("s").alias("span_start"), F.max("e").alias("span_end")).drop("_span")


def age_on(as_of: date) -> Column:
    """Whole years completed on ``as_of`` by someone born on ``dateOfBirth``."""
    d = F.lit(as_of)
    dob = F.col("dateOfBirth")
    before_birthday = (F.month(d) < F.month(dob)) | ((F.month(d) == F.month(dob)) & (F.dayofmonth(d) < F.dayofmonth(dob)))
    return F.year(d) - F.year(dob) - F.when(before_birthday, 1).otherwise(0)


def approx_member_age_quantiles(state: DataFrame, as_of: date = date(2025, 12, 31), accuracy: int = 10_000) -> DataFrame:
    """Exact member count and approximate age quartiles per plan (rank error 1/accuracy)."""
    aged = state.where(F.col("dateOfBirth").isNotNull() & (F.col("dateOfBirth") <= F.lit(as_of))).select(
        "plan", age_on(as_of).alias("age")
    )
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    g = aged.groupBy("plan").agg(F.count(F.lit(1)).alias("members"), q.alias("q"))
    return g.select("plan", "members", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(("q25", "q50", "q75"))])


def approx_distinct_members_by_client(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct member ids per sender."""
    return records.groupBy("client_name").agg(
        F.approx_count_distinct("memberId", rsd).cast("double").alias("approx_members")
    )


def member_identity_clusters(records: DataFrame) -> DataFrame:
    """Member keys linked through shared social security numbers, as connected sets.

    Minimum-label propagation on the bipartite key/SSN graph: every round sends
    each SSN the smallest label of its keys and each key the smallest label of
    its SSNs, then lets each key adopt its label's own label (pointer
    jumping), so long chains settle in about log(diameter) rounds.  Rounds
    repeat until no label changes; labels only ever decrease, so this ends.
    Labels are checkpointed every round so the lineage stays short; a very
    common SSN is only aggregated (partial aggregation) and joined, never
    collected, and adaptive execution splits its skewed join partition.
    """
    # The joined text names a cluster.  The length behind it tells keys apart that join to the same text,
    # and its separator sorts before all others, so that the order of the texts stays.
    key = F.concat("client_name", F.lit("|"), "memberId", F.lit("\0"), F.length("client_name"))
    edges = (
        records.where(F.col("socialSecurityNumber") != "")
        .select(*MEMBER, key.alias("k"), F.col("socialSecurityNumber").alias("ssn"))
        .dropDuplicates(["k", "ssn"])
    )
    edges = checkpoint(edges)
    labels = checkpoint(edges.groupBy("k").agg(F.min("k").alias("label")))
    while True:
        ssn_label = edges.join(labels, "k").groupBy("ssn").agg(F.min("label").alias("sl"))
        key_best = edges.join(ssn_label, "ssn").groupBy("k").agg(F.min("sl").alias("nl"))
        nxt = labels.join(key_best, "k", "left").select("k", F.least("label", F.coalesce("nl", "label")).alias("label"))
        hop = nxt.select(F.col("k").alias("label"), F.col("label").alias("label_of_label"))
        nxt = nxt.join(hop, "label", "left").select("k", F.least("label", F.coalesce("label_of_label", "label")).alias("label"))
        nxt = checkpoint(nxt)
        changed = nxt.join(labels.withColumnRenamed("label", "old"), "k").where(F.col("label") != F.col("old")).limit(1).count()
        labels = nxt
        if changed == 0:
            break
    keys = edges.select(*MEMBER, "k").dropDuplicates(["k"])
    sized = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = keys.join(labels, "k").join(sized, "label").where(F.col("cluster_size") >= 2)
    return out.select(*MEMBER, F.substring_index("label", "\0", 1).alias("cluster_id"), "cluster_size")


def coverage_gaps(spans: DataFrame) -> DataFrame:
    """Uncovered days between a member's consecutive coverage spans.

    One row per gap: the first and last uncovered day and their count, for
    eligibility follow-up.  Spans come from ``coverage_spans`` and never touch,
    so every pair of consecutive spans leaves a gap of at least one day.
    """
    w = Window.partitionBy(*MEMBER).orderBy("span_start")
    prev_end = F.lag("span_end").over(w)
    gaps = spans.select(
        *MEMBER,
        F.date_add(prev_end, 1).alias("gap_start"),
        F.date_sub(F.col("span_start"), 1).alias("gap_end"),
    ).where(F.col("gap_start").isNotNull())
    return gaps.withColumn("gap_days", (F.datediff("gap_end", "gap_start") + 1).cast("int"))
