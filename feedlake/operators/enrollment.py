"""Enrollment as it was known at a time, against what is known now, and cover that depends on others."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.operators.members import MEMBER, ORDER
from feedlake.session import checkpoint

FIRST_MONTH_END, LAST_MONTH_END = date(2024, 1, 31), date(2025, 12, 31)

SUBSCRIBER = "1"
DEPENDENTS = ("2", "X")


def _month(day: Column) -> Column:
    """Months since the year 0."""
    return F.year(day) * 12 + F.month(day) - 1


def _covers(record: Column, day: Column) -> Column:
    return F.coalesce((record["effectiveDate"] <= day) & (day <= record["terminationDate"]), F.lit(False))


def retroactive_adjustments(records: DataFrame, first_month_end: date = FIRST_MONTH_END, last_month_end: date = LAST_MONTH_END) -> DataFrame:
    """Members billed at each month end as known then, against those now known to be covered.

    ``records`` are ``members.member_records``.  One row per month end, sender and
    employer group with a member of either kind: ``billed_members``, ``added``
    (covered but not billed in this group), ``removed`` (billed but not covered in
    it) and ``restated_members``, where billed + added - removed = restated.

    The feed is read once for all months.  A delivery's last record of a member is
    what was known from that delivery until the next one, so a member has exactly
    one row for each month; those are summed before anything is shuffled again.
    """
    known = F.max_by(F.struct("groupId", "effectiveDate", "terminationDate"), "line_no").alias("record")
    per_delivery = records.groupBy(*MEMBER, "delivery_id").agg(F.max("effective_date").alias("effective_date"), F.max("received_at").alias("received_at"), known)
    over_time = Window.partitionBy(*MEMBER).orderBy(*(c for c in ORDER if c != "line_no"))
    timed = per_delivery.select(
        *MEMBER,
        "record",
        _month(F.col("effective_date")).alias("since"),
        F.lag("delivery_id").over(over_time).isNull().alias("is_first"),
        _month(F.lead("effective_date").over(over_time)).alias("next"),
        F.last("record").over(over_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("newest"),
    )
    begin, end = (F.lit(d.year * 12 + d.month - 1) for d in (first_month_end, last_month_end))
    # A member's first record also stands for the months before it, in which nothing was known.
    start = F.when(F.col("is_first"), begin).otherwise(F.greatest("since", begin))
    stop = F.least(F.coalesce(F.col("next") - 1, end), end)
    monthly = timed.withColumns({"start": start, "stop": stop}).where("start <= stop").withColumn("month", F.explode(F.sequence("start", "stop")))
    month_end = F.last_day(F.make_date((F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)))
    monthly = monthly.withColumn("month_end", month_end)
    monthly = monthly.select(
        "client_name",
        "month_end",
        F.when((F.col("month") >= F.col("since")) & _covers(F.col("record"), F.col("month_end")), F.col("record.groupId")).alias("billed"),
        F.when(_covers(F.col("newest"), F.col("month_end")), F.col("newest.groupId")).alias("restated"),
    )
    unchanged = F.col("billed").eqNullSafe(F.col("restated"))

    def counted(group: str, billed: bool, restated: bool) -> Column:
        values = {"billed": billed, "added": restated and not billed, "removed": billed and not restated, "restated": restated}
        return F.struct(F.col(group).alias("groupId"), *(F.lit(int(v)).alias(k) for k, v in values.items()))

    rows = F.when(unchanged, F.array(counted("billed", True, True))).otherwise(F.array(counted("billed", True, False), counted("restated", False, True)))
    grouped = monthly.where(F.col("billed").isNotNull() | F.col("restated").isNotNull()).select("month_end", "client_name", F.inline(rows))
    return grouped.where(F.col("groupId").isNotNull()).groupBy("month_end", "client_name", "groupId").agg(
        F.sum("billed").alias("billed_members"), F.sum("added").alias("added"), F.sum("removed").alias("removed"), F.sum("restated").alias("restated_members")
    )


def dependents_without_subscriber(state: DataFrame) -> DataFrame:
    """Days on which a spouse or dependent is covered although no subscriber of the family is.

    ``state`` is ``members.latest_member_state``.  One row per dependent and
    unbroken range of such days.  The cover of a family's subscribers is merged to
    few ranges first; what lies between them, before and after, is then cut to the
    cover of each dependent.  A blank ``familyId`` names no family.
    """
    family = ["client_name", "familyId"]
    # Four parts of the work read the members; without this each would find their newest records again.
    state = checkpoint(state.select(*MEMBER, "familyId", "relationship", "effectiveDate", "terminationDate"))
    covered = F.col("effectiveDate") <= F.col("terminationDate")  # not with a null date
    subscribers = state.where((F.col("relationship") == SUBSCRIBER) & (F.col("familyId") != ""))
    counted = subscribers.groupBy(*family).agg(F.count("*").alias("subscribers"))

    ranges = subscribers.where(covered).select(*family, F.col("effectiveDate").alias("start"), F.col("terminationDate").alias("end")).distinct()
    by_start = Window.partitionBy(*family).orderBy("start", "end")
    until = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    # A range that starts later than the day after all earlier ones leaves a gap before it.
    gaps = ranges.withColumn("until", until).where(F.col("until").isNull() | (F.col("start") > F.date_add("until", 1)))
    gaps = gaps.select(*family, F.date_add("until", 1).alias("gap_start"), F.date_sub("start", 1).alias("gap_end"))
    last = ranges.groupBy(*family).agg(F.max("end").alias("end")).select(*family, F.date_add("end", 1).alias("gap_start"), F.lit(None).cast("date").alias("gap_end"))

    dependents = state.where(F.col("relationship").isin(*DEPENDENTS) & covered).select(*MEMBER, "familyId", "effectiveDate", "terminationDate")
    joined = dependents.join(counted, family, "left").join(gaps.unionByName(last), family, "left")
    # Without a covered subscriber there is no gap to join, and all days count.
    found = joined.select(
        *MEMBER,
        F.greatest("effectiveDate", "gap_start").alias("uncovered_from"),
        "familyId",
        F.least("terminationDate", "gap_end").alias("uncovered_to"),
        F.coalesce("subscribers", F.lit(0)).cast("long").alias("subscribers"),
    )
    return found.where("uncovered_from <= uncovered_to")
