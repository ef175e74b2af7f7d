"""What senders should correct: members whose newest record was rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions import rules
from feedlake.operators.members import MEMBER
from feedlake.operators.validate import FeedValidator

TRAILER = "TRL"  # start of a file's closing line, which is no record


def member_lines(lines: DataFrame, validator: FeedValidator) -> DataFrame:
    """Keys, ``memberId``, verdict and violations of all lines with a member id, and whether each is a ``trailer``."""
    marked = lines.withColumn("trailer", rules.clean_line(F.col("value")).startswith(TRAILER))
    judged = validator.bronze(marked, keep=("trailer",)).where(F.col("memberId") != "")
    return judged.select("delivery_id", "line_no", "memberId", "reaction_type", "violations", "trailer")


def open_member_rejects(sent: DataFrame) -> DataFrame:
    """Members whose last line was rejected, and the accepted record that is still in use.

    ``sent`` is ``member_lines`` with the delivery's ``client_name``,
    ``effective_date`` and ``received_at``.  ``open_since`` is the effective date of
    the first line in the unbroken run of rejected ones that ends with the last.  A
    rejected line that an accepted one follows is settled.  Trailers are no lines of
    a member.  No field value but ``memberId`` is returned.

    A member's lines are summed up by delivery first, so the window holds one row
    for each delivery, however many lines share a member id.
    """
    accepted = F.col("reaction_type") != "Reject"
    line = F.when(~F.col("trailer"), F.col("line_no"))
    deliveries = sent.groupBy(*MEMBER, "delivery_id").agg(
        F.max(F.struct("effective_date", "received_at", "delivery_id")).alias("at"),
        F.max_by(F.struct("line_no", "reaction_type", "violations"), line).alias("last"),
        F.bool_or(accepted & ~F.col("trailer")).alias("has_accepted"),
        F.bool_or(accepted).alias("is_used"),
    )
    rejected_last = F.col("last.reaction_type") == "Reject"
    deliveries = deliveries.withColumn("accepted_at", F.max(F.when(F.col("has_accepted"), F.col("at"))).over(Window.partitionBy(*MEMBER)))
    in_run = rejected_last & (F.col("accepted_at").isNull() | (F.col("at") >= F.col("accepted_at")))
    members = deliveries.groupBy(*MEMBER).agg(
        F.max_by(F.struct("at", "last"), F.when(F.col("last").isNotNull(), F.col("at"))).alias("newest"),
        F.min(F.when(in_run, F.col("at.effective_date"))).alias("open_since"),
        F.max(F.when(F.col("is_used"), F.col("at"))).alias("used"),
    )
    return members.where(F.col("newest.last.reaction_type") == "Reject").select(
        *MEMBER,
        "newest.at.delivery_id",
        "newest.last.line_no",
        "newest.at.effective_date",
        "open_since",
        "newest.last.violations",
        F.col("used.delivery_id").alias("used_delivery_id"),
        F.col("used.effective_date").alias("used_date"),
    )
