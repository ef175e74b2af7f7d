"""Member records without what identifies a person."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.session import checkpoint, sized_broadcast

TRAITS = ("birth_decade", "sexCode", "relationship", "country", "plan")


def member_token(secret: bytes, client_name: str, member_id: str) -> str:
    """A keyed digest of a member's key.  The sender's length keeps keys apart that join to one text."""
    return hmac.new(secret, f"{len(client_name)}:{client_name}{member_id}".encode(), hashlib.sha256).hexdigest()


def deidentified_extract(state: DataFrame, secret: bytes, k: int = 5) -> DataFrame:
    """``member_token`` and the traits of all members who share theirs with at least ``k - 1`` others.

    ``state`` is ``members.latest_member_state``.  A null trait equals a null one.
    Tokens are made in Python, as a key inside a Spark expression could be read
    from plans and event logs.
    """
    if k < 1 or not secret:
        raise ValueError("k must be 1 or more, and the secret not empty")

    @F.pandas_udf("string")
    def token(client_name: pd.Series, member_id: pd.Series) -> pd.Series:
        return pd.Series([member_token(secret, c, m) for c, m in zip(client_name, member_id)], dtype=object)

    decade = (F.floor(F.year("dateOfBirth") / 10) * 10).cast("int")
    # The members are needed twice: to count them, and to return those with company.
    traits = checkpoint(state.select("client_name", "memberId", decade.alias("birth_decade"), *TRAITS[1:])).alias("member")
    common = traits.groupBy(*TRAITS).agg(F.count("*").alias("n")).where(F.col("n") >= k)
    common = sized_broadcast(common.select(*TRAITS)).alias("common")
    same = F.lit(True)
    for c in TRAITS:
        same &= F.col(f"member.{c}").eqNullSafe(F.col(f"common.{c}"))
    kept = traits.join(common, same, "left_semi")
    return kept.select(token("client_name", "memberId").alias("member_token"), *TRAITS)
