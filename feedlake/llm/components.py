"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.session import checkpoint


def _least_neighbours(pairs: DataFrame) -> DataFrame:
    """The least ``b`` of each ``a``, summed up before the shuffle, beside every pair."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least"))
    return pairs.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that it is linked with, for all nodes with links.

    ``links`` has two columns of one type, in any direction, repeats allowed.
    Links with a null end and links of a node with itself are ignored; a node
    that has no others is not returned.  Alternates the large-star and small-star
    steps until every node points at its component's least node.  The number of
    rounds grows with the logarithm of the graph; each is written to the
    checkpoint folder.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col("a") > F.col("b")).distinct()
    pairs = checkpoint(pairs)
    before = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        large = _least_neighbours(both).where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        small = _least_neighbours(large)
        small = small.select("a", F.col("least").alias("b")).union(small.where(F.col("b") != F.col("least")).select("b", "least"))
        pairs = checkpoint(small.distinct())
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = pairs.select(F.col("b").alias("node")).distinct()
    return pairs.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
