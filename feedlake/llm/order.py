"""Documents in ``doc_id`` order, dealt over many tasks."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS_PER_PARTITION = 2
BLOCK_DOCUMENTS = 5_000


def partitions(docs: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def in_blocks(docs: DataFrame) -> DataFrame:
    """Adds ``block``: ascending ranges of ``doc_id`` with about as many documents each.

    Every document of a block comes before all documents of later blocks.  There
    are ``BLOCKS_PER_PARTITION`` blocks for each shuffle partition, or more, so
    that a block has about ``BLOCK_DOCUMENTS`` documents at most.
    """
    n = max(BLOCKS_PER_PARTITION * partitions(docs), docs.count() // BLOCK_DOCUMENTS)
    shares = [i / n for i in range(1, n)]
    cuts = docs.agg(F.percentile_approx("doc_id", shares, max(10_000, 10 * n))).first()[0] or []
    splits = [float("-inf"), *sorted({float(c) for c in cuts} | {0.0}), float("inf")]
    keyed = docs.withColumn("key", F.col("doc_id").cast("double"))
    blocks = Bucketizer(splits=splits, inputCol="key", outputCol="block").transform(keyed)
    return blocks.withColumn("block", F.col("block").cast("long")).drop("key")


def with_next_row(docs: DataFrame) -> DataFrame:
    """``block``, ``doc_id``, ``text`` and ``ahead``, so laid out that each document is followed by the next.

    Rows come in tasks that hold whole blocks in ``doc_id`` order.  After a
    block's last document comes a copy of the next block's first one, marked
    ``ahead``; after the last of all, the first of all.
    """
    blocks = in_blocks(docs)
    firsts = sorted(tuple(r) for r in blocks.groupBy("block").agg(F.min("doc_id")).collect())  # one row per block
    follows = [(first, block) for (block, _), (_, first) in zip(firsts, firsts[1:] + firsts[:1])]
    copies = F.broadcast(docs.sparkSession.createDataFrame(follows, "doc_id long, earlier long"))
    own = F.struct("block", F.lit(False).alias("ahead"))
    copy = F.struct(F.col("earlier").alias("block"), F.lit(True).alias("ahead"))
    places = F.array_compact(F.array(own, F.when(F.col("earlier").isNotNull(), copy)))
    rows = blocks.join(copies, "doc_id", "left").select("doc_id", "text", F.explode(places).alias("place")).select("place.*", "doc_id", "text")
    return rows.repartition("block").sortWithinPartitions("block", "ahead", "doc_id", "text")
