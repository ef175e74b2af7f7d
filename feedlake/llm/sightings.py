"""Where else a hash occurs: questions of document blocks, answered by hash range.

A block asks about each of its different hashes once, however often it holds
them, so a hash that is everywhere costs one entry per block.  Hashes travel
packed, many to a row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedlake.llm.order import BLOCK_DOCUMENTS, partitions

QUESTIONS = "bucket long, block long, hashes binary"


def unpack(column: pa.ChunkedArray, kind: type = np.uint64) -> np.ndarray:
    """The values of a column of packed arrays, one after the other."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def first_of_each(values: np.ndarray) -> np.ndarray:
    """Whether each value stands at its first place in the array."""
    order = np.argsort(values, kind="stable")
    first = np.ones(len(values), bool)
    first[order[1:]] = values[order[1:]] != values[order[:-1]]
    return first


def buckets(docs: DataFrame) -> int:
    """How many parts the questions are dealt into; grows with the documents, so that a part fits in memory."""
    return max(partitions(docs), docs.count() // (2 * BLOCK_DOCUMENTS))


def by_bucket(hashes: np.ndarray, n: int) -> list[tuple[int, np.ndarray]]:
    """The places of the hashes that belong to each bucket."""
    bucket = (hashes % np.uint64(n)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    return [(int(bucket[places[0]]), places) for places in np.split(order, starts[1:]) if len(places)]


def ask(block: int, hashes: np.ndarray, n: int) -> pa.Table:
    """Questions of one block about its different hashes."""
    hashes = hashes[first_of_each(hashes)]
    parts = by_bucket(hashes, n)
    return pa.table({"bucket": pa.array([b for b, _ in parts], pa.int64()), "block": pa.array([block] * len(parts), pa.int64()), "hashes": pa.array([hashes[p].tobytes() for _, p in parts], pa.binary())})


def seen(questions: DataFrame, only_earlier: bool) -> DataFrame:
    """``block`` and ``hashes``: those of its hashes that other blocks asked about too, or only earlier ones."""

    def answer(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        hashes = unpack(table["hashes"])
        sizes = np.array([len(h) for h in table["hashes"].to_pylist()]) // 8
        order = np.argsort(hashes, kind="stable")
        same = hashes[order[1:]] == hashes[order[:-1]]
        known = np.zeros(len(hashes), bool)
        known[order[1:]] = same
        if not only_earlier:
            known[order[:-1]] |= same
        ends = np.cumsum(sizes)
        found = [hashes[end - size : end][known[end - size : end]].tobytes() for end, size in zip(ends, sizes)]
        return pa.table({"block": table["block"], "hashes": pa.array(found, pa.binary())})

    return questions.groupBy("bucket").applyInArrow(answer, "block long, hashes binary")
