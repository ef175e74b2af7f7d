"""Reading text columns inside Arrow tasks, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20


def documents(docs: DataFrame, carry: bool = False) -> DataFrame:
    """``doc_id`` (long) and ``text`` of every row that has a ``doc_id``; a null text is empty.

    All other columns are left behind, so no name in the input can clash with
    the names that an operator uses; with ``carry`` they are kept together in one
    column ``rest``.  A row without ``doc_id`` names no document.
    """
    rest = [F.struct(*(docs[f"`{c}`"] for c in docs.columns if c != "text")).alias("rest")] if carry else []
    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"),
        *rest,
    ).where(F.col("doc_id").isNotNull())


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of ``column``, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base
