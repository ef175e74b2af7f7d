"""Short codes for vectors: each part of a vector becomes the index of a codebook entry.

Codebooks are learned from all vectors, in whole numbers, so every run gives the
same codes.  The nearest entry is found by equal-average search: entries are
sorted by the sum of their components, and the search goes outwards from the
part's own sum.  Two vectors of d components whose sums differ by g are at least
g*g/d apart, so it ends as soon as that exceeds the best distance so far.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.session import checkpoint, sized_broadcast

SCALE = 4096
_ROWS_AT_ONCE = 4096


@dataclass(frozen=True)
class Codebooks:
    """``entries[part][index]`` is a list of whole numbers; every part has as many entries."""

    entries: np.ndarray

    @property
    def sha256(self) -> str:
        """Digest of all components in order, as decimal text with commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of each point, and the squared distance; the lower index of equals.

    Both are arrays of whole numbers, one row per point or entry.
    """
    n, size = len(points), points.shape[1]
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sums, own = entries.sum(axis=1)[order], points.sum(axis=1)
    far = np.iinfo(np.int64).max
    best, index = np.full(n, far), np.full(n, len(entries))
    up = np.searchsorted(sums, own)  # next entry with a sum as large or larger, and next with a smaller one
    down = up - 1
    searching = np.arange(n)
    while len(searching):
        above, below, mine = up[searching], down[searching], own[searching]
        gap_up = np.where(above < len(sums), np.abs(sums[np.minimum(above, len(sums) - 1)] - mine), far)
        gap_down = np.where(below >= 0, np.abs(mine - sums[np.maximum(below, 0)]), far)
        upwards = gap_up <= gap_down
        gap, nearest = np.minimum(gap_up, gap_down), best[searching]
        # Ends where gap*gap/size > nearest, in whole numbers: no entry further out can be as near.
        going = (gap < far) & ((nearest == far) | (gap * gap <= nearest * size))
        searching, upwards, above, below = searching[going], upwards[going], above[going], below[going]
        tried = order[np.where(upwards, above, below)]
        distance = ((points[searching] - entries[tried]) ** 2).sum(axis=1)
        nearer = (distance < best[searching]) | ((distance == best[searching]) & (tried < index[searching]))
        best[searching[nearer]], index[searching[nearer]] = distance[nearer], tried[nearer]
        up[searching[upwards]] += 1
        down[searching[~upwards]] -= 1
    return index, best


def _usable(vector: Column) -> Column:
    """Whether a vector is there and has finite components only."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return vector.isNotNull() & F.forall(vector, finite)


def _scaled(vectors: pa.Array, parts: int) -> np.ndarray:
    """Whole-number components as rows x parts x components of a part.

    Raises an error if squared distances might not fit 64 bits.
    """
    flat = np.floor(pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    largest = (1 << 30) // max(parts, len(flat) // max(len(vectors) * parts, 1))
    if len(flat) and np.abs(flat).max() > largest:
        raise ValueError(f"components must lie between -{largest // SCALE} and {largest // SCALE}")
    return flat.astype(np.int64).reshape(len(vectors), parts, -1)


def _in_parts(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
            part = batch.slice(at, _ROWS_AT_ONCE)
            yield part, _scaled(part.column("vector"), parts)


def usable_vectors(vectors: DataFrame, parts: int = 8) -> DataFrame:
    """``vec_id``, ``vector`` and ``label`` of the rows that can be coded.

    Vectors that are null or have null or infinite components or NaN are left out,
    and so are those of another length than the first one, by ``vec_id``, whose
    length can be divided into ``parts``.  A table without ``label`` has null ones.
    """
    label = vectors["label"] if "label" in vectors.columns else F.lit(None).cast("string")
    rows = vectors.select(vectors["vec_id"].alias("vec_id"), vectors["embedding"].cast("array<double>").alias("vector"), label.alias("label"))
    rows = rows.where(_usable(F.col("vector")) & (F.size("vector") > 0) & (F.size("vector") % parts == 0))
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), F.size("vector")).select(F.size("vector")).first()
    return rows.where(F.size("vector") == (first[0] if first else 0))


def learn_codebooks(usable: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> Codebooks:
    """Codebooks after ``rounds`` of assigning all vectors and moving entries to the mean of theirs.

    They start as the vectors with the lowest ``vec_id``, or, if there are fewer
    than ``entries``, as all of them.  An entry that no vector has stays as it is.
    A task sends one sum for each entry, however many vectors it reads.
    """
    lowest = usable.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").toPandas()["vector"]
    if not len(lowest):
        return Codebooks(np.zeros((parts, 0, 0), np.int64))
    books = _scaled(pa.array(lowest.map(list).tolist()), parts).transpose(1, 0, 2).copy()

    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            totals, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for _, vectors in _in_parts(batches, parts):
                for part, book in enumerate(books):
                    index, _ = nearest_entries(vectors[:, part], book)
                    np.add.at(totals[part], index, vectors[:, part])
                    counts[part] += np.bincount(index, minlength=len(book))
            used = np.argwhere(counts)
            columns = [*used.T, counts[counts > 0]]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(list(totals[counts > 0]), pa.list_(pa.int64()))], ["part", "entry", "n", "total"])

        found = usable.select("vector").mapInArrow(sums, "part long, entry long, n long, total array<long>")
        size = books.shape[2]
        moved = found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("total")[i]) for i in range(size))).alias("total"))
        books = books.copy()
        for row in moved.collect():  # one row per entry
            books[row.part, row.entry] = np.array(row.total) // row.n
    return Codebooks(books)


def encode_vectors(usable: DataFrame, codebooks: Codebooks) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits for each part) and ``error``, the squared distance to the entries."""
    books = codebooks.entries

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, vectors in _in_parts(batches, len(books)):
            found = [nearest_entries(vectors[:, part], book) for part, book in enumerate(books)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            error = np.sum([distance for _, distance in found], axis=0)
            yield pa.RecordBatch.from_arrays([rows.column("vec_id"), rows.column("label"), pa.array([c.tobytes().hex() for c in codes]), pa.array(error)], ["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in usable.schema}
    return usable.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """The code and error of every usable vector, its label's total error, and the codebooks' digest.

    ``vectors`` has ``vec_id``, ``embedding`` and maybe ``label``; other columns are
    left behind.  See ``usable_vectors`` for the rows that are left out.  Repeated
    rows each keep theirs.  Up to 256 entries fit a code.  Components are scaled by
    ``SCALE`` and rounded down.
    """
    if not 0 < entries <= 256:
        raise ValueError("entries must be from 1 to 256")
    usable = usable_vectors(vectors, parts)
    codebooks = learn_codebooks(usable, parts, entries, rounds)
    coded = checkpoint(encode_vectors(usable, codebooks)).alias("coded")
    totals = sized_broadcast(coded.groupBy("label").agg(F.sum("error").alias("label_error"))).alias("totals")
    joined = coded.join(totals, F.col("coded.label").eqNullSafe(F.col("totals.label")))
    return joined.select("vec_id", "coded.label", "code", "error", "label_error", F.lit(codebooks.sha256).alias("codebooks_sha256"))
