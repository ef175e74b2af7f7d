"""Ranked search for terms, over bit-sliced signatures of all documents.

Every document has a Bloom signature: bits for each of its terms, and more for
terms that it has 2, 4 or 8 times.  Signatures of many documents are stored by
bit instead of by document, so one look at a few rows of bits tells for all of
them which may hold a term.  Such bits can be wrong only in one way, so their
weighted sums are upper bounds of the scores.  A search scores the documents with
the highest bounds, and then every other one whose bound reaches what those have.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.rolling import byte_symbols, mix, span_hashes
from feedlake.llm.text import documents, slices
from feedlake.session import DEFAULT_BROADCAST_ROWS, checkpoint, new_run_folder

OCCURRENCES = (1, 2, 4, 8)  # a signature tells whether a term occurs at least so many times
HASHES = 3
BITS_PER_ENTRY = 6
SLICE_BYTES = 4 << 20
TERMS_HELD = 500_000
ITEMS_AT_ONCE = 500
ITEM_BYTES_AT_ONCE = 1 << 20

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_INDEX = "doc_ids array<long>, n_terms array<long>, bits binary, term binary, n_documents long"


def split_terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are lower-cased."""
    return text.translate(_LETTERS).split()


def _term_hashes(terms: pa.BinaryArray) -> np.ndarray:
    """One hash for each term and number of occurrences, the same in every process."""
    offsets = np.frombuffer(terms.buffers()[1], np.int32)[terms.offset : terms.offset + len(terms) + 1].astype(np.int64)
    data = np.frombuffer(terms.buffers()[2] or b"", np.uint8)[: offsets[-1]]
    hashes = span_hashes(byte_symbols(data), offsets[:-1], offsets[1:])
    return mix(hashes[:, None] + np.arange(1, len(OCCURRENCES) + 1, dtype=np.uint64))


def _bit_rows(hashes: np.ndarray, rows: int) -> np.ndarray:
    """The ``HASHES`` bits of each hash, in a last axis; ``rows`` is a power of two."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    tries = np.arange(HASHES, dtype=np.uint64)
    return ((hashes[..., None] + tries * step[..., None]) & np.uint64(rows - 1)).astype(np.int64)


def _signatures(doc_ids: np.ndarray, texts: list[bytes]) -> tuple[list[dict], pa.Table]:
    """Signatures of some documents, by size, and the number of documents that hold each term."""
    words: list[bytes] = []
    n_terms = []
    for text in texts:
        own = split_terms(text)
        words += own
        n_terms.append(len(own))
    coded = pa.array(words, pa.binary()).dictionary_encode()
    vocabulary, n_terms = coded.dictionary, np.array(n_terms, np.int64)
    size = max(len(vocabulary), 1)
    held, times = np.unique(np.repeat(np.arange(len(texts)), n_terms) * size + coded.indices.to_numpy(), return_counts=True)
    owner, term = np.divmod(held, size)
    holders = pa.table({"term": vocabulary, "n_documents": np.bincount(term, minlength=len(vocabulary))})

    entry, level = np.nonzero(times[:, None] >= np.array(OCCURRENCES))
    owner, hashes = owner[entry], _term_hashes(vocabulary)[term[entry], level]
    needed = BITS_PER_ENTRY * np.bincount(owner, minlength=len(texts))
    rows = 1 << np.maximum(np.ceil(np.log2(np.maximum(needed, 1))), 6).astype(np.int64)
    found = []
    for n in np.unique(rows[n_terms > 0]).tolist():
        members = np.flatnonzero((rows == n) & (n_terms > 0))
        column = np.full(len(texts), -1)
        column[members] = np.arange(len(members))
        own = column[owner] >= 0
        bits = np.zeros((n, len(members)), bool)
        bits[_bit_rows(hashes[own], n), column[owner[own]][:, None]] = True
        found.append({"doc_ids": doc_ids[members], "n_terms": n_terms[members], "bits": np.packbits(bits, axis=1).tobytes()})
    return found, holders


@dataclass(frozen=True)
class Query:
    """Items to search for, as places in a list of terms with their weights."""

    terms: list[bytes]
    weights: np.ndarray
    items: list[np.ndarray]
    n_documents: int
    n_terms: int

    def length_factors(self, n_terms: list[int]) -> list[int]:
        """The m of documents with so many terms, in whole numbers of any size."""
        return [10 + 90 * n * self.n_documents // self.n_terms for n in n_terms]

    def bounds(self, doc_ids: np.ndarray, n_terms: np.ndarray, bits: bytes, hashes: np.ndarray) -> np.ndarray:
        """For each item and document of a signature record, a score that the document can't exceed."""
        n = len(doc_ids)
        table = np.frombuffer(bits, np.uint8).reshape(-1, (n + 7) // 8)
        rows = _bit_rows(hashes, len(table))
        seen = table[rows[..., 0]]
        for i in range(1, HASHES):
            seen &= table[rows[..., i]]
        np.bitwise_and.accumulate(seen, axis=1, out=seen)  # what occurs 4 times occurs twice
        seen = np.unpackbits(seen, axis=2, count=n)
        # The most that a term can count if it occurs less often than the next number asked for.
        factors = 8 * np.array(self.length_factors(n_terms.tolist()), np.int64)
        most = [np.minimum(n_terms, above - 1) for above in OCCURRENCES[1:]] + [n_terms]
        counts = np.array([10**9 * times // (1000 * times + factors) for times in most])
        gains = np.diff(counts, axis=0, prepend=0)
        found = np.zeros((len(self.items), n), np.int64)
        for i, terms in enumerate(self.items):
            sums = self.weights[terms].astype(np.float64) @ seen[terms].reshape(len(terms), gains.size)
            found[i] = (sums.astype(np.int64).reshape(gains.shape) * gains).sum(axis=0)
        return found

    def scores(self, text: bytes, items: list[int]) -> list[int]:
        """The exact score of a text for each of ``items``."""
        words = split_terms(text)
        times = Counter(words)
        factor = 8 * self.length_factors([len(words)])[0] if words else 0
        value = lambda term: int(self.weights[term]) * (10**9 * n // (1000 * n + factor)) if (n := times.get(self.terms[term])) else 0
        return [sum(map(value, self.items[i].tolist())) for i in items]


class SignatureIndex:
    """Signatures of all documents, and in how many each term occurs.

    ``docs`` has ``doc_id`` and ``text``.  Documents without a term, null texts
    among them, are not part of it.  Rows that repeat a ``doc_id`` count and rank
    each on their own.
    """

    def __init__(self, docs: DataFrame):
        """Reads all texts once and stores the index in a new folder under the checkpoint folder."""
        self.docs = documents(docs)
        self.spark = docs.sparkSession
        folder = new_run_folder(self.spark, "signatures")
        self.docs.mapInArrow(_index, _INDEX).write.parquet(folder)
        stored = self.spark.read.parquet(folder)
        self.signatures = stored.where(F.col("bits").isNotNull()).select("doc_ids", "n_terms", "bits")
        self.holders = stored.where(F.col("term").isNotNull()).select("term", "n_documents")
        sums = F.aggregate("n_terms", F.lit(0).cast("long"), lambda total, n: total + n)
        self.n_documents, self.n_terms = self.signatures.agg(F.sum(F.size("doc_ids")), F.sum(sums)).first()

    def query(self, texts: list[str | None]) -> Query:
        """The terms of some items, with weights by how few documents hold them."""
        own = [list(dict.fromkeys(split_terms((text or "").encode()))) for text in texts]
        asked = self.spark.createDataFrame([(bytearray(t),) for t in sorted(set().union(*own))], "term binary")
        found = self.holders.join(F.broadcast(asked), "term").groupBy("term").agg(F.sum("n_documents").alias("df")).collect()
        held = {bytes(r.term): r.df for r in found}
        terms = sorted(held)  # a term that no document holds counts nothing
        place = {term: i for i, term in enumerate(terms)}
        weights = [math.floor(1000 * math.log((2 * self.n_documents + 2) / (2 * held[t] + 1))) for t in terms]
        items = [np.array([place[t] for t in terms_of if t in place], np.int64) for terms_of in own]
        return Query(terms, np.array(weights, np.int64), items, self.n_documents, self.n_terms)

    def _rescored(self, query: Query, candidates: DataFrame) -> DataFrame:
        """``item``, ``doc_id`` and exact ``score`` above 0 of ``candidates`` (``doc_id``, ``items``)."""

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches):
                rows = []
                for doc_id, text, items in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "items"))):
                    rows += [(item, doc_id, s) for item, s in zip(items, query.scores(text.encode(), items)) if s > 0]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ((), (), ()))], ["item", "doc_id", "score"])

        return self.docs.join(candidates, "doc_id").select("doc_id", "text", "items").mapInArrow(score, "item long, doc_id long, score long")

    def search(self, texts: list[str | None], k: int = 10) -> DataFrame:
        """The ``k`` best documents for each text: ``item`` (its place), ``rank``, ``doc_id`` and ``score``.

        Equal scores rank by ``doc_id``; only scores above 0 are returned.
        """
        query = self.query(texts) if self.n_documents else None
        if query is None or not query.terms:
            return self.spark.createDataFrame([], "item long, rank int, doc_id long, score long")
        likely = _first(self.signatures.mapInArrow(_likely(query, 2 * k), "item long, doc_id long, score long"), 2 * k)
        likely = likely.groupBy("doc_id").agg(F.collect_set("item").alias("items"))  # 2k rows per item at most
        reached = _first(self._rescored(query, F.broadcast(likely)), k).where(F.col("rank") == k).collect()
        least = np.ones(len(texts), np.int64)
        for row in reached:
            least[row.item] = row.score
        # Every document that may be as good as the k found so far, those included.
        open_ = checkpoint(self.signatures.mapInArrow(_not_excluded(query, least), "doc_id long, items array<long>").groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")))
        pairs = open_.agg(F.sum(F.size("items"))).first()[0] or 0
        return _first(self._rescored(query, F.broadcast(open_) if pairs <= DEFAULT_BROADCAST_ROWS else open_), k)


def _first(scored: DataFrame, k: int) -> DataFrame:
    """The rows with the ``k`` highest scores of each item, with their ``rank``."""
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item", "rank", "doc_id", "score")


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signature records of all documents, and rows with the number of documents of each term."""
    schema = pa.schema([("doc_ids", pa.list_(pa.int64())), ("n_terms", pa.list_(pa.int64())), ("bits", pa.binary()), ("term", pa.binary()), ("n_documents", pa.int64())])
    waiting: list[pa.Table] = []

    def summed() -> pa.RecordBatch:
        total = pa.concat_tables(waiting).group_by("term").aggregate([("n_documents", "sum")]).combine_chunks()
        columns = [total["term"].combine_chunks(), total["n_documents_sum"].combine_chunks()]
        return pa.RecordBatch.from_arrays([pa.nulls(len(total), f.type) for f in list(schema)[:3]] + columns, schema=schema)

    for part in slices(batches, limit=SLICE_BYTES):
        found, holders = _signatures(part.column("doc_id").to_numpy(), part.column("text").cast(pa.binary()).to_pylist())
        yield pa.RecordBatch.from_pylist(found, schema)
        waiting.append(holders)
        if sum(map(len, waiting)) > TERMS_HELD:
            yield summed()
            waiting.clear()
    if waiting:
        yield summed()


def _bounded(query: Query, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The documents of each signature record, and their bounds for each item."""
    hashes = _term_hashes(pa.array(query.terms, pa.binary()))
    for batch in batches:
        for i in range(batch.num_rows):
            doc_ids, n_terms = (batch.column(c)[i].values.to_numpy() for c in ("doc_ids", "n_terms"))
            yield doc_ids, query.bounds(doc_ids, n_terms, batch.column("bits")[i].as_buffer(), hashes)


def _likely(query: Query, k: int):
    """A task that returns the ``k`` documents with the highest bounds for each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((len(query.items), k), np.int64)
        ids = np.zeros_like(best)
        for doc_ids, bounds in _bounded(query, batches):
            both = np.concatenate([best, bounds], axis=1)
            top = np.argpartition(-both, k - 1, axis=1)[:, :k]
            ids = np.take_along_axis(np.concatenate([ids, np.broadcast_to(doc_ids, bounds.shape)], axis=1), top, axis=1)
            best = np.take_along_axis(both, top, axis=1)
        item, place = np.nonzero(best)
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids[item, place]), pa.array(best[item, place])], ["item", "doc_id", "score"])

    return run


def _not_excluded(query: Query, least: np.ndarray):
    """A task that returns every document with a bound of ``least`` or more for some items, with those items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, bounds in _bounded(query, batches):
            doc, item = np.nonzero((bounds >= least[:, None]).T)
            found, first = np.unique(doc, return_index=True)
            items = pa.ListArray.from_arrays(pa.array(np.append(first, len(doc)), pa.int32()), pa.array(item, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids[found]), items], ["doc_id", "items"])

    return run


def _blocks(items: DataFrame) -> Iterator[list]:
    """The rows of ``items`` in lists of bounded number and size."""
    block, size = [], 0
    for row in items.toLocalIterator():
        if block and (len(block) == ITEMS_AT_ONCE or size + len(row.text or "") > ITEM_BYTES_AT_ONCE):
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row.text or "")
    if block:
        yield block


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that fit each item best: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``items`` has ``item_id`` and ``text``, ``docs`` has ``doc_id`` and ``text``;
    other columns are left behind.  An item without terms, or without a document
    that holds one, has no rows.  Equal items count once; items that share an id
    but not their text are ranked each.  Items are searched in blocks, so their
    number is not bounded by the driver's memory.
    """
    rows = items.select(items["item_id"].alias("item_id"), items["text"].cast("string").alias("text")).distinct()
    index = SignatureIndex(docs)
    found = None
    for block in _blocks(rows):
        names = index.spark.createDataFrame([(i, row.item_id) for i, row in enumerate(block)], f"item long, item_id {rows.schema['item_id'].dataType.simpleString()}")
        part = checkpoint(index.search([row.text for row in block], k).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
        found = part if found is None else found.unionByName(part)
    return index.spark.createDataFrame([], "item_id long, rank int, doc_id long, score long") if found is None else found
