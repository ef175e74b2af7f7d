"""Benchmark passages in documents, found by the runs of words that edits leave.

An edit changes at most as many of an item's ``k``-word runs as such a run has
words, so a known number of them stays in every copy with few enough edits, at
nearly the same distances.  Places of a document with that many runs of an item
are compared with it by their exact edit distance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.rolling import byte_symbols, gram_hashes, span_hashes
from feedlake.llm.substrings import word_edges
from feedlake.llm.text import documents, free_name, slices

MAX_RUN = 3  # words; longer runs meet by chance less often, but fewer of them survive edits
ITEMS_AT_ONCE = 20_000
CELLS_AT_ONCE = 1 << 18
# Scripts written without spaces: Thai, Lao, Burmese, Khmer, Japanese and Chinese.  Each character counts as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def _word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of the texts, and the number of words up to the end of each text."""
    spaced = [UNSPACED.sub(r" \g<0> ", t).encode().lower() for t in texts]
    data = np.frombuffer(b"\n".join(spaced), np.uint8)
    return span_hashes(byte_symbols(data), *word_edges(data)), np.cumsum([len(t.split()) for t in spaced], dtype=np.int64)


def least_edits(items: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """The fewest words to change, add or drop to turn each item into some part of its region.

    Items and regions stand in columns, so that all of them take each step at once.
    """
    place = np.arange(len(regions) + 1, dtype=np.int32)[:, None]
    row = np.zeros((len(place), items.shape[1]), np.int32)
    for word in items:
        new = row + 1
        np.minimum(new[1:], row[:-1] + (regions != word), out=new[1:])
        row = np.minimum.accumulate(new - place, axis=0) + place
    return row.min(axis=0)


class _Items:
    """Benchmark items and the runs of words in them."""

    def __init__(self, ids: list, texts: list[str], similarity: float, min_words: int):
        words, ends = _word_hashes(texts)
        found = [(i, w) for i, w in zip(ids, np.split(words, ends[:-1])) if len(w) >= max(1, min_words)]
        self.ids, self.words = [i for i, _ in found], [w for _, w in found]
        self.lengths = np.array([len(w) for w in self.words], np.int64)
        self.most = ((1 - similarity) * self.lengths + 1e-9).astype(np.int64)  # edits
        self.run, self.left = np.ones((2, len(found)), np.int64)  # words in a run, and runs that are left after all edits
        for k in range(1, MAX_RUN + 1):
            left = self.lengths - k + 1 - k * self.most
            self.run[left > 0], self.left[left > 0] = k, left[left > 0]
        self.tables = {k: self._table(k) for k in np.unique(self.run).tolist()}

    def _table(self, k: int) -> tuple[np.ndarray, ...]:
        """The sorted hashes of ``k``-word runs, their items and places, and whether a hash with some lower bits exists."""
        own = np.flatnonzero(self.run == k)
        hashes = [gram_hashes(self.words[i], k) for i in own]
        sizes = [len(h) for h in hashes]
        hashes, items, places = np.concatenate(hashes), np.repeat(own, sizes), np.concatenate([np.arange(n) for n in sizes])
        order = np.argsort(hashes)
        known = np.zeros(1 << max(16, (8 * len(hashes)).bit_length()), bool)
        known[(hashes & np.uint64(len(known) - 1)).astype(np.int64)] = True
        return hashes[order], items[order], places[order], known

    def candidates(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Document, item and the place where it may start, as three rows, each combination once."""
        doc = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        out = [np.zeros((3, 0), np.int64)]
        for k, (hashes, items, places, known) in self.tables.items():
            runs = gram_hashes(words, k)
            at = np.flatnonzero(known[(runs & np.uint64(len(known) - 1)).astype(np.int64)])
            at = at[doc[at] == doc[at + k - 1]]
            low, high = np.searchsorted(hashes, runs[at], "left"), np.searchsorted(hashes, runs[at], "right")
            many = high - low
            entry = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
            at, item = np.repeat(at, many), items[entry]
            start = at - places[entry]
            # Within a copy, runs are shifted against each other by the number of edits at most.
            line = (item << 32) + start + (1 << 31)
            order = np.argsort(line)
            line, item, start, at = line[order], item[order], start[order], at[order]
            near = np.searchsorted(line, line + self.most[item], "right") - np.searchsorted(line, line, "left")
            enough = near >= self.left[item]
            out.append(np.stack([doc[at], item, start])[:, enough])
        return np.unique(np.concatenate(out, axis=1), axis=1)

    def find(self, words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Document, item and edits of each candidate with few enough edits; document ``i`` ends before word ``ends[i]``."""
        doc, item, start = self.candidates(words, ends)
        sizes = self.lengths[item]
        begins = np.append(0, ends)
        for size in np.unique(sizes).tolist():
            alike = np.flatnonzero(sizes == size)
            most = int(self.most[item[alike[0]]])
            width = size + 2 * most
            for at in range(0, len(alike), 1 + CELLS_AT_ONCE // width):
                part = alike[at : at + 1 + CELLS_AT_ONCE // width]
                low = np.maximum(start[part] - most, begins[doc[part]])
                places = low + np.arange(width)[:, None]
                inside = places < np.minimum(start[part] + size + most, ends[doc[part]])
                regions = np.where(inside, words[np.minimum(places, len(words) - 1)], np.uint64(0))
                edits = least_edits(np.stack([self.words[i] for i in item[part]], axis=1), regions)
                near = edits <= most
                yield from zip(doc[part][near].tolist(), item[part][near].tolist(), edits[near].tolist())


def find_passages(docs: DataFrame, items: DataFrame, similarity: float = 0.8, min_words: int = 1) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_words`` and ``edits`` of all benchmark items found in documents.

    An item counts as found if at most ``1 - similarity`` of its words have to be
    changed, added or dropped to turn it into a part of the document; words are
    compared with A-Z lower-cased.  In scripts without spaces each character is a
    word.  ``edits`` is the least such number.  All such items are found, whatever
    their length; with ``min_words``, shorter ones are left out.  Null items and
    those without words are in no document.

    The items are sent to all tasks, ``ITEMS_AT_ONCE`` at a time.
    """
    docs = documents(docs)
    items = items.select(items["item_id"].cast("string").alias("item_id"), items["text"].cast("string").alias("text")).where("item_id is not null and text is not null")
    parts = 1 + items.count() * 2 // ITEMS_AT_ONCE
    context = docs.sparkSession.sparkContext

    def search(part: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        sent = context.broadcast(_Items([r.item_id for r in rows], [r.text for r in rows], similarity, min_words))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = sent.value
            for batch in slices(batches):
                ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
                words, ends = _word_hashes(texts)
                best: dict[tuple[int, int], int] = {}
                for doc, item, edits in known.find(words, ends):
                    best[doc, item] = min(edits, best.get((doc, item), edits))
                found = [(ids[d], known.ids[i], len(known.words[i]), e) for (d, i), e in best.items()]
                columns = list(zip(*found)) or [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int64(), pa.int64()))], ["doc_id", "item_id", "n_words", "edits"])

        return docs.mapInArrow(run, "doc_id long, item_id string, n_words long, edits long")

    return reduce(DataFrame.union, map(search, range(parts)))


def drop_contaminated(docs: DataFrame, items: DataFrame, similarity: float = 0.8, min_words: int = 8) -> DataFrame:
    """The documents in which no benchmark item is found, all columns kept.

    Items with fewer than ``min_words`` words don't count: many texts hold such a
    phrase that have nothing to do with the benchmark.
    """
    key = free_name(docs, "found_doc")
    found = find_passages(docs, items, similarity, min_words).select(F.col("doc_id").alias(key)).distinct()
    return docs.join(found, docs["doc_id"] == found[key], "left_anti")
