"""Near-duplicate lines across a corpus: an exact set-similarity join on words.

The words of each line are ordered by rarity.  Two lines that are similar enough
share one of their first, rarest words, so lines meet by those.  Of the lines
that meet, filters on length, on the shared word's position and on a sketch of
the word set drop pairs that can't be similar; the others' word sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.components import connected_components
from feedlake.llm.order import in_blocks
from feedlake.llm.rolling import byte_symbols, mix, span_hashes
from feedlake.llm.sightings import buckets, by_bucket, first_of_each, unpack
from feedlake.llm.substrings import word_edges, word_hashes
from feedlake.llm.text import documents, slices
from feedlake.session import checkpoint

CELLS = 1 << 16  # words are counted by hash, in a table of fixed size
PARTNERS = 1  # earlier lines tried at first for each of a line's rare words
PAIRS_AT_ONCE = 20_000
PORTION_BYTES = 1 << 19

ENTRY = np.dtype([("word", "u4"), ("line", "i8"), ("size", "i4"), ("at", "i4"), ("sketch", "u8", 2)])
PAIR = np.dtype([("line", "i8"), ("partner", "i8"), ("more", "i8")])


def _words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word and the number of the line that it stands in."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_edges(data)
    return span_hashes(byte_symbols(data), starts, ends), np.searchsorted(np.flatnonzero(data == 10), starts)


def _portions(lines: list[bytes]) -> Iterator[tuple[int, bytes]]:
    """Lines joined again to texts of some size, each with the number of its first line."""
    first, size = 0, 0
    for i, line in enumerate(lines):
        size += len(line)
        if size > PORTION_BYTES or i == len(lines) - 1:
            yield first, b"\n".join(lines[first : i + 1])
            first, size = i + 1, 0


def word_ranks(docs: DataFrame) -> np.ndarray:
    """The place of each hash cell when they are ordered by how often their words occur in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for part in slices(batches):
            words = word_hashes("\n".join(part.column("text").to_pylist()).encode())
            total += np.bincount((words % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    counts = np.zeros(CELLS, np.int64)
    for cell, n in docs.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():  # CELLS rows at most
        counts[cell] = n
    ranks = np.empty(CELLS, np.uint64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(CELLS)
    return ranks


class _Lines:
    """A block's lines, numbered in document order, with their different words from rare to frequent.

    With ``only``, just the lines with these names are read.  A word is a number
    whose upper bits are the rank of its cell, so rare words are small.
    """

    def __init__(self, block: int, table: pa.Table, ranks: np.ndarray, only: np.ndarray | None = None):
        self.table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.texts = [t.encode() for t in self.table["text"].to_pylist()]
        rows = b"\n".join(self.texts).split(b"\n")
        numbers = np.arange(len(rows)) if only is None else np.unique(only) - (block << 32)
        if only is not None:
            rows = [rows[i] for i in numbers.tolist()]
        found = [(w, n + first) for first, text in _portions(rows) for w, n in (_words(text),)]
        words = np.concatenate([np.zeros(0, np.uint64), *(w for w, _ in found)])
        lines = np.concatenate([np.zeros(0, np.int64), *(n for _, n in found)])
        words = ranks[(words % np.uint64(CELLS)).astype(np.int64)] << np.uint64(48) | words >> np.uint64(16)
        order = np.argsort(words)
        order = order[np.argsort(lines[order].astype(np.min_scalar_type(len(rows))), kind="stable")]
        words, lines = words[order], lines[order]
        new = np.append(True, (words[1:] != words[:-1]) | (lines[1:] != lines[:-1]))[: len(words)]
        self.words, lines = words[new], lines[new]
        self.starts = np.flatnonzero(np.append(True, lines[1:] != lines[:-1])[: len(lines)])
        self.sizes = np.diff(np.append(self.starts, len(lines)))
        self.numbers = numbers[lines[self.starts]]  # of the lines with words
        self.names = (block << 32) + self.numbers

    def sets(self) -> np.ndarray:
        """A hash of each line's set of words."""
        return np.add.reduceat(mix(self.words), self.starts) if len(self.starts) else self.words

    def first_copies(self) -> np.ndarray:
        """Whether no line before has the same set of words."""
        return first_of_each(self.sets())

    def words_of(self, rows: np.ndarray) -> np.ndarray:
        """The words of the given lines, one line after the other."""
        sizes = self.sizes[rows]
        return self.words[np.repeat(self.starts[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]

    def entries(self, rows: np.ndarray, similarity: float) -> np.ndarray:
        """One entry for each of the rarest words of the given lines, as many as similar lines must share one of."""
        sizes = self.sizes[rows]
        words, first = self.words_of(rows), np.cumsum(sizes) - sizes
        bits = mix(words) >> np.uint64(57)
        sketch = np.zeros((len(rows), 2), np.uint64)
        for half in (0, 1):
            ones = np.where(bits >> np.uint64(6) == half, np.uint64(1) << (bits & np.uint64(63)), np.uint64(0))
            sketch[:, half] = np.bitwise_xor.reduceat(ones, first) if len(rows) else 0
        wanted = sizes - np.ceil(similarity * sizes - 1e-9).astype(np.int64) + 1
        own = np.repeat(np.arange(len(rows)), wanted)
        at = np.arange(len(own)) - np.repeat(np.cumsum(wanted) - wanted, wanted)
        out = np.empty(len(own), ENTRY)
        out["word"], out["line"], out["size"], out["at"], out["sketch"] = words[first[own] + at], self.names[rows][own], sizes[own], at, sketch[own]
        return out


def _meet(entries: np.ndarray, asks: np.ndarray, similarity: float, most: int | None) -> np.ndarray:
    """Pairs of each asking entry's line with earlier lines of the same word that may be similar.

    Stops at ``most`` partners for an entry and marks that there may be more.
    """
    order = np.lexsort((entries["line"], entries["word"]))
    entries, asks = entries[order], asks[order]
    new = np.append(True, entries["word"][1:] != entries["word"][:-1])[: len(entries)]
    start = np.maximum.accumulate(np.where(new, np.arange(len(entries)), 0))
    open_, pairs, hits, nth = np.flatnonzero(asks & ~new), [np.zeros(0, PAIR)], np.zeros(len(entries), np.int32), 0
    line, size, at, sketch = (np.ascontiguousarray(entries[c]) for c in ("line", "size", "at", "sketch"))
    while len(open_):
        other = start[open_] + nth
        both = size[open_].astype(np.int64) + size[other]
        needed = np.ceil(both * (similarity / (1 + similarity)) - 1e-9)
        possible = np.minimum(size[open_] - at[open_], size[other] - at[other]) >= needed
        possible &= np.minimum(size[open_], size[other]) >= similarity * np.maximum(size[open_], size[other]) - 1e-9
        possible &= line[other] != line[open_]
        apart = np.bitwise_count(sketch[open_[possible]] ^ sketch[other[possible]]).sum(axis=1, dtype=np.int64)
        possible[possible] = apart <= (both - 2 * needed)[possible]
        here = open_[possible]
        hits[here] += 1
        nth += 1
        last = start[open_] + nth >= open_
        full = hits[open_] >= most if most else np.zeros(len(open_), bool)
        found = np.empty(len(here), PAIR)
        found["line"], found["partner"], found["more"] = line[here], line[other[possible]], (full & ~last)[possible]
        pairs.append(found)
        open_ = open_[~last & ~full]
    return np.concatenate(pairs)


def _similar(mine: np.ndarray, my_sizes: np.ndarray, theirs: np.ndarray, their_sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the Jaccard similarity of each pair of word sets reaches ``similarity``."""
    pair = np.arange(len(my_sizes))
    owner = np.concatenate([np.repeat(pair, my_sizes), np.repeat(pair, their_sizes)])
    order = np.lexsort((np.concatenate([mine, theirs]), owner))
    words, owner = np.concatenate([mine, theirs])[order], owner[order]
    shared = np.bincount(owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])], minlength=len(pair))
    return shared >= similarity * (my_sizes + their_sizes - shared) - 1e-9


def drop_similar_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents, all columns kept, with a ``text`` without lines that are similar to an earlier one.

    See ``similar_lines``.  A null text becomes empty.
    """
    found = similar_lines(docs, similarity, links=False, carry=True)
    return found.select(*(F.col("kept").alias(c) if c == "text" else F.col(f"rest.`{c}`") for c in docs.columns))


def similar_lines(docs: DataFrame, similarity: float = 0.8, links: bool = True, carry: bool = False) -> DataFrame:
    """Every document without the lines that are similar to an earlier one.

    A line goes if the Jaccard similarity of its set of words and that of an
    earlier line, by ``doc_id`` and place, is at least ``similarity``; lines are
    judged on the input.  Lines without words stay.  Returns ``doc_id``,
    ``n_lines``, ``n_removed`` and ``kept``, the other lines.  A null text is
    one empty line.  Rows with one ``doc_id`` count as documents in the order of
    their texts.

    With ``links``, ``n_links`` counts the pairs of one of the document's lines and
    any other line, earlier or later, that is similar to it, and ``class_id`` is
    the least ``doc_id`` that such pairs lead to, over any number of documents.
    Equal sets of words are merged, and all pairs of different ones that may be
    similar are compared.  Otherwise, ``carry`` keeps the input's other columns in
    ``rest``, and only as much is compared as the removal needs: a line is first compared with a few earlier lines for each of its rare words, which settles most lines in groups of many similar ones.  Lines that are then
    still open are compared with all that may be similar.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(word_ranks(documents(docs)))
    docs = documents(docs, carry)
    blocks, n = in_blocks(docs).groupBy("block"), buckets(docs)
    packed = "bucket long, entries binary"

    def send(entries: np.ndarray) -> pa.Table:
        parts = by_bucket(entries["word"].astype(np.uint64), n)
        return pa.table({"bucket": pa.array([b for b, _ in parts], pa.int64()), "entries": pa.array([entries[p].tobytes() for _, p in parts], pa.binary())})

    def enter(key: tuple, table: pa.Table) -> pa.Table:
        lines = _Lines(key[0].as_py(), table, ranks.value)
        return send(lines.entries(np.flatnonzero(lines.first_copies()), similarity))

    def to_partners(pairs: np.ndarray) -> pa.Table:
        blocks_ = pairs["partner"] >> 32
        order = np.argsort(blocks_, kind="stable")
        parts = np.split(order, np.flatnonzero(np.diff(blocks_[order])) + 1) if len(order) else []
        return pa.table({"block": pa.array([int(blocks_[p[0]]) for p in parts], pa.int64()), "pairs": pa.array([pairs[p].tobytes() for p in parts], pa.binary())})

    def meet(table: pa.Table) -> pa.Table:
        entries = unpack(table["entries"], ENTRY)
        return to_partners(_meet(entries, np.ones(len(entries), bool), similarity, PARTNERS))

    def meet_all(table: pa.Table, open_: pa.Table) -> pa.Table:
        entries, asking = unpack(table["entries"], ENTRY), unpack(open_["entries"], ENTRY)
        if not len(asking):
            return to_partners(np.zeros(0, PAIR))
        entries = entries[np.isin(entries["word"], asking["word"])]
        return to_partners(_meet(entries, np.isin(entries["line"], asking["line"]), similarity, None))

    def fetch(key: tuple, table: pa.Table, asked: pa.Table) -> pa.Table:
        """Sends the words of partners to the blocks of the lines that are to be compared with them."""
        pairs = unpack(asked["pairs"], PAIR)
        rows = []
        if len(pairs):
            lines = _Lines(key[0].as_py(), table, ranks.value, pairs["partner"])
            order = np.lexsort((pairs["more"], pairs["partner"], pairs["line"]))
            pairs = pairs[order]
            last = np.append((pairs["line"][1:] != pairs["line"][:-1]) | (pairs["partner"][1:] != pairs["partner"][:-1]), True)
            pairs = pairs[last]
            for part in np.split(pairs, np.flatnonzero(np.diff(pairs["line"] >> 32)) + 1):
                partners = np.searchsorted(lines.names, np.unique(part["partner"]))
                rows.append((int(part["line"][0] >> 32), part.tobytes(), lines.names[partners].tobytes(), lines.sizes[partners].tobytes(), lines.words_of(partners).tobytes()))
        columns = list(zip(*rows)) or [()] * 5
        return pa.table([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])], names=["block", "pairs", "names", "sizes", "words"])

    def judged(lines: _Lines, sent: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Some pairs at a time, their lines' places in ``lines``, and whether they are similar."""
        for pairs, names, sizes, words in zip(*(sent[c].to_pylist() for c in ("pairs", "names", "sizes", "words"))):
            pairs, names, sizes, words = np.frombuffer(pairs, PAIR), np.frombuffer(names, np.int64), np.frombuffer(sizes, np.int64), np.frombuffer(words, np.uint64)
            starts = np.cumsum(sizes) - sizes
            for at in range(0, len(pairs), PAIRS_AT_ONCE):
                part = pairs[at : at + PAIRS_AT_ONCE]
                mine, theirs = np.searchsorted(lines.names, part["line"]), np.searchsorted(names, part["partner"])
                own = sizes[theirs]
                their_words = words[np.repeat(starts[theirs] - np.cumsum(own) + own, own) + np.arange(own.sum())]
                yield part, mine, _similar(lines.words_of(mine), lines.sizes[mine], their_words, own, similarity)

    def compare(lines: _Lines, sent: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Which lines are similar to an earlier one, and which of the others may have more partners."""
        similar, more = np.zeros((2, len(lines.names)), bool)
        for part, mine, found in judged(lines, sent):
            similar[mine[found]] = True
            more[mine[part["more"] > 0]] = True
        return similar, more & ~similar

    def still_open(key: tuple, table: pa.Table, sent: pa.Table) -> pa.Table:
        """Asks again for lines that none of their first partners matches."""
        pairs = unpack(sent["pairs"], PAIR)
        if not pairs["more"].any():
            return send(np.zeros(0, ENTRY))
        lines = _Lines(key[0].as_py(), table, ranks.value, pairs["line"])
        return send(lines.entries(np.flatnonzero(compare(lines, sent)[1]), similarity))

    def cut(key: tuple, table: pa.Table, sent: pa.Table) -> pa.Table:
        lines = _Lines(key[0].as_py(), table, ranks.value)
        return without(lines, lines.numbers[compare(lines, sent)[0] | ~lines.first_copies()])

    def without(lines: _Lines, numbers: np.ndarray) -> pa.Table:
        """The documents without the lines of these numbers."""
        lengths = [t.count(b"\n") + 1 for t in lines.texts]
        gone = np.zeros(sum(lengths), bool)
        gone[numbers] = True
        removed, kept, at = [], [], 0
        for text, length in zip(lines.texts, lengths):
            here = gone[at : at + length]
            at += length
            removed.append(int(here.sum()))
            kept.append((b"\n".join(x for x, g in zip(text.split(b"\n"), here.tolist()) if not g) if removed[-1] else text).decode())
        out = lines.table.select(["doc_id", *(["rest"] if carry else [])])
        for name, values in (("n_lines", pa.array(lengths, pa.int64())), ("n_removed", pa.array(removed, pa.int64())), ("kept", pa.array(kept, pa.string()))):
            out = out.append_column(name, values)
        return out

    def list_sets(key: tuple, table: pa.Table) -> pa.Table:
        """Each document's different sets of words, with their first line and the number of lines."""
        lines = _Lines(key[0].as_py(), table, ranks.value)
        doc, sets = np.searchsorted(np.cumsum([t.count(b"\n") + 1 for t in lines.texts]), lines.numbers, "right"), lines.sets()
        order = np.lexsort((lines.names, sets, doc))
        doc, sets = doc[order], sets[order]
        new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (sets[1:] != sets[:-1]))[: len(doc)])
        return pa.table({"doc_id": lines.table["doc_id"].to_numpy()[doc[new]], "words": sets[new].view(np.int64), "line": lines.names[order][new], "n": np.diff(np.append(new, len(doc)))})

    def enter_firsts(key: tuple, table: pa.Table, firsts: pa.Table) -> pa.Table:
        if not len(firsts):
            return send(np.zeros(0, ENTRY))
        lines = _Lines(key[0].as_py(), table, ranks.value, firsts["line"].to_numpy())
        return send(lines.entries(np.arange(len(lines.names)), similarity))

    def meet_each(table: pa.Table) -> pa.Table:
        entries = unpack(table["entries"], ENTRY)
        return to_partners(_meet(entries, np.ones(len(entries), bool), similarity, None))

    def link(key: tuple, table: pa.Table, sent: pa.Table) -> pa.Table:
        found = [np.zeros(0, PAIR)]
        if len(sent):
            lines = _Lines(key[0].as_py(), table, ranks.value, unpack(sent["pairs"], PAIR)["line"])
            found += [part[similar] for part, _, similar in judged(lines, sent)]
        found = np.concatenate(found)
        return pa.table({"line": np.ascontiguousarray(found["line"]), "partner": np.ascontiguousarray(found["partner"])})

    def cut_linked(key: tuple, table: pa.Table, facts: pa.Table) -> pa.Table:
        """Keeps lines without words and those that ``facts`` name; the other facts are of documents."""
        lines = _Lines(key[0].as_py(), table, ranks.value)
        out = without(lines, lines.numbers[~np.isin(lines.names, facts["line"].drop_null().to_numpy())])
        known = {d: (c, n) for d, c, n in zip(*(facts[c].to_pylist() for c in ("doc_id", "class_id", "n_links"))) if d is not None}
        ids = out["doc_id"].to_pylist()
        rated = [known.get(d, (d, 0)) for d in ids]
        return out.append_column("class_id", pa.array([c for c, _ in rated], pa.int64())).append_column("n_links", pa.array([n for _, n in rated], pa.int64()))

    words = "block long, pairs binary, names binary, sizes binary, words binary"
    if links:
        block = F.shiftright("line", 32).alias("block")
        held = checkpoint(blocks.applyInArrow(list_sets, "doc_id long, words long, line long, n long"))
        sets = held.groupBy("words").agg(F.sum("n").alias("total"), F.min("line").alias("line"), F.min("doc_id").alias("first_doc"))
        entries = blocks.cogroup(sets.select(block, "line").groupBy("block")).applyInArrow(enter_firsts, packed)
        pairs = entries.groupBy("bucket").applyInArrow(meet_each, "block long, pairs binary")
        sent = blocks.cogroup(pairs.groupBy("block")).applyInArrow(fetch, words)
        found = checkpoint(blocks.cogroup(sent.groupBy("block")).applyInArrow(link, "line long, partner long"))
        near = found.union(found.select("partner", "line")).join(sets.select(F.col("line").alias("partner"), "total"), "partner").groupBy("line").agg(F.sum("total").alias("near"))
        rated = sets.join(near, "line", "left").select("words", "first_doc", (F.coalesce("near", F.lit(0)) + F.col("total") - 1).alias("others")).where("others > 0")
        linked = held.join(rated, "words")
        ends = found.join(sets.select("line", F.col("first_doc").alias("a")), "line").join(sets.select(F.col("line").alias("partner"), F.col("first_doc").alias("b")), "partner")
        classes = connected_components(linked.select(F.col("doc_id").alias("a"), F.col("first_doc").alias("b")).union(ends.select("a", "b")))
        counts = linked.groupBy("doc_id").agg(F.min("line").alias("line"), F.sum(F.col("n") * F.col("others")).alias("n_links"))
        of_docs = counts.join(classes.toDF("doc_id", "class_id"), "doc_id", "left").select(block, F.lit(None).cast("long").alias("line"), "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), "n_links")
        none = F.lit(None).cast("long")
        of_lines = sets.join(found.select("line").distinct(), "line", "left_anti").select(block, "line", none.alias("doc_id"), none.alias("class_id"), none.alias("n_links"))
        return blocks.cogroup(of_lines.union(of_docs).groupBy("block")).applyInArrow(cut_linked, "doc_id long, n_lines long, n_removed long, kept string, class_id long, n_links long")
    entries = blocks.applyInArrow(enter, packed)
    pairs = entries.groupBy("bucket").applyInArrow(meet, "block long, pairs binary")
    sent = blocks.cogroup(pairs.groupBy("block")).applyInArrow(fetch, words)
    open_ = blocks.cogroup(sent.groupBy("block")).applyInArrow(still_open, packed)
    others = entries.groupBy("bucket").cogroup(open_.groupBy("bucket")).applyInArrow(meet_all, "block long, pairs binary")
    sent = sent.union(blocks.cogroup(others.groupBy("block")).applyInArrow(fetch, words))
    schema = docs.drop("text").schema
    for name, kind in (("n_lines", "long"), ("n_removed", "long"), ("kept", "string")):
        schema = schema.add(name, kind)
    return blocks.cogroup(sent.groupBy("block")).applyInArrow(cut, schema)
