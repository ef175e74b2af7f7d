"""Long byte strings that occur in earlier documents, found with run-length indexes.

Every ``length``-byte string of the corpus has a seed: its ``SEED_BYTES`` bytes
with the least hash.  Stretches of text around seeds that several documents
hold are gathered by seed, so all copies of a string meet in one index.  Such an
index is a run-compressed Burrows-Wheeler transform of the different stretches
with text positions sampled at the ends of its runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedlake.llm.order import in_blocks
from feedlake.llm.rolling import byte_symbols, gram_hashes, span_hashes, window_minima
from feedlake.llm.sightings import QUESTIONS, ask, buckets, by_bucket, first_of_each, seen, unpack
from feedlake.llm.text import documents

SEED_BYTES = 20
ALL = np.uint64(2**64 - 1)
INDEXED = 20_000  # stretches in one index, about
MAX_LENGTH = SEED_BYTES + 63  # the strings around a seed are flagged in 64 bits


def suffix_order(data: np.ndarray, left: np.ndarray) -> np.ndarray:
    """All positions of ``data`` by the text from there to the end of their stretch.

    ``left`` has the number of bytes to that end.  Equal texts are ordered by
    position.  Sorts by the first 7 bytes, then those still equal by twice as
    many each time.
    """
    span, longest = 7, int(left.max(initial=0))
    padded = np.append(data, np.zeros(span, np.uint8)).astype(np.uint64) + np.uint64(1)
    key = np.zeros(len(data), np.uint64)
    for i in range(span):
        key = key << np.uint64(9) | np.where(left > i, padded[i : len(data) + i], 0)
    order = np.argsort(key, kind="stable")
    slots, key = np.arange(len(data)), key[order]
    rank = np.zeros(len(data) + 1, np.uint64)  # one more than the slot of the first equal text
    while len(slots):
        new = np.append(True, key[1:] != key[:-1])
        rank[order[slots]] = slots[new][np.cumsum(new) - 1] + 1
        if span >= longest:
            break
        slots = slots[~(new & np.append(new[1:], True))]  # of texts that have an equal
        here = order[slots]
        ahead = rank[np.where(left[here] > span, here + span, len(data))]
        key = rank[here] << np.uint64(32) | ahead
        again = np.argsort(key, kind="stable")
        order[slots], key = here[again], key[again]
        span *= 2
    return order


def longest_matches(data: np.ndarray, left: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position, how far its text agrees with the one sorted before it.

    Only the first position of each run of the transform is compared with its
    neighbour, the sampled end of the run before.  Elsewhere the match is one
    byte shorter than that of the position before, so it is streamed from there.
    """
    starts = np.append(True, left[:-1] == 1)  # no byte of the same stretch stands before these
    before = np.where(starts, 0, np.append(0, data[:-1]).astype(np.int16) + 1)[order]
    heads = np.flatnonzero((np.diff(before, prepend=-1) != 0) | (before == 0))
    here, there = order[heads], order[np.maximum(heads - 1, 0)]
    most = np.where(heads > 0, np.minimum(left[here], left[there]), 0)
    agreed, going = np.zeros(len(heads), np.int64), np.arange(len(heads))
    for i in range(int(most.max(initial=0))):
        going = going[most[going] > i]
        going = going[data[here[going] + i] == data[there[going] + i]]
        agreed[going] = i + 1
    sampled, reach = np.zeros(len(data), np.int64), np.zeros(len(data), np.int64)
    sampled[here], reach[here] = here, here + agreed
    return reach[np.maximum.accumulate(sampled)] - np.arange(len(data))


def first_documents(data: np.ndarray, sizes: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """For each position of the stretches, the least owner of a stretch with the ``length`` bytes from there.

    Positions with fewer bytes to their stretch's end get no useful value.
    """
    ends = np.cumsum(sizes)
    left = np.repeat(ends, sizes) - np.arange(len(data))
    order = suffix_order(data, left)
    new = longest_matches(data, left, order)[order] < length
    new[:1] = True
    least = np.minimum.reduceat(np.repeat(owners, sizes)[order], np.flatnonzero(new))
    found = np.empty(len(data), np.int64)
    found[order] = least[np.cumsum(new) - 1]
    return found


def _runs(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one seed: the seed's hash, first and last start plus one, and the stretch's hash."""
    symbols = byte_symbols(text)
    if len(symbols) < length:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none.astype(np.uint64)
    k = min(SEED_BYTES, length)
    grams = gram_hashes(symbols, k)
    seeds = window_minima(grams, length - k + 1)
    starts = np.flatnonzero(np.diff(seeds, prepend=-1))
    stops = np.append(starts[1:], len(seeds))
    return grams[seeds[starts]], starts, stops, span_hashes(symbols, starts, stops + length - 1)


class _Block:
    """A block's documents by ``doc_id`` and the runs of all their strings."""

    def __init__(self, table: pa.Table, length: int):
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = table["doc_id"].to_numpy()
        self.texts = [t.encode() for t in table["text"].to_pylist()]
        runs = [_runs(t, length) for t in self.texts]
        self.counts = np.array([len(r[0]) for r in runs], np.int64)
        none = np.zeros(0, np.int64)
        self.seeds, self.starts, self.stops, self.stretches = (np.concatenate([none.astype(t), *(r[i] for r in runs)]) for i, t in enumerate((np.uint64, np.int64, np.int64, np.uint64)))
        self.rows = np.repeat(np.arange(len(self.texts)), self.counts)
        self.owners = self.ids[self.rows]


def _in_many(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Whether each hash has two different owners; owners ascend."""
    order = np.argsort(hashes, kind="stable")
    starts = np.flatnonzero(np.append(True, hashes[order[1:]] != hashes[order[:-1]])) if len(hashes) else order
    stops = np.append(starts[1:], len(hashes))
    many = np.empty(len(hashes), bool)
    many[order] = np.repeat(owners[order[starts]] != owners[order[stops - 1]], stops - starts) if len(hashes) else False
    return many


def cut_repeated_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """Every document's UTF-8 bytes without strings that occur in a document with a smaller ``doc_id``.

    A byte goes if it lies in ``length`` bytes that also stand in an earlier
    document; strings are judged on the input and never cross documents.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept``, the other bytes, which may end within a character.  A
    null text is empty.  Rows with one ``doc_id`` count as one document's.
    """
    if not 1 <= length <= MAX_LENGTH:
        raise ValueError(f"length must be 1 to {MAX_LENGTH}")
    blocks = in_blocks(documents(docs)).groupBy("block")
    n = buckets(docs)

    def ask_seeds(key: tuple, table: pa.Table) -> pa.Table:
        return ask(key[0].as_py(), _Block(table, length).seeds, n)

    def send_stretches(key: tuple, table: pa.Table, shared: pa.Table) -> pa.Table:
        block = _Block(table, length)
        chosen = _in_many(block.seeds, block.owners) | np.isin(block.seeds, unpack(shared["hashes"]))
        chosen = np.flatnonzero(chosen)[first_of_each(block.stretches[chosen])]  # the block's first copy of each
        parts = [(b, chosen[places]) for b, places in by_bucket(block.seeds[chosen], n)]
        texts = [b"".join(block.texts[r][a:z] for r, a, z in zip(block.rows[at].tolist(), block.starts[at].tolist(), (block.stops[at] + length - 1).tolist())) for _, at in parts]
        packed = lambda values: pa.array([values[at].tobytes() for _, at in parts], pa.binary())
        sizes = (block.stops - block.starts + length - 1).astype(np.uint8)  # less than two lengths
        return pa.table([pa.array([b for b, _ in parts], pa.int64()), pa.array([key[0].as_py()] * len(parts), pa.int64()), packed(block.seeds), packed(block.stretches), packed(block.owners), packed(sizes), pa.array(texts, pa.binary())], names=["bucket", "block", "seeds", "stretches", "owners", "sizes", "texts"])

    def match(table: pa.Table) -> pa.Table:
        """For each stretch, a bit for every string in it that an earlier document has."""
        seeds, stretches, owners, sizes = (unpack(table[c], t) for c, t in (("seeds", np.uint64), ("stretches", np.uint64), ("owners", np.int64), ("sizes", np.uint8)))
        sizes = sizes.astype(np.int64)
        order = np.lexsort((owners, stretches))
        first = np.append(True, stretches[order[1:]] != stretches[order[:-1]])
        different = order[first]  # one of each text, from its earliest document
        kind = np.cumsum(first) - 1
        by_seed = np.argsort(seeds[different], kind="stable")
        equal = np.append(False, np.diff(seeds[different[by_seed]]) == 0)
        unsure = by_seed[equal | np.append(equal[1:], False)]  # a text that is alone with its seed shares no string with others
        found = np.zeros(len(different), np.uint64)
        text, starts = np.frombuffer(b"".join(table["texts"].to_pylist()), np.uint8), np.cumsum(sizes) - sizes
        for _, part in by_bucket(seeds[different[unsure]] >> np.uint64(8), 1 + len(unsure) // INDEXED):
            part = unsure[part]
            chosen = different[part]
            own = sizes[chosen]
            inner = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
            least = first_documents(text[np.repeat(starts[chosen], own) + inner], own, owners[chosen], length)
            earlier = (least < np.repeat(owners[chosen], own)) & (inner <= np.repeat(own, own) - length)
            bits = np.where(earlier, np.uint64(1) << np.minimum(inner, 63).astype(np.uint64), np.uint64(0))
            found[part] = np.bitwise_or.reduceat(bits, np.cumsum(own) - own)
        flags = np.empty(len(stretches), np.uint64)
        flags[order] = np.where(owners[order] == owners[different][kind], found[kind], ALL)
        blocks_, sent = table["block"].to_pylist(), [len(s) for s in table["sizes"].to_pylist()]
        cuts = np.cumsum(sent)[:-1]
        rows = [(b, h[f > 0].tobytes(), f[f > 0].tobytes()) for b, h, f in zip(blocks_, np.split(stretches, cuts), np.split(flags, cuts))]
        return pa.table({"block": pa.array([r[0] for r in rows], pa.int64()), "stretches": pa.array([r[1] for r in rows], pa.binary()), "flags": pa.array([r[2] for r in rows], pa.binary())})

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table, length)
        hashes, given = unpack(answers["stretches"]), unpack(answers["flags"])
        order = np.argsort(hashes)
        hashes, given = np.append(hashes[order], np.uint64(0)), np.append(given[order], np.uint64(0))
        place = np.searchsorted(hashes[:-1], block.stretches)
        flags = np.where((hashes[place] == block.stretches) & (place < len(hashes) - 1), given[place], np.uint64(0))
        # A later document of the block repeats its earlier one's whole stretch.
        order = np.argsort(block.stretches, kind="stable")
        first = np.append(True, block.stretches[order[1:]] != block.stretches[order[:-1]])[: len(order)]
        earliest = np.empty(len(order), np.int64)
        earliest[order] = block.owners[order[first]][np.cumsum(first) - 1]
        flags[earliest < block.owners] = ALL
        rows, at = [], 0
        for text, count in zip(block.texts, block.counts.tolist()):
            here = slice(at, at + count)
            at += count
            if not flags[here].any():
                rows.append((len(text), 0, 0, text))
                continue
            strings = block.stops[here] - block.starts[here]
            inner = np.arange(strings.sum()) - np.repeat(block.starts[here], strings)
            found = (np.repeat(flags[here], strings) >> inner.astype(np.uint64) & np.uint64(1)).astype(np.int32)
            change = np.zeros(len(text) + 1, np.int32)
            change[: len(found)] += found
            change[length : length + len(found)] -= found
            gone = np.cumsum(change[:-1]) > 0
            rows.append((len(text), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) > 0).sum()), np.frombuffer(text, np.uint8)[~gone].tobytes()))
        columns = list(zip(*rows)) or [()] * 4
        return pa.table({"doc_id": pa.array(block.ids, pa.int64())} | {c: pa.array(v, t) for c, v, t in zip(("n_bytes", "n_removed", "n_spans", "kept"), columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))})

    shared = seen(blocks.applyInArrow(ask_seeds, QUESTIONS), only_earlier=False)
    stretches = blocks.cogroup(shared.groupBy("block")).applyInArrow(send_stretches, "bucket long, block long, seeds binary, stretches binary, owners binary, sizes binary, texts binary")
    answers = stretches.groupBy("bucket").applyInArrow(match, "block long, stretches binary, flags binary")
    return blocks.cogroup(answers.groupBy("block")).applyInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
