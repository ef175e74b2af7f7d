"""Word passages that occur earlier in the corpus, found by seed and extend."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedlake.llm.order import in_blocks
from feedlake.llm.rolling import byte_symbols, gram_hashes, span_hashes, window_minima
from feedlake.llm.sightings import QUESTIONS, ask, buckets, first_of_each, seen, unpack
from feedlake.llm.text import documents

ANCHOR_WORDS = 8
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)]).astype(np.int8)


def word_edges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of anything but ASCII white space start and end."""
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=1, append=1))
    return edges[::2], edges[1::2]


def word_hashes(text: bytes) -> np.ndarray:
    """One hash for each word."""
    data = np.frombuffer(text, np.uint8)
    return span_hashes(byte_symbols(data), *word_edges(data))


def _in_order(block: pa.Table) -> tuple[list[int], list[bytes]]:
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return block["doc_id"].to_pylist(), [t.encode() for t in block["text"].to_pylist()]


def _windows(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """For every run of ``words`` words of every text, its hash and that of its anchor.

    The anchor is the run's ``ANCHOR_WORDS`` words with the least hash, so equal
    runs have equal anchors, and neighbouring runs mostly share one.
    """
    k = min(ANCHOR_WORDS, words)
    hashes, anchors = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    for text in texts:
        found = word_hashes(text)
        if len(found) >= words:
            grams = gram_hashes(found, k)
            anchors.append(grams[window_minima(grams, words - k + 1)])
            hashes.append(gram_hashes(found, words))
    return np.concatenate(hashes), np.concatenate(anchors)


def cut_repeats(docs: DataFrame, passage_words: int = 20) -> DataFrame:
    """Every document without the passages that occur earlier in the corpus.

    A word goes if it lies in ``passage_words`` consecutive words that also start
    earlier: in a document with a smaller ``doc_id``, or before in the same one.
    Passages are judged on the input.  Blocks of documents first learn which of
    their anchors occur elsewhere.  Each such match is extended to both sides, by
    comparing all passages that contain the anchor; passages that overlap make up
    the maximal repeat.  Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``, the other words joined by single spaces.  A null text is empty.
    Rows with one ``doc_id`` count as documents in the order of their texts.
    """
    blocks = in_blocks(documents(docs)).groupBy("block")
    n = buckets(docs)

    def ask_anchors(key: tuple, block: pa.Table) -> pa.Table:
        _, anchors = _windows(_in_order(block)[1], passage_words)
        return ask(key[0].as_py(), anchors, n)

    def ask_passages(key: tuple, block: pa.Table, shared: pa.Table) -> pa.Table:
        hashes, anchors = _windows(_in_order(block)[1], passage_words)
        return ask(key[0].as_py(), hashes[np.isin(anchors, unpack(shared["hashes"]))], n)

    def cut(block: pa.Table, earlier: pa.Table) -> pa.Table:
        ids, texts = _in_order(block)
        hashes, _ = _windows(texts, passage_words)
        repeated = ~first_of_each(hashes) | np.isin(hashes, unpack(earlier["hashes"]))
        at, rows = 0, []
        for text in texts:
            words = text.split()
            starts = max(0, len(words) - passage_words + 1)
            found = repeated[at : at + starts].astype(np.int8)
            at += starts
            if found.any():
                change = np.zeros(len(words) + 1, np.int32)
                change[:starts] += found
                change[passage_words : passage_words + starts] -= found
                keep = np.cumsum(change[:-1]) == 0
                kept = list(compress(words, keep.tolist()))
            else:
                kept = words
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        n_words, n_removed, kept = zip(*rows) if rows else ((), (), ())
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "kept": pa.array(kept, pa.string())})

    shared = seen(blocks.applyInArrow(ask_anchors, QUESTIONS), only_earlier=False)
    passages = blocks.cogroup(shared.groupBy("block")).applyInArrow(ask_passages, QUESTIONS)
    earlier = seen(passages, only_earlier=True)
    return blocks.cogroup(earlier.groupBy("block")).applyInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
