"""Near-duplicate groups from SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedlake.llm.components import connected_components
from feedlake.llm.order import partitions
from feedlake.llm.text import documents, free_name, slices
from feedlake.session import checkpoint

SEED = 42
BITS = 64
SEGMENT_BITS = 16
PRINTS_PER_PART = 10_000


def simhash(text: str, shingle_words: int) -> int:
    """The fingerprint of one text: each bit is set if it is in over half the shingles' hashes.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    text with fewer words than a shingle is one shingle; one without words has
    fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    reach = min(shingle_words, len(words)) - 1
    cuts = map(slice, starts[: len(words) - reach].tolist(), ends[reach:].tolist())
    n = len(words) - reach
    hashes = np.fromiter(map(xxh64_intdigest, map(joined.__getitem__, cuts), repeat(SEED)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` of every document; a null text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            prints = np.array([simhash(t, shingle_words) for t in part.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return documents(docs).mapInArrow(run, "doc_id long, fingerprint long")


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that join all ``fingerprint`` values at most ``max_bits`` (0, 1 or 2) bits apart.

    ``prints`` has one row per different fingerprint.  Every fingerprint enters a
    table under itself and under each value with one bit changed in one of its
    segments.  Two fingerprints up to two bits apart meet in at least one entry,
    and an entry can hold only 65 fingerprints.  Each is linked with the entry's
    least one instead of with all others, after their complete distance is
    checked.  For a distance of 1 all others are linked with the fingerprint that
    is the entry itself.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    changes = [0]
    for segment in range(0, BITS, SEGMENT_BITS) if max_bits else ():
        changes += [1 << bit for bit in range(segment, segment + SEGMENT_BITS)]
    signed = [c - (1 << BITS) if c >> (BITS - 1) else c for c in changes]
    # Each fingerprint becomes 65 rows, so the number of parts follows their count.  One shuffle serves the sum and the join.
    parts = max(partitions(prints), prints.count() // PRINTS_PER_PART)
    entries = prints.repartition(parts).select("fingerprint", F.explode(F.array(*map(F.lit, signed))).alias("change"))
    entries = entries.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("change")).alias("entry")).repartition(parts, "entry")
    centre = F.min("fingerprint") if max_bits == 2 else F.max(F.when(F.col("fingerprint") == F.col("entry"), F.col("fingerprint")))
    shared = entries.groupBy("entry").agg(centre.alias("centre"), F.count("*").alias("n")).where("n > 1 and centre is not null").drop("n")
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("centre")))
    return entries.join(shared, "entry").where((F.col("fingerprint") != F.col("centre")) & (distance <= max_bits)).select(F.col("fingerprint").alias("a"), F.col("centre").alias("b"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked,
    also through others; ``component_id`` is the least ``doc_id`` of a group.
    Repeated rows are returned as often as they occur.
    """
    prints = checkpoint(fingerprints(docs, shingle_words))
    different = checkpoint(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    linked = connected_components(near_links(different, max_bits))
    members = different.join(linked, different["fingerprint"] == linked["node"], "left").select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    roots = members.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(members.join(roots, "component"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents with the least ``doc_id`` of their near-duplicate group, all columns kept."""
    key = free_name(docs, "kept_doc")
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias(key)).distinct()
    return docs.join(kept, docs["doc_id"] == kept[key], "left_semi")
