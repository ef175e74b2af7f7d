"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  The vector of a letter triple is
the product of its letters' vectors, each rotated by its place in the triple; a
text's vector is the sum over its triples, and a language's prototype is the sum
over sample texts.  A text gets the language whose prototype has the largest
cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.rolling import mix
from feedlake.llm.text import documents, free_name, slices

DIMENSIONS = 512
SAMPLE_PER_LANGUAGE = 500
UNKNOWN = "und"
_GAP = 32
_TABLE = 1 << 24


@lru_cache(1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _letter_vectors(codes: np.ndarray, dimensions: int) -> np.ndarray:
    """The random +1/-1 vector of each code point, the same in every process."""
    words = np.arange(dimensions // 64, dtype=np.uint64)
    seeds = mix(mix(codes.astype(np.uint64)[:, None] + np.uint64(1)) + words)
    return np.unpackbits(seeds.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def _ranks(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, ascending, and the place of each value among them; all are below ``size``."""
    if size > _TABLE:
        return np.unique(values, return_inverse=True)
    seen = np.zeros(size, bool)
    seen[values] = True
    distinct = np.flatnonzero(seen)
    place = np.zeros(size, np.int32)
    place[distinct] = np.arange(len(distinct))
    return distinct, place[values]


def text_vectors(texts: list[str], dimensions: int = DIMENSIONS) -> tuple[np.ndarray, np.ndarray]:
    """The vector of each text, scaled to length one, and whether the text has a letter.

    Letters are lower-cased; everything between two words counts as one gap, and
    so do a text's start and end.
    """
    coded = [np.frombuffer(f" {t.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
    codes = np.concatenate(coded)
    owner = np.repeat(np.arange(len(texts), dtype=np.int64), [len(c) for c in coded])
    letter = _letters()[codes]
    has_letter = np.bincount(owner[letter], minlength=len(texts)) > 0
    kept = letter | np.append(True, letter[:-1])
    kept[1:] |= np.diff(owner) > 0
    codes, owner = np.where(letter, codes, _GAP)[kept], owner[kept]
    alphabet, places = _ranks(codes, 0x110000)
    n = len(alphabet)
    places = places.astype(np.int64)
    triples, columns = _ranks((places[:-2] * n + places[1:-1]) * n + places[2:], n**3)
    inside = owner[:-2] == owner[2:]
    counts = np.bincount(owner[:-2][inside] * len(triples) + columns[inside], minlength=len(texts) * len(triples))
    vectors = _letter_vectors(alphabet, dimensions)
    first, second, third = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1), vectors
    bound = first[triples // (n * n)] * second[triples // n % n] * third[triples % n]
    out = counts.reshape(len(texts), -1).astype(np.float32) @ bound.astype(np.float32)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9), has_letter


def learn_prototypes(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """One prototype vector for each language of ``labelled`` (``doc_id``, ``text``, ``lang``).

    Learns from at most ``per_language`` documents of a language, those whose
    ``doc_id`` has the least hashes.  Rows without text or language are not used.
    That also bounds the ids sent to all tasks, and the result to one vector per language.
    """
    rows = labelled.select(labelled["doc_id"].alias("doc_id"), labelled["text"].alias("text"), labelled["lang"].alias("lang"))
    usable = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    ranked = usable.select("lang", "doc_id").withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")))
    sample = ranked.where(F.col("place") <= per_language).select("doc_id").distinct()

    def bundle(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(dimensions)
        for at in range(0, len(group), 64):
            total += text_vectors(list(group["text"][at : at + 64]), dimensions)[0].sum(axis=0)
        return pd.DataFrame({"lang": group["lang"][:1], "prototype": [total / max(np.linalg.norm(total), 1e-9)]})

    learned = usable.join(F.broadcast(sample), "doc_id").groupBy("lang").applyInPandas(bundle, "lang string, prototype array<double>")
    return {r.lang: np.array(r.prototype, np.float32) for r in sorted(learned.collect())}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document.

    ``score`` is the cosine with the language's prototype, 0 at least.  A text
    that is null or has no letter is ``und`` with score 0, and so is every text
    if no language was learned.  Equal cosines go to the first language by name.
    """
    names = sorted(prototypes)
    matrix = np.stack([prototypes[x] for x in names], axis=1) if names else np.zeros((DIMENSIONS, 1), np.float32)
    labels = np.array([*names, UNKNOWN], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=1 << 18):
            vectors, has_letter = text_vectors(part.column("text").to_pylist(), len(matrix))
            cosines = vectors @ matrix
            known = has_letter & bool(names)
            best = np.where(known, cosines.argmax(axis=1), len(names))
            score = np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0).astype(np.float64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(labels[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return documents(docs).mapInArrow(predict, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, prototypes: dict[str, np.ndarray], min_score: float) -> DataFrame:
    """The documents whose language is known with a score of ``min_score`` or more, all columns kept."""
    key = free_name(docs, "identified_doc")
    sure = identify(docs, prototypes).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score))
    sure = sure.select(F.col("doc_id").alias(key)).distinct()
    return docs.join(sure, docs["doc_id"] == sure[key], "left_semi")
