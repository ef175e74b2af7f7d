"""Quality rules whose limits follow each language and source.

Every document is measured once.  For each language and source a quantile sketch
holds how a measure is spread; a document goes if it lies far outside what is
usual among its own kind.  Sketches merge, so a small source is judged by the
sketch of its whole language, and a small language by that of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.text import documents, slices
from feedlake.session import checkpoint, sized_broadcast

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
SKETCH_SIZE = 1024  # ranks are right to about a fifth of a percent

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
_STARTS = np.array([b & 0xC0 != 0x80 for b in range(256)])  # bytes that begin a code point
_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


@dataclass(frozen=True)
class Measure:
    """A ratio of two counts, and how far a document may be from the median of its kind.

    It may differ by ``spreads`` times the distance between the quartiles, and by
    ``least`` in any case, which counts where most documents have the same value.
    """

    name: str
    above: str
    below: str
    least: float
    both_sides: bool = False
    spreads: float = 5.0

    @property
    def value(self) -> Column:
        return F.col(self.above) / F.greatest(F.col(self.below), F.lit(1))


MEASURES = (
    Measure("word_length", "word_chars", "n_words", 1.5, both_sides=True),
    Measure("symbols", "n_symbols", "n_words", 0.1),
    Measure("repeated_lines", "n_dup_lines", "n_lines", 0.4),
)


def _repeated_words(words: list[bytes], owner: np.ndarray, texts: int) -> np.ndarray:
    """For each text, how many of its words lie in a run of three that the text has twice or more."""
    if len(words) < 3:
        return np.zeros(texts, np.int64)
    encode = lambda values: pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
    ids, n = encode(words), len(words)
    runs = encode(encode(ids[:-2] * n + ids[1:-1]) * n + ids[2:])
    runs[owner[:-2] != owner[2:]] = -1
    # Equal runs of one text stand side by side, as a stable sort keeps the texts in order.
    order = np.argsort(runs, kind="stable")
    same = (np.diff(runs[order]) == 0) & (np.diff(owner[order]) == 0) & (runs[order[1:]] >= 0)
    again = np.zeros(n - 2, bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift : n - 2 + shift] |= again
    return np.bincount(owner[covered], minlength=texts)


def _count(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The counts of each text."""
    words: list[bytes] = []
    n_words, n_lines, n_dup_lines = [], [], []
    for text in texts:
        own = text.split()
        words += own
        n_words.append(len(own))
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        n_lines.append(len(lines))
        n_dup_lines.append(len(lines) - len(set(lines)))
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])

    def total(marked: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(marked, dtype=np.int64))[np.append(0, ends)]
        return np.diff(sums)

    owner = np.repeat(np.arange(len(texts)), n_words)
    values = (n_words, total((_STARTS & ~_BLANK)[data]), total(_SYMBOL[data]), n_lines, n_dup_lines, _repeated_words(words, owner, len(texts)))
    return dict(zip(_COUNTS, map(np.asarray, values)))


def measure(docs: DataFrame) -> DataFrame:
    """Counts of each document's whole text, with ``lang`` and ``source`` where ``docs`` has them.

    Words are parted by ASCII white space.  ``word_chars`` counts the code points
    in words, ``n_symbols`` the characters of ``SYMBOLS``, ``n_lines`` the lines
    with a word, ``n_dup_lines`` those of them that equal an earlier one, and
    ``n_repeat_words`` the words in runs of three that the text has twice or more.
    A null or empty text has only zeros.  Rows without ``doc_id`` are left out,
    and repeated rows each keep theirs.
    """
    rows = documents(docs, carry=True)
    fields = {f.name for f in rows.schema["rest"].dataType}
    kind = [(F.col(f"rest.{c}") if c in fields else F.lit(None)).cast("string").alias(c) for c in ("lang", "source")]
    rows = rows.select("doc_id", *kind, "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            counts = _count(part.column("text").cast(pa.binary()).to_pylist())
            own = [part.column(c) for c in ("doc_id", "lang", "source")]
            yield pa.RecordBatch.from_arrays([*own, *(pa.array(v, pa.int64()) for v in counts.values())], ["doc_id", "lang", "source", *counts])

    return rows.mapInArrow(count, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in _COUNTS))


def usual_ranges(counted: DataFrame, measures: Sequence[Measure] = MEASURES, min_documents: int = 100) -> DataFrame:
    """The range of each measure that is usual for each ``lang`` and ``source``.

    One row per pair that ``counted`` has, nulls included, with ``<measure>_low``
    and ``<measure>_high``.  A pair with fewer than ``min_documents`` documents
    has the range of its language, and a language with fewer that of the corpus.
    """
    sketches = [F.kll_sketch_agg_double(m.value, F.lit(SKETCH_SIZE)).alias(m.name) for m in measures]
    pairs = checkpoint(counted.groupBy("lang", "source").agg(F.count("*").alias("n"), *sketches))
    merged = [F.kll_merge_agg_double(m.name, F.lit(SKETCH_SIZE)).alias(m.name) for m in measures]
    languages = pairs.groupBy("lang").agg(F.sum("n").alias("n"), *merged)
    corpus = pairs.agg(F.sum("n").alias("n"), *merged)

    def ranges(sketched: DataFrame, *keys: str) -> DataFrame:
        found = []
        for m in measures:
            low, middle, high = (F.kll_sketch_get_quantile_double(m.name, F.lit(share)) for share in (0.25, 0.5, 0.75))
            room = F.greatest((high - low) * m.spreads, F.lit(m.least))
            found += [(middle - room if m.both_sides else F.lit(float("-inf"))).alias(f"{m.name}_low"), (middle + room).alias(f"{m.name}_high")]
        return sketched.where("n > 0").select(*keys, "n", F.struct(*found).alias("range"))  # an empty sketch has no quantiles

    own, wider = ranges(pairs, "lang", "source").alias("own"), ranges(languages, "lang").alias("wider")
    widest = ranges(corpus).first()
    if widest is None:
        widest_range = F.lit(None).cast(own.schema["range"].dataType)
    else:
        widest_range = F.struct(*(F.lit(v).alias(k) for k, v in widest["range"].asDict().items()))
    joined = own.join(wider, F.col("own.lang").eqNullSafe(F.col("wider.lang")))
    chosen = F.when(F.col("own.n") >= min_documents, F.col("own.range")).when(F.col("wider.n") >= min_documents, F.col("wider.range")).otherwise(widest_range)
    return joined.select("own.lang", "own.source", chosen.alias("range")).select("lang", "source", "range.*")


def judge_quality(docs: DataFrame, measures: Sequence[Measure] = MEASURES, min_documents: int = 100) -> DataFrame:
    """The counts of ``measure`` for every document, with ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``MIN_WORDS`` words and those with
    more than ``MAX_REPEATED_PERCENT`` percent repeated words.  They are not kept
    and don't count as usual.  The others are kept if every measure lies within
    the usual range of their language and source.  Quantiles are estimates: a
    document at the very edge of a range may be judged otherwise by another run.
    """
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    # Texts are read once; only counts are read again.
    counted = checkpoint(measure(docs).withColumn("base_failed", base))
    usual = sized_broadcast(usual_ranges(counted.where(~F.col("base_failed")), measures, min_documents)).alias("usual")
    same = F.col("counted.lang").eqNullSafe(F.col("usual.lang")) & F.col("counted.source").eqNullSafe(F.col("usual.source"))
    joined = counted.alias("counted").join(usual, same, "left")
    within = F.lit(True)
    for m in measures:
        within &= m.value.between(F.col(f"{m.name}_low"), F.col(f"{m.name}_high"))
    return joined.select("counted.*", (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept"))
