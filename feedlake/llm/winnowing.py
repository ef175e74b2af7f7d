"""Document fingerprints by winnowing, and how they hold out against edits."""

from __future__ import annotations

from base64 import b64encode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.order import with_next_row
from feedlake.llm.rolling import byte_symbols, gram_hashes, winnow
from feedlake.llm.text import documents, slices

GRAM_BYTES = 6
WINDOW = 14  # every shared passage of GRAM_BYTES + WINDOW - 1 = 19 bytes leaves a shared hash
MARK = np.dtype([("step", "u1"), ("hash", ">u4")])


def marks(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The chosen hashes of a text and their byte positions, ascending.

    Of each ``WINDOW`` consecutive hashes of ``GRAM_BYTES`` bytes the least is
    chosen, the rightmost of equals.  The first windows begin before the text and
    hold fewer hashes, so that short texts have several marks too.  A text shorter
    than a gram is one gram; an empty one has none.
    """
    symbols = byte_symbols(text.encode())
    hashes = gram_hashes(symbols, min(GRAM_BYTES, len(symbols))) if len(symbols) else np.zeros(0, np.uint64)
    at = winnow(hashes, WINDOW)
    if len(at):
        early = hashes[: at[0]] >> np.uint64(20)  # as compared within windows
        at = np.concatenate([np.flatnonzero(early == np.minimum.accumulate(early)), at])
    return (hashes[at] >> np.uint64(32)).astype(np.uint32), at


def written(hashes: np.ndarray, at: np.ndarray) -> str:
    """A fingerprint as text: five bytes for each mark, in base 64.

    The first is the number of bytes since the mark before, or since the text's
    start, which is at most ``WINDOW``; the others are the hash.  On average this is
    shorter than the text.
    """
    out = np.empty(len(at), MARK)
    out["step"], out["hash"] = np.diff(at, prepend=0), hashes
    return b64encode(out.tobytes()).decode()


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The different hashes, ascending."""
    hashes = np.sort(hashes)
    return hashes[np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]]


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The shared part of two fingerprints' ``distinct`` hashes, 0 to 1; two empty ones are alike."""
    both = np.sort(np.concatenate([one, other]))
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return shared / (len(both) - shared) if len(both) else 1.0


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited version of it.

    The edited text has its last quarter (``n_chars // 4`` code points) replaced
    by the start of the next document by ``doc_id``, the first after the last.
    Returns ``doc_id``, ``n_chars``, ``edited`` (the text), ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``: the likeness with
    the edited text and with the next document.  A null text is empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for part in slices(batches):
            out = []
            for doc_id, text, ahead in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "ahead"))):
                found = marks(text)
                hashes = distinct(found[0])
                if last:
                    own_id, own, own_found, own_hashes = last
                    tail = len(own) // 4
                    edited = own[: len(own) - tail] + text[:tail]
                    new = marks(edited)
                    out.append((own_id, len(own), edited, written(*own_found), written(*new), likeness(own_hashes, distinct(new[0])), likeness(own_hashes, hashes)))
                last = None if ahead else (doc_id, text, found, hashes)
            columns = list(zip(*out)) or [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited", pa.string()), ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])
    return with_next_row(documents(docs)).mapInArrow(run, "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
