"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

For every prefix of a word exactly one token can be the last of its encoding.  It
is found among the vocabulary's tokens that end there (an Aho-Corasick automaton
lists them): the one that may stand after the last token of the shorter prefix.
Following these tokens back from the word's end gives its ids.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from feedlake.llm.text import documents, slices

# The split pattern of byte-level encodings: contractions, words, numbers, signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_WORDS = 300_000
CACHED_PAIRS = 200_000


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class PairEncoder(dict):
    """Ids of words, packed as 32-bit integers: ``encoder[word]`` encodes and remembers a word.

    Forgets all words when ``CACHED_WORDS`` are held, to bound its memory.
    """

    def __init__(self, spec: str):
        super().__init__()
        model = json.loads(spec)
        if (model.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or model.get("normalizer"):
            raise ValueError("only byte-level encodings without a normalizer are supported")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in model["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings are not supported")
        letters = byte_letters()
        self._letters = {b: ord(c) for b, c in letters.items()}
        self._split = regex.compile(SPLIT)
        vocab = model["model"]["vocab"]
        self._automaton = ahocorasick.Automaton()
        for token, i in vocab.items():
            self._automaton.add_word(token, (i, len(token)))
        self._automaton.make_automaton()
        # For each merge its rank; for each merged token its rank and its two parts.
        self._ranks: dict[tuple[int, int], int] = {}
        self._made: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"]):
            pair = vocab[left], vocab[right]
            self._ranks[pair] = rank
            self._made.setdefault(vocab[left + right], (rank, *pair))
        self._added = {t["content"]: t["id"] for t in model["added_tokens"]}
        self._added_pattern = regex.compile("|".join(map(regex.escape, sorted(self._added, key=len, reverse=True)))) if self._added else None
        back = {c: b for b, c in letters.items()}
        self._pieces = {i: bytes(back[c] for c in token) for token, i in vocab.items()} | {i: t.encode() for t, i in self._added.items()}
        self._may_follow = lru_cache(CACHED_PAIRS)(self._keeps_border)

    def _keeps_border(self, left: int, right: int) -> bool:
        """Whether merging keeps the border between two neighbouring tokens.

        Takes the merges that made both tokens back, latest first.  The border
        is lost if the tokens beside it merge before the next one taken back.
        """
        none = (-1, -1, -1)
        before = len(self._ranks)
        while True:
            rank = self._ranks.get((left, right))
            if rank is not None and rank < before:
                return False
            made_left, made_right = self._made.get(left, none), self._made.get(right, none)
            if made_left[0] < 0 and made_right[0] < 0:
                return True
            if made_left[0] > made_right[0]:
                before, left = made_left[0], made_left[2]
            else:  # equal merges run from the left, so one across the border comes first
                before, right = made_right[0] + 1, made_right[1]

    def __missing__(self, word: str) -> bytes:
        letters = word if word.isascii() and word.isalnum() else word.encode().decode("latin-1").translate(self._letters)
        last, sizes, may_follow = [-1] * len(letters), [0] * len(letters), self._may_follow
        for end, (token, size) in self._automaton.iter(letters):
            if last[end] < 0 and (end < size or ((before := last[end - size]) >= 0 and may_follow(before, token))):
                last[end], sizes[end] = token, size
        ids, end = [], len(letters) - 1
        while end >= 0:
            ids.append(last[end])
            end -= sizes[end]
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = packed = np.array(ids[::-1], np.int32).tobytes()
        return packed

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text; an added token's own text gives that token."""
        packed, at = [], 0
        for found in self._added_pattern.finditer(text) if self._added_pattern else ():
            packed += map(self.__getitem__, self._split.findall(text[at : found.start()]))
            packed.append(np.int32(self._added[found[0]]).tobytes())
            at = found.end()
        packed += map(self.__getitem__, self._split.findall(text[at:] if at else text))
        return np.frombuffer(b"".join(packed), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self._pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(1)
def _encoder(spec: str) -> PairEncoder:
    """One encoder for all tasks of a worker process."""
    return PairEncoder(spec)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``decoded``, the text that the ids give back, of every document.

    ``tokenizer_file`` is the JSON file of a byte-level BPE tokenizer, read once
    by the caller's process and sent to the tasks.  A null text is empty and has no ids.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec.value)
        for part in slices(batches):
            ids = [encoder.encode(t) for t in part.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, pa.array(map(encoder.decode, ids), pa.string())], ["doc_id", "token_ids", "decoded"])

    return documents(docs).mapInArrow(run, "doc_id long, token_ids array<int>, decoded string")
