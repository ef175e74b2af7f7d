"""Quality rules and vector codes against plain versions.  All texts and vectors are made up for these tests."""

import hashlib
import random
from collections import Counter
from math import floor, isfinite

import numpy as np
import pytest

from feedlake.llm import queries
from feedlake.llm.quality_rules import judge_quality
from feedlake.llm.vector_codes import compress_vectors, nearest_entries

SCHEMA = "doc_id long, text string, lang string, source string"


def counts(text):
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, one word at a time."""
    blank = " \t\n\v\f\r"
    words = "".join(" " if c in blank else c for c in text or "").split(" ")
    words = [w for w in words if w]
    seen, dup = set(), 0
    for line in (text or "").split("\n"):
        if line.strip(blank):
            dup += line in seen
            seen.add(line)
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), dup, len(covered)


def test_counts_of_odd_texts(spark):
    rng = random.Random(5)
    pieces = ["a", "b", "née", "日本", "#", "<x>", "\n", "\n", "\t", " ", " ", " ", "\x1c", "\r", "😀"]
    texts = [None, "", "  \n\n ", "a b c a b c", "x\nx\nx \nx", "#" * 9] + ["".join(rng.choices(pieces, k=rng.randrange(1, 120))) for _ in range(200)]
    texts += ["one two three " * 60_000, texts[9], texts[9]]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    for r in judge_quality(docs).collect():
        want = counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, texts[r.doc_id][:99]
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0]) and not (r.base_failed and r.kept)


def test_ranges_follow_language_and_source(spark):
    rng = random.Random(7)
    text = lambda length, symbols=0, words=80: " ".join("".join(rng.choices("abcdefgh", k=length + rng.randrange(-1, 2))) for _ in range(words)) + " %" * symbols
    rows = [(text(5), "x", "s") for _ in range(150)] + [(text(14), "y", "s") for _ in range(150)] + [(text(5, 60), "x", "math") for _ in range(150)]
    odd = [(text(14), "x", "s"), (text(5), "y", "s"), (text(5, 60), "x", "s"), (text(14), "y", "small"), (text(5), "y", "small"), (text(5), None, None)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows + odd)], SCHEMA)
    kept = {r.doc_id: r.kept for r in judge_quality(docs).collect()}
    assert all(kept[i] for i in range(450))
    assert [kept[450 + i] for i in range(6)] == [False, False, False, True, False, True]


def test_no_documents_and_other_columns(spark):
    assert judge_quality(spark.createDataFrame([], SCHEMA)).count() == 0
    clash = spark.createDataFrame([(1, "word " * 3, "n", 4)], "doc_id long, text string, kept string, n_words long")
    row = judge_quality(clash).first()
    assert (row.n_words, row.base_failed, row.kept) == (3, True, False)


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Codes, errors, label errors and digest with Python's whole numbers and a full search."""
    kept = sorted((i, [floor(4096 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and isfinite(x) for x in v))
    size = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * size : (p + 1) * size]
    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]
    near = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for _, v, _ in kept:
                groups.setdefault(near(cut(v, p), book)[1], []).append(cut(v, p))
            for i, group in groups.items():
                book[i] = [sum(c) // len(group) for c in zip(*group)]
    found = [(i, [near(cut(v, p), books[p]) for p in range(parts)], label) for i, v, label in kept]
    totals = Counter()
    for _, pairs, label in found:
        totals[label] += sum(d for d, _ in pairs)
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return {i: ("".join(f"{k:02x}" for _, k in pairs), sum(d for d, _ in pairs), totals[label], digest) for i, pairs, label in found}


def test_codes_equal_a_full_search(spark, tmp_path):
    rng = random.Random(3)
    grid = lambda: [rng.randrange(-3, 4) / 8 for _ in range(16)]  # many equal distances
    rows = [(i * 7 % 601, grid() if i % 2 else [rng.gauss(0, 1) for _ in range(16)], rng.choice([None, 1, 2])) for i in range(300)]
    rows += [(1000, None, 1), (1001, [None] * 16, 1), (1002, [float("nan")] * 16, 1), (1003, [float("inf")] * 16, None), (1004, rows[4][1], 2)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = {r.vec_id: tuple(r)[1:] for r in queries.vector_codes(spark, str(tmp_path)).collect()}
    assert got == plain_codes(rows)


def test_nearest_entries_with_ties():
    rng = np.random.default_rng(1)
    for size in (1, 3, 8):
        points, entries = rng.integers(-4, 5, (500, size)), rng.integers(-4, 5, (40, size))
        distances = ((points[:, None] - entries) ** 2).sum(axis=2)
        index, best = nearest_entries(points, entries)
        assert (index == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, code string"
    assert compress_vectors(spark.createDataFrame([(1, None, "")], schema)).count() == 0
    few = compress_vectors(spark.createDataFrame([(2, [0.5] * 8, ""), (3, [1.0] * 8, ""), (4, [1.0] * 9, ""), (5, [], "")], schema)).collect()
    assert {(r.vec_id, r.code, r.error) for r in few} == {(2, "00" * 8, 0), (3, "01" * 8, 0)}


def test_components_too_large_to_square(spark):
    with pytest.raises(Exception, match="components must lie between"):
        compress_vectors(spark.createDataFrame([(1, [1e30] * 8)], "vec_id long, embedding array<double>")).collect()
