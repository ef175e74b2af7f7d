"""Ranked search against a full scan.  All texts are made up for these tests."""

import random
import re
from collections import Counter
from math import floor, log

import pytest

from feedlake.llm import queries
from feedlake.llm.ranked_search import SignatureIndex, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def full_scan(docs, items, k=10):
    """Item, rank, document and score, from the counts of every document."""
    counted = [(i, Counter(terms(text))) for i, text in docs]
    counted = [(i, times, sum(times.values())) for i, times in counted if times]
    n_all, length = len(counted), sum(n for *_, n in counted)
    df = Counter(t for _, times, _ in counted for t in times)
    found = []
    for item, text in items:
        scored = []
        for i, times, n in counted:
            m = 10 + 90 * n * n_all // length
            score = sum(floor(1000 * log((2 * n_all + 2) / (2 * df[t] + 1))) * (10**9 * times[t] // (1000 * times[t] + 8 * m)) for t in set(terms(text)) if times[t])
            scored.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], start=1) if score < 0]
    return found


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    words = ["Über", "naïve", "日本", "x1", "The", "the", "a-b", "42", " ", "K"] + ["".join(rng.choices("abcde", k=rng.randrange(1, 5))) for _ in range(300)]
    some = lambda n: rng.choice([" ", "\n", ", "]).join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=n))
    texts = [None, "", "...", "A", "the " * 5000, some(20_000)] + [some(rng.randrange(1, 300)) for _ in range(600)]
    texts += [texts[50]] * 30 + [texts[60] + " more", texts[60]]
    docs = [(3 * i % 100_003, text) for i, text in enumerate(texts)]
    items = [(i, some(rng.randrange(1, 40))) for i in range(40)] + [(90, None), (91, "?!"), (92, "nowhere-to-be-found"), (93, texts[50]), (94, texts[5]), (95, "the")]
    return docs, items


def test_the_best_documents_of_a_full_scan(spark, tmp_path, corpus):
    docs, items = corpus
    spark.createDataFrame(docs, "doc_id long, text string").repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = sorted(tuple(r) for r in queries.ranked_documents(spark, str(tmp_path)).collect())
    assert got == sorted(full_scan(docs, items))


def test_items_in_several_blocks(spark, monkeypatch, corpus):
    docs, items = corpus[0][:80], corpus[1][:7]
    monkeypatch.setattr("feedlake.llm.ranked_search.ITEMS_AT_ONCE", 3)
    found = rank_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items + items[:1], "item_id long, text string"), k=2)
    assert sorted(map(tuple, found.collect())) == sorted(full_scan(docs, items, 2))


def test_bounds_are_never_below_scores(spark, corpus):
    docs, items = corpus
    index = SignatureIndex(spark.createDataFrame(docs, "doc_id long, text string"))
    query = index.query([text for _, text in items])
    from feedlake.llm.ranked_search import _bounded  # one record at a time, as tasks do

    texts = dict(docs)
    batches = index.signatures.toArrow().to_batches()
    pairs = [(bound, score) for ids, bounds in _bounded(query, batches) for i, row in zip(ids.tolist(), bounds.T.tolist()) for bound, score in zip(row, query.scores(texts[i].encode(), list(range(len(items)))))]
    assert len(pairs) == len(items) * index.n_documents and all(bound >= score for bound, score in pairs)
    assert sum(bound > 0 == score for bound, score in pairs) < len(pairs) / 4


def test_repeated_rows_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "red fox", 0), (1, "red fox", 0), (2, "blue fox", 0), (None, "red", 0)], "doc_id long, text string, term long")
    items = spark.createDataFrame([("q", "RED fox!", 5)], "item_id string, text string, doc_id long")
    assert [(r.item_id, r.rank, r.doc_id) for r in rank_documents(docs, items).collect()] == [("q", 1, 1), ("q", 2, 1), ("q", 3, 2)]
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
