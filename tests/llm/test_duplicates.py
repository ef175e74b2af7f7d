"""Duplicate finders against brute force, on texts made up for these tests."""

import random
import re

import pytest

from feedlake.llm.byte_runs import cut_repeated_bytes
from feedlake.llm.components import connected_components
from feedlake.llm.lines import drop_similar_lines, similar_lines
from feedlake.llm.simhash import keep_one_of_each_group, near_duplicate_groups, simhash
from feedlake.llm.substrings import cut_repeats

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mé", "tru", "的") for b in ("n", "sti", "ra", "ф")]


def made_up_texts(seed=1, n=60):
    """Random words with copies, edited copies, shared passages and odd rows."""
    rng = random.Random(seed)
    say = lambda k: " ".join(rng.choices(WORDS, k=k))
    passage = say(30)
    texts = [None, "", " \t\n ", "one", "a" * 400, "a" * 400, "\n".join([passage] * 3)]
    while len(texts) < n:
        text = "\n".join(say(rng.randint(1, 40)) for _ in range(rng.randint(1, 5)))
        texts += [text, text.replace("kan", "lon", 1), f"{text} {passage} {say(5)}"][: rng.randint(1, 3)]
    texts[20] = texts[12]
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(3 * i, t, "x", i) for i, t in enumerate(texts)] + [(None, "no id", "x", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, block string, rest int").repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def test_components_of_a_long_chain_a_star_and_loops(spark):
    chain = [(i, i + 1) for i in range(10, 60)]
    links = spark.createDataFrame([*chain, *((5, i) for i in range(100, 140)), (7, 7), (None, 3), (11, 10)], "x long, y long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 10 for i in range(10, 61)} | {5: 5} | {i: 5 for i in range(100, 140)}


@pytest.mark.parametrize("words", [4, 20])
def test_passages_that_start_earlier_go(docs, texts, words):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(own) - words + 1):
            if (key := tuple(own[at : at + words])) in seen:
                gone |= set(range(at, at + words))
            seen.add(key)
        expected[3 * i] = (len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in cut_repeats(docs, words).collect()} == expected


@pytest.mark.parametrize("length", [9, 50])
def test_bytes_of_earlier_documents_go(docs, texts, length):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[at : at + length] for at in range(len(data) - length + 1)]
        gone = bytearray(len(data))
        for at, string in enumerate(strings):
            if string in seen:
                gone[at : at + length] = b"\1" * length
        seen.update(strings)
        expected[3 * i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(data, gone) if not g))
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in cut_repeated_bytes(docs, length).collect()} == expected


def without_similar_lines(texts):
    earlier, out = [], {}
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            words = set(re.findall(r"[^\x20\x09-\x0D]+", line))
            if not words or not any(5 * len(words & other) >= 4 * len(words | other) for other in earlier):
                kept.append(line)
            if words:
                earlier.append(words)
        out[3 * i] = "\n".join(kept)
    return out


def test_lines_like_earlier_ones_go(docs, texts):
    assert {r.doc_id: r.kept for r in similar_lines(docs, 0.8).collect()} == without_similar_lines(texts)


def test_similar_lines_that_miss_their_first_partner(spark):
    """Many variants of one line, so that the earliest line with a shared word is often no match."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(20)]
    texts = [" ".join(rng.choice(["x", "y", "z", w]) + w if rng.random() < 0.12 else w for w in base) for _ in range(120)]
    docs = spark.createDataFrame([(3 * i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in similar_lines(docs, 0.8).collect()} == without_similar_lines(texts)


def test_links_and_classes_of_documents_with_similar_lines(docs, texts):
    lines = [(3 * i, set(re.findall(r"[^\x20\x09-\x0D]+", line))) for i, text in enumerate(texts) for line in (text or "").split("\n")]
    n_links, group = dict.fromkeys((d for d, _ in lines), 0), {d: d for d, _ in lines}
    pairs = [(a, b) for i, (a, one) in enumerate(lines) for b, other in lines[:i] if one and other and 5 * len(one & other) >= 4 * len(one | other)]
    for a, b in pairs:
        n_links[a] += 1
        n_links[b] += 1
    for _ in texts:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    found = similar_lines(docs, 0.8).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {d: (group[d], n_links[d]) for d in group}
    assert len(set(group.values())) < len(group) and max(n_links.values()) > 1


def test_line_stage_keeps_all_columns(docs, texts):
    out = drop_similar_lines(docs)
    assert out.columns == docs.columns
    assert {(r.doc_id, r.rest, r.text) for r in out.collect()} == {(3 * i, i, t) for i, t in enumerate(without_similar_lines(texts).values())}


def test_simhash_of_known_texts():
    from xxhash import xxh64_intdigest as h

    assert simhash(" \n", 3) == 0
    assert simhash("One TWO", 3) == h(b"one two", 42)
    three = [h(x, 42) for x in (b"a b c", b"b c a", b"c a b")]
    assert simhash("a b\tc a  b", 3) == sum(1 << b for b in range(64) if sum(x >> b & 1 for x in three) > 1)


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_groups_of_near_fingerprints(docs, texts, max_bits):
    prints = {3 * i: simhash(t or "", 1) for i, t in enumerate(texts)}
    group = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= max_bits)
    found = near_duplicate_groups(docs, 1, max_bits).collect()
    assert {r.doc_id: r.component_id for r in found} == group
    kept = keep_one_of_each_group(docs, 1, max_bits)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group.values())


@pytest.mark.parametrize("operator", [cut_repeats, cut_repeated_bytes, similar_lines, near_duplicate_groups])
def test_no_documents(no_docs, operator):
    assert operator(no_docs).collect() == []
