"""Ready-made corpus queries against plain versions of what they return.  All texts and pages are made up for these tests."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from feedlake.llm import queries
from feedlake.llm.simhash import simhash

BLANK = " \t\n\v\f\r"


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(21)
    say = lambda n: "".join(w + rng.choice([" ", " ", "\n", "\t "]) for w in rng.choices(["Ka", "lo", "mé", "tru", "的", "x", "END"], k=n))
    shared = [say(30) for _ in range(3)]
    found = [None, "", " \n", "one two"] + [say(rng.randrange(60)) + rng.choice([*shared, ""]) + say(rng.randrange(30)) for _ in range(50)]
    found += [found[10], found[10], found[11] + " x", shared[0] * 3, "word " * 3000]
    return {7 * i: t for i, t in enumerate(found)}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4).write.parquet(f"{path}/documents.parquet")
    return path


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_passages(spark, folder, texts):
    first, expected = {}, set()
    words = {i: "".join(" " if c in BLANK else c for c in t or "").split(" ") for i, t in texts.items()}
    words = {i: [w for w in own if w] for i, own in words.items()}
    for i, own in words.items():
        gone = set()
        for at in range(len(own) - 19):
            if first.setdefault(tuple(own[at : at + 20]), (i, at)) != (i, at):
                gone.update(range(at, at + 20))
        expected.add((i, len(own), len(gone), sha(" ".join(w for k, w in enumerate(own) if k not in gone))))
    assert rows(queries.repeated_passages(spark, folder), "doc_id", "n_words", "n_removed", "kept_sha256") == expected


def test_bytes(spark, folder, texts):
    seen, expected = set(), set()
    for i, text in texts.items():
        data = (text or "").encode()
        strings = [data[at : at + 50] for at in range(len(data) - 49)]
        gone = [False] * len(data)
        for at, string in enumerate(strings):
            if string in seen:
                gone[at : at + 50] = [True] * 50
        seen.update(strings)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        expected.add((i, len(data), sum(gone), spans, sha(bytes(b for b, g in zip(data, gone) if not g))))
    assert rows(queries.repeated_bytes(spark, folder), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_near_groups(spark, folder, texts):
    prints = {i: simhash(t or "", 3) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in range(4):
        group = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2) for a in prints}
    assert rows(queries.simhash_groups(spark, folder), "doc_id", "fingerprint", "component_id") == {(i, f"{p:016x}", group[i]) for i, p in prints.items()}


def test_edits(spark, folder, texts):
    plain = [t or "" for t in texts.values()]
    edited = [t[: len(t) - len(t) // 4] + after[: len(t) // 4] for t, after in zip(plain, plain[1:] + plain[:1])]
    found = queries.winnowed_fingerprints(spark, folder)
    assert rows(found, "doc_id", "n_chars", "edited_sha256") == {(i, len(t), sha(e)) for i, t, e in zip(texts, plain, edited)}


def test_tokens(spark, folder, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    expected = set()
    for i, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.add((i, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))))
    assert rows(queries.token_digests(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_pages(spark, tmp_path):
    pages = {
        "https://Example.ORG/es/a?b#c": ("example.org", "/es/a", "example.org/es/", "block"),
        "http://sub.example.org/en/12": ("sub.example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/fr": ("example.org", "/fr", "org/", "allow"),
        "http://shop.com/fr/x": ("shop.com", "/fr/x", "com/fr/", "allow"),
        "http://shop.com/de/": ("shop.com", "/de/", "com/de/", "block"),
        "http://notexample.org?x": ("notexample.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    spark.createDataFrame([(i, url, "") for i, url in enumerate(pages)], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = queries.page_verdicts(spark, str(tmp_path))
    assert rows(found, "page_id", "host", "path", "rule", "verdict") == {(i, *known) for i, known in enumerate(pages.values())}
