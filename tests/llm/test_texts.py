"""Language, tokens, fingerprints, benchmarks, surrogates and page verdicts."""

import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedlake.llm.benchmarks import drop_contaminated, find_passages, least_edits
from feedlake.llm.bpe import PairEncoder, encode_documents
from feedlake.llm.language import identify, keep_identified, learn_prototypes
from feedlake.llm.queries import document_languages
from feedlake.llm.rolling import winnow
from feedlake.llm.surrogates import replace_personal_data
from feedlake.llm.url_rules import judge_pages
from feedlake.llm.winnowing import fingerprint_edits

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_languages_of_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    named = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    found = [r for r in document_languages(spark, folder).collect() if r.held_out and named[r.doc_id]]
    assert sum(r.lang_pred == named[r.doc_id] for r in found) >= 0.95 * len(found) > 0


def test_texts_without_letters_have_no_language(spark):
    labelled = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "fr"), (4, "le", None)], "doc_id long, text string, lang string")
    learned = learn_prototypes(labelled)
    docs = table(spark, [None, "", "12 %", "the dog", "und die"])
    assert [r.lang_pred for r in sorted(identify(docs, learned).collect())] == ["und", "und", "und", "en", "de"]
    assert {r.lang_pred for r in identify(docs, {}).collect()} == {"und"}
    assert {r.doc_id for r in keep_identified(docs, learned, 0.05).collect()} == {3, 4}


def test_tokens_equal_the_library_s(spark):
    rng = random.Random(2)
    library = Tokenizer.from_file(TOKENIZER)
    texts = ["", "<|endoftext|>a<|endoftext|>", "it's  'S\t\n x ", "a\x1cb\x85  ​d", "aaaaaaaaa" * 99, "的 ١٢ ½\U0001d518"]
    texts += ["".join(rng.choices("abcdehit  '\nés1.ou的", k=50)) for _ in range(2000)]
    with open(TOKENIZER, encoding="utf-8") as f:
        encoder = PairEncoder(f.read())
    for text, known in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        ids = encoder.encode(text)
        assert ids.tolist() == known.ids, ascii(text)
        assert encoder.decode(ids) == library.decode(known.ids, skip_special_tokens=False)
        assert encoder.decode(ids[1:]) == library.decode(known.ids[1:], skip_special_tokens=False)
    rows = encode_documents(table(spark, [None, *texts[:6]]), TOKENIZER).collect()
    assert {(r.doc_id, r.decoded) for r in rows} == set(enumerate(["", *texts[:6]]))


def test_winnowing_takes_the_rightmost_least_of_each_window():
    rng = random.Random(3)
    for window in (1, 4, 7):
        values = [rng.randrange(6) for _ in range(60)]
        expected = sorted({max(i for i in range(at, at + window) if values[i] == min(values[at : at + window])) for at in range(len(values) - window + 1)})
        assert winnow(np.array(values, np.uint64) << np.uint64(40), window).tolist() == expected


def test_fingerprints_of_edited_texts(spark):
    rng = random.Random(4)
    texts = [None, "", "abc", *("".join(rng.choices("abcd é", k=rng.randint(500, 3000))) for _ in range(40))]
    texts[9] = texts[5]
    rows = sorted(fingerprint_edits(table(spark, texts).repartition(5)).collect())
    plain = [t or "" for t in texts]
    for row, text, after in zip(rows, plain, plain[1:] + plain[:1], strict=True):
        tail = len(text) // 4
        assert (row.n_chars, row.edited) == (len(text), text[: len(text) - tail] + after[:tail])
        assert len(text) < 500 or row.near_edited > 0.3 > row.near_next
    assert rows[9].fingerprint == rows[5].fingerprint != rows[6].fingerprint
    assert sum(len(r.fingerprint) for r in rows) < sum(len(t.encode()) for t in plain)
    assert fingerprint_edits(table(spark, ["x"]).where("false")).collect() == []


def test_short_texts_stay_like_their_edited_versions(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices("abcdefghijklmnop ", k=k)) for k in range(12, 132) for _ in range(3)]
    rows = fingerprint_edits(table(spark, texts)).collect()
    assert len(rows) == len(texts) and all(r.near_edited > 0 for r in rows)
    assert sum(len(r.fingerprint) for r in rows) < 1.5 * sum(map(len, texts))
    assert sum(r.near_edited for r in rows) > 0.5 * len(rows) and sum(r.near_next for r in rows) < 0.01 * len(rows)


def test_edits_equal_a_plain_count():
    def edits(item, region):
        row = [0] * (len(region) + 1)
        for i, word in enumerate(item, 1):
            new = [i]
            for j, other in enumerate(region):
                new.append(min(row[j] + (word != other), row[j + 1] + 1, new[j] + 1))
            row = new
        return min(row)

    numbers = np.random.default_rng(0)
    items, regions = numbers.integers(1, 5, (7, 300), np.uint64), numbers.integers(1, 5, (11, 300), np.uint64)
    assert least_edits(items, regions).tolist() == [edits(i, r) for i, r in zip(items.T.tolist(), regions.T.tolist())]


def test_benchmark_items_are_found_exact_and_edited(spark):
    rng = random.Random(6)
    say = lambda k: [f"{rng.choice('bdfgklm')}{rng.choice('aeiou')}{rng.choice('nrst')}{rng.randrange(40)}" for _ in range(k)]
    items = [say(rng.randint(12, 60)) for _ in range(100)]
    texts, held = [], {}
    for n in range(300):
        item, kind = items[n % 100][:], n // 100
        if kind == 1:
            for _ in range(len(item) // 10):
                item[rng.randrange(len(item))] = "changed"
        texts.append(" ".join(say(rng.randint(0, 50)) + (item if kind < 2 else say(30)) + say(rng.randint(0, 50))).upper())
        held[n] = kind
    docs = table(spark, [*texts, None, ""])
    known = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (500, None), (501, "too short")], "item_id long, text string")
    found = {(r.doc_id, int(r.item_id)) for r in find_passages(docs, known).collect()}
    assert {(n, n) for n in range(100)} <= found
    assert sum((n, n % 100) in found for n in range(100, 200)) >= 90
    assert all(held[n] < 2 and n % 100 == i for n, i in found)
    assert {r.doc_id for r in drop_contaminated(docs, known).collect()} >= {*range(200, 302)}


def test_benchmark_items_of_all_lengths_are_found_with_a_fifth_edited(spark):
    rng = random.Random(7)
    say = lambda k: [f"{rng.choice('bdfgklm')}{rng.choice('aeiou')}{rng.randrange(90)}" for _ in range(k)]
    items, texts = [say(n) for n in range(1, 71) for _ in range(4)], []
    for item in items:
        edited = item[:]
        for at in sorted(rng.sample(range(len(item)), len(item) // 5), reverse=True):
            edited[at : at + 1] = rng.choice([["changed"], [], [edited[at], "added"]])
        texts.append(" ".join(say(rng.randint(0, 20)) + edited + say(rng.randint(0, 20))))
    items.append(["的一是不了人我在有他这中大来上"])  # characters in no meaningful order
    texts.append("x的一是不了人在有他这中小来上y")
    known = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, int(r.item_id)): r for r in find_passages(table(spark, texts), known).collect()}
    assert [n for n in range(len(items)) if (n, n) not in found] == []
    assert (found[280, 280].n_words, found[280, 280].edits) == (15, 2)
    assert all(5 * r.edits <= r.n_words for r in found.values())


def test_surrogates_keep_form_and_identity(spark):
    # All names, numbers and addresses are made up for this test.
    texts = ["Mail ann.lee7@mail.example or +1 (017) 555-7713.", "Call 1 017 5557713? +1 017 555 7713! Frau Petra Koch, 10.20.3.250", None, "card 4111 1111 1111 1111 and 4111111111111111; ANN.LEE7@MAIL.EXAMPLE", "no data"]
    texts += [f"host 10.0.{i}.1" for i in range(10)]
    rows = {r.doc_id: r for r in replace_personal_data(table(spark, texts), b"made-up key").collect()}
    assert [rows[i].n_replaced for i in range(5)] == [2, 3, 0, 3, 0] and rows[4].text == "no data" and rows[2].text == ""
    digits = lambda text: "".join(c for c in text if c.isdigit())
    assert digits(rows[0].text.split(" or ")[1]) == digits(rows[1].text.split("?")[1].split("!")[0])
    assert "Frau P" not in rows[1].text and "Frau " in rows[1].text and rows[1].text.split("Frau ")[1].split(" ")[0].endswith("a")
    cards = rows[3].text.split(";")[0].removeprefix("card ").split(" and ")
    assert cards[0].replace(" ", "") == cards[1] != "4111111111111111"
    assert rows[3].text.split("; ")[1].lower() == rows[0].text.split(" ")[1]
    assert len({rows[i].text for i in range(5, 15)}) == 10


def test_secrets_in_capitals_go(spark):
    # The secrets are made up for this test.
    secret = "00C0FFEE" * 5
    rows = sorted(replace_personal_data(table(spark, [f'TOKEN = "{secret}"', f"token={secret.lower()}"]), b"made-up key").collect())
    new = rows[0].text.split('"')[1]
    assert [r.n_replaced for r in rows] == [1, 1] and new == new.upper() != secret and len(new) == 40
    assert rows[1].text == f"token={new.lower()}"


def test_names_stay_together_in_a_document(spark):
    # All names are made up for this test.
    texts = ["Mr. John Smith came. Then John Smith said: ask SMITH's aunt or Mr. Smith.", "Prof. Dr. Anna Fitzgerald Kennedy-Lopez met Herr Karl F. von Bergen. Anna left; Bergen and Kennedy stayed.", "John Smith has no title here, 10.20.3.250"]
    rows = [r.text for r in sorted(replace_personal_data(table(spark, texts), b"made-up key").collect())]
    john, smith = rows[0].removeprefix("Mr. ").split(" came")[0].split(" ")
    assert rows[0] == f"Mr. {john} {smith} came. Then {john} {smith} said: ask {smith.upper()}'s aunt or Mr. {smith}."
    assert not {"John", "Smith", "SMITH"} & {john, smith} and john.istitle() and smith.istitle()
    words = re.fullmatch(r"Prof\. Dr\. (\w+) (\w+) (\w+)-(\w+) met Herr (\w+) \w\. von (\w+)\. (\w+) left; (\w+) and (\w+) stayed\.", rows[1]).groups()
    assert (words[0], words[5], words[2]) == words[6:] and len(set(words)) == 6
    assert not set(words) & set(re.findall(r"\w+", texts[1]))
    assert rows[2].startswith("John Smith has no title here, ")


def test_no_personal_data_is_left_in_any_mixture(spark):
    # All names, addresses and secrets are made up for this test.
    names = ["Bob Jones", "王小明", "Παπαδόπουλος", "Zoë Ångström", "O'Brien", "محمد", "Иван Петров", "Bo", "Jean-Luc", "जगदीश"]
    others = ["John.Smith@mail.example", "O'Brien4@mail.example", "παππος@mail.example", "Bob@x.example", "DEADBEEF" * 5, "10.20.3.250", "+49 (030) 555-7713", "+٤٩ ١٢٣ ٤٥٦ ٧٨٩", "4111 1111 1111 1111"]
    texts = ["Mr. Bob Jones wrote. Contact John.Smith@mail.example today.", "Mr. Bob Jones wrote to O'Brien4@mail.example", f"Mr. Bob Jones has Key {'DEADBEEF' * 5}", "Mr. 王小明", "Mr. Παπαδόπουλος", "παππος@mail.example"]
    rng = random.Random(9)
    held = [[x for x in names + others if x in text] for text in texts]
    for _ in range(300):
        own = rng.sample(names, 2) + rng.sample(others, 3)
        parts = [rng.choice(["Mr. ", "Frau ", "Dr "]) + x if x in names else x for x in own] + [x for x in own if x in names] + ["Contact", "Then", "ask", "Key"]
        rng.shuffle(parts)
        held.append(own)
        texts.append(rng.choice([" ", ", ", "; "]).join(parts))
    for row in replace_personal_data(table(spark, texts), b"made-up key").collect():
        words = {w for x in held[row.doc_id] for w in (re.findall(r"[^\W\d_]\w+", x) if x in names else [x])}
        left = [w for w in words if re.search(rf"(?<!\w){re.escape(w)}(?!\w)", row.text)]
        assert not left and row.n_replaced >= (5 if row.doc_id > 5 else 1), (texts[row.doc_id], row.text)


def test_personal_data_in_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert replace_personal_data(empty, b"made-up key").count() == 0
    # The address is made up for this test.
    rows = [(1, "a@b.example", 5), (1, "a@b.example", 5), (2, "n", 6), (None, "c@b.example", 7)]
    found = replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string, n_replaced long"), b"made-up key").collect()
    assert sorted((r.doc_id, r.n_replaced) for r in found) == [(1, 1), (1, 1), (2, 0)] and len({r.text for r in found}) == 2


def test_page_verdicts(spark):
    rules = [("org/", "allow"), ("bad.org/x", "block"), ("com/de/", "block")]
    canonical = '<head><link rel="canonical" href="{}"></head>'
    pages = [
        ("http://A.Bad.org/x/1?q", None, "block"),
        ("http://bad.org/y", "", "allow"),
        ("https://spam.com/de/1", "", "block"),
        ("http://alias.net/1", canonical.format("http://spam.com/de/1#top"), "block"),
        ("http://alias.net/2", '<meta http-equiv="refresh" content="0; url=/1">', "block"),
        ("http://other.net/", canonical.format("http://spam.com/de/2"), "allow"),  # its group holds a page that a rule allows
        ("http://spam.com/de/2", canonical.format("//good.org/"), "block"),
        ("http://good.org/", "", "allow"),
        ("no url", "", "allow"),
        (None, None, "allow"),
    ]
    found = judge_pages(spark.createDataFrame([(i, u, h) for i, (u, h, _) in enumerate(pages)], "page_id long, url string, html string"), rules)
    rows = sorted(found.collect())
    assert [r.verdict for r in rows] == [v for *_, v in pages]
    assert (rows[0].host, rows[0].path, rows[0].rule) == ("a.bad.org", "/x/1", "bad.org/x") and (rows[8].host, rows[9].path, rows[9].rule) == ("", "", None)


@pytest.mark.parametrize("count", [0, 3])
def test_pipeline_stages_take_odd_tables(spark, data_dir, count):
    import corpus_pipeline

    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").limit(count)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, f"{data_dir}/odd").collect(), docs.schema)
    assert docs.columns[:2] == ["doc_id", "text"]
