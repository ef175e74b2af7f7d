"""Personal data replaced by stand-ins that look alike and stay apart.

Each different e-mail address, phone number, network address, card number, secret
or word of a name gets one stand-in for the whole corpus, drawn with a secret key.
So a person's full name, surname and given name stay together.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.text import documents, slices
from feedlake.session import checkpoint

TITLES = r"Mr|Mrs|Ms|Miss|Dr|Prof|Professor|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Господин|Госпожа"
PARTICLES = r"von|van|vom|zu|zum|zur|der|den|de|del|della|des|di|da|do|dos|du|la|le|ten|ter|bin|ibn|al|el"
_CAPITAL = rf"[^\W\d_{''.join(c for c in map(chr, range(0x530)) if c.islower())}]"  # or a letter of a script without case
# A name's word may have parts, as in O'Brien or Anne-Marie; initials have full stops.
# An e-mail address or a secret that follows is no part of it.
_NAME_WORD = rf"(?!(?:{TITLES})\b|[\w.+'’-]*@|[0-9a-fA-F]{{32}})(?:[dl]['’])?(?:(?:{_CAPITAL}\.-?)+|{_CAPITAL}(?:\w|['’-]\w)+)"
_MORE_NAME = rf"(?: (?:(?:{PARTICLES}) )*{_NAME_WORD})*"
KINDS = {
    "email": r"[\w.+-]*\w@[\w-]+(?:\.[\w-]+)+",
    "secret": r"(?<![\w/.-])[0-9a-fA-F]{32,}\b",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
    "phone": r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3}[ .-]?\d{3,4}(?!\d)|\+\d(?:[ .-]?\d){7,14}(?!\d)|(?<![\d-])\d{3}[-.]\d{2,3}[-.]\d{4}(?![\d-])",
    "name": rf"\b(?:(?:{TITLES})\.? )+(?:(?:{PARTICLES}) )*(?:{_NAME_WORD}|(?![\w.+'’-]*@)[^\W\d_]\w+){_MORE_NAME}",
}
PATTERN = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in KINDS.items()))
UNTITLED = re.compile(rf"\b{_NAME_WORD}{_MORE_NAME}")
WORD = re.compile(r"[^\W\d_]\w+")
INITIAL = re.compile(r"\b[^\W\d_](?=\.)")
NOT_NAMES = {*TITLES.split("|"), *PARTICLES.split("|")}
HINT = rf"[0-9][0-9. )-]?[0-9]|@|[0-9a-fA-F]{{32}}|({TITLES})[.]? "  # stands in every text with personal data
# Letters are replaced within their group, so that script and sound stay.
GROUPS = ("0123456789", "aeiou", "bcdfghklmnprstvwz", "äöü", "éèê", "аеиоу", "бвгдзклмнпрст")
_GROUP = {letter: group for group in GROUPS for letter in group} | dict.fromkeys("jqx", GROUPS[2]) | {"y": GROUPS[1]}
LOOSE = 8  # one in so many draws departs from an entity's exact form, so that short forms never run out


@lru_cache(1 << 14)
def alike(sign: str) -> str:
    """What may stand for a letter or digit: its group, or signs of its script nearby; '' for other signs, which stay."""
    if sign in _GROUP:
        return _GROUP[sign]
    if sign.isdecimal():
        return "".join(chr(ord(sign) - int(sign) + i) for i in range(10))
    if not sign.isalnum():
        return ""
    script = lambda c: unicodedata.name(c, "").split(" ")[0]
    first = ord(sign) & ~0x7F
    near = [c for c in map(chr, range(first, first + 0x80)) if c.isalpha() and c == c.lower() and len(c.upper()) == 1 and script(c) == script(sign)]
    return "".join(near) if len(near) > 4 else GROUPS[2]


def identity(kind: str, mention: str) -> str:
    """What all mentions of one entity have in common: digits without their spacing, or lower case."""
    if kind in ("phone", "card"):
        return re.sub(r"\D", "", mention)
    return mention.lower()


def entities(kind: str, mention: str) -> list[str]:
    """The identities in a mention: each word of a name, without titles and particles, or the one of another kind."""
    return [identity(kind, w) for w in WORD.findall(mention) if w not in NOT_NAMES] if kind == "name" else [identity(kind, mention)]


def stand_in(kind: str, entity: str, attempt: int, key: bytes) -> str:
    """A keyed stand-in of the same kind and form for an entity's identity."""
    seed = f"{kind}\0{entity}\0{attempt}".encode()
    draws = (b for n in cycle(range(1 << 30)) for b in hmac.digest(key, seed + n.to_bytes(4, "big"), hashlib.sha256))
    loose = lambda: next(draws) % LOOSE == 0
    if kind == "address":
        limits = {1: (0, 10), 2: (10, 100), 3: (100, 256)}
        ranges = ((0, 256) if loose() else limits[len(part)] for part in entity.split("."))
        return ".".join(str(low + next(draws) % (high - low)) for low, high in ranges)
    if kind == "secret":
        return "".join("0123456789abcdef"[next(draws) % 16] for _ in entity)
    body, sign, domain = entity.partition("@") if kind == "email" else (entity, "", "")
    letters = [group[next(draws) % len(group)] if (group := alike(c)) else c for c in body]
    if kind == "name":
        if len(body) > 2 and body[-1] != body[-1].upper():  # the last letter often tells the gender
            letters[-1] = body[-1]
        while loose():
            letters += ["bdfklmnrst"[next(draws) % 10], "aeiou"[next(draws) % 5]]
    if kind == "card" and _checksum(entity) == 0:
        letters[-1] = "0"
        letters[-1] = str(-_checksum("".join(letters)) % 10)
    if kind == "email":  # a domain that nobody can own
        domain = "".join("bcdfghklmnprstvwz"[next(draws) % 17] for _ in range(8)) + ".example"
    return "".join(letters) + sign + domain


def _checksum(digits: str) -> int:
    """The Luhn checksum, 0 for valid card numbers."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10


def in_form(kind: str, mention: str, new: str) -> str:
    """The stand-in written as the mention is: with its spacing and capitals."""
    if kind in ("phone", "card"):
        digits = iter(new)
        return re.sub(r"\d", lambda _: next(digits), mention)
    if mention.isupper():
        return new.upper()
    return "".join(n.upper() if m.isupper() else n for m, n in zip(mention, new)) + new[len(mention) :] if kind == "name" else new


def replaced(text: str, new: dict[tuple[str, str], str], key: bytes) -> tuple[str, int]:
    """The text with the stand-ins ``new`` of its entities, and the number of mentions replaced.

    Words that follow a title with a capital are replaced wherever they stand with one.
    """
    found = list(PATTERN.finditer(text))
    names = [m[0] for m in found if m.lastgroup == "name"]
    linked = {w.lower() for name in names for w in WORD.findall(name) if w not in NOT_NAMES and not w[0].islower()}
    pieces, count, at = [], 0, 0

    def rename(mention: str, words: set[str] | None = None) -> str:
        """A name with new words, or with new ones for ``words`` only."""
        known = lambda w: w not in NOT_NAMES and (words is None or w.lower() in words)
        mention = WORD.sub(lambda w: in_form("name", w[0], new["name", w[0].lower()]) if known(w[0]) else w[0], mention)
        return INITIAL.sub(lambda i: in_form("initial", i[0], stand_in("initial", i[0].lower(), 0, key)), mention)

    for m in [*found, None]:
        end = m.start() if m else len(text)
        # Names without a title are looked for between all other entities, never inside one.
        for untitled in UNTITLED.finditer(text, at, end) if linked else ():
            if not linked.isdisjoint(w.lower() for w in WORD.findall(untitled[0])):
                pieces += [text[at : untitled.start()], rename(untitled[0], linked)]
                at, count = untitled.end(), count + 1
        pieces.append(text[at:end])
        if m:
            kind, mention = m.lastgroup, m[0]
            pieces.append(rename(mention) if kind == "name" else in_form(kind, mention, new[kind, identity(kind, mention)]))
            at, count = m.end(), count + 1
    return "".join(pieces), count


def _choose(entities: DataFrame, key: bytes) -> DataFrame:
    """``kind``, ``entity`` and ``new``, with no stand-in used twice, equal to a real entity or holding its own."""

    @F.udf("string")
    def draw(kind: str, entity: str, attempt: int) -> str:
        return stand_in(kind, entity, attempt, key)

    tried = checkpoint(entities.withColumn("attempt", F.lit(0)).withColumn("new", draw("kind", "entity", "attempt")))
    while True:
        first = tried.groupBy("kind", "new").agg(F.min("entity").alias("holder"))
        real = entities.select("kind", F.col("entity").alias("new"), F.lit(True).alias("real"))
        judged = tried.join(first, ["kind", "new"]).join(real, ["kind", "new"], "left")
        clash = (F.col("entity") != F.col("holder")) | F.col("real").isNotNull() | F.contains("new", "entity")
        judged = judged.select("kind", "entity", "attempt", "new", clash.alias("clash"))
        if not judged.where("clash").limit(1).count():
            return tried.select("kind", "entity", "new")
        again = judged.where("clash").withColumn("attempt", F.col("attempt") + 1).withColumn("new", draw("kind", "entity", "attempt"))
        tried = checkpoint(judged.where("not clash").union(again).drop("clash"))


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``doc_id``, ``n_replaced`` and ``text`` of every document, with stand-ins for personal data.

    All mentions of one entity get the same stand-in, in any spacing or case, and
    different entities get different ones.  A name is known by its title; its words
    are then replaced in the whole document, also where no title stands.  Who has
    ``key`` can draw the same stand-ins again.  A null text is empty, and repeated
    rows each keep theirs.  Stand-ins are drawn anew until none clashes.  Some names
    grow longer, and some parts of network addresses change their number of digits.
    """
    docs = documents(docs)

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = {(i, m.lastgroup, e) for i, t in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()) for m in PATTERN.finditer(t) for e in entities(m.lastgroup, m[0])}
            columns = list(zip(*found)) or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()))], ["doc_id", "kind", "entity"])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts, counts = [], []
            for text, given in zip(part.column("text").to_pylist(), part.column("given").to_pylist()):
                new = {(g["kind"], g["entity"]): g["new"] for g in given or ()}
                text, n = replaced(text, new, key) if new else (text, 0)
                texts.append(text)
                counts.append(n)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(texts, pa.string())], ["doc_id", "n_replaced", "text"])

    mentions = checkpoint(docs.where(F.col("text").rlike(HINT)).mapInArrow(detect, "doc_id long, kind string, entity string").distinct())
    chosen = _choose(mentions.select("kind", "entity").distinct(), key)
    given = mentions.join(chosen, ["kind", "entity"]).groupBy("doc_id").agg(F.collect_list(F.struct("kind", "entity", "new")).alias("given"))
    return docs.join(given, "doc_id", "left").mapInArrow(replace, "doc_id long, n_replaced long, text string")
