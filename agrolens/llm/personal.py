"""Personal data in texts, also where it is disguised, with its place in the original text.

Plain e-mail addresses, IP addresses, card numbers and phone numbers are found by their patterns. Where a text
shows signs of disguise, transducers rewrite the surroundings step by step: look-alike characters and digits of
other scripts to ASCII, invisible characters to nothing, spelled digits to digits, and ``(at)``, ``at``,
``[dot]`` and ``dot`` to ``@`` and ``.``. Each step keeps the source position of every character it writes, so
what the same patterns find in the rewritten text is reported as a span of the original one.
"""

from __future__ import annotations

import operator
import re
import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.llm.batches import with_columns_of_texts

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Where IP addresses and card numbers can be.
_NUMBERS = re.compile(r"[0-9][0-9 .-]*+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of other alphabets that look like the ASCII letters below them.
_LOOK_ALIKE = dict(zip("аеорсхуіјѕԁһӏАВЕКМНОРСТХІЈЅαονρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcxyijsdhlABEKMHOPCTXIJSaovpABEZHIKMNOPTYX"))
_LOOK_ALIKE |= dict(zip("﹫․。‐‑‒–—−", "@..------")) | {" ": " ", " ": " "}
_INVISIBLE = "­​‌‍⁠﻿"
#: The digits 0 to 9 as words, in English, German, French and Spanish.
_SPELLED = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_OF = {word: str(i) for words in _SPELLED for i, word in enumerate(words.split())}
_DIGIT_WORD = rf"(?:{'|'.join(sorted(_DIGIT_OF, key=len, reverse=True))})"

_IN_BRACKETS = re.compile(r"[\[({<] ?(?:at|dot) ?[\])}>]", re.I)
_BARE_DOT = re.compile(" dot ", re.I)
_SPELLED_RUN = re.compile(rf"\b{_DIGIT_WORD}(?:[ -]{_DIGIT_WORD}){{3,}}\b", re.I)
#: A spelled digit beside a digit or a plus sign, as in "+1 212 five five five 0199".
_PARTLY_SPELLED = re.compile(rf"(?:\+[ (]{{0,2}}|[0-9][ ().-]{{1,3}}){_DIGIT_WORD}\b|\b{_DIGIT_WORD}[ ().-]{{1,3}}[0-9]", re.I)
#: Characters written otherwise that matter where digits or an @ can be near: digits and signs, then letters.
_OTHER_SIGNS = re.compile(f"[{''.join(map(re.escape, _LOOK_ALIKE))}{_INVISIBLE}！-～٠-٩۰-۹०-९\U0001d7ce-\U0001d7ff]")
_NUMBER_OR_AT = re.compile(r"[@＠﹫]|\d+")
#: So many characters around a sign of disguise are looked at; no address or number is longer.
AROUND = 260


class Span(NamedTuple):
    """A piece of personal data: code points [start, end) of the text."""

    kind: str
    start: int
    end: int
    disguised: bool


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, (free := domain.end())
        at = text.find("@", max(at + 1, free))


def _luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """What the patterns find, from left to right without overlaps within a kind, in order of start and kind."""
    found = [("email", *span) for span in _emails(text)]
    for place in _NUMBERS.finditer(text):
        if len(place[0]) > 6:
            found += [("ip", *m.span()) for m in _IP.finditer(text, *place.span()) if all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in m[0].split("."))]
            found += [("card", *m.span()) for m in _CARD.finditer(text, *place.span()) if 14 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


class _Tape:
    """A piece of text in which each character knows the source characters it stands for."""

    def __init__(self, text: str, start: int):
        self.text, self.source, self.new = text, [(start + i, start + i + 1) for i in range(len(text))], [False] * len(text)

    def rewrite(self, pattern: re.Pattern, write: Callable[[re.Match], str]) -> None:
        """Replace what ``pattern`` finds; each new character stands for all it replaces."""
        text, source, new, done = [], [], [], 0
        for m in pattern.finditer(self.text):
            put = write(m)
            text += [self.text[done : m.start()], put]
            covered = (self.source[m.start()][0], self.source[m.end() - 1][1])
            source += self.source[done : m.start()] + [covered] * len(put)
            new += self.new[done : m.start()] + [True] * len(put)
            done = m.end()
        if done:
            self.text = "".join(text) + self.text[done:]
            self.source, self.new = source + self.source[done:], new + self.new[done:]


def _ascii(m: re.Match) -> str:
    c = m[0]
    if c in _INVISIBLE:
        return ""
    return _LOOK_ALIKE.get(c) or (chr(ord(c) - 0xFEE0) if "！" <= c <= "～" else str(unicodedata.digit(c)))


_DOT, _AT = r"(?: ?[\[({<] ?dot ?[\])}>] ?| dot )", r" ?[\[({<] ?at ?[\])}>] ?"
#: In order. A bare " at " is an @ only if a disguised dot follows, as in "name at example dot com".
_STEPS = (
    (_OTHER_SIGNS, _ascii),
    (re.compile(r"\bplus (?=[0-9]|" + _DIGIT_WORD + r"\b)", re.I), lambda m: "+"),
    (re.compile(rf"\b{_DIGIT_WORD}(?:[ -]{_DIGIT_WORD})*\b", re.I), lambda m: "".join(_DIGIT_OF[w.lower()] for w in re.split("[ -]", m[0]))),
    (re.compile(rf"{_AT}|(?<=[A-Za-z0-9]) at (?=[A-Za-z0-9-]+{_DOT})", re.I), lambda m: "@"),
    (re.compile(rf"(?<=[A-Za-z0-9]){_DOT}(?=[A-Za-z0-9])", re.I), lambda m: "."),
)


def _signs(text: str) -> Iterator[tuple[int, int]]:
    """Where a disguise may be. Cheap looks at the whole text come before the patterns that are slow on it."""
    yield from (m.span() for m in _IN_BRACKETS.finditer(text))
    lower = text.lower()
    if " dot " in lower:
        yield from (m.span() for m in _BARE_DOT.finditer(text))
    spelled = [word in _DIGIT_OF for word in lower.replace("-", " ").split(" ")]
    if True in spelled and any(map(operator.and_, spelled, spelled[1:])):
        yield from (m.span() for m in _SPELLED_RUN.finditer(text))
    yield from (m.span() for m in _PARTLY_SPELLED.finditer(text))
    if not text.isascii() and _OTHER_SIGNS.search(text):
        yield from (m.span() for m in _NUMBER_OR_AT.finditer(text) if _OTHER_SIGNS.search(text, max(0, m.start() - 64), m.end() + 64))


def spans(text: str) -> list[Span]:
    """All personal data of a text: plain spans, and disguised ones that overlap none of the same kind."""
    plain = plain_spans(text)
    found = {Span(*x, False) for x in plain}
    regions: list[list[int]] = []
    for start, end in sorted(_signs(text)):
        if regions and start - AROUND <= regions[-1][1]:
            regions[-1][1] = max(regions[-1][1], end + AROUND)
        else:
            regions.append([max(0, start - AROUND), end + AROUND])
    for start, end in regions:
        tape = _Tape(text[start:end], start)
        for pattern, write in _STEPS:
            tape.rewrite(pattern, write)
        for kind, s, e in plain_spans(tape.text):
            first, last = tape.source[s][0], tape.source[e - 1][1]
            changed = any(tape.new[s:e]) or last - first != e - s
            if changed and not any(x == kind and a < last and first < b for x, a, b in plain):
                found.add(Span(kind, first, last, True))
    return sorted(found, key=lambda x: (x.start, KINDS.index(x.kind), x.end))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as the struct column ``row``, with its texts' personal data in the array column ``spans``.

    Null and empty texts have no spans. Rows keep their place, repeated rows give repeated results, and an
    empty table gives an empty one.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]))

    def add(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([[x._asdict() for x in spans(t)] for t in pc.fill_null(texts, "").to_pylist()], kind)]

    return with_columns_of_texts(docs, text, lambda: add, "spans array<struct<kind:string,start:bigint,end:bigint,disguised:boolean>>")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each piece of personal data replaced by its kind, as in ``[email]``; null stays null."""
    kind = docs.schema[text].dataType.simpleString()

    def add(texts: pa.Array) -> list[pa.Array]:
        out = []
        for t in texts.to_pylist():
            pieces, done = [], 0
            for x in spans(t) if t else []:
                if x.start >= done:
                    pieces += [t[done : x.start], f"[{x.kind}]"]
                done = max(done, x.end)
            out.append("".join(pieces) + t[done:] if pieces else t)
        return [pa.array(out, pa.string())]

    found = with_columns_of_texts(docs, text, lambda: add, f"redacted {kind}")
    return found.select(*(F.col("redacted").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))


def _listed(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def personal_data_spans(spark, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of the plain ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs).select("row.doc_id", "spans")
    kinds = F.transform("spans", lambda x: x["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    plain = F.filter("spans", lambda x: ~x["disguised"])
    return found.select("doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
