"""Find personal data in documents, also where the writer disguised it.

A text passes through small transducers that undo disguises: letters and digits
of other scripts that look like Latin ones, invisible characters, spelled-out
digits, and ``at`` and ``dot`` for the signs of an address. Each keeps the
offsets of what it replaced. The same patterns then search the plain and the
normalised text, and spans of the normalised one are mapped back to the
characters of the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelrefresh.session import ship_package

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int>>"

LOCAL = "A-Za-z0-9._%+-"
LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive parts, so that no run of digits is searched twice.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like the Latin ones below them.
LOOKALIKES = str.maketrans(
    "АВСЕНІЈКМОРЅТХУаеіјорѕсухԁԛԝһΑΒΕΖΗΙΚΜΝΟΡΤΥΧαινορυ",
    "ABCEHIJKMOPSTXYaeijopscyxdqwhABEZHIKMNOPTYXaivopu")
DASHES = "‐‑‒–—−﹣"
DOTS = "․。｡﹒"
INVISIBLE = re.compile("[­​-‏⁠﻿]+")
# The digits from zero to nine in English, German, French and Spanish.
DIGIT_WORDS = {word: str(digit) for words in (
    "zero one two three four five six seven eight nine", "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf", "cero uno dos tres cuatro cinco seis siete ocho nueve")
    for digit, word in enumerate(words.split())}
# All patterns below search lower-case text and begin with letters, which lets the search skip through clean text.
_DIGIT = "(?:" + "|".join(sorted(DIGIT_WORDS, key=len, reverse=True)) + ")"
_POINT = "(?:dot|point|punkt|punto)"
_OPEN, _CLOSE = r"\s*[\[({<]\s*", r"\s*[\])}>]\s*"
SPELLED = re.compile(rf"{_DIGIT}(?:(?:[ ,.-]{{1,3}}| {_POINT} ){_DIGIT})+(?!\w)")
SPELLED_PARTS = re.compile(rf"{_DIGIT}(?!\w)|{_POINT}")
PLUS = re.compile(r"plus(?<!\wplus) +(?=[0-9])")
NUMBER_POINT = re.compile(rf"[0-9](?:{_OPEN}(?:{_POINT}|\.){_CLOSE}| +{_POINT} +)(?=[0-9])")
# Letters written for digits, among digits.
DIGIT_LIKE = re.compile("[0-9OoIl]{3,}+")
AT_WORDS = [re.compile(rf"{word}(?<=[\s\[({{<_-]{word})(?=[\s\])}}>_-])") for word in ("at", "ät", "arroba", "arobase")] + [re.compile("@")]
DOT = re.compile(rf"{_OPEN}(?:{_POINT}|\.){_CLOSE}|\s+{_POINT}\s+|[_-]dot[_-]|\.")
LABEL = re.compile("[a-z0-9-]+")
NAME_DOT = re.compile(rf"[{LOCAL}](?:{_OPEN}{_POINT}{_CLOSE}|\s+{_POINT}\s+)$")
# Endings of domains that are no words, which a sentence with "at" and "dot" in it rarely has in that place.
ENDINGS = frozenset("com org net edu gov mil int info biz io eu uk de fr es ch nl pl se ca au jp cn br ru".split())
ARTICLES = frozenset("the a an this that".split())
# The longest local part of an address.
LOCAL_MOST = 64


class Span(NamedTuple):
    kind: str
    start: int
    end: int


@cache
def likeness(char: str) -> str:
    """The plain character that one from beyond ASCII looks like, or the character itself."""
    if char in DASHES:
        return "-"
    if char in DOTS:
        return "."
    category = unicodedata.category(char)
    if category == "Nd":
        return str(unicodedata.decimal(char))
    if category == "Zs":
        return " "
    wide = ord(char) - 0xFEE0  # full-width forms follow the order of ASCII
    return chr(wide) if 0x20 < wide < 0x7F else char.translate(LOOKALIKES)


BEYOND = re.compile("[^\x00-ÿ]| ")


class Mapped:
    """A rewritten text that knows which part of its source every part came from."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.steps: list[tuple[list[int], list[tuple[int, int, int]]]] = []

    def rewrite(self, edits: Iterable[tuple[int, int, str]]) -> None:
        """Replace the given parts ``start, end, by``, which are sorted and apart."""
        parts, pieces, at, length = [], [], 0, 0
        for start, end, by in edits:
            parts += [self.text[at:start], by]
            length += start - at
            pieces.append((length, length + len(by), start, end))
            length, at = length + len(by), end
        if pieces:
            self.text = "".join(parts) + self.text[at:]
            self.steps.append(([p[0] for p in pieces], pieces))

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The part of the source that the text from ``start`` to ``end`` came from."""
        for starts, pieces in reversed(self.steps):
            start, end = self._before(starts, pieces, start, False), self._before(starts, pieces, end - 1, True) + 1
        return start, end

    @staticmethod
    def _before(starts: list[int], pieces: list[tuple], at: int, last: bool) -> int:
        """Where the character ``at`` was before one step; for replaced ones the first or last that it stands for."""
        i = bisect_right(starts, at) - 1
        while i >= 0 and pieces[i][0] == pieces[i][1] and pieces[i][0] == at and not last and i and starts[i - 1] == at:
            i -= 1
        if i < 0:
            return at
        new_start, new_end, old_start, old_end = pieces[i]
        if at < new_end:
            return old_end - 1 if last else old_start
        return at - new_end + old_end


def emails(text: str) -> Iterator[Span]:
    """Addresses, found from their ``@``: the run of letters before it, and a domain after it."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start, domain = free + len(before.rstrip(LOCAL_CHARS)), DOMAIN.match(text, at + 1)
        free = at + 1
        if start < at and domain:
            yield Span("email", start, domain.end())
            free = domain.end()
        at = text.find("@", free)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def numbers(kind: str, pattern: re.Pattern, fits: Callable[[str], bool]) -> Callable[[str], Iterator[Span]]:
    return lambda text: (Span(kind, *m.span()) for m in pattern.finditer(text) if fits(m.group()))


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


FINDERS = (
    emails,
    numbers("ip", IP, lambda ip: all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in ip.split("."))),
    numbers("card", CARD, lambda card: 16 <= len(d := digits_of(card)) <= 19 and luhn(d)),
    numbers("phone", PHONE, lambda phone: 8 <= len(digits_of(phone)) <= 15),
)


def plain_spans(text: str) -> list[Span]:
    """Identifiers written as such, by kind and place; those of one kind never overlap."""
    return [span for find in FINDERS for span in find(text)]


def spelled_digits(text: str) -> Iterator[tuple[int, int, str]]:
    """Runs of digit words as digits; eight or more make a telephone number, with or without a plus."""
    at = 0
    while m := SPELLED.search(text, at):
        at = m.end()
        if m.start() and text[m.start() - 1].isalnum():  # the end of another word, such as "phone"
            at = SPELLED_PARTS.match(text, m.start()).end()
            continue
        digits = "".join(DIGIT_WORDS.get(w, ".") for w in SPELLED_PARTS.findall(m.group()))
        number = 8 <= len(digits) <= 15 and "." not in digits and not text[:m.start()].endswith(("+", "plus "))
        yield *m.span(), "+" * number + digits


def number_points(text: str) -> Iterator[tuple[int, int, str]]:
    """Spelled-out dots between digits."""
    return ((m.start() + 1, m.end(), ".") for m in NUMBER_POINT.finditer(text))


def plain_digits(text: str) -> str:
    """The text with digits for the letters that stand among digits in their place."""
    def digits(m: re.Match) -> str:
        run, around = m.group(), text[max(0, m.start() - 1):m.start()] + text[m.end():m.end() + 1]
        letters = len(run) - len(digits_of(run))
        return run.translate(LETTER_DIGITS) if 0 < letters <= len(run) / 2 and not any(map(str.isalpha, around)) else run
    return DIGIT_LIKE.sub(digits, text)


LETTER_DIGITS = str.maketrans("OoIl", "0011")


def at_signs(text: str) -> list[tuple[int, int, bool]]:
    """Where an ``@`` or a word for it may stand in an address, with what surrounds it, and whether it is bare."""
    found = []
    for word in AT_WORDS:
        for m in word.finditer(text):
            start, end = m.span()
            while start and text[start - 1].isspace():
                start -= 1
            while text[end:end + 1].isspace():
                end += 1
            if text[start - 1:start] in ("[", "(", "{", "<") and start and text[end:end + 1] in ("]", ")", "}", ">"):
                start, end = start - 1, end + 1
                while start and text[start - 1].isspace():
                    start -= 1
                while text[end:end + 1].isspace():
                    end += 1
                found.append((start, end, False))
            elif text[m.start() - 1:m.start()] in ("_", "-") and text[end:end + 1] in ("_", "-") and m.group() != "@":
                found.append((m.start() - 1, end + 1, False))
            elif (start, end) != m.span() or m.group() == "@":
                found.append((start, end, (start, end) != m.span()))
    return sorted(found)


def address_signs(text: str) -> Iterator[tuple[int, int, str]]:
    """Words and brackets for the ``@`` and the dots of an address, where the whole reads like one.

    A bare ``at`` counts only after a name with a digit or sign in it, or before a
    domain with a spelled-out dot and a common ending.
    """
    done = 0
    for at_start, at_end, bare in at_signs(text):
        label = LABEL.match(text, at_end)
        if at_start < done or not label:
            continue
        ends, dots = [label.end()], []
        while (dot := DOT.match(text, ends[-1])) and (label := LABEL.match(text, dot.end())):
            dots.append(dot)
            ends.append(label.end())
        # A domain ends with letters; what follows it belongs to the sentence.
        while dots and not re.fullmatch("[a-z]{2,}", text[dots[-1].end():ends[-1]]):
            dots.pop()
            ends.pop()
        before = text[max(done, at_start - LOCAL_MOST):at_start]
        start = at_start - len(before) + len(before.rstrip(LOCAL_CHARS))
        name, spelled = text[start:at_start], any(d.group() != "." for d in dots)
        if not dots or not name:
            continue
        likely = spelled and text[dots[-1].end():ends[-1]] in ENDINGS and text[at_end:dots[0].start()] not in ARTICLES
        if bare and not likely and not re.search(r"[0-9_%+]|[a-z]\.[a-z]", name):
            continue
        signs = [(at_start, at_end, "@"), *[(*d.span(), ".") for d in dots]]
        while spelled and (inner := NAME_DOT.search(text[(base := max(done, start - LOCAL_MOST)):start])):
            signs.insert(0, (base + inner.start() + 1, start, "."))
            head = text[base:base + inner.start() + 1]
            start = base + len(head.rstrip(LOCAL_CHARS))
        yield from (s for s in signs if text[s[0]:s[1]] != s[2])
        done = ends[-1]


def normalised(text: str) -> Mapped:
    """The text in lower case with its disguises undone."""
    plain = Mapped(text)
    if not text.isascii():
        plain.text = BEYOND.sub(lambda m: likeness(m.group()), text)  # one character for one
        plain.rewrite((*m.span(), "") for m in INVISIBLE.finditer(plain.text))
    plain.text = plain_digits(plain.text)
    lower = plain.text.lower()
    plain.text = lower if len(lower) == len(plain.text) else "".join(c.lower()[0] for c in plain.text)
    plain.rewrite(spelled_digits(plain.text))
    plain.rewrite((*m.span(), "+") for m in PLUS.finditer(plain.text))
    plain.rewrite(number_points(plain.text))
    plain.rewrite(address_signs(plain.text))
    return plain


def disguised_spans(text: str, known: list[Span]) -> list[Span]:
    """Identifiers that only the normalised text shows, as spans of the source; none lies within a known one."""
    plain = normalised(text)
    found = []
    for kind, start, end in plain_spans(plain.text):
        source = plain.source(start, end)
        if text[slice(*source)].lower() != plain.text[start:end]:
            found.append(Span(kind, *source))
    covered = {kind: sorted((s.start, s.end) for s in known if s.kind == kind) for kind in KINDS}

    def is_new(span: Span) -> bool:
        i = bisect_right(covered[span.kind], (span.start, len(text) + 1)) - 1
        return i < 0 or covered[span.kind][i][1] < span.end

    return [span for span in found if is_new(span)]


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The personal data in every document: ``doc_id, plain, spans``.

    ``plain`` holds the e-mail addresses, IP addresses, card and telephone
    numbers that are written as such, ``spans`` these and the disguised ones. A
    span has its ``kind`` and the code points where it starts and ends, the end
    excluded; spans go by kind, then start. Null and empty texts have none.
    Every row is searched on its own, repeated ones and those without an id too,
    and texts of any length as a whole.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf(f"struct<plain:{SPANS},spans:{SPANS}>")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            plain = plain_spans(text) if text else []
            hidden = disguised_spans(text, plain) if text else []
            order = sorted(plain + hidden, key=lambda s: (KINDS.index(s.kind), s.start, s.end))
            rows.append(([s._asdict() for s in plain], [s._asdict() for s in order]))
        return pd.DataFrame(rows, columns=["plain", "spans"])

    return docs.select(F.col(id_col).alias("doc_id"), search(F.col(text_col)).alias("found")).select("doc_id", "found.*")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with ``[KIND]`` in place of all personal data; all columns stay.

    Of spans that overlap, the first one names what was there.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        def masked(text: str | None) -> str | None:
            if not text:
                return text
            plain, parts, at = plain_spans(text), [], 0
            for kind, start, end in sorted(plain + disguised_spans(text, plain), key=lambda s: s[1:]):
                if start >= at:
                    parts += [text[at:start], f"[{kind.upper()}]"]
                at = max(at, end)
            return "".join(parts) + text[at:]
        return pd.Series([masked(t) for t in texts], dtype=object)

    return docs.withColumn(text_col, mask(F.col(text_col)))
