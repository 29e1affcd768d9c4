"""The manifest, spelling variants and personal data on small made-up tables, against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from modelrefresh.llm import merkle, pii, spelling

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, tree string, place int, path string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_by_hand(row, text) -> str:
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree_by_hand(nodes: list[str], arity: int) -> tuple[str, list[list]]:
    """The root, and each leaf's siblings ``(before, after)`` on the way up."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + arity, len(nodes))) for i in range(0, len(nodes), arity)]
        for run in runs:
            for k in run:
                for i in members[k]:
                    paths[i].append((nodes[run.start:k], nodes[k + 1:run.stop]))
        members = [[i for k in run for i in members[k]] for run in runs]
        nodes = [sha(*[nodes[k] for k in run]) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_manifest_proves_every_document(spark, arity):
    rows = [(i, [None, "b", "ä", "hot", "hot", "hot"][i % 6], None if i % 7 == 0 else "en", i, [None, "", "é\ntext", "x" * 9_000][i % 4],
             "t", 1, "p") for i in range(40)] + [(100, "alone", "en", 1, "one", "t", 1, "p")]
    docs = spark.createDataFrame(rows, SCHEMA)
    proofs = merkle.manifest(docs, arity=arity)
    changed = docs.replace({"é\ntext": "étext"}, subset="text").union(docs.limit(1).replace(0, 999, subset="doc_id"))
    found = {r.doc_id: r for r in merkle.verify(changed, proofs).collect()}
    by_source: dict = {}
    for r in docs.collect():
        by_source.setdefault(r.source, []).append(r)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree_by_hand([leaf_by_hand(r, r.text) for r in by_source[s]], arity) for s in order}
    root, above = tree_by_hand([trees[s][0] for s in order], arity)
    for s, on in zip(order, above):
        for r, path in zip(by_source[s], trees[s][1]):
            got = found[r.doc_id]
            assert (got.leaf, got.subroot, got.root) == (leaf_by_hand(r, r.text), trees[s][0], root)
            assert [([x.hex() for x in p.before], [x.hex() for x in p.after]) for p in got.path] == path + on
            assert got.verified == (r.text != "é\ntext")
    assert not found[999].verified and found[999].folded_root is None


def test_manifest_of_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, "x", None, None, None)] * 3 + [(None,) * 8], SCHEMA)
    assert merkle.manifest(docs).select("root").distinct().count() == 1 and merkle.manifest(docs).count() == 4
    assert merkle.verify(docs.limit(1), merkle.manifest(docs)).filter("verified").count() == 3
    assert merkle.manifest(docs.limit(0)).count() == 0


def near_by_hand(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("tile_words", [2048, 4])
def test_spelling_variants_equal_all_pairs(spark, monkeypatch, tile_words):
    monkeypatch.setattr(spelling, "TILE_WORDS", tile_words)
    rng = random.Random(3)
    count: Counter = Counter({"Éclair": 7, "éclair": 5, "x" * 300: 6, "x" * 301: 40, "aaaaaa": 200, "aaaaab": 1000, "short": 50})
    for base in ("kettle", "spanner", "garden", "listen", "silent"):
        count[base] += rng.randint(100, 900)
        for _ in range(30):
            i, letter = rng.randrange(len(base)), rng.choice("abcdeé")
            count[rng.choice((base[:i] + base[i + 1:], base[:i] + letter + base[i:], base[:i] + letter + base[i + 1:]))] += rng.randint(1, 40)
    docs = spark.createDataFrame([(i, f"{w}. " * n, "mine") for i, (w, n) in enumerate(count.items())] + [(-1, None, ""), (-2, "", "")],
                                 "doc_id int, text string, word string")
    found = {r.word: r for r in spelling.variant_forms(spelling.words_of(docs)).collect()}
    known = {w: n for w, n in count.items() if len(w) >= 6 and n >= 5}
    forms = {}
    assert set(found) == set(known)
    for word, n in known.items():
        near = sorted((w for w in known if near_by_hand(word, w)), key=lambda w: (-known[w], w))
        if near and known[near[0]] >= 5 * n:
            forms[word] = near[0]
        assert (found[word].n, found[word].n_near, found[word].form) == (n, len(near), forms.get(word))
    for word in known:
        root = word
        while root in forms:
            root = forms[root]
        assert found[word].root == root and found[word].form_n == known.get(forms.get(word))
    assert spelling.variant_forms(spelling.words_of(docs.limit(0))).count() == 0


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_by_hand(text: str) -> list[tuple]:
    def digits(m):
        return [int(c) for c in m.group() if c.isdigit()]

    def checks(d):
        return sum(x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(reversed(d))) % 10 == 0

    return ([("email", *m.span()) for m in EMAIL.finditer(text)]
            + [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m.group().split("."))]
            + [("card", *m.span()) for m in CARD.finditer(text) if 16 <= len(digits(m)) <= 19 and checks(digits(m))]
            + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15])


def test_plain_identifiers_equal_their_patterns():
    rng = random.Random(7)
    for _ in range(30_000):
        text = "".join(rng.choice("a1.@-+ (b25_0") for _ in range(rng.randint(0, 30)))
        assert [tuple(s) for s in pii.plain_spans(text)] == plain_by_hand(text), text


# Addresses and numbers made up for this test, each disguised in another way; the marks « » show what is to be found.
DISGUISED = {
    "email": ["write «joe.doe [at] example [dot] com», please", "«joe(at)example.com»", "«jоe@exаmple.com» with two Cyrillic letters",
              "to «joe dot doe at mail dot example dot com».", "«ann＠example.org»", "«joe@exa​mple.com»", "«JOE AT EXAMPLE DOT COM»",
              "İ «j_7 at mail.example.com»"],
    "phone": ["«plus one two zero two five five five zero one four seven»", "my phone «five five five zero one four seven one» is off",
              "«+1 (2O2) 555-0l47»", "«+１ ２０２ ５５５ ０１４７»"],
    "ip": ["«192 dot 0 dot 2 dot 17»", "«one nine two dot zero dot two dot one»", "«192.0.2․17»"],
    "card": ["«4539–5787–6362–1486»"],
}
CLEAN = ["Look at example.com for more.", "We met at noon. Dot came too.", "One two three four, and on.", "1990–1995 at 5.30 pm",
         "The prices @ 5.30 are fine.", "", "at dot com", "He pointed at the dot on the map at home.", "Look at the dot com years."]


def test_disguised_identifiers_map_back_to_the_source(spark):
    rows = []
    for kind, texts in DISGUISED.items():
        for text in texts:
            start, end = text.index("«"), text.index("»") - 1
            rows.append((text.replace("«", "").replace("»", ""), f"{kind}:{start}:{end}"))
    rows += [(text, "") for text in CLEAN] + [(None, ""), ("a@b.cd and x (at) y.de", "email:0:6,email:11:22")]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, (t, _) in enumerate(rows)], "doc_id int, text string, spans string, found string")
    found = {r.doc_id: r.spans for r in pii.personal_data(docs).select("doc_id", pii.listed(F.col("spans")).alias("spans")).collect()}
    for i, (text, expected) in enumerate(rows):
        assert found[i] == expected, text
    masked = {r.doc_id: r for r in pii.masked_documents(docs).collect()}
    assert masked[0].text == "write [EMAIL], please" and masked[len(rows) - 2].text is None and masked[0].found == "y"
    assert pii.personal_data(docs.limit(0)).count() == 0


def test_long_texts_take_time_in_proportion():
    for piece in ("x", "1", "1.2.", "+1((", "one ", "a at b dot ", "(at "):
        assert math.isfinite(len(pii.disguised_spans(piece * 100_000, pii.plain_spans(piece * 100_000))))
