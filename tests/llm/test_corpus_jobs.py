"""The corpus jobs on small tables with nulls, empty texts, ties and repeated rows, against plain Python."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
import subprocess
import sys
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import xxhash
from conftest import odd_dir
from pyspark.sql import functions as F

from modelrefresh.llm import (exact_dedup, extraction, line_rules, mixing, pieces, queries, resampling, simhash,
                              toxicity, url_filter, warc)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, kept string, slice int, size string"
# Texts made up for these tests; the last columns have names that the jobs use themselves.
TEXTS = [
    "The same words in two texts", "the SAME words in two texts", None, "", "  \n\t ", "É is not é", "é is not é",
    "one two three four five one two three four five end", "line a here\nline a here\n\nline b", "a#b $c <d>",
    " ".join(f"w{i}" for i in range(400)), " ".join(f"w{i}" for i in range(399)), "x" * 5000,
    "日本語 text ﬁ 😀\xa0end", "end  of   it ",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "b", "a", "a"][i % 4], "mine", i, "mine") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], rows[9]], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def lower(text):
    return (text or "").encode().lower()


def test_copies_keep_the_chosen_id(docs, no_docs):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[lower(r.text)].append(r.doc_id)
    for keep, best in (("smallest", min), ("largest", max)):
        found = exact_dedup.copy_groups(docs, keep=keep).collect()
        assert len(found) == docs.count()
        for r in found:
            text = lower(TEXTS[r.doc_id])
            assert (r.keep_id, r.group_size) == (best(groups[text]), len(groups[text]))
            assert r.kept == (r.doc_id == r.keep_id) and r.text_sha256 == hashlib.sha256(text).hexdigest()
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {min(g) for g in groups.values()}
    assert exact_dedup.copy_groups(no_docs).count() == 0


def test_the_sort_settles_all_but_frequent_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FREQUENT_ROWS", 10)
    # Made-up texts: one in half of all rows, others with a few copies each.
    rows = [(i, "everywhere" if i % 2 else f"text {i % 60}", "s") for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, slices string")
    settled = exact_dedup.sorted_copies(table, "doc_id", "text", "smallest").collect()
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[hashlib.sha256(text.encode()).hexdigest()].append(i)
    often = hashlib.sha256(b"everywhere").hexdigest()
    for r in settled:
        assert (r.slices is None) == (r.text_sha256 != often)
        if r.slices is None:
            assert (r.survivor, r.rows) == (min(groups[r.text_sha256]), len(groups[r.text_sha256]))
    assert max(r.rows for r in settled if r.slices) < 40
    assert {r.doc_id for r in exact_dedup.drop_copies(table).collect()} == {min(g) for g in groups.values()}


def test_copies_are_dropped_by_id_and_text(spark):
    # An id with two texts, one of them a copy; and rows without an id.
    rows = [(1, "a"), (2, "A"), (2, "own"), (None, "a"), (None, "lone"), (3, None)]
    kept = exact_dedup.drop_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, "a"), (2, "own"), (None, "lone"), (3, None)]))


def simhash_by_hand(text, k):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_by_hand(codes, distance):
    """The smallest id reachable from each, over all pairs."""
    found = {i: i for i in codes}
    for _ in codes:
        for i in codes:
            found[i] = min(found[j] for j in codes if (codes[i] ^ codes[j]).bit_count() <= distance)
    return found


def test_near_duplicates_equal_all_pairs(docs, no_docs):
    codes = {i: simhash_by_hand(t, 3) for i, t in enumerate(TEXTS)}
    expected = components_by_hand(codes, 2)
    for r in simhash.near_duplicates(docs).collect():
        assert (int(r.fingerprint, 16), r.component_id) == (codes[r.doc_id], expected[r.doc_id])
        assert len(r.fingerprint) == 16
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("distance, node_codes, segments", [
    (0, 2048, None), (1, 2048, None), (2, 2048, None), (0, 3, None), (1, 3, None), (2, 3, None), (1, 2048, 3), (2, 2048, 4), (2, 3, 4)])
def test_index_links_what_all_pairs_link(spark, monkeypatch, distance, node_codes, segments):
    monkeypatch.setattr(simhash, "NODE_CODES", node_codes)
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    flips = rng.integers(0, 64, (120, 3)).astype(np.uint64)
    made = {int(c) ^ (1 << int(a)) ^ (1 << int(b)) ^ (1 << int(d))
            for c, (a, b, d) in zip(np.repeat(centres, 20), flips)}
    codes = dict(enumerate(sorted(made)))
    table = spark.createDataFrame([(int(np.uint64(c).view(np.int64)), i) for i, c in codes.items()],
                                  "code bigint, node bigint")
    links = simhash.near_links(table, distance, segments)
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    assert {i: found.get(i, i) for i in codes} == components_by_hand(codes, distance)


def test_segments_follow_the_number_of_codes():
    assert [simhash.segments_for(n, 2) for n in (0, 10**6, 10**8, 10**9, 10**12)] == [3, 3, 3, 4, 4]
    assert [simhash.segments_for(n, 1) for n in (0, 10**12)] == [2, 2]


def test_archives_round_trip(spark):
    long = "é<p>" * 50_000
    rows = [(1, "http://a/\r\nx", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "http://c", None), (4, "http://d", ""),
            (5, "http://e", long), (6, "http://f", "WARC/1.1\r\n\r\nnot a record"), (None, "http://g", "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    folder = warc.archive_folder(pages)
    index = warc.archive_pages(pages, folder)
    found = by_id(warc.read_records(index, folder), "page_id")
    revisits = {1: 2, 3: 4}
    assert sorted(found) == [1, 2, 3, 4, 5, 6]
    for page_id, url, html in rows[:-1]:
        r, payload = found[page_id], (html or "").encode()
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.payload_bytes, r.refers_to, r.url) == (len(payload), revisits.get(page_id), url)
        assert r.record_type == ("revisit" if page_id in revisits else "response")
        assert (r.payload is None) if page_id in revisits else bytes(r.payload) == payload
    only = warc.read_records(index.filter("page_id = 5"), folder).collect()
    assert [bytes(r.payload).decode() for r in only] == [long]
    assert warc.read_records(warc.archive_pages(pages.limit(0), folder), folder).count() == 0


def test_small_payloads_are_never_revisits(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")],
                                  "page_id bigint, url string, html string")
    folder = warc.archive_folder(pages)
    found = by_id(warc.read_records(warc.archive_pages(pages, folder, min_revisit_bytes=3), folder), "page_id")
    assert {i: r.refers_to for i, r in found.items()} == {1: None, 2: None, 3: 4, 4: None}


def test_pieces_equal_the_models_own_encoder(docs, no_docs):
    model = queries.piece_model()
    own = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for table_units in (0, 10_000):
        encoded = pieces.encode_documents(docs, model, table_units=table_units)
        for r in pieces.decode_documents(encoded, model).collect():
            text = TEXTS[r.doc_id] or ""
            assert (list(r.ids), r.n_ids, r.text) == (own.encode(text), len(r.ids), text)
    assert pieces.encode_documents(no_docs, model).count() == 0


def test_lattice_cuts_as_the_queue_does(spark):
    model = queries.piece_model()
    units = ["▁characteristics", "▁▁▁▁internationalization", "aaaaaaaaaaaa", "\n", "▁", "x", "▁Zugeü", "日本"]
    table = spark.createDataFrame([(u,) for u in units], "unit string")
    for r in pieces.segment_units(table, model).collect():
        assert r.pieces == pieces.merge_unit(r.unit, model.ranks) == pieces.merge_long_unit(r.unit, model.ranks)


def test_encoding_leaves_pandas_out_of_the_workers():
    # Each worker keeps what it imports for as long as it lives.
    code = "import sys, modelrefresh.llm.pieces; sys.exit('pandas' in sys.modules)"
    assert subprocess.run([sys.executable, "-c", code], cwd=Path(__file__).parents[2]).returncode == 0


def test_url_rules_equal_a_plain_lookup(spark):
    urls = ["http://example.com/en/a?x", "https://WWW.Example.com/en/", "http://notexample.com/en/", "http://a.net/es/1",
            "http://net/fr/x", "http://a.net/esx", "http://net.org/es/", None, "", "no scheme", "http://example.com",
            "ftp://x.example.com/en", "http://a.net/es/#/fr/", "a://b://c/", "http://.com/é/"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*urls, urls[0]])], "page_id bigint, url string")

    def expected(url):
        host, path = "", ""
        if url and "://" in url:
            host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = host.encode().lower().decode()
        fits = [r for r in queries.URL_RULES
                if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.key), default=None)
        return host, path, best and best.key, best.verdict if best else "allow"

    found = url_filter.judge_urls(pages, queries.URL_RULES).collect()
    assert len(found) == len(urls) + 1
    for r in found:
        assert tuple(r)[1:] == expected([*urls, urls[0]][r.page_id])
    assert url_filter.judge_urls(pages.limit(0), queries.URL_RULES).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, []).collect()} == {"allow"}


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(5000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = universe.filter("key like '%7'")
    levels = url_filter.build_cascade(listed, universe)
    assert len(levels) > 1
    wrong = universe.filter(url_filter.is_listed(levels, F.col("key")) != F.col("key").endswith("7"))
    assert wrong.count() == 0


def targets_by_hand(sizes, weights, share, epochs):
    """Share the total by weight again and again until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, left = {}, share * sum(sizes.values())
    while True:
        open_ = {s: left * weight[s] / sum(weight[t] for t in sizes if t not in full) for s in sizes if s not in full}
        over = [s for s, t in open_.items() if t > epochs * sizes[s]]
        if not over:
            return full | open_
        for s in over:
            full[s] = epochs * sizes[s]
            left -= full[s]


def test_mix_meets_its_targets(spark, docs, no_docs):
    found = mixing.mix_sources(docs).collect()
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    sizes, taken = Counter(), Counter()
    for r in found:
        assert r.size == len(WORD.findall(TEXTS[r.doc_id] or "")) and 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    expected = targets_by_hand(dict(sizes), mixing.WEIGHTS, mixing.TOTAL_SHARE, mixing.MAX_EPOCHS)
    for r in found:
        assert r.target == pytest.approx(expected[r.source]) and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - expected[s]) <= 0.5 for s in sizes)
    once = docs.dropDuplicates(["doc_id"])
    mixed = mixing.mixed_documents(once)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r.doc_id] += len(WORD.findall(r.text))
        assert (TEXTS[r.doc_id] or "").startswith(r.text)
    assert words == Counter({r.doc_id: r.taken for r in mixing.mix_sources(once).collect() if r.taken})
    assert mixing.mix_sources(no_docs).count() == 0


def test_resampling_prefers_texts_like_the_good_ones(spark, no_docs):
    # Made-up texts: good ones share a vocabulary, the others are strings of symbols.
    good = [(i, f"the plain words of a good text number {i} are read here", 1) for i in range(0, 300, 2)]
    bad = [(i, f"### $$$ {i} ### %%% &&& $$$ ### %%%", 0) for i in range(1, 100, 2)]
    rows = spark.createDataFrame([*good, *bad, (998, None, None), (999, "", None)], "doc_id int, text string, quality int")
    labels = rows.select("doc_id", "quality").filter("quality is not null and doc_id % 3 != 0")
    found = by_id(resampling.resample(rows, labels, keep_share=150 / 202))
    assert sum(r.kept for r in found.values()) == 150
    assert sum(found[i].kept for i, _, _ in good) >= 145
    assert found[998].log_weight == found[999].log_weight == 0
    assert resampling.resample(no_docs, labels).count() == 0
    assert resampling.resample(rows, labels.limit(0), keep_share=0.5).filter("kept").count() == 101


def test_cut_of_top_counts_exactly(spark, monkeypatch):
    monkeypatch.setattr(resampling, "RANKED_ROWS", 3)
    scores = spark.range(500).select(F.col("id").alias("doc_id"), (F.col("id") % 50).cast("double").alias("score"))
    for k in (1, 10, 11, 499, 500):
        score, last = resampling.cut_of_top(scores, k)
        assert scores.filter((F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") <= last))).count() == k


# A page made up for this test.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<nav><a href="/">Home</a></nav><div class="wrap"><div class="post"><h2>A title &amp; more</h2>
<p>A paragraph that is   long enough to be text, with <a href="x">one link</a> in it.<p>Short.
<ul><li>item one<li>item two</ul><script>var x = "</p>";</script></div>
<div class="comments"><p>A reader wrote this rather long remark about the text above it.</p></div></div>
<div id="cookie-banner">We use cookies on this site to make it better for all of you.</div>
<form><p>Write to us</p></form><footer>&copy; Site</footer></body></html>"""


def test_extraction_keeps_the_article_only(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "plain &eacute; text"), (5, "u", "<nav>x</nav>"),
            (6, "u", "<article><p>cut off in the mid"), (7, "u", "<p>" + "long " * 100_000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {i: r.text for i, r in by_id(extraction.extract_main_text(pages), "page_id").items()}
    assert found == {
        1: "A title & more\nA paragraph that is long enough to be text, with one link in it.\nShort.\nitem one\nitem two",
        2: "", 3: "", 4: "plain é text", 5: "", 6: "cut off in the mid", 7: ("long " * 100_000).strip()}
    assert extraction.extract_main_text(pages.limit(0)).count() == 0


def test_ratios_choose_the_content_lines():
    html = f"<main><p>{'word ' * 40}</p></main><div><a href='/'>x</a><a href='/'>y</a> z</div><main><p>{'more ' * 30}<b>b</b></p></main>"
    lines = [(line, " ".join("".join(line.text).split())) for line in extraction.parse(html).lines]
    lines = [(line, text) for line, text in lines if text]
    ratios = extraction.text_ratios(lines)
    assert [round(r * line.tags) for r, (line, _) in zip(ratios, lines)] == [199, 2, 151]  # unlinked characters
    values, spread = np.array([9.0, 0, 0, 4, 1]), 1.0
    kernel = [math.exp(-k * k / 2 / spread ** 2) for k in range(-3, 4)]
    by_hand = [sum(w * values[min(max(i + k, 0), 4)] for k, w in zip(range(-3, 4), kernel)) / sum(kernel) for i in range(5)]
    assert extraction.smooth(values, spread) == pytest.approx(by_hand)
    smoothed = extraction.smooth(values)
    limit = min(np.mean(smoothed), np.std(smoothed))
    assert extraction.content_clusters(values).tolist() == [s >= limit and v > 0 for s, v in zip(smoothed, values)]
    # An element that the page marks as its article is none without content in it.
    assert extraction.main_text(f"<main></main><div><p>{'word ' * 40}</p></div>") == ("word " * 40).strip()


def test_names_drop_no_part_of_the_article():
    # Made-up pages: names that only contain the word for a menu or notice, and wrappers that hold the article.
    body = "<h1>Title</h1><p>A first paragraph that is long enough to be the text of a page.</p>"
    more = '<section id="related-work"><h2 id="search">Search</h2><p>Others did it.</p></section>'
    text = "Title\nA first paragraph that is long enough to be the text of a page.\nSearch\nOthers did it."
    aside = '<div class="related-posts"><p>Read this too.</p></div><div id="cookie-banner">We use cookies.</div>'
    for wrapper in ("content no-sidebar", "site has-sidebar", "sidebar", "widget main"):
        for tag in ("article", "main", "div"):
            page = f'<body><div class="{wrapper}"><{tag}>{body}{more}{aside}</{tag}></div></body>'
            assert extraction.main_text(page) == text, (wrapper, tag)
    thread = f'<div class="comments"><article><p>{"A reader wrote a lot. " * 50}</p></article></div>'
    assert extraction.main_text(f"<div>{body}{more}</div>{thread}") == text
    cards = '<div class="related"><article><p>One card.</p></article><article><p>Another card.</p></article></div>'
    assert extraction.main_text(f"<div>{body}{more}</div>{cards}") == text


def test_short_parts_of_an_unmarked_article_stay():
    # Made-up pages whose article has a container for each part, most of them far shorter than the longest.
    parts = ["A title", "A long part of the text. " * 40, *[f"Short part {i}." for i in range(12)], "The end."]
    expected = "\n".join(p.strip() for p in parts)
    for tag in ("div", "section"):
        article = "".join(f"<{tag}><p>{p}</p></{tag}>" for p in parts)
        links = "".join(f'<div><a href="/{i}">Page {i}</a></div>' for i in range(5))
        assert extraction.main_text(f"<body><div>{links}</div><div>{article}</div></body>") == expected
    cells = "".join(f"<tr><td>{p}</td></tr>" for p in parts)
    assert extraction.main_text(f"<body><table>{cells}</table></body>") == expected


def test_near_duplicate_index_has_a_small_plan(spark):
    codes = spark.range(50).select(F.col("id").alias("code"), F.col("id").alias("node"))
    links = simhash.near_links(codes, 2)
    assert len(links._jdf.queryExecution().optimizedPlan().toString()) < 40_000


def test_toxicity_learns_sentences_from_text_labels(spark, no_docs):
    # Made-up texts: "badword" and words that start with "nasty" mark the toxic ones.
    rng = np.random.default_rng(1)
    words = [f"word{i}" for i in range(200)]
    rows = []
    for i in range(600):
        sentences = [" ".join(rng.choice(words, 8)) for _ in range(5)]
        if i % 5 == 0:
            sentences[2] += " badword here" if i % 2 else f" nasty{rng.integers(1000)} here"
        rows.append((i, ". ".join(sentences) + ".", int(i % 5 == 0)))
    table = spark.createDataFrame([*rows, (1000, None, None), (1001, "", 0)], "doc_id bigint, text string, toxic int")
    model = toxicity.train(table.drop("toxic"), table.filter("doc_id % 3 != 1").select("doc_id", "toxic"))
    found = by_id(toxicity.score_documents(table, model))
    held_out = [r for r in rows if r[0] % 3 == 1]
    assert np.mean([(found[i].score >= 0.7) == bool(t) for i, _, t in held_out]) > 0.97
    assert all(len(found[i].sentences) == 1 for i, _, t in held_out if t and found[i].score >= 0.7)
    assert found[1000].score == found[1001].score == 0
    assert 1001 in by_id(toxicity.drop_toxic(table, model))
    # Length alone is harmless, and hides nothing.
    plain = "A plain line of text. " * 100_000
    long = spark.createDataFrame([(1, plain), (2, plain + rows[5][1])], "doc_id bigint, text string")
    assert [r.doc_id for r in toxicity.drop_toxic(long, model).collect()] == [1]
    untaught = toxicity.train(no_docs, table.select("doc_id", "toxic").limit(0))
    assert toxicity.score_documents(table, untaught).filter("score > 0.01").count() == 0


def test_toxicity_is_learnt_outside_the_driver(spark, monkeypatch):
    # Made-up texts: "badword" marks the toxic ones.
    rows = [(i, f"word{i % 7} word{i % 11} here." + " A badword." * (i % 5 == 0), int(i % 5 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    expected = toxicity.fit([t.encode() for _, t, _ in rows], np.array([t for *_, t in rows]))

    def in_driver(*_):
        raise AssertionError("the texts came to the driver")

    monkeypatch.setattr(toxicity, "fit", in_driver)
    model = toxicity.train(table.drop("toxic"), table.select("doc_id", "toxic"))
    assert np.count_nonzero(expected.weights) and model.bias == expected.bias
    np.testing.assert_allclose(model.weights, expected.weights, rtol=1e-4, atol=1e-6)


def test_faint_sentences_never_add_up():
    rng = np.random.default_rng(2)
    for _ in range(50):
        owner, n = np.sort(rng.integers(0, 6, 40)), 6
        p = rng.random(40) ** 4
        for text, score in enumerate(toxicity.text_score(owner, p, n)):
            own = p[owner == text]
            rest = np.prod([1 - x for x in own if x >= toxicity.FAINT]) * (1 - max((x for x in own if x < toxicity.FAINT), default=0))
            assert score == pytest.approx(1 - rest)
    faint = np.full(1_000_000, 0.09)
    assert toxicity.text_score(np.zeros(len(faint), int), faint, 1)[0] == pytest.approx(0.09)


def measures_by_hand(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", "".join(words))),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_rules(spark, docs, no_docs):
    for r in line_rules.line_rules(docs).collect():
        expected = measures_by_hand(TEXTS[r.doc_id])
        assert tuple(r)[1:6] == expected
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
    assert line_rules.line_rules(no_docs).count() == 0
    # Made-up pages of one host: all end in the same notice, some have nothing else.
    notice = "Share this page with your friends and do not forget to subscribe today"
    rows = [(i, f"text {i} " + " ".join(f"own{i}x{k}" for k in range(20)) + f"\n{notice}", "h") for i in range(30)]
    rows += [(100 + i, f"{notice}\nonly {i}", "h") for i in range(5)] + [(200, f"{notice}\nonly 1", "other")]
    pages = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    assert {r.doc_id for r in line_rules.line_rules(pages).filter("not kept").collect()} == set(range(100, 105))
    cleaned = by_id(line_rules.cleaned_documents(pages))
    assert cleaned[0].text == rows[0][1].split("\n")[0] and cleaned[200].text == rows[-1][1]
    # Other documents of the host do not hide the notice.
    others = [(1000 + i, " ".join(f"other{i}x{k}" for k in range(12)), "h") for i in range(2500)]
    more = pages.union(spark.createDataFrame(others, pages.schema))
    assert {r.doc_id for r in line_rules.line_rules(more).filter("not kept").collect()} == set(range(100, 105))


@pytest.mark.parametrize("job, columns", [
    (queries.exact_copies, "doc_id keep_id group_size kept text_sha256"),
    (queries.page_texts, "page_id url text n_chars"),
    (queries.toxicity_scores, "doc_id held_out score predicted"),
    (queries.personal_data, "doc_id n_email n_ip n_card n_phone base_sha256 spans")])
def test_jobs_cover_their_tables(spark, job, columns):
    found = job(spark, odd_dir())
    rows = found.collect()
    table = "pages" if "page_id" in columns else "documents"
    assert found.columns == columns.split() and len(rows) == spark.read.parquet(f"{odd_dir()}/{table}.parquet").count()
    for r in rows:
        if table == "pages":
            assert r.n_chars == len(r.text)
        elif "score" in columns:
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and r.predicted == (r.score >= 0.7)
        elif "spans" in columns:
            kinds = Counter(s.split(":")[0] for s in r.spans.split(",") if s)
            assert all(kinds[k] >= r[f"n_{k}"] for k in ("email", "ip", "card", "phone"))
