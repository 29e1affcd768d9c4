"""Stages that drop or repeat documents keep rows apart whose ids are missing or repeat."""

from __future__ import annotations

from collections import Counter

from modelrefresh.llm import mixing, simhash

SCHEMA = "doc_id int, text string, source string, size int, take int, doc string, _mix int"


def text(start, n=60):
    """A made-up text; those with different starts share no word."""
    return " ".join(f"w{start}x{i}" for i in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, s, 7, 8, "own", 9) for i, t, s in rows], SCHEMA)


def test_near_duplicates_go_by_id_and_text(spark):
    docs = table(spark, [(2, text(1), "a"), (5, text(1).upper(), "a"), (5, text(2), "a"), (None, text(1), "b"), (7, text(3), None),
                         (9, None, "a"), (8, "", "a"), (None, None, "a")])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    # Document 5 has two texts, and only the copy of document 2 goes.
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(
        [(2, text(1)), (5, text(2)), (None, text(1)), (7, text(3)), (8, ""), (None, None)])
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert groups == {(2, 2), (5, 2), (5, 5), (None, 2), (7, 7), (9, 8), (8, 8), (None, 8)}


def test_mix_repeats_rows_without_an_id(spark):
    # One source alone is asked for one and a half times its words.
    docs = table(spark, [(None, text(1), "a"), (None, text(2), "a"), (3, text(3), "a"), (3, text(4), "a"), (5, None, "a")])
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert sum(len(r.text.split()) for r in rows) == 360
    assert {r.text.split()[0] for r in rows} == {f"w{i}x0" for i in range(1, 5)}
    assert all((r.size, r.take, r.doc, r["_mix"]) == (7, 8, "own", 9) for r in rows)
    assert all((r.doc_id is None) == (r.text[:2] in ("w1", "w2")) for r in rows)
