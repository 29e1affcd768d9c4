"""Exact de-duplication of documents by sorting their contents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelrefresh.llm.text import ascii_lower, shuffle_partitions
from modelrefresh.sources.store import materialize

HEAD_CHARS = 24
# A text is frequent if more rows than this have it, and more than this fraction of all rows.
FREQUENT_ROWS = 100
MOST_FREQUENT = 10_000


def content(text: Column) -> Column:
    """The text that is compared: A-Z in lower case, null as empty."""
    return ascii_lower(F.coalesce(text, F.lit("")))


def frequent_texts(docs: DataFrame, text_col: str) -> DataFrame:
    """``hash, slices``: texts with too many copies for one task, and into how many slices to deal them.

    There are never more than ``MOST_FREQUENT`` of them, so they can be broadcast at any scale.
    """
    least = max(FREQUENT_ROWS, docs.count() // MOST_FREQUENT)
    return materialize(docs.select(F.xxhash64(content(F.col(text_col))).alias("hash")).groupBy("hash").count()
                       .filter(F.col("count") > least)
                       .select("hash", F.ceil(F.col("count") / least).cast("int").alias("slices")), "frequent-texts")


def sorted_copies(docs: DataFrame, id_col: str, text_col: str, keep: str) -> DataFrame:
    """Every row with the survivor and the number of the equal texts that the sort placed beside it.

    ``slices`` is null where these are all copies of the text.
    """
    first = F.desc_nulls_last if keep == "largest" else F.asc_nulls_last
    rows = (docs.select(F.col(id_col).alias("doc_id"), content(F.col(text_col)).alias("content"))
            .withColumns({"head": F.substring("content", 1, HEAD_CHARS), "hash": F.xxhash64("content")})
            .join(F.broadcast(frequent_texts(docs, text_col)), "hash", "left")
            .withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.coalesce("slices", F.lit(1)))))
    neighbours = (Window.partitionBy("head", "hash", "slice", "content").orderBy(first("doc_id"))
                  .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return materialize(
        rows.repartitionByRange(shuffle_partitions(docs), "head", "hash", "slice")
        .select("doc_id", "slices", "slice", F.sha2("content", 256).alias("text_sha256"),
                F.first("doc_id").over(neighbours).alias("survivor"), F.count("*").over(neighbours).alias("rows")),
        "content-sort")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "smallest") -> DataFrame:
    """For every document, the copy of its text that stays and the number of copies.

    Texts are equal when identical after lower-casing A-Z. Sampled splitters
    range-partition the normalised texts by a sort key (their first
    characters, then a hash), the sort places equal texts next to each other,
    and neighbours are compared in full. Only a text that a count of hashes
    finds frequent is dealt into slices by id, which sort into different ranges;
    each slice settles its own survivor, and those meet again.

    Null texts count as empty; empty texts are copies of each other. Rows
    that repeat both id and text are one document and are decided alike. Rows
    without an id never survive a group that has one.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    best = F.max if keep == "largest" else F.min
    settled = sorted_copies(docs, id_col, text_col, keep)
    whole = settled.filter("slices is null").select(
        "doc_id", F.col("survivor").alias("keep_id"), F.col("rows").alias("group_size"), "text_sha256")
    sliced = settled.filter("slices is not null")
    slices = sliced.groupBy("text_sha256", "slice").agg(best("survivor").alias("survivor"), F.count("*").alias("rows"))
    groups = slices.groupBy("text_sha256").agg(best("survivor").alias("keep_id"), F.sum("rows").alias("group_size"))
    # Joined slice by slice, so that the copies of a frequent text stay spread out.
    per_slice = slices.select("text_sha256", "slice").join(groups, "text_sha256")
    dealt = sliced.join(per_slice, ["text_sha256", "slice"]).select("doc_id", "keep_id", "group_size", "text_sha256")
    return whole.unionByName(dealt).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "smallest") -> DataFrame:
    """The documents without those whose text another one keeps; all columns stay.

    A row is known by its id and text together, so where an id repeats with
    another text, that text is decided on its own. Rows without an id go if a
    document with one has their text, else they all stay.
    """
    dropped = (copy_groups(docs, id_col, text_col, keep).filter(~F.col("kept"))
               .select(F.col("doc_id").alias("dropped_id"), F.col("text_sha256").alias("dropped_sha256")))
    same = (docs[id_col].eqNullSafe(dropped["dropped_id"])
            & (F.sha2(content(docs[text_col]), 256) == dropped["dropped_sha256"]))
    return docs.join(dropped, same, "left_anti").select(*docs.columns)
