"""Merkle manifest of a table of documents: one digest for all, and a proof for each.

Every document is a leaf of its source's tree, and the sources' roots are the
leaves of one more tree. A level of a tree is a table of nodes with their
places; nodes meet the others of their run by equi-joins on computed places,
and the first node of a run emits its parent. The work per level is one pass
over its nodes, spread by tree and place, so a source with most of all
documents is no heavier for any task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelrefresh.llm.text import running_sums
from modelrefresh.sources.store import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 3


def digest_of(fields: Sequence[str]) -> Column:
    """SHA-256 of a row: each field as ``-`` if null, else its length in UTF-8 bytes, ``:`` and its text."""
    parts = []
    for f in fields:
        value = F.col(f).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def as_text(digests: Column) -> Column:
    """An array of binary digests as one text of lower-case hex digits."""
    return F.lower(F.array_join(F.transform(digests, F.hex), ""))


def tree_levels(nodes: DataFrame, largest: int, arity: int, keep: Sequence[str] = ()) -> tuple[list[DataFrame], DataFrame]:
    """The levels of many trees, leaves first, and every tree's root ``tree, digest``.

    ``nodes`` has ``tree, place, size, digest``: the leaves of each tree, at
    places from 0, with their number. ``largest`` is the greatest of these
    numbers. A level adds to each node the digests of its run ``before`` and
    ``after`` it. Runs hold ``arity`` nodes, the last one of a level the rest.
    """
    levels, finished = [], []
    slot = F.col("place") % arity
    while largest > 1:
        finished.append(nodes.filter("size = 1").select("tree", "digest"))
        # The sibling `shift` slots on, counted around the run; for two slots that flips the last bit.
        found = nodes.filter("size > 1")
        for shift in range(1, arity):
            sibling = nodes.select("tree", F.col("place").alias("at"), F.col("digest").alias(f"sibling_{shift}"))
            found = (found.withColumn("at", F.col("place") - slot + (slot + shift) % arity)
                     .join(sibling, ["tree", "at"], "left").drop("at"))
        around = F.array("digest", *[f"sibling_{s}" for s in range(1, arity)])
        run = F.array(*[F.element_at(around, (F.pmod(F.lit(s) - slot, F.lit(arity)) + 1).cast("int")) for s in range(arity)])
        cut = slot.cast("int")
        level = materialize(found.select(
            "tree", "place", "size", "digest", *(keep if not levels else ()),
            F.array_compact(F.slice(run, F.lit(1), cut)).alias("before"),
            F.array_compact(F.slice(run, cut + 2, F.lit(arity))).alias("after")), "tree-level")
        levels.append(level)
        parent = F.unhex(F.sha2(F.concat(F.lower(F.hex("digest")), as_text(F.col("after"))), 256))
        nodes = level.filter(slot == 0).select(
            "tree", F.expr(f"place div {arity}").alias("place"), F.expr(f"(size + {arity - 1}) div {arity}").alias("size"),
            parent.alias("digest"))
        largest = -(-largest // arity)
    roots = nodes.select("tree", "digest")
    for others in finished:
        roots = roots.unionByName(others)
    return levels, materialize(roots, "tree-roots")


def with_paths(levels: list[DataFrame], roots: DataFrame, arity: int) -> DataFrame:
    """The leaves of ``levels`` with the siblings on their way up, as ``path``.

    ``roots`` has ``tree`` and the ``path`` from each tree's root on. Every
    level takes over the paths of its parents and puts its own siblings first.
    """
    tops = roots.select("tree", F.lit(0).cast("long").alias("parent"), F.lit(True).alias("last"), F.col("path").alias("rest"))
    parents = tops
    for level in reversed(levels):
        paths = (level.withColumns({"parent": F.expr(f"place div {arity}"), "last": F.col("size") <= arity})
                 .join(parents, ["tree", "parent", "last"])
                 .withColumn("path", F.concat(F.array(F.struct("before", "after")), "rest"))
                 .drop("parent", "last", "rest", "before", "after"))
        parents = tops.unionByName(paths.select("tree", F.col("place").alias("parent"), F.lit(False).alias("last"),
                                                F.col("path").alias("rest")))
    return paths


def manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, id_col: str = "doc_id", source_col: str = "source",
             arity: int = ARITY) -> DataFrame:
    """Every document's leaf, its source's root, the root of all, and the siblings that prove it.

    Leaves ascend by id within their source, and sources by their bytes, null
    first. A source with one document has its leaf as root. Null fields differ from
    empty ones; no text is too long, as only its digest travels. Repeated rows are
    leaves of their own; those without an id come last in their source. An empty
    table has an empty manifest.

    Returns ``doc_id, leaf, subroot, root, path``; ``path`` holds, from the leaf to
    the root, the digests ``before`` and ``after`` the node in its run.
    """
    leaves = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                         F.unhex(digest_of(fields)).alias("digest"), F.lit(1).alias("one"))
    placed = materialize(running_sums(leaves, [F.asc_nulls_first("source"), F.asc_nulls_last("doc_id"), F.asc("digest")],
                                      ["one"]), "leaf-places")
    sources = placed.groupBy("source").agg(F.min("one_before").alias("start"), F.count("*").alias("size"), F.lit(1).alias("one"))
    trees = materialize(running_sums(sources, [F.asc_nulls_first("source")], ["one"])
                        .select(F.col("source").alias("tree_source"), "start", "size", F.col("one_before").alias("tree")), "trees")
    largest, n_trees = trees.agg(F.coalesce(F.max("size"), F.lit(0)), F.count("*")).first()
    nodes = materialize(placed.join(trees, F.col("source").eqNullSafe(F.col("tree_source")))
                        .select("tree", (F.col("one_before") - F.col("start")).alias("place"), "size", "digest", "doc_id"),
                        "tree-leaves")
    levels, subroots = tree_levels(nodes, largest, arity, keep=("doc_id",))
    top, root = tree_levels(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"),
                                            F.lit(n_trees).cast("long").alias("size"), "digest"), n_trees, arity)
    end = F.array().cast("array<struct<before:array<binary>,after:array<binary>>>")
    if top:
        ways = with_paths(top, root.select("tree", end.alias("path")), arity).select(F.col("place").alias("tree"), "path")
    else:
        ways = subroots.select("tree", end.alias("path"))
    ways = materialize(ways, "root-paths")
    alone = nodes.filter("size = 1").join(ways, "tree")
    leaves = with_paths(levels, ways, arity).unionByName(alone) if levels else alone
    return (leaves.join(subroots.select("tree", F.lower(F.hex("digest")).alias("subroot")), "tree")
            .join(root.select(F.lower(F.hex("digest")).alias("root")), F.lit(True))
            .select("doc_id", F.lower(F.hex("digest")).alias("leaf"), "subroot", "root", "path"))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the leaf up and from left to right."""
    return F.sha2(as_text(F.flatten(F.transform(path, lambda p: F.concat(p["before"], p["after"])))), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings of its path."""
    return F.aggregate(path, leaf, lambda digest, p: F.sha2(F.concat(as_text(p["before"]), digest, as_text(p["after"])), 256))


def verify(copy: DataFrame, proofs: DataFrame, fields: Sequence[str] = FIELDS, id_col: str = "doc_id") -> DataFrame:
    """Check the documents of a copy against the manifest ``proofs`` of the original, each on its own.

    ``folded_root`` follows from the copy's document and the original's siblings;
    the document is ``verified`` if that is the manifest's root. A document whose
    id the manifest lacks, or without an id, is not verified and has no folded
    root. An id that repeats is checked against each of its leaves.

    Returns ``doc_id, folded_root, verified`` and the columns of ``proofs``, null
    where there is no proof.
    """
    found = copy.select(F.col(id_col).alias("doc_id"), digest_of(fields).alias("copy_leaf")).join(proofs, "doc_id", "left")
    root = folded(F.col("copy_leaf"), F.col("path"))
    return (found.withColumn("folded_root", root).drop("copy_leaf")
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))
