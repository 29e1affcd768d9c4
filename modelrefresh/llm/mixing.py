"""Mix sources of documents to target weights by exact word budgets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelrefresh.llm.text import WORD, running_sums
from modelrefresh.sources.store import materialize

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    ``sizes`` has one row per source with its ``source_size``. Sources in code
    point order, null last, take the weights in turn. The total, a share of
    all words, is split by weight; no source gives more than ``max_epochs``
    times its size, and what it can't give is shared by the others.
    """
    ranked = running_sums(sizes.withColumn("one", F.lit(1)), [F.asc_nulls_last("source")], ["one"])
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("one_before") % len(weights) + 1).cast("int"))
    limited = ranked.select("source", "source_size", weight.alias("weight"),
                            (F.col("source_size") * max_epochs).alias("most"))
    limited = limited.withColumn("level", F.col("most") / F.col("weight"))
    # Raising one common level of words per unit of weight, sources reach their limit in the order
    # of `level`. Those that reach it while the total still suffices are full.
    filled = materialize(running_sums(limited, [F.asc("level"), F.asc_nulls_last("source")], ["most", "weight"]),
                         "source-levels")
    total = filled.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight")).first()
    budget, all_weight = total_share * (total.size or 0), total.weight or 0
    full = (F.col("most_before") + F.col("level") * (all_weight - F.col("weight_before"))) <= budget
    done = filled.filter(full).agg(F.sum("most").alias("most"), F.sum("weight").alias("weight")).first()
    left = all_weight - (done.weight or 0)
    level = (budget - (done.most or 0)) / left if left else 0.0
    return filled.select("source", "source_size",
                         F.when(full, F.col("most").cast("double"))
                         .otherwise(F.least(F.col("weight") * F.lit(float(level)), F.col("most").cast("double")))
                         .alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                max_epochs: int = MAX_EPOCHS, seed: int = 17, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words of each document enter the mix.

    Documents get a hash-random key and are range-sorted by it within their
    source; running sums of their sizes place each one on the source's line of
    words. Whole epochs take every document once; the rest of the target is
    cut at its exact word, so one document per source may enter in part.

    Size is the number of white-space separated words; null and empty texts
    have size zero and give nothing. A null source is a source of its own.
    Equal seeds give equal mixes.

    Returns ``doc_id, source, text_hash, size, source_size, target, taken``.
    """
    sized = materialize(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), F.xxhash64(text_col).alias("text_hash"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("key", F.xxhash64(F.lit(seed), "doc_id")), "document-sizes")
    targets = materialize(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total_share, max_epochs),
        "source-targets")
    placed = materialize(running_sums(
        sized, [F.asc_nulls_last("source"), F.asc("key"), F.asc_nulls_last("doc_id"), F.asc("size"), F.asc("text_hash")],
        ["size"]),
        "document-places")
    starts = placed.groupBy("source").agg(F.min("size_before").alias("source_start"))
    plan = (targets.join(starts.withColumnRenamed("source", "start_source"),
                         F.col("source").eqNullSafe(F.col("start_source")))
            .select(F.col("source").alias("plan_source"), "source_size", "target", "source_start",
                    F.round("target").cast("long").alias("budget")))
    epochs = F.coalesce(F.floor(F.try_divide("budget", "source_size")), F.lit(0)).cast("long")
    rest = F.col("budget") - epochs * F.col("source_size")
    place = F.col("size_before") - F.col("source_start")
    return (placed.join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
            .select("doc_id", "source", "text_hash", "size", "source_size", "target",
                    (epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - place)))
                    .cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", **settings) -> DataFrame:
    """The mix itself: each document as often as it was taken, all columns kept.

    The document on which a source's budget ends enters once more with its
    first words only, up to the budget. A row is known by its id, source and text
    together, so rows without an id and ids that repeat are mixed like others;
    rows that repeat all three enter equally often.
    """
    taken = (mix_sources(docs, id_col=id_col, text_col=text_col, source_col=source_col, **settings)
             .filter("taken > 0").groupBy("doc_id", "source", "text_hash")
             .agg(F.first("size").alias("size"), F.max("taken").alias("taken")).alias("t"))
    # The document's own columns stay within one, so that none can clash with those made here.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(id_col).alias("doc_id"),
                       F.col(source_col).alias("source"), F.xxhash64(text_col).alias("text_hash")).alias("r")
    same = (F.col("r.text_hash") == F.col("t.text_hash")) & F.col("r.doc_id").eqNullSafe(F.col("t.doc_id")) & (
        F.col("r.source").eqNullSafe(F.col("t.source")))
    copies = F.array_repeat("size", F.floor(F.col("taken") / F.col("size")).cast("int"))
    rest = F.col("taken") % F.col("size")
    parts = F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<bigint>"))
    entered = rows.join(taken, same).select("doc", "size", F.explode(F.concat(copies, parts)).alias("take"))
    # Pieces of a word and the white space after it; leading white space is a piece of its own.
    text = F.col("doc")[text_col]
    pieces = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    leading = text.rlike(r"^[\x20\x09-\x0D]").cast("int")
    part = F.array_join(F.slice(pieces, F.lit(1), F.col("take").cast("int") + leading), "")
    return entered.select(*[(F.when(F.col("take") < F.col("size"), part).otherwise(text) if c == text_col else F.col("doc")[c]).alias(c)
                            for c in docs.columns])
