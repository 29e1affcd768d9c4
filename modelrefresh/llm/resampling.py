"""Choose documents that look like good ones by importance resampling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelrefresh.llm.features import PUNCTUATION_TOO, blocks, mix, split_words
from modelrefresh.session import ship_package
from modelrefresh.sources.store import materialize

BUCKETS = 1 << 16
# Labelled good documents that the target model is counted on at most.
TARGET_ROWS = 20_000
# So many occurrences at the common rate are added to each bucket, so that rare ones tell little.
SMOOTHING = 5.0
# The rows around the cut that are ranked one by one.
RANKED_ROWS = 10_000


def ngram_buckets(texts: list[bytes]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per block: place and number of its texts, then the text and bucket of every word and word pair."""
    for first, block in blocks(texts):
        found = split_words(block, kinds=PUNCTUATION_TOO)
        same = found.text[1:] == found.text[:-1]
        pairs = mix(found.hashes[:-1] * np.uint64(3) + found.hashes[1:])[same]
        hashes = np.concatenate([found.hashes, pairs])
        yield (first, len(block), np.concatenate([found.text, found.text[:-1][same]]),
               (hashes % np.uint64(BUCKETS)).astype(np.int64))


def ngram_counts(docs: DataFrame, targets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each bucket occurs in all documents and in the target ones, in one pass."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            target = batch["target"].to_numpy(bool)
            for first, _, text, bucket in ngram_buckets([bytes(t) for t in batch["text"]]):
                totals[0] += np.bincount(bucket, minlength=BUCKETS)
                totals[1] += np.bincount(bucket[target[first + text]], minlength=BUCKETS)
        used = np.flatnonzero(totals[0])
        yield pd.DataFrame({"bucket": used, "n": totals[0][used], "n_target": totals[1][used]})

    flagged = (docs.join(F.broadcast(targets.withColumn("target", F.lit(True))), "doc_id", "left")
               .select("text", F.coalesce("target", F.lit(False)).alias("target")))
    rows = (flagged.mapInPandas(count, "bucket bigint, n bigint, n_target bigint")
            .groupBy("bucket").agg(F.sum("n"), F.sum("n_target")).toPandas().to_numpy(np.int64).reshape(-1, 3))
    totals = np.zeros((2, BUCKETS), np.int64)
    totals[:, rows[:, 0]] = rows[:, 1:].T
    return totals[0], totals[1]


def cut_of_top(scores: DataFrame, k: int) -> tuple[float, int]:
    """The score and id of the k-th row by falling score, then rising id.

    Counts per score range narrow the place down until few rows are left; only
    those are sorted.
    """
    low, high, above = (*scores.agg(F.min("score"), F.max("score")).first(), 0)
    while True:
        inside = scores.filter(F.col("score").between(low, high))
        step = (high - low) / 1000
        place = F.floor((F.col("score") - low) / step) if step > 0 else F.lit(0)
        counts = {int(r[0]): r[1:] for r in inside.groupBy(place).agg(
            F.count("*"), F.min("score"), F.max("score")).collect()}
        for i in sorted(counts, reverse=True):
            n, low, high = counts[i]
            if above + n >= k:
                break
            above += n
        if n <= RANKED_ROWS or low == high:
            row = (scores.filter(F.col("score").between(low, high))
                   .orderBy(F.desc("score"), "doc_id").limit(k - above).agg(
                       F.min(F.struct("score", (-F.col("doc_id")).alias("id")))).first()[0])
            return row.score, -row.id


def resample(docs: DataFrame, labels: DataFrame, keep_share: float | None = None, seed: int = 23,
             id_col: str = "doc_id", text_col: str = "text", good_col: str = "quality",
             target_rows: int = TARGET_ROWS) -> DataFrame:
    """Sample documents in proportion to how much better the target model explains them.

    Two bag-of-n-gram models over hashed words and word pairs are counted, one
    on the good labelled documents (at most ``target_rows``, chosen by a hash),
    one on all documents. A document's importance weight is the ratio of its
    likelihoods. Adding Gumbel noise to the logarithm and keeping the
    ``keep_share`` highest draws a sample without replacement by these weights;
    by default that is the share of good documents among the labelled ones.

    Null and empty texts have a weight of 1. Equal seeds draw equal samples.
    Without good labels all weights are 1. Rows without an id are not drawn.

    Returns ``doc_id, log_weight, score, kept``.
    """
    ship_package(docs.sparkSession)
    read = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    targets = (labels.filter(F.col(good_col) == 1).select(F.col(id_col).alias("doc_id")).distinct()
               .orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_rows))
    n_all, n_target = ngram_counts(read, targets)
    if n_target.sum():
        expected = n_all * (n_target.sum() / n_all.sum())
        ratio = np.log((n_target + SMOOTHING) / (expected + SMOOTHING)).astype(np.float32)
    else:
        ratio = np.zeros(BUCKETS, np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(ratio)

    @F.pandas_udf("double")
    def log_weight(texts: pd.Series) -> pd.Series:
        out = np.zeros(len(texts))
        for first, n, text, bucket in ngram_buckets([bytes(t) for t in texts]):
            out[first:first + n] = np.bincount(text, shared.value[bucket], n)
        return pd.Series(out)

    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    scores = materialize(read.select("doc_id", log_weight("text").alias("log_weight"))
                         .withColumn("score", F.col("log_weight") - F.log(-F.log(uniform))), "importance-weights")
    if keep_share is None:
        keep_share = labels.agg(F.avg((F.col(good_col) == 1).cast("int"))).first()[0] or 0.0
    k = round(keep_share * scores.filter("doc_id is not null").count())
    if not k:
        return scores.withColumn("kept", F.lit(False))
    score, last = cut_of_top(scores.filter("doc_id is not null"), k)
    kept = (F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") <= last))
    return scores.withColumn("kept", F.coalesce(kept, F.lit(False)))
