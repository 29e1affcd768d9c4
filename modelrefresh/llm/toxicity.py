"""Toxicity of documents from the toxicity of their sentences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelrefresh.llm.features import Words, blocks, split_words
from modelrefresh.session import ship_package

BUCKET_BITS = 21
STEM_BYTES = (4, 5, 6, 7, 8)
# Rows the classifier is fitted on at most; everything else covers all documents.
TRAIN_ROWS = 8000
# A word or stem counts if toxic texts hold it this many standard deviations more often than expected.
MIN_DEVIATIONS = 5.0
STEPS = 300
# Log-odds that a sentence's words have to outweigh before it looks toxic.
BIAS = -10.0
# The chance that a text is labelled toxic for something other than its words; only used in learning.
OTHER_CAUSE = 0.1
REJECT_AT = 0.7
# Sentences with a smaller chance than this never add up: of them, only a text's worst one counts.
FAINT = 0.1


def word_features(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word stems, and the place of the word each one belongs to."""
    places = [np.arange(len(found.hashes)), *[p for p, _ in found.stems]]
    hashes = [found.hashes, *[h for _, h in found.stems]]
    return np.concatenate(places), (np.concatenate(hashes) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


@dataclass
class ToxicityModel:
    """Weights of hashed words and stems; a sentence's log-odds are their sum plus a bias."""

    weights: np.ndarray
    bias: float

    def sentences(self, texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray, Words]]:
        """For each block: the place of its first text, its sentences' texts and probabilities, and its words."""
        for first, block in blocks(texts):
            found = split_words(block, STEM_BYTES)
            place, bucket = word_features(found)
            weighty = self.weights[bucket] != 0
            sentence, bucket = once_per_sentence(found.sentence[place[weighty]], bucket[weighty])
            z = np.bincount(sentence, self.weights[bucket], found.n_sentences)
            yield first, found.owner(), added_chance(z, self.bias), found


def once_per_sentence(sentence: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A feature that a sentence repeats counts once in it."""
    pairs = np.unique((sentence.astype(np.int64) << BUCKET_BITS) | bucket)
    return pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def added_chance(z: np.ndarray, bias: float) -> np.ndarray:
    """The chance that its words make a sentence toxic: 0 without weighted words, so that length alone adds nothing."""
    base = sigmoid(bias)
    return np.maximum(0, (sigmoid(z + bias) - base) / (1 - base))


def noisy_or(owner: np.ndarray, p: np.ndarray, n: int) -> np.ndarray:
    """The chance that at least one of a text's sentences is toxic; 0 for a text without sentences."""
    return np.abs(np.expm1(np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-12)), n)))


def text_score(owner: np.ndarray, p: np.ndarray, n: int) -> np.ndarray:
    """The noisy-or of each text's sentences, where faint ones count once, so that clean texts of any length stay clean."""
    worst, faint = np.zeros(n), p < FAINT
    np.maximum.at(worst, owner[faint], p[faint])
    return 1 - (1 - worst) * (1 - noisy_or(owner[~faint], p[~faint], n))


def telling_features(texts: list[bytes], toxic: np.ndarray) -> np.ndarray:
    """The features that toxic texts hold clearly more often than others, as a mask over all buckets."""
    size = 1 << BUCKET_BITS
    holders, toxic_holders = np.zeros(size), np.zeros(size)
    for first, block in blocks(texts):
        found = split_words(block, STEM_BYTES)
        place, bucket = word_features(found)
        text, bucket = once_per_sentence(found.text[place], bucket)
        holders += np.bincount(bucket, minlength=size)
        toxic_holders += np.bincount(bucket, toxic[first + text], size)
    rate = toxic.mean() if len(toxic) else 0.0
    expected = holders * rate
    return toxic_holders - expected > MIN_DEVIATIONS * np.sqrt(expected * (1 - rate) + 1e-9)


def fit(texts: list[bytes], toxic: np.ndarray) -> ToxicityModel:
    """Learn sentence weights from labels of whole texts.

    A text is toxic if any sentence is: the sentences' probabilities are
    combined by noisy-or, and the likelihood of the text labels is climbed
    with per-weight step sizes. A toxic text's gradient goes to the sentences
    that already look worst. Sentences without telling words count for nothing.
    """
    size = 1 << BUCKET_BITS
    telling = telling_features(texts, toxic)
    owners, sentences, buckets, n = [], [], [], 0
    for first, block in blocks(texts):
        found = split_words(block, STEM_BYTES)
        place, bucket = word_features(found)
        used = telling[bucket]
        sentence, bucket = once_per_sentence(found.sentence[place[used]], bucket[used])
        owners.append(found.owner() + first)
        sentences.append(sentence + n)
        buckets.append(bucket)
        n += found.n_sentences
    weights = np.zeros(size)
    if not n:
        return ToxicityModel(weights.astype(np.float32), BIAS)
    owner, sentence = np.concatenate(owners), np.concatenate(sentences)
    names, feature = np.unique(np.concatenate(buckets), return_inverse=True)
    label = toxic[owner].astype(bool)
    w, speed = np.zeros(len(names)), np.full(len(names), 1e-8)
    for _ in range(STEPS):
        z = np.bincount(sentence, w[feature], n)
        p = sigmoid(z + BIAS)
        whole = (1 - (1 - OTHER_CAUSE) * (1 - noisy_or(owner, added_chance(z, BIAS), len(texts))))[owner]
        pull = np.where(label, p * (1 - whole) / whole, -p)
        slope = np.bincount(feature, pull[sentence], len(names)) - 0.05 * w
        speed += slope * slope
        w += 0.5 * slope / np.sqrt(speed)
    weights[names] = w
    return ToxicityModel(weights.astype(np.float32), BIAS)


def fitted_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weights other than zero of a model fitted on all rows of ``text`` and ``toxic``."""
    texts, toxic = [], []
    for batch in batches:
        texts += batch["text"].to_pylist()
        toxic += batch["toxic"].to_pylist()
    weights = fit(texts, np.array(toxic, np.int64)).weights
    used = np.flatnonzero(weights)
    yield pa.record_batch({"bucket": pa.array(used, pa.int64()), "weight": pa.array(weights[used], pa.float32())})


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Null labels are left out; null texts count as empty. Without any labelled
    row the model finds nothing toxic. A task fits the model, so neither the
    texts nor their features take memory of the driver, which gets the weights
    other than zero.
    """
    chosen = (labels.filter(F.col(label_col).isNotNull())
              .select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows))
    rows = (docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    ship_package(docs.sparkSession)
    learnt = (rows.repartition(1).sortWithinPartitions(F.xxhash64("text"), "toxic")
              .mapInArrow(fitted_weights, "bucket bigint, weight float").toArrow())
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    weights[learnt["bucket"].to_numpy()] = learnt["weight"].to_numpy()
    return ToxicityModel(weights, BIAS)


def toxicity_of(docs: DataFrame, model: ToxicityModel, text_col: str, sentence_at: float = 0.5) -> Column:
    """A column with the ``score`` of each text and its offending ``sentences``."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, sentences array<string>")
    def scored(column: pd.Series) -> pd.DataFrame:
        texts = [bytes(t) for t in column]
        scores, located = np.zeros(len(texts)), [[] for _ in texts]
        for first, owner, p, found in shared.value.sentences(texts):
            n = owner.max(initial=-1) + 1
            scores[first:first + n] = text_score(owner, p, n)
            for i in np.flatnonzero(p >= sentence_at):
                start, end = found.spans[i]
                located[first + owner[i]].append(found.data[start:end].decode("utf-8", "replace").strip())
        return pd.DataFrame({"score": scores, "sentences": located})

    return scored(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))


def score_documents(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                    text_col: str = "text", sentence_at: float = 0.5) -> DataFrame:
    """Score every document from 0 to 1 and locate its offending sentences.

    Null and empty texts have no sentence and score 0. Repeated rows score
    alike. Returns ``doc_id, score, sentences``: the sentences whose own
    probability is at least ``sentence_at``, in text order, A-Z lower-cased.
    """
    return (docs.select(F.col(id_col).alias("doc_id"), toxicity_of(docs, model, text_col, sentence_at).alias("found"))
            .select("doc_id", "found.score", "found.sentences"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", reject_at: float = REJECT_AT) -> DataFrame:
    """The documents that score below ``reject_at``; all columns stay."""
    return docs.filter(toxicity_of(docs, model, text_col)["score"] < reject_at)
