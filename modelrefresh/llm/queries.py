"""The corpus jobs applied to whole tables: each a function ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelrefresh.llm import (exact_dedup, extraction, line_rules, mixing, pieces, pii, resampling, simhash,
                              toxicity, url_filter, warc)
from modelrefresh.sources.store import materialize

URL_RULES = [
    url_filter.Rule("allow", "com"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by a hash of their id, whose labels no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_read(spark, root, "documents"), shingle_words=3, max_distance=2)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC records, then read every record back."""
    pages = _read(spark, root, "pages")
    folder = warc.archive_folder(pages)
    index = warc.archive_pages(pages, folder)
    return (warc.read_records(index, folder, with_payload=False)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def piece_model(folder: str | None = None) -> pieces.PieceModel:
    """The tokenizer in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return pieces.load_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, and decode the ids again to compare."""
    docs, model = _read(spark, root, "documents"), piece_model()
    # Written first: in one plan with the decoding, every text would be encoded twice.
    encoded = materialize(pieces.encode_documents(docs, model), "encoded-documents")
    return pieces.decode_documents(encoded, model).select("doc_id", "ids", "n_ids", F.sha2("text", 256).alias("decoded_sha256"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """The rule and verdict for every page's URL."""
    return url_filter.judge_urls(_read(spark, root, "pages"), URL_RULES)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document enter the training mix."""
    return (mixing.mix_sources(_read(spark, root, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's importance weight and whether the sample keeps it."""
    labels = _read(spark, root, "labels").filter(~held_out(F.col("doc_id")))
    return resampling.resample(_read(spark, root, "documents"), labels)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return (extraction.extract_main_text(_read(spark, root, "pages"))
            .withColumn("n_chars", F.length("text").cast("bigint")))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """The surviving copy of every document's text; the newest document stays."""
    return exact_dedup.copy_groups(_read(spark, root, "documents"), keep="largest")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels that are not held out."""
    docs, labels = _read(spark, root, "documents"), _read(spark, root, "labels")
    model = toxicity.train(docs, labels.filter(~held_out(F.col("doc_id"))))
    return (toxicity.score_documents(docs, model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= toxicity.REJECT_AT).cast("int").alias("predicted")))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Repetition counts of every document and whether the quality rules keep it."""
    return line_rules.line_rules(_read(spark, root, "documents")).drop("removed_lines")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data: what is written as such by kind, and all spans."""
    found = pii.personal_data(_read(spark, root, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(pii.listed(F.col("plain")), 256).alias("base_sha256"),
                        pii.listed(F.col("spans")).alias("spans"))
