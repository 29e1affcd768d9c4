"""The corpus pipeline end to end on the smallest tables."""

from __future__ import annotations

import corpus_pipeline
from conftest import data_dir


def test_pipeline_encodes_the_mixed_corpus(spark):
    docs = spark.read.parquet(f"{data_dir('0.001')}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, data_dir("0.001")), "pipeline-test")
        assert docs.columns == columns
        if name != "source mixing":
            assert 0.7 * n < docs.count() <= n
            n = docs.count()
    encoded = corpus_pipeline.encode(spark, docs, data_dir("0.001"))
    assert encoded.count() == docs.count() and encoded.filter("n_ids = 0").count() == 0
