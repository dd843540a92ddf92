"""The corpus pipeline on the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_drop_rows(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() < before, name
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.select("doc_id").distinct().count() < before
