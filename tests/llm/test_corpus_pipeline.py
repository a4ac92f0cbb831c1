from __future__ import annotations

import os

import corpus_pipeline


def test_every_stage_has_an_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    words = lambda df: sum(len((r.text or "").split()) for r in df.select("text").collect())
    before, columns = words(docs), docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        assert 0 < (left := words(docs)) < before
        before = left
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()
