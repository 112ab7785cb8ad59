"""The corpus pipeline end to end on the smallest sample."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_packs_the_sample(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    packed = corpus_pipeline.run(spark, sf001).collect()
    ids = {i for r in packed for i in r.doc_ids}
    assert ids <= {r.doc_id for r in docs.select("doc_id").collect()} and len(ids) > docs.count() // 3
    assert all(len(" ".join(r.texts).split()) == r.words <= 2_048 for r in packed)
