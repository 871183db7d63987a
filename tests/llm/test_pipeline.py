import os

import corpus_pipeline


def test_each_stage_passes_on_whole_documents(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    size = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns
        assert kept.exceptAll(docs).isEmpty()
        assert size * 0.5 < kept.count() < size


def test_pipeline_of_odd_tables(spark, odd):
    done = corpus_pipeline.run(spark, odd)
    assert done.columns == ["doc_id", "ids", "decoded"]
    assert 0 < done.count() < 1000
