"""The corpus pipeline: each stage's decisions take effect on all that the one before kept."""

import corpus_pipeline
from ledgerlake.llm.decontamination import contained_items


def test_stages_in_order(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        new = stage(spark, docs, folder)
        assert new.columns == docs.columns, name
        ids = [r.doc_id for r in new.select("doc_id").collect()]
        assert set(ids) <= left and len(ids) == len(set(ids)) and len(ids) > 0.5 * len(left), name
        docs, left = new, set(ids)
    assert contained_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).count() == 0
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == left
