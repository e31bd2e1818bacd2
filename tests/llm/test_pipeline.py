"""The pipeline on the smallest tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_hands_on_documents(spark, small_dir):
    docs = first = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, small_dir).checkpoint()
        assert kept.columns == first.columns and 0 < kept.count() <= docs.count(), name
        assert kept.exceptAll(docs).isEmpty()
        docs = kept
    assert docs.count() < first.count()


def test_samples_keep_the_training_order(spark, small_dir, tmp_path):
    docs, last_first = spark.read.parquet(f"{small_dir}/documents.parquet").limit(60), F.desc("doc_id")
    docs.repartitionByRange(4, last_first).sortWithinPartitions(last_first).write.parquet(f"{tmp_path}/mix")
    samples = corpus_pipeline.encode(spark, spark.read.parquet(f"{tmp_path}/mix"), small_dir).where("sample = 1")
    ids = [r.doc_id for r in samples.orderBy("order_file", "order_row").collect()]
    assert len(ids) == 60 and ids == sorted(ids, reverse=True)


def test_whole_pipeline(spark, small_dir):
    samples = corpus_pipeline.run(spark, small_dir)
    assert {"doc_id", "sample", "piece_ids", "log_prob", "log_inclusion"} <= set(samples.columns)
    assert samples.where("sample = 1").count() > 0
