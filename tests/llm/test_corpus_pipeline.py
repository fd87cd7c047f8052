import os

import corpus_pipeline


def test_stages_keep_the_document_columns_and_clean_rows(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    result = corpus_pipeline.run(spark, data_dir)
    assert result.columns == [*documents.columns, "shard"]
    rows = result.select("doc_id", "shard").collect()
    assert len({r.doc_id for r in rows}) > documents.count() / 2
    assert all(0 <= r.shard < 40 for r in rows)
