"""The stages one after the other on small tables with odd rows."""

import os

import corpus_pipeline
from tests.conftest import table_dir


def test_stages_keep_columns_and_only_filter(spark, tmp_path):
    folder = table_dir("odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, ids = docs.columns, {row[0] for row in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder)
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        left = {row[0] for row in docs.select("doc_id").collect()}
        assert left <= ids and len(left) > 0.8 * len(ids)
        ids = left
        if name != "packing":
            assert docs.columns == columns and docs.count() <= before.count()


def test_run_packs_what_is_left(spark):
    assert corpus_pipeline.run(spark, table_dir("sf0.001")).where("length between 1 and 4096").count() > 100
