import os

import corpus_pipeline


def test_stages_keep_columns_and_rows_in_order(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumnRenamed("source", "leaks")
    columns = docs.columns
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns[: len(columns)] == columns or set(docs.columns) == set(columns)
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.7 * counts[0]
    assert docs.columns[-1] == "piece_ids"
    assert docs.select("text").distinct().count() == counts[-1]


def test_empty_table_runs_through(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.isEmpty()
