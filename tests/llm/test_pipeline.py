"""The stages on small tables with odd rows, and on the shared ones."""

import os

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_take_odd_rows_and_keep_clean_documents(spark, scratch):
    words = " ".join(f"word{i}" for i in range(40))
    # The key below is made up for the test.
    rows = [(1, words, "en", "s"), (1, words, "en", "s"), (2, words + " more", "en", None), (3, None, None, None),
            (None, "no id", "en", "s"), (4, "", "en", "s"), (5, "é token = '0123456789abcdef01' end", "en", "s"),
            (6, "a " + " ".join(f"item{i}" for i in range(12)), "en", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("score", F.lit(1))
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, " ".join(f"Item{i}" for i in range(12)))], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    state = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        state = stage(spark, state, scratch)
        assert state.columns == docs.columns, name
    left = {r.doc_id: r.text for r in state.collect()}
    assert left == {1: words, 3: None, None: "no id", 4: "", 5: "é [SECRET]' end"}
    assert state.count() == 5
    assert corpus_pipeline.run(spark, scratch).count() == 5


def test_run_on_shared_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    result = corpus_pipeline.run(spark, folder)
    total = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert 0.4 * total < result.count() < total
    assert result.filter("size(token_ids) = 0").count() == 0
