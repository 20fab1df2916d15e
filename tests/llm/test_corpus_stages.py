"""Stages of the corpus pipeline on documents that share an id or have none.

All texts here are made up for the tests.
"""

from __future__ import annotations

import corpus_pipeline


def test_documents_are_dropped_by_row(spark, tmp_path):
    item, clean = "one two three four five six seven eight nine ten", "a clean text about gardens, rivers and old stone bridges"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, item), (1, clean), (None, item), (None, clean)], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_text(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=repr) == [(1, clean), (None, clean)]

    other = "quite different words: engines, copper wire, steam and heavy iron wheels"
    docs = spark.createDataFrame([(1, clean), (2, clean), (2, other), (2, other), (None, clean)], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=repr) == [(1, clean), (2, other), (None, clean)]


def test_unlabelled_documents_with_letters_stay(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 34", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).collect()] == [1]
