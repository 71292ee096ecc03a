"""Stages of the corpus pipeline."""

from __future__ import annotations

from corpus_pipeline import label_languages


def test_texts_without_any_label_are_kept(spark):
    rows = [(1, "some words", None), (2, "12 34", None), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [tuple(row) for row in label_languages(spark, docs, "").collect()] == [(1, "some words", None)]
