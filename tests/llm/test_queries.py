"""The queries and the pipeline on tables without documents or without labels of both kinds."""

from __future__ import annotations

import corpus_pipeline
from attendflow.llm import queries
from tests.llm.conftest import SCHEMA


def write_tables(spark, folder, docs, labels):
    docs.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_no_documents(spark, no_docs, scratch_dir):
    write_tables(spark, scratch_dir, no_docs, [])
    assert queries.quality_scores(spark, scratch_dir).count() == 0
    assert queries.document_languages(spark, scratch_dir).count() == 0
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0


def test_labels_of_one_kind_and_no_languages(spark, scratch_dir):
    texts = ["one two three", "½ ²", None, "four five six seven"]
    docs = spark.createDataFrame([(i, t, None, "s", 1, "", 0.0, 1) for i, t in enumerate(texts)], SCHEMA)
    write_tables(spark, scratch_dir, docs, [(0, 1, 0), (3, 1, 0)])
    assert {r.score for r in queries.quality_scores(spark, scratch_dir).collect()} == {0.5}
    assert [r.lang_pred for r in queries.document_languages(spark, scratch_dir).collect()] == ["und"] * 4
    assert corpus_pipeline.run(spark, scratch_dir).select("doc_id").distinct().count() == 4


def test_fractions_and_raised_digits_are_no_letters(spark, scratch_dir):
    # Texts made up for the test.
    texts = ["the cat and the dog", "a house with a garden", "½ ²", "7 _ !", "x ½"] * 3
    docs = spark.createDataFrame([(i, t, "en", "s", 1, "", 0.0, 1) for i, t in enumerate(texts)], SCHEMA)
    write_tables(spark, scratch_dir, docs, [])
    found = {r.doc_id: r.lang_pred for r in queries.document_languages(spark, scratch_dir).collect()}
    assert found == {i: "und" if i % 5 in (2, 3) else "en" for i in range(15)}
