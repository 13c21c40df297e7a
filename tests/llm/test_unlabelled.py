"""Texts without any language label."""

from lapsewise.llm import language


def test_texts_stay_where_no_language_can_be_learned(spark):
    rows = [(1, "some words", None), (2, "12 34", None), (3, None, None), (4, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = language.keep_identified(docs).collect()
    assert sorted((r["doc_id"], r["lang"]) for r in kept) == [(1, None), (4, None)]
