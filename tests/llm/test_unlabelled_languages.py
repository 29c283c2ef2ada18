"""Documents of a table that names no language."""

from touchline.llm import language


def test_texts_with_letters_stay_if_no_language_is_known(spark):
    rows = [(1, "The summer nights", None), (2, "12 !", None), (3, None, None), (4, "\u00e9", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = language.keep_identified(docs, language.learn_languages(docs))
    assert sorted(row.doc_id for row in kept.collect()) == [1, 4]
