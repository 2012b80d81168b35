"""Language identification without anything to learn from, and with columns named like its results."""

from gated_progress.llm import language

TEXTS = "id bigint, text string, markup boolean, declared string, host string, lang string"


def test_without_labelled_texts_no_language_is_named(spark):
    languages, table = language.fit(spark.createDataFrame([(None, "en"), ("x", None)], "text string, lang string"))
    texts = spark.createDataFrame([(1, "the garden", False, None, "a.org", "old")], TEXTS)
    found = language.identify(texts, languages, table)
    assert (languages, found.columns) == ([], ["id", "lang", "probability"])
    assert [tuple(row) for row in found.collect()] == [(1, None, None)]


def test_results_replace_columns_of_the_same_name(spark):
    labelled = spark.createDataFrame([("the house and the garden", "en"), ("das haus und der garten", "de")], "text string, lang string")
    found = language.identify(spark.createDataFrame([(1, "der garten", False, None, "a.org", "old")], TEXTS), *language.fit(labelled))
    assert found.columns == ["id", "lang", "probability"] and found.first()["lang"] == "de"
    assert language.identify(spark.createDataFrame([], TEXTS), *language.fit(labelled)).collect() == []
