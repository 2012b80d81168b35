"""Languages with few labelled texts are learned too. Texts are made up for the test."""

from gated_progress.llm import language


def test_a_language_with_one_text_among_many_is_known(spark):
    rows = [(f"the house number {i} and the garden", "en") for i in range(3000)] + [("das haus und der garten mit diesem ding", "de")]
    rows += [("la maison et le jardin avec cette chose", "fr")] * 500
    labelled = spark.createDataFrame(rows, "text string, lang string")
    languages, table = language.fit(labelled, sample=20)
    assert languages == ["de", "en", "fr"]
    texts = spark.createDataFrame([(1, "mit diesem ding", False, None, "a.org")], "id bigint, text string, markup boolean, declared string, host string")
    assert language.identify(texts, languages, table).first()["lang"] == "de"
