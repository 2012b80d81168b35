"""Vector search, URL trust, segmentation sampling and language ID on small made-up rows."""

import math

import numpy as np

from gated_progress.llm import language, segmentation, token_counts, url_trust, vectors


def test_search_finds_nearly_all_neighbours_and_orders_ties(spark):
    points = np.random.default_rng(1).normal(size=(3000, 16)).astype(np.float32)
    points[100:130] = points[0]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    rows += [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16)]
    table = spark.createDataFrame(rows, "id bigint, vector array<float>")
    found = vectors.nearest_neighbours(table, table.where("id % 50 = 0")).toPandas()
    exact, hits = points.astype(float), 0
    for query, rows in found.groupby("query_id"):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        hits += len(set(rows.vec_id) & set(np.argsort(-scores, kind="stable")[:20]))
    assert hits / (20 * 60) >= 0.9
    if points[0] @ points[0] > np.sort(exact[130:] @ exact[0])[-1]:
        assert found[found.query_id == 0].sort_values("rank").vec_id.tolist() == list(range(100, 120))
    assert vectors.nearest_neighbours(table.where("false"), table).count() == 0


def test_longest_rule_wins_and_hosts_follow_their_neighbours(spark):
    pages = spark.createDataFrame(
        [
            (1, "https://WWW.example.com/en/1?q", None),
            (2, "https://example.com/en/1", ""),
            (3, "http://a.net/es/#x", ""),
            (4, "http://b.org/", '<a href="http://a.net/">x</a>'),
            (5, "http://c.org/", "<p>"),
            (6, None, None),
            (7, "no address", None),
        ],
        "page_id bigint, url string, html string",
    )
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_trust.judge_pages(pages).collect()}
    assert found == {
        1: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        2: ("example.com", "/en/1", "example.com/en/", "block"),
        3: ("a.net", "/es/", "net/es/", "block"),
        4: ("b.org", "/", None, "block"),
        5: ("c.org", "/", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
    }


def test_segmentations_are_distinct_drawn_by_chance_and_spell_the_text(spark):
    path = token_counts.tokenizer_file("piece_bpe_32k.model")
    vocabulary = segmentation.Vocabulary.load(path)
    texts = ["", "a", "  two  spaces\n\tand é 日 🙂", "x" * 200] + ["the at"] * 4000
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = segmentation.sample_segmentations(table, path).toPandas()
    assert all(segmentation.decode(vocabulary, r.ids) == texts[r.doc_id] for r in found[found.doc_id < 10].itertuples())
    assert not found.assign(ids=found.ids.map(tuple)).duplicated(["doc_id", "ids"]).any()
    same = found[found.doc_id >= 4]
    chances = np.exp(same.groupby(same.ids.map(tuple)).log_probability.first())
    first = same[same["sample"] == 0].ids.map(tuple).value_counts() / 4000
    for ids, share in first.items():
        assert abs(share - chances[ids]) < 5 * math.sqrt(chances[ids] / 4000)


def test_languages_from_text_declaration_and_host(spark):
    # Invented sentences stand in for labelled texts.
    english, german = "the house and the garden with this thing", "das haus und der garten mit diesem ding"
    labelled = spark.createDataFrame([(english, "en"), (german, "de")] * 20 + [(None, "en"), ("x", None)], "text string, lang string")
    languages, table = language.fit(labelled)
    rows = [(1, "the garden", False, None, "a.org"), (2, "der garten", False, None, "b.org"), (3, "", True, "de", "c.org"), (4, None, None, None, None)]
    rows += [(i, german, False, None, "d.org") for i in range(10, 30)] + [(5, "", False, None, "d.org")]
    texts = spark.createDataFrame(rows, "id bigint, text string, markup boolean, declared string, host string")
    found = {r["id"]: r["lang"] for r in language.identify(texts, languages, table).collect()}
    assert len(found) == 25 and [found[i] for i in (1, 2, 3, 5)] == ["en", "de", "de", "de"]


def test_all_segmentations_of_short_texts_come_out_once(spark):
    path = token_counts.tokenizer_file("piece_bpe_32k.model")
    vocabulary = segmentation.Vocabulary.load(path)
    table = spark.createDataFrame([(1, "the at"), (2, "é日"), (None, "the at"), (3, None)], "doc_id bigint, text string")
    found = segmentation.sample_segmentations(table, path, count=40).toPandas()
    assert not found.assign(ids=found.ids.map(tuple)).duplicated(["doc_id", "ids"]).any()
    for doc_id, text in ((1, " the at"), (2, " é日")):
        ways = [1] + [0] * len(text)
        for end in range(1, len(text) + 1):
            pieces = [text[start:end].replace(" ", segmentation.SPACE) for start in range(end)]
            ways[end] = sum(ways[start] for start, p in enumerate(pieces) if p in vocabulary.pieces or len(p) == 1)
        own = found[found.doc_id == doc_id]
        assert len(own) == min(ways[-1], 40)
        assert ways[-1] > 40 or math.isclose(np.exp(own.log_probability).sum(), 1)
    assert [len(ids) for ids in found[found.doc_id == 3].ids] == [0]


def test_second_draws_follow_their_chances_without_the_first(spark):
    path = token_counts.tokenizer_file("piece_bpe_32k.model")
    table = spark.createDataFrame([(i, "the at") for i in range(4000)], "doc_id bigint, text string")
    found = segmentation.sample_segmentations(table, path).toPandas()
    found["ids"] = found.ids.map(tuple)
    chances = np.exp(found.groupby("ids").log_probability.first())
    second = found[found["sample"] == 1].ids.value_counts() / 4000
    for ids, share in second.items():
        expected = sum(p * chances[ids] / (1 - p) for other, p in chances.items() if other != ids)
        assert abs(share - expected) < 5 * math.sqrt(expected / 4000) + 0.002
