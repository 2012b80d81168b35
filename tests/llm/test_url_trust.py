"""Distrust reaches everyone who links to blocked hosts, on made-up pages."""

from gated_progress.llm import url_trust


def test_all_who_link_only_to_a_blocked_host_are_blocked(spark):
    link, other = '<a href="http://bad.net/">x</a>', '<a href="http://fine.org/">x</a>'
    rows = [(0, "http://bad.net/es/", "")]
    rows += [(i, f"http://www.farm{i}.org/", link) for i in range(1, 41)]
    rows += [(i, f"http://reader{i}.org/", link + other * 3) for i in range(41, 51)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r["page_id"]: r["verdict"] for r in url_trust.judge_pages(pages).collect()}
    assert found == {i: "block" if i < 41 else "allow" for i in range(51)}
