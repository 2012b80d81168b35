"""Host scores against a plain walk over the links, on made-up pages."""

from collections import Counter, defaultdict

import pytest

from gated_progress.llm import url_trust

PAGES = "page_id bigint, url string, html string, verdict string, host string"


def links(*hosts):
    return " ".join(f'<a href="http://{host}/">x</a>' for host in hosts)


def pages_of(spark, rows):
    """Pages from (url, html), with two columns that clash with those of the result."""
    return spark.createDataFrame([(n, url, html, "old", "old") for n, (url, html) in enumerate(rows)], PAGES)


def model(rows):
    """(trust, distrust) of every host without family; rows of (host, verdict or None, linked hosts)."""
    pages, out = defaultdict(list), defaultdict(Counter)
    for host, verdict, linked in rows:
        pages[host].append(verdict)
        out[host].update(h for h in linked if h != host)
    hosts = {*pages, *(h for linked in out.values() for h in linked)}
    good, bad = ({h: 0.4 * pages[h].count(v) / max(len(pages[h]), 1) for h in hosts} for v in ("allow", "block"))
    trust, distrust = dict(good), dict(bad)
    for _ in range(60):
        size = {h: sum(out[h].values()) for h in hosts}
        trust, distrust = (
            {h: good[h] + 0.6 * sum(trust[o] * out[o][h] / size[o] for o in hosts if out[o][h]) for h in hosts},
            {h: bad[h] + 0.6 * sum(distrust[t] * n / size[h] for t, n in out[h].items()) for h in hosts},
        )
    return {h: (good[h] + (trust[h] - good[h]) / max(size[h], 1), distrust[h]) for h in hosts}


def test_scores_equal_the_plain_walk(spark):
    graph = [
        ("good.com", "allow", ["a.org", "b.org", "good.com"]), ("a.org", None, ["b.org", "bad.net", "bad.net"]), ("b.org", None, ["a.org", "c.org"]),
        ("c.org", None, ["bad.net", "a.org"]), ("bad.net", "block", ["good.com"]), ("bad.net", None, []),
    ]
    paths = {"allow": "/", "block": "/es/", None: "/"}
    pages = pages_of(spark, [(f"http://{host}{paths[verdict]}", links(*linked)) for host, verdict, linked in graph])
    expected = model(graph)
    for row in url_trust.judge_pages(pages).collect():
        assert (row["trust"], row["distrust"]) == pytest.approx(expected[row["host"]], abs=5e-3)


def test_one_trusted_link_does_not_acquit_a_link_farm(spark):
    rows = [("http://bad.net/es/", ""), ("http://farm.org/", links(*["bad.net"] * 20)), ("http://good.com/", links("farm.org", "x.org", "y.org", "z.org"))]
    found = {row["host"]: row["verdict"] for row in url_trust.judge_pages(pages_of(spark, rows)).collect()}
    assert found == {"bad.net": "block", "farm.org": "block", "good.com": "allow"}


def test_no_pages_give_no_verdicts(spark):
    assert url_trust.judge_pages(pages_of(spark, [])).collect() == []
