"""Allowing and blocking pages by address rules and, where none fits, by the company their host keeps."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gated_progress.llm.documents import read, stored

#: Share of a host's score that comes from its neighbours.
DAMPING = 0.6
#: Scores are passed on until none changes by more.
TOLERANCE = 1e-3
#: A host is blocked if its distrust exceeds its trust by what a host gets of which half the pages are blocked.
THRESHOLD = (1 - DAMPING) / 2


@dataclass(frozen=True)
class Rule:
    """Holds for ``host`` and its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def address(url: Column, part: int) -> Column:
    """Host (1) or path (2) of a URL; empty if it is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit(""))


def _lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def with_rules(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """page_id, host, path, and the rule and verdict of the longest rule that fits (null if none does)."""
    located = pages.select(F.col("page_id"), _lower(address(F.col("url"), 1)).alias("host"), address(F.col("url"), 2).alias("path"))
    fitting = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.endswith("host", F.lit(f".{rule.host}"))) & F.startswith("path", F.lit(rule.path))
        fitting = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(fitting)
    return located.withColumn("fitting", fitting).select("page_id", "host", "path", "fitting.rule", "fitting.verdict")


def host_edges(pages: DataFrame) -> DataFrame:
    """source, target, family, weight, share, links: links between hosts.

    Pages link by absolute addresses in ``href``. A host and its parent domain
    also link to each other, as they have one owner (``family``). The weights of
    a source add up to 1, and so do the shares of its links and those of its family.
    ``links`` is how many links the source has, its family left out.
    """
    host = _lower(address(F.col("url"), 1)).alias("source")
    links = F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""), F.lit(1))
    linked = pages.select(host, F.explode(links).alias("target")).select("source", _lower(F.col("target")).alias("target"))
    parent = F.regexp_extract("source", r"^[^.]+\.(.+\..+)$", 1)
    hosts = pages.select(host).unionByName(linked.select(F.col("target").alias("source"))).distinct()
    upward = hosts.select("source", parent.alias("target")).where("target != ''")
    family = upward.unionByName(upward.select(F.col("target").alias("source"), F.col("source").alias("target")))
    both = linked.withColumn("family", F.lit(False)).unionByName(family.withColumn("family", F.lit(True)))
    counted = stored(both.where("source != '' AND source != target").groupBy("source", "target", "family").count())
    related = F.sum(F.when(F.col("family"), F.col("count")).otherwise(0)).alias("related")
    totals = counted.groupBy(F.col("source").alias("of")).agg(F.sum("count").alias("total"), related)
    links = F.col("total") - F.col("related")
    kind = F.when(F.col("family"), F.col("related")).otherwise(links)
    return counted.join(totals, F.col("source") == F.col("of")).select(
        "source", "target", "family", (F.col("count") / F.col("total")).alias("weight"), (F.col("count") / kind).alias("share"), links.alias("links")
    )


def host_scores(judged: DataFrame, edges: DataFrame) -> DataFrame:
    """host, trust, distrust by personalised PageRank over the host graph.

    Seeds are the shares of a host's pages that rules allow and block. Trust
    follows the links; distrust runs against them, to those who link to bad hosts.
    A host gets the average distrust of what it links to, or that of its family if
    it is higher, so it matters where its own links lead and not who else links there.

    Trust that others pass on adds up over their links, while distrust is per own
    link. To be on one scale, the trust received is divided by the number of the host's own
    links in the end: one link from a trusted host makes up for one bad link, not for twenty.
    """

    def share(verdict: str) -> Column:
        return F.avg(F.coalesce(F.col("verdict") == verdict, F.lit(False)).cast("double"))

    seeds = judged.groupBy("host").agg(share("allow").alias("good"), share("block").alias("bad"))
    edges = stored(edges)
    columns = ["trust", "distrust", "linked", "related", "old_trust", "old_distrust"]

    def rows(df: DataFrame, host: str, **given: Column) -> DataFrame:
        return df.select(F.col(host).alias("host"), *[given.get(c, F.lit(0.0)).alias(c) for c in columns])

    own = stored(rows(seeds, "host", trust=(1 - DAMPING) * F.col("good"), distrust=(1 - DAMPING) * F.col("bad")))
    scores = own.select("host", "trust", "distrust")
    while True:
        forth = scores.join(edges, F.col("host") == F.col("source")).drop("host")
        back = scores.join(edges, F.col("host") == F.col("target")).drop("host")
        passed = DAMPING * F.col("distrust") * F.col("share")
        steps = [
            rows(forth, "target", trust=DAMPING * F.col("trust") * F.col("weight")),
            rows(back, "source", linked=F.when(F.col("family"), 0.0).otherwise(passed), related=F.when(F.col("family"), passed).otherwise(0.0)),
            rows(scores, "host", old_trust=F.col("trust"), old_distrust=F.col("distrust")),
        ]
        sums = reduce(DataFrame.unionByName, steps, own).groupBy("host").agg(*[F.sum(c).alias(c) for c in columns])
        moved = stored(sums.withColumn("distrust", F.col("distrust") + F.greatest("linked", "related")))
        change = F.greatest(F.abs(F.col("trust") - F.col("old_trust")), F.abs(F.col("distrust") - F.col("old_distrust")))
        scores = moved.select("host", "trust", "distrust")
        if (moved.agg(F.max(change)).first()[0] or 0.0) <= TOLERANCE:
            break
    own_trust = own.select(F.col("host").alias("at"), F.col("trust").alias("own_trust"))
    links = edges.groupBy(F.col("source").alias("from")).agg(F.max("links").alias("links"))
    joined = scores.join(own_trust, F.col("host") == F.col("at"), "left").join(links, F.col("host") == F.col("from"), "left")
    seeded = F.coalesce("own_trust", F.lit(0.0))
    received = (F.col("trust") - seeded) / F.greatest(F.coalesce("links", F.lit(1)), F.lit(1))
    return joined.select("host", (seeded + received).alias("trust"), "distrust")


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict, trust, distrust for every page row.

    Where no rule fits, the page is blocked if its host's distrust exceeds its
    trust by more than the threshold, and allowed otherwise. Pages without a host
    share the empty host, which has no links. An empty table gives an empty result.
    """
    judged = with_rules(pages, rules)
    scores = host_scores(judged, host_edges(pages)).withColumnRenamed("host", "of")
    blocked = F.col("distrust") - F.col("trust") > THRESHOLD
    verdict = F.coalesce("verdict", F.when(blocked, "block").otherwise("allow"))
    return judged.join(scores, F.col("host") == F.col("of"), "left").select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )


def page_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Verdict for every crawled page."""
    return judge_pages(read(spark, location, "pages"))
