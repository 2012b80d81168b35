"""How the vocabulary of each source differs from that of its language and of the other sources.

Every source of a language has a smoothed share for each of the language's terms, as a
whole number of billionths. The difference of two shares depends only on how often the
term occurs here and there, and most terms are rare. So terms are counted by cells of
equal counts, each difference is worked out once per cell, and cells are ranked by how
many terms they hold; only the terms of the winning cells are looked up again.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gated_progress.llm.documents import read, stored

#: What separates terms: ASCII but for letters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
FEWEST_DOCUMENTS = 10
TOP_TERMS = 10
WHOLE = 1_000_000_000
GROUP = ["lang", "source"]


def share(count: Column | str, total: Column | str, terms: Column | str) -> Column:
    """1 + the smoothed share of ``count`` in billionths, rounded down; exact for any bigints."""
    count, total, terms = (F.col(c) if isinstance(c, str) else c for c in (count, total, terms))
    scaled = F.lit(WHOLE).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)")
    return F.call_function("div", scaled, F.greatest(total + 2 * terms, F.lit(1)).cast("decimal(20,0)")) + 1


def difference(p: Column, q: Column) -> Column:
    """(p - q)² / (p + q), rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and documents (that have the term)."""
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    terms = docs.select(*GROUP, F.filter(F.split(lowered, SEPARATORS), lambda term: term != "").alias("terms"))
    # Each document gives all its terms, and the distinct ones once more to count documents.
    lists = terms.select(*GROUP, F.posexplode(F.array("terms", F.array_distinct("terms"))).alias("distinct", "terms"))
    single = lists.select(*GROUP, "distinct", F.explode("terms").alias("term"))
    return single.groupBy(*GROUP, "term").agg(F.sum(1 - F.col("distinct")).alias("n"), F.sum("distinct").alias("documents"))


def _kept_counts(docs: DataFrame, fewest_documents: int) -> tuple[DataFrame, DataFrame]:
    """Counts of the kept terms (lang, source, term, n, lang_n), and every group with its sizes.

    Sizes: terms (kept in the language), lang_total and total (their occurrences in
    the language and in the group).
    """
    counts = stored(_term_counts(docs))
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
    kept = stored(kept.where(F.col("documents") >= fewest_documents).drop("documents"))
    in_groups = stored(counts.drop("documents").join(kept, ["lang", "term"]))
    languages = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = in_groups.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    groups = docs.select(*GROUP).distinct().join(languages, "lang", "left").join(totals, GROUP, "left")
    return in_groups, stored(groups.na.fill(0, ["terms", "lang_total", "total"]))


def typical_terms(in_groups: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """lang, source, item, value, rank: the ``top`` terms most over-represented in a group against its language."""
    cell = [*GROUP, "n", "lang_n"]
    cells = in_groups.groupBy(*cell).agg(F.count(F.lit(1)).alias("held")).join(groups, GROUP)
    p, q = share("n", "total", "terms"), share("lang_n", "lang_total", "terms")
    valued = cells.select(*cell, "held", p.alias("p"), q.alias("q")).where(F.col("p") > F.col("q"))
    valued = stored(valued.select(*cell, "held", difference(F.col("p"), F.col("q")).alias("value")))
    # Each value is held by at least one term, so the top values hold the top terms.
    by_value = Window.partitionBy(*GROUP).orderBy(F.desc("value"))
    values = valued.groupBy(*GROUP, "value").agg(F.sum("held").alias("held"))
    values = values.withColumn("place", F.row_number().over(by_value)).where(F.col("place") <= top)
    before = F.sum("held").over(by_value) - F.col("held")
    winning = values.withColumn("before", before).where(F.col("before") < top).select(*GROUP, "value")
    terms = in_groups.join(valued.join(winning, [*GROUP, "value"]).drop("held"), cell)
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "term")
    ranked = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(*GROUP, F.col("term").alias("item"), "value", "rank")


def source_pairs(in_groups: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item, value, rank: every other source of the language by its difference over all kept terms.

    With d(a, b) for the difference at counts a and b, a pair's sum over all terms is
    d(0, 0) for each term; d(a, 0) - d(0, 0) more for each term of the one source and
    d(0, b) - d(0, 0) more for each of the other; and d(a, b) - d(a, 0) - d(0, b) + d(0, 0)
    more where both have the term. So only terms that both have are paired up, each
    pair of sources once, and they are counted by cells before they leave their task.
    """
    one = groups.select("lang", "terms", F.col("source").alias("one"), F.col("total").alias("one_total"))
    other = groups.select("lang", F.col("source").alias("other"), F.col("total").alias("other_total"))
    pairs = one.join(other, "lang").where(F.col("one") < F.col("other"))

    def d(a: Column, b: Column) -> Column:
        return difference(share(a, F.col("one_total"), F.col("terms")), share(b, F.col("other_total"), F.col("terms")))

    none, a, b = F.lit(0), F.col("a"), F.col("b")
    pair = ["lang", "one", "other"]
    base = pairs.select(*pair, (F.col("terms") * d(none, none)).alias("value"))

    cells = in_groups.groupBy(*GROUP, "n").agg(F.count(F.lit(1)).alias("held"))
    of_one = pairs.join(cells.select("lang", F.col("source").alias("one"), F.col("n").alias("a"), "held"), ["lang", "one"])
    of_other = pairs.join(cells.select("lang", F.col("source").alias("other"), F.col("n").alias("b"), "held"), ["lang", "other"])
    single = of_one.select(*pair, (F.col("held") * (d(a, none) - d(none, none))).alias("value")).unionByName(
        of_other.select(*pair, (F.col("held") * (d(none, b) - d(none, none))).alias("value"))
    )

    having = in_groups.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("sources"))
    first = having.select("lang", "sources", F.explode("sources").alias("one"))
    both = first.select("lang", "one", F.explode("sources").alias("other")).where(F.col("one.source") < F.col("other.source"))
    shared = both.groupBy("lang", F.col("one.source").alias("one"), F.col("other.source").alias("other"), F.col("one.n").alias("a"), F.col("other.n").alias("b"))
    shared = shared.agg(F.count(F.lit(1)).alias("held")).join(pairs, pair)
    shared = shared.select(*pair, (F.col("held") * (d(a, b) - d(a, none) - d(none, b) + d(none, none))).alias("value"))

    sums = stored(base.unionByName(single).unionByName(shared).groupBy(*pair).agg(F.sum("value").alias("value")))
    mirrored = sums.select("lang", F.col("one").alias("source"), F.col("other").alias("item"), "value").unionByName(
        sums.select("lang", F.col("other").alias("source"), F.col("one").alias("item"), "value")
    )
    return mirrored.withColumn("rank", F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")))


def divergence(docs: DataFrame, fewest_documents: int = FEWEST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value, rank for the groups of documents with equal lang and source.

    Part ``term`` holds the ``top`` terms that the group uses more than its language
    does, part ``pair`` all other sources of the language; both begin with the largest
    value, ties in the byte order of their items. Null texts, languages and sources count as empty
    ones. Only terms in ``fewest_documents`` documents of a language count; without
    any, pairs have value 0. Repeated rows count as documents of their own, and an
    empty table gives an empty result.
    """
    plain = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*GROUP, "text")])
    in_groups, groups = _kept_counts(plain, fewest_documents)
    terms = typical_terms(in_groups, groups, top).withColumn("part", F.lit("term"))
    both = terms.unionByName(source_pairs(in_groups, groups).withColumn("part", F.lit("pair")))
    return both.select(*GROUP, "part", "item", F.col("value").cast("bigint").alias("value"), F.col("rank").cast("int").alias("rank"))


def document_sources(spark: SparkSession, location: str) -> DataFrame:
    """Divergence of all sources of the documents."""
    return divergence(read(spark, location, "documents"))
