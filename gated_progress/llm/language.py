"""Naming the language of pages and documents from all the evidence there is.

Naive Bayes on byte trigrams gives the likelihood of a text. The declared markup
language and the country suffix of the address are two further observations. The
prior is that of the host, learned from its other texts, and leans on those of its
domain, its suffix and the whole corpus as far as the host has little text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gated_progress.llm.documents import read, stored
from gated_progress.llm.url_trust import address

#: Labelled texts of each language that the trigram model is fitted on.
SAMPLE = 4000
BUCKETS = 1 << 16
#: Trigrams overlap and repeat, so a text's evidence counts as at most so many independent ones.
TRIGRAMS_COUNTED = 200
#: How often a page declares its own language, and how often a country suffix fits it.
DECLARED_RIGHT = 0.9
SUFFIX_RIGHT = 0.7
#: Texts that the wider group's prior counts for.
PRIOR_TEXTS = 5.0
#: Country suffixes and their languages.
SUFFIX_LANGUAGES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "uk": "en", "us": "en", "it": "it", "pt": "pt", "nl": "nl"}
MARKUP = re.compile(r"(?is)<!--.*?-->|<(script|style|nav)\b.*?</\1\s*>|<[^>]*>")


def trigrams(text: str) -> np.ndarray:
    """Bucket of every three bytes of the lower-cased text, with runs of blanks as one space."""
    data = np.frombuffer(" ".join(text.lower().split()).encode(), np.uint8).astype(np.uint32)
    return (data[:-2] * 7919 ^ data[1:-1] * 104729 ^ data[2:] * 1299709) % BUCKETS if len(data) > 2 else data[:0]


def _sampled(labelled: DataFrame, sample: int) -> DataFrame:
    """lang and text of up to ``sample`` different texts for every language there is.

    The texts are chosen by their hashes, which are thinned before they are sorted;
    only chosen texts are moved.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    marked = usable.select("lang", "text", F.xxhash64("text").alias("mark"))
    marks = stored(marked.select("lang", "mark").distinct())
    sizes = marks.groupBy(F.col("lang").alias("of")).agg(F.count(F.lit(1)).alias("n"))
    thinned = marks.join(F.broadcast(sizes), F.col("lang") == F.col("of")).where(F.pmod("mark", "n") < 2 * sample)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("mark"), "mark"))
    chosen = thinned.withColumn("place", place).where(F.col("place") <= sample).select("lang", "mark")
    return marked.join(F.broadcast(chosen), ["lang", "mark"]).dropDuplicates(["lang", "mark"]).select("lang", "text")


def fit(labelled: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """All languages of ``labelled`` (text and lang), and the log-likelihood of each trigram bucket for them.

    Without labelled texts there are no languages.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                counts = totals.setdefault(lang.as_py(), np.zeros(BUCKETS, np.int64))
                counts += np.bincount(trigrams(text.as_py()), minlength=BUCKETS)
        for lang, counts in totals.items():
            found = counts.nonzero()[0]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(counts[found])], ["lang", "bucket", "n"])

    counted = _sampled(labelled, sample).mapInArrow(count, "lang string, bucket bigint, n bigint")
    summed = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()  # BUCKETS rows a language at most
    languages = sorted(summed["lang"].unique().to_pylist())
    place = pc.index_in(summed["lang"], pa.array(languages, pa.string())).to_numpy()
    counts = np.full((len(languages), BUCKETS), 0.5)
    counts[place, summed["bucket"].to_numpy()] += summed["n"].to_numpy()
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32)


def _likelihoods(texts: DataFrame, languages: list[str], table: np.ndarray) -> DataFrame:
    """Adds ``text_score``, the tempered log-likelihoods by language, in place of ``text``."""
    model = texts.sparkSession.sparkContext.broadcast(table)  # BUCKETS rows of one number per language

    def of_series(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, markup in batches:
            scores = []
            for text, is_markup in zip(texts, markup):
                found = trigrams(MARKUP.sub(" ", text) if is_markup else text)
                total = np.zeros(len(languages))
                for start in range(0, len(found), 1 << 16):
                    total += model.value[found[start : start + (1 << 16)]].sum(axis=0, dtype=np.float64)
                scores.append(total * (min(len(found), TRIGRAMS_COUNTED) / max(len(found), 1)))
            yield pd.Series(scores)

    score = F.pandas_udf(of_series, "array<double>")
    kept = [c for c in texts.columns if c not in ("text", "markup")]
    return texts.select(*kept, score(F.coalesce("text", F.lit("")), "markup").alias("text_score"))


def _sum(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, columns)


def _shares(scores: list[Column]) -> list[Column]:
    """Probabilities from log scores."""
    top = F.greatest(*scores) if len(scores) > 1 else scores[0]
    weights = [F.exp(score - top) for score in scores]
    return [weight / _sum(weights) for weight in weights]


def _host_priors(judged: DataFrame, names: list[str]) -> DataFrame:
    """For each host: its summed probabilities and number of texts, and the prior of the groups above it."""
    hosts = stored(judged.groupBy("host", "domain", "suffix").agg(F.count(F.lit(1)).alias("n"), *[F.sum(p).alias(p) for p in names]))
    totals = hosts.agg(F.sum("n").alias("n"), *[F.sum(p).alias(p) for p in names]).first()
    wider = [F.lit(((totals[p] or 0.0) + 1) / ((totals["n"] or 0) + len(names))) for p in names]
    for level in ("suffix", "domain"):
        group = hosts.groupBy(F.col(level).alias("of")).agg(F.sum("n").alias("group_n"), *[F.sum(p).alias(f"group_{p}") for p in names])
        smoothed = [(F.col(f"group_{p}") + PRIOR_TEXTS * w) / (F.col("group_n") + PRIOR_TEXTS) for p, w in zip(names, wider)]
        joined = hosts.join(group, F.col(level) == F.col("of"))
        hosts = joined.select(*[c for c in hosts.columns if not c.startswith("wider_")], *[s.alias(f"wider_{p}") for s, p in zip(smoothed, names)])
        wider = [F.col(f"wider_{p}") for p in names]
    renamed = [F.col(p).alias(f"host_{p}") for p in names]
    return hosts.select(F.col("host").alias("at"), F.col("n").alias("host_n"), *renamed, *[f"wider_{p}" for p in names])


def identify(texts: DataFrame, languages: list[str], table: np.ndarray) -> DataFrame:
    """``lang`` and ``probability`` for every row of ``texts``, besides its other columns.

    ``texts`` has text, markup (boolean: the text is HTML), declared (a language
    code or null) and host. Missing evidence says nothing: a row without text,
    declaration and host gets the commonest language of the corpus. A text has no
    part in its own host's prior. Columns of ``texts`` named lang or probability give
    way to the results. Without ``languages`` both results are null.
    """
    own = [c for c in texts.columns if c not in ("text", "markup", "declared", "host", "lang", "probability")]
    if not languages:
        return texts.select(*own, F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"))
    host = F.coalesce("host", F.lit(""))
    domain = F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1)
    located = texts.select(
        F.struct(*own).alias("row"), "text", F.coalesce("markup", F.lit(False)).alias("markup"),
        F.lower(F.substring("declared", 1, 2)).alias("declared"), host.alias("host"),
        F.when(domain != "", domain).otherwise(host).alias("domain"), F.regexp_extract(host, r"\.([^.]+)$", 1).alias("suffix"),
    )
    scored = _likelihoods(located, languages, table)
    names = [f"p{i}" for i in range(len(languages))]

    def observed(value: Column, language: str, right: float) -> Column:
        """Log-likelihood of an observation that names the right language with chance ``right``."""
        told = F.when(value == language, np.log(right)).otherwise(np.log((1 - right) / max(len(languages) - 1, 1)))
        return F.when(value.isin(*languages), told).otherwise(0.0)

    national = F.coalesce(*[F.when(F.col("suffix") == s, lang) for s, lang in SUFFIX_LANGUAGES.items()])
    evidence = [
        F.col("text_score")[i] + observed(F.col("declared"), lang, DECLARED_RIGHT) + observed(national, lang, SUFFIX_RIGHT)
        for i, lang in enumerate(languages)
    ]
    raw = scored.select("row", "host", "domain", "suffix", *[e.alias(f"e{i}") for i, e in enumerate(evidence)])
    alone = _shares([F.col(f"e{i}") for i in range(len(languages))])
    judged = stored(raw.select("*", *[p.alias(name) for p, name in zip(alone, names)]))

    joined = judged.join(_host_priors(judged, names), F.col("host") == F.col("at"))
    others = F.col("host_n") - 1 + PRIOR_TEXTS
    priors = [F.greatest(F.col(f"host_{p}") - F.col(p) + PRIOR_TEXTS * F.col(f"wider_{p}"), F.lit(1e-9)) / others for p in names]
    fused = joined.select("row", *[p.alias(name) for p, name in zip(_shares([F.col(f"e{i}") + F.log(p) for i, p in enumerate(priors)]), names)])
    best = F.array_max(F.array(*[F.struct(F.col(p).alias("probability"), F.lit(lang).alias("lang")) for p, lang in zip(names, languages)]))
    return fused.select("row.*", best["lang"].alias("lang"), best["probability"].alias("probability"))


def identified_languages(spark: SparkSession, location: str) -> DataFrame:
    """Language of every document (doc_id) and every crawled page (page_id).

    Documents come with their source in place of a host; their given languages
    are what the trigram model learns from, on a sample.
    """
    documents, pages = read(spark, location, "documents"), read(spark, location, "pages")
    none = F.lit(None)
    texts = documents.select(
        "doc_id", none.cast("bigint").alias("page_id"), "text", F.lit(False).alias("markup"), none.cast("string").alias("declared"),
        F.col("source").alias("host"),
    )
    declared = F.regexp_extract("html", r"""(?i)<html[^>]*\blang\s*=\s*["']?([a-z]{2})""", 1)
    crawled = pages.select(
        none.cast("bigint").alias("doc_id"), "page_id", F.col("html").alias("text"), F.lit(True).alias("markup"), declared.alias("declared"),
        F.lower(address(F.col("url"), 1)).alias("host"),
    )
    return identify(texts.unionByName(crawled), *fit(documents))
