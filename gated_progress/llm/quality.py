"""Line-first cleaning: failing lines go, and documents that lose too much text go with them.

Everything here is a column expression, evaluated inside the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gated_progress.llm.documents import read, replace_text

#: What separates words: space and the ASCII controls 9 to 13.
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: A document must keep at least this share of the characters in its words.
LEAST_KEPT_PERCENT = 50
#: A menu has at most this many words for each separator.
MOST_WORDS_PER_SEPARATOR = 4
#: Share of a line's characters from which phrases of page furniture make it boilerplate.
LEAST_BOILERPLATE_PERCENT = 25
#: Quotations in guillemets, which are no separators then.
QUOTED = "«[^«»|›•]*»|»[^«»|›•]*«|‹[^‹›|»•]*›|›[^‹›|»•]*‹"
#: Phrases of page furniture, in lower case.
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "cookie policy",
    "privacy policy",
    "terms of use",
    "terms of service",
    "enable javascript",
    "lorem ipsum",
    "click here",
    "sign up for our newsletter",
    "skip to content",
)


def _words(text: Column) -> Column:
    spaced = F.translate(text, BLANKS[1:], " " * len(BLANKS[1:]))
    return F.filter(F.split(spaced, " "), lambda word: word != "")


def _solid(text: Column) -> Column:
    """``text`` without blanks."""
    return F.translate(text, BLANKS, "")


def failing_line(line: Column) -> Column:
    """True for a line that is navigation, boilerplate or broken punctuation; never for a blank line.

    - navigation: two or more separators (``|``, ``»``, ``›`` or ``•``) with few words around them;
    - boilerplate: phrases of page furniture make up much of the line;
    - punctuation: over a tenth of the characters are doubled marks such as ``!!`` or ``??``,
      or over a fifth are symbols of markup and code.
    """
    size = F.length(_solid(line))
    doubled = F.length(line) - F.length(F.regexp_replace(line, r"[!?*#=_~]{2,}", ""))
    symbols = F.length(line) - F.length(F.translate(line, SYMBOLS + "{}\\^~", ""))
    separated = F.regexp_like(line, F.lit(r"[|»›•][^|»›•]*\p{L}[^|»›•]*[|»›•]"))  # the rest is only worked out for such lines
    separators = F.regexp_count(F.regexp_replace(line, QUOTED, ""), F.lit("[|»›•]"))
    words = F.regexp_count(line, F.lit(r"[^\s|«»‹›•]+"))
    navigation = separated & (separators >= 2) & (words <= MOST_WORDS_PER_SEPARATOR * separators)
    phrases = "(?i)" + "|".join(BOILERPLATE)
    furniture = F.length(line) - F.length(F.regexp_replace(line, phrases, ""))
    boilerplate = F.regexp_like(line, F.lit(phrases)) & (100 * furniture >= LEAST_BOILERPLATE_PERCENT * size)
    return (size > 0) & ((10 * doubled > size) | (5 * symbols > size) | navigation | boilerplate)


def _next_to_equal(windows: Column) -> Column:
    """Those of the sorted (hash, at) pairs whose hash occurs more than once."""

    def same(other: Column, window: Column) -> Column:
        return F.coalesce(other["hash"] == window["hash"], F.lit(False))

    return F.filter(windows, lambda w, i: same(F.get(windows, i - 1), w) | same(F.get(windows, i + 1), w))


def _with_repeated_words(counted: DataFrame) -> DataFrame:
    """Adds n_repeat_words: words inside windows of eight that occur twice or more in the text.

    Window hashes are built by doubling (two, four, eight words). Only texts with
    an equal pair of windows sort them to find where they are. Each array is a
    column of its own, so that it is made once and not per element.
    """

    def joined(name: str, apart: int) -> Column:
        return F.transform(name, lambda h, i: F.xxhash64(h, F.get(F.col(name), i + apart)))

    n_windows = F.greatest(F.col("n_words") - (WINDOW - 1), F.lit(0))
    hashed = (
        counted.withColumn("one", F.transform("words", lambda word: F.xxhash64(word)))
        .withColumn("two", joined("one", 1))
        .withColumn("four", joined("two", 2))
        .withColumn("eight", F.slice(joined("four", 4), F.lit(1), n_windows))
    )
    pairs = F.sort_array(F.transform("eight", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    new = F.transform("starts", lambda at, i: F.least(F.coalesce(F.get("starts", i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
    return (
        hashed.withColumn("windows", F.when(F.size(F.array_distinct("eight")) < F.size("eight"), pairs))
        .withColumn("starts", F.sort_array(F.transform(_next_to_equal(F.col("windows")), lambda w: w["at"])))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(new, F.lit(0), lambda total, n: total + n), F.lit(0)))
    )


def judge(docs: DataFrame) -> DataFrame:
    """One row per document row: ``document`` (its columns), ``clean_text``, the measures and the verdict.

    Measures: n_words, word_chars, n_symbols, n_dup_lines (lines with a word that
    equal an earlier one) and n_repeat_words. ``base_failed`` is true under 20
    words or if over 30 % of them are in repeated windows. ``kept`` needs that to
    be false and half the text to survive the line rules. Null texts count as
    empty and so fail.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    packed = docs.select(F.struct(*docs.columns).alias("document"), text.alias("text"))
    split = packed.select("document", "text", F.split("text", "\n").alias("lines"), _words(F.col("text")).alias("words"))
    counted = split.withColumns({"n_words": F.size("words"), "full_lines": F.filter("lines", lambda x: _solid(x) != "")})
    passed = F.filter("lines", lambda line: ~failing_line(line))
    measured = _with_repeated_words(counted).select(
        "document",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.length(_solid(F.col("text"))).cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("bigint").alias("n_dup_lines"),
        F.col("n_repeat_words").cast("bigint").alias("n_repeat_words"),
        F.array_join(passed, "\n").alias("clean_text"),
    )
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    enough = 100 * F.length(_solid(F.col("clean_text"))) >= LEAST_KEPT_PERCENT * F.col("word_chars")
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & enough)


def keep_clean(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their failing lines.

    The row number keeps Catalyst from pushing the filter below the columns it
    needs, which would work them out once more for every use.
    """
    judged = judge(docs).withColumn("row", F.monotonically_increasing_id())
    return replace_text(judged.where(F.col("kept") & (F.col("row") >= 0)), "document", docs.columns, F.col("clean_text"))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Measures and verdict for every document."""
    judged = judge(read(spark, location, "documents").select("doc_id", "text"))
    return judged.select(
        F.col("document.doc_id").alias("doc_id"),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
    )
