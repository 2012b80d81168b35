"""Deleting passages of whole lines that occurred before, in this or another document.

The corpus is read as sequences of line ids. A suffix array sorts all positions
by the lines that follow. It is built by prefix doubling: ranks by the first
``n`` lines, paired with the ranks ``n`` lines on, give ranks by the first ``2n``.
Positions of equal rank form an interval of the array with a common prefix of
``n`` lines: a repeated run. Positions whose run occurs once drop out at each step.

A run counts from ``min_words`` words on. Longer repeats are covered by the
shortest runs of that size that start at each of their lines and, for the lines
near their end, by the shortest ones that end at each line. Such a run has at most
as many lines as words, so the number of doublings is bounded however long the
repeats are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gated_progress.llm.documents import read, replace_text, stored

MIN_WORDS = 50
PLACE = ["doc", "version"]
#: A group is hot if it has over one in this many of all rows; so there are always fewer hot groups than this.
HOT = 1000
#: Tasks that the rows of a hot group are spread over.
SALTS = 64


def _keyed(docs: DataFrame) -> DataFrame:
    """doc (id; -1 if null) and version (hash of the text) tell documents apart; equal rows are one document."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    doc = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1).cast("bigint"))
    return docs.select(F.struct(*docs.columns).alias("document"), doc.alias("doc"), F.xxhash64(text).alias("version"))


def _text() -> Column:
    """The text inside ``document``, which is not carried a second time."""
    return F.coalesce(F.col("document.text").cast("string"), F.lit(""))


def line_runs(text: str, min_words: int) -> tuple[list[int], list[int | None], list[int | None]]:
    """For each line with words: its id, and the fewest and most lines of the runs to look for from it on.

    The fewest are those that reach ``min_words`` (None: the text ends first). Up
    to the most, the run would be too short without its first line.
    """
    lines = [line.strip() for line in text.split("\n")]
    lines = [line for line in lines if line]
    sizes = [len(line.split()) for line in lines]
    needs: list[int | None] = []
    end = total = 0
    for start, size in enumerate(sizes):
        while total < min_words and end < len(sizes):
            total += sizes[end]
            end += 1
        needs.append(end - start if total >= min_words else None)
        total -= size
    after = [need or len(sizes) - start for start, need in enumerate([*needs[1:], None])]
    mosts = [need and max(need, most) for need, most in zip(needs, after)]
    return [xxh64_intdigest(line.encode()) - 2**63 for line in lines], needs, mosts


def _lines(keyed: DataFrame, min_words: int) -> DataFrame:
    """doc, version, at (number among the lines with words), line (id), need and most (see line_runs)."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, version, text in zip(*(column.to_pylist() for column in batch.columns)):
                ids, needs, mosts = line_runs(text, min_words)
                columns = [[doc] * len(ids), [version] * len(ids), range(len(ids)), ids]
                arrays = [pa.array(c, pa.int64()) for c in columns] + [pa.array(c, pa.int32()) for c in (needs, mosts)]
                if ids:
                    yield pa.RecordBatch.from_arrays(arrays, ["doc", "version", "at", "line", "need", "most"])

    source = keyed.select("doc", "version", _text().alias("text"))
    return stored(source.mapInArrow(of_batches, "doc bigint, version bigint, at bigint, line bigint, need int, most int"))


def _with_group(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Joins positions to their group. ``groups`` has ``keys`` (with _ appended) and ``n``, its number of rows.

    A hot group, such as a passage that a third of the corpus holds, is copied to
    several tasks, among which its rows are dealt out.
    """
    hot = F.col("n") * HOT > (groups.agg(F.sum("n")).first()[0] or 0)
    marks = groups.where(hot).select(*[F.col(f"{k}_").alias(f"{k}_hot") for k in keys], F.lit(True).alias("hot"))
    marked = rows.join(F.broadcast(marks), [F.col(k) == F.col(f"{k}_hot") for k in keys], "left")
    salt = F.when(F.col("hot"), F.pmod(F.xxhash64(*PLACE, "at"), F.lit(SALTS))).otherwise(0).cast("int")
    salts = F.when(hot, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    same = [F.col(k) == F.col(f"{k}_") for k in [*keys, "salt"]]
    return marked.withColumn("salt", salt).join(groups.withColumn("salt_", F.explode(salts)), same)


def _ranked(positions: DataFrame, keys: list[str]) -> DataFrame:
    """Positions whose ``keys`` occur more than once, with the rank of their keys in sorted order."""
    names = [F.col(k).alias(f"{k}_") for k in keys]
    repeated = positions.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ranks = stored(repeated.orderBy(*[f"{k}_" for k in keys]).withColumn("next_rank", F.monotonically_increasing_id()))
    return stored(_with_group(positions, ranks, keys).select(*PLACE, "at", "need", "most", F.col("next_rank").alias("rank")))


def _copies(ranked: DataFrame, lines: int) -> DataFrame:
    """Runs of ``lines`` to twice as many lines that occurred before: doc, version, at, need.

    A run is named by the ranks of its first and its last ``lines`` lines, which overlap.
    """
    sizes = F.sequence(F.greatest("need", F.lit(lines)), F.least("most", F.lit(2 * lines - 1)))
    due = ranked.where((F.col("most") >= lines) & (F.col("need") < 2 * lines)).select(*PLACE, "at", "rank", F.explode(sizes).alias("need"))
    last = ranked.select(*[F.col(c).alias(f"{c}_") for c in (*PLACE, "at")], F.col("rank").alias("last"))
    ends = (F.col("doc") == F.col("doc_")) & (F.col("version") == F.col("version_")) & (F.col("at") + F.col("need") - lines == F.col("at_"))
    runs = due.join(last, ends).select(*PLACE, "at", "need", "rank", "last")
    place = F.struct(*PLACE, "at")
    keys = ["need", "rank", "last"]
    names = [F.col(k).alias(f"{k}_") for k in keys]
    firsts = stored(runs.groupBy(*names).agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    return _with_group(runs, firsts, keys).where(place > F.col("first")).select(*PLACE, "at", "need")


def repeated_runs(keyed: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """doc, version, at, need: every run of at least ``min_words`` words that starts earlier elsewhere too."""
    ranked = _ranked(_lines(keyed, min_words), ["line"]).distinct()
    found, lines = _copies(ranked, 1), 1
    while (ranked.agg(F.max("most")).first()[0] or 0) >= 2 * lines:
        ahead = Window.partitionBy(*PLACE).orderBy("at").rangeBetween(lines, lines)
        paired = ranked.withColumn("following", F.max("rank").over(ahead)).where(F.col("following").isNotNull())
        ranked, lines = _ranked(paired, ["rank", "following"]), 2 * lines
        found = found.unionByName(_copies(ranked, lines))
    return found


def without_lines(text: str, runs: list[tuple[int, int]]) -> str:
    """``text`` less the runs (first line, number of lines), which count only lines with words."""
    gone = {line for at, need in runs for line in range(at, at + need)}
    kept, number = [], 0
    for line in text.split("\n"):
        if not line.strip():
            kept.append(line)
            continue
        if number not in gone:
            kept.append(line)
        number += 1
    return "\n".join(kept) if len(gone) < number else ""


def deduplicate(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document row: ``document`` (its columns), ``clean_text`` and ``n_removed`` lines.

    Lines equal but for surrounding blanks are the same. Of every repeated run the
    first copy stays, in the order of doc_id and line, so each distinct line
    survives somewhere. Equal rows are one document and lose the same lines. A
    null text stays null, and a text of nothing but repeats becomes empty.
    """
    keyed = _keyed(docs)
    runs = repeated_runs(keyed, min_words).groupBy(*PLACE).agg(F.collect_list(F.struct("at", "need")).alias("runs"))
    runs = runs.select(F.col("doc").alias("doc_"), F.col("version").alias("version_"), "runs")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([without_lines(t, [(r["at"], r["need"]) for r in rs]) for t, rs in zip(texts, runs)], dtype=object)

    cut = cut.asNondeterministic()  # a later filter on its result then doesn't call it twice
    joined = keyed.join(runs, (F.col("doc") == F.col("doc_")) & (F.col("version") == F.col("version_")), "left")
    changed = joined.where(F.col("runs").isNotNull()).select("document", cut(_text(), "runs").alias("clean_text"))
    same = joined.where(F.col("runs").isNull()).select("document", F.col("document.text").cast("string").alias("clean_text"))
    both = changed.unionByName(same)
    left = F.when(F.coalesce("clean_text", F.lit("")) == "", 0).otherwise(F.size(F.split("clean_text", "\n")))
    removed = F.when(_text() == "", 0).otherwise(F.size(F.split(_text(), "\n")) - left)
    return both.select("document", "clean_text", removed.alias("n_removed"))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without repeated passages; those that consisted of nothing else go."""
    cleaned = deduplicate(docs, min_words)
    left = cleaned.where((F.col("n_removed") == 0) | (F.trim("clean_text") != ""))
    return replace_text(left, "document", docs.columns, F.col("clean_text"))


def deduplicated_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document's text without repeated passages, and how many lines it lost."""
    cleaned = deduplicate(read(spark, location, "documents").select("doc_id", "text"))
    return cleaned.select("document.doc_id", "n_removed", F.col("clean_text").alias("text"))
