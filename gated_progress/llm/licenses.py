"""Licence notices in documents, by an exact set-similarity join of text blocks with notices.

A notice is found in a block of text that holds most of its distinct words. To find all
such blocks without comparing every pair, the words of notices are put in one global
order, the rarest in the corpus first. If a block holds enough of a notice, then

- it has enough words of notices at all (length filter),
- the first few words of both, in that order, have one in common (prefix filter),
- enough words follow the first common one in both (positional filter).

Only then are the common words counted. The notices are a fixed table and stand in the
plan as literals, so the join runs inside the scan: documents are neither moved nor split
among tasks. Phrases, which must stand word for word, are found by the same join and then
looked up in the blocks that hold all their words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gated_progress.llm.documents import read

#: What separates words, after A-Z became a-z: ASCII but for digits and small letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of a block, and from the start of one block to that of the next.
BLOCK, STEP = 64, 32
#: Share of a notice's distinct words that a block must hold.
CONTAINED = 0.8


@dataclass(frozen=True)
class Notice:
    """A licence and words that tell of it, lower-cased and separated by spaces; at most BLOCK - STEP + 1."""

    label: str
    text: str


#: Found wherever the words stand one after the other.
PHRASES = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
)
#: Sentences that licences are granted by.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Notice("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at apache org"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Notice("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    Notice("gpl", "this work is licensed under the gnu general public license version"),
    Notice("cc-by", "this work is licensed under a creative commons attribution international license"),
    Notice("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial international license"),
    Notice("cc-by-sa", "this work is licensed under a creative commons attribution sharealike international license"),
)


def _words(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.filter(F.split(lowered, SEPARATORS), lambda word: word != "")


def rarest_first(words: DataFrame, notices: tuple[Notice, ...]) -> list[str]:
    """The distinct words of all notices, by the number of documents (column ``words``) that have them."""
    known = sorted({word for notice in notices for word in notice.text.split()})
    found = words.select(F.explode(F.array_intersect("words", F.lit(known))).alias("word"))
    counts = dict(found.groupBy("word").count().collect())  # at most one row per word of a notice
    return sorted(known, key=lambda word: (counts.get(word, 0), word))


def _share(held: Column, notice: Notice, order: list[str], least: float) -> Column:
    """Share of the notice's words among ``held``, a block's words in global order; 0 if under ``least``."""
    sought = sorted(set(notice.text.split()), key=order.index)
    needed = max(1, ceil(least * len(sought) - 1e-9))
    prefix = F.slice(held, F.lit(1), F.greatest(F.size(held) - (needed - 1), F.lit(0)))
    first = F.get(F.array_intersect(prefix, F.lit(sought[: len(sought) - needed + 1])), F.lit(0))
    following = F.least(F.size(held) - F.array_position(held, first), len(sought) - F.array_position(F.lit(sought), first))
    common = F.size(F.array_intersect(held, F.lit(sought)))
    may = (F.size(held) >= needed) & first.isNotNull() & (following + 1 >= needed)
    return F.when(may, F.when(common >= needed, common / len(sought))).otherwise(F.lit(None))


def _places(phrase: Notice, order: list[str]) -> Column:
    """Where the phrase begins, from the blocks that hold all its words; each block answers for its first STEP words."""
    sought = phrase.text.split()

    def stands(at: Column) -> Column:
        return (F.get("words", at) == sought[0]) & (F.slice("words", at + 1, len(sought)) == F.lit(sought))

    holding = F.filter("blocks", lambda block: _share(block["held"], phrase, order, 1.0).isNotNull())
    starts = F.transform(holding, lambda block: F.filter(F.sequence(block["at"], block["at"] + (STEP - 1)), stands))
    return F.flatten(starts)


def find_licenses(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, phrases: tuple[Notice, ...] = PHRASES) -> DataFrame:
    """One row per document row: ``document`` (its columns) and the licences that its text names.

    ``places`` are the words, counted from 0, where a phrase begins, in ascending
    order; ``base_labels`` are the phrases' licences, and ``labels`` those of the
    notices too, each distinct and sorted. ``score`` is 1 with a phrase, else the
    largest share of a notice that a block holds if it is enough, else 0. Null and
    empty texts have no words and no licence. Repeated rows are judged alike.
    """
    split = docs.select(F.struct(*docs.columns).alias("document"), _words(F.col("text")).alias("words"))
    order = rarest_first(split, notices + phrases)

    def held(words: Column) -> Column:
        return F.array_intersect(F.lit(order), F.array_intersect(words, F.lit(order)))

    # A whole document is a block too: if it holds too little of every notice, so do its parts.
    whole = split.withColumn("held", held(F.col("words")))
    some = [_share(F.col("held"), n, order, CONTAINED).isNotNull() for n in notices] + [_share(F.col("held"), p, order, 1.0).isNotNull() for p in phrases]
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(STEP))
    cut = F.transform(starts, lambda at: F.struct(at.alias("at"), held(F.slice("words", at + 1, BLOCK)).alias("held")))
    in_blocks = whole.withColumn("blocks", F.when(reduce(Column.__or__, some), cut).otherwise(F.array().cast("array<struct<at:int,held:array<string>>>")))

    def largest(notice: Notice) -> Column:
        return F.array_max(F.transform("blocks", lambda block: _share(block["held"], notice, order, CONTAINED)))

    found = in_blocks.select(
        "document",
        F.size("words").cast("bigint").alias("n_words"),
        F.array(*map(largest, notices)).alias("shares"),
        F.array(*[_places(phrase, order) for phrase in phrases]).alias("starts"),
    )
    by_phrase = F.array_compact(F.array(*[F.when(F.size(F.col("starts")[n]) > 0, p.label) for n, p in enumerate(phrases)]))
    by_notice = F.array_compact(F.array(*[F.when(F.col("shares")[n].isNotNull(), p.label) for n, p in enumerate(notices)]))
    return found.select(
        "document",
        "n_words",
        F.array_sort(F.flatten("starts")).alias("places"),
        F.array_sort(F.array_distinct(by_phrase)).alias("base_labels"),
        F.array_sort(F.array_union(by_phrase, by_notice)).alias("labels"),
        F.when(F.size(by_phrase) > 0, 1.0).otherwise(F.coalesce(F.array_max("shares"), F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, location: str) -> DataFrame:
    """The licences named in every document."""
    found = find_licenses(read(spark, location, "documents").select("doc_id", "text"))
    return found.select(
        "document.doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places").cast("bigint").alias("first_word"),
        F.array_max("places").cast("bigint").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
