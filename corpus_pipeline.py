"""Prepares a document corpus for training: clean, deduplicate, mask secrets, pack into batches.

Every stage takes (spark, docs, location) and returns documents again, but for the
last, which says where each document goes. Results are written between stages, so
a lost executor costs part of one stage.

Null and empty texts fail the first stage. Of repeated rows one stays. An empty table
gives an empty result, and columns beyond those of documents are carried up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gated_progress.llm import line_dedup, packing, quality, secrets, simhash
from gated_progress.llm.documents import read
from gated_progress.session import work_location


def clean_lines(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Removes failing lines, and documents that fail or lose too much text."""
    return quality.keep_clean(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Deletes passages of 50 words and more that occurred before."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Leaves one document of each group whose fingerprints differ in up to 2 bits."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Replaces credentials by their kind."""
    return secrets.mask_secrets(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Assigns documents to padded batches by their token counts; their texts come along.

    A document that is cut into several rows has its text on the first one.
    """
    return packing.pack_tokens(docs, with_text=True)


STAGES = [
    ("clean_lines", clean_lines),
    ("drop_repeated_passages", drop_repeated_passages),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mask_secrets", mask_secrets),
    ("pack_batches", pack_batches),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Applies all stages to the documents at ``location`` and returns the batches."""
    docs = read(spark, location, "documents")
    folder = work_location(spark, "corpus_pipeline")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}.parquet"
        stage(spark, docs, location).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
