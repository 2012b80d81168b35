"""Completion counts and percents at repository, stage and owner level.

Counts roll up by task: a stage's figures are the sums of its repositories'
counts, never a mean of their percents. Each level is an ordinary grouped
aggregate, so Spark combines map-side before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gated_progress.functions.expressions import percent


def _metrics(df: DataFrame) -> DataFrame:
    return df.withColumn("percent", percent("completed", "total")).withColumn(
        "is_complete", (F.col("total") > 0) & (F.col("completed") == F.col("total"))
    )


def repo_progress(status: DataFrame) -> DataFrame:
    """Per repository with counted tasks: completed, total, percent, is_complete.

    Also carries the repository's and its stage's title and order for gates.
    """
    grouped = status.groupBy("owner_id", "repo_id").agg(
        F.any_value("stage_id").alias("stage_id"),
        F.any_value("stage_title").alias("stage_title"),
        F.any_value("stage_order").alias("stage_order"),
        F.any_value("repo_title").alias("repo_title"),
        F.any_value("repo_order").alias("repo_order"),
        F.count_if("completed").alias("completed"),
        F.count(F.lit(1)).alias("total"),
    )
    return _metrics(grouped)


def stage_progress(repo_metrics: DataFrame) -> DataFrame:
    """Per stage with counted tasks: the summed counts, percent and is_complete."""
    grouped = repo_metrics.groupBy("owner_id", "stage_id").agg(
        F.any_value("stage_title").alias("stage_title"),
        F.any_value("stage_order").alias("stage_order"),
        F.sum("completed").alias("completed"),
        F.sum("total").alias("total"),
    )
    return _metrics(grouped)


def overall_progress(owners: DataFrame, stage_metrics: DataFrame) -> DataFrame:
    """Per owner of ``owners``: completed, total, percent; owners without tasks give 0, 0, 0.0."""
    sums = stage_metrics.groupBy("owner_id").agg(
        F.sum("completed").alias("completed"), F.sum("total").alias("total")
    )
    return (
        owners.select("owner_id")
        .join(sums, "owner_id", "left")
        .select(
            "owner_id",
            F.coalesce("completed", F.lit(0)).cast("bigint").alias("completed"),
            F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        )
        .withColumn("percent", percent("completed", "total"))
    )


def progress_rollup(owners: DataFrame, repo_metrics: DataFrame, stage_metrics: DataFrame) -> DataFrame:
    """Repository, stage and owner levels in one table (``level`` names the row's level)."""
    repos = repo_metrics.select(
        F.lit("repository").alias("level"), "owner_id", "stage_id", "repo_id", "completed", "total", "percent"
    )
    stages = stage_metrics.select(
        F.lit("stage").alias("level"),
        "owner_id",
        "stage_id",
        F.lit(None).cast("string").alias("repo_id"),
        "completed",
        "total",
        "percent",
    )
    overall = overall_progress(owners, stage_metrics).select(
        F.lit("owner").alias("level"),
        "owner_id",
        F.lit(None).cast("string").alias("stage_id"),
        F.lit(None).cast("string").alias("repo_id"),
        "completed",
        "total",
        "percent",
    )
    return repos.unionByName(stages).unionByName(overall)
