"""Jobs that follow owners through time: each replays the command log once and stores the replay and the counted tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gated_progress.operators import history, plan
from gated_progress.plans.commands import CommandReplay
from gated_progress.session import work_location
from gated_progress.sources.tables import sorted_join, write_table


def _with_status(spark: SparkSession, location: str) -> tuple[CommandReplay, DataFrame]:
    """The stored replay, and the counted tasks as they were before the log, stored too as they are read several times."""
    replay = CommandReplay(spark, location, links=False).stored()
    t = replay.tables
    status = plan.task_status(t.plan_stages, t.plan_repositories, t.plan_tasks, t.task_progress)
    status = status.select("owner_id", "stage_id", "stage_order", "repo_id", "task_id", "completed")
    return replay, sorted_join(spark.read.parquet(write_table(status, work_location(spark, "history"), "counted_tasks")))


def owner_progress_timeline(spark: SparkSession, location: str) -> DataFrame:
    """Counted tasks completed at the end of every day on which an owner had a command accepted."""
    replay, status = _with_status(spark, location)
    return history.progress_timeline(replay.replayed, status)


def stage_reach_times(spark: SparkSession, location: str) -> DataFrame:
    """When each owner first reached each stage through the command log."""
    replay, status = _with_status(spark, location)
    return history.stage_reach_times(replay.replayed, status)


def repo_completion_curves(spark: SparkSession, location: str) -> DataFrame:
    """How long each repository takes, counting owners who are still at work on it."""
    replay, status = _with_status(spark, location)
    return history.completion_curves(replay.replayed, status, replay.tables.command_log.agg(F.max("ts").alias("ts")))


def owner_retention_cohorts(spark: SparkSession, location: str) -> DataFrame:
    """Owners who complete tasks in the months after their first completion, by the month of that."""
    return history.retention_cohorts(CommandReplay(spark, location, links=False).stored().replayed)
