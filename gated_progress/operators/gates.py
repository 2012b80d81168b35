"""The four unlock rules. They differ on purpose and are never unified.

=================  ===============================  ==========================
Rule               Looks back at                    Open when itself complete?
=================  ===============================  ==========================
task (reading)     every earlier task in the repo   yes
task (writing)     tasks with strictly lower order  no
repository         the previous repository only      no
stage              every earlier stage              no
=================  ===============================  ==========================

Siblings order by ``ordering``, then id. Every window is partitioned by the
finest key its rule allows (a repository's tasks, a stage's repositories, an
owner's stages), so no window holds more than one plan level of one owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BEFORE = (Window.unboundedPreceding, -1)


def task_gates(status: DataFrame) -> DataFrame:
    """Adds ``position`` (1-based in the repository) and ``enabled`` to counted task rows.

    A task is enabled when it is completed or every task before it in its
    repository is; with tied ordering the later id waits for the earlier.
    """
    ordered = Window.partitionBy("owner_id", "repo_id").orderBy("task_order", "task_id")
    all_before_done = F.bool_and("completed").over(ordered.rowsBetween(*_BEFORE))
    return status.withColumn("position", F.row_number().over(ordered)).withColumn(
        "enabled", F.col("completed") | F.coalesce(all_before_done, F.lit(True))
    )


def blocking_counts(tasks: DataFrame) -> DataFrame:
    """Adds ``blockers``: incomplete tasks of the same repository with strictly lower ordering.

    ``tasks`` holds owner_id, id, repository_id, ordering and completed. The
    range frame ends one below the current ordering, so ties never block.
    """
    lower = (
        Window.partitionBy("owner_id", "repository_id")
        .orderBy("ordering")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return tasks.withColumn("blockers", F.coalesce(F.count_if(~F.col("completed")).over(lower), F.lit(0)).cast("bigint"))


def repo_gates(repo_metrics: DataFrame) -> DataFrame:
    """Adds ``unlocked``: first in its stage, or the immediately previous repository is complete."""
    siblings = Window.partitionBy("owner_id", "stage_id").orderBy("repo_order", "repo_id")
    return repo_metrics.withColumn(
        "unlocked", F.coalesce(F.lag("is_complete").over(siblings), F.lit(True))
    ).withColumn(
        "unlocked_all", F.coalesce(F.bool_and("is_complete").over(siblings.rowsBetween(*_BEFORE)), F.lit(True))
    )


def stage_gates(stage_metrics: DataFrame) -> DataFrame:
    """Adds ``reachable``: every earlier stage of the owner is complete (its own state does not matter),
    and ``stage_pos``, the stage's 1-based position among the owner's stages."""
    stages = Window.partitionBy("owner_id").orderBy("stage_order", "stage_id")
    return stage_metrics.withColumn(
        "reachable", F.coalesce(F.bool_and("is_complete").over(stages.rowsBetween(*_BEFORE)), F.lit(True))
    ).withColumn("stage_pos", F.row_number().over(stages))


def hierarchy_positions(gated_tasks: DataFrame, repo_metrics: DataFrame) -> DataFrame:
    """Adds ``hierarchy_pos``: 1-based, gapless position of each task among its owner's tasks.

    Order is stage (ordering, id), repository (ordering, id), task (ordering, id).
    The position is the sum of three offsets, each a window over one level, so
    no single window partition has to hold an owner's whole plan.
    """
    stage_totals = repo_metrics.groupBy("owner_id", "stage_id").agg(
        F.any_value("stage_order").alias("stage_order"), F.sum("total").alias("stage_total")
    )
    owner_stages = Window.partitionBy("owner_id").orderBy("stage_order", "stage_id").rowsBetween(*_BEFORE)
    stage_offsets = stage_totals.select(
        "owner_id", "stage_id", F.coalesce(F.sum("stage_total").over(owner_stages), F.lit(0)).alias("stage_offset")
    )
    stage_repos = Window.partitionBy("owner_id", "stage_id").orderBy("repo_order", "repo_id").rowsBetween(*_BEFORE)
    repo_offsets = repo_metrics.select(
        "owner_id", "stage_id", "repo_id", F.coalesce(F.sum("total").over(stage_repos), F.lit(0)).alias("repo_offset")
    )
    offsets = repo_offsets.join(stage_offsets, ["owner_id", "stage_id"]).select(
        "owner_id", "repo_id", (F.col("stage_offset") + F.col("repo_offset")).alias("offset")
    )
    return (
        gated_tasks.join(offsets, ["owner_id", "repo_id"])
        .withColumn("hierarchy_pos", (F.col("offset") + F.col("position")).cast("bigint"))
        .drop("offset")
    )
