"""Jobs over the current plan and progress snapshot.

Each job takes a session and the location of the tables and returns a lazy
DataFrame; nothing is collected. The shared steps live in ``PlanSnapshot`` so
all jobs read the same tables the same way.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gated_progress.operators import gates, plan, progress, reports
from gated_progress.sources.tables import Tables
from gated_progress.session import work_location


@dataclass
class PlanSnapshot:
    """Counted tasks of every owner with rollups and gates, built lazily."""

    spark: SparkSession
    location: str
    with_descriptions: bool = False

    @cached_property
    def tables(self) -> Tables:
        return Tables(self.spark, self.location)

    @cached_property
    def owners(self) -> DataFrame:
        return self.tables.plan_owners

    @cached_property
    def status(self) -> DataFrame:
        t = self.tables
        return plan.task_status(
            t.plan_stages, t.plan_repositories, t.plan_tasks, t.task_progress, with_descriptions=self.with_descriptions
        )

    @cached_property
    def repo_metrics(self) -> DataFrame:
        return progress.repo_progress(self.status)

    @cached_property
    def stage_metrics(self) -> DataFrame:
        return progress.stage_progress(self.repo_metrics)

    @cached_property
    def overall(self) -> DataFrame:
        return progress.overall_progress(self.owners, self.stage_metrics)

    @cached_property
    def gated_tasks(self) -> DataFrame:
        return gates.task_gates(self.status)

    @cached_property
    def repo_gated(self) -> DataFrame:
        return gates.repo_gates(self.repo_metrics)

    @cached_property
    def stage_gated(self) -> DataFrame:
        return gates.stage_gates(self.stage_metrics)

    @cached_property
    def tasks_with_completion(self) -> DataFrame:
        """De-duplicated plan tasks (repository need not exist) with completion."""
        return plan.task_completion(plan.first_tasks(self.tables.plan_tasks), self.tables.task_progress)


def task_status(spark: SparkSession, location: str) -> DataFrame:
    """One row per counted task with its stage, repository, order values, completion and link."""
    return PlanSnapshot(spark, location).status


def repo_progress(spark: SparkSession, location: str) -> DataFrame:
    """Completed, total, percent and is_complete per repository with counted tasks."""
    return PlanSnapshot(spark, location).repo_metrics.select(
        "owner_id", "stage_id", "repo_id", "completed", "total", "percent", "is_complete"
    )


def stage_progress(spark: SparkSession, location: str) -> DataFrame:
    """Completed, total, percent and is_complete per stage, weighted by task."""
    return PlanSnapshot(spark, location).stage_metrics.select(
        "owner_id", "stage_id", "completed", "total", "percent", "is_complete"
    )


def overall_progress(spark: SparkSession, location: str) -> DataFrame:
    """Completed, total and percent per owner; owners without tasks give 0, 0, 0.0."""
    return PlanSnapshot(spark, location).overall


def progress_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Repository, stage and owner figures in one table."""
    snap = PlanSnapshot(spark, location)
    return progress.progress_rollup(snap.owners, snap.repo_metrics, snap.stage_metrics)


def task_gates(spark: SparkSession, location: str) -> DataFrame:
    """Each counted task's position in its repository and whether it is enabled."""
    return PlanSnapshot(spark, location).gated_tasks.select(
        "owner_id", "task_id", "repo_id", F.col("position").cast("int"), "completed", "enabled"
    )


def blocking_counts(spark: SparkSession, location: str) -> DataFrame:
    """Per plan task: incomplete tasks of its repository with strictly lower ordering."""
    snap = PlanSnapshot(spark, location)
    return gates.blocking_counts(snap.tasks_with_completion).select(
        "owner_id", F.col("id").alias("task_id"), "blockers"
    )


def actionable_tasks(spark: SparkSession, location: str) -> DataFrame:
    """Tasks an owner can work on now: enabled and not completed."""
    gated = PlanSnapshot(spark, location).gated_tasks
    return gated.filter(F.col("enabled") & ~F.col("completed")).select("owner_id", "repo_id", "task_id")


def ordered_tasks(spark: SparkSession, location: str) -> DataFrame:
    """Each counted task's 1-based position among its owner's tasks in hierarchy order."""
    snap = PlanSnapshot(spark, location)
    positioned = gates.hierarchy_positions(snap.gated_tasks, snap.repo_metrics)
    return positioned.select("owner_id", "task_id", F.col("hierarchy_pos").alias("position"))


def repo_gates(spark: SparkSession, location: str) -> DataFrame:
    """Whether each repository is complete and unlocked (first, or previous complete)."""
    return PlanSnapshot(spark, location).repo_gated.select("owner_id", "stage_id", "repo_id", "is_complete", "unlocked")


def stage_gates(spark: SparkSession, location: str) -> DataFrame:
    """Whether each stage is complete and reachable (every earlier stage complete)."""
    return PlanSnapshot(spark, location).stage_gated.select("owner_id", "stage_id", "is_complete", "reachable")


def resolve_selections(spark: SparkSession, location: str) -> DataFrame:
    """Each owner's selected repository if reachable, else the first repository of the first stage."""
    snap = PlanSnapshot(spark, location)
    return reports.resolve_selections(snap.owners, snap.tables.repo_selections, snap.repo_metrics, snap.stage_gated)


def selection_cards(spark: SparkSession, location: str) -> DataFrame:
    """Summary card per owner for the resolved repository and its stage."""
    snap = PlanSnapshot(spark, location)
    resolved = reports.resolve_selections(snap.owners, snap.tables.repo_selections, snap.repo_metrics, snap.stage_gated)
    return reports.selection_cards(resolved, snap.repo_metrics, snap.stage_metrics)


def links_by_stage(spark: SparkSession, location: str) -> DataFrame:
    """Submitted evidence links per owner, grouped by stage title, in hierarchy order."""
    return reports.links_by_stage(PlanSnapshot(spark, location).status)


def owner_dashboard(spark: SparkSession, location: str) -> DataFrame:
    """Per owner headline figures: percent, stages, repositories and open tasks."""
    snap = PlanSnapshot(spark, location)
    return reports.owner_dashboard(snap.owners, snap.overall, snap.stage_gated, snap.repo_gated, snap.gated_tasks)


def next_task_per_owner(spark: SparkSession, location: str) -> DataFrame:
    """The first open task of each owner in hierarchy order, within reachable stages."""
    snap = PlanSnapshot(spark, location)
    return reports.next_task_per_owner(snap.owners, snap.gated_tasks, snap.stage_gated)


def progress_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Histogram of owners by overall percent in ten-point buckets."""
    return reports.progress_distribution(spark, PlanSnapshot(spark, location).overall)


def top_owners_by_completion(spark: SparkSession, location: str) -> DataFrame:
    """The 100 owners with the most completed counted tasks."""
    return reports.top_owners_by_completion(PlanSnapshot(spark, location).overall, 100)


def task_completion_rates(spark: SparkSession, location: str) -> DataFrame:
    """Per task id shared across owners: owners having it and owners who completed it."""
    return reports.task_completion_rates(PlanSnapshot(spark, location).status)


def stage_completion_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Owners who have, reached and completed the stage at each position."""
    return reports.stage_completion_funnel(PlanSnapshot(spark, location).stage_gated)


def out_of_order_completions(spark: SparkSession, location: str) -> DataFrame:
    """Completed tasks that follow an incomplete task in the same repository."""
    return reports.out_of_order_completions(PlanSnapshot(spark, location).status)


def repo_gate_divergence(spark: SparkSession, location: str) -> DataFrame:
    """Repositories whose previous-repository and all-earlier unlock rules disagree."""
    return reports.repo_gate_divergence(PlanSnapshot(spark, location).repo_gated)


def tied_ordering_audit(spark: SparkSession, location: str) -> DataFrame:
    """Tasks sharing an ordering with a sibling, with reading and writing gates."""
    snap = PlanSnapshot(spark, location)
    return reports.tied_ordering_audit(gates.blocking_counts(snap.tasks_with_completion))


def approx_progress_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate quantiles of owners' overall percent."""
    return reports.approx_percent_quantiles(PlanSnapshot(spark, location).overall)


def sampled_owner_audit(spark: SparkSession, location: str, seed: int = 20260101) -> DataFrame:
    """About one owner in a hundred, reproducibly by owner_id and seed, with plan and progress counts."""
    t = Tables(spark, location)
    # The keep decision depends on owner_id alone, so it filters every table
    # before aggregating: only the sampled owners' rows are shuffled.
    kept = reports.sampled_owners(t.plan_owners.select("owner_id"), seed)
    tasks = reports.sampled_owners(t.plan_tasks, seed).groupBy("owner_id").agg(F.count(F.lit(1)).alias("task_rows"))
    prog = reports.sampled_owners(t.task_progress, seed).groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("progress_rows"), F.count_if("completed").alias("completed_rows")
    )
    return (
        kept.join(tasks, "owner_id", "left")
        .join(prog, "owner_id", "left")
        .select(
            "owner_id",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("task_rows", "progress_rows", "completed_rows")],
        )
    )


def export_progress_summaries(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Write one JSON progress summary per owner and report what was written.

    Documents go to ``output`` (a new folder under the session's checkpoint
    folder by default) as a Parquet table: ``document`` is the JSON text of
    {stages, overall_progress}, nulls kept, beside its owner and headline
    figures. Returns these without the document, read back from the table.
    """
    snap = PlanSnapshot(spark, location, with_descriptions=True)
    output = output or work_location(spark, "progress_summaries")
    summaries = reports.progress_summaries(snap.owners, snap.status)
    summaries.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output).drop("document")

