"""Owner-facing reports built on the counted tasks, rollups and gates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gated_progress.functions.expressions import count_label, percent, percent_label
from gated_progress.operators import gates, progress
from gated_progress.sources.tables import sorted_join

_HIERARCHY = ["stage_order", "stage_id", "repo_order", "repo_id", "task_order", "task_id"]


_PROGRESS = "progress: struct<completed: bigint, total: bigint, percent: double>"
_TASK = "struct<id: string, repository_id: string, title: string, description: string, ordering: int, completed: boolean, enabled: boolean, link: string>"
_REPOSITORY = f"struct<id: string, stage_id: string, title: string, description: string, ordering: int, tasks: array<{_TASK}>, {_PROGRESS}>"
#: The stages of a progress summary.
SUMMARY_STAGES = f"array<struct<id: string, title: string, description: string, ordering: int, repositories: array<{_REPOSITORY}>, {_PROGRESS}>>"


def _hierarchy_key() -> F.Column:
    return F.struct(*[F.col(c) for c in _HIERARCHY])


def first_repositories_per_owner(repo_metrics: DataFrame) -> DataFrame:
    """The first repository of each owner's first stage (owner_id, first_repo_id)."""
    key = F.struct("stage_order", "stage_id", "repo_order", "repo_id")
    return repo_metrics.groupBy("owner_id").agg(F.min(key).alias("_first")).select(
        "owner_id", F.col("_first.repo_id").alias("first_repo_id")
    )


def resolve_selections(owners: DataFrame, selections: DataFrame, repo_metrics: DataFrame, stage_gated: DataFrame) -> DataFrame:
    """Keep each owner's selected repository if its stage is reachable, else fall back.

    The fallback is the first repository of the first stage. Only owners with
    counted tasks get a row: owner_id, repo_id, fell_back.
    """
    reachable_repos = repo_metrics.join(
        stage_gated.filter("reachable").select("owner_id", "stage_id"), ["owner_id", "stage_id"], "left_semi"
    ).select("owner_id", F.col("repo_id").alias("_sel"))
    chosen = selections.select("owner_id", F.col("repo_id").alias("_sel")).join(
        reachable_repos, ["owner_id", "_sel"], "left_semi"
    )
    return (
        owners.select("owner_id")
        .join(first_repositories_per_owner(repo_metrics), "owner_id", "inner")
        .join(sorted_join(chosen), "owner_id", "left")
        .select(
            "owner_id",
            F.coalesce("_sel", "first_repo_id").alias("repo_id"),
            F.col("_sel").isNull().alias("fell_back"),
        )
    )


def selection_cards(resolved: DataFrame, repo_metrics: DataFrame, stage_metrics: DataFrame) -> DataFrame:
    """Card per owner for the resolved repository and its stage, with labels."""
    repos = repo_metrics.select(
        "owner_id",
        "repo_id",
        "stage_id",
        "repo_title",
        percent_label("percent").alias("repo_label"),
        count_label("completed", "total").alias("repo_count"),
    )
    stages = stage_metrics.select(
        "owner_id",
        "stage_id",
        "stage_title",
        percent_label("percent").alias("stage_label"),
        count_label("completed", "total").alias("stage_count"),
    )
    return (
        resolved.select("owner_id", "repo_id")
        .join(repos, ["owner_id", "repo_id"])
        .join(stages, ["owner_id", "stage_id"])
        .select(
            "owner_id",
            "repo_id",
            "repo_title",
            "repo_label",
            "repo_count",
            "stage_id",
            "stage_title",
            "stage_label",
            "stage_count",
        )
    )


def links_by_stage(status: DataFrame) -> DataFrame:
    """Submitted links per owner grouped by exact stage title, in hierarchy order.

    Keeps counted tasks whose link is non-null and not empty (a space-only link
    stays), completed or not. Groups are numbered by their first link; entries
    by hierarchy order within the group.
    """
    linked = status.filter(F.col("link").isNotNull() & (F.col("link") != "")).withColumn("_h", _hierarchy_key())
    groups = linked.groupBy("owner_id", "stage_title").agg(F.min("_h").alias("_first"))
    numbered = groups.withColumn(
        "group_pos", F.row_number().over(Window.partitionBy("owner_id").orderBy("_first")).cast("int")
    ).select("owner_id", F.col("stage_title").alias("_title"), "group_pos")
    entries = linked.withColumn(
        "entry_pos", F.row_number().over(Window.partitionBy("owner_id", "stage_title").orderBy("_h")).cast("int")
    )
    joined = entries.join(
        numbered,
        (entries.owner_id == numbered.owner_id) & entries.stage_title.eqNullSafe(numbered._title),
    ).drop(numbered.owner_id)
    return joined.select("owner_id", "stage_title", "group_pos", "entry_pos", "repo_title", "task_title", "link")


def owner_dashboard(owners: DataFrame, overall: DataFrame, stage_gated: DataFrame, repo_gated: DataFrame, gated_tasks: DataFrame) -> DataFrame:
    """Headline figures per owner; owners without counted tasks get zeros."""
    stages = stage_gated.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("stages"),
        F.count_if("is_complete").alias("stages_complete"),
        F.count_if("reachable").alias("stages_reachable"),
    )
    repos = repo_gated.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("repos"), F.count_if("unlocked").alias("repos_unlocked")
    )
    actionable = gated_tasks.groupBy("owner_id").agg(
        F.count_if(F.col("enabled") & ~F.col("completed")).alias("actionable")
    )
    counts = ["stages", "stages_complete", "stages_reachable", "repos", "repos_unlocked", "actionable"]
    joined = (
        owners.select("owner_id")
        .join(overall.select("owner_id", F.col("percent").alias("overall_percent")), "owner_id", "left")
        .join(stages, "owner_id", "left")
        .join(repos, "owner_id", "left")
        .join(actionable, "owner_id", "left")
    )
    return joined.select(
        "owner_id",
        F.coalesce("overall_percent", F.lit(0.0)).alias("overall_percent"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
    )


def next_task_per_owner(owners: DataFrame, gated_tasks: DataFrame, stage_gated: DataFrame) -> DataFrame:
    """The first open, enabled task of each owner in hierarchy order, within reachable stages."""
    candidates = gated_tasks.filter(F.col("enabled") & ~F.col("completed")).join(
        stage_gated.filter("reachable").select("owner_id", "stage_id"), ["owner_id", "stage_id"], "left_semi"
    )
    first = candidates.groupBy("owner_id").agg(F.min(_hierarchy_key()).alias("_h"))
    return first.join(owners.select("owner_id"), "owner_id", "left_semi").select(
        "owner_id", F.col("_h.stage_id").alias("stage_id"), F.col("_h.repo_id").alias("repo_id"), F.col("_h.task_id").alias("task_id")
    )


def progress_distribution(spark, overall: DataFrame) -> DataFrame:
    """Owners per ten-point bucket of overall percent; all eleven buckets appear."""
    bucketed = overall.select(
        F.least(F.floor(F.col("percent") / 10) * 10, F.lit(100)).cast("int").alias("bucket"),
        (F.col("total") == 0).alias("_empty"),
    )
    counts = bucketed.groupBy("bucket").agg(F.count(F.lit(1)).alias("owners"), F.count_if("_empty").alias("empty_owners"))
    buckets = spark.range(0, 11).select((F.col("id") * 10).cast("int").alias("bucket"))
    return buckets.join(F.broadcast(counts), "bucket", "left").select(
        "bucket",
        F.coalesce("owners", F.lit(0)).cast("bigint").alias("owners"),
        F.coalesce("empty_owners", F.lit(0)).cast("bigint").alias("empty_owners"),
    )


def top_owners_by_completion(overall: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` owners with the most completed counted tasks, ties by owner_id."""
    top = overall.orderBy(F.col("completed").desc(), F.col("owner_id").asc()).limit(limit)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("completed").desc(), F.col("owner_id").asc())).cast("int")
    )
    return ranked.select("rank", "owner_id", "completed", "total")


def task_completion_rates(status: DataFrame) -> DataFrame:
    """Per task id across owners: owners having it, owners who completed it, and the rate."""
    return (
        status.groupBy("task_id")
        .agg(F.count(F.lit(1)).alias("owners"), F.count_if("completed").alias("completed_owners"))
        .withColumn("rate", F.col("completed_owners") / F.col("owners"))
    )


def stage_completion_funnel(stage_gated: DataFrame) -> DataFrame:
    """Per stage position: owners with a stage there, owners who reached it, owners who completed it."""
    return stage_gated.groupBy(F.col("stage_pos").cast("int").alias("stage_pos")).agg(
        F.count(F.lit(1)).alias("owners"),
        F.count_if("reachable").alias("reached"),
        F.count_if("is_complete").alias("completed"),
    )


def out_of_order_completions(status: DataFrame) -> DataFrame:
    """Completed tasks with at least one earlier incomplete task in the repository."""
    before = Window.partitionBy("owner_id", "repo_id").orderBy("task_order", "task_id").rowsBetween(Window.unboundedPreceding, -1)
    counted = status.withColumn("incomplete_before", F.coalesce(F.count_if(~F.col("completed")).over(before), F.lit(0)))
    return counted.filter(F.col("completed") & (F.col("incomplete_before") > 0)).select(
        "owner_id", "repo_id", "task_id", F.col("incomplete_before").cast("bigint")
    )


def repo_gate_divergence(repo_gated: DataFrame) -> DataFrame:
    """Repositories where the previous-repository and all-earlier rules disagree."""
    return repo_gated.filter(F.col("unlocked") != F.col("unlocked_all")).select(
        "owner_id", "stage_id", "repo_id", F.col("unlocked").alias("unlocked_previous"), "unlocked_all"
    )


def tied_ordering_audit(blocked_tasks: DataFrame) -> DataFrame:
    """Tasks whose ordering equals a sibling's, with the reading and writing gates.

    ``blocked_tasks`` is the output of blocking_counts (owner_id, id,
    repository_id, ordering, completed, blockers).
    """
    siblings = Window.partitionBy("owner_id", "repository_id")
    ties = siblings.partitionBy("owner_id", "repository_id", "ordering")
    before = siblings.orderBy("ordering", "id").rowsBetween(Window.unboundedPreceding, -1)
    audited = blocked_tasks.withColumn("_tied", F.count(F.lit(1)).over(ties)).withColumn(
        "enabled", F.col("completed") | F.coalesce(F.bool_and("completed").over(before), F.lit(True))
    )
    return audited.filter(F.col("_tied") > 1).select(
        "owner_id",
        "repository_id",
        F.col("id").alias("task_id"),
        "ordering",
        "enabled",
        (F.col("blockers") == 0).alias("writable"),
    )


def approx_percent_quantiles(overall: DataFrame, quantiles=(0.1, 0.25, 0.5, 0.75, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of owners' overall percent (rank error at most 1/accuracy)."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    values = overall.agg(F.percentile_approx("percent", qs, accuracy).alias("_v"))
    return values.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))).alias("_z")).select(
        F.col("_z.q").alias("q"), F.col("_z.value").alias("value")
    )


def sampled_owners(owners: DataFrame, seed: int, rate: float = 0.01) -> DataFrame:
    """Owners kept independently with probability ``rate``, decided by owner_id and seed only."""
    scale = 1_000_000
    bucket = F.pmod(F.xxhash64(F.col("owner_id"), F.lit(int(seed))), F.lit(scale))
    return owners.filter(bucket < F.lit(int(round(rate * scale))))


def progress_documents(owners: DataFrame, gated_tasks: DataFrame, repo_metrics: DataFrame, stage_metrics: DataFrame, overall: DataFrame) -> DataFrame:
    """One nested progress summary per owner: stages, repositories and tasks in order.

    Each list is sorted by (ordering, id); metrics sit at every level. Owners
    without counted tasks get an empty stage list and 0.0.
    """

    def metrics(prefix: str = "") -> F.Column:
        return F.struct(
            F.col(f"{prefix}completed").alias("completed"),
            F.col(f"{prefix}total").alias("total"),
            F.col(f"{prefix}percent").alias("percent"),
        )

    task_struct = F.struct(
        F.col("task_id").alias("id"),
        F.col("repo_id").alias("repository_id"),
        F.col("task_title").alias("title"),
        F.col("task_description").alias("description"),
        F.col("task_order").alias("ordering"),
        F.col("completed"),
        F.col("enabled"),
        F.col("link"),
    )
    tasks_per_repo = gated_tasks.groupBy("owner_id", "repo_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("task_order").alias("k1"), F.col("task_id").alias("k2"), task_struct.alias("v")))).alias("_t"),
        F.any_value("repo_description").alias("repo_description"),
        F.any_value("stage_description").alias("stage_description"),
    )
    repos = repo_metrics.join(tasks_per_repo, ["owner_id", "repo_id"]).select(
        "owner_id",
        "stage_id",
        "stage_description",
        F.struct(
            F.col("repo_order").alias("k1"),
            F.col("repo_id").alias("k2"),
            F.struct(
                F.col("repo_id").alias("id"),
                F.col("stage_id"),
                F.col("repo_title").alias("title"),
                F.col("repo_description").alias("description"),
                F.col("repo_order").alias("ordering"),
                F.transform("_t", lambda x: x["v"]).alias("tasks"),
                metrics().alias("progress"),
            ).alias("v"),
        ).alias("_r"),
    )
    repos_per_stage = repos.groupBy("owner_id", "stage_id").agg(
        F.array_sort(F.collect_list("_r")).alias("_rs"), F.any_value("stage_description").alias("stage_description")
    )
    stages = stage_metrics.join(repos_per_stage, ["owner_id", "stage_id"]).select(
        "owner_id",
        F.struct(
            F.col("stage_order").alias("k1"),
            F.col("stage_id").alias("k2"),
            F.struct(
                F.col("stage_id").alias("id"),
                F.col("stage_title").alias("title"),
                F.col("stage_description").alias("description"),
                F.col("stage_order").alias("ordering"),
                F.transform("_rs", lambda x: x["v"]).alias("repositories"),
                metrics().alias("progress"),
            ).alias("v"),
        ).alias("_s"),
    )
    per_owner = stages.groupBy("owner_id").agg(F.array_sort(F.collect_list("_s")).alias("_ss"))
    return (
        owners.select("owner_id")
        .join(per_owner, "owner_id", "left")
        .join(overall.select("owner_id", F.col("percent").alias("overall_progress")), "owner_id", "left")
        .select(
            "owner_id",
            F.coalesce(F.transform("_ss", lambda x: x["v"]), F.array().cast(SUMMARY_STAGES)).alias("stages"),
            F.coalesce("overall_progress", F.lit(0.0)).alias("overall_progress"),
        )
    )


def progress_summaries(owners: DataFrame, status: DataFrame) -> DataFrame:
    """Per owner: ``document``, the JSON text of {stages, overall_progress} with nulls kept, beside its headline figures.

    ``status`` holds the owners' counted tasks with descriptions.
    """
    repos = progress.repo_progress(status)
    stages = progress.stage_progress(repos)
    docs = progress_documents(owners, gates.task_gates(status), repos, stages, progress.overall_progress(owners, stages))

    def in_stage(total: Column, stage: Column) -> Column:
        return total + F.aggregate(stage["repositories"], F.lit(0), lambda n, repo: n + F.size(repo["tasks"]))

    return docs.select(
        "owner_id",
        "overall_progress",
        F.size("stages").cast("bigint").alias("stage_count"),
        F.aggregate("stages", F.lit(0), in_stage).cast("bigint").alias("task_count"),
        F.to_json(F.struct("stages", "overall_progress"), {"ignoreNullFields": "false"}).alias("document"),
    )


def summary_tasks(summaries: DataFrame) -> DataFrame:
    """The tasks in summary documents (owner_id, document), with the percents of all levels."""
    parsed = summaries.select("owner_id", F.from_json("document", f"stages {SUMMARY_STAGES}, overall_progress double").alias("summary"))
    stages = parsed.select("owner_id", F.col("summary.overall_progress").alias("overall_percent"), F.explode("summary.stages").alias("stage"))
    repos = stages.select("owner_id", "overall_percent", "stage", F.explode("stage.repositories").alias("repo"))
    tasks = repos.select("owner_id", "overall_percent", "stage", "repo", F.explode("repo.tasks").alias("task"))
    return tasks.select(
        "owner_id",
        F.col("stage.id").alias("stage_id"),
        F.col("repo.id").alias("repo_id"),
        F.col("task.id").alias("task_id"),
        "task.completed",
        "task.enabled",
        "task.link",
        F.col("repo.progress.percent").alias("repo_percent"),
        F.col("stage.progress.percent").alias("stage_percent"),
        "overall_percent",
    )
