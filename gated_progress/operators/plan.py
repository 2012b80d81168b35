"""The flat plan: de-duplicated keys and the tasks that count.

Every plan table is keyed by ``(owner_id, id)``. Repeated keys keep the row with
the lowest ``ordering``, then the smallest title (nulls last); the remaining
columns only break exact ties so the choice is deterministic.

A task *counts* when its repository, and that repository's stage, exist for
the same owner. Progress comes from ``task_progress``; a task without a row is
incomplete. Repositories and stages without counted tasks drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gated_progress.sources.tables import sorted_join


def _first_per_key(df: DataFrame, tie_columns: list[str]) -> DataFrame:
    """One row per (owner_id, id): lowest ordering, then smallest title, nulls last.

    ``min`` over a struct is an ordinary aggregate, so duplicates collapse in a
    map-side partial aggregation before the shuffle; a hot owner never lands
    in one task as raw rows. Columns that rank are read back from the struct, so
    that each travels once.
    """
    rank = [F.col("ordering")]
    for name in ("title", *tie_columns):
        rank += [F.col(name).isNull().alias(f"no_{name}"), F.col(name)]
    # Descriptions can be thousands of characters: they never rank, and they are
    # only carried through the shuffle when the caller asks for them.
    columns = [c for c in df.columns if c not in ("owner_id", "id")]
    payload = [F.col(c) for c in columns if c not in ("ordering", "title", *tie_columns)]
    best = F.min(F.struct(*rank, *payload)).alias("best")
    return df.groupBy("owner_id", "id").agg(best).select("owner_id", "id", *[F.col(f"best.{c}").alias(c) for c in columns])


def first_stages(stages: DataFrame, with_description: bool = True) -> DataFrame:
    cols = ["owner_id", "id", "title", "ordering"] + (["description"] if with_description else [])
    return _first_per_key(stages.select(*cols), [])


def first_repositories(repositories: DataFrame, with_description: bool = True) -> DataFrame:
    cols = ["owner_id", "id", "stage_id", "title", "ordering"] + (["description"] if with_description else [])
    return _first_per_key(repositories.select(*cols), ["stage_id"])


def first_tasks(tasks: DataFrame, with_description: bool = True) -> DataFrame:
    cols = ["owner_id", "id", "repository_id", "title", "ordering"] + (["description"] if with_description else [])
    return _first_per_key(tasks.select(*cols), ["repository_id"])


def task_completion(tasks: DataFrame, progress: DataFrame) -> DataFrame:
    """Tasks (already de-duplicated) with ``completed`` and ``link`` from progress."""
    prog = progress.select(
        "owner_id", F.col("task_id").alias("id"), F.col("completed").alias("_done"), F.col("link").alias("_link")
    )
    return (
        tasks.join(prog, ["owner_id", "id"], "left")
        .withColumn("completed", F.coalesce(F.col("_done"), F.lit(False)))
        .withColumnRenamed("_link", "link")
        .drop("_done")
    )


def counted_tasks(stages: DataFrame, repositories: DataFrame, tasks: DataFrame, *, with_descriptions: bool = False) -> DataFrame:
    """Tasks whose repository and that repository's stage exist, with the titles and order values of all three."""

    def description() -> F.Column:
        return F.col("description") if with_descriptions else F.lit(None).cast("string")

    st = first_stages(stages, with_descriptions).select(
        "owner_id",
        F.col("id").alias("stage_id"),
        F.col("title").alias("stage_title"),
        description().alias("stage_description"),
        F.col("ordering").alias("stage_order"),
    )
    rp = first_repositories(repositories, with_descriptions).select(
        "owner_id",
        F.col("id").alias("repo_id"),
        "stage_id",
        F.col("title").alias("repo_title"),
        description().alias("repo_description"),
        F.col("ordering").alias("repo_order"),
    )
    tk = first_tasks(tasks, with_descriptions).select(
        "owner_id",
        F.col("id").alias("task_id"),
        F.col("repository_id").alias("repo_id"),
        F.col("title").alias("task_title"),
        description().alias("task_description"),
        F.col("ordering").alias("task_order"),
    )
    # Repositories meet their (smaller) stage table first; tasks then join the result.
    return tk.join(rp.join(st, ["owner_id", "stage_id"]), ["owner_id", "repo_id"])


def task_status(stages: DataFrame, repositories: DataFrame, tasks: DataFrame, progress: DataFrame, *, with_descriptions: bool = False) -> DataFrame:
    """One row per counted task with its stage, repository, order values, completion and link.

    Columns: owner_id, stage_id, stage_title, stage_order, repo_id, repo_title,
    repo_order, task_id, task_title, task_order, completed, link (plus the three
    descriptions when ``with_descriptions``).
    """
    prog = progress.select("owner_id", "task_id", F.col("completed").alias("_done"), "link")
    status = (
        counted_tasks(stages, repositories, tasks, with_descriptions=with_descriptions)
        .join(prog, ["owner_id", "task_id"], "left")
        .withColumn("completed", F.coalesce(F.col("_done"), F.lit(False)))
    )
    cols = [
        "owner_id",
        "stage_id",
        "stage_title",
        "stage_order",
        "repo_id",
        "repo_title",
        "repo_order",
        "task_id",
        "task_title",
        "task_order",
        "completed",
        "link",
    ]
    if with_descriptions:
        cols += ["stage_description", "repo_description", "task_description"]
    return sorted_join(status.select(*cols))
