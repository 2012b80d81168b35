"""Finding plan and progress rows that a database with keys and constraints would refuse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: In the order in which tables depend on each other: key column, and the column that names a row of the table before.
RULES = {"plan_stages": ("id", None), "plan_repositories": ("id", "stage_id"), "plan_tasks": ("id", "repository_id"), "task_progress": ("task_id", "task_id")}


def judge(table: DataFrame, key: str, parent: str | None, parents: DataFrame | None) -> DataFrame:
    """``table`` with ``reason``: null for rows that stay, else null_title, missing_parent or repeated_key.

    ``parents`` (owner_id, parent) are the rows that stay in the table before. Of rows
    with one key that break no other rule, the one with the lowest ordering, then the
    smallest title stays.
    """
    reason = F.lit(None).cast("string")
    if parent:
        known = parents.distinct().select("owner_id", F.col("parent").alias("_parent"), F.lit(True).alias("_known"))
        named = (table["owner_id"] == known["owner_id"]) & (table[parent] == known["_parent"])
        table = table.join(known, named, "left").select(*[table[c] for c in table.columns], "_known")
        reason = F.when(F.col("_known").isNull(), "missing_parent")
    if "title" in table.columns:
        reason = F.when(F.col("title").isNull(), "null_title").otherwise(reason)
    order = ["ordering", "title"] if "title" in table.columns else [key]
    sound = table.withColumn("reason", reason)
    place = F.row_number().over(Window.partitionBy("owner_id", key, F.col("reason").isNull()).orderBy(*order))
    repeated = F.when(place > 1, "repeated_key")
    return sound.withColumn("reason", F.coalesce("reason", repeated)).drop("_known")
