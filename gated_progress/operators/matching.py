"""Finding the task that a mistyped id most likely meant."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gated_progress.functions.expressions import strip_blanks
from gated_progress.sources.tables import sorted_join

#: Task ids that are compared with a sent id at once.
BLOCK = 1000


def loose_id(task_id: Column | str) -> Column:
    """The id without blanks around it, its letters A-Z in lower case."""
    return F.translate(strip_blanks(task_id), ascii_uppercase, ascii_lowercase)


def closest_ids(sent: DataFrame, ids: DataFrame, block: int = BLOCK) -> DataFrame:
    """Adds suggested_id, the owner's id with the fewest single-character edits from ``task_id``, and that ``distance``.

    Both tables have distinct (owner_id, task_id). Case and surrounding blanks
    don't count, and ties go to the smallest id. Rows of owners without ids drop out.

    An owner's ids are packed into blocks of about ``block``, so a sent id
    meets one row per block and not one per task, and no block grows with a plan.
    """
    blocks = ids.groupBy("owner_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).alias("_blocks"))
    packed = (
        ids.join(blocks, "owner_id")
        .groupBy("owner_id", F.pmod(F.xxhash64("task_id"), F.col("_blocks")).alias("_block"))
        .agg(F.collect_list(F.struct(F.col("task_id").alias("id"), loose_id("task_id").alias("loose"))).alias("_ids"))
    )
    distances = F.transform("_ids", lambda known: F.struct(F.levenshtein(F.col("_loose"), known["loose"]).alias("distance"), known["id"].alias("id")))
    nearest = sent.withColumn("_loose", loose_id("task_id")).join(sorted_join(packed), "owner_id").select(*sent.columns, F.array_min(distances).alias("_nearest"))
    best = nearest.groupBy(*sent.columns).agg(F.min("_nearest").alias("_nearest"))
    return best.select(*sent.columns, F.col("_nearest.id").alias("suggested_id"), F.col("_nearest.distance").alias("distance"))
