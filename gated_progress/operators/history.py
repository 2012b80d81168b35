"""What a replayed command log tells over time: burn-up lines, stages reached, completion curves, cohorts.

``replayed`` holds the judged commands (columns of the replay), ``status`` the counted
tasks with their completion before the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gated_progress.functions.expressions import elapsed_seconds

DAY_SECONDS = 86_400


def _accepted(replayed: DataFrame, status: DataFrame, *columns: str) -> DataFrame:
    """Accepted commands on counted tasks, with ``columns`` of their task."""
    return replayed.filter(F.col("verdict") == "accepted").join(status.select("owner_id", "task_id", *columns), ["owner_id", "task_id"])


def progress_timeline(replayed: DataFrame, status: DataFrame) -> DataFrame:
    """Per owner and day with an accepted command: counted tasks completed at its end, and all of them.

    A task's state at the end of a day comes from its command with the highest seq
    among those dated up to that day, so a late command counts on its own day unless
    one with a higher seq is dated no later. Days are first reduced to one row per
    task; an owner's line is the running sum of what each day changed.
    """
    before = status.select("owner_id", "task_id", F.col("completed").alias("at_start"))
    accepted = replayed.filter(F.col("verdict") == "accepted").join(before, ["owner_id", "task_id"])
    daily = accepted.groupBy("owner_id", "task_id", "at_start", F.to_date("ts").alias("day")).agg(
        F.max(F.struct("seq", "completed")).alias("last")
    )
    by_day = Window.partitionBy("owner_id", "task_id").orderBy("day")
    states = daily.withColumn("state", F.max("last").over(by_day)["completed"])
    change = F.col("state").cast("int") - F.coalesce(F.lag("state").over(by_day), "at_start").cast("int")
    changes = states.withColumn("change", change).groupBy("owner_id", "day").agg(F.sum("change").alias("change"))
    starts = status.groupBy("owner_id").agg(F.count_if("completed").alias("at_start"), F.count(F.lit(1)).alias("total"))
    running = F.sum("change").over(Window.partitionBy("owner_id").orderBy("day"))
    return changes.join(starts, "owner_id").select("owner_id", "day", (F.col("at_start") + running).alias("completed"), "total")


def stage_reach_times(replayed: DataFrame, status: DataFrame) -> DataFrame:
    """When each owner first reached a stage during the log, and how long the stage before it took.

    A stage is reached once no repository of an earlier stage is open. So only
    commands that complete or reopen a whole repository matter: each is an event of
    -1 or +1 for all later stages, and the first time that a stage's sum is zero it is reached.
    """
    stage = ["owner_id", "stage_id"]
    repos = status.groupBy(*stage, "stage_order", "repo_id").agg((~F.bool_and("completed")).cast("int").alias("open"))
    in_order = Window.partitionBy("owner_id").orderBy("stage_order", "stage_id")
    stages = repos.groupBy(*stage, "stage_order").agg(F.sum("open").alias("open")).select(
        *stage,
        F.row_number().over(in_order).alias("place"),
        F.lag("stage_id").over(in_order).alias("previous"),
        (F.sum("open").over(in_order) - F.col("open")).alias("open_before"),
    )
    accepted = _accepted(replayed.drop("repo_id"), status, "stage_id")
    turned = accepted.filter(F.col("repo_done_before") != F.col("repo_done_after")).select(
        *stage, "seq", "ts", F.when(F.col("repo_done_after"), -1).otherwise(1).alias("change")
    )
    events = turned.join(stages.select(*stage, F.col("place").alias("at")), stage).drop("stage_id")
    waiting = stages.filter(F.col("open_before") > 0)
    affected = waiting.join(events, "owner_id").filter(F.col("at") < F.col("place"))
    running = F.sum("change").over(Window.partitionBy(*stage).orderBy("seq"))
    reached = affected.withColumn("left", F.col("open_before") + running).filter(F.col("left") == 0).groupBy(*stage, "previous").agg(
        F.min(F.struct("seq", "ts")).alias("reached")
    )
    begun = accepted.groupBy("owner_id", F.col("stage_id").alias("previous")).agg(F.min(F.struct("seq", "ts")).alias("begun"))
    in_time = F.when(F.col("begun.seq") <= F.col("reached.seq"), F.col("begun.ts"))
    return reached.join(begun, ["owner_id", "previous"], "left").select(
        *stage, F.col("reached.ts").alias("reached_ts"), elapsed_seconds(F.col("reached.ts"), in_time).alias("previous_seconds")
    )


def completion_curves(replayed: DataFrame, status: DataFrame, log_end: DataFrame) -> DataFrame:
    """Kaplan-Meier curve of every repository over all owners: the share still unfinished after so many days.

    A case is an owner's repository that was unfinished before the log and had a
    command accepted. It runs from that command to the one that first completes the
    repository, or to the end of the log (``log_end``: one row with ``ts``).
    """
    repo = ["owner_id", "repo_id"]
    unfinished = status.groupBy(*repo).agg(F.bool_and("completed").alias("done")).filter(~F.col("done")).select(*repo)
    done = F.min(F.when(F.col("repo_done_after"), F.struct("seq", "ts")))["ts"].alias("finished_ts")
    cases = _accepted(replayed.drop("repo_id"), status, "repo_id").groupBy(*repo).agg(F.min(F.struct("seq", "ts"))["ts"].alias("start"), done)
    cases = cases.join(unfinished, repo, "left_semi").crossJoin(F.broadcast(log_end.select(F.col("ts").alias("log_end"))))
    seconds = elapsed_seconds(F.coalesce("finished_ts", "log_end"), F.col("start"))
    day = F.greatest(F.floor(seconds / DAY_SECONDS), F.lit(0)).cast("int").alias("day")
    lengths = cases.groupBy("repo_id", day).agg(F.count(F.lit(1)).alias("cases"), F.count("finished_ts").alias("finished"))
    longest_first = Window.partitionBy("repo_id").orderBy(F.desc("day"))
    risks = lengths.withColumn("at_risk", F.sum("cases").over(longest_first)).filter(F.col("finished") > 0)
    left = F.product(1 - F.col("finished") / F.col("at_risk")).over(Window.partitionBy("repo_id").orderBy("day"))
    return risks.select("repo_id", "day", "at_risk", "finished", left.alias("unfinished_share"))


def retention_cohorts(replayed: DataFrame) -> DataFrame:
    """By the month of owners' first accepted completion: how many of them complete tasks so many months later."""
    done = replayed.filter((F.col("verdict") == "accepted") & F.col("completed"))
    months = done.select("owner_id", F.to_date(F.date_trunc("month", "ts")).alias("month")).distinct()
    cohorts = months.groupBy("owner_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_owners"))
    after = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    active = months.join(cohorts, "owner_id").groupBy("cohort_month", after.alias("months_after")).agg(F.count(F.lit(1)).alias("active_owners"))
    return active.join(sizes, "cohort_month").select("cohort_month", "months_after", "cohort_owners", "active_owners")
