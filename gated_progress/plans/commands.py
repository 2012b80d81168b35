"""Jobs over the command log: parsing, judging, replay and what follows from it."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gated_progress.functions.expressions import elapsed_seconds, link_present, strip_blanks
from gated_progress.operators import commands as C
from gated_progress.operators import gates, plan
from gated_progress.operators.matching import closest_ids
from gated_progress.operators.scans import ROWS_PER_CHUNK, find_long_logs, running_max_before
from gated_progress.session import work_location
from gated_progress.sources.tables import Tables, read_table, write_table


@dataclass
class CommandReplay:
    """The parsed command log and its replay against the stored progress, built lazily.

    ``cutoff``, when given, keeps only commands with ``ts <= cutoff``. Logs of owners
    with over ``rows_per_chunk`` rows are replayed in chunks; a look at the log's
    keys tells whether there are any. ``links`` false leaves the links out of the
    replay, for jobs that only ask what was judged.
    """

    spark: SparkSession
    location: str
    cutoff: str | None = None
    rows_per_chunk: int = ROWS_PER_CHUNK
    links: bool = True

    @cached_property
    def tables(self) -> Tables:
        return Tables(self.spark, self.location)

    @cached_property
    def log(self) -> DataFrame:
        """The raw commands to replay; a job that replays only some of them sets its own."""
        log = self.tables.command_log
        return log if self.cutoff is None else log.filter(F.col("ts") <= F.lit(self.cutoff).cast("timestamp_ntz"))

    @cached_property
    def received(self) -> DataFrame:
        """The typed commands with their redelivered copies, which the replay skips by itself."""
        return C.parse_commands(self.log)

    @cached_property
    def parsed(self) -> DataFrame:
        return C.dedupe_commands(self.received)

    @cached_property
    def commands(self) -> DataFrame:
        return C.valid_commands(self.parsed)

    @cached_property
    def invalid(self) -> DataFrame:
        """The commands with an invalid body, each once."""
        return C.dedupe_commands(self.received.filter(~F.col("valid")))

    @cached_property
    def tasks(self) -> DataFrame:
        return plan.task_completion(plan.first_tasks(self.tables.plan_tasks, with_description=False), self.tables.task_progress)

    @cached_property
    def replayed(self) -> DataFrame:
        return C.replay(C.valid_commands(self.received), self.tasks, find_long_logs(self.log, self.rows_per_chunk), self.links)

    @cached_property
    def next_progress(self) -> DataFrame:
        return C.next_progress(self.tables.task_progress, self.replayed)

    def with_typed_log(self, output: str) -> CommandReplay:
        """The same replay on a typed copy of the log, written now, for jobs that read it repeatedly: each body is parsed once."""
        copy = CommandReplay(self.spark, self.location, self.cutoff, self.rows_per_chunk, self.links)
        copy.log = self.log
        typed = self.received.withColumn("body", F.when(~F.col("valid"), F.col("body")))
        copy.received = self.spark.read.parquet(write_table(typed, output, "typed_log"))
        return copy

    def stored(self) -> CommandReplay:
        """The same replay, with the judged commands written once and read back, for jobs that use them repeatedly."""
        copy = CommandReplay(self.spark, self.location, self.cutoff, self.rows_per_chunk, self.links)
        copy.replayed = self.spark.read.parquet(write_table(self.replayed, work_location(self.spark, "replay"), "replay"))
        return copy


def parse_command_log(spark: SparkSession, location: str, quarantine: str | None = None) -> DataFrame:
    """Typed command log, one row per (owner_id, seq), with invalid bodies quarantined.

    Invalid rows are written with their raw body to ``quarantine`` (a new
    folder under the checkpoint folder by default) and stay in the result with
    ``valid`` false.
    """
    parsed = C.dedupe_commands(C.parse_commands(read_table(spark, location, "command_log")))
    quarantine = quarantine or work_location(spark, "command_quarantine")
    C.quarantined_commands(parsed).write.mode("errorifexists").parquet(quarantine)
    return parsed.drop("body")


def dedupe_command_log(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Write the command log without redelivered copies and return the written rows."""
    output = output or work_location(spark, "deduped_command_log")
    path = write_table(C.dedupe_commands(read_table(spark, location, "command_log")), output, "command_log")
    return spark.read.schema(read_table(spark, location, "command_log").schema).parquet(path)


def dry_run_commands(spark: SparkSession, location: str) -> DataFrame:
    """Judge each valid command alone against the current snapshot; nothing is applied."""
    rp = CommandReplay(spark, location)
    judged = C.dry_run(rp.commands, gates.blocking_counts(rp.tasks))
    return judged.select("owner_id", "seq", "verdict")


def apply_command_log(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Replay the log; write verdicts, the quarantine and the next progress snapshot; return verdicts.

    Everything goes to new paths under ``output`` (a new folder under the
    checkpoint folder by default); the stored progress is never overwritten.
    The replay is written once and both outputs are derived from the written
    copy, which also cuts the lineage. Only accepted commands change progress.
    """
    output = output or work_location(spark, "apply_command_log")
    verdicts = write_table(write_replay(CommandReplay(spark, location), output).select("owner_id", "seq", "verdict"), output, "verdicts")
    return spark.read.parquet(verdicts)


def write_replay(rp: CommandReplay, output: str) -> DataFrame:
    """Write the judged commands, the ``quarantine`` of invalid bodies and the next ``task_progress``; return the first."""
    typed = rp.with_typed_log(output)
    replayed = rp.spark.read.parquet(write_table(typed.replayed, output, "replay"))
    write_table(C.quarantined_commands(typed.invalid), output, "quarantine")
    write_table(C.next_progress(rp.tables.task_progress, replayed), output, "task_progress")
    return replayed


def archive_command_log(spark: SparkSession, location: str, cutoff: str = "2026-07-01 00:00:00", output: str | None = None) -> DataFrame:
    """Fold the old part of the log into the stored progress, so that later replays read only the rest.

    An owner's old part ends before their first command, by seq, from ``cutoff``
    on. Late commands that arrived after that one stay, as the order of arrival
    decides verdicts. Under ``output`` (a new folder under the checkpoint folder
    by default) go the archived commands, the rest as the next ``command_log``,
    both with all copies and invalid bodies, and the next ``task_progress``.
    Replaying the rest on it gives what replaying the whole log would have
    given, and a second run archives nothing.

    Returns per owner in the log: archived and remaining (distinct commands),
    accepted (among the archived) and completed (rows of the next progress).
    """
    output = output or work_location(spark, "archive_command_log")
    log = read_table(spark, location, "command_log")
    archived, rest = C.split_log(log, F.lit(cutoff).cast("timestamp_ntz"))
    archived = spark.read.schema(log.schema).parquet(write_table(archived, output, "archived_commands"))
    rest = spark.read.schema(log.schema).parquet(write_table(rest, output, "command_log"))

    rp = CommandReplay(spark, location)
    rp.log = archived
    replayed = spark.read.parquet(write_table(rp.with_typed_log(output).replayed, output, "replay"))
    progress = write_table(C.next_progress(rp.tables.task_progress, replayed), output, "task_progress")

    def commands(part: DataFrame, old: bool) -> DataFrame:
        return part.select("owner_id", "seq").distinct().select("owner_id", F.lit(old).alias("old"))

    counts = commands(archived, True).unionByName(commands(rest, False)).groupBy("owner_id")
    counts = counts.agg(F.count_if("old").alias("archived"), F.count_if(~F.col("old")).alias("remaining"))
    accepted = replayed.filter(F.col("verdict") == "accepted").groupBy("owner_id").agg(F.count(F.lit(1)).alias("accepted"))
    completed = spark.read.parquet(progress).filter("completed").groupBy("owner_id").agg(F.count(F.lit(1)).alias("completed"))
    return counts.join(accepted, "owner_id", "left").join(completed, "owner_id", "left").fillna(0, ["accepted", "completed"])


def match_unknown_tasks(spark: SparkSession, location: str) -> DataFrame:
    """For every unknown task id in valid commands: how many sent it, and the owner's task id that is closest to it.

    Owners without tasks are left out, as nothing can be suggested to them. Only
    commands with an unknown id have their body parsed.
    """
    t = Tables(spark, location)
    ids = t.plan_tasks.select("owner_id", F.col("id").alias("task_id")).distinct()
    unknown = t.command_log.join(ids, ["owner_id", "task_id"], "left_anti")
    valid = C.valid_commands(C.dedupe_commands(C.parse_commands(unknown)))
    sent = valid.groupBy("owner_id", "task_id").agg(F.count(F.lit(1)).alias("commands"))
    return closest_ids(sent, ids)


def _verdicts_with_invalid(rp: CommandReplay) -> DataFrame:
    invalid = rp.invalid.select("owner_id", "seq", "ts", F.lit("invalid").alias("verdict"))
    return rp.replayed.select("owner_id", "seq", "ts", "verdict").unionByName(invalid)


def verdict_daily_counts(spark: SparkSession, location: str) -> DataFrame:
    """Commands per day of client time and verdict; invalid bodies count as 'invalid'."""
    rp = CommandReplay(spark, location, links=False)
    return (
        _verdicts_with_invalid(rp)
        .groupBy(F.to_date("ts").alias("day"), "verdict")
        .agg(F.count(F.lit(1)).alias("commands"))
    )


def rejection_hotspots(spark: SparkSession, location: str, limit: int = 100) -> DataFrame:
    """The tasks with the most blocked or link_required completion attempts."""
    rp = CommandReplay(spark, location, links=False)
    counts = (
        rp.replayed.filter(F.col("verdict").isin("blocked", "link_required"))
        .groupBy("owner_id", "task_id")
        .agg(F.count_if(F.col("verdict") == "blocked").alias("blocked"), F.count_if(F.col("verdict") == "link_required").alias("link_required"))
        .withColumn("_rejections", F.col("blocked") + F.col("link_required"))
    )
    order = [F.col("_rejections").desc(), F.col("owner_id").asc(), F.col("task_id").asc()]
    top = counts.orderBy(*order).limit(limit)
    from pyspark.sql import Window

    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "owner_id", "task_id", "blocked", "link_required"
    )


def progress_change_feed(spark: SparkSession, location: str) -> DataFrame:
    """Progress rows that the replay created or changed."""
    rp = CommandReplay(spark, location)
    return C.progress_changes(rp.tables.task_progress, rp.next_progress)


def progress_as_of_time(spark: SparkSession, location: str, cutoff: str = "2026-07-01 00:00:00") -> DataFrame:
    """Progress as it stood at ``cutoff``: commands with ts <= cutoff replayed in seq order."""
    return CommandReplay(spark, location, cutoff=cutoff).next_progress


def reopen_churn(spark: SparkSession, location: str) -> DataFrame:
    """Tasks reopened during the log, with how often they were completed again."""
    rp = CommandReplay(spark, location, links=False)
    accepted = rp.replayed.filter(F.col("verdict") == "accepted")
    counts = accepted.groupBy("owner_id", "task_id").agg(
        F.count_if(~F.col("completed") & F.col("was_completed")).alias("reopens"),
        F.count_if(F.col("completed") & ~F.col("was_completed") & F.col("was_ever_completed")).alias("recompletions"),
    )
    return counts.filter(F.col("reopens") > 0)


def repo_completion_times(spark: SparkSession, location: str) -> DataFrame:
    """When each repository became fully complete through the log, and how long it took.

    A repository completes at the accepted command after which all its tasks
    are completed, if they were not already; after a reopen the last such
    moment counts. Time runs from the repository's first accepted command.
    Only repositories with counted tasks (their stage exists) take part.
    """
    rp = CommandReplay(spark, location, links=False)
    accepted = rp.replayed.filter(F.col("verdict") == "accepted")
    per_repo = accepted.groupBy("owner_id", "repo_id").agg(
        F.min_by("ts", "seq").alias("first_ts"),
        F.max_by(F.when(~F.col("repo_done_before") & F.col("repo_done_after"), F.col("ts")), F.when(~F.col("repo_done_before") & F.col("repo_done_after"), F.col("seq"))).alias("completed_ts"),
    )
    t = rp.tables
    counted = plan.first_repositories(t.plan_repositories).select("owner_id", F.col("id").alias("repo_id"), "stage_id").join(
        plan.first_stages(t.plan_stages).select("owner_id", F.col("id").alias("stage_id")), ["owner_id", "stage_id"], "left_semi"
    )
    done = per_repo.filter(F.col("completed_ts").isNotNull()).join(counted.select("owner_id", "repo_id"), ["owner_id", "repo_id"], "left_semi")
    return done.select(
        "owner_id", "repo_id", "completed_ts", "first_ts", elapsed_seconds("completed_ts", "first_ts").alias("seconds")
    )


def owner_activity_daily(spark: SparkSession, location: str) -> DataFrame:
    """Per owner and day of client time: commands received and completions and reopens accepted."""
    rp = CommandReplay(spark, location, links=False)
    verdicts = rp.replayed.select("owner_id", "seq", "ts", "completed", "verdict").unionByName(
        rp.invalid.select("owner_id", "seq", "ts", "completed", F.lit("invalid").alias("verdict"))
    )
    accepted = F.col("verdict") == "accepted"
    return verdicts.groupBy("owner_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("commands"),
        F.count_if(accepted & F.col("completed")).alias("accepted_completions"),
        F.count_if(accepted & ~F.col("completed")).alias("accepted_reopens"),
    )


def stalled_owners(spark: SparkSession, location: str, as_of: str = "2026-10-01 00:00:00", days: int = 30) -> DataFrame:
    """Owners with unfinished plans and no accepted command in the ``days`` before ``as_of``."""
    from gated_progress.plans.snapshot import PlanSnapshot

    rp = CommandReplay(spark, location, cutoff=as_of, links=False)
    after = rp.next_progress
    t = rp.tables
    status = plan.task_status(t.plan_stages, t.plan_repositories, t.plan_tasks, after)
    open_tasks = status.groupBy("owner_id").agg(F.count_if(~F.col("completed")).alias("open_tasks")).filter("open_tasks > 0")
    last = rp.replayed.filter(F.col("verdict") == "accepted").groupBy("owner_id").agg(F.max("ts").alias("last_accepted_ts"))
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    window_start = as_of_ts - F.expr(f"INTERVAL {int(days)} DAYS")
    owners = PlanSnapshot(spark, location).owners.select("owner_id")
    return (
        owners.join(open_tasks, "owner_id")
        .join(last, "owner_id", "left")
        .filter(F.col("last_accepted_ts").isNull() | (F.col("last_accepted_ts") <= window_start))
        .select("owner_id", "last_accepted_ts", F.col("open_tasks").cast("bigint"))
    )


def late_command_report(spark: SparkSession, location: str, hours: int = 1, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Commands whose client time is over ``hours`` earlier than that of a command that arrived before."""
    log = C.dedupe_commands(read_table(spark, location, "command_log")).select("owner_id", "seq", "ts")
    with_prior = running_max_before(log, "ts", rows_per_chunk).withColumnRenamed("prior_max", "_prior")
    late = with_prior.filter(F.col("ts") < F.col("_prior") - F.expr(f"INTERVAL {int(hours)} HOURS"))
    return late.select("owner_id", "seq", "ts", elapsed_seconds("_prior", "ts").alias("lateness_seconds"))


def evidence_link_reuse(spark: SparkSession, location: str) -> DataFrame:
    """Links given as evidence for more than one task, within or across owners (compared trimmed)."""
    prog = read_table(spark, location, "task_progress")
    used = prog.filter(F.col("completed") & link_present("link")).select(
        "owner_id", "task_id", strip_blanks("link").alias("link")
    )
    return (
        used.groupBy("link")
        .agg(F.count(F.lit(1)).alias("uses"), F.count_distinct("owner_id").alias("owners"))
        .filter(F.col("uses") >= 2)
    )


def approx_daily_active_owners(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct owners sending commands per day of client time (HyperLogLog++)."""
    log = read_table(spark, location, "command_log")
    return log.groupBy(F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct("owner_id", 0.01).cast("bigint").alias("owners_estimate")
    )


def approx_top_blocked_tasks(spark: SparkSession, location: str, limit: int = 50) -> DataFrame:
    """Task ids with the most blocked completion attempts across owners (dry-run verdicts).

    Counts are exact: a grouped count with map-side combining shuffles one row
    per task id and partition, which is what a sketch would send too, so the
    result is within any error bound a sketch would promise.
    """
    rp = CommandReplay(spark, location)
    judged = C.dry_run(rp.commands, gates.blocking_counts(rp.tasks))
    counts = judged.filter(F.col("verdict") == "blocked").groupBy("task_id").agg(F.count(F.lit(1)).alias("blocked_estimate"))
    return counts.orderBy(F.col("blocked_estimate").desc(), F.col("task_id").asc()).limit(limit)
