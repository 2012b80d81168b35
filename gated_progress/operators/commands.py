"""Completion commands: parsing, judging and ordered replay.

A command asks to complete (with an evidence link) or reopen one task. Checks,
first failure wins:

1. ``unknown_task``      no task of the owner has exactly this id
2. ``wrong_repository``  the task's repository is not the command's repo_id
3. ``blocked``           completing while a task of that repository with
                         strictly lower ordering is incomplete
4. ``link_required``     completing without a present link
5. ``accepted``

Check 3 depends on every earlier accepted command of the same repository, which
no window can express, so the replay folds each owner's commands in ``seq``
order. The owner's tasks lie beside them, which settles the other checks without a
join. Long logs are cut into chunks that are folded side by side, each from the
state that the chunks before it lead to.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from gated_progress.functions.expressions import link_present, whole_json
from gated_progress.operators import replay_fold
from gated_progress.operators.replay_fold import COMMAND, EFFECT_SCHEMA, FOLD_INPUT, FOUND, REPLAY_SCHEMA, STATE_SCHEMA, STORED, fold_effects, fold_partitions, fold_states
from gated_progress.operators.scans import seq_chunks

# The fold runs in Python workers; ship its small module with the task so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(replay_fold)

VERDICTS = ("unknown_task", "wrong_repository", "blocked", "link_required", "accepted")


def dedupe_commands(log: DataFrame) -> DataFrame:
    """One row per (owner_id, seq); redelivered copies are identical, so any copy will do."""
    return log.dropDuplicates(["owner_id", "seq"])


def split_log(log: DataFrame, cutoff: Column) -> tuple[DataFrame, DataFrame]:
    """(old, rest): each owner's rows before their first one, by seq, whose ts is at or after ``cutoff``, and the others.

    An owner without such a row is old as a whole. Rows dated from ``cutoff`` on are
    never old, so only the earlier ones are joined with their owner's first such row.
    """
    first = log.filter(F.col("ts") >= cutoff).groupBy("owner_id").agg(F.min("seq").alias("_first"))
    recent = F.coalesce((F.col("ts") >= cutoff) & F.col("owner_id").isNotNull() & F.col("seq").isNotNull(), F.lit(False))
    marked = log.filter(~recent).join(first, "owner_id", "left")
    old = F.col("_first").isNull() | (F.col("seq") < F.col("_first"))
    return marked.filter(old).select(log.columns), log.filter(recent).unionByName(marked.filter(~old).select(log.columns))


def parse_commands(log: DataFrame) -> DataFrame:
    """Type raw command rows: split the JSON body into ``completed`` and ``link``.

    A body is valid when it is a JSON object whose ``completed`` is a JSON
    boolean and whose ``link``, if given, is a string or null. The two fields are
    read as VARIANTs, so a string "true" or a number never passes as a boolean.
    Field order, spacing and extra fields do not matter; of a repeated field the
    last one counts. Invalid rows keep their raw ``body`` and get null
    ``completed`` and ``link``; ``valid`` tells them apart.

    Parse before removing copies: a later filter on ``valid`` then stays above
    the grouping instead of parsing every body once more.
    """
    fields = whole_json("body", "struct<completed: variant, link: variant>", '{"completed":"?"}')
    parsed = log.withColumn("_v", fields)
    done, link = F.col("_v.completed"), F.col("_v.link")
    # An object that repeats a key is no VARIANT and reads as null, but as a link it is still there.
    no_link = link.isNull() & F.get_json_object("body", "$.link").isNull()
    valid = (F.schema_of_variant(done) == "BOOLEAN") & (F.schema_of_variant(link).isin("STRING", "VOID") | no_link)
    typed = parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))
    return typed.select(
        "owner_id",
        "seq",
        "ts",
        "repo_id",
        "task_id",
        F.when(F.col("valid"), F.try_variant_get(done, "$", "boolean")).alias("completed"),
        F.when(F.col("valid"), F.try_variant_get(link, "$", "string")).alias("link"),
        "valid",
        "body",
    )


def valid_commands(parsed: DataFrame) -> DataFrame:
    """The typed commands that may be judged."""
    return parsed.filter("valid").select("owner_id", "seq", "ts", "repo_id", "task_id", "completed", "link")


def quarantined_commands(parsed: DataFrame) -> DataFrame:
    """Rows with an invalid or null body, with their raw text."""
    return parsed.filter(~F.col("valid")).select("owner_id", "seq", "ts", "repo_id", "task_id", "body")


def dry_run(commands: DataFrame, tasks_with_blockers: DataFrame) -> DataFrame:
    """Judge every command on its own against one snapshot; adds ``verdict``.

    ``tasks_with_blockers`` is the output of gates.blocking_counts.
    """
    plan = tasks_with_blockers.select(
        "owner_id", F.col("id").alias("task_id"), "repository_id", "blockers"
    )
    joined = commands.join(plan, ["owner_id", "task_id"], "left")
    verdict = (
        F.when(F.col("repository_id").isNull(), F.lit("unknown_task"))
        .when(F.col("repository_id") != F.col("repo_id"), F.lit("wrong_repository"))
        .when(F.col("completed") & (F.col("blockers") > 0), F.lit("blocked"))
        .when(F.col("completed") & ~link_present("link"), F.lit("link_required"))
        .otherwise(F.lit("accepted"))
    )
    return joined.withColumn("verdict", verdict).drop("repository_id", "blockers")


def _in_every_chunk(task_rows: DataFrame, long: DataFrame) -> DataFrame:
    """The tasks, copied to every chunk of their owner's log."""
    chunk = F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("chunks", F.lit(1)) - 1))
    return task_rows.join(F.broadcast(long), "owner_id", "left").withColumn("chunk", chunk).select(task_rows.columns)


def _states_of_later_chunks(command_rows: DataFrame, task_rows: DataFrame, long: DataFrame) -> DataFrame:
    """The tasks of every repository with commands in a chunk, as the chunk finds them (STATE_SCHEMA); an owner's first chunk is left out."""
    columns = ["owner_id", "chunk", "kind", "seq", "repo_id", "task_id", "ordering", "completed", "link_ok"]
    # Named one by one, the few owners are picked out while reading, before bodies are parsed and tasks shuffled.
    cut = F.col("owner_id").isin([row.owner_id for row in long.select("owner_id").collect()])
    commands, tasks = command_rows.select(columns).filter(cut), task_rows.select(columns).filter(cut)
    effects = (
        commands.unionByName(_in_every_chunk(tasks, long))
        .repartition("owner_id", "chunk")
        .sortWithinPartitions("owner_id", "chunk", "kind", "seq")
        .mapInPandas(fold_effects, EFFECT_SCHEMA)
    )
    key = ["owner_id", "repo_key"]
    return (
        tasks.select("owner_id", F.col("repo_id").alias("repo_key"), "chunk", F.lit(0).alias("kind"), "task_id", "ordering", "completed", F.lit(None).cast("string").alias("effect"))
        .unionByName(effects.select("*", F.lit(1).alias("kind"), F.lit(None).cast("string").alias("task_id"), F.lit(0).alias("ordering"), F.lit(False).alias("completed")))
        .repartition(*key)
        .sortWithinPartitions(*key, "kind", "chunk")
        .mapInPandas(fold_states, STATE_SCHEMA)
    )


def replay(commands: DataFrame, tasks_with_completion: DataFrame, long: DataFrame | None = None, links: bool = True) -> DataFrame:
    """Apply valid commands per owner in ascending seq from the starting progress; copies count once.

    ``tasks_with_completion`` holds de-duplicated plan tasks (owner_id, id,
    repository_id, ordering, completed). Returns one row per command with its
    verdict and the replay columns of REPLAY_SCHEMA. ``long`` (from
    scans.find_long_logs) names the owners whose logs are cut into chunks. Links are
    the longest part of a command; without ``links`` they are left out of the
    shuffle and of the result.

    Plan: commands are unioned with the task rows, hash partitioned by (owner_id,
    chunk) and sorted so that an owner's tasks precede the commands in seq order;
    an Arrow-batched fold then walks each partition once. So the log is shuffled
    once, and redelivered copies, which end up side by side, need no shuffle of
    their own. Only the commands of long logs pass through Python a second time,
    without their links, to find the states that their chunks begin with.
    """
    chunked = commands.withColumn("chunk", F.lit(0).cast("bigint")) if long is None else seq_chunks(commands, long)
    command_rows = chunked.select(
        "owner_id",
        "chunk",
        F.lit(COMMAND).alias("kind"),
        "seq",
        "ts",
        "repo_id",
        "task_id",
        F.lit(0).alias("ordering"),
        "completed",
        (F.col("link") if links else F.lit(None).cast("string")).alias("link"),
        link_present("link").alias("link_ok"),
        F.lit(False).alias("ever"),
    )
    known = tasks_with_completion.dropna(subset=["owner_id", "id", "repository_id"])
    task_rows = known.select(
        "owner_id",
        F.lit(0).cast("bigint").alias("chunk"),
        F.lit(STORED).alias("kind"),
        F.lit(0).cast("bigint").alias("seq"),  # a null would turn the column into floats in Python
        F.lit(None).cast("timestamp_ntz").alias("ts"),
        F.col("repository_id").alias("repo_id"),
        F.col("id").alias("task_id"),
        F.col("ordering").cast("int").alias("ordering"),
        "completed",
        F.lit(None).cast("string").alias("link"),
        F.lit(None).cast("boolean").alias("link_ok"),
        F.col("completed").alias("ever"),
    )
    if long is None:
        rows = command_rows.unionByName(task_rows)
    else:
        found = _states_of_later_chunks(command_rows, task_rows, long).withColumnRenamed("repo_key", "repo_id")
        found = found.select("*", F.lit(FOUND).alias("kind"), F.lit(0).cast("bigint").alias("seq"))
        rows = command_rows.unionByName(_in_every_chunk(task_rows, long)).unionByName(found, allowMissingColumns=True)
    judged = (
        rows.select(FOLD_INPUT)
        .repartition("owner_id", "chunk")
        .sortWithinPartitions("owner_id", "chunk", "kind", "seq")
        .mapInPandas(fold_partitions, REPLAY_SCHEMA)
    )
    return judged if links else judged.drop("link")


def next_progress(progress: DataFrame, replayed: DataFrame) -> DataFrame:
    """The progress snapshot after the accepted commands.

    The last accepted command per task wins as a whole row: completing sets
    time and link, reopening clears both. Missing rows are inserted; tasks
    without an accepted command keep their row unchanged. After a replay without
    links the result has none either.
    """
    if "link" not in replayed.columns:
        progress, replayed = (df.withColumn("link", F.lit(None).cast("string")) for df in (progress, replayed))
    last = (
        replayed.filter(F.col("verdict") == "accepted")
        .groupBy("owner_id", "task_id")
        .agg(F.max_by(F.struct("completed", "ts", "link"), "seq").alias("_new"))
    )
    merged = progress.join(last, ["owner_id", "task_id"], "full_outer")
    has_new = F.col("_new").isNotNull()
    return merged.select(
        "owner_id",
        "task_id",
        F.when(has_new, F.col("_new.completed")).otherwise(F.col("completed")).alias("completed"),
        F.when(has_new, F.when(F.col("_new.completed"), F.col("_new.ts"))).otherwise(F.col("completed_at")).alias("completed_at"),
        F.when(has_new, F.when(F.col("_new.completed"), F.col("_new.link"))).otherwise(F.col("link")).alias("link"),
    )


def progress_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` that are new or differ from ``before`` in completed, completed_at or link."""
    b = before.select(
        "owner_id", "task_id", F.col("completed").alias("_bc"), F.col("completed_at").alias("_bt"), F.col("link").alias("_bl"), F.lit(True).alias("_had")
    )
    joined = after.join(b, ["owner_id", "task_id"], "left")
    changed = (
        F.col("_had").isNull()
        | ~F.col("completed").eqNullSafe(F.col("_bc"))
        | ~F.col("completed_at").eqNullSafe(F.col("_bt"))
        | ~F.col("link").eqNullSafe(F.col("_bl"))
    )
    return joined.filter(changed).select(
        "owner_id",
        "task_id",
        F.col("_bc").alias("completed_before"),
        F.col("completed").alias("completed_after"),
        F.col("link").alias("link_after"),
        F.col("completed_at").alias("completed_at_after"),
    )
