"""Command parsing, dry run and ordered replay against a sequential model and hand-made logs."""

import datetime as dt
import json
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import sequential_model as model
from builders import T0, one_repo_plan, write_tables
from helpers import data_dir
from gated_progress.plans import commands


@pytest.mark.parametrize("rows_per_chunk", [1_000_000, 150])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_equals_sequential_model(spark, folder, rows_per_chunk):
    location = data_dir(folder)
    def read(name):
        return pq.read_table(f"{location}/{name}.parquet").to_pandas()

    verdicts, state = model.replay(read("command_log"), read("plan_tasks"), read("task_progress"))
    replay = commands.CommandReplay(spark, location, rows_per_chunk=rows_per_chunk)
    got = {(r.owner_id, r.seq): r.verdict for r in replay.replayed.select("owner_id", "seq", "verdict").collect()}
    assert got == verdicts
    after = {(r.owner_id, r.task_id): (r.completed, r.link) for r in replay.next_progress.collect()}
    assert after == {k: (v[0], v[2] if isinstance(v[2], str) else None) for k, v in state.items()}


def _log(rows):
    """Commands (owner, seq, repo, task, body dict or raw text), one minute apart."""
    out = []
    for owner, seq, repo, task, body in rows:
        text = body if isinstance(body, str) or body is None else json.dumps(body)
        out.append((owner, seq, T0 + dt.timedelta(minutes=seq), repo, task, text))
    return out


def _run(spark, location, log, completed=(None, None, None)):
    stages, repos, tasks, progress = one_repo_plan(1, list(completed))
    write_tables(spark, location, plan_owners=[(1,)], plan_stages=stages, plan_repositories=repos, plan_tasks=tasks, task_progress=progress, command_log=log)
    replay = commands.CommandReplay(spark, location)
    verdicts = [r.verdict for r in replay.replayed.orderBy("seq").collect()]
    return verdicts, replay


def test_sequence_scenario(spark, scratch):
    link = {"completed": True, "link": "https://example.org/pr/1"}
    log = _log([(1, 1, "r1", "r1-2", link), (1, 2, "r1", "r1-1", link), (1, 3, "r1", "r1-2", link)])
    verdicts, replay = _run(spark, scratch, log)
    assert verdicts == ["blocked", "accepted", "accepted"]
    done = {r.task_id: (r.completed, r.link) for r in replay.next_progress.collect()}
    assert done["r1-1"][0] and done["r1-2"] == (True, "https://example.org/pr/1")


def test_reopen_does_not_cascade_and_blocks_again(spark, scratch):
    ok = {"completed": True, "link": "first"}
    log = _log(
        [(1, 1, "r1", "r1-1", ok), (1, 2, "r1", "r1-2", ok), (1, 3, "r1", "r1-1", {"completed": False, "link": "ignored"}),
         (1, 4, "r1", "r1-2", {"completed": True, "link": "second"})]
    )
    verdicts, replay = _run(spark, scratch, log)
    assert verdicts == ["accepted", "accepted", "accepted", "blocked"]
    state = {r.task_id: (r.completed, r.link, r.completed_at) for r in replay.next_progress.collect()}
    assert state["r1-1"] == (False, None, None)
    assert state["r1-2"][:2] == (True, "first")


def test_static_verdicts_and_blank_links(spark, scratch):
    # Made up for the test: blank links, wrong-case ids, a string boolean, a cut-off body and a null body.
    log = _log(
        [
            (1, 1, "r1", "r1-1", {"completed": True, "link": ""}),
            (1, 2, "r1", "r1-1", {"completed": True, "link": "\t"}),
            (1, 3, "r1", "r1-1", {"completed": True, "link": " "}),
            (1, 4, "r1", "r1-1", {"completed": True}),
            (1, 5, "r1", "R1-1", {"completed": False}),
            (1, 6, "r9", "r1-1", {"completed": False}),
            (1, 7, "r1", "r1-2", {"completed": True}),
            (1, 8, "r1", "r1-1", {"completed": "yes", "link": "x"}),
            (1, 9, "r1", "r1-1", '{"completed": tru'),
            (1, 10, "r1", "r1-1", None),
        ]
    )
    verdicts, _ = _run(spark, scratch, log)
    assert verdicts == ["link_required"] * 4 + ["unknown_task", "wrong_repository", "blocked"]


def test_dry_run_judges_each_command_alone(spark, scratch):
    ok = {"completed": True, "link": "x"}
    log = _log([(1, 1, "r1", "r1-1", ok), (1, 2, "r1", "r1-2", ok)])
    replay_verdicts, _ = _run(spark, scratch, log)
    assert replay_verdicts == ["accepted", "accepted"]
    dry = [r.verdict for r in commands.dry_run_commands(spark, scratch).orderBy("seq").collect()]
    assert dry == ["accepted", "blocked"]


def test_parse_keeps_links_exactly_and_types_bodies(spark, scratch):
    # Made up for the test: an extra field, a numeric "boolean" and a redelivered copy.
    log = _log([(1, 1, "r1", "r1-1", '{"link": " x ", "completed": true, "extra": 1}'), (1, 2, "r1", "r1-1", '{"completed": 1}'), (1, 2, "r1", "r1-1", '{"completed": 1}')])
    write_tables(spark, scratch, command_log=log)
    parsed = commands.parse_command_log(spark, scratch, quarantine=f"{scratch}/q").orderBy("seq").collect()
    assert [(r.completed, r.link, r.valid) for r in parsed] == [(True, " x ", True), (None, None, False)]
    assert spark.read.parquet(f"{scratch}/q").count() == 1


def test_late_commands_report(spark, scratch):
    base = dt.datetime(2026, 5, 1)
    log = [
        (1, 1, base, "r1", "t", None),
        (1, 2, base + dt.timedelta(hours=5), "r1", "t", None),
        (1, 3, base + dt.timedelta(hours=3), "r1", "t", None),
        (1, 4, base + dt.timedelta(hours=4, minutes=30), "r1", "t", None),
        (2, 1, base, "r1", "t", None),
    ]
    write_tables(spark, scratch, command_log=log + log[:1])
    late = commands.late_command_report(spark, scratch, rows_per_chunk=2).orderBy("seq").collect()
    assert [(r.seq, r.lateness_seconds) for r in late] == [(3, 7200)]


def test_link_reuse_compares_trimmed(spark, scratch):
    progress = [(1, "a", True, T0, " https://x.example "), (2, "b", True, T0, "https://x.example"), (3, "c", True, T0, "　")]
    write_tables(spark, scratch, task_progress=progress)
    got = [tuple(r) for r in commands.evidence_link_reuse(spark, scratch).collect()]
    assert got == [("https://x.example", 2, 2)]


def test_apply_writes_snapshots(spark, scratch):
    ok = {"completed": True, "link": "x"}
    stages, repos, tasks, progress = one_repo_plan(1, [None, None, None])
    write_tables(spark, scratch, plan_owners=[(1,)], plan_stages=stages, plan_repositories=repos, plan_tasks=tasks, task_progress=progress,
                 command_log=_log([(1, 1, "r1", "r1-1", ok), (1, 2, "r1", "r1-1", "{bad")]))  # second body is made-up broken JSON
    out = f"{scratch}/out"
    verdicts = commands.apply_command_log(spark, scratch, output=out)
    assert [r.verdict for r in verdicts.collect()] == ["accepted"]
    assert spark.read.parquet(f"{out}/task_progress.parquet").filter(F.col("completed")).count() == 1
    assert spark.read.parquet(f"{out}/quarantine.parquet").count() == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_churn_and_repo_completion_equal_sequential_model(spark, folder):
    location = data_dir(folder)

    def read(name):
        return pq.read_table(f"{location}/{name}.parquet").to_pandas()

    churn, completions = model.replay_events(read("command_log"), read("plan_tasks"), read("task_progress"), read("plan_stages"), read("plan_repositories"))
    got_churn = {(r.owner_id, r.task_id): (r.reopens, r.recompletions) for r in commands.reopen_churn(spark, location).collect()}
    assert got_churn == churn
    got_times = {(r.owner_id, r.repo_id): (r.completed_ts, r.first_ts) for r in commands.repo_completion_times(spark, location).collect()}
    assert {k: tuple(v) for k, v in got_times.items()} == {k: (a.to_pydatetime(), b.to_pydatetime()) for k, (a, b) in completions.items()}


def test_progress_as_of_time_equals_sequential_model(spark):
    location = data_dir("odd")

    def read(name):
        return pq.read_table(f"{location}/{name}.parquet").to_pandas()

    cutoff = "2026-06-15 12:00:00"
    _, state = model.replay(read("command_log"), read("plan_tasks"), read("task_progress"), cutoff=cutoff)
    got = {(r.owner_id, r.task_id): (r.completed, r.link) for r in commands.progress_as_of_time(spark, location, cutoff=cutoff).collect()}
    assert got == {k: (v[0], v[2] if isinstance(v[2], str) else None) for k, v in state.items()}


def test_chunks_find_the_state_that_earlier_ones_left(spark, scratch):
    """Random commands on few tasks, with ties in ordering: all replay columns agree whether or not the log is cut."""
    draw = random.Random(5)
    stages, repos, tasks, progress = one_repo_plan(1, [True, None, False, True, None, None], orderings=[1, 1, 2, 3, 3, 4])
    log = _log([(1, n, "r1", f"r1-{draw.randint(1, 6)}", {"completed": draw.random() < 0.8, "link": draw.choice(["x", "x", "x", ""])}) for n in range(1, 1500)])
    write_tables(spark, scratch, plan_owners=[(1,)], plan_stages=stages, plan_repositories=repos, plan_tasks=tasks, task_progress=progress, command_log=log)
    whole, cut = [commands.CommandReplay(spark, scratch, rows_per_chunk=n).replayed.orderBy("seq").collect() for n in (10_000, 20)]
    assert len(whole) == 1499 and {r.verdict for r in whole} == {"accepted", "blocked", "link_required"}
    assert cut == whole
