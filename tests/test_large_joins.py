"""Plans of joins whose tables are far larger than their files, and of jobs that read a long log."""

import pytest
from pyspark.sql import functions as F

from builders import one_repo_plan, write_tables
from gated_progress.operators import commands as C
from gated_progress.operators import plan
from gated_progress.plans import commands, history, snapshot


def planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def small(spark, scratch):
    stages, repos, tasks, progress = one_repo_plan(1, [None, None])
    write_tables(spark, scratch, plan_owners=[(1,)], plan_stages=stages, plan_repositories=repos, plan_tasks=tasks, task_progress=progress, command_log=[], checklist_metadata=[], repo_selections=[])
    return scratch


@pytest.mark.parametrize("job", [snapshot.task_status, snapshot.ordered_tasks, snapshot.owner_dashboard, snapshot.links_by_stage, snapshot.selection_cards])
def test_plan_tables_are_not_broadcast_for_their_small_files(spark, small, job):
    assert "Broadcast" not in planned(job(spark, small))


def test_replay_reads_the_log_once(spark, small):
    scans = [line for line in planned(commands.CommandReplay(spark, small).replayed).splitlines() if "FileScan" in line and "body#" in line]
    assert len(scans) == 1


@pytest.fixture
def replays(monkeypatch):
    """Gets the replays that a job makes."""
    made, replay = [], C.replay
    monkeypatch.setattr(C, "replay", lambda *args: made.append(replay(*args)) or made[-1])
    return made


@pytest.mark.parametrize(
    ("job", "links"),
    [
        (history.repo_completion_curves, False),
        (history.stage_reach_times, False),
        (history.owner_retention_cohorts, False),
        (commands.owner_activity_daily, False),
        (commands.stalled_owners, False),
        (commands.progress_change_feed, True),
        (commands.rejection_hotspots, False),
        (history.owner_progress_timeline, False),
        (commands.apply_command_log, True),
        (commands.reopen_churn, False),
        (commands.repo_completion_times, False),
        (commands.archive_command_log, True),
        (commands.progress_as_of_time, True),
    ],
)
def test_replay_shuffles_commands_once_and_links_only_if_needed(spark, small, replays, job, links):
    job(spark, small)
    assert replays and all(("link" in replay.columns) == links for replay in replays)
    # The only join is that of tasks and their progress.
    assert all(replay._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1 for replay in replays)


def test_titles_are_shuffled_once(spark, small):
    tasks = plan.first_tasks(commands.CommandReplay(spark, small).tables.plan_tasks)
    shuffled = next(line for line in planned(tasks).splitlines() if "partial_min" in line)
    assert shuffled.split("partial_min")[1].split("functions")[0].count(", title#") == 1


def test_only_commands_before_the_cutoff_are_joined_when_a_log_is_split(spark):
    log = spark.sql("SELECT id % 2 AS owner_id, id AS seq, timestamp_ntz '2026-01-01' + make_dt_interval(id) AS ts FROM range(100)")
    old, rest = C.split_log(log, F.lit("2026-03-02").cast("timestamp_ntz"))
    assert [old.count(), rest.count()] == [60, 40]
    assert "Union" in rest._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", [history.stage_reach_times, history.owner_progress_timeline])
def test_histories_read_stored_tasks(spark, small, job):
    names = {path.split("/")[-2] for path in job(spark, small).inputFiles()}
    assert names == {"replay.parquet", "counted_tasks.parquet"}
