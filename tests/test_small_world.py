"""Reports on three hand-made owners, with results worked out by hand.

Owner 1 has stages s1 (repositories a, b) and s2 (repository c) and has completed a-1
and, out of order, a-3. Owner 2 has completed a plan of two tasks. Owner 3 has no plan.
"""

import datetime as dt
import json

import pytest

from builders import one_repo_plan, write_tables
from helpers import rows
from gated_progress.plans import commands, snapshot

DAY = dt.datetime(2026, 3, 1, 9)


def command(owner, seq, task, completed=True, link="https://example.org/x", day=0, body=None):
    text = body or json.dumps({"completed": completed, "link": link})
    return owner, seq, DAY + dt.timedelta(days=day), task.split("-")[0], task, text


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory):
    stages, repos, tasks, progress = one_repo_plan(2, [True, True])
    stages += [(1, "s1", "First", None, 1), (1, "s2", "Second", None, 2)]
    repos += [(1, "a", "s1", "A", None, 1), (1, "b", "s1", "B", None, 2), (1, "c", "s2", "C", None, 1)]
    tasks += [(1, task, task[0], task.upper(), None, int(task[2])) for task in ("a-1", "a-2", "a-3", "b-1", "c-1")]
    progress += [(1, "a-1", True, DAY, "x"), (1, "a-3", True, DAY, "y"), (1, "b-1", False, None, None)]
    changed = [{"id": "s1", "title": "First", "ordering": 1, "repositories": [
        {"id": "a", "stage_id": "s1", "title": "Renamed", "ordering": 1, "tasks": [{"id": "a-1", "title": "A-1", "ordering": 1}, {"id": "a-9", "title": "New", "ordering": 2}]}
    ]}]
    log = [
        command(1, 1, "b-1", day=0),
        command(1, 2, "a-3", day=0),  # blocked: a-2 is open
        command(1, 3, "c-1", link=" ", day=1),  # no link
        command(1, 4, "a-2", day=1),
        command(1, 5, "a-1", completed=False, day=40),
        command(1, 6, "a-3", day=40),  # blocked: a-1 is open again
        command(1, 7, "a-1", body="{broken", day=40),
        command(2, 1, "r1-9", day=2),  # no such task
    ]
    return write_tables(
        spark, str(tmp_path_factory.mktemp("world")), plan_owners=[(1,), (2,), (3,)], plan_stages=stages, plan_repositories=repos, plan_tasks=tasks,
        task_progress=progress, checklist_metadata=[(1, "stages", json.dumps(changed), DAY)], command_log=log,
    )


def day(month, number):
    return dt.date(2026, month, number)


SNAPSHOT = {
    "actionable_tasks": {(1, "a", "a-2"), (1, "b", "b-1"), (1, "c", "c-1")},
    "ordered_tasks": {(1, t, n + 1) for n, t in enumerate(["a-1", "a-2", "a-3", "b-1", "c-1"])} | {(2, "r1-1", 1), (2, "r1-2", 2)},
    "next_task_per_owner": {(1, "s1", "a", "a-2")},
    "progress_rollup": {
        ("owner", 1, None, None, 2, 5, 40.0), ("owner", 2, None, None, 2, 2, 100.0), ("owner", 3, None, None, 0, 0, 0.0),
        ("stage", 1, "s1", None, 2, 4, 50.0), ("stage", 1, "s2", None, 0, 1, 0.0), ("stage", 2, "s1", None, 2, 2, 100.0),
        ("repository", 1, "s1", "a", 2, 3, 66.7), ("repository", 1, "s1", "b", 0, 1, 0.0), ("repository", 1, "s2", "c", 0, 1, 0.0),
        ("repository", 2, "s1", "r1", 2, 2, 100.0),
    },
    "progress_distribution": {(n, int(n in (0, 40, 100)), int(n == 0)) for n in range(0, 101, 10)},
    "top_owners_by_completion": {(1, 1, 2, 5), (2, 2, 2, 2), (3, 3, 0, 0)},
    "task_completion_rates": {(t, 1, n, float(n)) for t, n in {"a-1": 1, "a-2": 0, "a-3": 1, "b-1": 0, "c-1": 0, "r1-1": 1, "r1-2": 1}.items()},
    "stage_completion_funnel": {(1, 2, 2, 1), (2, 1, 0, 0)},
    "out_of_order_completions": {(1, "a", "a-3", 1)},
}
COMMANDS = {
    "owner_activity_daily": {(1, day(3, 1), 2, 1, 0), (1, day(3, 2), 2, 1, 0), (1, day(4, 10), 3, 0, 1), (2, day(3, 3), 1, 0, 0)},
    "verdict_daily_counts": {
        (day(3, 1), "accepted", 1), (day(3, 1), "blocked", 1), (day(3, 2), "accepted", 1), (day(3, 2), "link_required", 1),
        (day(3, 3), "unknown_task", 1), (day(4, 10), "accepted", 1), (day(4, 10), "blocked", 1), (day(4, 10), "invalid", 1),
    },
    "rejection_hotspots": {(1, 1, "a-3", 2, 0), (2, 1, "c-1", 0, 1)},
    "progress_change_feed": {
        (1, "a-1", True, False, None, None),
        (1, "a-2", None, True, "https://example.org/x", DAY + dt.timedelta(days=1)),
        (1, "b-1", False, True, "https://example.org/x", DAY),
    },
    "stalled_owners": {(1, DAY + dt.timedelta(days=40), 2)},
    "approx_top_blocked_tasks": {("a-3", 2)},
}
EXPECTED = [(jobs, name, found) for jobs, reports in ((snapshot, SNAPSHOT), (commands, COMMANDS),) for name, found in reports.items()]


@pytest.mark.parametrize("jobs, name, expected", EXPECTED, ids=[name for _, name, _ in EXPECTED])
def test_report(spark, world, jobs, name, expected):
    assert rows(getattr(jobs, name)(spark, world)) == sorted(expected, key=repr)


def test_quantiles_are_percents_of_owners(spark, world):
    found = {r.q: r.value for r in snapshot.approx_progress_quantiles(spark, world).collect()}
    assert (found[0.1], found[0.5], found[0.99]) == (0.0, 40.0, 100.0)


def test_sampled_owners_come_with_their_counts(spark, scratch):
    """With a thousand equal owners, some are sampled, and each has all its rows counted."""
    plans = [one_repo_plan(owner, [True, False]) for owner in range(1000)]
    tables = {name: [row for plan in plans for row in plan[n]] for n, name in ((2, "plan_tasks"), (3, "task_progress"))}
    loc = write_tables(spark, scratch, plan_owners=[(owner,) for owner in range(1000)], **tables)
    found = snapshot.sampled_owner_audit(spark, loc).select("task_rows", "progress_rows", "completed_rows").collect()
    assert 1 <= len(found) <= 30 and {tuple(row) for row in found} == {(2, 2, 1)}
