"""Jobs that change loaded plans: whole owners or nothing, and nothing left for a second run."""

import json

import pytest

from builders import one_repo_plan, write_tables
from helpers import  rows
from gated_progress.operators import checklist
from gated_progress.schemas import TABLE_SCHEMAS
from gated_progress.sources.tables import Tables, table_path

PLAN = ("plan_stages", "plan_repositories", "plan_tasks", "task_progress")


def document(repositories, stage_id="s1"):
    """A catalog of stage s1 with repositories {id: [task ids]}."""
    repos = [
        {"id": r, "stage_id": stage_id, "title": r, "ordering": n, "tasks": [{"id": t, "title": t, "ordering": m} for m, t in enumerate(tasks)]}
        for n, (r, tasks) in enumerate(repositories.items())
    ]
    return json.dumps([{"id": "s1", "title": "Stage", "ordering": 1, "repositories": repos}])


def plans_of(owners, completed=(True, False)):
    """The same small plan for several owners, as keyword arguments of write_tables."""
    plans = [one_repo_plan(owner, list(completed)) for owner in owners]
    return {name: [row for plan in plans for row in plan[n]] for n, name in enumerate(PLAN)}


def with_rest(spark, location, output, names):
    """Adds the tables of ``location`` that a job did not write, so that it can run on its own output."""
    for name in names:
        Tables(spark, location).__getattr__(name).write.parquet(table_path(output, name))
    return output


def test_toggle_churn_counts_changes_only(spark):
    items = spark.createDataFrame([(1, "One", ["a", "b"]), (2, "Two", ["b", "c", None])], TABLE_SCHEMAS["side_checklist"])
    states = spark.createDataFrame([(1, '{"a": true, "b": "true"}'), (2, "{bad")], TABLE_SCHEMAS["checklist_states"])
    toggles = [(1, 1, "a", True), (1, 2, "a", False), (1, 2, "a", False), (1, 3, "a", True), (1, 4, "b", False), (2, 1, "b", True), (2, 9, "b", False), (2, 5, "A", True)]
    got = checklist.toggle_churn(items, states, spark.createDataFrame(toggles, TABLE_SCHEMAS["checklist_toggles"]))
    assert rows(got, ["item", "checks", "unchecks", "owners"]) == [("a", 1, 1, 1), ("b", 1, 1, 1), ("c", 0, 0, 0)]
