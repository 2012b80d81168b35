"""Jobs over time equal a model that applies one command after another."""

import datetime as dt
import math
from collections import defaultdict
from functools import reduce

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from helpers import data_dir
from gated_progress.plans import history
from sequential_model import first_rows, parse_body, replay


class Walk:
    """All accepted commands on counted tasks in seq order, with the state that each leaves."""

    def __init__(self, location):
        log, stages, repos, tasks, progress = (
            pd.read_parquet(f"{location}/{name}.parquet") for name in ("command_log", "plan_stages", "plan_repositories", "plan_tasks", "task_progress")
        )
        self.log_end = log["ts"].max()
        stages, repos, plan = first_rows(stages, []), first_rows(repos, ["stage_id"]), first_rows(tasks, ["repository_id"])
        order = {(r.owner_id, r.id): (r.ordering, r.id) for r in stages.itertuples()}
        stage_of = {(r.owner_id, r.id): order[r.owner_id, r.stage_id] for r in repos.itertuples() if (r.owner_id, r.stage_id) in order}
        self.tasks = defaultdict(dict)  # owner -> task -> (stage, repository)
        for r in plan.itertuples():
            if (r.owner_id, r.repository_id) in stage_of:
                self.tasks[r.owner_id][r.id] = (stage_of[r.owner_id, r.repository_id], r.repository_id)
        self.start = {(r.owner_id, r.task_id): bool(r.completed) for r in progress.itertuples()}
        verdicts, _ = replay(log, tasks, progress)
        self.commands, self.completions = defaultdict(list), []
        for r in log.drop_duplicates(["owner_id", "seq"]).sort_values(["owner_id", "seq"]).itertuples():
            if verdicts.get((r.owner_id, r.seq)) == "accepted":
                done = parse_body(r.body)[0]
                if done:
                    self.completions.append((r.owner_id, r.ts))
                if r.task_id in self.tasks[r.owner_id]:
                    self.commands[r.owner_id].append((r.seq, r.ts, r.task_id, done))

    def states(self, owner):
        state = {task: self.start.get((owner, task), False) for task in self.tasks[owner]}
        yield None, None, None, state
        for _, ts, task, done in self.commands[owner]:
            state[task] = done
            yield ts, task, done, state


# Made up for the tests: an owner who reaches the second stage during the log, which may be true of nobody else.
CLIMBER = {
    "plan_stages": [{"owner_id": 77, "id": f"s{n}", "title": f"Stage {n}", "ordering": n} for n in (1, 2)],
    "plan_repositories": [{"owner_id": 77, "id": f"r{n}", "stage_id": f"s{n}", "title": f"Repo {n}", "ordering": 1} for n in (1, 2)],
    "plan_tasks": [{"owner_id": 77, "id": f"r{n}-1", "repository_id": f"r{n}", "title": f"Task {n}", "ordering": 1} for n in (1, 2)],
    "task_progress": [],
    "command_log": [
        {"owner_id": 77, "seq": 1, "ts": dt.datetime(2026, 3, 1), "repo_id": "r1", "task_id": "r1-1", "body": '{"completed": true, "link": "x"}'}
    ],
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def walked(request, tmp_path_factory):
    folder = tmp_path_factory.mktemp("walked") / request.param
    folder.mkdir()
    for name, added in CLIMBER.items():
        table = pq.read_table(f"{data_dir(request.param)}/{name}.parquet")
        pq.write_table(pa.concat_tables([table, pa.Table.from_pylist(added, table.schema)]), folder / f"{name}.parquet")
    return str(folder), Walk(str(folder))


def test_timeline(spark, walked):
    location, walk = walked
    expected = set()
    for owner, commands in walk.commands.items():
        for day in {ts.date() for _, ts, _, _ in commands}:
            state = next(walk.states(owner))[3]
            state.update({task: done for _, ts, task, done in commands if ts.date() <= day})
            expected.add((owner, day, sum(state.values()), len(state)))
    assert {tuple(r) for r in history.owner_progress_timeline(spark, location).collect()} == expected


def test_stage_reach_times(spark, walked):
    location, walk = walked
    expected = set()
    for owner in list(walk.commands):
        stages = sorted({stage for stage, _ in walk.tasks[owner].values()})
        reached, first = set(), {}
        for ts, task, _, state in walk.states(owner):
            if task:
                first.setdefault(walk.tasks[owner][task][0], ts)
            for n, stage in enumerate(stages):
                if stage not in reached and all(done for t, done in state.items() if walk.tasks[owner][t][0] < stage):
                    reached.add(stage)
                    if ts is not None:
                        begun = first.get(stages[n - 1])
                        expected.add((owner, stage[1], ts, None if begun is None else math.floor((ts - begun).total_seconds())))
    found = {tuple(r) for r in history.stage_reach_times(spark, location).collect()}
    assert found == expected and (expected or location.endswith("odd"))


def test_completion_curves(spark, walked):
    location, walk = walked
    cases = defaultdict(list)
    for owner in list(walk.commands):
        members = defaultdict(list)
        for task, (_, repo) in walk.tasks[owner].items():
            members[repo].append(task)
        start, finish, skipped = {}, {}, set()
        for ts, task, _, state in walk.states(owner):
            if task is None:
                skipped = {repo for repo, tasks in members.items() if all(state[t] for t in tasks)}
                continue
            repo = walk.tasks[owner][task][1]
            start.setdefault(repo, ts)
            if all(state[t] for t in members[repo]):
                finish.setdefault(repo, ts)
        for repo in start.keys() - skipped:
            length = max(0, math.floor((finish.get(repo, walk.log_end) - start[repo]).total_seconds() / 86_400))
            cases[repo].append((length, repo in finish))
    expected = {}
    for repo, lengths in cases.items():
        share = 1.0
        for day in sorted({length for length, finished in lengths if finished}):
            at_risk, finished = sum(n >= day for n, _ in lengths), sum(n == day and done for n, done in lengths)
            share *= 1 - finished / at_risk
            expected[repo, day] = (at_risk, finished, pytest.approx(share))
    found = {(r.repo_id, r.day): (r.at_risk, r.finished, r.unfinished_share) for r in history.repo_completion_curves(spark, location).collect()}
    assert found == expected and (expected or location.endswith("odd"))


def test_retention_cohorts(spark, walked):
    location, walk = walked
    months = defaultdict(set)
    for owner, ts in walk.completions:
        months[owner].add(12 * ts.year + ts.month - 1)
    groups = [(min(m), n - min(m), owner) for owner, m in months.items() for n in m]
    sizes = reduce(lambda total, m: total | {min(m): total.get(min(m), 0) + 1}, months.values(), {})
    expected = {(month, after): (sizes[month], sum(g[:2] == (month, after) for g in groups)) for month, after, _ in groups}
    found = history.owner_retention_cohorts(spark, location).collect()
    assert {(12 * r.cohort_month.year + r.cohort_month.month - 1, r.months_after): (r.cohort_owners, r.active_owners) for r in found} == expected
