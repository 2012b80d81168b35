"""The four unlock rules on hand-made plans, including ties and empty owners."""

from builders import T0, one_repo_plan, write_tables
from helpers import rows
from gated_progress.plans import snapshot


def test_task_rules_on_incomplete_complete_incomplete(spark, scratch):
    stages, repos, tasks, progress = one_repo_plan(1, [False, True, False])
    loc = write_tables(spark, scratch, plan_owners=[(1,)], plan_stages=stages, plan_repositories=repos, plan_tasks=tasks, task_progress=progress)
    gates = {r.task_id: r.enabled for r in snapshot.task_gates(spark, loc).collect()}
    assert gates == {"r1-1": True, "r1-2": True, "r1-3": False}
    blockers = {r.task_id: r.blockers for r in snapshot.blocking_counts(spark, loc).collect()}
    assert blockers == {"r1-1": 0, "r1-2": 1, "r1-3": 1}


def test_tied_ordering(spark, scratch):
    stages, repos, tasks, progress = one_repo_plan(1, [None, None], orderings=[1, 1])
    loc = write_tables(spark, scratch, plan_owners=[(1,)], plan_stages=stages, plan_repositories=repos, plan_tasks=tasks, task_progress=progress)
    assert {r.task_id: r.enabled for r in snapshot.task_gates(spark, loc).collect()} == {"r1-1": True, "r1-2": False}
    assert {r.task_id: r.blockers for r in snapshot.blocking_counts(spark, loc).collect()} == {"r1-1": 0, "r1-2": 0}
    audit = rows(snapshot.tied_ordering_audit(spark, loc), ["task_id", "enabled", "writable"])
    assert audit == [("r1-1", True, True), ("r1-2", False, True)]


def _three_repos(spark, location, states):
    """Stage s1 with repos a, b, c of one task each; states give completion per repo."""
    stages = [(1, "s1", "S1", None, 1), (1, "s2", "S2", None, 2), (1, "s3", "S3", None, 3)]
    repos = [(1, name, "s1", name.upper(), None, i + 1) for i, name in enumerate("abc")]
    repos += [(1, "d", "s2", "D", None, 1), (1, "e", "s3", "E", None, 1)]
    tasks = [(1, f"{r}-1", r, f"{r} task", None, 1) for r in "abcde"]
    progress = [(1, f"{r}-1", done, T0 if done else None, "x" if done else None) for r, done in zip("abcde", states)]
    return write_tables(spark, location, plan_owners=[(1,), (2,)], plan_stages=stages, plan_repositories=repos, plan_tasks=tasks, task_progress=progress)


def test_repo_gate_looks_at_previous_only(spark, scratch):
    loc = _three_repos(spark, scratch, [False, True, False, False, False])
    unlocked = {r.repo_id: r.unlocked for r in snapshot.repo_gates(spark, loc).collect()}
    assert unlocked == {"a": True, "b": False, "c": True, "d": True, "e": True}
    divergence = rows(snapshot.repo_gate_divergence(spark, loc), ["repo_id", "unlocked_previous", "unlocked_all"])
    assert divergence == [("c", True, False)]


def test_stage_gate_ignores_own_completion(spark, scratch):
    loc = _three_repos(spark, scratch, [False, False, False, True, False])
    reach = {r.stage_id: r.reachable for r in snapshot.stage_gates(spark, loc).collect()}
    assert reach == {"s1": True, "s2": False, "s3": False}


def test_stage_percent_is_weighted_by_task(spark, scratch):
    stages = [(1, "s1", "S1", None, 1)]
    repos = [(1, "a", "s1", "A", None, 1), (1, "b", "s1", "B", None, 2)]
    tasks = [(1, "a-1", "a", "t", None, 1)] + [(1, f"b-{i}", "b", "t", None, i) for i in (1, 2, 3)]
    progress = [(1, "a-1", True, T0, "x")]
    loc = write_tables(spark, scratch, plan_owners=[(1,), (9,)], plan_stages=stages, plan_repositories=repos, plan_tasks=tasks, task_progress=progress)
    assert [r.percent for r in snapshot.stage_progress(spark, loc).collect()] == [25.0]
    overall = {r.owner_id: (r.completed, r.total, r.percent) for r in snapshot.overall_progress(spark, loc).collect()}
    assert overall == {1: (1, 4, 25.0), 9: (0, 0, 0.0)}
    dashboard = {r.owner_id: r.stages for r in snapshot.owner_dashboard(spark, loc).collect()}
    assert dashboard == {1: 1, 9: 0}


def test_missing_repository_or_progress(spark, scratch):
    stages = [(1, "s1", "S1", None, 1)]
    repos = [(1, "a", "s1", "A", None, 1), (1, "empty", "s1", "E", None, 2)]
    tasks = [(1, "a-1", "a", "t", None, 1), (1, "orphan-1", "nowhere", "t", None, 1)]
    loc = write_tables(spark, scratch, plan_owners=[(1,)], plan_stages=stages, plan_repositories=repos, plan_tasks=tasks)
    status = rows(snapshot.task_status(spark, loc), ["repo_id", "task_id", "completed", "link"])
    assert status == [("a", "a-1", False, None)]


def test_selection_falls_back_when_stage_unreachable(spark, scratch):
    loc = _three_repos(spark, scratch, [False, False, False, False, False])
    from pyspark.sql import functions as F

    spark.createDataFrame([(1, "d")], "owner_id bigint, repo_id string").write.mode("overwrite").parquet(f"{scratch}/repo_selections.parquet")
    resolved = rows(snapshot.resolve_selections(spark, loc), ["owner_id", "repo_id", "fell_back"])
    assert resolved == [(1, "a", True)]
    cards = snapshot.selection_cards(spark, loc).select("repo_label", "repo_count", F.col("stage_count")).collect()
    assert [tuple(r) for r in cards] == [("0.0%", "0/1", "0/3")]


def test_links_group_by_title_and_keep_space_only(spark, scratch):
    stages = [(1, "s1", "Same", None, 1), (1, "s2", "Same", None, 2)]
    repos = [(1, "a", "s1", "A", None, 1), (1, "b", "s2", "B", None, 1)]
    tasks = [(1, "a-1", "a", "t1", None, 1), (1, "a-2", "a", "t2", None, 2), (1, "b-1", "b", "t3", None, 1)]
    progress = [(1, "a-1", True, T0, ""), (1, "a-2", True, T0, " "), (1, "b-1", False, None, "https://x.example")]
    loc = write_tables(spark, scratch, plan_owners=[(1,)], plan_stages=stages, plan_repositories=repos, plan_tasks=tasks, task_progress=progress)
    got = rows(snapshot.links_by_stage(spark, loc), ["stage_title", "group_pos", "entry_pos", "task_title", "link"])
    assert got == [("Same", 1, 1, "t2", " "), ("Same", 1, 2, "t3", "https://x.example")]


def test_sample_is_stable_and_about_one_in_a_hundred(spark):
    from pyspark.sql import functions as F

    from gated_progress.operators.reports import sampled_owners

    owners = spark.range(0, 200000).select(F.col("id").alias("owner_id"))
    first = sampled_owners(owners, 7)
    n = first.count()
    assert 1700 < n < 2300
    grown = sampled_owners(spark.range(0, 400000).select(F.col("id").alias("owner_id")), 7).filter("owner_id < 200000")
    assert rows(grown) == rows(first)
