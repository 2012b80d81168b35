"""A plain-Python, one-owner-at-a-time model of command replay, used as a test oracle.

It is written from the rules alone (no Spark) and is only fit for small inputs.
"""

from __future__ import annotations

import json
import re

import pandas as pd

_PRESENT = re.compile(r"[^\t\n\x0b\x0c\r\x1c-\x1f\x85\s]")


def link_present(link) -> bool:
    return isinstance(link, str) and link.strip() != ""


def parse_body(body):
    """(completed, link) for a valid body, else None."""
    if body is None:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("completed"), bool):
        return None
    link = doc.get("link")
    if link is not None and not isinstance(link, str):
        return None
    return doc["completed"], link


def first_rows(df: pd.DataFrame, tie_columns: list[str]) -> pd.DataFrame:
    """Lowest ordering, then smallest title (nulls last), then the tie columns."""
    keyed = df.copy()
    sort_cols, ascending = ["owner_id", "id", "ordering", "_tn", "title"], [True] * 5
    keyed["_tn"] = keyed["title"].isna()
    for c in tie_columns:
        keyed[f"_{c}n"] = keyed[c].isna()
        sort_cols += [f"_{c}n", c]
        ascending += [True, True]
    keyed = keyed.sort_values(sort_cols, ascending=ascending, na_position="last", kind="mergesort")
    return keyed.drop_duplicates(["owner_id", "id"], keep="first")[df.columns]


def replay(log: pd.DataFrame, tasks: pd.DataFrame, progress: pd.DataFrame, cutoff=None):
    """Returns (verdicts {(owner, seq): verdict}, final progress {(owner, task): (completed, ts, link)})."""
    tasks = first_rows(tasks, ["repository_id"])
    task_info = {(r.owner_id, r.id): (r.repository_id, r.ordering) for r in tasks.itertuples()}
    by_repo: dict = {}
    for (owner, tid), (repo, order) in task_info.items():
        by_repo.setdefault((owner, repo), []).append((tid, order))
    state = {(r.owner_id, r.task_id): (bool(r.completed), r.completed_at, r.link) for r in progress.itertuples()}
    log = log.drop_duplicates(["owner_id", "seq"])
    if cutoff is not None:
        log = log[log["ts"] <= pd.Timestamp(cutoff)]
    verdicts = {}
    for r in log.sort_values(["owner_id", "seq"]).itertuples():
        parsed = parse_body(r.body)
        if parsed is None:
            continue
        completed, link = parsed
        info = task_info.get((r.owner_id, r.task_id))
        if info is None:
            verdict = "unknown_task"
        elif info[0] != r.repo_id:
            verdict = "wrong_repository"
        elif completed and any(
            o < info[1] and not state.get((r.owner_id, t), (False,))[0] for t, o in by_repo[(r.owner_id, info[0])]
        ):
            verdict = "blocked"
        elif completed and not link_present(link):
            verdict = "link_required"
        else:
            verdict = "accepted"
            state[(r.owner_id, r.task_id)] = (True, r.ts, link) if completed else (False, None, None)
        verdicts[(r.owner_id, r.seq)] = verdict
    return verdicts, state


def _all_done(done: dict, owner, task_ids) -> bool:
    return all(done.get((owner, t), False) for t in task_ids)


def replay_events(log: pd.DataFrame, tasks: pd.DataFrame, progress: pd.DataFrame, stages: pd.DataFrame, repos: pd.DataFrame):
    """Per-task reopen counts and per-repository completion times, by replaying one command at a time.

    Returns (churn {(owner, task): (reopens, recompletions)} for reopened tasks,
    completions {(owner, repo): (completed_ts, first_ts)} for counted repositories).
    """
    tasks = first_rows(tasks, ["repository_id"])
    repos_kept = first_rows(repos, ["stage_id"])
    stage_keys = set(zip(stages["owner_id"], stages["id"]))
    counted = {(r.owner_id, r.id) for r in repos_kept.itertuples() if (r.owner_id, r.stage_id) in stage_keys}
    task_info = {(r.owner_id, r.id): (r.repository_id, r.ordering) for r in tasks.itertuples()}
    members: dict = {}
    for (owner, tid), (repo, _) in task_info.items():
        members.setdefault((owner, repo), []).append(tid)
    done = {(r.owner_id, r.task_id): bool(r.completed) for r in progress.itertuples()}
    ever = {k for k, v in done.items() if v}
    churn: dict = {}
    first_ts: dict = {}
    completed_ts: dict = {}
    verdicts, _ = replay(log, tasks, progress)
    log = log.drop_duplicates(["owner_id", "seq"]).sort_values(["owner_id", "seq"])
    for r in log.itertuples():
        if verdicts.get((r.owner_id, r.seq)) != "accepted":
            continue
        completed, _link = parse_body(r.body)
        key = (r.owner_id, r.task_id)
        repo_key = (r.owner_id, task_info[key][0])
        before = _all_done(done, r.owner_id, members[repo_key])
        was = done.get(key, False)
        reopens, recompletions = churn.get(key, (0, 0))
        if not completed and was:
            reopens += 1
        if completed and not was and key in ever:
            recompletions += 1
        churn[key] = (reopens, recompletions)
        done[key] = completed
        if completed:
            ever.add(key)
        first_ts.setdefault(repo_key, r.ts)
        if not before and _all_done(done, r.owner_id, members[repo_key]):
            completed_ts[repo_key] = r.ts
    churn = {k: v for k, v in churn.items() if v[0] > 0}
    completions = {k: (v, first_ts[k]) for k, v in completed_ts.items() if k in counted}
    return churn, completions
