"""The ordered replay of one partition of commands, as Arrow-batched folds.

Rows arrive hash partitioned by (owner_id, chunk) and sorted so that the owner's
task rows come first, then the chunk's commands in seq order. A chunk is a
stretch of a long log. To judge its commands one needs the tasks that were done
when it began, so two more folds come before: ``fold_effects`` works out what a
chunk does to any state it may begin in, and ``fold_states`` follows these effects
from chunk to chunk. This module imports nothing from the package, so it can be
shipped to Python workers.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import types as T

REPLAY_SCHEMA = T.StructType(
    [
        T.StructField("owner_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("repo_id", T.StringType()),
        T.StructField("task_id", T.StringType()),
        T.StructField("completed", T.BooleanType()),
        T.StructField("link", T.StringType()),
        T.StructField("verdict", T.StringType()),
        # Target task's state just before the command, and whether it had ever
        # been completed (in the starting progress or by an earlier command).
        T.StructField("was_completed", T.BooleanType()),
        T.StructField("was_ever_completed", T.BooleanType()),
        # Whether every task of the repository was completed before / after.
        T.StructField("repo_done_before", T.BooleanType()),
        T.StructField("repo_done_after", T.BooleanType()),
    ]
)

#: Kinds of rows, in the order in which they are read: a task as a later chunk finds it,
#: a task as stored (which counts unless the first kind names it too), a command.
FOUND, STORED, COMMAND = range(3)

FOLD_INPUT = [
    "owner_id",
    "chunk",
    "kind",
    "seq",
    "ts",
    "repo_id",
    "task_id",
    "ordering",
    "completed",
    "link",
    "link_ok",
    "ever",
]

EFFECT_SCHEMA = "owner_id BIGINT, repo_key STRING, chunk BIGINT, effect STRING"
STATE_SCHEMA = "owner_id BIGINT, repo_key STRING, chunk BIGINT, task_id STRING, ordering INT, completed BOOLEAN, ever BOOLEAN"


class _RepoState:
    """Completion flags of one repository's tasks while its commands replay."""

    def __init__(self) -> None:
        self.index: dict[str, int] = {}
        self.ordering: list[int] = []
        self.done: list[bool] = []
        self.ever: list[bool] = []
        self.incomplete_by_order: dict[int, int] = {}
        self.min_incomplete: int | None = None
        self.open_count = 0

    def add_task(self, task_id: str, ordering: int, done: bool, ever: bool) -> None:
        if task_id in self.index:
            return
        self.index[task_id] = len(self.ordering)
        self.ordering.append(ordering)
        self.done.append(done)
        self.ever.append(ever)
        if not done:
            self._mark_open(ordering)

    def _mark_open(self, ordering: int) -> None:
        self.open_count += 1
        self.incomplete_by_order[ordering] = self.incomplete_by_order.get(ordering, 0) + 1
        if self.min_incomplete is None or ordering < self.min_incomplete:
            self.min_incomplete = ordering

    def _mark_done(self, ordering: int) -> None:
        self.open_count -= 1
        left = self.incomplete_by_order[ordering] - 1
        if left:
            self.incomplete_by_order[ordering] = left
        else:
            del self.incomplete_by_order[ordering]
            if ordering == self.min_incomplete:
                self.min_incomplete = min(self.incomplete_by_order) if self.incomplete_by_order else None

    def apply(self, task_id: str, completing: bool, link_ok: bool) -> tuple:
        i = self.index[task_id]
        ordering = self.ordering[i]
        was, ever, before = self.done[i], self.ever[i], self.open_count == 0
        if completing:
            if self.min_incomplete is not None and self.min_incomplete < ordering:
                verdict = "blocked"
            elif not link_ok:
                verdict = "link_required"
            else:
                verdict = "accepted"
                if not was:
                    self.done[i] = True
                    self._mark_done(ordering)
                self.ever[i] = True
        else:
            verdict = "accepted"
            if was:
                self.done[i] = False
                self._mark_open(ordering)
        return verdict, was, ever, before, self.open_count == 0


def _home(homes: dict[str, str], task_id: str, repo_id: str | None) -> tuple[str | None, str | None]:
    """The repository of a command's task, and the verdict if the command names no task or another repository."""
    home = homes.get(task_id)
    if home is None:
        return None, "unknown_task"
    return home, None if repo_id is None or repo_id == home else "wrong_repository"


def fold_partitions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replay sorted rows: per (owner, chunk) the owner's tasks, then the chunk's commands by seq.

    Of copies, rows with the same seq, the first counts.

    Only one owner's plan is held at a time, so memory stays bounded however
    many commands an owner sends; rows arrive in Arrow batches and the state
    carries across batch boundaries.
    """
    key, last_seq = None, None
    homes: dict[str, str] = {}
    repos: dict[str, _RepoState] = {}
    for pdf in batches:
        out = {name: [] for name in REPLAY_SCHEMA.fieldNames()}
        cols = [pdf[c].tolist() for c in FOLD_INPUT]
        for owner, chunk, kind, seq, ts, repo_id, task_id, ordering, completed, link, link_ok, ever_done in zip(*cols):
            if (owner, chunk) != key:
                key, last_seq = (owner, chunk), None
                homes, repos = {}, defaultdict(_RepoState)
            if kind != COMMAND:
                homes[task_id] = repo_id
                repos[repo_id].add_task(task_id, int(ordering), bool(completed), bool(ever_done))
                continue
            if seq == last_seq:
                continue
            last_seq = seq
            home, verdict = _home(homes, task_id, repo_id)
            if verdict:
                was, ever, before, after = None, None, None, None
            else:
                verdict, was, ever, before, after = repos[home].apply(task_id, bool(completed), bool(link_ok))
            out["owner_id"].append(owner)
            out["seq"].append(seq)
            out["ts"].append(ts)
            out["repo_id"].append(repo_id)
            out["task_id"].append(task_id)
            out["completed"].append(bool(completed))
            out["link"].append(link)
            out["verdict"].append(verdict)
            out["was_completed"].append(was)
            out["was_ever_completed"].append(ever)
            out["repo_done_before"].append(before)
            out["repo_done_after"].append(after)
        if out["seq"]:
            frame = pd.DataFrame(out)
            frame["ts"] = pd.to_datetime(frame["ts"])
            yield frame


# A condition on what was true when a chunk began: it holds if all facts of any one of its
# sets are true. Fact n is that task n was done; further facts stand for longer conditions.
Condition = frozenset
NEVER, ALWAYS = Condition(), Condition({frozenset()})
#: Longer conditions get a number of their own, as combining them could multiply their sets without end.
LONGEST = 12


def _shortest(sets: Iterable[frozenset]) -> Condition:
    """Leaves out sets that contain another one, as they add nothing."""
    kept: list[frozenset] = []
    for s in sorted(set(sets), key=len):
        if not any(k <= s for k in kept):
            kept.append(s)
    return Condition(kept)


def _both(a: Condition, b: Condition) -> Condition:
    if a == ALWAYS or b == ALWAYS:
        return b if a == ALWAYS else a
    return _shortest(x | y for x in a for y in b)


def _either(a: Condition, b: Condition) -> Condition:
    return _shortest(a | b) if a and b else a or b


def _holds(condition: Iterable[Iterable[int]], facts: dict[int, bool]) -> bool:
    return any(all(facts[n] for n in s) for s in condition)


class _Effect:
    """What a chunk of commands does to a repository's tasks, whichever of them were done before.

    Completing a task makes it done if it was, or if all tasks of lower ordering
    are; reopening makes it open. So each task's state stays a condition on the
    beginning, and it soon becomes a constant for tasks that are often reopened.
    """

    def __init__(self, orderings: list[int]) -> None:
        levels = sorted(set(orderings))
        self.level = [levels.index(o) for o in orderings]
        self.members: list[list[int]] = [[] for _ in levels]
        for task, level in enumerate(self.level):
            self.members[level].append(task)
        self.done = [Condition({frozenset({task})}) for task in range(len(orderings))]
        self.gained = [NEVER] * len(orderings)
        self.gates = [ALWAYS]  # by level, as far as they are known: all tasks of lower levels are done
        self.numbers: dict[Condition, int] = {}

    def _short(self, condition: Condition) -> Condition:
        if len(condition) <= LONGEST:
            return condition
        number = self.numbers.setdefault(condition, len(self.done) + len(self.numbers))
        return Condition({frozenset({number})})

    def _gate(self, level: int) -> Condition:
        while len(self.gates) <= level:
            gate = self.gates[-1]
            for task in self.members[len(self.gates) - 1]:
                gate = self._short(_both(gate, self.done[task]))
            self.gates.append(gate)
        return self.gates[level]

    def apply(self, task: int, completing: bool, link_ok: bool) -> None:
        after = NEVER
        if completing:
            accepted = self._gate(self.level[task]) if link_ok else NEVER
            after = self._short(_either(self.done[task], accepted))
            self.gained[task] = self._short(_either(self.gained[task], accepted))
        if after != self.done[task]:
            self.done[task] = after
            del self.gates[self.level[task] + 1 :]

    def to_json(self) -> str:
        """The numbered conditions in use, each after those it builds on, then what is done and was ever done."""
        conditions = {number: condition for condition, number in self.numbers.items()}
        used, open_ = set(), [*self.done, *self.gained]
        while open_:
            new = {n for s in open_.pop() for n in s if n in conditions} - used
            used |= new
            open_ += [conditions[n] for n in new]
        numbered = [(n, [sorted(s) for s in conditions[n]]) for n in sorted(used)]
        return json.dumps([numbered, *[[[sorted(s) for s in c] for c in part] for part in (self.done, self.gained)]])


def _after(effect: str, done: list[bool]) -> tuple[list[bool], list[bool]]:
    """Which tasks are done after a chunk that began with ``done``, and which were completed in it."""
    numbered, after, gained = json.loads(effect)
    facts = dict(enumerate(done))
    for number, condition in numbered:
        facts[number] = _holds(condition, facts)
    return [_holds(c, facts) for c in after], [_holds(c, facts) for c in gained]


def fold_effects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per (owner, repository, chunk) with the effect of its commands; a repository's tasks are numbered by id."""
    key = None
    homes: dict[str, str] = {}
    tasks: dict[str, dict[str, int]] = {}
    effects: dict[str, tuple[dict[str, int], _Effect]] = {}

    def finished() -> pd.DataFrame:
        found = [(key[0], repo, key[1], effect.to_json()) for repo, (_, effect) in effects.items()]
        return pd.DataFrame(found, columns=["owner_id", "repo_key", "chunk", "effect"])

    for pdf in batches:
        columns = ("owner_id", "chunk", "kind", "repo_id", "task_id", "ordering", "completed", "link_ok")
        for owner, chunk, kind, repo_id, task_id, ordering, completed, link_ok in zip(*[pdf[c].tolist() for c in columns]):
            if (owner, chunk) != key:
                if effects:
                    yield finished()
                key, homes, tasks, effects = (owner, chunk), {}, defaultdict(dict), {}
            if kind != COMMAND:
                homes[task_id] = repo_id
                tasks[repo_id][task_id] = int(ordering)
                continue
            home, verdict = _home(homes, task_id, repo_id)
            if verdict:
                continue
            if home not in effects:
                numbers = {t: n for n, t in enumerate(sorted(tasks[home]))}
                effects[home] = numbers, _Effect([tasks[home][t] for t in numbers])
            numbers, effect = effects[home]
            effect.apply(numbers[task_id], bool(completed), bool(link_ok))
    if effects:
        yield finished()


def fold_states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The tasks as each chunk finds them. Rows: per (owner, repository) its tasks, then its effects by chunk.

    The first chunk of a log is left out, as it finds the stored progress.
    """
    key, tasks, done, ever = None, {}, None, None
    for pdf in batches:
        columns = ("owner_id", "repo_key", "chunk", "kind", "task_id", "ordering", "completed", "effect")
        for owner, repo, chunk, kind, task_id, ordering, completed, effect in zip(*[pdf[c].tolist() for c in columns]):
            if (owner, repo) != key:
                key, tasks, done = (owner, repo), {}, None
            if kind == 0:
                tasks[task_id] = (int(ordering), bool(completed))
                continue
            if done is None:
                order = sorted(tasks)
                done = ever = [tasks[t][1] for t in order]
            if chunk > 0:
                found = [(owner, repo, chunk, t, tasks[t][0], d, e) for t, d, e in zip(order, done, ever)]
                yield pd.DataFrame(found, columns=["owner_id", "repo_key", "chunk", "task_id", "ordering", "completed", "ever"])
            done, gained = _after(effect, done)
            ever = [e or g for e, g in zip(ever, gained)]
