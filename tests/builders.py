"""Small hand-made plans written as tables, for edge-case tests."""

from __future__ import annotations

import datetime as dt

from gated_progress.schemas import TABLE_SCHEMAS
from gated_progress.sources.tables import table_path

T0 = dt.datetime(2026, 3, 1, 9, 0, 0)


def write_tables(spark, location: str, **tables) -> str:
    """Write every table of TABLE_SCHEMAS, empty unless rows are given."""
    for name, schema in TABLE_SCHEMAS.items():
        data = tables.get(name, [])
        spark.createDataFrame(data, schema).write.parquet(table_path(location, name))
    return location


def one_repo_plan(owner: int, completed: list[bool | None], orderings: list[int] | None = None):
    """One stage 's1' with repo 'r1' holding tasks r1-1..r1-n; None means no progress row."""
    orderings = orderings or list(range(1, len(completed) + 1))
    stages = [(owner, "s1", "Stage one", None, 1)]
    repos = [(owner, "r1", "s1", "Repo one", None, 1)]
    tasks = [(owner, f"r1-{i + 1}", "r1", f"Task {i + 1}", None, o) for i, o in enumerate(orderings)]
    progress = [
        (owner, f"r1-{i + 1}", c, T0 if c else None, "https://example.org/done" if c else None)
        for i, c in enumerate(completed)
        if c is not None
    ]
    return stages, repos, tasks, progress
