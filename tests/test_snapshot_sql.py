"""Every snapshot job equals its reference SQL, run by DuckDB over the same tables."""

import pytest

from helpers import data_dir, duck, rows
from gated_progress.plans import snapshot, snapshot_sql

JOBS = [name.lower()[: -len("_SQL")] for name in dir(snapshot_sql) if name.endswith("_SQL")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, folder, job):
    location = data_dir(folder)
    con = duck(location)
    expected = con.execute(getattr(snapshot_sql, job.upper() + "_SQL")).fetchall()
    columns = [d[0] for d in con.description]
    exp = sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in expected), key=repr)
    got = rows(getattr(snapshot, job)(spark, location), columns)
    assert got == exp
