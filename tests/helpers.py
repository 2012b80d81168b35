"""Helpers that tests import: table folders, reference SQL and comparable rows."""

import glob
import os

import duckdb


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(location, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows(df, columns=None):
    columns = columns or df.columns
    return sorted((tuple(_norm(v) for v in r) for r in df.select(*columns).collect()), key=repr)


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    return value
