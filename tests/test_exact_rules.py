"""Hand-made cases for rules that ordinary rows seldom touch."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from builders import T0, one_repo_plan, write_tables
from helpers import data_dir
from gated_progress.functions.expressions import elapsed_seconds, whole_json
from gated_progress.operators.checklist import parse_state
from gated_progress.plans import commands

TEMPLATES = "catalog_templates"


def default_template(spark):
    return [tuple(r) for r in spark.read.parquet(f"{data_dir('sf0.001')}/{TEMPLATES}.parquet").filter("name = 'default'").collect()]


def test_text_behind_a_json_value_makes_it_invalid(spark):
    # Deliberately broken documents beside sound ones.
    texts = ['{"a": true}', ' {"a": true} ', "[]", '{"a": true} x', '{"a": true}}', "1,2", "", "{bad", None]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    whole = whole_json("t", "map<string, variant>", '{"?":true}').isNotNull() | whole_json("t", "array<string>", '["?"]').isNotNull()
    rows = frame.select("i", whole.alias("ok"), parse_state(F.col("t")).alias("state")).orderBy("i").collect()
    assert [r["ok"] for r in rows] == [True] * 3 + [False] * 6
    assert [r["state"] for r in rows] == [{"a": True}] * 2 + [{}] * 7


def test_large_odd_seq_values_survive_the_replay(spark, scratch):
    stages, repos, tasks, progress = one_repo_plan(1, [None, None])
    done = json.dumps({"completed": True, "link": "https://example.org/x"})
    log = [(1, 2**53 + n, T0, "r1", f"r1-{task}", done) for n, task in ((1, 2), (2, 1), (3, 2))]
    location = write_tables(spark, scratch, plan_owners=[(1,)], plan_stages=stages, plan_repositories=repos, plan_tasks=tasks, task_progress=progress, command_log=log)
    found = {r["seq"] - 2**53: r["verdict"] for r in commands.apply_command_log(spark, location).collect()}
    assert found == {1: "blocked", 2: "accepted", 3: "accepted"}


def test_elapsed_seconds_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = [(dt.datetime(2026, 3, 8, 1), dt.datetime(2026, 3, 8, 4)), (dt.datetime(2026, 1, 1, 0, 0, 1), dt.datetime(2026, 1, 1, 0, 0, 0, 500000))]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        frame = spark.createDataFrame(times, "a timestamp_ntz, b timestamp_ntz")
        assert sorted(r[0] for r in frame.select(elapsed_seconds("b", "a")).collect()) == [-1, 10_800]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
