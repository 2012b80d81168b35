import pytest
from pyspark.sql import functions as F

from gated_progress.functions.expressions import clamp_percent, link_present, percent, percent_label, strip_blanks


@pytest.mark.parametrize(
    "done,total,expected",
    [(1, 16, 6.2), (3, 16, 18.8), (23, 80, 28.7), (1, 2000, 0.1), (3, 2000, 0.1), (0, 0, 0.0), (2, 11, 18.2), (5, 5, 100.0)],
)
def test_percent_known_cases(spark, done, total, expected):
    got = spark.createDataFrame([(done, total)], "d bigint, t bigint").select(percent("d", "t")).first()[0]
    assert got == expected


def test_percent_matches_python_round_everywhere(spark):
    pairs = spark.range(1, 401).select(F.col("id").alias("t")).select("t", F.explode(F.sequence(F.lit(0), "t")).alias("d"))
    got = pairs.select("d", "t", percent("d", "t").alias("p")).collect()
    bad = [(r.d, r.t, r.p) for r in got if r.p != round(r.d / r.t * 100, 1)]
    assert bad == []


def test_link_presence_and_trim(spark):
    # Blank variants: empty, spaces, tab, newline, no-break space, ideographic space.
    values = [None, "", " ", "\t", "\n", " ", "　", " \t", "x", "  https://a.example/x  "]
    df = spark.createDataFrame([(v,) for v in values], "link string")
    got = df.select(link_present("link").alias("p"), strip_blanks("link").alias("s")).collect()
    assert [r.p for r in got] == [False] * 8 + [True, True]
    assert got[-1].s == "https://a.example/x"


def test_clamp_and_label(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (150.0,), (-3.0,), (18.2,)], "p double")
    got = [r[0] for r in df.select(percent_label(clamp_percent("p"))).collect()]
    assert got == ["0.0%", "0.0%", "100.0%", "0.0%", "18.2%"]
