"""How fingerprints are compared when there are many."""

from gated_progress.llm.simhash import links


def test_visitors_are_never_sent_whole_to_every_executor(spark):
    marks = spark.createDataFrame([(0,), (3,), (7,), (7 << 40,)], "fingerprint bigint")
    found = links(marks)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {tuple(row) for row in found.collect()} == {(0, 3), (3, 7)}
