"""Lists cut into parts: neighbours are still found, and searches stay as long when the table grows."""

import numpy as np
import pandas as pd
import pytest

from gated_progress.llm import vectors


@pytest.fixture
def compared(monkeypatch):
    """Few lists to begin with, so that a small table has to cut them."""
    monkeypatch.setattr(vectors, "SAMPLE", 256)
    monkeypatch.setattr(vectors, "LISTS_SEARCHED", 8)
    parts = []
    whole = vectors._parts_needed
    monkeypatch.setattr(vectors, "_parts_needed", lambda *given: parts.append(whole(*given)) or parts[-1])
    return parts


def test_parts_keep_recall_and_search_length(spark, compared):
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(400, 12))
    for size in (4_000, 40_000):
        points = (middles[rng.integers(0, 400, size)] + 0.3 * rng.normal(size=(size, 12))).astype(np.float32)
        table = spark.createDataFrame(pd.DataFrame({"id": range(size), "vector": points.tolist()}), "id bigint, vector array<float>")
        asked = size // 100
        found = vectors.nearest_neighbours(table, table.where(f"id % {asked} = 0"), list_size=32).toPandas()
        exact, hits = points.astype(float), 0
        for query, rows in found.groupby("query_id"):
            scores = exact @ exact[query]
            scores[query] = -np.inf
            hits += len(set(rows.vec_id) & set(np.argsort(-scores)[:20]))
            assert np.allclose(rows.score, scores[rows.vec_id])
        assert hits / (20 * 100) >= 0.9
    few, many = (lists for lists, _ in compared)
    assert many <= 3 * few
