"""Search over many posting lists still finds the neighbours, on random vectors."""

import numpy as np
import pandas as pd

from gated_progress.llm import vectors


def test_recall_holds_with_2048_lists(spark):
    points = np.random.default_rng(2).normal(size=(17_000, 24)).astype(np.float32)
    table = spark.createDataFrame(pd.DataFrame({"id": range(len(points)), "vector": points.tolist()}), "id bigint, vector array<float>")
    found = vectors.nearest_neighbours(table, table.where("id % 100 = 0"), list_size=8).toPandas()
    exact, hits = points.astype(float), 0
    for query, rows in found.groupby("query_id"):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        hits += len(set(rows.vec_id) & set(np.argsort(-scores)[:20]))
    assert hits / (20 * 170) >= 0.9
