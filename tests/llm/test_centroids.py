"""Integer clustering against a plain model of the same rules."""

import math
import random
from hashlib import sha256

from gated_progress.llm import centroids

VECTORS = "id bigint, vector array<float>, label int"


def model(rows, clusters, rounds):
    """(id, cluster, distance) of every row, and the final centroids."""
    whole = [(i, [math.floor(x * 1024) for x in v]) for i, v in rows]
    first = sorted((r for r in whole if r[0] is not None), key=lambda r: (sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in first[:clusters]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        groups = [[] for _ in centres]
        for _, v in whole:
            groups[nearest(v)[1]].append(v)
        centres = [[sum(xs) // len(g) for xs in zip(*g)] if g else c for g, c in zip(groups, centres)]
    return sorted((i if i is not None else -1, nearest(v)[1], nearest(v)[0]) for i, v in whole), centres


def test_equals_the_model_with_ties_and_repeated_rows(spark):
    draw = random.Random(5)
    rows = [(i, [draw.choice([-1.5, -0.25, 0.0, 0.1, 0.7]) + draw.random() * (i % 3) for _ in range(4)]) for i in range(200)]
    rows = [(i, [float(f"{x:.3f}") for x in v]) for i, v in rows] + [(7, [0.5, 0.5, 0.5, 0.5])] * 2 + [(None, [0.0, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "id bigint, vector array<double>, label int")
    found = centroids.cluster(table, clusters=5, rounds=4, dimensions=4).collect()
    expected, centres = model(rows, 5, 4)
    assert sorted((r["id"] if r["id"] is not None else -1, r["cluster"], r["distance"]) for r in found) == expected
    for row in found:
        assert row["centroid_sha256"] == sha256(",".join(map(str, centres[row["cluster"]])).encode()).hexdigest()
        assert row["cluster_inertia"] == sum(d for _, c, d in expected if c == row["cluster"])
        assert row["inertia"] == sum(d for _, _, d in expected)


def test_unusable_vectors_take_no_part(spark):
    rows = [(1, [1.0, 2.0], 0), (2, None, 0), (3, [1.0], 0), (4, [1.0, None], 0), (5, [float("nan"), 1.0], 0), (6, [float("-inf"), 1.0], 0)]
    found = centroids.cluster(spark.createDataFrame(rows, VECTORS), dimensions=2).collect()
    assert [(r["id"], r["cluster"], r["distance"], r["inertia"]) for r in found] == [(1, 0, 0, 0)]
    assert centroids.cluster(spark.createDataFrame(rows[1:], VECTORS), dimensions=2).collect() == []
    assert centroids.cluster(spark.createDataFrame([], VECTORS)).collect() == []
