"""Connected components of an undirected graph, by rewiring edges towards the smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gated_progress.llm.documents import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component (the smallest node reachable) for every node of ``edges`` (two bigint columns, no loops).

    Each pass links every larger neighbour of a node to the node's smallest
    neighbour, then every node's smaller neighbours to their smallest. Edges
    never grow in number, and after a number of passes logarithmic in the
    longest path every component is a star around its smallest node.
    """
    first, second = edges.columns
    ordered = stored(edges.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low")).distinct())
    while True:
        both = ordered.unionByName(ordered.select(F.col("low").alias("high"), F.col("high").alias("low")))
        wide = _towards_smallest(both, keep_smaller=False)
        rewired = stored(_towards_smallest(wide, keep_smaller=True))
        if _fingerprint(rewired) == _fingerprint(ordered):
            break
        ordered = rewired
    roots = ordered.select(F.col("low").alias("node")).distinct().withColumn("component", F.col("node"))
    return ordered.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def _towards_smallest(edges: DataFrame, keep_smaller: bool) -> DataFrame:
    """Every neighbour ``low`` of a node ``high``, linked to the smallest of them and the node itself.

    With ``keep_smaller`` false, only neighbours above the node are relinked;
    otherwise ``low`` is below ``high`` throughout and the node is relinked too.
    """
    least = edges.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("high", "least"))
    joined = edges.join(least, "high")
    if keep_smaller:
        moved = joined.select(F.col("low").alias("high"), F.col("least").alias("low"))
        moved = moved.unionByName(least.select("high", F.col("least").alias("low")))
    else:
        moved = joined.where(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.where(F.col("high") > F.col("low")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the edges, to tell when nothing changes."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
