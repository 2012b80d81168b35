"""Clustering vectors around centroids in exact integer arithmetic.

Vectors are turned into integers once, so that every machine and every order of
summing gives the same clusters. The centroids are literals in the plan: each round
is one scan that picks the nearest of them for every vector and sums the vectors of
each cluster. Only these sums, one row per cluster, come back to the driver.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gated_progress.llm.documents import read, stored

CLUSTERS = 8
ROUNDS = 10
#: Components are multiples of 1 / SCALE, rounded down.
SCALE = 1024
DIMENSIONS = 64
#: Put before an id to hash it; another seed begins with other vectors.
SEED = "3:"

Centroids = list[list[int]]


def integer_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """id, vector (array<bigint>) and its squared length, for vectors of ``dimensions`` finite components."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where((F.size("vector") == dimensions) & finite)
    whole = usable.select("id", F.transform("vector", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    return whole.withColumn("square", _dot(F.col("vector"), F.col("vector")))


def _dot(one: Column, other: Column) -> Column:
    return F.aggregate(F.zip_with(one, other, lambda x, y: x * y), F.lit(0).cast("bigint"), lambda total, xy: total + xy)


def _nearest(centroids: Centroids) -> Column:
    """distance (squared) and cluster of the nearest centroid; ties go to the smaller number.

    |v - c|² is |v|² - 2vc + |c|², where |v|² is the same for all centroids.
    """
    distances = [
        F.struct(
            (F.col("square") - 2 * _dot(F.col("vector"), _literal(centroid)) + sum(x * x for x in centroid)).alias("distance"),
            F.lit(number).alias("cluster"),
        )
        for number, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(*distances))


def _literal(centroid: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{x}L' for x in centroid)})")


def first_centroids(whole: DataFrame, clusters: int, seed: str) -> Centroids:
    """The vectors whose seeded ids have the smallest hashes; rows of one id follow in the order of their vectors."""
    order = F.sha2(F.concat(F.lit(seed), F.col("id").cast("string")), 256)
    chosen = whole.where(F.col("id").isNotNull()).orderBy(order, "vector").limit(clusters)
    return [row["vector"] for row in chosen.select("vector").collect()]


def moved(whole: DataFrame, centroids: Centroids) -> Centroids:
    """The centroids after one round: each cluster's mean, rounded down; an empty cluster keeps its own."""
    assigned = whole.select(_nearest(centroids)["cluster"].alias("cluster"), "vector")
    sums = [F.expr(f"sum(vector[{i}])").alias(f"x{i}") for i in range(len(centroids[0]))]
    means = {row[0]: [total // row[1] for total in row[2:]] for row in assigned.groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect()}
    return [means.get(number, centroid) for number, centroid in enumerate(centroids)]


def cluster(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE, seed: str = SEED
) -> DataFrame:
    """id, cluster, distance, cluster_inertia, inertia and centroid_sha256 for every usable row of ``vectors`` (id, vector).

    Rows whose vector is null, of another length or not finite throughout take no
    part. Repeated rows count each time. Rows without an id are clustered too, but
    none is a first centroid. With fewer such rows than ``clusters`` there are as many
    clusters as rows; without any, the result is empty. Distances are squared. Sums
    that don't fit a bigint raise an error.

    A round that moves nothing ends the search, as all later ones would do the same.
    """
    whole = stored(integer_vectors(vectors, dimensions, scale))
    centroids = first_centroids(whole, clusters, seed)
    if not centroids:
        empty = "id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
        return vectors.sparkSession.createDataFrame([], empty)
    for _ in range(rounds):
        before, centroids = centroids, moved(whole, centroids)
        if centroids == before:
            break
    assigned = stored(whole.select("id", _nearest(centroids).alias("nearest")).select("id", "nearest.cluster", "nearest.distance"))
    inertias = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    hashes = [sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids]

    def of_cluster(values: list) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.col("cluster"))

    return assigned.select(
        "id",
        "cluster",
        "distance",
        of_cluster([inertias.get(number, 0) for number in range(len(centroids))]).cast("bigint").alias("cluster_inertia"),
        F.lit(sum(inertias.values())).cast("bigint").alias("inertia"),
        of_cluster(hashes).alias("centroid_sha256"),
    )


def clustered_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Cluster and squared distance to its centroid for every embedding."""
    vectors = read(spark, location, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return cluster(vectors).withColumnRenamed("id", "vec_id")
