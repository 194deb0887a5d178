"""Clustering vectors around centroids, in exact integer arithmetic.

Components are scaled to whole numbers, so sums do not depend on their order and
every run gives the same clusters. Distances to the centroids, which are literals
of the query, and the choice of the nearest one are column expressions. A round
is one pass over the vectors with a partial sum for each cluster and component;
only those sums reach the driver, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.sizing import materialize

#: Scaled components beyond this count as this much, so that no distance between
#: two vectors of up to 64 components exceeds a 64-bit integer.
MOST_COMPONENT = 1 << 27


def whole_vectors(vectors: DataFrame, dimensions: int = 64, scale: int = 1024, id_column: str = "vec_id",
                  vector_column: str = "embedding") -> DataFrame:
    """``id`` and ``vector``, each component x as the integer floor(``scale`` * x).

    Vectors of another length, or holding a null, NaN or infinity, are left out.
    """
    x = F.col("x")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    limit = F.lit(float(MOST_COMPONENT))
    return (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("x"))
            .filter(x.isNotNull() & (F.size(x) == dimensions) & usable)
            .select("id", F.transform(x, lambda v: F.floor(F.greatest(-limit, F.least(limit, v * scale)))).alias("vector")))


def nearest_centroid(vector: Column, centroids: list[list[int]]) -> Column:
    """The squared distance to the nearest centroid and its number (ties: the smaller one)."""
    def squared_distance(centroid: list[int]) -> Column:
        literal = F.expr(f"array({', '.join(f'{c}L' for c in centroid)})")
        squares = F.zip_with(vector, literal, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square)

    return F.array_min(F.array(*[F.struct(squared_distance(c).alias("distance"), F.lit(k).alias("cluster")) for k, c in enumerate(centroids)]))


def first_centroids(vectors: DataFrame, clusters: int, seed: str) -> list[list[int]]:
    """The vectors whose ids have the smallest SHA-256 of ``seed:id``, in that order.

    Rows without an id do not start a cluster. Rows that repeat an id are taken by their components.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.filter("id IS NOT NULL").select(drawn.alias("drawn"), "vector").orderBy("drawn", "vector").limit(clusters)
    return [list(r["vector"]) for r in rows.collect()]


def moved_centroids(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Every centroid moved to the mean of its vectors, rounded down; one without vectors stays."""
    dimensions = len(centroids[0])
    sums = [F.expr(f"sum(vector[{d}]) AS s{d}") for d in range(dimensions)]
    found = vectors.select("vector", nearest_centroid(F.col("vector"), centroids)["cluster"].alias("cluster")).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), *sums)
    moved = list(centroids)
    for row in found.collect():
        moved[row["cluster"]] = [row[f"s{d}"] // row["n"] for d in range(dimensions)]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: str = "3",
                    id_column: str = "vec_id", vector_column: str = "embedding") -> tuple[DataFrame, list[list[int]]]:
    """Cluster the vectors in ``rounds`` rounds; returns their clusters and the final centroids.

    The DataFrame has one row for each vector that takes part (see ``whole_vectors``):
    ``vec_id``, ``cluster`` and ``distance``, the squared distance to its final
    centroid. With fewer vectors than ``clusters`` each starts a cluster; without
    any there are no rows and no centroids. Repeated rows each count. Other columns
    are not read.
    """
    whole = materialize(whole_vectors(vectors, dimensions, scale, id_column, vector_column), "whole-vectors")
    centroids = first_centroids(whole, clusters, seed)
    if not centroids:
        return whole.limit(0).select(F.col("id").alias("vec_id"), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    for _ in range(rounds):
        before, centroids = centroids, moved_centroids(whole, centroids)
        if centroids == before:
            break  # no further round would change anything
    nearest = whole.select(F.col("id").alias("vec_id"), nearest_centroid(F.col("vector"), centroids).alias("nearest"))
    return materialize(nearest.select("vec_id", "nearest.cluster", "nearest.distance"), "clusters"), centroids


def with_inertia(clustered: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """``clustered`` with the summed distances of its cluster (``cluster_inertia``) and of
    all vectors (``inertia``), and a digest of its centroid's components (``centroid_sha256``)."""
    if not centroids:
        return clustered.select("*", *[F.lit(0).cast("long").alias(c) for c in ("cluster_inertia", "inertia")], F.lit("").alias("centroid_sha256"))
    sums = {r["cluster"]: r["total"] for r in clustered.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    of_cluster = F.array(*[F.lit(sums.get(k, 0)).cast("long") for k in range(len(centroids))])
    digests = F.array(*[F.lit(hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for c in centroids])
    return clustered.select("*", of_cluster[F.col("cluster")].alias("cluster_inertia"),
                            F.lit(sum(sums.values())).cast("long").alias("inertia"), digests[F.col("cluster")].alias("centroid_sha256"))
