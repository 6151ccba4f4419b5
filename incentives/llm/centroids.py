"""Clusters of vectors around centroids, in whole numbers and built-in expressions alone.

Components are rounded down to integers, so every distance and sum is exact
and a rerun gives the same clusters on any number of machines.  The few
centroids are literals of the query; each round reads the stored vectors once
and returns one row of sums for each cluster.
"""

from __future__ import annotations

import hashlib
import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incentives.llm.rows import read_table, store

Centroids = list[list[int]]


def whole_points(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``point``, the ``embedding`` times ``scale`` in whole numbers.

    Vectors of another length, or with a component that is null, infinite or
    not a number, are left out.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(math.inf), F.lit(False)))
    return (vectors.where((F.size("embedding") == dimensions) & finite)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("point")))


def nearest(centroids: Centroids) -> Column:
    """``distance``, squared, and ``cluster`` of the centroid nearest to ``point``; of equally near ones, the first."""
    def distance(centroid: Column) -> Column:
        squares = F.zip_with("point", centroid, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square)

    # Spark reads the text once, while it plans, and works with literal arrays.
    literal = F.from_json(F.lit(json.dumps(centroids)), "array<array<long>>")
    return F.array_min(F.transform(literal, lambda c, k: F.struct(distance(c).alias("distance"), k.alias("cluster"))))


def first_centroids(points: DataFrame, clusters: int, seed: int) -> Centroids:
    """The points whose seed and id have the smallest hashes; points without an id come last."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [list(r.point) for r in points.orderBy(order.asc_nulls_last(), "vec_id", "point").limit(clusters).collect()]


def moved_centroids(points: DataFrame, centroids: Centroids) -> Centroids:
    """Each centroid at the mean of its points, rounded down; one without points stays."""
    sums = F.expr(f"array({', '.join(f'sum(point[{i}])' for i in range(len(centroids[0])))})")
    moved = list(centroids)
    for cluster, count, totals in points.groupBy(nearest(centroids)["cluster"]).agg(F.count("*"), sums).collect():
        moved[cluster] = [total // count for total in totals]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, dimensions: int = 64,
                    scale: int = 1024) -> tuple[DataFrame, Centroids]:
    """Assign each vector (``vec_id``, ``embedding``) to the nearest of ``clusters`` centroids.

    Returns ``vec_id``, ``cluster`` and the squared ``distance`` in units of
    1 / ``scale``, and the centroids.  Rows of one id are clustered apart.
    With fewer vectors than clusters there are fewer centroids, and none
    without vectors.  Components so large that a distance passes 64 bits
    end the job with an error.
    """
    points = store(whole_points(vectors, dimensions, scale), "points")
    centroids = first_centroids(points, clusters, seed)
    if not centroids:
        return points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    for _ in range(rounds):
        before, centroids = centroids, moved_centroids(points, centroids)
        if centroids == before:
            break  # Further rounds would change nothing.
    found = points.select("vec_id", nearest(centroids).alias("nearest"))
    return store(found.select("vec_id", "nearest.cluster", "nearest.distance"), "clusters"), centroids


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with how tight its cluster and the whole clustering are."""
    found, centroids = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    of_cluster = lambda values, kind: F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))
    return found.select("vec_id", "cluster", "distance",
                        of_cluster([inertia.get(k, 0) for k in range(len(centroids))], "long").alias("cluster_inertia"),
                        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
                        of_cluster(names, "string").alias("centroid_sha256"))
