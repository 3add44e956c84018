"""Clusters of vectors around centroids, in whole numbers and on the JVM alone.

Centroids are few, so they stand in the plan as literal arrays.  Distances,
assignment and the sums that move the centroids are column expressions; only
one row for each cluster reaches the driver in a round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.vector_search import fixed_point
from roadlens.plans.common import materialize


def squared_distance(vector: Column, centroid: list[int]) -> Column:
    """Between a long array and a literal one of equal length."""
    squares = F.zip_with(vector, F.lit(centroid).cast("array<long>"), lambda x, c: (x - c) * (x - c))
    return F.aggregate(squares, F.lit(0).cast("long"), lambda total, x: total + x)


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """``distance`` and ``cluster`` of the nearest centroid; ties go to the
    smaller number."""
    each = [F.struct(squared_distance(vector, c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)]
    return F.array_min(F.array(*each))


def _first_centroids(points: DataFrame, k: int, seed: int) -> list[list[int]]:
    """The vectors whose keys have the ``k`` smallest SHA-256 hashes."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")).cast("binary"), 256)
    return [r["v"] for r in points.where("key is not null").orderBy(order, "v").limit(k).select("v").collect()]


def _moved(points: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the floor of its vectors' mean; one without vectors stays."""
    size = len(centroids[0])
    sums = [F.sum(F.col("v")[i]).alias(f"s{i}") for i in range(size)]
    # ``div`` cuts towards zero, so the remainder is taken off first.
    means = [F.expr(f"(s{i} - pmod(s{i}, n)) div n") for i in range(size)]
    own = points.select("v", nearest(F.col("v"), centroids)["cluster"].alias("cluster"))
    found = own.groupBy("cluster").agg(F.count("*").alias("n"), *sums).select("cluster", F.array(*means).alias("mean")).collect()
    return [dict(found).get(i, old) for i, old in enumerate(centroids)]


def centroid_clusters(df: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key``, ``cluster``, squared ``distance``, the distances summed over the
    cluster (``cluster_inertia``) and over all (``inertia``), and the
    ``centroid`` of each vector.

    A component ``x`` counts as ``floor(scale * x)``.  Vectors of another length
    than ``size``, and those that are null or hold null or non-finite
    components, are left out.  With fewer than ``k`` vectors each starts a
    cluster.  Rows that repeat count each time; rows without a key belong to
    clusters, but start none.
    """
    points = df.select(F.col(key).alias("key"), fixed_point(vector, scale).alias("v")).where(F.size("v") == size)
    points = materialize(points, "whole_number_vectors")
    centroids = _first_centroids(points, k, seed)
    if not centroids:
        centroids = [[0] * size]
    for _ in range(rounds):
        centroids = _moved(points, centroids)
    own = nearest(F.col("v"), centroids)
    assigned = materialize(points.select("key", own.alias("own")).select("key", "own.cluster", "own.distance"), "assigned_vectors")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    of_cluster = lambda values, kind: F.lit(values).cast(f"array<{kind}>")[F.col("cluster")]
    return assigned.select(
        F.col("key").alias(key),
        "cluster",
        "distance",
        of_cluster([inertia.get(i, 0) for i in range(len(centroids))], "long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        of_cluster(centroids, "array<long>").alias("centroid"),
    )
