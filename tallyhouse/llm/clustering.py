"""K-means clustering of integer-quantised embeddings in pure Spark SQL.

Integer distances and sums are exact, so the clusters do not depend on partitioning or summation
order. The centroids are inlined as query literals, so each iteration is one scan: ``zip_with`` and
``aggregate`` compute the distance from each vector to each centroid, ``array_min`` picks the
nearest, and one sum per component gives the next centroids. Vectors are never shuffled, so
unbalanced clusters do not cause data skew.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    concat,
    expr,
    floor,
    forall,
    lit,
    raise_error,
    sha2,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from tallyhouse.llm.tables import workspace
from tallyhouse.sources.filesystem import materialise

Centroids = list[list[int]]


class ClusteringResult(NamedTuple):
    """Final centroids, per-cluster sums of squared distances, and assignments (``members``)."""

    centroids: Centroids
    inertias: list[int]
    members: DataFrame


def cluster_vectors(
    vectors: DataFrame,
    clusters: int,
    dimensions: int,
    max_iterations: int = 5,
    scale: int = 256,
    seed: int = 0,
) -> ClusteringResult:
    """Cluster ``embedding``; the assignments have ``vec_id``, ``cluster`` and squared ``distance``.

    Each component x is quantised to floor(``scale`` * x). Centroids are initialised to the vectors
    with the lowest SHA-256 of ``<seed>:<vec_id>``; with too few vectors there are fewer clusters,
    and with none the result is empty. Each iteration updates a centroid to the floor of its
    cluster's mean; an empty cluster keeps its centroid. Ties go to the lower cluster id.

    A vector is skipped if it is null, does not have exactly ``dimensions`` components, or contains
    a null or non-finite value. All other rows are used, including duplicates; null ids sort last
    during initialisation. Other columns are ignored. A component too large for exact 64-bit
    distances raises an error.
    """
    if clusters < 1 or dimensions < 1 or max_iterations < 0:
        raise ValueError(
            "need at least one cluster and dimension, and no negative rounds"
        )
    with workspace(vectors.sparkSession) as scratch:
        points = scratch.table(_quantise_vectors(vectors, dimensions, scale))
        id_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
        seed_rows = (
            points.orderBy(id_hash.asc_nulls_last(), "point")
            .select("point")
            .take(clusters)
        )
        centroids = [row.point for row in seed_rows]
        for _ in range(max_iterations):
            previous, centroids = centroids, _update_centroids(
                points, centroids, dimensions
            )
            if centroids == previous:
                break
        assignments = materialise(
            _assign_nearest_centroid(points, centroids).drop("point")
        )
    inertias = dict(assignments.groupBy("cluster").sum("distance").collect())
    return ClusteringResult(
        centroids, [inertias.get(n, 0) for n in range(len(centroids))], assignments
    )


def assign_clusters(
    vectors: DataFrame, centroids: Centroids, scale: int = 256
) -> DataFrame:
    """Assign new vectors to existing clusters, using the same rules as :func:`cluster_vectors`."""
    return _assign_nearest_centroid(
        _quantise_vectors(vectors, len(centroids[0]), scale), centroids
    ).drop("point")


def _centroids_literal(centroids: Centroids) -> Column:
    """Build an array literal of the centroids with a single call instead of one per component."""
    arrays = ", ".join(
        f"array({', '.join(map(str, centroid))})" for centroid in centroids
    )
    return expr(f"CAST(array({arrays}) AS array<array<bigint>>)")


def _quantise_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    max_abs = int((2**61 / dimensions) ** 0.5) - 1
    overflow_error = raise_error(
        f"a component is beyond {max_abs} once scaled; lower the scale"
    )

    def quantise(x: Column) -> Column:
        return when(F.abs(x * scale) <= max_abs, floor(x * scale)).otherwise(
            overflow_error
        )

    values = col("embedding").cast("array<double>")
    is_finite = forall(values, lambda x: F.abs(x) < float("inf"))
    valid_vectors = vectors.filter((size(values) == dimensions) & is_finite)
    return valid_vectors.select("vec_id", transform(values, quantise).alias("point"))


def _assign_nearest_centroid(points: DataFrame, centroids: Centroids) -> DataFrame:
    def score_centroid(centroid: Column, cluster_id: Column) -> Column:
        diffs = zip_with("point", centroid, lambda x, y: x - y)
        distance = aggregate(
            diffs, lit(0).cast("long"), lambda acc, diff: acc + diff * diff
        )
        return struct(distance.alias("distance"), cluster_id.alias("cluster"))

    nearest = array_min(transform(_centroids_literal(centroids), score_centroid))
    return points.withColumn("nearest", nearest).select(
        "vec_id", "point", "nearest.cluster", "nearest.distance"
    )


def _update_centroids(
    points: DataFrame, centroids: Centroids, dimensions: int
) -> Centroids:
    """Compute the next centroids. Each task shuffles one row of partial sums per cluster."""
    sums = array(*(expr(f"sum(point[{n}])") for n in range(dimensions)))
    totals = (
        _assign_nearest_centroid(points, centroids)
        .groupBy("cluster")
        .agg(F.count("*"), sums)
        .collect()
    )
    means = {
        cluster_id: [x // count for x in vector_sum]
        for cluster_id, count, vector_sum in totals
    }
    return [
        means.get(cluster_id, centroid) for cluster_id, centroid in enumerate(centroids)
    ]
