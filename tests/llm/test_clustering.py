"""Test k-means clustering against a pure-Python implementation of Lloyd's algorithm."""

import hashlib
import math
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from tallyhouse.llm.clustering import assign_clusters, cluster_vectors
from tallyhouse.llm.jobs import embedding_clusters
from tests.comparison import assert_same_rows, rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(
    vectors: list[tuple], num_clusters: int, seed: int = 0
) -> tuple[list, list[tuple]]:
    """Run five iterations; return centroids and each vector's ID, cluster and squared distance."""
    points = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in vectors
    ]
    sorted_by_hash = sorted(
        points, key=lambda row: (row[0] is None, sha256_hex(f"{seed}:{row[0]}"), row[1])
    )
    centroids = [point for _, point in sorted_by_hash[:num_clusters]]

    def find_nearest_centroid(point: list[int]) -> tuple[int, int]:
        distances = [
            sum((a - b) ** 2 for a, b in zip(point, centroid)) for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(5):
        labels = [find_nearest_centroid(point)[0] for _, point in points]
        for cluster in set(labels):
            members = [
                point for (_, point), label in zip(points, labels) if label == cluster
            ]
            centroids[cluster] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return centroids, [
        (vec_id, *find_nearest_centroid(point)) for vec_id, point in points
    ]


def test_matches_reference_with_ties_duplicates_and_empty_clusters(frame):
    rng = random.Random(1)
    vectors = [
        (vec_id, [rng.randint(-3, 3) / 256 for _ in range(3)]) for vec_id in range(120)
    ]
    vectors += [(vec_id, [-0.001, 0.0, 0.5]) for vec_id in range(200, 260)]
    vectors += [vectors[0], (None, [0.1, 0.1, 0.1])]
    centroids, members = reference_kmeans(vectors, 12)
    result = cluster_vectors(frame(VECTOR_SCHEMA, *vectors).repartition(5), 12, 3)
    assert result.centroids == centroids
    assert_same_rows(result.members.collect(), members)
    assert result.inertias == [
        sum(d for _, label, d in members if label == n) for n in range(12)
    ]
    assert len({cluster for _, cluster, _ in members}) < 12
    assert_same_rows(
        assign_clusters(frame(VECTOR_SCHEMA, *vectors), centroids).collect(), members
    )


def test_drops_invalid_vectors_and_ignores_extra_columns(frame):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    input_df = frame(
        VECTOR_SCHEMA, *enumerate(invalid_vectors), (8, [0.0, 0.0]), (9, [1.0, -1.0])
    )
    conflicting_columns = dict.fromkeys(
        ["cluster", "distance", "point", "nearest", "a.b"], lit("own")
    )
    result = cluster_vectors(input_df.withColumns(conflicting_columns), 40, 2)
    assert sorted(result.centroids) == [[0, 0], [256, -256]]
    assert rows(result.members, "vec_id", "distance") == [(8, 0), (9, 0)]


def test_raises_on_distance_overflow(frame):
    with pytest.raises(SparkRuntimeException, match="lower the scale"):
        cluster_vectors(frame(VECTOR_SCHEMA, (1, [1e30])), 1, 1)


def test_embedding_clusters_matches_reference_and_handles_empty_input(
    spark, sample_dir, tmp_path
):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    vectors = list(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    centroids, members = reference_kmeans(vectors, 40, seed=2)
    inertias = [
        sum(distance for _, label, distance in members if label == n) for n in range(40)
    ]
    digests = [sha256_hex(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in members
    ]
    result_df = embedding_clusters(spark, sample_dir)
    assert_same_rows(result_df.collect(), expected)

    pq.write_table(table.slice(0, 0), tmp_path / "embeddings.parquet")
    empty_df = embedding_clusters(spark, str(tmp_path))
    assert empty_df.dtypes == result_df.dtypes and empty_df.collect() == []
