"""Tests for collision-counting LSH against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from tallyhouse.llm.embeddings import (
    collision_counts,
    find_embedding_duplicates,
    plan_search,
)
from tests.llm.corpus import collect_by_id, reference_connected_components

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: np.ndarray | float, seed: int
) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = np.random.default_rng(seed).normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return unit_vectors * cosine + orthogonal * np.sqrt(1 - np.square(cosine))


@pytest.mark.parametrize(
    ("block_size", "cell_size"), [(4096, None), (300, None), (100, 50)]
)
def test_degrees_and_components_match_brute_force(frame, block_size, cell_size):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(300, 32))
    neighbors = make_vectors_at_cosine(base[:200], rng.uniform(0.87, 0.95, (200, 1)), 1)
    dense_cluster = make_vectors_at_cosine(np.tile(base[0], (250, 1)), 0.999, 2)
    vectors = np.vstack(
        [
            base,
            neighbors,
            make_vectors_at_cosine(neighbors[:50], 0.92, 3),
            dense_cluster,
            base[[1] * 40],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    roots = reference_connected_components(
        ids, ((ids[a], ids[b]) for a, b in np.argwhere(adjacency))
    )

    vectors_df = frame(VECTOR_SCHEMA, *zip(ids, vectors.tolist())).repartition(3)
    components_df = find_embedding_duplicates(
        vectors_df, block_size=block_size, cell_size=cell_size
    )
    actual = collect_by_id(components_df, "n_links", "component_id", "kept")
    degrees = adjacency.sum(axis=1) - 1
    assert actual == {
        vec_id: (n, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, n in zip(ids, degrees)
    }


def test_collision_counts_use_query_centered_windows():
    queries, targets = (
        np.random.default_rng(0).integers(-5, 5, (2, 6, 150)).astype(float)
    )
    expected = (np.abs(queries[:, :, None] - targets[:, None, :]) <= 2).sum(axis=0)
    assert (collision_counts(queries, targets, 2) == expected).all()


def test_collision_threshold_meets_recall_with_few_false_positives():
    plan = plan_search(1_000, threshold=0.9, miss_rate=0.02, lines=48, cell_size=2_000)
    queries = make_vectors_at_cosine(
        np.random.default_rng(0).normal(size=(1_500, 64)), 1.0, 1
    )
    projections = np.random.default_rng(2).normal(size=(plan.lines, 64))
    counts = collision_counts(
        projections @ queries.T,
        projections @ make_vectors_at_cosine(queries, 0.9, 3).T,
        plan.half_window,
    )
    assert (counts.diagonal() >= plan.least_collisions).mean() >= 0.98
    assert (counts >= plan.least_collisions).mean() < 0.002


def test_compared_pair_fraction_decreases_with_table_size():
    plans = [plan_search(10**power, 0.9, 1e-4, 48, 2_048) for power in (3, 5, 7, 9)]
    pair_fractions = [plan.deals / 2**plan.signs for plan in plans]
    assert (
        pair_fractions == sorted(pair_fractions, reverse=True)
        and pair_fractions[-1] < 1e-3
    )
    assert plan_search(10**9, 0.9, 1e-4, 48, cell_size=None).signs == 0


def test_handles_invalid_vectors_duplicates_column_conflicts_and_empty_input(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    collinear_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, -0.0]),
        (22, [1e-300, 0.0]),
    ]
    input_rows = [
        *enumerate(invalid_vectors),
        *collinear_rows,
        (23, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = frame(VECTOR_SCHEMA, *input_rows).selectExpr(
        "*", "1 AS node", "NULL AS kept"
    )
    singletons = {vec_id: (0, vec_id) for vec_id in [*range(len(invalid_vectors)), 23]}
    actual = collect_by_id(
        find_embedding_duplicates(vectors_df), "n_links", "component_id"
    )
    assert actual == singletons | dict.fromkeys([20, 21, 22], (2, 20))
    assert find_embedding_duplicates(vectors_df.limit(0)).collect() == []
