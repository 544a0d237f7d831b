"""Tests for HyperMinHash duplicate clusters against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm import hyperminhash, near_duplicates
from tallyhouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.comparison import rows
from tests.llm.corpus import (
    collect_by_id,
    documents,
    reference_connected_components,
    random_words,
    join_words,
)


def brute_force_classes(texts: dict) -> dict:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - 4, min(len(words), 1)))
        shingles[doc_id] = {tuple(words[start : start + 5]) for start in starts}
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingles.items(), 2)
        if a and 4 * len(a & b) >= 3 * len(a | b)
    ]
    roots = reference_connected_components(texts, edges)
    return {
        doc_id: (len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in texts
    }


def make_near_duplicate_corpus() -> dict:
    """Build edited copies around the threshold, a chain of overlapping texts and texts sharing a passage."""
    rng = random.Random(3)
    original = random_words(0, 120)
    passage = random_words(1, 64)
    chain_words = random_words(2, 400)
    texts = [None, "", " ", "one", "ONE", "É", "é", "a b c", "a  b\nc", "a b c d"]
    for _ in range(150):
        edited = list(original)
        for _ in range(rng.randrange(7)):
            edited[rng.randrange(len(edited))] = rng.choice("xy")
        texts.append(join_words(edited))
    texts += [
        join_words(chain_words[start : start + 100]) for start in range(0, 300, 10)
    ]
    texts += [
        join_words(passage, random_words(100 + n, 4 + n % 40)) for n in range(120)
    ]
    texts += [
        join_words(random_words(5, 7)),
        join_words(random_words(5, 8)),
        join_words(random_words(6, 6)),
        join_words(random_words(6, 7)),
    ]
    texts += [
        join_words(random_words(8, 30_000), random_words(seed, 2_000))
        for seed in (9, 10)
    ]
    return dict(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))


def collect_duplicate_classes(docs) -> dict:
    return collect_by_id(
        find_near_duplicates(docs), "n_shingles", "component_id", "kept"
    )


def test_components_match_brute_force(spark):
    texts = make_near_duplicate_corpus()
    assert collect_duplicate_classes(documents(spark, texts)) == brute_force_classes(
        texts
    )


def test_components_match_brute_force_without_hub_pairs(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates,
        "_hub_pairs",
        lambda _: spark.range(0).selectExpr("id one", "id other"),
    )
    texts = make_near_duplicate_corpus()
    assert collect_duplicate_classes(documents(spark, texts)) == brute_force_classes(
        texts
    )


def test_handles_duplicates_null_ids_column_conflicts_and_empty_input(frame):
    schema = "doc_id long, text string, kept string, component_id int"
    docs = frame(
        schema, *[(1, "a", "x", None)] * 2, (2, "A", "y", 2), (None, "b", None, 3)
    )
    assert rows(drop_near_duplicates(docs)) == [(1, "a", "x", None)]
    assert find_near_duplicates(docs.limit(0)).collect() == []


def make_sketch_pairs(
    num_pairs: int, num_shared: int, num_unique: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes = np.random.default_rng(0).integers(
        0, 2**64, (num_pairs, num_shared + 2 * num_unique), np.uint64
    )
    sketch_indices = np.repeat(np.arange(num_pairs), num_shared + num_unique)
    left = hyperminhash.sketch(
        sketch_indices, hashes[:, : num_shared + num_unique].ravel(), num_pairs
    )
    right = hyperminhash.sketch(
        sketch_indices, hashes[:, num_unique:].ravel(), num_pairs
    )
    return left, right, np.full(num_pairs, num_shared + num_unique)


@pytest.mark.parametrize(("shared", "own"), [(6, 1), (60, 10), (3_000, 500)])
def test_estimates_and_band_collisions_track_jaccard_across_set_sizes(shared, own):
    left, right, sizes = make_sketch_pairs(400, shared, own)
    estimates, _ = hyperminhash.estimate_jaccard(left, right, sizes, sizes)
    assert estimates.mean() == pytest.approx(0.75, abs=0.006)
    band_collisions = hyperminhash.band_keys(left, 5) == hyperminhash.band_keys(
        right, 5
    )
    assert band_collisions.mean() == pytest.approx(0.75**5, abs=0.02)
    assert band_collisions.any(axis=1).all()


def test_random_collision_count_matches_bias_correction():
    left, right, sizes = make_sketch_pairs(6_000, 0, 700)
    collisions = ((left == right) & (left != hyperminhash.EMPTY)).sum()
    assert collisions == pytest.approx(
        hyperminhash.expected_collisions(sizes, sizes).sum(), rel=0.2
    )
