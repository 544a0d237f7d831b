"""Vectorised HyperMinHash sketches (Yu and Weber, 2017).

The leading bits of a hash select one of 256 buckets. Each bucket's minimum hash is compressed into
a 16-bit register holding the position of its leading 1 bit and the next ten bits, like a
floating-point number. This takes a quarter of the space of MinHash, at the cost of random
collisions that the estimator can correct for.
"""

import numpy as np

from tallyhouse.llm.words import combine_hashes, mix64

BUCKET_BITS, MANTISSA_BITS = 8, 10
BUCKETS = 1 << BUCKET_BITS
EMPTY = 0

_VALUE_BITS = 53  # The most bits a double can represent exactly.


def sketch(set_indices: np.ndarray, hashes: np.ndarray, num_sets: int) -> np.ndarray:
    """Build one row of registers per set from each element's set index and hash."""
    bucket = (hashes >> (64 - BUCKET_BITS)).astype(np.int64)
    value = ((hashes & ((1 << _VALUE_BITS) - 1)) | 1) * 2.0**-_VALUE_BITS
    min_values = np.ones(num_sets * BUCKETS)
    np.minimum.at(min_values, set_indices * BUCKETS + bucket, value)
    fraction, exponent = np.frexp(min_values)
    leading_one = 1 - exponent
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(int)
    return (
        (leading_one << MANTISSA_BITS | mantissa)
        .astype(np.uint16)
        .reshape(num_sets, BUCKETS)
    )


def band_keys(registers: np.ndarray, rows: int) -> np.ndarray:
    """Hash each sketch to one key per LSH band of ``rows`` registers. Sets must be non-empty."""
    bands = BUCKETS // rows
    banded = _densify(registers)[:, : bands * rows].reshape(len(registers), bands, rows)
    keys = np.arange(1, bands + 1, dtype=np.uint64)[None, :]
    for row in range(rows):
        keys = combine_hashes(keys, banded[:, :, row])
    return keys.view(np.int64)


def rows_per_band(similarity: float, miss_rate: float) -> int:
    """Return the largest band size that misses at most ``miss_rate`` of pairs at ``similarity``."""
    feasible_sizes = (
        rows
        for rows in range(1, 17)
        if (1 - similarity**rows) ** (BUCKETS // rows) <= miss_rate
    )
    return max(feasible_sizes, default=1)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and occupied bucket count per sketch pair."""
    occupied = np.maximum(((left != EMPTY) | (right != EMPTY)).sum(axis=1), 1)
    matches = ((left == right) & (left != EMPTY)).sum(axis=1)
    collisions = expected_collisions(left_size, right_size)
    return np.clip((matches - collisions) / (occupied - collisions), 0, 1), occupied


def expected_collisions(left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers for disjoint sets of the given sizes.

    A collision requires both minimum hashes to have the same exponent and the same mantissa.
    Mantissa values are assumed to be uniformly distributed.
    """
    bounds = 0.5 ** np.arange(_VALUE_BITS + 1) / BUCKETS

    def exponent_pmf(cardinality: np.ndarray) -> np.ndarray:
        return np.diff(np.exp(cardinality[:, None] * np.log1p(-bounds)), axis=1)

    p_same_exponent = (exponent_pmf(left_size) * exponent_pmf(right_size)).sum(axis=1)
    return BUCKETS * p_same_exponent / (1 << MANTISSA_BITS)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its own random probe sequence.

    This stops small sets from matching on empty buckets, giving them the same per-bucket match
    probability as large sets of equal similarity.
    """
    priorities = mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(
        BUCKETS, BUCKETS
    )
    filled = registers.copy()
    row, bucket = np.nonzero(registers == EMPTY)
    for probe_buckets in priorities.argsort(axis=0):
        candidates = registers[row, probe_buckets[bucket]]
        filled[row, bucket] = candidates
        row = row[candidates == EMPTY]
        bucket = bucket[candidates == EMPTY]
    return filled
