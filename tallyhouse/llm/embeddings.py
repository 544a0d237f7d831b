"""Near-duplicate detection for embeddings, using collision counting on random projections.

Similar unit vectors stay close under most random projections. Vectors are sorted along each
projection, and a query collides with those inside a window centred on it. Cosine similarity is
computed only for pairs that reach a minimum collision count, derived from the target recall.

With windows alone, any pair can still collide on some projection, so counting takes quadratic time.
When ``cell_size`` is set, vectors are therefore bucketed into the cells of several LSH tables
(``deals``) by the signs of additional projections, and collisions are counted per cell. A large
cell, or the whole dataset, is split into blocks, and each pair of blocks forms a tile: a unit of
work of bounded size.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from tallyhouse.llm.components import connected_components, local_connected_components
from tallyhouse.llm.tables import deduplicate_by_id, workspace
from tallyhouse.llm.words import combine_hashes, list_array
from tallyhouse.operators.joins import enrich
from tallyhouse.sources.filesystem import materialise

# Window half-width, in standard deviations of the projected distance of a pair at the threshold.
_WINDOW_STD_DEVS = 2.0
_QUERY_BATCH_SIZE = 128


class SearchPlan(NamedTuple):
    """Parameters for LSH bucketing and for selecting candidate pairs within a cell."""

    threshold: float
    deals: int
    signs: int
    lines: int
    half_window: float
    least_collisions: int
    seed: int


def plan_search(
    num_vectors: int,
    threshold: float,
    miss_rate: float,
    lines: int,
    cell_size: int | None,
    seed: int = 0,
) -> SearchPlan:
    """Return the cheapest plan that misses at most ``miss_rate`` of the pairs at ``threshold``.

    The false-negative budget is split evenly between pairs that never share a cell and pairs with
    too few collisions across the ``lines`` random projections.
    """
    p_same_sign = 1 - math.acos(threshold) / math.pi

    def required_tables(num_bits: int) -> int:
        p_separated = 1 - p_same_sign**num_bits
        return math.ceil(math.log(miss_rate / 2, p_separated)) if p_separated else 1

    max_bits = math.ceil(math.log2(max(num_vectors / cell_size, 1))) if cell_size else 0
    bits = min(
        (0, max_bits), key=lambda num_bits: required_tables(num_bits) / 2**num_bits
    )
    p_hit = math.erf(_WINDOW_STD_DEVS / math.sqrt(2))
    p_miss = 1 - p_hit
    pmf = [math.comb(lines, n) * p_hit**n * p_miss ** (lines - n) for n in range(lines)]
    min_hits = int(np.searchsorted(np.cumsum(pmf), miss_rate / 2, "right"))
    half_window = _WINDOW_STD_DEVS * math.sqrt(2 - 2 * threshold) + 1e-9
    return SearchPlan(
        threshold, required_tables(bits), bits, lines, half_window, min_hits, seed
    )


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 1e-4,
    lines: int = 48,
    block_size: int = 4096,
    cell_size: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept``, which is true for the minimum id
    in each component.

    Two ``embedding`` values share an edge when their double-precision cosine similarity is at least
    ``threshold``. There are no false positives. A pair exactly at the threshold is missed with
    probability at most ``miss_rate``, and more similar pairs far less often. Identical vectors are
    searched once. Edges are counted and contracted per tile; the edge list is never materialised.

    Without ``cell_size``, collisions are counted over all pairs regardless of input size. With it,
    they are counted within LSH cells of about that size if that is cheaper for the same recall.

    Vectors that are null, empty or zero, or contain a null or non-finite value, never match.
    Neither do vectors of different dimensions. The output has one row per id, as selected by
    :func:`~tallyhouse.llm.tables.deduplicate_by_id`. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or not 0 < lines < 256:
        raise ValueError("need a threshold in (0, 1] and 1 to 255 lines")
    vectors = deduplicate_by_id(
        vectors.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    valid_vectors = vectors.filter(_is_finite_nonzero(F.col("embedding")))
    with workspace(vectors.sparkSession) as ws:
        distinct = ws.table(
            valid_vectors.groupBy("embedding").agg(
                F.min("vec_id").cast("long").alias("node"), count("*").alias("copies")
            )
        )
        plan = plan_search(
            distinct.count(), threshold, miss_rate, lines, cell_size, seed
        )
        bucketed = ws.table(distinct.withColumn("cells", _lsh_cells(plan)))

        def search(tile: pa.Table) -> pa.Table:
            return _search_tile(tile, plan)

        tiles = _explode_tiles(bucketed, block_size).groupBy(
            "deal", "cell", "low", "high"
        )
        matches = ws.table(
            tiles.applyInArrow(search, "node long, root long, links long")
        )
        components = connected_components(matches.select("node", "root"), ws)
        degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
        node_stats = distinct.join(degrees, "node", "left").join(
            components, "node", "left"
        )
        component_id = coalesce("root", "node", "vec_id")
        n_links = coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1
        return materialise(
            vectors.join(node_stats, "embedding", "left").select(
                "vec_id",
                n_links.alias("n_links"),
                component_id.alias("component_id"),
                (F.col("vec_id") == component_id).alias("kept"),
            )
        )


def collision_counts(
    queries: np.ndarray,
    targets: np.ndarray,
    half_window: float,
    symmetric: bool = False,
) -> np.ndarray:
    """Count, per query and target, the projections where the target is in the query's window.

    Both inputs have one row per projection. A window is a range of ranks in the sorted targets. Set
    ``symmetric`` when the queries and targets are identical, to skip most of the redundant pairs
    below the diagonal.
    """
    rank_type = np.min_scalar_type(2 * targets.shape[1])
    order = targets.argsort(axis=1)
    ranks = _restore_order(np.arange(targets.shape[1], dtype=rank_type), order)
    # searchsorted is several times faster when the queries are in ascending order.
    query_order = order if symmetric else queries.argsort(axis=1)
    projections = list(
        zip(map(np.take, targets, order), map(np.take, queries, query_order))
    )
    low = np.array([t.searchsorted(q - half_window) for t, q in projections], rank_type)
    high = np.array(
        [t.searchsorted(q + half_window, "right") for t, q in projections], rank_type
    )
    low = _restore_order(low, query_order)
    high = _restore_order(high, query_order)
    widths = high - low
    counts = np.zeros((queries.shape[1], targets.shape[1]), np.uint8)
    for offset in range(0, len(counts), _QUERY_BATCH_SIZE):
        rows = slice(offset, offset + _QUERY_BATCH_SIZE)
        cols = slice(offset if symmetric else 0, None)
        batch_counts = counts[rows, cols].copy()
        for rank, start, width in zip(
            ranks[:, cols], low[:, rows, None], widths[:, rows, None]
        ):
            # Unsigned subtraction wraps ranks below the window around to large values.
            batch_counts += (rank - start < width).view(np.uint8)
        counts[rows, cols] = batch_counts
    return counts


def _restore_order(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Apply the inverse of the sort permutation ``order`` to each row of ``values``."""
    restored = np.empty(order.shape, values.dtype)
    np.put_along_axis(restored, order, values, axis=1)
    return restored


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return is_finite & exists(vector, lambda x: x != 0)


def _normalise_rows(vectors: pa.Array) -> np.ndarray:
    """Return equal-dimension vectors as L2-normalised rows, prescaling to avoid overflow."""
    rows = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _lsh_cells(plan: SearchPlan) -> Column:
    """Return a vector's cell in each LSH table: a hash of its dimension and projection signs."""

    @arrow_udf("array<long>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        codes = np.zeros((len(vectors), plan.deals), np.uint64)
        for dim in np.unique(dims):
            rows = np.flatnonzero(dims == dim)
            hyperplanes = np.random.default_rng([plan.seed, 0]).normal(
                size=(plan.deals, dim, plan.signs)
            )
            sign_bits = _normalise_rows(vectors.take(rows)) @ hyperplanes > 0
            codes[rows] = (sign_bits @ (1 << np.arange(plan.signs))).T
        cell_ids = combine_hashes(dims.astype(np.uint64)[:, None], codes).view(np.int64)
        return list_array(cell_ids.ravel(), np.full(len(vectors), plan.deals))

    return assign_cells("embedding")


def _explode_tiles(bucketed: DataFrame, block_size: int) -> DataFrame:
    """Replicate each vector to every block pair (``low``, ``high``) that includes its block."""
    cells = bucketed.select("node", posexplode("cells").alias("deal", "cell"))
    blocks = cells.groupBy("deal", "cell").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    cell_vectors = enrich(cells, blocks, ["deal", "cell"], "inner").join(
        bucketed, "node"
    )
    return (
        cell_vectors.withColumn("block", pmod(xxhash64("node"), "blocks"))
        .withColumn("partner", explode(sequence(lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("blocks", "partner")
    )


def _search_tile(tile: pa.Table, plan: SearchPlan) -> pa.Table:
    """Return the tile-local component root and edge count of each vector that has a match."""
    tile = tile.sort_by("node").combine_chunks().to_batches()[0]
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = np.zeros(len(nodes), np.int64)
    root = np.arange(len(nodes))
    for src, dst in _find_similar_pairs(tile, plan):
        np.add.at(degrees, src, copies[dst])
        np.add.at(degrees, dst, copies[src])
        root = local_connected_components(len(nodes), root[src], root[dst])[root]
    return pa.table({"node": nodes, "root": nodes[root], "links": degrees}).filter(
        degrees > 0
    )


def _find_similar_pairs(
    tile: pa.RecordBatch, plan: SearchPlan
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of similar pairs, skipping those that share a cell in an earlier table."""
    table_idx, low, high = (tile[name][0].as_py() for name in ("deal", "low", "high"))
    queries, targets = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    unit_vecs = _normalise_rows(tile["embedding"])
    earlier_cells = (
        tile["cells"].flatten().to_numpy().reshape(len(unit_vecs), -1).T[:table_idx]
    )
    directions = np.random.default_rng([plan.seed, 1]).normal(
        size=(plan.lines, unit_vecs.shape[1])
    )
    projected = directions @ unit_vecs.T
    counts = collision_counts(
        projected[:, queries], projected[:, targets], plan.half_window, low == high
    )
    for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
        rows = slice(offset, offset + _QUERY_BATCH_SIZE)
        is_candidate = counts[rows] >= plan.least_collisions
        cols = np.flatnonzero(is_candidate.any(axis=0))
        src = queries[rows]
        dst = targets[cols]
        is_candidate = is_candidate[:, cols]
        if low == high:
            is_candidate &= src[:, None] < dst
        row, col = np.nonzero(
            is_candidate & (unit_vecs[src] @ unit_vecs[dst].T >= plan.threshold)
        )
        src, dst = src[row], dst[col]
        for cells in earlier_cells:
            different_cell = cells[src] != cells[dst]
            src = src[different_cell]
            dst = dst[different_cell]
        yield src, dst
