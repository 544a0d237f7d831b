"""Distributed connected components."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, posexplode

from tallyhouse.llm.tables import Workspace
from tallyhouse.operators.joins import enrich

_POINTER_SCHEMA = "node long, root long"
_BATCHES_PER_CHUNK = 50


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 with their component's minimum node id, in memory."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root[root], root):
            root = root[root]
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root


def connected_components(edges: DataFrame, ws: Workspace) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node id in its component.

    ``edges`` has two id columns. Each iteration points nodes at their grandparents and merges
    conflicting parents, so paths shrink geometrically. High-degree nodes only pass through partial
    aggregations and joins whose skew adaptive query execution can handle.
    """
    pointers = ws.table(_contract_local_edges(edges))
    while not _is_star_forest(pointers):
        previous = pointers
        pointers = ws.table(_contract_local_edges(_compress_paths(pointers)))
        ws.release(previous)
    return pointers


def _contract_local_edges(edges: DataFrame) -> DataFrame:
    """Contract each partition-local chunk of edges into stars rooted at their minimum node ids."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            endpoints = [
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            ]
            nodes, idx = np.unique(
                np.concatenate(endpoints, dtype=np.int64), return_inverse=True
            )
            roots = nodes[local_connected_components(len(nodes), *idx.reshape(2, -1))]
            yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)

    return edges.mapInArrow(contract_partition, _POINTER_SCHEMA)


def _compress_paths(pointers: DataFrame) -> DataFrame:
    parents = pointers.groupBy("node").agg(F.min("root").alias("parent"))
    conflicts = (
        pointers.join(parents, "node").filter("root != parent").select("root", "parent")
    )
    jumps = enrich(parents, parents.toDF("parent", "grandparent"), ["parent"])
    return jumps.select("node", coalesce("grandparent", "parent").alias("root")).union(
        conflicts
    )


def _is_star_forest(pointers: DataFrame) -> bool:
    """Return whether every child node appears exactly once across both columns."""
    endpoints = pointers.select(posexplode(array("node", "root")).alias("side", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("side").alias("side"), count("*").alias("uses")
    )
    return degrees.filter("side = 0 AND uses > 1").isEmpty()
