"""Build a Merkle manifest of a dataset, with per-row inclusion proofs, in pure Spark SQL.

Each source has a tree over its rows, and a top-level tree combines their subroots into the root.
A node is labelled with the interval ``[low, high)`` of leaf ranks that it covers. The intervals
nest, so the labels fully encode the structure: a node's ancestors are the nodes whose intervals
contain its own, and its siblings are the children covering the rest of its parent's interval.

Intervals on the same level start at multiples of a fixed width. Bucketing by that width turns the
containment check into an equi-join that matches a node only with its own children, regardless of
source size. Texts are hashed map-side, so only digests are shuffled.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from tallyhouse.llm.tables import Workspace, workspace
from tallyhouse.operators.joins import enrich, union_by_name
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.sources.filesystem import FileSystem, JsonStateFile, ScratchFolder

_NODE_KEY_COLUMNS = ["tree", "low", "high"]
_CHILDREN_SCHEMA = "array<struct<low: bigint, high: bigint, digest: string>>"
_PROOF_SCHEMA = "array<struct<before: array<string>, after: array<string>>>"
_IS_SUBROOT = "high - low = size"
_TABLES = ("leaves", "branches", "subroots")


@dataclass(frozen=True)
class TreeLayout:
    """The ``columns`` hashed into each leaf, and how leaves are grouped, ordered and combined."""

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    source: str = "source"
    key: str = "doc_id"
    fan_out: int = 3

    def digest(self) -> Column:
        """Return a row's SHA-256, encoding values as ``<byte count>:<text>`` and nulls as ``-``."""
        texts = (col(f"`{name}`").cast("string") for name in self.columns)
        prefixed = (
            concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
        )
        return sha2(concat(*(coalesce(value, lit("-")) for value in prefixed)), 256)


@dataclass(frozen=True)
class Manifest:
    """Persisted Merkle trees. ``root`` is ``None`` if empty; ``height`` is the maximum tree height.

    ``subroots`` holds each source's root node with its proof up to the manifest root, and
    ``branches`` holds the internal nodes between the subroots and the ``leaves``.
    """

    layout: TreeLayout
    root: str | None
    height: int
    leaves: DataFrame
    branches: DataFrame
    subroots: DataFrame


def build_manifest(
    df: DataFrame, path: str | None = None, layout: TreeLayout = TreeLayout()
) -> Manifest:
    """Write the manifest of ``df`` to the new directory ``path`` (default: shared scratch space).

    Leaves are sorted by key within each source, and subroots by source, both with nulls first.
    Each group of ``fan_out`` consecutive nodes, including a partial last group, is hashed into a
    parent until one node remains. Every row becomes a leaf: ties on key are broken by digest, so
    duplicates are adjacent. Null and empty texts hash differently, and long texts are not
    truncated. Columns outside the layout are ignored.
    """
    if layout.fan_out < 2:
        raise ValueError("a node must have room for at least two children")
    spark = df.sparkSession
    path = path or ScratchFolder(spark).path
    tree_id = coalesce(
        concat(lit("/"), col(f"`{layout.source}`").cast("string")), lit("")
    )
    with workspace(spark) as work:
        hashed = work.table(_hash_rows(df, layout, tree_id.alias("tree")))
        levels = _grow(hashed, layout.fan_out, work)
        nodes = union_by_name(*levels).drop("key")
        source_roots = work.table(nodes.filter(_IS_SUBROOT))
        top_leaves = source_roots.select(
            lit("").alias("tree"), col("tree").alias("key"), "digest"
        )
        top_levels = _grow(top_leaves, layout.fan_out, work)
        root_node = top_levels[-1].withColumns(
            {"proof": array().cast(_PROOF_SCHEMA), "top": col("digest")}
        )
        top_nodes = union_by_name(*top_levels).drop("key")
        proofs = _propagate_proofs(
            top_levels[0], top_nodes, root_node, len(top_levels) - 1, layout.fan_out
        )
        subroots = source_roots.join(
            proofs.select(col("key").alias("tree"), "proof"), "tree"
        )

        levels[0].select(*_NODE_KEY_COLUMNS, "key", "digest").write.parquet(
            f"{path}/leaves"
        )
        nodes.filter("level > 0").write.parquet(f"{path}/branches")
        subroots.write.parquet(f"{path}/subroots")
        root = root_node.agg(F.max("digest")).first()[0]
    _summary_file(spark, path).write(
        {"layout": asdict(layout), "root": root, "height": len(levels) - 1}
    )
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Load a complete manifest written to ``path`` by :func:`build_manifest`."""
    summary = _summary_file(spark, path).read()
    if summary is None:
        raise FileNotFoundError(f"{path} holds no complete manifest")
    tables = (spark.read.parquet(f"{path}/{name}") for name in _TABLES)
    return Manifest(
        TreeLayout(**summary["layout"]), summary["root"], summary["height"], *tables
    )


def inclusion_proofs(manifest: Manifest) -> DataFrame:
    """Return each leaf's key, ``leaf`` digest, ``subroot`` and ``proof``.

    A proof lists, for each level up to the root, the siblings ``before`` and ``after`` the node.
    """
    return _build_leaf_proofs(manifest, manifest.leaves).withColumnRenamed(
        "key", manifest.layout.key
    )


def verify_rows(manifest: Manifest, df: DataFrame) -> DataFrame:
    """Return the inclusion proof, ``folded_root`` and ``verified`` flag for each row of ``df``.

    A row is checked using the proof of the first leaf with the same digest. If there is none, the
    row was modified, and the first leaf with the same key identifies the original. A row matching
    neither gets nulls and fails verification. ``df`` may be any subset, such as a single shard.
    """
    first_leaf = F.min(struct(*_NODE_KEY_COLUMNS, "digest"))
    by_digest = manifest.leaves.groupBy(col("digest").alias("shown")).agg(
        first_leaf.alias("equal")
    )
    by_key = manifest.leaves.groupBy("key").agg(first_leaf.alias("namesake"))
    hashed = _hash_rows(df, manifest.layout).withColumnRenamed("digest", "shown")
    for lookup, join_key in ((by_digest, "shown"), (by_key, "key")):
        hashed = enrich(hashed, lookup.hint("merge"), [join_key])
    with_leaf = hashed.withColumn("leaf", coalesce("equal", "namesake"))
    return (
        _build_leaf_proofs(
            manifest, with_leaf.select("key", "shown", "leaf.*"), "shown"
        )
        .withColumn("folded_root", fold_proof(col("shown"), col("proof")))
        .withColumn(
            "verified", coalesce(col("folded_root") == manifest.root, lit(False))
        )
        .drop("shown")
        .withColumnRenamed("key", manifest.layout.key)
    )


def fold_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from the ``leaf`` digest and the sibling digests in ``proof``."""

    def hash_parent(node: Column, step: Column) -> Column:
        return sha2(concat_ws("", step["before"], node, step["after"]), 256)

    return aggregate(proof, leaf, hash_parent)


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of all siblings in a proof, ordered by level and then left to right."""
    siblings = transform(
        proof, lambda step: concat_ws("", step["before"], step["after"])
    )
    return sha2(array_join(siblings, ""), 256)


def _summary_file(spark: SparkSession, path: str) -> JsonStateFile:
    return JsonStateFile(FileSystem(spark, path), f"{path}/summary")


def _hash_rows(df: DataFrame, layout: TreeLayout, *extra_columns: Column) -> DataFrame:
    key = col(f"`{layout.key}`")
    return df.select(*extra_columns, key.alias("key"), layout.digest().alias("digest"))


def _bucket(level: int, fan_out: int) -> Column:
    """Return the index of the interval at ``level`` that contains a node's lower bound."""
    return expr(f"low div {fan_out**level}").alias("bucket")


def _grow(leaves: DataFrame, fan_out: int, work: Workspace) -> list[DataFrame]:
    """Build every ``tree`` bottom-up, returning one table of interval-labelled nodes per level.

    Leaves are ranked within range partitions to avoid sorting a whole tree in a single task.
    """
    sort_columns = ["key", "digest", "serial"]
    numbered = leaves.withColumn("serial", monotonically_increasing_id())
    partitioned = numbered.repartitionByRange("tree", *sort_columns).withColumn(
        "range", spark_partition_id()
    )
    ranked = with_row_number(
        work.table(partitioned), ["tree"], sort_columns, "range", "high"
    )
    nodes = work.table(
        ranked.selectExpr(
            "tree",
            "group_size AS size",
            "0 AS level",
            "high - 1 AS low",
            "high",
            "key",
            "digest",
            f"CAST(NULL AS {_CHILDREN_SCHEMA}) AS children",
        )
    )
    levels = [nodes]
    max_tree_size = nodes.agg(F.max("size")).first()[0] or 0
    children = sort_array(collect_list(struct("low", "high", "digest"))).alias(
        "children"
    )
    while fan_out ** (len(levels) - 1) < max_tree_size:
        sibling_groups = (
            levels[-1]
            .filter(f"NOT {_IS_SUBROOT}")
            .groupBy(
                "tree",
                "size",
                lit(len(levels)).alias("level"),
                _bucket(len(levels), fan_out),
            )
        )
        parents = sibling_groups.agg(
            F.min("low").alias("low"), F.max("high").alias("high"), children
        )
        digest = sha2(array_join("children.digest", ""), 256)
        levels.append(work.table(parents.drop("bucket").withColumn("digest", digest)))
    return levels


def _build_leaf_proofs(
    manifest: Manifest, leaves: DataFrame, *extra_columns: str
) -> DataFrame:
    subroots = manifest.subroots.withColumn("top", col("digest"))
    proofs = _propagate_proofs(
        leaves, manifest.branches, subroots, manifest.height, manifest.layout.fan_out
    )
    return proofs.selectExpr(
        "key", "digest AS leaf", "top AS subroot", "proof", *extra_columns
    )


def _propagate_proofs(
    leaves: DataFrame, branches: DataFrame, roots: DataFrame, height: int, fan_out: int
) -> DataFrame:
    """Propagate the ``top`` digest and ``proof`` from each tree's root down to ``leaves``.

    Each level adds its own siblings, so an ancestor's siblings are computed once, not per leaf.
    """

    def descend(parents: DataFrame, level: int) -> DataFrame:
        nodes = branches.filter(f"level = {level} AND NOT {_IS_SUBROOT}")
        roots_at_level = roots.filter(f"level = {level}")
        return _join_parents(parents, nodes, level + 1, fan_out).unionByName(
            roots_at_level
        )

    max_level = max(height, 1)
    parents = reduce(
        descend, range(max_level - 1, 0, -1), roots.filter(f"level = {max_level}")
    )
    return _join_parents(
        parents.unionByName(roots.filter("level = 0")), leaves, 1, fan_out
    )


def _join_parents(
    parents: DataFrame, nodes: DataFrame, level: int, fan_out: int
) -> DataFrame:
    """Join ``nodes`` to their ``parents`` at ``level``, inheriting ``top`` and extending ``proof``.

    In a single-leaf tree the leaf is its own parent, which has no children and adds no proof step.
    """
    parent_struct = struct("low", "high", "children", "proof", "top").alias("parent")
    parent_lookup = parents.select("tree", _bucket(level, fan_out), parent_struct).toDF(
        "of", "at", "parent"
    )
    join_condition = expr(
        "tree = of AND bucket = at AND parent.low <= low AND high <= parent.high"
    )
    siblings = struct(
        F.filter("parent.children", lambda c: c["high"] <= col("low"))["digest"].alias(
            "before"
        ),
        F.filter("parent.children", lambda c: c["low"] >= col("high"))["digest"].alias(
            "after"
        ),
    )
    is_branch = col("parent.children").isNotNull()
    extended_proof = when(is_branch, array_prepend("parent.proof", siblings))
    return (
        nodes.select("*", _bucket(level, fan_out))
        .join(parent_lookup.hint("merge"), join_condition, "left")
        .select(
            *nodes.columns,
            coalesce(extended_proof, "parent.proof").alias("proof"),
            "parent.top",
        )
    )
