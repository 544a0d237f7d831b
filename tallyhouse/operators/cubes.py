"""OLAP cubes that combine detail rows and subtotals in one table.

``keys`` are part of every grouping set. ``total_labels`` maps each rolled-up dimension to the label
of its total rows. ``sets`` lists the grouping sets of those dimensions; by default, all subsets.
"""

from collections.abc import Collection, Mapping, Sequence
from itertools import combinations
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, explode, expr, lit, sequence, when

from tallyhouse.functions.columns import Expression, as_column, named

ALL_IDS = -10000
ALL = "ALL"

GroupingSets = Mapping[str, Expression]
Sets = Sequence[Sequence[str]] | None


def build_cube(
    df: DataFrame,
    keys: Sequence[str],
    total_labels: Mapping[str, Any],
    measures: GroupingSets,
    sets: Sets = None,
) -> DataFrame:
    """Compute arbitrary aggregates per grouping set. Null values are never mistaken for totals."""
    sets = sets or _all_subsets(total_labels)
    is_total = {f"_{name}_total": f"grouping({name}) = 1" for name in total_labels}
    grouped = df.groupingSets([[*keys, *dims] for dims in sets], *keys, *total_labels)
    labelled = [
        when(col(f"_{name}_total"), label).otherwise(col(name)).alias(name)
        for name, label in total_labels.items()
    ]
    return grouped.agg(*named(**is_total, **measures)).select(
        *keys, *labelled, *measures
    )


def build_additive_cube(
    df: DataFrame,
    keys: Sequence[str],
    total_labels: Mapping[str, Any],
    measures: GroupingSets,
    sets: Sets = None,
) -> DataFrame:
    """Build a cube of counts and sums, pre-aggregating to avoid replicating input rows."""
    partials = df.groupBy(*keys, *total_labels).agg(*named(**measures))
    return build_cube(
        partials, keys, total_labels, _sum_measures(partials, measures), sets
    )


def build_distinct_cube(
    df: DataFrame,
    keys: Sequence[str],
    total_labels: Mapping[str, Any],
    entity: str,
    counts: Mapping[str, Expression],
    additive: GroupingSets | None = None,
    sets: Sets = None,
) -> DataFrame:
    """Build a cube of exact distinct counts of ``entity``, each with its own filter condition.

    Conditions become flags per entity and grouping set, which are then counted. Rows are replicated
    once per set, regardless of the number of counts. Unlike ``groupingSets``, ``explode`` preserves
    partitioning, so input that is partitioned by the entity is not shuffled again. ``additive``
    counts and sums are computed in the same pass and include rows whose entity is null.
    """
    additive, sets = additive or {}, sets or _all_subsets(total_labels)
    level = col("_level")
    labelled = [
        when(level.isin([n for n, dims in enumerate(sets) if name in dims]), col(name))
        .otherwise(label)
        .alias(name)
        for name, label in total_labels.items()
    ]
    flags = {name: bool_or(as_column(condition)) for name, condition in counts.items()}
    per_entity = (
        df.withColumn("_level", explode(sequence(lit(0), lit(len(sets) - 1))))
        .groupBy(*keys, entity, *labelled)
        .agg(*named(**flags, **additive))
    )
    count_exprs = {
        name: f"count_if({name} AND {entity} IS NOT NULL)" for name in counts
    }
    return per_entity.groupBy(*keys, *total_labels).agg(
        *named(**count_exprs, **_sum_measures(per_entity, additive))
    )


def _all_subsets(names: Collection[str]) -> list[tuple[str, ...]]:
    return [
        subset for size in range(len(names) + 1) for subset in combinations(names, size)
    ]


def _sum_measures(partials: DataFrame, measures: GroupingSets) -> dict[str, Column]:
    types = dict(partials.dtypes)
    return {name: expr(f"CAST(sum({name}) AS {types[name]})") for name in measures}
