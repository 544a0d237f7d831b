"""Join and union helpers that avoid fan-out and data skew."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, expr, isnull, lit, unix_date
from pyspark.sql.types import NumericType


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(keys: Sequence[str], *summaries: DataFrame) -> DataFrame:
    """Combine summaries as in a full outer join on ``keys``, filling numeric nulls with 0.

    Each summary must have at most one row per key. This takes one shuffle regardless of the number
    of summaries, and null keys match each other.
    """
    unioned = union_by_name(*summaries)
    aggregates = [
        (
            coalesce(F.max(field.name), lit(0).cast(field.dataType)).alias(field.name)
            if isinstance(field.dataType, NumericType)
            else F.max(field.name).alias(field.name)
        )
        for field in unioned.schema
        if field.name not in keys
    ]
    return unioned.groupBy(*keys).agg(*aggregates)


def enrich(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    valid: str = "true",
) -> DataFrame:
    """Join facts, whose join keys may be skewed or null, to a dimension of any size.

    Adaptive query execution broadcasts a small dimension, and otherwise splits skewed partitions.
    It only splits when both sides come directly from a shuffle, which a dimension that was just
    deduplicated on the join key does not. Null-safe equality forces a separate shuffle; null keys
    still match nothing. If a key has several versions, the SQL condition ``valid`` selects the
    one that applies to each row.
    """
    lookup = dimension.dropna(subset=list(keys)).withColumnsRenamed(
        {k: f"_{k}" for k in keys}
    )
    join_condition = expr(
        " AND ".join([*(f"{key} <=> _{key}" for key in keys), f"({valid})"])
    )
    return facts.join(lookup, join_condition, how).drop(*(f"_{key}" for key in keys))


def flag_matches(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """Add a boolean ``flag`` for whether the row's key exists in ``lookup``, without fan-out."""
    lookup_keys = lookup.select(*keys).distinct().withColumn(flag, lit(True))
    return enrich(df, lookup_keys, keys).fillna({flag: False})


def filter_not_in(
    df: DataFrame, exclusions: DataFrame, value: str, per: Sequence[str] = ()
) -> DataFrame:
    """Keep rows whose ``value`` is not in ``exclusions``, with SQL ``NOT IN`` null semantics.

    A null in the exclusion list drops every row, and a row with a null ``value`` is dropped unless
    the list is empty. With ``per``, each row is checked only against the exclusions that match it
    on those columns.

    Spark's native ``NOT IN`` broadcasts the list regardless of size. This uses a plain anti join,
    plus one row per list that records whether it has entries and whether any is null.
    """
    has_null = bool_or(isnull(value)).alias("_has_null")
    unmatched = enrich(
        df, exclusions.select(*per, value).distinct(), [*per, value], "anti"
    )
    if per:
        flagged = enrich(unmatched, exclusions.groupBy(*per).agg(has_null), per)
    else:
        flagged = unmatched.withColumn("_has_null", exclusions.agg(has_null).scalar())
    passes_null_check = f"_has_null IS NULL OR (NOT _has_null AND {value} IS NOT NULL)"
    return flagged.filter(passes_null_check).drop("_has_null")


def with_latest_before(
    df: DataFrame, events: DataFrame, key: str, value: str
) -> DataFrame:
    """Add the maximum ``value`` among the key's ``events`` strictly before the row's ``dt``.

    Events are aggregated per key and day, unioned with the rows and scanned with a window. This
    avoids a range join and limits each key to one event row per day.
    """
    daily = events.groupBy(key, "dt").agg(F.max(value).alias(value))
    timeline = union_by_name(df.withColumn("_is_row", lit(True)), daily)
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(unix_date("dt"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    with_prior_max = timeline.withColumn(value, F.max(value).over(preceding_window))
    return with_prior_max.filter("_is_row").drop("_is_row")
