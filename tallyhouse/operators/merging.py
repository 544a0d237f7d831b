"""Upserts and incremental merges into the previous snapshot of an entity."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, expr, struct, when

from tallyhouse.functions.columns import Expression, as_column, named
from tallyhouse.operators.ordering import first_per_key, last_per_key


def upsert_latest(
    previous: DataFrame | None,
    changes: DataFrame,
    key: str,
    version: Sequence[Expression],
    num_buckets: int,
) -> DataFrame:
    """Upsert changes, keeping each key's highest ``version``. Safe for late and replayed rows.

    ``previous`` has one row per key. If it is bucketed by that key into ``num_buckets`` buckets,
    only the changes are shuffled, and every output row stays in its bucket's partition.
    """

    def pack_rows(df: DataFrame, alias: str) -> DataFrame:
        fields = named(
            version=struct(*map(as_column, version)), row=struct(*changes.columns)
        )
        return df.select(key, struct(*fields).alias(alias))

    latest = last_per_key(changes, [key], version).repartition(num_buckets, key)
    if previous is None:
        return latest
    joined = pack_rows(previous, "old").join(pack_rows(latest, "new"), key, "full")
    latest_row = expr("if(old IS NULL OR new.version >= old.version, new.row, old.row)")
    return joined.select(latest_row.alias("winner")).select("winner.*")


def get_first_seen_records(
    existing: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Expression],
) -> DataFrame:
    """Return the first candidate record for each key that is not in ``existing``."""
    return first_per_key(candidates, keys, order_by).join(
        existing.select(*keys), list(keys), "anti"
    )


def latest_value(value: str, at: str, where: Expression) -> Column:
    """Aggregate to the latest ``(at, value)`` matching ``where``; ties go to the greater value.

    The struct includes the timestamp so that two results can be merged with ``max``.
    """
    return F.max(when(as_column(where), struct(*named(at=at, value=value))))


def merge_aggregates(
    previous: DataFrame,
    delta: DataFrame,
    keys: Sequence[str],
    agg_functions: Mapping[str, str],
) -> DataFrame:
    """Merge two summaries using each column's aggregate function: ``min``, ``max`` or ``sum``.

    Aggregates ignore nulls, so a missing value never overwrites a stored one. Types are preserved.
    """
    types = dict(delta.dtypes)
    aggregates = [
        call_function(function, name).cast(types[name]).alias(name)
        for name, function in agg_functions.items()
    ]
    return previous.unionByName(delta).groupBy(*keys).agg(*aggregates)
