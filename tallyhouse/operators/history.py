"""SCD Type 2 validity intervals, and distinct counts over intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    first,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
)

from tallyhouse.functions.clock import HOUR, bucket_start, to_epoch
from tallyhouse.functions.columns import Expression, named, or_default
from tallyhouse.operators.ordering import last_per_key
from tallyhouse.operators.series import so_far


def build_validity_intervals(
    changes: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    order_by: Sequence[Expression],
) -> DataFrame:
    """Return one row per ``key`` and maximal interval in which ``tracked_cols`` are unchanged.

    A change takes effect at ``valid_from``; on ties, the last in ``order_by`` is kept.
    ``valid_to`` is exclusive, and null for the current interval. ``version`` starts at 1, or at
    the version of the key's first change if it has one, so a history can be rebuilt incrementally
    from any of its intervals.

    To handle skew, changes are compared within hourly partitions. Only one row per hour enters the
    per-key window, so a key may have any number of changes.
    """
    hour_keys = [key, "_hour"]
    state = struct(*tracked_cols)
    hour_window = Window.partitionBy(*hour_keys).orderBy("valid_from")
    with_hour = changes.withColumn("_hour", bucket_start(to_epoch("valid_from"), HOUR))
    transitions = (
        last_per_key(
            with_hour.repartition(*hour_keys), [*hour_keys, "valid_from"], order_by
        )
        .withColumn("_before", lag(state).over(hour_window))
        .filter(~state.eqNullSafe(col("_before")))
        .dropna(subset=hour_keys)
    )
    hourly_summary = transitions.groupBy(*hour_keys).agg(
        *named(
            opening=min_by(state, "valid_from"),
            closing=max_by(state, "valid_from"),
            first_move="min(valid_from)",
            second_move="min(valid_from) FILTER (WHERE _before IS NOT NULL)",
            moves="count(*)",
            known="min(version)" if "version" in changes.columns else "max(1)",
        )
    )
    # An hour's first change starts no interval if it matches the previous hour's final state.
    key_window = Window.partitionBy(key).orderBy("_hour")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = preceding_window.orderBy(desc("_hour"))
    hour_boundaries = hourly_summary.withColumn(
        "_repeats", col("opening").eqNullSafe(lag("closing").over(key_window))
    ).select(
        *hour_keys,
        "_repeats",
        *named(
            _skipped=or_default(first("known").over(key_window) - 1, 0),
            _opened=or_default(
                F.sum(expr("moves - int(_repeats)")).over(preceding_window), 0
            ),
            _next=F.min(expr("if(_repeats, second_move, first_move)")).over(
                following_window
            ),
        ),
    )
    interval_cols = named(
        valid_to=coalesce(lead("valid_from").over(hour_window), "_next"),
        version=(expr("_skipped + _opened") + row_number().over(hour_window)).cast(
            "int"
        ),
    )
    interval_starts = transitions.join(hour_boundaries, hour_keys).filter(
        "_before IS NOT NULL OR NOT _repeats"
    )
    return interval_starts.select(key, "valid_from", *interval_cols, *tracked_cols)


def compute_distinct_count_deltas(
    spans: DataFrame, keys: Sequence[str], entity: str
) -> DataFrame:
    """Return the change (``step``) in each key's distinct entity count at each time (``at``).

    An entity is counted during ``[since, until)`` of any of its spans, which may overlap. The cost
    is independent of span length.
    """
    deltas = expr("inline(array((since AS at, 1 AS step), (until AS at, -1 AS step)))")
    grouped = spans.select(*keys, entity, deltas).groupBy(*keys, entity, "at")
    net_deltas = grouped.agg(F.sum("step").alias("net"))
    running = net_deltas.withColumn(
        "open", F.sum("net").over(so_far([*keys, entity], "at"))
    )
    return running.groupBy(*keys, "at").agg(
        *named(step="sum(int(open > 0) - int(open - net > 0))")
    )
