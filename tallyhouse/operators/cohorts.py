"""Cohort assignment and retention analysis.

Inputs are aggregated to one row per entity, segment and period, so the number of periods bounds
the rows of even the most active entity, and the horizon bounds the fan-out of each row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    datediff,
    explode,
    inline,
    lit,
    struct,
)

from tallyhouse.functions.clock import period_number, period_start
from tallyhouse.functions.columns import named
from tallyhouse.operators.series import day_range_window


def assign_cohorts(
    daily: DataFrame,
    entity: str,
    segment: Sequence[str],
    first_event: str,
    horizons: Mapping[str, int],
) -> DataFrame:
    """Assign each row to the cohort of its entity's first activity, once per grain.

    ``first_event`` is a struct that orders an entity's rows and holds the ``dt`` of that event.
    Only rows in the same ``segment`` as the first event are kept. Adds ``grain``, ``cohort_start``
    and ``age`` in periods, up to the grain's horizon.
    """
    row_segment = struct(*segment)
    origin = F.min(
        struct(first_event, f"{first_event}.dt", row_segment.alias("segment"))
    )
    with_origin = daily.withColumn("_origin", origin.over(Window.partitionBy(entity)))
    cohorts = [
        struct(
            *named(
                grain=lit(grain),
                cohort_start=period_start("_origin.dt", grain),
                age=period_number("dt", grain) - period_number("_origin.dt", grain),
                _horizon=lit(horizon),
            )
        )
        for grain, horizon in horizons.items()
    ]
    return (
        with_origin.filter(col("_origin.segment") == row_segment)
        .select(*daily.columns, inline(array(*cohorts)))
        .filter("age <= _horizon")
        .drop("_horizon")
    )


def expand_to_cohorts(
    periods: DataFrame, keys: Sequence[str], horizon_days: int
) -> DataFrame:
    """Explode each row to every ``cohort_start`` on which its keys were active within the horizon.

    ``dt`` is the first day of the row's period, and counts as one of its cohorts.
    """
    cohort_starts = collect_set("dt").over(day_range_window(keys, -horizon_days, 0))
    return periods.withColumn("_earlier", cohort_starts).select(
        *periods.columns, explode("_earlier").alias("cohort_start")
    )


def count_retained(
    activity: DataFrame, entity: str, segment: str, horizon_days: int
) -> DataFrame:
    """Count the entities of each segment and day that are active in any segment ``lag_days`` later.

    The output column is ``retained``; at lag 0 it equals the cohort size.
    """
    active = activity.select(entity, segment, "dt").dropna(subset=entity).distinct()
    return_dates = collect_set("dt").over(day_range_window([entity], 0, horizon_days))
    exploded = active.withColumn("_later", return_dates).withColumn(
        "_day", explode("_later")
    )
    lag = datediff("_day", "dt").alias("lag_days")
    return exploded.groupBy(segment, "dt", lag).agg(count("*").alias("retained"))
