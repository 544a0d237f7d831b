"""Activity metrics: rolling distinct counts, streaks and trailing totals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    least,
    lit,
    unix_date,
)

from tallyhouse.functions.columns import Expression, as_column, named, total
from tallyhouse.functions.days import DayRange
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.series import streak_id, so_far

# 2^14 registers give a standard error of 0.8% in at most 16 KiB per sketch.
SKETCH_PRECISION = 14


def window_totals(
    windows: Mapping[str, DayRange],
    amount: str,
    count: str = "1",
    where: Expression = "true",
) -> dict[str, Column]:
    """Build ``count_<window>`` and ``amount_<window>`` aggregates for each date window."""
    totals = {}
    for name, window in windows.items():
        condition = as_column(where) & window.has_date()
        totals[f"count_{name}"] = total(count, condition)
        totals[f"amount_{name}"] = total(amount, condition)
    return totals


def active_spans(
    active_days: DataFrame, entity: str, windows: Sequence[int]
) -> DataFrame:
    """Return the date spans in which each entity counts as active, per trailing window length.

    ``active_days`` has one row per entity and ``dt``. A span covers ``[since, until)`` and is
    truncated at the start of the entity's next span. An entity's spans therefore never overlap,
    so counting spans gives a distinct entity count.
    """
    next_day = lead("dt").over(Window.partitionBy(entity).orderBy("dt"))
    return (
        active_days.withColumn("_next_day", next_day)
        .withColumn("window_days", explode(lit(list(windows))))
        .withColumn("until", least(date_add("dt", "window_days"), "_next_day"))
        .withColumnRenamed("dt", "since")
        .drop("_next_day")
    )


def count_active_spans_per_day(
    spans: DataFrame, series: DataFrame, days: DayRange, output_col: str
) -> DataFrame:
    """Count the active spans for every row of ``series`` on each of ``days``.

    The count is a running sum of +1 at ``since`` and -1 at ``until``; a null ``until`` leaves the
    span open. The cost is independent of span length.
    """
    keys = series.columns
    deltas = spans.select(
        *keys,
        expr("inline(array((since AS day, 1 AS step), (until AS day, -1 AS step)))"),
    )
    in_range = deltas.filter(col("day") <= days.last).select(
        *keys, greatest("day", lit(days.first)).alias("dt"), "step"
    )
    gap_filled = union_by_name(in_range, series.select(*keys, days.each_day()))
    net_deltas = gap_filled.groupBy(*keys, "dt").agg(total("step").alias("step"))
    return net_deltas.select(
        "dt", *keys, F.sum("step").over(so_far(keys)).alias(output_col)
    )


def daily_sketches(activity: DataFrame, keys: Sequence[str], entity: str) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of the entities for each key and day."""
    sketch = hll_sketch_agg(entity, SKETCH_PRECISION)
    return activity.groupBy("dt", *keys).agg(sketch.alias("sketch"))


def rolling_distinct_estimates(
    sketches: DataFrame, keys: Sequence[str], windows: Sequence[int], output_col: str
) -> DataFrame:
    """Estimate distinct entities per key, day and non-empty trailing window.

    Only sketches are exploded across days, so the cost is independent of the raw row count.
    """
    exploded = sketches.withColumn(
        "window_days", explode(lit(list(windows)))
    ).withColumn("dt", explode(expr("sequence(dt, date_add(dt, window_days - 1))")))
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return exploded.groupBy("dt", *keys, "window_days").agg(estimate.alias(output_col))


def activity_streaks(activity: DataFrame, entity: str) -> DataFrame:
    """Summarise each entity's active days, streak count and longest streak (earliest on ties)."""
    days = activity.select(entity, "dt").distinct()
    streaks = (
        days.withColumn("_run", streak_id([entity], unix_date("dt")))
        .groupBy(entity, "_run")
        .agg(*named(length="int(count(*))", start="min(dt)"))
    )
    return streaks.groupBy(entity).agg(
        *named(
            active_days="int(sum(length))",
            streaks="int(count(*))",
            longest_streak="max(length)",
            longest_start="min_by(start, (-length, start))",
        )
    )
