"""Window helpers for time series with at most one row per key and day or time bucket.

Aggregate the input first, so that the date range bounds partition size even for hot keys. Window
frames are defined in days rather than rows, so missing dates do not misalign comparisons.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    date_add,
    date_sub,
    explode,
    lead,
    least,
    lit,
    row_number,
    sequence,
    try_divide,
    unix_date,
    when,
)

from tallyhouse.functions.clock import iso_week_key, period_start
from tallyhouse.functions.columns import Expression, as_column, named, or_default


def day_range_window(keys: Sequence[str], start: int, end: int) -> WindowSpec:
    """Return a per-key window from ``start`` to ``end`` days relative to the current ``dt``."""
    return Window.partitionBy(*keys).orderBy(unix_date("dt")).rangeBetween(start, end)


def trailing_days_window(keys: Sequence[str], days: int) -> WindowSpec:
    """Return a per-key window of ``days`` calendar days ending on the current ``dt``."""
    return day_range_window(keys, 1 - days, 0)


def so_far(keys: Sequence[Expression], time_col: str = "dt") -> WindowSpec:
    """Return a cumulative per-key window up to and including the current row."""
    window = Window.partitionBy(*keys).orderBy(time_col)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def period_to_date_window(keys: Sequence[str], grain: str) -> WindowSpec:
    """Return a per-key week-to-date or month-to-date window, depending on ``grain``."""
    return so_far([*keys, period_start("dt", grain)])


def lag_by_days(value_col: str, keys: Sequence[str], days: int) -> Column:
    """Return the key's value exactly ``days`` days earlier, or null if that date is missing."""
    return F.max(value_col).over(day_range_window(keys, -days, -days))


def relative_change_since(value_col: str, keys: Sequence[str], days: int) -> Column:
    """Return the relative change over ``days`` days, or 0 if the earlier value is missing or 0."""
    return or_default(
        try_divide(value_col, lag_by_days(value_col, keys, days)) - 1, 0.0
    )


def weekday_baseline(value_col: str, keys: Sequence[str], weeks: int = 4) -> Column:
    """Average the same weekday over the previous ``weeks`` weeks, treating missing days as 0."""
    lagged_values = (
        or_default(lag_by_days(value_col, keys, 7 * n), 0) for n in range(1, weeks + 1)
    )
    return sum(lagged_values) / weeks


def streak_id(keys: Sequence[str], index: Expression) -> Column:
    """Return a gaps-and-islands ID for each run of consecutive integer ``index`` values per key."""
    index = as_column(index)
    return index - row_number().over(Window.partitionBy(*keys).orderBy(index))


def with_streak_length(
    daily_df: DataFrame,
    keys: Sequence[str],
    condition: Expression,
    lookback_days: int,
    output_col: str,
) -> DataFrame:
    """Add the number of consecutive rows that satisfy ``condition``, ending at the current row.

    Only rows within ``lookback_days`` count. Missing dates neither extend nor break a streak.
    """
    cumulative_window = so_far(keys)
    numbered = daily_df.withColumn("_row", count("*").over(cumulative_window))
    last_reset_row = F.max(when(as_column(condition), 0).otherwise(col("_row"))).over(
        cumulative_window
    )
    lookback_count = count("*").over(trailing_days_window(keys, lookback_days))
    streak_length = least(col("_row") - last_reset_row, lookback_count).cast("int")
    return numbered.withColumn(output_col, streak_length).drop("_row")


def pad_following_days(
    daily_df: DataFrame, keys: Sequence[str], days: int, end_date: date
) -> DataFrame:
    """Zero-fill each key's missing dates up to ``days`` days after each row, through ``end_date``.

    This lets a trailing window produce results for inactive days whose frame still contains data.
    """
    next_dt = lead("dt").over(Window.partitionBy(*keys).orderBy("dt"))
    fill_end = least(date_add("dt", days), date_sub(next_dt, 1), lit(end_date))
    fill_ranges = daily_df.filter(col("dt") <= end_date).withColumn("_reach", fill_end)
    padded = fill_ranges.withColumn("_day", explode(sequence("dt", "_reach")))
    measures = {
        c: f"if(_day = dt, {c}, 0)" for c in daily_df.columns if c not in (*keys, "dt")
    }
    return padded.select(*keys, *named(dt="_day", **measures))


def build_calendar(bounds: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Build a date dimension from ``start_col`` through ``end_col`` of a single-row DataFrame."""
    monday = period_start("dt", "week")
    sunday = date_add(monday, 6)
    return bounds.select(explode(sequence(start_col, end_col)).alias("dt")).select(
        "dt",
        *named(
            year_no="year(dt)",
            month_no="month(dt)",
            day_of_month="day(dt)",
            day_of_year="dayofyear(dt)",
            weekday_no="weekday(dt) + 1",
            week_start=monday,
            week_end=sunday,
            week_label=concat_ws("_", monday, sunday),
            week_key=iso_week_key("dt"),
            month_end="last_day(dt)",
            prior_month_dt="add_months(dt, -1)",
        ),
    )
