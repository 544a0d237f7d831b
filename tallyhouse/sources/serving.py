"""Serving tables for dashboards and services, with upserts and daily retention."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, when

from tallyhouse.functions.columns import Expression, as_column, named
from tallyhouse.functions.days import DayRange
from tallyhouse.sources.filesystem import staged
from tallyhouse.sources.table import Table, date_filter, days_in, on_days


def upsert(
    table: Table,
    updates: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, Expression] | None = None,
    days: DayRange | None = None,
) -> DataFrame:
    """Upsert ``updates`` into a daily table and return the updated table.

    ``updates`` must have one row per key, and the key must include ``dt``. ``defaults`` maps the
    table's remaining columns to their values for inserted rows; existing rows keep their values.
    Only the affected date partitions are read and rewritten.

    If ``days`` is given, ``updates`` is treated as the feed's complete data for that range. Keys in
    the range that are missing from ``updates`` have the feed's columns reset to their defaults (or
    null), and are deleted if every non-key column then equals its default.
    """
    if "dt" not in keys:
        raise ValueError("the key of a daily table must include dt")
    defaults = {name: as_column(value) for name, value in (defaults or {}).items()}
    other_defaults = {
        name: value for name, value in defaults.items() if name not in updates.columns
    }
    insert_df = updates.select("*", *named(**other_defaults))
    if not table.exists():
        table.overwrite(insert_df)
        return table.read(insert_df.schema)

    with staged(updates) as staged_df:
        affected_days = days_in(staged_df) | {
            day for day in table.stored_days() if days and day in days
        }
        existing_df = table.read_days(insert_df.schema, affected_days)
        old_df = existing_df.withColumn("_is_old", lit(True)).alias("old")
        new_df = staged_df.withColumn("_is_new", lit(True)).alias("new")
        joined_df = old_df.join(
            new_df, [expr(f"old.{key} <=> new.{key}") for key in keys], "full"
        )
        is_retracted = isnull("_is_new") & (
            days.has_date("old.dt") if days else lit(False)
        )

        def merge_column(name: str) -> Column:
            if name in other_defaults:
                return when(col("_is_old"), col(f"old.{name}")).otherwise(
                    other_defaults[name]
                )
            value = expr(f"if(_is_new, new.{name}, old.{name})")
            return (
                value
                if name in keys
                else when(is_retracted, defaults.get(name)).otherwise(value)
            )

        columns = {name: merge_column(name) for name in insert_df.columns}
        default_checks = (
            value.eqNullSafe(defaults.get(n))
            for n, value in columns.items()
            if n not in keys
        )
        retained_df = joined_df.filter(~reduce(and_, default_checks, is_retracted))
        table.overwrite(retained_df.select(*named(**columns)), on_days(affected_days))
    return table.read(insert_df.schema)


def replace_changed_days(table: Table, df: DataFrame) -> None:
    """Sync a daily table to ``df``, rewriting only changed days. Rows must be distinct."""
    if not table.exists():
        table.overwrite(df)
        return
    with staged(df) as staged_df:
        combined_df = staged_df.unionByName(table.read(df.schema))
        changed_days = days_in(
            combined_df.groupBy(*df.columns).count().filter("count = 1")
        )
        if changed_days:
            table.overwrite(
                staged_df.filter(date_filter(changed_days)), on_days(changed_days)
            )


def reload_with_retention(
    table: Table, df: DataFrame, days: DayRange, run_day: date, retention_days: int
) -> DataFrame:
    """Reload ``days`` in a table that retains the ``retention_days`` days ending on ``run_day``.

    Older partitions expire whether or not they are in ``days``. Returns the updated table.
    """
    retention_range = DayRange.ending(run_day, retention_days)
    expired_range = DayRange(last=retention_range.first - timedelta(1))
    expired_days = days_in(table.read(df.schema).filter(expired_range.has_date()))
    affected_days = expired_days | {day for day in retention_range if day in days}
    table.overwrite(
        df.filter(days.has_date() & retention_range.has_date()), on_days(affected_days)
    )
    return table.read(df.schema)
