"""Incremental rollups that let nightly runs avoid scanning the full history.

Each rollup is updated from new days and days affected by late-arriving data. The result is the
same as a full recompute.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, when
from pyspark.sql.types import StructType

from tallyhouse.functions.clock import WEEK_AND_MONTH, period_start
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.arrivals import ChangeTracker, DayChanges
from tallyhouse.sources.manifest import ManifestTable
from tallyhouse.sources.table import Table, date_filter, on_days

HISTORY_SENTINEL_DATE = date(1900, 1, 1)
"""Placeholder ``dt`` for rolled-up rows whose original date is no longer needed."""

DateBucketer = Callable[[date], Column]
"""Given a rollup's as-of date, returns the expression for each row's ``dt`` bucket."""


def is_recent() -> Column:
    """Return a filter that excludes rows dated ``HISTORY_SENTINEL_DATE``."""
    return col("dt") != HISTORY_SENTINEL_DATE


def bucket_by_recent_days(num_days: int) -> DateBucketer:
    """Return a bucketer that keeps the last ``num_days`` dates; older rows get the sentinel."""
    return lambda day: when(col("dt") > day - timedelta(num_days), col("dt")).otherwise(
        HISTORY_SENTINEL_DATE
    )


def _bucket_by_open_periods(day: date) -> Column:
    """Bucket dates by week and month, using the sentinel if neither extends past ``day``."""
    open_periods = DayRange(day + timedelta(1)).whole_periods()
    bucket_date = greatest(*(period_start("dt", grain) for grain in WEEK_AND_MONTH))
    return when(open_periods.has_date(), bucket_date).otherwise(HISTORY_SENTINEL_DATE)


def get_cumulative_rollup(
    warehouse: Warehouse,
    name: str,
    day: date,
    read_rows: Callable[[DayRange], DataFrame],
    aggregate: Callable[[DataFrame], DataFrame],
    tracker: ChangeTracker,
    bucketer: DateBucketer | None = None,
) -> DataFrame:
    """Return the rows up to ``day``, reduced by ``aggregate`` if the warehouse is persistent.

    ``aggregate`` must accept its own output as part of its input and preserve its column types.
    The result is maintained incrementally in the snapshot table ``name``. An optional ``bucketer``
    coarsens ``dt`` so that rows from different days can be merged.
    """
    if not warehouse.is_kept:
        return read_rows(DayRange(last=day))

    def bucket_dates(df: DataFrame, as_of: date) -> DataFrame:
        return df.withColumn("dt", bucketer(as_of)) if bucketer else df

    return warehouse.snapshots(name).roll_to(
        day,
        lambda days: aggregate(bucket_dates(read_rows(days), days.last)),
        lambda previous, delta: aggregate(union_by_name(previous, delta)),
        tracker,
        bucket_dates,
    )


def read_with_history(
    warehouse: Warehouse,
    name: str,
    days: DayRange,
    read_rows: Callable[[DayRange], DataFrame],
    aggregate: Callable[[DataFrame], DataFrame],
    tracker: ChangeTracker,
    bucketer: DateBucketer | None = None,
) -> DataFrame:
    """Return the rows for ``days``, plus earlier days rolled up by :func:`get_cumulative_rollup`.

    Intended for reports that need first events, last events, balances or period-to-date values.
    """
    if not days.first:
        return read_rows(days)
    history = get_cumulative_rollup(
        warehouse,
        name,
        days.first - timedelta(1),
        read_rows,
        aggregate,
        tracker,
        bucketer,
    )
    return union_by_name(
        read_rows(days), history if warehouse.is_kept else aggregate(history)
    )


def read_full_periods(
    warehouse: Warehouse,
    name: str,
    days: DayRange,
    read_rows: Callable[[DayRange], DataFrame],
    aggregate: Callable[[DataFrame], DataFrame],
    tracker: ChangeTracker,
) -> DataFrame:
    """Call :func:`read_with_history` for reports on the full weeks and months overlapping ``days``.

    Earlier days in those periods are bucketed to shared dates so that ``aggregate`` can merge them.
    """
    extended_days = DayRange(days.first, days.whole_periods().last)
    return read_with_history(
        warehouse,
        name,
        extended_days,
        read_rows,
        aggregate,
        tracker,
        _bucket_by_open_periods,
    )


@dataclass(frozen=True)
class DailySummary:
    """A materialized summary table in which each day is computed independently."""

    stored: ManifestTable
    schema: StructType

    def read(self, days: DayRange = ALL_DAYS) -> DataFrame:
        """Read the rows for ``days``."""
        return self.stored.read(self.schema, on_days(days))

    def arrivals(self, _: Table) -> DayChanges:
        """Return the rebuilt days, so that downstream summaries can track changes."""
        rebuilt = self.stored.facts["rebuilt"].items()
        last_build = {date.fromisoformat(day): build for day, build in rebuilt}
        return DayChanges(self.stored.facts["build"], last_build)


def refresh_daily_summary(
    warehouse: Warehouse,
    name: str,
    compute: Callable[[DayRange], DataFrame],
    events: ChangeTracker,
    **dimensions: ChangeTracker,
) -> DailySummary:
    """Incrementally refresh the table ``name``, recomputing only the days whose inputs changed.

    A change in ``events`` invalidates only its own day. A change in any of the ``dimensions``
    invalidates that day and all later days.
    """
    table = warehouse.manifest_table(name)
    trackers = {"events": events, **dimensions}
    changes = {
        label: track(warehouse.table(f"{name}/_{label}"))
        for label, track in trackers.items()
    }
    build = table.facts.get("build", 0) + 1
    rebuilt = table.facts.get("rebuilt", {})
    if checkpoints := table.facts.get("seen"):
        changed_days = {
            label: day_changes.since(checkpoints[label])
            for label, day_changes in changes.items()
        }
        first_dim_change = min(
            (day for label in dimensions for day in changed_days[label]),
            default=date.max,
        )
        stale_days = changed_days["events"] | {
            day for day in changes["events"].last_load if day >= first_dim_change
        }
        if not stale_days:
            return DailySummary(table, StructType.fromDDL(table.facts["schema"]))
        df = compute(DayRange(min(stale_days), max(stale_days))).filter(
            date_filter(stale_days)
        )
        rebuilt = rebuilt | dict.fromkeys(map(str, stale_days), build)
    else:
        stale_days, df = ALL_DAYS, compute(ALL_DAYS)
    for day_changes in changes.values():
        day_changes.require(stale_days)
    checkpoints = {label: day_changes.load for label, day_changes in changes.items()}
    metadata = {
        "seen": checkpoints,
        "build": build,
        "rebuilt": rebuilt,
        "schema": df.schema.toDDL(),
    }
    return DailySummary(
        table.commit(table.draft(df), on_days(stale_days), **metadata), df.schema
    )
