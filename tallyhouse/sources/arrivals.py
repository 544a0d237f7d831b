"""Change tracking that tells a summary which days received new data since its last run."""

from collections.abc import Callable, Container, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, explode, isnull, lit, to_date

from tallyhouse.sources.feeds import (
    FILE_ID_COLUMN,
    FileBatch,
    Feed,
    HistoryExpiredError,
    Receipts,
)
from tallyhouse.sources.table import Table


@dataclass(frozen=True)
class DayChanges:
    """Per-day change state of a raw table as of load number ``load``.

    ``last_load`` maps each day to the latest load that changed it. ``expired`` holds the days with
    rows whose source files have expired and that no materialized view has retained.
    """

    load: int = 0
    last_load: Mapping[date, int] = field(default_factory=dict)
    expired: frozenset[date] = frozenset()

    def since(self, load: int) -> set[date]:
        """Return the days that changed after load number ``load``."""
        return {day for day, last_load in self.last_load.items() if last_load > load}

    def require(self, days: Container[date]) -> None:
        """Raise ``HistoryExpiredError`` if recomputing ``days`` would need expired files."""
        if expired_days := sorted(day for day in self.expired if day in days):
            raise HistoryExpiredError(
                f"restore the expired raw files of {expired_days[0]} to {expired_days[-1]} first"
            )


ChangeTracker = Callable[[Table], DayChanges]
"""Detects raw table changes for a consumer table, storing receipts in the consumer's directory."""


def untracked(_: Table) -> DayChanges:
    """Return an empty change set, for tables that are not reused by later runs."""
    return DayChanges()


def _null_days(delivery: FileBatch) -> DataFrame:
    return delivery.files.select(FILE_ID_COLUMN, lit(None))


def registered(consumer: Table) -> Receipts:
    """Return the receipts that :func:`register` has committed for ``consumer``."""
    return Receipts(consumer, consumer.note("load").read() or 0)


def register(
    consumer: Table,
    feed: Feed,
    listing_df: DataFrame,
    extract_days: Callable[[FileBatch], DataFrame] = _null_days,
) -> Receipts:
    """Record a receipt for each new or modified file, with its days from ``extract_days``."""
    receipts = registered(consumer)
    if delivery := receipts.unread(feed, listing_df):
        receipts = receipts.add(delivery, extract_days(delivery))
        consumer.note("load").write(receipts.load)
    return receipts


def track_day_changes(
    consumer: Table,
    feed: Feed,
    listing_df: DataFrame,
    extract_days: Callable[[FileBatch], DataFrame],
) -> DayChanges:
    """:func:`register` the listed files and aggregate all receipts by day."""
    receipts = register(consumer, feed, listing_df, extract_days)
    daily_stats = (
        receipts.read()
        .join(
            listing_df.select(FILE_ID_COLUMN, lit(True).alias("listed")),
            FILE_ID_COLUMN,
            "left",
        )
        .withColumn("day", explode("fed"))
        .groupBy(to_date("day"))
        .agg(F.max("load"), bool_or(isnull("listed")))
        .collect()
    )
    expired_days = frozenset(day for day, _, is_expired in daily_stats if is_expired)
    return DayChanges(
        receipts.load, {day: load for day, load, _ in daily_stats}, expired_days
    )
