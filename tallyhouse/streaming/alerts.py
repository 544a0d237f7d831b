"""Incremental alerts on streaming counts, re-evaluating only the days a batch can affect."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit
from pyspark.sql.types import StructType

from tallyhouse.functions.clock import day_start_epoch, epoch_day
from tallyhouse.functions.days import DayRange, local_date
from tallyhouse.operators.alerts import (
    AlertBand,
    detect_band_breaches,
    escalate_breaches,
    filter_outside_band,
)
from tallyhouse.sources.table import Table, date_filter, days_in, on_days
from tallyhouse.streaming.buckets import BucketedSummary
from tallyhouse.streaming.ledgers import with_day

SeriesSpans = dict[str, list[int]]
"""The first and last non-empty bucket of each series."""


def _shift_days(days: set[date], offset: int) -> set[date]:
    return {day + timedelta(offset) for day in days}


@dataclass(frozen=True)
class AlertTable:
    """Keeps ``table`` in sync with :func:`detect_band_breaches` for a summary with few series."""

    table: Table
    key: str
    width_secs: int
    band: AlertBand

    def read(self, counts: DataFrame) -> DataFrame:
        """Read the stored alerts, deriving their schema from ``counts``."""
        return self.table.read(self._schema(counts)).drop("dt")

    def judge(self, summary: BucketedSummary, changed_days: set[date]) -> None:
        """Recompute alerts for ``changed_days``, the days a week later, and continuing breaches.

        Series spans are saved last, so a replayed batch re-evaluates the same days.
        """
        spans_file = self.table.note("spans")
        changed_counts = summary.read(changed_days)
        previous_spans = spans_file.read() or {}
        spans = previous_spans | self._widened(previous_spans, changed_counts)
        stored_days = summary.serving.stored_days()
        stale_days = changed_days | _shift_days(changed_days, 7)
        for day_range in _get_newly_evaluable_days(previous_spans, spans):
            stale_days |= {
                day
                for day in stored_days | _shift_days(stored_days, 7)
                if day in day_range
            }

        schema = self._schema(changed_counts)
        is_first_bucket = col("bucket_start") == day_start_epoch("dt")
        while continuation_days := days_in(
            self._next_to(stale_days, 1, schema).filter(is_first_bucket)
        ):
            stale_days |= continuation_days
        is_last_bucket = epoch_day(col("bucket_start") + self.width_secs) > col("dt")
        preceding_alerts = self._next_to(stale_days, -1, schema).filter(is_last_bucket)

        span_by_series = create_map(
            *(lit(part) for item in spans.items() for part in item)
        )
        span = span_by_series[col(self.key)]
        counts = summary.read(stale_days | _shift_days(stale_days, -7))
        breaches = with_day(
            filter_outside_band(counts, self.key, self.band, span[0], span[1])
        )
        combined_breaches = breaches.filter(date_filter(stale_days)).unionByName(
            preceding_alerts.drop("alert_level")
        )
        alerts = escalate_breaches(
            combined_breaches, self.key, self.width_secs, self.band
        )
        self.table.overwrite(
            alerts.filter(date_filter(stale_days)), on_days(stale_days)
        )
        spans_file.write(spans)

    def _schema(self, counts: DataFrame) -> StructType:
        return with_day(
            detect_band_breaches(counts, self.key, self.width_secs, self.band)
        ).schema

    def _next_to(self, days: set[date], offset: int, schema: StructType) -> DataFrame:
        """Read alerts for the day after (1) or before (-1) each contiguous range in ``days``."""
        return self.table.read_days(schema, _shift_days(days, offset) - days)

    def _widened(self, spans: SeriesSpans, counts: DataFrame) -> SeriesSpans:
        rows = (
            counts.groupBy(self.key)
            .agg(F.min("bucket_start"), F.max("bucket_start"))
            .collect()
        )
        endpoints = {
            series: [*bounds, *spans.get(series, [])] for series, *bounds in rows
        }
        return {
            series: [min(buckets), max(buckets)]
            for series, buckets in endpoints.items()
        }


def _get_newly_evaluable_days(
    previous_spans: SeriesSpans, current_spans: SeriesSpans
) -> list[DayRange]:
    """Return the date ranges where buckets became complete or gained a baseline as spans grew."""
    day_ranges = []
    for series, (first, last) in previous_spans.items():
        new_first, new_last = current_spans[series]
        if new_last > last:
            day_ranges.append(DayRange(local_date(last), local_date(new_last)))
        if new_first < first:
            day_ranges.append(
                DayRange(local_date(new_first), local_date(first)).widen(-7, 7)
            )
    return day_ranges
