"""Week-over-week alerts on time series of counts per ``bucket_start``."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    floor,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from tallyhouse.functions.clock import WEEK
from tallyhouse.functions.columns import named
from tallyhouse.operators.series import streak_id


@dataclass(frozen=True)
class AlertBand:
    """Alert bounds as multiples of the baseline, and the consecutive breaches needed to escalate.

    Set a bound to ``None`` to disable it.
    """

    low: Decimal | None = Decimal("0.5")
    high: Decimal | None = Decimal("1.5")
    escalate_from: int = 4


@dataclass(frozen=True)
class DropThresholds:
    """Drop thresholds: relative for baselines of at least ``busy_from``, absolute otherwise."""

    busy_from: int = 100
    busy_share: Decimal = Decimal("0.8")
    quiet_count: int = 40

    def classify(self, value: str) -> Column:
        """Classify ``value`` against ``baseline`` as ``large_drop``, ``small_drop`` or null."""
        baseline = col("baseline")
        drop = baseline - col(value)
        is_high_volume = baseline >= self.busy_from
        large_drop = when(
            is_high_volume & (drop > baseline * self.busy_share), "large_drop"
        )
        return large_drop.when(
            ~is_high_volume & (drop > self.quiet_count), "small_drop"
        )


def with_last_week_baseline(
    counts: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Return ``value`` and its prior-week ``baseline`` for each bucket present in either week.

    Missing counts default to 0. Buckets that are empty in both weeks are never generated.
    """
    current = struct(*named(bucket_start="bucket_start", _now=value, _then="0L"))
    shifted = struct(
        *named(bucket_start=f"bucket_start + {WEEK}", _now="0L", _then=value)
    )
    exploded = counts.select(*keys, inline(array(current, shifted)))
    return exploded.groupBy(*keys, "bucket_start").agg(
        F.sum("_now").alias(value), F.sum("_then").alias("baseline")
    )


def detect_band_breaches(
    counts: DataFrame, key: str, bucket_secs: int, band: AlertBand
) -> DataFrame:
    """Return buckets whose ``observed`` count breaches the week-over-week band, with alert levels.

    ``counts`` must contain all non-empty buckets of each series.
    """
    window = Window.partitionBy(key)
    non_empty = expr("if(observed > 0, bucket_start, NULL)")
    first = F.min(non_empty).over(window)
    last = F.max(non_empty).over(window)
    return escalate_breaches(
        filter_outside_band(counts, key, band, first, last), key, bucket_secs, band
    )


def filter_outside_band(
    counts: DataFrame, key: str, band: AlertBand, first: Column, last: Column
) -> DataFrame:
    """Return the breaches and their ``direction`` for series spanning ``first`` to ``last``.

    The last bucket is incomplete and is excluded. In the first week, each bucket is its own
    baseline.
    """
    complete = (
        with_last_week_baseline(counts, [key], "observed")
        .withColumns({"_first": first, "_last": last})
        .filter("bucket_start < _last")
        .withColumn(
            "baseline", expr(f"if(bucket_start - {WEEK} < _first, observed, baseline)")
        )
    )
    observed = col("observed")
    baseline = col("baseline")
    low = when(observed < floor(baseline * band.low), "low")
    direction = low.when(observed > floor(baseline * band.high), "high")
    breaches = complete.withColumn("direction", direction).filter(
        "direction IS NOT NULL"
    )
    return breaches.drop("_first", "_last").withColumn("run_length", lit(1))


def escalate_breaches(
    breaches: DataFrame, key: str, bucket_secs: int, band: AlertBand
) -> DataFrame:
    """Count consecutive breaches from each run's first ``run_length`` and set ``alert_level``."""
    run_window = Window.partitionBy(key, "_run").orderBy("bucket_start")
    run_length = (
        F.first("run_length").over(run_window) + row_number().over(run_window) - 1
    )
    return (
        breaches.withColumn("_run", streak_id([key], f"bucket_start div {bucket_secs}"))
        .withColumn("run_length", run_length)
        .withColumn(
            "alert_level", expr(f"if(run_length >= {band.escalate_from}, 2, 1)")
        )
        .drop("_run")
    )
