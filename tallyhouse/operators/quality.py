"""Data quality checks. Results are returned as rows, and a failed check does not raise."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.functions.columns import MONEY, named, total
from tallyhouse.functions.days import DayRange
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.series import lag_by_days

BASELINE_DAYS = 7


@dataclass(frozen=True)
class DropRule:
    """Maximum allowed drop in a metric, as an absolute amount or a fraction of its new value."""

    metric: str
    kind: Literal["number", "rate"]
    limit: Decimal


def compute_key_statistics(
    df: DataFrame, key: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Compute uniqueness statistics for ``key``, either overall or grouped by ``per``."""
    key_counts = df.groupBy(*per, *key).agg(count("*").alias("_copies"))
    return key_counts.groupBy(*per).agg(
        *named(
            total_rows=total("_copies"),
            distinct_keys="count(*)",
            duplicate_keys="count_if(_copies > 1)",
            surplus_rows=total("_copies - 1"),
            largest_group="coalesce(max(_copies), 0)",
        )
    )


def check_daily_keys(df: DataFrame, key: Sequence[str], days: DayRange) -> DataFrame:
    """Check key uniqueness for each expected day, reporting ``empty``, ``duplicates`` or ``ok``."""
    key_stats = compute_key_statistics(df.filter(days.has_date()), key, per=["dt"])
    date_spine = df.sparkSession.range(1).select(days.each_day())
    counts = (
        union_by_name(key_stats, date_spine)
        .groupBy("dt")
        .agg(
            *named(
                row_count=total("total_rows"), duplicate_keys=total("duplicate_keys")
            )
        )
    )
    verdict = (
        when(col("row_count") == 0, "empty")
        .when(col("duplicate_keys") > 0, "duplicates")
        .otherwise("ok")
    )
    return counts.withColumn("verdict", verdict)


def check_hourly_completeness(df: DataFrame, days: DayRange) -> DataFrame:
    """Count the hours present in ``local_time`` and list the missing ones for each of ``days``."""
    hourly_counts = df.groupBy(
        *named(dt="date(local_time)", hour="hour(local_time)")
    ).count()
    date_spine = df.sparkSession.range(1).select(days.each_day())
    return (
        union_by_name(hourly_counts.filter(days.has_date()), date_spine)
        .groupBy("dt")
        .agg(
            *named(
                row_count=total("count"),
                hours_present="int(count(hour))",
                missing_hours="array_except(sequence(0, 23), collect_set(hour))",
                complete="count(hour) = 24",
            )
        )
    )


def volume_verdicts(
    tables: Mapping[str, DataFrame],
    days: DayRange,
    warn_threshold: float,
    stop_threshold: float,
) -> DataFrame:
    """Check each table's daily row count week over week, reporting ``ok``, ``warn`` or ``stop``.

    The drop ratio is relative to the current day's count. An empty day or baseline gives ``stop``.
    """
    spark = next(iter(tables.values())).sparkSession
    tagged_dfs = [
        df.select(lit(name).alias("table_name"), "dt", lit(1).alias("_row"))
        for name, df in tables.items()
    ]
    date_spine = (
        spark.range(1)
        .select(explode(lit(list(tables))).alias("table_name"))
        .select("table_name", days.each_day())
    )
    counts = (
        union_by_name(*tagged_dfs, date_spine)
        .groupBy("table_name", "dt")
        .agg(*named(row_count="count(_row)"))
    )
    baseline = coalesce(lag_by_days("row_count", ["table_name"], BASELINE_DAYS), lit(0))
    drop_ratio = expr("try_divide(greatest(baseline_count - row_count, 0), row_count)")
    verdict = (
        when(
            expr("row_count = 0 OR baseline_count = 0") | (drop_ratio > stop_threshold),
            "stop",
        )
        .when(drop_ratio > warn_threshold, "warn")
        .otherwise("ok")
    )
    with_baseline = counts.withColumn("baseline_count", baseline).filter(
        days.has_date()
    )
    return with_baseline.withColumns({"drop_ratio": drop_ratio, "verdict": verdict})


def evaluate_drop_rules(
    daily_df: DataFrame,
    keys: Sequence[str],
    rule_sets: Mapping[date, Sequence[DropRule]],
) -> DataFrame:
    """Check a daily report's metrics for week-over-week drops using the latest rule set.

    Returns one row per day, key and rule, omitting those without a baseline.
    """
    comparisons = [
        struct(
            *named(
                metric=lit(rule.metric),
                observed=col(rule.metric).cast(MONEY),
                baseline=lag_by_days(rule.metric, keys, BASELINE_DAYS).cast(MONEY),
                rule_kind=lit(rule.kind),
                rule_limit=lit(rule.limit).cast("decimal(10,2)"),
            )
        )
        for rule in rule_sets[max(rule_sets)]
    ]
    allowed_drop = "if(rule_kind = 'rate', rule_limit * observed, rule_limit)"
    return (
        daily_df.select("dt", *keys, array(*comparisons).alias("_comparisons"))
        .select("dt", *keys, inline("_comparisons"))
        .filter("baseline IS NOT NULL")
        .withColumn("violated", expr(f"baseline - observed > {allowed_drop}"))
    )
