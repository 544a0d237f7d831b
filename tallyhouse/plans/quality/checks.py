"""Data quality checks on the raw tables, run before the daily jobs start."""

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyhouse.functions.clock import from_epoch, local_time
from tallyhouse.functions.columns import money_total, named
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.quality import (
    BASELINE_DAYS,
    DropRule,
    check_hourly_completeness,
    compute_key_statistics,
    evaluate_drop_rules,
    volume_verdicts,
)
from tallyhouse.plans import layers
from tallyhouse.plans.schemas import ARRIVAL_TIME_COLUMNS
from tallyhouse.plans.settings import REPORTING_DAYS
from tallyhouse.plans.warehouse import DataQualityError, Warehouse
from tallyhouse.sources.filesystem import materialise

DECLARED_KEYS = {
    "ride_order_log": ["id", "__file", "__pos"],
    "driver_snapshots": ["driver_id", "dt"],
    "wallet_records": ["order_no", "update_time"],
    "shop_orders": ["order_id"],
    "loan_instalments": ["order_id", "current_period"],
}

HOURLY_FEEDS = ("ride_order_log", "server_log", "app_uploads", "driver_pings")
DAILY_IMPORTS = ("driver_snapshots", "wallet_records", "ride_order_log")

VOLUME_VERDICTS_TABLE = "audit/volume_verdicts"
_VERDICT_SCHEMA = "table_name string, verdict string, dt date"
DAYS_WITH_BASELINE = REPORTING_DAYS.widen(before=-BASELINE_DAYS)

# Rule sets for the daily shop report, keyed by issue date.
SHOP_RULES = {
    date(2024, 11, 1): [
        DropRule("orders", "number", Decimal(1)),
        DropRule("buyers", "rate", Decimal("0.1")),
    ],
    date(2024, 12, 1): [
        DropRule("orders", "rate", Decimal("0.5")),
        DropRule("completed", "number", Decimal(3)),
        DropRule("revenue", "rate", Decimal("0.25")),
    ],
}


def read_arrival_times(warehouse: Warehouse, table: str, days: DayRange) -> DataFrame:
    """Return the ``local_time`` of each row ``table`` received in ``days``, reading one column."""
    df = warehouse.source(table, days)
    column = ARRIVAL_TIME_COLUMNS[table]
    match df.schema[column].dataType.typeName():
        case "date":
            in_range = days.has_date(column)
            arrival_time = col(column).cast("timestamp_ntz")
        case "long":
            in_range = days.has_epoch(column)
            arrival_time = local_time(from_epoch(column))
        case _:
            in_range = days.has_timestamp(column)
            arrival_time = local_time(column)
    return df.filter(in_range).select(arrival_time.alias("local_time"))


def key_uniqueness_check(
    spark: SparkSession,
    source_dir: str,
    keys: Mapping[str, Sequence[str]] = DECLARED_KEYS,
) -> DataFrame:
    """Check each table for duplicate keys. ``passed_lenient`` tolerates one duplicate key."""
    warehouse = Warehouse(spark, source_dir)
    per_table = [
        compute_key_statistics(warehouse.source(table), key).select(
            lit(table).alias("table_name"), "*"
        )
        for table, key in keys.items()
    ]
    pass_flags = named(
        passed="duplicate_keys = 0", passed_lenient="duplicate_keys <= 1"
    )
    return union_by_name(*per_table).select("*", *pass_flags)


def hour_completeness_check(
    spark: SparkSession, source_dir: str, days: DayRange = REPORTING_DAYS
) -> DataFrame:
    """Check that each hourly feed has data for all 24 hours of each day, and list missing hours."""
    warehouse = Warehouse(spark, source_dir)
    per_feed = [
        check_hourly_completeness(
            read_arrival_times(warehouse, feed, days), days
        ).select(lit(feed).alias("feed"), "*")
        for feed in HOURLY_FEEDS
    ]
    return union_by_name(*per_feed)


def volume_drop_check(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = DAYS_WITH_BASELINE,
    warn_above: float = 0.10,
    stop_above: float = 0.45,
) -> DataFrame:
    """Compare each import's daily row count with last week's and record whether to block loads."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    input_days = days.widen(before=BASELINE_DAYS)
    arrival_dates = {
        table: read_arrival_times(warehouse, table, input_days).select(
            *named(dt="date(local_time)")
        )
        for table in DAILY_IMPORTS
    }
    verdicts = volume_verdicts(arrival_dates, days, warn_above, stop_above)
    return warehouse.publish(VOLUME_VERDICTS_TABLE, verdicts, days)


def require_volume_check_passed(warehouse: Warehouse, table: str, day: date) -> None:
    """Raise unless :func:`volume_drop_check` has run and passed for ``table`` on ``day``."""
    verdicts = warehouse.table(VOLUME_VERDICTS_TABLE).read_days(
        StructType.fromDDL(_VERDICT_SCHEMA), {day}
    )
    result = verdicts.filter(col("table_name") == table).first()
    if result is None or result.verdict == "stop":
        raise DataQualityError(f"{table} has not passed its volume check for {day}")


def require_load_allowed(warehouse: Warehouse, table: str, days: DayRange) -> None:
    """Raise if ``table`` did not pass its volume check on any checked day in ``days``.

    If the range has no start date, only its latest checked day is considered.
    """
    if warehouse.has_root:
        stored_days = warehouse.table(VOLUME_VERDICTS_TABLE).stored_days()
        checked_days = sorted(day for day in stored_days if day in days)
        for day in checked_days if days.first else checked_days[-1:]:
            require_volume_check_passed(warehouse, table, day)


def metric_rule_check(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
    rule_sets: Mapping[date, Sequence[DropRule]] = SHOP_RULES,
) -> DataFrame:
    """Check each city's daily shop metrics against the latest drop rules and record violations."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    metrics = named(
        orders="count(*)",
        buyers="count(DISTINCT user_id)",
        completed="count_if(is_completed)",
        revenue=money_total("amount", "is_completed"),
    )
    orders = layers.shop_orders(warehouse, days.widen(before=BASELINE_DAYS))
    daily = orders.groupBy("dt", "city_id").agg(*metrics)
    verdicts = materialise(
        evaluate_drop_rules(daily, ["city_id"], rule_sets).filter(days.has_date())
    )
    warehouse.publish("audit/metric_violations", verdicts.filter("violated"), days)
    return verdicts
