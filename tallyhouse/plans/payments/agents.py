"""Agent transaction reports: daily totals per agent and hourly totals per manager."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
)

from tallyhouse.functions.clock import (
    HOUR,
    LOCAL_OFFSET_HOURS,
    day_start_epoch,
    hour_partition,
    local_day,
    local_time,
    to_epoch,
)
from tallyhouse.functions.columns import named, total
from tallyhouse.functions.days import ALL_DAYS, DayRange, between_hours
from tallyhouse.operators.changelog import filter_to_key_range
from tallyhouse.operators.joins import enrich
from tallyhouse.operators.ordering import last_per_key
from tallyhouse.plans import layers
from tallyhouse.plans.payments.legs import user_legs
from tallyhouse.plans.payments.sales_force import (
    build_staff_chains,
    effective_snapshot_day,
)
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.filesystem import materialise
from tallyhouse.sources.table import HOURLY_PARTITION_COLUMNS, on_hours

AGENT_RECORD_TYPES = ("cash_in", "cash_out", "pos")


def agent_daily_trade(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Sum each agent's payments by day and type, for the days on which they had the agent role."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    legs = user_legs(
        layers.transactions(warehouse, days).filter("record_type <> 'savings'")
    )
    group_keys = ["dt", "user_id", "record_type"]
    aggregations = {"transactions": "count(*)", "amount": "sum(amount)"}
    daily_totals = legs.groupBy(*group_keys).agg(*named(**aggregations))
    enriched = layers.with_user_as_of_day(
        warehouse, daily_totals, days, "user_role", "bd_id"
    )
    agent_totals = enriched.filter("user_role = 'agent'").select(
        *group_keys, "bd_id", *aggregations
    )
    return warehouse.publish("summary/agent_trade", agent_totals, days)


def build_success_intervals(records: DataFrame) -> DataFrame:
    """Return the hour ranges in which each agent payment had status ``SUCCESS``.

    ``since`` and ``through`` are inclusive hours of the payment's creation day.
    """
    hour = floor((to_epoch("update_time") - day_start_epoch("dt")) / HOUR).cast("int")
    records_with_hour = records.withColumn(
        "clock_hour", floor(to_epoch("update_time") / HOUR)
    )
    latest_per_hour = last_per_key(
        records_with_hour, ["order_no", "clock_hour"], ["update_time"]
    )
    next_change = lead("clock_hour").over(
        Window.partitionBy("order_no").orderBy("clock_hour")
    )
    return (
        latest_per_hour.withColumn("dt", local_day("create_time"))
        .withColumn("since", greatest(hour, lit(0)))
        .withColumn(
            "through", least(hour + next_change - col("clock_hour") - 1, lit(23))
        )
        .filter("order_status = 'SUCCESS' AND since <= through")
        .filter(col("record_type").isin(*AGENT_RECORD_TYPES))
    )


def compute_intraday_totals(
    intervals: DataFrame, users: DataFrame, staff_snapshots: DataFrame
) -> DataFrame:
    """Compute day-to-date payment totals for each manager and hour.

    Payments are pre-aggregated per agent and then per salesperson before being exploded across the
    hours of their interval and up the management hierarchy.
    """
    interval_keys = ["dt", "since", "through", "record_type"]
    aggregations = named(payments="sum(payments)", amount="sum(amount)")
    per_salesperson = (
        intervals.groupBy(*interval_keys, *named(user_id="originator_id"))
        .agg(*named(payments="count(*)", amount="sum(amount)"))
        .join(users.select("user_id", "bd_id").dropna(), "user_id")
        .groupBy(*interval_keys, "bd_id")
        .agg(*aggregations)
        .withColumn("tree_dt", effective_snapshot_day(staff_snapshots, "dt"))
    )
    staff_chains = build_staff_chains(staff_snapshots).select(
        *named(tree_dt="dt", bd_id="staff_id"), "chain"
    )
    metrics = {
        f"{record_type}_{metric}": total(column, col("record_type") == record_type)
        for record_type in AGENT_RECORD_TYPES
        for metric, column in (("count", "payments"), ("amount", "amount"))
    }
    hour_start = local_time(col("dt").cast("timestamp_ntz"), col("hour"))
    return (
        enrich(per_salesperson, staff_chains, ["tree_dt", "bd_id"], "inner")
        .withColumn("member", explode(array_distinct("chain")))
        .withColumn("hour", explode(sequence("since", "through")))
        .groupBy(
            *named(
                hour_start=hour_start, staff_id="member.id", job_level="member.level"
            )
        )
        .agg(*named(**metrics))
    )


def manager_intraday_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_hour: datetime | None = None,
    last_hour: datetime | None = None,
) -> DataFrame:
    """Report day-to-date agent totals per sales manager, as of each hour.

    Overwrites the UTC hours from ``first_hour`` through ``last_hour``, which are stored and
    reported in local time. A payment reversal does not restate earlier hours.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    offset = timedelta(hours=LOCAL_OFFSET_HOURS)
    local_start = first_hour and first_hour + offset
    local_end = last_hour and last_hour + offset
    days = DayRange.of_hours(local_start, local_end)
    records = warehouse.source("wallet_records", days)
    staff = warehouse.source("staff_snapshots", days.and_after())
    if local_start:
        records = filter_to_key_range(
            records, "order_no", days.has_timestamp("create_time")
        )
    intervals = build_success_intervals(records).filter(days.has_date())
    totals = compute_intraday_totals(intervals, layers.users(warehouse), staff)
    in_hour_range = between_hours(col("hour_start"), local_start, local_end)
    report = materialise(
        totals.filter(in_hour_range).select("*", *hour_partition("hour_start"))
    )

    table = warehouse.table("report/manager_intraday", HOURLY_PARTITION_COLUMNS)
    table.overwrite(report, on_hours(local_start, local_end))
    full_day_report = (
        table.read_days(report.schema, days) if local_start or local_end else report
    )
    warehouse.export("manager_intraday", full_day_report, days)
    return report.drop(*HOURLY_PARTITION_COLUMNS)
