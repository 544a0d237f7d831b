"""Savings fund ledger reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse.functions.clock import business_day
from tallyhouse.functions.columns import decode, named, total
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.operators.cubes import ALL, build_additive_cube
from tallyhouse.operators.series import so_far
from tallyhouse.plans import layers, rollups
from tallyhouse.plans.warehouse import Warehouse

# Savings entry type codes, and the fund's business day cutoff hour in local time.
SAVINGS_ENTRY_TYPES = {"1001": "subscribe", "1002": "redeem", "1003": "revenue"}
FUND_CUTOFF_HOUR = 19


def carried_forward(transactions: DataFrame) -> DataFrame:
    """Aggregate successful savings entries into one carry-forward entry per saver and type."""
    entries = transactions.filter("record_type = 'savings' AND is_success")
    grouped_entries = entries.groupBy(
        "originator_id", "record_type", "savings_type", "is_success"
    )
    return grouped_entries.agg(
        *named(amount="sum(amount)", create_time="max(create_time)")
    )


def savings_ledger(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute savings flows, saver counts and closing balances per business day and user role."""
    entries = (
        transactions.filter("record_type = 'savings' AND is_success")
        .withColumn("entry", decode("savings_type", SAVINGS_ENTRY_TYPES))
        .filter("entry IS NOT NULL")
    )
    flow_measures = {
        "subscribe_amount": total("amount", "entry = 'subscribe'"),
        "subscribe_count": "count_if(entry = 'subscribe')",
        "redeem_amount": total("amount", "entry = 'redeem'"),
        "redeem_count": "count_if(entry = 'redeem')",
        "revenue_amount": total("amount", "entry = 'revenue'"),
    }
    saver_day_keys = named(
        user_id="originator_id", dt=business_day("create_time", FUND_CUTOFF_HOUR)
    )
    saver_totals = entries.groupBy(*saver_day_keys).agg(*named(**flow_measures))
    daily_totals = build_additive_cube(
        saver_totals.join(users.select("user_id", "user_role"), "user_id"),
        ["dt"],
        {"user_role": ALL},
        {**{name: f"sum({name})" for name in flow_measures}, "savers": "count(*)"},
    )
    net_flow = expr("subscribe_amount - redeem_amount + revenue_amount")
    return daily_totals.withColumn(
        "balance", F.sum(net_flow).over(so_far(["user_role"]))
    )


def savings_ledger_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Report the savings fund's flows and balance for business days that end at 19:00."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    history = rollups.read_with_history(
        warehouse,
        "summary/savings_carried",
        # Read one extra day because a business day starts on the previous evening.
        days.widen(before=1),
        lambda creation_days: layers.transactions(warehouse, creation_days),
        carried_forward,
        layers.PAYMENTS.arrivals(warehouse),
    )
    ledger = savings_ledger(history, layers.users(warehouse))
    return warehouse.publish("report/savings_ledger", ledger, days)
