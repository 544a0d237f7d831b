"""Driver accounts: daily statements, phone repayment and average balances."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallyhouse.functions.clock import MAX_DAYS_IN_MONTH
from tallyhouse.functions.columns import MONEY, decode, money_total, named, ratio
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.series import (
    period_to_date_window,
    trailing_days_window,
    with_streak_length,
)
from tallyhouse.plans import layers
from tallyhouse.plans.drivers.work import DRIVER_DAY_KEYS
from tallyhouse.plans.warehouse import Warehouse

# Maps account adjustment reason codes to statement columns.
ADJUSTMENT_CLASSES = {
    (4, 5, 7): "subsidy",
    14: "complaint_fines",
    1: "back_charges",
    6: "phone_repayment",
    (2, 8, 9, 10, 15, 16, 17, 18): "sundry",
}
OTHER_ADJUSTMENTS = "unclassified"

ARREARS_LOOKBACK_DAYS = 16


def build_earnings_statement(orders: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Aggregate paid order income, adjustments by class and the net amount per driver and day."""
    income_exprs = {
        "online_income": "if(is_online, driver_price, NULL)",
        "cash_income": "if(is_online, NULL, driver_price)",
        "tips": "tip",
    }
    adjustment_cols = [*ADJUSTMENT_CLASSES.values(), OTHER_ADJUSTMENTS]
    kind = decode("amount_reason", ADJUSTMENT_CLASSES, OTHER_ADJUSTMENTS).alias("kind")
    entries = union_by_name(
        orders.filter("is_paid").select(*DRIVER_DAY_KEYS, *named(**income_exprs)),
        adjustments.dropna(subset=["driver_id", "amount"]).select(
            *DRIVER_DAY_KEYS, "amount", kind
        ),
    )
    statement = entries.groupBy(*DRIVER_DAY_KEYS).agg(
        *named(
            **{name: money_total(name) for name in income_exprs},
            **{
                name: money_total("amount", f"kind = '{name}'")
                for name in adjustment_cols
            },
        )
    )
    return statement.withColumn(
        "net_amount", expr(" + ".join([*income_exprs, *adjustment_cols])).cast(MONEY)
    )


def driver_earnings_statement(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Publish each driver's daily statement of earnings, subsidies and charges."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    adjustments = layers.messages(warehouse, "driver_adjustment", days, distinct=True)
    statement = build_earnings_statement(
        layers.ride_orders(warehouse, days), adjustments
    )
    return warehouse.publish("summary/driver_statements", statement, days)


def compute_repayment_progress(driver_days: DataFrame) -> DataFrame:
    """Compute each driver's phone repayment progress and consecutive days in arrears.

    Instalments are debited from the driver's account, so a negative balance counts as unpaid.
    """
    amount_cols = {
        "total_due": expr("plan_amount * plan_count").cast(MONEY),
        "repaid": expr("greatest(plan_amount * plan_paid + least(balance, 0), 0)").cast(
            MONEY
        ),
    }
    zero_filled = driver_days.fillna(
        0, ["balance", "plan_amount", "plan_count", "plan_paid"]
    )
    repayment_plans = zero_filled.withColumns(amount_cols)
    with_arrears = with_streak_length(
        repayment_plans,
        ["driver_id"],
        "balance < 0",
        ARREARS_LOOKBACK_DAYS,
        "arrears_days",
    )
    unpaid_instalments = ratio(
        "if(balance < 0, total_due - repaid, NULL)", "plan_amount"
    )
    return with_arrears.select(
        *DRIVER_DAY_KEYS,
        "total_due",
        "repaid",
        unpaid_instalments.alias("unpaid_instalments"),
        "arrears_days",
    )


def driver_repayment_status(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Publish each driver's phone repayment progress and consecutive days in arrears."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    driver_days = layers.driver_days(
        warehouse, days.widen(before=ARREARS_LOOKBACK_DAYS - 1)
    )
    progress = compute_repayment_progress(driver_days)
    return warehouse.publish_checked(
        "summary/driver_repayment", progress, days, DRIVER_DAY_KEYS
    )


def with_average_balances(balances: DataFrame, account_col: str) -> DataFrame:
    """Add 7-day, 30-day, week-to-date and month-to-date mean balances, ignoring missing days."""

    def mean_over(window: WindowSpec) -> Column:
        return F.sum("balance").over(window).cast("double") / count("*").over(window)

    return balances.dropna(subset="balance").select(
        account_col,
        "dt",
        "balance",
        *named(
            mean_7d=mean_over(trailing_days_window([account_col], 7)),
            mean_30d=mean_over(trailing_days_window([account_col], 30)),
            mean_week=mean_over(period_to_date_window([account_col], "week")),
            mean_month=mean_over(period_to_date_window([account_col], "month")),
        ),
    )


def average_balance_windows(
    spark: SparkSession, source_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Return each driver's 7-day, 30-day, week-to-date and month-to-date mean balances per day."""
    lookback_range = days.widen(before=MAX_DAYS_IN_MONTH - 1)
    balances = layers.driver_days(Warehouse(spark, source_dir), lookback_range)
    return with_average_balances(balances, "driver_id").filter(days.has_date())
