"""Wallet account balances: the daily report and the weekly and monthly period close."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct, when

from tallyhouse.functions.clock import (
    MAX_DAYS_IN_MONTH,
    WEEK_AND_MONTH,
    explode_periods,
    period_start,
)
from tallyhouse.functions.columns import named, fill_unknown, total
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.functions.text import hundredths_to_decimal
from tallyhouse.operators.cubes import ALL, build_additive_cube
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans import layers, rollups
from tallyhouse.plans.drivers.money import with_average_balances
from tallyhouse.plans.growth.logins import login_days
from tallyhouse.plans.payments.cards import (
    ACTIVE_TERMINAL_GROUPING_SETS,
    TERMINAL_DIMENSIONS,
    count_terminals_and_agents,
    get_terminal_usage,
)
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.arrivals import ChangeTracker

REPORTED_ROLES = ("customer", "agent", "merchant")
REPORTED_TYPES = ("bonus", "cash", "frozen")
REPORTED_DAYS = 14

# The account types included in each monthly mean balance.
MEAN_BALANCE_TYPES = {
    "mean_cash": ["cash"],
    "mean_savings": ["savings"],
    "mean_balance": ["cash", "savings"],
}
PERIOD_KEYS = ["grain", "period_start"]


def load_daily_accounts(warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Return the deduplicated daily snapshots, one row per account and day."""
    return warehouse.source("account_balances", days).filter(days.has_date()).distinct()


def pivot_balances(summary: DataFrame) -> DataFrame:
    """Pivot daily balances by role and account type, with totals, in major currency units."""

    def sum_balances(roles: tuple[str, ...], account_types: tuple[str, ...]) -> Column:
        condition = col("user_role").isin(*roles) & col("account_type").isin(
            *account_types
        )
        return hundredths_to_decimal(total("balance", condition))

    columns = {"total": sum_balances(REPORTED_ROLES, REPORTED_TYPES)}
    columns |= {
        f"{account_type}_total": sum_balances(REPORTED_ROLES, (account_type,))
        for account_type in REPORTED_TYPES
    }
    for role in REPORTED_ROLES:
        columns[f"{role}_total"] = sum_balances((role,), REPORTED_TYPES)
        columns |= {
            f"{role}_{account_type}": sum_balances((role,), (account_type,))
            for account_type in REPORTED_TYPES
        }
    return summary.groupBy("dt").agg(*named(**columns))


def account_balance_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Report wallet balances by owner role and account type for the latest 14 snapshot dates.

    Each account uses its owner's role as of that day, so later changes do not restate history.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    accounts_with_role = layers.with_user_as_of_day(
        warehouse, load_daily_accounts(warehouse, days), days, "user_role"
    )
    accounts = warehouse.publish("clean/account_balances", accounts_with_role, days)
    totals = accounts.groupBy("dt", "user_role", "account_type").agg(
        *named(accounts="count(*)", balance=total("balance"))
    )
    report = pivot_balances(warehouse.publish("summary/account_balances", totals, days))
    warehouse.publish("report/account_balances", report, days)
    report_history = warehouse.table("report/account_balances").read(report.schema)
    return report_history.orderBy(desc("dt")).limit(REPORTED_DAYS)


def wallet_balance_windows(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Average each user's balance per account type over 7 days, 30 days, the week and the month."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    balance_key = struct(
        "user_id", fill_unknown("account_type").alias("account_type")
    ).alias("holding")
    accounts = load_daily_accounts(warehouse, days.widen(before=MAX_DAYS_IN_MONTH - 1))
    daily_balances = accounts.groupBy(balance_key, "dt").agg(
        total("balance").alias("balance")
    )
    mean_balances = (
        with_average_balances(daily_balances, "holding")
        .select("holding.*", "*")
        .drop("holding")
    )
    return warehouse.publish("summary/wallet_balance_windows", mean_balances, days)


def compute_daily_balances(accounts: DataFrame) -> DataFrame:
    """Sum balances per user and day for each entry in ``MEAN_BALANCE_TYPES``.

    Each ``*_days`` column is 1 if the user had a matching account that day, and 0 otherwise.
    """
    balance = coalesce("balance", lit(0))
    aggregations = {}
    for name, account_types in MEAN_BALANCE_TYPES.items():
        aggregations[name] = F.sum(
            when(col("account_type").isin(account_types), balance)
        )
        aggregations[f"{name}_days"] = aggregations[name].isNotNull().cast("bigint")
    included_accounts = accounts.filter(
        col("account_type").isin(MEAN_BALANCE_TYPES["mean_balance"])
    )
    return included_accounts.groupBy("user_id", "dt").agg(*named(**aggregations))


def summed_holdings(holdings: DataFrame) -> DataFrame:
    """Sum recent balances and day counts by user and date."""
    aggregations = {
        name: F.sum(name) for name in holdings.drop("user_id", "dt").columns
    }
    return (
        holdings.filter(rollups.is_recent())
        .groupBy("user_id", "dt")
        .agg(*named(**aggregations))
    )


def compute_monthly_mean_balances(holdings: DataFrame) -> DataFrame:
    """Compute each user's monthly mean balance for each entry in ``MEAN_BALANCE_TYPES``.

    Each mean covers only the days on which the user had a matching account.
    """
    month_columns = named(grain="'month'", period_start=period_start("dt", "month"))
    mean_exprs = {
        name: f"try_divide(sum({name}), sum({name}_days))"
        for name in MEAN_BALANCE_TYPES
    }
    return holdings.groupBy("user_id", *month_columns).agg(*named(**mean_exprs))


def compute_period_metrics(
    logins: DataFrame,
    mean_balances: DataFrame,
    transactions: DataFrame,
    users: DataFrame,
) -> DataFrame:
    """Return one row per period, metric and group, with ``ALL`` for inapplicable dimensions."""
    roles = users.select("user_id", "user_role")
    role_dimension = {"user_role": ALL}
    periods = explode_periods("dt", WEEK_AND_MONTH)
    login_users = logins.select("user_id", periods).distinct().join(roles, "user_id")
    non_merchant_balances = mean_balances.join(
        roles.filter("user_role <> 'merchant'"), "user_id"
    )
    per_user = union_by_name(
        login_users.select("*", *named(metric="'login_users'", metric_value="1D")),
        non_merchant_balances.unpivot(
            [*PERIOD_KEYS, "user_role"],
            list(MEAN_BALANCE_TYPES),
            "metric",
            "metric_value",
        ),
    )
    aggregations = {"metric_value": "sum(metric_value)"}
    positive_values = per_user.filter("metric_value > 0")
    user_metrics = build_additive_cube(
        positive_values, [*PERIOD_KEYS, "metric"], role_dimension, aggregations
    )

    terminal_usage = get_terminal_usage(transactions, users).select("*", periods)
    terminal_metrics = count_terminals_and_agents(
        terminal_usage, PERIOD_KEYS, TERMINAL_DIMENSIONS, ACTIVE_TERMINAL_GROUPING_SETS
    ).unpivot(
        [*PERIOD_KEYS, *TERMINAL_DIMENSIONS],
        ["terminals", "agents"],
        "metric",
        "metric_value",
    )
    dimensions = ["user_role", *TERMINAL_DIMENSIONS]
    metrics = union_by_name(user_metrics, terminal_metrics).fillna(ALL, dimensions)
    return metrics.select(*PERIOD_KEYS, "metric", *dimensions, "metric_value")


def _distinct_recent_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(rollups.is_recent()).distinct()


def wallet_period_close(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Publish login, balance and terminal metrics for the calendar weeks and months of ``days``.

    Earlier days in each period are rolled up incrementally, so a nightly run reads only its own day.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)

    def read_period_rollup(
        name: str,
        load_rows: Callable[[DayRange], DataFrame],
        change_tracker: ChangeTracker,
        reduce_rows: Callable[[DataFrame], DataFrame] = _distinct_recent_rows,
    ) -> DataFrame:
        rows = rollups.read_full_periods(
            warehouse, f"summary/{name}", days, load_rows, reduce_rows, change_tracker
        )
        return rows.filter(days.whole_periods().has_date())

    def load_card_payments(creation_days: DayRange) -> DataFrame:
        return (
            layers.transactions(warehouse, creation_days)
            .filter("record_type = 'pos'")
            .select(
                "dt",
                "record_type",
                "originator_type",
                "originator_id",
                "provider",
                "order_status",
                "terminal_id",
            )
        )

    holdings = read_period_rollup(
        "period_holdings",
        lambda snapshot_days: compute_daily_balances(
            load_daily_accounts(warehouse, snapshot_days)
        ),
        layers.get_daily_arrivals(warehouse, "account_balances", col("dt")),
        summed_holdings,
    )
    mean_balances = compute_monthly_mean_balances(holdings)
    metrics = compute_period_metrics(
        read_period_rollup(
            "period_logins",
            partial(login_days, warehouse),
            layers.get_upload_arrivals(warehouse),
        ),
        warehouse.publish_periods(
            "summary/mean_balances", mean_balances, days, ["month"]
        ),
        read_period_rollup(
            "period_card_payments",
            load_card_payments,
            layers.PAYMENTS.arrivals(warehouse),
        ),
        layers.users(warehouse),
    )
    published = warehouse.publish_periods(
        "report/wallet_periods", metrics, days, WEEK_AND_MONTH
    )
    warehouse.mark_periods_ready("report/wallet_periods", days, WEEK_AND_MONTH)
    return published
