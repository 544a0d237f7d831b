"""Delivery business reports: the daily management overview and buyer and shop retention."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, explode, expr, floor, lit, sequence

from tallyhouse.functions.clock import (
    WEEK_AND_MONTH,
    explode_periods,
    value_for_grain,
    period_number,
)
from tallyhouse.functions.columns import (
    decode,
    distinct_count,
    money_total,
    named,
    ratio,
    total,
)
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.operators.joins import combine_summaries
from tallyhouse.plans import layers
from tallyhouse.plans.commerce.sales import first_purchases, load_purchases_with_firsts
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.formats import make_csv_table

BASELINE_WEEKS = 4
EMAIL_REPORT_DAYS = 14

# Maximum cohort age, in periods, tracked for buyer and shop retention.
RETENTION_AGES = {"week": 11, "month": 10}


def summarise_daily_deliveries(orders: DataFrame, first_orders: DataFrame) -> DataFrame:
    """Compute metrics for each day with orders, with same-weekday baselines from prior weeks."""
    is_refunded = (
        "order_status IN (-1, -2, -3) AND pay_status <> 0 AND refund_status <> 0"
    )
    is_user_cancel = "coalesce(cancel_from NOT IN ('shop', 'system', 'admin'), true)"
    measures = {
        "orders": "count(*)",
        "completed": "count_if(is_completed)",
        "gmv": total("amount", "is_completed"),
        "subsidy": total("coupon_amount", "is_completed"),
        "shop_cancels": f"count_if({is_refunded} AND cancel_from = 'shop')",
        "user_cancels": f"count_if({is_refunded} AND {is_user_cancel})",
    }
    # Explode each shop-day so it contributes to its own date and to later same-weekday baselines.
    shop_days = (
        orders.groupBy("dt", "shop_id")
        .agg(*named(**measures))
        .withColumn("weeks", explode(sequence(lit(0), lit(BASELINE_WEEKS))))
    )

    def compute_baseline(baseline_total: Column) -> Column:
        return floor(baseline_total / BASELINE_WEEKS + 0.5)

    shop_metrics = shop_days.groupBy(*named(dt="date_add(dt, 7 * weeks)")).agg(
        *named(
            **{
                name: total(name, "weeks = 0")
                for name in measures
                if name not in ("gmv", "subsidy")
            },
            gmv=money_total("gmv", "weeks = 0"),
            subsidy=money_total("subsidy", "weeks = 0"),
            ordering_shops="count_if(weeks = 0 AND shop_id IS NOT NULL)",
            completed_shops="count_if(weeks = 0 AND shop_id IS NOT NULL AND completed > 0)",
            orders_baseline=compute_baseline(total("orders", "weeks > 0")),
            completed_baseline=compute_baseline(total("completed", "weeks > 0")),
            shops_baseline=compute_baseline(
                distinct_count("shop_id", "weeks > 0 AND completed > 0")
            ),
        )
    )
    buyer_days = orders.groupBy("dt", "user_id").agg(
        *named(has_bought="bool_or(is_completed)")
    )
    buyer_metrics = buyer_days.groupBy("dt").agg(
        *named(ordering_users="count(*)", completed_users="count_if(has_bought)")
    )
    new_buyer_counts = first_orders.groupBy("dt").agg(*named(first_buyers="count(*)"))
    return (
        combine_summaries(["dt"], shop_metrics, buyer_metrics, new_buyer_counts)
        .filter("orders > 0")
        .select(
            "dt",
            "orders",
            "ordering_users",
            "ordering_shops",
            "completed",
            "completed_users",
            "completed_shops",
            "first_buyers",
            "gmv",
            "subsidy",
            "shop_cancels",
            "user_cancels",
            "orders_baseline",
            "completed_baseline",
            "shops_baseline",
            *named(
                completion_rate=ratio("completed", "orders"),
                subsidy_rate=ratio("subsidy", "gmv"),
            ),
        )
    )


def delivery_overview_daily(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Publish the daily management overview and export its latest 14 days as CSV for email."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    table_name = "report/delivery_overview"
    overview = summarise_daily_deliveries(
        layers.shop_orders(warehouse, days.widen(before=7 * BASELINE_WEEKS)),
        first_purchases(
            load_purchases_with_firsts(
                warehouse, "summary/delivery_first_purchases", days
            )
        ),
    )
    published = warehouse.publish(table_name, overview, days)
    email_report = (
        warehouse.table(table_name)
        .read(overview.schema)
        .orderBy(desc("dt"))
        .limit(EMAIL_REPORT_DAYS)
    )
    make_csv_table(spark, f"{warehouse.root}/export/delivery_overview").replace_whole(
        email_report
    )
    return published


def first_trades(purchases: DataFrame) -> DataFrame:
    """Return the first purchase of each buyer and of each shop, deduplicated."""
    return (
        first_purchases(purchases)
        .union(first_purchases(purchases, "shop_id"))
        .distinct()
    )


def active_traders(purchases: DataFrame) -> DataFrame:
    """Return the weekly and monthly active buyers and shops per city, with an ``is_new`` flag.

    In their first period, buyers are new only in the city of their first purchase, while shops
    are new in every city where they are active.
    """
    trader_orders = purchases.unpivot(
        ["dt", "city_id", "create_time", "order_id"],
        ["user_id", "shop_id"],
        "side",
        "trader",
    )
    daily_activity = (
        trader_orders.dropna(subset="trader")
        .groupBy("side", "trader", "city_id", "dt")
        .agg(*named(first="min(struct(create_time, order_id, dt, city_id))"))
    )
    first_orders = daily_activity.groupBy("side", "trader").agg(
        *named(first="min(first)")
    )
    is_new = (
        "first.dt >= period_start AND (side = 'shop_id' OR first.city_id = city_id)"
    )
    return (
        daily_activity.drop("first")
        .join(first_orders, ["side", "trader"])
        .select("*", explode_periods("dt", WEEK_AND_MONTH))
        .select(
            "grain", "period_start", "side", "trader", "city_id", *named(is_new=is_new)
        )
        .distinct()
    )


def trader_retention(activity: DataFrame) -> DataFrame:
    """Count retained buyers and shops by cohort age for each period and city with activity."""
    max_age = decode("grain", RETENTION_AGES)

    def get_period_number(start_col: str) -> Column:
        return value_for_grain(
            WEEK_AND_MONTH, lambda grain: period_number(start_col, grain)
        )

    active_periods = activity.select(
        "grain", "period_start", "side", "trader"
    ).distinct()
    group_keys = ["grain", "period_start", "city_id", "age"]
    retained_counts = (
        activity.withColumnRenamed("period_start", "base_start")
        .join(active_periods, ["grain", "side", "trader"])
        .withColumn(
            "age", get_period_number("period_start") - get_period_number("base_start")
        )
        .filter(col("age").between(0, max_age))
        .groupBy(*group_keys)
        .agg(
            *named(
                retained_users="count_if(side = 'user_id')",
                retained_new_users="count_if(side = 'user_id' AND is_new)",
                retained_shops="count_if(side = 'shop_id')",
                retained_new_shops="count_if(side = 'shop_id' AND is_new)",
            )
        )
    )
    cohort_week = "date_sub(period_start, 7 * age)"
    cohort_month = "add_months(period_start, -age)"
    cohort_start = f"if(grain = 'week', {cohort_week}, {cohort_month})"
    cohort_spine = (
        activity.select("grain", "period_start", "city_id")
        .distinct()
        .withColumn("age", explode(sequence(lit(0), max_age)))
        .withColumn("base_start", expr(cohort_start))
    )
    return cohort_spine.join(retained_counts, group_keys, "left").fillna(0)


def shop_period_retention(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Publish weekly and monthly cohort retention for buyers and shops."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)

    def load_active_traders(period_days: DayRange) -> DataFrame:
        table_name = "summary/first_trades"
        return active_traders(
            load_purchases_with_firsts(warehouse, table_name, period_days, first_trades)
        )

    activity = warehouse.periods_with_past(
        "summary/active_traders", load_active_traders, days, RETENTION_AGES
    )
    retention = trader_retention(activity)
    return warehouse.publish_periods(
        "report/trader_retention", retention, days, WEEK_AND_MONTH
    )
