"""Daily reports on ride orders: the funnel, revenue and the operations summary."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyhouse.functions.columns import distinct_count, money_total, named, ratio
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.operators.cubes import ALL_IDS, build_additive_cube
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.series import relative_change_since, weekday_baseline
from tallyhouse.plans import layers
from tallyhouse.plans.rides.dispatch import OFFERS, SENT_ORDERS, SHOWN_EVENT
from tallyhouse.plans.warehouse import Warehouse

STREET_HAIL = 99
BASELINE_WEEKS = 4

AMOUNT_COLUMNS = [
    "price",
    "tip",
    "surcharge",
    "insurance_price",
    "driver_price",
    "cancel_penalty",
    "pay_amount",
    "coupon_amount",
]


def with_reach(
    orders: DataFrame, pushes: DataFrame, impressions: DataFrame
) -> DataFrame:
    """Add ``is_broadcast`` and ``is_shown``: true if the order was pushed or shown to a driver."""
    events = union_by_name(
        pushes.select("order_id", lit(True).alias("is_broadcast")),
        impressions.select("order_id", lit(True).alias("is_shown")),
    )
    reach_flags = events.groupBy("order_id").agg(
        *named(is_broadcast="bool_or(is_broadcast)", is_shown="bool_or(is_shown)")
    )
    return orders.join(reach_flags, "order_id", "left")


def with_reach_from_logs(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Apply :func:`with_reach` using the push and impression events logged for ``orders``."""
    pushes = SENT_ORDERS.read(warehouse, orders).filter(
        "event_name = 'dispatch_push_driver'"
    )
    impressions = OFFERS.read(warehouse, orders).filter(
        col("event_name") == SHOWN_EVENT
    )
    return with_reach(orders, pushes, impressions)


def order_funnel(orders: DataFrame) -> DataFrame:
    """Build a cube of order and cancellation counts for each funnel stage."""
    by_user = "is_cancelled AND cancel_role = 1"
    by_driver = "is_cancelled AND cancel_role = 2"
    en_route = "is_accepted AND wait_time <= 0"
    at_pickup = "is_accepted AND wait_time > 0"
    stages = {
        "created": "true",
        "broadcast": "is_broadcast",
        "shown": "is_shown",
        "accepted": "is_accepted",
        "finished": "is_finished",
        "paid": "is_paid",
        "user_cancel_unaccepted": f"{by_user} AND NOT is_accepted",
        "user_cancel_en_route": f"{by_user} AND {en_route}",
        "user_cancel_at_pickup": f"{by_user} AND {at_pickup}",
        "driver_cancel_en_route": f"{by_driver} AND {en_route}",
        "driver_cancel_at_pickup": f"{by_driver} AND {at_pickup}",
    }
    totals = dict.fromkeys(["city_id", "serv_type", "driver_serv_type"], ALL_IDS)
    counts = {name: f"count_if({condition})" for name, condition in stages.items()}
    funnel = build_additive_cube(orders, ["dt"], totals, counts)
    return funnel.withColumn("finish_rate", ratio("finished", "created"))


def order_funnel_cube(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Publish the daily order funnel from creation to payment, by city and service."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    orders = with_reach_from_logs(warehouse, layers.ride_orders(warehouse, days))
    return warehouse.publish("report/order_funnel", order_funnel(orders), days)


def with_revenue(orders: DataFrame) -> DataFrame:
    """Add ``gmv``, passenger ``subsidy`` and ``commission`` columns to each order.

    A fare counts towards GMV and subsidy only if the platform collected it. All three columns are
    zero for street hails.
    """
    is_paid_booking = "is_paid AND serv_type BETWEEN 1 AND 4"
    is_collected = f"{is_paid_booking} AND pay_status = 1 AND is_online"
    gross = "price + tip + surcharge + insurance_price"
    return orders.fillna(0, AMOUNT_COLUMNS).select(
        "*",
        *named(
            gmv=f"if({is_collected}, {gross}, 0) + if(serv_type = {STREET_HAIL}, 0, cancel_penalty)",
            subsidy=f"if({is_collected}, {gross} - pay_amount, 0)",
            commission=f"if({is_paid_booking}, pay_amount + coupon_amount - driver_price, 0)",
        ),
    )


def summarise_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate revenue and paid orders by day, city and service, excluding street hails."""
    booked_orders = with_revenue(orders.filter(col("serv_type") != STREET_HAIL))
    return booked_orders.groupBy("dt", "city_id", "serv_type").agg(
        *named(
            gmv=money_total("gmv"),
            subsidy=money_total("subsidy"),
            commission=money_total("commission"),
            paid_orders="count_if(is_paid)",
            paid_drivers=distinct_count("driver_id", "is_paid AND is_accepted"),
            paid_price=money_total("price", "is_paid"),
        )
    )


def ride_revenue_daily(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Publish daily ride GMV, subsidy and commission."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    revenue = summarise_revenue(layers.ride_orders(warehouse, days))
    return warehouse.publish("report/ride_revenue", revenue, days)


def compute_city_trends(orders: DataFrame) -> DataFrame:
    """Compute each city's daily finished orders, share of the total and change over time."""
    counts = {"orders": "count(*)", "finished": "count_if(is_finished)"}
    daily = build_additive_cube(orders, ["dt"], {"city_id": ALL_IDS}, counts)
    total_finished = F.max(expr(f"if(city_id = {ALL_IDS}, finished, NULL)"))
    return daily.select(
        "*",
        *named(
            finish_rate=ratio("finished", "orders"),
            finished_share=ratio(
                "finished", total_finished.over(Window.partitionBy("dt"))
            ),
            weekday_baseline=weekday_baseline("finished", ["city_id"], BASELINE_WEEKS),
            change_1d=relative_change_since("finished", ["city_id"], days=1),
            change_7d=relative_change_since("finished", ["city_id"], days=7),
        ),
    )


def operations_report_daily(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Publish city metrics with day-over-day and week-over-week changes and a weekday baseline."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    orders = layers.ride_orders(warehouse, days.widen(before=7 * BASELINE_WEEKS))
    return warehouse.publish(
        "report/city_operations", compute_city_trends(orders), days
    )
