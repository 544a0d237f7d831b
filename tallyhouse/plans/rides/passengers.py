"""Daily and lifetime passenger metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse.functions.columns import MONEY, money_total, named
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.operators.cubes import ALL_IDS, build_distinct_cube
from tallyhouse.operators.merging import merge_aggregates
from tallyhouse.operators.ordering import first_per_key
from tallyhouse.plans import layers, rollups
from tallyhouse.plans.settings import get_catchup_run_day
from tallyhouse.plans.warehouse import Warehouse

PASSENGER_COUNTS = {
    "ordering_users": "true",
    "finishing_users": "has_finished",
    "first_finish_users": "has_finished AND dt = first_finish_dt",
    "paying_users": "has_paid",
    "online_paying_users": "has_paid_online",
}
NEW_USER_MEASURES = {
    "new_user_orders": "sum(if(dt = register_dt, orders, 0))",
    "new_user_gmv": f"CAST(sum(if(dt = register_dt, gmv, 0)) AS {MONEY})",
}

# create_time is the first struct field so that milestones can be merged with min/max.
_MILESTONE_STRUCT = "struct(create_time, order_id, city_id, dt)"
_LIFETIME_MERGE_AGGREGATES = {
    **dict.fromkeys(["first_order", "first_finish", "first_paid"], "min"),
    **dict.fromkeys(["last_order", "last_finish"], "max"),
    **dict.fromkeys(["orders", "finished", "gmv"], "sum"),
}


def load_orders_with_first_finishes(
    warehouse: Warehouse, table_name: str, days: DayRange
) -> DataFrame:
    """Load the orders for ``days``, plus each passenger's first finished order before that range."""
    return rollups.read_with_history(
        warehouse,
        table_name,
        days,
        lambda day_range: layers.ride_orders(warehouse, day_range),
        lambda orders: first_per_key(
            orders.filter("is_finished").select("user_id", "dt", "is_finished"),
            ["user_id"],
            ["dt"],
        ),
        layers.ORDERS.arrivals(warehouse),
    )


def summarise_passenger_days(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate orders by passenger, day, city and service; add first-finish and sign-up dates.

    Pre-aggregating limits skew: even the busiest passenger contributes only a few rows per day to
    the window and the join.
    """
    paid_condition = "pay_status <=> 1 AND NOT is_cancelled"
    daily = orders.groupBy("user_id", "dt", "city_id", "serv_type").agg(
        *named(
            orders="count(*)",
            gmv=money_total("price", "is_finished"),
            has_finished="bool_or(is_finished)",
            has_paid=f"bool_or({paid_condition})",
            has_paid_online=f"bool_or({paid_condition} AND is_online)",
        )
    )
    first_finish = F.min(expr("if(has_finished, dt, NULL)")).over(
        Window.partitionBy("user_id")
    )
    with_first_finish = daily.withColumn("first_finish_dt", first_finish)
    return with_first_finish.join(
        users.select("user_id", "register_dt"), "user_id", "left"
    )


def passenger_cube(daily: DataFrame) -> DataFrame:
    """Build a cube of distinct passenger counts by activity, plus sign-up-day orders and GMV."""
    totals = {"city_id": ALL_IDS, "serv_type": ALL_IDS}
    return build_distinct_cube(
        daily, ["dt"], totals, "user_id", PASSENGER_COUNTS, NEW_USER_MEASURES
    )


def passenger_cube_daily(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Count each day's ordering, finishing, first-time and paying passengers."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    orders = load_orders_with_first_finishes(warehouse, "summary/first_finishes", days)
    daily = summarise_passenger_days(orders, layers.users(warehouse)).filter(
        days.has_date()
    )
    return warehouse.publish("report/passenger_cube", passenger_cube(daily), days)


def build_lifetime_summary(orders: DataFrame) -> DataFrame:
    """Aggregate ``orders`` into mergeable milestones and totals per passenger."""
    return orders.groupBy("user_id").agg(
        *named(
            first_order=f"min({_MILESTONE_STRUCT})",
            first_finish=f"min({_MILESTONE_STRUCT}) FILTER (WHERE is_finished)",
            first_paid=f"min({_MILESTONE_STRUCT}) FILTER (WHERE is_paid)",
            last_order=f"max({_MILESTONE_STRUCT})",
            last_finish=f"max({_MILESTONE_STRUCT}) FILTER (WHERE is_finished)",
            orders="count(*)",
            finished="count_if(is_finished)",
            gmv=money_total("price", "is_finished"),
        )
    )


def merge_lifetimes(previous: DataFrame, delta: DataFrame) -> DataFrame:
    """Merge two lifetime summaries built from disjoint sets of orders."""
    return merge_aggregates(previous, delta, ["user_id"], _LIFETIME_MERGE_AGGREGATES)


def passenger_lifetime_snapshot(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_day: date | None = None,
) -> DataFrame:
    """Incrementally update each passenger's first orders, last orders and lifetime totals.

    Days affected by late-arriving orders or payments are reprocessed. Without ``run_day``, the
    snapshot is updated through the last day in the log.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    snapshot = warehouse.snapshots("summary/passenger_lifetime").roll_to(
        run_day or get_catchup_run_day(layers.ORDERS.days(warehouse)),
        summarise=lambda days: build_lifetime_summary(
            layers.ride_orders(warehouse, days)
        ),
        merge=merge_lifetimes,
        arrivals=layers.ORDERS.arrivals(warehouse),
    )
    milestones = named(
        first_order_id="first_order.order_id",
        last_order_id="last_order.order_id",
        first_finish_id="first_finish.order_id",
        first_finish_city_id="first_finish.city_id",
        first_finish_dt="first_finish.dt",
        last_finish_id="last_finish.order_id",
        last_finish_dt="last_finish.dt",
        first_paid_id="first_paid.order_id",
    )
    return snapshot.select("user_id", *milestones, "orders", "finished", "gmv")
