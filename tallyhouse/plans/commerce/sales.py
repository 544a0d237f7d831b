"""Sales reports for sales areas, coupon promotions, and new and returning buyers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit

from tallyhouse.functions.clock import explode_periods, epoch_day
from tallyhouse.functions.columns import money_total, named, ratio, total
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.functions.text import hundredths_to_decimal, rounded_quotient
from tallyhouse.operators.cubes import ALL_IDS, build_distinct_cube
from tallyhouse.operators.joins import combine_summaries
from tallyhouse.operators.ordering import first_per_key
from tallyhouse.operators.spatial import join_points_to_polygons
from tallyhouse.plans import layers, rollups
from tallyhouse.plans.views import ReducedView
from tallyhouse.plans.warehouse import Warehouse


def first_purchases(purchases: DataFrame, party: str = "user_id") -> DataFrame:
    """Return the earliest purchase for each value of ``party`` (the buyer by default)."""
    return first_per_key(purchases, [party], ["create_time", "order_id"])


def load_purchases_with_firsts(
    warehouse: Warehouse,
    table_name: str,
    days: DayRange,
    get_first_orders: Callable[[DataFrame], DataFrame] = first_purchases,
) -> DataFrame:
    """Load completed shop orders for ``days``, plus earlier ones kept by ``get_first_orders``."""
    columns = [
        "order_id",
        "user_id",
        "shop_id",
        "city_id",
        "amount",
        "create_time",
        "dt",
    ]
    return rollups.read_with_history(
        warehouse,
        table_name,
        days,
        lambda day_range: layers.shop_orders(warehouse, day_range)
        .filter("is_completed")
        .select(*columns),
        get_first_orders,
        layers.get_daily_arrivals(warehouse, "shop_orders", epoch_day("create_time")),
    )


def area_sales(
    orders: DataFrame, first_orders: DataFrame, areas: DataFrame
) -> DataFrame:
    """Aggregate sales by day and area.

    An order counts in every area that contains it, but only the lowest ``area_id`` includes it
    in ``owned_orders``.
    """
    owner_area_id = F.min("area_id").over(Window.partitionBy("order_id"))
    return (
        join_points_to_polygons(
            orders, areas.select("area_id", "bd_id", "points"), "points"
        )
        .withColumn("owner_id", owner_area_id)
        .join(
            first_orders.select("order_id", lit(True).alias("is_first")),
            "order_id",
            "left",
        )
        .groupBy("dt", "area_id", "bd_id")
        .agg(
            *named(
                orders="count(*)",
                completed="count_if(is_completed)",
                paid="count_if(pay_status = 1)",
                revenue=money_total("amount", "is_completed"),
                new_buyers="count_if(is_first)",
                owned_orders="count_if(area_id = owner_id)",
            )
        )
    )


def geofence_sales_metrics(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Publish daily sales per sales area and salesperson, attributing deliveries by geofence."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    sales = area_sales(
        layers.shop_orders(warehouse, days),
        first_purchases(
            load_purchases_with_firsts(warehouse, "summary/area_first_purchases", days)
        ),
        warehouse.source("cities").select(inline("fences")),
    )
    return warehouse.publish("report/area_sales", sales, days)


def coupon_changes(server_log: DataFrame) -> DataFrame:
    """Parse coupon changes into a time-sortable ``last`` struct, dropping incomplete messages."""
    changes = layers.parse_messages(server_log, "coupon_change")
    valid_changes = changes.dropna(subset=["coupon_id", "city_id", "amount", "status"])
    state = "struct(logged_at, event_values, city_id, amount, status)"
    return valid_changes.select("coupon_id", "dt", *named(last=state))


# Latest state of each coupon, with dt set to the date it was first seen.
COUPONS = ReducedView(
    "clean/coupons",
    "server_log",
    coupon_changes,
    key="coupon_id",
    reduce=lambda changes, keys: changes.groupBy(*keys).agg(
        *named(dt="min(dt)", last="max(last)")
    ),
)


def summarise_promotions(coupons: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute coupon totals by status and the lift in average order value, per day and city."""
    group_keys = ["dt", "city_id"]
    coupon_metrics = coupons.groupBy(*group_keys).agg(
        *named(
            coupons="count(*)",
            issued_amount=money_total("amount"),
            used_amount=money_total("amount", "status = 'USED'"),
            expired_amount=money_total("amount", "status = 'EXPIRED'"),
            invalid_amount=money_total("amount", "status = 'INVALID'"),
            usage_rate=ratio(total("amount", "status = 'USED'"), total("amount")),
        )
    )
    is_promo = "coalesce(coupon_amount > 0, false)"
    order_metrics = purchases.groupBy(*group_keys).agg(
        *named(
            promo_orders=f"count_if({is_promo})",
            plain_orders=f"count_if(NOT {is_promo})",
            promo_cents=total("amount * 100", is_promo).cast("decimal(22,0)"),
            plain_cents=total("amount * 100", f"NOT {is_promo}").cast("decimal(22,0)"),
        )
    )
    # Subtract the two means over a common denominator so the result is rounded only once.
    lift_cents = rounded_quotient(
        "promo_cents * plain_orders - plain_cents * promo_orders",
        "CAST(promo_orders AS decimal(19,0)) * plain_orders",
    )
    combined = combine_summaries(group_keys, coupon_metrics, order_metrics).withColumn(
        "spend_lift", hundredths_to_decimal(lift_cents)
    )
    return combined.drop("promo_cents", "plain_cents")


def promotion_metrics(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Publish daily coupon cost and spend lift by city."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    coupons = COUPONS.read(warehouse, days).select("dt", "last.*")
    purchases = layers.shop_orders(warehouse, days).filter("is_completed")
    return warehouse.publish(
        "report/promotions", summarise_promotions(coupons, purchases), days
    )


def buyer_mix(purchases: DataFrame) -> DataFrame:
    """Aggregate new and returning buyer metrics by period and city.

    A buyer is new if their first purchase across all cities falls within the period.
    """
    buyer_days = purchases.groupBy("user_id", "city_id", "dt").agg(
        *named(orders="count(*)", revenue="sum(amount)")
    )
    first_dt = F.min("dt").over(Window.partitionBy("user_id"))
    is_new = "first_dt >= period_start"
    return build_distinct_cube(
        buyer_days.withColumn("first_dt", first_dt).select("*", explode_periods("dt")),
        ["grain", "period_start"],
        {"city_id": ALL_IDS},
        "user_id",
        counts={
            "buyers": "true",
            "new_buyers": is_new,
            "returning_buyers": f"NOT {is_new}",
        },
        additive={
            "orders": total("orders"),
            "new_buyer_orders": total("orders", is_new),
            "revenue": money_total("revenue"),
            "new_buyer_revenue": money_total("revenue", is_new),
        },
    )


def new_and_returning_buyers(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Publish daily, weekly and monthly sales metrics for new and returning buyers."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    purchases = load_purchases_with_firsts(
        warehouse, "summary/first_purchases", days.whole_periods()
    )
    buyer_metrics = buyer_mix(purchases)
    return warehouse.publish_periods("report/buyer_mix", buyer_metrics, days)
