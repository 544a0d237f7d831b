"""Order-level tables: the daily fact table, the wide table and the request validity flags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_distinct, col, explode, expr

from tallyhouse.functions.clock import (
    DAY,
    MINUTE,
    bucket_start,
    day_start_epoch,
    epoch_day,
    epoch_hour,
    parse_iso_timestamp,
    local_day,
    milestone_secs,
    to_epoch,
)
from tallyhouse.functions.columns import named, total
from tallyhouse.functions.days import (
    ALL_DAYS,
    DayRange,
    timestamp_literal,
    local_midnight_to_utc,
)
from tallyhouse.functions.geo import great_circle_metres
from tallyhouse.operators.changelog import compact
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.ordering import with_next_row
from tallyhouse.plans import layers
from tallyhouse.plans.rides.dispatch import (
    CLICKED_EVENT,
    OFFERS,
    SENT_ORDERS,
    SHOWN_EVENT,
)
from tallyhouse.plans.warehouse import Warehouse

# First and last local hour of the evening peak.
PEAK_HOURS = (16, 20)

CANCEL_KIND = """
    CASE WHEN NOT is_cancelled THEN NULL
         WHEN cancel_role IN (3, 4) THEN 'system'
         WHEN cancel_role = 1 THEN if(is_accepted, 'passenger_after', 'passenger_before')
         WHEN cancel_role = 2 AND is_accepted THEN 'driver_after' END
"""


def build_daily_order_states(changelog: DataFrame, days: DayRange) -> DataFrame:
    """Build each order's end-of-day snapshot for every day on which it was created or updated.

    A day includes changes that landed from its first hour through the first hour of the next day,
    which still contains its last few minutes. Later arrivals never alter a published day.
    """
    landed = changelog.filter(days.and_after().has_timestamp("landed_hour"))
    if days.last:
        cutoff_hour = timestamp_literal(local_midnight_to_utc(days.widen(after=1).last))
        landed = landed.filter(col("landed_hour") <= cutoff_hour)
    change_dates = array(
        epoch_day("create_time"), local_day(parse_iso_timestamp("updated_at"))
    )
    is_on_time = (to_epoch("landed_hour") - day_start_epoch("dt")).between(0, DAY)
    changes = landed.withColumn("dt", explode(array_distinct(change_dates)))
    states = compact(
        changes.filter(is_on_time & days.has_date()), ["dt", "id"], deletes="keep"
    )
    return layers.conform_orders(states)


def build_order_lifecycle(states: DataFrame, cities: DataFrame) -> DataFrame:
    """Derive each order's status flags, cancellation type and seconds between milestones."""
    return layers.with_country(states, cities).select(
        "dt",
        "order_id",
        "city_id",
        "status",
        "country_code",
        *named(
            pay_amount="CAST(coalesce(pay_amount, 0) AS decimal(10,2))",
            is_accepted="int(is_accepted)",
            is_finished="int(is_finished)",
            is_paid="int(is_paid)",
            cancel_kind=CANCEL_KIND,
            take_secs=milestone_secs("create_time", "take_time"),
            pickup_secs=milestone_secs("take_time", "pickup_time"),
            wait_secs=milestone_secs("wait_time", "pickup_time"),
            billing_secs=milestone_secs("pickup_time", "arrive_time"),
            service_secs=milestone_secs("take_time", "arrive_time"),
            pay_secs=milestone_secs("arrive_time", "if(is_paid, finish_time, 0)"),
        ),
    )


def ride_order_fact_daily(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Build daily order facts from the change log, then validate and publish by country and day."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    states = build_daily_order_states(
        warehouse.source("ride_order_log", days.widen(after=1)), days
    )
    fact = build_order_lifecycle(states, warehouse.source("cities"))
    return warehouse.publish_checked(
        "clean/ride_order_fact",
        fact,
        days,
        ["dt", "order_id"],
        partition_by=("country_code", "dt"),
    )


def build_wide_orders(
    orders: DataFrame, dispatches: DataFrame, app_offers: DataFrame
) -> DataFrame:
    """Enrich each order with its assignment, push and driver app event counts.

    The inputs are unioned and aggregated to avoid join fan-out. Grouping by order and driver
    first matches each order with the pushes to the driver who accepted it.
    """
    dispatch_measures = dispatches.select(
        "order_id",
        "driver_id",
        *named(
            assigned="if(stage = 'assign', array_size(assignments), 0)",
            pushes="int(stage = 'push')",
            good_pushes="int(stage = 'push' AND success = 1)",
            push_distance="if(stage = 'push' AND success = 1, distance, NULL)",
        ),
    )
    offer_measures = app_offers.select(
        "order_id",
        *named(
            show_events=f"int(event_name = '{SHOWN_EVENT}')",
            click_events=f"int(event_name = '{CLICKED_EVENT}')",
        ),
    )
    order_cols = ["city_id", "status", "create_time"]
    count_cols = ["assigned", "pushes", "good_pushes", "show_events", "click_events"]
    aggregations = named(
        **{c: f"max({c})" for c in order_cols}, **{c: total(c) for c in count_cols}
    )
    order_row_filter = "FILTER (WHERE status IS NOT NULL)"
    wide = (
        union_by_name(
            orders.select("order_id", "driver_id", *order_cols),
            dispatch_measures,
            offer_measures,
        )
        .groupBy("order_id", "driver_id")
        .agg(*aggregations, *named(push_distance="min(push_distance)"))
        .groupBy("order_id")
        .agg(
            *aggregations,
            *named(
                driver_id=f"max(driver_id) {order_row_filter}",
                taker_distance=f"coalesce(min(push_distance) {order_row_filter}, 0)",
            ),
        )
    )
    return wide.filter("status IS NOT NULL").select(
        "order_id",
        "city_id",
        "driver_id",
        "status",
        "assigned",
        "pushes",
        "good_pushes",
        "taker_distance",
        "show_events",
        "click_events",
        epoch_hour("create_time").between(*PEAK_HOURS).cast("int").alias("is_peak"),
        epoch_day("create_time").alias("dt"),
    )


def ride_order_wide(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Publish the wide table of orders with their dispatch and driver app activity."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    orders = layers.ride_orders(warehouse, days)
    wide = build_wide_orders(
        orders, SENT_ORDERS.read(warehouse, orders), OFFERS.read(warehouse, orders)
    )
    return warehouse.publish_checked(
        "summary/ride_order_wide", wide, days, ["order_id"]
    ).drop("dt")


def with_validity(
    orders: DataFrame, max_gap_secs: int = 1800, max_metres: int = 1000
) -> DataFrame:
    """Add ``is_valid``: 0 for an unfinished order that the passenger retried, otherwise 1.

    A retry is the passenger's next order that day, if placed within ``max_gap_secs`` and with its
    start and end points each within ``max_metres`` of the original's. The time gap and both
    distances are also added.
    """
    route_cols = ["create_time", "start_lat", "start_lng", "end_lat", "end_lng"]
    minute = bucket_start("create_time", MINUTE)
    with_next = with_next_row(
        orders, ["user_id", "dt"], ["create_time", "order_id"], minute, route_cols
    )
    distances = {
        f"{endpoint}_metres": great_circle_metres(
            f"{endpoint}_lat",
            f"{endpoint}_lng",
            f"next.{endpoint}_lat",
            f"next.{endpoint}_lng",
        )
        for endpoint in ("start", "end")
    }
    with_gaps = with_next.select(
        *orders.columns, *named(gap_secs="next.create_time - create_time", **distances)
    )
    is_retried = f"gap_secs <= {max_gap_secs} AND start_metres <= {max_metres} AND end_metres <= {max_metres}"
    return with_gaps.withColumn(
        "is_valid", expr(f"if(NOT is_finished AND {is_retried}, 0, 1)")
    )


def valid_request_marks(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Flag requests superseded by a retry so that demand is not double-counted."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    flags = with_validity(layers.ride_orders(warehouse, days)).select(
        "order_id", "gap_secs", "start_metres", "end_metres", "is_valid", "dt"
    )
    return warehouse.publish_checked(
        "clean/valid_requests", flags, days, ["order_id"]
    ).drop("dt")
