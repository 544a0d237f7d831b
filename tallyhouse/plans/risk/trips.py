"""Trip trajectories and milestone locations, used as evidence in fraud review."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.clock import MINUTE, bucket_start, parse_client_epoch
from tallyhouse.functions.columns import named
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.functions.text import format_position, reversed_row_key
from tallyhouse.operators.joins import flag_matches
from tallyhouse.operators.nested import flatten_events, parse_json
from tallyhouse.operators.ordering import concat_ordered, with_row_number
from tallyhouse.plans import layers
from tallyhouse.plans.settings import RUN_DAY
from tallyhouse.plans.views import IndexedLog
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.serving import reload_with_retention

# Maximum number of points the review tool renders per trip.
MAX_TRACK_POINTS = 9_999
SERVING_RETENTION_DAYS = 15

# Maps each milestone column to its driver app event name.
MILESTONE_EVENTS = {
    "accept_loc": "accept_order_click",
    "start_loc": "start_ride_sliding",
    "arrive_loc": "start_ride_sliding_arrived",
    "cancel_loc": "cancel_order",
}


def trip_tracks(
    pings: DataFrame, orders: DataFrame, max_points: int = MAX_TRACK_POINTS
) -> DataFrame:
    """Return each order's first ``max_points`` distinct points as text, and its total point count.

    Row numbers are assigned in one-minute buckets, so a trip that never ends is not sorted or
    collected in a single task.
    """
    sort_cols = ["ping_time", "lat", "lng"]
    points = (
        pings.filter("order_id <> 0").select("order_id", *sort_cols).dropna().distinct()
    )
    bucket = bucket_start("ping_time", MINUTE)
    ranked = with_row_number(
        points, ["order_id"], sort_cols, bucket, "position", limit=max_points
    )
    tracks = ranked.groupBy("order_id").agg(
        *named(
            points="count(*)",
            total_points="max(group_size)",
            track=concat_ordered(format_position(*sort_cols), by=["position"]),
        )
    )
    return tracks.join(orders, "order_id", "semi").select(
        "order_id",
        reversed_row_key("order_id").alias("row_key"),
        "points",
        "total_points",
        "track",
    )


def trip_trajectory_export(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish all trip tracks, sorted by a row key that avoids hotspots in a key-value store."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    pings = warehouse.source("driver_pings", ALL_DAYS)
    tracks = trip_tracks(pings, layers.ride_orders(warehouse))
    return warehouse.publish_whole(
        "serving/trip_tracks", tracks.sortWithinPartitions("row_key")
    )


def located_milestones(uploads: DataFrame) -> DataFrame:
    """Extract driver app milestone events that have an order ID, timestamp and coordinates."""
    events = flatten_events(uploads, MILESTONE_EVENTS.values())
    parsed = parse_json(
        events, "event_value", "order_id bigint, lat double, lng double"
    )
    epoch_seconds = parse_client_epoch("event_time").alias("second")
    return parsed.select("event_name", "order_id", epoch_seconds, "lat", "lng").dropna()


TRIP_EVENTS = IndexedLog(
    "clean/trip_events", "app_uploads", located_milestones, layers.BY_ORDER
)


def get_milestone_locations(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Return the time and location of each milestone's first event per order; empty if missing."""
    first_event_aggs = {
        column: f"min(struct(second, lat, lng)) FILTER (WHERE event_name = '{event}')"
        for column, event in MILESTONE_EVENTS.items()
    }
    first_events = events.groupBy("order_id").agg(*named(**first_event_aggs))
    locations = {
        c: format_position(f"{c}.second", f"{c}.lat", f"{c}.lng")
        for c in MILESTONE_EVENTS
    }
    return orders.join(first_events, "order_id", "left").select(
        "order_id", "dt", *named(**locations)
    )


def trip_milestone_locations(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Record where each trip was accepted, started, ended or cancelled; serve the last 15 days."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    orders = layers.ride_orders(warehouse, days)
    milestones = get_milestone_locations(orders, TRIP_EVENTS.read(warehouse, orders))
    published = warehouse.publish("clean/trip_milestones", milestones, days)
    serving_table = warehouse.table("serving/trip_milestones")
    served = reload_with_retention(
        serving_table, published, days, run_day, SERVING_RETENTION_DAYS
    )
    return flag_matches(published, served, ["order_id"], "in_serving")
