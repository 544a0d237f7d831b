"""Batch rebuilds of the short-interval time series used by the dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
)

from tallyhouse.functions.clock import DAY, TEN_MINUTES, bucket_start, day_start_epoch
from tallyhouse.functions.columns import named
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.functions.geo import hexagon_cell
from tallyhouse.operators.alerts import DropThresholds, with_last_week_baseline
from tallyhouse.operators.cubes import build_additive_cube
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.nested import from_json_strict
from tallyhouse.operators.series import so_far
from tallyhouse.plans import layers
from tallyhouse.plans.live.orders import ALL_CITIES, ALL_SERVICES
from tallyhouse.plans.settings import REPORTING_DAYS
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.serving import upsert

DEFAULT_DROP_TIERS = DropThresholds()

HEATMAP_CELL_DEGREES = 0.005
HEATMAP_FRAME_SECS = 120
CANCEL_WEIGHT = 5


def _explode_time_buckets(daily: DataFrame) -> DataFrame:
    bucket_starts = sequence(
        day_start_epoch("dt"), day_start_epoch("dt") + DAY - 1, lit(TEN_MINUTES)
    )
    return daily.withColumn("bucket_start", explode(bucket_starts))


def _unpivot_order_times(
    orders: DataFrame, id_columns: list[str], **time_exprs: str
) -> DataFrame:
    """Unpivot non-null order times into ``moment`` (event name) and ``second`` (epoch time)."""
    order_times = orders.select(*id_columns, *named(**time_exprs))
    return order_times.unpivot(id_columns, list(time_exprs), "moment", "second").filter(
        "second IS NOT NULL"
    )


def build_metric_grid(
    orders: DataFrame, cities: DataFrame, days: DayRange
) -> DataFrame:
    """Count created and finished orders per ten minutes, city and offered service, zero-filled."""
    offered_services = coalesce(
        array_compact(from_json_strict("serv_types", "array<int>")), array()
    )
    services = explode(array_union(offered_services, lit([ALL_SERVICES]))).alias(
        "serv_type"
    )
    series_keys = ["city_id", "serv_type", "dt"]
    # Repartition the few config rows across the cluster before exploding them into time buckets.
    series_days = (
        cities.filter(col("city_id") != layers.TEST_CITY_ID)
        .select("city_id", services)
        .select("*", days.each_day())
        .repartition(*series_keys)
    )
    events = _unpivot_order_times(
        orders,
        ["city_id", "serv_type"],
        created="create_time",
        arrived="if(is_finished, arrive_time, NULL)",
    )
    counts = build_additive_cube(
        events.withColumn("bucket_start", bucket_start("second", TEN_MINUTES)),
        ["bucket_start", "city_id"],
        {"serv_type": ALL_SERVICES},
        {
            "orders": "count_if(moment = 'created')",
            "finished": "count_if(moment = 'arrived')",
        },
    )
    return (
        _explode_time_buckets(series_days)
        .join(counts, ["bucket_start", "city_id", "serv_type"], "left")
        .fillna(0, ["orders", "finished"])
        .withColumn(
            "finished_today",
            F.sum("finished").over(so_far(series_keys, "bucket_start")),
        )
    )


def order_metric_grid(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = REPORTING_DAYS,
) -> DataFrame:
    """Rebuild the dashboard's gap-free ten-minute series, with day-to-date finished orders."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    orders = layers.load_active_orders(warehouse, days, "arrive_time")
    grid = build_metric_grid(orders, warehouse.source("cities"), days)
    upsert_keys = ["dt", "bucket_start", "city_id", "serv_type"]
    upserted = upsert(warehouse.table("serving/order_grid"), grid, upsert_keys)
    return upserted.filter(days.has_date()).drop("dt")


def detect_order_drops(
    orders: DataFrame, days: DayRange, tiers: DropThresholds
) -> DataFrame:
    """Return the buckets in ``days`` with a week-over-week order drop, or no orders in any city."""
    counts = build_additive_cube(
        orders.withColumn("bucket_start", bucket_start("create_time", TEN_MINUTES)),
        ["bucket_start"],
        {"city_id": ALL_CITIES},
        {"orders": "count(*)"},
    )
    calendar = orders.sparkSession.range(1).select(days.each_day())
    zero_fill_columns = named(city_id=f"bigint({ALL_CITIES})", orders="0L")
    time_spine = _explode_time_buckets(calendar).select(
        "bucket_start", *zero_fill_columns
    )
    has_no_orders = expr(f"city_id = {ALL_CITIES} AND orders = 0")
    alert = tiers.classify("orders").when(has_no_orders, "no_data")
    return (
        with_last_week_baseline(
            union_by_name(counts, time_spine), ["city_id"], "orders"
        )
        .filter(days.has_epoch("bucket_start") & alert.isNotNull())
        .select("bucket_start", "city_id", "orders", "baseline", alert.alias("alert"))
    )


def order_drop_alerts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = REPORTING_DAYS,
    tiers: DropThresholds = DEFAULT_DROP_TIERS,
) -> DataFrame:
    """Find the ten-minute buckets where a drop in orders suggests an outage."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return detect_order_drops(
        layers.ride_orders(warehouse, days.widen(before=7)), days, tiers
    )


def compute_demand_weights(orders: DataFrame) -> DataFrame:
    """Count and weight requests and cancellations per two-minute frame and pick-up hex cell."""
    cell = hexagon_cell("start_lat", "start_lng", HEATMAP_CELL_DEGREES)
    orders_with_cell = orders.dropna(subset=["start_lat", "start_lng"]).withColumn(
        "cell", cell
    )
    events = _unpivot_order_times(
        orders_with_cell,
        ["cell"],
        requested="create_time",
        cancelled="if(is_cancelled AND cancel_time > 0, cancel_time, NULL)",
    )
    frame_start = bucket_start("second", HEATMAP_FRAME_SECS).alias("frame_start")
    counts = events.groupBy(frame_start, "cell.q", "cell.r").agg(
        *named(
            requests="count_if(moment = 'requested')",
            cancels="count_if(moment = 'cancelled')",
        )
    )
    return counts.withColumn("weight", expr(f"requests + {CANCEL_WEIGHT} * cancels"))


def demand_heatmap(
    spark: SparkSession, source_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Build the ride demand heatmap. Cancellations signal unmet demand and are weighted 5x."""
    orders = layers.load_active_orders(
        Warehouse(spark, source_dir), days, "cancel_time"
    )
    return compute_demand_weights(orders).filter(days.has_epoch("frame_start"))
