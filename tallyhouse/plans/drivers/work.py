"""Daily driver activity: online time, trips, shifts and activity streaks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, count_if, desc, lead, lit, struct, when

from tallyhouse.functions.clock import DAY, HOUR, day_start_epoch, epoch_day, epoch_hour
from tallyhouse.functions.columns import money_total, named, total
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.functions.text import hundredths_to_decimal, parse_id, rounded_quotient
from tallyhouse.operators.activity import activity_streaks
from tallyhouse.operators.ordering import last_per_key, with_row_number
from tallyhouse.plans import layers
from tallyhouse.plans.settings import RUN_DAY
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.filesystem import staged

DRIVER_DAY_KEYS = ["driver_id", "dt"]

# Inclusive range of local hours in which trips count towards a driver's peak bonus.
PEAK_TRIP_HOURS = (16, 19)

_IDS_PER_RANKING_BLOCK = 2**16


def driver_online_time(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Publish each driver's daily online, busy and free seconds from packed hourly counters."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    online_days = layers.driver_days(warehouse, days).filter(
        "good_slots + bad_slots > 0"
    )
    online_time = online_days.select(
        *DRIVER_DAY_KEYS, "online_secs", "on_order_secs", "free_secs", "bad_slots"
    )
    return warehouse.publish("clean/driver_online_time", online_time, days)


def get_latest_app_versions(senders: DataFrame) -> DataFrame:
    """Return the most recently used driver app version per driver and day."""
    versioned_senders = senders.filter(
        "app_name = 'driver' AND app_version IS NOT NULL"
    )
    drivers = versioned_senders.withColumn("driver_id", parse_id("user_id"))
    latest = last_per_key(drivers, DRIVER_DAY_KEYS, ["received_at", "app_version"])
    return latest.select(*DRIVER_DAY_KEYS, "app_version")


def summarise_driver_days(
    driver_days: DataFrame, orders: DataFrame, app_versions: DataFrame
) -> DataFrame:
    """Summarise trips and ratings for every driver-day, filling missing measures with 0."""
    measures = {
        "orders": "count(*)",
        "paid": "count_if(is_paid)",
        "driver_cancels": "count_if(is_cancelled AND cancel_role = 2)",
        "paid_distance": total("distance", "is_paid"),
        "peak_trips": count_if(
            col("is_paid") & epoch_hour("create_time").between(*PEAK_TRIP_HOURS)
        ),
        "ratings": "count(score)",
        "score_sum": total("score"),
        "bad_ratings": "count_if(score <= 3)",
    }
    return (
        driver_days.join(
            orders.groupBy(*DRIVER_DAY_KEYS).agg(*named(**measures)),
            DRIVER_DAY_KEYS,
            "left",
        )
        .join(app_versions, DRIVER_DAY_KEYS, "left")
        .select(*DRIVER_DAY_KEYS, *measures, "online_secs", "app_version")
        .fillna(0, list(measures))
    )


def driver_daily_summary(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Publish each driver's daily trips, cancellations, ratings, online time and app version."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    summary = summarise_driver_days(
        layers.driver_days(warehouse, days),
        layers.ride_orders(warehouse, days),
        get_latest_app_versions(layers.load_event_senders(warehouse, "active", days)),
    )
    return warehouse.publish("summary/driver_days", summary, days)


def work_hours(pings: DataFrame) -> DataFrame:
    """Sum on-duty hours per driver and day, rounding each interval to 0.01 hours.

    An interval runs from an on-duty ping to an immediately following off-duty ping, or to the last
    second of the day if no ping follows. Deduplication leaves at most two pings per second, which
    bounds the size of each driver-day window partition.
    """
    duty_pings = pings.filter("serv_mode IN (0, 1)").select(
        "driver_id", "ping_time", "serv_mode"
    )
    distinct_pings = duty_pings.distinct().withColumn("dt", epoch_day("ping_time"))
    day_window = Window.partitionBy(*DRIVER_DAY_KEYS).orderBy("ping_time", "serv_mode")
    end_time = coalesce(
        lead("ping_time").over(day_window), day_start_epoch("dt") + DAY - 1
    )
    is_interval_start = (col("serv_mode") == 1) & (
        lead("serv_mode", default=0).over(day_window) == 0
    )
    intervals = distinct_pings.withColumn(
        "span_secs", when(is_interval_start, end_time - col("ping_time"))
    )
    hours = hundredths_to_decimal(total(rounded_quotient("span_secs * 100", lit(HOUR))))
    return intervals.groupBy(*DRIVER_DAY_KEYS).agg(
        hours.cast("decimal(10,2)").alias("work_hours")
    )


def compute_shift_earnings(
    shifts: DataFrame, driver_days: DataFrame, orders: DataFrame
) -> DataFrame:
    """Join each shift to the driver's city and earnings for that day."""
    daily_earnings = orders.groupBy(*DRIVER_DAY_KEYS).agg(
        *named(earnings=money_total("driver_price", "is_paid"))
    )
    return (
        shifts.join(
            driver_days.select(*DRIVER_DAY_KEYS, "city_id"), DRIVER_DAY_KEYS, "left"
        )
        .join(daily_earnings, DRIVER_DAY_KEYS, "left")
        .fillna({"city_id": layers.UNKNOWN_CITY_ID, "earnings": 0})
        .select(*DRIVER_DAY_KEYS, "city_id", "work_hours", "earnings")
    )


def rank_in_city(shifts: DataFrame) -> DataFrame:
    """Add ``city_rank`` by descending earnings, breaking ties by ascending driver id.

    To limit skew in large cities, drivers are ranked in earnings buckets of one currency unit. The
    large zero-earnings bucket is split further by driver id range.
    """
    bucket = struct(
        *named(
            band="-ceil(earnings)",
            sign="-int(sign(earnings))",
            id_range=f"if(earnings = 0, driver_id div {_IDS_PER_RANKING_BLOCK}, 0)",
        )
    )
    order_by = [desc("earnings"), "driver_id"]
    ranked = with_row_number(shifts, ["dt", "city_id"], order_by, bucket, "city_rank")
    return ranked.select(*shifts.columns, col("city_rank").cast("int"))


def driver_shift_leaderboard(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Publish each driver's daily on-duty hours and earnings rank within their city."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    pings = warehouse.source("driver_pings", days).filter(days.has_epoch("ping_time"))
    shifts = compute_shift_earnings(
        work_hours(pings),
        layers.driver_days(warehouse, days),
        layers.ride_orders(warehouse, days),
    )
    with staged(shifts) as staged_shifts:
        return warehouse.publish(
            "report/driver_leaderboard", rank_in_city(staged_shifts), days
        )


def driver_activity_streaks(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_day: date = RUN_DAY,
    lookback_days: int = 30,
) -> DataFrame:
    """Return each driver's days with a trip and consecutive-day streaks in the lookback window."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    orders = layers.ride_orders(warehouse, DayRange.ending(run_day, lookback_days))
    return activity_streaks(orders.filter("is_finished AND is_accepted"), "driver_id")
