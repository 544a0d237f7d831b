"""Lifetime driver profiles, one row per driver, to support decisions about individual drivers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr

from tallyhouse.functions.clock import HOUR, local_day
from tallyhouse.functions.columns import decode, money_total, named
from tallyhouse.functions.days import DayRange
from tallyhouse.operators.activity import activity_streaks
from tallyhouse.plans import layers, rollups
from tallyhouse.plans.drivers.money import ADJUSTMENT_CLASSES
from tallyhouse.plans.drivers.work import DRIVER_DAY_KEYS
from tallyhouse.plans.settings import get_catchup_run_day
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.filesystem import staged

CURRENT_ATTRIBUTES = ["city_id", "serv_type", "signup_channel"]


def summarise_daily_orders(orders: DataFrame) -> DataFrame:
    """Aggregate trips, driver cancellations and earnings per driver and day.

    ``dt`` is replaced by ``trip_days``: an array holding the date, or null if there were no trips.
    """
    daily = orders.groupBy(*DRIVER_DAY_KEYS).agg(
        *named(
            trips="count_if(is_finished)",
            cancels="count_if(is_cancelled AND cancel_role = 2)",
            earnings=money_total("driver_price", "is_paid"),
        )
    )
    return daily.withColumn("trip_days", expr("if(trips > 0, array(dt), NULL)")).drop(
        "dt"
    )


def lifetime_work(worked: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`summarise_daily_orders` to one row per driver."""
    measures = {
        "trips": "sum(trips)",
        "cancels": "sum(cancels)",
        "earnings": money_total("earnings"),
    }
    trip_days = "flatten(collect_list(trip_days))"
    return worked.groupBy("driver_id").agg(*named(**measures, trip_days=trip_days))


def lifetime_presence(driver_days: DataFrame) -> DataFrame:
    """Return each driver's latest attributes and total online time."""
    latest_attributes = {
        name: f"max_by({name}, dt)" for name in (*CURRENT_ATTRIBUTES, "dt")
    }
    return driver_days.groupBy("driver_id").agg(
        *named(**latest_attributes, online_secs="sum(online_secs)")
    )


def lifetime_fines(fines: DataFrame) -> DataFrame:
    """Return the count and total amount of fines for each driver."""
    measures = named(fines="sum(fines)", fined_amount=money_total("fined_amount"))
    return fines.groupBy("driver_id").agg(*measures)


def build_driver_profiles(
    presence: DataFrame, order_totals: DataFrame, fines: DataFrame
) -> DataFrame:
    """Join each driver's current attributes to lifetime order totals, streaks and fines."""
    date_bounds = named(
        first_trip_dt="array_min(trip_days)", last_trip_dt="array_max(trip_days)"
    )
    streaks = activity_streaks(
        order_totals.select("driver_id", explode("trip_days").alias("dt")), "driver_id"
    )
    measure_cols = ["trips", "cancels", "earnings", "active_days", "longest_streak"]
    return (
        presence.select(
            "driver_id",
            *CURRENT_ATTRIBUTES,
            (col("online_secs") / HOUR).alias("online_hours"),
        )
        .join(
            order_totals.select(
                "driver_id", *date_bounds, "trips", "cancels", "earnings"
            ),
            "driver_id",
            "left",
        )
        .join(
            streaks.select("driver_id", "active_days", "longest_streak"),
            "driver_id",
            "left",
        )
        .join(fines, "driver_id", "left")
        .fillna(0, [*measure_cols, "fines", "fined_amount"])
    )


def _extract_fines(adjustments: DataFrame) -> DataFrame:
    fines = adjustments.filter(
        decode("amount_reason", ADJUSTMENT_CLASSES) == "complaint_fines"
    )
    return fines.select(
        *DRIVER_DAY_KEYS, *named(fines="int(amount IS NOT NULL)", fined_amount="amount")
    )


def driver_portrait(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_day: date | None = None,
) -> DataFrame:
    """Publish each driver's lifetime profile: trips, earnings, activity streaks and fines."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)

    def load_fines(days: DayRange) -> DataFrame:
        return _extract_fines(
            layers.messages(warehouse, "driver_adjustment", days, distinct=True)
        )

    if run_day is None:
        all_fines = _extract_fines(
            layers.parse_messages(warehouse.source("server_log"), "driver_adjustment")
        )
        inputs = (
            warehouse.source("driver_snapshots"),
            layers.ORDERS.days(warehouse),
            all_fines,
        )
        run_day = get_catchup_run_day(*(df.select("dt") for df in inputs))
    presence = rollups.get_cumulative_rollup(
        warehouse,
        "summary/driver_presence",
        run_day,
        lambda days: layers.driver_days(warehouse, days),
        lifetime_presence,
        layers.get_daily_arrivals(warehouse, "driver_snapshots", col("dt")),
    )
    order_rollup = rollups.get_cumulative_rollup(
        warehouse,
        "summary/driver_work",
        run_day,
        lambda days: summarise_daily_orders(layers.ride_orders(warehouse, days)),
        lifetime_work,
        layers.ORDERS.arrivals(warehouse),
    )
    log_arrivals = layers.get_daily_arrivals(
        warehouse, "server_log", local_day("logged_at")
    )
    fines = rollups.get_cumulative_rollup(
        warehouse,
        "summary/driver_fines",
        run_day,
        load_fines,
        lifetime_fines,
        log_arrivals,
    )
    with staged(lifetime_work(order_rollup)) as order_totals:
        profiles = build_driver_profiles(
            lifetime_presence(presence), order_totals, lifetime_fines(fines)
        )
        return warehouse.publish_as_of("summary/driver_portraits", profiles, run_day)
