"""Passenger and driver retention cohorts, and dormant user segments."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, datediff, explode, lit

from tallyhouse.functions.clock import (
    GRAINS,
    explode_periods,
    value_for_grain,
    period_number,
    period_start,
)
from tallyhouse.functions.columns import (
    decode,
    matching_labels,
    money_total,
    named,
    total,
)
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.operators.cohorts import expand_to_cohorts, assign_cohorts
from tallyhouse.operators.cubes import ALL_IDS, build_additive_cube, build_distinct_cube
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans import layers, rollups
from tallyhouse.plans.settings import RUN_DAY
from tallyhouse.plans.warehouse import Warehouse

# Maximum cohort age to track, in periods of each grain.
HORIZONS = {"day": 30, "week": 12, "month": 6}

# Maps each marketplace side to its ID column, trip filter and reporting grains.
SIDES = {
    "driver": ("driver_id", "is_finished AND is_accepted", ["week", "month"]),
    "passenger": ("user_id", "is_finished", ["month"]),
}

MARKET_KEYS = ["city_id", "driver_serv_type"]
MARKET_TOTALS = dict.fromkeys(MARKET_KEYS, ALL_IDS)


def _trip_measures() -> dict[str, Column]:
    return {
        "orders": total("orders"),
        "gmv": money_total("gmv"),
        "distance": total("distance"),
    }


def daily_trips(trips: DataFrame) -> DataFrame:
    """Aggregate trips by ``person``, market and date."""
    aggregations = named(first_trip="min(first_trip)", **_trip_measures())
    return trips.groupBy("person", *MARKET_KEYS, "dt").agg(*aggregations)


def build_first_ride_cohorts(daily_activity: DataFrame, count_col: str) -> DataFrame:
    """Aggregate trips by cohort and age, attributed to the market of each person's first trip."""
    with_age = assign_cohorts(
        daily_activity, "person", MARKET_KEYS, "first_trip", HORIZONS
    )
    with_period = with_age.withColumn(
        "period_start", value_for_grain(GRAINS, partial(period_start, "dt"))
    )
    # Each person belongs to exactly one market, so the distinct count is additive across markets.
    measures = {count_col: count_distinct("person"), **_trip_measures()}
    keys = ["grain", "period_start", "cohort_start", "age"]
    return build_additive_cube(with_period, keys, MARKET_TOTALS, measures)


def _load_first_ride_cohorts(
    warehouse: Warehouse, side: str, count_col: str, days: DayRange
) -> DataFrame:
    id_col, trip_filter, _ = SIDES[side]
    first_trip = "struct(create_time, order_id, dt)"
    columns = named(person=id_col, first_trip=first_trip, orders="1L", gmv="price")

    def load_trips(created_days: DayRange) -> DataFrame:
        trips = layers.ride_orders(warehouse, created_days).filter(trip_filter)
        return trips.select(*MARKET_KEYS, "dt", "distance", *columns)

    arrivals = layers.ORDERS.arrivals(warehouse)
    trips = rollups.read_full_periods(
        warehouse, f"summary/{side}_trips", days, load_trips, daily_trips, arrivals
    )
    cohorts = build_first_ride_cohorts(daily_trips(trips), count_col)
    stored = warehouse.publish_periods(f"report/new_{side}_cohorts", cohorts, days)
    return stored.drop("period_start")


def new_passenger_cohorts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Publish daily, weekly and monthly passenger retention by first-ride cohort.

    Each run overwrites the metrics of all cohorts for the periods that overlap ``days``.
    """
    return _load_first_ride_cohorts(
        Warehouse(spark, source_dir, warehouse_dir), "passenger", "users", days
    )


def new_driver_cohorts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Publish daily, weekly and monthly driver retention by first-ride cohort.

    Each run overwrites the metrics of all cohorts for the periods that overlap ``days``.
    """
    return _load_first_ride_cohorts(
        Warehouse(spark, source_dir, warehouse_dir), "driver", "drivers", days
    )


def build_weekly_cohorts(trips: DataFrame) -> DataFrame:
    """Aggregate same-market trips of each week's active passengers for that and later weeks."""
    weekly = trips.groupBy(
        "user_id", *MARKET_KEYS, period_start("dt", "week").alias("dt")
    ).agg(*named(orders="count(*)", gmv="sum(price)"))
    # Repartition while each passenger has few rows, so the cohort and cube fan-out is not shuffled.
    by_user = weekly.repartition("user_id")
    with_age = expand_to_cohorts(
        by_user, ["user_id", *MARKET_KEYS], 7 * HORIZONS["week"]
    ).select(
        "*",
        *named(cohort_week="cohort_start", age="int(datediff(dt, cohort_start) div 7)"),
    )
    sums = {"orders": total("orders"), "gmv": money_total("gmv")}
    keys = ["cohort_week", "age"]
    return build_distinct_cube(
        with_age, keys, MARKET_TOTALS, "user_id", {"users": "true"}, sums
    )


def active_passenger_cohorts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Publish weekly retention for each week's active passengers.

    Each run overwrites the cohorts whose week overlaps ``days``.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    week_starts = days.period_starts("week")
    input_days = week_starts.widen(after=7 * (HORIZONS["week"] + 1))
    cohorts = build_weekly_cohorts(
        layers.ride_orders(warehouse, input_days).filter("is_finished")
    )
    return warehouse.publish(
        "report/active_passenger_cohorts", cohorts, week_starts, ["cohort_week"]
    )


def summarise_period_activity(
    trips: DataFrame, id_col: str, grains: list[str]
) -> DataFrame:
    """Aggregate trips by ``id_col``, market and period."""
    periods = trips.select("*", explode_periods("dt", grains))
    return periods.groupBy(
        "grain", "period_start", *named(person=id_col), *MARKET_KEYS
    ).agg(*named(orders="count(*)", gmv="sum(price)", distance="sum(distance)"))


def build_period_cohorts(activity: DataFrame, grains: list[str]) -> DataFrame:
    """Compute distinct person counts and trip metrics per period and cohort.

    A person belongs to the cohort of every period in which they were active.
    """
    by_person = activity.withColumn("dt", col("period_start")).repartition("person")
    age = value_for_grain(
        grains, lambda g: period_number("dt", g) - period_number("cohort_start", g)
    )
    with_age = (
        expand_to_cohorts(
            by_person, ["person", "grain", *MARKET_KEYS], 31 * HORIZONS["month"]
        )
        .withColumn("age", age)
        .filter(col("age") <= decode("grain", HORIZONS))
    )
    keys = ["grain", "period_start", "cohort_start", "age"]
    return build_distinct_cube(
        with_age, keys, MARKET_TOTALS, "person", {"people": "true"}, _trip_measures()
    )


def _load_side_retention(warehouse: Warehouse, side: str, days: DayRange) -> DataFrame:
    id_col, trip_filter, grains = SIDES[side]

    def load_activity(periods: DayRange) -> DataFrame:
        return summarise_period_activity(
            layers.ride_orders(warehouse, periods).filter(trip_filter), id_col, grains
        )

    activity = warehouse.periods_with_past(
        f"summary/active_{side}s",
        load_activity,
        days,
        {grain: HORIZONS[grain] for grain in grains},
    )
    cohorts = build_period_cohorts(activity, grains)
    stored = warehouse.publish_periods(
        f"report/{side}_retention", cohorts, days, grains
    )
    return stored.select(lit(side).alias("side"), "*").drop("period_start")


def active_retention_cohorts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Publish retention for each period's active drivers and passengers.

    Each run adds the weeks and months of ``days`` to every cohort, reusing the stored activity
    for earlier periods.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return union_by_name(
        *(_load_side_retention(warehouse, side, days) for side in SIDES)
    )


def last_orders(orders: DataFrame) -> DataFrame:
    """Return each user's latest order date and whether any of their orders finished."""
    return orders.groupBy("user_id").agg(
        *named(dt="max(dt)", is_finished="bool_or(is_finished)")
    )


def build_win_back_segments(
    users: DataFrame, orders: DataFrame, run_day: date
) -> DataFrame:
    """Return one row per user and matching segment. ``silent_14d`` is a subset of ``silent_7d``."""
    history = last_orders(orders).withColumnRenamed("dt", "last_order_dt")
    has_finished_order = col("is_finished")
    inactive_days = datediff(lit(run_day), "last_order_dt")
    segments = matching_labels(
        {
            "never_ordered": "last_order_dt IS NULL",
            "never_finished": ~has_finished_order,
            "silent_7d": has_finished_order & (inactive_days >= 7),
            "silent_14d": has_finished_order & (inactive_days >= 14),
        }
    )
    registered = users.filter(col("register_dt") <= run_day).join(
        history, "user_id", "left"
    )
    return registered.select(
        "user_id", explode(segments).alias("segment"), "last_order_dt"
    )


def dormancy_segments(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Build win-back segments of users who never finished a ride or have become inactive."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    orders = rollups.get_cumulative_rollup(
        warehouse,
        "summary/last_orders",
        run_day,
        partial(layers.ride_orders, warehouse),
        last_orders,
        layers.ORDERS.arrivals(warehouse),
    )
    return build_win_back_segments(layers.users(warehouse), orders, run_day)
