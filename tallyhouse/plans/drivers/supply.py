"""Driver supply reports: utilisation by city, team scorecards, workload and minibus routes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, regexp_extract, when

from tallyhouse.functions.clock import HOUR, epoch_day, milestone_secs
from tallyhouse.functions.columns import money_total, named, fill_unknown, ratio
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.operators.cubes import (
    ALL,
    ALL_IDS,
    build_additive_cube,
    build_distinct_cube,
)
from tallyhouse.operators.joins import enrich
from tallyhouse.plans import layers
from tallyhouse.plans.drivers.work import DRIVER_DAY_KEYS
from tallyhouse.plans.warehouse import Warehouse

SUPPLY_MEASURES = {
    "online_drivers": "count_if(good_slots > 0)",
    "accepting_drivers": "count_if(orders > 0)",
    "finishing_drivers": "count_if(trips > 0)",
    "finished_orders": "sum(trips)",
    "online_secs": "sum(if(trips > 0, busy_secs + free_secs, 0))",
    "billed_secs": "sum(if(trips > 0, billed_secs, 0))",
}


def with_workload(driver_days: DataFrame, orders: DataFrame) -> DataFrame:
    """Add each driver-day's ``orders``, finished ``trips``, ``busy_secs`` and ``billed_secs``."""
    busy_secs = milestone_secs("take_time", "arrive_time") + milestone_secs(
        "take_time", "cancel_time"
    )
    measures = {
        "orders": "count(*)",
        "trips": "count_if(is_finished)",
        "busy_secs": F.sum(busy_secs),
        "billed_secs": F.sum(milestone_secs("pickup_time", "arrive_time")),
    }
    order_totals = orders.groupBy(*DRIVER_DAY_KEYS).agg(*named(**measures))
    return driver_days.join(order_totals, DRIVER_DAY_KEYS, "left").fillna(
        0, list(measures)
    )


def _load_workloads(warehouse: Warehouse, days: DayRange) -> DataFrame:
    return with_workload(
        layers.driver_days(warehouse, days), layers.ride_orders(warehouse, days)
    )


def supply_utilisation(workloads: DataFrame) -> DataFrame:
    """Compute the driver funnel and the utilisation of drivers who finished at least one trip."""
    dimensions = {"city_id": ALL_IDS, "serv_type": ALL_IDS}
    ratio_cols = {
        "billed_share": ratio("billed_secs", "online_secs"),
        "orders_per_driver": ratio("finished_orders", "finishing_drivers"),
    }
    supply = build_additive_cube(workloads, ["dt"], dimensions, SUPPLY_MEASURES)
    return supply.withColumns(ratio_cols).drop("billed_secs")


def supply_utilisation_cube(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Publish online, accepting and finishing driver counts and the billed share of online time."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    supply = supply_utilisation(_load_workloads(warehouse, days))
    return warehouse.publish("report/supply_utilisation", supply, days)


def parent_team(team_col: str) -> Column:
    """Strip the sub-team number from a team name: ``Crew 12`` and ``Crew-3`` become ``Crew``."""
    prefix = regexp_extract(team_col, r"(?s)\A(.*?).[0-9]", 1)
    return when(prefix != "", prefix).otherwise(col(team_col))


def summarise_team_activity(workloads: DataFrame) -> DataFrame:
    """Count registered members by activity level, per day, city and team."""
    members = workloads.filter("team_name IS NOT NULL AND register_time > 0")
    return members.groupBy("dt", "city_id", parent_team("team_name").alias("team")).agg(
        *named(
            members="count(*)",
            new_members=count_if(epoch_day("register_time") == col("dt")),
            active_members="count_if(trips > 0)",
            five_trip_members="count_if(trips >= 5)",
            silent_share=ratio("count_if(trips = 0)", "count(*)"),
            trips_per_active=ratio("sum(trips)", "count_if(trips > 0)"),
        )
    )


def driver_team_scorecard(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Publish a scorecard of new, active and inactive members for each driver team."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return warehouse.publish(
        "report/driver_teams",
        summarise_team_activity(_load_workloads(warehouse, days)),
        days,
    )


def driver_workload_distribution(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Count registered drivers by day, city and number of finished trips."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    registered_drivers = _load_workloads(warehouse, days).filter("register_time > 0")
    return registered_drivers.groupBy(
        "dt", "city_id", *named(finished_orders="trips")
    ).agg(*named(drivers="count(*)", mean_online_hours=avg("online_secs") / HOUR))


def summarise_routes(driver_days: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate orders per day, route and stop, with the route's driver counts by status.

    Orders are attributed to the route their driver was assigned to that day. A route with no
    orders still gets a total row.
    """
    route_drivers = driver_days.filter("line_id IS NOT NULL")
    driver_measures = {
        "drivers": "count(*)",
        "on_road": "count_if(serv_mode = 1 AND serv_status = 1)",
        "idle": "count_if(serv_mode = 1 AND serv_status IN (0, 2))",
        "off_duty": "count_if(serv_mode = 0)",
    }
    order_measures = {
        "orders": "count(*)",
        "finished": "count_if(is_finished)",
        "gmv": money_total("price", "is_finished"),
    }
    route_keys = ["dt", "line_id"]
    rides = enrich(
        orders,
        route_drivers.select(*DRIVER_DAY_KEYS, "line_id"),
        DRIVER_DAY_KEYS,
        "inner",
    )
    with_station = rides.withColumn("station", fill_unknown("lower(trim(start_name))"))
    stop_totals = build_distinct_cube(
        with_station,
        route_keys,
        {"station": ALL},
        "user_id",
        {"riders": "true"},
        order_measures,
    )
    return (
        route_drivers.groupBy(*route_keys)
        .agg(*named(**driver_measures))
        .join(stop_totals, route_keys, "left")
        .select(*route_keys, "station", *order_measures, "riders", *driver_measures)
        .fillna({"station": ALL, "riders": 0, **dict.fromkeys(order_measures, 0)})
    )


def bus_route_summary(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Publish a daily summary of each minibus route: drivers by status and riders per stop."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    routes = summarise_routes(
        layers.driver_days(warehouse, days), layers.ride_orders(warehouse, days)
    )
    return warehouse.publish("report/bus_routes", routes, days)
