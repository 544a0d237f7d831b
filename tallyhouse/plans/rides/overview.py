"""Daily management overview: demand, passenger, supply, revenue and weather metrics in one table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.clock import HOUR, milestone_secs
from tallyhouse.functions.columns import decode, money_total, named, ratio, total
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.operators.cubes import (
    ALL,
    ALL_IDS,
    build_additive_cube,
    build_cube,
    build_distinct_cube,
)
from tallyhouse.operators.joins import union_by_name, combine_summaries
from tallyhouse.operators.series import relative_change_since, weekday_baseline
from tallyhouse.plans import layers
from tallyhouse.plans.drivers.money import ADJUSTMENT_CLASSES
from tallyhouse.plans.drivers.supply import SUPPLY_MEASURES, with_workload
from tallyhouse.plans.drivers.work import DRIVER_DAY_KEYS
from tallyhouse.plans.growth.logins import login_days
from tallyhouse.plans.rides.facts import with_validity
from tallyhouse.plans.rides.passengers import (
    NEW_USER_MEASURES,
    PASSENGER_COUNTS,
    load_orders_with_first_finishes,
    summarise_passenger_days,
)
from tallyhouse.plans.rides.reports import (
    BASELINE_WEEKS,
    with_reach_from_logs,
    with_revenue,
)
from tallyhouse.plans.rides.weather import (
    count_city_readings,
    get_prevailing_weather,
    count_wet_orders,
)
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.filesystem import parallel_map, materialise, staged

MARKET_DAY_KEYS = ["dt", "city_id", "serv_type"]
TOTALS = {"country_code": ALL, "city_id": ALL_IDS, "serv_type": ALL_IDS}
GEO_GROUPING_SETS = [["country_code", "city_id"], ["country_code"], []]
GROUPING_SETS = [
    *GEO_GROUPING_SETS,
    *([*geo_cols, "serv_type"] for geo_cols in GEO_GROUPING_SETS),
]


def summarise_demand(orders: DataFrame) -> DataFrame:
    """Aggregate order metrics per market and day. ``orders`` must have validity and reach flags."""
    return (
        with_revenue(orders)
        .groupBy(*MARKET_DAY_KEYS)
        .agg(
            *named(
                orders="count(*)",
                valid_orders="sum(is_valid)",
                broadcast_orders="count_if(is_broadcast)",
                shown_orders="count_if(is_shown)",
                accepted_orders="count_if(is_accepted)",
                finished_orders="count_if(is_finished)",
                paid_orders="count_if(is_paid)",
                cancelled_orders="count_if(is_cancelled)",
                badly_rated_orders="count_if(is_finished AND score <= 3)",
                take_secs=total(
                    milestone_secs("create_time", "take_time"), "is_finished"
                ),
                pickup_secs=total(
                    milestone_secs("take_time", "pickup_time"), "is_finished"
                ),
                trip_metres=total("distance", "is_finished"),
                fares=money_total("price", "is_finished"),
                gmv=money_total("gmv"),
                passenger_subsidy=money_total("subsidy"),
                commission=money_total("commission"),
            )
        )
    )


def summarise_supply(workloads: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Aggregate driver counts, time and subsidies by day and the driver's registered market.

    Subsidies for drivers missing from that day's snapshot are assigned to the unknown city.
    """
    is_subsidy = decode("amount_reason", ADJUSTMENT_CLASSES) == "subsidy"
    subsidy_adjustments = adjustments.filter(is_subsidy & col("driver_id").isNotNull())
    subsidies = subsidy_adjustments.groupBy(*DRIVER_DAY_KEYS).agg(
        *named(subsidy="sum(amount)")
    )
    measures = named(
        registered_drivers="count_if(register_time > 0)",
        **SUPPLY_MEASURES,
        driver_subsidy=money_total("subsidy"),
    )
    return (
        workloads.join(subsidies, DRIVER_DAY_KEYS, "full")
        .fillna({"city_id": layers.UNKNOWN_CITY_ID, "serv_type": 0})
        .groupBy(*MARKET_DAY_KEYS)
        .agg(*measures)
        .withColumnRenamed("finished_orders", "driver_trips")
    )


def count_registrations_and_logins(
    users: DataFrame, logins: DataFrame, cities: DataFrame
) -> DataFrame:
    """Count new and logged-in users by day and home city. Neither metric has a service type."""
    users_with_city = users.fillna({"city_id": layers.UNKNOWN_CITY_ID})
    user_days = union_by_name(
        users_with_city.select("city_id", *named(dt="register_dt", is_login="false")),
        logins.join(users_with_city, "user_id").select(
            "city_id", "dt", *named(is_login="true")
        ),
    )
    counts = {
        "new_users": "count_if(NOT is_login)",
        "login_users": "count_if(is_login)",
    }
    enriched = layers.with_country(user_days, cities).withColumn(
        "serv_type", lit(ALL_IDS)
    )
    return build_additive_cube(enriched, ["dt"], TOTALS, counts, GEO_GROUPING_SETS)


def build_overview(
    market_summary: DataFrame,
    passengers: DataFrame,
    users: DataFrame,
    weather: DataFrame,
    cities: DataFrame,
) -> DataFrame:
    """Roll up the summaries to each grouping set, combine them, then derive rates and trends."""
    sum_exprs = {
        name: F.sum(name).cast(data_type)
        for name, data_type in market_summary.dtypes
        if name not in MARKET_DAY_KEYS
    }
    market_days, passenger_days, weather_days = (
        layers.with_country(df, cities).drop("utc_offset")
        for df in (market_summary, passengers, weather)
    )
    combined = combine_summaries(
        ["dt", *TOTALS],
        build_cube(market_days, ["dt"], TOTALS, sum_exprs, GROUPING_SETS),
        build_distinct_cube(
            passenger_days,
            ["dt"],
            TOTALS,
            "user_id",
            PASSENGER_COUNTS,
            NEW_USER_MEASURES,
            GROUPING_SETS,
        ),
        users,
        weather_days.withColumn("serv_type", lit(ALL_IDS)),
    )
    derived_columns = {
        "weather": F.max("weather").over(Window.partitionBy("dt", "city_id")),
        "finish_rate": ratio("finished_orders", "orders"),
        "valid_finish_rate": ratio("finished_orders", "valid_orders"),
        "wet_share": ratio("wet_orders", "orders"),
        "mean_take_secs": ratio("take_secs", "finished_orders"),
        "mean_pickup_secs": ratio("pickup_secs", "finished_orders"),
        "mean_trip_metres": ratio("trip_metres", "finished_orders"),
        "mean_fare": ratio("fares", "finished_orders"),
        "trips_per_driver": ratio("driver_trips", "finishing_drivers"),
        "hours_per_driver": ratio("online_secs", "finishing_drivers") / HOUR,
        "billed_share": ratio("billed_secs", "online_secs"),
        "usual_finished_orders": weekday_baseline(
            "finished_orders", list(TOTALS), BASELINE_WEEKS
        ),
        "finished_change_7d": relative_change_since(
            "finished_orders", list(TOTALS), days=7
        ),
    }
    return combined.withColumns(derived_columns).drop(
        "take_secs",
        "pickup_secs",
        "trip_metres",
        "driver_trips",
        "online_secs",
        "billed_secs",
    )


def global_operations_overview(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Build the wide daily overview by country, city and service, and export it for serving.

    Metric definitions are shared with the detailed reports. The requested days are first
    aggregated into three materialised summaries, which are then combined into the overview.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    cities = warehouse.source("cities")
    readings = count_city_readings(
        layers.messages(warehouse, "weather_reading", days), cities
    )
    adjustments = layers.messages(warehouse, "driver_adjustment", days, distinct=True)
    order_history = load_orders_with_first_finishes(
        warehouse, "summary/overview_first_finishes", days
    )
    non_string_cols = [
        name for name, data_type in order_history.dtypes if data_type != "string"
    ]
    user_dim = layers.users(warehouse).select("user_id", "city_id", "register_dt")
    with staged(order_history.select(*non_string_cols)) as history, staged(
        user_dim
    ) as users:
        orders = history.filter(days.has_date())
        markets = combine_summaries(
            MARKET_DAY_KEYS,
            summarise_demand(with_reach_from_logs(warehouse, with_validity(orders))),
            count_wet_orders(orders, readings, "serv_type").drop("orders"),
            summarise_supply(
                with_workload(layers.driver_days(warehouse, days), orders), adjustments
            ),
            *_load_baseline_days(warehouse, days),
        )
        passengers = summarise_passenger_days(history, users).filter(days.has_date())
        app_users = count_registrations_and_logins(
            users, login_days(warehouse, days), cities
        ).filter(days.has_date())
        summaries = parallel_map(materialise, [markets, passengers, app_users])
    report = build_overview(*summaries, get_prevailing_weather(readings), cities)
    published = warehouse.publish("report/operations_overview", report, days)
    warehouse.export("operations_overview", published, days)
    return published


def _load_baseline_days(warehouse: Warehouse, days: DayRange) -> list[DataFrame]:
    """Load daily finished order counts per market for the baseline weeks preceding ``days``."""
    if not days.first:
        return []
    baseline_days = DayRange.ending(days.first).widen(
        before=7 * BASELINE_WEEKS, after=-1
    )
    orders = layers.ride_orders(warehouse, baseline_days)
    return [
        orders.groupBy(*MARKET_DAY_KEYS).agg(
            *named(finished_orders="count_if(is_finished)")
        )
    ]
