"""Driver onboarding, reward rules and fleet vehicle reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, inline

from tallyhouse.functions.clock import HOUR, day_start_epoch, epoch_day
from tallyhouse.functions.columns import UNKNOWN, decode, named
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.functions.text import normalise_phone
from tallyhouse.operators.cubes import ALL_IDS, build_additive_cube
from tallyhouse.operators.joins import enrich, with_latest_before
from tallyhouse.operators.nested import from_json_strict
from tallyhouse.operators.ordering import last_per_key
from tallyhouse.plans import layers, rollups
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.serving import replace_changed_days

SIGN_UP_STAGES = ("signup", "documents", "training", "register")
COUNTRY_DIAL_PREFIX = "+999"
NO_PROMOTER = 0

# Vehicle status codes.
AT_DEPOT_STATUSES = range(1, 6)
WITH_DRIVER_STATUS = 6

DRIVER_TIERS_SCHEMA = """array<struct<
    driver_level int, s_proportion int, e_proportion int,
    type_rules array<struct<type int, type_proportion int>>>>
"""


def last_trips(orders: DataFrame) -> DataFrame:
    """Return the latest finished order for each driver."""
    trips = orders.filter("is_finished").select(
        "driver_id", "dt", "create_time", "is_finished"
    )
    return last_per_key(trips, ["driver_id"], ["create_time"])


def idle_vehicles(driver_days: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each vehicle's city and hours since its driver's last trip (or handover, if none)."""
    city = decode(
        "vehicle_status",
        {WITH_DRIVER_STATUS: col("city_id"), AT_DEPOT_STATUSES: col("depot_city_id")},
    )
    vehicles = driver_days.filter("vehicle_sn IS NOT NULL").select(
        "driver_id", "dt", "vehicle_sn", city.alias("city_id"), "claimed_time"
    )
    trips = orders.filter("is_finished").withColumnRenamed(
        "create_time", "last_trip_time"
    )
    idle_since = expr(
        "coalesce(last_trip_time, if(claimed_time > 0, claimed_time, NULL))"
    )
    return (
        with_latest_before(vehicles, trips, "driver_id", "last_trip_time")
        .withColumn("idle_hours", (day_start_epoch("dt") - idle_since) / HOUR)
        .drop("claimed_time")
    )


def idle_vehicle_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Publish each fleet vehicle's idle time as of the start of each day."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    order_history = rollups.read_with_history(
        warehouse,
        "summary/last_trips",
        days,
        lambda order_days: layers.ride_orders(warehouse, order_days),
        last_trips,
        layers.ORDERS.arrivals(warehouse),
    )
    idle_times = idle_vehicles(layers.driver_days(warehouse, days), order_history)
    return warehouse.publish("report/idle_vehicles", idle_times, days)


def count_onboarding_applicants(
    applicants: DataFrame, staff_snapshots: DataFrame
) -> DataFrame:
    """Count applicants per sign-up stage, day, channel and promoter.

    Applicants identify their promoter by phone number, which is joined to the latest staff snapshot.
    """
    current_staff = staff_snapshots.join(
        staff_snapshots.agg(F.max("dt").alias("dt")), "dt"
    )
    promoters = current_staff.groupBy("mobile").agg(
        F.min("staff_id").alias("promoter_id")
    )
    signups = applicants.select(
        "signup_channel",
        normalise_phone("promoter_phone", COUNTRY_DIAL_PREFIX).alias("mobile"),
        *named(**{stage: f"{stage}_time" for stage in SIGN_UP_STAGES}),
    )
    stage_events = (
        enrich(signups, promoters, ["mobile"])
        .fillna({"signup_channel": UNKNOWN, "promoter_id": NO_PROMOTER})
        .unpivot(
            ["signup_channel", "promoter_id"],
            list(SIGN_UP_STAGES),
            "stage",
            "reached_at",
        )
        .filter("reached_at > 0")
        .withColumn("dt", epoch_day("reached_at"))
    )
    group_keys = ["dt", "stage", "signup_channel"]
    return build_additive_cube(
        stage_events, group_keys, {"promoter_id": ALL_IDS}, {"applicants": "count(*)"}
    )


def driver_onboarding_funnel(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish applicant counts per sign-up stage, attributed to channels and promoters.

    Only days whose counts have changed are overwritten, and stale keys are deleted.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    applicants = layers.load_current_drivers(warehouse)
    counts = count_onboarding_applicants(
        applicants, warehouse.source("staff_snapshots")
    )
    table = warehouse.table("serving/driver_onboarding")
    replace_changed_days(table, counts)
    return table.read(counts.schema)


def explode_reward_rules(cities: DataFrame) -> DataFrame:
    """Return one row per city, service type and reward tier. Malformed JSON yields no rows."""
    return (
        cities.withColumn(
            "tiers", from_json_strict("driver_rules", DRIVER_TIERS_SCHEMA)
        )
        .withColumn("serv_type", explode(from_json_strict("serv_types", "array<int>")))
        .select("city_id", "serv_type", inline("tiers"))
        .withColumn("rule_type", expr("get(type_rules, 0).type"))
        .withColumn("type_proportion", expr("get(type_rules, 0).type_proportion"))
        .drop("type_rules")
    )


def driver_rule_expansion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten each city's JSON reward settings into rows that reports can join to."""
    return explode_reward_rules(Warehouse(spark, source_dir).source("cities"))
