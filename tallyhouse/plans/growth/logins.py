"""Login metrics and incremental snapshots of user and device activity."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tallyhouse.functions.clock import parse_client_epoch, local_day
from tallyhouse.functions.columns import decode, named
from tallyhouse.functions.days import DayRange
from tallyhouse.functions.text import parse_id
from tallyhouse.operators.activity import active_spans, count_active_spans_per_day
from tallyhouse.operators.cubes import ALL, build_cube
from tallyhouse.operators.joins import enrich, union_by_name
from tallyhouse.operators.merging import merge_aggregates, latest_value
from tallyhouse.operators.nested import flatten_events
from tallyhouse.plans import layers
from tallyhouse.plans.settings import (
    ACTIVITY_WINDOWS,
    REPORTING_DAYS,
    get_catchup_run_day,
)
from tallyhouse.plans.warehouse import Warehouse


def login_days(warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Return the distinct login dates for each numeric ``user_id``."""
    logins = layers.load_event_senders(warehouse, "login", days)
    return logins.select(parse_id("user_id").alias("user_id"), "dt").distinct().dropna()


def login_metrics(logins: DataFrame, users: DataFrame, days: DayRange) -> DataFrame:
    """Count rolling distinct login users and registered users, one row per day, role and metric."""
    metric_by_window = {n: f"login_users_{n}d" for n in ACTIVITY_WINDOWS}
    registered_metric = "registered_users"
    logins_with_role = logins.join(users.select("user_id", "user_role"), "user_id")
    spans = union_by_name(
        active_spans(logins_with_role, "user_id", ACTIVITY_WINDOWS).withColumn(
            "metric", decode("window_days", metric_by_window)
        ),
        users.select(
            "user_role", *named(metric=lit(registered_metric), since="register_dt")
        ),
    )
    metric_col = explode(lit([*metric_by_window.values(), registered_metric]))
    series = users.select("user_role").distinct().withColumn("metric", metric_col)
    per_role = count_active_spans_per_day(spans, series, days, "users")
    cube = build_cube(
        per_role, ["dt", "metric"], {"user_role": ALL}, {"metric_value": "sum(users)"}
    )
    return cube.select("dt", "user_role", "metric", "metric_value")


def login_metric_rows(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = REPORTING_DAYS,
) -> DataFrame:
    """Report daily, weekly and monthly login users per role, one row per metric."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    input_days = days.widen(before=max(ACTIVITY_WINDOWS) - 1)
    logins = warehouse.publish_as_of(
        "summary/login_days", login_days(warehouse, input_days), days.last
    )
    metrics = login_metrics(logins, layers.users(warehouse), days)
    return warehouse.publish("report/login_metrics", metrics, days)


def roll_up_uploads(
    warehouse: Warehouse,
    table_name: str,
    run_day: date | None,
    summarise: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Incrementally update a snapshot of aggregated app uploads through ``run_day``.

    If ``run_day`` is None, the latest upload date is used.
    """
    upload_dates = warehouse.source("app_uploads").select(
        local_day("received_at").alias("dt")
    )
    return warehouse.snapshots(table_name).roll_to(
        run_day or get_catchup_run_day(upload_dates),
        lambda days: summarise(layers.uploads(warehouse, days)),
        merge,
        layers.get_upload_arrivals(warehouse),
    )


def visit_summary(uploads: DataFrame) -> DataFrame:
    """Return each user's last login time and latest non-empty device ID and app version."""
    visits = flatten_events(uploads, ["login"]).withColumn(
        "second", parse_client_epoch("event_time")
    )
    return (
        visits.filter("user_id <> '' AND second IS NOT NULL")
        .groupBy("user_id")
        .agg(
            *named(
                last_visit="max(second)",
                device=latest_value("device_id", at="second", where="device_id <> ''"),
                version=latest_value(
                    "app_version", at="second", where="app_version <> ''"
                ),
            )
        )
    )


def merge_visits(previous: DataFrame, delta: DataFrame) -> DataFrame:
    """Keep each user's latest value per column, so late uploads cannot overwrite newer data."""
    aggregations = dict.fromkeys(["last_visit", "device", "version"], "max")
    return merge_aggregates(previous, delta, ["user_id"], aggregations)


def user_last_visit_snapshot(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_day: date | None = None,
) -> DataFrame:
    """Incrementally update each user's last visit, device and app version from new logins.

    If ``run_day`` is None, the snapshot is updated through the latest upload date.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    snapshot = roll_up_uploads(
        warehouse, "summary/last_visits", run_day, visit_summary, merge_visits
    )
    value_cols = named(device_id="device.value", app_version="version.value")
    return snapshot.select("user_id", "last_visit", *value_cols)


def device_sightings(uploads: DataFrame) -> DataFrame:
    """Return each device's first-seen and last-seen times and its latest logged-in user."""
    devices = uploads.select("received_at", "common.*").filter("device_id <> ''")
    return devices.groupBy("device_id").agg(
        *named(
            first_seen="min(received_at)",
            last_seen="max(received_at)",
            user=latest_value("user_id", at="received_at", where="user_id <> ''"),
        )
    )


def merge_devices(previous: DataFrame, delta: DataFrame) -> DataFrame:
    """Merge two device activity summaries into one row per device."""
    aggregations = {"first_seen": "min", "last_seen": "max", "user": "max"}
    return merge_aggregates(previous, delta, ["device_id"], aggregations)


def device_last_seen_snapshot(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_day: date | None = None,
) -> DataFrame:
    """Incrementally update the device snapshot used to distinguish new and returning devices."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    snapshot = roll_up_uploads(
        warehouse, "summary/devices", run_day, device_sightings, merge_devices
    )
    return snapshot.withColumn("last_user_id", snapshot["user.value"]).drop("user")


def pair_sightings(uploads: DataFrame) -> DataFrame:
    """Return the time of the latest non-empty upload for each user-device pair."""
    non_empty = uploads.filter("array_size(event_list) > 0").select(
        "received_at", "common.*"
    )
    pairs = non_empty.filter("user_id <> '' AND device_id <> ''").groupBy(
        "user_id", "device_id"
    )
    return pairs.agg(*named(last_seen="max(received_at)"))


def merge_pairs(previous: DataFrame, delta: DataFrame) -> DataFrame:
    """Merge two user-device summaries, keeping the latest ``last_seen`` for each pair."""
    return merge_aggregates(
        previous, delta, ["user_id", "device_id"], {"last_seen": "max"}
    )


def user_device_register(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_day: date | None = None,
) -> DataFrame:
    """Track all historical user-device pairs to help detect shared devices and device farms."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    pairs = roll_up_uploads(
        warehouse, "summary/user_devices", run_day, pair_sightings, merge_pairs
    )
    per_device = pairs.groupBy("device_id").agg(*named(device_users="count(*)"))
    per_user = pairs.groupBy("user_id").agg(*named(user_devices="count(*)"))
    return enrich(enrich(pairs, per_device, ["device_id"]), per_user, ["user_id"])
