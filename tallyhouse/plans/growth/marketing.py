"""Referral and install attribution, and user labels for campaign targeting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, date_sub, datediff, explode, lit

from tallyhouse.functions.clock import DAY, epoch_day, local_day
from tallyhouse.functions.columns import (
    distinct_count,
    matching_labels,
    named,
    fill_unknown,
)
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.functions.text import parse_id
from tallyhouse.operators.joins import enrich
from tallyhouse.operators.nested import flatten_events, parse_json
from tallyhouse.plans import layers, rollups
from tallyhouse.plans.growth.logins import login_days
from tallyhouse.plans.settings import RUN_DAY
from tallyhouse.plans.views import IndexedLog
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.feeds import Feed
from tallyhouse.sources.filesystem import materialise
from tallyhouse.sources.formats import QUOTED_CSV_OPTIONS
from tallyhouse.sources.serving import upsert

# Maps the campaign service's label IDs to flag columns.
LABELS = {1: "is_new", 2: "is_browsing", 3: "is_regular", 4: "is_cancelling"}
LABEL_KEY_PREFIX = "user_tag_"
LABEL_WINDOW_DAYS = 8
NEW_USER_DAYS = 7

INSTALL_REPORT_SCHEMA = "logged_at timestamp_ntz, device_id string, media_source string"

REFERRAL_KEY = ["code", "dt"]
BIND_COLUMNS = ["bound_users", "devices"]
ORDER_COLUMNS = ["orders", "first_orders"]


def compute_label_flags(
    users: DataFrame, logins: DataFrame, orders: DataFrame, run_day: date
) -> DataFrame:
    """Compute each user's label flags from their registration date, recent logins and orders."""
    order_counts = orders.groupBy("user_id").agg(
        *named(paid="count_if(is_paid)", cancelled="count_if(is_cancelled)")
    )
    login_counts = logins.groupBy("user_id").agg(*named(login_days="count(*)"))
    flags = named(
        is_new=datediff(lit(run_day), "register_dt") < NEW_USER_DAYS,
        is_browsing="login_days > 1 AND paid = 0",
        is_regular="login_days > 1 AND paid > 1",
        is_cancelling="cancelled > paid",
    )
    return (
        users.join(order_counts, "user_id", "left")
        .join(login_counts, "user_id", "left")
        .fillna(0, ["paid", "cancelled", "login_days"])
        .select("user_id", "mobile", *flags)
    )


def build_label_entries(flags: DataFrame, ttl_secs: int = DAY) -> DataFrame:
    """Build cache entries with a TTL for users who have a mobile number and at least one label."""
    labelled = flags.withColumn("labels", matching_labels(LABELS))
    return labelled.filter("mobile IS NOT NULL AND size(labels) > 0").select(
        "user_id",
        *named(
            cache_key=concat(lit(LABEL_KEY_PREFIX), "mobile"),
            labels="to_json(labels)",
            ttl_secs=lit(ttl_secs),
        ),
    )


def user_label_export(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Export user labels based on recent logins and orders for the campaign service's cache."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    lookback = DayRange.ending(run_day, LABEL_WINDOW_DAYS)
    logins = login_days(warehouse, lookback)
    orders = layers.ride_orders(warehouse, lookback)
    flags = compute_label_flags(layers.users(warehouse), logins, orders, run_day)
    stored_flags = warehouse.publish_as_of("summary/user_labels", flags, run_day)
    return warehouse.publish_whole(
        "serving/user_labels", build_label_entries(stored_flags)
    )


def referral_binds(uploads: DataFrame) -> DataFrame:
    """Extract the user, promoter ``code``, date and device from referral bind events."""
    events = flatten_events(uploads, ["bind_referral"]).filter("user_id <> ''")
    payloads = events.select(
        local_day("received_at").alias("dt"), "user_id", "event_value"
    )
    binds = parse_json(payloads, "event_value", "code string, device_id string")
    return binds.filter("code IS NOT NULL").drop("event_value")


BINDS = IndexedLog("clean/referral_binds", "app_uploads", referral_binds, "year(dt)")


def summarise_referral_binds(binds: DataFrame) -> DataFrame:
    """Count distinct users and devices per referral code and day."""
    return binds.groupBy(*REFERRAL_KEY).agg(
        *named(
            bound_users=distinct_count("user_id"),
            devices=distinct_count("device_id", "device_id <> ''"),
        )
    )


def trip_days(orders: DataFrame) -> DataFrame:
    """Return the passenger ID and arrival date of each finished order."""
    return orders.filter("is_finished").select(
        "user_id", epoch_day("arrive_time").alias("dt")
    )


def first_trip_days(trips: DataFrame) -> DataFrame:
    """Return each passenger's earliest date in ``trips``."""
    return trips.groupBy("user_id").agg(F.min("dt").alias("dt"))


def summarise_referral_orders(
    binds: DataFrame, trips: DataFrame, first_trip_dates: DataFrame
) -> DataFrame:
    """Count trips and first trips per referral code and arrival date.

    A user's trips are attributed to every code they have ever entered.
    """
    first_day_flags = first_trip_dates.withColumn("is_first_day", lit(True))
    daily_counts = (
        trips.groupBy("user_id", "dt")
        .count()
        .join(first_day_flags, ["user_id", "dt"], "left")
    )
    user_codes = binds.select(parse_id("user_id").alias("user_id"), "code").distinct()
    attributed = enrich(user_codes, daily_counts, ["user_id"], "inner")
    return attributed.groupBy(*REFERRAL_KEY).agg(
        *named(orders="sum(count)", first_orders="count_if(is_first_day)")
    )


def referral_attribution_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Upsert referral metrics into the table used for promoter payouts.

    The bind summary and the order summary each update only their own two columns.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    table = warehouse.table("serving/referrals")
    binds = materialise(BINDS.read(warehouse))
    trips = trip_days(layers.load_active_orders(warehouse, days, "arrive_time"))
    trip_history = rollups.read_with_history(
        warehouse,
        "summary/first_arrivals",
        days.and_after(),
        lambda created_days: trip_days(layers.ride_orders(warehouse, created_days)),
        first_trip_days,
        layers.ORDERS.arrivals(warehouse),
    )
    defaults = dict.fromkeys([*BIND_COLUMNS, *ORDER_COLUMNS], "bigint(0)")
    for updates in (
        summarise_referral_binds(binds),
        summarise_referral_orders(binds, trips, first_trip_days(trip_history)),
    ):
        stored = upsert(
            table, updates.filter(days.has_date()), REFERRAL_KEY, defaults, days
        )
    return stored.select(*REFERRAL_KEY, *BIND_COLUMNS, *ORDER_COLUMNS)


def compute_install_attribution(installs: DataFrame, logins: DataFrame) -> DataFrame:
    """Count distinct device installs and conversions per day and media source.

    An install converts if the device logs in on the same day or the next.
    """
    device_installs = installs.select(
        "device_id",
        *named(dt=local_day("logged_at"), media_source=fill_unknown("media_source")),
    )
    install_day = explode(array("dt", date_sub("dt", 1))).alias("dt")
    converted = (
        logins.select("device_id", install_day)
        .distinct()
        .withColumn("logged_in", lit(1))
    )
    return (
        device_installs.distinct()
        .join(converted, ["device_id", "dt"], "left")
        .groupBy("dt", "media_source")
        .agg(*named(installs="count(*)", registered="count(logged_in)"))
    )


def import_install_report(
    warehouse: Warehouse, report_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Ingest an ad network's CSV install reports and publish install attribution metrics.

    Multiline CSV files are not splittable, so each must be read by a single task. Each file is
    therefore parsed once, on delivery, and stored partitioned by day.
    """
    reports = Feed(
        warehouse.spark, report_dir, INSTALL_REPORT_SCHEMA, "csv", QUOTED_CSV_OPTIONS
    )
    install_log = IndexedLog(
        "raw/installs",
        reports,
        lambda df: df.withColumn("dt", local_day("logged_at")),
        layers.BY_DAY,
    )
    install_log.refresh(warehouse)
    installs = install_log.read_days(warehouse, days)
    logins = layers.load_event_senders(warehouse, "login", days.widen(after=1))
    return warehouse.publish(
        "report/install_sources", compute_install_attribution(installs, logins), days
    )
