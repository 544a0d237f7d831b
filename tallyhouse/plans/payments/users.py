"""Wallet user profiles, registration counts and active user counts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, datediff, explode, last_day, lit

from tallyhouse.functions.clock import MAX_DAYS_IN_MONTH, local_day, period_start
from tallyhouse.functions.columns import named, fill_unknown, ratio
from tallyhouse.functions.days import DayRange
from tallyhouse.operators.activity import (
    daily_sketches,
    rolling_distinct_estimates,
    window_totals,
)
from tallyhouse.operators.bitmaps import build_id_bitmaps, window_distinct_counts
from tallyhouse.operators.cubes import ALL, ALL_IDS, build_additive_cube, build_cube
from tallyhouse.plans import layers, rollups
from tallyhouse.plans.payments.legs import user_legs
from tallyhouse.plans.settings import (
    ACTIVITY_WINDOWS,
    RUN_DAY,
    UP_TO_RUN_DAY,
    get_catchup_run_day,
)
from tallyhouse.plans.warehouse import Warehouse

UNVERIFIED = -1

_FIRST_LAST_DATE_MEASURES = {"first_dt": "min(first_dt)", "last_dt": "max(last_dt)"}


def derive_leg_usage(legs: DataFrame) -> DataFrame:
    """Derive the usage measures that each payment leg contributes to its user's profile."""
    success_measures = named(
        payments="bigint(is_success)", amount="if(is_success, amount, 0)"
    )
    return legs.select(
        "user_id", "dt", *named(first_dt="dt", last_dt="dt"), *success_measures
    )


def summed_usage(usage: DataFrame) -> DataFrame:
    """Aggregate usage by user and date."""
    sums = named(payments="sum(payments)", amount="sum(amount)")
    return usage.groupBy("user_id", "dt").agg(
        *named(**_FIRST_LAST_DATE_MEASURES), *sums
    )


def build_user_profiles(users: DataFrame, usage: DataFrame, run_day: date) -> DataFrame:
    """Build a profile for each non-merchant user as of ``run_day``.

    Profiles hold activation and recency metrics, and successful payment totals for five windows.
    """
    windows = {
        "day": DayRange.ending(run_day),
        "week": DayRange.to_date(run_day, "week"),
        "month": DayRange.to_date(run_day, "month"),
        "7d": DayRange.ending(run_day, 7),
        "30d": DayRange.ending(run_day, 30),
    }
    totals = window_totals(windows, "amount", "payments")
    usage = usage.groupBy("user_id").agg(*named(**_FIRST_LAST_DATE_MEASURES, **totals))
    lifecycle_metrics = named(
        days_to_first="datediff(first_dt, register_dt)",
        days_first_to_last="datediff(last_dt, first_dt)",
        days_since_last=datediff(lit(run_day), "last_dt"),
    )
    profiles = users.filter("user_role <> 'merchant'").join(usage, "user_id", "left")
    return profiles.select("user_id", "user_role", *lifecycle_metrics, *totals).fillna(
        0, list(totals)
    )


def wallet_user_portrait(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Build the payment profile of every customer and agent."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    usage = rollups.get_cumulative_rollup(
        warehouse,
        "summary/wallet_usage",
        run_day,
        lambda days: derive_leg_usage(user_legs(layers.transactions(warehouse, days))),
        summed_usage,
        layers.PAYMENTS.arrivals(warehouse),
        rollups.bucket_by_recent_days(MAX_DAYS_IN_MONTH),
    )
    profiles = build_user_profiles(layers.users(warehouse), usage, run_day)
    return warehouse.publish_as_of("summary/wallet_portraits", profiles, run_day)


def build_active_user_cube(
    transactions: DataFrame, users: DataFrame, run_day: date
) -> DataFrame:
    """Build a cube of distinct users on either side of a payment in each activity window.

    Scenario is the only dimension that varies within a user. Once it is rolled up per user, the
    counts are additive across roles and states.
    """
    legs = user_legs(transactions, affiliate_counts="true")
    recency = {"age": datediff(lit(run_day), F.max("dt"))}
    cleaned_legs = legs.withColumn("scenario", fill_unknown("scenario", blank=True))
    last_active = build_cube(cleaned_legs, ["user_id"], {"scenario": ALL}, recency)
    user_dimensions = {
        name: fill_unknown(name, blank=True) for name in ("user_role", "state_name")
    }
    return build_additive_cube(
        last_active.join(users.select("user_id", *named(**user_dimensions)), "user_id"),
        ["scenario"],
        dict.fromkeys(user_dimensions, ALL),
        {f"active_{n}d": f"count_if(age < {n})" for n in ACTIVITY_WINDOWS},
    )


def active_wallet_user_cube(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Count daily, weekly and monthly active wallet users by scenario, role and state."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    transactions = layers.transactions(
        warehouse, DayRange.ending(run_day, max(ACTIVITY_WINDOWS))
    )
    active_users = build_active_user_cube(
        transactions, layers.users(warehouse), run_day
    )
    return warehouse.publish_as_of("report/active_wallet_users", active_users, run_day)


def estimate_active_users(records: DataFrame) -> DataFrame:
    """Estimate distinct originators per day, record type and trailing window using HLL sketches."""
    activity = records.filter("originator_id IS NOT NULL").withColumn(
        "dt", local_day("create_time")
    )
    per_type = daily_sketches(activity, ["record_type"], "originator_id")
    sketches = build_cube(
        per_type, ["dt"], {"record_type": ALL}, {"sketch": "hll_union_agg(sketch)"}
    )
    return rolling_distinct_estimates(
        sketches, ["record_type"], ACTIVITY_WINDOWS, "active_users"
    )


def active_users_approximate(
    spark: SparkSession, source_dir: str, days: DayRange = UP_TO_RUN_DAY
) -> DataFrame:
    """Estimate rolling active users per day, with about 1% error, without shuffling user IDs."""
    input_days = days.widen(before=max(ACTIVITY_WINDOWS) - 1)
    records = Warehouse(spark, source_dir).source("wallet_records")
    estimates = estimate_active_users(
        records.filter(input_days.has_timestamp("create_time"))
    )
    return estimates.filter(days.has_date())


def payer_bitmaps(transactions: DataFrame) -> DataFrame:
    """Build daily bitmaps of originator IDs, per record type and across all types."""
    type_and_total = explode(array("record_type", lit(ALL)))
    with_total = transactions.withColumn("record_type", type_and_total)
    return build_id_bitmaps(with_total, ["dt", "record_type"], "originator_id")


def active_users_exact(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = UP_TO_RUN_DAY,
) -> DataFrame:
    """Compute exact daily, 7-day, 30-day, week-to-date and month-to-date distinct payer counts.

    Each day's payers are stored once, as bitmaps. All counts are computed by merging them, so a
    nightly run reads payments only for the days that have changed.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    daily_summary = rollups.refresh_daily_summary(
        warehouse,
        "summary/payer_bitmaps",
        lambda creation_days: payer_bitmaps(
            layers.transactions(warehouse, creation_days)
        ),
        layers.PAYMENTS.arrivals(warehouse),
    )
    window_ends = {
        "day": col("dt"),
        "7d": date_add("dt", 6),
        "30d": date_add("dt", 29),
        "week": date_add(period_start("dt", "week"), 6),
        "month": last_day("dt"),
    }
    bitmaps = daily_summary.read(days.widen(before=MAX_DAYS_IN_MONTH - 1))
    counts = window_distinct_counts(
        bitmaps, ["record_type"], window_ends, days, "active_users"
    )
    return warehouse.publish("report/active_users", counts, days)


def first_successes(legs: DataFrame) -> DataFrame:
    """Return the ``dt`` of each user's first successful payment leg."""
    return (
        legs.filter("is_success")
        .groupBy("user_id", "is_success")
        .agg(*named(dt="min(dt)"))
    )


def build_registration_cube(
    users: DataFrame, legs: DataFrame, run_day: date
) -> DataFrame:
    """Build a cube of registered and paying user counts by role, KYC level and state."""
    first_payments = first_successes(legs).select("user_id", *named(first_dt="dt"))
    registered_users = (
        users.filter(col("register_dt") <= run_day)
        .join(first_payments, "user_id", "left")
        .fillna({"kyc_level": UNVERIFIED})
        .withColumn("state_name", fill_unknown("state_name", blank=True))
        .withColumn("dt", lit(run_day))
    )
    counts = {
        "registered": "count(*)",
        "new_users": "count_if(register_dt = dt)",
        "paying_users": "count(first_dt)",
        "first_time_payers": "count_if(first_dt = dt)",
    }
    total_labels = {"user_role": ALL, "kyc_level": ALL_IDS, "state_name": ALL}
    report = build_additive_cube(registered_users, ["dt"], total_labels, counts)
    return report.withColumn("activation_rate", ratio("paying_users", "registered"))


def user_registration_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_day: date | None = None,
) -> DataFrame:
    """Publish registered user counts and activation rates by role, KYC level and state."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    users = layers.users(warehouse)
    run_day = run_day or get_catchup_run_day(
        users.select("register_dt"), layers.PAYMENTS.days(warehouse)
    )
    legs = rollups.get_cumulative_rollup(
        warehouse,
        "summary/first_successes",
        run_day,
        lambda days: user_legs(layers.transactions(warehouse, days)),
        first_successes,
        layers.PAYMENTS.arrivals(warehouse),
    )
    report = build_registration_cube(users, legs, run_day)
    return warehouse.publish("report/registrations", report, DayRange.ending(run_day))
