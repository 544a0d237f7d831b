"""App usage reports: booking funnel, ad reach and version adoption."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit, struct, try_divide

from tallyhouse.functions.clock import parse_client_epoch, epoch_day
from tallyhouse.functions.columns import UNKNOWN, decode, named, or_default, total
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.operators.cubes import ALL, build_distinct_cube
from tallyhouse.operators.funnels import match_funnel_steps
from tallyhouse.operators.nested import flatten_events
from tallyhouse.plans import layers
from tallyhouse.plans.settings import ACTIVITY_WINDOWS, RUN_DAY
from tallyhouse.plans.views import IndexedLog
from tallyhouse.plans.warehouse import Warehouse

# Maps passenger app events to funnel step numbers, from app open to payment.
BOOKING_STEPS = {
    "home_show": 1,
    "choose_end_point_click": 2,
    "recommended_destination_click": 2,
    "request_a_ride_show": 3,
    "success_request_a_ride": 4,
    "successful_order_show": 5,
    "complete_the_order_show": 6,
    "complete_the_payment_show": 7,
}
TRACE_KEYS = ["dt", "user_id", "platform", "app_version", "tid"]

# Ad event names have the form <placement>_<action>.
AD_PLACEMENTS = ("homepage_window", "banner_window", "finished_window")
AD_ACTIONS = ("show", "click", "close_click")


def booking_events(uploads: DataFrame) -> DataFrame:
    """Extract booking funnel events, dated by client event time regardless of upload time."""
    return (
        flatten_events(uploads, BOOKING_STEPS)
        .withColumn("second", parse_client_epoch("event_time"))
        .dropna(subset=["tid", "second"])
        .withColumns(
            {"dt": epoch_day("second"), "step": decode("event_name", BOOKING_STEPS)}
        )
        .select(*TRACE_KEYS, "event_name", "step", "second")
    )


BOOKING_EVENTS = IndexedLog(
    "clean/booking_events", "app_uploads", booking_events, layers.BY_DAY
)


def booking_funnel(events: DataFrame, idle_threshold_secs: int = 900) -> DataFrame:
    """Compute trace count, user count and mean duration per day, app version and funnel step.

    Gaps of ``idle_threshold_secs`` or more are treated as idle time and excluded from the mean.
    """
    steps = match_funnel_steps(events, TRACE_KEYS, max(BOOKING_STEPS.values()))
    is_valid_gap = f"gap_secs > 0 AND gap_secs < {idle_threshold_secs}"
    funnel = build_distinct_cube(
        steps.fillna({"app_version": UNKNOWN}),
        ["dt", "step"],
        {"app_version": ALL},
        "user_id",
        counts={"users": "true"},
        additive={
            "traces": "count(*)",
            "timed": f"count_if({is_valid_gap})",
            "secs": total("gap_secs", is_valid_gap),
        },
    )
    mean_secs = try_divide("secs", "timed").alias("mean_secs")
    return funnel.select("dt", "app_version", "step", "traces", "users", mean_secs)


def booking_funnel_ordered(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Publish the booking funnel report, showing passenger drop-off and duration per step."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    events = BOOKING_EVENTS.read_days(warehouse, days)
    return warehouse.publish("report/booking_funnel", booking_funnel(events), days)


def advert_event_reach(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Publish daily event and distinct IP counts per ad placement and action."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    ad_events = {
        f"{placement}_{action}": struct(
            *named(placement=lit(placement), ad_action=lit(action))
        )
        for placement in AD_PLACEMENTS
        for action in AD_ACTIONS
    }
    reach = (
        layers.load_app_events(warehouse, *ad_events, days=days)
        .groupBy("dt", "event_name")
        .agg(*named(views="count(*)", visitors="count(DISTINCT ip)"))
        .withColumn("advert", decode("event_name", ad_events))
        .select("dt", "advert.*", "views", "visitors")
    )
    return warehouse.publish("report/advert_reach", reach, days)


def compute_version_adoption(uploads: DataFrame, run_day: date) -> DataFrame:
    """Compute first-seen time and all-time and active user counts per app, platform and version."""
    dimensions = {
        "app_name": or_default("common.app_name", UNKNOWN),
        "platform": or_default("lower(common.platform)", UNKNOWN),
        "app_version": "common.app_version",
    }
    per_user = (
        uploads.filter("common.app_version <> ''")
        .groupBy(*named(**dimensions, user_id="common.user_id"))
        .agg(
            *named(
                first_seen="min(received_at)", age=datediff(lit(run_day), F.max("dt"))
            )
        )
    )
    active_counts = {
        f"users_{n}d": f"count_if(user_id <> '' AND age < {n})"
        for n in ACTIVITY_WINDOWS
    }
    return per_user.groupBy(*dimensions).agg(
        *named(
            first_seen="min(first_seen)",
            users_all="count_if(user_id <> '')",
            **active_counts,
        )
    )


def app_version_adoption(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Report which app versions are still in use, to inform end-of-support decisions."""
    uploads = layers.uploads(Warehouse(spark, source_dir), DayRange(last=run_day))
    return compute_version_adoption(uploads, run_day)
