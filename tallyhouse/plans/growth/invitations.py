"""Reports for the user and driver invitation programmes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tallyhouse.functions.clock import epoch_day, period_start
from tallyhouse.functions.columns import money_total, named, total
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.operators.joins import combine_summaries
from tallyhouse.operators.ordering import last_per_key
from tallyhouse.operators.series import so_far
from tallyhouse.plans import layers, rollups
from tallyhouse.plans.settings import REPORTING_DAYS
from tallyhouse.plans.warehouse import Warehouse

INVITED_CHANNEL = "friend"


def order_tallies(orders: DataFrame) -> DataFrame:
    """Count orders per passenger and day. ``first_finish_dt`` is that day if any order finished."""
    return orders.groupBy("user_id", "dt").agg(
        *named(
            orders="count(*)",
            finished="count_if(is_finished)",
            first_finish_dt="min(if(is_finished, dt, NULL))",
        )
    )


def summed_tallies(tallies: DataFrame) -> DataFrame:
    """Sum order counts per passenger, keeping the latest ``dt`` and the earliest finish date."""
    sums = {name: f"sum({name})" for name in ("orders", "finished")}
    date_aggs = named(dt="max(dt)", first_finish_dt="min(first_finish_dt)")
    return tallies.groupBy("user_id").agg(*date_aggs, *named(**sums))


def summarise_daily_invitations(
    invitations: DataFrame, users: DataFrame, tallies: DataFrame, days: DayRange
) -> DataFrame:
    """Compute invitation metrics for each date in ``days`` and each city with users by that date.

    Users are counted from their registration date, and their rides once they have also been
    invited. Earlier rides are attributed to the first day on which both conditions hold.
    """
    keys = ["dt", "city_id"]
    non_test_users = users.filter(col("city_id") < layers.TEST_CITY_ID)
    registrations = non_test_users.select("user_id", "city_id", "register_dt")
    participants = invitations.withColumn("dt", epoch_day("invite_time")).unpivot(
        ["dt", "award"], ["inviter_id", "invitee_id"], "side", "user_id"
    )
    user_days = participants.groupBy("user_id", "side", "dt").agg(
        *named(award="sum(award)")
    )
    user_days = user_days.join(registrations, "user_id")
    daily_invitations = (
        user_days.filter("register_dt <= dt")
        .groupBy(*keys)
        .agg(
            *named(
                inviters="count_if(side = 'inviter_id')",
                invitees="count_if(side = 'invitee_id')",
                awards=money_total("award", "side = 'inviter_id'"),
            )
        )
    )

    invitees = (
        user_days.filter("side = 'invitee_id'")
        .groupBy("user_id", "city_id")
        .agg(*named(since="greatest(min(dt), min(register_dt))"))
    )
    attribution_date = greatest("dt", "since", lit(days.first)).alias("dt")
    invitee_orders = tallies.join(invitees, "user_id")
    order_increments = invitee_orders.groupBy(attribution_date, "city_id").agg(
        *named(orders_to_date="sum(orders)", finished_to_date="sum(finished)")
    )
    first_finishes = (
        invitee_orders.groupBy("user_id", "city_id", "since")
        .agg(*named(dt="min(first_finish_dt)"))
        .filter("dt >= since")
        .groupBy(*keys)
        .agg(*named(first_finishers="count(*)"))
    )

    city_start_dates = registrations.groupBy("city_id").agg(
        *named(since="min(register_dt)")
    )
    date_spine = (
        city_start_dates.select("*", days.each_day())
        .filter("dt >= since")
        .select(*keys)
    )
    daily = combine_summaries(
        keys, date_spine, daily_invitations, first_finishes, order_increments
    ).filter(days.has_date())
    cumulative_cols = ("orders_to_date", "finished_to_date")
    return daily.withColumns(
        {name: F.sum(name).over(so_far(["city_id"])) for name in cumulative_cols}
    )


def user_invitation_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = REPORTING_DAYS,
) -> DataFrame:
    """Publish daily user invitation costs and invitee order counts per city."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    order_counts = rollups.read_with_history(
        warehouse,
        "summary/order_tallies",
        days,
        lambda created_days: order_tallies(layers.ride_orders(warehouse, created_days)),
        summed_tallies,
        layers.ORDERS.arrivals(warehouse),
    )
    invitations = warehouse.source("user_invitations")
    report = summarise_daily_invitations(
        invitations, layers.users(warehouse), order_counts, days
    )
    return warehouse.publish("report/user_invitations", report, days)


def summarise_monthly_recruitment(
    snapshots: DataFrame, invitations: DataFrame, orders: DataFrame
) -> DataFrame:
    """Aggregate awards, recruits and recruits' trips by month, city and service type.

    Each driver is attributed to the city and service type in their last snapshot of the month.
    """
    keys = ["month_start", "driver_id"]
    month = period_start("dt", "month").alias("month_start")
    drivers = last_per_key(snapshots.select("*", month), keys, ["dt"])
    valid_invitations = invitations.filter("is_void = 0").withColumn(
        "dt", epoch_day("invite_time")
    )
    awards = valid_invitations.groupBy(month, *named(driver_id="inviter_id")).agg(
        *named(award=total("award"))
    )
    trips = (
        orders.filter("is_finished")
        .groupBy(month, "driver_id")
        .agg(*named(trips="count(*)"))
    )
    signup_month = period_start(epoch_day("signup_time"), "month")
    is_approved = "is_recruit AND register_time > 0"
    is_invited = f"signup_channel = '{INVITED_CHANNEL}'"
    return (
        drivers.filter(col("city_id") != layers.TEST_CITY_ID)
        .withColumn("is_recruit", signup_month == col("month_start"))
        .join(awards, keys, "left")
        .filter("is_recruit OR award IS NOT NULL")
        .join(trips, keys, "left")
        .groupBy("month_start", "city_id", "serv_type")
        .agg(
            *named(
                awards=money_total("award"),
                recruits="count_if(is_recruit)",
                approved=f"count_if({is_approved})",
                approved_trips=total("trips", is_approved),
                invited=f"count_if(is_recruit AND {is_invited})",
                invited_approved=f"count_if({is_approved} AND {is_invited})",
                invited_trips=total("trips", f"{is_approved} AND {is_invited}"),
            )
        )
    )


def driver_invitation_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Publish a monthly comparison of driver-invited recruits with recruits from all channels."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    months = days.whole_periods()
    report = summarise_monthly_recruitment(
        warehouse.source("driver_snapshots", months).filter(months.has_date()),
        warehouse.source("driver_invitations").filter(months.has_epoch("invite_time")),
        layers.ride_orders(warehouse, months),
    )
    month_starts = days.period_starts("month")
    return warehouse.publish(
        "report/driver_invitations", report, month_starts, ["month_start"]
    )
