"""Payment aggregates: transaction summaries by period, and bill payments by type and biller."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array, col, count_if, inline, lag, lit, struct

from tallyhouse.functions.clock import (
    GRAINS,
    HOUR,
    bucket_start,
    from_epoch,
    local_time,
    period_start,
    to_epoch,
)
from tallyhouse.functions.columns import UNKNOWN, named, fill_unknown, total
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.operators.cubes import ALL, build_distinct_cube
from tallyhouse.operators.joins import enrich
from tallyhouse.plans import layers
from tallyhouse.plans.warehouse import Warehouse

PAYMENT_GRAINS = ("hour", *GRAINS)


def _period_starts(hour: Column) -> dict[str, Column]:
    day = hour.cast("date")
    return {
        "hour": hour,
        **{g: period_start(day, g).cast("timestamp_ntz") for g in GRAINS},
    }


def summarise_by_period(transactions: DataFrame) -> DataFrame:
    """Aggregate payments by type, scenario and status for each local hour, day, week and month.

    Each originator is counted only in their first active hour of a period. This makes distinct
    counts additive across hours and avoids shuffling the payments once per grain.
    """
    dimensions = ["record_type", "scenario", "order_status"]
    hour = from_epoch(bucket_start(to_epoch(local_time("create_time")), HOUR))
    row_measures = named(
        transactions="1L", fees="fee_amount", min_amount="amount", max_amount="amount"
    )
    aggregations = named(
        transactions="sum(transactions)",
        amount="sum(amount)",
        fees=total("fees"),
        min_amount="min(min_amount)",
        max_amount="max(max_amount)",
    )
    starts = _period_starts(col("hour"))
    previous_starts = _period_starts(col("previous_hour"))
    has_originator = col("originator_id").isNotNull()
    periods = [
        struct(
            lit(grain).alias("grain"),
            start.alias("period_start"),
            count_if(has_originator & ~start.eqNullSafe(previous_starts[grain])).alias(
                "newcomers"
            ),
        )
        for grain, start in starts.items()
    ]
    originator_window = Window.partitionBy("originator_id", *dimensions).orderBy("hour")
    hourly = (
        transactions.select("*", *row_measures, hour.alias("hour"))
        .withColumn("scenario", fill_unknown("scenario"))
        .groupBy("originator_id", *dimensions, "hour")
        .agg(*aggregations)
        .withColumn("previous_hour", lag("hour").over(originator_window))
        .groupBy(*dimensions, "hour")
        .agg(*aggregations, array(*periods).alias("periods"))
    )
    derived_measures = named(
        mean_amount="sum(amount) / sum(transactions)", originators="sum(newcomers)"
    )
    per_grain = hourly.select("*", inline("periods"))
    return per_grain.groupBy("grain", "period_start", *dimensions).agg(
        *aggregations, *derived_measures
    )


def transaction_period_summary(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Summarise payments at four grains, overwriting every period that overlaps ``days``."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    summary = summarise_by_period(layers.transactions(warehouse, days.whole_periods()))
    return warehouse.publish_periods(
        "report/payment_periods", summary, days, PAYMENT_GRAINS
    )


def bill_payments(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Build a daily cube of bill totals and distinct payers over four dimensions."""
    bill_dimensions = {name: fill_unknown(name) for name in ("scenario", "provider")}
    per_payer = (
        transactions.filter("record_type = 'bill'")
        .groupBy(
            "dt", "order_status", *named(**bill_dimensions, user_id="originator_id")
        )
        .agg(*named(bills="count(*)", amount="sum(amount)", fees="sum(fee_amount)"))
    )
    with_role = enrich(per_payer, users.select("user_id", "user_role"), ["user_id"])
    return build_distinct_cube(
        with_role.fillna({"user_role": UNKNOWN}).repartition("dt", "user_id"),
        ["dt"],
        dict.fromkeys([*bill_dimensions, "user_role", "order_status"], ALL),
        "user_id",
        counts={"payers": "true"},
        additive={name: total(name) for name in ("bills", "amount", "fees")},
    )


def bill_payment_cube(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Publish the bill payment cube by bill type, biller, payer role and order status."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    bills = bill_payments(layers.transactions(warehouse, days), layers.users(warehouse))
    return warehouse.publish("report/bill_payments", bills, days)
