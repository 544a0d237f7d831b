"""Streaming payment metrics: hourly totals and alerts on ten-minute counts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from tallyhouse.functions.clock import (
    HOUR,
    TEN_MINUTES,
    bucket_start,
    from_epoch,
    local_time,
    to_epoch,
)
from tallyhouse.functions.columns import named
from tallyhouse.operators.alerts import AlertBand
from tallyhouse.operators.cubes import ALL, build_distinct_cube
from tallyhouse.operators.ordering import last_per_key
from tallyhouse.plans.live.feeds import stored_stream, summary_in
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.streaming.alerts import AlertTable
from tallyhouse.streaming.buckets import BucketedSummary
from tallyhouse.streaming.ledgers import VersionLedger

PAYMENT_COLUMNS = [
    "order_no",
    "record_type",
    "order_status",
    "amount",
    "create_time",
    "update_time",
]

ALERT_TABLE = "serving/payment_alerts"
DEFAULT_BAND = AlertBand()


def payment_totals(entries: DataFrame) -> DataFrame:
    """Aggregate count and amount by hour, type and status, using each payment's latest version."""
    latest = last_per_key(entries, ["bucket_start", "order_no"], ["version"])
    return (
        latest.filter("created_hour = bucket_start")
        .groupBy("bucket_start", "record_type", "order_status")
        .agg(*named(transactions="count(*)", amount="sum(amount)"))
    )


def create_payment_summary(warehouse: Warehouse, records: DataFrame) -> BucketedSummary:
    """Create the hourly payment summary. An hour accepts status updates until the next one ends."""
    hourly = records.withColumn(
        "created_hour", bucket_start(to_epoch("create_time"), HOUR)
    )
    on_time_records = hourly.filter(
        to_epoch("update_time") < col("created_hour") + 2 * HOUR
    ).select(
        "order_no",
        "created_hour",
        "record_type",
        "order_status",
        "amount",
        "update_time",
        array("created_hour").alias("buckets"),
    )
    ledger_factory = partial(VersionLedger, key="order_no", version=["update_time"])
    return summary_in(
        warehouse, "payments_hourly", on_time_records, payment_totals, ledger_factory
    )


def stream_payment_hourly_refresh(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update hourly payment totals as payments settle."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    records = stored_stream(warehouse, "wallet_records", PAYMENT_COLUMNS)
    totals = create_payment_summary(warehouse, records).catch_up()
    hour_start = local_time(from_epoch("bucket_start")).alias("hour_start")
    return totals.select(hour_start, "*").drop("bucket_start")


def payment_alerts(warehouse: Warehouse, band: AlertBand) -> AlertTable:
    """Return the alert table for threshold breaches in successful payment counts."""
    return AlertTable(warehouse.table(ALERT_TABLE), "metric", TEN_MINUTES, band)


def create_alerting_summary(
    warehouse: Warehouse, records: DataFrame, band: AlertBand
) -> BucketedSummary:
    """Count successful payments per ten minutes and type, updating ``ALERT_TABLE`` each batch."""
    entries = records.filter("order_status = 'SUCCESS'").select(
        "order_no",
        *named(
            metric="record_type",
            bucket_start=bucket_start(to_epoch("update_time"), TEN_MINUTES),
        ),
    )

    def count_payments(payments: DataFrame) -> DataFrame:
        return build_distinct_cube(
            payments,
            ["bucket_start"],
            {"metric": ALL},
            "order_no",
            {"observed": "true"},
        )

    evaluate_alerts = payment_alerts(warehouse, band).judge
    return summary_in(
        warehouse,
        "payments_10min",
        entries,
        count_payments,
        after_refresh=evaluate_alerts,
    )


def stream_alert_escalation(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    band: AlertBand = DEFAULT_BAND,
) -> DataFrame:
    """Alert on payment counts outside the band around last week's, and escalate if sustained."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    records = stored_stream(warehouse, "wallet_records", PAYMENT_COLUMNS)
    counts = create_alerting_summary(warehouse, records, band).catch_up()
    return payment_alerts(warehouse, band).read(counts)
