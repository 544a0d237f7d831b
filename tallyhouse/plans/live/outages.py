"""Monitor the live feeds and alert when records stop arriving."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit

from tallyhouse.functions.clock import TEN_MINUTES, bucket_start, to_epoch
from tallyhouse.functions.columns import UNKNOWN, Expression, named, or_default
from tallyhouse.functions.days import datetime_to_epoch, local_midnight_to_utc
from tallyhouse.operators.cubes import ALL
from tallyhouse.plans.live.feeds import stored_stream
from tallyhouse.plans.settings import REPORTING_DAYS, RUN_DAY
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.streaming.outages import OUTAGE_PARTITION_COLUMNS, OutageMonitor

MONITORING_START = local_midnight_to_utc(REPORTING_DAYS.first)
NIGHTLY_RUN_TIME = local_midnight_to_utc(RUN_DAY + timedelta(1)) + timedelta(hours=2)


def create_feed_monitor(
    warehouse: Warehouse, start_time: datetime = MONITORING_START
) -> OutageMonitor:
    """Create a monitor for each feed from ``start_time`` and each channel from its first record."""
    table = warehouse.table("serving/feed_outages", OUTAGE_PARTITION_COLUMNS)
    expected_feeds = [("rides", ALL), ("payments", ALL)]
    return OutageMonitor(
        table, ["feed", "channel"], expected_feeds, datetime_to_epoch(start_time)
    )


def extract_heartbeats(
    order_changes: DataFrame, wallet_records: DataFrame
) -> DataFrame:
    """Emit each record's time bucket for both its channel (city or payment type) and ``ALL``."""

    def to_heartbeats(
        df: DataFrame, feed: str, channel: Expression, epoch_secs: Expression
    ) -> DataFrame:
        channels = explode(array(or_default(channel, UNKNOWN), lit(ALL)))
        bucket = bucket_start(epoch_secs, TEN_MINUTES)
        return df.select(*named(feed=lit(feed), channel=channels, bucket_start=bucket))

    return to_heartbeats(
        order_changes, "rides", "string(city_id)", "__ts_ms div 1000"
    ).union(
        to_heartbeats(
            wallet_records, "payments", "record_type", to_epoch("update_time")
        )
    )


def stream_feed_outage_alerts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    clock: datetime = NIGHTLY_RUN_TIME,
    first_hour: datetime = MONITORING_START,
) -> DataFrame:
    """Alert when a feed or one of its channels stops sending data, and escalate after 40 minutes.

    Feeds are monitored from ``first_hour`` up to ``clock``, both in UTC. The clock advances after
    pending records are processed, so a backlog raises no false alerts. It also advances when there
    are no pending records.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    monitor = create_feed_monitor(warehouse, first_hour)
    heartbeats = extract_heartbeats(
        stored_stream(warehouse, "ride_order_log", ["city_id", "__ts_ms"]),
        stored_stream(warehouse, "wallet_records", ["record_type", "update_time"]),
    )
    monitor.start(
        heartbeats, f"{warehouse.root}/checkpoint/feed_outages"
    ).awaitTermination()
    monitor.tick(datetime_to_epoch(clock))
    return monitor.alerts()
