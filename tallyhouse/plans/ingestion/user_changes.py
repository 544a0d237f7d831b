"""Build the user dimension and its history from the user changelog."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.clock import epoch_day, hour_partition, local_time
from tallyhouse.functions.days import ALL_DAYS, datetime_to_epoch, timestamp_literal
from tallyhouse.operators.changelog import (
    LOG_ORDER,
    NOT_DELETED,
    compact_all_delete_modes,
    bootstrap_from_snapshot,
)
from tallyhouse.operators.merging import upsert_latest
from tallyhouse.plans import layers
from tallyhouse.plans.settings import RUN_HOUR
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.arrivals import register
from tallyhouse.sources.bucketed import MIN_BUCKETS, BucketedTable, get_bucket_count
from tallyhouse.sources.feeds import FILE_ID_COLUMN
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.snapshots import SnapshotStore
from tallyhouse.sources.table import HOURLY_PARTITION_COLUMNS

_HOUR_FORMAT = "%Y-%m-%dT%H"
_ONE_HOUR = timedelta(hours=1)


def bootstrap_changelog(
    warehouse: Warehouse,
    table_name: str,
    snapshot: DataFrame,
    snapshot_time: datetime,
    changes: DataFrame,
) -> DataFrame:
    """Write a full snapshot and subsequent changes as one changelog that covers every row."""
    changelog = bootstrap_from_snapshot(
        changes, snapshot, datetime_to_epoch(snapshot_time) * 1000
    )
    with_commit_date = changelog.withColumn("dt", epoch_day("__ts_ms div 1000"))
    return warehouse.publish(f"raw/{table_name}", with_commit_date).drop("dt")


def changelog_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each user's current row under each delete mode."""
    changelog = (
        Warehouse(spark, source_dir)
        .source("user_log")
        .select(
            "user_id",
            "mobile",
            "user_role",
            "kyc_level",
            "state_name",
            "__ts_ms",
            "__file",
            "__pos",
            "__deleted",
        )
    )
    return compact_all_delete_modes(changelog, ["user_id"])


def user_snapshots(
    warehouse: Warehouse, num_buckets: int = MIN_BUCKETS
) -> SnapshotStore:
    """Return the user dimension store, partitioned by UTC hour, country, and local day and hour."""
    path = f"{warehouse.root}/clean/users"
    partition_columns = ("utc_hour", "country_code", *HOURLY_PARTITION_COLUMNS)
    return SnapshotStore(
        BucketedTable(
            warehouse.spark, path, partition_columns, key="user_id", buckets=num_buckets
        )
    )


def load_user_changes(
    warehouse: Warehouse,
    changes: DataFrame,
    utc_hour: datetime,
    load_id: int | None = None,
) -> DataFrame:
    """Upsert ``changes`` into the previous snapshot and publish the result for ``utc_hour``.

    Each task reads, merges and writes one bucket of users, so only the changes are shuffled.
    """
    label = utc_hour.strftime(_HOUR_FORMAT)
    previous_label = (existing_snapshots := user_snapshots(warehouse)).latest_before(
        label
    )
    sizing_path = (
        existing_snapshots.snapshot(previous_label).live_path()
        if previous_label
        else warehouse.source_path("user_log")
    )
    num_buckets = get_bucket_count(
        FileSystem(warehouse.spark, sizing_path).size(sizing_path)
    )
    snapshots = user_snapshots(warehouse, num_buckets)

    previous = (
        snapshots.snapshot(previous_label).read_in_buckets(changes.schema)
        if previous_label
        else None
    )
    version_columns = ["update_time", *LOG_ORDER]
    merged = upsert_latest(
        previous, changes.filter(NOT_DELETED), "user_id", version_columns, num_buckets
    )
    offset = col("utc_offset")
    localised = layers.with_country(merged, warehouse.source("cities")).select(
        "*",
        local_time("update_time", offset).alias("local_update_time"),
        *hour_partition(local_time(timestamp_literal(utc_hour), offset)),
    )
    return snapshots.write(label, localised, load_id)


def user_snapshot_hourly(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    utc_hour: datetime = RUN_HOUR,
) -> DataFrame:
    """Update the user dimension from the changelog files that arrived since its last snapshot.

    Late changes are applied regardless of commit time. If there is no previous snapshot, one is
    bootstrapped for the preceding hour from the changes committed before ``utc_hour``.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    feed = warehouse.feed("user_log")
    snapshots = user_snapshots(warehouse)
    manifest = (
        register(snapshots.table, feed, feed.listing()) if warehouse.is_kept else None
    )
    if previous_label := snapshots.latest_before(utc_hour.strftime(_HOUR_FORMAT)):
        changes = (
            manifest.since(feed, snapshots.load_behind(previous_label) or 0)
            .rows()
            .drop(FILE_ID_COLUMN)
        )
    else:
        changelog = warehouse.source("user_log", ALL_DAYS)
        is_before_hour = col("__ts_ms") < datetime_to_epoch(utc_hour) * 1000
        load_user_changes(
            warehouse, changelog.filter(is_before_hour), utc_hour - _ONE_HOUR
        )
        changes = changelog.filter(~is_before_hour)
    return load_user_changes(
        warehouse, changes, utc_hour, manifest and manifest.load
    ).select(
        "user_id",
        "mobile",
        "full_name",
        "user_role",
        "kyc_level",
        "state_name",
        "country_code",
        "local_update_time",
        *HOURLY_PARTITION_COLUMNS,
    )


def user_validity_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge new user changes into the SCD Type 2 history and return all validity intervals.

    A late change can split an interval or merge two. Changelog files may expire once loaded.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    layers.USER_HISTORY.refresh(warehouse)
    warehouse.take_inventory("user_log")
    return layers.USER_HISTORY.read(warehouse)


def users_as_of(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    instant: datetime = RUN_HOUR,
) -> DataFrame:
    """Return each user's role, KYC level, location and terminal as of a past UTC ``instant``."""
    snapshot = layers.USER_HISTORY.as_of(
        Warehouse(spark, source_dir, warehouse_dir), instant
    )
    return snapshot.select("user_id", *layers.USER_ATTRIBUTES)
