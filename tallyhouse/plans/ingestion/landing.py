"""Land the order change log as hourly JSON Lines partitions and maintain its full history."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit
from pyspark.sql.types import StructType

from tallyhouse.functions.clock import LOCAL_OFFSET_HOURS, hour_partition
from tallyhouse.functions.columns import distinct_count, money_total, named, total
from tallyhouse.functions.days import ALL_DAYS, DayRange, between_hours
from tallyhouse.operators.changelog import cumulative_log_stats
from tallyhouse.operators.joins import combine_summaries
from tallyhouse.plans.schemas import SOURCE_SCHEMAS
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.catalog import register
from tallyhouse.sources.formats import (
    JSON_LINES_OPTIONS,
    CORRUPT_RECORD_COLUMN,
    as_text_table,
    with_corrupt_record_column,
)
from tallyhouse.sources.housekeeping import TARGET_FILE_BYTES, merge_small_files
from tallyhouse.sources.keyed import merge_by_key
from tallyhouse.sources.table import (
    HOURLY_PARTITION_COLUMNS,
    Table,
    date_filter,
    days_in,
    on_days,
)

LANDING_TABLE = "raw/ride_order_changes"
HISTORY_TABLE = "raw/ride_order_history"

# Landed files decompress to several times their size, so use a smaller target file size.
_LANDED_FILE_BYTES = TARGET_FILE_BYTES // 8


def _hourly_schema(columns_ddl: str = SOURCE_SCHEMAS["ride_order_log"]) -> StructType:
    return StructType.fromDDL(f"{columns_ddl}, dt date, hr string")


def _landing_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        LANDING_TABLE,
        HOURLY_PARTITION_COLUMNS,
        format="json",
        options=JSON_LINES_OPTIONS,
    )


def land_hours(warehouse: Warehouse, lines: DataFrame, *, late: bool = False) -> None:
    """Write the collector's raw lines (``value``), partitioned by ``landed_hour``.

    Only the hours present in ``lines`` are overwritten. A ``late`` batch is appended instead.
    The files are compressed with gzip, since every line repeats all field names.
    """
    table = as_text_table(_landing_table(warehouse))
    hourly_lines = lines.select("value", *hour_partition("landed_hour"))
    if late:
        table.append(hourly_lines)
    else:
        table.overwrite(hourly_lines)


def compact_landed_files(
    warehouse: Warehouse, days: DayRange | set[date] = ALL_DAYS
) -> int:
    """Compact small files for ``days`` (UTC) and return the number of partitions rewritten."""
    table = as_text_table(_landing_table(warehouse))
    schema = _hourly_schema("value string")
    return merge_small_files(table, schema, on_days(days), _LANDED_FILE_BYTES)


def register_landed_changes(
    warehouse: Warehouse, new_days: set[date] | None = None
) -> DataFrame:
    """Register the landed partitions as an external table with the log's schema, and return it.

    Once the table is registered, partition discovery only needs to cover ``new_days``.
    """
    table = _landing_table(warehouse)
    schema = with_corrupt_record_column(_hourly_schema())
    partitions = None if new_days is None else table.partitions(on_days(new_days))
    return register(table, warehouse.catalog_name(LANDING_TABLE), schema, partitions)


def landing_totals(changes: DataFrame) -> DataFrame:
    """Compute hourly control totals for source reconciliation, counting corrupt rows separately."""
    is_valid = f"{CORRUPT_RECORD_COLUMN} IS NULL"
    return changes.groupBy(*HOURLY_PARTITION_COLUMNS).agg(
        *named(
            changes=f"count_if({is_valid})",
            orders=distinct_count("id", is_valid),
            deletes=f"count_if({is_valid} AND __deleted = 'true')",
            price_sum=money_total("price", is_valid),
            reason_chars=total("length(cancel_reason)", is_valid),
            malformed=f"count({CORRUPT_RECORD_COLUMN})",
        )
    )


def audit_landing(warehouse: Warehouse, days: set[date]) -> DataFrame:
    """Recompute control totals for ``days`` (UTC) and return the full audit table.

    Totals are computed from the catalog table, so they match what SQL users see.
    """
    audit_table = warehouse.table("audit/landing_totals")
    with _landing_table(warehouse).files.listing():
        totals = landing_totals(
            register_landed_changes(warehouse, days).filter(date_filter(days))
        )
        audit_table.overwrite(totals)
    return audit_table.read(totals.schema)


def ingest_deliveries(
    warehouse: Warehouse, lines: DataFrame, *late_batches: DataFrame
) -> DataFrame:
    """Land complete hours and any late batches, then compact and audit the affected days."""
    land_hours(warehouse, lines)
    for late_batch in late_batches:
        land_hours(warehouse, late_batch, late=True)
    hours = (
        batch.select(*hour_partition("landed_hour")) for batch in (lines, *late_batches)
    )
    affected_days = set().union(*map(days_in, hours))
    compact_landed_files(warehouse, affected_days)
    return audit_landing(warehouse, affected_days)


def read_history(
    warehouse: Warehouse,
    first_hour: datetime | None = None,
    last_hour: datetime | None = None,
) -> DataFrame:
    """Read changes landed from ``first_hour`` through ``last_hour`` (UTC), including duplicates.

    Pass only ``last_hour`` to read the history as of that hour. Other partitions are pruned.
    """
    hour = concat_ws(" ", "dt", concat("hr", lit(":00"))).cast("timestamp_ntz")
    days = DayRange.of_hours(first_hour, last_hour)
    history = warehouse.table(HISTORY_TABLE, HOURLY_PARTITION_COLUMNS).read_days(
        _hourly_schema(), days
    )
    return history.filter(between_hours(hour, first_hour, last_hour)).drop(
        *HOURLY_PARTITION_COLUMNS
    )


def _update_hourly_arrival_stats(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Merge ``changes`` into the hourly stats and return the stats for every loaded hour.

    The stats are the row count, latest commit time and number of first-seen orders. Each order's
    first hour and each hour's totals are stored, so earlier hours are not rescanned.
    """
    change_times = changes.select(
        "id", "__ts_ms", "landed_hour", hour_partition("landed_hour")[0]
    )
    first_seen_table = warehouse.table("summary/first_landings")
    order_hours = change_times.drop("__ts_ms")
    min_aggs = named(landed_hour="min(landed_hour)", dt="min(dt)")
    affected_days = merge_by_key(
        first_seen_table, "id", order_hours, lambda df: df.groupBy("id").agg(*min_aggs)
    )

    keys = ["dt", "landed_hour"]
    stats_table = warehouse.table("summary/hourly_arrivals")
    batch_stats = change_times.groupBy(*keys).agg(
        *named(new_rows="count(*)", newest="max(__ts_ms)")
    )
    retained_stats = stats_table.read_days(batch_stats.schema, affected_days).join(
        batch_stats, keys, "anti"
    )
    first_seen = first_seen_table.read_days(order_hours.schema, affected_days)
    new_key_counts = first_seen.groupBy(*keys).agg(*named(new_keys="count(*)"))
    merged_stats = combine_summaries(keys, batch_stats, retained_stats, new_key_counts)
    stats_table.overwrite(merged_stats)
    return stats_table.read(merged_stats.schema)


def change_history_hourly(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_hour: datetime | None = None,
    last_hour: datetime | None = None,
) -> DataFrame:
    """Load a range of hours into the change history and return cumulative stats per hour.

    Each change is stored once, partitioned by landing hour, so an as-of read is a partition
    filter and reloading an hour is idempotent.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    local_bounds = (
        ts and ts + timedelta(hours=LOCAL_OFFSET_HOURS)
        for ts in (first_hour, last_hour)
    )
    change_log = warehouse.source("ride_order_log", DayRange.of_hours(*local_bounds))
    changes = change_log.filter(
        between_hours(col("landed_hour"), first_hour, last_hour)
    )
    warehouse.table(HISTORY_TABLE, HOURLY_PARTITION_COLUMNS).overwrite(
        changes.select("*", *hour_partition("landed_hour"))
    )
    as_of_filter = between_hours(col("landed_hour"), None, last_hour)
    hourly_stats = _update_hourly_arrival_stats(warehouse, changes).filter(as_of_filter)
    return cumulative_log_stats(hourly_stats, "landed_hour").withColumnRenamed(
        "history_keys", "history_orders"
    )
