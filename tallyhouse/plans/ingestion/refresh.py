"""The first step of the nightly run: loading new raw files into the materialised views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions.columns import named
from tallyhouse.functions.days import ALL_DAYS
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans import layers
from tallyhouse.plans.commerce.sales import COUPONS
from tallyhouse.plans.credit.applications import CARD_USERS
from tallyhouse.plans.growth.app_usage import BOOKING_EVENTS
from tallyhouse.plans.growth.marketing import BINDS
from tallyhouse.plans.quality.checks import DAILY_IMPORTS, require_load_allowed
from tallyhouse.plans.rides.dispatch import OFFERS, ROUNDS, SENT_ORDERS
from tallyhouse.plans.risk.contacts import CALLS
from tallyhouse.plans.risk.fraud import VERDICTS
from tallyhouse.plans.risk.trips import TRIP_EVENTS
from tallyhouse.plans.schemas import ARRIVAL_TIME_COLUMNS
from tallyhouse.plans.warehouse import Warehouse

VIEWS = [
    layers.ORDERS,
    layers.PAYMENTS,
    layers.USERS,
    layers.USER_HISTORY,
    COUPONS,
    CARD_USERS,
    SENT_ORDERS,
    ROUNDS,
    OFFERS,
    VERDICTS,
    TRIP_EVENTS,
    BOOKING_EVENTS,
    CALLS,
    BINDS,
]


def stored_view_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Compact and parse new raw files once for all downstream jobs.

    Returns the number of ingested files and the current row count for each view. A failed volume
    check on the latest checked day aborts the refresh unless ``force`` is set.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    for view in VIEWS:
        if view.source in DAILY_IMPORTS and not force:
            require_load_allowed(warehouse, view.source, ALL_DAYS)
    reports = []
    for view in VIEWS:
        refresh_columns = named(
            view_name=lit(view.name), files_taken=lit(view.refresh(warehouse))
        )
        reports.append(
            view.read(warehouse).select(*refresh_columns, *named(row_count="count(*)"))
        )
    warehouse.take_inventory(*ARRIVAL_TIME_COLUMNS)
    return union_by_name(*reports)


def raw_file_inventory(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report which days of each raw log and daily snapshot are still complete and can be rerun.

    A file counts towards every local day it has rows for, and stays in the inventory after expiry.
    ``last_load`` numbers the table's inventory scans that found files, which reveals late arrivals.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    reports = []
    for table_name in ARRIVAL_TIME_COLUMNS:
        inventory = warehouse.inventory(table_name)
        inventory.take()
        reports.append(
            inventory.by_day().select(lit(table_name).alias("table_name"), "*")
        )
    daily_inventory = union_by_name(*reports).withColumn(
        "is_whole", col("expired_files") == 0
    )
    return warehouse.publish_whole("audit/raw_days", daily_inventory)
