"""Cleaned views of the raw tables, shared by jobs in all domains.

Each view takes the date range a run needs and pushes it down to the scan as a filter.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, coalesce, col, expr, trunc

from tallyhouse.functions.clock import MINUTE, epoch_day, local_day
from tallyhouse.functions.columns import named
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.operators.changelog import LOG_ORDER, NOT_DELETED, compact
from tallyhouse.operators.joins import enrich
from tallyhouse.operators.nested import flatten_events, parse_json
from tallyhouse.operators.ordering import last_per_key
from tallyhouse.plans.schemas import MESSAGE_SCHEMAS
from tallyhouse.plans.views import HistoryView, ReducedView
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.arrivals import (
    ChangeTracker,
    DayChanges,
    track_day_changes,
    untracked,
)
from tallyhouse.sources.feeds import FILE_ID_COLUMN
from tallyhouse.sources.table import Table

# Test account IDs, and placeholder values for a missing city or country.
TEST_CITY_ID = 999001
TEST_DRIVER_ID = 1
UNKNOWN_CITY_ID = -999
UNKNOWN_COUNTRY = "nal"

ORDER_FLAGS = {
    "is_accepted": "driver_id <> 0",
    "is_finished": "status IN (4, 5)",
    "is_paid": "status = 5",
    "is_cancelled": "status = 6",
    "is_online": "coalesce(pay_mode IN (2, 3), false)",
}

# Partition expressions for parsed logs: by range of one million order IDs, or by day.
BY_ORDER = "order_id div 1000000"
BY_DAY = "unix_date(dt)"

_VALID_SLOT_PATTERN = r"\A[0-9]{1,4}\|[0-9]{1,4}\z"


def conform_orders(versions: DataFrame) -> DataFrame:
    """Rename ``id`` to ``order_id``, fill missing city IDs and add the ``ORDER_FLAGS``."""
    renamed = versions.withColumnRenamed("id", "order_id").fillna(
        {"city_id": UNKNOWN_CITY_ID}
    )
    return renamed.select("*", *named(**ORDER_FLAGS))


def conform_non_test_orders(versions: DataFrame) -> DataFrame:
    """Conform orders and exclude those from test accounts."""
    return conform_orders(versions).filter(
        f"city_id <> {TEST_CITY_ID} AND driver_id <> {TEST_DRIVER_ID}"
    )


# The latest version of each order and payment, partitioned by creation date. Deleted orders are
# retained because a delete only means that the source archived the order.
ORDERS = ReducedView(
    "clean/order_versions",
    "ride_order_log",
    prepare=lambda changelog: changelog.withColumn("dt", epoch_day("create_time")),
    key="id",
    reduce=lambda versions, keys: compact(versions, keys, deletes="keep"),
    created="create_time",
)
PAYMENTS = ReducedView(
    "clean/payment_versions",
    "wallet_records",
    prepare=lambda records: records.withColumn("dt", local_day("create_time")),
    key="order_no",
    reduce=lambda versions, keys: last_per_key(versions, keys, ["update_time"]),
    created="create_time",
)
# Each user's last known values, partitioned by registration year. Closed accounts are retained.
USERS = ReducedView(
    "clean/user_versions",
    "user_log",
    prepare=lambda changelog: changelog.filter(NOT_DELETED).withColumn(
        "dt", trunc("register_time", "year")
    ),
    key="user_id",
    reduce=lambda versions, keys: compact(versions, keys, deletes="keep"),
)
# User attributes that serve as report dimensions, tracked as SCD Type 2 history.
USER_ATTRIBUTES = [
    "user_role",
    "kyc_level",
    "state_name",
    "city_id",
    "bd_id",
    "terminal_id",
    "pos_provider",
]
USER_HISTORY = HistoryView(
    "clean/user_history",
    "user_log",
    prepare=lambda changelog: changelog.filter(NOT_DELETED).selectExpr(
        "user_id",
        "update_time AS valid_from",
        *USER_ATTRIBUTES,
        "__ts_ms",
        "__file",
        "__pos",
    ),
    key="user_id",
    tracked=USER_ATTRIBUTES,
    order=LOG_ORDER,
)


def ride_orders(warehouse: Warehouse, days: DayRange = ALL_DAYS) -> DataFrame:
    """Return the latest version of each order created on ``days``."""
    return conform_non_test_orders(ORDERS.read(warehouse, days))


def load_active_orders(
    warehouse: Warehouse, days: DayRange, milestone: str
) -> DataFrame:
    """Return the latest version of orders that were created or reached ``milestone`` on ``days``."""
    return conform_non_test_orders(ORDERS.active_on(warehouse, days, milestone))


def transactions(warehouse: Warehouse, days: DayRange = ALL_DAYS) -> DataFrame:
    """Return the latest version of each payment created on ``days``, with ``is_success``."""
    return PAYMENTS.read(warehouse, days).select(
        "*", *named(is_success="order_status = 'SUCCESS'")
    )


def users(warehouse: Warehouse) -> DataFrame:
    """Return each user's last known values, with ``register_dt``."""
    return (
        USERS.read(warehouse)
        .drop("dt")
        .withColumn("register_dt", local_day("register_time"))
    )


def load_user_intervals(
    warehouse: Warehouse, days: DayRange, to_period: Callable[[str], Column] = local_day
) -> DataFrame:
    """Return user attributes as of the end of each day or other period, for intervals in ``days``.

    A row is valid from ``since`` (inclusive) to ``until`` (exclusive), and is open-ended if
    ``until`` is null. A user has at most one row per period, however often they change.
    """
    bounds = named(since=to_period("valid_from"), until=to_period("valid_to"))
    intervals = USER_HISTORY.read(warehouse, days).select(
        "user_id", *USER_ATTRIBUTES, *bounds
    )
    return intervals.filter("until IS NULL OR since < until")


def spans(time_expr: str) -> str:
    """Return a SQL predicate matching :func:`load_user_intervals` rows valid at ``time_expr``."""
    return f"since <= {time_expr} AND (until IS NULL OR {time_expr} < until)"


def with_user_as_of_day(
    warehouse: Warehouse,
    df: DataFrame,
    days: DayRange,
    *columns: str,
    user: str = "user_id",
    how: str = "inner",
) -> DataFrame:
    """Add user ``columns`` as of the end of each row's ``dt`` in ``days``, joining on ``user``.

    Rows with no matching user at that time are dropped unless a left join is used.
    """
    intervals = load_user_intervals(warehouse, days).selectExpr(
        f"user_id AS {user}", *columns, "since", "until"
    )
    return enrich(df, intervals, [user], how, spans("dt")).drop("since", "until")


def get_daily_arrivals(
    warehouse: Warehouse, table_name: str, date_column: Column
) -> ChangeTracker:
    """Return a change tracker for a raw table whose rows affect only the day in ``date_column``."""

    def track_changes(summary: Table) -> DayChanges:
        feed = warehouse.feed(table_name)
        return track_day_changes(
            summary,
            feed,
            feed.listing(),
            lambda batch: batch.rows().select(FILE_ID_COLUMN, date_column),
        )

    return track_changes if warehouse.is_kept else untracked


def shop_orders(warehouse: Warehouse, days: DayRange = ALL_DAYS) -> DataFrame:
    """Return the food and shop orders created on ``days``, with ``dt`` and ``is_completed``."""
    orders = warehouse.source("shop_orders").filter(days.has_epoch("create_time"))
    return orders.select(
        "*", *named(dt=epoch_day("create_time"), is_completed="order_status = 8")
    )


def with_online_time(snapshots: DataFrame) -> DataFrame:
    """Sum hourly ``online|on order`` minute counters as seconds; count valid and invalid slots."""

    def sum_seconds(index: int) -> Column:
        minutes = f"bigint(substring_index(slot, '|', {index}))"
        return (
            expr(f"aggregate(_good, 0L, (so_far, slot) -> so_far + {minutes})") * MINUTE
        )

    valid_slots = F.filter(
        coalesce("online_slots", array()), lambda slot: slot.rlike(_VALID_SLOT_PATTERN)
    )
    slot_metrics = named(
        good_slots="bigint(size(_good))",
        bad_slots="bigint(coalesce(array_size(online_slots), 0) - size(_good))",
        online_secs=sum_seconds(index=1),
        on_order_secs=sum_seconds(index=-1),
    )
    return (
        snapshots.withColumn("_good", valid_slots)
        .select("*", *slot_metrics)
        .drop("_good", "online_slots")
    )


def driver_days(warehouse: Warehouse, days: DayRange = ALL_DAYS) -> DataFrame:
    """Return one snapshot row per driver and day, with the online counters parsed."""
    snapshots = warehouse.source("driver_snapshots", days).filter(days.has_date())
    deduplicated = with_online_time(snapshots).dropDuplicates(["driver_id", "dt"])
    return deduplicated.withColumn("free_secs", expr("online_secs - on_order_secs"))


def load_current_drivers(warehouse: Warehouse) -> DataFrame:
    """Return the latest available snapshot row for each driver."""
    return last_per_key(warehouse.source("driver_snapshots"), ["driver_id"], ["dt"])


def parse_messages(server_log: DataFrame, event_name: str) -> DataFrame:
    """Parse the valid ``event_name`` server messages and add the log date as ``dt``."""
    matching_messages = server_log.filter(col("event_name") == event_name)
    parsed = parse_json(matching_messages, "event_values", MESSAGE_SCHEMAS[event_name])
    return parsed.withColumn("dt", local_day("logged_at"))


def messages(
    warehouse: Warehouse,
    event_name: str,
    days: DayRange = ALL_DAYS,
    *,
    distinct: bool = False,
) -> DataFrame:
    """Return the parsed ``event_name`` messages logged on ``days``."""
    server_log = warehouse.source("server_log", days).filter(
        days.has_timestamp("logged_at")
    )
    return parse_messages(server_log.distinct() if distinct else server_log, event_name)


def uploads(warehouse: Warehouse, days: DayRange = ALL_DAYS) -> DataFrame:
    """Return the app uploads received on ``days``, with the received date as ``dt``."""
    received = warehouse.source("app_uploads", days).filter(
        days.has_timestamp("received_at")
    )
    return received.withColumn("dt", local_day("received_at"))


def get_upload_arrivals(warehouse: Warehouse) -> ChangeTracker:
    """Return a change tracker for app uploads, keyed by received date."""
    return get_daily_arrivals(warehouse, "app_uploads", local_day("received_at"))


def load_event_senders(
    warehouse: Warehouse, event_name: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Return the sender and received time of each upload that contains ``event_name``."""
    matching_uploads = uploads(warehouse, days).filter(
        array_contains("event_list.event_name", event_name)
    )
    return matching_uploads.select("dt", "received_at", "common.*")


def load_app_events(
    warehouse: Warehouse, *event_names: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Return one row per app event in ``event_names``, with the fields of its upload."""
    return flatten_events(uploads(warehouse, days), event_names)


def with_country(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Add the ``country_code`` and ``utc_offset`` of each row's city, defaulting to UTC."""
    enriched = enrich(
        df, cities.select("city_id", "country_code", "utc_offset"), ["city_id"]
    )
    return enriched.fillna({"country_code": UNKNOWN_COUNTRY, "utc_offset": 0})
