"""Jobs that scan raw data must not treat days with expired files as days with no activity."""

import pytest

from tallyhouse.functions.days import DayRange
from tallyhouse.plans.catalogue import discover_jobs
from tallyhouse.plans.growth.logins import device_last_seen_snapshot
from tallyhouse.plans.ingestion.landing import change_history_hourly
from tallyhouse.plans.ingestion.refresh import raw_file_inventory
from tallyhouse.plans.payments.facts import payment_layer_refresh
from tallyhouse.plans.payments.legs import first_transaction_snapshot
from tallyhouse.plans.rides.facts import ride_order_fact_daily
from tallyhouse.plans.schemas import ARRIVAL_TIME_COLUMNS
from tallyhouse.plans.warehouse import ALLOW_EXPIRED_SETTING
from tallyhouse.session import session_settings
from tallyhouse.sources.feeds import HistoryExpiredError
from tests.builders import (
    SourceTables,
    driver,
    epoch,
    jan,
    message,
    order,
    make_payment,
    make_staff,
    make_upload,
    user,
    utc,
)
from tests.comparison import rows

RAW_SCAN_JOBS = """
    account_balance_report advert_event_reach bus_route_summary business_document_import
    change_history_hourly city_weather_daily client_event_detail_hourly dispatch_event_detail
    driver_daily_summary driver_earnings_statement driver_frequent_places driver_invitation_report
    driver_offer_response driver_online_time driver_portrait driver_repayment_status
    driver_shift_leaderboard first_transaction_snapshot fraud_order_detail
    global_operations_overview idle_vehicle_report login_metric_rows lost_tracker_report
    manager_intraday_report ride_order_fact_daily staff_hierarchy_flatten supply_utilisation_cube
    trip_trajectory_export user_snapshot_hourly volume_drop_check wallet_balance_windows
""".split()


@pytest.fixture(scope="module")
def expired(spark, tmp_path_factory):
    """Build a warehouse that inventories one 10 January file per feed, then delete the files."""
    sources = SourceTables(tmp_path_factory.mktemp("source"))
    root = str(tmp_path_factory.mktemp("kept"))
    row_by_table = {
        "ride_order_log": order(1),
        "server_log": message("weather_reading", utc(10)),
        "app_uploads": make_upload("1", utc(10, 0, 30)),
        "driver_pings": {"driver_id": 1, "ping_time": epoch(10, 0)},
        "driver_snapshots": driver(1),
        "wallet_records": make_payment("a"),
        "user_log": user(1, day=10),
        "account_balances": {"account_id": 1, "user_id": 1, "dt": jan(10)},
        "staff_snapshots": make_staff(1, 10),
    }
    files = [sources.add(table, row) for table, row in row_by_table.items()]
    raw_file_inventory(spark, sources.dir, root)
    for file in files:
        file.unlink()
    return sources.dir, root


def test_inventory_retains_expired_files_by_local_day(spark, expired):
    assert rows(raw_file_inventory(spark, *expired)) == [
        (table, jan(10), 1, 1, 1, False) for table in sorted(ARRIVAL_TIME_COLUMNS)
    ]


@pytest.mark.parametrize("name", RAW_SCAN_JOBS)
def test_job_raises_on_expired_day(spark, expired, name):
    with pytest.raises(HistoryExpiredError, match="2025-01-10"):
        discover_jobs()[name](spark, *expired)


def test_expiry_preserves_published_days_and_allows_later_days(
    spark, sources, warehouse, warehouse_dir
):
    def run_job(**kwargs):
        return ride_order_fact_daily(spark, sources.dir, warehouse_dir, **kwargs)

    def read_published_order_ids():
        table = warehouse.manifest_table(
            "clean/ride_order_fact", ("country_code", "dt")
        )
        return rows(table.read(schema), "order_id")

    old_file = sources.add("ride_order_log", order(1, day=2))
    sources.add("ride_order_log", order(2, day=2), order(3, day=9))
    warehouse.take_inventory("ride_order_log")
    schema = run_job(days=DayRange.ending(jan(2))).schema
    old_file.unlink()
    with pytest.raises(HistoryExpiredError, match=old_file.name):
        run_job(days=DayRange.ending(jan(2)))
    run_job(days=DayRange.ending(jan(9)))
    assert read_published_order_ids() == [(1,), (2,), (3,)]
    with session_settings(spark, {ALLOW_EXPIRED_SETTING: "true"}):
        run_job()
    assert read_published_order_ids() == [(2,), (3,)]


def test_inventory_tracks_late_replaced_and_restored_files(sources, warehouse):
    inventory = warehouse.inventory("driver_snapshots")
    first_file = sources.add("driver_snapshots", driver(1, 1), driver(1, 2))
    inventory.take()
    sources.make_unreadable("driver_snapshots")
    sources.add("driver_snapshots", driver(2, 2), driver(2, 3))
    inventory.take()
    first_file.unlink()
    assert rows(inventory.by_day()) == [
        (jan(1), 1, 1, 1),
        (jan(2), 2, 1, 2),
        (jan(3), 1, 0, 2),
    ]
    inventory.require(DayRange(first=jan(3)))
    sources.replace(first_file, driver(1, 1), driver(1, 2))
    inventory.require(DayRange(first=jan(1)))


def test_expiry_check_maps_utc_hours_to_local_days(spark, expired):
    with pytest.raises(HistoryExpiredError):
        change_history_hourly(
            spark, *expired, first_hour=utc(10, 0), last_hour=utc(10, 0)
        )


def test_refresh_records_source_files_in_inventory(spark, sources, warehouse_dir):
    old_file = sources.add("wallet_records", make_payment("a", day=2))
    payment_layer_refresh(spark, sources.dir, warehouse_dir)
    old_file.unlink()
    with pytest.raises(HistoryExpiredError, match=old_file.name):
        first_transaction_snapshot(spark, sources.dir, warehouse_dir)


def test_incremental_snapshot_runs_after_old_files_expire(
    spark, sources, warehouse, warehouse_dir
):
    old_file = sources.add("app_uploads", make_upload("1", utc(2), device_id="a"))
    warehouse.take_inventory("app_uploads")
    device_last_seen_snapshot(spark, sources.dir, warehouse_dir)
    old_file.unlink()
    sources.add("app_uploads", make_upload("2", utc(3), device_id="b"))
    devices_df = device_last_seen_snapshot(spark, sources.dir, warehouse_dir)
    assert rows(devices_df, "device_id") == [("a",), ("b",)]
