"""Late-arriving data: incremental runs must match a full recompute without rereading raw files."""

import shutil
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.functions.days import DayRange
from tallyhouse.plans import layers
from tallyhouse.plans.catalogue import discover_jobs
from tallyhouse.plans.definitions import load_sql_definition
from tallyhouse.plans.ingestion.refresh import VIEWS, stored_view_refresh
from tallyhouse.plans.payments.facts import (
    payment_layer_refresh,
    transaction_fee_shares,
)
from tallyhouse.plans.rides.passengers import passenger_lifetime_snapshot
from tallyhouse.plans.rides.restatement import ride_nightly_restatement
from tallyhouse.plans.risk.fraud import VERDICTS
from tallyhouse.plans.schemas import SOURCE_SCHEMAS
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.manifest import ManifestTable
from tallyhouse.sources.table import Table
from tests.builders import (
    SourceTables,
    make_app_event,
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
from tests.comparison import assert_matches_sql, list_data_files, rows
from tests.failures import SimulatedCrash, damaged, stopping

TEST_DAYS = DayRange(jan(8), jan(14))
# Jobs whose daily output can depend on messages logged on any other day.
VIEW_BACKED_JOBS = [
    "ride_order_wide",
    "order_funnel_cube",
    "dispatch_efficiency",
    "fraud_order_report",
    "risk_tag_cube",
    "trip_milestone_locations",
    "booking_funnel_ordered",
    "promotion_metrics",
]
# Jobs whose daily output depends on first events, last events or balances.
HISTORY_BACKED_JOBS = [
    "passenger_cube_daily",
    "idle_vehicle_report",
    "savings_ledger_report",
    "referral_attribution_upsert",
    "user_invitation_report",
    "geofence_sales_metrics",
    "agent_daily_trade",
    "account_balance_report",
    "bonus_programme_report",
]
# Incremental jobs: name -> (date parameter, predicate selecting one night's rows from a full run).
_LAST_PERIODS_PREDICATE = "cohort_start + (age || ' ' || grain)::INTERVAL = date_trunc(grain, DATE '2025-01-15')"
ROLLUP_JOBS = {
    "active_users_exact": ("days", "dt = '2025-01-15'"),
    "sales_chain_buyer_reach": ("days", "dt = '2025-01-15'"),
    "first_transaction_repurchase": (
        "days",
        "first_dt BETWEEN '2024-12-16' AND '2025-01-15'",
    ),
    "new_passenger_cohorts": ("days", _LAST_PERIODS_PREDICATE),
    "driver_league_table": (
        "days",
        "period_start = date_trunc(grain, DATE '2025-01-15')",
    ),
    "dormancy_segments": ("run_day", "true"),
    "wallet_user_portrait": ("run_day", "true"),
    "staff_hierarchy_rollup": ("run_day", "true"),
}
AS_OF_JOBS = [
    "driver_top_contacts",
    "passenger_lifetime_snapshot",
    "loan_detail_extract",
    "users_as_of",
]


@pytest.fixture(scope="module")
def built(spark, awkward_dir, tmp_path_factory):
    """Load the edge-case tables in two batches, then make the views' source files unreadable."""
    sources = SourceTables(tmp_path_factory.mktemp("source"))
    root = str(tmp_path_factory.mktemp("kept"))
    for batch_index in range(2):
        for table in SOURCE_SCHEMAS:
            records = pq.read_table(Path(awkward_dir, f"{table}.parquet")).to_pylist()
            sources.add(table, *records[batch_index::2])
        stored_view_refresh(spark, sources.dir, root)
    for table in {view.source for view in VIEWS}:
        sources.make_unreadable(table)
    return sources.dir, root


@pytest.mark.parametrize("name", VIEW_BACKED_JOBS + HISTORY_BACKED_JOBS)
def test_date_range_run_matches_full_recompute_without_raw_logs(
    spark, built, awkward_dir, name
):
    job = discover_jobs()[name]
    predicate = f"dt BETWEEN '{TEST_DAYS.first}' AND '{TEST_DAYS.last}'"
    if name == "ride_order_wide":
        milestones_sql = load_sql_definition(
            discover_jobs()["trip_milestone_locations"]
        )
        predicate = (
            f"order_id IN (SELECT order_id FROM ({milestones_sql}) WHERE {predicate})"
        )
    sql = f"SELECT * FROM ({load_sql_definition(job)}) WHERE {predicate}"
    assert assert_matches_sql(job(spark, *built, days=TEST_DAYS), sql, awkward_dir) > 0


@pytest.mark.parametrize("name", AS_OF_JOBS)
def test_as_of_run_does_not_read_raw_logs(spark, built, awkward_dir, name):
    job = discover_jobs()[name]
    assert (
        assert_matches_sql(job(spark, *built), load_sql_definition(job), awkward_dir)
        > 0
    )


@pytest.mark.parametrize("name", ROLLUP_JOBS)
def test_nightly_run_matches_full_recompute_without_reading_old_partitions(
    spark, built, awkward_dir, warehouse_dir, name
):
    job, (date_param, predicate) = discover_jobs()[name], ROLLUP_JOBS[name]
    shutil.copytree(Path(built[1], "clean"), Path(warehouse_dir, "clean"))
    dirs = built[0], warehouse_dir
    warehouse = Warehouse(spark, *dirs)

    def run_nightly(day):
        date_arg = DayRange.ending(day) if date_param == "days" else day
        return job(spark, *dirs, **{date_param: date_arg})

    run_nightly(jan(14))
    with damaged(layers.ORDERS.table(warehouse), before=jan(14)):
        with damaged(layers.PAYMENTS.table(warehouse), before=jan(14)):
            sql = f"FROM ({load_sql_definition(job)}) WHERE {predicate}"
            assert assert_matches_sql(run_nightly(jan(15)), sql, awkward_dir) > 0


def test_first_payments_update_incrementally_and_reflect_reversals(
    spark, sources, warehouse
):
    def get_payer_counts(day):
        job = discover_jobs()["user_registration_report"]
        report_df = job(spark, sources.dir, warehouse.root, jan(day))
        return set(rows(report_df, "registered", "paying_users", "first_time_payers"))

    sources.add("user_log", user(100), user(101), user(102))
    new_payer_payment = make_payment("c", 11, originator_id=101)
    sources.add(
        "wallet_records", make_payment("a", 2), make_payment("b", 11), new_payer_payment
    )
    layers.PAYMENTS.refresh(warehouse)
    assert get_payer_counts(10) == {(3, 1, 0)}
    with damaged(layers.PAYMENTS.table(warehouse), before=jan(10)):
        assert get_payer_counts(11) == {(3, 2, 1)}
    sources.add(
        "wallet_records",
        make_payment("a", 2, order_status="REVERSED", update_time=utc(11)),
    )
    assert get_payer_counts(11) == {(3, 2, 2)}


def test_agent_history_is_reattributed_to_new_manager(spark, sources, warehouse):
    def get_staff_totals(day):
        report_df = discover_jobs()["staff_hierarchy_rollup"](
            spark, sources.dir, warehouse.root, jan(day)
        )
        return rows(report_df, "staff_id", "amount_all")

    sources.add(
        "staff_snapshots",
        *(make_staff(staff_id, day) for staff_id in (1, 2) for day in (2, 11)),
    )
    sources.add("user_log", user(100, bd_id=1))
    old_sale = make_payment("a", 2, record_type="pos")
    new_sale = make_payment("b", 11, record_type="pos", amount=5)
    sources.add("wallet_records", old_sale, new_sale)
    layers.PAYMENTS.refresh(warehouse)
    assert get_staff_totals(10) == [(1, 1000)]
    sources.add("user_log", user(100, 11, pos=2, bd_id=2))
    with damaged(layers.PAYMENTS.table(warehouse), before=jan(10)):
        assert get_staff_totals(11) == [(2, 1005)]
    sources.add(
        "wallet_records",
        old_sale | {"order_status": "REVERSED", "update_time": utc(11)},
    )
    assert get_staff_totals(11) == [(2, 5)]


def test_late_cancellation_removes_order_from_referral_attribution(
    spark, sources, warehouse_dir
):
    def run_attribution(*changes):
        sources.add("ride_order_log", *changes)
        df = discover_jobs()["referral_attribution_upsert"](
            spark, sources.dir, warehouse_dir
        )
        return rows(df, "dt", "bound_users", "orders")

    sources.add(
        "app_uploads",
        make_upload("100", utc(9), make_app_event("bind_referral", 0, code="c")),
    )
    trips = [order(day, day, arrive_time=epoch(day)) for day in (9, 10)]
    assert run_attribution(*trips) == [(jan(9), 1, 1), (jan(10), 0, 1)]
    assert run_attribution(*(trip | {"status": 6, "__pos": "2"} for trip in trips)) == [
        (jan(9), 1, 0)
    ]


def test_reversal_and_late_payment_apply_before_and_after_refresh(
    spark, sources, warehouse
):
    def get_orders_with_provider_share():
        fees_df = transaction_fee_shares(
            spark, sources.dir, warehouse.root, DayRange.ending(jan(10))
        )
        return {
            order_no
            for order_no, share in rows(fees_df, "order_no", "provider_share")
            if share
        }

    sale = {"record_type": "pos", "amount": 100_000}
    sources.add(
        "wallet_records", make_payment("0", day=2, **sale), make_payment("a", **sale)
    )
    payment_layer_refresh(spark, sources.dir, warehouse.root)
    other_partition = {"dt": "2025-01-02", "kind": "current"}
    files_before = list_data_files(
        layers.PAYMENTS.table(warehouse).folder(other_partition)
    )
    assert get_orders_with_provider_share() == {"a"}
    reversal = make_payment("a", order_status="REVERSED", update_time=utc(13), **sale)
    sources.add("wallet_records", reversal, make_payment("b", **sale))
    assert get_orders_with_provider_share() == {"b"}
    assert layers.PAYMENTS.refresh(warehouse) == 1
    assert get_orders_with_provider_share() == {"b"}
    assert (
        list_data_files(layers.PAYMENTS.table(warehouse).folder(other_partition))
        == files_before
    )


def test_failed_refresh_does_not_duplicate_messages(sources, warehouse):
    for expected in (1, 2):
        sources.add("server_log", message("order_risk_tags", utc(10), order_id=1))
        with stopping(ManifestTable, "commit"), pytest.raises(SimulatedCrash):
            VERDICTS.refresh(warehouse)
        assert VERDICTS.read(warehouse).count() == expected
        VERDICTS.refresh(warehouse)
        assert VERDICTS.read(warehouse).count() == expected


def test_restores_missing_partition(sources, warehouse):
    sources.add("ride_order_log", order(1, day=9), order(2))
    layers.ORDERS.refresh(warehouse)
    partition_dir = layers.ORDERS.table(warehouse).folder(
        {"dt": "2025-01-09", "kind": "current"}
    )
    shutil.rmtree(partition_dir.removeprefix("file:"))
    assert rows(layers.ORDERS.read(warehouse), "id") == [(1,), (2,)]
    layers.ORDERS.refresh(warehouse)
    sources.make_unreadable("ride_order_log")
    assert rows(layers.ORDERS.read(warehouse), "dt") == [(jan(9),), (jan(10),)]


def test_replaced_source_file_triggers_view_rebuild(
    spark, sources, tmp_path, warehouse_dir
):
    warehouse = Warehouse(spark, str(tmp_path), warehouse_dir)
    sources.add("ride_order_log", order(1, day=9), order(2), order(3))
    for ids in ([1], [2, 3]):
        log = pq.read_table(
            f"{sources.dir}/ride_order_log.parquet", filters=[("id", "in", ids)]
        )
        pq.write_table(log, tmp_path / "ride_order_log.parquet")
        assert rows(layers.ORDERS.read(warehouse), "id") == list(zip(ids))
        layers.ORDERS.refresh(warehouse)
        assert rows(layers.ORDERS.read(warehouse), "id") == list(zip(ids))


@pytest.mark.parametrize("with_view", [False, True])
def test_lifetime_metrics_include_late_orders_and_payments(
    spark, sources, warehouse, with_view
):
    def get_lifetime_metrics(day):
        if with_view:
            layers.ORDERS.refresh(warehouse)
        snapshot_df = passenger_lifetime_snapshot(
            spark, sources.dir, warehouse.root, jan(day)
        )
        return rows(snapshot_df, "orders", "finished", "gmv")

    sources.add("ride_order_log", order(1, day=2), order(3, status=3))
    assert get_lifetime_metrics(10) == [(2, 1, Decimal(10))]
    sources.add("ride_order_log", order(2, day=8), order(3, pos=2))
    assert get_lifetime_metrics(11) == [(3, 3, Decimal(30))]
    files_before = list_data_files(
        f"{warehouse.root}/summary/passenger_lifetime/dt=2025-01-07"
    )
    sources.add("ride_order_log", order(4, day=9))
    assert get_lifetime_metrics(12) == [(4, 4, Decimal(40))]
    assert (
        list_data_files(f"{warehouse.root}/summary/passenger_lifetime/dt=2025-01-07")
        == files_before
    )


class TestRestatement:
    def test_corrections_are_recorded_on_arrival_date(self, spark, sources, warehouse):
        def run_nightly(day, *changes):
            sources.add(
                "ride_order_log", *(row | {"landed_hour": utc(day)} for row in changes)
            )
            days = DayRange.ending(jan(day))
            return rows(
                ride_nightly_restatement(spark, sources.dir, warehouse.root, days)
            )

        run_nightly(
            2, order(1, day=2, pay_amount=Decimal(8)), order(2, day=1, status=6)
        )
        files_before = list_data_files(
            f"{warehouse.root}/report/city_ride_figures/dt=2025-01-01"
        )
        with stopping(Table, "overwrite", after=2), pytest.raises(SimulatedCrash):
            run_nightly(30, order(1, day=2, pos=2, city_id=1002, status=4))
        assert run_nightly(31, order(1, day=2, pay_amount=Decimal(8))) == [
            (jan(2), jan(1), 1001, 1, 0, 0, 0),
            (jan(2), jan(2), 1001, 1, 1, 10, 8),
            (jan(30), jan(2), 1001, 0, 0, 0, 0),
            (jan(30), jan(2), 1002, 1, 1, 10, 0),
        ]
        assert (
            list_data_files(f"{warehouse.root}/report/city_ride_figures/dt=2025-01-01")
            == files_before
        )

    def test_skipped_and_replayed_runs_match_full_recompute(
        self, spark, awkward_dir, warehouse_dir
    ):
        job = ride_nightly_restatement
        for days in (
            DayRange.ending(jan(1)),
            TEST_DAYS,
            DayRange.ending(jan(2)),
            DayRange(jan(16)),
        ):
            history_df = job(spark, awkward_dir, warehouse_dir, days)
        assert_matches_sql(history_df, load_sql_definition(job), awkward_dir)


@pytest.mark.parametrize(
    ("name", "period"),
    [
        ("shop_period_retention", "period_start"),
        ("wallet_period_close", "period_start"),
        ("merchant_target_report", "period_start"),
        ("new_and_returning_buyers", "period_start"),
        (
            "active_retention_cohorts",
            "cohort_start + if(grain = 'week', to_weeks(age), to_months(age))",
        ),
    ],
)
def test_incrementally_built_periods_match_full_recompute(
    spark, awkward_dir, warehouse_dir, name, period
):
    job = discover_jobs()[name]
    for day in (jan(8), jan(15)):
        sql = f"FROM ({load_sql_definition(job)}) WHERE {period} = date_trunc(grain, DATE '{day}')"
        result_df = job(spark, awkward_dir, warehouse_dir, DayRange.ending(day))
        assert assert_matches_sql(result_df, sql, awkward_dir) > 0
