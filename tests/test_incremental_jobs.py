"""Incremental jobs must give the same result when loads are split, replayed or interrupted."""

import gzip
from datetime import date

import pytest
from pyspark.sql.functions import lit

from tallyhouse.functions.days import DayRange
from tallyhouse.plans import layers
from tallyhouse.plans.definitions import load_sql_definition
from tallyhouse.plans.drivers.portrait import driver_portrait
from tallyhouse.plans.growth.logins import user_last_visit_snapshot
from tallyhouse.plans.ingestion import landing, user_changes
from tallyhouse.plans.ingestion.events import client_event_detail_hourly
from tallyhouse.plans.payments.legs import first_transaction_snapshot
from tallyhouse.plans.payments.summaries import transaction_period_summary
from tallyhouse.plans.rides.backfill import ride_layers, warehouse_backfill
from tallyhouse.plans.rides.passengers import passenger_lifetime_snapshot
from tallyhouse.sources.formats import to_json_line
from tallyhouse.sources.table import HOURLY_PARTITION_COLUMNS, Table
from tests.builders import city, jan, order, make_payment, make_upload, user, utc
from tests.comparison import assert_matches_sql, list_data_files, rows
from tests.failures import SimulatedCrash, stopping


@pytest.mark.parametrize(
    "job", [passenger_lifetime_snapshot, user_last_visit_snapshot, driver_portrait]
)
def test_incremental_snapshot_matches_full_recompute(
    spark, awkward_dir, warehouse_dir, job
):
    for run_day in (date(2024, 12, 17), jan(8), jan(8), None):
        snapshot_df = job(spark, awkward_dir, warehouse_dir, run_day)
    assert_matches_sql(snapshot_df, load_sql_definition(job), awkward_dir)


def test_incremental_first_transactions_match_full_recompute(
    spark, awkward_dir, warehouse_dir
):
    mid_range = DayRange(date(2024, 11, 25), jan(1))
    for days in (
        DayRange(last=date(2024, 11, 24)),
        mid_range,
        DayRange(first=jan(2)),
        mid_range,
    ):
        df = first_transaction_snapshot(spark, awkward_dir, warehouse_dir, days)
    assert_matches_sql(df, load_sql_definition(first_transaction_snapshot), awkward_dir)


def test_stored_first_transaction_is_never_overwritten(spark, sources, warehouse_dir):
    sources.add("wallet_records", make_payment("seen first", day=5))
    first_transaction_snapshot(
        spark, sources.dir, warehouse_dir, DayRange.ending(jan(5))
    )
    late_payment = make_payment(
        "older", day=1, update_time=utc(6), affiliate_id=101, affiliate_type="USER"
    )
    sources.add("wallet_records", late_payment)
    df = first_transaction_snapshot(
        spark, sources.dir, warehouse_dir, DayRange.ending(jan(6))
    )
    assert rows(df, "user_id", "order_no") == [(100, "seen first"), (101, "older")]


def test_single_day_run_refreshes_full_week_and_month(spark, sources, warehouse_dir):
    sources.add(
        "wallet_records",
        make_payment("a", day=2),
        make_payment("b", day=6),
        make_payment("c", day=8),
    )
    summary_df = transaction_period_summary(
        spark, sources.dir, warehouse_dir, DayRange.ending(jan(8))
    )
    assert dict(rows(summary_df, "grain", "transactions")) == {
        "hour": 1,
        "day": 1,
        "week": 2,
        "month": 3,
    }


class TestUserSnapshots:
    def test_adjacent_hour_partitions_do_not_collide_across_utc_offsets(
        self, sources, warehouse
    ):
        sources.add("cities", city(1))
        sources.add("user_log", user(1, city_id=1), user(2, city_id=None))
        log_df = warehouse.source("user_log")
        user_changes.load_user_changes(warehouse, log_df, utc(9, 22))
        snapshot_df = user_changes.load_user_changes(
            warehouse, log_df.limit(0), utc(9, 23)
        )
        expected = [(1, "nal", jan(10), "00"), (2, "nal", jan(9), "23")]
        assert rows(snapshot_df, "user_id", "country_code", "dt", "hr") == expected

    def test_ignores_snapshot_from_failed_load(self, sources, warehouse):
        sources.add("user_log", user(1), user(2), user(3))
        log_df = warehouse.source("user_log")
        user_changes.load_user_changes(
            warehouse, log_df.filter("user_id = 1"), utc(9, 1)
        )
        with stopping(Table, "mark_ready"), pytest.raises(SimulatedCrash):
            user_changes.load_user_changes(
                warehouse, log_df.filter("user_id = 2"), utc(9, 2)
            )
        resumed_df = user_changes.load_user_changes(
            warehouse, log_df.filter("user_id = 3"), utc(9, 3)
        )
        assert rows(resumed_df, "user_id") == [(1,), (3,)]

    def test_applies_month_late_changes_without_rereading_old_files(
        self, spark, sources, warehouse_dir
    ):
        sources.add("user_log", user(1, day=1, kyc_level=1), user(3, kyc_level=3))
        user_changes.user_snapshot_hourly(
            spark, sources.dir, warehouse_dir, utc(31, 13)
        )
        sources.make_unreadable("user_log")
        sources.add(
            "user_log", user(1, day=1, pos=2, kyc_level=2), user(2, day=1, kyc_level=9)
        )
        for hour in (utc(31, 14), utc(31, 14), utc(31, 15)):
            snapshot_df = user_changes.user_snapshot_hourly(
                spark, sources.dir, warehouse_dir, hour
            )
            assert rows(snapshot_df, "user_id", "kyc_level") == [(1, 2), (2, 9), (3, 3)]


class TestHourlyTables:
    def test_hour_reload_and_compaction_preserve_records(self, sources, warehouse):
        reason = 'two\nlines, "quoted" 😀'
        sources.add(
            "ride_order_log",
            order(1, cancel_reason=reason),
            order(2, landed_hour=utc(10, 3)),
        )
        log_df = warehouse.source("ride_order_log")
        lines_df = log_df.withColumn("value", to_json_line(log_df))
        landing.land_hours(warehouse, lines_df)
        # Simulate truncated JSON lines.
        landing.land_hours(
            warehouse, lines_df.withColumn("value", lit('{"id":9,"us')), late=True
        )
        landing.land_hours(warehouse, lines_df.filter("id = 2"))
        assert landing.compact_landed_files(warehouse) == 1
        landed_df = landing.register_landed_changes(warehouse)
        totals = rows(
            landing.landing_totals(landed_df), "hr", "changes", "orders", "malformed"
        )
        assert totals == [("03", 1, 1, 0), ("12", 1, 1, 1)]
        assert rows(landed_df.filter("id < 9"), *log_df.columns) == rows(log_df)

    def test_landed_files_are_gzipped_and_compact_with_plain_text(
        self, sources, warehouse
    ):
        sources.add("ride_order_log", *(order(n) for n in range(200)))
        log_df = warehouse.source("ride_order_log")
        landing_dir = f"{warehouse.root}/{landing.LANDING_TABLE}"
        lines_df = log_df.withColumn("value", to_json_line(log_df))
        input_lines = [line for (line,) in rows(lines_df, "value")]
        landing.land_hours(warehouse, lines_df)
        (landed_file,) = list_data_files(landing_dir)
        assert landed_file.stat().st_size < sum(map(len, input_lines)) / 5

        landed_file.with_name("part-plain.txt").write_text(f"{input_lines[0]}\n")
        assert rows(landing.audit_landing(warehouse, {jan(10)}), "changes") == [(201,)]
        assert landing.compact_landed_files(warehouse) == 1
        (compacted_file,) = list_data_files(landing_dir)
        stored_lines = (
            gzip.decompress(compacted_file.read_bytes()).decode().splitlines()
        )
        assert sorted(stored_lines) == sorted([*input_lines, input_lines[0]])

    def test_history_accumulates_across_midnight(self, spark, sources, warehouse):
        hours = [utc(9, 22), utc(9, 23), utc(10, 0), utc(10, 1)]
        sources.add(
            "ride_order_log",
            *(order(n, landed_hour=hour) for n, hour in enumerate(hours)),
        )
        landing.change_history_hourly(
            spark, sources.dir, warehouse.root, last_hour=hours[2]
        )
        totals_df = landing.change_history_hourly(
            spark, sources.dir, warehouse.root, hours[2]
        )
        assert rows(totals_df, "history_rows") == [(1,), (2,), (3,), (4,)]
        assert rows(landing.read_history(warehouse, hours[1], hours[2]), "id") == [
            (1,),
            (2,),
        ]

    def test_later_batch_audits_only_its_own_day(self, sources, warehouse):
        sources.add("ride_order_log", order(1, day=9), order(2, day=10))
        log_df = warehouse.source("ride_order_log")
        lines_df = log_df.withColumn("value", to_json_line(log_df))
        landing.ingest_deliveries(warehouse, lines_df.filter("id = 1"))
        for file in list_data_files(f"{warehouse.root}/{landing.LANDING_TABLE}"):
            file.write_text("damaged for the test")
        totals_df = landing.ingest_deliveries(warehouse, lines_df.filter("id = 2"))
        assert rows(totals_df, "dt", "changes", "malformed") == [
            (jan(9), 1, 0),
            (jan(10), 1, 0),
        ]

    def test_backfilled_hour_counts_orders_at_first_occurrence(
        self, spark, sources, warehouse
    ):
        early, late = utc(9, 5), utc(10, 5)
        sources.add(
            "ride_order_log", order(1, landed_hour=early), order(1, landed_hour=late)
        )
        landing.change_history_hourly(spark, sources.dir, warehouse.root, late, late)
        landing.change_history_hourly(spark, sources.dir, warehouse.root, early, early)
        totals_df = landing.change_history_hourly(
            spark, sources.dir, warehouse.root, utc(11)
        )
        assert rows(totals_df, "history_rows", "history_orders") == [(1, 1), (2, 1)]

    def test_crash_between_event_feeds_creates_no_duplicates(
        self, spark, sources, warehouse
    ):
        sources.add(
            "app_uploads", make_upload("1", utc(10, 3), {"event_name": "login"})
        )
        relayed_payload = '{"type": "driver", "msg": "{\\"event_list\\": [{}]}"}'
        message = {"event_name": "relayed_upload", "event_values": relayed_payload}
        sources.add(
            "server_log", *({"logged_at": utc(10, hour), **message} for hour in (3, 4))
        )
        table = warehouse.table("clean/client_events", HOURLY_PARTITION_COLUMNS)
        client_event_detail_hourly(spark, sources.dir, warehouse.root)
        with stopping(Table, "append"), pytest.raises(SimulatedCrash):
            client_event_detail_hourly(spark, sources.dir, warehouse.root)
        assert table.ready_partitions() == []
        events_df = client_event_detail_hourly(spark, sources.dir, warehouse.root)
        assert rows(events_df, "hr", "feed") == [
            ("03", "direct"),
            ("03", "relayed"),
            ("04", "relayed"),
        ]
        assert len(table.ready_partitions()) == 2


class TestBackfill:
    DAYS = DayRange(jan(9), jan(11))
    REPORT = [(jan(9), 1), (jan(10), 2)]

    @pytest.fixture
    def run(self, spark, sources, warehouse_dir):
        sources.add(
            "ride_order_log", order(1, day=9), order(2, day=10), order(3, day=10)
        )

        def run_backfill(days=self.DAYS, force=False):
            report_df = warehouse_backfill(
                spark, sources.dir, warehouse_dir, days, force
            )
            return rows(report_df, "dt", "orders")

        return run_backfill

    @pytest.mark.parametrize("finished_layers", [0, 1, 2])
    def test_resumes_after_crash(self, run, finished_layers):
        with stopping(Table, "mark_ready", after=finished_layers), pytest.raises(
            SimulatedCrash
        ):
            run()
        assert run() == self.REPORT

    def test_skips_days_marked_ready(self, run, warehouse_dir):
        run(DayRange.ending(jan(9)))
        first_day_files = list_data_files(warehouse_dir)
        assert run() == self.REPORT
        assert first_day_files < list_data_files(warehouse_dir)

    def test_forced_rerun_can_clear_partition(self, run, sources):
        run()
        sources.add(
            "ride_order_log", order(1, day=9, pos=2, city_id=layers.TEST_CITY_ID)
        )
        assert run() == self.REPORT
        assert run(force=True) == self.REPORT[1:]

    def test_unforced_restart_completes_failed_forced_run(self, run, sources):
        run()
        sources.add("ride_order_log", order(4, day=11))
        with stopping(Table, "overwrite", after=1), pytest.raises(SimulatedCrash):
            run(force=True)
        assert run() == [*self.REPORT, (jan(11), 1)]

    def test_layer_skips_days_when_upstream_is_not_ready(self, warehouse):
        report_layer = ride_layers(warehouse)[-1]
        report_layer.catch_up(list(self.DAYS))
        assert report_layer.table.ready_days() == set()
