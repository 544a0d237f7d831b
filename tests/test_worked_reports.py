"""Test the ingestion, driver, growth, trade and monitoring jobs against hand-computed results."""

import json
from datetime import date, datetime
from decimal import Decimal as D

import pytest

from tallyhouse.plans.catalogue import discover_jobs
from tests.builders import (
    make_app_event,
    city,
    driver,
    epoch,
    jan,
    message,
    order,
    make_payment,
    make_purchase,
    make_upload,
    user,
    utc,
)
from tests.comparison import rows

JOBS = discover_jobs()


@pytest.fixture
def run(spark, sources):
    return lambda job_name: JOBS[job_name](spark, sources.dir)


def make_ping(driver_id: int, ping_time: int, **columns) -> dict:
    return {"driver_id": driver_id, "ping_time": ping_time, **columns}


def login(user_id: int, received_at: datetime) -> dict:
    return make_upload(str(user_id), received_at, make_app_event("login", 0))


class TestIngestion:
    def test_compaction_orders_positions_numerically_in_each_delete_mode(
        self, run, sources
    ):
        sources.add(
            "user_log",
            user(1, pos=9, kyc_level=1),
            user(1, pos=10, deleted=True, kyc_level=2),
            user(2, pos=1, deleted=True, kyc_level=3),
            user(2, pos=2),
            user(2, pos=2),
            user(3, deleted=True),
        )
        assert rows(
            run("changelog_compaction"), "delete_mode", "user_id", "kyc_level"
        ) == [
            ("apply", 2, None),
            ("keep", 1, 2),
            ("keep", 2, None),
            ("keep", 3, None),
            ("skip", 1, 1),
            ("skip", 2, None),
        ]

    def test_import_unwraps_extended_json_and_drops_malformed_documents(
        self, run, sources
    ):
        valid = message(
            "business_document",
            utc(10),
            _id={"$oid": "a1"},
            logo={"$binary": "aGk="},
            linked_users=[{"$oid": "y"}, {"$oid": "x"}, {"$oid": "y"}],
            pos_transaction_limit={"value": "5", "floatValue": 5.5},
        )
        # Deliberately truncate the JSON after the document ID.
        truncated = valid | {"event_values": valid["event_values"][:40]}
        sources.add(
            "server_log",
            valid,
            truncated,
            message("business_document", utc(10), _id={}),
        )
        assert rows(run("business_document_import")) == [
            ("a1", utc(10), ["y", "x", "y"], b"hi", None, "5", 5.5, None)
        ]

    def test_pooled_assignment_explodes_orders_and_zips_offers_to_shorter_array(
        self, run, sources
    ):
        pooled = {
            "order_id": 9,
            "is_multiple": "TRUE",
            "order_list": [1, 2],
            "driver_id": 5,
        }
        offers = {"driver_ids": [5, 6], "distances": [70]}
        sources.add(
            "server_log",
            message("dispatch_assign_driver", utc(10, 23), **pooled, **offers),
            message("dispatch_filter_driver", utc(10), **pooled, reason="far", round=2),
            message("dispatch_chose_driver", utc(10), order_id=9),
        )
        assert rows(run("dispatch_event_detail").drop("city_id")) == [
            (jan(10), "filter", 9, 5, 2, 0, 0, "far"),
            (jan(11), "assign", 1, 5, None, 70, 0, ""),
            (jan(11), "assign", 2, 5, None, 70, 0, ""),
        ]

    def test_rule_expansion_cross_joins_services_and_tiers_using_first_rule(
        self, run, sources
    ):
        rules = [{"type": 7, "type_proportion": 30}, {"type": 8, "type_proportion": 70}]
        tiers = json.dumps(
            [{"driver_level": 1, "type_rules": rules}, {"driver_level": 2}]
        )
        sources.add(
            "cities",
            city(1, serv_types="[ 3, 3 ]", driver_rules=tiers),
            # The serv_types JSON is deliberately truncated.
            city(2, serv_types="[1, 2", driver_rules=tiers),
        )
        result_df = run("driver_rule_expansion").drop("s_proportion", "e_proportion")
        assert rows(result_df) == [(1, 3, 1, 7, 30)] * 2 + [(1, 3, 2, None, None)] * 2


class TestDrivers:
    def test_average_balance_excludes_missing_days(self, run, sources):
        balances = {1: D(90), 5: D(-30), 7: None, 8: D(30)}
        snapshots = [
            driver(2, day, balance=balance) for day, balance in balances.items()
        ]
        sources.add("driver_snapshots", *snapshots, snapshots[0])
        assert rows(run("average_balance_windows").drop("driver_id", "balance")) == [
            (jan(1), 90, 90, 90, 90),
            (jan(5), 30, 30, 30, 30),
            (jan(8), 0, 30, 30, 30),
        ]

    def test_normalizes_stop_names_and_counts_distinct_riders_per_line(
        self, run, sources
    ):
        sources.add(
            "driver_snapshots",
            driver(200, line_id=1, serv_mode=1, serv_status=1),
            driver(201, line_id=1),
            driver(202, line_id=2, serv_mode=1, serv_status=2),
        )
        sources.add(
            "ride_order_log",
            order(1, start_name=" Quay"),
            order(2, start_name="quay ", status=6),
            order(3),
            order(4, driver_id=999),
        )
        assert rows(run("bus_route_summary").drop("dt")) == [
            (1, "-", 1, 1, 10, 1, 2, 1, 0, 1),
            (1, "ALL", 3, 2, 20, 1, 2, 1, 0, 1),
            (1, "quay", 2, 1, 10, 1, 2, 1, 0, 1),
            (2, "ALL", 0, 0, 0, 0, 1, 0, 1, 0),
        ]

    def test_aggregates_registered_drivers_by_team_and_by_workload(self, run, sources):
        sources.add(
            "driver_snapshots",
            driver(
                200,
                team_name="Crew 12",
                register_time=1,
                online_slots=["60|5", "30|0", "x|1"],
            ),
            driver(
                201,
                team_name="Crew-3",
                register_time=epoch(9, 23),
                online_slots=["30|0"],
            ),
            driver(202, team_name="Crew"),
            driver(203, register_time=1),
        )
        sources.add(
            "ride_order_log", *map(order, range(5)), order(5, driver_id=201, status=6)
        )
        assert rows(run("driver_team_scorecard")) == [
            (jan(10), 1001, "Crew", 2, 1, 1, 1, 0.5, 5)
        ]
        workload_df = run("driver_workload_distribution").drop("dt", "city_id")
        assert rows(workload_df) == [(0, 2, 0.25), (5, 1, 1.5)]

    def test_daily_summary_uses_local_peak_hours_and_latest_app_version(
        self, run, sources
    ):
        def make_activity(hour, version):
            event = make_app_event("active", 0)
            return make_upload(
                "200", utc(10, hour), event, app_name="driver", app_version=version
            )

        sources.add("driver_snapshots", driver(200, online_slots=["10|5"]), driver(201))
        sources.add(
            "app_uploads",
            *map(make_activity, [8, 9, 9, 10], ["9", "1.10", "1.9", None]),
        )
        sources.add(
            "ride_order_log",
            order(1, create_time=epoch(10, 15), distance=700, score=3),
            order(2, create_time=epoch(10, 19), score=5),
            order(3, status=6, cancel_role=2, distance=50),
        )
        assert rows(run("driver_daily_summary").drop("dt")) == [
            (200, 3, 2, 1, 700, 1, 2, 8, 1, 600, "1.9"),
            (201, 0, 0, 0, 0, 0, 0, 0, 0, 0, None),
        ]

    def test_repeated_start_resets_shift_and_open_shift_ends_at_midnight(
        self, run, sources
    ):
        events = [
            (200, 6, 1),
            (200, 7, 1),
            (200, 9, 0),
            (200, 22, 1),
            (201, 9, 0),
            (202, 9, 0),
        ]
        pings = [
            make_ping(id_, epoch(10, hour), serv_mode=mode)
            for id_, hour, mode in events
        ]
        sources.add("driver_pings", *pings, pings[1])
        sources.add("driver_snapshots", driver(200), driver(201))
        sources.add(
            "ride_order_log",
            order(1, driver_id=201, driver_price=D(4)),
            order(2, status=4, driver_price=D(9)),
        )
        assert rows(run("driver_shift_leaderboard").drop("dt")) == [
            (200, 1001, 3, 0, 2),
            (201, 1001, 0, 4, 1),
            (202, -999, 0, 0, 1),
        ]

    def test_night_location_requires_six_pings_and_last_location_requires_one(
        self, run, sources
    ):
        def ping_at(lat, day, hour):
            return make_ping(5, epoch(day, hour), lat=D(lat), lng=D(3))

        home = [ping_at("-6.00005", 2, 1)] * 6
        depot = [ping_at("7", 3, 2)] * 5
        sources.add(
            "driver_pings",
            *home,
            *depot,
            ping_at("8", 14, 12),
            ping_at("9", 15, 12),
            ping_at("1", 15, 4),
        )
        assert rows(
            run("driver_frequent_places"), "kind", "place_rank", "lat", "pings"
        ) == [("last", 1, 1, 1), ("last", 2, 9, 1), ("night", 1, D("-6.0001"), 6)]


class TestGrowth:
    def test_advert_reach_counts_all_events_and_distinct_visitors(self, run, sources):
        names = ["banner_window_show"] * 2 + [
            "banner_window_close_click",
            "Banner_window_show",
        ]
        upload = make_upload("1", utc(10), *(make_app_event(name, 0) for name in names))
        sources.add("app_uploads", upload | {"ip": "a"}, upload | {"ip": "a"}, upload)
        assert rows(run("advert_event_reach").drop("dt")) == [
            ("banner_window", "close_click", 3, 1),
            ("banner_window", "show", 6, 1),
        ]

    def test_version_adoption_counts_users_up_to_local_midnight(self, run, sources):
        specs = [
            ("1", utc(8, 22), "iOS"),
            ("2", utc(8, 23), "ios"),
            ("", utc(15), "IOS"),
        ]
        specs += [("3", utc(15, 22), "ios"), ("4", utc(15, 23), "ios")]
        uploads = (
            make_upload(uid, ts, platform=name, app_version="2")
            for uid, ts, name in specs
        )
        sources.add("app_uploads", *uploads, make_upload("5", utc(9), app_version=""))
        assert rows(run("app_version_adoption")) == [
            ("passenger", "ios", "2", utc(8, 22), 3, 1, 2, 3)
        ]

    def test_login_expires_from_rolling_window_after_seven_days(self, run, sources):
        sources.add(
            "user_log", user(1), user(2, user_role="agent", register_time=utc(9))
        )
        sources.add("app_uploads", login(1, utc(2)), login(2, utc(9)), login(3, utc(9)))
        metrics_df = run("login_metric_rows").filter("user_role = 'ALL'")
        actual = {
            row[:2]: row[2] for row in rows(metrics_df, "metric", "dt", "metric_value")
        }
        assert len(actual) == 4 * 52
        expected = {
            "login_users_1d": [0, 1, 0],
            "login_users_7d": [1, 1, 1],
            "login_users_30d": [1, 2, 2],
            "registered_users": [1, 2, 2],
        }
        for metric, counts in expected.items():
            assert [actual[metric, jan(day)] for day in (8, 9, 10)] == counts

    def test_exports_only_labelled_users_with_mobile_number(self, run, sources):
        sources.add(
            "user_log",
            user(100, mobile="01", register_time=utc(8, 23)),
            user(101, mobile="02"),
            user(102, mobile="03"),
            user(103, register_time=utc(12)),
        )
        logins = [(100, 8), (100, 9), (101, 8), (101, 15), (102, 7), (102, 8)]
        sources.add(
            "app_uploads", *(login(user_id, utc(day)) for user_id, day in logins)
        )
        paid_orders = [order(order_id, user_id=101) for order_id in (2, 3)]
        sources.add("ride_order_log", order(1, status=6), *paid_orders)
        assert rows(run("user_label_export")) == [
            (100, "user_tag_01", "[1,2,4]", 86400),
            (101, "user_tag_02", "[3]", 86400),
        ]

    def test_passenger_retention_requires_same_city(self, run, sources):
        other_city_order = order(2, 7, city_id=1002)
        sources.add(
            "ride_order_log", order(1, 2), other_city_order, order(3, 14), order(4, 15)
        )
        totals_df = run("active_passenger_cohorts").filter(
            "city_id < -999 AND driver_serv_type < 0"
        )
        assert rows(totals_df, "cohort_week", "age", "users", "orders", "gmv") == [
            (date(2024, 12, 30), 0, 1, 1, 10),
            (date(2024, 12, 30), 2, 1, 2, 20),
            (jan(6), 0, 1, 1, 10),
            (jan(13), 0, 1, 2, 20),
        ]


class TestTrade:

    def test_first_order_is_determined_per_buyer_across_suppliers(self, run, sources):
        order_cols = ["o_orderkey", "o_custkey", "o_orderdate"]
        orders = [(1, 7, utc(2)), (2, 7, utc(2)), (3, None, utc(3)), (4, 8, None)]
        line_cols = [
            "l_orderkey",
            "l_suppkey",
            "l_extendedprice",
            "l_returnflag",
            "l_linestatus",
        ]
        lines = [
            (1, 1, 5.0, "R", "F"),
            (1, 1, 5.0, "R", "F"),
            (2, 2, 3.0),
            (3, 2),
            (4, 2, 9.0),
        ]
        sources.add("orders", *(dict(zip(order_cols, row)) for row in orders))
        sources.add("lineitem", *(dict(zip(line_cols, row)) for row in lines))
        sources.add("supplier", {"s_suppkey": 1, "s_name": "One"})
        assert rows(run("supplier_trade_summary").drop("month_start")) == [
            (1, "One", 1, 1, 10, 10, 1, 1, 10),
            (2, None, 2, 1, 3, 0, 0, 0, 0),
        ]
        assert rows(run("retailer_trade_summary")) == [
            (7, jan(1), 2, 2, 13, 10, 10, True)
        ]

    def test_bill_total_counts_distinct_payers_across_scenarios(self, run, sources):
        sources.add(
            "wallet_records",
            make_payment("a", record_type="bill", scenario="power", fee_amount=7),
            make_payment("b", record_type="bill", amount=50),
            make_payment("c"),
        )
        totals_filter = (
            "provider = 'ALL' AND user_role = 'ALL' AND order_status = 'ALL'"
        )
        by_scenario_df = run("bill_payment_cube").filter(totals_filter)
        assert rows(
            by_scenario_df, "scenario", "bills", "amount", "fees", "payers"
        ) == [("-", 1, 50, 0, 1), ("ALL", 2, 1050, 7, 1), ("power", 1, 1000, 7, 1)]

    def test_terminal_total_counts_distinct_terminals_across_statuses(
        self, run, sources
    ):
        sources.add(
            "user_log", user(100, user_role="agent", terminal_id="t", state_name=" ")
        )
        pos_fields = {"record_type": "pos", "terminal_id": "t", "provider": "p"}
        failed_payment = make_payment("b", order_status="FAIL", **pos_fields)
        sources.add("wallet_records", make_payment("a", **pos_fields), failed_payment)
        cube_df = run("terminal_activity_cube")
        assert set(rows(cube_df, "terminals", "agents")) == {(1, 1)}
        assert set(rows(cube_df, "state_name")) == {("-",), ("ALL",)}
        assert rows(cube_df.groupBy("kind", "dt").count()) == [
            ("active", jan(10), 11),
            ("bound", jan(15), 4),
        ]

    def test_both_payment_parties_count_as_active_regardless_of_status(
        self, run, sources
    ):
        sources.add("user_log", user(100), user(101))
        sources.add(
            "wallet_records",
            make_payment(
                "a", 8, scenario="gift", affiliate_id=101, affiliate_type="USER"
            ),
            make_payment(
                "b",
                15,
                order_status="FAIL",
                affiliate_id=101,
                affiliate_type="MERCHANT",
            ),
            make_payment("c", 15, originator_id=999),
        )
        totals_df = run("active_wallet_user_cube").filter(
            "user_role = 'ALL' AND state_name = 'ALL'"
        )
        assert rows(totals_df.drop("user_role", "state_name")) == [
            ("-", 1, 1, 1),
            ("ALL", 1, 1, 2),
            ("gift", 0, 0, 2),
        ]

    def test_loan_report_formats_amounts_percentages_and_durations(self, run, sources):
        loan = {"user_id": 1, "order_status": 81, "terms": 3, "create_time": utc(10)}
        sources.add(
            "loan_orders",
            loan
            | {"order_id": 1, "loan_amount": 123450, "loan_time": utc(11, 15, 2, 3)},
            loan | {"order_id": 2, "terms": 12},
            loan | {"order_id": 3, "order_status": 12, "loan_amount": 5},
        )
        assert rows(run("loan_term_report")) == [
            (
                jan(10),
                1,
                3,
                1,
                0,
                0,
                0,
                "1,234.50",
                "0.00",
                "0.00",
                "0.00",
                "66.67%",
                "27h:2m:03s",
            )
        ]

    def test_date_dimension_weeks_span_year_boundary(self, run, sources):
        due_times = [datetime(2024, 12, 28, 23), datetime(2024, 12, 30, 23)]
        sources.add("loan_instalments", *({"repayment_time": ts} for ts in due_times))
        calendar_df = run("date_dimension")
        assert rows(
            calendar_df, "day_of_year", "week_key", "week_end", "prior_month_dt"
        ) == [
            (364, "202452", date(2024, 12, 29), date(2024, 11, 29)),
            (365, "202501", jan(5), date(2024, 11, 30)),
            (366, "202501", jan(5), date(2024, 11, 30)),
        ]


class TestMonitoring:
    def test_alerts_only_when_order_drop_exceeds_tier_threshold(self, run, sources):
        counts = {
            (1, 3): 100,
            (1, 10): 19,
            (2, 3): 100,
            (2, 10): 20,
            (3, 3): 41,
            (4, 3): 40,
        }
        orders = [city_day for city_day, count in counts.items() for _ in range(count)]
        sources.add(
            "ride_order_log",
            *(order(n, d, city_id=c) for n, (c, d) in enumerate(orders)),
        )
        alerts_df = run("order_drop_alerts").filter(
            f"bucket_start IN ({epoch(10)}, {epoch(10) + 600})"
        )
        assert rows(alerts_df.drop("bucket_start")) == [
            (0, 0, 0, "no_data"),
            (0, 39, 281, "large_drop"),
            (1, 19, 100, "large_drop"),
            (3, 0, 41, "small_drop"),
        ]

    def test_cumulative_finished_orders_reset_at_local_midnight(self, run, sources):
        sources.add("cities", city(1001, serv_types="[2, 2]"))
        late_night_order = order(
            1, create_time=epoch(10, 22, 5), arrive_time=epoch(10, 22, 45)
        )
        sources.add("ride_order_log", late_night_order)
        grid_df = run("order_metric_grid")
        assert grid_df.count() == 2 * 52 * 144
        assert rows(grid_df.filter("orders + finished_today > 0").drop("city_id")) == [
            (epoch(10, 22), -1, 1, 0, 0),
            (epoch(10, 22, 40), -1, 0, 1, 1),
            (epoch(10, 22, 50), -1, 0, 0, 1),
        ]

    def test_reports_missing_hours_in_local_time(self, run, sources):
        hours = [hour for hour in range(48) if hour != 30]
        sources.add(
            "driver_pings",
            *(make_ping(5, epoch(9, 23) + 3600 * hour) for hour in [0, *hours]),
        )
        daily_rows = rows(run("hour_completeness_check"))
        assert len(daily_rows) == 4 * 52
        assert [row[1:] for row in daily_rows if row[2]] == [
            (jan(10), 25, 24, [], True),
            (jan(11), 23, 23, [6], False),
        ]

    def test_single_duplicate_key_passes_only_lenient_check(self, run, sources):
        sources.add(
            "ride_order_log", order(1), order(1), order(1, status=6), order(1, pos=2)
        )
        sources.add("driver_snapshots", *[driver(2), driver(3)] * 2)
        results = {
            table: tuple(metrics)
            for table, *metrics in rows(run("key_uniqueness_check"))
        }
        assert results["ride_order_log"] == (4, 2, 1, 2, 3, False, True)
        assert results["driver_snapshots"] == (4, 2, 2, 2, 2, False, False)
        assert results["shop_orders"] == (0, 0, 0, 0, 0, True, True)

    def test_cancellation_has_weight_five_in_cancel_time_bucket_and_nearest_cell(
        self, run, sources
    ):
        pickup_coords = {"start_lat": D("0.008"), "start_lng": D("0.021")}
        cancelled_order = order(
            1, status=6, cancel_time=epoch(10, 12, 2), **pickup_coords
        )
        sources.add("ride_order_log", cancelled_order, order(2))
        assert rows(run("demand_heatmap")) == [
            (epoch(10), 2, 1, 1, 0, 1),
            (epoch(10, 12, 2), 2, 1, 0, 1, 5),
        ]

    def test_violation_requires_drop_exceeding_latest_rule_threshold(
        self, run, sources
    ):
        days = [3, 3, 3, 10, 10]
        sources.add(
            "shop_orders", *(make_purchase(n, epoch(day)) for n, day in enumerate(days))
        )
        assert rows(
            run("metric_rule_check"), "metric", "observed", "baseline", "violated"
        ) == [
            ("completed", 2, 3, False),
            ("orders", 2, 3, False),
            ("revenue", 20, 30, True),
        ]
