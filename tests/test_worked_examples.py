"""Tests for credit, payment and fleet reports on small inputs with hand-calculated results."""

import math
from datetime import date
from decimal import Decimal as D

import pytest

from tallyhouse.plans.catalogue import discover_jobs
from tests.builders import (
    driver,
    epoch,
    jan,
    message,
    order,
    make_payment,
    make_staff,
    user,
    utc,
)
from tests.comparison import assert_same_rows, rows

JOBS = discover_jobs()


@pytest.fixture
def run(spark, sources):
    return lambda name: JOBS[name](spark, sources.dir)


def make_loan_application(
    order_id: int, user_id: int, status: int, **overrides
) -> dict:
    loan = {
        "order_id": order_id,
        "user_id": user_id,
        "order_status": status,
        "terms": 3,
    }
    return {**loan, "create_time": utc(10), **overrides}


class TestCredit:
    def test_instalment_ageing_is_as_of_local_morning_after_run_date(
        self, run, sources
    ):
        def make_instalment(period, due_day, status, paid_at=None, paid_amount=None):
            return {
                "id": period,
                "order_id": 1,
                "current_period": period,
                "month_total_amount": 100,
                "repayment_time": utc(due_day - 1, 23),
                "repayment_status": status,
                "real_repayment_time": paid_at,
                "real_total_amount": paid_amount,
            }

        sources.add(
            "loan_instalments",
            make_instalment(1, 10, 3, utc(10, 22, 59)),
            make_instalment(2, 10, 3, utc(10, 23)),
            make_instalment(3, 10, 3, paid_amount=130),
            make_instalment(4, 15, 1, paid_amount=40),
            make_instalment(5, 16, 1),
        )
        assert rows(
            run("instalment_ageing"), "id", "ageing", "days_late", "outstanding"
        ) == [
            (1, "CLEARED", 0, 0),
            (2, "OVERDUE_CLEARED", 1, 0),
            (3, "OVERDUE", 6, 0),
            (4, "OVERDUE", 1, 60),
        ]

    def test_missing_snapshot_does_not_reset_driver_arrears(self, run, sources):
        repayment_plan = {"plan_amount": D(10), "plan_count": 6, "plan_paid": 2}
        balances = {6: D(-1), 7: None, 8: D(-5), 10: D(-25)}
        snapshots = [
            driver(1, day, balance=balance, **repayment_plan)
            for day, balance in balances.items()
        ]
        sources.add("driver_snapshots", *snapshots, snapshots[-1])
        assert rows(run("driver_repayment_status").drop("driver_id")) == [
            (jan(6), 60, 19, 4.1, 1),
            (jan(7), 60, 20, 0, 0),
            (jan(8), 60, 15, 4.5, 1),
            (jan(10), 60, 0, 6, 2),
        ]

    def test_funnel_counts_distinct_applicants_per_stage_reached(self, run, sources):
        sources.add(
            "loan_orders",
            make_loan_application(1, 1, 12),
            make_loan_application(2, 1, 81, terms=6, loan_amount=1_000_000),
            make_loan_application(3, 2, 32),
            make_loan_application(4, 3, 99),
            make_loan_application(5, 4, 13),
        )
        daily_df = (
            run("loan_approval_funnel")
            .filter("grain = 'day'")
            .drop("grain", "period_start")
        )
        assert_same_rows(
            daily_df.collect(),
            [
                (-10000, 5, 4, 2, 1, 1, 27.12, 0.5, 0.5),
                (3, 4, 4, 1, 0, 0, 0.0, 0.25, 0.0),
                (6, 1, 1, 1, 1, 1, 27.12, 1.0, 1.0),
            ],
        )

    def test_repeated_review_duration_spans_first_start_to_last_end(self, run, sources):
        def make_review(audit_type, start, end):
            timestamps = {
                "create_time": utc(10, 12, start),
                "update_time": end and utc(10, 12, end),
            }
            return {"audit_type": audit_type, **timestamps}

        audits = [
            make_review(1, 5, 10),
            make_review(1, 12, 20),
            make_review(2, 18, None),
        ]
        disbursed_loan = make_loan_application(
            1, 1, 81, audits=audits, pay_time=utc(10, 13), loan_time=utc(10, 15)
        )
        sources.add(
            "loan_orders",
            disbursed_loan,
            make_loan_application(2, 2, 11, audits=[make_review(1, 50, 55)]),
        )
        daily_df = run("loan_stage_turnaround").filter("grain = 'day'")
        assert rows(daily_df) == [("day", jan(10), 2, 1, 5, 15, -2, None, None, 3)]


class TestPayments:
    def test_record_type_determines_counterparty_and_direction(self, run, sources):
        sources.add(
            "user_log", user(100, state_name="  "), user(101, user_role="agent")
        )
        sources.add(
            "wallet_records",
            make_payment("a", affiliate_id=101, fee_amount=5),
            make_payment("b", record_type="pos", terminal_id="T", originator_id=7),
            make_payment("c", record_type="cash_to_card"),
            make_payment("d", record_type="savings"),
        )
        columns = [
            "counterparty",
            "originator_role",
            "state_name",
            "affiliate_role",
            "fee_amount",
        ]
        assert rows(
            run("unified_transaction_fact"), "service", "originator_flow", *columns
        ) == [
            ("Account Recharge", "IN", "T", "-", "-", "-", 0),
            ("Cash to Card", "OUT", "-", "customer", "-", "-", 0),
            ("Transfer of Account", "OUT", "101", "customer", "-", "agent", 5),
        ]

    def test_rollup_credits_each_leader_once_as_of_payment_date(self, run, sources):
        cyclic_hierarchy = make_staff(60, 5, leader_id=30), make_staff(
            30, 5, 3, leader_id=60
        )
        sources.add(
            "staff_snapshots",
            *cyclic_hierarchy,
            make_staff(60, 15, leader_id=10),
            make_staff(10, 15, 1),
        )
        sources.add("user_log", user(100, bd_id=60))
        pos_payments = (
            make_payment(str(day), day, record_type="pos", amount=day)
            for day in (2, 9, 15)
        )
        sources.add("wallet_records", *pos_payments)
        assert rows(
            run("staff_hierarchy_rollup"), "staff_id", "amount_day", "amount_all"
        ) == [(10, 15, 15), (30, 0, 2), (60, 15, 17)]
        flattened_df = run("staff_hierarchy_flatten").filter("staff_id = 60")
        assert rows(flattened_df, "dt", "level_1_id", "level_3_id", "level_6_id") == [
            (jan(5), None, 30, 60),
            (jan(15), 10, None, 60),
        ]

    def test_recall_excludes_terminals_with_possible_recent_payments(
        self, run, sources
    ):
        agents = (user(n, user_role="agent", terminal_id=f"T{n}") for n in range(1, 6))
        transactions = [(1, 9, "T1"), (2, 9, "other"), (3, 9, None), (4, 8, "T4")]
        sources.add("user_log", *agents)
        for agent_id, day, terminal_id in transactions:
            pos_fields = {
                "record_type": "pos",
                "originator_id": agent_id,
                "terminal_id": terminal_id,
            }
            sources.add(
                "wallet_records", make_payment(str(agent_id), day, **pos_fields)
            )
        assert rows(run("idle_terminal_recall"), "terminal_id") == [
            ("T2",),
            ("T4",),
            ("T5",),
        ]

    def test_balance_windows_sum_user_accounts_and_count_only_snapshot_days(
        self, run, sources
    ):
        snapshots = [
            (1, date(2024, 12, 31), 90),
            (1, jan(6), 10),
            (2, jan(6), 20),
            (1, jan(7), None),
        ]
        account_fields = {"user_id": 1, "account_type": "cash"}
        balances = [
            account_fields | {"account_id": n, "dt": day, "balance": b}
            for n, day, b in snapshots
        ]
        sources.add("account_balances", *balances, balances[1])
        assert rows(run("wallet_balance_windows"))[-1] == (
            1,
            "cash",
            jan(7),
            0,
            15,
            40,
            15,
            15,
        )


class TestFleet:
    def test_requests_within_30_minutes_and_1_km_are_duplicates(self, run, sources):
        def make_request(order_id, minute, second, start_lat):
            route = {
                "start_lat": D(start_lat),
                "start_lng": D(0),
                "end_lat": D(1),
                "end_lng": D(1),
            }
            create_time = epoch(10) + 60 * minute + second
            return order(order_id, status=6, create_time=create_time, **route)

        sources.add(
            "ride_order_log",
            make_request(1, 0, 0, "0"),
            make_request(2, 30, 0, "0.008"),
            make_request(3, 31, 0, "0.017"),
            make_request(4, 61, 1, "0.017"),
        )
        metres_per_degree = 6_378_137 * math.pi / 180
        assert_same_rows(
            run("valid_request_marks").collect(),
            [
                (1, 1800, 0.008 * metres_per_degree, 0, 0),
                (2, 60, 0.009 * metres_per_degree, 0, 1),
                (3, 1801, 0, 0, 1),
                (4, None, None, None, 1),
            ],
        )

    def test_fraud_detail_left_joins_distinct_verdicts_to_orders(self, run, sources):
        def make_verdict(order_id, *tags):
            return message("order_risk_tags", utc(10), order_id=order_id, tag_ids=tags)

        sources.add(
            "ride_order_log", order(1, driver_id=1, pickup_time=100, arrive_time=40)
        )
        tag_pair_verdict = make_verdict(1, "T412", "T102")
        sources.add(
            "server_log",
            tag_pair_verdict,
            tag_pair_verdict,
            make_verdict(1, "T102", "x"),
            make_verdict(2, "x", "x", None),
        )
        assert rows(
            run("fraud_order_detail"), "order_id", "is_fraud", "duration_secs"
        ) == [(1, False, -60), (1, True, -60), (2, True, None)]

    def test_tied_drivers_share_rank_and_earliest_streak_is_selected(
        self, run, sources
    ):
        days_by_driver = {2: [6, 7, 9, 10], 3: [6, 6, 6, 8], 4: [12]}
        trips = [
            (driver_id, day)
            for driver_id, trip_days in days_by_driver.items()
            for day in trip_days
        ]
        orders = (
            order(n, day, driver_id=driver_id)
            for n, (driver_id, day) in enumerate(trips)
        )
        sources.add("ride_order_log", *orders, order(99, 8, driver_id=2, status=6))
        weekly_df = run("driver_league_table").filter(
            "grain = 'week' AND city_id = 1001"
        )
        assert rows(weekly_df, "driver_id", "place", "tier", "share_ahead") == [
            (2, 1, 1, 0),
            (3, 1, 1, 0),
            (4, 3, 2, 1),
        ]
        assert rows(run("driver_activity_streaks")) == [
            (2, 4, 2, 2, jan(6)),
            (3, 2, 2, 1, jan(6)),
            (4, 1, 1, 1, jan(12)),
        ]

    def test_malformed_online_slots_are_counted_but_excluded_from_totals(
        self, run, sources
    ):
        slots = ["60|25", "60|25", "0|90", " 1|1", "12345|1", None]
        sources.add(
            "driver_snapshots",
            driver(1, online_slots=slots),
            driver(2, online_slots=[]),
        )
        assert rows(run("driver_online_time")) == [(1, jan(10), 7200, 8400, -1200, 3)]

    def test_lost_tracker_is_reported_once_per_ping_gap(self, run, sources):
        pings = [(epoch(11), None), (epoch(11), D(1)), (epoch(13, 23), D(2))]
        sources.add(
            "driver_pings",
            *({"driver_id": 1, "ping_time": ts, "lat": lat} for ts, lat in pings),
        )
        assert rows(run("lost_tracker_report"), "dt", "lat") == [
            (jan(12), 1),
            (jan(15), 2),
        ]
