"""Tests for business rules, using small inputs with hand-calculated expected results."""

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
from tests.comparison import list_data_files, rows

JOBS = discover_jobs()
DAY = 86_400
MONDAY_BEFORE_NEW_YEAR = date(2024, 12, 30)


@pytest.fixture
def run(spark, sources, warehouse_dir):
    return lambda name, **options: JOBS[name](
        spark, sources.dir, warehouse_dir, **options
    )


class TestMoney:
    def test_revenue_includes_only_collected_fares(self, run, sources):
        paid = {"pay_status": 1, "pay_amount": D("9.50"), "driver_price": D(8)}
        extras = {
            "tip": D(1),
            "surcharge": D(2),
            "insurance_price": D("0.25"),
            "coupon_amount": D(3),
        }
        sources.add(
            "ride_order_log",
            order(1, pay_mode=2, **paid, **extras),
            order(2, pay_mode=1, driver_id=201, **paid),
            order(3, status=6, cancel_penalty=D("0.50")),
            order(4, pay_mode=2, serv_type=99, **paid),
        )
        metrics = rows(run("ride_revenue_daily").drop("dt", "city_id", "serv_type"))
        assert metrics == [(D("13.75"), D("3.75"), D("6.00"), 2, 2, D(20))]

    def test_fees_round_half_up_and_are_capped(self, run, sources):
        sources.add(
            "wallet_records",
            make_payment("a", record_type="pos", amount=30),
            make_payment("b", record_type="pos", amount=25_000_000),
            make_payment(
                "c", record_type="bill", amount=10_000_002, provider="power_a"
            ),
            make_payment("d", record_type="bill", provider="Power_a"),
            make_payment("e", record_type="pos", order_status="REVERSED"),
        )
        assert rows(
            run("transaction_fee_shares"), "order_no", "provider_share", "network_cost"
        ) == [
            ("a", D("0.11"), D("0.15")),
            ("b", 87_500, 100_000),
            ("c", D("125000.03"), 0),
            ("d", 0, 0),
            ("e", 0, 0),
        ]

    def test_earnings_statement_sums_income_and_all_adjustment_types(
        self, run, sources
    ):
        sources.add(
            "ride_order_log",
            order(1, pay_mode=3, driver_price=D(100), tip=D(5)),
            order(2, driver_price=D(40)),
            order(3, status=4, driver_price=D(999)),
        )
        adjustments = [
            (4, 20),
            (4, 20),
            (14, -7),
            (1, -3),
            (6, -30),
            (18, 0.5),
            (19, 2),
            (None, 1),
        ]
        for reason, amount in adjustments:
            fields = {"driver_id": 200, "amount": amount, "amount_reason": reason}
            sources.add("server_log", message("driver_adjustment", utc(10), **fields))
        assert rows(run("driver_earnings_statement")) == [
            (200, jan(10), 100, 40, 5, 20, -7, -3, -30, D("0.5"), 3, D("128.5"))
        ]

    def test_savings_day_cutoff_is_7pm_local_time(self, run, sources):
        entries = [
            ("1001", 500, utc(9, 17, 59, 59)),
            ("1002", 700, utc(9, 18)),
            ("1003", 9, utc(10)),
        ]
        sources.add("user_log", user(100))
        for savings_type, amount, create_time in entries:
            fields = {
                "savings_type": savings_type,
                "amount": amount,
                "create_time": create_time,
            }
            sources.add(
                "wallet_records",
                make_payment(savings_type, record_type="savings", **fields),
            )
        assert rows(
            run("savings_ledger_report").filter("user_role = 'ALL'").drop("user_role")
        ) == [(jan(9), 500, 1, 0, 0, 0, 1, 500), (jan(10), 0, 0, 700, 1, 9, 1, -191)]

    def test_overdue_threshold_is_exclusive(self, run, sources):
        loans = (
            {"order_id": order_id, "order_status": 81, "loan_time": utc(1)}
            for order_id in range(4)
        )
        sources.add("loan_orders", *loans)
        for order_id, (due_day, status, paid_day) in enumerate(
            [(13, 1, None), (12, 2, None), (5, 3, 8), (5, 3, 9)]
        ):
            times = {
                "repayment_time": utc(due_day),
                "real_repayment_time": paid_day and utc(paid_day),
            }
            instalment = {
                "id": order_id,
                "order_id": order_id,
                "current_period": 1,
                "repayment_status": status,
            }
            sources.add("loan_instalments", instalment | times)
        cube = run("overdue_vintage_cube").filter(
            "grain = 'day' AND threshold IN (0, 3)"
        )
        assert rows(cube.drop("grain", "period_start")) == [
            (0, 4, 4, 2, 4, 4, 0.5, 1.0),
            (3, 4, 3, 1, 3, 2, 1 / 3, 2 / 3),
        ]

    def test_role_change_is_not_retroactive(self, run, sources):
        sources.add(
            "user_log",
            user(100, day=9),
            user(100, day=11, pos=2, user_role="agent", bd_id=60),
        )
        for day in (8, 10, 11):
            account = {
                "account_id": 1,
                "user_id": 100,
                "account_type": "cash",
                "balance": 1234,
            }
            sources.add("account_balances", *[account | {"dt": jan(day)}] * 2)
            self_transfer = make_payment(
                str(day), day, affiliate_id=100, affiliate_type="USER"
            )
            sources.add("wallet_records", self_transfer)
        assert rows(
            run("account_balance_report"), "dt", "total", "customer_cash", "agent_total"
        ) == [
            (jan(10), D("12.34"), D("12.34"), 0),
            (jan(11), D("12.34"), 0, D("12.34")),
        ]
        assert rows(run("agent_daily_trade")) == [
            (jan(11), 100, "transfer", 60, 2, 2000)
        ]

    def test_mean_balance_uses_only_days_with_an_account_snapshot(self, run, sources):
        sources.add("user_log", user(1), user(2))
        balances = [
            (1, 1, "cash", 100),
            (1, 2, "cash", None),
            (1, 3, "savings", 500),
            (2, 1, "cash", -9),
        ]
        for user_id, day, account_type, balance in balances:
            account = {
                "account_id": user_id,
                "user_id": user_id,
                "account_type": account_type,
                "balance": balance,
            }
            sources.add("account_balances", account | {"dt": jan(day)})
        metrics = rows(
            run("wallet_period_close").filter("user_role = 'ALL'"),
            "metric",
            "metric_value",
        )
        assert metrics == [
            ("mean_balance", 200),
            ("mean_cash", 50),
            ("mean_savings", 500),
        ]

    def test_reversal_does_not_change_earlier_hours(self, run, sources, warehouse_dir):
        sources.add("user_log", user(100, bd_id=60))
        sources.add(
            "staff_snapshots",
            {"staff_id": 60, "dt": jan(10), "leader_id": 60, "job_level": 6},
        )
        sale = {"record_type": "pos", "create_time": utc(10, 19)}
        sources.add(
            "wallet_records",
            make_payment("a", update_time=utc(10, 19, 5), **sale),
            make_payment("a", update_time=utc(10, 21), order_status="REVERSED", **sale),
            make_payment("b", update_time=utc(10, 22, 59, 59), amount=7, **sale),
        )
        report = rows(
            run("manager_intraday_report"), "hour_start", "pos_count", "pos_amount"
        )
        assert report == [
            (utc(10, 20), 1, 1000),
            (utc(10, 21), 1, 1000),
            (utc(10, 23), 1, 7),
        ]

        partition_path = f"{warehouse_dir}/report/manager_intraday/dt=2025-01-10/hr=20"
        files_before = list_data_files(partition_path)
        rerun = run(
            "manager_intraday_report", first_hour=utc(10, 20), last_hour=utc(10, 21)
        )
        assert (
            rows(rerun, "hour_start") == [(utc(10, 21),)]
            and list_data_files(partition_path) == files_before
        )
        (export_file,) = list_data_files(f"{warehouse_dir}/export/manager_intraday")
        assert len(export_file.read_text().splitlines()) == 1 + len(report)


class TestRides:
    def test_daily_fact_includes_updates_up_to_one_hour_past_midnight(
        self, run, sources
    ):
        offsets = {
            "take_time": 20,
            "wait_time": 200,
            "pickup_time": 260,
            "arrive_time": 900,
        }
        trip = {name: epoch(10) + secs for name, secs in offsets.items()}
        sources.add("cities", city(1001, country_code="XA"))
        sources.add(
            "ride_order_log",
            order(1, status=4, landed_hour=utc(10, 23), **trip),
            order(
                1, pos=2, landed_hour=utc(11, 0), finish_time=epoch(10) + 960, **trip
            ),
            order(2, status=6, cancel_role=1, driver_id=0, city_id=None),
        )
        assert rows(run("ride_order_fact_daily").drop("dt")) == [
            (1, 1001, 4, "XA", 0, 1, 1, 0, None, 20, 240, 60, 640, 880, 0),
            (2, -999, 6, "nal", 0, 0, 0, 0, "passenger_before", 0, 0, 0, 0, 0, 0),
        ]

    def test_offer_rates_count_only_offered_orders(self, run, sources):
        sources.add(
            "ride_order_log",
            *(order(order_id, take_time=epoch(10)) for order_id in (1, 7, 8)),
        )
        for order_id in (1, 2):
            push = message(
                "dispatch_push_driver", utc(10), order_id=order_id, driver_id=200
            )
            sources.add("server_log", push)
        actions = [("show", 1), ("click", 1), ("click", 7)]
        events = (
            make_app_event(f"accept_order_{action}", epoch(10), order_id=order_id)
            for action, order_id in actions
        )
        sources.add(
            "app_uploads", make_upload("200", utc(10), *events, app_name="driver")
        )
        metric_columns = ["pushed", "won", "win_rate", "shown", "clicked", "click_rate"]
        assert rows(run("driver_offer_response"), *metric_columns) == [
            (2, 3, 0.5, 1, 2, 1.0)
        ]

    def test_applicants_are_not_attributed_to_former_promoter(self, run, sources):
        # The phone number is synthetic test data.
        sources.add(
            "driver_snapshots", driver(5, signup_time=epoch(3), promoter_phone="0123")
        )
        for day, staff_id, mobile, expected_promoter_id in [
            (9, 7, "0123", 7),
            (10, 8, None, 0),
        ]:
            sources.add(
                "staff_snapshots",
                {"staff_id": staff_id, "dt": jan(day), "mobile": mobile},
            )
            funnel = run("driver_onboarding_funnel")
            assert rows(funnel, "promoter_id", "applicants") == [
                (-10000, 1),
                (expected_promoter_id, 1),
            ]

    def test_driver_cohorts_span_year_boundary(self, run, sources):
        trips = [(200, -8), (201, -8), (200, 7), (200, 7)]
        for order_id, (driver_id, day) in enumerate(trips):
            sources.add(
                "ride_order_log",
                order(order_id, driver_id=driver_id, create_time=epoch(1) + day * DAY),
            )
        market_filter = "city_id = 1001 AND driver_serv_type = 1"
        active_df = run("active_retention_cohorts").filter(
            f"side = 'driver' AND age > 0 AND {market_filter}"
        )
        expected = [
            ("month", date(2024, 12, 1), 1, 1, 2),
            ("week", date(2024, 12, 23), 2, 1, 2),
        ]
        assert (
            rows(active_df, "grain", "cohort_start", "age", "people", "orders")
            == expected
        )
        new_drivers_df = run("new_driver_cohorts").filter(
            f"grain <> 'day' AND age > 0 AND {market_filter}"
        )
        assert (
            rows(new_drivers_df, "grain", "cohort_start", "age", "drivers", "orders")
            == expected
        )


class TestGrowth:
    def test_earlier_rides_are_counted_from_invitation_date(self, run, sources):
        sources.add("user_log", user(1, city_id=1), user(100, city_id=2))
        for invitation_id, day in enumerate((5, 5, 6)):
            invitation = {
                "invitation_id": invitation_id,
                "inviter_id": 1,
                "invitee_id": 100,
            }
            sources.add(
                "user_invitations",
                invitation | {"invite_time": epoch(day), "award": D(3)},
            )
        sources.add("ride_order_log", order(1, day=3, status=6), order(2, day=6))
        report = run("user_invitation_report").filter(
            "dt BETWEEN '2025-01-04' AND '2025-01-06'"
        )
        assert rows(report) == [
            (jan(4), 1, 0, 0, 0, 0, 0, 0),
            (jan(4), 2, 0, 0, 0, 0, 0, 0),
            (jan(5), 1, 1, 0, 6, 0, 0, 0),
            (jan(5), 2, 0, 1, 0, 0, 1, 0),
            (jan(6), 1, 1, 0, 3, 0, 0, 0),
            (jan(6), 2, 0, 1, 0, 1, 2, 1),
        ]

    def test_void_invitation_earns_no_award(self, run, sources):
        referral_fields = {
            "signup_time": epoch(2),
            "register_time": epoch(3),
            "signup_channel": "friend",
        }
        sources.add(
            "driver_snapshots",
            driver(2),
            driver(200, **referral_fields),
            driver(9, signup_time=epoch(2)),
        )
        invitation = {"inviter_id": 2, "invite_time": epoch(2), "award": D(50)}
        sources.add(
            "driver_invitations",
            invitation | {"is_void": 0},
            invitation | {"is_void": 1},
        )
        sources.add("ride_order_log", order(1), order(2, driver_id=9))
        assert rows(run("driver_invitation_report")) == [
            (jan(1), 1001, 1, 50, 2, 1, 1, 1, 1, 1)
        ]

    def test_user_device_pair_is_retained_when_device_changes_user(self, run, sources):
        february = datetime(2025, 2, 20)
        for user_id, upload_time in [("1", utc(9)), ("guest", february), ("1", utc(3))]:
            sources.add(
                "app_uploads",
                make_upload(
                    user_id, upload_time, make_app_event("active", 0), device_id="d"
                ),
            )
            user_devices_df = run("user_device_register")
        assert rows(user_devices_df) == [
            ("1", "d", utc(9), 2, 1),
            ("guest", "d", february, 2, 1),
        ]
        assert rows(run("device_last_seen_snapshot")) == [
            ("d", utc(3), february, "guest")
        ]

    def test_snapshots_include_last_day_of_data(self, run, sources):
        sources.add("user_log", user(100), user(101, register_time=utc(31)))
        sources.add(
            "wallet_records",
            make_payment("a", day=20, order_status="FAIL"),
            make_payment("b", day=31),
        )
        sources.add("driver_snapshots", driver(200))
        sources.add(
            "ride_order_log",
            *(order(day, day, driver_price=D(7)) for day in (27, 30, 31)),
        )
        assert rows(run("last_transaction_snapshot"), "user_id", "order_no") == [
            (100, "b")
        ]
        user_columns = [
            "dt",
            "registered",
            "new_users",
            "first_time_payers",
            "activation_rate",
        ]
        assert set(rows(run("user_registration_report"), *user_columns)) == {
            (jan(31), 2, 1, 1, 0.5)
        }
        driver_columns = ["last_trip_dt", "trips", "earnings", "longest_streak"]
        assert rows(run("driver_portrait"), *driver_columns) == [(jan(31), 3, 21, 2)]


class TestDelivery:
    def test_weekday_baseline_always_divides_by_four_and_rounds_half_up(
        self, run, sources
    ):
        refunded = {"order_status": -1, "refund_status": 1}
        sources.add(
            "shop_orders",
            make_purchase(1, epoch(1)),
            make_purchase(2, epoch(8)),
            make_purchase(3, epoch(15), user_id=101, coupon_amount=D(2)),
            make_purchase(4, epoch(15), shop_id=None, **refunded),
            make_purchase(5, epoch(15), cancel_from="shop", **refunded),
            make_purchase(6, epoch(15), cancel_from="admin", **refunded),
        )
        assert rows(run("delivery_overview_daily"))[-1] == (
            jan(15),
            4,
            2,
            1,
            1,
            1,
            1,
            1,
            10,
            2,
            1,
            1,
            1,
            1,
            0,
            0.25,
            0.2,
        )

    def test_buyer_returning_in_another_city_counts_as_retained(self, run, sources):
        sources.add(
            "shop_orders",
            make_purchase(1, epoch(1) - DAY),
            make_purchase(2, epoch(2), city_id=1002),
            make_purchase(3, epoch(7), city_id=1002),
            make_purchase(4, epoch(7), user_id=101, shop_id=None),
        )
        retention_df = run("shop_period_retention").filter(
            "period_start = '2025-01-06' AND age = 1"
        )
        assert rows(retention_df.drop("grain", "period_start", "age")) == [
            (1001, MONDAY_BEFORE_NEW_YEAR, 1, 1, 1, 1),
            (1002, MONDAY_BEFORE_NEW_YEAR, 1, 0, 1, 1),
        ]
        buyers_df = run("new_and_returning_buyers").filter(
            "grain = 'month' AND city_id = -10000"
        )
        assert rows(buyers_df, "period_start", "new_buyers", "returning_buyers") == [
            (date(2024, 12, 1), 1, 0),
            (jan(1), 1, 1),
        ]


@pytest.mark.parametrize(
    ("name", "law"),
    [
        (
            "transaction_period_summary",
            """SELECT count(DISTINCT n, amount, fees) = 1 FROM (
                SELECT sum(transactions) n, sum(amount) amount, sum(fees) fees
                FROM {result} GROUP BY grain)""",
        ),
        (
            "unpaid_order_debts",
            """SELECT count(DISTINCT n, amount) = 1 FROM (
                SELECT sum(orders) n, sum(amount) amount FROM {result} GROUP BY side)""",
        ),
        (
            "active_retention_cohorts",
            """SELECT every(peaks) FROM (
                SELECT max(people) = min_by(people, age) peaks FROM {result}
                GROUP BY side, grain, cohort_start, city_id, driver_serv_type)""",
        ),
        (
            "change_history_hourly",
            """SELECT max(history_rows) = sum(new_rows)
                AND max_by(history_orders, landed_hour) = max(history_orders) FROM {result}""",
        ),
        (
            "driver_offer_response",
            "SELECT every(win_rate BETWEEN 0 AND 1 AND click_rate BETWEEN 0 AND 1) FROM {result}",
        ),
    ],
)
def test_invariants_hold_on_edge_case_rows(spark, awkward_dir, name, law):
    assert spark.sql(law, result=JOBS[name](spark, awkward_dir)).first()[0]
