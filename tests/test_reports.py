"""Test jobs that have no SQL definition and size limits that small datasets never reach."""

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import aes_encrypt, lit

from tallyhouse.functions.days import DayRange
from tallyhouse.plans import layers
from tallyhouse.plans.catalogue import discover_jobs
from tallyhouse.plans.definitions import load_sql_definition
from tallyhouse.plans.drivers.work import rank_in_city
from tallyhouse.plans.ingestion.refresh import stored_view_refresh
from tallyhouse.plans.payments.bonuses import bonus_programme_report
from tallyhouse.plans.payments.cards import (
    card_channel_outcomes,
    summarise_channel_outcomes,
)
from tallyhouse.plans.payments.facts import payment_layer_refresh
from tallyhouse.plans.payments.merchants import (
    SALES_CHAIN_COLUMNS,
    merchant_target_report,
)
from tallyhouse.plans.payments.users import active_users_approximate
from tallyhouse.plans.quality.checks import (
    require_volume_check_passed,
    volume_drop_check,
)
from tallyhouse.plans.rides.overview import global_operations_overview
from tallyhouse.plans.risk.fraud import unpaid_order_debts
from tallyhouse.plans.risk.trips import MAX_TRACK_POINTS, trip_trajectory_export
from tallyhouse.plans.warehouse import DataQualityError, Warehouse
from tests.awkward import EdgeCaseGenerator
from tests.builders import (
    city,
    epoch,
    jan,
    order,
    make_payment,
    make_sale,
    make_staff,
    user,
    utc,
)
from tests.comparison import assert_matches_sql, assert_same_rows, connect_duckdb, rows


def test_resolves_issuers_from_encrypted_card_numbers(spark, frame, sources):
    # The key, card numbers and corrupted ciphertexts are synthetic test data.
    key = "sixteen byte key"
    card_numbers = ["9900020000000001", "9900030000000001", "1234560000000001"]
    ciphertext = F.hex(aes_encrypt("n", lit(key), lit("ECB"), lit("PKCS")))
    card_a, card_b, unknown_card = (
        row[0]
        for row in frame("n string", *zip(card_numbers)).select(ciphertext).collect()
    )
    issuers = {card_a: "bank_a", card_b.lower(): "bank_b"}
    cards = [
        *issuers,
        unknown_card,
        card_a[:-1],
        card_a[:32],
        f"{card_a[:-2]}zz",
        "AB" * 16,
        "",
        None,
    ]
    response_classes = {"00": "approved", "51": "customer", "96": "bank"}

    generator = EdgeCaseGenerator(5)
    records = [
        generator.wallet_records(n) | {"card_no_encrypted": generator.choice(cards)}
        for n in range(900)
    ]
    sources.add("wallet_records", *records, *records[:90])
    latest_by_order = {
        row["order_no"]: row
        for row in sorted(records, key=lambda row: row["update_time"])
    }
    amounts_by_group = defaultdict(list)
    for row in latest_by_order.values():
        if row["record_type"] in ("card_topup", "cash_to_card"):
            day = (row["create_time"] + timedelta(hours=1)).date()
            channel = row["provider"] or "-", issuers.get(row["card_no_encrypted"], "-")
            outcome = row["order_status"], response_classes.get(
                row["response_code"], "other"
            )
            amounts_by_group[day, *channel, *outcome].append(row["amount"])

    expected = [
        (*group, len(amounts), sum(amounts))
        for group, amounts in amounts_by_group.items()
    ]
    assert {row[2] for row in expected} == {"bank_a", "bank_b", "-"}
    assert_same_rows(
        card_channel_outcomes(spark, sources.dir, card_key=key).collect(), expected
    )


def test_card_key_is_required_and_not_exposed_in_query_plans(
    spark, sources, warehouse, capsys
):
    key = "sixteen byte key"  # Dummy key for testing.
    sources.add(
        "wallet_records",
        make_payment("a", record_type="card_topup", card_no_encrypted="AB" * 16),
    )
    outcomes_df = summarise_channel_outcomes(layers.transactions(warehouse), key)
    outcomes_df.collect()
    for mode in ("extended", "formatted", "codegen"):
        outcomes_df.explain(mode)
    plans = capsys.readouterr().out.lower()
    assert "decrypt" in plans and key not in plans and key.encode().hex() not in plans
    with pytest.raises(ValueError, match="card_key"):
        card_channel_outcomes(spark, sources.dir)


@pytest.mark.parametrize("tables", ["awkward_dir", "larger_sample_dir"])
def test_approximate_active_user_counts_are_within_tolerance(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    exact_counts_sql = """
        SELECT (create_time + INTERVAL 1 HOUR)::DATE + later::INT AS dt, kind, days,
               count(DISTINCT originator_id)
        FROM (SELECT *, unnest(range(days)) AS later
              FROM (SELECT *, unnest([1, 7, 30]) AS days
                    FROM (SELECT *, unnest([record_type, 'ALL']) AS kind FROM wallet_records)))
        WHERE originator_id IS NOT NULL AND dt <= DATE '2025-01-15'
        GROUP BY ALL
    """
    with connect_duckdb(source_dir) as connection:
        exact_counts = {
            row[:3]: row[3] for row in connection.sql(exact_counts_sql).fetchall()
        }
    estimates = {
        row[:3]: row[3] for row in rows(active_users_approximate(spark, source_dir))
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - count) <= max(1, 0.03 * count)
        for key, count in exact_counts.items()
    )


def test_long_trajectory_is_truncated_but_counts_all_points(spark, sources):
    sources.add("ride_order_log", order(5))
    pings = [
        {"order_id": 5, "ping_time": epoch(10) + n // 3, "lat": n % 3 - 1, "lng": 0}
        for n in reversed(range(MAX_TRACK_POINTS + 500))
    ]
    sources.add("driver_pings", *pings, *pings[:50])
    tracks_df = trip_trajectory_export(spark, sources.dir)
    assert rows(tracks_df, "points", "total_points") == [
        (MAX_TRACK_POINTS, MAX_TRACK_POINTS + 500)
    ]
    assert_matches_sql(
        tracks_df, load_sql_definition(trip_trajectory_export), sources.dir
    )


def test_unpaid_order_ids_are_sorted_across_blocks(spark, sources):
    ids = [9, 10, 2**20, 10**7, 10**12]
    sources.add(
        "ride_order_log", *(order(order_id, status=4) for order_id in reversed(ids))
    )
    debts_df = unpaid_order_debts(spark, sources.dir)
    assert rows(debts_df, "order_ids") == [(",".join(map(str, ids)),)] * 2


def test_city_ranks_are_correct_across_earnings_and_id_blocks(frame):
    expected_order = [
        (8, "1.01"),
        (9, "1"),
        (7, "0.01"),
        (5, "0"),
        (10**6, "0"),
        (1, "-0.01"),
        (2, "-1"),
    ]
    shifts_df = frame(
        "dt date, city_id bigint, driver_id bigint, earnings decimal(20,2)",
        *(
            (jan(1), 1, driver_id, Decimal(earnings))
            for driver_id, earnings in expected_order
        ),
    )
    ranked_rows = rows(rank_in_city(shifts_df), "city_rank", "driver_id")
    assert ranked_rows == [
        (rank, driver_id) for rank, (driver_id, _) in enumerate(expected_order, 1)
    ]


def test_downstream_jobs_require_passing_volume_check(spark, sources, warehouse):
    sources.add(
        "wallet_records",
        make_payment("a", day=1),
        make_payment("b", day=8),
        make_payment("c", day=2),
    )
    volume_drop_check(spark, sources.dir, warehouse.root, DayRange(jan(8), jan(9)))
    require_volume_check_passed(warehouse, "wallet_records", jan(8))
    for empty_or_unchecked_day in (jan(9), jan(10)):
        with pytest.raises(DataQualityError):
            require_volume_check_passed(
                warehouse, "wallet_records", empty_or_unchecked_day
            )
    for refresh_job in (payment_layer_refresh, stored_view_refresh):
        with pytest.raises(DataQualityError, match="2025-01-09"):
            refresh_job(spark, sources.dir, warehouse.root)
    assert not warehouse.table(layers.PAYMENTS.name).exists()


def test_merchant_scorecards(spark, sources):
    sources.add(
        "wallet_records",
        make_sale("a", 3, buyer=1),
        make_sale("b", 7, buyer=1),
        make_sale("c", 7, buyer=2, amount=2000),
        make_sale("d", 7, buyer=3, order_status="FAIL"),
        make_sale("e", 7, buyer=2),
        make_sale("f", 2, buyer=4, merchant=9),
        make_sale("g", 3, buyer=4),
    )
    sources.add(
        "user_log", user(8, city_id=1, bd_id=60), user(9, day=15, user_role="merchant")
    )
    sources.add("cities", city(1, country_code="XA"))
    for day, leader in ((5, 10), (7, 11)):
        sources.add(
            "staff_snapshots",
            make_staff(60, day, leader_id=leader),
            make_staff(leader, day, 1),
        )
    bonus = {"merchant_id": 8, "amount": 40, "used_amount": 30, "create_time": utc(7)}
    earlier_override = {"used_amount": 2, "create_time": utc(4)}
    overrides = [{"merchant_id": None}, {"used_amount": None}, earlier_override]
    sources.add(
        "merchant_bonuses", bonus, *(bonus | override for override in overrides)
    )

    scorecards_df = merchant_target_report(spark, sources.dir)
    metrics = [
        "created",
        "paid",
        "gmv",
        "buyers",
        "new_buyers",
        "returning_buyers",
        "bonus_used",
    ]
    merchant_df = scorecards_df.filter("merchant_id = 8 AND country_code = 'XA'")
    assert rows(merchant_df, "grain", "period_start", "level_1_id", *metrics) == [
        ("day", jan(3), 10, 2, 2, 2000, 2, 1, 1, 0),
        ("day", jan(4), 10, 0, 0, 0, 0, 0, 0, 2),
        ("day", jan(7), 11, 4, 3, 4000, 2, 1, 2, 30),
        ("month", jan(1), 10, 2, 2, 2000, 2, 1, 1, 2),
        ("month", jan(1), 11, 4, 3, 4000, 2, 1, 2, 30),
        ("week", date(2024, 12, 30), 10, 2, 2, 2000, 2, 1, 1, 2),
        ("week", jan(6), 11, 4, 3, 4000, 2, 1, 2, 30),
    ]
    other_merchants_df = scorecards_df.filter("merchant_id <> 8 AND grain = 'day'")
    assert rows(other_merchants_df, "period_start", "city_id", "created") == [
        (jan(2), -999, 1),
        (jan(15), -999, 0),
    ]


def test_used_bonus_is_attributed_once_to_buyers_next_sale(spark, sources):
    sources.add(
        "wallet_records",
        make_sale("before", 6, buyer=1),
        make_sale("failed", 7, buyer=1, order_status="FAIL"),
        make_sale("marked", 7, buyer=1, merchant=9, amount=5000),
        make_sale("next", 7, buyer=1),
        make_sale("other", 7, buyer=2, amount=3000),
        make_sale("unknown", 7, buyer=None),
    )
    bonus = {"user_id": 1, "amount": 40, "used_amount": 30, "create_time": utc(7)}
    unused_bonus = bonus | {"user_id": 2, "used_amount": 0, "merchant_id": 8}
    bonus_records = (
        row | {"bonus_id": n} for n, row in enumerate([bonus, bonus, unused_bonus])
    )
    sources.add("merchant_bonuses", *bonus_records)
    assert rows(
        bonus_programme_report(spark, sources.dir).drop(*SALES_CHAIN_COLUMNS)
    ) == [
        (jan(6), 0, 0, 0, 0, 0, 0, 0, 1, 1, 1000, None),
        (jan(7), 3, 2, 120, 60, 1, 1, 5000, 3, 2, 5000, 2500.0),
    ]


@pytest.fixture(scope="module")
def overview(spark, awkward_dir):
    return global_operations_overview(spark, awkward_dir)


class TestOverview:
    """Reconcile the overview with the SQL definitions of the detailed reports."""

    @pytest.mark.parametrize(
        ("report", "key", "columns"),
        [
            (
                "passenger_cube_daily",
                ["city_id", "serv_type"],
                {
                    name: name
                    for name in ("ordering_users", "first_finish_users", "new_user_gmv")
                },
            ),
            (
                "supply_utilisation_cube",
                ["city_id", "serv_type"],
                {"online_drivers": "online_drivers", "billed_share": "billed_share"},
            ),
            (
                "ride_revenue_daily",
                ["city_id", "serv_type"],
                {
                    "gmv": "gmv",
                    "passenger_subsidy": "subsidy",
                    "commission": "commission",
                },
            ),
            (
                "order_funnel_cube",
                ["city_id", "serv_type"],
                {
                    f"{stage}_orders": stage
                    for stage in ("broadcast", "shown", "accepted", "paid")
                },
            ),
            (
                "city_weather_daily",
                ["city_id"],
                {"weather": "weather", "wet_orders": "wet_orders"},
            ),
            (
                "operations_report_daily",
                ["city_id"],
                {"orders": "orders", "usual_finished_orders": "weekday_baseline"},
            ),
        ],
    )
    def test_metrics_match_detailed_reports(
        self, overview, awkward_dir, report, key, columns
    ):
        select_list = ", ".join(["dt", *key, *columns.values()])
        with connect_duckdb(awkward_dir) as connection:
            detailed_report = connection.sql(
                load_sql_definition(discover_jobs()[report])
            )
            if "driver_serv_type" in detailed_report.columns:
                detailed_report = detailed_report.filter("driver_serv_type = -10000")
            expected = detailed_report.select(select_list).fetchall()
        filtered_df = overview.filter("city_id <> -10000 OR country_code = 'ALL'")
        if "serv_type" not in key:
            filtered_df = filtered_df.filter("serv_type = -10000")
        key_length = len(key) + 1
        actual_by_key = {
            row[:key_length]: row for row in rows(filtered_df, "dt", *key, *columns)
        }
        assert expected
        assert_same_rows(
            (actual_by_key[row[:key_length]] for row in expected), expected
        )

    def test_new_users_sum_to_total_user_count(self, spark, overview, awkward_dir):
        totals_df = overview.filter("country_code = 'ALL' AND serv_type = -10000")
        user_count = layers.users(Warehouse(spark, awkward_dir)).count()
        assert totals_df.agg(F.sum("new_users")).first()[0] == user_count

    def test_date_range_run_matches_filtered_full_run(
        self, spark, overview, awkward_dir
    ):
        days = DayRange(jan(9), jan(15))
        date_range_df = global_operations_overview(spark, awkward_dir, days=days)
        assert_same_rows(
            date_range_df.collect(), overview.filter(days.has_date()).collect()
        )

    def test_country_metrics_sum_to_global_total(self, overview):
        totals_df = overview.filter("city_id = -10000 AND serv_type = -10000")
        metrics = [
            "orders",
            "valid_orders",
            "driver_subsidy",
            "new_users",
            "login_users",
        ]
        country_sums_df = (
            totals_df.filter("country_code <> 'ALL'").groupBy("dt").sum(*metrics)
        )
        assert rows(country_sums_df) == rows(
            totals_df.filter("country_code = 'ALL'"), "dt", *metrics
        )
