"""Test exact bitmap distinct counts and nightly runs that read prior days from rollups."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bitmap_count, date_add

from tallyhouse.functions.days import DayRange, period_start_date
from tallyhouse.operators import bitmaps
from tallyhouse.plans import layers
from tallyhouse.plans.payments.merchants import sales_chain_buyer_reach
from tests.builders import jan, make_sale, make_staff, user, utc
from tests.comparison import rows
from tests.failures import damaged

# IDs at the dense and sparse block boundaries and at the limits of the bigint range.
IDS = [None, 0, 1, 511, 512, 32_767, 32_768, -1, -32_769, 2**62, 2**63 - 1, -(2**63)]
DAYS = DayRange(jan(3), jan(20))


@pytest.fixture(params=[bitmaps.DENSE, bitmaps.SPARSE])
def visits(request, frame):
    rng = random.Random(4)
    records = [
        (rng.choice("aab"), jan(1) + timedelta(rng.randrange(-12, 16)), rng.choice(IDS))
        for _ in range(150)
    ]
    records.append(("late", jan(18), 1))

    def get_ids(key, start_date, end_date):
        return {
            user_id
            for k, day, user_id in records
            if k == key and start_date <= day <= end_date
        } - {None}

    visits_df = frame("k string, dt date, who bigint", *records)
    return (
        bitmaps.build_id_bitmaps(visits_df, ["k", "dt"], "who", request.param),
        get_ids,
    )


def test_counts_to_date_match_python_set_sizes(visits):
    daily_df, get_ids = visits
    grains = {grain: grain for grain in ("day", "week", "month")}
    history_start = jan(1) - timedelta(99)
    expected = [
        (
            day,
            key,
            *(
                len(get_ids(key, period_start_date(day, grain), day))
                for grain in grains
            ),
            len(get_ids(key, history_start, day)),
            *(
                len(get_ids(key, day, day) & get_ids(key, *[day - timedelta(lag)] * 2))
                for lag in (1, 7)
            ),
        )
        for day in DAYS
        for key in ("a", "b", "late")
        if get_ids(key, history_start, day)
    ]
    lags = {"next_day": 1, "next_week": 7}
    counts_df = bitmaps.distinct_counts_to_date(
        daily_df, ["k"], grains | {"ever": None}, lags, DAYS
    )
    assert rows(counts_df) == expected
    totals_df = (
        bitmaps.union_bitmaps(daily_df, ["k"])
        .groupBy("k")
        .agg(F.sum(bitmap_count("bitmap")))
    )
    assert dict(rows(totals_df))["b"] == len(get_ids("b", history_start, DAYS.last))


def test_counts_to_date_cover_all_bit_positions_and_31_day_month(frame):
    records = [
        *((jan(1), user_id) for user_id in range(130)),
        (jan(31), 7),
        (jan(31), 64),
        (jan(31), 130),
    ]
    records += [(jan(day), 0) for day in range(2, 31)]
    daily_df = bitmaps.build_id_bitmaps(
        frame("dt date, who bigint", *records), ["dt"], "who", bitmaps.SPARSE
    )
    grains = {"day": "day", "week": "week", "month": "month", "ever": None}
    lags = {"next_day": 1, "next_month": 30}
    counts_df = bitmaps.distinct_counts_to_date(
        daily_df, [], grains, lags, DayRange.ending(jan(31))
    )
    assert rows(counts_df) == [(jan(31), 3, 4, 131, 131, 0, 2)]


def test_trailing_window_counts_match_python_set_sizes(visits):
    daily_df, get_ids = visits
    expected_ids = {
        (day, k): get_ids(k, day - timedelta(2), day)
        for day in DAYS
        for k in ("a", "b", "late")
    }
    counts_df = bitmaps.window_distinct_counts(
        daily_df, ["k"], {"3d": date_add("dt", 2)}, DAYS, "n"
    )
    assert rows(counts_df) == [
        (*group_key, "3d", len(ids)) for group_key, ids in expected_ids.items() if ids
    ]


def test_buyer_reach_reflects_late_payment_merchant_and_staff_updates(
    spark, sources, warehouse
):
    def run_reach_report(day, reprocess_from=None):
        layers.PAYMENTS.refresh(warehouse)
        with damaged(layers.PAYMENTS.table(warehouse), before=reprocess_from or jan(1)):
            run_days = DayRange.ending(jan(day))
            report_df = sales_chain_buyer_reach(
                spark, sources.dir, warehouse.root, run_days
            )
        metrics = [
            "buyers",
            "buyers_week",
            "buyers_ever",
            "retained_7d",
            "busy_merchants",
        ]
        return rows(report_df, "city_id", "level_6_id", *metrics)

    sources.add("user_log", user(8, city_id=1, bd_id=60))
    sources.add("staff_snapshots", *(make_staff(60, day) for day in (3, 7, 9)))
    busy_day_sales = (make_sale(f"9-{n}", 9, buyer=n % 2 or None) for n in range(6))
    sources.add(
        "wallet_records",
        make_sale("2-a", 2, 1),
        make_sale("2-b", 2, 2),
        make_sale("7", 7, 3),
        *busy_day_sales,
    )
    assert run_reach_report(9) == [(1, 60, 1, 2, 3, 1, 1)]

    sources.add(
        "wallet_records",
        make_sale("7", 7, 3, order_status="REVERSED", update_time=utc(10)),
    )
    assert run_reach_report(10, reprocess_from=jan(7)) == [(1, 60, 0, 1, 2, 0, 0)]

    sources.add("user_log", user(8, day=8, city_id=2, bd_id=61))
    sources.add("staff_snapshots", make_staff(61, 9))
    assert run_reach_report(11, reprocess_from=jan(8)) == [
        (1, 60, 0, 0, 2, 0, 0),
        (2, 61, 0, 1, 1, 0, 0),
    ]
