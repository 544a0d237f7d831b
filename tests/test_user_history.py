"""Tests for user validity intervals (SCD Type 2) and jobs that use point-in-time user lookups."""

import random
from datetime import timedelta
from itertools import groupby

import pytest

from tallyhouse.functions.days import DayRange
from tallyhouse.operators.history import build_validity_intervals
from tallyhouse.plans import layers
from tallyhouse.plans.ingestion.user_changes import user_validity_history, users_as_of
from tallyhouse.plans.payments.agents import agent_daily_trade
from tallyhouse.plans.payments.network import agent_network_hourly
from tallyhouse.sources.manifest import ManifestTable
from tests.builders import jan, make_payment, user, utc
from tests.comparison import list_data_files, rows
from tests.failures import SimulatedCrash, stopping

NOVEMBER = utc(1) - timedelta(50)
DECEMBER = utc(1) - timedelta(20)


def test_validity_intervals_match_reference_implementation(frame):
    rng = random.Random(5)
    changes = [
        (
            rng.choice([1, 1, 1, 2, 3]),
            utc(1) + timedelta(minutes=rng.randrange(0, 900, 10)),
            n,
        )
        + (rng.choice(["a", "a", "a", "A", None]),)
        for n in range(300)
    ]
    expected = []
    for key, key_changes in groupby(sorted(changes), lambda change: change[0]):
        value_by_ts = {ts: value for _, ts, _, value in key_changes}
        starts = [
            (next(group), value)
            for value, group in groupby(value_by_ts, value_by_ts.get)
        ]
        ends = [*(ts for ts, _ in starts[1:]), None]
        expected += [
            (key, ts, ends[n], n + 1, value) for n, (ts, value) in enumerate(starts)
        ]
    changes_df = frame(
        "k int, valid_from timestamp_ntz, n int, v string", *changes, *changes[:50]
    )
    assert rows(build_validity_intervals(changes_df, "k", ["v"], ["n"])) == expected


def test_late_changes_split_and_merge_intervals_after_source_expiry(
    spark, sources, warehouse
):
    def ingest_and_get_history(*changes):
        source_file = sources.add("user_log", *changes)
        history_df = user_validity_history(spark, sources.dir, warehouse.root)
        source_file.unlink()
        return rows(history_df, "version", "valid_from", "valid_to", "kyc_level")

    def make_change(kyc_level, update_time, pos=1):
        return user(1, pos=pos, update_time=update_time, kyc_level=kyc_level)

    first_interval = (1, NOVEMBER, DECEMBER, 0)
    initial_history = [first_interval, (2, DECEMBER, None, 1)]
    assert (
        ingest_and_get_history(
            make_change(0, NOVEMBER), make_change(1, DECEMBER), make_change(1, utc(9))
        )
        == initial_history
    )
    closed_partition = {"dt": "2024-12-01", "kind": "interval"}
    unaffected_files = list_data_files(
        layers.USER_HISTORY.table(warehouse).folder(closed_partition)
    )
    assert ingest_and_get_history(
        make_change(2, utc(5)), user(1, day=7, deleted=True)
    ) == [
        first_interval,
        (2, DECEMBER, utc(5), 1),
        (3, utc(5), utc(9), 2),
        (4, utc(9), None, 1),
    ]
    for as_of, expected_levels in {
        NOVEMBER - timedelta(1): [],
        utc(5): [(2,)],
        utc(9): [(1,)],
    }.items():
        assert (
            rows(users_as_of(spark, sources.dir, warehouse.root, as_of), "kyc_level")
            == expected_levels
        )
    assert (
        ingest_and_get_history(make_change(1, utc(5), pos=10), make_change(2, utc(5)))
        == initial_history
    )
    assert (
        list_data_files(layers.USER_HISTORY.table(warehouse).folder(closed_partition))
        == unaffected_files
    )


def test_failed_load_has_no_effect_and_file_replacement_retracts_rows(
    sources, warehouse
):
    def get_roles():
        return rows(layers.USER_HISTORY.read(warehouse), "user_id", "user_role")

    sources.add("user_log", user(1))
    incorrect_file = sources.add("user_log", user(1, day=3, user_role="agent"), user(2))
    layers.USER_HISTORY.refresh(warehouse)
    uncommitted_file = sources.add("user_log", user(3))
    with stopping(ManifestTable, "commit"), pytest.raises(SimulatedCrash):
        layers.USER_HISTORY.refresh(warehouse)
    uncommitted_file.unlink()
    assert get_roles() == [(1, "agent"), (1, "customer"), (2, "customer")]
    sources.replace(incorrect_file)
    assert get_roles() == [(1, "customer")]


def test_agent_daily_trade_uses_role_history_after_user_log_expires(
    spark, sources, warehouse
):
    log_file = sources.add(
        "user_log", user(100, day=2, user_role="agent", bd_id=7), user(100, day=10)
    )
    sources.add(
        "wallet_records", *(make_payment(str(day), day) for day in (1, 2, 9, 10))
    )
    layers.USER_HISTORY.refresh(warehouse)
    log_file.unlink()
    trade_df = agent_daily_trade(
        spark, sources.dir, warehouse.root, DayRange(jan(1), jan(10))
    )
    assert rows(trade_df, "dt", "bd_id") == [(jan(2), 7), (jan(9), 7)]


def test_agent_network_counts_users_as_of_end_of_hour(spark, sources, warehouse):
    sources.add(
        "user_log",
        user(100, terminal_id="T"),
        user(100, update_time=utc(10, 12, 59), user_role="agent", terminal_id="T"),
        user(100, update_time=utc(10, 14)),
        user(101, update_time=utc(10, 13), user_role="agent", terminal_id="T"),
        user(101, update_time=utc(10, 15)),
    )
    sources.add(
        "wallet_records", make_payment("as a customer", day=9), make_payment("first")
    )
    report_df = agent_network_hourly(
        spark, sources.dir, warehouse.root, utc(10, 11), utc(10, 16)
    )
    totals_df = report_df.filter("provider = 'ALL' AND state_name = 'ALL'").drop(
        "provider", "state_name"
    )
    assert rows(totals_df) == [
        (utc(10, 12), 1, 1, 0, 0, 0),
        (utc(10, 13), 1, 1, 1, 1, 1),
        (utc(10, 14), 1, 2, 2, 1, 0),
        (utc(10, 15), 1, 1, 1, 0, 0),
    ]
    unaffected_files = list_data_files(
        f"{warehouse.root}/report/agent_network/dt=2025-01-10/hr=12"
    )
    sources.add("user_log", user(100, day=9, user_role="agent"))
    rerun_df = agent_network_hourly(
        spark, sources.dir, warehouse.root, utc(10, 12), utc(10, 12)
    )
    assert set(rows(rerun_df, "activated_agents", "newly_activated")) == {(1, 0)}
    assert (
        list_data_files(f"{warehouse.root}/report/agent_network/dt=2025-01-10/hr=12")
        == unaffected_files
    )
