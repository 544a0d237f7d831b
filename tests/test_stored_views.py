"""Tests that materialized views lose no rows as raw files expire, are replaced or accumulate."""

import shutil

import pytest

from tallyhouse.functions.days import DayRange
from tallyhouse.plans import layers, views
from tallyhouse.plans.commerce.sales import COUPONS
from tallyhouse.plans.growth.logins import user_device_register
from tallyhouse.plans.rides.passengers import passenger_lifetime_snapshot
from tallyhouse.plans.risk.fraud import VERDICTS
from tallyhouse.sources import feeds
from tallyhouse.sources.feeds import HistoryExpiredError
from tests.builders import jan, message, order, bump_mtime, make_upload, user, utc
from tests.comparison import list_data_files, rows


def verdict(order_id: int) -> dict:
    return message("order_risk_tags", utc(10), order_id=order_id)


def delete_partition(table, **partition) -> None:
    shutil.rmtree(table.folder(partition).removeprefix("file:"))


class TestReplacedFiles:
    def test_mtime_change_after_file_expiry_preserves_all_users(
        self, sources, warehouse
    ):
        older_file = sources.add("user_log", user(1, kyc_level=1), user(2, kyc_level=1))
        newer_file = sources.add(
            "user_log", user(2, pos=2, kyc_level=2), user(3, kyc_level=3)
        )
        layers.USERS.refresh(warehouse)
        older_file.unlink()
        bump_mtime(newer_file)
        for expected_file_count in (1, 0):
            assert rows(layers.users(warehouse), "user_id", "kyc_level") == [
                (1, 1),
                (2, 2),
                (3, 3),
            ]
            assert layers.USERS.refresh(warehouse) == expected_file_count

    def test_retraction_restores_previous_version_from_expired_file(
        self, sources, warehouse
    ):
        initial_file = sources.add(
            "ride_order_log", order(1, day=2), order(5, day=9), order(6, day=9)
        )
        incorrect_file = sources.add(
            "ride_order_log", order(5, pos=2, status=6), order(7)
        )
        layers.ORDERS.refresh(warehouse)
        unaffected_partition = {"dt": "2025-01-02", "kind": "current"}
        unaffected_files = list_data_files(
            layers.ORDERS.table(warehouse).folder(unaffected_partition)
        )
        initial_file.unlink()
        sources.replace(incorrect_file, order(8, day=11))
        expected = [(1, jan(2), 5), (5, jan(9), 5), (6, jan(9), 5), (8, jan(11), 5)]
        assert rows(layers.ORDERS.read(warehouse), "id", "dt", "status") == expected
        layers.ORDERS.refresh(warehouse)
        assert rows(layers.ORDERS.read(warehouse), "id", "dt", "status") == expected
        assert (
            list_data_files(layers.ORDERS.table(warehouse).folder(unaffected_partition))
            == unaffected_files
        )
        load_log_df = layers.ORDERS.receipts(warehouse).filter("size(fed) > 0")
        assert rows(load_log_df.selectExpr("load", "sort_array(fed)")) == [
            (1, ["2025-01-02", "2025-01-09", "2025-01-10"]),
            (2, ["2025-01-09", "2025-01-10", "2025-01-11"]),
        ]

    def test_file_replacement_recomputes_row_merged_from_multiple_files(
        self, sources, warehouse
    ):
        def make_coupon_change(day, status):
            fields = {"coupon_id": 1, "city_id": 1, "amount": 5, "status": status}
            return message("coupon_change", utc(day), **fields)

        issued_file = sources.add("server_log", make_coupon_change(1, "ISSUED"))
        used_file = sources.add("server_log", make_coupon_change(3, "USED"))
        COUPONS.refresh(warehouse)
        assert rows(COUPONS.read(warehouse), "dt", "last.status") == [(jan(1), "USED")]
        used_file.unlink()
        sources.replace(issued_file, make_coupon_change(2, "ISSUED"))
        assert rows(COUPONS.read(warehouse), "dt", "last.status") == [(jan(2), "USED")]

    @pytest.mark.parametrize("most_by_name", [feeds.MOST_FILES_BY_NAME, 0])
    def test_log_refresh_reloads_only_the_replaced_file(
        self, sources, warehouse, monkeypatch, most_by_name
    ):
        monkeypatch.setattr(feeds, "MOST_FILES_BY_NAME", most_by_name)
        sources.add("server_log", verdict(1), verdict(1))
        incorrect_file = sources.add("server_log", verdict(2), verdict(5_000_000))
        VERDICTS.refresh(warehouse)
        sources.make_unreadable("server_log")
        sources.replace(incorrect_file, verdict(3))
        assert VERDICTS.refresh(warehouse) == 1
        assert rows(VERDICTS.read(warehouse), "order_id") == [(1,), (1,), (3,)]


class TestExpiry:
    def test_missing_partition_with_expired_source_fails_dependent_operations(
        self, sources, warehouse
    ):
        source_file = sources.add("ride_order_log", order(1, day=9), order(2))
        layers.ORDERS.refresh(warehouse)
        source_file.unlink()
        delete_partition(
            layers.ORDERS.table(warehouse), dt="2025-01-09", kind="current"
        )
        for operation in (layers.ORDERS.read, layers.ORDERS.refresh):
            with pytest.raises(HistoryExpiredError, match=source_file.name):
                operation(warehouse)
        assert rows(layers.ORDERS.read(warehouse, DayRange.ending(jan(10))), "id") == [
            (2,)
        ]

    def test_snapshot_includes_late_file_that_expired_between_runs(
        self, spark, sources, warehouse
    ):
        def get_order_counts_as_of(day):
            snapshot_df = passenger_lifetime_snapshot(
                spark, sources.dir, warehouse.root, jan(day)
            )
            return rows(snapshot_df, "orders")

        sources.add("ride_order_log", order(1, day=2))
        assert get_order_counts_as_of(10) == [(1,)]
        late_file = sources.add("ride_order_log", order(2, day=3))
        layers.ORDERS.refresh(warehouse)
        late_file.unlink()
        assert get_order_counts_as_of(11) == [(2,)]

    def test_snapshot_rebuild_fails_when_raw_files_have_expired(
        self, spark, sources, warehouse
    ):
        def make_login(user_id, day):
            return make_upload(
                user_id, utc(day), {"event_name": "login"}, device_id="d"
            )

        def get_users_as_of(day):
            user_devices_df = user_device_register(
                spark, sources.dir, warehouse.root, jan(day)
            )
            return rows(user_devices_df, "user_id")

        expiring_file, retained_file = (
            sources.add("app_uploads", make_login(name, 2)) for name in "ab"
        )
        get_users_as_of(3)
        expiring_file.unlink()
        sources.add("app_uploads", make_login("c", 4))
        assert get_users_as_of(4) == [("a",), ("b",), ("c",)]
        bump_mtime(retained_file)
        with pytest.raises(HistoryExpiredError, match="2025-01-02"):
            get_users_as_of(5)


class TestTiers:
    def test_compaction_bounds_tier_count_and_write_amplification(self):
        tier_sizes, rows_written = {}, 0
        for _ in range(250):
            target_tier = views.get_compaction_tier(tier_sizes)
            tier_sizes[target_tier] = 1 + sum(
                tier_sizes.pop(tier, 0) for tier in range(target_tier + 1)
            )
            rows_written += tier_sizes[target_tier]
        assert sum(tier_sizes.values()) == 250 and tier_sizes.keys() <= set(
            range(views.TIERS)
        )
        assert rows_written < 5 * 250

    def test_compaction_preserves_rows_and_read_prunes_partitions(
        self, sources, warehouse, frame, monkeypatch
    ):
        monkeypatch.setattr(views, "TIERS", 2)
        sources.add("server_log", verdict(5_000_000))
        for order_id in range(3):
            sources.add("server_log", verdict(order_id))
            VERDICTS.refresh(warehouse)
        assert VERDICTS.table(warehouse).partitions() == [
            {"slot": "5", "tier": "1"},
            {"slot": "0", "tier": "1"},
        ]
        sources.make_unreadable("server_log")
        delete_partition(VERDICTS.table(warehouse), slot="5", tier="1")
        pruned_df = VERDICTS.read(warehouse, frame("order_id bigint", (1,)))
        assert rows(pruned_df, "order_id") == [(0,), (1,), (2,)]
