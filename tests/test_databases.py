"""Tests for JDBC imports and exports, using an in-process database."""

from contextlib import contextmanager
from itertools import count
from threading import Barrier
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from tallyhouse.functions.days import DayRange
from tallyhouse.plans.warehouse import SERVING_URL_SETTING
from tallyhouse.session import session_settings
from tallyhouse.sources.filesystem import parallel_map
from tallyhouse.sources.jdbc import Database
from tests.builders import jan, order
from tests.comparison import rows

REPORT = "dt date, name string, n bigint"
SECOND_DAY = DayRange.ending(jan(2))


@pytest.fixture
def database(spark):
    return Database.in_process(spark)


def test_deadlocked_transaction_is_applied_exactly_once(database, monkeypatch):
    database.execute("CREATE TABLE a (n int)", "CREATE TABLE b (n int)")
    setting = "'derby.locks.deadlockTimeout', '1'"
    database.execute(f"CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY({setting})")
    connect = Database._connection
    insert_barrier = Barrier(2, timeout=30)

    @contextmanager
    def connect_with_barrier(db):
        def create_statement():
            if next(statement_counter) == 1:
                insert_barrier.wait()
            return connection.createStatement()

        statement_counter = count()
        with connect(db) as connection:
            yield Mock(wraps=connection, createStatement=create_statement)

    def write_and_lock(tables):
        insert_table, lock_table = tables
        database.execute(
            f"INSERT INTO {insert_table} VALUES (1)",
            f"LOCK TABLE {lock_table} IN EXCLUSIVE MODE",
        )

    monkeypatch.setattr(Database, "_connection", connect_with_barrier)
    parallel_map(write_and_lock, [("a", "b"), ("b", "a")])
    assert rows(database.read("a")) == rows(database.read("b")) == [(1,)]


class TestImport:
    def test_parallel_read_returns_every_row_once(self, database, frame):
        ids = [(None,), (-50,), *((n,) for n in range(100)), (10**12,)]
        database.create("t", frame("id bigint", *ids))
        imported_df = database.read("t", split_by="id")
        assert imported_df.rdd.getNumPartitions() == database.connections
        assert rows(imported_df) == ids


class TestExport:
    OLD = [(jan(1), None, 1), (jan(2), "a", 2), (jan(2), "b", 3)]

    def test_initial_load_then_incremental_export_then_full_refresh(
        self, database, frame
    ):
        database.export("served", frame(REPORT, *self.OLD), SECOND_DAY)
        assert rows(database.read("served")) == self.OLD
        updated_df = frame(REPORT, (jan(1), "a", 10), (jan(2), "a", 20))
        database.export("served", updated_df, SECOND_DAY)
        assert rows(database.read("served")) == [self.OLD[0], (jan(2), "a", 20)]
        database.export("served", updated_df)
        assert rows(database.read("served")) == rows(updated_df)

    def test_deduplicates_staged_rows(self, database, frame):
        database.export("served", frame(REPORT, *self.OLD, *self.OLD))
        assert rows(database.read("served")) == self.OLD

    def test_rejects_oversized_text_instead_of_truncating(self, database, frame):
        max_length_rows = [(jan(1), "é" * 32_672, 1)]
        database.export("served", frame(REPORT, *max_length_rows))
        with pytest.raises(SparkRuntimeException, match="name holds a text of over"):
            database.export("served", frame(REPORT, (jan(1), "x" * 40_000, 1)))
        assert rows(database.read("served")) == max_length_rows

    def test_failed_overwrite_preserves_existing_rows(self, database, frame):
        database.export("served", frame(REPORT, *self.OLD))
        with pytest.raises(Py4JJavaError):
            database.export(
                "served", frame("dt date, unknown int", (jan(2), 1)), SECOND_DAY
            )
        assert rows(database.read("served")) == self.OLD

    def test_exports_reports_to_configured_database(
        self, spark, warehouse, database, frame
    ):
        with session_settings(spark, {SERVING_URL_SETTING: database.url}):
            warehouse.export("served", frame(REPORT, *self.OLD))
        assert rows(database.read("served")) == self.OLD


class TestUpsert:
    KEY = ["k", "name"]
    BOTH = [(1, "x", 5, 0), (2, "x", 6, 7), (3, "y", 0, 8)]

    @pytest.fixture
    def feeds(self, database, frame):
        database.create_keyed(
            "t", frame("k int, name string, a bigint, b int").schema, self.KEY
        )
        return [
            frame(
                "k int, name string, a bigint", (1, "x", 5), (2, "x", 6), (4, "x", 0)
            ),
            frame("k int, name string, b int", (2, "x", 7), (3, "y", 8)),
        ]

    @pytest.mark.parametrize("turns", [(0, 1, 0), (1, 1, 0)])
    def test_preserves_other_feed_columns_regardless_of_order_or_replay(
        self, database, feeds, turns
    ):
        for feed_index in turns:
            database.upsert("t", feeds[feed_index], self.KEY)
        assert rows(database.read("t")) == self.BOTH

    def test_handles_concurrent_upserts_and_duplicate_staged_rows(
        self, database, feeds, monkeypatch
    ):
        create = Database.create
        monkeypatch.setattr(
            Database, "create", lambda db, table, df: create(db, table, df.union(df))
        )
        parallel_map(lambda feed: database.upsert("t", feed, self.KEY), feeds)
        assert rows(database.read("t")) == self.BOTH

    def test_deletes_key_when_no_feed_has_counts_for_it(self, database, feeds):
        for feed in feeds:
            database.upsert("t", feed, self.KEY)
        range_predicate = database.any_within("k", [(3, 9), (2, 3)])
        database.upsert("t", feeds[0].limit(0), self.KEY, range_predicate)
        assert rows(database.read("t")) == [
            (1, "x", 5, 0),
            (2, "x", 0, 7),
            (3, "y", 0, 8),
        ]
        database.upsert("t", feeds[1].filter("k = 3"), self.KEY, range_predicate)
        assert rows(database.read("t")) == [(1, "x", 5, 0), (3, "y", 0, 8)]
