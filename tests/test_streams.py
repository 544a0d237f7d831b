"""Tests for streaming jobs across restarts, with updated, late and duplicate records."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans.definitions import load_sql_definition
from tallyhouse.plans.live import payments
from tallyhouse.sources.table import Table
from tests.builders import order, make_payment, utc
from tests.comparison import assert_matches_sql, list_data_files, rows
from tests.failures import stopping


def test_hourly_window_accepts_updates_until_next_hour_ends(
    spark, sources, warehouse_dir
):
    sources.add(
        "wallet_records",
        *(make_payment(payment_id, order_status="PENDING") for payment_id in "ab"),
    )
    payments.stream_payment_hourly_refresh(spark, sources.dir, warehouse_dir)
    sources.add(
        "wallet_records",
        make_payment("a", update_time=utc(10, 13, 59, 59)),
        make_payment("b", update_time=utc(10, 14), order_status="FAIL"),
    )
    totals_df = payments.stream_payment_hourly_refresh(
        spark, sources.dir, warehouse_dir
    )
    assert rows(totals_df, "order_status", "transactions") == [
        ("PENDING", 1),
        ("SUCCESS", 1),
    ]


def test_breach_streak_survives_restart_and_is_corrected_by_late_data(
    spark, sources, warehouse_dir
):
    def make_payments(day, bucket, count):
        timestamp = utc(day, 12, 10 * bucket)
        return [
            make_payment(f"{day}-{bucket}-{n}", update_time=timestamp)
            for n in range(count)
        ]

    def ingest_and_get_levels(*records):
        sources.add("wallet_records", *records)
        alerts_df = payments.stream_alert_escalation(spark, sources.dir, warehouse_dir)
        return [row[-2:] for row in rows(alerts_df.filter("metric = 'ALL'"))]

    baseline_payments = [
        record for bucket in range(5) for record in make_payments(1, bucket, 4)
    ]
    assert ingest_and_get_levels(*baseline_payments, *make_payments(8, 2, 1)) == [
        (1, 1),
        (2, 1),
    ]
    assert ingest_and_get_levels(*make_payments(8, 4, 1)) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 2),
    ]
    assert ingest_and_get_levels(*make_payments(8, 1, 4)) == [(1, 1), (1, 1), (2, 1)]


def test_late_data_renumbers_streak_across_midnight_and_skips_other_partitions(
    spark, sources, warehouse_dir
):
    def make_payments(timestamp, count):
        return [
            make_payment(f"{timestamp}-{n}", update_time=timestamp)
            for n in range(count)
        ]

    def ingest_and_check_alerts(*records):
        sources.add("wallet_records", *records)
        alerts_df = payments.stream_alert_escalation(spark, sources.dir, warehouse_dir)
        assert_matches_sql(
            alerts_df,
            load_sql_definition(payments.stream_alert_escalation),
            sources.dir,
        )

    times_around_midnight = [
        utc(1, 22, 40),
        utc(1, 22, 50),
        utc(1, 23, 0),
        utc(1, 23, 10),
    ]
    baseline_payments = [
        row
        for timestamp in (*times_around_midnight, utc(5))
        for row in make_payments(timestamp, 4)
    ]
    ingest_and_check_alerts(*baseline_payments, *make_payments(utc(13), 1))
    unaffected_files = list_data_files(
        f"{warehouse_dir}/{payments.ALERT_TABLE}/dt=2025-01-12"
    )
    ingest_and_check_alerts(*make_payments(utc(8, 23, 10), 1))
    ingest_and_check_alerts(*make_payments(utc(8, 22, 40), 4))
    assert (
        list_data_files(f"{warehouse_dir}/{payments.ALERT_TABLE}/dt=2025-01-12")
        == unaffected_files
    )


def test_retry_of_partially_written_batch_is_idempotent(
    spark, awkward_dir, warehouse_dir
):
    job = payments.stream_payment_hourly_refresh
    with stopping(Table, "overwrite", after=1), pytest.raises(StreamingQueryException):
        job(spark, awkward_dir, warehouse_dir)
    assert_matches_sql(
        job(spark, awkward_dir, warehouse_dir), load_sql_definition(job), awkward_dir
    )
