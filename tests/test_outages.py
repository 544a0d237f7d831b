"""Test that feed outage alerts advance with the clock, even when no rows arrive."""

import random
from itertools import groupby

import pytest
from tallyhouse.plans.live.outages import stream_feed_outage_alerts
from tallyhouse.sources.manifest import ManifestTable
from tallyhouse.streaming.outages import OUTAGE_PARTITION_COLUMNS, OutageMonitor
from tests.builders import epoch, jan, make_payment, utc
from tests.comparison import rows
from tests.failures import SimulatedCrash, damaged, stopping

BATCH_SCHEMA = "name string, bucket_start bigint, clock bigint"


def test_outage_opens_escalates_and_resolves_across_restarts(
    spark, sources, warehouse_dir
):
    def run_alerts_at(hour, minute, *payment_times):
        if payment_times:
            sources.add(
                "wallet_records",
                *(make_payment("p", update_time=ts) for ts in payment_times),
            )
        clock = utc(10, hour, minute)
        alerts_df = stream_feed_outage_alerts(
            spark, sources.dir, warehouse_dir, clock, utc(10)
        )
        return rows(
            alerts_df.filter("channel <> 'ALL' OR feed = 'rides'").drop(
                "feed", "outage_end"
            )
        )

    noon, gap_start = epoch(10), epoch(10, 12, 20)
    assert run_alerts_at(12, 39, utc(10, 12, 19), utc(9)) == [
        ("ALL", noon, 3, 1, None, True),
        ("transfer", gap_start, 1, 1, None, True),
    ]
    rides_alert = ("ALL", noon, 6, 2, noon + 2400, True)
    assert run_alerts_at(13, 0) == [
        rides_alert,
        ("transfer", gap_start, 4, 2, gap_start + 2400, True),
    ]
    assert run_alerts_at(12, 0, utc(10, 12, 30)) == [
        rides_alert,
        ("transfer", gap_start, 1, 1, None, False),
        ("transfer", gap_start + 1200, 2, 1, None, True),
    ]


def test_outages_match_consecutive_empty_buckets_after_random_batches_and_crash(
    warehouse, frame
):
    rng, bucket_seconds, seen_buckets = random.Random(2), 6 * 3600, set()
    monitor = OutageMonitor(
        warehouse.table("t", OUTAGE_PARTITION_COLUMNS),
        ["name"],
        [["a"]],
        0,
        bucket_seconds,
    )
    for clock_bucket in (7, 7, 25, 38):
        records = [
            (rng.choice("abc"), rng.randrange(-2, 42) * bucket_seconds, None)
            for _ in range(9)
        ]
        seen_buckets |= {
            (name, start // bucket_seconds) for name, start, _ in records if start >= 0
        }
        batch_df = frame(
            BATCH_SCHEMA, *records, (None, None, clock_bucket * bucket_seconds)
        )
        if clock_bucket == 25:
            alerts_before_crash = rows(monitor.alerts())
            with stopping(ManifestTable, "commit"), pytest.raises(SimulatedCrash):
                monitor.advance(batch_df)
            assert rows(monitor.alerts()) == alerts_before_crash
        monitor.advance(batch_df)

    expected = []
    for name in "abc":
        first_bucket = (
            0
            if name == "a"
            else min(bucket for feed, bucket in seen_buckets if feed == name)
        )
        for has_data, buckets in groupby(
            range(first_bucket, clock_bucket),
            lambda bucket: (name, bucket) in seen_buckets,
        ):
            if not has_data and (buckets := list(buckets)):
                expected.append(
                    (
                        name,
                        buckets[0] * bucket_seconds,
                        len(buckets),
                        buckets[-1] == clock_bucket - 1,
                    )
                )
    assert (
        rows(monitor.alerts(), "name", "outage_start", "silent_buckets", "is_open")
        == expected
    )


def test_batch_does_not_read_outages_that_ended_on_earlier_days(warehouse, frame):
    monitor = OutageMonitor(
        warehouse.table("t", OUTAGE_PARTITION_COLUMNS), ["name"], [["a"]], epoch(1)
    )
    monitor.advance(frame(BATCH_SCHEMA, ("a", epoch(2), None), (None, None, epoch(9))))
    with damaged(ManifestTable.open(monitor.table), before=jan(9)):
        monitor.advance(
            frame(BATCH_SCHEMA, ("a", epoch(9), None), (None, None, epoch(10)))
        )
    assert rows(monitor.alerts(), "outage_end") == [
        (epoch(2),),
        (epoch(9),),
        (epoch(10),),
    ]
