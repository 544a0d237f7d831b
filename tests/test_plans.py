"""Test the physical plan properties needed to handle large and skewed inputs."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, inline, when, xxhash64

from tallyhouse.functions.days import DayRange
from tallyhouse.operators.bitmaps import distinct_counts_to_date
from tallyhouse.operators.joins import enrich, filter_not_in
from tallyhouse.operators.ordering import last_per_key, with_ranks
from tallyhouse.operators.spatial import join_points_to_polygons
from tallyhouse.plans import layers
from tallyhouse.plans.ingestion import landing, user_changes
from tallyhouse.plans.rides.dispatch import (
    build_dispatch_details,
    parse_dispatch_messages,
)
from tallyhouse.plans.rides.facts import build_daily_order_states
from tallyhouse.plans.rides.reports import compute_city_trends
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import session_settings
from tallyhouse.sources import bucketed
from tallyhouse.sources.snapshots import SnapshotStore
from tests.builders import city, jan, order, user, utc
from tests.comparison import list_data_files, rows

ONE_DAY = DayRange.ending(jan(10))

# Scale thresholds down so a few megabytes behave like terabytes under the default settings.
SCALED_DOWN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


@pytest.fixture
def plan(spark, capsys):
    def explain(df):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def samples(spark, sample_dir):
    return Warehouse(spark, sample_dir)


def extract_scan_detail(plan_text: str, field_name: str) -> str:
    return re.search(rf"{field_name}: (.*?)(, [A-Z]\w+:|$)", plan_text, re.MULTILINE)[1]


def test_versions_are_partially_deduplicated_before_shuffle(samples, plan):
    pre_shuffle_plan = plan(layers.ride_orders(samples)).split("Exchange")[-1]
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_report_prunes_unused_columns(samples, plan):
    read_schema = extract_scan_detail(
        plan(compute_city_trends(layers.ride_orders(samples))), "ReadSchema"
    )
    required_columns = {
        "id",
        "driver_id",
        "city_id",
        "status",
        "create_time",
        "__ts_ms",
        "__file",
        "__pos",
    }
    assert set(re.findall(r"(\w+):", read_schema)) == required_columns


@pytest.mark.parametrize(
    ("view", "column"),
    [
        (layers.ride_orders, "id"),
        (layers.transactions, "order_no"),
        (layers.shop_orders, "create_time"),
        (layers.driver_days, "dt"),
        (layers.uploads, "received_at"),
        (
            lambda warehouse, days: layers.messages(warehouse, "coupon_change", days),
            "logged_at",
        ),
        (
            lambda warehouse, days: build_daily_order_states(
                warehouse.source("ride_order_log"), days
            ),
            "landed_hour",
        ),
    ],
)
def test_date_range_is_pushed_down_to_scan(samples, plan, view, column):
    pushed_filters = extract_scan_detail(plan(view(samples, ONE_DAY)), "PushedFilters")
    assert f"GreaterThanOrEqual({column}," in pushed_filters
    assert re.search(rf"LessThan(OrEqual)?\({column},", pushed_filters)


def test_history_as_of_hour_uses_partition_pruning(spark, sources, warehouse, plan):
    sources.add("ride_order_log", order(1))
    landing.change_history_hourly(spark, sources.dir, warehouse.root)
    plan_text = plan(landing.read_history(warehouse, last_hour=utc(10)))
    assert "hr#" in extract_scan_detail(plan_text, "PartitionFilters")
    assert extract_scan_detail(plan_text, "DataFilters") == "[]"


def test_json_is_parsed_once_after_event_name_filter(samples, plan):
    plan_text = plan(
        build_dispatch_details(parse_dispatch_messages(samples.source("server_log")))
    )
    assert plan_text.count("from_json(") == 1
    assert "In(event_name" in extract_scan_detail(plan_text, "PushedFilters")


def test_point_in_polygon_join_uses_equi_join(spark, samples, plan):
    areas_df = samples.source("cities").select(inline("fences"))
    with session_settings(spark, SCALED_DOWN_SETTINGS):
        plan_text = plan(
            join_points_to_polygons(samples.source("shop_orders"), areas_df, "points")
        )
    assert "SortMergeJoin" in plan_text
    assert not re.search("NestedLoop|Cartesian|Python", plan_text)


def test_enrich_uses_skew_join_with_deduplicated_dimension(spark, plan):
    facts_df = spark.range(0, 300_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 7, id % 5000) AS k", "xxhash64(id) AS payload"
    )
    versions_df = spark.range(10_000).selectExpr("id div 2 AS k", "id AS version")
    with session_settings(spark, SCALED_DOWN_SETTINGS):
        joined_df = enrich(
            facts_df, last_per_key(versions_df, ["k"], ["version"]), ["k"]
        )
        summary_df = joined_df.selectExpr(
            "count_if(version = 2 * k + 1)", "max(payload)"
        )
        assert summary_df.collect()[0][0] == 300_000
        assert "skew=true" in plan(summary_df)


def test_output_file_count_scales_with_partition_size(spark, warehouse):
    skewed_df = spark.range(0, 100_000, numPartitions=8).select(
        xxhash64("id").alias("payload"),
        when(col("id") % 1000 == 0, jan(2)).otherwise(jan(1)).alias("dt"),
    )
    with session_settings(spark, SCALED_DOWN_SETTINGS):
        warehouse.publish("t", skewed_df)
    assert len(list_data_files(f"{warehouse.root}/t/dt=2025-01-01")) > 4
    assert len(list_data_files(f"{warehouse.root}/t/dt=2025-01-02")) == 1


def test_user_snapshot_merge_shuffles_only_changes(
    sources, warehouse, plan, monkeypatch
):
    def load_changes(hour, *changes):
        batch_df = warehouse.feed("user_log").rows(
            [str(sources.add("user_log", *changes))]
        )
        snapshot_df = user_changes.load_user_changes(warehouse, batch_df, utc(9, hour))
        return dict(rows(snapshot_df, "user_id", "kyc_level"))

    sources.add("cities", city(1, country_code="XA"))
    kyc_levels = load_changes(
        1, *(user(n, day=5, city_id=n % 2, kyc_level=1) for n in range(40))
    )
    changes = [user(1, day=6), user(2, day=4, kyc_level=9), user(99, kyc_level=2)]
    with patch.object(
        SnapshotStore, "write", autospec=True, side_effect=SnapshotStore.write
    ) as write_spy:
        assert load_changes(2, *changes) == kyc_levels | {1: None, 99: 2}
    merge_plan = plan(write_spy.call_args.args[2])
    plan_above_snapshot_scan = merge_plan[: merge_plan.index("Bucketed: true")]
    assert (
        "FullOuter" in plan_above_snapshot_scan
        and "Exchange" not in plan_above_snapshot_scan
    )
    assert (
        len(list_data_files(f"{warehouse.root}/clean/users/utc_hour=2025-01-09T02"))
        == 8
    )

    monkeypatch.setattr(bucketed, "BUCKET_BYTES", 4_000)
    assert load_changes(3, *changes) == kyc_levels | {1: None, 99: 2}
    assert (
        len(list_data_files(f"{warehouse.root}/clean/users/utc_hour=2025-01-09T03")) > 8
    )


def test_not_in_does_not_broadcast_large_exclusion_list(spark, plan):
    values_df = spark.range(1_000).selectExpr("nullif(id, 5) AS v")
    with session_settings(spark, SCALED_DOWN_SETTINGS):
        plan_text = plan(
            filter_not_in(
                values_df, spark.range(2_000).selectExpr("nullif(id, 7) AS v"), "v"
            )
        )
    assert "LeftAnti" in plan_text and "Broadcast" not in plan_text


def test_ranking_uses_skew_join_for_heavily_tied_scores(spark, plan):
    scores_df = spark.range(0, 300_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS score", "xxhash64(id) AS payload"
    )
    with session_settings(spark, SCALED_DOWN_SETTINGS):
        ranked_df = with_ranks(scores_df, [], "score", "score div 100")
        summary_df = ranked_df.selectExpr(
            "max(rank) + count_if(score = 0)", "max(dense_rank)", "max(payload)"
        )
        assert summary_df.collect()[0][:2] == (300_001, 5_000)
        assert "skew=true" in plan(summary_df)


def test_counts_to_date_sort_bitmaps_once_without_windowed_union(plan, frame):
    daily_df = frame(
        "k int, dt date, block bigint, bitmap binary", (1, jan(10), 0, b"\x01" * 64)
    )
    grains = {"day": "day", "week": "week", "month": "month", "ever": None}
    lags = {f"after_{lag}": lag for lag in (1, 7, 15, 30)}
    plan_text = plan(distinct_counts_to_date(daily_df, ["k"], grains, lags, ONE_DAY))
    assert len(re.findall(r"Sort \[.*\bblock#", plan_text)) == 1
    assert not re.search(r"Window \[.*bitmap_or_agg", plan_text)
