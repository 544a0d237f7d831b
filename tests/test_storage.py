"""Tests for table storage: reruns, failures, ready markers, upserts, formats and the catalog."""

import os
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, raise_error

from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.plans.quality.storage import publish_valid_partitions, report_storage
from tallyhouse.plans.warehouse import DataQualityError
from tallyhouse.sources import filesystem, formats
from tallyhouse.sources.serving import (
    replace_changed_days,
    reload_with_retention,
    upsert,
)
from tallyhouse.sources.table import on_days, whole_table
from tests.builders import jan
from tests.comparison import list_data_files, rows
from tests.failures import SimulatedCrash, stopping

DAILY_SCHEMA = "k int, dt date"


class TestPublishing:
    def test_rerun_overwrites_date_range_including_empty_days(self, warehouse, frame):
        initial_df = frame(DAILY_SCHEMA, (1, jan(1)), (2, jan(2)), (3, jan(3)))
        warehouse.publish("t", initial_df)
        rerun_df = frame(DAILY_SCHEMA, (9, jan(1)), (20, jan(2)))
        assert rows(warehouse.publish("t", rerun_df, DayRange(jan(2), jan(3)))) == [
            (20, jan(2))
        ]
        assert rows(warehouse.table("t").read(initial_df.schema)) == [
            (1, jan(1)),
            (20, jan(2)),
        ]

    @pytest.mark.parametrize("partition_by", [["dt"], []])
    def test_failed_write_preserves_existing_rows(
        self, spark, warehouse, frame, partition_by
    ):
        old_df = frame(DAILY_SCHEMA, (1, jan(1)))
        stored_df = warehouse.publish_whole("t", old_df, partition_by)
        failing_df = spark.range(1).select(
            raise_error("stopped").cast("int").alias("k"), lit(jan(1)).alias("dt")
        )
        with pytest.raises(SparkRuntimeException, match="stopped"):
            warehouse.publish_whole("t", failing_df, partition_by)
        assert rows(stored_df) == rows(old_df)

    def test_failed_quality_check_leaves_published_data_unchanged(
        self, warehouse, frame
    ):
        valid_df = frame(DAILY_SCHEMA, (1, jan(1)))
        warehouse.publish_checked("t", valid_df, ALL_DAYS, ["k"])
        for day in (jan(1), jan(2)):
            duplicates_df = frame(DAILY_SCHEMA, (2, day), (2, day))
            with pytest.raises(DataQualityError, match="1 repeated"):
                warehouse.publish_checked(
                    "t", duplicates_df, DayRange.ending(day), ["k"]
                )
        table = warehouse.manifest_table("t")
        assert table.ready_days() == {jan(1)}
        assert rows(table.read(valid_df.schema)) == rows(valid_df)

    def test_publish_checked_writes_once_and_commits_atomically(self, warehouse, frame):
        old_df = frame(DAILY_SCHEMA, (1, jan(1)), (2, jan(2)), (3, jan(3)))
        new_df = frame(DAILY_SCHEMA, (20, jan(2)), (40, jan(4)))
        days = DayRange(jan(2), jan(4))
        snapshot_df = warehouse.publish_checked("t", old_df, ALL_DAYS, ["k"])
        with stopping(filesystem.JsonStateFile, "write"), pytest.raises(SimulatedCrash):
            warehouse.publish_checked("t", new_df, days, ["k"])
        assert rows(warehouse.manifest_table("t").read(old_df.schema)) == rows(old_df)
        with stopping(DataFrameWriter, "save", after=1), stopping(
            DataFrameWriter, "parquet"
        ):
            assert rows(warehouse.publish_checked("t", new_df, days, ["k"])) == rows(
                new_df
            )
        table = warehouse.manifest_table("t")
        assert rows(table.read(old_df.schema)) == [(1, jan(1)), *rows(new_df)]
        assert table.ready_days() == set(DayRange(jan(1), jan(4)))
        assert rows(snapshot_df) == rows(old_df)

    def test_rerun_replaces_partitions_with_null_or_special_values(
        self, warehouse, frame
    ):
        partition_values = [None, "a/b", "50%", "it's", "é =*", "{x}"]
        for values in (partition_values, partition_values[:3], partition_values[3:]):
            input_df = frame(
                f"{DAILY_SCHEMA}, c string",
                *((n, jan(1), c) for n, c in enumerate(values)),
            )
            stored_df = warehouse.publish_checked(
                "t", input_df, ALL_DAYS, ["k"], ("c", "dt")
            )
            assert rows(stored_df) == rows(input_df)

    def test_full_overwrite_is_visible_only_after_pointer_update(
        self, warehouse, frame
    ):
        table = warehouse.table("t", ())
        for k in (1, 2, 3):
            stored_df = warehouse.publish_whole("t", frame(DAILY_SCHEMA, (k, jan(1))))
            with stopping(filesystem.JsonStateFile, "write"), pytest.raises(
                SimulatedCrash
            ):
                table.replace_whole(stored_df.selectExpr("-k AS k", "dt"))
            assert rows(table.read(stored_df.schema)) == [(k, jan(1))]
        assert len(list(Path(table.path.removeprefix("file:")).glob("copy-*"))) == 2

    def test_truncated_state_file_falls_back_to_previous_version(self, warehouse):
        state_file = warehouse.table("t").note("n")
        state_file.write({"a": 1})
        state_file.files.write_bytes(f"{state_file.path}.0", b'[2, {"a"')
        assert state_file.read() == {"a": 1}

    def test_export_preserves_other_partitions(self, spark, warehouse, frame):
        for day in (1, 2):
            report_df = frame(DAILY_SCHEMA, (day, jan(1)), (day, jan(2)))
            warehouse.export("t", report_df, DayRange.ending(jan(day)))
        exported_df = spark.read.csv(
            f"{warehouse.root}/export/t", DAILY_SCHEMA, header=True
        )
        assert rows(exported_df, "k", "dt") == [(1, jan(1)), (2, jan(2))]

    def test_partition_overwrite_clears_ready_marker(self, warehouse, frame):
        warehouse.publish_checked(
            "t", frame(DAILY_SCHEMA, (1, jan(1)), (2, jan(2))), ALL_DAYS, ["k"]
        )
        manifest_table = warehouse.manifest_table("t")
        plain_table = warehouse.table("plain")
        unchecked_df = frame(DAILY_SCHEMA, (3, jan(2)))
        assert manifest_table.commit(
            manifest_table.draft(unchecked_df), on_days([jan(2)])
        ).ready_days() == {jan(1)}
        plain_table.mark_days_ready([jan(1), jan(2)])
        plain_table.overwrite(unchecked_df)
        assert plain_table.ready_days() == {jan(1)}

    def test_rejects_empty_input_when_allow_empty_is_false(self, warehouse, frame):
        with pytest.raises(DataQualityError, match="empty"):
            warehouse.publish_checked(
                "t", frame(DAILY_SCHEMA), ALL_DAYS, ["k"], allow_empty=False
            )

    def test_only_valid_partitions_replace_existing_data(self, warehouse, frame):
        existing = warehouse.manifest_table("t")
        existing.commit(
            existing.draft(frame(DAILY_SCHEMA, (0, jan(1)), (0, jan(2)), (0, jan(3)))),
            whole_table,
        )
        new_df = frame(DAILY_SCHEMA, (1, jan(1)), (2, jan(2)), (2, jan(2)), (4, jan(4)))
        audit_df = publish_valid_partitions(
            existing.table, new_df, ["k"], DayRange(jan(1), jan(3))
        )
        assert rows(audit_df) == [
            (jan(1), 1, 0, "published", 1, True),
            (jan(2), 2, 1, "duplicates", 1, False),
            (jan(3), 0, 0, "empty", 1, False),
        ]
        target = warehouse.manifest_table("t")
        assert rows(target.read(new_df.schema)) == [
            (0, jan(2)),
            (0, jan(3)),
            (1, jan(1)),
        ]
        assert target.ready_days() == {jan(1)}

    def test_publish_preserves_session_config(self, spark, warehouse, frame):
        original_conf = spark.conf.getAll
        warehouse.publish("t", frame(DAILY_SCHEMA, (1, jan(1))))
        assert spark.conf.getAll == original_conf


class TestServing:
    def test_upsert_updates_only_source_columns(self, warehouse, frame):
        table = warehouse.table("t")
        feed_a_df = frame(
            f"{DAILY_SCHEMA}, a int", (1, jan(1), 5), (None, jan(1), 6), (1, jan(2), 7)
        )
        feed_b_df = frame(
            f"{DAILY_SCHEMA}, b int", (None, jan(1), None), (2, jan(1), 9)
        )
        upsert(table, feed_a_df, ["k", "dt"], {"b": "0"})
        unaffected_files = list_data_files(f"{table.path}/dt=2025-01-02")
        for _ in range(2):
            merged_df = upsert(table, feed_b_df, ["k", "dt"], {"a": "0"})
        assert rows(merged_df, "k", "a", "b") == [
            (None, 6, None),
            (1, 5, 0),
            (1, 7, 0),
            (2, 0, 9),
        ]
        assert list_data_files(f"{table.path}/dt=2025-01-02") == unaffected_files

    def test_unchanged_partitions_are_not_rewritten(self, warehouse, frame):
        table = warehouse.table("t")
        replace_changed_days(table, frame(DAILY_SCHEMA, (1, jan(1)), (2, jan(2))))
        unaffected_files = list_data_files(f"{table.path}/dt=2025-01-01")
        updated_df = frame(DAILY_SCHEMA, (1, jan(1)), (3, jan(3)))
        replace_changed_days(table, updated_df)
        assert rows(table.read(updated_df.schema)) == rows(updated_df)
        assert list_data_files(f"{table.path}/dt=2025-01-01") == unaffected_files

    def test_retention_drops_expired_partitions(self, warehouse, frame):
        target = warehouse.table("t")
        source_df = frame(DAILY_SCHEMA, *((day, jan(day)) for day in range(1, 6)))
        assert rows(
            reload_with_retention(target, source_df, ALL_DAYS, jan(3), 2), "k"
        ) == [(2,), (3,)]
        next_run_df = reload_with_retention(
            target, source_df, DayRange.ending(jan(4)), jan(4), 2
        )
        assert rows(next_run_df, "k") == [(3,), (4,)]


class TestHousekeeping:

    def test_storage_report_matches_filesystem(self, warehouse, frame):
        table = warehouse.table("measured/business_line=ride/layer=raw")
        table.overwrite(frame(DAILY_SCHEMA, (1, jan(1)), (2, jan(1))))
        table.append(frame(DAILY_SCHEMA, (3, jan(1))))
        table.mark_days_ready([jan(1)])
        total_bytes = sum(file.stat().st_size for file in list_data_files(table.path))
        report_df = report_storage(warehouse, f"{warehouse.root}/measured")
        assert rows(report_df) == [("ride", "raw", jan(1), 3, 2, total_bytes)]


class TestScratchSpace:
    def test_staging_directory_is_removed_on_exit(self, frame):
        with filesystem.staged(frame(DAILY_SCHEMA, (1, jan(1)))) as staged_df:
            file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
            assert file.exists()
        assert not file.parents[1].exists()
        assert file.parents[2].exists()

    def test_cluster_requires_checkpoint_dir(self):
        cluster_session = Mock(conf={"spark.master": "yarn"})
        cluster_session.sparkContext.getCheckpointDir.return_value = None
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            filesystem.ScratchFolder(cluster_session)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    '"',
    '""',
    "\\N",
    "\\",
    "#",
    "a,b",
    "\r",
    "\r\n",
    '"\x00',
    "\x01",
]
texts = st.lists(
    st.text(st.sampled_from('a é😀"\\,#\t\r\n\x00\x01\u2028'), max_size=6), min_size=40
)
few_examples = settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


class TestTextFormats:
    @few_examples
    @given(drawn=texts)
    def test_delimited_round_trip_only_replaces_delimiters(
        self, warehouse, frame, drawn
    ):
        input_rows = list(enumerate(EDGE_CASE_TEXTS + drawn))
        table = warehouse.table(
            "t", (), format="csv", options=formats.DELIMITED_WRITE_OPTIONS
        )
        input_df = frame("n int, t string", *input_rows)
        table.replace_whole(formats.replace_delimiters(input_df))
        result_df = replace(table, options=formats.DELIMITED_READ_OPTIONS).read(
            input_df.schema
        )
        delimiters_to_spaces = str.maketrans("\x01\r\n", "   ")
        assert rows(result_df) == [
            (n, text and text.translate(delimiters_to_spaces)) for n, text in input_rows
        ]

    @few_examples
    @given(drawn=texts)
    def test_quoted_csv_round_trip_only_converts_empty_to_null(
        self, spark, warehouse, frame, drawn
    ):
        input_rows = list(enumerate(EDGE_CASE_TEXTS + drawn))
        input_df = frame("n int, t string", *input_rows)
        table = formats.make_csv_table(spark, f"{warehouse.root}/t")
        table.replace_whole(input_df)
        assert rows(table.read(input_df.schema)) == [
            (n, text or None) for n, text in input_rows
        ]
