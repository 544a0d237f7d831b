"""Partition pruning for key lookups, based on each partition's min/max key range.

When keys increase over time, few partitions overlap the key ranges of new rows. Otherwise more
partitions are scanned, but the result is the same.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.table import Table, parse_days, days_in, on_days

KeyRanges = dict[str, list]
"""The minimum and maximum key of each partition."""


def key_ranges(df: DataFrame, key: str, partition_col: str = "dt") -> KeyRanges:
    """Return the minimum and maximum ``key`` in ``df`` for each value of ``partition_col``."""
    partition_stats = df.groupBy(partition_col).agg(F.min(key), F.max(key)).collect()
    return {
        str(partition): [min_key, max_key]
        for partition, min_key, max_key in partition_stats
    }


def merge_key_ranges(existing_ranges: KeyRanges, new_ranges: KeyRanges) -> KeyRanges:
    """Return per-partition key ranges that cover both inputs."""
    endpoints = {
        partition: [*bounds, *existing_ranges.get(partition, [])]
        for partition, bounds in new_ranges.items()
    }
    return existing_ranges | {
        partition: [min(keys), max(keys)] for partition, keys in endpoints.items()
    }


def find_overlapping_partitions(
    existing_ranges: KeyRanges, new_ranges: KeyRanges
) -> set[str]:
    """Return the partitions in ``existing_ranges`` that overlap any of ``new_ranges``."""
    return {
        partition
        for partition, (min_key, max_key) in existing_ranges.items()
        if any(
            min_key <= new_max and new_min <= max_key
            for new_min, new_max in new_ranges.values()
        )
    }


def register_key_ranges(table: Table, new_ranges: KeyRanges) -> set[str]:
    """Merge ``new_ranges`` into the table's key ranges and return the partitions they overlapped.

    Call this before writing the rows, so that the stored ranges always cover the data.
    """
    state_file = table.note("key_ranges")
    existing_ranges = state_file.read() or {}
    state_file.write(merge_key_ranges(existing_ranges, new_ranges))
    return find_overlapping_partitions(existing_ranges, new_ranges)


def merge_by_key(
    table: Table,
    key: str,
    updates_df: DataFrame,
    reducer: Callable[[DataFrame], DataFrame],
) -> set[date]:
    """Merge updates via ``reducer`` into the days sharing their dates or keys; return those days."""
    new_ranges = key_ranges(updates_df, key)
    candidates_df = table.read_days(
        updates_df.schema, parse_days(register_key_ranges(table, new_ranges))
    )
    affected_days = parse_days(new_ranges) | days_in(
        candidates_df.join(updates_df, key, "semi")
    )
    merged_df = reducer(
        table.read_days(updates_df.schema, affected_days).unionByName(updates_df)
    )
    table.overwrite(merged_df, on_days(affected_days))
    return affected_days
