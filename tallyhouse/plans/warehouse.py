"""Warehouse interface that jobs use to read raw tables and publish results."""

import hashlib
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import cached_property, reduce
from operator import or_
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.clock import GRAINS
from tallyhouse.functions.days import (
    ALL_DAYS,
    DayRange,
    period_start_date,
    previous_period_starts,
)
from tallyhouse.operators.quality import compute_key_statistics
from tallyhouse.plans.schemas import ARRIVAL_TIME_COLUMNS, SOURCE_SCHEMAS
from tallyhouse.sources.feeds import Feed
from tallyhouse.sources.filesystem import FileSystem, ScratchFolder
from tallyhouse.sources.formats import QUOTED_CSV_OPTIONS
from tallyhouse.sources.inventory import FileInventory
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.manifest import ManifestTable
from tallyhouse.sources.snapshots import SnapshotStore
from tallyhouse.sources.table import Partition, PartitionScope, Table, on_days

SERVING_URL_SETTING = "spark.tallyhouse.serving.url"
ALLOW_EXPIRED_SETTING = "spark.tallyhouse.expired.allow"

_PERIOD_PARTITION_COLUMNS = ("grain", "dt")


def _overlapping_periods_scope(days: DayRange) -> PartitionScope:
    return lambda part: date.fromisoformat(part["dt"]) in days.period_starts(
        part["grain"]
    )


class DataQualityError(RuntimeError):
    """A table failed a data quality check and was not marked ready."""


class Warehouse:
    """Provides access to raw Parquet tables in ``source_dir`` and derived tables under ``root``.

    If ``root`` is omitted, derived tables are written to a temporary directory in shared scratch
    space that exists for the lifetime of the application.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, root: str | None = None
    ) -> None:
        self.spark = spark
        self._source_dir = str(source_dir).rstrip("/")
        self._root = root and str(root).rstrip("/")

    @cached_property
    def root(self) -> str:
        """Fully qualified path of the root directory for derived tables."""
        root_dir = self._root or ScratchFolder(self.spark).path
        return FileSystem(self.spark, root_dir).qualified(root_dir)

    @property
    def is_kept(self) -> bool:
        """Whether the warehouse is persistent, and so may contain tables from earlier runs."""
        return bool(self._root)

    @property
    def has_root(self) -> bool:
        """Whether a root directory has been configured or a temporary one already allocated."""
        return self.is_kept or "root" in vars(self)

    def source_path(self, name: str) -> str:
        """Return the file or directory path of a raw table."""
        return f"{self._source_dir}/{name}.parquet"

    def feed(self, name: str) -> Feed:
        """Return the file feed for a raw table."""
        return Feed(self.spark, self.source_path(name), SOURCE_SCHEMAS[name])

    def source(self, name: str, required_days: DayRange | None = None) -> DataFrame:
        """Read a raw table with its declared schema.

        Fails if the :meth:`inventory` shows that files for ``required_days`` have expired,
        unless ``spark.tallyhouse.expired.allow`` is true.
        """
        if (
            required_days
            and self.is_kept
            and self.spark.conf.get(ALLOW_EXPIRED_SETTING, "") != "true"
        ):
            self.inventory(name).require(required_days)
        return self.feed(name).rows()

    def inventory(self, name: str) -> FileInventory:
        """Return the file inventory for a raw table that receives daily appends."""
        return FileInventory(
            self.table(f"audit/{name}_files"),
            self.feed(name),
            ARRIVAL_TIME_COLUMNS[name],
        )

    def take_inventory(self, *names: str) -> None:
        """Record new raw files so later runs can detect expiry. No-op in a temporary warehouse."""
        for name in names if self.is_kept else ():
            self.inventory(name).take()

    def table(
        self, name: str, partition_by: Sequence[str] = ("dt",), **storage_options: Any
    ) -> Table:
        """Return the derived table ``name``, given as ``layer/table``."""
        return Table(self.spark, f"{self.root}/{name}", partition_by, **storage_options)

    def manifest_table(
        self, name: str, partition_by: Sequence[str] = ("dt",)
    ) -> ManifestTable:
        """Open the current version of a derived table whose partitions are committed atomically."""
        return ManifestTable.open(self.table(name, partition_by))

    def snapshots(
        self, name: str, partition_by: Sequence[str] = ("dt",)
    ) -> SnapshotStore:
        """Return a derived table that stores one full snapshot per day or hour."""
        return SnapshotStore(self.table(name, partition_by))

    def catalog_name(self, name: str) -> str:
        """Return a table's qualified SQL name, creating this warehouse root's database if needed."""
        database = f"tallyhouse_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        location = f"{self.root}/_catalog".replace("'", "\\'")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'"
        )
        return f"{database}.{name.replace('/', '_')}"

    def publish(
        self,
        name: str,
        df: DataFrame,
        days: DayRange = ALL_DAYS,
        partition_by: Sequence[str] = ("dt",),
    ) -> DataFrame:
        """Overwrite the partitions for ``days`` and return their rows.

        Days with no rows in ``df`` are cleared. The last partition column must be the date.
        """
        table = self.table(name, partition_by)
        date_col = partition_by[-1]
        table.overwrite(df.filter(days.has_date(date_col)), on_days(days, date_col))
        return table.read_days(df.schema, days, date_col)

    def publish_checked(
        self,
        name: str,
        df: DataFrame,
        days: DayRange,
        key: Sequence[str],
        partition_by: Sequence[str] = ("dt",),
        allow_empty: bool = True,
    ) -> DataFrame:
        """Overwrite ``days`` of a :meth:`manifest_table` if ``key`` is unique, and return the rows.

        Uses write-audit-publish: rows are written once and counted during the write, and only their
        keys are read back for validation. All days are then committed and marked ready atomically,
        so neither a failed check nor a crash exposes uncommitted data to readers.
        """
        table = self.manifest_table(name, partition_by)
        date_col = partition_by[-1]
        draft = table.draft(df.filter(days.has_date(date_col)), rows_written="count(*)")
        row_count = draft.facts["rows_written"]
        if not (row_count or allow_empty):
            raise DataQualityError(f"{name} is empty")
        stats = compute_key_statistics(draft.read(df.schema), key).collect()[0]
        if stats.total_rows != row_count:
            raise DataQualityError(
                f"{name} holds {stats.total_rows} of the {row_count} rows written"
            )
        if stats.duplicate_keys:
            raise DataQualityError(
                f"{name} has {stats.duplicate_keys} repeated values of {key}"
            )

        is_daily = days.is_closed and len(partition_by) == 1
        ready_partitions = (
            [{date_col: str(day)} for day in days] if is_daily else draft.partitions()
        )
        return table.commit(draft, on_days(days, date_col), ready_partitions).read(
            df.schema, on_days(days, date_col)
        )

    def mark_ready(
        self, name: str, days: DayRange, partition_by: Sequence[str] = ("dt",)
    ) -> None:
        """Mark the partitions for ``days`` as ready for downstream jobs."""
        table = self.table(name, partition_by)
        if days.is_closed and list(partition_by) == ["dt"]:
            table.mark_days_ready(days)
        else:
            table.mark_ready(table.partitions(on_days(days, partition_by[-1])))

    def publish_periods(
        self,
        name: str,
        df: DataFrame,
        days: DayRange = ALL_DAYS,
        grains: Sequence[str] = GRAINS,
    ) -> DataFrame:
        """Overwrite the periods that overlap ``days`` and return their rows.

        Writes one table per grain, ``name/grain=...``, in a single pass. Each is partitioned by
        period start date.
        """
        overlaps_days = reduce(
            or_,
            ((col("grain") == g) & days.period_starts(g).has_date() for g in grains),
        )
        periods_df = df.withColumn("dt", col("period_start").cast("date")).filter(
            overlaps_days
        )
        table = self.table(name, _PERIOD_PARTITION_COLUMNS)
        table.overwrite(periods_df, _overlapping_periods_scope(days))
        return table.read(periods_df.schema).filter(overlaps_days).drop("dt")

    def mark_periods_ready(
        self, name: str, days: DayRange, grains: Sequence[str]
    ) -> None:
        """Mark the periods that overlap ``days`` as ready for downstream jobs."""
        table = self.table(name, _PERIOD_PARTITION_COLUMNS)
        if days.is_closed:
            starts = {
                (grain, period_start_date(day, grain))
                for grain in grains
                for day in days
            }
            table.mark_ready(
                {"grain": grain, "dt": str(start)} for grain, start in starts
            )
        else:
            table.mark_ready(table.partitions(_overlapping_periods_scope(days)))

    def periods_with_past(
        self,
        name: str,
        compute: Callable[[DayRange], DataFrame],
        days: DayRange,
        lookback: Mapping[str, int],
    ) -> DataFrame:
        """Publish periods overlapping ``days``; return them plus ``lookback`` prior ones per grain.

        Prior periods are read from storage. If any has never been built, the table is backfilled
        from the earliest missing period. ``compute`` always receives a range of full periods.
        """
        table = self.table(name, _PERIOD_PARTITION_COLUMNS)
        build_days = days
        lookback_starts = dict.fromkeys(lookback)
        if days.first:
            ready_periods = {
                (part["grain"], part["dt"]) for part in table.ready_partitions()
            }
            for grain, count in lookback.items():
                starts = previous_period_starts(days.first, grain, count)
                missing = (
                    start
                    for start in starts
                    if (grain, str(start)) not in ready_periods
                )
                build_days, lookback_starts[grain] = (
                    DayRange(min([build_days.first, *missing]), days.last),
                    starts[-1],
                )
        schema = self.publish_periods(
            name, compute(build_days.whole_periods()), build_days, list(lookback)
        ).schema
        self.mark_periods_ready(name, build_days, list(lookback))

        def is_in_range(partition: Partition) -> bool:
            starts = DayRange(lookback_starts[partition["grain"]], days.last)
            return date.fromisoformat(partition["dt"]) in starts

        return table.read(schema, table.partitions(is_in_range))

    def publish_as_of(
        self, name: str, df: DataFrame, run_day: date, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as the snapshot for ``run_day``, replacing any existing one, and return it."""
        return self.snapshots(name, ("run_dt", *partition_by)).write(
            run_day.isoformat(), df
        )

    def publish_whole(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite an entire table and return its rows."""
        table = self.table(name, partition_by)
        table.replace_whole(df)
        return table.read(df.schema)

    def export(self, name: str, report: DataFrame, days: DayRange = ALL_DAYS) -> None:
        """Export a report's rows for ``days`` to the dashboards.

        Overwrites those days in the database at ``spark.tallyhouse.serving.url``. If that is unset,
        writes CSV files under ``export/name/day=...`` for a bulk loader instead.
        """
        url = self.spark.conf.get(SERVING_URL_SETTING, None)
        if url:
            Database(self.spark, url).export(name, report, days)
        else:
            csv_table = self.table(
                f"export/{name}", ["day"], format="csv", options=QUOTED_CSV_OPTIONS
            )
            export_df = report.filter(days.has_date()).withColumn("day", col("dt"))
            csv_table.overwrite(export_df, on_days(days, "day"))
