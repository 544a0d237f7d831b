"""Partitioned, file-based tables with writes that let jobs be rerun safely."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import Expression, named
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.session import session_settings
from tallyhouse.sources.filesystem import FileSystem, JsonStateFile, parallel_map

Partition = Mapping[str, str]
"""Partition columns and their values, as they appear in directory names."""

PartitionScope = Callable[[Partition], bool]
"""Predicate that selects the partitions a run is responsible for."""

HOURLY_PARTITION_COLUMNS = ("dt", "hr")
READY_MARKER = "_READY"
_COPIES = ("copy-a", "copy-b")
_MAX_GLOB_DAYS = 64

# Adaptive query execution splits a large partition across write tasks. A low minimum partition
# size stops it from coalescing hundreds of small partitions into a single task.
_WRITE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
}


def whole_table(_: Partition) -> bool:
    """Match every partition."""
    return True


@dataclass(frozen=True)
class _DayScope:
    days: DayRange | Collection[date]
    column: str
    within: PartitionScope = whole_table

    def __call__(self, partition: Partition) -> bool:
        return date.fromisoformat(partition[self.column]) in self.days and self.within(
            partition
        )

    def pattern(self) -> dict[str, str]:
        """Build a glob that limits file listing to these days, if there are few enough."""
        is_unbounded = isinstance(self.days, DayRange) and not self.days.is_closed
        iso_dates = [] if is_unbounded else [day.isoformat() for day in self.days]
        if not 0 < len(iso_dates) <= _MAX_GLOB_DAYS:
            return {}
        return {self.column: "{" + ",".join(iso_dates) + "}"}


def on_days(
    days: DayRange | Collection[date],
    column: str = "dt",
    within: PartitionScope = whole_table,
) -> PartitionScope:
    """Restrict the scope ``within`` to partitions whose date ``column`` is in ``days``."""
    return _DayScope(days, column, within)


def on_hours(first: datetime | None, last: datetime | None) -> PartitionScope:
    """Select hourly partitions from ``first`` to ``last`` inclusive. ``None`` means unbounded."""

    def is_in_range(partition: Partition) -> bool:
        hour = datetime.fromisoformat(f"{partition['dt']}T{partition['hr']}")
        return (first or hour) <= hour <= (last or hour)

    return _DayScope(DayRange.of_hours(first, last), "dt", is_in_range)


def days_in(rows: DataFrame) -> set[date]:
    """Collect the distinct ``dt`` values. The result is small: at most one per calendar day."""
    return {row.dt for row in rows.select("dt").distinct().collect()}


def parse_days(iso_dates: Iterable[str]) -> set[date]:
    """Parse the ISO dates used in directory names and state files."""
    return set(map(date.fromisoformat, iso_dates))


def date_filter(days: Collection[date]) -> Column:
    """Build a partition filter that matches ``dt`` values in ``days``."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return expr(f"dt IN ({date_literals})" if days else "false")


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame without starting Python workers."""
    nulls = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(0).selectExpr(*nulls).limit(0)


@dataclass(frozen=True)
class Table:
    """A table stored as files under ``path`` and partitioned by ``partition_by``.

    A ready marker is a file inside a partition's directory. Overwriting the partition also removes
    its marker, so a marker only ever applies to the rows that were validated.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ("dt",)
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def files(self) -> FileSystem:
        """The file system that stores the table."""
        return FileSystem(self.spark, self.path)

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return self.files.exists(self.path)

    def read(
        self, schema: StructType, partitions: Sequence[Partition] | None = None
    ) -> DataFrame:
        """Read the table with ``schema``, or return an empty DataFrame if it does not exist.

        If ``partitions`` is given, only those existing partitions are listed and read.
        """
        if partitions is None and (live_path := self.live_path()) != self.path:
            return replace(self, path=live_path).read(schema)
        paths = (
            [self.path]
            if partitions is None
            else [self.folder(partition) for partition in partitions]
        )
        if not paths or not self.exists():
            return empty_frame(self.spark, schema)
        reader = self.spark.read.options(basePath=self.path, **self.options).schema(
            schema
        )
        with self.files.listing():
            return reader.load(paths, self.format).select(*schema.names)

    def read_days(
        self, schema: StructType, days: DayRange | Collection[date], column: str = "dt"
    ) -> DataFrame:
        """Read the partitions for ``days`` without listing the files of any other day."""
        if days == ALL_DAYS:
            return self.read(schema)
        return self.read(schema, self.partitions(on_days(days, column)))

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        self._write(rows, "append")

    def overwrite(self, rows: DataFrame, scope: PartitionScope | None = None) -> None:
        """Overwrite the partitions present in ``rows`` and truncate the others in ``scope``.

        Spark commits partitions only after all tasks have succeeded, so a failed run leaves the
        old data readable and ``rows`` may be derived from the partitions it overwrites.
        """
        if not self.partition_by:
            raise ValueError("a table without partitions can only be replaced whole")
        old_files = self._entries(scope, "*") if scope else {}
        self._write(rows, "overwrite", partitionOverwriteMode="dynamic")
        # Dynamic overwrite skips partitions with no new rows, leaving their old files in place.
        if old_files and (stale_files := old_files.keys() & self._entries(scope, "*")):
            empty_df = empty_frame(self.spark, rows.schema).drop(*self.partition_by)
            parallel_map(
                lambda path: empty_df.write.save(
                    path, self.format, "overwrite", **self.options
                ),
                {self.folder(old_files[file]) for file in stale_files},
            )

    def overwrite_observing(
        self, rows: DataFrame, **metrics: Expression
    ) -> dict[str, Any]:
        """Overwrite the partitions present in ``rows`` and return the observed ``metrics``.

        The write tasks collect the metrics after the last shuffle, so retries do not double count.
        """
        observation = Observation()
        observed_df = self._balanced(rows).observe(observation, *named(**metrics))
        self._save(observed_df, "overwrite", partitionOverwriteMode="dynamic")
        return observation.get

    def replace_whole(self, rows: DataFrame) -> None:
        """Replace the entire table with ``rows``, which may be derived from it.

        Writes alternate between two directories. Data is written once to the inactive directory,
        then a pointer file switches readers to it. A failure at any step leaves the old table
        readable.
        """
        pointer = self.note("live")
        inactive_copy = next(copy for copy in _COPIES if copy != pointer.read())
        target = replace(self, path=f"{self.path}/{inactive_copy}")
        target._write(rows, "overwrite", partitionOverwriteMode="static")
        pointer.write(inactive_copy)

    def live_path(self) -> str:
        """Return the active data directory: ``path``, unless :meth:`replace_whole` was used."""
        active_copy = self.note("live").read()
        return f"{self.path}/{active_copy}" if active_copy else self.path

    def note(self, name: str) -> JsonStateFile:
        """Return a small state file stored beside the partitions and ignored by data readers."""
        return JsonStateFile(self.files, f"{self.path}/_{name}")

    def folder(self, partition: Partition) -> str:
        """Return the directory path of ``partition``."""
        return "/".join(
            [self.path, *(f"{name}={partition[name]}" for name in self.partition_by)]
        )

    def partitions(self, scope: PartitionScope = whole_table) -> list[Partition]:
        """List the existing partitions in ``scope``, in path order."""
        if not self.partition_by:
            return []
        return list(
            filter(
                scope, map(self._partition_at, self.files.glob(self._folders(scope)))
            )
        )

    def holds(self, partitions: Iterable[Partition]) -> bool:
        """Return whether all of ``partitions`` still exist."""
        return set(map(self.folder, partitions)) <= set(
            map(self.folder, self.partitions())
        )

    def data_files(self, scope: PartitionScope) -> list[Partition]:
        """Return the partition of each data file in ``scope``."""
        return list(self._entries(scope, "part-*").values())

    def mark_ready(self, partitions: Iterable[Partition]) -> None:
        """Write ready markers to tell downstream jobs that ``partitions`` are complete."""
        self.files.touch(
            f"{self.folder(partition)}/{READY_MARKER}" for partition in partitions
        )

    def ready_partitions(self, scope: PartitionScope = whole_table) -> list[Partition]:
        """List the partitions in ``scope`` that are marked ready, in path order."""
        return list(self._entries(scope, READY_MARKER).values())

    def stored_days(self) -> set[date]:
        """Return the partition dates of a daily table."""
        return {date.fromisoformat(partition["dt"]) for partition in self.partitions()}

    def mark_days_ready(self, days: Iterable[date]) -> None:
        """Mark ``days`` of a daily table as ready, even if they have no rows."""
        self.mark_ready({"dt": day.isoformat()} for day in days)

    def ready_since(self) -> dict[date, int]:
        """Map each ready day to its marker's modification time, in epoch milliseconds."""
        markers = self.files.modified_at(f"{self._folders()}/{READY_MARKER}").items()
        return {
            date.fromisoformat(self._partition_at(path)["dt"]): mtime
            for path, mtime in markers
        }

    def ready_days(self) -> set[date]:
        """Return the days of a daily table that are marked ready."""
        return set(self.ready_since())

    def _folders(self, scope: PartitionScope = whole_table) -> str:
        patterns = scope.pattern() if isinstance(scope, _DayScope) else {}
        return self.folder(dict.fromkeys(self.partition_by, "*") | patterns)

    def _entries(self, scope: PartitionScope, pattern: str) -> dict[str, Partition]:
        """Map files in ``scope`` matching ``pattern`` to their partitions, using one glob call."""
        files = self.files.glob(f"{self._folders(scope)}/{pattern}")
        file_partitions = {
            file: self._partition_at(file.rpartition("/")[0]) for file in files
        }
        return {
            file: partition
            for file, partition in file_partitions.items()
            if scope(partition)
        }

    def _partition_at(self, path: str) -> Partition:
        segments = path.removesuffix(f"/{READY_MARKER}").split("/")[
            -len(self.partition_by) :
        ]
        return dict(segment.split("=", 1) for segment in segments)

    def _balanced(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def _write(self, rows: DataFrame, mode: str, **options: str) -> None:
        self._save(self._balanced(rows), mode, **options)

    def _save(self, rows: DataFrame, mode: str, **options: str) -> None:
        partition_by = list(self.partition_by) or None
        with session_settings(
            rows.sparkSession, _WRITE_SETTINGS if partition_by else {}
        ):
            rows.write.save(
                self.path, self.format, mode, partition_by, **options, **self.options
            )
