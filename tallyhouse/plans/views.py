"""Materialized views: raw tables compacted or parsed once, then refreshed incrementally.

Reads always merge the materialized rows with rows from any files not yet ingested, so a refresh
never changes query results. It makes queries cheaper, because a run for a date range no longer
opens any raw files, and it allows the raw files to expire.

Each stored row records its source file, and each ingestion receipt records the partitions its file
contributed to. Replacing a file therefore retracts only that file's rows. Rows and receipts are
committed atomically.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import Any, ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    size,
    trunc,
    when,
)
from pyspark.sql.types import LongType

from tallyhouse.functions.clock import local_day
from tallyhouse.functions.columns import Expression, as_column, one_of
from tallyhouse.functions.days import ALL_DAYS, DayRange, timestamp_literal
from tallyhouse.operators.changelog import filter_to_key_range
from tallyhouse.operators.history import build_validity_intervals
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.ordering import last_per_key
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.arrivals import (
    ChangeTracker,
    DayChanges,
    track_day_changes,
    untracked,
)
from tallyhouse.sources.feeds import (
    FILE_ID_COLUMN,
    FileBatch,
    Feed,
    HistoryExpiredError,
    Receipts,
)
from tallyhouse.sources.filesystem import staged
from tallyhouse.sources.keyed import (
    key_ranges,
    find_overlapping_partitions,
    merge_key_ranges,
)
from tallyhouse.sources.manifest import ManifestTable
from tallyhouse.sources.table import (
    Partition,
    PartitionScope,
    Table,
    parse_days,
    days_in,
    on_days,
    whole_table,
)

# Upper bounds on the slots in an IndexedLog and the tiers per slot, regardless of the data.
NUM_SLOTS = 4096
TIERS = 8


class PartitionUpdate(NamedTuple):
    """Replacement ``rows`` for the partitions in ``scope``, with per-file lineage in ``fed``."""

    rows: DataFrame
    scope: PartitionScope
    fed: DataFrame
    facts: Mapping[str, Any] = {}


@dataclass(frozen=True)
class MaterializedView(ABC):
    """A view over a raw table or other ``source``, materialized as the table ``name``.

    ``prepare`` transforms raw rows into view rows and must process each row independently.
    """

    partition_by: ClassVar[Sequence[str]]

    name: str
    source: str | Feed
    prepare: Callable[[DataFrame], DataFrame]

    def refresh(self, warehouse: Warehouse) -> int:
        """Ingest the files added or replaced since the last refresh and return the file count.

        An interrupted refresh changes nothing and is safe to retry. A missing partition is
        rebuilt from its source files, unless one of them has expired.
        """
        table, batch = self._unread(warehouse, self.table(warehouse), whole_table)
        if batch:
            with staged(self._per_file(batch.rows(self.prepare))) as new_rows:
                rows, scope, lineage, metadata = self._revise(table, new_rows, batch)
                receipts = _get_receipts(table).add(batch, lineage)
                table.commit(table.draft(rows), scope, load=receipts.load, **metadata)
        return len(batch)

    def table(self, warehouse: Warehouse) -> ManifestTable:
        """Open the current version of the backing table."""
        return warehouse.manifest_table(self.name, self.partition_by)

    def receipts(self, warehouse: Warehouse) -> DataFrame:
        """Return the ingested files, which this view no longer needs to be retained."""
        return _get_receipts(self.table(warehouse)).read()

    @abstractmethod
    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read all rows of the view."""

    @abstractmethod
    def _revise(
        self, table: ManifestTable, new_rows: DataFrame, batch: FileBatch
    ) -> PartitionUpdate:
        """Compute the update that merges the batch's ``new_rows`` into ``table``, without writing."""

    def _per_file(self, rows: DataFrame) -> DataFrame:
        """Deduplicate ``rows`` within each source file. No-op by default."""
        return rows

    def _feeding(self, partitions: Sequence[Partition]) -> Column:
        """Return a filter for the receipts of files that contributed to any of ``partitions``."""
        partition_values = sorted(
            {partition[self.partition_by[0]] for partition in partitions}
        )
        return arrays_overlap("fed", lit(partition_values))

    def _feed(self, warehouse: Warehouse) -> Feed:
        return (
            self.source
            if isinstance(self.source, Feed)
            else warehouse.feed(self.source)
        )

    def _raw(self, warehouse: Warehouse) -> DataFrame:
        return self.prepare(self._feed(warehouse).rows())

    def _no_rows(self, warehouse: Warehouse) -> DataFrame:
        return self.prepare(self._feed(warehouse).rows([]))

    def _unread(
        self, warehouse: Warehouse, table: ManifestTable, scope: PartitionScope
    ) -> tuple[ManifestTable, FileBatch]:
        """Return ``table`` without its missing partitions in ``scope``, and the files to ingest."""
        feed = self._feed(warehouse)
        receipts = _get_receipts(table)
        listing = feed.listing()
        missing = table.lost(scope)
        if not missing:
            return table, receipts.unread(feed, listing)
        if (
            expired_file := receipts.expired(listing)
            .filter(self._feeding(missing))
            .first()
        ):
            raise HistoryExpiredError(
                f"{self.name} has lost {missing[0]}; restore that or {expired_file.path}"
            )
        intact = table.only(lambda partition: partition not in missing)
        return intact, receipts.unread(feed, listing, self._feeding(missing))

    def _through_store(
        self,
        warehouse: Warehouse,
        template: DataFrame,
        scope: PartitionScope,
        condition: Expression = "true",
    ) -> DataFrame:
        """Read the partitions in ``scope`` with ``template``'s schema, merging in pending files.

        For partitions a refresh would rewrite, return the updated rows that match ``condition``.
        """
        table, batch = self._unread(warehouse, self.table(warehouse), scope)
        if not batch:
            return table.read(template.schema, scope)
        update = self._revise(table, self._per_file(batch.rows(self.prepare)), batch)
        unchanged = table.read(
            template.schema, lambda part: scope(part) and not update.scope(part)
        )
        return unchanged.unionByName(
            update.rows.filter(condition).select(*template.columns)
        )

    def _is_stored(self, warehouse: Warehouse) -> bool:
        return warehouse.has_root and "load" in self.table(warehouse).facts


@dataclass(frozen=True)
class DateTrackedView(MaterializedView):
    """A view whose receipts record affected dates, so downstream summaries can track changes."""

    partition_by = ("dt", "kind")

    def arrivals(self, warehouse: Warehouse) -> ChangeTracker:
        """Return a tracker of changed days, including changes from files that have since expired."""

        def track_changes(summary: Table) -> DayChanges:
            feed = self._feed(warehouse)
            table = self.table(warehouse)
            listing = feed.listing()
            receipts = _get_receipts(table)

            def get_file_days(_: FileBatch) -> DataFrame:
                ingested = receipts.read().select(
                    FILE_ID_COLUMN, explode(col("fed").cast("array<date>"))
                )
                if pending := receipts.unread(feed, listing):
                    return ingested.union(
                        self._revise(table, pending.rows(self.prepare), pending).fed
                    )
                return ingested

            return track_day_changes(
                summary, feed, receipts.with_expired(listing), get_file_days
            )

        return track_changes if warehouse.is_kept else untracked


@dataclass(frozen=True)
class ReducedView(DateTrackedView):
    """A view with one row per ``key``, partitioned by ``dt``.

    ``reduce`` returns one row per group of the given columns. It must be idempotent and give the
    same result however a key's rows are batched. ``created`` optionally names the raw time column
    that ``dt`` is derived from.

    When a key appears in several files, each file's partial result is stored separately from the
    ``current`` rows. If one file is replaced, the key is recomputed from the other partial results,
    even after their files have expired.
    """

    key: str
    reduce: Callable[[DataFrame, Sequence[str]], DataFrame]
    created: str | None = None

    def read(self, warehouse: Warehouse, days: DayRange = ALL_DAYS) -> DataFrame:
        """Read the rows for ``days``."""
        reader = self._current if self._is_stored(warehouse) else self._from_source
        return reader(warehouse, days).filter(days.has_date())

    def days(self, warehouse: Warehouse) -> DataFrame:
        """Return a superset of the view's ``dt`` values without reducing the raw table."""
        reader = self._current if self._is_stored(warehouse) else self._raw
        return reader(warehouse).select("dt")

    def active_on(
        self, warehouse: Warehouse, days: DayRange, milestone_col: str
    ) -> DataFrame:
        """Return the rows whose creation time or ``milestone_col`` falls within ``days``."""
        if self._is_stored(warehouse):
            rows = self._current(warehouse)
        else:
            rows = self._from_source(warehouse, days, milestone_col)
        return rows.filter(_any_time_in_days(days, rows, self.created, milestone_col))

    def _current(self, warehouse: Warehouse, days: DayRange = ALL_DAYS) -> DataFrame:
        scope = _kind_scope("current", days)
        return self._through_store(
            warehouse, self._no_rows(warehouse), scope, "kind = 'current'"
        )

    def _from_source(
        self, warehouse: Warehouse, days: DayRange, *milestone_cols: str
    ) -> DataFrame:
        rows = self._raw(warehouse)
        if days.first and self.created:
            in_range = _any_time_in_days(days, rows, self.created, *milestone_cols)
            rows = filter_to_key_range(rows, self.key, in_range)
        return self.reduce(rows, [self.key])

    def _per_file(self, rows: DataFrame) -> DataFrame:
        return self.reduce(rows, [self.key, FILE_ID_COLUMN])

    def _revise(
        self, table: ManifestTable, new_rows: DataFrame, batch: FileBatch
    ) -> PartitionUpdate:
        schema = _with_kind(new_rows, "").schema
        key = self.key
        stored_ranges = table.facts.get("key_ranges", {})
        retracted = batch.revoked(
            table.read(schema, on_days(parse_days(batch.revokes)))
        )
        changed = union_by_name(new_rows, retracted).select(FILE_ID_COLUMN, key, "dt")
        changed_ranges = key_ranges(changed, key)
        candidates = table.read(
            schema,
            on_days(
                parse_days(find_overlapping_partitions(stored_ranges, changed_ranges))
            ),
        )
        # A file that moves a key to another day also changes the key's previous day.
        key_days = union_by_name(changed, candidates).select(key, "dt").distinct()
        lineage = (
            changed.select(FILE_ID_COLUMN, key)
            .distinct()
            .join(key_days, key)
            .select(FILE_ID_COLUMN, "dt")
        )
        scope = on_days(
            parse_days(changed_ranges) | days_in(candidates.join(changed, key, "semi"))
        )

        existing = table.read(schema, scope)
        retained = batch.unrevoked(
            existing.join(changed, key, "semi").dropna(subset=FILE_ID_COLUMN)
        )
        in_multiple_files = expr(f"count(*) OVER (PARTITION BY {key}) > 1")
        kind = when(in_multiple_files, "part").otherwise("current")
        partials = union_by_name(retained, new_rows).withColumn("kind", kind)
        merged = self.reduce(
            partials.filter("kind = 'part'").drop(FILE_ID_COLUMN, "kind"), [key]
        )
        rows = union_by_name(
            existing.join(changed, key, "anti"), partials, _with_kind(merged, "current")
        )
        return PartitionUpdate(
            rows,
            scope,
            lineage,
            {"key_ranges": merge_key_ranges(stored_ranges, changed_ranges)},
        )


@dataclass(frozen=True)
class HistoryView(DateTrackedView):
    """SCD Type 2 history per ``key`` (see :func:`build_validity_intervals`) and its change records.

    Intervals are partitioned by end month, so a run for recent days reads little more than the
    open intervals. A load recomputes only its own keys, starting from the month of its earliest
    change. No-op changes are also stored, because a late-arriving earlier change turns them into
    reversions to the previous value.
    """

    key: str
    tracked: Sequence[str]
    order: Sequence[Expression]

    def read(self, warehouse: Warehouse, days: DayRange = ALL_DAYS) -> DataFrame:
        """Read the intervals that overlap ``days``."""
        if self._is_stored(warehouse):
            scope = _kind_scope("interval", days.period_starts("month").and_after())
            template = self._intervals(self._no_rows(warehouse))
            intervals = self._through_store(
                warehouse, template, scope, "kind = 'interval'"
            )
        else:
            intervals = self._intervals(self._raw(warehouse))
        not_ended = isnull("valid_to") | days.and_after().has_timestamp("valid_to")
        return intervals.filter(
            days.and_before().has_timestamp("valid_from") & not_ended
        )

    def as_of(self, warehouse: Warehouse, instant: datetime) -> DataFrame:
        """Return the interval valid at the UTC ``instant`` for each key."""
        search_days = DayRange.ending(instant.date()).widen(1, 1)
        as_of_ts = timestamp_literal(instant)
        is_valid = (col("valid_from") <= as_of_ts) & (
            isnull("valid_to") | (as_of_ts < col("valid_to"))
        )
        return self.read(warehouse, search_days).filter(is_valid)

    def _intervals(self, changes: DataFrame) -> DataFrame:
        return build_validity_intervals(changes, self.key, self.tracked, self.order)

    def _per_file(self, rows: DataFrame) -> DataFrame:
        return last_per_key(rows, [self.key, "valid_from", FILE_ID_COLUMN], self.order)

    def _feeding(self, partitions: Sequence[Partition]) -> Column:
        """Match every contributing file, since an interval may start in any earlier month."""
        return size("fed") > 0

    def _revise(
        self, table: ManifestTable, new_rows: DataFrame, batch: FileBatch
    ) -> PartitionUpdate:
        def get_partition_month(time_col: str) -> Column:
            return coalesce(trunc(local_day(time_col), "month"), lit(date.max))

        lineage = new_rows.select(FILE_ID_COLUMN, local_day("valid_from").alias("dt"))
        start_month = min(
            days_in(lineage) | parse_days(batch.revokes), default=date.max
        ).replace(day=1)
        months = DayRange(first=start_month)
        old_changes = table.read(new_rows.schema, _kind_scope("change", months))
        old_intervals = table.read(
            self._intervals(new_rows).schema, _kind_scope("interval", months)
        )

        changes = union_by_name(batch.unrevoked(old_changes), new_rows)
        changed_keys = union_by_name(batch.revoked(old_changes), new_rows).select(
            self.key
        )
        initial_state = old_intervals.filter(
            local_day("valid_from") < start_month
        ).drop("valid_to")
        rebuilt = self._intervals(
            union_by_name(changes, initial_state).join(changed_keys, self.key, "semi")
        )
        intervals = union_by_name(
            old_intervals.join(changed_keys, self.key, "anti"), rebuilt
        )
        rows = union_by_name(
            _with_kind(changes, "change").withColumn(
                "dt", get_partition_month("valid_from")
            ),
            _with_kind(intervals, "interval").withColumn(
                "dt", get_partition_month("valid_to")
            ),
        )
        return PartitionUpdate(rows, on_days(months), lineage)


@dataclass(frozen=True)
class IndexedLog(MaterializedView):
    """Parsed log messages, bucketed into slots by a lookup key instead of by log time.

    ``subject`` is an integer SQL expression for that key, such as a day or a block of order IDs.
    Each slot has at most ``TIERS`` partitions, regardless of how many refreshes append to it.
    """

    partition_by = ("slot", "tier")

    subject: str

    def read(
        self, warehouse: Warehouse, lookup_keys: DataFrame | None = None
    ) -> DataFrame:
        """Read a superset of the messages whose subject is in ``lookup_keys``, from any log time."""
        if not self._is_stored(warehouse):
            return self._raw(warehouse)
        slots = range(NUM_SLOTS) if lookup_keys is None else self._slots_of(lookup_keys)
        template = self._no_rows(warehouse)
        return self._through_store(
            warehouse, template, lambda part: int(part["slot"]) in slots
        )

    def read_days(self, warehouse: Warehouse, days: DayRange) -> DataFrame:
        """Read the messages for ``days``. The log must be indexed by ``dt``."""
        lookup_keys = (
            warehouse.spark.range(1).select(days.each_day()) if days.is_closed else None
        )
        return self.read(warehouse, lookup_keys).filter(days.has_date())

    def _slot(self) -> Column:
        return coalesce(pmod(as_column(self.subject), NUM_SLOTS), lit(0)).alias("slot")

    def _slots_of(self, rows: DataFrame) -> set[int]:
        return {slot for (slot,) in rows.select(self._slot()).distinct().collect()}

    def _revise(
        self, table: ManifestTable, new_rows: DataFrame, batch: FileBatch
    ) -> PartitionUpdate:
        occupied_tiers = defaultdict(set)
        for partition in table.partitions():
            occupied_tiers[int(partition["slot"])].add(int(partition["tier"]))
        target_tiers = {
            slot: get_compaction_tier(occupied_tiers[slot])
            for slot in self._slots_of(new_rows)
        }
        target_tiers |= dict.fromkeys(map(int, batch.revokes), TIERS - 1)

        def should_compact(partition: Partition) -> bool:
            return int(partition["tier"]) <= target_tiers.get(
                int(partition["slot"]), -1
            )

        def build_tier_case(tier: int) -> Column:
            return when(
                one_of(
                    "slot",
                    [slot for slot in target_tiers if target_tiers[slot] == tier],
                ),
                tier,
            )

        bucketed = new_rows.select("*", self._slot())
        rows = union_by_name(
            batch.unrevoked(table.read(bucketed.schema, should_compact)), bucketed
        )
        tier = coalesce(*map(build_tier_case, range(TIERS)))
        return PartitionUpdate(
            rows.withColumn("tier", tier),
            should_compact,
            bucketed.select(FILE_ID_COLUMN, "slot"),
        )


def get_compaction_tier(occupied_tiers: Collection[int]) -> int:
    """Return the target tier for a slot's next load; all tiers up to it are compacted into it.

    The first load is usually the largest and goes to the top tier. Later loads fill the lower tiers
    like a binary counter, so a row is rewritten only when the number of loads merged with it doubles.
    """
    free_tiers = [tier for tier in range(TIERS) if tier not in occupied_tiers]
    return free_tiers[0] if occupied_tiers and free_tiers else TIERS - 1


def _get_receipts(table: ManifestTable) -> Receipts:
    return Receipts(table.table, table.facts.get("load", 0))


def _with_kind(rows: DataFrame, kind: str) -> DataFrame:
    return rows.withColumn("kind", lit(kind))


def _kind_scope(kind: str, days: DayRange) -> PartitionScope:
    return on_days(days, within=lambda partition: partition["kind"] == kind)


def _any_time_in_days(days: DayRange, rows: DataFrame, *time_cols: str) -> Column:
    in_range = lit(False)
    for time_col in time_cols:
        is_epoch = isinstance(rows.schema[time_col].dataType, LongType)
        in_range |= (
            days.has_epoch(time_col) if is_epoch else days.has_timestamp(time_col)
        )
    return in_range
