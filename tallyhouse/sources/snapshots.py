"""Tables that store full daily or hourly snapshots of an entity."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.functions.days import DayRange
from tallyhouse.sources.arrivals import ChangeTracker, DayChanges
from tallyhouse.sources.table import Table

_ONE_DAY = timedelta(1)


@dataclass(frozen=True)
class SnapshotStore:
    """A sequence of snapshots, labelled by the first partition column of ``table``.

    Labels must sort chronologically as strings. A snapshot is complete only once it is marked
    ready, so an interrupted load leaves the previous snapshot as the latest.
    """

    table: Table

    def labels_before(self, label: str) -> list[str]:
        """Return the labels of complete snapshots before ``label``, newest first."""
        ready_labels = (
            partition[self._label_column]
            for partition in self._by_label.ready_partitions()
        )
        return sorted(
            (candidate for candidate in ready_labels if candidate < label), reverse=True
        )

    def latest_before(self, label: str) -> str | None:
        """Return the label of the latest complete snapshot before ``label``, if any."""
        return next(iter(self.labels_before(label)), None)

    def snapshot(self, label: str) -> Table:
        """Return the snapshot ``label`` as a standalone table."""
        path = self._by_label.folder({self._label_column: label})
        return replace(self.table, path=path, partition_by=self.table.partition_by[1:])

    def read(self, label: str, schema: StructType) -> DataFrame:
        """Read one snapshot without listing the files of any other."""
        return self.snapshot(label).read(schema)

    def load_behind(self, label: str) -> int | None:
        """Return the ID of the last raw file load included in a snapshot, if recorded."""
        return self.snapshot(label).note("load").read()

    def write(self, label: str, df: DataFrame, load_id: int | None = None) -> DataFrame:
        """Write ``df`` as the snapshot ``label``, mark it ready and return it."""
        snapshot = self.snapshot(label)
        snapshot.replace_whole(df)
        if load_id != self.load_behind(label):
            snapshot.note("load").write(load_id)
        self._by_label.mark_ready([{self._label_column: label}])
        return self.read(label, df.schema)

    def roll_to(
        self,
        day: date,
        summarise: Callable[[DayRange], DataFrame],
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        arrivals: ChangeTracker,
        carry_forward: Callable[[DataFrame, date], DataFrame] = lambda df, _: df,
    ) -> DataFrame:
        """Incrementally build, write and return the snapshot for ``day``.

        ``summarise`` aggregates a date range into snapshot rows, and ``carry_forward`` advances
        stored rows to a later day. New days are merged into the latest snapshot not invalidated by
        a later load, so late data is included and reruns are idempotent. The day before the
        earliest late row is also snapshotted as a base for the next run; a table with no snapshots
        is initialised the same way on the day before ``day``. Nothing is written if the required
        raw files have expired.
        """
        changes = arrivals(self.table)
        base_day, last_stable_day = self._starting_point(day, changes)
        changes.require(DayRange(base_day and base_day + _ONE_DAY, day))
        for target_day in (last_stable_day, day):
            if base_day is None:
                snapshot_df = self.write(
                    str(target_day), summarise(DayRange(last=target_day)), changes.load
                )
            elif base_day < target_day:
                delta_df = summarise(DayRange(base_day + _ONE_DAY, target_day))
                merged_df = merge(
                    carry_forward(
                        self.read(str(base_day), delta_df.schema), target_day
                    ),
                    delta_df,
                )
                snapshot_df = self.write(str(target_day), merged_df, changes.load)
            base_day = target_day
        return snapshot_df

    def _starting_point(
        self, day: date, changes: DayChanges
    ) -> tuple[date | None, date]:
        """Return the latest valid snapshot's date and the last day unaffected by new files."""
        last_stable_day = None
        for label in map(date.fromisoformat, self.labels_before(str(day))):
            first_changed_day = min(
                changes.since(self.load_behind(str(label)) or 0), default=date.max
            )
            if first_changed_day > label:
                return label, max(label, last_stable_day or label)
            last_stable_day = last_stable_day or first_changed_day - _ONE_DAY
        return None, last_stable_day or day - _ONE_DAY

    @property
    def _label_column(self) -> str:
        return self.table.partition_by[0]

    @property
    def _by_label(self) -> Table:
        return replace(self.table, partition_by=[self._label_column])
