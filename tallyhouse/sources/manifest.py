"""Tables with atomic multi-partition commits.

Spark overwrites partitions one at a time, so a crash can leave some updated, some stale and one
missing. Here each partition alternates between two directories. New rows are written once, to the
inactive ones, where they can be validated. A single manifest update then switches all readers over.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import when
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import Expression, one_of
from tallyhouse.sources.filesystem import parallel_map
from tallyhouse.sources.table import Partition, PartitionScope, Table, whole_table

_SEPARATOR = "\x1f"
# The characters Spark escapes in partition directory names, and its placeholder for null values.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class ManifestTable:
    """A snapshot of ``table`` at one commit, readable until a draft follows the next commit.

    ``copies`` maps each partition to its active directory, ``ready`` lists the partitions that
    passed validation, and ``facts`` holds metadata that must be committed atomically with the data.
    """

    table: Table
    copies: Mapping[str, str]
    ready: Sequence[str]
    facts: Mapping[str, Any]

    @classmethod
    def open(cls, table: Table) -> "ManifestTable":
        """Load the latest snapshot, which is empty before the first commit."""
        return cls(table, *(table.note("manifest").read() or ({}, [], {})))

    def partitions(self, scope: PartitionScope = whole_table) -> list[Partition]:
        """Return the non-empty partitions in ``scope`` without listing any directories."""
        return list(filter(scope, map(self._partition, self.copies)))

    def ready_days(self) -> set[date]:
        """Return the days that passed validation, including days with no rows."""
        return {date.fromisoformat(self._partition(name)["dt"]) for name in self.ready}

    def folder(self, partition: Partition) -> str:
        """Return the active directory of ``partition``."""
        return self._folders.folder(self._located(partition))

    def read(
        self, schema: StructType, scope: PartitionScope = whole_table
    ) -> DataFrame:
        """Read the partitions in ``scope``."""
        return self._folders.read(
            schema, list(map(self._located, self.partitions(scope)))
        )

    def lost(self, scope: PartitionScope = whole_table) -> list[Partition]:
        """Return the partitions in ``scope`` whose directory is missing."""
        partitions = self.partitions(scope)
        exists_flags = parallel_map(
            self.table.files.exists, map(self.folder, partitions)
        )
        return [
            partition
            for partition, exists in zip(partitions, exists_flags)
            if not exists
        ]

    def only(self, scope: PartitionScope) -> "ManifestTable":
        """Return a snapshot restricted to the partitions in ``scope``."""
        scoped_names = {
            name for name in {*self.copies, *self.ready} if scope(self._partition(name))
        }
        copies = {
            name: copy for name, copy in self.copies.items() if name in scoped_names
        }
        return replace(
            self,
            copies=copies,
            ready=[name for name in self.ready if name in scoped_names],
        )

    def draft(self, df: DataFrame, **metrics: Expression) -> "ManifestTable":
        """Stage ``df`` in the inactive directories and return it as an uncommitted snapshot.

        The snapshot's ``facts`` hold the aggregate ``metrics``, which are observed during the write.
        """
        partition_values = ", ".join(
            f"coalesce(string({column}), '')" for column in self.table.partition_by
        )
        partition_name_expr = f"concat_ws('{_SEPARATOR}', {partition_values})"
        is_copy_a_active = one_of(
            partition_name_expr,
            [name for name, copy in self.copies.items() if copy == "a"],
        )
        staged_df = df.withColumn("copy", when(is_copy_a_active, "b").otherwise("a"))
        metrics["written"] = f"collect_set({partition_name_expr})"
        observed_metrics = self._folders.overwrite_observing(staged_df, **metrics)
        staged_copies = {
            n: "b" if self.copies.get(n) == "a" else "a"
            for n in sorted(observed_metrics.pop("written"))
        }
        return ManifestTable(self.table, staged_copies, [], observed_metrics)

    def commit(
        self,
        draft: "ManifestTable",
        scope: PartitionScope,
        ready: Iterable[Partition] = (),
        **facts: Any,
    ) -> "ManifestTable":
        """Atomically replace ``scope`` with ``draft``, recording ``ready`` partitions and ``facts``."""
        unchanged = self.only(lambda partition: not scope(partition))
        manifest = (
            {**unchanged.copies, **draft.only(scope).copies},
            sorted({*unchanged.ready, *map(self._name, ready)}),
            {**self.facts, **facts},
        )
        self.table.note("manifest").write(manifest)
        return ManifestTable(self.table, *manifest)

    @cached_property
    def _folders(self) -> Table:
        return replace(self.table, partition_by=("copy", *self.table.partition_by))

    def _name(self, partition: Partition) -> str:
        return _SEPARATOR.join(partition[column] for column in self.table.partition_by)

    def _partition(self, name: str) -> Partition:
        return dict(zip(self.table.partition_by, name.split(_SEPARATOR), strict=True))

    def _located(self, partition: Partition) -> Partition:
        escaped_values = {
            column: _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
            or _HIVE_DEFAULT_PARTITION
            for column, value in partition.items()
        }
        return {"copy": self.copies[self._name(partition)], **escaped_values}
