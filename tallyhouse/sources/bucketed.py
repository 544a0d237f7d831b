"""Tables bucketed by their join key to avoid a shuffle in joins."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import quoted
from tallyhouse.sources.table import Table

BUCKET_BYTES = 256 * 2**20
MIN_BUCKETS = 4


def get_bucket_count(size_bytes: int) -> int:
    """Return the bucket count for a table size, using a power of two so it rarely changes."""
    return max(1 << (size_bytes // BUCKET_BYTES).bit_length(), MIN_BUCKETS)


@dataclass(frozen=True, kw_only=True)
class BucketedTable(Table):
    """A table that is bucketed and sorted by ``key`` and always overwritten in full.

    Spark supports bucketing only through its catalog. The table is registered there only while its
    files are being written or listed, so no metastore is needed.
    """

    key: str
    buckets: int

    def read_in_buckets(self, schema: StructType) -> DataFrame:
        """Read the columns in ``schema``, with one partition per bucket.

        A shuffle is needed only if the data was written with a different bucket count.
        """
        live_table = replace(self, path=self.live_path())
        if live_table.note("buckets").read() != self.buckets:
            return self.read(schema).repartition(self.buckets, self.key)
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING {self.format} "
                f"OPTIONS (recursiveFileLookup 'true') CLUSTERED BY ({self.key}) "
                f"SORTED BY ({self.key}) INTO {self.buckets} BUCKETS LOCATION {quoted(live_table.path)}"
            )
            return self.spark.table(table_name)

    def _write(self, rows: DataFrame, mode: str, **options: str) -> None:
        """Write bucketed files. Pre-bucketed input produces one file per bucket and partition."""
        writer = rows.write.bucketBy(self.buckets, self.key).sortBy(self.key)
        writer = writer.options(path=self.path, **options, **self.options)
        with self._catalog_entry() as table_name:
            writer.saveAsTable(table_name, self.format, mode, list(self.partition_by))
        self.note("buckets").write(self.buckets)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a unique external table name and drop the table on exit, keeping its files."""
        table_name = f"tallyhouse_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
