"""Incremental ingestion of raw file feeds, with receipts tracking each consumer's processed files.

New rows are detected by file arrival rather than event time. Each consumer keeps a table of the
files it has ingested, so late-arriving data is never missed. File listings and receipts are
compared with DataFrame joins, so they scale to any number of files.
"""

import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    from_json,
    inline,
    input_file_name,
    lit,
    timestamp_millis,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import Expression, as_column, named, one_of
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.table import Table, empty_frame

FILE_ID_COLUMN = "source_file"
"""Lineage column that identifies a row's source file by a hash of its path."""

# Batches of up to this many files are handled by explicit path; larger batches use joins.
MOST_FILES_BY_NAME = 10_000

_LISTING_COLUMNS = [FILE_ID_COLUMN, "path", "stamp"]
_RECEIPT_SCHEMA = f"""
    {FILE_ID_COLUMN} bigint, path string, stamp struct<bytes: bigint, millis: bigint>, load int,
    fed array<string>
"""


class HistoryExpiredError(RuntimeError):
    """Raised when rebuilding stored rows would require expired raw files."""


def _input_file_id() -> Column:
    return xxhash64(input_file_name()).alias(FILE_ID_COLUMN)


@dataclass(frozen=True)
class Feed:
    """A source file or directory. Files may expire or be replaced, but must not be renamed."""

    spark: SparkSession
    path: str
    schema: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def listing(self) -> DataFrame:
        """List the files with their size and modification time (``stamp``) without opening them."""
        stamp_template = "struct(_metadata.file_size AS bytes, {} AS millis)"
        mtime_expr = "unix_millis(_metadata.file_modification_time)"
        files = self.spark.read.load(self.path, "binaryFile", ignoreMissingFiles="true")
        listing_df = files.select(
            _input_file_id(), "path", *named(stamp=stamp_template.format(mtime_expr))
        )
        return listing_df.coalesce(self.spark.sparkContext.defaultParallelism)

    def rows(self, files: Collection[str] | None = None) -> DataFrame:
        """Read ``files``, or the entire feed by default."""
        reader = self.spark.read.schema(self.schema).options(**self.options)
        if files is None:
            return reader.load(self.path, self.format)
        if not FileSystem(self.spark, self.path).is_file(self.path):
            reader = reader.option("basePath", self.path)
        return reader.load(sorted(files), self.format)


class FileBatch:
    """A batch of ``files`` to ingest from a feed.

    The ``fed`` column lists the partitions that earlier versions of each file contributed to.
    ``revokes`` is the union of those partitions, in which the batch invalidates the earlier rows.
    """

    def __init__(self, feed: Feed, files: DataFrame) -> None:
        self.feed = feed
        self.files = files
        self._paths = None
        json_rows = (
            files.selectExpr("to_json(struct(*))")
            .limit(MOST_FILES_BY_NAME + 1)
            .collect()
        )
        if len(json_rows) > MOST_FILES_BY_NAME:
            self._count, self._oldest = files.agg(
                count("*"), F.min("stamp.millis")
            ).first()
            partitions_df = files.select(explode("fed")).distinct()
            self.revokes = {partition for (partition,) in partitions_df.collect()}
            return
        entries = [json.loads(text) for (text,) in json_rows]
        self._count = len(entries)
        self._paths = {file[FILE_ID_COLUMN]: file["path"] for file in entries}
        self.revokes = {
            partition for file in entries for partition in file.get("fed", ())
        }
        entries_col = from_json(
            lit(json.dumps(entries)), f"array<{files.schema.simpleString()}>"
        )
        self.files = feed.spark.range(0, 1, 1, 1).select(inline(entries_col))

    def __len__(self) -> int:
        return self._count

    def rows(
        self, prepare: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the batch, apply ``prepare`` (which must be row-wise) and add ``FILE_ID_COLUMN``."""
        if self._paths is not None:
            return prepare(self.feed.rows(self._paths.values())).select(
                "*", _input_file_id()
            )
        min_mtime = timestamp_millis(lit(self._oldest))
        recent_df = self.feed.rows().filter(
            col("_metadata.file_modification_time") >= min_mtime
        )
        return (
            prepare(recent_df)
            .select("*", _input_file_id())
            .join(self.files, FILE_ID_COLUMN, "semi")
        )

    def revoked(self, existing_df: DataFrame) -> DataFrame:
        """Return the rows of ``existing_df`` that came from earlier versions of these files."""
        if self._paths is None:
            return existing_df.join(self.files, FILE_ID_COLUMN, "semi")
        return existing_df.filter(
            one_of(FILE_ID_COLUMN, self._paths if self.revokes else ())
        )

    def unrevoked(self, existing_df: DataFrame) -> DataFrame:
        """Return the rows of ``existing_df`` that came from files outside this batch."""
        if self._paths is None:
            return existing_df.join(self.files, FILE_ID_COLUMN, "anti")
        return existing_df.filter(
            ~one_of(FILE_ID_COLUMN, self._paths if self.revokes else ())
        )


@dataclass(frozen=True)
class Receipts:
    """Log of the files ingested by the consumer that owns ``table``, as of load number ``load``.

    Each receipt records the latest load that ingested the file and, in ``fed``, the partitions it
    contributed to (days or any other partition value). Writes alternate between two Parquet
    directories, so a load's receipts take effect only once the consumer commits the load number.
    """

    table: Table
    load: int

    def read(self) -> DataFrame:
        """Return one receipt per file, including expired files."""
        schema = StructType.fromDDL(_RECEIPT_SCHEMA)
        if not self.load:
            return empty_frame(self.table.spark, schema)
        return self.table.spark.read.schema(schema).parquet(self._folder)

    def unread(
        self, feed: Feed, listing_df: DataFrame, reprocess_when: Expression = "false"
    ) -> FileBatch:
        """Return listed files that are new, modified or whose receipt matches ``reprocess_when``."""
        receipts_df = self.read()
        pending_df = listing_df.join(
            receipts_df.filter(~as_column(reprocess_when)),
            [FILE_ID_COLUMN, "stamp"],
            "anti",
        )
        return FileBatch(
            feed,
            pending_df.join(
                receipts_df.select(FILE_ID_COLUMN, "fed"), FILE_ID_COLUMN, "left"
            ),
        )

    def expired(self, listing_df: DataFrame) -> DataFrame:
        """Return the receipts for files that are no longer in ``listing_df``."""
        return self.read().join(listing_df, FILE_ID_COLUMN, "anti")

    def with_expired(self, listing_df: DataFrame) -> DataFrame:
        """Return ``listing_df`` plus the ingested files that have since expired."""
        return listing_df.unionByName(
            self.expired(listing_df).select(*_LISTING_COLUMNS)
        )

    def since(self, feed: Feed, load: int) -> FileBatch:
        """Return the files ingested after load number ``load``."""
        return FileBatch(feed, self.read().filter(col("load") > load))

    def add(self, batch: FileBatch, fed: DataFrame) -> "Receipts":
        """Write the receipts for the next load. ``fed`` holds (file ID, partition) pairs."""
        next_receipts = replace(self, load=self.load + 1)
        partitions_df = (
            fed.toDF(FILE_ID_COLUMN, "place")
            .groupBy(FILE_ID_COLUMN)
            .agg(*named(now="collect_set(string(place))"))
        )
        all_partitions_expr = (
            "array_union(coalesce(fed, array()), coalesce(now, array()))"
        )
        new_receipts_df = batch.files.join(
            partitions_df, FILE_ID_COLUMN, "left"
        ).select(
            *_LISTING_COLUMNS,
            *named(load=lit(next_receipts.load), fed=all_partitions_expr),
        )
        receipts_df = (
            self.read()
            .join(batch.files, FILE_ID_COLUMN, "anti")
            .unionByName(new_receipts_df)
        )
        receipts_df.hint("rebalance").write.parquet(next_receipts._folder, "overwrite")
        return next_receipts

    @property
    def _folder(self) -> str:
        return f"{self.table.path}/_receipts/copy-{self.load % 2}"
