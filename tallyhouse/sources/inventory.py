"""An inventory of the days covered by each raw file, retained after the files expire.

A job reading raw data cannot tell a day with expired files from a low-volume day, so a rerun would
overwrite its published output with incomplete results. The inventory distinguishes the two cases.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.types import StructType

from tallyhouse.functions.clock import epoch_day, local_day
from tallyhouse.functions.columns import named
from tallyhouse.functions.days import DayRange
from tallyhouse.sources.arrivals import register, registered
from tallyhouse.sources.feeds import (
    FILE_ID_COLUMN,
    FileBatch,
    Feed,
    HistoryExpiredError,
)
from tallyhouse.sources.table import Table


@dataclass(frozen=True)
class FileInventory:
    """Tracks the files of ``feed`` in ``table``, with the local dates in their ``time`` column."""

    table: Table
    feed: Feed
    time: str

    def take(self) -> None:
        """Register new or modified files, scanning only the time column of those files."""

        def extract_days(batch: FileBatch) -> DataFrame:
            return batch.rows().select(FILE_ID_COLUMN, self._day()).distinct()

        register(self.table, self.feed, self.feed.listing(), extract_days)

    def require(self, days: DayRange) -> None:
        """Raise if a registered file with rows in ``days`` has expired. Opens no feed files."""
        receipts = registered(self.table)
        if not receipts.load:
            return
        expired_df = _explode_receipt_days(receipts.expired(self.feed.listing()))
        if expired_file := expired_df.filter(days.has_date()).first():
            raise HistoryExpiredError(
                f"{expired_file.path} held rows of {expired_file.dt}; restore it or skip that day"
            )

    def by_day(self) -> DataFrame:
        """Return the file count, expired file count and latest load number for each day."""
        listing_df = self.feed.listing().select(
            FILE_ID_COLUMN, lit(True).alias("is_listed")
        )
        files_df = (
            registered(self.table).read().join(listing_df, FILE_ID_COLUMN, "left")
        )
        count_cols = named(
            files="count(*)", expired_files="count_if(is_listed IS NULL)"
        )
        return (
            _explode_receipt_days(files_df)
            .groupBy("dt")
            .agg(*count_cols, F.max("load").alias("last_load"))
        )

    def _day(self) -> Column:
        type_name = StructType.fromDDL(self.feed.schema)[self.time].dataType.typeName()
        return {"date": col, "long": epoch_day}.get(type_name, local_day)(self.time)


def _explode_receipt_days(receipts_df: DataFrame) -> DataFrame:
    return receipts_df.withColumn("dt", explode(col("fed").cast("array<date>"))).drop(
        "fed"
    )
