"""Partition validation and storage metrics for warehouse tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, to_date
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import named
from tallyhouse.functions.days import DayRange
from tallyhouse.operators.quality import check_daily_keys
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.filesystem import materialise
from tallyhouse.sources.housekeeping import folder_sizes
from tallyhouse.sources.manifest import ManifestTable
from tallyhouse.sources.table import Table, date_filter, days_in, on_days

STORAGE_PARTITION_SCHEMA = "business_line string, layer string, dt date"


def publish_valid_partitions(
    target: Table, df: DataFrame, key: Sequence[str], days: DayRange
) -> DataFrame:
    """Publish the partitions in ``days`` that pass validation, and return each day's verdict.

    Uses write-audit-publish: ``target`` is read through its manifest, and new rows are written
    once, alongside the live partitions, and validated in place. A partition that is ``empty`` or
    has ``duplicates`` of ``key`` keeps its previous version without blocking the others. The
    ``published`` partitions become visible and are marked ready in a single final commit. Each
    verdict also reports the row count and ready status that readers of the target now see.
    """
    previous = ManifestTable.open(target)
    staged = previous.draft(df.filter(days.has_date()))
    verdicts = materialise(check_daily_keys(staged.read(df.schema), key, days))
    valid_days = days_in(verdicts.filter("verdict = 'ok'"))
    published = previous.commit(
        staged, on_days(valid_days), ready=staged.partitions(on_days(valid_days))
    )

    readable_counts = published.read(df.schema, on_days(days)).groupBy("dt").count()
    return verdicts.join(readable_counts, "dt", "left").select(
        "dt",
        *named(
            staged_rows="row_count",
            duplicate_keys="duplicate_keys",
            verdict="if(verdict = 'ok', 'published', verdict)",
            readable_rows="coalesce(count, 0)",
            ready=date_filter(published.ready_days()),
        ),
    )


def report_storage(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Publish row, file and byte counts per ``business_line=/layer=/dt=`` Parquet partition.

    Sizes come from the file listing and row counts from file footers, so no data pages are read.
    """
    schema = StructType.fromDDL(STORAGE_PARTITION_SCHEMA)
    partition_cols = schema.names
    table = Table(warehouse.spark, data_dir, partition_cols)
    row_counts = (
        table.read(schema).groupBy(*partition_cols).agg(count("*").alias("row_count"))
    )
    sizes = folder_sizes(warehouse.spark, data_dir, partition_cols).withColumn(
        "dt", to_date("dt")
    )
    return warehouse.publish_whole(
        "audit/storage_volumes", row_counts.join(sizes, partition_cols)
    )
