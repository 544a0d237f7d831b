"""Split a corpus into shards stratified by source, in pure Spark SQL.

Rows are ranked within each source by a seeded hash. Sorting all rows by rank divided by source size
interleaves the sources evenly, so any contiguous slice has the same source distribution as the
corpus. The sorted sequence is then split into shards with equal row counts.

No source is sorted in a single task, regardless of size. Both sort keys are uniform in [0, 1), so
they are bucketed into ranges that are ranked independently, and only range counts are combined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    floor,
    lit,
    struct,
    to_json,
    xxhash64,
)

from tallyhouse.llm.tables import uniform
from tallyhouse.operators.ordering import with_row_number

_ROWS_PER_RANGE = 100_000


def interleave_shards(
    df: DataFrame,
    num_shards: int,
    source: str = "source",
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add or overwrite the columns ``shard`` and ``slot``, a contiguous index within the shard.

    Shard sizes differ by at most one row. No rows are dropped: a null source is its own stratum,
    and rows with duplicate or null ``keys`` get adjacent ranks in their source, ordered by content.
    The result depends only on the rows and ``seed``, not on partitioning. Texts are not inspected.
    """
    if num_shards < 1:
        raise ValueError("need at least one shard")
    row_count = df.count()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = max(row_count // _ROWS_PER_RANGE, 16 * num_partitions)
    packed = df.select(
        struct("*").alias("row"),
        to_json(struct(source)).alias("stratum"),
        uniform(*keys, seed=seed).alias("lot"),
    )
    sort_columns = ["lot", *(col("row")[key] for key in keys), xxhash64(to_json("row"))]
    ranked = with_row_number(
        packed, ["stratum"], sort_columns, floor(col("lot") * num_ranges), "rank"
    )
    # A random offset per source keeps rows from many small sources from clustering at 0.5.
    fraction = (col("rank") - 1 + uniform("stratum", seed=seed)) / col("group_size")
    with_fraction = ranked.select("row", "stratum", fraction.alias("fraction"))
    interleaved = with_row_number(
        with_fraction,
        [],
        ["fraction", "stratum"],
        floor(col("fraction") * num_ranges),
        "place",
    )
    row = col("row")
    for name, value in _shard_and_slot(
        col("place") - 1, max(row_count, 1), num_shards
    ).items():
        row = row.withField(name, value)
    return interleaved.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one ``shard=N`` partition per shard under the new directory ``path``.

    A large shard is written by multiple tasks. Reading its files in name order preserves slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _shard_and_slot(
    row_index: Column, row_count: int, num_shards: int
) -> dict[str, Column]:
    def int_divide(dividend: Column, divisor: int) -> Column:
        return call_function("div", dividend, lit(divisor))

    shard = int_divide(row_index * num_shards, row_count)
    shard_start = int_divide(shard * row_count + num_shards - 1, num_shards)
    return {"shard": shard.cast("int"), "slot": row_index - shard_start}
