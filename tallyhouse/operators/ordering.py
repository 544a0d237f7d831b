"""Per-key ordering and ranking that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lead,
    lit,
    sort_array,
    struct,
)

from tallyhouse.functions.columns import Expression, as_column, named, or_default
from tallyhouse.operators.joins import enrich


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    Spark also applies limits of up to 1,000 before the shuffle, so a hot key shuffles at most
    ``limit`` rows from each input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], by: Sequence[Expression]
) -> DataFrame:
    """Return the row with the smallest ``by`` values for each key."""
    return top_n_per_key(df, keys, [as_column(c) for c in by], 1, "_rank").drop("_rank")


def last_per_key(
    df: DataFrame, keys: Sequence[str], by: Sequence[Expression]
) -> DataFrame:
    """Return the row with the largest ``by`` values for each key. Nulls sort lowest."""
    return top_n_per_key(df, keys, [as_column(c).desc() for c in by], 1, "_rank").drop(
        "_rank"
    )


def mode_per_key(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Return the weighted mode of ``value_col`` for each key, breaking ties by lowest value."""
    total_weights = df.groupBy(*keys, value_col).agg(F.sum(weight_col).alias("_weight"))
    return first_per_key(total_weights, keys, ["-_weight", value_col]).drop("_weight")


def with_next_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    block: Expression,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``next``, a struct of ``columns`` from the key's next row, or null for its last row.

    ``block`` partitions each key's rows into contiguous ranges of ``order_by``, such as minutes.
    ``lead`` is first computed within each block. A second window then links adjacent blocks, with
    only the first and last row of each block sent to the key-wide partition.
    """
    values = struct(*columns)
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    with_block_lead = df.withColumn("_block", as_column(block)).withColumns(
        {
            "next": lead(values).over(block_window),
            "_position": F.row_number().over(block_window),
        }
    )
    interior_block = expr("if(_position > 1 AND next IS NOT NULL, _block, NULL)")
    boundary_window = Window.partitionBy(*keys, interior_block).orderBy(*order_by)
    next_row = coalesce("next", lead(values).over(boundary_window))
    return with_block_lead.withColumn("next", next_row).drop("_block", "_position")


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    block: Expression,
    output_col: str,
    limit: int | None = None,
) -> DataFrame:
    """Add a 1-based row number per key, optionally keeping only the first ``limit`` rows.

    ``block`` must be non-decreasing along ``order_by``, and both it and the keys must be non-null.
    Each block is numbered independently and offset by the row count of preceding blocks, so the
    key-wide window processes only block sizes. Also adds ``group_size``, the key's row count
    before ``limit`` is applied.
    """
    # Apply the join's implied null filters up front so both branches match and reuse their input.
    with_block = df.withColumn("_block", as_column(block)).filter(
        " AND ".join(f"{col_name} IS NOT NULL" for col_name in (*keys, "_block"))
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_sizes = with_block.groupBy(*keys, "_block").count()
    offset_cols = named(
        _offset=or_default(F.sum("count").over(preceding_window), 0),
        group_size=F.sum("count").over(Window.partitionBy(*keys)),
    )
    offsets = block_sizes.select(*keys, "_block", *offset_cols)
    if limit is not None:
        offsets = offsets.filter(col("_offset") < limit)

    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    numbered = (
        with_block.join(offsets, [*keys, "_block"])
        .withColumn(output_col, col("_offset") + F.row_number().over(block_window))
        .drop("_block", "_offset")
    )
    return numbered if limit is None else numbered.filter(col(output_col) <= limit)


def with_ranks(
    df: DataFrame, keys: Sequence[str], score_col: str, block: Expression
) -> DataFrame:
    """Add ``rank`` and ``dense_rank`` per key by descending ``score_col``, plus ``group_size``.

    Null scores rank last, and null keys form their own group. ``block`` must be non-decreasing
    with the score, although tied rows may span blocks. Tied rows are first aggregated to one row
    in their highest block. Each block is then ranked independently and offset by the row and
    distinct score counts of higher blocks. This avoids sorting all rows of a key or a tied score
    in a single task, regardless of skew.
    """
    group_key = struct(lit(0), *keys)
    with_tie_key = df.withColumn(
        "_tie", struct(group_key.alias("group"), col(score_col).alias("score"))
    )
    ties = with_tie_key.groupBy("_tie").agg(
        count("*").alias("size"), F.max(as_column(block)).alias("at")
    )
    ties = ties.withColumn("block", struct("_tie.group", "at"))

    group_window = Window.partitionBy("block.group")
    preceding_window = group_window.orderBy(desc("block.at")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        ties.groupBy("block")
        .agg(*named(rows="sum(size)", ties="count(*)"))
        .select(
            "block",
            *named(
                rows_above=or_default(F.sum("rows").over(preceding_window), 0),
                ties_above=or_default(F.sum("ties").over(preceding_window), 0),
                group_size=F.sum("rows").over(group_window),
            ),
        )
    )
    block_window = Window.partitionBy("block").orderBy(desc("_tie.score"))
    rank_cols = named(
        rank=expr("rows_above - size + 1") + F.sum("size").over(block_window),
        dense_rank=col("ties_above") + F.row_number().over(block_window),
    )
    ranked = ties.join(offsets, "block").select("_tie", *rank_cols, "group_size")
    return enrich(with_tie_key, ranked, ["_tie"], "inner").drop("_tie")


def concat_ordered(
    text: Expression, by: Sequence[Expression], separator: str = ","
) -> Column:
    """Concatenate a group's ``text`` values in ``by`` order. The group size must be bounded."""
    entry = struct(*map(as_column, by), *named(_text=text))
    return array_join(sort_array(collect_list(entry))["_text"], separator)
