"""Exact, mergeable distinct counts using bitmaps of integer ids.

An id set has one row per non-empty ``block``. Blocks are disjoint, so each is merged and counted
independently, and no task ever holds a whole set. Daily sets are built once and unioned to cover
longer periods.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_or,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    bitwise_not,
    col,
    collect_list,
    conv,
    date_sub,
    explode,
    inline,
    lead,
    length,
    lit,
    sequence,
    struct,
    substring,
    unix_date,
    when,
)

from tallyhouse.functions.clock import period_start
from tallyhouse.functions.columns import named, or_default
from tallyhouse.functions.days import DayRange
from tallyhouse.operators.series import lag_by_days, so_far

# Bytes per block: Spark's native bitmap size for dense id sets, and a smaller size for sparse ones.
DENSE, SPARSE = 4096, 64

_WORD_BYTES = 8
_MAX_PERIOD_DAYS = 31


def build_id_bitmaps(
    df: DataFrame, keys: Sequence[str], entity: str, size: int = DENSE
) -> DataFrame:
    """Build bitmaps of the non-null ``entity`` ids for each key, in blocks of ``size`` bytes."""
    position = f"pmod(bigint({entity}), {8 * size})"
    bit_positions = df.dropna(subset=entity).select(
        *keys,
        *named(block=f"({entity} - {position}) div {8 * size}", position=position),
    )
    # Shuffle bit positions, since every task's partial bitmap would take the full block size.
    grouped = (
        bit_positions.distinct().repartition(*keys, "block").groupBy(*keys, "block")
    )
    return grouped.agg(bitmap_construct_agg("position").substr(1, size).alias("bitmap"))


def union_bitmaps(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union the bitmaps for each key and block."""
    union = bitmap_or_agg("bitmap").substr(lit(1), F.max(length("bitmap")))
    grouped = bitmaps.repartition(*keys, "block").groupBy(*keys, "block")
    return grouped.agg(union.alias("bitmap"))


def window_distinct_counts(
    daily: DataFrame,
    keys: Sequence[str],
    last_days: Mapping[str, Column],
    days: DayRange,
    output_col: str,
) -> DataFrame:
    """Count distinct ids per key, day in ``days`` and non-empty ``window``.

    ``last_days`` maps each window to the last day on which it still includes ``dt``.
    """
    window_ends = [
        struct(*named(window=lit(w), last=last)) for w, last in last_days.items()
    ]
    exploded = (
        daily.repartition(*keys, "block")
        .select("*", inline(array(*window_ends)))
        .withColumn("dt", explode(days.clip("dt", "last")))
    )
    distinct_count = bitmap_count(bitmap_or_agg("bitmap")).alias(output_col)
    per_block = exploded.groupBy("dt", *keys, "window", "block").agg(distinct_count)
    return per_block.groupBy("dt", *keys, "window").agg(
        F.sum(output_col).alias(output_col)
    )


def _explode_bitmap_words(bitmaps: DataFrame) -> DataFrame:
    """Explode bitmaps into one row per non-zero 64-bit ``word``, with its value in ``bits``."""
    word_starts = sequence(lit(1), length("bitmap"), lit(_WORD_BYTES))
    hex_digits = F.hex(substring("bitmap", col("word"), _WORD_BYTES))
    return (
        bitmaps.withColumn("word", explode(word_starts))
        .withColumn("bits", conv(hex_digits, 16, -10).cast("bigint"))
        .filter("bits <> 0")
        .drop("bitmap")
    )


def _daily_new_and_retained_counts(
    daily: DataFrame,
    keys: Sequence[str],
    grains: Mapping[str, str | None],
    lags: Mapping[str, int],
) -> DataFrame:
    """Count new ids for each grain and retained ids for each lag, per key, day and word.

    Spark's bitmap union takes 4 KB per row regardless of block size, so words are merged as
    bigints instead. All counts share one window partitioning and order, so rows are sorted once.
    """
    word_keys = ["block", "word", *keys]
    bits = col("bits")
    window = Window.partitionBy(*word_keys).orderBy(unix_date("dt"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    recent_window = window.rowsBetween(1 - _MAX_PERIOD_DAYS, -1)
    history_cols = named(
        _ever=or_default(bit_or(bits).over(preceding_window), 0),
        _lately=collect_list(struct("dt", bits)).over(recent_window),
        **{
            name: or_default(lag_by_days("bits", word_keys, lag), 0)
            for name, lag in lags.items()
        },
    )

    def get_seen_bits(grain: str | None) -> Column:
        if not grain:
            return col("_ever")
        in_period = F.filter(
            "_lately", lambda day: day["dt"] >= period_start("dt", grain)
        )
        return aggregate(
            in_period,
            lit(0).cast("bigint"),
            lambda acc, day: acc.bitwiseOR(day["bits"]),
        )

    masks = {name: bitwise_not(get_seen_bits(grain)) for name, grain in grains.items()}
    masks |= {name: col(name) for name in lags}
    counts = {name: bit_count(bits.bitwiseAND(mask)) for name, mask in masks.items()}
    return (
        _explode_bitmap_words(daily)
        .select("*", *history_cols)
        .select(*keys, "dt", *named(**counts))
    )


def distinct_counts_to_date(
    daily: DataFrame,
    keys: Sequence[str],
    grains: Mapping[str, str | None],
    lags: Mapping[str, int],
    days: DayRange,
) -> DataFrame:
    """Count distinct ids per key for each of ``days``, active or not, from its first activity.

    ``grains`` maps output columns to a to-date period: day, week, month or ``None`` for all time.
    ``lags`` maps output columns to N, counting a day's ids that were seen exactly N days earlier.
    ``daily`` has one id set per key and ``dt``. Only counts are forward-filled, never bitmaps.
    """

    def period_key(date_col: str, grain: str | None) -> Column:
        return period_start(date_col, grain) if grain else lit(0)

    increments = _daily_new_and_retained_counts(daily, keys, grains, lags)
    grains = {**grains, **dict.fromkeys(lags, "day")}
    running = {
        n: F.sum(n).over(so_far([*keys, period_key("dt", g)]))
        for n, g in grains.items()
    }
    forward_filled = {
        name: when(
            period_key("_day", grain) == period_key("dt", grain), col(name)
        ).otherwise(0)
        for name, grain in grains.items()
    }
    next_active = lead("dt").over(Window.partitionBy(*keys).orderBy("dt"))
    return (
        increments.groupBy(*keys, "dt")
        .agg(*(F.sum(name).alias(name) for name in grains))
        .withColumn("quiet_through", date_sub(next_active, 1))
        .withColumns(running)
        .withColumn("_day", explode(days.clip("dt", "quiet_through")))
        .select(col("_day").alias("dt"), *keys, *named(**forward_filled))
    )
