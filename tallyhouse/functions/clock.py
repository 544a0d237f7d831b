"""Time arithmetic on epoch seconds and timezone-naive UTC timestamps.

Sources record time either as epoch seconds, where 0 means "has not happened", or as UTC
timestamps without a time zone. Reports are dated in the business's local time, a fixed offset
from UTC.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    date_from_unix_date,
    expr,
    extract,
    floor,
    format_string,
    inline,
    lit,
    lpad,
    month,
    pmod,
    regexp_substr,
    struct,
    substring,
    trunc,
    unix_date,
    weekofyear,
    when,
    year,
)

from tallyhouse.functions.columns import Expression, as_column, decode

LOCAL_OFFSET_HOURS = 1

MINUTE = 60
TEN_MINUTES = 10 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MAX_DAYS_IN_MONTH = 31

GRAINS = ("day", "week", "month")
WEEK_AND_MONTH = GRAINS[1:]

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def local_time(
    timestamp: Expression, offset_hours: int | Column = LOCAL_OFFSET_HOURS
) -> Column:
    """Convert a UTC timestamp to local time, ``offset_hours`` ahead of UTC."""
    return as_column(timestamp) + expr("INTERVAL 1 HOUR") * offset_hours


def local_day(timestamp: Expression) -> Column:
    """Return the local date of a UTC timestamp."""
    return local_time(timestamp).cast("date")


def business_day(timestamp: Expression, cutoff_hour: int) -> Column:
    """Return the business date, where days end at local ``cutoff_hour`` instead of midnight."""
    return local_time(timestamp, LOCAL_OFFSET_HOURS + 24 - cutoff_hour).cast("date")


def hour_partition(timestamp: Expression) -> list[Column]:
    """Return the partition columns ``dt`` (date) and ``hr`` (two-digit hour, such as ``'03'``)."""
    timestamp = as_column(timestamp)
    hour = lpad(F.hour(timestamp).cast("string"), 2, "0")
    return [timestamp.cast("date").alias("dt"), hour.alias("hr")]


def epoch_day(epoch: Expression) -> Column:
    """Convert epoch seconds to a local date."""
    days = floor((as_column(epoch) + LOCAL_OFFSET_HOURS * HOUR) / DAY)
    return date_from_unix_date(days.try_cast("int"))


def epoch_hour(epoch: Expression) -> Column:
    """Extract the local hour, 0 to 23, from epoch seconds."""
    return floor(pmod(as_column(epoch) + LOCAL_OFFSET_HOURS * HOUR, DAY) / HOUR).cast(
        "int"
    )


def day_start_epoch(day: Expression) -> Column:
    """Return a date's local midnight in epoch seconds."""
    return unix_date(as_column(day)).cast("bigint") * DAY - LOCAL_OFFSET_HOURS * HOUR


def to_epoch(timestamp: Expression) -> Column:
    """Convert a UTC timestamp to integer epoch seconds."""
    return (as_column(timestamp) - expr(_EPOCH)).cast("bigint")


def from_epoch(epoch: Expression) -> Column:
    """Convert epoch seconds to a UTC timestamp."""
    return expr(_EPOCH) + expr("INTERVAL 1 SECOND") * as_column(epoch)


def parse_iso_timestamp(text: Expression) -> Column:
    """Parse a string such as ``2024-12-19T06:13:15Z`` as a UTC timestamp; null if malformed."""
    return substring(as_column(text), 1, 19).try_cast("timestamp_ntz")


def parse_client_epoch(text: Expression) -> Column:
    """Parse a client timestamp in seconds or milliseconds to epoch seconds; null if malformed."""
    return regexp_substr(as_column(text), lit("^[0-9]{10}")).cast("bigint")


def bucket_start(epoch: Expression, width_secs: int) -> Column:
    """Round ``epoch`` down to the start of its time bucket."""
    epoch = as_column(epoch)
    return epoch - pmod(epoch, width_secs)


def milestone_secs(start: Expression, end: Expression) -> Column:
    """Return the signed seconds between two epoch milestones; 0 unless both have happened."""
    start, end = as_column(start), as_column(end)
    return when((start > 0) & (end > 0), end - start).otherwise(0)


def seconds_between(start: Expression, end: Expression) -> Column:
    """Return the signed difference between two timestamps in fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def period_start(day: Expression, grain: str) -> Column:
    """Truncate ``day`` to the start of its day, week (Monday) or month."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    return as_column(day) if grain == "day" else trunc(as_column(day), grain)


def period_number(day: Expression, grain: str) -> Column:
    """Return a sequential period index for ``day``; differences are valid across years."""
    start = period_start(day, grain)
    if grain == "month":
        return year(start) * 12 + month(start)
    days = unix_date(start)
    return floor(days / 7).cast("int") if grain == "week" else days


def value_for_grain(grains: Sequence[str], value_fn: Callable[[str], Column]) -> Column:
    """Select the ``value_fn`` expression that matches each row's ``grain`` column."""
    return decode("grain", {grain: value_fn(grain) for grain in grains})


def explode_periods(day: Expression, grains: Sequence[str] = GRAINS) -> Column:
    """Explode ``day`` into one ``(grain, period_start)`` row for each of ``grains``."""
    periods = [
        struct(
            lit(grain).alias("grain"), period_start(day, grain).alias("period_start")
        )
        for grain in grains
    ]
    return inline(array(*periods))


def iso_week_key(day: Expression) -> Column:
    """Format the ISO week-numbering year and two-digit week, so 2024-12-30 gives ``'202501'``."""
    day = as_column(day)
    return format_string("%d%02d", extract(lit("YEAROFWEEK"), day), weekofyear(day))
