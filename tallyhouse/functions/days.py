"""Date ranges for job runs, and filters that support partition pruning and predicate pushdown."""

import calendar
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import explode, greatest, least, lit, sequence, when

from tallyhouse.functions.clock import LOCAL_OFFSET_HOURS
from tallyhouse.functions.columns import Expression, as_column


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; plain ``lit`` would apply the system time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def between_hours(
    hour: Column, first: datetime | None, last: datetime | None
) -> Column:
    """Build a filter for the hours from ``first`` through ``last``. ``None`` means unbounded."""
    lower_filter = hour >= timestamp_literal(first) if first else lit(True)
    return lower_filter & (hour <= timestamp_literal(last)) if last else lower_filter


def local_midnight_to_utc(
    day: date, offset_hours: int = LOCAL_OFFSET_HOURS
) -> datetime:
    """Return the UTC time at which ``day`` starts in a time zone ``offset_hours`` ahead."""
    return datetime.combine(day, time()) - timedelta(hours=offset_hours)


def datetime_to_epoch(timestamp: datetime) -> int:
    """Convert a naive UTC datetime to epoch seconds."""
    return calendar.timegm(timestamp.timetuple())


def local_date(epoch: int) -> date:
    """Convert epoch seconds to a local date."""
    return (
        datetime(1970, 1, 1) + timedelta(seconds=epoch, hours=LOCAL_OFFSET_HOURS)
    ).date()


def period_start_date(day: date, grain: str) -> date:
    """Truncate ``day`` to the start of its week (Monday) or month; a no-op for finer grains."""
    if grain == "week":
        return day - timedelta(day.weekday())
    return day.replace(day=1) if grain == "month" else day


def previous_period_starts(day: date, grain: str, count: int) -> list[date]:
    """Return start dates of the ``count`` weeks or months before that of ``day``, latest first."""
    starts = [period_start_date(day, grain)]
    for _ in range(count):
        starts.append(period_start_date(starts[-1] - timedelta(1), grain))
    return starts[1:]


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``. ``None`` means unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.is_closed and self.first > self.last:
            raise ValueError(
                f"the range starts on {self.first}, after its end {self.last}"
            )

    @classmethod
    def ending(cls, last: date, n_days: int = 1) -> "DayRange":
        """Create a range of ``n_days`` days ending on ``last``."""
        return cls(last - timedelta(n_days - 1), last)

    @classmethod
    def to_date(cls, last: date, grain: str) -> "DayRange":
        """Create the week-to-date or month-to-date range ending on ``last``."""
        return cls(period_start_date(last, grain), last)

    @classmethod
    def of_hours(cls, first: datetime | None, last: datetime | None) -> "DayRange":
        """Create the date range covering the hours from ``first`` through ``last``."""
        return cls(first and first.date(), last and last.date())

    @property
    def is_closed(self) -> bool:
        """Whether both bounds are set."""
        return self.first is not None and self.last is not None

    def __contains__(self, day: date) -> bool:
        return (self.first or day) <= day <= (self.last or day)

    def __iter__(self) -> Iterator[date]:
        self._require_closed()
        return (
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        )

    def widen(self, before: int = 0, after: int = 0) -> "DayRange":
        """Return the range extended by the given number of days at each end."""
        return DayRange(
            self.first and self.first - timedelta(before),
            self.last and self.last + timedelta(after),
        )

    def and_before(self) -> "DayRange":
        """Return the range without its lower bound."""
        return DayRange(last=self.last)

    def and_after(self) -> "DayRange":
        """Return the range without its upper bound."""
        return DayRange(first=self.first)

    def whole_periods(self) -> "DayRange":
        """Return the range extended to fully cover every week and month it overlaps."""
        first, last = self.first, self.last
        if first:
            first = min(
                period_start_date(first, "week"), period_start_date(first, "month")
            )
        if last:
            month_end = last.replace(day=calendar.monthrange(last.year, last.month)[1])
            last = max(period_start_date(last, "week") + timedelta(6), month_end)
        return DayRange(first, last)

    def period_starts(self, grain: str) -> "DayRange":
        """Return a range covering the start dates of all periods that overlap this range."""
        return DayRange(self.first and period_start_date(self.first, grain), self.last)

    def has_date(self, column: Expression = "dt") -> Column:
        """Build a range filter on a date column."""
        return self._between(column, lit)

    def has_epoch(self, column: Expression) -> Column:
        """Build a range filter on epoch seconds that can use Parquet min/max statistics."""
        return self._between(
            column, lambda day: lit(datetime_to_epoch(local_midnight_to_utc(day)))
        )

    def has_timestamp(
        self, column: Expression, offset_hours: int = LOCAL_OFFSET_HOURS
    ) -> Column:
        """Build a range filter on a UTC timestamp that can be pushed down to the source."""
        return self._between(
            column,
            lambda day: timestamp_literal(local_midnight_to_utc(day, offset_hours)),
        )

    def each_day(self) -> Column:
        """Explode the range into a ``dt`` column with one row per day."""
        self._require_closed()
        return explode(sequence(lit(self.first), lit(self.last))).alias("dt")

    def clip(self, first: Expression, last: Expression) -> Column:
        """Return an array of this range's dates from ``first`` through ``last``, both nullable."""
        start = greatest(as_column(first), lit(self.first).cast("date"))
        end = least(as_column(last), lit(self.last).cast("date"))
        return when(start <= end, sequence(start, end))

    def _between(
        self, column: Expression, day_start_fn: Callable[[date], Column]
    ) -> Column:
        predicate = lit(True)
        if self.first:
            predicate &= as_column(column) >= day_start_fn(self.first)
        if self.last:
            predicate &= as_column(column) < day_start_fn(self.last + timedelta(1))
        return predicate

    def _require_closed(self) -> None:
        if not self.is_closed:
            raise ValueError("this needs a range with a first and a last day")


ALL_DAYS = DayRange()
