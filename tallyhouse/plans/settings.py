"""Default run dates and reporting windows for jobs."""

from datetime import date, datetime, time
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.days import DayRange

RUN_DAY = date(2025, 1, 15)
"""Logical run date for as-of reports. No job reads the wall clock."""

RUN_HOUR = datetime.combine(RUN_DAY, time(22))
"""Final hour of the local run day, expressed in UTC."""

REPORTING_DAYS = DayRange(date(2024, 11, 25), RUN_DAY)
"""Date range that gap-free reports and completeness checks must cover."""

UP_TO_RUN_DAY = DayRange(last=RUN_DAY)
"""Date range that caps reports which would otherwise extend into the future."""

ACTIVITY_WINDOWS = (1, 7, 30)
"""Window lengths, in days, for daily, weekly and monthly active user counts."""


def get_catchup_run_day(*date_dfs: DataFrame) -> date:
    """Return the latest date in the single-column ``date_dfs``, or ``RUN_DAY`` if there is none."""
    all_dates = reduce(DataFrame.union, date_dfs)
    return all_dates.agg(F.max(all_dates[0])).first()[0] or RUN_DAY
