"""Date dimension for reports. Repayment schedules extend furthest ahead, so they set its range."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.clock import local_day
from tallyhouse.functions.columns import named
from tallyhouse.operators.series import build_calendar
from tallyhouse.plans.warehouse import Warehouse


def date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """List every date from the first to the last due date, with its week and month attributes."""
    instalments = Warehouse(spark, source_dir).source("loan_instalments")
    date_bounds = named(
        first=local_day("min(repayment_time)"), last=local_day("max(repayment_time)")
    )
    return build_calendar(instalments.agg(*date_bounds), "first", "last")
