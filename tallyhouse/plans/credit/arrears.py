"""Overdue instalments, aged as of the morning after the run day so backfills are reproducible."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, explode, expr, lit, when

from tallyhouse.functions.clock import explode_periods, local_day
from tallyhouse.functions.columns import named, ratio
from tallyhouse.functions.days import DayRange
from tallyhouse.plans.credit.applications import IS_DISBURSED
from tallyhouse.plans.settings import RUN_DAY
from tallyhouse.plans.warehouse import Warehouse

IS_CLEARED = "repayment_status = 3"
OVERDUE_THRESHOLDS = (0, 3, 5, 7, 15, 30)


def compute_instalment_ageing(instalments: DataFrame, run_day: date) -> DataFrame:
    """Return instalments due by ``run_day`` with ageing status, days late and outstanding amount.

    An instalment marked as cleared with no actual repayment time is treated as unpaid.
    """
    due_instalments = instalments.filter(
        DayRange(last=run_day).has_timestamp("repayment_time")
    ).withColumns(
        {
            "due_dt": local_day("repayment_time"),
            "days_due": datediff(
                lit(run_day + timedelta(1)), local_day("repayment_time")
            ),
            "cleared_dt": when(expr(IS_CLEARED), local_day("real_repayment_time")),
        }
    )
    unpaid_amount = "greatest(month_total_amount - coalesce(real_total_amount, 0), 0)"
    ageing_cols = named(
        ageing="""
            CASE WHEN cleared_dt <= due_dt THEN 'CLEARED'
                 WHEN cleared_dt > due_dt THEN 'OVERDUE_CLEARED' ELSE 'OVERDUE' END
        """,
        days_late="if(cleared_dt IS NULL, days_due, greatest(datediff(cleared_dt, due_dt), 0))",
        outstanding=f"if(cleared_dt IS NULL, {unpaid_amount}, 0)",
    )
    return due_instalments.select("*", *ageing_cols)


def instalment_ageing(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Classify each due instalment as cleared, cleared late or overdue, and publish the result."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    aged_instalments = compute_instalment_ageing(
        warehouse.source("loan_instalments"), run_day
    )
    ageing_cols = ["due_dt", "days_due", "ageing", "days_late", "outstanding"]
    ageing = aged_instalments.select("id", "order_id", "current_period", *ageing_cols)
    return warehouse.publish_as_of("clean/instalment_ageing", ageing, run_day)


def overdue_vintages(
    applications: DataFrame,
    aged_instalments: DataFrame,
    thresholds: Sequence[int] = OVERDUE_THRESHOLDS,
) -> DataFrame:
    """Compute overdue loan counts and rates per disbursement period and days-past-due threshold.

    Denominators include only loans old enough to exceed the threshold. ``overdue_rate`` does not
    count cleared instalments as overdue. ``first_overdue_rate`` (first-payment default, an early
    fraud indicator) also counts a first instalment that was cleared late.
    """
    max_day_measures = {
        "due_loans": "max(days_due)",
        "overdue_loans": f"max(days_due) FILTER (WHERE NOT {IS_CLEARED})",
        "first_due_loans": "max(days_due) FILTER (WHERE current_period = 1)",
        "first_overdue_loans": "max(days_late) FILTER (WHERE current_period = 1)",
    }
    loan_ageing = aged_instalments.groupBy("order_id").agg(*named(**max_day_measures))
    loans = applications.filter(f"{IS_DISBURSED} AND loan_time IS NOT NULL")
    threshold_counts = {
        name: f"count_if({name} > threshold)" for name in max_day_measures
    }
    return (
        loans.join(loan_ageing, "order_id")
        .select(*max_day_measures, explode_periods(local_day("loan_time")))
        .withColumn("threshold", explode(lit(list(thresholds))))
        .groupBy("grain", "period_start", "threshold")
        .agg(*named(loans="count(*)", **threshold_counts))
        .withColumn("overdue_rate", ratio("overdue_loans", "due_loans"))
        .withColumn(
            "first_overdue_rate", ratio("first_overdue_loans", "first_due_loans")
        )
    )


def overdue_vintage_cube(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Publish overdue rates for daily, weekly and monthly loan vintages."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    aged_instalments = compute_instalment_ageing(
        warehouse.source("loan_instalments"), run_day
    )
    vintages = overdue_vintages(warehouse.source("loan_orders"), aged_instalments)
    return warehouse.publish_as_of("report/overdue_vintages", vintages, run_day)
