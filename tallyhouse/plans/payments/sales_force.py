"""The sales staff hierarchy, and rollups of agent payments by manager."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from tallyhouse.functions.columns import distinct_count, named
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.operators.activity import window_totals
from tallyhouse.operators.hierarchy import (
    explode_chain_ids,
    level_columns,
    with_ancestor_chain,
)
from tallyhouse.operators.joins import enrich
from tallyhouse.plans import layers, rollups
from tallyhouse.plans.settings import RUN_DAY
from tallyhouse.plans.warehouse import Warehouse

JOB_LEVELS = 6


def build_staff_chains(staff_snapshots: DataFrame) -> DataFrame:
    """Build each salesperson's management ``chain`` per day, excluding non-sales staff (level 0)."""
    sales_staff = staff_snapshots.filter("job_level > 0").select(
        "dt", "staff_id", "leader_id", "job_level"
    )
    return with_ancestor_chain(
        sales_staff, "staff_id", "leader_id", "job_level", JOB_LEVELS
    )


def effective_snapshot_day(staff_snapshots: DataFrame, date_column: str) -> Column:
    """Return the snapshot date to use: the later of ``date_column`` and the earliest snapshot."""
    first_snapshot_day = staff_snapshots.agg(F.min("dt")).first()[0]
    return greatest(date_column, lit(first_snapshot_day).cast("date"))


def staff_hierarchy_flatten(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Flatten the hierarchy to one leader column per job level so reports can group by any level."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    chains = build_staff_chains(
        warehouse.source("staff_snapshots", days).filter(days.has_date())
    )
    flattened = chains.select("dt", "staff_id", "job_level", *level_columns(JOB_LEVELS))
    return warehouse.publish("clean/staff_hierarchy", flattened, days)


def agent_business(transactions: DataFrame) -> DataFrame:
    """Aggregate successful cash and POS payments by originator, day and record type."""
    return (
        transactions.filter(
            "is_success AND record_type IN ('cash_in', 'cash_out', 'pos')"
        )
        .groupBy(*named(user_id="originator_id"), "dt", "record_type")
        .agg(*named(payments="count(*)", amount="sum(amount)"))
    )


def staff_rollup(
    agent_totals: DataFrame, users: DataFrame, staff_snapshots: DataFrame, run_day: date
) -> DataFrame:
    """Roll up :func:`agent_business` to each agent's manager and their leaders as of each day."""
    with_manager = agent_totals.join(
        users.filter("bd_id IS NOT NULL").select("user_id", "bd_id"), "user_id"
    )
    with_snapshot_day = with_manager.withColumn(
        "tree_dt", effective_snapshot_day(staff_snapshots, "dt")
    )
    chains = build_staff_chains(staff_snapshots).select(
        *named(tree_dt="dt", bd_id="staff_id"), "chain"
    )
    with_hierarchy = enrich(with_snapshot_day, chains, ["tree_dt", "bd_id"], "inner")

    month_to_date = DayRange.to_date(run_day, "month")
    measures = {
        **window_totals(
            {"day": DayRange.ending(run_day), "month": month_to_date},
            "amount",
            "payments",
        ),
        "agents_month": distinct_count("user_id", month_to_date.has_date()),
        **window_totals({"all": DayRange(last=run_day)}, "amount", "payments"),
    }
    exploded = with_hierarchy.withColumn("staff_id", explode_chain_ids())
    return exploded.groupBy("staff_id", "record_type").agg(*named(**measures))


def _load_daily_business_through(warehouse: Warehouse, run_day: date) -> DataFrame:
    def compute_agent_totals(days: DayRange) -> DataFrame:
        return agent_business(layers.transactions(warehouse, days))

    if not warehouse.is_kept:
        return compute_agent_totals(DayRange(last=run_day))
    arrivals = layers.PAYMENTS.arrivals(warehouse)
    daily_summary = rollups.refresh_daily_summary(
        warehouse, "summary/agent_business", compute_agent_totals, arrivals
    )
    return daily_summary.read(DayRange(last=run_day))


def staff_hierarchy_rollup(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Report daily, month-to-date and lifetime agent payment totals for every manager.

    When an agent changes manager, their history is reattributed to the new one. A persistent
    warehouse therefore stores daily totals per agent, and a nightly run reads payments only for
    the days that have changed.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    rollup = staff_rollup(
        _load_daily_business_through(warehouse, run_day),
        layers.users(warehouse),
        warehouse.source("staff_snapshots", DayRange(last=run_day)),
        run_day,
    )
    return warehouse.publish_as_of("report/staff_rollup", rollup, run_day)
