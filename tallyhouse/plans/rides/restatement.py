"""Nightly restatement of the city report, with an audit history of all published metrics."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, inline, lead, least

from tallyhouse.functions.clock import epoch_day, local_day
from tallyhouse.functions.columns import MONEY, named, total
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.operators.changelog import LOG_ORDER
from tallyhouse.operators.ordering import last_per_key
from tallyhouse.operators.series import so_far
from tallyhouse.plans import layers
from tallyhouse.plans.quality.checks import require_load_allowed
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.filesystem import staged
from tallyhouse.sources.keyed import merge_by_key
from tallyhouse.sources.table import date_filter, on_days

# Metric name -> (SQL expression for one order's contribution, result type).
METRICS = {
    "orders": ("1", "bigint"),
    "finished": ("int(is_finished)", "bigint"),
    "gmv": ("if(is_finished, price, 0)", MONEY),
    "paid_amount": ("if(is_paid, pay_amount, 0)", MONEY),
}
CITY_DAY_KEYS = ["dt", "city_id"]


def get_latest_states_per_load(changelog: DataFrame) -> DataFrame:
    """Return the latest version of each order per ``load_dt``."""
    states = changelog.select(
        "id",
        "city_id",
        "driver_id",
        "status",
        "price",
        "pay_amount",
        "pay_mode",
        *named(
            version=f"struct({', '.join(LOG_ORDER)})",
            load_dt=local_day("landed_hour"),
            until="date(NULL)",
            dt=epoch_day("create_time"),
        ),
    )
    return last_per_key(states, ["id", "load_dt"], ["version"])


def reigns(states: DataFrame) -> DataFrame:
    """Build SCD Type 2 intervals from ``load_dt`` to ``until``, dropping stale or duplicate versions.

    An existing ``until`` can only move earlier. This keeps each day's partition self-contained,
    even when a later version moves an order to another day.
    """
    newest_first = [desc("version"), asc_nulls_last("until")]
    load_window = Window.partitionBy("id").orderBy("load_dt", *newest_first)
    max_prior_version = F.max("version").over(
        load_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        states.withColumn("best_before", max_prior_version)
        .filter("best_before IS NULL OR version > best_before")
        .withColumn("until", least("until", lead("load_dt").over(load_window)))
        .drop("best_before")
    )


def build_metric_history(states: DataFrame) -> DataFrame:
    """Compute metrics per city and day as of each load date that changed them.

    Metrics are running sums of deltas: a state is added on ``load_dt`` and retracted on ``until``.
    """
    signed_events = "array((load_dt AS night, 1 AS sign), (until AS night, -1 AS sign))"
    deltas = (
        layers.conform_non_test_orders(states)
        .select("*", inline(F.expr(signed_events)))
        .filter("night IS NOT NULL")
        .groupBy(col("night").alias("load_dt"), *CITY_DAY_KEYS)
        .agg(
            *named(
                **{name: total(f"sign * {expr}") for name, (expr, _) in METRICS.items()}
            )
        )
        .filter(" OR ".join(f"{name} <> 0" for name in METRICS))
    )
    running_window = so_far(CITY_DAY_KEYS, "load_dt")
    return deltas.withColumns(
        {
            name: F.sum(name).over(running_window).cast(data_type)
            for name, (_, data_type) in METRICS.items()
        }
    )


def ride_nightly_restatement(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Load the order changes that landed on ``days`` and restate the affected order dates.

    Load dates that were skipped or have late-arriving files are backfilled too. Only the affected
    creation-date partitions are overwritten, in both the order state table and the city report.
    Returns the report's full history: its metrics as of each load date that changed them.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    require_load_allowed(warehouse, "ride_order_log", days)
    orders = warehouse.table("clean/order_states")
    history = warehouse.table("audit/city_ride_history", ["load_dt"])
    arrivals = layers.get_daily_arrivals(
        warehouse, "ride_order_log", local_day("landed_hour")
    )(history)
    progress = history.note("progress")
    if (checkpoint := progress.read()) and orders.holds(checkpoint["days"]):
        load_days = _get_pending_load_days(
            days, arrivals.since(checkpoint["load"]), checkpoint["through"]
        )
    else:
        load_days = days.and_before()
        arrivals.require(load_days)

    changelog = warehouse.source("ride_order_log").filter(
        load_days.has_timestamp("landed_hour")
    )
    with staged(get_latest_states_per_load(changelog)) as updates:
        affected_days = merge_by_key(orders, "id", updates, reigns)
    with staged(
        build_metric_history(orders.read_days(updates.schema, affected_days))
    ) as restated:
        overwrite_days = load_days.and_after()
        unchanged = history.read_days(
            restated.schema, overwrite_days, "load_dt"
        ).filter(~date_filter(affected_days))
        revised = restated.filter(overwrite_days.has_date("load_dt"))
        history.overwrite(
            unchanged.unionByName(revised), on_days(overwrite_days, "load_dt")
        )
        current = last_per_key(restated, CITY_DAY_KEYS, ["load_dt"])
        warehouse.table("report/city_ride_figures").overwrite(
            current, on_days(affected_days)
        )
    loaded_through = load_days.last and str(load_days.last)
    progress.write(
        {"load": arrivals.load, "through": loaded_through, "days": orders.partitions()}
    )
    return history.read(restated.schema)


def _get_pending_load_days(
    days: DayRange, changed_days: set[date], loaded_through: str | None
) -> DayRange:
    """Extend ``days`` back to the earliest load date with rows not covered by a completed load."""
    if not days.first:
        return days
    start_dates = {days.first, *changed_days}
    if loaded_through:
        start_dates.add(date.fromisoformat(loaded_through) + timedelta(1))
    return DayRange(min(start_dates), days.last)
