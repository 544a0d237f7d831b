"""Resumable backfill of the warehouse layers from the order change log to the city report."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import money_total, named
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.plans import layers
from tallyhouse.plans.quality.checks import require_load_allowed
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.table import Table, date_filter, days_in, on_days


def driver_city_totals(orders: DataFrame) -> DataFrame:
    """Aggregate order counts, finished order counts and GMV by day, driver and city."""
    return orders.groupBy("dt", "driver_id", "city_id").agg(
        *named(
            orders="count(*)",
            finished="count_if(is_finished)",
            gmv=money_total("price", "is_finished"),
        )
    )


def build_city_report(driver_totals: DataFrame, cities: DataFrame) -> DataFrame:
    """Roll up driver totals by day and city. Driver ID 0 represents unassigned orders."""
    measures = {
        "orders": "sum(orders)",
        "finished": "sum(finished)",
        "gmv": money_total("gmv"),
        "finishing_drivers": "count_if(driver_id <> 0 AND finished > 0)",
        "top_driver_trips": "max(if(driver_id <> 0, finished, 0))",
    }
    per_city = driver_totals.groupBy("dt", "city_id").agg(*named(**measures))
    return layers.with_country(per_city, cities).select(
        "dt", "city_id", "country_code", *measures
    )


@dataclass(frozen=True)
class Layer:
    """A date-partitioned table, the transformation that builds it, and its upstream layer."""

    table: Table
    derive: Callable[[DayRange], DataFrame]
    input: "Layer | None" = None

    @cached_property
    def schema(self) -> StructType:
        """The layer's output schema."""
        return self.derive(ALL_DAYS).schema

    def read(self, days: DayRange) -> DataFrame:
        """Read the stored partitions for ``days``."""
        return self.table.read_days(self.schema, days)

    def due(self, days: Collection[date], force: bool) -> set[date]:
        """Return the days whose upstream is ready and whose ready marker is missing or stale."""
        ready_at = {} if force else self.table.ready_since()
        upstream_ready_at = (
            self.input.table.ready_since() if self.input else dict.fromkeys(days, 0)
        )
        return {
            day
            for day in days
            if day in upstream_ready_at
            and ready_at.get(day, -1) < upstream_ready_at[day]
        }

    def catch_up(self, days: Collection[date], force: bool = False) -> None:
        """Build the pending partitions and mark them ready."""
        if pending_days := self.due(days, force):
            df = self.derive(DayRange(min(pending_days), max(pending_days)))
            self.table.overwrite(
                df.filter(date_filter(pending_days)), on_days(pending_days)
            )
            self.table.mark_days_ready(pending_days)


def ride_layers(warehouse: Warehouse) -> list[Layer]:
    """Return the order, driver-city totals and city report layers in dependency order."""
    cities = warehouse.source("cities")
    orders = Layer(
        warehouse.table("clean/ride_orders"), partial(layers.ride_orders, warehouse)
    )
    totals = Layer(
        warehouse.table("summary/driver_city_totals"),
        lambda days: driver_city_totals(orders.read(days)),
        input=orders,
    )
    report = Layer(
        warehouse.table("report/city_rides"),
        lambda days: build_city_report(totals.read(days), cities),
        input=totals,
    )
    return [orders, totals, report]


def resolve_order_days(warehouse: Warehouse, days: DayRange) -> set[date]:
    """Return every day of a bounded range, or only the days with orders if it is open-ended."""
    if days.is_closed:
        return set(days)
    return days_in(layers.ORDERS.days(warehouse).filter(days.has_date()))


def backfill(
    pipeline: Sequence[Layer], days: Collection[date], force: bool = False
) -> None:
    """Build the pending partitions in ``days`` for each layer in order."""
    for layer in pipeline:
        layer.catch_up(days, force)


def warehouse_backfill(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
    force: bool = False,
) -> DataFrame:
    """Backfill the order, driver and city layers for a date range, resuming from ready markers.

    The markers alone determine the remaining work. ``force`` also rebuilds days already marked
    ready and overrides a failed volume check. An open-ended range covers the days with orders.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    if not force:
        require_load_allowed(warehouse, "ride_order_log", days)
    pipeline = ride_layers(warehouse)
    backfill(pipeline, resolve_order_days(warehouse, days), force)
    return pipeline[-1].read(days)
