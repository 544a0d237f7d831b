"""Driver leaderboards used to award weekly and monthly prizes."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.clock import WEEK_AND_MONTH, explode_periods
from tallyhouse.functions.columns import money_total, named, ratio
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.operators.cubes import ALL_IDS, build_additive_cube
from tallyhouse.operators.ordering import with_ranks
from tallyhouse.plans import layers, rollups
from tallyhouse.plans.warehouse import Warehouse

LEADERBOARD_KEYS = ["grain", "period_start", "city_id"]


def _trip_measures() -> dict:
    return {"trips": "sum(trips)", "gmv": money_total("gmv")}


def build_leaderboards(trips: DataFrame) -> DataFrame:
    """Rank drivers by ``trips`` in each period, both per city and across all cities.

    ``place`` is the rank (with gaps after ties) and the prize ``tier`` is the dense rank.
    """
    period_trips = trips.select("*", explode_periods("dt", WEEK_AND_MONTH))
    group_keys = ["grain", "period_start", "driver_id"]
    totals = build_additive_cube(
        period_trips, group_keys, {"city_id": ALL_IDS}, _trip_measures()
    )
    return with_ranks(totals, LEADERBOARD_KEYS, "trips", "trips div 16").select(
        *LEADERBOARD_KEYS,
        "driver_id",
        "trips",
        "gmv",
        *named(
            place="rank",
            tier="dense_rank",
            drivers="group_size",
            share_ahead=ratio("rank - 1", "group_size - 1"),
        ),
    )


def driver_league_table(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Rank drivers by finished trips in the weeks and months of ``days``. Ties share a rank."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    daily_keys = ["driver_id", "city_id", "dt"]

    def load_trips(order_days: DayRange) -> DataFrame:
        finished_orders = layers.ride_orders(warehouse, order_days).filter(
            "is_finished AND is_accepted"
        )
        return finished_orders.select(*daily_keys, *named(trips="1L", gmv="price"))

    trips = rollups.read_full_periods(
        warehouse,
        "summary/league_standings",
        days,
        load_trips,
        lambda df: df.filter(rollups.is_recent())
        .groupBy(*daily_keys)
        .agg(*named(**_trip_measures())),
        layers.ORDERS.arrivals(warehouse),
    )
    leaderboards = build_leaderboards(trips)
    return warehouse.publish_periods(
        "report/driver_league", leaderboards, days, WEEK_AND_MONTH
    )
