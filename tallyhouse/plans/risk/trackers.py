"""Vehicle recovery reports built from GPS tracker pings."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, date_add, desc, explode, expr, lead, lit

from tallyhouse.functions.clock import HOUR, epoch_day, epoch_hour
from tallyhouse.functions.columns import matching_labels, named
from tallyhouse.functions.days import DayRange
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.ordering import last_per_key, top_n_per_key
from tallyhouse.plans.settings import RUN_DAY, UP_TO_RUN_DAY
from tallyhouse.plans.warehouse import Warehouse

# Window kind -> (lookback days, first local hour, last local hour).
HABIT_WINDOWS = {"night": (16, 2, 3), "day": (7, 8, 20)}
HABIT_MIN_PINGS = 6

LAST_STRETCH_DAYS = 7
TRAILING_WINDOW_SECS = 60_000


def get_trailing_pings(pings: DataFrame) -> DataFrame:
    """Return the pings within ``TRAILING_WINDOW_SECS`` of each driver's latest ping.

    Including the hour in the join key reduces skew by spreading high-volume trackers across tasks.
    """
    cutoffs = pings.groupBy("driver_id").agg(
        *named(since=f"max(ping_time) - {TRAILING_WINDOW_SECS}")
    )
    hours_expr = (
        f"sequence(since div {HOUR}, (since + {TRAILING_WINDOW_SECS}) div {HOUR})"
    )
    pings_with_hour = pings.withColumn("hour", expr(f"ping_time div {HOUR}"))
    window_hours = cutoffs.withColumn("hour", explode(expr(hours_expr)))
    candidates = pings_with_hour.join(window_hours, ["driver_id", "hour"])
    return candidates.filter("ping_time >= since").select(*pings.columns)


def frequent_places(pings: DataFrame, run_day: date, top_n: int = 3) -> DataFrame:
    """Rank each driver's most frequent locations (~11 m grid) in the night, day and trailing windows."""
    positions = pings.filter("lat IS NOT NULL AND lng IS NOT NULL").select(
        "driver_id",
        "ping_time",
        *(
            F.round(coord, 4).cast("decimal(10,4)").alias(coord)
            for coord in ("lat", "lng")
        ),
    )

    def in_lookback(days: int) -> Column:
        return DayRange.ending(run_day, days).has_epoch("ping_time")

    conditions = {
        kind: in_lookback(days) & epoch_hour("ping_time").between(first_hour, last_hour)
        for kind, (days, first_hour, last_hour) in HABIT_WINDOWS.items()
    }
    max_lookback = max(days for days, _, _ in HABIT_WINDOWS.values())
    labelled_pings = positions.filter(in_lookback(max_lookback)).withColumn(
        "kind", explode(matching_labels(conditions))
    )
    trailing_pings = get_trailing_pings(
        positions.filter(in_lookback(LAST_STRETCH_DAYS))
    )
    ping_counts = (
        union_by_name(labelled_pings, trailing_pings.withColumn("kind", lit("last")))
        .groupBy("driver_id", "kind", "lat", "lng")
        .agg(*named(pings="count(*)"))
        .filter(f"kind = 'last' OR pings >= {HABIT_MIN_PINGS}")
    )
    order_by = [desc("pings"), asc("lat"), asc("lng")]
    ranked = top_n_per_key(
        ping_counts, ["driver_id", "kind"], order_by, top_n, "place_rank"
    )
    return ranked.select("driver_id", "kind", "place_rank", "lat", "lng", "pings")


def driver_frequent_places(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Publish each driver's most frequent night, day and recent locations for vehicle recovery."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    source_days = DayRange.ending(
        run_day, max(LAST_STRETCH_DAYS, *(n for n, *_ in HABIT_WINDOWS.values()))
    )
    places = frequent_places(warehouse.source("driver_pings", source_days), run_day)
    return warehouse.publish_as_of("report/frequent_places", places, run_day)


def get_last_pings_before_gaps(pings: DataFrame) -> DataFrame:
    """Return each driver's last ping before a full day without pings, with ``dt`` set to that day."""
    pings_with_day = pings.withColumn("day", epoch_day("ping_time"))
    last_pings = last_per_key(
        pings_with_day, ["driver_id", "day"], ["ping_time", "lat", "lng"]
    )
    next_day = lead("day").over(Window.partitionBy("driver_id").orderBy("day"))
    return (
        last_pings.withColumns({"dt": date_add("day", 1), "next_day": next_day})
        .filter("NOT next_day <=> dt")
        .select("dt", "driver_id", *named(last_ping_time="ping_time"), "lat", "lng")
    )


def lost_tracker_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = UP_TO_RUN_DAY,
) -> DataFrame:
    """Publish the last known position of each tracker that sent no pings for a full day."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    source_days = days.widen(before=1)
    pings = warehouse.source("driver_pings", source_days).filter(
        source_days.has_epoch("ping_time")
    )
    return warehouse.publish(
        "report/lost_trackers", get_last_pings_before_gaps(pings), days
    )
