"""Daily weather per city and counts of orders placed in wet weather."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.clock import TEN_MINUTES, bucket_start, to_epoch
from tallyhouse.functions.columns import named, total
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.operators.joins import flag_matches, combine_summaries
from tallyhouse.operators.ordering import mode_per_key
from tallyhouse.plans import layers
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.filesystem import materialise

# Weather conditions that indicate wet roads.
WET_WEATHER = ("Rain", "Light rain", "Thunderstorm", "Thundershower", "A shower")


def count_city_readings(messages: DataFrame, cities: DataFrame) -> DataFrame:
    """Count readings by weather condition, known city and ten-minute ``bucket``.

    The result is materialised so that downstream consumers share one scan of the server log.
    """
    bucket = bucket_start(to_epoch("logged_at"), TEN_MINUTES)
    reading_counts = (
        messages.dropna(subset="weather")
        .groupBy("dt", "weather", *named(name="lower(city)", bucket=bucket))
        .agg(*named(readings="count(*)"))
    )
    city_lookup = cities.select("city_id", *named(name="lower(city_name)"))
    return materialise(reading_counts.join(city_lookup, "name"))


def get_prevailing_weather(readings: DataFrame) -> DataFrame:
    """Return the most frequent ``weather`` per city and day."""
    return mode_per_key(readings, ["city_id", "dt"], "weather", "readings")


def count_wet_orders(
    orders: DataFrame, readings: DataFrame, *dimensions: str
) -> DataFrame:
    """Count all orders and those placed in a rainy time bucket, by city, day and ``dimensions``."""
    bucket = bucket_start("create_time", TEN_MINUTES).alias("bucket")
    order_counts = orders.groupBy("city_id", "dt", *dimensions, bucket).count()
    wet_readings = readings.filter(col("weather").isin(*WET_WEATHER))
    flagged = flag_matches(order_counts, wet_readings, ["city_id", "bucket"], "is_wet")
    return flagged.groupBy("city_id", "dt", *dimensions).agg(
        *named(orders=total("count"), wet_orders=total("count", "is_wet"))
    )


def city_weather_daily(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Build the daily city weather dimension, used to explain changes in demand."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    cities = warehouse.source("cities")
    readings = count_city_readings(
        layers.messages(warehouse, "weather_reading", days), cities
    )
    counts = count_wet_orders(layers.ride_orders(warehouse, days), readings)
    keys = ["city_id", "dt"]
    daily = combine_summaries(
        keys, get_prevailing_weather(readings), counts.join(cities, "city_id", "semi")
    )
    return warehouse.publish_checked(
        "clean/city_weather", daily, days, keys, allow_empty=False
    )
