"""Drivers' most frequently called contacts, used to trace drivers who become unreachable."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc

from tallyhouse.functions.clock import epoch_day
from tallyhouse.functions.columns import named
from tallyhouse.functions.days import DayRange
from tallyhouse.operators.nested import flatten_events, parse_json
from tallyhouse.operators.ordering import top_n_per_key
from tallyhouse.plans import layers
from tallyhouse.plans.settings import RUN_DAY
from tallyhouse.plans.views import IndexedLog
from tallyhouse.plans.warehouse import Warehouse

CALL_FIELDS = "name string, phone string, call_time bigint, call_duration bigint"
CONTACT_KEYS = ["user_id", "contact_name", "phone"]


def answered_calls(uploads: DataFrame) -> DataFrame:
    """Parse answered calls from double-encoded event JSON, deriving ``dt`` from the call time."""
    events = flatten_events(uploads, ["call_record"]).filter("user_id <> ''")
    records = parse_json(events, "event_value", "call_record string")
    calls = parse_json(records, "call_record", CALL_FIELDS).withColumnRenamed(
        "name", "contact_name"
    )
    answered = calls.dropna(subset=CONTACT_KEYS).filter(col("call_duration") > 0)
    return answered.select(
        *CONTACT_KEYS, "call_time", epoch_day("call_time").alias("dt")
    )


CALLS = IndexedLog("clean/calls", "app_uploads", answered_calls, layers.BY_DAY)


def daily_calls(calls: DataFrame) -> DataFrame:
    """Return the call count and latest call time per user, contact and day."""
    grouped = calls.groupBy(*CONTACT_KEYS, "dt")
    return grouped.agg(*named(calls="count(*)", last_call_time="max(call_time)"))


def top_contacts(daily: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each user's ``top_n`` contacts by call count, breaking ties by most recent call."""
    totals = daily.groupBy(*CONTACT_KEYS).agg(
        *named(calls="sum(calls)", last_call_time="max(last_call_time)")
    )
    order_by = [
        desc("calls"),
        desc("last_call_time"),
        asc("phone"),
        asc("contact_name"),
    ]
    return top_n_per_key(totals, ["user_id"], order_by, top_n, "contact_rank").select(
        "user_id", "contact_rank", "contact_name", "phone", "calls", "last_call_time"
    )


def driver_top_contacts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_day: date = RUN_DAY,
    lookback_days: int = 15,
) -> DataFrame:
    """Rank each driver's ten most frequently called contacts over the lookback window."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    days = DayRange.ending(run_day, lookback_days)
    calls = daily_calls(CALLS.read_days(warehouse, days))
    published = warehouse.publish("summary/daily_calls", calls, days)
    return warehouse.publish_as_of(
        "report/top_contacts", top_contacts(published), run_day
    )
