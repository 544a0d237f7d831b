"""Reports on orders tagged by the risk engine and on unpaid rides."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_except,
    array_size,
    col,
    explode,
    expr,
    lit,
)

from tallyhouse.functions.clock import milestone_secs
from tallyhouse.functions.columns import (
    distinct_count,
    money_total,
    named,
    or_default,
    ratio,
)
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.operators.cubes import ALL, ALL_IDS, build_additive_cube
from tallyhouse.operators.joins import enrich
from tallyhouse.operators.ordering import concat_ordered, last_per_key
from tallyhouse.plans import layers
from tallyhouse.plans.views import IndexedLog
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.filesystem import materialise, staged
from tallyhouse.sources.formats import make_csv_table
from tallyhouse.sources.table import days_in

# An order is fraudulent if it has at least FRAUD_TAG_COUNT tags, or both tags in FRAUD_TAG_PAIR.
FRAUD_TAG_COUNT = 3
FRAUD_TAG_PAIR = ("T102", "T412")

VERDICTS = IndexedLog(
    "clean/risk_verdicts",
    "server_log",
    lambda log: layers.parse_messages(log, "order_risk_tags"),
    layers.BY_ORDER,
)

_IDS_PER_LIST_CHUNK = 2**20


def is_fraud(tags_col: str) -> Column:
    """Return whether an array of risk tags meets the fraud criteria; false if the array is null."""
    has_pair = array_size(array_except(lit(list(FRAUD_TAG_PAIR)), tags_col)) == 0
    return or_default((array_size(tags_col) >= FRAUD_TAG_COUNT) | has_pair, False)


def flag_fraud_orders(orders: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Derive ``is_fraud`` for each order from its latest risk engine verdict."""
    latest_verdicts = last_per_key(
        verdicts, ["order_id"], ["logged_at", "event_values"]
    )
    return orders.join(
        latest_verdicts.select("order_id", "tag_ids"), "order_id", "left"
    ).select(
        "order_id",
        "user_id",
        "driver_id",
        "city_id",
        "is_finished",
        "is_online",
        "dt",
        is_fraud("tag_ids").alias("is_fraud"),
    )


def summarise_fraud(flags: DataFrame) -> DataFrame:
    """Compute fraud order, driver and passenger counts and the fraud rate per day and city."""
    return flags.groupBy("dt", "city_id").agg(
        *named(
            fraud_orders="count_if(is_fraud)",
            fraud_drivers=distinct_count("driver_id", "is_fraud AND driver_id <> 0"),
            fraud_passengers=distinct_count("user_id", "is_fraud"),
            fraud_online_orders="count_if(is_fraud AND is_online)",
            finished="count_if(is_finished)",
            fraud_rate=ratio("count_if(is_fraud)", "count_if(is_finished)"),
        )
    )


def fraud_order_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Publish order-level fraud flags and a daily fraud summary per city."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    orders = layers.ride_orders(warehouse, days)
    flags = flag_fraud_orders(orders, VERDICTS.read(warehouse, orders))
    published = warehouse.publish("clean/order_fraud_flags", flags, days)
    return warehouse.publish("report/fraud_orders", summarise_fraud(published), days)


def build_verdict_details(verdicts: DataFrame, orders: DataFrame) -> DataFrame:
    """Enrich each verdict with the latest version of its order, or nulls if no order matches."""
    order_cols = ["user_id", "driver_id", "city_id", "price", "distance", "pay_mode"]
    order_details = orders.select(
        *order_cols,
        *named(
            order_id="id", duration_secs=milestone_secs("pickup_time", "arrive_time")
        ),
    )
    flagged_verdicts = verdicts.select(
        "dt",
        "logged_at",
        "order_id",
        *named(tag_ids="coalesce(tag_ids, array())", is_fraud=is_fraud("tag_ids")),
    )
    return enrich(flagged_verdicts, order_details, ["order_id"])


def fraud_order_detail(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Publish every risk verdict with passenger, driver, price and payment details for analysts.

    Includes test orders. Days without verdicts imply a risk engine outage and are not marked ready.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    table_name = "report/fraud_order_details"
    messages = layers.messages(warehouse, "order_risk_tags", days, distinct=True)
    with staged(messages.dropna(subset="order_id").drop("event_values")) as verdicts:
        min_id, max_id = verdicts.agg(F.min("order_id"), F.max("order_id")).first()
        orders = layers.ORDERS.read(warehouse).filter(col("id").between(min_id, max_id))
        published = warehouse.publish(
            table_name, build_verdict_details(verdicts, orders), days
        )
    warehouse.table(table_name).mark_days_ready(days_in(published))
    return published


def count_orders_by_tag(orders: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Count distinct orders per risk tag across all verdicts, including totals.

    Counts are not additive across tags, so each tagged order gets an extra ``ALL`` tag instead.
    """
    tags = array_compact("tag_ids")
    tagged = verdicts.filter(array_size(tags) > 0)
    order_tags = tagged.select(
        "order_id", explode(array_append(tags, ALL)).alias("tag")
    ).distinct()
    return build_additive_cube(
        orders.join(order_tags, "order_id"),
        ["dt", "tag"],
        {"city_id": ALL_IDS, "serv_type": ALL_IDS},
        {"orders": "count(*)", "finished": "count_if(is_finished)"},
    )


def risk_tag_cube(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Publish order counts by risk tag, city and service, to help tune rules that fire too often."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    orders = layers.ride_orders(warehouse, days)
    tag_counts = count_orders_by_tag(orders, VERDICTS.read(warehouse, orders))
    return warehouse.publish("report/risk_tags", tag_counts, days)


def summarise_debts_per_person(unpaid: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate the amount owed by each passenger and to each driver, with the unpaid order IDs.

    Each person's IDs are sorted and concatenated in chunks by ID range to spread the work across
    tasks. The final aggregation only has to concatenate the sorted chunks.
    """
    unpivoted = unpaid.withColumnsRenamed(
        {"user_id": "passenger", "driver_id": "driver"}
    ).unpivot(
        ["order_id", "price", "pay_status"],
        ["passenger", "driver"],
        "side",
        "person_id",
    )
    chunk_key = named(piece=f"order_id div {_IDS_PER_LIST_CHUNK}")
    chunks = unpivoted.groupBy("side", "person_id", *chunk_key).agg(
        *named(
            orders="count(*)",
            amount="sum(price)",
            failed_payments="count_if(pay_status = 2)",
            order_ids=concat_ordered("string(order_id)", by=["order_id"]),
        )
    )
    debts = chunks.groupBy("side", "person_id").agg(
        *named(
            orders="sum(orders)",
            amount=money_total("amount"),
            failed_payments="sum(failed_payments)",
            order_ids=concat_ordered("order_ids", by=["piece"]),
        )
    )
    exempt_users = users.filter("is_white = 1").select(
        *named(person_id="user_id", is_exempt="true")
    )
    should_remind = expr("side = 'passenger' AND is_exempt IS NULL")
    return debts.join(exempt_users, "person_id", "left").select(
        *debts.columns, should_remind.alias("remind")
    )


def payment_reminders(unpaid: DataFrame, users: DataFrame) -> DataFrame:
    """Return the unpaid order count and amount per passenger, excluding allowlisted users."""
    debts = unpaid.groupBy("user_id").agg(
        *named(orders="count(*)", amount=money_total("price"))
    )
    return debts.join(users.filter("is_white = 1"), "user_id", "anti")


def unpaid_order_debts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export finished but unpaid rides, and publish payment reminders and debt totals."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    order_cols = [
        "order_id",
        "dt",
        "city_id",
        "user_id",
        "driver_id",
        "price",
        "pay_mode",
        "pay_status",
    ]
    unpaid = materialise(
        layers.ride_orders(warehouse).filter("status = 4").select(*order_cols)
    )
    make_csv_table(spark, f"{warehouse.root}/export/unpaid_orders").replace_whole(
        unpaid
    )
    users = layers.users(warehouse)
    warehouse.publish_whole(
        "serving/payment_reminders", payment_reminders(unpaid, users)
    )
    return warehouse.publish_whole(
        "report/unpaid_debts", summarise_debts_per_person(unpaid, users)
    )
