"""Flatten nested app events and business documents into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.functions.clock import hour_partition
from tallyhouse.functions.columns import named
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.operators.nested import flatten_events, parse_json, unwrap_documents
from tallyhouse.plans import layers
from tallyhouse.plans.schemas import UPLOAD_ENVELOPE_SCHEMA
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.table import HOURLY_PARTITION_COLUMNS, on_days


def parse_relayed_uploads(messages: DataFrame) -> DataFrame:
    """Parse app uploads relayed as JSON strings in a backend service's messages."""
    app_messages = messages.filter("type IN ('driver', 'passenger')")
    return parse_json(app_messages, "msg", UPLOAD_ENVELOPE_SCHEMA).select(
        *named(received_at="logged_at", ip="string(NULL)"), "common", "event_list"
    )


def build_event_details(uploads: DataFrame, feed_name: str) -> DataFrame:
    """Flatten uploads to one row per event, with partition columns for the UTC upload hour."""
    metadata_cols = [lit(feed_name).alias("feed"), *hour_partition("received_at"), "ip"]
    return flatten_events(uploads.select(*metadata_cols, "common", "event_list"))


def client_event_detail_hourly(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Flatten direct and relayed app uploads for ``days`` (UTC) into a table partitioned by hour.

    The direct feed overwrites all partitions for those days before the relayed feed is appended,
    so reruns are idempotent even after a partial failure. Partitions are marked ready after both
    writes.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    in_range = days.has_timestamp("received_at", offset_hours=0)
    messages = layers.messages(warehouse, "relayed_upload", days.widen(after=1))
    relayed = parse_relayed_uploads(messages).filter(in_range)
    uploads = warehouse.source("app_uploads", days.widen(after=1))
    direct = build_event_details(uploads.filter(in_range), "direct")

    table = warehouse.table(
        "clean/client_events", HOURLY_PARTITION_COLUMNS, format="orc"
    )
    table.overwrite(direct, on_days(days))
    table.append(build_event_details(relayed, "relayed"))
    table.mark_ready(table.partitions(on_days(days)))
    return table.read_days(direct.schema, days)


def unwrap_business_documents(documents: DataFrame) -> DataFrame:
    """Remove document store wrappers from business documents and drop those without an ID."""
    limit_col = "pos_transaction_limit"
    return (
        unwrap_documents(documents)
        .filter("_id IS NOT NULL")
        .select(
            *named(business_id="_id"),
            "logged_at",
            "linked_users",
            "logo",
            "instant_settlement",
            *named(
                limit_value=f"{limit_col}.value",
                limit_float=f"{limit_col}.floatValue",
                limit_currency=f"{limit_col}.currency",
            ),
            "dt",
        )
    )


def business_document_import(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Import the document store's export of businesses as a typed table."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    businesses = unwrap_business_documents(
        layers.messages(warehouse, "business_document", days)
    )
    return warehouse.publish("raw/businesses", businesses, days).drop("dt")
