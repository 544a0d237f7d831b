"""Monthly wholesale summaries for suppliers and retailers.

Line items are pre-aggregated to one row per order and supplier. This replaces most distinct counts
with plain counts and reduces orders with many line items to a few rows before any join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.functions.clock import period_start
from tallyhouse.functions.columns import named, total
from tallyhouse.operators.joins import enrich
from tallyhouse.operators.ordering import first_per_key
from tallyhouse.plans.warehouse import Warehouse


def build_supplier_orders(line_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per dated order and supplier, flagging each buyer's first order."""
    supplier_subtotals = (
        line_items.filter("l_suppkey IS NOT NULL")
        .groupBy(*named(order_id="l_orderkey", supplier_id="l_suppkey"))
        .agg(
            *named(
                amount="sum(l_extendedprice)",
                refunded="sum(l_extendedprice) FILTER (WHERE l_returnflag = 'R')",
                is_shipped="bool_or(l_linestatus = 'F')",
            )
        )
    )
    dated_orders = orders.filter("o_orderdate IS NOT NULL").select(
        *named(order_id="o_orderkey", buyer_id="o_custkey", ordered_at="o_orderdate")
    )
    first_orders = first_per_key(
        dated_orders.filter("buyer_id IS NOT NULL"),
        ["buyer_id"],
        ["ordered_at", "order_id"],
    )
    return (
        supplier_subtotals.join(dated_orders, "order_id")
        .join(
            first_orders.select("order_id", lit(True).alias("is_first")),
            "order_id",
            "left",
        )
        .withColumn("month_start", period_start("date(ordered_at)", "month"))
    )


def supplier_trade(supplier_orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Aggregate monthly orders, buyers, sales, refunds, shipments and first orders per supplier."""
    measures = {
        "order_count": "count(*)",
        "buyers": "count(DISTINCT buyer_id)",
        "amount": total("amount"),
        "refund_amount": total("refunded"),
        "shipped_orders": "count_if(is_shipped)",
        "first_orders": "count_if(is_first)",
        "first_amount": total("amount", "is_first"),
    }
    monthly_metrics = supplier_orders.groupBy("supplier_id", "month_start").agg(
        *named(**measures)
    )
    supplier_names = suppliers.select(
        *named(supplier_id="s_suppkey", supplier_name="s_name")
    )
    return enrich(monthly_metrics, supplier_names, ["supplier_id"]).select(
        "supplier_id", "month_start", "supplier_name", *measures
    )


def supplier_trade_summary(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a monthly sales summary for each wholesale supplier."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    supplier_orders = build_supplier_orders(
        warehouse.source("lineitem"), warehouse.source("orders")
    )
    summary = supplier_trade(supplier_orders, warehouse.source("supplier"))
    return warehouse.publish_whole("report/supplier_trade", summary)


def retailer_trade(supplier_orders: DataFrame) -> DataFrame:
    """Aggregate monthly orders, suppliers, spend, refunds and shipped amount per buyer."""
    return (
        supplier_orders.filter("buyer_id IS NOT NULL")
        .groupBy("buyer_id", "month_start")
        .agg(
            *named(
                order_count="count(DISTINCT order_id)",
                suppliers="count(DISTINCT supplier_id)",
                amount=total("amount"),
                refund_amount=total("refunded"),
                shipped_amount=total("amount", "is_shipped"),
                is_first_month="count_if(is_first) > 0",
            )
        )
    )


def retailer_trade_summary(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a monthly summary of each retailer's wholesale purchases."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    supplier_orders = build_supplier_orders(
        warehouse.source("lineitem"), warehouse.source("orders")
    )
    return warehouse.publish_whole(
        "report/retailer_trade", retailer_trade(supplier_orders)
    )
