"""Bonus programme reporting: where bonuses are drawn and their effect on buyer spend."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tallyhouse.functions.clock import HOUR, bucket_start, to_epoch
from tallyhouse.functions.columns import named, total
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.operators.cubes import build_distinct_cube
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.ordering import last_per_key, with_next_row
from tallyhouse.plans import layers, rollups
from tallyhouse.plans.payments.merchants import (
    SALES_CHAIN_COLUMNS,
    MERCHANT_DAY_KEYS,
    load_drawn_bonuses,
    load_merchant_payments,
    with_sales_chain,
)
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.filesystem import staged

_TIME_ORDER = ["create_time", "order_no"]


def with_bonus_flag(sales: DataFrame, used_bonuses: DataFrame) -> DataFrame:
    """Add ``with_bonus``, flagging a buyer's first sale after each of their ``used_bonuses``.

    Bonuses and sales are unioned into one timeline per buyer, and a sale is flagged if it directly
    follows a bonus. This avoids a many-to-many join between a buyer's bonuses and sales.
    """
    timeline = union_by_name(sales, used_bonuses.select("buyer_id", "create_time"))
    hour = bucket_start(to_epoch("create_time"), HOUR)
    timeline_desc = with_next_row(
        timeline, ["buyer_id"], list(map(desc, _TIME_ORDER)), hour, ["order_no"]
    )
    follows_bonus = "next IS NOT NULL AND next.order_no IS NULL"
    flagged = timeline_desc.select(*sales.columns, *named(with_bonus=follows_bonus))
    return flagged.dropna(subset="order_no")


def summarise_bonus_programme(activity: DataFrame) -> DataFrame:
    """Aggregate bonus draws, and sales with and without a bonus, per day and sales chain."""
    sale_types = {"bonus": "with_bonus", "plain": "NOT with_bonus"}
    buyer_conditions = {
        "drawers": "bonus_id IS NOT NULL",
        **{f"{k}_buyers": v for k, v in sale_types.items()},
    }
    measures = {
        "draws": "count(bonus_id)",
        "issued_amount": total("amount"),
        "used_amount": total("used_amount"),
        **{
            f"{k}_{name}": total(name, v)
            for k, v in sale_types.items()
            for name in ("payments", "gmv")
        },
    }
    lift = "try_divide(bonus_gmv, bonus_buyers) - try_divide(plain_gmv, plain_buyers)"
    return build_distinct_cube(
        activity,
        ["dt", *SALES_CHAIN_COLUMNS],
        {},
        "buyer_id",
        buyer_conditions,
        measures,
    ).select(
        "dt",
        *SALES_CHAIN_COLUMNS,
        "draws",
        "drawers",
        "issued_amount",
        "used_amount",
        *(
            f"{sale_type}_{name}"
            for sale_type in sale_types
            for name in ("payments", "buyers", "gmv")
        ),
        *named(spend_lift=lift),
    )


def bonus_programme_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Report where bonuses were drawn and spent, per sales chain and day.

    There is no join key between bonuses and payments, so a used bonus is attributed to its buyer's
    next successful payment to any merchant.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    columns = [*MERCHANT_DAY_KEYS, "buyer_id", *_TIME_ORDER, "amount"]
    sales = rollups.read_with_history(
        warehouse,
        "summary/last_merchant_sales",
        days,
        lambda creation_days: load_merchant_payments(warehouse, creation_days)
        .filter("is_success")
        .select(*columns),
        lambda history: last_per_key(history, ["buyer_id"], _TIME_ORDER),
        layers.PAYMENTS.arrivals(warehouse),
    )
    used_bonuses = load_drawn_bonuses(warehouse, days.and_before()).filter(
        "used_amount > 0"
    )
    buyer_spend = (
        with_bonus_flag(sales, used_bonuses)
        .filter(days.has_date())
        .groupBy(*MERCHANT_DAY_KEYS, "buyer_id", "with_bonus")
        .agg(*named(payments="count(*)", gmv="sum(amount)"))
    )
    bonuses = load_drawn_bonuses(warehouse, days)
    with staged(
        with_sales_chain(warehouse, union_by_name(bonuses, buyer_spend), days)
    ) as activity:
        bonus_records = activity.dropna(subset="bonus_id").select(
            *bonuses.columns, *SALES_CHAIN_COLUMNS
        )
        warehouse.publish("clean/merchant_bonuses", bonus_records, days)
        return warehouse.publish(
            "report/bonus_programme", summarise_bonus_programme(activity), days
        )
