"""Tables with one row per payment: latest versions, the unified fact table and fees."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from tallyhouse.functions.columns import MONEY, decode, named, fill_unknown
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.operators.joins import enrich
from tallyhouse.plans import layers
from tallyhouse.plans.quality.checks import require_load_allowed
from tallyhouse.plans.warehouse import Warehouse


class RecordKind(NamedTuple):
    """A record type's service, originator cash flow direction and counterparty column."""

    service: str
    originator_flow: str
    counterparty_column: str


RECORD_KINDS = {
    "transfer": RecordKind("Transfer of Account", "OUT", "affiliate_id"),
    "cash_in": RecordKind("Transfer of Account", "OUT", "affiliate_id"),
    "cash_out": RecordKind("Transfer of Account", "OUT", "affiliate_id"),
    "bill": RecordKind("Life Payment", "OUT", "affiliate_id"),
    "cash_to_card": RecordKind("Cash to Card", "OUT", "card_no_encrypted"),
    "pos": RecordKind("Account Recharge", "IN", "terminal_id"),
    "card_topup": RecordKind("Account Recharge", "IN", "card_no_encrypted"),
}

# The commission rate each biller pays for bill collection.
BILLER_RATES = {
    "airtime_a": Decimal("0.03"),
    "airtime_b": Decimal("0.035"),
    "power_a": Decimal("0.0125"),
    "tv_a": Decimal("0.015"),
}


@dataclass(frozen=True)
class Tariff:
    """Fee rates applied to a payment's amount. ``pos_cap`` caps each POS fee, in minor units."""

    pos_provider_rate: Decimal = Decimal("0.0035")
    pos_network_rate: Decimal = Decimal("0.005")
    pos_cap: int = 100_000
    biller_rates: Mapping[str, Decimal] = field(default_factory=BILLER_RATES.copy)


STANDARD_TARIFF = Tariff()


def payment_layer_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Upsert newly arrived records into the payment layer and return the payments for ``days``.

    Every day with new records is updated, even outside ``days``. A failed volume check aborts the
    load.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    require_load_allowed(warehouse, "wallet_records", days)
    layers.PAYMENTS.refresh(warehouse)
    warehouse.take_inventory("wallet_records")
    return layers.transactions(warehouse, days)


def conform_transactions(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Conform payments of all ``RECORD_KINDS`` to one schema and add both parties' roles."""
    originators = users.select(
        *named(originator_id="user_id", originator_role="user_role"), "state_name"
    )
    affiliates = users.select(
        *named(affiliate_id="user_id", affiliate_role="user_role")
    )
    kinds = RECORD_KINDS.items()
    counterparty_by_type = {
        name: col(kind.counterparty_column).cast("string") for name, kind in kinds
    }

    supported_transactions = transactions.filter(col("record_type").isin(*RECORD_KINDS))
    with_originator = enrich(supported_transactions, originators, ["originator_id"])
    return enrich(with_originator, affiliates, ["affiliate_id"]).select(
        *named(
            order_no="order_no",
            dt="dt",
            service=decode("record_type", {name: kind.service for name, kind in kinds}),
            record_type="record_type",
            order_status="order_status",
            originator_id="originator_id",
            originator_flow=decode(
                "record_type", {name: kind.originator_flow for name, kind in kinds}
            ),
            counterparty=fill_unknown(
                decode("record_type", counterparty_by_type), blank=True
            ),
            originator_role=fill_unknown("originator_role", blank=True),
            state_name=fill_unknown("state_name", blank=True),
            affiliate_role=fill_unknown("affiliate_role", blank=True),
            amount="amount",
            fee_amount="coalesce(fee_amount, 0)",
        )
    )


def unified_transaction_fact(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Publish all payment types as a single conformed fact table for payment analysts."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    fact = conform_transactions(
        layers.transactions(warehouse, days), layers.users(warehouse)
    )
    published = warehouse.publish("clean/transactions", fact, days)
    warehouse.mark_ready("clean/transactions", days)
    return published


def with_fees(transactions: DataFrame, tariff: Tariff) -> DataFrame:
    """Return POS and bill payments with ``provider_share`` and ``network_cost`` added.

    Both are rounded to 0.01 minor units, and are 0 unless the payment succeeded.
    """

    def calculate_fee(pos_rate: Decimal, bill_rate: Column) -> Column:
        amount = col("amount").cast("decimal(19,0)")
        pos_fee = least(F.round(amount * pos_rate, 2), lit(tariff.pos_cap))
        fee = decode(
            "record_type", {"pos": pos_fee, "bill": F.round(amount * bill_rate, 2)}
        )
        return when(col("is_success"), fee).otherwise(0).cast(MONEY)

    biller_rate = decode("provider", tariff.biller_rates, 0)
    return transactions.filter("record_type IN ('pos', 'bill')").withColumns(
        {
            "provider_share": calculate_fee(tariff.pos_provider_rate, biller_rate),
            "network_cost": calculate_fee(tariff.pos_network_rate, lit(0)),
        }
    )


def transaction_fee_shares(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Publish the provider and card network fees for each POS and bill payment."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    fees = with_fees(layers.transactions(warehouse, days), tariff).select(
        "order_no", "record_type", "amount", "provider_share", "network_cost", "dt"
    )
    return warehouse.publish("clean/transaction_fees", fees, days).drop("dt")
