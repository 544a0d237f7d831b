"""Per-user payment legs: first and latest transactions, and repurchase cohorts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, datediff

from tallyhouse.functions.clock import local_day
from tallyhouse.functions.columns import named, fill_unknown
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.merging import get_first_seen_records
from tallyhouse.operators.ordering import last_per_key
from tallyhouse.plans import layers, rollups
from tallyhouse.plans.settings import get_catchup_run_day
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.table import on_days

# Record types in which the counterparty is a participant in the payment, not just its payee.
IS_TWO_SIDED = "record_type IN ('transfer', 'cash_in', 'cash_out')"

LEG_DETAIL_COLUMNS = [
    "side",
    "order_no",
    "create_time",
    "update_time",
    "record_type",
    "amount",
]

LARGE_FIRST_AMOUNT = 10_000

# Inclusive (start, end) range of each repurchase window, in days since the user's first payment.
REPURCHASE_WINDOWS = {
    "users_0": (0, 0),
    "users_1": (1, 1),
    "users_7": (1, 7),
    "users_15": (1, 15),
    "users_30": (1, 30),
}
REPURCHASE_HORIZON = max(end for _, end in REPURCHASE_WINDOWS.values())


def user_legs(payments: DataFrame, affiliate_counts: str = IS_TWO_SIDED) -> DataFrame:
    """Unpivot to one row per payment and participating ``user_id``, labelled with their ``side``.

    Merchants produce no legs, and a self-transfer produces two.
    """
    side_columns = named(
        originator="if(originator_type = 'USER', originator_id, NULL)",
        affiliate=f"if(affiliate_type = 'USER' AND {affiliate_counts}, affiliate_id, NULL)",
    )
    legs = payments.select("*", *side_columns).unpivot(
        payments.columns, ["originator", "affiliate"], "side", "user_id"
    )
    return legs.filter("user_id IS NOT NULL")


def record_first_legs(
    warehouse: Warehouse, legs: DataFrame, days: DayRange
) -> DataFrame:
    """Store the first leg of each new user loaded on ``days`` and return the full table.

    Each load writes only its own partitions and deduplicates only against earlier ones. Other
    partitions are never copied or modified, so an interrupted load can safely be rerun.
    """
    table = warehouse.table("summary/first_transactions", ["load_dt"])
    columns = [
        "user_id",
        "load_dt",
        "side",
        "order_no",
        "create_time",
        "record_type",
        "amount",
    ]
    schema = legs.select(*columns).schema
    existing_records = table.read(schema).filter(~days.and_after().has_date("load_dt"))
    order_by = [
        "load_dt",
        "create_time",
        "order_no",
        "update_time",
        "side = 'affiliate'",
    ]
    new_records = get_first_seen_records(
        existing_records, legs.filter(days.has_date("load_dt")), ["user_id"], order_by
    )
    table.overwrite(new_records.select(*columns), on_days(days, "load_dt"))
    return table.read(schema)


def first_transaction_snapshot(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Publish the per-user legs exported on ``days`` and record each new user's first leg."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    records = warehouse.source("wallet_records", days).filter(
        days.has_timestamp("update_time")
    )
    load_dt = local_day("update_time").alias("load_dt")
    legs = user_legs(records).select("user_id", *LEG_DETAIL_COLUMNS, load_dt)
    published = warehouse.publish("clean/user_legs", legs, days, ["load_dt"])
    return record_first_legs(warehouse, published, days)


def derive_leg_outcomes(legs: DataFrame) -> DataFrame:
    """Return each leg's success flag and a ``first`` struct of candidate cohort attributes."""
    cohort_struct = f"struct(create_time, order_no, dt, scenario, amount >= {LARGE_FIRST_AMOUNT} AS large)"
    labelled = legs.withColumn("scenario", fill_unknown("scenario"))
    outcome_columns = named(first=cohort_struct, has_success="is_success")
    return labelled.select("user_id", "dt", "scenario", *outcome_columns)


def daily_outcomes(outcomes: DataFrame) -> DataFrame:
    """Aggregate outcomes to one row per user, date and scenario."""
    aggregations = named(first="min(first)", has_success="bool_or(has_success)")
    return outcomes.groupBy("user_id", "dt", "scenario").agg(*aggregations)


def count_repurchasing_users(outcomes: DataFrame) -> DataFrame:
    """Count repurchasing users in each window, by first-payment cohort and repurchase scenario."""
    cohort_columns = {
        "first_dt": "first.dt",
        "first_scenario": "first.scenario",
        "large_first": "first.large",
    }
    window_flags = {
        name: f"bool_or(gap BETWEEN {start} AND {end})"
        for name, (start, end) in REPURCHASE_WINDOWS.items()
    }
    return (
        outcomes.withColumn("first", F.min("first").over(Window.partitionBy("user_id")))
        .withColumn("gap", datediff("dt", "first.dt"))
        .filter(f"has_success AND gap <= {REPURCHASE_HORIZON}")
        .groupBy("user_id", *named(**cohort_columns), "scenario")
        .agg(*named(**window_flags))
        .groupBy(*cohort_columns, "scenario")
        .agg(*(count_if(name).alias(name) for name in window_flags))
    )


def first_transaction_repurchase(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Report repurchases by cohort, showing which types of first payment lead to repeat use.

    Overwrites the cohorts whose repurchase horizon overlaps ``days``.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    outcomes = rollups.read_with_history(
        warehouse,
        "summary/payment_outcomes",
        days.widen(after=REPURCHASE_HORIZON),
        lambda creation_days: derive_leg_outcomes(
            user_legs(layers.transactions(warehouse, creation_days))
        ),
        daily_outcomes,
        layers.PAYMENTS.arrivals(warehouse),
        rollups.bucket_by_recent_days(REPURCHASE_HORIZON),
    )
    report = count_repurchasing_users(daily_outcomes(outcomes))
    cohort_days = days.widen(before=REPURCHASE_HORIZON)
    return warehouse.publish("report/repurchases", report, cohort_days, ["first_dt"])


def get_latest_payments(legs: DataFrame) -> DataFrame:
    """Return the latest leg for each user and scenario."""
    order_by = ["create_time", "order_no", "update_time", "side"]
    return last_per_key(legs, ["user_id", "scenario"], order_by)


def last_transaction_snapshot(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_day: date | None = None,
) -> DataFrame:
    """Incrementally update the snapshot of each user's latest payment per scenario.

    The snapshot holds the most recently exported version of each payment.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)

    def load_delta(days: DayRange) -> DataFrame:
        records = warehouse.source("wallet_records").filter(
            days.has_timestamp("update_time")
        )
        legs = user_legs(records.withColumn("scenario", fill_unknown("scenario")))
        return get_latest_payments(
            legs.select("user_id", "scenario", *LEG_DETAIL_COLUMNS, "order_status")
        )

    export_day = local_day("update_time")
    return warehouse.snapshots("summary/last_transactions").roll_to(
        run_day
        or get_catchup_run_day(warehouse.source("wallet_records").select(export_day)),
        load_delta,
        lambda previous, delta: get_latest_payments(union_by_name(previous, delta)),
        layers.get_daily_arrivals(warehouse, "wallet_records", export_day),
    )
