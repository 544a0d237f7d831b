"""Merchant reporting by sales chain: scorecards for sales staff, and buyer reach."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    posexplode,
    when,
)

from tallyhouse.functions.clock import GRAINS, explode_periods, local_day
from tallyhouse.functions.columns import matching_labels, named, total
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.operators.bitmaps import (
    SPARSE,
    distinct_counts_to_date,
    build_id_bitmaps,
    union_bitmaps,
)
from tallyhouse.operators.hierarchy import level_columns
from tallyhouse.operators.joins import enrich, combine_summaries
from tallyhouse.operators.ordering import first_per_key
from tallyhouse.plans import layers, rollups
from tallyhouse.plans.payments.sales_force import (
    JOB_LEVELS,
    build_staff_chains,
    effective_snapshot_day,
)
from tallyhouse.plans.settings import REPORTING_DAYS, RUN_DAY, UP_TO_RUN_DAY
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.arrivals import ChangeTracker
from tallyhouse.sources.filesystem import staged

LEVEL_COLUMNS = [f"level_{level}_id" for level in range(1, JOB_LEVELS + 1)]
SALES_CHAIN_COLUMNS = ["city_id", *LEVEL_COLUMNS]
MERCHANT_DAY_KEYS = ["merchant_id", "dt"]

PAYMENT_MEASURES = {
    "created": "count(*)",
    "failed": "count_if(order_status = 'FAIL')",
    "pending": "count_if(order_status = 'PENDING')",
    "paid": "count_if(is_success)",
    "gmv": "sum(if(is_success, amount, 0))",
}
MERCHANT_METRICS = [
    *PAYMENT_MEASURES,
    "buyers",
    "new_buyers",
    "returning_buyers",
    "bonus_issued",
    "bonus_used",
]

RETENTION_LAGS = {f"retained_{lag}d": lag for lag in (1, 7, 15, 30)}
BUSY_PAYMENT_THRESHOLD = 5


def load_merchant_payments(warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Load the merchant payments created on ``days``, regardless of status."""
    payments = layers.transactions(warehouse, days)
    merchant_payments = payments.filter(
        "affiliate_type = 'MERCHANT' AND affiliate_id IS NOT NULL"
    )
    column_mapping = {"affiliate_id": "merchant_id", "originator_id": "buyer_id"}
    return merchant_payments.withColumnsRenamed(column_mapping)


def load_drawn_bonuses(warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Load the bonuses drawn by buyers on ``days``."""
    bonuses = warehouse.source("merchant_bonuses").filter(
        days.has_timestamp("create_time")
    )
    return bonuses.withColumnRenamed("user_id", "buyer_id").withColumn(
        "dt", local_day("create_time")
    )


def with_sales_chain(warehouse: Warehouse, df: DataFrame, days: DayRange) -> DataFrame:
    """Add each merchant's ``SALES_CHAIN_COLUMNS`` as of ``dt``, filling vacant levels with 0."""
    staff = warehouse.source("staff_snapshots", days.and_after())
    hierarchy = build_staff_chains(staff.filter(days.and_after().has_date())).select(
        *named(tree_dt="dt", bd_id="staff_id"), *level_columns(JOB_LEVELS)
    )
    with_manager = layers.with_user_as_of_day(
        warehouse, df, days, "city_id", "bd_id", user="merchant_id", how="left"
    )
    with_snapshot_day = with_manager.withColumn(
        "tree_dt", effective_snapshot_day(staff, "dt")
    )
    with_hierarchy = enrich(with_snapshot_day, hierarchy, ["tree_dt", "bd_id"])
    defaults = {"city_id": layers.UNKNOWN_CITY_ID, **dict.fromkeys(LEVEL_COLUMNS, 0)}
    return with_hierarchy.drop("tree_dt", "bd_id").fillna(defaults)


def get_staff_arrivals(warehouse: Warehouse) -> ChangeTracker:
    """Return a change tracker for staff snapshots. The earliest also applies to all prior days."""
    is_earliest = (
        col("dt") == warehouse.source("staff_snapshots").agg(F.min("dt")).scalar()
    )
    affected_days = array_compact(
        array("dt", when(is_earliest, rollups.HISTORY_SENTINEL_DATE))
    )
    return layers.get_daily_arrivals(
        warehouse, "staff_snapshots", explode(affected_days)
    )


def summarise_buyer_days(payments: DataFrame) -> DataFrame:
    """Aggregate payments per merchant, day and buyer. Grouping by buyer reduces merchant skew."""
    first_success = "min(struct(create_time, order_no)) FILTER (WHERE is_success)"
    return payments.groupBy(*MERCHANT_DAY_KEYS, "buyer_id").agg(
        *named(**PAYMENT_MEASURES, first=first_success)
    )


def first_sales(daily: DataFrame) -> DataFrame:
    """Return the row containing each buyer's first successful payment to any merchant."""
    return first_per_key(
        daily.filter("paid > 0 AND buyer_id IS NOT NULL"), ["buyer_id"], ["first"]
    )


def summarise_merchant_days(
    daily: DataFrame, bonuses: DataFrame, merchant_spine: DataFrame
) -> DataFrame:
    """Compute ``MERCHANT_METRICS`` for each merchant and day present in any of the inputs.

    A new buyer who pays the same merchant again on their first day also counts as returning.
    """
    measures = {name: total(name) for name in PAYMENT_MEASURES}
    payment_totals = daily.groupBy(*MERCHANT_DAY_KEYS).agg(
        *named(**measures, buyers="count_if(paid > 0 AND buyer_id IS NOT NULL)")
    )
    new_buyer_counts = (
        first_sales(daily)
        .groupBy(*MERCHANT_DAY_KEYS)
        .agg(*named(new_buyers="count(*)", paid_once="count_if(paid = 1)"))
    )
    bonus_totals = (
        bonuses.dropna(subset="merchant_id")
        .groupBy(*MERCHANT_DAY_KEYS)
        .agg(*named(bonus_issued="sum(amount)", bonus_used="sum(used_amount)"))
    )
    metrics = combine_summaries(
        MERCHANT_DAY_KEYS,
        payment_totals,
        new_buyer_counts,
        bonus_totals,
        merchant_spine,
    )
    return metrics.withColumn("returning_buyers", expr("buyers - paid_once")).drop(
        "paid_once"
    )


def merchant_target_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Build each merchant's daily, weekly and monthly scorecard, and export them for serving.

    Daily metrics are attributed to the merchant's city and sales chain as of that day, then summed
    for longer periods. Inactive merchants are included through ``run_day`` or the end of ``days``,
    whichever is later.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    periods = days.whole_periods()
    history = rollups.read_with_history(
        warehouse,
        "summary/first_merchant_sales",
        periods,
        lambda creation_days: summarise_buyer_days(
            load_merchant_payments(warehouse, creation_days)
        ),
        first_sales,
        layers.PAYMENTS.arrivals(warehouse),
    )
    spine_days = DayRange(REPORTING_DAYS.first, max(run_day, days.last or run_day))
    spine_date = explode(spine_days.clip("since", "date_sub(until, 1)"))
    merchants = layers.load_user_intervals(warehouse, periods).filter(
        "user_role = 'merchant'"
    )
    merchant_spine = merchants.select(*named(merchant_id="user_id", dt=spine_date))
    with staged(history) as daily:
        metrics = summarise_merchant_days(
            daily, load_drawn_bonuses(warehouse, periods), merchant_spine
        )
        enriched = with_sales_chain(
            warehouse, metrics.filter(periods.has_date()), periods
        )
        scorecards = (
            layers.with_country(enriched, warehouse.source("cities"))
            .select("*", explode_periods("dt"))
            .groupBy(
                "grain",
                "period_start",
                "merchant_id",
                *SALES_CHAIN_COLUMNS,
                "country_code",
            )
            .agg(*named(**{name: total(name) for name in MERCHANT_METRICS}))
        )
        published = warehouse.publish_periods(
            "report/merchant_scorecards", scorecards, days
        )
    for grain in GRAINS:
        grain_scorecards = published.filter(col("grain") == grain).withColumnRenamed(
            "period_start", "dt"
        )
        warehouse.export(
            f"merchant_scorecards_{grain}", grain_scorecards, days.period_starts(grain)
        )
    return published


def extract_trading_parties(sales: DataFrame) -> DataFrame:
    """Return one row per merchant, day, ``party`` and ``kind`` (buyer, merchant, busy merchant)."""
    exploded_ids = posexplode(array("buyer_id", "merchant_id")).alias(
        "is_merchant", "party"
    )
    kind_labels = matching_labels(
        {
            "buyer": "is_merchant = 0",
            "merchant": "is_merchant = 1",
            "busy": f"is_merchant = 1 AND count > {BUSY_PAYMENT_THRESHOLD}",
        }
    )
    grouped_parties = sales.select(*MERCHANT_DAY_KEYS, exploded_ids).groupBy(
        *MERCHANT_DAY_KEYS, "is_merchant", "party"
    )
    return grouped_parties.count().select(
        *MERCHANT_DAY_KEYS, "party", explode(kind_labels).alias("kind")
    )


def chain_reach(bitmaps: DataFrame, days: DayRange) -> DataFrame:
    """Count each sales chain's distinct buyers and merchants for ``days`` since its first sale."""
    grains = {"today": "day", "this_week": "week", "this_month": "month", "ever": None}
    metric_specs = {
        "buyers": ("buyer", "today"),
        "buyers_week": ("buyer", "this_week"),
        "buyers_month": ("buyer", "this_month"),
        "buyers_ever": ("buyer", "ever"),
        **{name: ("buyer", name) for name in RETENTION_LAGS},
        "merchants": ("merchant", "today"),
        "busy_merchants": ("busy", "today"),
        "merchants_ever": ("merchant", "ever"),
    }
    measures = {
        name: total(count_column, col("kind") == kind)
        for name, (kind, count_column) in metric_specs.items()
    }
    counts = distinct_counts_to_date(
        bitmaps, [*SALES_CHAIN_COLUMNS, "kind"], grains, RETENTION_LAGS, days
    )
    return counts.groupBy("dt", *SALES_CHAIN_COLUMNS).agg(*named(**measures))


def sales_chain_buyer_reach(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = UP_TO_RUN_DAY,
) -> DataFrame:
    """Incrementally refresh exact distinct buyer and merchant counts for each sales chain.

    Each day's party IDs are stored as bitmaps and rebuilt only when that day's payments, merchants
    or staff change. The report merges the last month of daily bitmaps with a cumulative rollup of
    earlier days.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    days = DayRange(days.first, days.last or RUN_DAY)
    bitmap_keys = ["dt", *SALES_CHAIN_COLUMNS, "kind"]

    def build_daily_bitmaps(creation_days: DayRange) -> DataFrame:
        parties = extract_trading_parties(
            load_merchant_payments(warehouse, creation_days).filter("is_success")
        )
        return build_id_bitmaps(
            with_sales_chain(warehouse, parties, creation_days),
            bitmap_keys,
            "party",
            SPARSE,
        )

    daily_summary = rollups.refresh_daily_summary(
        warehouse,
        "summary/chain_parties",
        build_daily_bitmaps,
        layers.PAYMENTS.arrivals(warehouse),
        merchants=layers.USER_HISTORY.arrivals(warehouse),
        staff=get_staff_arrivals(warehouse),
    )
    bitmaps = rollups.read_with_history(
        warehouse,
        "summary/chain_parties_so_far",
        days,
        daily_summary.read,
        lambda df: union_bitmaps(df, bitmap_keys),
        daily_summary.arrivals,
        rollups.bucket_by_recent_days(max(RETENTION_LAGS.values())),
    )
    return warehouse.publish("report/chain_reach", chain_reach(bitmaps, days), days)
