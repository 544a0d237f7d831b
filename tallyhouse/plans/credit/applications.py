"""Loan application reports covering first review, final review and disbursement."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    col,
    concat,
    desc,
    expr,
    floor,
    lit,
    row_number,
    when,
)

from tallyhouse.functions.clock import (
    HOUR,
    MINUTE,
    explode_periods,
    local_day,
    local_time,
    seconds_between,
)
from tallyhouse.functions.columns import decode, named, ratio, total
from tallyhouse.functions.text import format_duration, format_money, format_percent
from tallyhouse.operators.cubes import ALL_IDS, build_distinct_cube
from tallyhouse.operators.joins import enrich, flag_matches
from tallyhouse.plans import layers
from tallyhouse.plans.settings import RUN_DAY
from tallyhouse.plans.views import ReducedView
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.formats import make_csv_table

# Application status codes: disbursed, and the statuses that have not passed each review.
IS_DISBURSED = "order_status = 81"
PRE_FIRST_APPROVAL_STATUSES = (10, 12, 13, 99)
PRE_FINAL_APPROVAL_STATUSES = (10, 11, 12, 13, 30, 32, 99)
REVIEW_RESULTS = {
    10: "first waiting",
    11: "first passed",
    12: "first failed",
    13: "first returned",
    30: "final waiting",
    31: "final passed",
    32: "final failed",
    range(33, 99): "final passed",
}
FIRST_REVIEW, FINAL_REVIEW = 1, 2

# Labels for financed products, by product category code.
CATEGORIES = {1: "phone", 2: "car", 3: "motorbike", 4: "appliance", 5: "computer"}

# Units of the reporting currency per minor unit of the lending currency.
CONVERSION_RATE = Decimal("0.00002712")

REPORTED_TERMS = (3, 4, 6, 8)


def _explode_periods(applications: DataFrame) -> DataFrame:
    return applications.select("*", explode_periods(local_day("create_time")))


def build_approval_funnel(
    applications: DataFrame, conversion_rate: Decimal = CONVERSION_RATE
) -> DataFrame:
    """Count distinct applicants at each approval stage, per period and loan term."""
    status = col("order_status")
    stage_conditions = {
        "applicants": "true",
        "first_passed": ~status.isin(*PRE_FIRST_APPROVAL_STATUSES),
        "final_passed": ~status.isin(*PRE_FINAL_APPROVAL_STATUSES),
        "borrowers": IS_DISBURSED,
    }
    measures = {"applications": "count(*)", "lent": total("loan_amount", IS_DISBURSED)}
    period_keys = ["grain", "period_start"]
    funnel = build_distinct_cube(
        _explode_periods(applications),
        period_keys,
        {"terms": ALL_IDS},
        "user_id",
        stage_conditions,
        measures,
    )
    derived_cols = named(
        loan_converted=(col("lent") * conversion_rate).cast("double"),
        first_pass_rate=ratio("first_passed", "applicants"),
        final_pass_rate=ratio("final_passed", "first_passed"),
    )
    return funnel.select(
        *period_keys, "terms", "applications", *stage_conditions, *derived_cols
    )


def loan_approval_funnel(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Publish the funnel from application to disbursement, by day, week and month."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    funnel = build_approval_funnel(warehouse.source("loan_orders"))
    return warehouse.publish_as_of("report/loan_approvals", funnel, run_day, ["grain"])


def build_term_report(applications: DataFrame, max_days: int = 14) -> DataFrame:
    """Build one formatted row per recent day, with the loan count and amount for each term."""
    term_conditions = {
        term: f"{IS_DISBURSED} AND terms = {term}" for term in REPORTED_TERMS
    }
    wait_secs = when(
        expr(IS_DISBURSED), floor(seconds_between("create_time", "loan_time"))
    )
    measures = {
        "applications": "count(*)",
        **{
            f"loans_{term}": f"count_if({cond})"
            for term, cond in term_conditions.items()
        },
        **{
            f"amount_{term}": format_money(total("loan_amount", cond))
            for term, cond in term_conditions.items()
        },
        "loan_rate": format_percent(f"count_if({IS_DISBURSED})", "count(*)"),
        "longest_wait": format_duration(F.max(wait_secs)),
    }
    daily = applications.groupBy(local_day("create_time").alias("dt")).agg(
        *named(**measures)
    )
    date_desc = desc("dt")
    line_no = row_number().over(Window.orderBy(date_desc)).alias("line_no")
    return daily.orderBy(date_desc).limit(max_days).select("dt", line_no, *measures)


def loan_term_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the last two weeks of lending per loan term, formatted for the morning email."""
    return build_term_report(Warehouse(spark, source_dir).source("loan_orders"))


def _review_time_range(audit_type: int) -> tuple[Column, Column]:
    audits = F.filter("audits", lambda audit: audit["audit_type"] == audit_type)
    return array_min(audits["create_time"]), array_max(audits["update_time"])


def compute_stage_turnaround(applications: DataFrame) -> DataFrame:
    """Compute each stage's mean wait and processing time for disbursed loans, per period."""
    first_start, first_end = _review_time_range(FIRST_REVIEW)
    final_start, final_end = _review_time_range(FINAL_REVIEW)
    intervals = {
        "first_wait_mins": ("create_time", first_start, MINUTE),
        "first_review_mins": (first_start, first_end, MINUTE),
        "final_wait_mins": (first_end, final_start, MINUTE),
        "final_review_mins": (final_start, final_end, MINUTE),
        "payment_mins": (final_end, "pay_time", MINUTE),
        "total_hours": ("create_time", "loan_time", HOUR),
    }
    is_completed = col("loan_time").isNotNull()
    durations = applications.withColumns(
        {
            name: when(is_completed, seconds_between(start, end))
            for name, (start, end, _) in intervals.items()
        }
    )
    mean_durations = {
        name: avg(name) / unit for name, (_, _, unit) in intervals.items()
    }
    return (
        _explode_periods(durations)
        .groupBy("grain", "period_start")
        .agg(
            *named(
                applications="count(*)", completed="count(loan_time)", **mean_durations
            )
        )
    )


def loan_stage_turnaround(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Publish turnaround times per approval stage to help identify bottlenecks."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    turnaround = compute_stage_turnaround(warehouse.source("loan_orders"))
    return warehouse.publish_as_of("report/loan_turnaround", turnaround, run_day)


# Users with a card top-up in any version of any wallet record.
CARD_USERS = ReducedView(
    "clean/card_users",
    "wallet_records",
    prepare=lambda records: records.filter("record_type = 'card_topup'")
    .select(*named(user_id="originator_id", dt="trunc(create_time, 'year')"))
    .dropna(),
    key="user_id",
    reduce=lambda topups, keys: topups.groupBy(*keys).agg(*named(dt="min(dt)")),
)


def build_application_details(
    applications: DataFrame, users: DataFrame, card_users: DataFrame
) -> DataFrame:
    """Enrich applications with decoded labels, the borrower's name and a card usage flag."""
    with_name = enrich(applications, users.select("user_id", "full_name"), ["user_id"])
    return flag_matches(with_name, card_users, ["user_id"], "has_card").select(
        "order_id",
        "store_name",
        *named(
            borrower_name="full_name",
            category=decode("product_category", CATEGORIES),
            review_result=decode("order_status", REVIEW_RESULTS, "abnormal"),
            paid_minute=concat(
                local_time("pay_time").cast("string").substr(1, 17), lit("00")
            ),
        ),
        "has_card",
    )


def loan_detail_extract(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export all applications as CSV for the sales team, then read back the exported rows."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    details = build_application_details(
        warehouse.source("loan_orders"),
        layers.users(warehouse),
        CARD_USERS.read(warehouse),
    )
    export_table = make_csv_table(spark, f"{warehouse.root}/export/loan_details")
    export_table.replace_whole(details)
    return export_table.read(details.schema)
