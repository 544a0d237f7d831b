"""Dispatch log parsing and metrics on how orders are offered to drivers.

In each dispatch round the dispatcher chooses nearby drivers, filters some out, assigns the order
to the rest and pushes it to their phones, where the app shows it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, explode, expr

from tallyhouse.functions.clock import epoch_day, local_day
from tallyhouse.functions.columns import named, ratio, total
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.functions.text import parse_id
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.nested import flatten_events, parse_json, zip_shortest
from tallyhouse.plans import layers
from tallyhouse.plans.schemas import DISPATCH_SCHEMA
from tallyhouse.plans.views import IndexedLog
from tallyhouse.plans.warehouse import Warehouse

STAGES = ("chose", "filter", "assign", "push")

# Driver app events for an order offer.
SHOWN_EVENT = "accept_order_show"
CLICKED_EVENT = "accept_order_click"

# The dispatcher's reason codes for filtering out a driver, keyed by the name used in reports.
FILTER_REASONS = {
    "not_idle": "not_idle",
    "other_job": "assigned_another_job",
    "off_duty": "not_in_service_mode",
    "asked_before": "assigned_this_order_before",
}


def parse_dispatch_messages(
    server_log: DataFrame, stages: Sequence[str] = STAGES, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Parse the valid messages for ``stages``; ``assignments`` pairs drivers with distances."""
    in_stages = col("event_name").isin([f"dispatch_{stage}_driver" for stage in stages])
    raw_messages = server_log.filter(in_stages & days.has_timestamp("logged_at"))
    return parse_json(raw_messages, "event_values", DISPATCH_SCHEMA).select(
        "*",
        *named(
            dt=local_day("logged_at"),
            stage="split_part(event_name, '_', 2)",
            assignments=zip_shortest("driver_ids", "distances"),
        ),
    )


def explode_orders(messages: DataFrame) -> DataFrame:
    """Return one row per message and order, exploding pooled assign and push messages."""
    is_pooled = "stage IN ('assign', 'push') AND lower(is_multiple) = 'true'"
    order_ids = expr(f"if({is_pooled}, order_list, array(order_id))")
    return messages.withColumn("order_id", explode(order_ids)).filter(
        "order_id IS NOT NULL"
    )


def extract_offer_events(uploads: DataFrame) -> DataFrame:
    """Extract the driver app's offer events that have an ``order_id``."""
    events = flatten_events(uploads, [SHOWN_EVENT, CLICKED_EVENT])
    return parse_json(events, "event_value", "order_id bigint").filter(
        "order_id IS NOT NULL"
    )


def _extract_round_messages(server_log: DataFrame) -> DataFrame:
    """Extract round outcome messages, adding a deduplication key to filter messages."""
    dedup_key = "if(stage = 'filter', struct(logged_at, event_values), NULL)"
    return parse_dispatch_messages(server_log, ["chose", "filter", "assign"]).select(
        "event_name",
        "stage",
        "order_id",
        "round",
        "driver_ids",
        "reason",
        *named(identity=dedup_key),
    )


SENT_ORDERS = IndexedLog(
    "clean/sent_orders",
    "server_log",
    lambda log: explode_orders(parse_dispatch_messages(log, ["assign", "push"])).select(
        "event_name",
        "stage",
        "order_id",
        "driver_id",
        "assignments",
        "success",
        "distance",
    ),
    layers.BY_ORDER,
)
ROUNDS = IndexedLog(
    "clean/dispatch_rounds", "server_log", _extract_round_messages, layers.BY_ORDER
)
OFFERS = IndexedLog(
    "clean/order_offers",
    "app_uploads",
    lambda uploads: extract_offer_events(uploads).select("event_name", "order_id"),
    layers.BY_ORDER,
)


def build_dispatch_details(messages: DataFrame) -> DataFrame:
    """Flatten dispatch messages to one row per message, order and driver."""
    drivers_sql = """
        CASE stage
            WHEN 'chose' THEN transform(driver_ids, id -> (id AS driver_ids, 0L AS distances))
            WHEN 'assign' THEN assignments
            WHEN 'push' THEN array((driver_id AS driver_ids, distance AS distances))
            ELSE array((driver_id AS driver_ids, 0L AS distances))
        END
    """
    per_driver = explode_orders(messages).withColumn(
        "named_driver", explode(expr(drivers_sql))
    )
    details = per_driver.select(
        "dt",
        "stage",
        "order_id",
        *named(
            driver_id="named_driver.driver_ids",
            city_id="city_id",
            order_round="round",
            distance="coalesce(named_driver.distances, 0)",
            success="if(stage = 'push', coalesce(success, 0), 0)",
            reason="if(stage = 'filter', coalesce(reason, ''), '')",
        ),
    )
    return details.filter("driver_id IS NOT NULL")


def dispatch_event_detail(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Parse the dispatcher's JSON log and publish one row per message, order and driver."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    messages = parse_dispatch_messages(warehouse.source("server_log", days), days=days)
    return warehouse.publish(
        "clean/dispatch_events", build_dispatch_details(messages), days
    )


def summarise_dispatch_outcomes(orders: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the shares of dispatch round outcomes and filter reasons by day and city."""
    filter_counts = {
        "filters": "count_if(stage = 'filter')",
        **{
            name: f"count_if(stage = 'filter' AND reason = '{reason}')"
            for name, reason in FILTER_REASONS.items()
        },
    }
    per_round = (
        messages.dropna(subset=["order_id", "round"])
        .groupBy("order_id", "round")
        .agg(
            *named(
                started="bool_or(stage = 'chose')",
                found="count_if(stage = 'chose' AND array_size(driver_ids) > 0) > 0",
                sent="count_if(stage = 'assign' AND array_size(driver_ids) > 0) > 0",
                **filter_counts,
            )
        )
    )
    outcome_counts = {
        "no_driver": "count_if(NOT found)",
        "pushed": "count_if(sent)",
        "all_filtered": "count_if(found AND NOT sent)",
    }
    order_totals = (
        per_round.filter("started")
        .groupBy("order_id")
        .agg(
            *named(
                rounds="count(*)",
                **outcome_counts,
                **{name: total(name) for name in filter_counts},
            )
        )
    )
    return (
        orders.join(order_totals, "order_id")
        .groupBy("dt", "city_id")
        .agg(
            *named(
                rounds="sum(rounds)",
                **{
                    f"{name}_share": ratio(f"sum({name})", "sum(rounds)")
                    for name in outcome_counts
                },
                accepted_share=ratio("count_if(is_accepted)", "sum(rounds)"),
                filters="sum(filters)",
                **{
                    f"{name}_share": ratio(f"sum({name})", "sum(filters)")
                    for name in FILTER_REASONS
                },
            )
        )
    )


def dispatch_efficiency(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Report dispatch funnel drop-off: no driver nearby, all filtered out, or not accepted."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    orders = layers.ride_orders(warehouse, days)
    round_log = ROUNDS.read(warehouse, orders)
    is_filter = "event_name = 'dispatch_filter_driver'"
    # Only filter messages are counted individually, so only they need deduplication.
    messages = union_by_name(
        round_log.filter(f"NOT {is_filter}"), round_log.filter(is_filter).distinct()
    )
    return summarise_dispatch_outcomes(orders, messages)


def count_offer_responses(
    pushes: DataFrame, app_offers: DataFrame, orders: DataFrame
) -> DataFrame:
    """Count distinct orders at each step of the offer funnel, by day and driver.

    Each step is dated by its own event time, so an offer around midnight can span two days.
    ``click_rate`` is the share of shown orders that were clicked, and ``win_rate`` is the share
    of pushed orders that were won.
    """
    offer_key = ["dt", "driver_id", "order_id"]
    driver_events = app_offers.filter("app_name = 'driver'").withColumn(
        "driver_id", parse_id("user_id")
    )
    accepted_orders = orders.filter("take_time > 0").withColumn(
        "dt", epoch_day("take_time")
    )
    funnel_events = union_by_name(
        pushes.select(
            *offer_key, "distance", *named(pushed="true", delivered="success = 1")
        ),
        driver_events.select(
            *offer_key,
            *named(
                shown=f"event_name = '{SHOWN_EVENT}'",
                clicked=f"event_name = '{CLICKED_EVENT}'",
            ),
        ),
        accepted_orders.select(*offer_key, *named(won="true", finished="is_finished")),
    )
    steps = ["pushed", "delivered", "shown", "clicked", "won", "finished"]
    return (
        funnel_events.filter(f"driver_id NOT IN (0, {layers.TEST_DRIVER_ID})")
        .groupBy(*offer_key)
        .agg(
            *(bool_or(step).alias(step) for step in steps),
            F.min("distance").alias("metres"),
        )
        .groupBy("dt", "driver_id")
        .agg(
            *named(
                **{step: count_if(step) for step in steps},
                mean_metres="avg(metres)",
                click_rate=ratio("count_if(shown AND clicked)", "count_if(shown)"),
                win_rate=ratio("count_if(pushed AND won)", "count_if(pushed)"),
            )
        )
    )


def driver_offer_response(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Publish each driver's offer funnel to distinguish ignored offers from undelivered ones."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    responses = count_offer_responses(
        explode_orders(
            parse_dispatch_messages(
                warehouse.source("server_log", days), ["push"], days
            )
        ),
        extract_offer_events(layers.uploads(warehouse, days)),
        layers.load_active_orders(warehouse, days, "take_time"),
    )
    return warehouse.publish("summary/driver_offers", responses, days)
