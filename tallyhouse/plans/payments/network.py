"""Agent network reporting: hourly size reconstructed from user history, and idle terminals."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, greatest, lead, least, lit

from tallyhouse.functions.clock import (
    HOUR,
    LOCAL_OFFSET_HOURS,
    bucket_start,
    from_epoch,
    hour_partition,
    local_time,
    to_epoch,
)
from tallyhouse.functions.columns import matching_labels, named, fill_unknown, total
from tallyhouse.functions.days import DayRange, datetime_to_epoch, local_midnight_to_utc
from tallyhouse.operators.cubes import ALL
from tallyhouse.operators.history import compute_distinct_count_deltas
from tallyhouse.operators.joins import enrich, filter_not_in
from tallyhouse.operators.ordering import first_per_key
from tallyhouse.operators.series import so_far
from tallyhouse.plans import layers, rollups
from tallyhouse.plans.payments.legs import user_legs
from tallyhouse.plans.settings import REPORTING_DAYS, RUN_DAY, RUN_HOUR
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.filesystem import materialise
from tallyhouse.sources.table import HOURLY_PARTITION_COLUMNS, on_hours

SEGMENT_KEYS = ["provider", "state_name"]

# Filters on user intervals for each metric. ``activated`` is the agent's first transaction hour.
METRIC_CONDITIONS = {
    "terminals": "terminal_id IS NOT NULL",
    "owners": "terminal_id IS NOT NULL",
    "agents": "is_agent",
    "activated_agents": "is_agent AND activated < until",
    "newly_activated": "is_agent AND activated >= since AND activated < until",
}
IDLE_DAYS = 7


def _hour_bucket(time: str) -> Column:
    return bucket_start(to_epoch(time), HOUR)


def _get_first_transactions(trades: DataFrame, *per: str) -> DataFrame:
    return first_per_key(trades, ["user_id", *per], ["create_time", "order_no"])


def agent_activations(warehouse: Warehouse, run_day: date) -> DataFrame:
    """Publish and return each user's first transaction as an agent.

    The user's role is evaluated as of the end of the transaction's hour.
    """

    def load_daily_first_transactions(days: DayRange) -> DataFrame:
        legs = user_legs(
            layers.transactions(warehouse, days).filter("record_type <> 'savings'")
        )
        transactions = legs.select(
            "user_id",
            "order_no",
            "record_type",
            "amount",
            "create_time",
            "dt",
            _hour_bucket("create_time").alias("activated"),
        )
        agent_intervals = layers.load_user_intervals(
            warehouse, days, _hour_bucket
        ).filter("user_role = 'agent'")
        first_per_hour = _get_first_transactions(transactions, "activated")
        agent_transactions = enrich(
            first_per_hour,
            agent_intervals,
            ["user_id"],
            "semi",
            layers.spans("activated"),
        )
        return _get_first_transactions(agent_transactions, "dt")

    daily_summary = rollups.refresh_daily_summary(
        warehouse,
        "summary/agents_first_trades_of_day",
        load_daily_first_transactions,
        layers.PAYMENTS.arrivals(warehouse),
        roles=layers.USER_HISTORY.arrivals(warehouse),
    )
    candidates = rollups.get_cumulative_rollup(
        warehouse,
        "summary/agents_first_trades",
        run_day,
        daily_summary.read,
        _get_first_transactions,
        daily_summary.arrivals,
    )
    return warehouse.publish_as_of(
        "clean/agent_activations", _get_first_transactions(candidates), run_day
    )


def compute_hourly_network_metrics(
    user_intervals: DataFrame, activations: DataFrame, start: int, end: int
) -> DataFrame:
    """Compute hourly counts for ``METRIC_CONDITIONS``, by ``SEGMENT_KEYS`` and in total.

    Covers the hours from ``start`` through ``end``, given in epoch seconds. To avoid exploding user
    intervals into hourly rows, counts are computed as running sums of deltas and then
    forward-filled over hours with no changes.
    """
    is_agent = col("user_role") == "agent"
    metric_intervals = (
        user_intervals.filter(is_agent | col("terminal_id").isNotNull())
        .withColumns({"is_agent": is_agent, "until": least("until", lit(end + HOUR))})
        .withColumn("since", greatest("since", lit(start)))
        .filter("since < until")
        .transform(enrich, activations.select("user_id", "activated"), ["user_id"])
        .withColumn("figure", explode(matching_labels(METRIC_CONDITIONS)))
        .select(
            "figure",
            *named(
                provider=fill_unknown("pos_provider", blank=True),
                state_name=fill_unknown("if(is_agent, state_name, NULL)", blank=True),
                entity="if(figure = 'terminals', terminal_id, string(user_id))",
                since="if(contains(figure, 'activated'), greatest(since, activated), since)",
                until=f"if(figure = 'newly_activated', activated + {HOUR}, until)",
            ),
        )
    )
    for name in SEGMENT_KEYS:
        metric_intervals = metric_intervals.withColumn(
            name, explode(array(name, lit(ALL)))
        )
    grouped_deltas = compute_distinct_count_deltas(
        metric_intervals, [*SEGMENT_KEYS, "figure"], "entity"
    ).groupBy(*SEGMENT_KEYS, "at")
    next_change = lead("at").over(Window.partitionBy(*SEGMENT_KEYS).orderBy("at"))
    return (
        grouped_deltas.agg(
            *(
                total("step", col("figure") == name).alias(name)
                for name in METRIC_CONDITIONS
            )
        )
        .withColumns(
            {
                name: F.sum(name).over(so_far(SEGMENT_KEYS, "at"))
                for name in METRIC_CONDITIONS
            }
        )
        .withColumn("until", next_change)
        .filter("owners + agents > 0")
        .withColumn("hour", explode(expr(f"sequence(at, until - {HOUR}, {HOUR})")))
        .select(
            local_time(from_epoch("hour")).alias("hour_start"),
            *SEGMENT_KEYS,
            *METRIC_CONDITIONS,
        )
    )


def agent_network_hourly(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_hour: datetime = local_midnight_to_utc(REPORTING_DAYS.first),
    last_hour: datetime = RUN_HOUR,
) -> DataFrame:
    """Rebuild hourly counts of agents, bound terminals and activated agents.

    Overwrites the UTC hours from ``first_hour`` through ``last_hour``, which are stored and
    reported in local time. Counts reflect each user's state at the end of the hour.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    offset = timedelta(hours=LOCAL_OFFSET_HOURS)
    start, end = (
        ts.replace(minute=0, second=0, microsecond=0) for ts in (first_hour, last_hour)
    )
    days = DayRange.of_hours(start + offset, end + offset)
    user_intervals = layers.load_user_intervals(warehouse, days, _hour_bucket)
    activations = agent_activations(warehouse, days.last)
    report = materialise(
        compute_hourly_network_metrics(
            user_intervals,
            activations,
            datetime_to_epoch(start),
            datetime_to_epoch(end),
        )
    )
    warehouse.table("report/agent_network", HOURLY_PARTITION_COLUMNS).overwrite(
        report.select("*", *hour_partition("hour_start")),
        on_hours(start + offset, end + offset),
    )
    return report


def idle_terminal_recall(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """List terminals to recall because their agent has taken no payments on them for a week.

    A card payment with a null terminal ID may have used the agent's bound terminal, so that
    terminal is excluded from the recall.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    payments = layers.transactions(warehouse, DayRange.ending(run_day, IDLE_DAYS))
    active_terminals = payments.filter(
        "record_type = 'pos' AND originator_type = 'USER'"
    ).select("terminal_id", *named(user_id="originator_id"))
    bound_terminals = layers.users(warehouse).filter(
        "user_role = 'agent' AND terminal_id IS NOT NULL"
    )
    columns = ["user_id", "terminal_id", "pos_provider", "bd_id"]
    idle_terminals = filter_not_in(
        bound_terminals.select(*columns),
        active_terminals,
        "terminal_id",
        per=["user_id"],
    )
    return warehouse.publish_as_of("report/idle_terminals", idle_terminals, run_day)
