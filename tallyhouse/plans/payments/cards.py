"""Card payment reporting: outcomes by gateway and issuing bank, and terminal activity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, posexplode

from tallyhouse.functions.columns import (
    UNKNOWN,
    decode,
    named,
    or_default,
    fill_unknown,
)
from tallyhouse.functions.days import ALL_DAYS, DayRange
from tallyhouse.functions.text import decrypt_prefix, secret
from tallyhouse.operators.cubes import ALL, Sets, build_distinct_cube
from tallyhouse.operators.joins import enrich, union_by_name
from tallyhouse.plans import layers
from tallyhouse.plans.settings import RUN_DAY
from tallyhouse.plans.warehouse import Warehouse

# Lookups from card number prefix (BIN) to issuing bank, and from gateway response code to class.
ISSUER_DIGITS = 6
ISSUERS = {("990001", "990002"): "bank_a", "990003": "bank_b", "990004": "bank_c"}
RESPONSE_CLASSES = {"00": "approved", ("51", "55"): "customer", ("91", "96"): "bank"}

# Spark redacts settings with "secret" in their name.
CARD_KEY_SETTING = "spark.tallyhouse.card.secret"

TERMINAL_DIMENSIONS = ["provider", "state_name", "order_status"]
ACTIVE_TERMINAL_GROUPING_SETS = [
    ["provider"],
    ["provider", "order_status"],
    ["provider", "state_name", "order_status"],
    ["state_name", "order_status"],
    ["state_name"],
    ["order_status"],
    [],
]


def summarise_channel_outcomes(transactions: DataFrame, card_key: str) -> DataFrame:
    """Aggregate card payments by day, gateway, issuing bank, status and response class.

    Card numbers are decrypted only inside the issuer lookup expression, so the plaintext is never
    shuffled or stored. The key does not appear in query plans.
    """
    decryption_key = secret(transactions.sparkSession, card_key)
    issuer_digits = decrypt_prefix("card_no_encrypted", decryption_key, ISSUER_DIGITS)
    channel_columns = named(
        provider=or_default("provider", UNKNOWN),
        issuer=decode("issuer_digits", ISSUERS, UNKNOWN),
        order_status="order_status",
        response_class=decode("response_code", RESPONSE_CLASSES, "other"),
    )
    return (
        transactions.filter("record_type IN ('card_topup', 'cash_to_card')")
        .withColumn("issuer_digits", issuer_digits)
        .groupBy("dt", *channel_columns)
        .agg(*named(transactions="count(*)", amount="sum(amount)"))
    )


def card_channel_outcomes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
    card_key: str | None = None,
) -> DataFrame:
    """Report card payment outcomes by gateway and bank, with failures classified by cause.

    ``card_key`` defaults to the value of the ``spark.tallyhouse.card.secret`` setting.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    decryption_key = card_key or spark.conf.get(CARD_KEY_SETTING, None)
    if not decryption_key:
        raise ValueError(f"give card_key or set {CARD_KEY_SETTING}")
    outcomes = summarise_channel_outcomes(
        layers.transactions(warehouse, days), decryption_key
    )
    return warehouse.publish("report/card_channels", outcomes, days)


def get_terminal_usage(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Return distinct agent-terminal pairs with payments, per day and ``TERMINAL_DIMENSIONS``."""
    usage = (
        transactions.filter("record_type = 'pos' AND originator_type = 'USER'")
        .select(
            "dt",
            "provider",
            "order_status",
            "terminal_id",
            *named(user_id="originator_id"),
        )
        .distinct()
    )
    return enrich(usage, users.select("user_id", "state_name"), ["user_id"])


def count_terminals_and_agents(
    df: DataFrame, keys: list[str], dimensions: list[str], grouping_sets: Sets = None
) -> DataFrame:
    """Count distinct ``terminals`` and ``agents`` per ``keys`` and grouping set of ``dimensions``.

    Both IDs are unpivoted into one entity column and deduplicated before grouping set expansion.
    """
    dimension_columns = {name: fill_unknown(name, blank=True) for name in dimensions}
    exploded_ids = posexplode(array("terminal_id", col("user_id").cast("string")))
    entities = df.select(
        *keys, *named(**dimension_columns), exploded_ids.alias("is_agent", "entity")
    ).distinct()
    count_conditions = {"terminals": "is_agent = 0", "agents": "is_agent = 1"}
    total_labels = dict.fromkeys(dimensions, ALL)
    return build_distinct_cube(
        entities, keys, total_labels, "entity", count_conditions, sets=grouping_sets
    )


def terminal_activity(
    transactions: DataFrame, users: DataFrame, run_day: date
) -> DataFrame:
    """Count daily active terminals and agents, and those bound as of ``run_day``."""
    active = get_terminal_usage(transactions, users).withColumn("kind", lit("active"))
    bound = users.filter("user_role = 'agent' AND terminal_id IS NOT NULL").withColumns(
        {"kind": lit("bound"), "dt": lit(run_day), "provider": col("pos_provider")}
    )
    keys = ["kind", "dt"]
    return union_by_name(
        count_terminals_and_agents(
            active, keys, TERMINAL_DIMENSIONS, ACTIVE_TERMINAL_GROUPING_SETS
        ),
        count_terminals_and_agents(bound, keys, ["provider", "state_name"]),
    ).fillna({"order_status": ALL})


def terminal_activity_cube(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days: DayRange = ALL_DAYS,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Publish a cube comparing the card terminals bound to agents with those in active use.

    Only the current terminal bindings are available, so they are dated ``run_day``.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    transactions = layers.transactions(warehouse, days)
    users = layers.users(warehouse)
    activity = terminal_activity(transactions, users, run_day)
    return warehouse.publish("report/terminal_activity", activity, days)
