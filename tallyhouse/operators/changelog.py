"""CDC log operators. Each change has a full row image and its position in the source log."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, row_number

from tallyhouse.functions.columns import matching_labels, named
from tallyhouse.operators.ordering import last_per_key

DeleteMode = Literal["apply", "skip", "keep"]
DELETE_MODES: tuple[DeleteMode, ...] = ("apply", "skip", "keep")

# Positions have no leading zeros, so sorting by length and then text gives numeric order.
LOG_ORDER = ("__ts_ms", "__file", "length(__pos)", "__pos")
NOT_DELETED = "__deleted <> 'true'"


def compact(
    log: DataFrame, keys: Sequence[str], deletes: DeleteMode = "apply"
) -> DataFrame:
    """Compact a change log to the latest record for each key.

    ``apply`` drops keys whose latest record is a delete. ``skip`` ignores deletes, so the key
    retains its earlier values. ``keep`` treats a delete like any other record.
    """
    if deletes not in DELETE_MODES:
        raise ValueError(f"deletes must be one of {DELETE_MODES}, not {deletes!r}")
    latest = last_per_key(
        log.filter(NOT_DELETED) if deletes == "skip" else log, keys, LOG_ORDER
    )
    return latest.filter(NOT_DELETED) if deletes == "apply" else latest


def compact_all_delete_modes(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the result of :func:`compact` for every ``delete_mode`` in one scan of the log.

    Every mode keeps a key's latest delete or latest non-delete, so only those two are candidates.
    """
    candidates = last_per_key(log, [*keys, "__deleted"], LOG_ORDER)
    newest_first = Window.partitionBy(*keys).orderBy(
        *(F.expr(expr).desc() for expr in LOG_ORDER)
    )
    modes = matching_labels(
        {"apply": f"_last AND {NOT_DELETED}", "skip": NOT_DELETED, "keep": "_last"}
    )
    ranked = candidates.withColumn("_last", row_number().over(newest_first) == 1)
    return ranked.select(explode(modes).alias("delete_mode"), *log.columns)


def filter_to_key_range(log: DataFrame, key: str, predicate: Column) -> DataFrame:
    """Filter a log to the key range of the rows matching ``predicate``, keeping all versions.

    Applying ``predicate`` directly before compaction could drop a key's latest version. A key
    range filter cannot, and it lets the scan skip most files when keys are issued in time order.
    """
    min_key, max_key = log.filter(predicate).agg(F.min(key), F.max(key)).first()
    return log.filter(col(key).between(min_key, max_key))


def bootstrap_from_snapshot(
    changes: DataFrame, snapshot: DataFrame, snapshot_ts_ms: int
) -> DataFrame:
    """Seed a change log with a full ``snapshot``. Later changes take precedence over its rows."""
    log_columns = {
        "__ts_ms": lit(snapshot_ts_ms).cast("bigint"),
        "__file": lit("0"),
        "__pos": lit("0"),
        "__deleted": lit("false"),
    }
    return changes.unionByName(snapshot.withColumns(log_columns))


def cumulative_log_stats(batch_stats: DataFrame, ingest_time: str) -> DataFrame:
    """Return new rows, cumulative row and key counts, and the latest commit per ingestion time.

    ``batch_stats`` has ``new_rows``, ``new_keys`` and the ``newest`` commit. The running totals
    are computed in a single task, which is safe because there is only one row per ingestion time.
    """
    window = Window.orderBy(ingest_time).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return batch_stats.select(
        ingest_time,
        "new_rows",
        *named(
            history_rows=F.sum("new_rows").over(window),
            history_keys=F.sum("new_keys").over(window),
            newest_ts_ms=F.max("newest").over(window),
        ),
    )
