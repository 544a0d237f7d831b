"""Feed outage alerts, triggered by a clock rather than by incoming rows.

The state of each series is the set of gaps between its non-empty buckets. New rows can only split
or shrink gaps, and the clock only determines how much of each gap has elapsed. Both operations are
order-independent and idempotent, so late data corrects alerts and a replayed batch has no effect.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lead,
    lit,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.clock import TEN_MINUTES, epoch_day
from tallyhouse.functions.columns import named
from tallyhouse.functions.days import DayRange, local_date
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.manifest import ManifestTable
from tallyhouse.sources.table import Table, on_days
from tallyhouse.streaming.buckets import start_batches

OUTAGE_PARTITION_COLUMNS = ("state", "dt")

# Sentinels for the start of the gap before a series' first row and the end of the gap after its last.
_ALWAYS, _NEVER = -(2**63), 2**63 - 1


def create_heartbeat_stream(spark: SparkSession, grace_secs: int = 60) -> DataFrame:
    """Stream wall-clock time as ``clock``, minus ``grace_secs`` to allow for ingestion latency."""
    heartbeats = spark.readStream.format("rate").option("numPartitions", 1).load()
    return heartbeats.select((unix_seconds("timestamp") - grace_secs).alias("clock"))


def split_gaps(
    gaps: DataFrame,
    active_buckets: DataFrame,
    series_keys: Sequence[str],
    width_secs: int,
) -> DataFrame:
    """Subtract ``active_buckets`` from the (``since``, ``until``) intervals in ``gaps``.

    Both inputs are sorted into one timeline per series, whose size is bounded by the time range
    covered. A series with no existing gaps is new and starts with a single unbounded gap.
    """
    new_series = (
        active_buckets.select(*series_keys)
        .distinct()
        .join(gaps, list(series_keys), "anti")
    )
    unbounded_gap = {"since": lit(_ALWAYS), "until": lit(_NEVER)}
    all_gaps = union_by_name(gaps, new_series.withColumns(unbounded_gap))
    timeline = union_by_name(
        all_gaps.withColumn("at", col("since")),
        active_buckets.select(
            *series_keys,
            *named(at="bucket_start", since=f"bucket_start + {width_secs}"),
        ),
    )
    window = Window.partitionBy(*series_keys).orderBy("at", "since")
    end_bounds = {
        "until": F.max("until").over(window),
        "next_at": lead("at").over(window),
    }
    segments = timeline.withColumns(end_bounds).filter("at < until")
    trimmed_gaps = segments.selectExpr(
        *series_keys, "since", "least(until, next_at) AS until"
    )
    return trimmed_gaps.filter("since < until")


@dataclass(frozen=True)
class OutageMonitor:
    """Maintains one alert in ``table`` per run of consecutive empty buckets in each series.

    The ``expected`` series are monitored from ``since`` (epoch seconds), and any others from their
    first row. An alert escalates to level 2 once it has lasted ``escalate_after`` buckets.
    """

    table: Table
    series: Sequence[str]
    expected: Sequence[Sequence[str]]
    since: int
    width_secs: int = TEN_MINUTES
    escalate_after: int = 4

    def start(
        self,
        active_buckets: DataFrame,
        checkpoint: str,
        heartbeats: DataFrame | None = None,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start monitoring a stream of series keys and ``bucket_start`` values.

        The optional ``heartbeats`` stream supplies ``clock`` values and keeps triggering
        micro-batches when all feeds are down.
        """
        events = active_buckets.withColumn("clock", lit(None).cast("bigint"))
        stream = events if heartbeats is None else union_by_name(events, heartbeats)
        return start_batches(stream, self.advance, checkpoint, trigger_interval)

    def tick(self, clock: int) -> None:
        """Advance the clock to ``clock`` (epoch seconds) without adding any data."""
        null_keys = (lit(None).cast("string").alias(name) for name in self.series)
        heartbeat = named(bucket_start="bigint(NULL)", clock=f"bigint({clock})")
        self.advance(self.table.spark.range(1).select(*null_keys, *heartbeat))

    def advance(self, batch: DataFrame) -> None:
        """Apply a batch of rows and heartbeats in one commit. The clock never moves backwards.

        Gaps are partitioned by end date, so only those that are still open or end after the batch's
        earliest row are read.
        """
        manifest = ManifestTable.open(self.table)
        is_first_batch = "clock" not in manifest.facts
        previous_clock = manifest.facts.get("clock", self.since)
        events = batch.filter(
            f"bucket_start >= {self.since} OR clock IS NOT NULL"
        ).distinct()
        try:
            min_bucket, max_clock = (
                events.persist().agg(F.min("bucket_start"), F.max("clock")).first()
            )
            clock = max(
                previous_clock, (max_clock or 0) // self.width_secs * self.width_secs
            )
            if min_bucket is None and clock == previous_clock and not is_first_batch:
                return
            scope = on_days(
                DayRange(local_date(min(min_bucket or previous_clock, previous_clock)))
            )
            initial_gaps = self._expected_silences()
            gaps = (
                initial_gaps
                if is_first_batch
                else manifest.read(initial_gaps.schema, scope)
            )
            active_buckets = events.dropna(subset="bucket_start")
            remaining_gaps = split_gaps(
                gaps, active_buckets, self.series, self.width_secs
            )
            manifest.commit(
                manifest.draft(self._judged(remaining_gaps, clock)), scope, clock=clock
            )
        finally:
            events.unpersist()

    def alerts(self) -> DataFrame:
        """Return one row per outage as of the clock, with ``is_open`` set for ongoing outages."""
        schema = (
            self._judged(self._expected_silences(), 0)
            .drop("until", *OUTAGE_PARTITION_COLUMNS)
            .schema
        )
        raised_alerts = ManifestTable.open(self.table).read(
            schema, lambda partition: partition["state"] == "raised"
        )
        return raised_alerts.withColumnRenamed("since", "outage_start")

    def _expected_silences(self) -> DataFrame:
        expected_series = inline(
            array(*(struct(*map(lit, values)) for values in self.expected))
        )
        gap_bounds = named(since=f"bigint({self.since})", until=lit(_NEVER))
        return self.table.spark.range(1).select(
            expected_series.alias(*self.series), *gap_bounds
        )

    def _judged(self, gaps: DataFrame, clock: int) -> DataFrame:
        """Add alert columns, raising an alert for each gap that started before ``clock``.

        The gap before the first row of a series not in ``expected`` never raises an alert.
        """
        is_raised = f"since >= {self.since} AND since < {clock}"
        escalation_secs = self.escalate_after * self.width_secs
        return gaps.select(
            "*",
            *named(
                outage_end=f"if({is_raised}, least(until, {clock}), NULL)",
                silent_buckets=f"int((outage_end - since) div {self.width_secs})",
                alert_level=f"1 + int(silent_buckets >= {self.escalate_after})",
                escalated_at=f"if(alert_level = 2, since + {escalation_secs}, NULL)",
                is_open=f"until >= {clock}",
                state=f"if({is_raised}, 'raised', 'waiting')",
                dt=when(col("until") < clock, epoch_day("until")).otherwise(date.max),
            ),
        )
