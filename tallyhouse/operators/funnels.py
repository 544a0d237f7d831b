"""Funnels whose steps must happen in order."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from tallyhouse.functions.columns import named


def match_funnel_steps(
    events: DataFrame, keys: Sequence[str], num_steps: int
) -> DataFrame:
    """Return the matched funnel steps for each key, with ``gap_secs`` since the previous step.

    ``events`` has a 1-based ``step`` and its time in ``second``; repeated steps use the latest.
    All of a key's steps match if they run in order from step 1 to its highest with none skipped.
    Otherwise only step 1 matches. One aggregation reduces any number of events to one row per key.
    """
    steps = range(1, num_steps + 1)
    latest = {f"_at_{n}": f"max(second) FILTER (WHERE step = {n})" for n in steps}
    step_times = events.groupBy(*keys).agg(*named(**latest))

    order_checks = (
        expr(f"_at_{n} IS NULL OR _at_{n - 1} <= _at_{n}") for n in steps[1:]
    )
    flagged = step_times.withColumn("_in_order", reduce(and_, order_checks, lit(True)))
    candidates = [
        struct(
            *named(
                step=str(n),
                gap_secs=f"_at_{n} - _at_{n - 1}" if n > 1 else "bigint(NULL)",
                _counts=f"_at_{n} IS NOT NULL AND ({n} = 1 OR _in_order)",
            )
        )
        for n in steps
    ]
    return (
        flagged.select(*keys, inline(array(*candidates)))
        .filter("_counts")
        .drop("_counts")
    )
