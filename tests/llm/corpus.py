"""Test corpus builders and reference implementations. All text is synthetic."""

import random
from collections.abc import Iterable, Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.mixing import Mixture
from tests.builders import make_frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(
    spark: SparkSession, texts: Mapping[int, str | None], parts: int = 3
) -> DataFrame:
    """Create English documents from an ID-to-text mapping, split into ``parts`` partitions."""
    rows = [
        (doc_id, text, "en", "web", text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    return make_frame(spark, DOCUMENT_SCHEMA, rows).repartition(parts)


def random_words(seed: int, num_words: int, vocabulary: int = 5_000) -> list[str]:
    """Generate random words, deterministically for a given ``seed``."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def join_words(*sequences: Iterable[str]) -> str:
    """Join word sequences into one space-separated string."""
    return " ".join(word for sequence in sequences for word in sequence)


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Map the first column of ``df`` to the value, or tuple of values, of ``columns``."""
    rows = df.select(df.columns[0], *columns).collect()
    assert len({row[0] for row in rows}) == len(rows), "an id is repeated"
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def least_squares_totals(mixture: Mixture, max_rate: float) -> dict[str, float]:
    """Compute least-squares token totals by exact coordinate descent on bounded document rates."""
    rows = mixture.rates.filter("n_tokens > 0").collect()
    tokens = np.array(
        [[row.n_tokens * posterior for _, posterior in row.posteriors] for row in rows]
    )
    baseline, target = (
        np.array([*totals.values()]) for totals in (mixture.natural, mixture.wanted)
    )
    rates, residuals = np.zeros(len(tokens)), -target
    for _ in range(200):
        for i, doc_tokens in enumerate(tokens):
            optimal_rate = rates[i] - (doc_tokens / baseline) @ residuals / (
                (doc_tokens / baseline) @ doc_tokens
            )
            delta = min(max(optimal_rate, 0), max_rate) - rates[i]
            rates[i] += delta
            residuals = residuals + delta * doc_tokens
    return dict(zip(mixture.wanted, rates @ tokens))
