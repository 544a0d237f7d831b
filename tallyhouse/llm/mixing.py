"""Resample a corpus to target domain weights using soft domain assignments.

A naive Bayes classifier, trained on a labelled table, gives each document a posterior over the
domains. A document of n tokens sampled at rate r contributes n * r * posterior expected tokens to
each domain. Projected gradient descent finds sampling rates between zero and an upper bound that
minimise the squared error against the targets. All corpus processing runs in Spark SQL.
"""

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log1p,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from tallyhouse.llm.tables import (
    Workspace,
    deduplicate_by_id,
    sample_labelled_texts,
    uniform,
    left_join_overwrite,
    split_words,
    workspace,
)
from tallyhouse.sources.filesystem import materialise

# Words are hashed into this many features. The classifier has a row for each feature and band of
# domains in which it occurs. It is broadcast while those rows stay under about 25 MB.
NUM_FEATURES = 1 << 16
_BAND, _BROADCAST_ROWS = 8, 4 * NUM_FEATURES

_PSEUDO_COUNT = 0.1
_CHECKPOINT_INTERVAL = 8

TokensByDomain = Mapping[str, float]


@dataclass(frozen=True)
class MixtureTargets:
    """Target domain weights and token budget for a mixture.

    ``weights`` fixes the token share of some domains. The others split the remainder in proportion
    to their natural size raised to the power ``flattening``. Domains without tokens are excluded,
    and shares are normalised to sum to 1. ``ceilings`` sets upper bounds on domain shares, which
    need not be reached.

    The total size is ``tokens`` if set, otherwise the fraction ``budget`` of the maximum that the
    ceilings allow. No document is sampled more than ``max_rate`` times in expectation. A domain too
    small for its share contributes all it can, and its deficit is redistributed to the others, so
    it never shrinks the mixture.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    flattening: float = 0.5
    max_rate: float = 1.0
    tokens: float | None = None
    budget: float = 0.9
    ceilings: Mapping[str, float] = field(default_factory=dict)

    def asked(self, natural: TokensByDomain) -> dict[str, float]:
        """Return the requested tokens per domain, ignoring the ``max_rate`` limit."""
        return self._divide(natural, math.inf)

    def token_totals(self, natural: TokensByDomain) -> dict[str, float]:
        """Return the target tokens per domain after redistributing small domains' deficits."""
        return self._divide(natural, self.max_rate)

    def _shares(self, natural: TokensByDomain) -> dict[str, float]:
        if (
            min([*self.weights.values(), *self.ceilings.values(), 0]) < 0
            or self.max_rate <= 0
        ):
            raise ValueError(
                "shares must not be negative, and max_rate must be positive"
            )
        non_empty = {name: size for name, size in natural.items() if size > 0}
        shares = {
            name: self.weights[name] for name in non_empty if name in self.weights
        }
        size_weights = {
            name: size**self.flattening
            for name, size in non_empty.items()
            if name not in shares
        }
        scale = max(1 - sum(shares.values()), 0) / (sum(size_weights.values()) or 1)
        shares |= {name: scale * size for name, size in size_weights.items()}
        return {name: share for name, share in shares.items() if share}

    def _admitted(self, sizes: TokensByDomain) -> float:
        """Return the largest mixture size that satisfies the ceilings without upsampling."""
        uncapped_tokens = sum(sizes.values())
        remaining_share = 1.0
        for name in sorted(
            sizes.keys() & self.ceilings, key=lambda n: self.ceilings[n] / sizes[n]
        ):
            if sizes[name] * remaining_share > self.ceilings[name] * uncapped_tokens:
                uncapped_tokens = uncapped_tokens - sizes[name]
                remaining_share = remaining_share - self.ceilings[name]
        return uncapped_tokens / remaining_share

    def _divide(self, natural: TokensByDomain, max_rate: float) -> dict[str, float]:
        shares = self._shares(natural)
        totals = dict.fromkeys(natural, 0.0)
        max_tokens = self._admitted({name: natural[name] for name in shares})
        remaining = self.budget * max_tokens if self.tokens is None else self.tokens
        caps = {name: max_rate * natural[name] for name in shares}
        for name in shares.keys() & self.ceilings:
            caps[name] = min(caps[name], natural[name], self.ceilings[name] * remaining)
        for name in sorted(shares, key=lambda domain: caps[domain] / shares[domain]):
            totals[name] = min(
                caps[name], remaining * shares[name] / sum(shares.values())
            )
            remaining -= totals[name]
            del shares[name]
        return totals


class Mixture(NamedTuple):
    """Per-document sampling ``rates``, and the natural, target and expected tokens per domain.

    ``shortfall`` maps each domain that falls below its requested share to its token deficit.
    ``converged`` is false if gradient descent hit the step limit.
    """

    rates: DataFrame
    natural: dict[str, float]
    wanted: dict[str, float]
    expected: dict[str, float]
    shortfall: dict[str, float]
    converged: bool


def fit_mixture(
    docs: DataFrame,
    labels: DataFrame,
    targets: MixtureTargets,
    max_examples: int = 50_000,
    tolerance: float = 1e-3,
    max_steps: int = 200,
    seed: int = 0,
) -> Mixture:
    """Fit sampling rates for ``docs``, training on at most ``max_examples`` rows of ``labels``.

    ``labels`` has ``doc_id`` and ``domain``: a source, a language or any other class, of any
    cardinality. The result has ``doc_id``, ``n_tokens`` (word count of the full text),
    ``posteriors``, the most likely ``domain`` (ties go to the name that sorts first), ``rate``, and
    ``copies``, a seeded sample count whose mean is the rate. Gradient descent stops when every
    total is within ``tolerance`` of its target or has stalled, or with a warning after
    ``max_steps``.

    Null and empty texts contribute no tokens; their posteriors equal the priors, which determine
    their rate. With no training examples, every rate is 1. Documents are deduplicated with
    :func:`~tallyhouse.llm.tables.deduplicate_by_id`; other columns are ignored.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    string_labels = labels.select("doc_id", col("domain").cast("string").alias("label"))
    with workspace(docs.sparkSession) as work:
        examples = work.table(sample_labelled_texts(docs, string_labels, max_examples))
        domains, scored_docs = _domain_posteriors(docs, examples, work)
        scored_docs, converged = (
            work.table(scored_docs.withColumn("rate", lit(1.0))),
            True,
        )
        natural = _expected_tokens(scored_docs, domains)
        target_tokens = targets.token_totals(natural)
        if any(natural.values()):
            initial_rate = min(
                sum(target_tokens.values()) / sum(natural.values()), targets.max_rate
            )
            scored_docs = scored_docs.withColumn("rate", lit(float(initial_rate)))
            scored_docs, converged = _optimise_rates(
                scored_docs,
                natural,
                target_tokens,
                targets.max_rate,
                tolerance,
                max_steps,
                work,
            )
        expected = _expected_tokens(scored_docs, domains)
        rates = materialise(_with_sample_counts(scored_docs, domains, seed))
    if not converged:
        warnings.warn(
            f"the rates were still moving after {max_steps} steps", stacklevel=2
        )
    requested = targets.asked(natural)
    underfilled = (
        n
        for n in requested.keys() - targets.ceilings
        if expected[n] < (1 - tolerance) * requested[n]
    )
    shortfall = {name: requested[name] - expected[name] for name in sorted(underfilled)}
    return Mixture(rates, natural, target_tokens, expected, shortfall, converged)


def sample_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each document's full row once per sampled copy, numbered from 1 in ``copy``."""
    sample_counts = mixture.rates.select("doc_id", col("copies").alias("copy"))
    sampled = left_join_overwrite(deduplicate_by_id(docs), sample_counts).filter(
        "copy > 0"
    )
    return sampled.withColumn("copy", explode(sequence(lit(1), "copy")))


def _explode_features(texts: DataFrame, key: str) -> DataFrame:
    """Return one row per word with its hashed ``feature``, or one null feature if there is none."""
    word = col("word")
    words = texts.select(key, explode_outer(split_words(col("text"))).alias("word"))
    feature = when(word.isNotNull(), pmod(F.hash(word), NUM_FEATURES))
    return words.select(key, feature.alias("feature"))


def _array_literal(values: Sequence, element_type: str) -> Column:
    return lit(list(values)).cast(f"array<{element_type}>")


def _domain_posteriors(
    docs: DataFrame, examples: DataFrame, work: Workspace
) -> tuple[list[str], DataFrame]:
    """Return the domain names and a DataFrame of ``doc_id``, ``n_tokens`` and ``shares``.

    ``shares`` holds the posteriors in domain order. A word's log probability in a domain is the
    unseen-word baseline, plus a lift if it occurs in that domain's training examples.
    """
    class_counts = dict(examples.groupBy("label").count().orderBy("label").collect())
    domain_index = (
        array_position(_array_literal(class_counts, "string"), col("label")).cast("int")
        - 1
    )
    features = _explode_features(examples.withColumn("domain", domain_index), "domain")
    feature_counts = work.table(
        features.filter("feature IS NOT NULL").groupBy("domain", "feature").count()
    )
    word_counts = dict(feature_counts.groupBy("domain").sum("count").collect())
    unseen_log_probs = [
        -math.log(word_counts.get(n, 0) / _PSEUDO_COUNT + NUM_FEATURES)
        for n in range(len(class_counts))
    ]
    log_priors = _array_literal(map(math.log, class_counts.values()), "double")

    def compute_logit(unseen_log_prob: Column, domain: Column) -> Column:
        lift = coalesce(col("lifts")[floor(domain / _BAND)][domain % _BAND], lit(0.0))
        # Words are far from independent. Without damping nearly every posterior would be 0 or 1.
        damping = sqrt(greatest("n_tokens", lit(1)))
        return (col("n_known") * unseen_log_prob + lift) / damping + log_priors[domain]

    scored = _sum_lifts(
        docs, feature_counts, min(len(class_counts), _BAND), work
    ).withColumn(
        "logits", transform(_array_literal(unseen_log_probs, "double"), compute_logit)
    )
    return list(class_counts), scored.select(
        "doc_id", "n_tokens", _softmax("logits").alias("shares")
    )


def _sum_lifts(
    docs: DataFrame, feature_counts: DataFrame, band_width: int, work: Workspace
) -> DataFrame:
    """Return each document's ``n_tokens``, in-vocabulary count ``n_known`` and ``lifts`` by band."""
    lift = log1p(col("count") / _PSEUDO_COUNT)
    lane_columns = [f"lane_{n}" for n in range(band_width or 1)]
    by_band = feature_counts.groupBy(
        "feature", floor(col("domain") / _BAND).alias("band")
    ).agg(
        *(
            F.sum(when(col("domain") % _BAND == n, lift)).alias(name)
            for n, name in enumerate(lane_columns)
        )
    )
    is_first = col("band") == F.min("band").over(Window.partitionBy("feature"))
    classifier = work.table(by_band.withColumn("is_first", is_first))
    if classifier.count() <= _BROADCAST_ROWS:
        classifier = broadcast(classifier)
    bands = collect_list(when(col("band").isNotNull(), struct("band", "sums")))
    return (
        _explode_features(docs, "doc_id")
        .join(classifier, "feature", "left")
        .groupBy("doc_id", "band")
        .agg(
            expr("count(if(NOT is_first, NULL, feature)) AS n_tokens"),
            expr("count_if(is_first) AS n_known"),
            array(*map(F.sum, lane_columns)).alias("sums"),
        )
        .groupBy("doc_id")
        .agg(F.sum("n_tokens"), F.sum("n_known"), map_from_entries(bands))
        .toDF("doc_id", "n_tokens", "n_known", "lifts")
    )


def _softmax(logits: str) -> Column:
    """Compute softmax, using ``aggregate`` finish functions to evaluate the max and sum once."""

    def normalise(max_logit: Column) -> Column:
        return aggregate(
            logits,
            lit(0.0),
            lambda total, logit: total + exp(logit - max_logit),
            lambda total: transform(
                logits, lambda logit: exp(logit - max_logit) / total
            ),
        )

    return aggregate(
        logits, lit(-math.inf), lambda acc, logit: greatest(acc, logit), normalise
    )


def _expected_tokens(
    scored_docs: DataFrame, domains: Sequence[str]
) -> dict[str, float]:
    weighted = scored_docs.selectExpr("rate * n_tokens AS tokens", "shares")
    exploded = weighted.select("tokens", posexplode("shares").alias("domain", "share"))
    totals = dict(exploded.groupBy("domain").agg(expr("sum(tokens * share)")).collect())
    return {name: totals.get(index, 0.0) for index, name in enumerate(domains)}


def _optimise_rates(
    scored_docs: DataFrame,
    natural: TokensByDomain,
    target_tokens: TokensByDomain,
    max_rate: float,
    tolerance: float,
    max_steps: int,
    work: Workspace,
) -> tuple[DataFrame, bool]:
    """Fit rates by projected gradient descent, returning the documents and a convergence flag.

    The loss is the sum of squared errors, each divided by its domain's natural size. With rates
    measured per token, its curvature is at most 1, so a step size of 1 never overshoots. Each step
    is a single pass over the data that collects one value per domain.
    """
    checkpoint, previous = None, None
    abs_tolerance = {
        name: tolerance * (target_tokens[name] or natural[name]) for name in natural
    }
    for step in range(1, max_steps + 1):
        expected = _expected_tokens(scored_docs, list(natural))
        targets_met = all(
            abs(expected[name] - target_tokens[name]) <= abs_tolerance[name]
            for name in natural
        )
        delta = (
            sum(abs(expected[name] - previous[name]) for name in natural)
            if previous
            else math.inf
        )
        if targets_met or delta <= sum(abs_tolerance.values()) / 10:
            return scored_docs, True
        errors = [
            (expected[name] - target_tokens[name]) / (size or 1)
            for name, size in natural.items()
        ]
        gradient_terms = zip_with(
            "shares",
            _array_literal(errors, "double"),
            lambda share, error: share * error,
        )
        updated_rate = aggregate(
            gradient_terms, col("rate"), lambda rate, term: rate - term
        )
        clipped_rate = least(greatest(updated_rate, lit(0.0)), lit(max_rate))
        scored_docs, previous = scored_docs.withColumn("rate", clipped_rate), expected
        if step % _CHECKPOINT_INTERVAL == 0:
            scored_docs = work.table(scored_docs)
            if checkpoint is not None:
                work.release(checkpoint)
            checkpoint = scored_docs
    return scored_docs, False


def _with_sample_counts(
    scored_docs: DataFrame, domains: list[str], seed: int
) -> DataFrame:
    names = _array_literal(domains, "string")
    argmax = array_position("shares", array_max("shares")).cast("int") - 1
    return scored_docs.select(
        "doc_id",
        "n_tokens",
        arrays_zip(names.alias("domain"), col("shares").alias("posterior")).alias(
            "posteriors"
        ),
        get(names, argmax).alias("domain"),
        "rate",
        floor(col("rate") + uniform(lit("draw"), "doc_id", seed=seed)).alias("copies"),
    )
