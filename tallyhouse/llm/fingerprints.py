"""Document fingerprints using consistent weighted sampling (Ioffe, 2010) in pure Spark SQL.

Each text is a bag of words weighted by term frequency. For every sample, each term draws
r and c from Gamma(2, 1) and b from Uniform(0, 1), seeded by the term and the sample only. With
t = floor(ln(weight) / r + b), the sample is the pair (term, t) that minimises
c / exp(r * (t - b + 1)). Two texts match on a sample with probability equal to their generalised
Jaccard similarity: the sum of the per-term minimum weights over the sum of the maximum weights.
"""

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_prepend,
    array_remove,
    arrays_zip,
    col,
    exp,
    floor,
    get,
    inline_outer,
    length,
    lit,
    ln,
    lower,
    lpad,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.tables import split_words

_DIGITS = 8  # Hex digits per sample in a fingerprint.

# Prune a draw only if it exceeds the upper bound by this factor, which covers all rounding error.
_MARGIN = 1.0001


def fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = 64, seed: int = 0
) -> DataFrame:
    """Return the ``keys`` columns and ``fingerprint``, a string of eight hex digits per sample.

    ``text`` is never truncated. Null, empty and blank texts share one fingerprint, distinct from
    all others. Rows with equal keys, including null keys, are merged using each word's maximum
    count, so duplicate rows do not affect the result. Other columns are ignored.

    Term frequencies are computed within each row, and only the minimum draws are shuffled. Draws
    that must exceed that of the most frequent term are pruned, which never changes the minimum.
    """
    rng = random.Random(seed)
    salts = lit([rng.getrandbits(63) for _ in range(samples)])
    draws = _candidate_samples(_weighted_terms(docs, keys), salts)
    draws = draws.groupBy(*_key_names(keys), "sample").agg(F.min("draw").alias("draw"))
    min_draws = [F.min(when(col("sample") == n, col("draw"))) for n in range(samples)]
    sample_hashes = transform(
        array(*min_draws),
        lambda draw: lpad(F.hex(draw.bitwiseAND(0xFFFFFFFF)), _DIGITS, "0"),
    )
    fingerprint = lower(array_join(sample_hashes, "", "0" * _DIGITS))
    return draws.groupBy(*_key_names(keys)).agg(fingerprint).toDF(*keys, "fingerprint")


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the similarity of two fingerprints as their fraction of matching samples."""
    left, right = unhex(left), unhex(right)
    width = lit(_DIGITS // 2)

    def match_fraction(pair: Column) -> Column:
        starts = sequence(lit(1), length(pair[0]), width)
        matches = F.filter(
            starts, lambda i: pair[0].substr(i, width) == pair[1].substr(i, width)
        )
        return size(matches) / size(starts)

    # The outer lambda binds the decoded bytes, so that they are not decoded again for each sample.
    return transform(array(array(left, right)), match_fraction)[0]


def _key_names(keys: Sequence[str]) -> list[str]:
    return [f"key_{i}" for i in range(len(keys))]


def _weighted_terms(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run-length encode each text's sorted word hashes as ``runs``; ``heaviest`` is the longest."""
    key_cols = _key_names(keys)
    tokenised = docs.select(*keys, split_words(col("text"))).toDF(*key_cols, "words")
    words_or_blank = when(size("words") > 0, col("words")).otherwise(array(lit("")))
    sorted_hashes = sort_array(transform(words_or_blank, lambda word: xxhash64(word)))
    terms = col("terms")
    run_ends = transform(
        terms, lambda term, i: when(term == get(terms, i + 1), 0).otherwise(i + 1)
    )
    run_starts = F.slice(array_prepend("end", 0), 1, size("end"))
    weights = zip_with(
        "end", run_starts, lambda end, start: (end - start).cast("double")
    )
    runs = arrays_zip(weights.alias("weight"), array_distinct(terms).alias("term"))
    return (
        tokenised.select(*key_cols, sorted_hashes.alias("terms"))
        .withColumn("end", array_remove(run_ends, 0))
        .select(*key_cols, runs.alias("runs"))
        .withColumn("heaviest", array_max("runs"))
    )


def _candidate_samples(weighted_terms: DataFrame, salts: Column) -> DataFrame:
    """Return each term's unpruned draws, packed so that ``min`` selects the sample.

    The high bits hold the draw's value and the low bits hold its sample hash.
    """
    samples = weighted_terms.select("*", posexplode(salts).alias("sample", "salt"))
    upper_bounds = _with_weighted_sample(
        _with_random_bits(samples.select("*", "heaviest.*"))
    ).select(*samples.columns, (exp("log_value") * _MARGIN).alias("to_beat"))
    # Referencing ``to_beat`` in the generator makes Spark evaluate it before the generator's loop.
    # With a non-outer generator, the optimiser would recount the words to filter out empty arrays.
    upper_bound = col("to_beat")
    weight = col("weight")
    terms = upper_bounds.select("*", inline_outer(when(upper_bound > 0, col("runs"))))

    u1, _, u3 = _uniform_variates()
    lower_bound = (1 - u1) * when(weight == 1, 1.0).otherwise(u3 / weight)
    # Use null-safe equality, or the optimiser would recount the words to null-check ``to_beat``.
    is_candidate = ~(lower_bound > upper_bound).eqNullSafe(True)
    # ``log_value`` lies well within (-64, 64), so the quantised value fits in 31 bits.
    value_bits = floor((col("log_value") + 64) * (1 << 24))
    sample_hash = shiftrightunsigned(xxhash64("bits", "t"), 32)
    draws = _with_weighted_sample(_with_random_bits(terms).filter(is_candidate))
    return draws.withColumn("draw", shiftleft(value_bits, 32).bitwiseOR(sample_hash))


def _with_random_bits(terms: DataFrame) -> DataFrame:
    return terms.withColumn("bits", xxhash64(col("term").bitwiseXOR(col("salt"))))


def _with_weighted_sample(terms: DataFrame) -> DataFrame:
    """Add ``t`` and ``log_value``, computed from each term's ``weight`` and 64 random ``bits``.

    The sum of two exponential variates is Gamma(2, 1), and the ratio of either to the sum is
    uniform and independent of the sum. Applying this twice gives c, r and b from three uniform
    variates, such that the first exponential is the value for a term of weight 1. The value stays
    the same, with t = 0, until the weight reaches c divided by that exponential.

    Logarithms dominate the cost, so each has its own column and is evaluated only when needed.
    """
    u1, u2, u3 = _uniform_variates()
    weight, base_value, c, r, t = map(col, ("weight", "once", "c", "r", "t"))
    return (
        terms.withColumn("once", -ln(u1))
        .withColumn("c", when(weight > 1, -ln(u1 * u2)))
        .withColumn(
            "r", when(weight * base_value >= c, -ln(base_value / c * u3)).otherwise(0.0)
        )
        .withColumn("t", when(r > 0, floor(ln(weight / u3) / r)).otherwise(0))
        .withColumn("log_value", ln(base_value) - r * t)
    )


def _uniform_variates() -> tuple[Column, Column, Column]:
    bits = col("bits")
    return (
        _uniform_from_bits(bits, 32, 32),
        _uniform_from_bits(bits, 16, 16),
        _uniform_from_bits(bits, 0, 16),
    )


def _uniform_from_bits(bits: Column, shift: int, width: int) -> Column:
    """Convert ``width`` of the 64 random bits to a uniform variate in the open interval (0, 1)."""
    return (
        shiftrightunsigned(bits, shift).bitwiseAND((1 << width) - 1) + 0.5
    ) * 2.0**-width
