"""Tests for consistent weighted sampling against exact generalised Jaccard similarity."""

import math
from collections import Counter

from pyspark.sql import functions as F

from tallyhouse.llm.fingerprints import fingerprints, estimate_similarity
from tests.comparison import rows
from tests.llm.corpus import collect_by_id, documents, random_words, join_words

# Pairs of word counts. Unweighted Jaccard similarity would be 1 for the first three.
WEIGHTS = [
    ([1], [4]),
    ([30, 1, 2], [3, 10, 2]),
    ([1] * 40, [2] * 40),
    ([1] * 300 + [0] * 100 + [90], [0] * 100 + [1] * 300 + [200]),
    ([5, 0], [0, 5]),
]


def test_collision_rate_matches_generalised_jaccard_similarity(frame):
    def make_text(trial, counts):
        return join_words(
            *([f"t{trial}-{word}"] * count for word, count in enumerate(counts))
        )

    num_trials, num_samples = 100, 64
    input_rows = [
        (case, trial, side, make_text(trial, counts))
        for case, pair in enumerate(WEIGHTS)
        for trial in range(num_trials)
        for side, counts in enumerate(pair)
    ]
    docs = frame("kind int, trial int, side int, text string", *input_rows)
    pairs = fingerprints(docs, ["kind", "trial", "side"], num_samples).groupBy(
        "kind", "trial"
    )
    rates_df = pairs.agg(
        estimate_similarity(F.min("fingerprint"), F.max("fingerprint")).alias("rate")
    )
    for case, rate in rows(rates_df.groupBy("kind").avg("rate")):
        exact = sum(map(min, *WEIGHTS[case])) / sum(map(max, *WEIGHTS[case]))
        assert abs(rate - exact) <= 4 * math.sqrt(
            exact * (1 - exact) / (num_trials * num_samples)
        )


def test_pruning_does_not_change_fingerprints(spark, monkeypatch):
    texts = {
        seed: join_words(random_words(seed, 1 + seed * 3, 2 + seed**2))
        for seed in range(150)
    }
    pruned = rows(fingerprints(documents(spark, texts)))
    monkeypatch.setattr("tallyhouse.llm.fingerprints._MARGIN", math.inf)
    assert rows(fingerprints(documents(spark, texts))) == pruned


def test_long_text_is_not_truncated(spark):
    prefix, left_suffix, right_suffix = (
        random_words(seed, 60_000, 30_000) for seed in range(3)
    )
    fingerprints_df = fingerprints(
        documents(
            spark,
            {1: join_words(prefix, left_suffix), 2: join_words(prefix, right_suffix)},
        )
    )
    (rate,) = fingerprints_df.agg(
        estimate_similarity(F.min("fingerprint"), F.max("fingerprint"))
    ).first()
    left_counts = Counter(prefix + left_suffix)
    right_counts = Counter(prefix + right_suffix)
    assert (
        abs(
            rate
            - (left_counts & right_counts).total()
            / (left_counts | right_counts).total()
        )
        < 0.2
        and rate < 1
    )


def test_equal_or_empty_bags_of_words_share_fingerprints(spark):
    texts = {1: "a b a", 2: "a\na  b", 3: "a b c", 4: None, 5: "", 6: " \t"}
    actual = collect_by_id(fingerprints(documents(spark, texts)), "fingerprint")
    assert actual[1] == actual[2] and actual[4] == actual[5] == actual[6]
    assert len(set(actual.values())) == 3
    assert {len(fingerprint) for fingerprint in actual.values()} == {512}


def test_handles_duplicates_null_keys_column_conflicts_and_empty_input(frame):
    schema = "doc_id long, text string, fingerprint int, terms int, sample int"
    docs = frame(
        schema, (1, "a b", 1, 1, 1), (1, "a b", 1, 1, 1), (None, "b a", 2, 2, 2)
    )
    actual = collect_by_id(fingerprints(docs, samples=4), "fingerprint")
    assert actual == {1: actual[1], None: actual[1]}
    assert collect_by_id(fingerprints(docs, ["sample"], 4), "fingerprint") == {
        1: actual[1],
        2: actual[1],
    }
    assert fingerprints(docs.limit(0), samples=4).collect() == []
