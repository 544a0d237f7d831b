"""Tests for fuzzy lookup against a reference edit distance, and for scoring held-out texts.

The insults and the texts containing them are synthetic test data.
"""

import math
import random
from collections import Counter
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.levenshtein import FuzzyLexicon
from tallyhouse.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from tests.comparison import rows
from tests.llm.corpus import collect_by_id, documents, random_words, join_words

INSULTS = ["dunderhead", "nitwit", "buffoon", "dullard"]
MODEL = ToxicityModel(dict.fromkeys(INSULTS, 1.0))


@cache
def edit_distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    substitution_cost = edit_distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost,
        edit_distance(one[1:], other) + 1,
        edit_distance(one, other[1:]) + 1,
    )


@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=6), st.integers(0, 2), max_size=8
    ),
    st.lists(st.text("abéc", max_size=8), max_size=20),
)
def test_fuzzy_lexicon_finds_closest_term_within_edit_limit(terms, words):
    lexicon = FuzzyLexicon(terms)
    for word in words:
        distances = ((edit_distance(word, term), term) for term in terms)
        candidates = [
            (edits, term) for edits, term in distances if edits <= terms[term]
        ]
        assert lexicon.closest(word) == min(candidates, default=None)


def test_detects_misspellings_and_distinguishes_quotes_from_abuse(spark):
    texts = {
        1: "You NITWIT, you utter buffoon!",
        2: "What a nitwit, what a buffoon.",
        3: "You n1twit, you utter b*ffoon, you dunderhed",
        4: "The post read “nitwit” and the reply read «buffoon».",
        5: "She said nitwit was an old slur.",
        6: 'A 5" nail, a stray mark and then nitwit and buffoon',
        7: "A fine morning for a walk.",
    }
    scored_df = score_toxicity(documents(spark, texts, parts=1), MODEL)
    scores = collect_by_id(scored_df, "toxicity")
    assert scores[1] > scores[2] > THRESHOLD
    assert {doc_id for doc_id in texts if scores[doc_id] >= THRESHOLD} == {1, 2, 3, 6}
    match_details = collect_by_id(
        scored_df, "n_hits", "n_misspelled", "n_mentioned", "terms"
    )
    assert match_details[3] == (3, 3, 0, ["buffoon", "dunderhead", "nitwit"])
    assert match_details[4] == (2, 0, 2, ["buffoon", "nitwit"])


def test_fitted_model_classifies_held_out_documents(spark, frame):
    rng, texts = random.Random(0), {}
    for doc_id in range(600):
        words = random_words(doc_id, 80, vocabulary=300) + ["bullard"] * (
            doc_id % 7 == 0
        )
        words += rng.choices(INSULTS, k=3) if doc_id % 5 == 0 else []
        texts[doc_id] = join_words(rng.sample(words, len(words)))
    duplicates = dict.fromkeys(
        range(1_000, 1_200, 5), "a nitwit and a buffoon in a zeppelin today"
    )
    docs = documents(spark, texts | duplicates)
    train_labels = [
        (doc_id, int(doc_id % 5 == 0))
        for doc_id in texts | duplicates
        if not 400 <= doc_id < 600
    ]
    model = fit_toxicity(
        docs, frame("doc_id long, toxic int", *train_labels, (401, None), (None, 1))
    )

    assert set(model.terms) == set(INSULTS)
    assert model.ordinary == {"bullard"}
    scores = collect_by_id(
        score_toxicity(docs.filter("doc_id BETWEEN 400 AND 599"), model), "toxicity"
    )
    assert {doc_id for doc_id in scores if scores[doc_id] >= THRESHOLD} == set(
        range(400, 600, 5)
    )


def test_learns_word_variants_from_single_occurrences(spark, frame):
    variants = [
        f"nitwit{suffix}"
        for suffix in ("s", "ted", "tery", "tish", "like", "ting", "ness")
    ]
    texts = {
        doc_id: join_words(random_words(doc_id, 40, 50), variants[doc_id : doc_id + 1])
        for doc_id in range(100)
    }
    labels = frame(
        "doc_id long, toxic int",
        *((doc_id, int(doc_id < len(variants))) for doc_id in texts),
    )
    assert set(fit_toxicity(documents(spark, texts), labels).terms) == set(variants)


def test_handles_edge_case_rows_column_collisions_and_empty_input(frame):
    long_text = join_words(random_words(0, 200_000), ["nitwit"])
    edge_cases = [(None, None, "x"), (1, "", "x"), (1, "", "x"), (2, long_text, None)]
    docs = frame("doc_id long, text string, terms string", *edge_cases)
    scored_df = score_toxicity(docs, MODEL)
    assert rows(scored_df, "doc_id", "n_words", "terms") == [
        (None, 0, []),
        (1, 0, []),
        (1, 0, []),
        (2, 200_001, ["nitwit"]),
    ]
    assert all(0 < score < THRESHOLD for (score,) in rows(scored_df, "toxicity"))
    assert score_toxicity(docs.limit(0), MODEL).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_falls_back_to_known_terms_when_a_class_is_missing(spark, frame, labels):
    docs = documents(spark, {1: "hello there"})
    model = fit_toxicity(
        docs, frame("doc_id long, toxic int", *labels), known_terms=["Nitwit"]
    )
    assert model.terms == {"nitwit": 1.0}
    assert score_toxicity(docs, model).first().toxicity < THRESHOLD


def reference_evidence(words: list[str]) -> float:
    """Compute the evidence score of a text without quotes by comparing every word to every term."""
    weighted_counts = Counter()
    weights = MODEL.weights
    for index, word in enumerate(words):
        distances = [(edit_distance(word, term), len(term) // 5) for term in INSULTS]
        before = words[max(index - 6, 0) : index]
        after = words[index : index + 7]
        factor = weights.addressed if "you" in before + after else 1
        factor = weights.reported if "said" in before else factor
        if edits := [
            distance for distance, max_edits in distances if distance <= max_edits
        ]:
            weighted_counts[word] += factor * weights.per_edit ** min(edits)
    return sum(math.log2(1 + count) for count in weighted_counts.values())


def test_scores_match_brute_force_reference(spark):
    rng = random.Random(0)
    vocabulary = [*INSULTS, "nitw1t", "dundrhed", "said", "you", *random_words(0, 12)]
    texts = {
        doc_id: rng.choices(vocabulary, k=rng.randrange(30)) for doc_id in range(200)
    }
    scored_df = score_toxicity(
        documents(spark, {k: join_words(words) for k, words in texts.items()}), MODEL
    )
    for doc_id, scores in collect_by_id(scored_df, "evidence", "toxicity").items():
        evidence = reference_evidence(texts[doc_id])
        features = (
            1,
            math.log1p(evidence),
            math.log1p(100 * evidence / (len(texts[doc_id]) + 20)),
        )
        logit = sum(
            coefficient * feature for coefficient, feature in zip(MODEL.curve, features)
        )
        assert scores == pytest.approx((evidence, 1 / (1 + math.exp(-logit))))
