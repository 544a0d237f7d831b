"""Tests for fitted sampling rates against target token totals."""

import random
from collections import Counter

import pytest

from tallyhouse.llm.mixing import MixtureTargets, sample_mixture, fit_mixture
from tests.builders import make_frame
from tests.comparison import rows
from tests.llm.corpus import collect_by_id, documents, least_squares_totals, join_words

DOMAINS = ["web"] * 600 + ["code"] * 200 + ["math"] * 100


def make_domain_words(domain: str, seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [f"{domain}{rng.randrange(30)}" for _ in range(count)]


@pytest.fixture(scope="module")
def corpus(spark):
    texts = {
        doc_id: join_words(make_domain_words(domain, doc_id, 10 + doc_id % 30))
        for doc_id, domain in enumerate(DOMAINS)
    }
    texts |= {1_000: "web1 math1", 1_001: None, 1_002: ""}
    labels = [
        (doc_id, domain) for doc_id, domain in enumerate(DOMAINS) if doc_id % 3 == 0
    ]
    return documents(spark, texts), make_frame(
        spark, "doc_id long, domain string", labels
    )


def token_totals(mixture, weight_col: str) -> Counter:
    totals = Counter()
    for row in mixture.rates.collect():
        for domain, posterior in row.posteriors:
            totals[domain] += row[weight_col] * row.n_tokens * posterior
    return totals


def test_expected_tokens_match_targets(corpus):
    targets = MixtureTargets(
        {"web": 0.2, "code": 0.3, "math": 0.5}, max_rate=4, tokens=12_000
    )
    mixture = fit_mixture(*corpus, targets)
    target_tokens = {"web": 2_400, "code": 3_600, "math": 6_000}
    assert token_totals(mixture, "rate") == pytest.approx(target_tokens, rel=2e-3)
    assert token_totals(mixture, "copies") == pytest.approx(target_tokens, rel=0.25)
    assert mixture.expected == pytest.approx(target_tokens, rel=2e-3)

    actual = collect_by_id(mixture.rates, "domain", "rate", "posteriors", "copies")
    assert [actual[doc_id][0] for doc_id in range(len(DOMAINS))] == DOMAINS
    assert actual[0][1] < actual[1_000][1] < actual[899][1]
    assert dict(actual[1_001][2])["web"] == pytest.approx(2 / 3)
    sampled_counts = Counter(
        row.doc_id for row in sample_mixture(corpus[0], mixture).collect()
    )
    assert sampled_counts == {
        doc_id: row[3] for doc_id, row in actual.items() if row[3]
    }


def test_scarce_domain_is_fully_sampled_and_shortfall_is_redistributed(corpus):
    targets = MixtureTargets({"web": 0, "code": 0.2, "math": 0.8}, tokens=6_000)
    mixture = fit_mixture(*corpus, targets)
    rates = collect_by_id(mixture.rates, "rate")
    math_tokens = mixture.natural["math"]
    assert all(0 <= rate <= 1 for rate in rates.values())
    assert (rates[0], rates[899]) == pytest.approx((0, 1), abs=1e-3)
    assert mixture.expected["code"] == pytest.approx(6_000 - math_tokens, rel=2e-3)
    assert mixture.expected == pytest.approx(least_squares_totals(mixture, 1.0), abs=3)
    assert mixture.shortfall == pytest.approx({"math": 4_800 - math_tokens}, rel=2e-3)
    with pytest.warns(UserWarning, match="still moving"):
        assert not fit_mixture(*corpus, targets, max_steps=1).converged


def test_rare_language_or_scarce_capped_domain_does_not_shrink_mixture():
    targets = MixtureTargets(ceilings={"junk": 0.05})
    available_tokens = {"en": 8_500, "de": 1_000, "junk": 3_000}
    assert targets.token_totals(available_tokens) == pytest.approx(
        {"en": 7_550, "de": 1_000, "junk": 450}
    )
    totals_with_rare = targets.token_totals(available_tokens | {"rare": 5})
    assert totals_with_rare["rare"] == 5 and sum(
        totals_with_rare.values()
    ) == pytest.approx(9_000, abs=5)
    clean_totals = targets.token_totals(available_tokens | {"junk": 1})
    assert clean_totals["junk"] <= 1 and sum(clean_totals.values()) == pytest.approx(
        0.9 * 9_501
    )


def test_handles_many_domains_and_breaks_ties_alphabetically(spark, frame):
    domains = [f"d{index:03}-" for index in range(200)]
    texts = {
        doc_id: f"{domain}a {domain}b shared " * 40
        for doc_id, domain in enumerate(domains)
    }
    docs = documents(spark, texts | {200: "d170-a d013-a"})
    mixture = fit_mixture(
        docs, frame("doc_id long, domain string", *enumerate(domains)), MixtureTargets()
    )
    expected = {doc_id: (domain, 120) for doc_id, domain in enumerate(domains)} | {
        200: ("d013-", 2)
    }
    assert collect_by_id(mixture.rates, "domain", "n_tokens") == expected
    assert mixture.expected == pytest.approx(mixture.wanted, rel=2e-3)


def test_unlisted_domains_split_remaining_budget_and_missing_domains_are_ignored():
    targets = MixtureTargets({"junk": 0.1, "absent": 0.5}, flattening=0.5, tokens=100)
    available_tokens = {"junk": 500, "large": 400, "small": 100, "empty": 0}
    expected = {"junk": 10, "large": 60, "small": 30, "empty": 0}
    assert targets.token_totals(available_tokens) == pytest.approx(expected)
    assert MixtureTargets({"a": 1, "b": 1}).token_totals({"a": 100, "b": 900}) == {
        "a": 100,
        "b": 800,
    }


def test_handles_edge_case_rows_column_conflicts_and_no_training_examples(frame):
    schema = "doc_id long, text string, copy string, rate int"
    docs = frame(
        schema,
        *[(1, "a " * 100_000, "x", None)] * 2,
        (2, None, "x", 5),
        (None, "", "", 5),
    )
    labels_df = frame(
        "doc_id long, domain string", (1, None), (None, "web"), (2, "web")
    )
    mixture = fit_mixture(docs, labels_df, MixtureTargets())
    assert rows(mixture.rates) == [
        (1, 100_000, [], None, 1.0, 1),
        (2, 0, [], None, 1.0, 1),
    ]
    assert rows(sample_mixture(docs, mixture), "doc_id", "copy", "rate") == [
        (1, 1, None),
        (2, 1, 5),
    ]
    assert fit_mixture(docs.limit(0), labels_df, MixtureTargets()).rates.collect() == []
