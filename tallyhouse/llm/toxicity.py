"""Score toxicity by fuzzy matching abusive terms and weighting them by context.

The lexicon is learned from labelled documents, and every word of a text is matched against it with
a Levenshtein automaton. Hits are down-weighted when misspelled, quoted or in reported speech, and
up-weighted when aimed at the reader. Logistic regression maps the summed evidence to a probability.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    exp,
    greatest,
    least,
    length,
    make_valid_utf8,
    substring,
    when,
)

from tallyhouse.llm.levenshtein import FuzzyLexicon
from tallyhouse.llm.tables import sample_labelled_texts, with_struct_fields, workspace
from tallyhouse.llm.words import (
    LETTERS_AND_DIGITS,
    WordSpans,
    combine_hashes,
    normalise_texts,
    list_array,
    iter_slices,
    struct_array,
)

THRESHOLD = 0.3

# English, German, French and Spanish cues for reported speech or a mere mention of a term.
REPORTING_WORDS = frozenset(
    "said says wrote writes called calling quoted quote word words term insult slur "
    "sagte schrieb nannte wort begriff dit écrit traité mot terme "
    "dijo escribió llamó palabra término".split()
)
# Second-person cues in the same languages.
ADDRESSING_WORDS = frozenset(
    "you your yourself du dich dein tu toi vous tú eres usted".split()
)

_MASK_CHARS = b"*@$!"  # Characters used to mask a letter inside a word.
_SCORES_SCHEMA = (
    "toxicity double, evidence double, n_words long, n_hits long, n_misspelled long, "
    "n_mentioned long, terms array<string>"
)
# Priors: the fraction of words that are abusive, the fraction of documents with an abusive word
# that are toxic, and logistic coefficients that flag a short text with a single plain hit.
_TERM_PRIOR = 1e-3
_TERM_PRECISION = 0.9
_PRIOR_CURVE = (-4.0, 2.0, 2.0)
_MIN_TERM_WEIGHT = 0.25
# Prefix length used to group longer words by stem, and the prior that such a group is abusive.
_STEM_LETTERS, _FAMILY_PRIOR = 5, 5e-5


@dataclass(frozen=True)
class HitWeights:
    """Multipliers applied to a hit for each edit and for context cues within ``window`` words."""

    per_edit: float = 0.6
    quoted: float = 0.2
    reported: float = 0.4
    addressed: float = 1.5
    window: int = 6


@dataclass(frozen=True)
class ToxicityModel:
    """Lower-case ``terms`` with weights up to 1, and an allowlist of ``ordinary`` near matches."""

    terms: dict[str, float]
    ordinary: frozenset[str] = frozenset()
    weights: HitWeights = field(default_factory=HitWeights)
    curve: tuple[float, ...] = _PRIOR_CURVE

    def lexicon(self) -> FuzzyLexicon:
        """Build a fuzzy lexicon allowing one edit for terms of 5-9 letters and two for longer."""
        return FuzzyLexicon({term: min(len(term) // 5, 2) for term in self.terms})


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Iterable[str] = (),
    weights: HitWeights = HitWeights(),
    max_examples: int = 100_000,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` rows of ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The lexicon contains ``known_terms`` and every word associated with the toxic examples. With no
    examples, it contains only ``known_terms`` and the coefficients are conservative defaults.
    """
    binary_labels = labels.select("doc_id", col("toxic").cast("boolean").alias("label"))
    with workspace(docs.sparkSession) as scratch:
        examples = sample_labelled_texts(docs, binary_labels, max_examples)
        examples = scratch.table(examples.withColumn("text", make_valid_utf8("text")))
        doc_freqs = scratch.table(_document_frequencies(examples))
        terms = _learn_term_weights(doc_freqs) | {
            term.lower(): 1.0 for term in known_terms
        }
        model = ToxicityModel(terms, weights=weights)
        model = replace(model, ordinary=_find_benign_near_matches(doc_freqs, model))
        scored = (
            score_toxicity(examples, model)
            .select("evidence", "n_words", "label")
            .toArrow()
        )
    return replace(
        model,
        curve=_fit_logistic_regression(
            *(column.to_numpy() for column in scored.columns)
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability that the whole ``text`` is abusive, and diagnostic columns.

    The diagnostics are ``evidence``, ``n_words``, the matched ``terms``, ``n_hits``, and the hit
    counts ``n_misspelled`` and ``n_mentioned`` (quoted or reported). Existing columns with these
    names are overwritten. Rows are scored independently without a shuffle, so duplicate rows and
    nulls in other columns pass through. Null and empty texts score like any other text with no
    hits. A word equally close to several terms matches the one that sorts first.
    """

    @arrow_udf(_SCORES_SCHEMA)
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = model.lexicon()
        for texts in batches:
            yield pa.concat_arrays(
                [
                    _score_texts(texts[chunk], model, lexicon)
                    for chunk in iter_slices(texts)
                ]
            )

    return with_struct_fields(
        docs, score_batches.asNondeterministic()(make_valid_utf8("text"))
    )


def _split_words(texts: pa.Array) -> WordSpans:
    return WordSpans(normalise_texts(texts), LETTERS_AND_DIGITS, _MASK_CHARS)


def _score_texts(
    texts: pa.Array, model: ToxicityModel, lexicon: FuzzyLexicon
) -> pa.Array:
    words = _split_words(texts)
    vocab, word_ids = words.distinct()
    vocab = vocab.view(pa.string()).to_numpy(zero_copy_only=False)
    word_weights = np.zeros(len(vocab))
    matched_terms = vocab.copy()
    for word_id, match in enumerate(map(lexicon.closest, vocab)):
        if match and vocab[word_id] not in model.ordinary:
            edits, matched_terms[word_id] = match
            word_weights[word_id] = (
                model.terms[matched_terms[word_id]] * model.weights.per_edit**edits
            )

    hits = np.flatnonzero(word_weights[word_ids])
    text_idx = np.searchsorted(words.firsts, hits, "right") - 1
    hit_word_ids = word_ids[hits]
    context_factors = _context_factors(
        words, hits, text_idx, vocab, word_ids, model.weights
    )
    # Scale term frequency sublinearly, so repeating a word adds less than using a different one.
    text_word_keys, key_idx = np.unique(
        text_idx << 32 | hit_word_ids, return_inverse=True
    )
    word_evidence = np.log2(
        1 + np.bincount(key_idx, word_weights[hit_word_ids] * context_factors)
    )
    evidence = np.bincount(text_word_keys >> 32, word_evidence, len(texts)).astype(
        float
    )

    def count_per_text(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(texts))

    text_term_pairs = sorted(
        set(
            zip(
                (text_word_keys >> 32).tolist(),
                matched_terms[text_word_keys & 0xFFFFFFFF],
            )
        )
    )
    return struct_array(
        toxicity=_predict_probability(
            _build_features(evidence, words.counts), np.array(model.curve)
        ),
        evidence=evidence,
        n_words=words.counts,
        n_hits=count_per_text(text_idx),
        n_misspelled=count_per_text(
            text_idx[matched_terms[hit_word_ids] != vocab[hit_word_ids]]
        ),
        n_mentioned=count_per_text(text_idx[context_factors < 1]),
        terms=list_array(
            pa.array([term for _, term in text_term_pairs], pa.string()),
            count_per_text(np.array([idx for idx, _ in text_term_pairs], int)),
        ),
    )


def _context_factors(
    words: WordSpans,
    hits: np.ndarray,
    text_idx: np.ndarray,
    vocab: np.ndarray,
    word_ids: np.ndarray,
    weights: HitWeights,
) -> np.ndarray:
    """Return a multiplier for each hit, based on its context window within the same text."""
    offsets = np.arange(-weights.window, weights.window + 1)
    first = words.firsts[text_idx, None]
    last = words.firsts[text_idx + 1, None] - 1
    window = np.clip(hits[:, None] + offsets, first, last)
    context_word_ids, inverse_idx = np.unique(word_ids[window], return_inverse=True)

    def match_cues(cues: frozenset[str]) -> np.ndarray:
        return np.array([word in cues for word in vocab[context_word_ids]], bool)[
            inverse_idx
        ]

    is_reported = match_cues(REPORTING_WORDS)[:, : weights.window].any(axis=1)
    is_addressed = match_cues(ADDRESSING_WORDS).any(axis=1)

    # A hit is quoted if it is enclosed in quotation marks and at least one lies in its window.
    count_quotes_before = np.flatnonzero(words.data == ord('"')).searchsorted
    quotes_before_hit = count_quotes_before(words.starts[hits])
    has_opening_quote = (
        quotes_before_hit - count_quotes_before(words.text_offsets[text_idx])
    ) % 2 == 1
    has_closing_quote = (
        count_quotes_before(words.text_offsets[text_idx + 1]) > quotes_before_hit
    )
    window_start = words.starts[window[:, 0]] - 2
    window_end = words.ends[window[:, -1]] + 2
    is_quoted = (
        has_opening_quote
        & has_closing_quote
        & (count_quotes_before(window_end) > count_quotes_before(window_start))
    )

    mention_factors = np.where(is_quoted, weights.quoted, 1.0) * np.where(
        is_reported, weights.reported, 1.0
    )
    return np.where(
        is_quoted | is_reported,
        mention_factors,
        np.where(is_addressed, weights.addressed, 1.0),
    )


def _document_frequencies(examples: DataFrame) -> DataFrame:
    """Count the ``clean`` and ``toxic`` examples that contain each ``word``.

    The toxic count is capped at the word's number of distinct contexts (neighbouring words) in
    those examples. Otherwise every word of a heavily duplicated toxic text would look abusive.
    """

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                yield from _batch_document_frequencies(
                    batch["text"][chunk], batch["label"][chunk]
                )

    partial_counts = examples.mapInArrow(
        count_frequencies, "word string, setting long, clean long, toxic long"
    )
    context_counts = partial_counts.groupBy("word", "setting").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    return context_counts.groupBy("word").agg(
        F.sum("clean").alias("clean"),
        least(F.sum("toxic"), count("setting")).alias("toxic"),
    )


def _batch_document_frequencies(
    texts: pa.Array, labels: pa.Array
) -> list[pa.RecordBatch]:
    """Count examples per word, also grouping toxic ones by the context of its first occurrence."""
    words = _split_words(texts)
    vocab, word_ids = words.distinct()
    text_idx = words.text_numbers()
    first_idx = np.unique(text_idx << 32 | word_ids, return_index=True)[1]
    text_idx = text_idx[first_idx]
    is_toxic = labels.to_numpy(zero_copy_only=False)[text_idx]
    hashes = words.hashes()
    prev_hashes = hashes[np.maximum(first_idx - 1, words.firsts[text_idx])]
    next_hashes = hashes[np.minimum(first_idx + 1, words.firsts[text_idx + 1] - 1)]
    occurrences = pa.table(
        {
            "word": word_ids[first_idx],
            "setting": pa.array(
                combine_hashes(prev_hashes, next_hashes).view(np.int64), mask=~is_toxic
            ),
            "clean": (~is_toxic).astype(np.int64),
            "toxic": is_toxic.astype(np.int64),
        }
    )
    grouped = occurrences.group_by(["word", "setting"], use_threads=False)
    counts = grouped.aggregate([("clean", "sum"), ("toxic", "sum")])
    decoded = counts.set_column(0, "word", vocab.view(pa.string()).take(counts["word"]))
    return decoded.rename_columns(occurrences.column_names).to_batches()


def _learn_term_weights(doc_freqs: DataFrame) -> dict[str, float]:
    """Estimate each word's probability of being abusive rather than following the base rate.

    Individual word forms are rare, so evidence is also pooled across words with the same stem. If
    the stem looks abusive, each form gets even prior odds and is then scored on its own counts.
    """
    toxic_total, clean_total = doc_freqs.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic_total or not clean_total:
        return {}
    base_rate = toxic_total / (toxic_total + clean_total)
    abusive_rate = base_rate + (1 - base_rate) * _TERM_PRECISION
    toxic_log_ratio = math.log(abusive_rate / base_rate)
    clean_log_ratio = math.log((1 - abusive_rate) / (1 - base_rate))
    evidence = col("toxic") * toxic_log_ratio + col("clean") * clean_log_ratio
    stem = when(length("word") > _STEM_LETTERS, substring("word", 1, _STEM_LETTERS))
    words = doc_freqs.withColumn("stem", stem)
    stem_log_odds = (F.sum(evidence) + math.log(_FAMILY_PRIOR)).alias("together")
    stem_scores = words.dropna(subset="stem").groupBy("stem").agg(stem_log_odds)
    capped_stem_log_odds = when(
        col("together").isNotNull(), least("together", evidence)
    )
    log_odds = greatest(evidence + math.log(_TERM_PRIOR), capped_stem_log_odds)
    weight = 1 / (1 + exp(-log_odds))
    candidates = words.filter(evidence > 0).join(stem_scores, "stem", "left")
    terms = candidates.filter(weight >= _MIN_TERM_WEIGHT).select("word", weight)
    return dict(sorted(terms.collect()))


def _find_benign_near_matches(
    doc_freqs: DataFrame, model: ToxicityModel
) -> frozenset[str]:
    """Find words that fuzzy match a term but are too common in clean text to be misspellings."""

    @arrow_udf("boolean")
    def is_near_match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find_closest = model.lexicon().closest
        for words in batches:
            mask = [
                word not in model.terms and bool(find_closest(word))
                for word in words.to_pylist()
            ]
            yield pa.array(mask, pa.bool_())

    benign_matches = doc_freqs.filter("clean >= 2 AND clean >= toxic").filter(
        is_near_match("word")
    )
    return frozenset(row.word for row in benign_matches.select("word").collect())


def _build_features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build the feature matrix: intercept, log evidence and log density per hundred words."""
    density = 100 * evidence / (n_words + 20)
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.log1p(density)]
    )


def _predict_probability(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -features @ coefficients))


def _fit_logistic_regression(
    evidence: np.ndarray, n_words: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit logistic regression with damped Newton steps, L2-regularised towards the prior."""
    order = np.lexsort([evidence, n_words, labels])
    features = _build_features(evidence[order], n_words[order])
    labels = labels[order]
    coefficients = prior = np.array(_PRIOR_CURVE)
    for _ in range(100):
        probabilities = _predict_probability(features, coefficients)
        gradient = features.T @ (probabilities - labels) + (coefficients - prior)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return tuple(coefficients.tolist())
