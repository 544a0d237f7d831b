"""Tests for the forward algorithm against enumerated segmentations, and for held-out predictions."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import language
from tallyhouse.llm.language import (
    fit_language_model,
    identify_languages,
    build_piece_trie,
)
from tallyhouse.llm.vocabulary import rank_file_path, read_pieces
from tests.builders import make_frame
from tests.comparison import rows
from tests.llm.corpus import collect_by_id

PIECES = [
    *(bytes([byte]) for byte in range(256)),
    b"ab",
    b"ba",
    b"aab",
    b"abab",
    b"bbbbb",
]
# Syllables of three synthetic languages. The first two use the same letters.
SYLLABLES = {"aa": "ka lo mi tan es", "bb": "ak ol im nat se", "cc": "ко ро ва ми ст"}


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :])
    ]


def generate_text(lang: str, seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(syllables, k=4)) for _ in range(num_words))


@settings(deadline=None)
@given(
    st.lists(
        st.text("abc", min_size=1, max_size=10).map(str.encode), min_size=1, max_size=5
    )
)
def test_forward_and_backward_sums_cover_all_segmentations(words):
    probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    trie = build_piece_trie(PIECES)
    paths_by_word = [
        [(path, probs[path].prod(axis=0)) for path in enumerate_segmentations(word)]
        for word in words
    ]
    likelihoods = np.array([sum(prob for _, prob in paths) for paths in paths_by_word])
    assert np.allclose(
        language.word_log_likelihoods(pa.array(words), trie, probs), np.log(likelihoods)
    )

    expected = np.zeros(len(PIECES))
    for paths, likelihood in zip(paths_by_word, likelihoods):
        for path, prob in paths:
            np.add.at(expected, path, 3 * prob[0] / likelihood[0])
    word_counts = pa.record_batch({"word": words, "uses": [3] * len(words)})
    assert np.allclose(
        language._batch_piece_counts(word_counts, trie, probs[:, :1]), expected
    )


@pytest.fixture(scope="module")
def model(spark):
    langs = ["aa"] * 200 + ["bb"] * 40 + ["cc"] * 5
    training_rows = [
        (doc_id, generate_text(lang, doc_id, 30), lang)
        for doc_id, lang in enumerate(langs)
    ]
    invalid_rows = [(900, None, "xx"), (901, "123", "yy"), (902, "unlabelled", None)]
    docs = make_frame(
        spark, "doc_id long, text string, lang string", [*training_rows, *invalid_rows]
    )
    return fit_language_model(docs, read_pieces(rank_file_path()), max_examples=40)


def test_downsampling_retains_rare_language(model):
    assert model.languages == list(SYLLABLES)
    assert np.allclose(model.probabilities.sum(axis=0), 1)
    assert model.log_priors[0] - model.log_priors[1] == pytest.approx(math.log(5))


def test_classifies_short_held_out_texts(frame, model):
    langs = dict(enumerate([*SYLLABLES] * 30, start=1_000))
    texts = [
        (doc_id, generate_text(lang, doc_id, 2).upper() + "!")
        for doc_id, lang in langs.items()
    ]
    predictions_df = identify_languages(
        frame("doc_id long, text string", *texts), model
    )
    assert collect_by_id(predictions_df, "lang_pred") == langs
    assert all(
        0.5 < score <= 1
        for score in collect_by_id(predictions_df, "lang_score").values()
    )


def reference_forward_sums(
    word: bytes, piece_ids: dict[bytes, int], model
) -> np.ndarray:
    log_forward = [np.zeros(len(model.languages))]
    for end in range(1, len(word) + 1):
        suffixes = (
            (start, piece_ids.get(word[start:end]))
            for start in range(max(end - 100, 0), end)
        )
        log_probs = [
            log_forward[start] + np.log(model.probabilities[piece_id])
            for start, piece_id in suffixes
            if piece_id is not None
        ]
        log_forward.append(np.logaddexp.reduce(log_probs))
    return log_forward[-1]


def test_scores_long_and_unspaced_text_in_full_and_breaks_ties_alphabetically(frame):
    pieces = read_pieces(rank_file_path())
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
    probs = np.random.default_rng(0).uniform(1, 1.05, (len(pieces), 2)) / len(pieces)
    near_tie_model = language.LanguageModel(
        ["x", "y"], np.zeros(2), probs, build_piece_trie(pieces)
    )
    texts = [
        "достопримечательности и высокопревосходительство",
        "这是没有空格的文字" * 60,
        "a" * 2_000,
    ]
    docs = frame("doc_id long, text string", *enumerate(texts))
    for doc_id, actual in collect_by_id(
        identify_languages(docs, near_tie_model), "lang_pred", "lang_score"
    ).items():
        log_likelihoods = sum(
            reference_forward_sums(f" {w}".encode(), piece_ids, near_tie_model)
            for w in texts[doc_id].split()
        )
        posterior = 1 / (1 + math.exp(log_likelihoods.min() - log_likelihoods.max()))
        assert actual == (
            near_tie_model.languages[log_likelihoods.argmax()],
            pytest.approx(posterior, rel=1e-9),
        )
    tied_model = near_tie_model._replace(probabilities=probs[:, [0, 0]])
    assert set(
        rows(identify_languages(docs, tied_model), "lang_pred", "lang_score")
    ) == {("x", 0.5)}


def test_handles_edge_case_rows_column_conflicts_and_empty_input(frame, model):
    mixed_language_text = (
        generate_text("aa", 0, 5_000)
        + " "
        + generate_text("bb", 0, 40_000).replace(" ", "")
    )
    input_rows = [
        (None, None),
        (1, ""),
        (2, "12 ½ — ́ 😀"),
        (3, mixed_language_text),
        (4, "ко"),
        (4, "ко"),
    ]
    docs = frame("doc_id long, text string", *input_rows).selectExpr(
        "*", "7 AS lang_pred"
    )
    predictions_df = identify_languages(docs, model)
    assert [row[1] for row in rows(predictions_df, "doc_id", "lang_pred")] == [
        *["und"] * 3,
        "bb",
        "cc",
        "cc",
    ]
    assert (
        rows(predictions_df.filter("lang_pred = 'und'"), "lang_score") == [(0.0,)] * 3
    )
    assert identify_languages(docs.limit(0), model).collect() == []


def test_predicts_undetermined_without_training_examples(frame):
    docs = frame("doc_id long, text string, lang string", (1, "hello", None))
    predictions_df = identify_languages(docs, fit_language_model(docs, PIECES))
    assert rows(predictions_df, "lang_pred", "lang_score") == [("und", 0.0)]
