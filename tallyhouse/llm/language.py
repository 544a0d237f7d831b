"""Language identification using unigram models over a shared, fixed vocabulary.

Each language assigns a probability to every subword piece in a public byte-level vocabulary. A
word's likelihood is the product of its piece probabilities, summed over all segmentations; the
forward algorithm computes it without enumerating them. Training uses expectation maximisation (EM)
with the forward-backward algorithm. The vocabulary itself is never modified.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from tallyhouse.llm.tables import sample_labelled_texts, with_struct_fields, workspace
from tallyhouse.llm.words import (
    LETTERS,
    WordSpans,
    binary_parts,
    normalise_texts,
    counts_to_offsets,
    iter_slices,
    extract_spans,
    struct_array,
)

UNDETERMINED = "und"

_PSEUDO_COUNT = 0.01
# Number of lattice cells, across all languages, that a task holds in memory at a time.
_LATTICE_CELLS = 4_000_000


class Lattice(NamedTuple):
    """Segmentation lattice with one ``source`` to ``target`` edge per piece occurrence.

    A byte boundary that no piece spans is a split point in every segmentation, so a word's
    likelihood factorises over the spans between such boundaries. ``stretch`` maps each edge to its
    span; ``firsts``, ``lasts`` and ``word`` give each span's first node, last node and word index.
    """

    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    stretch: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    word: np.ndarray


class PieceTrie(NamedTuple):
    """Array-backed trie. Transition i, encoded as 256 * parent + byte, leads to node i + 1."""

    steps: pd.Index
    piece_at: np.ndarray


class LanguageModel(NamedTuple):
    """Language labels, their log priors, and one column of piece probabilities per language."""

    languages: list[str]
    log_priors: np.ndarray
    probabilities: np.ndarray
    trie: PieceTrie


def build_piece_trie(pieces: list[bytes]) -> PieceTrie:
    """Build a trie from ``pieces``, which must include every single-byte piece."""
    transitions: dict[int, int] = {}
    terminal_nodes = []
    for piece in pieces:
        node = 0
        for byte in piece:
            node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
        terminal_nodes.append(node)
    piece_at = np.full(len(transitions) + 1, -1, np.int32)
    piece_at[terminal_nodes] = np.arange(len(pieces))
    return PieceTrie(pd.Index(list(transitions)), piece_at)


def fit_language_model(
    docs: DataFrame,
    pieces: list[bytes],
    max_examples: int = 40_000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns of at most ``max_examples`` documents.

    The sample is roughly balanced across languages; priors are computed from all documents.
    Documents with no id, no language or no letters are not trained on. Each EM iteration is one
    pass over the sample's distinct words and collects only one count per language and piece.
    """
    labels = docs.select("doc_id", col("lang").alias("label")).dropna()
    trie = build_piece_trie(pieces)
    with workspace(docs.sparkSession) as work:
        label_counts = work.table(labels.groupBy("label").count())
        examples = sample_labelled_texts(
            docs, labels.join(label_counts, "label"), max_examples, col("count")
        )
        word_counts = work.table(_word_counts(examples))
        doc_counts = dict(
            label_counts.join(word_counts.select("label").distinct(), "label").collect()
        )
        languages = sorted(doc_counts)
        uniform = np.full((len(pieces), len(languages)), 1 / len(pieces))
        model = LanguageModel(
            languages, np.log([doc_counts[lang] for lang in languages]), uniform, trie
        )
        for _ in range(iterations):
            piece_counts = _expected_piece_counts(word_counts, model) + _PSEUDO_COUNT
            model = model._replace(
                probabilities=piece_counts / piece_counts.sum(axis=0)
            )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole ``text``, and ``lang_score``.

    The score is that language's posterior probability; ties are broken lexicographically. Text that
    is null or has no letters gets ``und`` and 0, as does all text if the model has no languages.
    Existing columns with these names are overwritten. Rows are scored independently without a
    shuffle, so duplicate rows and nulls in other columns are preserved.
    """

    @arrow_udf("lang_pred string, lang_score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_predict_languages(texts[chunk], model) for chunk in iter_slices(texts)]
        )

    return with_struct_fields(
        docs, predict.asNondeterministic()(make_valid_utf8("text"))
    )


def word_log_likelihoods(
    words: pa.Array, trie: PieceTrie, probabilities: np.ndarray
) -> np.ndarray:
    """Return each word's log-likelihood per language, marginalised over all segmentations."""
    n_languages = probabilities.shape[1]
    log_probs = np.log(probabilities)
    log_likelihoods = np.zeros((len(words), n_languages))
    for chunk in (
        iter_slices(words, _LATTICE_CELLS // max(n_languages, 4)) if len(words) else ()
    ):
        lattice = _build_lattice(words[chunk], trie)
        langs_per_batch = max(2 * _LATTICE_CELLS // lattice.lasts[-1], 1)
        for start in range(0, n_languages, langs_per_batch):
            log_sums = _forward(lattice, log_probs[:, start : start + langs_per_batch])[
                lattice.lasts
            ]
            for lang_idx, span_scores in enumerate(log_sums.T, start):
                log_likelihoods[chunk, lang_idx] = np.bincount(
                    lattice.word, span_scores
                )
    return log_likelihoods


def _split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the text index and bytes of each whole word, lower-cased and prefixed with a space."""
    words = WordSpans(normalise_texts(texts), LETTERS)
    words.data[words.starts - 1] = ord(" ")
    return words.text_numbers(), extract_spans(words.data, words.starts - 1, words.ends)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _build_lattice(words: pa.Array, trie: PieceTrie) -> Lattice:
    """Traverse the trie from all byte offsets at once; the longest piece bounds the iterations."""
    offsets, data = binary_parts(words)
    word_ends = np.repeat(offsets[1:], np.diff(offsets))
    starts = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    length = 0
    max_ends = starts + 1
    edges = []
    while len(starts):
        nodes = trie.steps.get_indexer(256 * nodes + data[starts + length]) + 1
        length += 1
        piece = trie.piece_at[nodes]
        match_starts = starts[piece >= 0]
        max_ends[match_starts] = match_starts + length
        edges.append((match_starts, match_starts + length, piece[piece >= 0]))
        is_active = (nodes > 0) & (starts + length < word_ends[starts])
        starts = starts[is_active]
        nodes = nodes[is_active]

    span_ends = (
        np.flatnonzero(np.maximum.accumulate(max_ends) == np.arange(1, len(data) + 1))
        + 1
    )
    span_lengths = np.diff(span_ends, prepend=0)
    span_ids = np.arange(len(span_ends))
    source, target, piece = map(np.concatenate, zip(*edges))
    span = np.repeat(span_ids, span_lengths)[source]
    last_nodes = span_ends + span_ids
    word = np.searchsorted(offsets, span_ends) - 1
    return Lattice(
        source + span,
        target + span,
        piece,
        span,
        last_nodes - span_lengths,
        last_nodes,
        word,
    )


def _forward(lattice: Lattice, log_probs: np.ndarray) -> np.ndarray:
    """Return the log-sum over all paths to each node, for each column of ``log_probs``.

    Working in log space avoids underflow on long spans. Each step is vectorised across all spans.
    """
    log_sums = np.full(
        (max(lattice.firsts[-1], lattice.lasts[-1]) + 1, log_probs.shape[1]), -np.inf
    )
    log_sums[lattice.firsts] = 0
    step = np.abs(lattice.source - lattice.firsts[lattice.stretch])
    order = np.argsort(step.astype(np.min_scalar_type(step.max())), kind="stable")
    sources, targets, pieces = (edges[order] for edges in lattice[:3])
    for start, end in pairwise(counts_to_offsets(np.bincount(step))):
        incoming = log_sums.take(sources[start:end], axis=0) + log_probs.take(
            pieces[start:end], axis=0
        )
        log_sums[targets[start:end]] = np.logaddexp(
            log_sums.take(targets[start:end], axis=0), incoming
        )
    return log_sums


def _backward(lattice: Lattice, log_probs: np.ndarray) -> np.ndarray:
    source, target, piece, span, first_nodes, last_nodes, word = lattice
    return _forward(
        Lattice(target, source, piece, span, last_nodes, first_nodes, word), log_probs
    )


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.Array:
    if not model.languages:
        return struct_array(
            lang_pred=pa.repeat(UNDETERMINED, len(texts)),
            lang_score=np.zeros(len(texts)),
        )
    text_indices, words = _split_words(texts)
    words = words.dictionary_encode()
    word_scores = word_log_likelihoods(
        words.dictionary, model.trie, model.probabilities
    )
    word_ids = words.indices.to_numpy()
    text_scores = [
        np.bincount(text_indices, column.take(word_ids), len(texts))
        for column in word_scores.T
    ]
    log_joint = np.column_stack(text_scores) + model.log_priors
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
    has_letter = _has_letter(texts)
    lang_indices = np.where(has_letter, log_joint.argmax(axis=1), len(model.languages))
    return struct_array(
        lang_pred=pa.array([*model.languages, UNDETERMINED]).take(lang_indices),
        lang_score=np.where(has_letter, posterior, 0.0),
    )


def _word_counts(examples: DataFrame) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(_has_letter(batch["text"]))
            for chunk in iter_slices(batch["text"]):
                text_indices, words = _split_words(batch["text"][chunk])
                occurrences = pa.table(
                    {"label": batch["label"][chunk].take(text_indices), "word": words}
                )
                grouped = occurrences.group_by(["label", "word"], use_threads=False)
                yield from grouped.aggregate([([], "count_all")]).to_batches()

    utf8_examples = examples.withColumn("text", make_valid_utf8("text"))
    partial_counts = utf8_examples.mapInArrow(
        count_words, "label string, word binary, count_all long"
    )
    return partial_counts.groupBy("label", "word").agg(F.sum("count_all").alias("uses"))


def _expected_piece_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the expected count of each piece per language from its word counts (the E-step)."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probs = model.probabilities
        expected = np.zeros_like(model.probabilities)
        for batch in batches:
            for lang_idx, language in enumerate(model.languages):
                lang_batch = batch.filter(pc.equal(batch["label"], language))
                if lang_batch.num_rows:
                    expected[:, lang_idx] += _batch_piece_counts(
                        lang_batch, model.trie, probs[:, [lang_idx]]
                    )
        cells = np.flatnonzero(expected)
        yield pa.record_batch({"cell": cells, "uses": expected.ravel()[cells]})

    totals = (
        word_counts.mapInArrow(run_e_step, "cell long, uses double")
        .groupBy("cell")
        .sum("uses")
    )
    cells, counts = (column.to_numpy() for column in totals.toArrow().columns)
    return np.bincount(cells, counts, model.probabilities.size).reshape(
        model.probabilities.shape
    )


def _batch_piece_counts(
    batch: pa.RecordBatch, trie: PieceTrie, weights: np.ndarray
) -> np.ndarray:
    lattice = _build_lattice(batch["word"], trie)
    weights = np.log(weights)
    forward = _forward(lattice, weights)[:, 0]
    backward = _backward(lattice, weights)[:, 0]
    edge_log_probs = (
        forward[lattice.source] + weights[lattice.piece, 0] + backward[lattice.target]
    )
    edge_posteriors = np.exp(edge_log_probs - forward[lattice.lasts][lattice.stretch])
    word_counts = batch["uses"].to_numpy()[lattice.word][lattice.stretch]
    return np.bincount(lattice.piece, edge_posteriors * word_counts, len(weights))
