"""Tests for prefix-doubling substring deduplication against a brute-force window scan."""

import random
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import substrings
from tallyhouse.llm.substrings import longest_repeats, remove_repeats
from tallyhouse.llm.tables import Workspace
from tests.comparison import rows
from tests.llm.corpus import collect_by_id, documents, random_words, join_words


def reference_substring_dedup(texts: dict, window: int) -> dict:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        words, removed = (texts[doc_id] or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        remaining = [word for index, word in enumerate(words) if index not in removed]
        results[doc_id] = (len(words), len(removed), remaining)
    return results


def make_overlapping_texts(count: int) -> dict:
    """Build texts from overlapping fragments of a few passages, keyed by random IDs."""
    rng = random.Random(1)
    passages = [random_words(seed, 90) for seed in range(4)]

    def make_fragment():
        start = rng.randrange(60)
        shared = rng.choice(passages)[start : start + rng.randrange(3, 45)]
        return [*shared, *random_words(rng.random(), rng.randrange(30), vocabulary=2)]

    ids = rng.sample(range(-(2**40), 2**40), count)
    return {
        doc_id: join_words(*(make_fragment() for _ in range(rng.randrange(4))))
        for doc_id in ids
    }


@pytest.mark.parametrize(
    ("window", "fan_out"), [(20, 512), (3, 512), (27, 512), (10, 2), (37, 512)]
)
def test_remove_repeats_matches_reference(spark, monkeypatch, window, fan_out):
    monkeypatch.setattr(substrings, "FAN_OUT", fan_out)
    texts = make_overlapping_texts(60) | {
        1: None,
        2: "",
        3: "x " * 50,
        4: join_words(random_words(9, 40_000) * 2),
    }
    results = collect_by_id(
        remove_repeats(documents(spark, texts), window), "n_words", "n_removed", "text"
    )
    actual = {
        doc_id: (n, removed, (text or "").encode().split())
        for doc_id, (n, removed, text) in results.items()
    }
    assert actual == reference_substring_dedup(texts, window)


def test_preserves_whitespace_in_remaining_text(spark):
    texts = {1: "a b é c", 2: " x\n\na\tb é  c\r\ny  z ", 3: "A b é c", 4: None}
    actual = collect_by_id(
        remove_repeats(documents(spark, texts), 3), "text", "removed_spans"
    )
    assert actual == {doc_id: (text, []) for doc_id, text in texts.items()} | {
        2: (" x\n\ny  z ", [(1, 4)])
    }


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(frame):
    schema = "doc_id long, text string, n_words string, bucket int"
    docs = frame(
        schema,
        *[(1, "a b", "old", None)] * 2,
        (None, "a b", "", 1),
        (2, "a b", None, 2),
    )
    actual = rows(
        remove_repeats(docs, 2), "doc_id", "text", "n_words", "n_removed", "bucket"
    )
    assert actual == [(1, "a b", 2, 0, None), (2, "", 2, 2, 2)]
    assert remove_repeats(docs.limit(0)).collect() == []


def test_handles_edge_case_rows_and_repeat_ending_at_first_level(frame):
    schema = "doc_id long, text string"
    passage = random_words(1, 20)
    whole = join_words(passage)
    half = join_words(passage[:10], random_words(2, 10))
    edge_cases = [
        (None, whole),
        (1, None),
        (2, ""),
        (3, whole),
        (3, whole),
        (4, None),
        (4, whole),
    ]
    actual = rows(
        remove_repeats(frame(schema, *edge_cases, (5, half))),
        "doc_id",
        "text",
        "n_removed",
    )
    assert actual == [
        (1, None, 0),
        (2, "", 0),
        (3, whole, 0),
        (4, "", 20),
        (5, half, 0),
    ]
    unchanged_df = remove_repeats(frame(schema, (1, whole), (2, half)))
    assert rows(unchanged_df, "text", "n_removed") == sorted([(whole, 0), (half, 0)])


def test_remove_repeats_materializes_only_required_windows(spark, monkeypatch):
    levels, original_table = [], Workspace.table

    def capture_table(work, batches):
        stored_df = original_table(work, batches)
        levels.append(substrings._unpack_batches(stored_df.toArrow()))
        return stored_df

    monkeypatch.setattr(Workspace, "table", capture_table)
    duplicate_text = join_words(random_words(1, 30))
    deduplicated_df = remove_repeats(
        documents(spark, {1: duplicate_text, 2: duplicate_text})
    )
    assert collect_by_id(deduplicated_df, "n_removed") == {1: 0, 2: 30}
    half_windows, duplicate_windows = levels
    assert sorted(half_windows[["doc_id", "start"]].tolist()) == [
        (doc_id, start) for doc_id in (1, 2) for start in range(21)
    ]
    assert sorted(duplicate_windows[["doc_id", "start", "name"]].tolist()) == [
        (2, start, 0) for start in range(11)
    ]


def test_longest_repeats_doubles_window_until_no_repeats_remain(spark):
    texts = make_overlapping_texts(20) | {1: join_words(random_words(7, 100))}
    expected = {}
    for length in (5, 10, 20, 40, 80):
        ngrams_by_id = {
            doc_id: list(zip(*(text.split()[shift:] for shift in range(length))))
            for doc_id, text in texts.items()
        }
        counts = Counter(ngram for ngrams in ngrams_by_id.values() for ngram in ngrams)
        expected |= {
            doc_id: length
            for doc_id, ngrams in ngrams_by_id.items()
            if any(counts[ngram] > 1 for ngram in ngrams)
        }
    assert (
        collect_by_id(longest_repeats(documents(spark, texts)), "repeat_words")
        == expected
    )
    assert max(expected.values()) >= 20


def test_skewed_window_is_distributed_across_all_buckets():
    windows = np.zeros(8_000, substrings._WINDOW_DTYPE)
    windows["doc_id"] = np.arange(len(windows))
    batches = substrings._partition_by_hash(
        windows, windows["name"], substrings._Routes(16, 1)
    )
    sizes = batches["windows"].to_pylist()
    assert len(sizes) == 16 and max(sizes) < 600


@pytest.mark.parametrize("buckets", [100, 250_000, 25_000_000])
def test_batches_per_slice_are_bounded_by_fan_out(buckets):
    windows = np.zeros(50_000, substrings._WINDOW_DTYPE)
    routes = substrings._Routes.to_at_least(buckets)
    windows["name"] = np.random.default_rng(0).integers(
        2**64, size=len(windows), dtype=np.uint64
    )
    batches = substrings._partition_windows(windows, windows["name"], routes)
    assert buckets <= routes.width**routes.hops < 1.1 * buckets
    assert batches.num_rows <= substrings.FAN_OUT
    assert sorted(substrings._unpack_batches(batches)["name"]) == sorted(
        windows["name"]
    )
