"""Test the prefix dynamic programming BPE encoder against tiktoken."""

import base64

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unhex

from tallyhouse.llm import bpe
from tallyhouse.llm.character_classes import all_unicode_characters
from tallyhouse.llm.vocabulary import rank_file_path
from tests.comparison import rows
from tests.llm.corpus import collect_by_id, documents

# Fragments chosen to make merge-rank ties, contractions and every kind of whitespace likely.
PIECES = [*"aaeeinst  \n\t'.!1é語😀  　\x1c\x85", "ll", "the", "tion", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(PIECES), max_size=60).map("".join)


@pytest.fixture(scope="module")
def merges():
    return bpe.load_merges(rank_file_path())


@pytest.fixture(scope="module")
def encoder(merges):
    return bpe.PrefixEncoder(merges)


@pytest.fixture(scope="module")
def expected(merges):
    ranks = {token: rank for rank, token in enumerate(merges.pieces)}
    reference_encoder = tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return reference_encoder.encode_ordinary


@settings(deadline=None)
@given(st.lists(TEXTS | st.text("aeinrst", max_size=120), max_size=5))
def test_encode_matches_tiktoken(encoder, expected, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(expected, texts)
    )


@settings(deadline=None)
@given(st.text("aeinrst", max_size=30), st.text("aeinrst", max_size=30))
def test_extend_tracks_last_token_of_every_prefix(encoder, expected, prefix, suffix):
    last_tokens = encoder.extend(encoder.extend([], prefix.encode()), suffix.encode())
    word = prefix + suffix
    assert last_tokens == [expected(word[: end + 1])[-1] for end in range(len(word))]


@settings(deadline=None)
@given(TEXTS, st.integers(0, 70), st.integers(0, 10), TEXTS)
def test_splice_matches_full_reencoding(
    encoder, expected, text, start, length, replacement
):
    edited_text = text[:start] + replacement + text[start + length :]
    assert encoder.splice(expected(text), start, length, replacement) == expected(
        edited_text
    )


def test_encodes_every_character_next_to_letter_digit_and_contraction(
    encoder, expected
):
    characters = all_unicode_characters()
    batch_size = 50_000
    for start in range(0, len(characters), batch_size):
        text = "".join(
            f"a{char}'s 1{char}." for char in characters[start : start + batch_size]
        )
        assert encoder.encode(
            pa.array([text])
        ).flatten().to_numpy().tolist() == expected(text)


def test_round_trips_edge_case_and_very_long_texts(spark, merges, expected):
    texts = {
        1: None,
        2: "",
        3: " ",
        4: "a" * 30_001,
        5: "It's naïve,  isn't it?\r\n" * 9_000,
    }
    decoded_df = bpe.decode(bpe.encode(documents(spark, texts), merges), merges)
    assert collect_by_id(decoded_df, "token_ids", "decoded") == {
        doc_id: (expected(text or ""), (text or "").encode())
        for doc_id, text in texts.items()
    }


def test_apply_edit_updates_token_ids(frame, merges, expected):
    edits = [
        (1, "one two three", 4, 3, "2"),
        (2, "inter", None, None, "nal"),
        (3, None, 9, 9, None),
    ]
    docs_df = bpe.encode(
        frame("id int, text string, at int, n int, new string", *edits), merges
    )
    edited_df = bpe.apply_edit(docs_df, merges, col("at"), col("n"), col("new"))
    assert collect_by_id(edited_df, "token_ids") == {
        1: expected("one 2 three"),
        2: expected("internal"),
        3: [],
    }


def test_invalid_token_ids_decode_to_null(frame, merges):
    tokens_df = frame(
        "id int, token_ids array<int>",
        (1, None),
        (2, [None]),
        (3, [-1]),
        (4, [0, 10**6]),
    )
    assert set(collect_by_id(bpe.decode(tokens_df, merges), "decoded").values()) == {
        None
    }


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(
    frame, merges, expected
):
    docs_df = frame(
        "doc_id long, text string, token_ids string",
        (None, "hi", "x"),
        (None, "hi", "x"),
    )
    assert rows(bpe.encode(docs_df, merges)) == [(None, "hi", expected("hi"))] * 2
    assert bpe.decode(bpe.encode(docs_df.limit(0), merges), merges).collect() == []


def test_replaces_invalid_utf8_bytes(spark, merges, expected):
    # Synthetic text containing an invalid UTF-8 byte.
    docs_df = spark.range(1).select(unhex(lit("61FF62")).cast("string").alias("text"))
    assert bpe.encode(docs_df, merges).select("token_ids").first()[0] == expected("a�b")


def test_rejects_vocabulary_with_invalid_merge_order(tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc"]
    lines = (
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )
    (tmp_path / "ranks").write_bytes(b"\n".join(lines))
    with pytest.raises(ValueError, match="not a merge"):
        bpe.load_merges(str(tmp_path / "ranks"))
