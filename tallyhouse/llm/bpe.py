"""Byte-level BPE by dynamic programming over prefixes.

Dropping the last token of a BPE encoding leaves the encoding of the remaining bytes. Storing only
the last token of each byte prefix therefore describes the encodings of all prefixes: backtracking
through the table recovers an encoding, and appending a byte adds one entry without changing others.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    struct,
)

from tallyhouse.llm.character_classes import with_tiktoken_classes
from tallyhouse.llm.vocabulary import read_pieces
from tallyhouse.llm.words import binary_array, binary_parts, list_array, iter_slices

# Pre-tokenisation pattern for the public rank files; no token spans two of its matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# With that pattern, a space followed by non-whitespace starts a match, whatever precedes it.
# These are the possible UTF-8 lead bytes of a whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

_NO_TOKEN = -1
_PAIR_CACHE_SIZE = 1 << 18
# Encoding is vectorised across matches for this many bytes; the few longer ones finish in a loop.
_BYTES_IN_STEP = 32


class MergeTable(NamedTuple):
    """A BPE vocabulary and its merge rules. A token's id is also its merge priority."""

    pieces: list[bytes]
    merged: dict[tuple[int, int], int]
    right_part: list[int]
    split_pattern: str


@cache
def load_merges(path: str) -> MergeTable:
    """Load a rank file, recovering each token's merge pair by encoding it with lower ranks."""
    pieces = read_pieces(path)
    merges = MergeTable(
        pieces, {}, [_NO_TOKEN] * len(pieces), with_tiktoken_classes(SPLIT_PATTERN)
    )
    encoder = PrefixEncoder(merges, remembered=0)
    for token, piece in enumerate(pieces):
        if len(piece) > 1:
            table = encoder.extend([], piece)
            right = table[-1]
            left = table[len(piece) - len(pieces[right]) - 1]
            if pieces[left] + pieces[right] != piece:
                raise ValueError(
                    f"token {token} of {path} is not a merge of two earlier ones"
                )
            merges.merged[left, right], merges.right_part[token] = token, right
    return merges


class PrefixEncoder:
    """Per-task BPE encoder with an LRU cache of up to ``remembered`` token pairs."""

    def __init__(self, merges: MergeTable, remembered: int = _PAIR_CACHE_SIZE) -> None:
        self._merges = merges
        self._sizes = [len(piece) for piece in merges.pieces]
        byte_tokens = {
            piece[0]: token
            for token, piece in enumerate(merges.pieces)
            if len(piece) == 1
        }
        self._of_byte = [byte_tokens[byte] for byte in range(256)]
        self._split = regex.compile(merges.split_pattern).findall
        self._grown = lru_cache(remembered)(self._grow)

    def extend(self, table: list[int], data: bytes) -> list[int]:
        """Extend ``table``, the last token of each prefix, in place with the bytes of ``data``."""
        for byte in data:
            token = merged = self._of_byte[byte]
            while merged != _NO_TOKEN:
                token, size = merged, self._sizes[merged]
                merged = (
                    self._grown(table[-size], token)
                    if size <= len(table)
                    else _NO_TOKEN
                )
            table.append(token)
        return table

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Each distinct word is split and encoded only once."""
        offsets, data = binary_parts(texts.fill_null(""))
        bounds = np.sort(
            np.concatenate([offsets, _find_safe_split_points(data)]), kind="stable"
        )
        words = binary_array(bounds, data).dictionary_encode()
        unique_words = words.dictionary.view(pa.string()).to_numpy(zero_copy_only=False)
        matches = pa.array(
            map(self._split, unique_words),
            pa.list_(pa.string()),
            size=len(unique_words),
        )
        match_dict = matches.flatten().dictionary_encode()
        match_tokens = self._encode_matches(match_dict.dictionary).take(
            match_dict.indices
        )
        word_tokens = _concat_lists(match_tokens, matches.offsets).take(words.indices)
        return _concat_lists(word_tokens, np.searchsorted(bounds, offsets))

    def splice(
        self, ids: Sequence[int], start: int, length: int, insert: str
    ) -> list[int]:
        """Return the token ids after replacing ``length`` characters at ``start`` with ``insert``.

        Only the words affected by the edit are re-encoded.
        """
        data = b"".join(self._merges.pieces[token] for token in ids)
        text, start = data.decode(), max(start, 0)
        start, end = (
            len(text[:index].encode()) for index in (start, start + max(length, 0))
        )
        split_points = _find_safe_split_points(np.frombuffer(data, np.uint8))
        left = split_points[split_points + 1 < start].max(initial=0)
        right = split_points[split_points >= end].min(initial=len(data))
        edited_span = pa.array(
            [data[left:start].decode() + insert + data[end:right].decode()]
        )
        token_starts = list(
            accumulate((self._sizes[token] for token in ids), initial=0)
        )
        prefix_end = bisect_left(token_starts, left)
        suffix_start = bisect_left(token_starts, right)
        return [
            *ids[:prefix_end],
            *self.encode(edited_span)[0].as_py(),
            *ids[suffix_start:],
        ]

    def _encode_matches(self, matches: pa.Array) -> pa.ListArray:
        """Encode each match by backtracking through the table of last tokens."""
        offsets, data = binary_parts(matches)
        sizes = np.array(self._sizes)
        table = self._last_tokens(offsets, data, sizes)
        is_token_end = np.zeros(len(data), bool)
        start, end = offsets[:-1], offsets[1:]
        while len(end):
            is_token_end[end - 1] = True
            end = end - sizes[table[end - 1]]
            start, end = start[end > start], end[end > start]
        token_ends = np.flatnonzero(is_token_end)
        return list_array(
            table[token_ends], np.diff(np.searchsorted(token_ends, offsets))
        )

    def _last_tokens(
        self, offsets: np.ndarray, data: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Compute the last token of each byte prefix; :meth:`extend` vectorised across matches."""
        table = np.array(self._of_byte, np.int32)[data]
        start, end = offsets[:-1], offsets[1:]
        for offset in range(1, _BYTES_IN_STEP):
            start, end = start[end - start > offset], end[end - start > offset]
            positions = start + offset
            while len(positions):
                token = table[positions]
                merged = self._grow_all(table[positions - sizes[token]], token)
                positions = positions[merged != _NO_TOKEN]
                merged = merged[merged != _NO_TOKEN]
                table[positions] = merged
                positions = positions[sizes[merged] <= offset]
        for lo, hi in zip(start, end):
            tail_start = lo + _BYTES_IN_STEP
            table[lo:hi] = self.extend(
                table[lo:tail_start].tolist(), data[tail_start:hi].tobytes()
            )
        return table

    def _grow_all(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
        left, right = np.divmod(pairs.dictionary.to_numpy(), 1 << 32)
        merged = np.fromiter(map(self._grown, left.tolist(), right.tolist()), np.int32)
        return merged[pairs.indices.to_numpy()]

    def _grow(self, left: int, right: int) -> int:
        """Return the token ``right`` merges into after a prefix whose encoding ends in ``left``.

        As the prefix is merged, its last token moves up the right edge of the merge tree of
        ``left``. ``right`` merges with the earliest of these tokens that it can pair with before
        another merge consumes that token. Returns ``_NO_TOKEN`` if there is none.
        """
        merged, parent_rank = _NO_TOKEN, len(self._sizes)
        while left != _NO_TOKEN:
            candidate = self._merges.merged.get((left, right), parent_rank)
            if candidate < parent_rank:
                merged = candidate
            parent_rank = left
            left = self._merges.right_part[left]
        return merged


def encode(docs: DataFrame, merges: MergeTable) -> DataFrame:
    """Add or replace ``token_ids`` with the BPE encoding of the full ``text``.

    Rows are encoded independently, so duplicate rows and nulls in other columns pass through. A
    null or empty text has no tokens, and invalid UTF-8 is replaced with U+FFFD. There are no
    special tokens. Runtime is linear in the text length, even for a single very long word.
    """

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PrefixEncoder(merges)
        for texts in batches:
            yield pa.concat_arrays(
                [encoder.encode(texts[chunk]) for chunk in iter_slices(texts)]
            )

    return docs.withColumn(
        "token_ids", encode_udf.asNondeterministic()(make_valid_utf8("text"))
    )


def decode(encoded: DataFrame, merges: MergeTable) -> DataFrame:
    """Add or replace ``decoded`` with the bytes decoded from ``token_ids``.

    The result is null if the array is null or contains a null or out-of-vocabulary id.
    """
    pieces = pa.array(merges.pieces, pa.binary())

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(pieces))), ids, None
        )
        piece_lists = list_array(
            pieces.take(valid_ids), id_lists.value_lengths().fill_null(0).to_numpy()
        )
        return pc.if_else(id_lists.is_valid(), pc.binary_join(piece_lists, b""), None)

    return encoded.withColumn("decoded", decode_udf("token_ids"))


def apply_edit(
    encoded: DataFrame,
    merges: MergeTable,
    start: Column,
    length: Column,
    insert: Column,
) -> DataFrame:
    """Incrementally update ``token_ids`` for one edit per row, exactly matching a full re-encode.

    ``insert`` replaces ``length`` characters from ``start``, which is zero-based and clamped to the
    text. A null ``start`` appends; other nulls are treated as empty.
    """

    @arrow_udf("array<int>")
    def splice_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PrefixEncoder(merges)
        for edits in batches:
            yield pa.array(
                [encoder.splice(**edit.as_py()) for edit in edits], pa.list_(pa.int32())
            )

    edit = struct(
        coalesce("token_ids", array().cast("array<int>")).alias("ids"),
        coalesce(start, lit(1 << 62)).alias("start"),
        coalesce(length, lit(0)).alias("length"),
        coalesce(insert, lit("")).alias("insert"),
    )
    return encoded.withColumn("token_ids", splice_udf(edit))


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return byte offsets where a match of the split pattern is guaranteed to start."""
    space_offsets = np.flatnonzero(data[:-1] == ord(" "))
    return space_offsets[~_IS_WHITESPACE_LEAD_BYTE[data[space_offsets + 1]]]


def _concat_lists(lists: pa.ListArray, bounds: np.ndarray | pa.Array) -> pa.ListArray:
    """Concatenate the ``lists`` between consecutive ``bounds``."""
    return pa.ListArray.from_arrays(lists.offsets.take(bounds), lists.values)
