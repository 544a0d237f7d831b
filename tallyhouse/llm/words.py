"""Task-local tokenization and hashing of Arrow text batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Approximate bytes of text a task processes at a time, regardless of partition size.
SLICE_BYTES = 4 << 20

_BYTES = np.arange(256, dtype=np.uint8)
NON_WHITESPACE = ~np.isin(_BYTES, list(b" \t\n\v\f\r"))
LETTERS = np.isin(_BYTES, list(b"abcdefghijklmnopqrstuvwxyz")) | (_BYTES >= 0x80)
LETTERS_AND_DIGITS = LETTERS | np.isin(_BYTES, list(b"0123456789"))

# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of ``texts`` of about ``size`` bytes, never splitting a text."""
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = np.cumsum(byte_lengths, dtype=np.int64) // size
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def apply_text_kernel(
    kernel: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``kernel`` to slices of ``columns`` in an Arrow UDF. The first column is the text."""

    def apply_in_slices(*arrays: pa.Array) -> pa.Array:
        slices = iter_slices(arrays[0])
        return pa.concat_arrays(
            [kernel(*(array[chunk] for array in arrays)) for chunk in slices]
        )

    # Nondeterministic so that the optimiser does not duplicate the UDF in filters on its result.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()(*columns)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists with the lengths in ``counts``."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(counts)), counts)
    return run_idx, np.arange(len(run_idx)) - counts_to_offsets(counts)[run_idx]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * _STEP + second)


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts, normalise double quotes and replace other non-ASCII symbols with spaces."""
    quoted = pc.replace_substring_regex(pc.utf8_lower(texts), "[“”„«»]", '"')
    return pc.replace_substring_regex(quoted, r"[^\x00-\x7f\pL\pN\pM]", " ")


def binary_parts(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and a zero-copy view of the bytes of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a binary array from offsets and bytes; the inverse of :func:`binary_parts`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def extract_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract byte spans from ``data``. Spans must be in ascending order and must not overlap."""
    bounds = np.append(np.column_stack([starts, ends]), len(data))
    return binary_array(bounds, data).take(np.arange(len(starts)) * 2)


class WordSpans:
    """Tokenized texts, with each word stored as a byte span. A null text has no words.

    A word is a run of the bytes marked in ``word_byte_mask``; a byte from ``joiners`` between two
    runs merges them. Each text in ``data`` is prefixed with a space, so no word spans two texts.
    """

    def __init__(
        self,
        texts: pa.Array,
        word_byte_mask: np.ndarray = NON_WHITESPACE,
        joiners: bytes = b"",
    ) -> None:
        prefixed = pc.binary_join_element_wise(
            b"", texts.cast(pa.binary()).fill_null(b""), b" "
        )
        self.text_offsets, data = binary_parts(prefixed)
        self.data = np.append(data, np.full(8, ord(" "), np.uint8))
        in_word = word_byte_mask.take(self.data)
        for joiner in joiners:
            in_word[1:-1] |= (self.data[1:-1] == joiner) & in_word[:-2] & in_word[2:]
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.firsts = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.firsts)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = extract_spans(self.data, self.starts, self.ends).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        block_counts = (lengths + 7) // 8
        word_idx, block_idx = enumerate_runs(block_counts)
        remaining = lengths[word_idx] - 8 * block_idx
        u64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        values = (
            u64_view[self.starts[word_idx] + 8 * block_idx]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        block_hashes = combine_hashes(remaining.view(np.uint64), mix64(values))
        return np.add.reduceat(block_hashes, counts_to_offsets(block_counts)[:-1])

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, starting word position and hash of every word n-gram.

        A text with at least one word but fewer than ``ngram_size`` yields a single shorter n-gram.
        """
        ngram_counts = np.maximum(
            self.counts - ngram_size + 1, np.minimum(self.counts, 1)
        )
        text_idx, start = enumerate_runs(ngram_counts)
        word_hashes = self.hashes()
        first_idx = self.firsts[text_idx] + start
        word_counts = self.counts[text_idx]
        hashes = word_hashes[first_idx]
        for offset in range(1, ngram_size):
            next_hashes = word_hashes.take(first_idx + offset, mode="clip")
            hashes = hashes * _STEP + next_hashes * (offset < word_counts)
        return text_idx, start, mix64(hashes)
