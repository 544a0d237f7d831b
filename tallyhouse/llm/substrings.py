"""Detect and remove duplicate substrings using prefix doubling.

A window of words can only be a duplicate if both of its halves are, so only the first, shortest
level compares every window. Each later level combines two duplicate windows from a document into
one of twice the length, fingerprinted by hashing the fingerprints of its halves, and never rereads
the text. A second hash assigns the window to a bucket of bounded size, which keeps the collision
rate independent of corpus size: about one window in 2^44.

Windows are shuffled in compressed batches, a third of the size of using one row per window.
Duplicates are flagged map-side, and only the first occurrence is sent to its hash bucket. The rest
are salted, so even a passage found in a third of all documents causes no skew. With very many
buckets, the shuffle runs in multiple hops to keep the batches large.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit, octet_length

from tallyhouse.llm.tables import (
    Workspace,
    deduplicate_by_id,
    with_struct_fields,
    left_join_overwrite,
    workspace,
)
from tallyhouse.llm.words import (
    SLICE_BYTES,
    WordSpans,
    binary_array,
    combine_hashes,
    list_array,
    counts_to_offsets,
    apply_text_kernel,
    mix64,
    iter_slices,
    struct_array,
)
from tallyhouse.sources.filesystem import materialise

# Shorter windows repeat by chance so often that comparing them would prune few candidates.
MIN_WINDOW = 5

# Maximum number of batches that one bucket's worth of windows is split into per shuffle hop.
FAN_OUT = 512

_WINDOW_DTYPE = np.dtype(
    {
        "names": ["name", "doc_id", "start", "bucket", "repeated", "seen_before"],
        "formats": ["u8", "i8", "i4", "u4", "?", "?"],
    }
)
_PACKED_BATCH_SCHEMA = "bucket long, windows long, parcel binary"
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


class _Routes(NamedTuple):
    """Shuffle plan. Bucket ids have ``hops`` digits in base ``width``; each hop resolves one."""

    width: int
    hops: int

    @classmethod
    def to_at_least(cls, buckets: int) -> "_Routes":
        hops = next(hops for hops in count(1) if FAN_OUT**hops >= buckets)
        return cls(next(width for width in count(1) if width**hops >= buckets), hops)


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that has an earlier occurrence.

    An occurrence is earlier if it has a smaller ``doc_id`` or starts earlier in the same document.
    Duplicates are detected on the original input. Words are split on ASCII whitespace and must
    match exactly. Each word is removed with its trailing whitespace; all other text is preserved.

    Adds ``n_words``, ``n_removed`` and ``removed_spans`` (half-open ranges of word indices),
    overwriting existing columns with those names. Null, empty and short texts are unchanged, and
    long texts are searched in full. Returns one row per id, as selected by
    :func:`~tallyhouse.llm.tables.deduplicate_by_id`.
    """
    docs = deduplicate_by_id(docs)
    with workspace(docs.sparkSession) as scratch:
        *_, (_, duplicates) = _iter_repeat_levels(
            docs, _removal_lengths(window), scratch, last=window
        )
        spans = materialise(
            _apply_per_bucket(
                duplicates, _make_span_merger(window), f"doc_id long, s {_SPANS_SCHEMA}"
            )
        )
    # The spans table grows with the corpus, so use a sort-merge join and never broadcast it.
    docs_with_spans = left_join_overwrite(
        docs, spans.toDF("doc_id", "removed_spans").hint("merge")
    ).withColumn(
        "removed_spans", coalesce("removed_spans", array().cast(_SPANS_SCHEMA))
    )
    result_schema = "text string, n_words long, n_removed long"
    return with_struct_fields(
        docs_with_spans,
        apply_text_kernel(_remove_spans, result_schema, "text", "removed_spans"),
    )


def longest_repeats(docs: DataFrame, min_length: int = MIN_WINDOW) -> DataFrame:
    """Estimate each document's longest repeat by doubling the window until no duplicates remain.

    Returns ``doc_id`` and ``repeat_words`` for documents containing a sequence of ``min_length``
    words that occurs at least twice in the corpus. The longest repeated sequence is at least
    ``repeat_words`` words long and less than twice that.
    """
    docs = deduplicate_by_id(docs)
    repeats = docs.sparkSession.createDataFrame([], "doc_id long, repeat_words int")

    def get_distinct_doc_ids(windows: np.ndarray) -> pa.Table:
        return pa.table({"doc_id": np.unique(windows["doc_id"])})

    with workspace(docs.sparkSession) as scratch:
        for length, repeated in _iter_repeat_levels(
            docs, (min_length << level for level in count()), scratch
        ):
            doc_ids = scratch.table(
                _apply_per_bucket(repeated, get_distinct_doc_ids, "doc_id long")
            )
            repeats = repeats.union(doc_ids.withColumn("repeat_words", lit(length)))
        return materialise(
            repeats.groupBy("doc_id").agg(F.max("repeat_words").alias("repeat_words"))
        )


def _removal_lengths(window: int) -> list[int]:
    """Return the window length for each level, skipping the shortest if at least two remain.

    The first level shuffles every window regardless of length. Starting one level higher therefore
    costs the same, yields the same windows to double, and saves a round trip through the shuffle.
    """
    lengths = _halved_lengths(window)
    return lengths[1:] if len(lengths) > 2 else lengths


def _halved_lengths(window: int) -> list[int]:
    """Return the lengths that double up to ``window``. Halves of odd lengths overlap by a word."""
    if window < 1:
        raise ValueError("a window has at least one word")
    half = (window + 1) // 2
    return [*_halved_lengths(half), window] if half >= MIN_WINDOW else [window]


def _iter_repeat_levels(
    docs: DataFrame, lengths: Iterable[int], scratch: Workspace, last: int | None = None
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each length and its repeated windows, bucketed by document, until a level is empty.

    The level of length ``last`` is not doubled further, so it omits first occurrences and zeroes
    the fingerprints (the ``name`` field).
    """
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(
        docs.sparkSession.sparkContext.defaultParallelism, text_bytes // SLICE_BYTES
    )
    routes = _Routes.to_at_least(buckets)

    def keep_repeated(windows: np.ndarray) -> pa.Table:
        windows = _mark_duplicates(windows)
        return _partition_by_document(
            _take_windows(windows, np.flatnonzero(windows["repeated"])), routes
        )

    def keep_later_occurrences(windows: np.ndarray) -> pa.Table:
        windows = _mark_duplicates(windows)
        duplicates = _take_windows(windows, np.flatnonzero(windows["seen_before"]))
        duplicates["name"] = 0
        return _partition_by_document(duplicates, routes)

    prev_length, level_df = 0, None
    for length in lengths:
        if level_df is None:
            candidates = _extract_windows(docs, length, routes)
        else:
            candidates = _apply_per_bucket(
                level_df,
                _make_window_doubler(length - prev_length, routes),
                _PACKED_BATCH_SCHEMA,
            )
        filter_func = keep_later_occurrences if length == last else keep_repeated
        repeated = _apply_per_bucket(
            _shuffle_to_buckets(candidates, routes), filter_func, _PACKED_BATCH_SCHEMA
        )
        repeated = scratch.table(_shuffle_to_buckets(repeated, routes))
        if level_df is not None:
            scratch.release(level_df)
        prev_length, level_df = length, repeated
        yield length, level_df
        if level_df.isEmpty():
            return


def _extract_windows(docs: DataFrame, length: int, routes: _Routes) -> DataFrame:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                words = WordSpans(batch["text"][chunk])
                text_idx, starts, hashes = words.windows(length)
                is_full = words.counts[text_idx] >= length
                windows = np.zeros(np.count_nonzero(is_full), _WINDOW_DTYPE)
                windows["name"], windows["start"] = hashes[is_full], starts[is_full]
                windows["doc_id"] = batch["doc_id"][chunk].to_numpy()[text_idx[is_full]]
                yield from _partition_by_hash(
                    windows, hashes[is_full], routes
                ).to_batches()

    return docs.select("doc_id", "text").mapInArrow(extract, _PACKED_BATCH_SCHEMA)


def _make_window_doubler(
    shift: int, routes: _Routes
) -> Callable[[np.ndarray], pa.Table]:
    """Return a function that combines pairs of repeated windows starting ``shift`` words apart."""

    def double_windows(windows: np.ndarray) -> pa.Table:
        windows, positions = _sort_by_position(windows)
        right_idx = np.searchsorted(positions, positions + shift)
        left_idx = np.flatnonzero(
            positions.take(right_idx, mode="clip") == positions + shift
        )
        left_hashes = windows["name"][left_idx]
        right_hashes = windows["name"][right_idx[left_idx]]
        doubled = _take_windows(windows, left_idx)
        doubled["name"] = combine_hashes(left_hashes, right_hashes)
        doubled["repeated"] = doubled["seen_before"] = False
        return _partition_by_hash(
            doubled, combine_hashes(mix64(right_hashes), left_hashes), routes
        )

    return double_windows


def _make_span_merger(window: int) -> Callable[[np.ndarray], pa.Table]:
    """Return a function that merges duplicate windows into word ranges for each document."""

    def merge_spans(windows: np.ndarray) -> pa.Table:
        windows, positions = _sort_by_position(windows)
        is_span_start = np.diff(positions, prepend=-window - 1) > window
        start = windows["start"][is_span_start]
        end = windows["start"][np.roll(is_span_start, -1)] + window
        doc_ids, counts = np.unique(
            windows["doc_id"][is_span_start], return_counts=True
        )
        return pa.table(
            {
                "doc_id": doc_ids,
                "s": list_array(struct_array(start=start, end=end), counts),
            }
        )

    return merge_spans


def _mark_duplicates(windows: np.ndarray) -> np.ndarray:
    """Flag duplicates among these windows in place. Existing flags are never cleared."""
    group_ids = pa.array(windows["name"]).dictionary_encode().indices.to_numpy()
    duplicate_idx = np.flatnonzero(np.bincount(group_ids)[group_ids] > 1)
    group_ids = group_ids[duplicate_idx]
    positions = _position_keys(_take_windows(windows, duplicate_idx))
    first_positions = np.full(len(windows), np.iinfo(np.int64).max)
    np.minimum.at(first_positions, group_ids, positions)
    windows["repeated"][duplicate_idx] = True
    windows["seen_before"][duplicate_idx[positions > first_positions[group_ids]]] = True
    return windows


def _position_keys(windows: np.ndarray) -> np.ndarray:
    """Return sort keys on (document, start). Adjacent starts get consecutive keys."""
    return np.unique(windows["doc_id"], return_inverse=True)[1] << 32 | windows["start"]


def _sort_by_position(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    positions = _position_keys(windows)
    order = np.argsort(positions)
    return _take_windows(windows, order), positions[order]


def _take_windows(windows: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``windows[indices]`` as a raw byte copy, much faster than copying field by field."""
    return _as_bytes(windows).take(indices, axis=0).view(_WINDOW_DTYPE).ravel()


def _as_bytes(windows: np.ndarray) -> np.ndarray:
    return windows.view(np.uint8).reshape(-1, _WINDOW_DTYPE.itemsize)


def _partition_by_hash(
    windows: np.ndarray, hashes: np.ndarray, routes: _Routes
) -> pa.Table:
    """Partition windows by ``hashes``, salting known later occurrences to avoid skew."""
    windows = _mark_duplicates(windows)
    salt = combine_hashes(
        windows["doc_id"].astype(np.uint64), windows["start"].astype(np.uint64)
    )
    return _partition_windows(windows, hashes + salt * windows["seen_before"], routes)


def _partition_by_document(windows: np.ndarray, routes: _Routes) -> pa.Table:
    """Partition windows by ``doc_id`` so that each document's windows are co-located."""
    windows, _ = _sort_by_position(windows)
    doc_ids = windows["doc_id"].astype(np.uint64)
    return _partition_windows(windows, combine_hashes(doc_ids, doc_ids), routes)


def _partition_windows(
    windows: np.ndarray, hashes: np.ndarray, routes: _Routes
) -> pa.Table:
    """Bucket windows by the high bits of their 64-bit ``hashes`` and pack them for the first hop."""
    buckets = routes.width**routes.hops
    windows["bucket"] = (hashes >> 32) * buckets >> 32
    return _partition_by_digit(
        windows, int(mix64(hashes).sum()) % buckets, routes.width, routes.hops - 1
    )


def _partition_by_digit(
    windows: np.ndarray, source_bucket: int, width: int, digit: int
) -> pa.Table:
    """Pack one batch per value of the given ``digit`` of the windows' bucket ids.

    Each batch keeps the lower digits of ``source_bucket``, so intermediate buckets stay balanced.
    """
    stride = width**digit
    digit_values = (windows["bucket"] // stride % width).astype(np.uint16)
    windows, sizes = _take_windows(
        windows, np.argsort(digit_values, kind="stable")
    ), np.bincount(digit_values)
    offsets = counts_to_offsets(sizes := sizes[sizes > 0])
    next_buckets = (
        windows["bucket"][offsets[:-1]].astype(np.int64) // stride * stride
        + source_bucket % stride
    )
    packed = [_pack_windows(windows[start:end]) for start, end in pairwise(offsets)]
    return pa.table(
        {
            "bucket": next_buckets,
            "windows": sizes,
            "parcel": pa.array(packed, pa.binary()),
        }
    )


def _shuffle_to_buckets(batches: DataFrame, routes: _Routes) -> DataFrame:
    """Run the remaining shuffle hops, so that every batch is keyed by its final bucket."""

    def make_partitioner(digit: int) -> Callable[[pa.Table], pa.Table]:
        return lambda group: _partition_by_digit(
            _unpack_batches(group), group["bucket"][0].as_py(), routes.width, digit
        )

    for digit in reversed(range(routes.hops - 1)):
        batches = batches.groupBy("bucket").applyInArrow(
            make_partitioner(digit), _PACKED_BATCH_SCHEMA
        )
    return batches


def _pack_windows(windows: np.ndarray) -> bytes:
    """Delta-encode ids, byte-transpose and compress, shrinking every field but the fingerprint."""
    windows["doc_id"] = np.diff(windows["doc_id"], prepend=0)
    # A fingerprint's high byte can correlate with its bucket; its other bytes are incompressible.
    incompressible, compressible = np.split(
        _as_bytes(windows).T.copy(), [_WINDOW_DTYPE["name"].itemsize - 1]
    )
    return pa.compress(incompressible, "zstd", asbytes=True) + pa.compress(
        compressible, "zstd", asbytes=True
    )


def _unpack_window_bytes(parcel: bytes, size: int) -> np.ndarray:
    """Decode a packed batch into a byte matrix with one row per window."""
    byte_planes = np.frombuffer(
        pa.decompress(parcel, size * _WINDOW_DTYPE.itemsize, "zstd"), np.uint8
    )
    rows = byte_planes.reshape(-1, size).T.copy()
    windows = rows.view(_WINDOW_DTYPE).ravel()
    windows["doc_id"] = np.cumsum(windows["doc_id"])
    return rows


def _unpack_batches(batches: pa.Table) -> np.ndarray:
    rows = map(
        _unpack_window_bytes,
        batches["parcel"].to_pylist(),
        batches["windows"].to_pylist(),
    )
    return np.concatenate(list(rows)).view(_WINDOW_DTYPE).ravel()


def _apply_per_bucket(
    batches: DataFrame, func: Callable[[np.ndarray], pa.Table], schema: str
) -> DataFrame:
    """Group packed batches by bucket and apply ``func`` to each bucket's windows."""
    return batches.groupBy("bucket").applyInArrow(
        lambda group: func(_unpack_batches(group)), schema
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = WordSpans(texts)
    text_idx = spans.value_parent_indices().to_numpy()
    start, end = (
        words.firsts[text_idx] + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    byte_starts = words.starts[start]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[end], words.text_offsets[text_idx + 1]
    )
    deltas = np.zeros(len(words.data), np.int8)
    deltas[byte_starts], deltas[byte_ends] = 1, -1
    keep_mask = np.cumsum(deltas, dtype=np.int8) == 0
    keep_mask[words.text_offsets[:-1]] = False
    removed_bytes = np.bincount(text_idx, byte_ends - byte_starts, len(texts)).astype(
        np.int64
    )
    cleaned_texts = binary_array(
        counts_to_offsets(np.diff(words.text_offsets) - 1 - removed_bytes),
        words.data[keep_mask],
    )
    nullable_idx = pa.array(
        np.arange(len(texts)), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )
    return struct_array(
        text=cleaned_texts.view(pa.string()).take(nullable_idx),
        n_words=words.counts,
        n_removed=np.bincount(text_idx, end - start, len(texts)).astype(np.int64),
    )
