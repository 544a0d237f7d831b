"""Cluster near-duplicate documents with HyperMinHash LSH, verifying on full shingle sets.

1. Sketch every text once. Documents with identical shingle sets share one representative.
2. Assign representatives to LSH buckets by banding their registers. Each is paired only with its
   bucket's hub, so the number of candidate pairs is linear in the bucket size.
3. Compute exact Jaccard similarity for pairs whose corrected estimate is not far below the
   threshold.
4. A bucket that still spans several components may contain a match that does not involve its hub.
   Pair its members by their rarest shingles, a lossless prefix filter, and repeat step 3.

Skew from large duplicate groups only reaches partial aggregates and joins that adaptive query
execution can split.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    row_number,
    struct,
)

from tallyhouse.llm import hyperminhash
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.tables import Workspace, deduplicate_by_id, workspace
from tallyhouse.llm.words import (
    WordSpans,
    binary_array,
    binary_parts,
    list_array,
    counts_to_offsets,
    apply_text_kernel,
    mix64,
    struct_array,
)
from tallyhouse.operators.joins import enrich
from tallyhouse.sources.filesystem import materialise

# Prune a pair only if its estimate is more than this many standard errors below the threshold.
_ESTIMATE_MARGIN = 5.0


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    A document's shingle set holds its distinct n-grams of ``shingle_words`` words, after ASCII
    lowercasing; a shorter text is a single shingle. Two documents match when the exact Jaccard
    similarity of their sets is at least ``threshold``. Clusters are the connected components of
    the matches, and ``kept`` marks the lowest id in each. There are no false positives. A match
    exactly at the threshold is missed with probability about ``miss_rate``, and more similar pairs
    far less often.

    Null, empty and blank texts match nothing and are kept. Documents are first deduplicated with
    :func:`~tallyhouse.llm.tables.deduplicate_by_id`. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("need a threshold in (0, 1] and at least one word per shingle")
    min_jaccard = Fraction(str(threshold))
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    with workspace(docs.sparkSession) as work:
        sketches = work.table(_build_sketches(docs, shingle_words))
        duplicates = work.table(_find_identical_sets(sketches))
        representatives = sketches.filter("n_shingles > 0").join(
            duplicates, "doc_id", "left_anti"
        )
        buckets = _find_lsh_collisions(
            representatives, hyperminhash.rows_per_band(threshold, miss_rate), work
        )
        candidate_docs = docs.join(buckets.select("doc_id").distinct(), "doc_id")
        sets = work.table(candidate_docs.select("doc_id", _shingle_sets(shingle_words)))

        def verify_pairs(pairs: DataFrame) -> DataFrame:
            return _filter_by_exact_jaccard(
                work.table(_filter_by_estimated_jaccard(pairs, sketches, threshold)),
                sets,
                min_jaccard,
            )

        components = connected_components(verify_pairs(_hub_pairs(buckets)), work)
        unresolved = work.table(_docs_in_cross_component_buckets(buckets, components))
        if not unresolved.isEmpty():
            extra_edges = verify_pairs(
                _prefix_filter_pairs(sets.join(unresolved, "doc_id"), min_jaccard, work)
            )
            components = connected_components(
                work.table(components.union(extra_edges)), work
            )

        result = sketches.select("doc_id", "n_shingles").join(
            duplicates, "doc_id", "left"
        )
        result = _with_component_id(
            result.withColumn("first", coalesce("first", "doc_id")), components, "first"
        )
        is_canonical = (col("doc_id") == col("component_id")).alias("kept")
        return materialise(
            result.select("doc_id", "n_shingles", "component_id", is_canonical)
        )


def drop_near_duplicates(docs: DataFrame, **settings: float) -> DataFrame:
    """Return the full rows of the documents that :func:`find_near_duplicates` marks as ``kept``."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        find_near_duplicates(docs, **settings).filter("NOT kept").select("doc_id")
    )
    # The duplicate ids grow with the corpus, so force a sort-merge join instead of a broadcast.
    return docs.join(duplicate_ids.hint("merge"), "doc_id", "left_anti")


def _distinct_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 64-bit hash of each distinct shingle, sorted by index and hash."""
    text_index, _, hashes = WordSpans(pc.ascii_lower(texts)).windows(shingle_words)
    for text_hashes in np.split(hashes, np.flatnonzero(np.diff(text_index)) + 1):
        text_hashes.sort()
    is_first = np.ones(len(text_index), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_index[1:] != text_index[:-1])
    return text_index[is_first], hashes[is_first]


def _rows_as_binary(matrix: np.ndarray) -> pa.Array:
    row_bytes = matrix.shape[1] * matrix.itemsize
    return binary_array(np.arange(len(matrix) + 1) * row_bytes, matrix.ravel())


def _decode_registers(sketches: pa.Array) -> np.ndarray:
    return binary_parts(sketches)[1].view(np.uint16).reshape(-1, hyperminhash.BUCKETS)


def _build_sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        text_index, hashes = _distinct_shingles(texts, shingle_words)
        sizes = np.bincount(text_index, minlength=len(texts))
        prefix_sums = (
            np.cumulative_sum(h, include_initial=True) for h in (hashes, mix64(hashes))
        )
        digests = np.column_stack(
            [np.diff(sums[counts_to_offsets(sizes)]) for sums in prefix_sums]
        )
        return struct_array(
            n_shingles=sizes,
            digest=_rows_as_binary(digests),
            registers=_rows_as_binary(
                hyperminhash.sketch(text_index, hashes, len(texts))
            ),
        )

    sketch = apply_text_kernel(
        sketch_batch, "n_shingles long, digest binary, registers binary", "text"
    )
    return docs.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")


def _shingle_sets(shingle_words: int) -> Column:
    def shingle_batch(texts: pa.Array) -> pa.Array:
        text_index, hashes = _distinct_shingles(texts, shingle_words)
        return list_array(
            hashes.view(np.int64), np.bincount(text_index, minlength=len(texts))
        )

    return apply_text_kernel(shingle_batch, "array<long>", "text").alias("shingles")


def _find_identical_sets(sketches: DataFrame) -> DataFrame:
    """Map each duplicate to ``first``, the lowest id with the same 128-bit shingle set digest."""
    sets = sketches.filter("n_shingles > 0").select("doc_id", "digest")
    digest_groups = sets.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    duplicates = enrich(
        sets, digest_groups.filter("n > 1"), ["digest"], "inner"
    ).filter("doc_id != first")
    return duplicates.select("doc_id", "first")


def _find_lsh_collisions(sketches: DataFrame, rows: int, work: Workspace) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``members`` for LSH buckets with two or more documents."""

    def compute_band_keys(registers: pa.Array) -> pa.Array:
        bands = hyperminhash.band_keys(_decode_registers(registers), rows)
        return list_array(bands.ravel(), np.full(len(bands), bands.shape[1]))

    bands = apply_text_kernel(compute_band_keys, "array<long>", "registers").alias(
        "bands"
    )
    doc_bands = work.table(sketches.select("doc_id", bands))
    entries = doc_bands.select("doc_id", explode("bands").alias("bucket"))
    # Nearly all buckets are singletons, so only join back those with collisions.
    bucket_sizes = (
        entries.groupBy("bucket").agg(count("*").alias("members")).filter("members > 1")
    )
    collisions = work.table(enrich(entries, bucket_sizes, ["bucket"], "inner"))
    work.release(doc_bands)
    return collisions


def _hub_pairs(buckets: DataFrame) -> DataFrame:
    """Pair each bucket's members with its hub.

    The hub is the member with the largest total size across its buckets, so likely the original.
    """
    total_sizes = buckets.groupBy("doc_id").agg(F.sum("members").alias("company"))
    sort_key = struct(-col("company"), "doc_id")
    hubs = (
        buckets.join(total_sizes, "doc_id")
        .groupBy("bucket")
        .agg(F.min(sort_key).alias("hub"))
    )
    return _unordered_pairs(
        enrich(buckets, hubs, ["bucket"], "inner"), "doc_id", "hub.doc_id"
    )


def _unordered_pairs(rows: DataFrame, left: str, right: str) -> DataFrame:
    pairs = rows.select(
        least(left, right).alias("one"), greatest(left, right).alias("other")
    )
    return pairs.filter("one != other").distinct()


def _join_pair_columns(pairs: DataFrame, rows: DataFrame, *columns: str) -> DataFrame:
    """Add ``columns`` for both documents in each pair, as ``one_<name>`` and ``other_<name>``."""
    for side in ("one", "other"):
        side_df = rows.select("doc_id", *columns).toDF(
            side, *(f"{side}_{name}" for name in columns)
        )
        pairs = pairs.join(side_df, side)
    return pairs


def _filter_by_estimated_jaccard(
    pairs: DataFrame, sketches: DataFrame, threshold: float
) -> DataFrame:
    def may_meet_threshold(
        left: pa.Array, right: pa.Array, *sizes: pa.Array
    ) -> pa.Array:
        estimate, buckets = hyperminhash.estimate_jaccard(
            _decode_registers(left),
            _decode_registers(right),
            *(size.to_numpy() for size in sizes),
        )
        margin = _ESTIMATE_MARGIN * np.sqrt(threshold * (1 - threshold) / buckets)
        return pa.array(estimate + margin >= threshold)

    columns = ("one_registers", "other_registers", "one_n_shingles", "other_n_shingles")
    pair_sketches = _join_pair_columns(pairs, sketches, "registers", "n_shingles")
    return pair_sketches.filter(
        apply_text_kernel(may_meet_threshold, "boolean", *columns)
    ).select("one", "other")


def _filter_by_exact_jaccard(
    pairs: DataFrame, sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    common = F.size(array_intersect("one_shingles", "other_shingles"))
    summed_sizes = F.size("one_shingles").cast("long") + F.size("other_shingles")
    matches = _join_pair_columns(pairs, sets, "shingles").filter(
        _meets_jaccard_threshold(common, summed_sizes, min_jaccard)
    )
    return matches.select("one", "other")


def _meets_jaccard_threshold(
    common: Column, summed_sizes: Column, min_jaccard: Fraction
) -> Column:
    """Check if sets with intersection size ``common`` meet ``min_jaccard``, in integer arithmetic."""
    common = common.cast("long")
    return (
        common * min_jaccard.denominator
        >= (summed_sizes - common) * min_jaccard.numerator
    )


def _with_component_id(
    rows: DataFrame, components: DataFrame, node: str = "doc_id"
) -> DataFrame:
    joined = rows.join(components.toDF(node, "component_id"), node, "left")
    return joined.withColumn("component_id", coalesce("component_id", node))


def _cross_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return ``key`` values that span multiple components, with their row count in ``holders``."""
    spans_components = (F.min("component_id") < F.max("component_id")).alias("crosses")
    key_stats = rows.groupBy(key).agg(count("*").alias("holders"), spans_components)
    return key_stats.filter("crosses").select(key, "holders")


def _docs_in_cross_component_buckets(
    buckets: DataFrame, components: DataFrame
) -> DataFrame:
    members = _with_component_id(buckets, components)
    unresolved = enrich(
        members, _cross_component_keys(members, "bucket"), ["bucket"], "inner"
    )
    return unresolved.select("doc_id", "component_id").distinct()


def _prefix_filter_pairs(
    sets: DataFrame, min_jaccard: Fraction, work: Workspace
) -> DataFrame:
    """Find cross-component pairs that could meet ``min_jaccard``, using a positional prefix filter.

    Only shingles that span multiple components matter. With shingles globally ordered rarest first,
    both sets must have enough left after their first shared shingle to meet the threshold. Widely
    quoted boilerplate sorts last and is pruned, unless it alone makes the documents similar, in
    which case hub pairing has already merged them into one component.
    """
    doc_shingles = sets.select(
        "doc_id",
        "component_id",
        F.size("shingles").cast("long").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shared_shingles = work.table(_cross_component_keys(doc_shingles, "shingle"))
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "shingle")
    remaining, size = col("left"), col("size")
    ranked = doc_shingles.join(shared_shingles, "shingle").withColumn(
        "left", row_number().over(frequency_window).cast("long")
    )
    probe_prefixes = work.table(
        ranked.filter(
            remaining * min_jaccard.denominator >= size * min_jaccard.numerator
        )
    )
    index_prefixes = probe_prefixes.filter(
        _meets_jaccard_threshold(remaining, 2 * size, min_jaccard)
    )
    index_prefixes = index_prefixes.select(
        "shingle", "component_id", "doc_id", "size", "left"
    ).toDF("shingle", "other_class", "other_id", "other_size", "other_left")
    # Join at the component level first to avoid generating pairs within the same component.
    components = index_prefixes.groupBy("shingle", "other_class").agg(
        F.min("other_size").alias("least_size")
    )
    candidates = probe_prefixes.join(components, "shingle").filter(
        (col("component_id") != col("other_class"))
        & (col("least_size") <= size)
        & _meets_jaccard_threshold(remaining, size + col("least_size"), min_jaccard)
    )
    pairs = candidates.join(index_prefixes, ["shingle", "other_class"]).filter(
        (col("other_size") <= size)
        & _meets_jaccard_threshold(
            least(remaining, "other_left"), size + col("other_size"), min_jaccard
        )
    )
    return _unordered_pairs(pairs, "doc_id", "other_id")
