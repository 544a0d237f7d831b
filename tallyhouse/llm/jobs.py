"""Jobs that run the corpus operators with production settings on a source directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html), each as
``<table>.parquet``. Reports contain digests instead of long texts and token lists, so that two
runs can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    when,
)

from tallyhouse.llm import bpe
from tallyhouse.llm.clustering import cluster_vectors
from tallyhouse.llm.embeddings import find_embedding_duplicates
from tallyhouse.llm.language import fit_language_model, identify_languages
from tallyhouse.llm.main_text import extract_main_text
from tallyhouse.llm.merkle import Manifest, build_manifest, proof_digest, verify_rows
from tallyhouse.llm.mixing import Mixture, MixtureTargets, fit_mixture
from tallyhouse.llm.near_duplicates import find_near_duplicates
from tallyhouse.llm.sharding import interleave_shards
from tallyhouse.llm.substrings import remove_repeats
from tallyhouse.llm.tables import split_words
from tallyhouse.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from tallyhouse.llm.vocabulary import rank_file_path, read_pieces
from tallyhouse.llm.words import SLICE_BYTES

LOW_QUALITY = "low_quality"
# Cap low-quality documents at a small share and drop 10% of the rest to rebalance the languages.
# No document is oversampled.
MIXTURE_TARGETS = MixtureTargets(
    ceilings={LOW_QUALITY: 0.05}, budget=0.9, flattening=0.5, max_rate=1.0
)
EMBEDDING_CELL_SIZE = 2048
NUM_SHARDS = 16

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, setting a small Arrow batch size on the session if none is set."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(SLICE_BYTES))
    return spark.read.parquet(f"{source_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout split, excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(True))


def toxicity_model(spark: SparkSession, source_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents outside the holdout split."""
    labels = read_table(spark, source_dir, "labels").filter(~held_out())
    return fit_toxicity(read_table(spark, source_dir, "documents"), labels)


def corpus_mixture(spark: SparkSession, docs: DataFrame, source_dir: str) -> Mixture:
    """Fit sampling rates for ``docs``.

    A labelled document's domain is its language, or ``LOW_QUALITY`` if its quality label is 0.
    """
    labels = read_table(spark, source_dir, "labels").select("doc_id", "quality")
    domain = when(col("quality") == 0, LOW_QUALITY).when(
        col("quality") == 1, col("lang")
    )
    domains = labels.join(docs.select("doc_id", "lang"), "doc_id").withColumn(
        "domain", domain
    )
    return fit_mixture(docs, domains, MIXTURE_TARGETS)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and hit counts."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, toxicity_model(spark, source_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
        "n_hits",
        "n_misspelled",
        "n_mentioned",
    )


def mixture_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and number of sampled copies."""
    return corpus_mixture(
        spark, read_table(spark, source_dir, "documents"), source_dir
    ).rates


def token_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    merges = bpe.load_merges(rank_file_path(tokenizer_dir))
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return bpe.decode(bpe.encode(docs, merges), merges).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove repeats of earlier 20-word sequences.

    Returns each document's total and removed word counts, and a digest of the remaining words.
    """
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    digest = sha2(array_join(split_words(col("text")), " "), 256)
    return remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def language_predictions(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's predicted language and its posterior probability."""
    docs = read_table(spark, source_dir, "documents")
    model = fit_language_model(
        docs.filter(~held_out()), read_pieces(rank_file_path(tokenizer_dir))
    )
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each vector's match count and component at a cosine similarity of at least 0.9."""
    vectors = read_table(spark, source_dir, "embeddings")
    return find_embedding_duplicates(vectors, cell_size=EMBEDDING_CELL_SIZE)


def document_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.75 on five-word shingles."""
    return find_near_duplicates(read_table(spark, source_dir, "documents"))


def shard_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's size, checksum and position among 16 shards of equal row count.

    ``grown_shard`` is null because adding a shard under this strategy requires full resharding.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    entries = read_table(spark, source_dir, "documents").select(
        "doc_id",
        "source",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return interleave_shards(entries, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def dataset_manifest(
    spark: SparkSession, source_dir: str, path: str | None = None
) -> Manifest:
    """Build the Merkle manifest of the documents, with one tree per source."""
    return build_manifest(read_table(spark, source_dir, "documents"), path)


def audit_manifest(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Return each document's recorded digests and whether it verifies against the Merkle root."""
    return verify_rows(manifest, docs).select(
        "doc_id",
        "leaf",
        "subroot",
        lit(manifest.root).cast("string").alias("root"),
        proof_digest(col("proof")).alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each valid vector to one of 40 clusters and report inertia and centroid digests."""
    vectors = read_table(spark, source_dir, "embeddings")
    centroids, inertias, assignments = cluster_vectors(
        vectors, clusters=40, dimensions=64, seed=2
    )
    cluster = col("cluster")
    digests = array(
        *(sha2(lit(",".join(map(str, centroid))), 256) for centroid in centroids)
    )
    return assignments.select(
        "*",
        lit(inertias).cast("array<long>")[cluster].alias("cluster_inertia"),
        lit(sum(inertias)).cast("long").alias("inertia"),
        digests.cast("array<string>")[cluster].alias("centroid_sha256"),
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    pages = read_table(spark, source_dir, "pages")
    return extract_main_text(pages.select("page_id", "url", "html"))
