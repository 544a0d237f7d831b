"""Five-stage pipeline that turns raw documents into training tokens.

Each stage consumes the output of the previous one. All but the last preserve their input columns;
the last returns token ids. See each operator for its handling of null, empty and very long texts,
ties and extra columns. From the second stage on there is one row per ``doc_id``, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from tallyhouse.llm import bpe
from tallyhouse.llm.jobs import corpus_mixture, read_table, toxicity_model
from tallyhouse.llm.mixing import sample_mixture
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.substrings import remove_repeats
from tallyhouse.llm.tables import workspace
from tallyhouse.llm.toxicity import THRESHOLD, score_toxicity
from tallyhouse.llm.vocabulary import rank_file_path
from tallyhouse.sources.filesystem import materialise


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Every row, including duplicates, is scored on its full text. Null and empty texts are kept.
    """
    scored = score_toxicity(_pack_other_columns(docs), toxicity_model(spark, sf_dir))
    return _unpack_other_columns(scored.filter(col("toxicity") < THRESHOLD), docs)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of near duplicates.

    Null and empty texts never count as duplicates. Rows with a null id are dropped, and one row is
    kept per id.
    """
    return drop_near_duplicates(docs).select(*_quoted_column_names(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate 20-word spans, and drop documents whose words are all removed.

    The occurrence with the lowest document id is kept. Null and empty texts pass through unchanged.
    """
    deduped = remove_repeats(_pack_other_columns(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return _unpack_other_columns(deduped, docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement to match the target domain weights.

    A low-resource language is kept in full. Null and empty texts are sampled like an average
    document.
    """
    return _unpack_other_columns(
        sample_mixture(_pack_other_columns(docs), corpus_mixture(spark, docs, sf_dir)),
        docs,
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each text into ``token_ids`` and add the token count, ``n_tokens``.

    Null and empty texts have no tokens. Columns other than the id, language and source are dropped.
    """
    encoded = bpe.encode(docs, bpe.load_merges(rank_file_path()))
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "lang", "source", n_tokens, "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_class),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_domains),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materialising each to shared storage."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as scratch:
        for index, (_, stage) in enumerate(cleaning_stages):
            previous, docs = docs, scratch.table(stage(spark, docs, sf_dir))
            if index:
                scratch.release(previous)
        return materialise(final_stage(spark, docs, sf_dir))


def _pack_other_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting non-text columns in a struct to avoid name clashes."""
    other_columns = _quoted_column_names(docs.drop("text"))
    return docs.select("doc_id", "text", struct(*other_columns).alias("others"))


def _unpack_other_columns(packed: DataFrame, docs: DataFrame) -> DataFrame:
    return packed.select("text", "others.*").select(*_quoted_column_names(docs))


def _quoted_column_names(docs: DataFrame) -> list[str]:
    return ["`{}`".format(name.replace("`", "``")) for name in docs.columns]
