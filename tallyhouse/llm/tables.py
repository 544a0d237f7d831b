"""Shared helpers for corpus operators: deduplication, result columns, sampling, scratch tables."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    shiftrightunsigned,
    split,
    struct,
    to_json,
    xxhash64,
)

from tallyhouse.session import session_settings
from tallyhouse.sources.filesystem import ScratchFolder

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace. Null text yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), f"{WHITESPACE_PATTERN}+"), "")


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per id, for operators that require a unique key.

    Among rows with the same id, the one with the greatest ``content_col`` value is kept. Rows with
    a null id are dropped. If there are no duplicates, only the ids are shuffled.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    sort_key = struct(content_col, to_json(struct("*")))
    return (
        df.groupBy(key).agg(max_by(struct("*"), sort_key).alias("row")).select("row.*")
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, overwriting any with the same name."""
    temp_col = f"result_{uuid.uuid4().hex}"
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def left_join_overwrite(
    left_df: DataFrame, right_df: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Left join on ``key``, with columns from ``right_df`` overwriting any with the same name."""
    return left_df.drop(*(name for name in right_df.columns if name != key)).join(
        right_df, key, "left"
    )


def uniform(*cols: Column | str, seed: int) -> Column:
    """Return a pseudorandom number in [0, 1) determined only by ``cols`` and ``seed``."""
    return shiftrightunsigned(xxhash64(lit(seed), *cols), 11) / float(1 << 53)


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    inverse_weight: Column | float = 1.0,
) -> DataFrame:
    """Return ``text`` and ``label`` for a seeded sample of ``labels`` (``doc_id``, ``label``).

    At most ``max_examples`` labels are sampled, which bounds the broadcast join used to look up
    their texts without shuffling the corpus. A label's sampling probability varies inversely with
    ``inverse_weight``. Rows with a null id, label or text are excluded.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .orderBy(uniform("doc_id", seed=0) * inverse_weight, "doc_id", "label")
        .limit(max_examples)
        .select("doc_id", "label")
        .distinct()
    )
    texts = docs.select("doc_id", "text").dropna()
    return texts.join(broadcast(sampled_labels), "doc_id").select("text", "label")


class Workspace:
    """Intermediate tables kept in shared scratch storage, so that they survive executor loss."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, ScratchFolder] = {}

    def table(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as Parquet and read it back, truncating its lineage."""
        folder = ScratchFolder(df.sparkSession)
        path = f"{folder.path}/rows"
        df.write.parquet(path)
        stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
        self._folders[stored_df] = folder
        return stored_df

    def release(self, table: DataFrame) -> None:
        """Delete one of this workspace's tables."""
        self._folders.pop(table).discard()

    def close(self) -> None:
        """Delete all of this workspace's tables."""
        for table in list(self._folders):
            self.release(table)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace that is deleted on exit. Shuffle files are freed after each table write."""
    scratch = Workspace()
    try:
        with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
            yield scratch
    finally:
        scratch.close()
