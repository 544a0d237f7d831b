"""Tests for the helpers shared by all corpus operators."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from tallyhouse.llm import words
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.tables import (
    deduplicate_by_id,
    sample_labelled_texts,
    with_struct_fields,
    split_words,
    workspace,
)
from tallyhouse.session import session_settings
from tests.comparison import rows
from tests.llm.corpus import collect_by_id, reference_connected_components


def test_deduplicate_by_id_keeps_max_text(frame):
    docs = frame(
        "doc_id long, text string, row int", (1, "a", 1), (1, "b", 2), (1, None, 3)
    )
    docs = docs.union(
        frame("doc_id long, text string, row int", (None, "c", 4), (2, None, 5))
    )
    assert rows(deduplicate_by_id(docs.union(docs))) == [(1, "b", 2), (2, None, 5)]


def test_struct_fields_replace_columns_with_same_name(frame):
    result_df = with_struct_fields(
        frame("a int, Score string", (1, "old")), struct(lit(2).alias("score"))
    )
    assert (result_df.columns, rows(result_df)) == (["a", "score"], [(1, 2)])


def test_split_words_splits_only_on_ascii_whitespace(frame):
    texts = frame("text string", (" a\tb\x0b\nc d ",), ("",), (None,))
    assert [row[0] for row in texts.select(split_words(col("text"))).collect()] == [
        ["a", "b", "c d"],
        [],
        [],
    ]


def test_labelled_sample_is_bounded_and_deterministic(spark):
    docs = spark.range(500).selectExpr(
        "id AS doc_id", "string(id) AS text", "id % 2 AS label"
    )
    sample = rows(sample_labelled_texts(docs, docs, 40))
    assert len(sample) == 40
    assert sample == rows(sample_labelled_texts(docs, docs.repartition(7), 40))


def test_workspace_deletes_temp_tables_on_error(spark):
    with pytest.raises(KeyError), workspace(spark) as work:
        files = work.table(spark.range(3)).inputFiles()
        raise KeyError
    assert files and not any(
        Path(file.removeprefix("file:")).exists() for file in files
    )


@given(st.lists(st.none() | st.text("ab é\n\x00", max_size=60), max_size=6))
def test_word_hashes_map_one_to_one_to_distinct_words(texts):
    spans = words.WordSpans(pa.array(texts, pa.string()))
    expected = [(text or "").encode().split() for text in texts]
    assert spans.counts.tolist() == [len(doc_words) for doc_words in expected]
    all_words = [word for doc_words in expected for word in doc_words]
    hashes = spans.hashes().tolist()
    assert len(set(hashes)) == len(set(all_words)) == len(set(zip(hashes, all_words)))


def test_slices_cover_every_text_once():
    texts = pa.array(["abcd", None, "x" * 50, "", "efgh", "ijklmnop"])
    parts = [texts[part].to_pylist() for part in words.iter_slices(texts, size=10)]
    assert len(parts) > 2 and sum(parts, []) == texts.to_pylist()


def test_connected_components_of_chain_and_star_graphs_across_partitions(spark, frame):
    nodes = random.Random(0).sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *((nodes[100], node) for node in nodes[100:200]),
    ]
    edges += zip(nodes[200::2], nodes[201::2])
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, shuffle_conf), workspace(spark) as work:
        components_df = connected_components(
            frame("a long, b long", *edges).repartition(8), work
        )
        roots = collect_by_id(components_df, "root")
    assert roots == {
        node: root
        for node, root in reference_connected_components(nodes, edges).items()
        if node != root
    }
