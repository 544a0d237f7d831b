"""Integration tests for the jobs and the corpus pipeline on Parquet tables."""

import hashlib
import os
import subprocess
import sys
import zlib
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import lit

import corpus_pipeline
from tallyhouse.llm import jobs, substrings, toxicity
from tallyhouse.plans.definitions import load_sql_definition
from tests.comparison import assert_same_rows, rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    least_squares_totals,
    random_words,
    join_words,
)


@pytest.fixture(scope="module")
def corpus_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


def column(source_dir: str, table_name: str, column_name: str) -> dict:
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column_name].to_pylist()))


@pytest.mark.parametrize(
    "job",
    [
        jobs.repeated_passage_removal,
        jobs.document_duplicates,
        jobs.embedding_duplicates,
    ],
)
def test_job_matches_sql_definition(spark, sample_dir, job):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(load_sql_definition(job))
        result_df = job(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


def test_toxicity_on_held_out_labels(spark, corpus_dir):
    labels = column(corpus_dir, "labels", "toxic")
    scores_df = jobs.toxicity_scores(spark, corpus_dir)
    predictions = collect_by_id(scores_df, "held_out", "predicted")
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, (held_out, _) in predictions.items()
    )
    outcomes = [
        (label, predictions[doc_id][1])
        for doc_id, label in labels.items()
        if predictions[doc_id][0]
    ]
    assert outcomes.count((1, 1)) > 2 * outcomes.count((1, 0))
    assert outcomes.count((0, 1)) < 0.03 * outcomes.count((0, 0))


def test_language_accuracy_on_held_out_documents(spark, corpus_dir):
    langs = column(corpus_dir, "documents", "lang")
    predictions = collect_by_id(
        jobs.language_predictions(spark, corpus_dir).filter("held_out"), "lang_pred"
    )
    assert (
        sum(langs[doc_id] == lang for doc_id, lang in predictions.items())
        >= 0.99 * len(predictions)
        > 0
    )


def test_checksums_and_sizes_match_source_texts(spark, sample_dir):
    texts = {
        doc_id: text.encode()
        for doc_id, text in column(sample_dir, "documents", "text").items()
    }
    decoded_digests = collect_by_id(
        jobs.token_round_trip(spark, sample_dir), "decoded_sha256"
    )
    assert decoded_digests == {
        doc_id: hashlib.sha256(text).hexdigest() for doc_id, text in texts.items()
    }
    manifest_entries = collect_by_id(
        jobs.shard_manifest(spark, sample_dir), "size", "text_crc32"
    )
    assert manifest_entries == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }


def test_corpus_mixture_converges_to_least_squares_optimum(spark, corpus_dir):
    mixture = jobs.corpus_mixture(
        spark, jobs.read_table(spark, corpus_dir, "documents"), corpus_dir
    )
    total_tokens = sum(mixture.wanted.values())
    low_quality = jobs.LOW_QUALITY
    assert total_tokens > 0.9 * (
        sum(mixture.natural.values()) - mixture.natural[low_quality]
    )
    assert mixture.wanted[low_quality] == pytest.approx(0.05 * total_tokens)
    # A language targeted in full also has tokens in mostly low-quality documents.
    assert mixture.converged
    assert mixture.expected == pytest.approx(
        least_squares_totals(mixture, 1.0), abs=5e-3 * total_tokens
    )


def test_task_code_unpickles_without_library_installed(tmp_path):
    pickled_task = cloudpickle.dumps(
        [substrings._remove_spans, toxicity._score_texts, toxicity.ToxicityModel({})]
    )
    load_script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'tallyhouse' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", load_script],
        input=pickled_task,
        cwd=tmp_path,
        check=True,
    )


class TestPipeline:
    def test_each_stage_handles_injected_and_edge_case_rows(
        self, spark, frame, corpus_dir, tmp_path
    ):
        # The abusive text is synthetic test data.
        original = random_words(1, 200)
        passage = random_words(2, 60)
        injected_texts = {
            -9: join_words(original, passage),
            -8: join_words(original[:-2], passage),
            -7: join_words(random_words(3, 80), passage),
            -6: join_words(passage[:30]),
            -5: "you stupid idiot, you pathetic moron",
            -4: None,
            -3: "",
            -2: join_words(random_words(4, 50_000)),
        }
        injected_rows = [
            (doc_id, text, None, None, None)
            for doc_id, text in [*injected_texts.items(), (None, "no id")]
        ]
        docs = jobs.read_table(spark, corpus_dir, "documents").union(
            frame(DOCUMENT_SCHEMA, *injected_rows, *injected_rows)
        )
        column_names = ["toxicity", "kept", "n_words", "copy", "others", "meta.url"]
        conflicting_columns = dict.fromkeys(column_names, lit("own"))
        docs = docs.withColumns(conflicting_columns)
        texts_by_stage = {}
        *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
        for name, stage in cleaning_stages:
            stage(spark, docs, corpus_dir).write.parquet(str(tmp_path / name))
            output_df = spark.read.parquet(str(tmp_path / name))
            assert output_df.dtypes == docs.dtypes
            assert set(rows(output_df, *map("`{}`".format, conflicting_columns))) == {
                ("own",) * len(conflicting_columns)
            }
            docs, texts_by_stage[name] = output_df, dict(
                rows(output_df, "doc_id", "text")
            )

        assert injected_texts.keys() - texts_by_stage["toxicity"].keys() == {-5}
        assert injected_texts.keys() - texts_by_stage["near_duplicates"].keys() == {
            -5,
            -8,
        }
        assert injected_texts.keys() - texts_by_stage["repeated_passages"].keys() == {
            -5,
            -8,
            -6,
        }
        assert texts_by_stage["repeated_passages"][-7].split() == random_words(3, 80)
        assert (
            texts_by_stage["mixing"].items()
            < texts_by_stage["repeated_passages"].items()
        )
        assert docs.filter("NOT n_chars <=> length(text)").isEmpty()
        assert (
            collect_by_id(encode(spark, docs, corpus_dir), "n_tokens").keys()
            == texts_by_stage["mixing"].keys()
        )

    def test_empty_tables_pass_through_every_stage(self, spark, sample_dir, tmp_path):
        for table in ("documents", "labels"):
            empty_table = pq.read_schema(f"{sample_dir}/{table}.parquet").empty_table()
            pq.write_table(empty_table, tmp_path / f"{table}.parquet")
        tokens_df = corpus_pipeline.run(spark, str(tmp_path))
        assert "token_ids" in tokens_df.columns and tokens_df.collect() == []
