"""Tests for the invariants of interleaved shards."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import struct, to_json

from tallyhouse.llm.sharding import interleave_shards, write_shards
from tallyhouse.llm.tables import uniform
from tests.builders import make_frame
from tests.comparison import rows

SIZES = {"hot": 2_001, "warm": 700, None: 160, "": 33, "rare": 3}


@pytest.fixture(scope="module")
def corpus(spark):
    sources = [source for source, size in SIZES.items() for _ in range(size)]
    return make_frame(spark, "doc_id long, source string", enumerate(sources))


def test_shards_match_global_sort_by_fractional_rank(corpus):
    random_cols = uniform("doc_id", seed=3), uniform(to_json(struct("source")), seed=3)
    ranks, fractional_ranks = Counter(), []
    for _, offset, doc_id, source in sorted(corpus.select(*random_cols, "*").collect()):
        fractional_ranks.append(((ranks[source] + offset) / SIZES[source], doc_id))
        ranks[source] += 1
    slots, expected = Counter(), []
    for position, (_, doc_id) in enumerate(sorted(fractional_ranks)):
        shard = position * 7 // len(fractional_ranks)
        expected.append((shard, slots[shard], doc_id))
        slots[shard] += 1
    assert (
        rows(interleave_shards(corpus, 7, seed=3), "shard", "slot", "doc_id")
        == expected
    )


def test_shards_and_their_prefixes_preserve_source_proportions(corpus):
    assignments = rows(
        interleave_shards(corpus, 7), "shard", "slot", "source", "doc_id"
    )
    assert sorted(row[3] for row in assignments) == list(range(sum(SIZES.values())))
    shard_sizes = Counter(row[0] for row in assignments)
    assert (
        sorted(shard_sizes) == list(range(7))
        and max(shard_sizes.values()) - min(shard_sizes.values()) == 1
    )
    for shard, size in shard_sizes.items():
        shard_rows = [row for row in assignments if row[0] == shard]
        assert [row[1] for row in shard_rows] == list(range(size))
        for prefix in (shard_rows, shard_rows[:50]):
            source_counts = Counter(row[2] for row in prefix)
            for source, total in SIZES.items():
                assert (
                    abs(source_counts[source] - len(prefix) * total / len(assignments))
                    < 2.5
                )


def test_order_depends_on_seed_not_partitioning(corpus):
    assignments = rows(interleave_shards(corpus, 4))
    assert assignments == rows(interleave_shards(corpus.repartition(11), 4))
    num_reassigned = sum(
        a[2] != b[2]
        for a, b in zip(assignments, rows(interleave_shards(corpus, 4, seed=1)))
    )
    assert num_reassigned / len(assignments) == pytest.approx(0.75, abs=0.05)


def test_handles_edge_case_rows_column_conflicts_and_empty_input(frame):
    schema = "doc_id long, source string, text string, shard string, row int"
    input_rows = [
        *[(1, "a", "x" * 200_000, "old", 1)] * 2,
        (None,) * 5,
        (1, "a", "", "", 2),
    ]
    sharded_df = interleave_shards(frame(schema, *input_rows), 16)
    assert sharded_df.columns == ["doc_id", "source", "text", "shard", "row", "slot"]
    assert rows(sharded_df, "row", "slot") == [(None, 0), (1, 0), (1, 0), (2, 0)]
    assert len(set(rows(sharded_df, "shard"))) == 4
    assert interleave_shards(frame(schema), 16).collect() == []


def test_written_shards_are_sorted_by_slot(corpus, tmp_path):
    write_shards(interleave_shards(corpus, 3), str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted(Path(tmp_path, "shards", f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(slots) > 900 and slots == list(range(len(slots)))
