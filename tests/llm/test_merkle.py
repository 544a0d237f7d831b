"""Tests for manifests and inclusion proofs against a list-based reference Merkle tree."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm.jobs import audit_manifest
from tallyhouse.llm.merkle import (
    TreeLayout,
    build_manifest,
    inclusion_proofs,
    read_manifest,
    verify_rows,
)
from tallyhouse.session import session_settings
from tests.comparison import rows
from tests.llm.corpus import collect_by_id

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes: list[str], fan_out: int) -> tuple[str, list[list]]:
    """Return the root hash and each leaf's proof: its left and right siblings at every level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % fan_out
            proof.append((nodes[start:position], nodes[position + 1 : start + fan_out]))
        nodes = [
            sha256_hex(*nodes[start : start + fan_out])
            for start in range(0, len(nodes), fan_out)
        ]
        positions = [position // fan_out for position in positions]
    return nodes[0], proofs


def reference_manifest(docs: list[tuple], fan_out: int = 3) -> tuple[str, list[tuple]]:
    """Return the root hash and an (id, leaf, subroot, proof) tuple for each row."""

    def sort_key(row: tuple) -> tuple:
        doc_id, source = row[:2]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id or 0,
            leaf_of(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(docs, key=sort_key), lambda row: row[1])
    ]
    subtrees = [
        reference_merkle_tree(list(map(leaf_of, group)), fan_out)
        for group in source_groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return root, [
        (row[0], leaf_of(row), subroot, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def assert_matches_reference(manifest, docs: list[tuple]) -> None:
    root, expected = reference_manifest(docs, manifest.layout.fan_out)
    proof_rows = inclusion_proofs(manifest).collect()
    actual = [(*row[:3], list(map(tuple, row.proof))) for row in proof_rows]
    assert manifest.root == root
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("fan_out", [3, 8])
def test_matches_reference_with_skewed_sources_across_range_partitions(
    spark, frame, fan_out
):
    # The last two source names sort differently in UTF-16 and UTF-8.
    sizes = {
        None: 2,
        "": 1,
        "a": 3,
        "b": 4,
        "c": 9,
        "d": 10,
        "hot": 200,
        "￮": 1,
        "😀": 28,
    }
    docs = [
        ((n * 7_919 + size) % 1_000 * 10**15 - 10**17, source, "en", n, f"é {n}")
        for source, size in sizes.items()
        for n in range(size)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest = build_manifest(
            frame(DOCUMENT_SCHEMA, *docs), layout=TreeLayout(fan_out=fan_out)
        )
    assert_matches_reference(manifest, docs)


def test_edge_case_rows_become_leaves_and_extra_columns_are_ignored(frame):
    docs = [
        *[(1, "web", None, None, None)] * 3,
        (1, "web", None, None, ""),
        (None, "web", "-", 0, "1:-"),
        (None, "web", "", -5, "long " * 200_000),
    ]
    conflicting_columns = dict.fromkeys(
        ["tree", "key", "digest", "proof", "a.b"], lit("own")
    )
    input_df = frame(DOCUMENT_SCHEMA, *docs).withColumns(conflicting_columns)
    manifest = build_manifest(input_df)
    assert_matches_reference(manifest, docs)
    assert rows(verify_rows(manifest, input_df), "verified") == [(True,)] * len(docs)


def test_single_leaf_is_root_and_empty_input_has_no_root(frame):
    row = (1, "web", "en", 1, "x")
    docs = frame(DOCUMENT_SCHEMA, row)
    leaf = leaf_of(row)
    audit_df = audit_manifest(build_manifest(docs), docs)
    assert rows(audit_df) == [(1, leaf, leaf, leaf, sha256_hex(), leaf, True)]
    empty_manifest = build_manifest(docs.limit(0))
    assert empty_manifest.root is None and rows(inclusion_proofs(empty_manifest)) == []
    assert rows(audit_manifest(empty_manifest, docs)) == [
        (1, None, None, None, None, None, False)
    ]


def test_stored_manifest_detects_modified_moved_and_added_rows(spark, frame, tmp_path):
    docs = [(n, f"source {n % 2}", "en", 4, f"a\nb{n}") for n in range(8)]
    with pytest.raises(FileNotFoundError):
        read_manifest(spark, str(tmp_path))
    build_manifest(frame(DOCUMENT_SCHEMA, *docs), str(tmp_path))
    modified_row = (*docs[1][:4], "ab1")
    tampered_df = frame(
        DOCUMENT_SCHEMA,
        docs[0],
        modified_row,
        (2, "other", *docs[2][2:]),
        (99, *docs[3][1:]),
    )
    actual = collect_by_id(
        verify_rows(read_manifest(spark, str(tmp_path)), tampered_df),
        "verified",
        "folded_root",
    )
    assert [doc_id for doc_id, (verified, _) in actual.items() if verified] == [0]

    digest = leaf_of(modified_row)
    for left_siblings, right_siblings in next(
        proof for doc_id, *_, proof in reference_manifest(docs)[1] if doc_id == 1
    ):
        digest = sha256_hex(*left_siblings, digest, *right_siblings)
    assert (actual[1][1], actual[99][1]) == (digest, None)
