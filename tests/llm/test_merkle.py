from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import queries
from millrace.llm.merkle import (
    Manifest,
    TreeConfig,
    build_manifest,
    compute_root_from_proof,
    leaf_hash,
)
from millrace.llm.subtrees import node_index, tree_size
from tests.comparison import assert_same_rows, connect
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row) -> str:
    return digest(
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    )


def reference_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Build a Merkle tree level by level and return its root and each leaf's inclusion proof."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        ]
        for leaf, proof in enumerate(proofs):
            group, offset = divmod(leaf // span, arity)
            proof.append(
                (
                    "".join(sibling_groups[group][:offset]),
                    "".join(sibling_groups[group][offset + 1 :]),
                )
            )
        nodes, span = list(map(digest, sibling_groups)), span * arity
    return nodes[0], proofs


def reference_manifest(rows: list[tuple], arity: int = 8) -> list[tuple]:
    """Return each row with its leaf hash, subroot, root and inclusion proof."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], plain_leaf(row)))
    langs = sorted(
        {row[2] for row in rows}, key=lambda x: (x is not None, (x or "").encode())
    )
    groups = [[row for row in rows if row[2] == lang] for lang in langs]
    trees = [reference_tree(list(map(plain_leaf, group)), arity) for group in groups]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in trees], arity)
    return [
        (row, plain_leaf(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def reference_checks(rows: list[tuple], make_copy) -> list[tuple]:
    """Return the expected result of verifying a copy of each row against the original's proof."""
    checks = []
    for row, leaf, subroot, root, proof in reference_manifest(rows):
        node = plain_leaf(make_copy(row))
        for left, right in proof:
            node = digest([left, node, right])
        siblings_hash = digest(map("".join, proof))
        checks.append((row[0], leaf, subroot, root, siblings_hash, node, node == root))
    return checks


def test_binary_tree_uses_van_emde_boas_layout():
    levels = [
        node_index(2, 4, depth, np.arange(2**depth)).tolist() for depth in range(4)
    ]
    assert levels == [[0], [1, 2], [3, 6, 9, 12], [4, 5, 7, 8, 10, 11, 13, 14]]


@pytest.mark.parametrize("arity, levels", [(2, 1), (2, 9), (3, 6), (8, 5)])
def test_node_indices_are_unique_and_contiguous(arity, levels):
    indices = [
        node_index(arity, levels, depth, np.arange(arity**depth))
        for depth in range(levels)
    ]
    assert sorted(np.concatenate(indices)) == list(range(tree_size(arity, levels)))


@pytest.mark.parametrize("shape", [TreeConfig(), TreeConfig(8, 1), TreeConfig(3, 2)])
def test_proofs_match_reference_on_edge_case_rows(spark, many_partitions, shape):
    sizes = {
        None: 65,
        "": 1,
        "Z": 2,
        "a": 8,
        "b": 9,
        "c": 64,
        "é": 82,
        "￿": 1,
        "🙂": 10,
    }
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    rows = [
        (n * 37 % 251 - 9, "web", lang, n, prose(n, 3)) for n, lang in enumerate(langs)
    ]
    rows += [
        (None, None, "odd", None, text)
        for text in [*EDGE_CASE_TEXTS, "-", prose(0, 50_000)]
    ] * 2
    conflicting_columns = [
        "tree",
        "leaf",
        "id",
        "group",
        "position",
        "size",
        "proof",
        "kept",
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(conflicting_columns, F.lit(1))
    )
    proofs = build_manifest(docs, shape=shape).proofs()
    actual = proofs.select(
        "id", "leaf", "subroot", "root", "proof", compute_root_from_proof("leaf")
    ).collect()
    expected = [
        (row[0], *rest, rest[2]) for row, *rest in reference_manifest(rows, shape.arity)
    ]
    assert_same_rows(actual, expected)


def test_reloaded_manifest_verifies_selected_rows(spark, out):
    rows = [(n, "web", "en", 1, f"text {n}") for n in range(100)]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    with pytest.raises(FileNotFoundError):
        Manifest(spark, out)
    build_manifest(docs, out, shape=TreeConfig(8, 1))
    manifest = Manifest(spark, out)
    proofs = manifest.proofs(manifest.leaves.where("id IN (3, 99)"))
    # Deliberately corrupt one document.
    docs_with_proofs = docs.replace("text 3", "text three").join(
        proofs, F.expr("doc_id = id")
    )
    checks = docs_with_proofs.select(
        "doc_id", compute_root_from_proof(leaf_hash()) == manifest.root
    )
    assert dict(checks.collect()) == {3: False, 99: True}


@pytest.mark.parametrize("rows", [[], [(1, "web", "en", 1, "x")]])
def test_root_is_none_when_empty_and_leaf_hash_for_single_row(spark, rows):
    manifest = build_manifest(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    assert manifest.root == (plain_leaf(rows[0]) if rows else None)
    assert [row.proof for row in manifest.proofs().collect()] == [[]] * len(rows)


def test_verify_document_copies_matches_brute_force(spark, sample_dir):
    cursor = connect(sample_dir).execute(
        "SELECT doc_id, source, lang, n_chars, text FROM documents"
    )
    # Simulate corruption by removing hyphens from the copies.
    expected = reference_checks(
        cursor.fetchall(), lambda row: (*row[:4], row[4].replace("-", ""))
    )
    docs = queries.read_table(spark, sample_dir, "documents")
    assert {row[-1] for row in expected} == {True, False}
    assert_same_rows(
        queries.verify_document_copies(docs, F.translate("text", "-", "")).collect(),
        expected,
    )
