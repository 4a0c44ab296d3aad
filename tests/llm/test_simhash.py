import random
import string
from collections.abc import Iterable
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from millrace.llm.components import connected_components
from millrace.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_hamming_edges,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
    make_documents_from_rows,
    words_of,
)

MASK_64 = (1 << 64) - 1
TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_fingerprint(text: str | None) -> int:
    words = words_of((text or "").translate(TO_LOWER))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def is_near_duplicate(a: int, b: int) -> bool:
    return ((a ^ b) & MASK_64).bit_count() <= 4


def test_fingerprints_match_reference():
    for text in [
        *EDGE_CASE_TEXTS[1:],
        "a b c d",
        "a b c d e",
        "x " * 9,
        prose(0, 70_000),
    ]:
        assert fingerprint(text, 4) & MASK_64 == plain_fingerprint(text)


def test_connected_components_on_chain_star_and_ring_graphs(spark):
    nodes = random.Random(0).sample(range(-500, 500), 160)
    chain = nodes[:40]
    star = nodes[40:150]
    ring = nodes[150:]
    edges = [*zip(chain, chain[1:]), *zip(ring, ring[1:] + ring[:1])]
    edges += [(max(star), node) for node in star] * 2
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    expected = reference_connected_components(nodes, edges)
    assert sorted(map(tuple, actual)) == sorted(
        x for x in expected.items() if x[0] != x[1]
    )


@pytest.mark.parametrize("bucket_size", [64, 1024])
def test_splitting_skewed_buckets_preserves_connectivity(spark, bucket_size):
    rng = random.Random(1)
    centers = [rng.getrandbits(64) for _ in range(40)]
    values = {
        (center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 6))))
        - (1 << 63)
        for center in centers * 5 + centers[:1] * 400
    }
    df = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    edges = find_hamming_edges(df, 4, bucket_size).collect()
    expected = [pair for pair in combinations(values, 2) if is_near_duplicate(*pair)]
    assert expected and reference_connected_components(
        values, edges
    ) == reference_connected_components(values, expected)


def test_hamming_distance_threshold_is_inclusive(spark):
    values = [(0,), (0b1111,), (0b11111 << 20,)]
    edges_df = find_hamming_edges(
        spark.createDataFrame(values, "fingerprint long"), 4, 16
    )
    assert set(map(tuple, edges_df.collect())) == {(0b1111, 0)}


def test_near_duplicate_groups_match_brute_force(spark):
    long_texts = [prose(seed, 600) for seed in range(6)]
    texts = [
        *EDGE_CASE_TEXTS,
        *long_texts,
        *(text + " added" for text in long_texts),
        long_texts[0].replace("a", "A"),
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if is_near_duplicate(fingerprints[a], fingerprints[b])
    ]
    rows = collect_sorted_by_id(near_duplicate_groups(make_documents(spark, texts)))
    assert [row.fingerprint & MASK_64 for row in rows] == fingerprints
    assert {
        row.doc_id: row.component_id for row in rows
    } == reference_connected_components(ids, edges)
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)


def test_deduplication_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    a, b, c = prose(1), prose(2), prose(3)
    duplicates = [(5, a), (5, a), (7, a), (None, a)]
    docs = make_documents_from_rows(
        spark, [*duplicates, (5, b), (None, c), (9, None), (8, "")]
    )
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("fingerprint", "key", "leader")}
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        [(5, a), (5, b), (None, c), (8, "")], key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_rejects_bucket_size_below_minimum(spark):
    with pytest.raises(ValueError, match="bucket_size"):
        find_hamming_edges(spark.createDataFrame([], "fingerprint long"), 4, 15)
