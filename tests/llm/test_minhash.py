import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.llm import queries
from millrace.llm.buckets import find_bucket_components
from millrace.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from millrace.llm.signatures import MinHashConfig, hashed_shingles, numbered_shingles
from tests.comparison import assert_same_rows, connect
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    make_documents_from_rows,
    words_of,
)
from tests.llm.test_simhash import reference_connected_components

FOUR_GRAM_SIMILARITY = SimilarityConfig(shingle_words=4)


def reference_shingles(text: str | None, width: int = 4) -> set[tuple]:
    words = [word.encode().lower() for word in words_of(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def reference_groups(texts: dict[int, str | None]) -> list[tuple[int, int, int]]:
    shingle_sets = {doc_id: reference_shingles(text) for doc_id, text in texts.items()}
    postings = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            postings[shingle].append(doc_id)
    intersection_sizes = Counter(
        pair for ids in postings.values() for pair in combinations(ids, 2)
    )
    union_sizes = {
        (a, b): len(shingle_sets[a]) + len(shingle_sets[b]) - n
        for (a, b), n in intersection_sizes.items()
    }
    edges = [
        pair
        for pair, n in intersection_sizes.items()
        if 100 * n >= 80 * union_sizes[pair]
    ]
    groups = reference_connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingles), groups[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("shingles_of", [hashed_shingles, numbered_shingles])
@pytest.mark.parametrize("width", [1, 4, 5])
def test_shingle_overlaps_match_reference(shingles_of, width):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "a b",
        "A\tb",
        "a b c",
        "a b c d",
        "a b c d a b c d e",
        prose(0),
    ]
    actual = shingles_of(pa.array(texts), width)
    expected = [reference_shingles(text, width) for text in texts]
    overlaps = [len(np.intersect1d(a, b)) for a in actual for b in actual]
    assert overlaps == [len(a & b) for a in expected for b in expected]


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("shared", [0, 40, 80])
def test_jaccard_estimate_mean_and_std_match_independent_permutations(bits, shared):
    config = MinHashConfig(bits=bits)
    n_exclusive = (100 - shared) // 2
    unions = (
        np.random.default_rng(0).integers(2**63, size=(2000, 100)).astype(np.uint64)
    )
    left = config.minima(list(unions[:, :-n_exclusive]))
    right = config.minima(list(unions[:, n_exclusive:]))
    estimates = config.estimate(config.pack(left), config.pack(right))
    match_prob = shared / 100 + (1 - shared / 100) / 2**bits
    expected_std = (match_prob * (1 - match_prob) / config.permutations) ** 0.5 / (
        1 - 2**-bits
    )
    assert estimates.mean() == pytest.approx(shared / 100, abs=0.005)
    assert estimates.std() == pytest.approx(expected_std, rel=0.1)
    assert estimates.min() >= config.lowest_estimate(shared / 100)
    collision_rate = np.mean(config.bands(left) == config.bands(right))
    assert collision_rate == pytest.approx(
        (shared / 100) ** config.band_rows, abs=0.005
    )


@pytest.mark.parametrize("cell_size", [512, 6])
def test_clusters_and_chains_near_threshold_match_brute_force(spark, cell_size):
    rng, texts = random.Random(0), [prose(0), prose(1)]
    for _ in range(15):
        texts.append(apply_random_edits(texts[-1], 3, rng))
    texts += [apply_random_edits(texts[0], rng.randint(1, 5), rng) for _ in range(70)]
    texts += [f"{prose(2)} {prose(n, n)}" for n in range(10, 40)] + [
        texts[5].upper()
    ] * 9
    numbers = [str(n) for n in range(104)]
    texts += [" ".join(numbers[:n]) for n in (66, 83, 103)] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    groups = near_duplicate_groups(
        make_documents(spark, texts), FOUR_GRAM_SIMILARITY, cell_size
    )
    assert_same_rows(
        groups.drop("key", "leader").collect(), reference_groups(dict(enumerate(texts)))
    )


def test_comparison_count_is_linear_for_large_bucket_of_similar_members(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def make_kind_matcher(rows):
        kinds = rows["kind"].to_numpy()
        return lambda a, b: comparisons.add(len(a)) or kinds[a] == kinds[b]

    attributes = spark.range(5000).selectExpr(
        "id AS node", "IF(id IN (7, 4321), 1, 0) AS kind"
    )
    members = attributes.selectExpr("0L AS bucket", "node", "1 AS weight")
    roots = find_bucket_components(
        members, attributes, make_kind_matcher, cell_weight=50
    )
    assert dict(roots.groupBy("root").count().collect()) == {0: 4997, 7: 1}
    assert comparisons.value < 4 * 5000


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = prose(1, 100_000)
    rows = [
        (5, prose(0)),
        (5, prose(0)),
        (None, prose(0)),
        (6, long_text),
        (3, f"{long_text} more"),
    ]
    rows += [(None, prose(2)), (7, None), (8, "")]
    conflicting_columns = ["key", "digest", "node", "bands", "signature", "leader"]
    docs = make_documents_from_rows(spark, rows).withColumns(
        dict.fromkeys(conflicting_columns, F.lit(1))
    )
    expected = [(*row, *[1] * len(conflicting_columns)) for row in [rows[0], *rows[4:]]]
    assert_same_rows(drop_near_duplicates(docs).collect(), expected)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_minhash_groups_query_matches_brute_force(spark, sample_dir):
    texts = dict(
        connect(sample_dir).execute("SELECT doc_id, text FROM documents").fetchall()
    )
    expected = [(*row, row[0] == row[2]) for row in reference_groups(texts)]
    assert_same_rows(queries.minhash_groups(spark, sample_dir).collect(), expected)
