from collections import Counter
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from millrace.llm.network import TrainingConfig, fit_temperature, fit_network, sigmoid
from millrace.llm.quality_classifier import fit_quality_model, score_quality
from millrace.llm.word_vectors import (
    RandomIndexingConfig,
    learn_word_vectors,
    pool_word_vectors,
)
from millrace.llm.words import combine
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
    make_documents_from_rows,
    words_of,
)

LABEL_SCHEMA = "doc_id long, label int"
SMALL_INDEX_SPACE = RandomIndexingConfig(rows=4096, dimensions=32)


def hashes_of(text: str) -> list[int]:
    return [xxh64_intdigest(word.encode()) for word in words_of(text)]


def reference_word_vectors(
    texts, config: RandomIndexingConfig = RandomIndexingConfig()
) -> np.ndarray:
    """Compute reference word vectors by accumulating one co-occurrence pair at a time."""

    @cache
    def index_vector(word_hash: int) -> np.ndarray:
        vector = np.zeros(config.dimensions)
        for entry in range(config.nonzeros):
            index, sign = divmod(
                int(combine(np.array([word_hash], np.uint64), entry)[0]), 2
            )
            vector[index % config.dimensions] += 1 if sign else -1
        return vector

    cooccurrences = Counter()
    for hashes in map(hashes_of, texts):
        for distance in range(1, config.reach + 1):
            cooccurrences.update(
                [*zip(hashes, hashes[distance:]), *zip(hashes[distance:], hashes)]
            )
    sums = np.zeros((config.rows, config.dimensions))
    counts = np.zeros((config.rows, 1))
    for (word_hash, context_hash), n in cooccurrences.items():
        sums[word_hash % config.rows] += n * index_vector(context_hash)
        counts[word_hash % config.rows] += n
    centered = sums - counts * sums.sum(axis=0) / counts.sum()
    return centered / np.maximum(np.linalg.norm(centered, axis=1, keepdims=True), 1e-9)


def reference_pooling(text: str, vectors: np.ndarray) -> np.ndarray:
    """Compute reference features: word vector mean and standard deviation, length and lexical diversity."""
    hashes = hashes_of(text)
    rows = [word_hash % len(vectors) for word_hash in hashes]
    n = len(hashes)
    if not n:
        return np.zeros(2 * vectors.shape[1] + 3)
    lexical_features = [
        np.log(n + 1),
        len(set(rows)) / n,
        (len(set(pairwise(hashes))) + 1) / n,
    ]
    return np.concatenate(
        [vectors[rows].mean(axis=0), vectors[rows].std(axis=0), lexical_features]
    )


def test_words_in_similar_contexts_have_similar_vectors(spark):
    texts = [f"my small {pet} sleeps well" for pet in ("cat", "dog")]
    texts += ["a rusty bolt holds nothing", prose(0)]
    vectors = learn_word_vectors(make_documents(spark, texts), SMALL_INDEX_SPACE)
    cat, dog, bolt = pool_word_vectors(pa.array(["cat", "dog", "bolt"]), vectors)[
        :, : SMALL_INDEX_SPACE.dimensions
    ]
    assert cat @ dog > 0.9 and cat @ bolt < 0.5
    assert np.allclose(
        vectors,
        learn_word_vectors(make_documents(spark, texts[::-1], 1), SMALL_INDEX_SPACE),
    )


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    network = fit_network(points[:2000], labels[:2000], TrainingConfig())
    assert np.mean((network.probabilities(points[2000:]) > 0.5) == labels[2000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_classifies_quality_of_unlabelled_documents(spark):
    transforms = [
        str,
        str.upper,
        str,
        lambda text: text.replace(" ", " | "),
        lambda t: t[:30] * 20,
    ]
    rows = [(n, transforms[n % 5](prose(n))) for n in range(400)]
    true_labels = [int(transforms[n % 5] is str) for n in range(400)]
    edge_case_labels = [(None, 1), (0, None), (2, 7), (999, 0), (1, 1), (1, 0)]
    labels_df = spark.createDataFrame(
        [*enumerate(true_labels[:300]), *edge_case_labels], LABEL_SCHEMA
    )
    edge_case_rows = [(None, text) for text in [*EDGE_CASE_TEXTS, prose(0, 200_000)]]
    docs = make_documents_from_rows(
        spark, [*rows, rows[-1], *edge_case_rows]
    ).withColumn("score", F.lit("old"))
    model = fit_quality_model(
        docs.withColumn("label", F.lit(1)), labels_df, space=SMALL_INDEX_SPACE
    )
    scores = np.array(
        [row.score for row in collect_sorted_by_id(score_quality(docs, model))]
    )
    assert np.mean((scores[300:400] >= 0.7) == true_labels[300:]) >= 0.97
    assert scores[399] == pytest.approx(scores[400])
    assert len(scores) == docs.count() and np.all((scores >= 0) & (scores <= 1))


def test_scores_default_to_half_without_labels(spark):
    docs = make_documents(spark, [prose(0), None])
    model = fit_quality_model(
        docs.limit(0), spark.createDataFrame([], LABEL_SCHEMA), space=SMALL_INDEX_SPACE
    )
    assert [row.score for row in score_quality(docs, model).collect()] == [0.5, 0.5]
    assert score_quality(docs.limit(0), model).collect() == []
