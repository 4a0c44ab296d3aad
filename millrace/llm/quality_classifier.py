"""Document quality classifier: a small calibrated neural network over pooled word vectors."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import Columns, add_batch_columns, map_texts
from millrace.llm.network import Network, TrainingConfig, fit_network
from millrace.llm.word_vectors import (
    RandomIndexingConfig,
    learn_word_vectors,
    pool_word_vectors,
    pooled_feature_count,
)
from millrace.operators.aggregates import summarize
from millrace.operators.ranking import first_per_key


class QualityModel(NamedTuple):
    """The word vectors and network used for scoring. Model size is independent of corpus size."""

    vectors: np.ndarray
    network: Network


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    space: RandomIndexingConfig = RandomIndexingConfig(),
    training_config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Learn word vectors from all of ``docs`` and train the network on the labeled subset.

    ``labels`` has a ``doc_id`` and a ``label`` of 0 or 1. Other rows are ignored, and conflicting
    labels resolve to 0. At most ``max_examples`` ids are sampled by hash and collected to the driver
    for training, one example per id. With no examples, the model scores every document 0.5.
    """
    vectors = learn_word_vectors(docs, space)
    valid_labels = labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
    valid_labels = summarize(valid_labels, ["doc_id"], label="min(label)")
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)

    def extract_features(batch: pa.RecordBatch) -> Columns:
        features = [
            row.tobytes()
            for row in pool_word_vectors(batch["text"], broadcast_vectors.value)
        ]
        return batch["doc_id"], batch["label"], features

    labeled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    schema = "doc_id long, label int, features binary"
    featurized_docs = map_texts(
        labeled_docs, extract_features, schema, "doc_id", "label"
    )
    examples = (
        first_per_key(featurized_docs, ["doc_id"], ["features"])
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.frombuffer(b"".join(examples["features"].to_pylist()), np.float32)
    features = features.reshape(-1, pooled_feature_count(vectors))
    return QualityModel(
        vectors, fit_network(features, examples["label"].to_numpy(), training_config)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability of label 1 predicted from the text alone.

    Null and empty texts are scored as having no words, and long texts are not truncated. Duplicate
    rows are each scored, other columns are preserved, and empty input returns no rows. No shuffle
    is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        vectors, network = broadcast_model.value
        return [network.probabilities(pool_word_vectors(batch["text"], vectors))]

    return add_batch_columns(docs, score_batch, "score double")
