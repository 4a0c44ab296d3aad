"""Detect and redact PII using weak supervision, without hand-labelled spans.

Pattern, gazetteer and context labelers vote on candidate spans. For each format of each PII kind,
expectation-maximisation estimates the class prior and each labeler's reliability from vote
agreement across the corpus. The weighted votes become soft labels for a final classifier, which
also uses each span's shape and neighbouring words as features.
"""

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import Columns, add_batch_columns, map_texts
from millrace.llm.label_model import LabelModel, fit_label_model
from millrace.llm.network import sigmoid
from millrace.llm.pii_labelers import (
    PII_FORMATS,
    PII_KINDS,
    LABELERS,
    Candidate,
    find_candidates,
)
from millrace.operators.aggregates import summarize
from millrace.workspace import materialize

_TRAITS, _TRAIT_SLOTS = 4, 1 << 16
_SHAPE_PATTERNS = [
    (regex.compile(pattern), symbol)
    for pattern, symbol in [(r"\p{L}+", "a"), (r"\p{N}+", "9")]
]


class Span(NamedTuple):
    """A PII span over code points ``[start, end)``; ``certain`` if it has a standard format."""

    kind: str
    start: int
    end: int
    certain: bool
    probability: float


class SpanModel(NamedTuple):
    """Per-format label models and the classifier trained on their soft labels.

    The classifier has a bias per format, a weight per (format, labeler, vote), and a weight per
    hashed feature (``trait_weights``).
    """

    label_models: list[LabelModel]
    biases: np.ndarray
    vote_weights: np.ndarray
    trait_weights: np.ndarray

    def probability(self, candidate: Candidate) -> float:
        """Return the probability that a candidate is PII."""
        format_id, votes, hashed_features = _extract_features(candidate)
        vote_score = self.vote_weights[
            format_id, range(len(votes)), np.add(votes, 1)
        ].sum()
        return float(
            sigmoid(
                self.biases[format_id]
                + vote_score
                + self.trait_weights[hashed_features].sum()
            )
        )


def fit_pii_model(docs: DataFrame, max_examples: int = 100_000) -> SpanModel:
    """Fit a model on the candidates in ``docs``. With none, all labelers are weighted equally.

    The label models use all candidates, aggregated by format and vote pattern into at most a few
    thousand rows. The classifier is fitted on at most ``max_examples`` distinct feature rows,
    sampled by hash.
    """

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        feature_rows = [
            _extract_features(candidate)
            for _, candidate in find_candidates(batch["text"])
        ]
        return [[row[column] for row in feature_rows] for column in range(3)]

    features = map_texts(
        docs, featurize_batch, "form int, votes array<tinyint>, traits array<int>"
    )
    feature_counts = materialize(summarize(features, features.columns, n="count(*)"))
    patterns = (
        summarize(feature_counts, ["form", "votes"], n="sum(n)")
        .orderBy("votes")
        .toArrow()
    )
    format_ids = patterns["form"].to_numpy()
    votes = _lists_to_matrix(patterns["votes"], len(LABELERS))
    label_models = [
        fit_label_model(
            votes[format_ids == format_id],
            patterns["n"].to_numpy()[format_ids == format_id],
        )
        for format_id in range(len(PII_FORMATS))
    ]
    sample = (
        feature_counts.orderBy(F.xxhash64(*features.columns))
        .limit(max_examples)
        .toArrow()
    )
    return _fit_classifier(sample, label_models)


def detect_pii(docs: DataFrame, model: SpanModel, threshold: float = 0.6) -> DataFrame:
    """Add or replace ``spans``, a list of :class:`Span` sorted by start and then by kind.

    Emails, IPv4 addresses, card numbers and international phone numbers that pass validation are
    marked certain and always included. Other candidates are included if they reach ``threshold``
    and are not nested in another span. A null or empty text has no spans, and long texts are
    scanned in full. Rows are processed independently, including duplicates, and empty input returns
    no rows.
    """
    fields = (
        "kind: string, start: long, end: long, certain: boolean, probability: double"
    )
    return add_batch_columns(
        docs,
        lambda batch: [_detect_spans(batch["text"], model, threshold)],
        f"spans array<struct<{fields}>>",
    )


def redact(docs: DataFrame, model: SpanModel, threshold: float = 0.6) -> DataFrame:
    """Replace each span that :func:`detect_pii` finds in ``text`` with its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. A null text stays null.
    """

    def redact_batch(batch: pa.RecordBatch) -> Columns:
        texts = map(
            _redact_text,
            batch["text"].to_pylist(),
            _detect_spans(batch["text"], model, threshold),
        )
        return [
            pa.array(list(texts), mask=batch["missing"].to_numpy(zero_copy_only=False))
        ]

    return add_batch_columns(docs, redact_batch, "text string", missing="text IS NULL")


def _detect_spans(
    texts: pa.Array, model: SpanModel, threshold: float
) -> list[list[Span]]:
    spans_by_text = [[] for _ in range(len(texts))]
    for index, span in find_candidates(texts):
        probability = model.probability(span)
        if span.certain or probability >= threshold:
            spans_by_text[index].append(
                Span(span.kind, span.start, span.end, span.certain, probability)
            )
    return [_drop_nested_spans(spans) for spans in spans_by_text]


def _drop_nested_spans(spans: list[Span]) -> list[Span]:
    filtered_spans, max_end = [], 0
    for span in sorted(
        spans, key=lambda span: (span.start, -span.end, not span.certain)
    ):
        if span.certain or span.end > max_end:
            filtered_spans.append(span)
        max_end = max(max_end, span.end)
    return sorted(
        filtered_spans,
        key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end),
    )


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _extract_features(candidate: Candidate) -> tuple[int, list[int], list[int]]:
    """Return a candidate's format id, labeler votes and hashed feature indices."""
    shape = candidate.value
    for pattern, symbol in _SHAPE_PATTERNS:
        shape = pattern.sub(symbol, shape)
    if candidate.kind == "name":
        span_features = candidate.value.split()
    else:
        span_features = shape, (candidate.end - candidate.start).bit_length()
    features = *span_features, candidate.before[-1:], candidate.after[:1]
    feature_keys = (
        f"{candidate.form} {candidate.check} {i} {x}" for i, x in enumerate(features)
    )
    hashed_features = [zlib.crc32(key.encode()) % _TRAIT_SLOTS for key in feature_keys]
    return candidate.form, [labeler(candidate) for labeler in LABELERS], hashed_features


def _fit_classifier(examples: pa.Table, label_models: list[LabelModel]) -> SpanModel:
    """Fit a logistic regression on soft labels, initialized from the label models.

    Each example with votes is also included with its votes masked, using a separate bias. This
    trains the hashed feature weights to classify spans on which the labelers abstain or tie.
    """
    format_ids = examples["form"].to_numpy()
    votes = _lists_to_matrix(examples["votes"], len(LABELERS))
    biases = np.array([model.silence for model in label_models])
    vote_weights = np.array([model.weights for model in label_models])
    initial_weights = np.concatenate(
        [np.zeros(_TRAIT_SLOTS), biases, 0 * biases, vote_weights.ravel()]
    )
    offsets = np.cumsum([_TRAIT_SLOTS, len(PII_FORMATS), len(PII_FORMATS)])
    vote_coords = format_ids[:, None], range(len(LABELERS)), votes + 1
    vote_idx = np.ravel_multi_index(vote_coords, vote_weights.shape)
    hashed_features = _lists_to_matrix(examples["traits"], _TRAITS)
    has_votes = votes.any(axis=1)
    features = np.column_stack(
        [
            hashed_features,
            offsets[0] + format_ids,
            np.where(votes, offsets[2] + vote_idx, -1),
        ]
    )
    masked_features = np.column_stack(
        [hashed_features, offsets[1] + format_ids, np.full(votes.shape, -1)]
    )
    labels = sigmoid(np.where(features < 0, 0, initial_weights[features]).sum(axis=1))
    weights = _fit_logistic_regression(
        np.vstack([features, masked_features[has_votes]]),
        np.append(labels, labels[has_votes]),
        initial_weights,
    )
    feature_weights, biases, _, flat_vote_weights = np.split(weights, offsets)
    return SpanModel(
        label_models,
        biases,
        flat_vote_weights.reshape(vote_weights.shape),
        feature_weights,
    )


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    initial_weights: np.ndarray,
    steps: int = 100,
    l2_penalty: float = 2.0,
) -> np.ndarray:
    """Fit weights with L2 regularization towards ``initial_weights``.

    Each row of ``features`` lists the indices of its active features, with -1 for unused entries.
    """
    row_idx = np.nonzero(features >= 0)[0]
    feature_idx = features[features >= 0]
    # Scaling by an upper bound on each weight's curvature keeps every step from overshooting.
    curvature = (
        np.bincount(
            feature_idx, np.bincount(row_idx)[row_idx] / 4, len(initial_weights)
        )
        + l2_penalty
    )
    weights = initial_weights.copy()
    for _ in range(steps):
        error = (
            sigmoid(np.bincount(row_idx, weights[feature_idx], len(labels))) - labels
        )
        gradient = np.bincount(
            feature_idx, error[row_idx], len(initial_weights)
        ) + l2_penalty * (weights - initial_weights)
        weights -= gradient / curvature
    return weights


def _lists_to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, width)
