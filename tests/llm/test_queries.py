"""Validate each query on the full sample corpus against SQL, brute-force results or held-out labels."""

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations
from statistics import mode

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import queries
from millrace.llm.mixing import BY_LENGTH
from millrace.llm.tokenizing import ID_TYPE
from tests.comparison import assert_same_rows, connect, run_reference_query
from tests.llm.test_neighbours import brute_force_top_k
from tests.llm.test_pfair import reference_schedule
from tests.llm.test_quality_classifier import reference_pooling, reference_word_vectors
from tests.llm.test_simhash import (
    is_near_duplicate,
    plain_fingerprint,
    reference_connected_components,
)
from tests.llm.test_tokens import PLAIN_BYTES, PLAIN_WORDS


@pytest.fixture(scope="module")
def fetch(sample_dir):
    return lambda sql: connect(sample_dir).execute(sql).fetchall()


@pytest.fixture(scope="module")
def texts(fetch):
    return dict(fetch("SELECT doc_id, coalesce(text, '') FROM documents"))


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", [queries.rule_verdicts, queries.repeated_passages])
def test_query_matches_reference_sql(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    expected = run_reference_query(query.__name__, sample_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.rows)


def test_quality_scores_predict_held_out_labels(spark, sample_dir, fetch, texts):
    labels = dict(fetch("SELECT doc_id, quality FROM labels"))
    rows = queries.quality_scores(spark, sample_dir).collect()
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in texts}
    assert {row.doc_id: row.held_out for row in rows} == held_out
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) >= 0.95


def test_quality_scores_ignore_held_out_labels_and_extra_columns(
    spark, sample_dir, tmp_path
):
    flipped_quality = F.expr("IF(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    labels_df = queries.read_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs = queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    results = [
        queries.quality_scores(spark, data_dir).collect()
        for data_dir in (sample_dir, tmp_path)
    ]
    assert_same_rows(*results)


def test_quality_scores_match_reference_vectors_pooling_and_forward_pass(
    spark, sample_dir, texts, monkeypatch
):
    models, original_score = [], queries.score_quality
    monkeypatch.setattr(
        queries, "score_quality", lambda d, m: models.append(m) or original_score(d, m)
    )
    scores = dict(
        queries.quality_scores(spark, sample_dir).select("doc_id", "score").collect()
    )
    vectors = reference_word_vectors(texts.values())
    network = models[0].network
    np.testing.assert_allclose(models[0].vectors, vectors, atol=1e-6)
    hidden_weights, hidden_bias, output_weights, output_bias = network.weights
    for doc_id, text in texts.items():
        features = np.clip(
            (reference_pooling(text, vectors) - network.center) / network.scale, -8, 8
        )
        (logit,) = (
            np.maximum(features @ hidden_weights + hidden_bias, 0) @ output_weights
            + output_bias
        )
        expected = 1 / (1 + np.exp(-logit / network.temperature))
        assert scores[doc_id] == pytest.approx(expected, abs=1e-3)


def test_embedding_neighbours_meet_recall_threshold(spark, sample_dir, fetch):
    points = np.array(
        [row[0] for row in fetch("SELECT embedding FROM embeddings ORDER BY vec_id")]
    )
    expected = {
        (q, neighbour)
        for q in range(0, len(points), 20)
        for neighbour in brute_force_top_k(points, q, 20)
    }
    actual = (
        queries.embedding_neighbours(spark, sample_dir)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.95 * len(expected)


def test_simhash_groups_match_brute_force(spark, sample_dir, texts):
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if is_near_duplicate(fingerprints[a], fingerprints[b])
    ]
    components = reference_connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_dir).collect(), expected)


def test_paragraph_token_counts_sum_to_document_total(spark, sample_dir, texts):
    totals_df = (
        queries.paragraph_tokens(spark, sample_dir).groupBy("doc_id").sum("n_tokens")
    )
    assert dict(totals_df.collect()) == {
        n: len(PLAIN_BYTES.encode(text)) for n, text in texts.items()
    }


def test_tokens_are_attributed_to_paragraph_with_largest_overlap(
    spark, sample_dir, texts
):
    expected = Counter()
    for doc_id, text in texts.items():
        paragraphs = re.findall(r"[^\n]*\n+|[^\n]+", text)
        paragraph_by_char = [
            index for index, paragraph in enumerate(paragraphs) for _ in paragraph
        ]
        for start, end in PLAIN_BYTES.encode(text).offsets:
            expected[doc_id, mode(paragraph_by_char[start : max(end, start + 1)])] += 1
    rows = queries.paragraph_tokens(spark, sample_dir).where("n_tokens > 0").collect()
    assert {(row.doc_id, row.section): row.n_tokens for row in rows} == expected


def test_packed_pieces_cover_all_tokens(spark, sample_dir, texts):
    ids_by_doc = {
        n: np.array([*PLAIN_WORDS.encode(text).ids, 2], ID_TYPE)
        for n, text in texts.items()
    }
    packed_counts = Counter()
    for row in sorted(queries.packed_pieces(spark, sample_dir).collect()):
        assert row.start == packed_counts[row.doc_id]
        packed_counts[row.doc_id] += row.length
        assert row.ids_crc32 == zlib.crc32(
            ids_by_doc[row.doc_id][row.start : packed_counts[row.doc_id]]
        )
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }


def test_schedule_assigns_each_document_a_unique_position_within_its_window(
    spark, sample_dir, texts
):
    rows = queries.source_schedule(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert len({row.position for row in rows}) == len(rows)
    assert all(row.release <= row.slot < row.deadline for row in rows)


def test_schedule_follows_temperature_scaled_weights_in_every_slot(
    spark, sample_dir, fetch
):
    sizes = dict(
        fetch("SELECT source, sum(greatest(strlen(text), 1)) FROM documents GROUP BY 1")
    )
    mean = np.mean(list(sizes.values()))
    targets = {
        source: min(size, round((size * mean) ** 0.5)) for source, size in sizes.items()
    }
    slots = reference_schedule(
        targets, {s: -(-size // BY_LENGTH.size) for s, size in sizes.items()}
    )
    total = sum(targets.values())
    for row in queries.source_schedule(spark, sample_dir).collect():
        assert (row.weight, row.slot) == (
            targets[row.source] / total,
            slots[row.source, row.block],
        )
        assert row.in_mix == (row.slot * BY_LENGTH.size < total)
        assert row.weight * row.slot < row.block + 1 < row.weight * (row.slot + 1) + 1


def test_chat_round_trip_preserves_conversations(spark, sample_dir, fetch):
    turns = defaultdict(str)
    loss_texts = defaultdict(str)
    for conv_id, role, text in fetch(
        "SELECT conv_id, role, text FROM conversations ORDER BY turn"
    ):
        turns[conv_id] += f"{role}\n{text}\n"
        loss_texts[conv_id] += text if role == "assistant" else ""
    result_df = queries.chat_round_trip(
        queries.read_table(spark, sample_dir, "conversations")
    )
    assert_same_rows(
        result_df.select(
            "conv_id", "turns_sha256", "loss_chars", "loss_sha256"
        ).collect(),
        [
            (n, digest(turns[n]), len(loss_texts[n]), digest(loss_texts[n]))
            for n in turns
        ],
    )
