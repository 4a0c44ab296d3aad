"""Test the pipeline stages individually and end to end. The email address in the corpus is synthetic."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from millrace.llm.mixing import BY_LENGTH
from millrace.llm.tokenizing import ID_TYPE
from millrace.workspace import store
from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.llm.test_tokens import PLAIN_WORDS

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = "kept key leader fingerprint spans missing position block stream length ids stored_at"


def bytes_by_source(rows) -> Counter:
    return sum(
        (Counter({row.source: len(row.text.encode())}) for row in rows), Counter()
    )


def test_stage_outputs_propagate_to_packed_sequences(spark, many_partitions):
    texts = {n: prose(n, 300) for n in range(60)}
    texts |= {
        60: texts[0],
        61: texts[1].title().replace("É", "é"),
        62: prose(62).upper(),
        63: None,
    }
    texts[2] += " a@example.com"
    rows = [
        (n, text, "xx", "small" if n < 10 else "large", 0) for n, text in texts.items()
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, "unused"), name)
        stage_outputs.append(
            docs.orderBy("_metadata.file_name", "_metadata.row_index").collect()
        )
        # A stage must not depend on the partitioning or row order of the previous stage's output.
        docs = docs.repartition(5, "doc_id")
    filtered, deduplicated, redacted, mixed, pieces = stage_outputs
    assert sorted(row.doc_id for row in filtered) == list(range(62))
    assert sorted(row.doc_id for row in deduplicated) == list(range(60))
    changed = [row for row in redacted if row.text != texts[row.doc_id]]
    assert [(row.text[-8:], row.n_chars) for row in changed] == [
        (" [EMAIL]", len(texts[2]) - 6)
    ]
    input_bytes = bytes_by_source(redacted)
    mixed_bytes = bytes_by_source(mixed)
    target_bytes = (input_bytes["large"] * input_bytes.total() / 2) ** 0.5
    assert abs(mixed_bytes["small"] - input_bytes["small"]) < BY_LENGTH.size
    assert (
        abs(mixed_bytes["large"] - target_bytes)
        < BY_LENGTH.size
        < input_bytes["large"] - target_bytes
    )
    for row in mixed:
        doc_pieces = sorted(
            (piece.start, piece.ids) for piece in pieces if piece.doc_id == row.doc_id
        )
        ids = np.frombuffer(b"".join(ids for _, ids in doc_pieces), ID_TYPE)
        assert ids.tolist() == [*PLAIN_WORDS.encode(row.text).ids, 2]
    mix_positions = {row.doc_id: position for position, row in enumerate(mixed)}
    pieces.sort(key=lambda piece: (piece.length, mix_positions[piece.doc_id]))
    assert [piece.sequence_id for piece in pieces] == list(range(len(pieces)))


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_and_preserves_extra_columns(spark, name):
    rows = [(n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(50, prose(0), "xx", "web", 1)] * 2 + [
        (None, prose(1, 50_000), "xx", "web", 1)
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    docs = docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS.split(), F.lit("mine")))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, "unused")
    if name == "source_mixing":
        result_df = result_df.where("mix_position >= 0").drop("mix_position")
    actual = result_df.collect()
    assert {50, None} <= {row.doc_id for row in actual}
    if name != "packing":
        assert result_df.dtypes == docs.dtypes
        assert {value for row in actual for value in row[5:]} == {"mine"}


def test_redaction_does_not_add_missing_length_column(spark):
    docs = spark.createDataFrame([(1, "a@example.com")], "doc_id long, text string")
    assert corpus_pipeline.redact_personal_data(spark, docs, "unused").collect() == [
        (1, "[EMAIL]")
    ]


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).select("sequence_id", "ids").collect()
        == []
    )
