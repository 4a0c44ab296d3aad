import pyarrow as pa
from pyspark.sql import functions as F

from millrace.llm import batches
from millrace.llm.identity import document_key, select_documents_by_key
from millrace.llm.words import split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_documents_from_rows,
    words_of,
)


def test_words_split_on_ascii_whitespace_only():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    words = split_words(pa.array(["skipped", *texts]).slice(1))
    decoded = [word.decode() for word in words.vocabulary.take(words.codes).to_pylist()]
    actual = [
        decoded[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == list(map(words_of, texts))


def test_slice_batches_preserves_row_boundaries():
    texts = [
        "a" * size
        for size in (0, 10, 3 * batches.SLICE_BYTES, 0, batches.SLICE_BYTES, 1)
    ]
    slices = list(batches.slice_batches([pa.record_batch({"text": texts})]))
    assert len(slices) == 3
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts


def test_add_batch_columns_overwrites_only_same_named_columns(spark):
    docs = make_documents(spark, ["ab", None]).withColumns(
        {"size": F.lit("old"), "a.b": F.lit(1)}
    )
    result = batches.add_batch_columns(
        docs,
        lambda batch: [[len(text) for text in batch["text"].to_pylist()]],
        "size long",
    )
    assert [tuple(row) for row in collect_sorted_by_id(result)] == [
        (0, "ab", 2, 1),
        (1, None, 0, 1),
    ]


def test_invalid_utf8_bytes_are_replaced(spark):
    # The 0xFF byte is deliberately invalid UTF-8.
    docs = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert docs.select(batches.text_or_empty()).first()[0] == "a�b"


def test_select_documents_by_key_deduplicates_on_id_and_text(spark):
    docs = make_documents_from_rows(
        spark, [(1, "a"), (1, "a"), (1, "b"), (None, None), (2, "c")]
    )
    docs = docs.withColumns(
        {"_key": F.lit("mine"), "_rank": F.create_map(F.lit(1), F.lit(2))}
    )
    keys = docs.where("NOT text <=> 'b'").select(document_key().alias("key")).distinct()
    selected = select_documents_by_key(docs, keys)
    assert selected.columns == docs.columns
    assert [row[:3] for row in collect_sorted_by_id(selected)] == [
        (1, "a", "mine"),
        (2, "c", "mine"),
        (None, None, "mine"),
    ]
