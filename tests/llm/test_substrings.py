import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm import recompression
from millrace.llm.recompression import NO_ANCHOR, anchor_windows
from millrace.llm.substrings import remove_duplicate_substrings
from millrace.llm.words import split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
    make_documents_from_rows,
    words_of,
)


def find_repeated_window_starts(texts: list[str | None], window: int) -> list[set[int]]:
    ngrams_by_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in map(words_of, texts)
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        {start for start, ngram in enumerate(ngrams) if counts[ngram] > 1}
        for ngrams in ngrams_by_doc
    ]


def reference_deduplicated_words(
    texts: list[str | None], window: int
) -> list[list[str]]:
    deduplicated = []
    for text, starts in zip(texts, find_repeated_window_starts(texts, window)):
        removed = {start + offset for start in starts for offset in range(window)}
        deduplicated.append(
            [
                word
                for position, word in enumerate(words_of(text))
                if position not in removed
            ]
        )
    return deduplicated


def compute_anchors(
    texts: list[str], window: int, rounds: int
) -> list[tuple[int, int, range]]:
    words = split_words(pa.array(texts, pa.string()))
    doc_indices = words.owners()
    return [
        (
            anchor,
            doc_indices[first],
            range(start := first - words.offsets[doc_indices[first]], start + count),
        )
        for anchor, first, count in zip(
            *anchor_windows(words.hashes(), doc_indices, window, rounds)
        )
    ]


@settings(max_examples=300, deadline=None)
@given(st.data(), st.integers(1, 36), st.integers(1, 5))
def test_repeated_windows_share_an_anchor_across_batches(data, window, rounds):
    phrases = data.draw(
        st.lists(st.text("abcdef", max_size=50), min_size=1, max_size=4)
    )
    text_strategy = st.lists(st.sampled_from(phrases), max_size=5).map(
        lambda x: " ".join("".join(x))
    )
    first_batch, second_batch = (
        data.draw(st.lists(text_strategy, max_size=3)) for _ in range(2)
    )
    spans_by_anchor = defaultdict(list)
    for batch_offset, batch in [(0, first_batch), (len(first_batch), second_batch)]:
        for anchor, doc_index, starts in compute_anchors(batch, window, rounds):
            spans_by_anchor[anchor].append(
                [(doc_index + batch_offset, start) for start in starts]
            )
    shared = [
        spans
        for anchor, spans in spans_by_anchor.items()
        if len(spans) > 1 or anchor == NO_ANCHOR
    ]
    candidates = {position for spans in shared for span in spans for position in span}
    repeated = find_repeated_window_starts(first_batch + second_batch, window)
    assert {
        (doc_index, start)
        for doc_index, starts in enumerate(repeated)
        for start in starts
    } <= candidates


def test_non_repeating_text_has_sparse_unique_anchors():
    anchors = [anchor for anchor, _, _ in compute_anchors([prose(0, 50_000)], 35, 3)]
    assert len(anchors) < 50_000 / 8
    assert len(set(anchors)) == len(anchors)


def test_chunked_processing_preserves_anchors(monkeypatch):
    texts = [prose(0, 3000), "la " * 500]
    unchunked = compute_anchors(texts, 35, 3)
    monkeypatch.setattr(recompression, "_WINDOWS_AT_ONCE", 100)
    chunked = compute_anchors(texts, 35, 3)
    assert {span[:2] for span in chunked} == {span[:2] for span in unchunked}
    covered = {
        (doc_index, start) for _, doc_index, starts in chunked for start in starts
    }
    assert covered == {
        (doc_index, pos)
        for doc_index, n in enumerate([3000, 500])
        for pos in range(n - 34)
    }


@pytest.mark.parametrize("window, rounds", [(35, 3), (35, 6), (4, 2), (1, 1)])
def test_substring_deduplication_matches_brute_force(spark, window, rounds):
    rng = random.Random(window)
    passages = [
        prose(seed, size) for seed, size in enumerate([20, 34, 35, 36, 80, 300])
    ]
    passages += ["la " * 35, "lo " * 36, "tick tock " * 30, "a b c " * 9]
    texts = [
        " ".join(
            [prose(100 + n, n), *rng.choices(passages, k=n % 3), prose(200 + n, n % 7)]
        )
        for n in range(40)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "li " * 35,
        "lu " * 36,
        prose(300, 30_000) + " " + passages[-6],
    ]
    rows = collect_sorted_by_id(
        remove_duplicate_substrings(make_documents(spark, texts), window, rounds)
    )
    expected = reference_deduplicated_words(texts, window)
    assert [words_of(row.kept_text) for row in rows] == expected
    assert [row.n_words for row in rows] == [len(words_of(text)) for text in texts]
    assert [row.n_words - row.n_removed for row in rows] == list(map(len, expected))


def test_preserves_whitespace_in_retained_text(spark):
    texts = ["Title\n\nx y z\tend  here\n", "x\ny z"]
    first, second = collect_sorted_by_id(
        remove_duplicate_substrings(make_documents(spark, texts), window=3)
    )
    assert (first.kept_text, first.removed) == ("Title\n\nend  here\n", [(1, 4)])
    assert (second.kept_text, second.removed) == ("", [(0, 3)])


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    duplicate = prose(1, 40)
    unique = prose(2, 50)
    other = prose(3, 60)
    docs = make_documents_from_rows(
        spark,
        [(1, duplicate), (1, duplicate), (1, unique), (None, other), (None, None)],
    )
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("_key", "suspects", "n_words")}
    )
    rows = (
        remove_duplicate_substrings(docs)
        .select("n_words", "n_removed", "_key")
        .collect()
    )
    assert sorted(row[:2] for row in rows) == [
        (0, 0),
        (40, 40),
        (40, 40),
        (50, 0),
        (60, 0),
    ]
    assert {row[2] for row in rows} == {"mine"}


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).collect() == []


def test_verification_and_removal_reuse_text_shuffle(spark, settings, out):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    make_documents(spark, [prose(0)] * 2).withColumn(
        "source", F.lit("web")
    ).write.parquet(out)
    plan = (
        remove_duplicate_substrings(spark.read.parquet(out))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        sum("FileScan" in line and "text#" in line for line in plan.splitlines()) == 1
    )
    assert any(
        "ReusedExchange" in line and "text#" in line for line in plan.splitlines()
    )
