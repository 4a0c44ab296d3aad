from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm import tokenizing
from millrace.llm.packing import (
    binary_lengths,
    decompose_documents,
    assign_length_buckets,
)
from millrace.llm.token_counts import (
    SECTIONS_TYPE,
    SENTENCE_END,
    BoundaryPolicy,
    count_section_tokens,
    count_tokens,
    concat_fields,
    split_and_count,
    split_sections,
)
from millrace.llm.tokenizing import ID_TYPE, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    make_documents_from_rows,
)

WORD_BPE_VOCAB = Vocabulary.load("word_bpe_49k.json", drops_white_space=True)
BYTE_BPE_VOCAB = Vocabulary.load("byte_bpe_50k.json")
TIKTOKEN_VOCAB = Vocabulary.load("byte_bpe_50k.tiktoken")
PLAIN_WORDS = Tokenizer.from_str(WORD_BPE_VOCAB.content)
PLAIN_BYTES = Tokenizer.from_str(BYTE_BPE_VOCAB.content)

SPECIAL_STRINGS = [
    " ",
    "\n",
    "  ",
    "'s",
    "\N{COMBINING ACUTE ACCENT}",
    "Σ",
    "\x07",
    "<|endoftext|>",
]
FRAGMENTS = st.sampled_from([*SPECIAL_STRINGS, *EDGE_CASE_TEXTS[1:]])
TEXTS = st.lists(
    FRAGMENTS | st.text(st.characters(max_codepoint=0x52F), max_size=6)
).map("".join)
INTERVALS = st.lists(st.tuples(st.integers(0, 20), st.integers(0, 8)), max_size=8).map(
    lambda pairs: sorted((start, start + size) for start, size in pairs)
)


@settings(deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=3))
def test_word_cache_preserves_token_ids(texts):
    expected = [
        PLAIN_WORDS.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids.tolist() for ids in WORD_BPE_VOCAB.encode(pa.array(texts))] == expected


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 1000)
    for text in map(prose, range(5)):
        assert (
            WORD_BPE_VOCAB.encode(pa.array([text]))[0].tolist()
            == PLAIN_WORDS.encode(text).ids
        )


def test_cache_eviction_retains_frequent_words(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
    encoder = tokenizing._WordEncoder(WORD_BPE_VOCAB.content)
    for text in ["common"] * 5 + [
        " ".join(map(str, range(n, 900, 3))) for n in range(3)
    ]:
        encoder.encode(pa.array([text]))
    assert encoder._known["word"].to_pylist() == [b"common"]


@settings(deadline=None)
@given(TEXTS.map(lambda text: text.replace("<|", "<")))
def test_byte_bpe_ids_and_offsets_match_reference_tokenizer(text):
    encoding = PLAIN_BYTES.encode(text, add_special_tokens=False)
    for vocabulary in (TIKTOKEN_VOCAB, BYTE_BPE_VOCAB):
        assert vocabulary.encode(pa.array([text]))[0].tolist() == encoding.ids
        assert list(zip(*vocabulary.locator()(text))) == encoding.offsets


def test_encodes_very_long_whitespace_run():
    text = "\n" * 1_200_000 + "end"
    starts, ends = TIKTOKEN_VOCAB.locator()(text)
    assert (starts[0], ends[-1]) == (0, len(text))


@given(INTERVALS, INTERVALS, st.sampled_from(BoundaryPolicy))
def test_token_attribution_matches_character_level_reference(
    tokens, sections, crossing
):
    unassigned = len(sections)
    counts = Counter()
    crossing_counts = Counter()
    section_by_char = {
        pos: i
        for i, bounds in reversed(list(enumerate(sections)))
        for pos in range(*bounds)
    }
    for start, end in tokens:
        overlaps = Counter(
            section_by_char[pos]
            for pos in range(start, max(end, start + 1))
            if pos in section_by_char
        )
        assigned_section = {
            BoundaryPolicy.FIRST: min(overlaps, default=unassigned),
            BoundaryPolicy.LAST: max(overlaps, default=unassigned),
            BoundaryPolicy.LARGEST_OVERLAP: max(
                overlaps, key=overlaps.get, default=unassigned
            ),
        }[crossing]
        counts[assigned_section] += 1
        crossing_counts[assigned_section] += len(overlaps) > 1
    actual = count_section_tokens(
        *(np.array(x, int).reshape(-1, 2).T for x in (tokens, sections)), crossing
    )
    expected = [
        [totals[section] for section in range(unassigned + 1)]
        for totals in (counts, crossing_counts)
    ]
    assert [totals.tolist() for totals in actual] == expected


@pytest.mark.parametrize(
    "crossing, expected",
    [
        (BoundaryPolicy.FIRST, [2, 1]),
        (BoundaryPolicy.LAST, [1, 2]),
        (BoundaryPolicy.LARGEST_OVERLAP, [1, 2]),
    ],
)
def test_token_spanning_two_fields_follows_boundary_policy(spark, crossing, expected):
    docs = make_documents(spark, ["orld!"]).withColumn("title", F.lit("Hello w"))
    rows = count_tokens(
        concat_fields(docs, ["title", "text"], ""), TIKTOKEN_VOCAB, crossing
    ).collect()
    assert [(row.name, row.n_tokens) for row in rows] == list(
        zip(["title", "text"], expected)
    )
    assert [row.n_crossing for row in rows] == [count - 1 for count in expected]


def test_section_token_counts_sum_to_document_total(spark):
    texts = [*EDGE_CASE_TEXTS[:-1], prose(0), prose(1, 50_000)]
    counts_df = count_tokens(
        split_sections(make_documents(spark, texts), SENTENCE_END), TIKTOKEN_VOCAB
    )
    totals = (
        counts_df.groupBy("doc_id", "doc_tokens")
        .sum("n_tokens", "n_crossing")
        .collect()
    )
    expected = [len(PLAIN_BYTES.encode(text or "").ids) for text in texts]
    assert [row[:3] for row in sorted(totals)] == [
        (i, n, n) for i, n in enumerate(expected)
    ]
    assert max(totals)[3] > 0


@pytest.mark.parametrize("crossing", BoundaryPolicy)
def test_single_pass_counts_match_two_pass_counts(spark, crossing, capsys):
    docs = make_documents(
        spark, [*EDGE_CASE_TEXTS, prose(0), prose(1, 5000)]
    ).withColumn("sections", F.lit(1))
    docs = docs.union(docs)
    single_pass_df = split_and_count(
        docs, TIKTOKEN_VOCAB, SENTENCE_END, "sentence", crossing
    )
    two_pass_df = count_tokens(
        split_sections(docs, SENTENCE_END, "sentence"), TIKTOKEN_VOCAB, crossing
    )
    assert Counter(single_pass_df.collect()) == Counter(two_pass_df.collect())
    assert {row[1:5] for row in single_pass_df.where("section IS NULL").collect()} == {
        (None,) * 4
    }
    assert split_and_count(docs.limit(0), TIKTOKEN_VOCAB).collect() == []
    single_pass_df.explain()
    assert capsys.readouterr().out.count("Arrow") == 1


def test_count_tokens_handles_malformed_sections_and_duplicate_rows(spark):
    sections = [("late", 4, 99), None, ("open", None, 3), (None, 5, 6)]
    rows = [(None, "one two", sections)] * 2 + [(1, "one", None)]
    docs = spark.createDataFrame(
        rows, f"doc_id long, text string, sections {SECTIONS_TYPE}"
    )
    counts_df = count_tokens(docs.withColumn("n_tokens", F.lit("old")), BYTE_BPE_VOCAB)
    actual = counts_df.select("doc_id", "section", "name", "n_tokens").collect()
    assert Counter(map(tuple, actual)) == {
        (None, 0, "late", 1): 2,
        (None, 1, None, 0): 2,
        (None, None, None, 1): 2,
        (1, None, None, 1): 1,
    }


def test_binary_lengths_decomposes_into_powers_of_two():
    assert binary_lengths(1, 4096) == [1]
    assert binary_lengths(4096, 4096) == [4096]
    assert binary_lengths(2 * 4096 + 37, 4096) == [4096, 4096, 32, 4, 1]


def test_packed_pieces_reconstruct_every_document(spark, many_partitions):
    texts = [*EDGE_CASE_TEXTS, *(prose(n, 7 * n) for n in range(20)), prose(99, 20_000)]
    pieces_df = decompose_documents(
        make_documents(spark, texts), WORD_BPE_VOCAB, end_id=2, max_length=64
    )
    rows = sorted(
        assign_length_buckets(pieces_df, batch_tokens=256).collect(),
        key=lambda row: row.sequence_id,
    )
    sort_keys = [(row.length, row.doc_id, row.start) for row in rows]
    assert [row.sequence_id for row in rows] == list(
        range(len(rows))
    ) and sort_keys == sorted(sort_keys)
    assert all(
        len(row.ids) == 4 * row.length == 4 << row.bucket and not row.offset
        for row in rows
    )
    batch_sizes = Counter((row.length, row.batch) for row in rows)
    full_batch_tokens = [
        n * length
        for (length, batch), n in batch_sizes.items()
        if (length, batch + 1) in batch_sizes
    ]
    assert set(full_batch_tokens) == {256}
    for doc_id, text in enumerate(texts):
        expected = [*PLAIN_WORDS.encode(text or "", add_special_tokens=False).ids, 2]
        restored = []
        for row in sorted(
            (row for row in rows if row.doc_id == doc_id), key=lambda row: row.start
        ):
            assert (row.start, row.doc_tokens) == (len(restored), len(expected))
            restored += np.frombuffer(row.ids, ID_TYPE).tolist()
        assert restored == expected


def test_duplicate_rows_get_distinct_sequence_ids(spark):
    docs = make_documents_from_rows(spark, [(1, "a"), (1, "a"), (None, None)])
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("length", "_row", "_piece", "row")}
    )
    rows = (
        assign_length_buckets(decompose_documents(docs, WORD_BPE_VOCAB, 2))
        .select("sequence_id", "length", "_row")
        .collect()
    )
    assert sorted(map(tuple, rows)) == [(0, 1, "mine"), (1, 2, "mine"), (2, 2, "mine")]


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [])
    assert (
        assign_length_buckets(decompose_documents(docs, WORD_BPE_VOCAB, 2)).collect()
        == []
    )
    assert count_tokens(split_sections(docs), TIKTOKEN_VOCAB).collect() == []


def test_max_length_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        decompose_documents(
            make_documents(spark, []), WORD_BPE_VOCAB, 2, max_length=100
        )
