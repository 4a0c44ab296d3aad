import time

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm.quality_rules import (
    PROSE_RULES,
    QualityRule,
    TextStats,
    apply_rules,
    drop_rejected,
    order_rules,
    plan_rule_order,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
    make_documents_from_rows,
    words_of,
)

# Synthetic low-quality texts, keyed by the rule that must reject each one.
LOW_QUALITY_TEXTS = {
    "too_short": prose(1, 49),
    "repeated_phrases": prose(2, 40) + " " + prose(2, 40),
    "repeated_lines": prose(3) + "\nread more" * 20,
    "symbols": prose(4).replace(" ", "# "),
    "capitals": prose(5).upper(),
    "few_letters": prose(6) + " " + " ".join(map(str, range(1000, 1040))),
    "word_length": " ".join(word * 4 for word in prose(7).split()),
}


@given(st.text(alphabet="ab é#|\n\r\t ", max_size=60))
def test_text_stats_match_reference_counts(text):
    words = words_of(text)
    stats = TextStats(text.encode())
    lines = [line for line in text.split("\n") if words_of(line)]
    trigrams = [words[start : start + 3] for start in range(len(words) - 2)]
    starts = [
        start for start, trigram in enumerate(trigrams) if trigrams.count(trigram) > 1
    ]
    repeated_positions = {start + offset for start in starts for offset in range(3)}
    assert stats.n_words == len(words)
    assert stats.word_chars == sum(map(len, words))
    assert stats.n_symbols == text.count("#") + text.count("|")
    assert stats.n_dup_lines == sum(
        line in lines[:index] for index, line in enumerate(lines)
    )
    assert stats.n_repeat_words == len(repeated_positions)


@pytest.mark.parametrize("rule", PROSE_RULES, ids=lambda rule: rule.name)
def test_rule_rejects_low_quality_text_and_accepts_prose(rule):
    assert rule.rejects(TextStats(LOW_QUALITY_TEXTS[rule.name].encode()))
    assert not any(
        rule.rejects(TextStats(prose(seed, 50 + seed).encode())) for seed in range(50)
    )


def test_repeated_phrases_rule_allows_exactly_half_repeated_words():
    unique_words = [f"word{number}" for number in range(90)]
    repetition_rule = next(
        rule for rule in PROSE_RULES if rule.name == "repeated_phrases"
    )
    assert not repetition_rule.rejects(
        TextStats(" ".join(unique_words + unique_words[:30]).encode())
    )
    assert repetition_rule.rejects(
        TextStats(" ".join(unique_words[:-1] + unique_words[:30]).encode())
    )


def test_rule_order_uses_conditional_rejection_rate():
    rules = [QualityRule(name, bool) for name in ("costly", "cheap", "echo")]
    outcomes = {
        (False, True, True): 40,
        (True, False, False): 30,
        (False, False, False): 30,
    }
    ordered = order_rules(rules, [10.0, 1.0, 2.0], outcomes)
    assert [(step.rule.name, step.rejection_rate) for step in ordered] == [
        ("cheap", 0.4),
        ("costly", 0.5),
        ("echo", 0.0),
    ]


def test_cheaper_equivalent_rule_runs_first_and_short_circuits(spark):
    def slow_predicate(stats):
        deadline = time.thread_time() + 0.005
        while time.thread_time() < deadline:
            pass
        return stats.n_words < 2

    rules = [
        QualityRule("slow", slow_predicate),
        QualityRule("fast", lambda stats: stats.n_words < 2),
    ]
    docs = make_documents(spark, ["a", "a b"] * 5)
    assert [step.rule.name for step in plan_rule_order(docs, rules, 100)] == [
        "fast",
        "slow",
    ]
    assert [
        row.rejected_by for row in collect_sorted_by_id(apply_rules(docs, rules))
    ] == ["fast", None] * 5


def test_rule_results_are_independent_of_sample_size(spark):
    texts = [prose(0), prose(1, 200_000), *LOW_QUALITY_TEXTS.values(), *EDGE_CASE_TEXTS]
    for sample_size in (0, 5):
        docs = make_documents(spark, texts)
        rows = collect_sorted_by_id(
            apply_rules(docs, report=["n_words"], sample_size=sample_size)
        )
        assert [row.kept for row in rows] == [True, True] + [False] * (len(texts) - 2)
        assert [row.n_words for row in rows] == [len(words_of(text)) for text in texts]


def test_drop_rejected_preserves_duplicate_rows_and_conflicting_columns(spark):
    docs = make_documents_from_rows(
        spark, [(1, prose(1)), (1, prose(1)), (None, prose(2)), (2, None)]
    )
    docs = docs.withColumns({"kept": F.lit("mine"), "_kept": F.lit(False)})
    filtered_df = drop_rejected(docs)
    assert filtered_df.columns == docs.columns
    assert [(row.doc_id, row.kept) for row in collect_sorted_by_id(filtered_df)] == [
        (1, "mine")
    ] * 2 + [(None, "mine")]


def test_empty_input_returns_no_rows(spark):
    assert apply_rules(make_documents(spark, [])).collect() == []
