"""Rule-based document filtering with a short-circuit cascade.

Each rule's cost and rejection rate are profiled on a sample. Rules then run in descending order of
rejections per second, stopping at the first one that rejects a document. The order affects runtime
and the reported rejection reason, but never which documents are kept.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import Columns, add_batch_columns, map_texts
from millrace.llm.identity import temp_column_name
from millrace.operators.aggregates import summarize

SYMBOLS = b"#*$%&|<>"
_ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())


class TextStats:
    """Statistics for one text, computed lazily as rules need them."""

    def __init__(self, content: bytes):
        self.content = content
        self.words = content.split()
        self.n_words = len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Total number of code points in all words."""
        return len(b"".join(self.words).decode())

    @cached_property
    def n_symbols(self) -> int:
        """Number of characters typical of markup, tables and spam."""
        return len(self.content) - len(self.content.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.content.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a repeated trigram, including its first occurrence."""
        word_ids = np.fromiter(
            map({}.setdefault, self.words, count()), np.int64, self.n_words
        )
        _, bigram_ids = np.unique(
            word_ids[:-2] * self.n_words + word_ids[1:-1], return_inverse=True
        )
        trigrams = bigram_ids * self.n_words + word_ids[2:]
        _, trigram_ids, trigram_counts = np.unique(
            trigrams, return_inverse=True, return_counts=True
        )
        starts = np.flatnonzero(trigram_counts[trigram_ids] > 1)
        return int(np.minimum(np.diff(starts), 3).sum()) + 3 if len(starts) else 0

    @cached_property
    def n_capital_words(self) -> int:
        """Number of words with at least one uppercase ASCII letter and no lowercase ones."""
        return sum(map(bytes.isupper, self.words))

    @cached_property
    def n_letter_words(self) -> int:
        """Number of words containing an ASCII letter or any non-ASCII character."""
        return sum(1 for word in self.words if word.strip(_ASCII_NON_LETTERS))


class QualityRule(NamedTuple):
    """A named predicate that returns True for texts to reject."""

    name: str
    rejects: Callable[[TextStats], bool]


class RuleEstimate(NamedTuple):
    """A rule's cost in seconds per document and its rejection rate on the documents that reach it."""

    rule: QualityRule
    seconds: float
    rejection_rate: float


PROSE_RULES = (
    QualityRule("too_short", lambda stats: stats.n_words < 50),
    QualityRule(
        "repeated_phrases",
        lambda stats: 100 * stats.n_repeat_words > 50 * stats.n_words,
    ),
    QualityRule(
        "repeated_lines", lambda stats: 100 * stats.n_dup_lines > 40 * len(stats.lines)
    ),
    QualityRule("symbols", lambda stats: 100 * stats.n_symbols > 10 * stats.n_words),
    QualityRule(
        "capitals", lambda stats: 100 * stats.n_capital_words > 30 * stats.n_words
    ),
    QualityRule(
        "few_letters", lambda stats: 100 * stats.n_letter_words < 80 * stats.n_words
    ),
    QualityRule(
        "word_length",
        lambda stats: not 3 * stats.n_words <= stats.word_chars <= 10 * stats.n_words,
    ),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    report: Sequence[str] = (),
    sample_size: int = 2000,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the :class:`TextStats` counts listed in ``report``.

    Each row, including duplicates, is evaluated independently on its full text. Null text has no
    words, and empty input returns no rows. ``rejected_by`` is the first rule in the cascade to reject
    the text. Rule order depends on measured timings, so this value can vary between runs when a text
    fails several rules. Existing columns with these names are replaced.
    """
    evaluate = partial(
        _evaluate_batch, plan_rule_order(docs, rules, sample_size), report
    )
    columns = [
        "kept boolean",
        "rejected_by string",
        *(f"{name} long" for name in report),
    ]
    return add_batch_columns(docs, evaluate, ", ".join(columns))


def drop_rejected(
    docs: DataFrame, rules: Sequence[QualityRule] = PROSE_RULES, sample_size: int = 2000
) -> DataFrame:
    """Return the rows that :func:`apply_rules` keeps, preserving the input schema."""
    kept_col = temp_column_name(docs, "_kept")
    reason_col = temp_column_name(docs, "_reason")
    evaluate = partial(_evaluate_batch, plan_rule_order(docs, rules, sample_size), ())
    evaluated_docs = add_batch_columns(
        docs, evaluate, f"{kept_col} boolean, {reason_col} string"
    )
    return evaluated_docs.where(kept_col).drop(kept_col, reason_col)


def plan_rule_order(
    docs: DataFrame, rules: Sequence[QualityRule], sample_size: int
) -> list[RuleEstimate]:
    """Profile every rule on about ``sample_size`` documents and choose the execution order."""
    sample = docs.sample(min(1.0, sample_size / max(docs.count(), 1)), seed=0)

    def profile_batch(batch: pa.RecordBatch) -> Columns:
        return list(
            zip(*(_profile_rules(content, rules) for content in _get_text_bytes(batch)))
        )

    profiles = map_texts(
        sample, profile_batch, "verdicts array<boolean>, seconds array<double>"
    )
    total_seconds = F.array(
        *(F.sum(F.col("seconds")[index]) for index in range(len(rules)))
    )
    verdict_stats = summarize(
        profiles, ["verdicts"], n="count(*)", spent=total_seconds
    ).collect()
    n_sampled = max(sum(row.n for row in verdict_stats), 1)
    avg_seconds = [
        sum(row.spent[index] for row in verdict_stats) / n_sampled
        for index in range(len(rules))
    ]
    return order_rules(
        rules, avg_seconds, {tuple(row.verdicts): row.n for row in verdict_stats}
    )


def order_rules(
    rules: Sequence[QualityRule],
    avg_seconds: Sequence[float],
    verdict_counts: Mapping[tuple[bool, ...], int],
) -> list[RuleEstimate]:
    """Greedily order rules by rejections per second, given document counts per verdict combination.

    Rejections are counted only among documents that pass all earlier rules, so a rule made redundant
    by a cheaper one moves to the end. Ties are broken by lower cost, then by input order.
    """
    remaining, ordered = list(range(len(rules))), []
    while remaining:
        rejections = {
            i: sum(n for verdicts, n in verdict_counts.items() if verdicts[i])
            for i in remaining
        }
        best = max(
            remaining,
            key=lambda i: (rejections[i] / max(avg_seconds[i], 1e-9), -avg_seconds[i]),
        )
        rejection_rate = rejections[best] / max(sum(verdict_counts.values()), 1)
        ordered.append(RuleEstimate(rules[best], avg_seconds[best], rejection_rate))
        verdict_counts = {
            verdicts: n for verdicts, n in verdict_counts.items() if not verdicts[best]
        }
        remaining.remove(best)
    return ordered


def _evaluate_batch(
    cascade: Sequence[RuleEstimate], report: Sequence[str], batch: pa.RecordBatch
) -> Columns:
    rows = []
    for stats in map(TextStats, _get_text_bytes(batch)):
        reason = next(
            (step.rule.name for step in cascade if step.rule.rejects(stats)), None
        )
        rows.append(
            (reason is None, reason, *(getattr(stats, name) for name in report))
        )
    return list(zip(*rows))


def _profile_rules(
    content: bytes, rules: Sequence[QualityRule]
) -> tuple[list[bool], list[float]]:
    verdicts, seconds = [], []
    for rule in rules:
        stats = TextStats(content)
        start_time = time.thread_time()
        verdicts.append(bool(rule.rejects(stats)))
        seconds.append(time.thread_time() - start_time)
    return verdicts, seconds


def _get_text_bytes(batch: pa.RecordBatch) -> list[bytes]:
    return batch["text"].cast(pa.large_binary()).to_pylist()
