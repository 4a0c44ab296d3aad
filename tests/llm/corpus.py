"""Small synthetic text corpora for tests."""

import random
import re
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.words import WORD_PATTERN

_SYLLABLES = "ba de fi go ku la me ni po ru sa té vü".split()
VOCABULARY = [
    "".join(parts) for size in (2, 3) for parts in product(_SYLLABLES, repeat=size)
]

# Covers null and blank text, unusual whitespace, mixed scripts, combining marks and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    " padded  twice \r\n\r\nand\tagain ",
    "no\N{NO-BREAK SPACE}break em\N{EM SPACE}space next\x85line file\x1cseparator nul\x00byte",
    "ÉCOLE École İstanbul ΟΔΟΣ 日本語のテキスト 🙂🙃 é ́e",
    "it's we'LL 12345 a<|endoftext|>b <|ENDOFTEXT|> # $ % & | < > *",
]


def words_of(text: str | None) -> list[str]:
    """Split text into words with a plain regex, as a reference implementation."""
    return re.findall(WORD_PATTERN, text or "")


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of random words, with a few sentences per line."""
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY[:20], k=n_words // 3)
    words += rng.choices(VOCABULARY, k=n_words - len(words))
    rng.shuffle(words)
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_from_rows(spark, list(enumerate(texts)), partitions)


def make_documents_from_rows(
    spark: SparkSession, rows: list[tuple[int | None, str | None]], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) tuples."""
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(partitions)


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect rows sorted by `doc_id`, nulls last."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
