"""Conservative predicates that can be pushed down to a database without dropping required rows.

Jobs compare trimmed strings case-sensitively and treat null numbers as 0. A database may ignore
case or trailing spaces, and stores strings as entered. Each predicate here therefore matches a
superset of the exact filter's rows under any such collation, and the job still applies the exact
filter. Combine these predicates with *and* and *or*, but never negate them.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import TYPE_CHECKING, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import WHITESPACE_CHARS

if TYPE_CHECKING:
    from millrace.sources.tables import Tables

# Maximum number of keys per SQL statement and per IN list.
MAX_KEYS, _KEYS_PER_LIST = 5000, 1000


class PushdownFilter(NamedTuple):
    """Builds the pushdown predicate for one table, optionally using other tables.

    ``trimmed`` lists the columns that ``test`` passes to :func:`build_semi_join_predicate`.
    """

    test: Callable[["Tables"], Column]
    trimmed: Sequence[str] = ()


def build_codes_predicate(column: str, *codes: str) -> Column:
    """Build a predicate for strings that may equal one of ``codes`` after trimming."""
    predicates = (
        F.col(column).contains(code) if code else F.lit(True) for code in codes
    )
    return reduce(or_, predicates, F.lit(False))


def is_zero_or_null(column: str) -> Column:
    """Check whether a numeric column is 0 or null."""
    return F.isnull(column) | (F.col(column) == 0)


def build_semi_join_predicate(
    column: str, keys_df: DataFrame, max_keys: int = MAX_KEYS
) -> Column:
    """Build a predicate for strings that may match the same column of ``keys_df`` after trimming.

    The keys are inlined in the SQL statement, so with more than ``max_keys`` every row passes. SQL
    trims only spaces, so strings containing any other whitespace also pass.
    """
    keys = sorted(
        key for (key,) in keys_df.select(column).distinct().take(max_keys + 1)
    )
    if len(keys) > max_keys:
        return F.lit(True)
    trimmed = F.col(trimmed_column_name(column))
    key_batches = (
        keys[i : i + _KEYS_PER_LIST] for i in range(0, len(keys), _KEYS_PER_LIST)
    )
    is_ambiguous = F.isnull(trimmed) | build_codes_predicate(
        column, *WHITESPACE_CHARS.replace(" ", "")
    )
    return reduce(or_, map(trimmed.isin, key_batches), is_ambiguous)


def trimmed_column_name(column: str) -> str:
    """Return the alias under which the database exposes the trimmed value of ``column``."""
    return f"TRIMMED_{column.upper()}"
