"""Helpers for cleaning and splitting padded, manually entered text from the source systems."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.expressions import Expression, as_column

# Characters to trim: space, tab, carriage return, line feed and no-break space.
WHITESPACE_CHARS = " \t\r\n\N{NO-BREAK SPACE}"


def clean_text(text: Expression) -> Column:
    """Trim both ends and replace null with an empty string, which is treated as a regular value."""
    if isinstance(text, str):
        return F.expr(clean_text_sql(text))
    return F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITESPACE_CHARS))


def clean_text_sql(text: str) -> str:
    """Return :func:`clean_text` as a SQL string, which is much cheaper to build for wide tables."""
    return f"btrim(coalesce({text}, ''), '{WHITESPACE_CHARS}')"


def clean_code(text: Expression) -> Column:
    """Trim a code and strip the ``.0`` suffix added by spreadsheets, preserving leading zeros."""
    return F.regexp_replace(clean_text(text), r"\.0\z", "")


def split_fields(
    text: Expression, separator: str, names: Sequence[str], keep_rest: bool = False
) -> dict[str, Column]:
    """Split text into trimmed, named fields; missing fields become empty strings.

    Extra parts are dropped, or left in the last field if ``keep_rest`` is set.
    """
    parts = F.split(
        as_column(text), re.escape(separator), len(names) if keep_rest else -1
    )
    return {name: clean_text(F.get(parts, index)) for index, name in enumerate(names)}
