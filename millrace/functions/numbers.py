"""Number parsing and exact decimal arithmetic.

Planning decisions depend on thresholds, so one rounding error can add a roll or trigger a
production run. They are therefore computed with decimals; only reported values become doubles.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.expressions import Expression, as_column
from millrace.functions.text import clean_text

Number = int | float | Decimal

QUANTITY_TYPE = "decimal(19,4)"
TOTAL_TYPE = "decimal(38,4)"

# Fits the product of two quantities, with enough spare precision for Spark to add such values or
# multiply them by a parameter without losing decimal places.
EXACT_TYPE = "decimal(30,8)"

NUMBER_PATTERN = r"^[+-]?[0-9]{1,15}(\.[0-9]+)?\z"


def decimal_literal(value: Number) -> Column:
    """Create a decimal literal, so that values such as 0.1 are represented exactly."""
    return F.lit(Decimal(str(value)))


def parse_number(text: Expression) -> Column:
    """Parse a plain decimal to four places, ignoring thousands commas; return null if invalid."""
    digits = F.replace(clean_text(text), F.lit(","))
    return F.regexp_substr(digits, F.lit(NUMBER_PATTERN)).try_cast(QUANTITY_TYPE)


def parse_whole_number(text: Expression) -> Column:
    """Parse an integer using :func:`parse_number`; return null if it has a fractional part."""
    number = parse_number(text)
    return F.when(number % 1 == 0, number.cast("bigint"))


def to_scaled_integer(value: Expression, scale: int = 4) -> Column:
    """Return ``value * 10 ** scale`` as a 38-digit integer.

    Spark rounds decimal products whose precision would exceed 38, but never rounds integers.
    """
    return (as_column(value) * decimal_literal(10**scale)).cast("decimal(38,0)")


def exact_product(left: Expression, right: Expression) -> Column:
    """Multiply two values of up to four decimal places each without rounding."""
    product = (as_column(left) * to_scaled_integer(right)).cast("decimal(30,4)")
    return (product * decimal_literal(Decimal("0.0001"))).cast(EXACT_TYPE)


def safe_divide(
    numerator: Expression, denominator: Expression, on_zero: float | None = None
) -> Column:
    """Divide as doubles, returning ``on_zero`` for a zero denominator or a null operand."""
    quotient = F.try_divide(as_column(numerator).cast("double"), as_column(denominator))
    return quotient if on_zero is None else F.coalesce(quotient, F.lit(float(on_zero)))


def clamp(value: Expression, low: int, high: int) -> Column:
    """Clamp a value to ``[low, high]``; null maps to ``low``."""
    return F.least(F.greatest(as_column(value), F.lit(low)), F.lit(high))


def units_to_quantity(count: Expression, unit_size: Expression) -> Column:
    """Return ``count * unit_size``, narrowed to combine with ``EXACT_TYPE`` without rounding."""
    return (as_column(count) * as_column(unit_size)).cast("decimal(26,4)")


def units_to_cover(
    shortfall: Column, unit_size: Column, exceed: bool = False
) -> Column:
    """Return the fewest whole units that cover ``shortfall``, or exceed it if ``exceed`` is set.

    ``unit_size`` must be positive. Decimal division is slow, so this finds the nearest integer with
    doubles, then uses one exact comparison to decide whether an extra unit is needed.
    """
    estimate = F.rint(shortfall.cast("double") / unit_size.cast("double")).cast(
        "bigint"
    )
    covered_qty = units_to_quantity(estimate, unit_size)
    needs_extra_unit = covered_qty <= shortfall if exceed else covered_qty < shortfall
    return F.when(shortfall >= 0, estimate + needs_extra_unit.cast("int")).otherwise(0)
