"""Length, area and weight conversions for carpet and yarn."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.expressions import Expression, as_column
from millrace.functions.numbers import (
    Number,
    decimal_literal,
    exact_product,
    to_scaled_integer,
)

INCHES_PER_FOOT = 12
SQUARE_INCHES_PER_FOOT = 144
SQUARE_INCHES_PER_YARD = 1296
OUNCES_PER_POUND = 16

# Planning assumes 12-foot-wide carpet, so one square yard equals 9/12 of a linear foot, and one
# linear foot at one ounce per square yard weighs 1/12 of a pound.
FEET_PER_SQUARE_YARD = Decimal("0.75")
OUNCE_FEET_PER_POUND = 12

# 1/12 has no finite decimal form, so yarn is summed and compared in fixed-point "parts" of a pound.
# The 10**18 factor covers the scales of feet (4), ounces (4), waste (4) and blend share (6).
PARTS_PER_POUND = OUNCE_FEET_PER_POUND * 10**18
PARTS_TYPE = "decimal(38,0)"


def total_inches(feet: Expression, inches: Expression) -> Column:
    """Convert feet and inches to whole inches, which can be summed without rounding."""
    return as_column(feet).cast("bigint") * INCHES_PER_FOOT + as_column(inches)


def inches_to_feet(inches: Expression) -> Column:
    """Convert inches to feet."""
    return as_column(inches) / INCHES_PER_FOOT


def linear_feet(square_yards: Expression) -> Column:
    """Convert square yards of carpet to linear feet."""
    return as_column(square_yards) * decimal_literal(FEET_PER_SQUARE_YARD)


def whole_square_yards(square_inches: Expression) -> Column:
    """Convert square inches to whole square yards, rounding half away from zero."""
    square_yards = as_column(square_inches).cast("decimal(30,4)") / decimal_literal(
        SQUARE_INCHES_PER_YARD
    )
    return F.round(square_yards).cast("bigint")


def boxed_area(cases: Expression, case_square_inches: Expression) -> Column:
    """Compute the area in square feet of a number of cases of boxed flooring."""
    return (
        exact_product(cases, case_square_inches).cast("double") / SQUARE_INCHES_PER_FOOT
    )


def carpet_pounds(feet: Expression, face_wt: Expression) -> Column:
    """Compute pounds of yarn from carpet length and face weight in ounces per square yard."""
    return _ounce_feet_to_pounds(to_scaled_integer(feet, 8) * as_column(face_wt))


def total_carpet_pounds(feet: Expression, face_wt: Expression) -> Column:
    """Sum :func:`carpet_pounds` exactly, so the result is independent of row order."""
    return _ounce_feet_to_pounds(F.sum(to_scaled_integer(feet, 8) * as_column(face_wt)))


def _ounce_feet_to_pounds(scaled_ounce_feet: Column) -> Column:
    return scaled_ounce_feet.cast("double") / (OUNCE_FEET_PER_POUND * 10**8)


def yarn_parts(feet: Expression, ounces: Expression, waste_pct: Number = 0) -> Column:
    """Compute the yarn, in parts, for a carpet length at ``ounces`` per square yard, plus waste."""
    waste_factor = int((100 + Decimal(str(waste_pct))) * 10**8)
    return (
        to_scaled_integer(feet)
        * to_scaled_integer(ounces)
        * decimal_literal(waste_factor)
    )


def percent_of_parts(parts: Expression, pct: Expression) -> Column:
    """Compute an exact percentage of a sum of :func:`yarn_parts`."""
    return (as_column(parts) / decimal_literal(10**6)).cast(
        PARTS_TYPE
    ) * to_scaled_integer(pct)


def pounds_to_parts(pounds: Expression) -> Column:
    """Convert pounds with up to four decimal places to parts."""
    return to_scaled_integer(pounds) * decimal_literal(PARTS_PER_POUND // 10**4)


def parts_to_pounds(parts: str) -> str:
    """Return a SQL expression that converts parts to pounds for reporting."""
    return f"CAST({parts} AS DOUBLE) / {PARTS_PER_POUND}D"
