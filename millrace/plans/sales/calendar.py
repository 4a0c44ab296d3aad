"""The 5-4-4 fiscal calendar.

Weeks run from Sunday to Saturday, and week 1 of a fiscal year contains 1 January. Each quarter has
13 weeks, split into months of five, four and four weeks. A 53rd week is assigned to December.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import (
    serial_between,
    serial_to_date,
    week_end,
    week_offset,
    week_start,
)
from millrace.functions.expressions import Expression
from millrace.operators.columns import conform_to_schema, derive, project

CALENDAR_SCHEMA = """
    day date, calendar_year int, calendar_month int, calendar_month_name string, fiscal_year int,
    quarter int, month int, month_name string, week int, week_of_month int, weeks_in_month int,
    day_of_week int, day_name string, day_of_month int, day_of_year int, week_start date,
    week_end date, month_start date, month_end date, quarter_start date, quarter_end date,
    month_label string, month_key int, week_label string, week_key string, quarter_label string,
    quarter_key string"""

# The week in which each fiscal month starts.
MONTH_FIRST_WEEKS = (1, 6, 10, 14, 19, 23, 27, 32, 36, 40, 45, 49)

# Number of periods in a rolling year, including the current period.
PERIODS_PER_YEAR = {"week": 52, "month": 12, "quarter": 4}

_MONTH_BY_WEEK = tuple(
    sum(first <= week for first in MONTH_FIRST_WEEKS) for week in range(1, 54)
)


def fiscal_period_columns(day: Expression) -> dict[str, Column]:
    """Derive ``fiscal_year``, ``quarter``, ``month`` and ``week`` from any date, without a join."""
    saturday = week_end(day)
    week = F.ceil(F.dayofyear(saturday) / 7).cast("int")
    month = F.element_at(F.expr(f"array{_MONTH_BY_WEEK}"), week)
    quarter = F.ceil(month / 3).cast("int")
    return {
        "fiscal_year": F.year(saturday),
        "quarter": quarter,
        "month": month,
        "week": week,
    }


def build_sales_date_spine(
    invoices: DataFrame, years_back: int = 10, years_ahead: int = 15
) -> DataFrame:
    """Generate one row per ``day`` for the calendar years around the latest invoice date."""
    dated_invoices = invoices.where(serial_between("invoice_day"))
    latest_year = dated_invoices.agg(
        F.year(serial_to_date(F.max("invoice_day"))).alias("year")
    )
    start_date = F.make_date(F.col("year") - years_back, F.lit(1), F.lit(1))
    end_date = F.make_date(F.col("year") + years_ahead, F.lit(12), F.lit(31))
    return project(latest_year, day=F.explode(F.sequence(start_date, end_date)))


def build_fiscal_calendar(days: DataFrame) -> DataFrame:
    """Build the date dimension from a ``day`` column. Period bounds are not clipped to its range."""

    def month_start_expr(month: str) -> str:
        weeks_before = f"try_element_at(array{MONTH_FIRST_WEEKS}, {month}) - 1"
        return f"coalesce(year_start + 7 * ({weeks_before}), next_year_start)"

    periods = derive(days, **fiscal_period_columns("day"), week_start=week_start("day"))
    with_bounds = derive(
        periods,
        week_end="week_start + 6",
        year_start="week_start - 7 * (week - 1)",
        next_year_start=week_start("make_date(fiscal_year + 1, 1, 1)"),
        month_start=month_start_expr("month"),
        month_end=f"{month_start_expr('month + 1')} - 1",
        quarter_start=month_start_expr("3 * quarter - 2"),
        quarter_end=f"{month_start_expr('3 * quarter + 1')} - 1",
    )
    date_dimension = derive(
        with_bounds,
        calendar_year="year(day)",
        calendar_month="month(day)",
        calendar_month_name="date_format(make_date(2000, month(day), 1), 'MMMM')",
        month_name="date_format(make_date(2000, month, 1), 'MMMM')",
        week_of_month="datediff(day, month_start) DIV 7 + 1",
        weeks_in_month="(datediff(month_end, month_start) + 1) DIV 7",
        day_of_week="dayofweek(day) - 1",
        day_name="date_format(DATE '2000-01-02' + day_of_week, 'EEEE')",
        day_of_month="datediff(day, month_start) + 1",
        day_of_year="datediff(day, year_start) + 1",
        month_label="format_string('%.3s %d', month_name, fiscal_year)",
        month_key="fiscal_year * 100 + month",
        week_label="format_string('%d Week %d', fiscal_year, week)",
        week_key="format_string('%dW%02d', fiscal_year, week)",
        quarter_label="format_string('%d Q%d', fiscal_year, quarter)",
        quarter_key="format_string('%dQ%02d', fiscal_year, quarter)",
    )
    return conform_to_schema(date_dimension, CALENDAR_SCHEMA)


def compute_relative_periods(days: DataFrame, today: date) -> DataFrame:
    """Compute each day's fiscal period offsets from ``today`` and the dashboard filter flags.

    Flags are true or null, never false, so that a dashboard slicer shows a single option.
    """
    current_periods = {
        f"this_{name}": value
        for name, value in fiscal_period_columns(F.lit(today)).items()
    }
    offsets = derive(
        derive(days, **fiscal_period_columns("day"), **current_periods),
        day_offset=F.datediff("day", F.lit(today)),
        week_offset=week_offset("day", today),
        year_offset="fiscal_year - this_fiscal_year",
        month_offset="12 * year_offset + month - this_month",
        quarter_offset="4 * year_offset + quarter - this_quarter",
    )
    units = ["day", *PERIODS_PER_YEAR, "year"]
    flags = {
        **{f"is_{unit}": f"{unit}_offset = 0" for unit in units},
        **{f"prior_{unit}": f"{unit}_offset = -1" for unit in PERIODS_PER_YEAR},
        **{f"last_complete_{unit}": f"{unit}_offset = -1" for unit in PERIODS_PER_YEAR},
        **{
            f"rolling_{unit}s": f"{unit}_offset BETWEEN {1 - count} AND 0"
            for unit, count in PERIODS_PER_YEAR.items()
        },
        "year_to_date": "year_offset = 0 AND day_offset <= 0",
        "prior_year_to_date": "year_offset = -1 AND week <= this_week",
        **{
            f"prior_year_{unit}": f"year_offset = -1 AND {unit} = this_{unit}"
            for unit in PERIODS_PER_YEAR
        },
        "is_weekend": "dayofweek(day) IN (1, 7)",
    }
    return project(
        offsets,
        "day",
        *(f"{unit}_offset" for unit in units),
        **{name: f"IF({condition}, true, NULL)" for name, condition in flags.items()},
    )
