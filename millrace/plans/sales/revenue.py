"""Invoiced revenue by day and fiscal period, and distinct customer counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.dates import parse_yyyymmdd, serial_between, serial_to_date
from millrace.functions.numbers import TOTAL_TYPE, safe_divide
from millrace.operators.aggregates import summarize, total
from millrace.operators.columns import derive, project

# Maps each period comparison column to the calendar flag that selects its days.
COMPARED_PERIODS = {
    "this_month": "is_month",
    "prior_month": "prior_month",
    "prior_year_month": "prior_year_month",
    "year_to_date": "year_to_date",
    "prior_year_to_date": "prior_year_to_date",
    "rolling_weeks": "rolling_weeks",
}

# A HyperLogLog sketch with 2 ** 14 registers has a standard error below 1%.
HLL_PRECISION = 14


def aggregate_daily_sales(invoices: DataFrame) -> DataFrame:
    """Sum net sales by category, salesperson and day. Invalid dates are grouped under null."""
    sales = derive(invoices, sale_date=parse_yyyymmdd("calendar_day"))
    return summarize(
        sales,
        ["category", "salesperson", "sale_date"],
        net_sales=f"{total('net_sales')}::{TOTAL_TYPE}",
        lines="count(*)",
    )


def compare_periods(invoices: DataFrame, periods: DataFrame) -> DataFrame:
    """Compare current, prior, rolling and prior-year net sales per category and salesperson.

    ``growth`` is the year-over-year change in year-to-date sales. ``periods`` holds the relative
    period flags, one row per day, so it is small enough to broadcast at any scale.
    """
    sales = project(
        invoices,
        "category",
        "salesperson",
        "net_sales",
        day=parse_yyyymmdd("calendar_day"),
    )
    period_totals = summarize(
        sales.join(F.broadcast(periods), "day", "left"),
        ["category", "salesperson"],
        **{
            name: f"{total('net_sales', flag)}::{TOTAL_TYPE}"
            for name, flag in COMPARED_PERIODS.items()
        },
    )
    growth = safe_divide("year_to_date - prior_year_to_date", "abs(prior_year_to_date)")
    return derive(period_totals, growth=growth)


def estimate_distinct_customers(invoices: DataFrame) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct customers per brand and category.

    One HyperLogLog sketch is built per month. The trailing count merges these sketches, so invoices
    are scanned once and the window holds one row per month.
    """
    sales = invoices.where(serial_between("invoice_day")).where(
        "doc_type = 'I' AND customer <> ''"
    )
    monthly_sketches = summarize(
        derive(sales, month=F.trunc(serial_to_date("invoice_day"), "month")),
        ["brand", "category", "month"],
        lines="count(*)",
        buyers=F.hll_sketch_agg("customer", HLL_PRECISION),
    )
    month_index = F.expr("12 * year(month) + month(month)")
    window = Window.partitionBy("brand", "category").orderBy(month_index)
    trailing_sketch = F.hll_union_agg("buyers").over(window.rangeBetween(-11, 0))
    return project(
        monthly_sketches,
        "brand",
        "category",
        "month",
        "lines",
        customers=F.hll_sketch_estimate("buyers"),
        customers_12m=F.hll_sketch_estimate(trailing_sketch),
    )
