"""Budget workbook ingestion and sales-to-budget comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import serial_between, serial_to_date
from millrace.functions.numbers import (
    TOTAL_TYPE,
    parse_number,
    parse_whole_number,
    safe_divide,
)
from millrace.operators.aggregates import summarize, totals
from millrace.operators.columns import conform_to_schema, derive, project, union_by_name
from millrace.plans.sales.calendar import fiscal_period_columns
from millrace.sources.documents import DuplicateHeader, read_rows, sheet_layout

BUDGET_SHEET = sheet_layout("Sheet1")

MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# Maps ledger columns to workbook headers. Periods 13 and 14 hold year-end entries and are not read.
HEADERS = {
    "fiscal_year": "FY",
    "unit": "Business Unit",
    "unit_name": DuplicateHeader("Business Unit", 2),
    "account": "Obj Acct",
    "description": "Description",
    "territory": "CAT 11",
    **{month: f"Net Posting {number:02d}" for number, month in enumerate(MONTHS, 1)},
}

SALES_VS_BUDGET_SCHEMA = f"""
    territory bigint, fiscal_year int, month int, net_sales {TOTAL_TYPE}, budget {TOTAL_TYPE},
    variance {TOTAL_TYPE}, attainment double, ytd_variance {TOTAL_TYPE}"""


def read_budgets(files: DataFrame) -> DataFrame:
    """Read the budget workbooks into typed rows. Cells that fail to parse become null.

    ``problem`` is set for unreadable files and for rows without a fiscal year, such as footers.
    """
    integer_columns = ["fiscal_year", "unit", "account", "territory"]
    rows = derive(
        read_rows(files, BUDGET_SHEET, HEADERS),
        **{name: parse_whole_number(name) for name in integer_columns},
        amounts=F.transform(F.array(*MONTHS), parse_number),
    )
    has_valid_year = "fiscal_year BETWEEN 1900 AND 2999"
    return derive(
        rows,
        fiscal_year=f"IF({has_valid_year}, fiscal_year, NULL)::int",
        problem=f"coalesce(problem, IF({has_valid_year}, NULL, 'no fiscal year'))",
        **{month: f"amounts[{index}]" for index, month in enumerate(MONTHS)},
    ).drop("amounts")


def compare_sales_to_budget(invoices: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare net sales to budget per territory and fiscal month, with the year-to-date variance."""
    keys = ["territory", "fiscal_year", "month"]
    dated_invoices = invoices.where(serial_between("invoice_day"))
    sales = derive(
        dated_invoices, **fiscal_period_columns(serial_to_date("invoice_day"))
    ).select(*keys, "net_sales")
    unpivoted = ledger.select(
        "*", F.posexplode(F.array(*MONTHS)).alias("index", "budget")
    )
    budgets = project(
        unpivoted,
        "fiscal_year",
        "budget",
        territory="coalesce(territory, 0)",
        month="index + 1",
    )
    monthly_totals = summarize(
        union_by_name(sales, budgets), keys, **totals("net_sales", "budget")
    )
    comparison = derive(
        monthly_totals,
        variance="net_sales - budget",
        attainment=safe_divide("net_sales", "budget"),
        ytd_variance="""sum(net_sales - budget)
                        OVER (PARTITION BY territory, fiscal_year ORDER BY month)""",
    )
    return conform_to_schema(comparison, SALES_VS_BUDGET_SCHEMA)
