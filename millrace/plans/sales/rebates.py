"""Rebate statements listing invoice accruals by contract."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import parse_mmddyy
from millrace.functions.numbers import TOTAL_TYPE, safe_divide
from millrace.functions.text import split_fields
from millrace.operators.aggregates import summarize
from millrace.operators.columns import (
    conform_to_schema,
    derive,
    explode_entries,
    project,
    union_by_name,
)
from millrace.operators.ranking import add_dense_rank
from millrace.workspace import materialize

STATEMENT_SCHEMA = f"""
    contract string, sort_no bigint, row_type string, customer_name string, customer_no string,
    invoice_date date, invoice bigint, style string, color string, category string, brand string,
    sy {TOTAL_TYPE}, net_sales {TOTAL_TYPE}, rate double, accrual {TOTAL_TYPE}"""

_INVOICE_LINE_COLUMNS = [
    "invoice",
    "style",
    "color",
    "category",
    "brand",
    "sy",
    "net_sales",
]


@dataclass(frozen=True)
class RebateParameters:
    """Accrual filters for the statements. All contracts are included unless ``contract`` is set."""

    months: tuple[str, ...] = ("2025-10", "2025-11", "2025-12")
    transaction_codes: tuple[str, ...] = ("ACR", "ADJ")
    rebate_types: tuple[str, ...] = ("VOLUME", "COOP")
    contract: str | None = None


def extract_accruals(invoices: DataFrame, parameters: RebateParameters) -> DataFrame:
    """Return one row per matching accrual, with its invoice line and customer number and name."""
    lines = invoices.select(*_INVOICE_LINE_COLUMNS, "customer", "rebates")
    entries = explode_entries(lines, "rebates", keep_null={"rate", "accrual"})
    accruals = entries.select("*", "entry.*").where(
        F.col("accrual_month").isin(*parameters.months)
        & F.col("transaction_code").isin(*parameters.transaction_codes)
        & F.col("rebate_type").isin(*parameters.rebate_types)
    )
    if parameters.contract is not None:
        accruals = accruals.where(F.col("contract") == parameters.contract)
    return project(
        accruals,
        "contract",
        *_INVOICE_LINE_COLUMNS,
        "rate",
        "accrual",
        **split_fields(
            "customer", " - ", ["customer_no", "customer_name"], keep_rest=True
        ),
        invoice_date=parse_mmddyy("invoice_date"),
    )


def build_rebate_statements(
    invoices: DataFrame, parameters: RebateParameters
) -> DataFrame:
    """List each contract's accruals by customer and date, with a total row after each customer.

    A total's rate is the unweighted mean of its detail rates. Lines of one invoice share a ``sort_no``.
    """
    details = materialize(extract_accruals(invoices, parameters))
    customer_totals = summarize(
        details,
        ["contract", "customer_name"],
        **{name: F.sum(name) for name in ["sy", "net_sales", "accrual"]},
        rate=safe_divide("sum(rate)", "count(rate)"),
    )
    rows = union_by_name(
        derive(details, is_total="false"), derive(customer_totals, is_total="true")
    )
    sort_keys = ["customer_name", "is_total", "invoice_date", "invoice"]
    statements = derive(
        add_dense_rank(rows, ["contract"], sort_keys),
        row_type="IF(is_total, 'total', 'detail')",
        customer_name="IF(is_total, 'Total - ', '') || customer_name",
    )
    return conform_to_schema(statements, STATEMENT_SCHEMA)
