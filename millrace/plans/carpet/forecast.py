"""The manually maintained sales forecast: square yards per SKU for each week of the horizon."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import parse_number
from millrace.functions.series import week_column_names
from millrace.functions.text import clean_code
from millrace.functions.units import linear_feet
from millrace.model import GROUP_KEYS, HORIZON_WEEKS, SKU
from millrace.operators.aggregates import summarize, total
from millrace.operators.columns import derive, project, require_columns, union_by_name
from millrace.operators.reshape import unpivot_weeks


def aggregate_forecast_by_sku(sheet: DataFrame) -> DataFrame:
    """Sum each SKU's forecast into the ``weekly_sy`` array, with its row count in ``forecast_rows``.

    Non-numeric cells are treated as 0.
    """
    cells = F.transform(
        F.expr(f"array({', '.join(week_column_names('fc_w'))})"), parse_number
    )
    weekly_totals_sql = ", ".join(
        total(f"cells[{index}]") for index in range(HORIZON_WEEKS)
    )
    parsed = derive(_clean_sku_codes(sheet), cells=cells)
    return summarize(
        parsed, SKU, weekly_sy=f"array({weekly_totals_sql})", forecast_rows="count(*)"
    )


def match_forecast(forecast: DataFrame, planned_products: DataFrame) -> DataFrame:
    """Join the group keys onto the output of :func:`aggregate_forecast_by_sku` (null for unplanned SKUs)."""
    return forecast.join(planned_products.select(*GROUP_KEYS, *SKU), SKU, "left")


def build_weekly_forecast(matched_forecast: DataFrame) -> DataFrame:
    """Unpivot the forecast to one row per planned SKU and week, in square yards and linear feet."""
    weekly_forecast = unpivot_weeks(
        matched_forecast.where("planning_group IS NOT NULL"), "weekly_sy", "sy"
    )
    return project(
        weekly_forecast, *GROUP_KEYS, *SKU, "week", "sy", lf=linear_feet("sy")
    )


def audit_forecast_matches(sheet: DataFrame, products: DataFrame) -> DataFrame:
    """Classify forecast SKUs as matched, unplanned or unknown, and flag planned SKUs with no forecast."""
    sku_records = union_by_name(
        _clean_sku_codes(sheet).select(*SKU, "row_no"),
        project(products, *SKU, planned="planning_group <> ''"),
    )
    skus = summarize(
        sku_records,
        SKU,
        planned="bool_or(planned)",
        forecast_rows="count(row_no)",
        first_row_no="min(row_no)",
    )
    status_sql = """CASE WHEN planned IS NULL THEN 'unknown'
                     WHEN NOT planned THEN 'not planned'
                     WHEN forecast_rows = 0 THEN 'no forecast'
                     ELSE 'matched' END"""
    audit = derive(skus.where("planned OR forecast_rows > 0"), status=status_sql)
    return audit.select(*SKU, "status", "forecast_rows", "first_row_no")


def summarize_match_audit(audit: DataFrame, max_examples: int = 10) -> dict:
    """Return the matched SKU count and the first ``max_examples`` unmatched SKUs in sheet order."""
    unmatched = audit.where("status IN ('unknown', 'not planned')").orderBy(
        "first_row_no"
    )
    return {
        "matched_skus": audit.where("status = 'matched'").count(),
        "first_unmatched_skus": [
            list(row) for row in unmatched.select(SKU).take(max_examples)
        ],
    }


def _clean_sku_codes(sheet: DataFrame) -> DataFrame:
    require_columns(sheet.columns, SKU, "the forecast sheet")
    return derive(sheet, **{key: clean_code(key) for key in SKU})
