"""Weekly history and rollups of external customer orders."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import (
    serial_between,
    serial_to_date,
    get_week_start_date,
    week_of_year,
    week_offset,
)
from millrace.functions.numbers import TOTAL_TYPE, safe_divide
from millrace.functions.series import week_column_names
from millrace.model import DEFAULT_TODAY, SKU
from millrace.operators.aggregates import subtotals, summarize
from millrace.operators.columns import conform_to_schema, derive, project, row_total
from millrace.operators.reshape import pivot_weeks

ORDER_CUBE_SCHEMA = f"""
    level int, product_type string, dye_type string, year int, week int, net_sy {TOTAL_TYPE},
    lines bigint, orders bigint, sy_per_order double"""


@dataclass(frozen=True)
class OrderHistoryParameters:
    """The running-line products to forecast and the lookback window ending in the current week."""

    today: date = DEFAULT_TODAY
    weeks: int = 26
    dye_types: tuple[str, ...] = ("SOLUTION DYED NYLON", "SOLUTION DYED POLY")
    product_types: tuple[str, ...] = ("RESIDENTIAL", "DESIGNER", "BUILDER")


def get_external_orders(
    order_lines: DataFrame, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Return external order lines with a valid ``entered`` date, optionally within a date range."""
    dated_lines = order_lines.where(serial_between("entry_day", start_date, end_date))
    return derive(
        dated_lines.where("order_class = 'EXTERNAL'"),
        entered=serial_to_date("entry_day"),
    )


def build_order_history(
    order_lines: DataFrame, products: DataFrame, parameters: OrderHistoryParameters
) -> DataFrame:
    """Pivot square yards ordered per SKU into weekly columns, current week last, and add a total.

    Weeks in which reversals exceed orders are floored at 0.
    """
    weeks = parameters.weeks
    sunday = get_week_start_date(parameters.today)
    lines = get_external_orders(
        order_lines, sunday - timedelta(weeks=weeks - 1), sunday + timedelta(days=6)
    )
    lines = derive(lines, week=week_offset("entered", parameters.today) + weeks)
    forecast_products = products.where(
        (F.col("running_line") == "Y")
        & F.col("dye_type").isin(*parameters.dye_types)
        & F.col("product_type").isin(*parameters.product_types)
    )
    pivoted = pivot_weeks(lines, SKU, "net_sy", weeks=weeks)
    pivoted = pivoted.join(forecast_products, SKU, "left_semi")
    week_columns = week_column_names("w", weeks)
    floored = project(
        pivoted,
        *SKU,
        **{name: f"greatest({name}, 0)::{TOTAL_TYPE}" for name in week_columns},
    )
    return derive(floored, total=row_total(week_columns))


def build_order_cube(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up orders from product type, dye type, calendar year and week (level 0) to a total (level 4).

    Distinct orders are recounted at every level, because one order can span several groups.
    """
    dimensions = ["product_type", "dye_type", "year", "week"]
    product_attributes = products.select(*SKU, "product_type", "dye_type")
    lines = get_external_orders(order_lines).join(product_attributes, SKU)
    lines = derive(lines, year="year(entered)", week=week_of_year("entered"))
    orders = summarize(
        lines, [*dimensions, "order_no"], net_sy="sum(net_sy)", lines="count(*)"
    )
    cube = subtotals(
        orders,
        {
            level: dimensions[: len(dimensions) - level]
            for level in range(len(dimensions) + 1)
        },
        net_sy="sum(net_sy)",
        lines="sum(lines)",
        orders="count(DISTINCT order_no)",
    )
    return conform_to_schema(
        derive(cube, sy_per_order=safe_divide("net_sy", "orders")), ORDER_CUBE_SCHEMA
    )
