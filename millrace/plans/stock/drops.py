"""Remaining inventory of hard-floor products that are being discontinued."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import split_fields
from millrace.functions.units import boxed_area
from millrace.model import SKU
from millrace.operators.aggregates import per_key, summarize, totals
from millrace.operators.columns import derive, project, union_by_name
from millrace.sources.documents import read_rows, sheet_layout

POSITION_SHEET = sheet_layout("Position Report", skip_rows=2)

# Maps column names to sheet headers. Comments are in the first column, which has no header.
HEADERS = {
    "vendor": "Vendor",
    "collection": "Collection Name",
    "color_name": "Color Name",
    "comments": 1,
    "sku": "SKU",
    "status": "Active/Drop",
}


@dataclass(frozen=True)
class DropParameters:
    """The backings and sizes that identify hard-floor products, and the warehouses that sell them."""

    backs: tuple[str, ...] = ("H1", "H2")
    sizes: tuple[str, ...] = ("0748", "0960")
    warehouses: tuple[str, ...] = ("80", "59", "03")

    def limit(self, df: DataFrame) -> DataFrame:
        """Filter rows to the configured backings, sizes and warehouses."""
        return df.where(
            F.col("back").isin(*self.backs)
            & F.col("size").isin(*self.sizes)
            & F.col("warehouse").isin(*self.warehouses)
        )


def read_discontinued_skus(files: DataFrame) -> DataFrame:
    """Read the position workbook rows marked DROPPING and split each SKU into its key columns."""
    discontinued = read_rows(files, POSITION_SHEET, HEADERS).where(
        "status = 'DROPPING'"
    )
    skus = derive(
        discontinued, **split_fields("sku", "-", ["style", "size", "back", "color"])
    )
    return skus.select(
        "path", "row_no", *SKU, "vendor", "collection", "color_name", "comments"
    )


def on_hand_by_lot(
    boxed_stock: DataFrame, products: DataFrame, parameters: DropParameters
) -> DataFrame:
    """Sum unallocated cases and their ``area`` (sq ft) per SKU and dye lot, falling back to plan lot."""
    on_hand = parameters.limit(boxed_stock).where("kind = 'CASE' AND status = 0")
    on_hand = derive(on_hand, lot="IF(dye_lot = '', plan_lot, dye_lot)")
    lots = summarize(on_hand, [*SKU, "lot"], cases="sum(cases)")
    lots = lots.join(_compute_case_areas(products), SKU, "left")
    return project(
        lots, *SKU, "lot", "cases", area=boxed_area("cases", "coalesce(case_sq_in, 0)")
    )


def availability(
    discontinued_skus: DataFrame,
    products: DataFrame,
    boxed_stock: DataFrame,
    order_lines: DataFrame,
    production_orders: DataFrame,
    parameters: DropParameters,
) -> DataFrame:
    """Compute the square feet on hand, assigned, reserved and ``available`` per discontinued SKU.

    Open production order quantities are added as recorded, without unit conversion.
    """
    open_order_lines = order_lines.where(
        "complete <> 'Y' AND closed_day = 0 AND qty > shipped_qty"
    )
    open_production_orders = production_orders.where("complete <> 'Y'")
    movements = union_by_name(
        project(
            parameters.limit(boxed_stock),
            *SKU,
            on_hand="IF(kind = 'CASE' AND status = 0, cases, 0)",
            reserved="IF(kind = 'RSV', cases, 0)",
        ),
        project(parameters.limit(open_order_lines), *SKU, assigned="qty - shipped_qty"),
        project(
            parameters.limit(open_production_orders),
            *SKU,
            on_order="qty - completed_qty",
        ),
        _compute_case_areas(products.where(F.col("back").isin(*parameters.backs))),
    )
    sku_totals = per_key(
        movements,
        SKU,
        **totals("on_hand", "assigned", "reserved", "on_order", "case_sq_in"),
    )
    metrics = {
        **{
            name: boxed_area(name, "case_sq_in")
            for name in ["on_hand", "assigned", "reserved"]
        },
        "on_order": "on_order::double",
        "available": boxed_area("on_hand - assigned - reserved", "case_sq_in")
        + F.col("on_order"),
    }
    report = discontinued_skus.join(
        project(sku_totals, *SKU, **metrics), SKU, "left"
    ).fillna(0, list(metrics))
    return report.select("path", "row_no", *SKU, "vendor", "collection", *metrics)


def _compute_case_areas(products: DataFrame) -> DataFrame:
    return project(products, *SKU, case_sq_in="pieces * sq_in")
