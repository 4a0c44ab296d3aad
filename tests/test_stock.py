"""Tests for the stock reports using hand-calculated cases."""

from datetime import date

from millrace.plans.stock import jobs
from millrace.plans.stock.drops import DropParameters
from millrace.sources.publication import read_published
from tests.builders import sku, make_workbook
from tests.comparison import assert_same_rows


def test_drop_report_repeats_quantities_for_duplicate_sku(spark, mill, out):
    tile = sku("007", "01", "0600", "H9")
    home_warehouse_tile = tile | {"warehouse": "11"}
    rows = [[], [], [None, "SKU", "Active/Drop"]]
    rows += [["note", " 007-0600 -H9-01-extra", "\N{NO-BREAK SPACE}DROPPING"]] * 2
    rows += [[None, "008", "DROPPING"], [None, "009", "Dropping"]]
    tables = mill(
        inbox_files=[
            {
                "path": "positions/a.xlsm",
                "content": make_workbook({"Position Report": rows}),
            }
        ],
        products=[tile | {"pieces": 10, "sq_in": 288}],
        stock_units=[
            home_warehouse_tile
            | {"kind": "CASE", "cases": 6, "dye_lot": "D", "plan_lot": "P"},
            home_warehouse_tile | {"kind": "CASE", "cases": 4, "plan_lot": "P"},
            home_warehouse_tile | {"kind": "RSV", "cases": 1, "status": 5},
            tile | {"kind": "CASE", "cases": 99, "warehouse": "80"},
        ],
        order_lines=[home_warehouse_tile | {"qty": 5, "shipped_qty": 2}],
        mill_orders=[
            home_warehouse_tile | {"kind": "PRD", "qty": 10, "completed_qty": 3}
        ],
    )
    report_df = jobs.publish_drop_report(
        tables, out, DropParameters(("H9",), ("0600",), ("11",))
    )
    quantities_df = report_df.select(
        "style", "on_hand", "assigned", "reserved", "on_order", "available"
    )
    assert_same_rows(
        quantities_df.collect(),
        [("007", 200.0, 60.0, 20.0, 7.0, 127.0)] * 2 + [("008", *[0.0] * 5)],
    )
    lots = read_published(spark, out, "on_hand_by_lot").select("lot", "area").collect()
    assert dict(lots) == {"D": 120, "P": 80}
