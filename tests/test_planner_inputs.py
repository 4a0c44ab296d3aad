"""Tests for planner inputs: the master data audit and backorder availability."""

from datetime import date

import pytest

from millrace.operators.columns import MissingColumnsError
from millrace.plans.carpet import jobs
from millrace.sources.publication import read_manifest, read_published
from tests.builders import to_day_serial, sku
from tests.comparison import assert_same_rows

PLANNED_PRODUCT_FIELDS = {
    "planning_group": "P",
    "color_group": "C",
    "roll_size": 100,
    "face_wt": 24,
}


def make_recipe(*yarn_types, ounces=12):
    component = {"yarn_color": "1", "oz_per_sy": ounces}
    return {
        "recipe": [component | {"yarn_type": yarn_type} for yarn_type in yarn_types]
    }


def test_audit_reports_each_problem_once_with_affected_forecast(spark, mill, out):
    valid_fields = PLANNED_PRODUCT_FIELDS | make_recipe("listed")
    tables = mill(
        products=[
            sku("sound") | valid_fields,
            sku("sound") | {"color_group": "unplanned rows do not conflict"},
            sku("twice") | valid_fields,
            sku("twice") | valid_fields | {"color_group": "D"},
            sku("orphan")
            | PLANNED_PRODUCT_FIELDS
            | {"spec_style": "gone", "roll_size": 0},
            sku("zeros")
            | PLANNED_PRODUCT_FIELDS
            | {"roll_size": None, "face_wt": -1}
            | make_recipe("unknown", ounces=0),
            sku("yarns")
            | PLANNED_PRODUCT_FIELDS
            | make_recipe("listed", "unknown", "unknown", "idle"),
        ],
        yarns=[
            {"yarn_type": "listed", "yarn_color": "1", "planning_group": "Y"},
            {"yarn_type": "idle", "yarn_color": "1"},
        ],
        forecasts=[sku("twice") | {"fc_w01": "100", "fc_w20": "20"}],
    )
    findings_df = jobs.audit_planning_list(tables, out)
    assert_same_rows(
        findings_df.select("style", "problem", "yarn_type", "forecast_lf").collect(),
        [
            ("twice", "conflicting group", "", 90.0),
            ("orphan", "no source", "", 0.0),
            ("orphan", "no recipe", "", 0.0),
            *(
                ("zeros", f"no {field}", "", 0.0)
                for field in ("roll size", "face weight", "recipe")
            ),
            *(
                ("yarns", "unlisted yarn", yarn_type, 0.0)
                for yarn_type in ("unknown", "idle")
            ),
        ],
    )
    counts = read_manifest(spark, out)["notes"]["skus_per_problem"]
    assert (counts["no recipe"], counts["unlisted yarn"]) == (2, 1)


def test_backorders_allocate_stock_then_firm_then_planned_production(spark, mill, out):
    def make_order_line(qty, due_date=None, uom="LF"):
        return sku("A") | {
            "qty": qty,
            "uom": uom,
            "promise_day": due_date and to_day_serial(due_date),
        }

    week_3_day = to_day_serial("2026-02-10")
    available_stock = {"kind": "FIN", "quality": 1, "available_ft": 50}
    tables = mill(
        products=[sku("A") | PLANNED_PRODUCT_FIELDS],
        forecasts=[sku("A") | {"fc_w01": "1"}],
        stock_units=[sku("A") | available_stock | {"balance_ft": 50}],
        mill_orders=[sku("A") | {"kind": "PRD", "qty": 100, "promise_day": week_3_day}],
        order_lines=[
            make_order_line(0.0001, "2026-03-10"),
            make_order_line(1, "2026-01-26", "RL"),
            make_order_line(50),
            make_order_line(0),
        ],
    )
    backorders_df = jobs.publish_backorder_availability(tables, out)
    assert_same_rows(
        backorders_df.select(
            "order_no", "queued_ft", "ready_week", "firm_week", "weeks_late"
        ).collect(),
        [(3, 50.0, 0, 0, 0), (2, 150.0, 1, 3, 0), (1, 150.0001, 3, None, 0)],
    )
    tables_without_forecast = mill(
        products=[sku("A") | PLANNED_PRODUCT_FIELDS],
        mill_orders=[sku("A") | {"kind": "PRD", "qty": 100, "promise_day": week_3_day}],
        order_lines=[make_order_line(70), make_order_line(40)],
    )
    jobs.publish_backorder_availability(tables_without_forecast, out)
    expected_notes = {
        "late_lines": 1,
        "late_feet": 70,
        "uncovered_lines": 1,
        "uncovered_feet": 40,
    }
    assert read_manifest(spark, out)["notes"] == expected_notes
    assert read_published(spark, out, "backorders").count() == 2
