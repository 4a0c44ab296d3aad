"""Test the carpet planner against hand-computed results and a reference scheduler."""

import math
import random
from collections import defaultdict
from dataclasses import dataclass
from datetime import date
from fractions import Fraction
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from millrace.functions.series import week_column_names
from millrace.operators.columns import MissingColumnsError
from millrace.plans.carpet import jobs, position
from millrace.plans.carpet.parameters import (
    COVER_POLICIES,
    CarpetParameters,
    CoverPolicy,
)
from millrace.plans.carpet.planner import CarpetPlanner
from millrace.sources.publication import (
    NotPublishedError,
    read_manifest,
    read_published,
)
from millrace.sources.tables import Tables
from tests.builders import sku
from tests.comparison import assert_same_rows


def product(style, color_group="C", **overrides):
    defaults = {
        "planning_group": "P",
        "color_group": color_group,
        "roll_size": 100,
        "face_wt": 24,
    }
    return sku(style) | defaults | overrides


def forecast(style, *weekly_sy):
    """Build a forecast row, repeating the given values to fill every week."""
    return sku(style) | dict(zip(week_column_names("fc_w"), map(str, weekly_sy * 20)))


def make_roll(style, feet, **overrides):
    defaults = {"kind": "FIN", "quality": 1, "available_ft": 99, "balance_ft": feet}
    return sku(style) | defaults | overrides


def test_inventory_position_nets_sources_without_double_counting(mill):
    tables = mill(
        products=[product("A"), product("B")],
        forecasts=[forecast("A", 60), forecast("A.0", 40)],
        stock_units=[
            make_roll("A", 100),
            make_roll("A", 150),
            make_roll("A", 200, status=1, order_no=1, order_line=1),
        ],
        order_lines=[
            sku("A") | {"qty": 700, "assignments": [{"qty": 700}, {"qty": 700}]},
            sku("A") | {"qty": 10, "uom": "RL"},
            sku("B") | {"qty": 5, "uom": "LF"},
        ],
        mill_orders=[
            sku("A") | {"kind": "PRD", "seq": seq, "qty": 800 * seq} for seq in (1, 2)
        ],
    )
    columns = [
        "style",
        "stock",
        "assigned",
        "reserved",
        "backorder",
        "on_order",
        "position_lf",
        "cover",
    ]
    assert_same_rows(
        CarpetPlanner(tables).position.select(columns).collect(),
        [("A", 250, 500, 200, 1000, 1600, 150, 2.0), ("B", 0, 0, 0, 5, 0, -5, 0.0)],
    )


def test_phased_balances_count_each_flow_in_its_week(spark, mill):
    tables = mill(
        products=[product("A")],
        forecasts=[forecast("A", 100)],
        stock_units=[make_roll("A", 1000)],
    )
    weekly_qty = {"production": 200, "shipments": 75}
    flows = [
        sku("A") | {"flow": f, "week": w, "qty": weekly_qty[f]}
        for f in weekly_qty
        for w in range(1, 21)
    ]
    projection_df = position.compute_inventory_projection(
        CarpetPlanner(tables).position, spark.createDataFrame(flows)
    )
    balances_df = projection_df.where("week IN (1, 12)").select(
        "week", "phased_open", "phased_close", "netted_close"
    )
    assert_same_rows(
        balances_df.collect(), [(1, 1000, 1050, 925), (12, 1550, 1600, 100)]
    )


def test_projected_balance_goes_negative_after_stockout(spark, mill):
    tables = mill(
        products=[product("A")],
        forecasts=[forecast("A", 200)],
        stock_units=[make_roll("A", 500)],
    )
    flows = [
        sku("A") | {"flow": "production", "week": week, "qty": 100}
        for week in range(1, 13)
    ]
    projection_df = position.compute_inventory_projection(
        CarpetPlanner(tables).position, spark.createDataFrame(flows)
    )
    closing_balances = dict(projection_df.select("week", "phased_close").collect())
    assert [closing_balances[week] for week in (1, 10, 11, 12)] == [450, 0, -50, -100]


def test_run_sizes_handle_tier_boundaries_and_gaps(mill):
    demands = ["1500", "1499", "1499.5", "0"]
    tables = mill(
        products=[product(lbs, color_group=lbs, face_wt=16) for lbs in demands],
        forecasts=[forecast(lbs, lbs) for lbs in demands],
    )
    run_sizes_df = CarpetPlanner(tables).run_sizes.select(
        "forecast_lbs", "run_size", "production_lbs"
    )
    assert_same_rows(
        run_sizes_df.collect(),
        [
            (1500.0, "creel", 16700),
            (1499.0, "beam", 14000),
            (1499.5, "quarter_beam", 3500),
            (0.0, "quarter_beam", 1750),
        ],
    )


def test_low_cover_sku_or_unfillable_backorder_triggers_group_replenishment(mill):
    cases = {
        "low": ("first", [75], 6),
        "mate": ("first", [450], 2),
        "full": ("first", [600], 0),
        "at minimum": ("second", [150], 0),
        "backordered": ("third", [80] * 8, 1),
    }
    tables = mill(
        products=[product(style, group) for style, (group, _, _) in cases.items()],
        forecasts=[forecast(style, 100) for style in cases],
        stock_units=[
            make_roll(style, feet)
            for style, (_, rolls, _) in cases.items()
            for feet in rolls
        ],
        order_lines=[sku("backordered") | {"qty": 90}],
    )
    rolls = dict(
        CarpetPlanner(tables).recommendations.select("style", "rolls").collect()
    )
    assert rolls == {style: expected for style, (_, _, expected) in cases.items()}


def test_constant_forecast_schedules_a_run_every_eight_weeks(mill):
    tables = mill(
        products=[product("A", roll_size=150)],
        forecasts=[forecast("A", 100)],
        stock_units=[make_roll("A", 75)],
    )
    orders = (
        CarpetPlanner(tables)
        .planned_orders.select("week", "order_type", "order_lf")
        .collect()
    )
    assert_same_rows(
        orders, [(1, "Tufting", 600), (9, "Projection", 600), (17, "Projection", 600)]
    )


@dataclass
class Item:
    style: str
    roll_size: int
    stock: int
    weekly_sy: list[int]

    @property
    def average(self):
        return Fraction(3 * sum(self.weekly_sy), 80)


def reference_orders(items, policy):
    """Compute a group's expected orders iteratively, one roll and one week at a time."""
    min_cover = Fraction(str(policy.minimum))
    target_cover = Fraction(str(policy.target))
    balances = {
        i.style: [i.stock - Fraction(3, 4) * sy for sy in accumulate(i.weekly_sy)]
        for i in items
    }
    forecast_items = [item for item in items if item.average]
    orders, scheduled_weeks = [], set()

    def compute_order_feet(item, balance):
        feet = 0
        while item.average > 0 < item.roll_size:
            cover = (balance + feet) / item.average
            if cover > target_cover or (
                cover == target_cover and not policy.exceed_target
            ):
                break
            feet += item.roll_size
        return feet

    def place_orders(week, order_type, feet_by_style):
        scheduled_weeks.add(week)
        for style, feet in feet_by_style.items():
            if feet:
                orders.append((style, week, order_type, feet))
                balances[style][week - 1 :] = [
                    balance + feet for balance in balances[style][week - 1 :]
                ]

    if any(item.stock / item.average < min_cover for item in forecast_items):
        feet_by_style = {
            item.style: compute_order_feet(item, item.stock) for item in items
        }
        if cover_weeks := [
            item.stock / item.average for item in items if feet_by_style[item.style]
        ]:
            place_orders(
                min(max(math.floor(min(cover_weeks)), 1), 20), "Tufting", feet_by_style
            )
    for week in range(1, 21):
        arrival_week = min(week + max(int(min_cover - 1), 0), 20)
        is_below_minimum = any(
            balances[item.style][week - 1] / item.average < min_cover
            for item in forecast_items
        )
        if is_below_minimum and arrival_week not in scheduled_weeks:
            feet_by_style = {
                i.style: compute_order_feet(i, balances[i.style][arrival_week - 1])
                for i in items
            }
            place_orders(arrival_week, "Projection", feet_by_style)
    return orders


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "policy",
    [
        CoverPolicy(),
        COVER_POLICIES["spreadsheet"],
        CoverPolicy(1.5, 3.25),
        CoverPolicy(4, 2),
    ],
    ids=["current", "spreadsheet", "no lead time", "target below minimum"],
)
def test_schedule_matches_reference_implementation(mill, policy):
    rng, groups = random.Random(5), defaultdict(list)
    for index in range(900):
        demand_levels = rng.choice(
            [[40], [100], [0, 0, 0, 400], [-120, 40, 200], [-300, 0, 400], [0]]
        )
        roll_size = rng.choice([30, 75, 100, 400] * 5 + [0])
        item = Item(
            f"S{index}",
            roll_size,
            30 * rng.randrange(25),
            rng.choices(demand_levels, k=20),
        )
        groups["large" if index % 9 == 0 else f"G{rng.randrange(350)}"].append(item)
    items = [item for members in groups.values() for item in members]
    tables = mill(
        products=[
            product(i.style, g, roll_size=i.roll_size)
            for g in groups
            for i in groups[g]
        ],
        forecasts=[forecast(item.style, *item.weekly_sy) for item in items],
        stock_units=[make_roll(item.style, item.stock) for item in items],
    )
    orders_df = CarpetPlanner(tables, CarpetParameters(cover=policy)).planned_orders
    assert_same_rows(
        orders_df.select("style", "week", "order_type", "order_lf").collect(),
        [
            order
            for members in groups.values()
            for order in reference_orders(members, policy)
        ],
    )


def test_refresh_overwrites_all_outputs_and_invalidates_them_on_failure(
    spark, mill, out
):
    recipe = [{"yarn_type": "N", "yarn_color": "1", "oz_per_sy": 24}]
    for style in ["old", "007"]:
        tables = mill(
            products=[product(style, recipe=recipe)], forecasts=[forecast(style, 100)]
        )
        jobs.refresh_carpet_plan(
            tables, out, CarpetParameters(date(2026, 3, 1), yarn_waste_pct=10)
        )
    assert set(read_manifest(spark, out)["outputs"]) == {
        "rolls",
        "specs",
        "recipes",
        "forecast",
        "demand",
        "production",
        "weekly_flows",
        "plan_sheet",
        "planned_orders",
        "yarn_demand",
        "yarn_demand_by_week",
        "tufting_demand",
        "tufting_demand_by_week",
    }
    plan_sheet_df = read_published(spark, out, "plan_sheet").select(
        "style", "style_name", "rolls", "w01"
    )
    assert plan_sheet_df.collect() == [("007", "", 6, 525.0)]
    assert read_published(
        spark, out, "yarn_demand_by_week"
    ).first().w01 == pytest.approx(1320)
    first_order = read_published(spark, out, "tufting_demand").orderBy("due").first()
    assert first_order.due == date(2026, 3, 1)

    pq.write_table(
        pq.read_table(tables.path("forecasts")).drop("back"), tables.path("forecasts")
    )
    with pytest.raises(
        MissingColumnsError, match="table forecasts lacks required columns: back"
    ):
        jobs.refresh_carpet_plan(Tables(spark, tables.folder), out)
    with pytest.raises(NotPublishedError):
        read_published(spark, out, "plan_sheet")


def test_cycle_report_sorts_groups_by_urgency_with_totals_after_detail_rows(
    spark, mill, out
):
    tables = mill(
        products=[product("A", "calm"), product("B", "urgent")],
        forecasts=[forecast("A", 100), forecast("B", 100)],
        stock_units=[make_roll("A", 750)],
    )
    jobs.publish_cycle_report(
        tables, out, CarpetParameters(cover=CoverPolicy(target=4))
    )
    report_df = read_published(spark, out, "report").select(
        "color_group", "style", "cover", "rolls"
    )
    assert report_df.collect() == [
        ("urgent", "B", 0, 3),
        ("urgent", "", 0, 3),
        ("calm", "A", 10, 0),
        ("calm", "", 10, 0),
        ("", "", 5, 3),
    ]


def test_forecast_jobs_report_unmatched_rows_and_skus(spark, mill, out):
    forecast_rows = [forecast(style, 1) for style in ["Z", "A", "B", "Z"]]
    tables = mill(products=[product("A"), sku("B")], forecasts=forecast_rows)
    jobs.load_forecast(tables, out)
    assert read_manifest(spark, out)["notes"] == {"unmatched_forecast_rows": 3}
    jobs.audit_forecast(tables, out)
    unmatched_skus = [list(sku(style).values()) for style in ["Z", "B"]]
    assert read_manifest(spark, out)["notes"] == {
        "matched_skus": 1,
        "first_unmatched_skus": unmatched_skus,
    }


@pytest.mark.parametrize("minimum", [-1, 2.001, 1000])
def test_cover_policy_rejects_minimum_outside_supported_range_or_precision(minimum):
    with pytest.raises(ValueError, match="minimum"):
        CoverPolicy(minimum=minimum)
