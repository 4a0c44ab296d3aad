"""Current and projected inventory position for each planned SKU."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import (
    EXACT_TYPE,
    TOTAL_TYPE,
    decimal_literal,
    exact_product,
    safe_divide,
)
from millrace.functions.series import scan_left
from millrace.functions.units import FEET_PER_SQUARE_YARD, carpet_pounds, linear_feet
from millrace.model import HORIZON_WEEKS, SKU
from millrace.operators.aggregates import summarize, total
from millrace.operators.columns import derive, project, union_by_name
from millrace.operators.reshape import running_balance, unpivot_weeks


def compute_inventory_position(
    specs: DataFrame,
    forecast: DataFrame,
    rolls: DataFrame,
    production: DataFrame,
    assignments: DataFrame,
    backorders: DataFrame,
) -> DataFrame:
    """Net customer demand against stock and open production for each SKU in ``specs``.

    Lengths are exact decimals; pounds and ``cover``, in weeks of average forecast, are doubles.
    The other inputs may contain unplanned SKUs.
    """
    sku_totals = _aggregate_totals_by_sku(rolls, production, assignments, backorders)
    zero_fill_columns = [
        "stock",
        "max_roll",
        "on_order",
        "assigned",
        "reserved",
        "owed_ft",
        "owed_rolls",
    ]
    skus = (
        specs.join(sku_totals, SKU, "left")
        .fillna(0, zero_fill_columns)
        .join(forecast, SKU, "left")
    )
    skus = derive(
        skus, weekly_sy=f"coalesce(weekly_sy, array_repeat(0, {HORIZON_WEEKS}))"
    )
    max_roll_backorder_ft = exact_product(
        "IF(roll_size < 0, fewest_rolls, most_rolls)", "roll_size"
    )
    position = derive(
        skus,
        backorder=(F.col("owed_ft") + exact_product("owed_rolls", "roll_size")).cast(
            EXACT_TYPE
        ),
        max_backorder=F.coalesce(
            F.greatest("most_ft", max_roll_backorder_ft), F.lit(0)
        ),
        position_lf=f"(stock + on_order - reserved - assigned)::{EXACT_TYPE} - backorder",
        forecast_sy=f"aggregate(weekly_sy, 0::{TOTAL_TYPE}, (sum, sy) -> sum + sy)::decimal(29,4)",
        avg_lf=(
            F.col("forecast_sy")
            * decimal_literal(FEET_PER_SQUARE_YARD / Decimal(HORIZON_WEEKS))
        ).cast(EXACT_TYPE),
    )
    return derive(
        position.drop("owed_ft", "owed_rolls", "most_ft", "most_rolls", "fewest_rolls"),
        avg_lbs=carpet_pounds("avg_lf", "face_wt"),
        position_lbs=carpet_pounds("position_lf", "face_wt"),
        cover=safe_divide("position_lf", "avg_lf", on_zero=0),
    )


def netted_balances() -> Column:
    """Return each week's closing balance: the inventory position minus the cumulative forecast."""
    balances = scan_left(
        "weekly_sy",
        F.col("position_lf").cast(EXACT_TYPE),
        lambda balance, sy: (balance - linear_feet(sy)).cast(EXACT_TYPE),
    )
    return F.slice(balances, 2, HORIZON_WEEKS)


def compute_inventory_projection(position: DataFrame, flows: DataFrame) -> DataFrame:
    """Project each SKU's weekly balance on both a netted and a time-phased basis.

    ``netted_close`` applies all open supply and demand up front. ``phased_open`` and
    ``phased_close`` start from stock and apply each flow in the week it is due.
    """
    flow_totals = summarize(
        flows,
        [*SKU, "week"],
        receipts=total("qty", where="flow = 'production'"),
        shipments=total("qty", where="flow = 'shipments'"),
    )
    sku_weeks = unpivot_weeks(position, "weekly_sy", "sy")
    sku_weeks = sku_weeks.join(flow_totals, [*SKU, "week"], "left").fillna(
        0, ["receipts", "shipments"]
    )
    sku_weeks = derive(
        sku_weeks,
        forecast_lf=linear_feet("sy"),
        change="receipts - shipments - forecast_lf",
    )
    projection = derive(
        sku_weeks,
        netted_close=F.col("position_lf")
        - running_balance(SKU, "0", "forecast_lf").cast(EXACT_TYPE),
        phased_close=running_balance(SKU, "stock", "change"),
    )
    return derive(projection, phased_open="phased_close - change")


def _aggregate_totals_by_sku(
    rolls: DataFrame,
    production: DataFrame,
    assignments: DataFrame,
    backorders: DataFrame,
) -> DataFrame:
    """Aggregate all sources to one row per SKU in a single shuffle, avoiding join fan-out.

    Backorders in rolls are aggregated separately and converted after the roll size is joined in.
    """
    supply_and_demand = union_by_name(
        project(rolls, *SKU, roll_ft="balance_ft"),
        project(production.where(f"weeks_out <= {HORIZON_WEEKS}"), *SKU, due_ft="qty"),
        project(assignments, *SKU, "pending", "reserved"),
        project(
            backorders,
            *SKU,
            owed_ft="IF(uom = 'RL', NULL, qty)",
            owed_rolls="IF(uom = 'RL', qty, NULL)",
        ),
    )
    return summarize(
        supply_and_demand,
        SKU,
        stock="sum(roll_ft)",
        max_roll="max(roll_ft)",
        on_order="sum(due_ft)",
        assigned="sum(pending)",
        reserved="sum(reserved)",
        owed_ft="sum(owed_ft)",
        owed_rolls="sum(owed_rolls)",
        most_ft="max(owed_ft)",
        most_rolls="max(owed_rolls)",
        fewest_rolls="min(owed_rolls)",
    )
