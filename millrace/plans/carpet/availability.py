"""Determine when stock, open production or planned orders will cover each backordered line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import to_scaled_integer
from millrace.model import HORIZON_WEEKS, ORDER_LINE_KEYS, SKU
from millrace.operators.aggregates import per_key, total
from millrace.operators.columns import derive, project, union_by_name
from millrace.operators.ranking import add_running_sum
from millrace.plans.carpet.demand import ordered_feet

# Feet converted from rolls have eight decimal places; sum and compare them as scaled integers.
_DECIMALS = 8

# Order line metrics reported for each run.
AVAILABILITY_METRICS = {
    "late_lines": "count_if(weeks_late > 0)",
    "late_feet": total("feet", where="weeks_late > 0"),
    "uncovered_lines": "count_if(ready_week IS NULL)",
    "uncovered_feet": total("feet", where="ready_week IS NULL"),
}


def compute_backorder_availability(
    backorders: DataFrame,
    inventory_position: DataFrame,
    production: DataFrame,
    planned_orders: DataFrame,
) -> DataFrame:
    """Return each backordered line of a planned SKU with the earliest week it can be fulfilled.

    Each SKU's supply is allocated strictly in promise date order, nulls first. Week 0 includes
    stock that is neither reserved nor assigned. ``firm_week`` considers that stock plus open
    production, and ``ready_week`` also includes planned orders. Each is null if its supply does
    not cover the line within the horizon.
    """
    lines = derive(
        backorders.join(inventory_position.select(*SKU, "roll_size"), SKU),
        feet=ordered_feet(),
    )
    sort_order = ["promise_date", *ORDER_LINE_KEYS]
    demand = add_running_sum(
        lines.where("feet > 0"),
        SKU,
        sort_order,
        to_scaled_integer("feet", _DECIMALS),
        "queued",
    )
    availability = derive(
        demand.join(
            _compute_cumulative_supply(inventory_position, production, planned_orders),
            SKU,
        ),
        queued_ft=f"double(queued) / 1e{_DECIMALS}",
        ready_week=_first_covered_week("ready"),
        firm_week=_first_covered_week("firm"),
    )
    return derive(
        availability, weeks_late="IF(ready_week < weeks_out, 0, ready_week - weeks_out)"
    )


def _compute_cumulative_supply(
    inventory_position: DataFrame, production: DataFrame, planned_orders: DataFrame
) -> DataFrame:
    """Compute cumulative weekly supply per SKU, starting at week 0.

    ``ready`` includes all supply; ``firm`` excludes planned orders.
    """
    supply = union_by_name(
        project(
            inventory_position,
            *SKU,
            week="0",
            feet=to_scaled_integer("stock - reserved - assigned", _DECIMALS),
        ),
        project(
            production, *SKU, week="weeks_out", feet=to_scaled_integer("qty", _DECIMALS)
        ),
        project(
            planned_orders,
            *SKU,
            "week",
            feet=to_scaled_integer("order_lf", _DECIMALS),
            is_planned="true",
        ),
    )

    def build_cumulative_sql(condition: str) -> str:
        cumulative_totals = (
            total("feet", where=f"week <= {week} AND {condition}")
            for week in range(HORIZON_WEEKS + 1)
        )
        return f"array({', '.join(cumulative_totals)})"

    return per_key(
        supply,
        SKU,
        ready=build_cumulative_sql("true"),
        firm=build_cumulative_sql("is_planned IS NULL"),
    )


def _first_covered_week(supply_col: str) -> Column:
    coverage_flags = f"transform({supply_col}, so_far -> so_far >= queued)"
    return F.expr(f"int(nullif(array_position({coverage_flags}, true), 0) - 1)")
