"""Yarn requirements for open and planned carpet orders."""

from datetime import date

from pyspark.sql import DataFrame

from millrace.functions.dates import plan_week, plan_week_start
from millrace.functions.numbers import Number
from millrace.functions.series import week_column_names
from millrace.functions.units import FEET_PER_SQUARE_YARD, parts_to_pounds, yarn_parts
from millrace.model import DESIGN_KEYS, HORIZON_WEEKS, YARN_KEYS
from millrace.operators.aggregates import summarize, total
from millrace.operators.columns import derive, project, union_by_name
from millrace.operators.ranking import first_per_key
from millrace.operators.reshape import pivot_weeks, unpivot_weeks
from millrace.plans.carpet.supply import MADE_DESIGN_COLUMNS

_MADE_DESIGN_MAPPING = dict(zip(DESIGN_KEYS, MADE_DESIGN_COLUMNS))


def yarn_demand(
    planned_orders: DataFrame,
    production: DataFrame,
    position: DataFrame,
    recipes: DataFrame,
    today: date,
    waste_pct: Number,
) -> DataFrame:
    """Compute pounds of each yarn per week, including waste, and its average rate ``lbs_per_week``.

    ``parts`` is the exact, unrounded form of ``lbs``, used by the yarn planner. The rate is based
    on the average forecast, which is unioned with the orders as rows with a null week so that both
    share one join to the recipes.
    """
    carpet_demand = union_by_name(
        project(planned_orders, *DESIGN_KEYS, "week", amount="order_lf"),
        project(
            production,
            **_MADE_DESIGN_MAPPING,
            week=plan_week("promise_date", today),
            amount="qty",
        ),
        project(position, *DESIGN_KEYS, amount="forecast_sy"),
    )
    demand = derive(
        carpet_demand.join(recipes, DESIGN_KEYS),
        parts=yarn_parts("amount", "oz_per_sy", waste_pct),
    )
    weekly_totals_sql = ", ".join(
        total("parts", where=f"week = {week + 1}") for week in range(HORIZON_WEEKS)
    )
    forecast_lbs_sql = parts_to_pounds(total("parts", where="week IS NULL"))
    rate_sql = f"{forecast_lbs_sql} * {FEET_PER_SQUARE_YARD / HORIZON_WEEKS}"
    demand_by_yarn = summarize(
        demand, YARN_KEYS, weekly=f"array({weekly_totals_sql})", lbs_per_week=rate_sql
    )
    return project(
        unpivot_weeks(demand_by_yarn, "weekly", "parts").where("parts > 0"),
        *YARN_KEYS,
        "week",
        lbs=parts_to_pounds("parts"),
        lbs_per_week="lbs_per_week",
        parts="parts",
    )


def pivot_yarn_demand(demand: DataFrame) -> DataFrame:
    """Pivot the output of :func:`yarn_demand` to one row per yarn and one column per week."""
    return pivot_weeks(demand, [*YARN_KEYS, "lbs_per_week"], "lbs")


def tufting_demand(
    planned_orders: DataFrame,
    production: DataFrame,
    specs: DataFrame,
    recipes: DataFrame,
    today: date,
) -> DataFrame:
    """Compute demand per order and yarn for the tufting schedule, excluding waste.

    Unlike :func:`yarn_demand`, this deduplicates yarns within a recipe, keeping the first entry.
    """
    orders = union_by_name(
        project(
            production,
            **_MADE_DESIGN_MAPPING,
            order_ref="prod_order::string",
            due="promise_date",
            feet="qty",
        ),
        project(
            planned_orders,
            *DESIGN_KEYS,
            order_ref="'Projected'",
            due=plan_week_start("week", today),
            feet="order_lf",
        ),
    )
    deduped_recipes = first_per_key(
        recipes, [*DESIGN_KEYS, "yarn_id", "yarn_type"], ["position"]
    )
    dye_types = summarize(specs, DESIGN_KEYS, dye_type="min_by(dye_type, back)")
    demand = orders.where("feet > 0").join(
        deduped_recipes.join(dye_types, DESIGN_KEYS, "left"), DESIGN_KEYS
    )
    demand = derive(
        demand, parts=yarn_parts("feet", "oz_per_sy"), lbs=parts_to_pounds("parts")
    )
    return demand.select(
        "order_ref", "due", *DESIGN_KEYS, *YARN_KEYS, "feet", "lbs", "dye_type", "parts"
    )


def pivot_tufting_demand(demand: DataFrame, today: date) -> DataFrame:
    """Pivot the output of :func:`tufting_demand` to one row per yarn and one column per week."""
    pivoted = pivot_weeks(
        derive(demand, week=plan_week("due", today)), YARN_KEYS, "parts"
    )
    return project(
        pivoted,
        *YARN_KEYS,
        **{week: parts_to_pounds(week) for week in week_column_names()},
    )
