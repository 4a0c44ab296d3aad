"""Planning reports, with color groups ranked by urgency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import safe_divide
from millrace.functions.series import week_columns
from millrace.functions.units import total_carpet_pounds
from millrace.model import GROUP_KEYS, SKU
from millrace.operators.aggregates import subtotals, totals
from millrace.operators.columns import derive, project
from millrace.operators.ranking import add_row_number
from millrace.plans.carpet.schedule import planned_balances

# Round so that cover values differing only by floating-point error sort as ties.
_URGENCY_SORT_KEY = "round(group_cover, 10)"


def plan_sheet(schedule: DataFrame, run_sizes: DataFrame) -> DataFrame:
    """Build one row per SKU with its position, recommendation and planned weekly balances."""
    groups = derive(
        run_sizes.drop("forecast_lbs", "position_lbs"), urgency=_URGENCY_SORT_KEY
    )
    skus = derive(
        schedule.join(groups, GROUP_KEYS),
        balances=planned_balances().cast("array<double>"),
    )
    skus = skus.drop("weekly_sy", "rolls_by_week")
    ranked = add_row_number(skus, ["planning_group"], ["urgency", "color_group", *SKU])
    return derive(ranked, **week_columns("balances"))


def build_cycle_report(recommendations: DataFrame, run_sizes: DataFrame) -> DataFrame:
    """Build SKU detail rows with subtotals by color group and planning group.

    Subtotal cover is computed in pounds because feet are not comparable across face weights.
    """
    report = subtotals(
        recommendations,
        {
            "sku": [*GROUP_KEYS, *SKU],
            "color_group": GROUP_KEYS,
            "planning_group": ["planning_group"],
        },
        **totals("avg_lf", "assigned", "reserved", "backorder", "on_order", "stock"),
        **totals("position_lf", "rolls", "recommended_lf"),
        avg_lbs=total_carpet_pounds("avg_lf", "face_wt"),
        position_lbs=total_carpet_pounds("position_lf", "face_wt"),
        recommended_lbs=total_carpet_pounds("recommended_lf", "face_wt"),
        cover="max(cover)",
        updated_cover="max(updated_cover)",
    )
    is_total = F.col("level") != "sku"
    cover_numerators = {
        "cover": "position_lbs",
        "updated_cover": "position_lbs + recommended_lbs",
    }
    report = report.withColumns(
        {
            name: F.when(is_total, safe_divide(pounds, "avg_lbs", on_zero=0)).otherwise(
                F.col(name)
            )
            for name, pounds in cover_numerators.items()
        }
    )
    groups = project(
        run_sizes, *GROUP_KEYS, "run_size", "target_weeks", urgency=_URGENCY_SORT_KEY
    )
    sort_keys = [F.asc_nulls_last(name) for name in ["urgency", "color_group", *SKU]]
    return add_row_number(
        report.join(groups, GROUP_KEYS, "left"), ["planning_group"], sort_keys
    )
