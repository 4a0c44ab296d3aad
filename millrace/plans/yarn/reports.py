"""Yarn balance sheets and subtotaled reports for planners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.series import week_columns, week_column_names
from millrace.functions.units import parts_to_pounds
from millrace.model import GROUP_KEYS, YARN_KEYS
from millrace.operators.aggregates import subtotals, summarize, totals
from millrace.operators.columns import derive, project, union_by_name
from millrace.operators.ranking import add_row_number
from millrace.plans.yarn.mill import WORK_MEASURES
from millrace.plans.yarn.supply import with_design_counts

_ROLLUP_LEVELS = {
    "yarn": [*GROUP_KEYS, *YARN_KEYS],
    "color_group": GROUP_KEYS,
    "planning_group": ["planning_group"],
}


def build_balance_sheet(
    balance: DataFrame, demand: DataFrame, recipes: DataFrame
) -> DataFrame:
    """Return one row per yarn, with arrivals and balance columns for each week."""
    return project(
        _summarize_by_yarn(balance, demand, recipes),
        *GROUP_KEYS,
        *YARN_KEYS,
        "supplier",
        "sku_count",
        "lbs_per_week",
        "fin_lbs",
        "wip_lbs",
        "inventory",
        "pending",
        demand=parts_to_pounds("demand_parts"),
        **week_columns("weeks.arrivals", "arrivals_w"),
        **{
            name: parts_to_pounds(column)
            for name, column in week_columns("weeks.parts").items()
        },
    )


def build_yarn_report(
    balance: DataFrame,
    demand: DataFrame,
    recipes: DataFrame,
    orders: DataFrame,
    week: int,
) -> DataFrame:
    """Report weekly balances per yarn, with recommended orders for ``week`` on the subtotal rows."""
    yarns = derive(
        _summarize_by_yarn(balance, demand, recipes), **week_columns("weeks.parts")
    )
    recommendations = orders.where(F.col("week") == week).select(
        *GROUP_KEYS, "recommended_parts"
    )
    # Orders are per group, so they enter the rollup with null yarn keys. Drop those detail rows.
    rollup = subtotals(
        union_by_name(yarns, recommendations),
        _ROLLUP_LEVELS,
        **totals("sku_count", "lbs_per_week", "inventory", "pending"),
        **totals("demand_parts", "recommended_parts", *week_column_names()),
    ).where("level <> 'yarn' OR yarn_type IS NOT NULL")
    return _add_report_order(
        derive(
            rollup,
            demand=parts_to_pounds("demand_parts"),
            recommended=parts_to_pounds("IF(level = 'yarn', NULL, recommended_parts)"),
            **{name: parts_to_pounds(name) for name in week_column_names()},
        )
    )


def build_production_report(work_by_yarn: DataFrame) -> DataFrame:
    """Report the mill's open work per listed yarn, with color and planning group subtotals."""
    rollup = subtotals(
        work_by_yarn, _ROLLUP_LEVELS, supplier="max(supplier)", **totals(*WORK_MEASURES)
    )
    return _add_report_order(
        derive(rollup, supplier="IF(level = 'yarn', supplier, NULL)")
    )


def _summarize_by_yarn(
    balance: DataFrame, demand: DataFrame, recipes: DataFrame
) -> DataFrame:
    """Aggregate to one row per yarn, with summary measures and a sorted ``weeks`` array."""
    yarns = summarize(
        balance,
        [*YARN_KEYS, *GROUP_KEYS, "supplier", "fin_lbs", "wip_lbs"],
        pending="sum(arrivals)",
        demand_parts="sum(demand_parts)",
        weeks="sort_array(collect_list(struct(week, arrivals, balance_parts AS parts)))",
    )
    rates = summarize(demand, YARN_KEYS, lbs_per_week="max(lbs_per_week)")
    with_rates = yarns.join(rates, YARN_KEYS, "left").fillna({"lbs_per_week": 0})
    return derive(
        with_design_counts(with_rates, recipes), inventory="fin_lbs + wip_lbs"
    )


def _add_report_order(df: DataFrame) -> DataFrame:
    """Number the rows within each planning group so that subtotals follow their detail rows."""
    sort_columns = [F.asc_nulls_last(name) for name in ["color_group", *YARN_KEYS]]
    return add_row_number(df, ["planning_group"], sort_columns)
