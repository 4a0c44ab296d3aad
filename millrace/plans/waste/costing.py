"""Value yarn production and logged waste at standard cost."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import (
    serial_between,
    serial_to_date,
    get_week_start_date,
    week_end,
)
from millrace.functions.numbers import TOTAL_TYPE, exact_product, safe_divide
from millrace.model import YARN_KEYS
from millrace.operators.aggregates import (
    allocate_pro_rata,
    per_key,
    summarize,
    total,
    totals,
)
from millrace.operators.columns import (
    conform_to_schema,
    derive,
    explode_entries,
    project,
    union_by_name,
)
from millrace.operators.reshape import build_date_spine, pivot_categories
from millrace.plans.waste.feed import UNDEFINED, WastePeriod
from millrace.sources.schemas import YARN_FIELDS
from millrace.workspace import materialize

PRODUCTION_VS_WASTE_SCHEMA = f"""
    day date, process string, {YARN_FIELDS}, lbs {TOTAL_TYPE}, cost_per_lb double,
    waste_cost_per_lb double, total_cost double, waste_cost double, earned_waste_lbs double,
    actual_waste_lbs double, actual_waste_cost double"""

# Summary items reported for every week, mapped to SQL expressions over the weekly totals.
SUMMARY_ITEMS = {
    "Total Lbs Produced": "lbs",
    "Total Std Cost": "total_cost",
    "Std Waste Cost": "waste_cost",
    "Std Cost/Lb": "cost_per_lb",
    "Std Waste Cost/Lb": "try_divide(waste_cost::double, lbs)",
    "Actual Waste Cost": "waste_lbs * cost_per_lb",
    "Actual Waste Cost/Lb": "try_divide(waste_lbs * cost_per_lb, lbs)",
}

# Predicates that map a waste category name to a process. The first match applies.
PROCESS_BUCKETS = {
    "cabling": "item LIKE 'Cabling%' OR item LIKE '%.Cabling%'",
    "superba": "item LIKE 'Heat Set.%' AND item LIKE '%.Superba'",
    "gva": "item LIKE 'Heat Set.%' AND item LIKE '%.GVA'",
    "heatset": "item LIKE 'Heat Set.%'",
    "other": f"item <> '{UNDEFINED}'",
    "undefined": "true",
}


@dataclass(frozen=True)
class CostingParameters(WastePeriod):
    """The plant's warehouse, and the processes whose output counts as its production."""

    warehouse: str = "R1"
    processes: tuple[str, ...] = ("YHS", "012")


def compute_production_costs(
    movements: DataFrame, yarns: DataFrame, parameters: CostingParameters
) -> DataFrame:
    """Compute pounds produced and standard costs (null if undefined) per day, process and yarn."""
    production = movements.where(
        serial_between("record_day", parameters.first, parameters.last)
        & (F.col("warehouse") == parameters.warehouse)
        & (F.col("txn_type") == "P")
        & F.col("process").isin(*parameters.processes)
    )
    production = derive(production, day=serial_to_date("record_day"))
    cost_entries = explode_entries(yarns.select(*YARN_KEYS, "costs"), "costs")
    standard_costs = per_key(
        cost_entries.where(F.col("entry.warehouse") == parameters.warehouse),
        YARN_KEYS,
        cost_per_lb="sum(entry.cost)",
        waste_cost_per_lb="sum(entry.waste_cost)",
    )
    return derive(
        summarize(production, ["day", "process", *YARN_KEYS], lbs="sum(lbs)").join(
            standard_costs, YARN_KEYS, "left"
        ),
        total_cost=exact_product("lbs", "cost_per_lb"),
        waste_cost=exact_product("lbs", "waste_cost_per_lb"),
    )


def compare_standard_to_actual_waste(
    production: DataFrame, waste_entries: DataFrame
) -> DataFrame:
    """Compare the standard waste allowance with logged waste, allocated pro rata by pounds produced."""
    total_waste = waste_entries.selectExpr(total("lbs"))
    comparison = derive(
        allocate_pro_rata(production, "lbs", total_waste, "actual_waste_lbs"),
        earned_waste_lbs=safe_divide("waste_cost", "cost_per_lb", on_zero=0),
        actual_waste_cost="actual_waste_lbs * cost_per_lb",
    )
    return conform_to_schema(comparison, PRODUCTION_VS_WASTE_SCHEMA)


def aggregate_weekly_waste(waste_entries: DataFrame) -> DataFrame:
    """Sum pounds of waste per ``week_end`` and category, with the latest page's ``modified`` time."""
    with_week_end = derive(waste_entries, week_end=week_end("entered_at::date"))
    return summarize(
        with_week_end,
        ["week_end", "category"],
        lbs=total("lbs"),
        modified="max(modified)",
    )


def compute_weekly_costs(
    production: DataFrame, waste_entries: DataFrame, period: WastePeriod
) -> DataFrame:
    """Compute the ``value`` of each summary ``item`` and waste category for every week in the period.

    Waste is valued at its week's standard cost per pound, which is null if nothing was produced.
    """
    first_week_end, last_week_end = (
        get_week_start_date(day) + timedelta(days=6)
        for day in (period.first, period.last)
    )
    weekly_waste = materialize(aggregate_weekly_waste(waste_entries))
    weekly_totals = summarize(
        union_by_name(
            project(
                build_date_spine(
                    weekly_waste.sparkSession,
                    first_week_end,
                    last_week_end,
                    step_days=7,
                ),
                week_end="day",
            ),
            project(
                production, "lbs", "total_cost", "waste_cost", week_end=week_end("day")
            ),
            project(weekly_waste, "week_end", waste_lbs="lbs"),
        ),
        ["week_end"],
        **totals("lbs", "total_cost", "waste_cost", "waste_lbs"),
    )
    weekly_costs = materialize(
        derive(weekly_totals, cost_per_lb=safe_divide("total_cost", "lbs"))
    )
    summary_exprs = {item: f"({sql})::double" for item, sql in SUMMARY_ITEMS.items()}
    summary = project(weekly_costs, "week_end", **summary_exprs)
    # There is one row per week of the period, so broadcasting them is safe at any scale.
    waste_with_costs = weekly_waste.join(
        F.broadcast(weekly_costs.select("week_end", "cost_per_lb")), "week_end"
    )
    return union_by_name(
        summary.unpivot("week_end", None, "item", "value"),
        project(
            waste_with_costs, "week_end", item="category", value="lbs * cost_per_lb"
        ),
    )


def pivot_costs_by_process(history: DataFrame) -> DataFrame:
    """Pivot each week's waste category costs into one column per process."""
    is_category = ~F.col("item").isin(*SUMMARY_ITEMS)
    bucket = F.coalesce(
        *(
            F.when(F.expr(predicate), name)
            for name, predicate in PROCESS_BUCKETS.items()
        )
    )
    classified = derive(history, bucket=F.when(is_category, bucket))
    pivot_columns = {name: name for name in PROCESS_BUCKETS}
    return pivot_categories(classified, ["week_end"], "bucket", "value", pivot_columns)
