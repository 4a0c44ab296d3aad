"""Dated production orders over the horizon.

The rule is sequential. A color group starts with its recommended rolls, the *Tufting* order. Then,
week after week, if any of its SKUs is below the minimum cover, the group gets a *Projection* run
that fills all of them to the target, and that changes when the group is next short.

A color group may be too large for one task, so the rule is split in three:

1. Alone, each SKU works out in which weeks it would be short, and for each such week which runs
   would prevent that. Any single one of them is enough, because a run fills to a fixed level
   whatever was made before it.
2. The group's distinct shortages decide its run weeks. Their number is bounded by the horizon,
   not by the number of SKUs.
3. Alone again, each SKU sizes its orders for those weeks.

A set of weeks is a bit mask, in which bit n stands for week n.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import Number, units_to_cover, units_to_quantity
from millrace.functions.series import horizon_weeks, scan_left
from millrace.model import GROUP_KEYS, HORIZON_WEEKS, SKU
from millrace.operators.aggregates import per_key
from millrace.operators.columns import derive, project
from millrace.operators.reshape import explode_weeks, unpivot_weeks
from millrace.plans.carpet.parameters import CoverPolicy
from millrace.plans.carpet.position import netted_balances
from millrace.plans.carpet.replenishment import (
    is_producible,
    cover_shortfall,
    is_below_minimum_cover,
    stockout_week,
)
from millrace.workspace import store


def schedule_runs(recommendations: DataFrame, policy: CoverPolicy) -> DataFrame:
    """Add ``rolls_by_week``, whose element n is the rolls that a SKU has received by week n."""
    needs = store(_compute_weekly_requirements(recommendations, policy))
    shortages = per_key(
        _find_shortages(needs),
        GROUP_KEYS,
        shortages="sort_array(collect_set(struct(week, prevented_by)))",
    )
    runs = project(shortages, *GROUP_KEYS, run_weeks=_select_run_weeks(policy))
    scheduled = needs.join(runs, GROUP_KEYS, "left").fillna({"run_weeks": 0})
    rolls_by_week = scan_left(
        horizon_weeks(), F.lit(0).cast("bigint"), _accumulate_receipts
    )
    return derive(scheduled, rolls_by_week=rolls_by_week).drop(
        "to_minimum", "to_target"
    )


def planned_orders(schedule: DataFrame) -> DataFrame:
    """One row per SKU and week in which :func:`schedule_runs` makes something."""
    weeks = explode_weeks(schedule.where("rolls > 0 OR run_weeks <> 0"))
    weeks = derive(weeks, made="rolls_by_week[week] - rolls_by_week[week - 1]")
    return project(
        weeks.where("made > 0"),
        *GROUP_KEYS,
        *SKU,
        "week",
        order_type="IF(week = tufting_week, 'Tufting', 'Projection')",
        order_lf="made * roll_size",
    )


def build_recommended_tufting_orders(recommendations: DataFrame) -> DataFrame:
    """The recommended rolls as orders without a schedule: each in the week its own SKU runs out."""
    return project(
        recommendations.where("rolls > 0"),
        *GROUP_KEYS,
        *SKU,
        week=stockout_week(),
        order_type="'Tufting'",
        order_lf="recommended_lf",
    )


def planned_balances() -> Column:
    """The closing balance of each week of a schedule, with its orders received."""
    received = F.col("rolls_by_week")
    return F.transform(
        netted_balances(),
        lambda balance, index: balance
        + units_to_quantity(received[index + 1], "roll_size"),
    )


def _compute_weekly_requirements(
    recommendations: DataFrame, policy: CoverPolicy
) -> DataFrame:
    """Per week, the rolls that a SKU needs in all to be at its minimum and at its target.

    One that cannot be made needs a roll that never comes, so it keeps its group running.
    """

    def rolls_to(weeks: Number, exceed: bool = False) -> Column:
        gaps = F.transform("balances", lambda balance: cover_shortfall(weeks, balance))
        rolls = F.transform(
            gaps, lambda gap: units_to_cover(gap, F.col("roll_size"), exceed)
        )
        return F.when(is_producible(), rolls)

    stays_low = F.transform(
        "balances",
        lambda balance: is_below_minimum_cover(balance, policy).cast("bigint"),
    )
    nothing = F.expr(f"array_repeat(0L, {HORIZON_WEEKS})")
    return derive(
        derive(recommendations, balances=netted_balances()),
        tufting_week="coalesce(tufting_week, 0)",
        to_minimum=rolls_to(policy.minimum).otherwise(stays_low),
        to_target=rolls_to(policy.target, policy.exceed_target).otherwise(nothing),
    ).drop("balances")


def _find_shortages(needs: DataFrame) -> DataFrame:
    """The weeks in which a SKU is short without runs, and the run weeks that would prevent it."""
    weeks = unpivot_weeks(needs, "to_minimum", "needed")
    weeks = derive(weeks, tufted="IF(tufting_week <= week, rolls, 0)").where(
        "needed > tufted"
    )
    # A run before the Tufting order fills to the target, and that order then comes on top.
    prevented_by = " + ".join(f"""IF({run} <= week AND {run} <> tufting_week
               AND to_target[{run - 1}] + IF({run} < tufting_week, tufted, 0) >= needed,
               {1 << run}L, 0L)""" for run in range(1, HORIZON_WEEKS + 1))
    return project(weeks, *GROUP_KEYS, "week", prevented_by=prevented_by)


def _select_run_weeks(policy: CoverPolicy) -> Column:
    """Go through a group's shortages by week; each that no run so far prevents starts a new one."""
    lead_weeks = max(int(policy.minimum - 1), 0)

    def consider(runs: Column, shortage: Column) -> Column:
        arrival = F.least(shortage["week"] + lead_weeks, F.lit(HORIZON_WEEKS))
        with_new_run = runs.bitwiseOR(
            F.call_function("shiftleft", F.expr("1L"), arrival)
        )
        return F.when(
            runs.bitwiseAND(shortage["prevented_by"]) == 0, with_new_run
        ).otherwise(runs)

    return F.aggregate("shortages", F.expr("0L"), consider)


def _accumulate_receipts(so_far: Column, week: Column) -> Column:
    """A SKU's rolls after one more week. The Tufting order leaves no room for a run in its week."""
    filled = F.greatest(so_far, F.element_at("to_target", week))
    return (
        F.when(week == F.col("tufting_week"), so_far + F.col("rolls"))
        .when(F.bit_get("run_weeks", week) == 1, filled)
        .otherwise(so_far)
    )
