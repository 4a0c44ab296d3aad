"""Replenishment rules: color group triggers, production run sizes and roll quantities per SKU."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.expressions import Expression, as_column
from millrace.functions.numbers import (
    Number,
    clamp,
    decimal_literal,
    exact_product,
    safe_divide,
    units_to_cover,
    units_to_quantity,
)
from millrace.functions.units import (
    OUNCES_PER_POUND,
    carpet_pounds,
    total_carpet_pounds,
)
from millrace.model import GROUP_KEYS, HORIZON_WEEKS
from millrace.operators.aggregates import (
    add_group_aggregates,
    per_key,
    summarize,
    total,
)
from millrace.operators.columns import derive, project
from millrace.operators.joins import Band, get_band_label
from millrace.plans.carpet.parameters import CoverPolicy, RunSize


def compute_group_run_sizes(
    position: DataFrame, sizes: Sequence[RunSize], target_weeks: Number
) -> DataFrame:
    """Compute each color group's weeks of cover and select a run size based on its weekly demand.

    A run that covers less than ``target_weeks`` is doubled once. Run sizes are informational and
    do not affect the recommendations.
    """
    groups = per_key(
        position,
        GROUP_KEYS,
        forecast_oz=F.sum(exact_product("forecast_sy", "face_wt")),
        position_lbs=total_carpet_pounds("position_lf", "face_wt"),
    )
    # Compare demand in ounces over the full horizon to avoid rounding errors.
    forecast_oz = F.col("forecast_oz")
    horizon_oz_per_weekly_lb = OUNCES_PER_POUND * HORIZON_WEEKS
    bands = [
        Band(
            index,
            low * horizon_oz_per_weekly_lb,
            None if high is None else high * horizon_oz_per_weekly_lb,
        )
        for index, (_, _, low, high) in enumerate(sizes)
    ]
    tier = F.coalesce(get_band_label(forecast_oz, bands), F.lit(len(sizes) - 1))
    sized_groups = derive(
        groups,
        forecast_lbs=forecast_oz.cast("double") / horizon_oz_per_weekly_lb,
        run_size=F.lit([size.name for size in sizes])[tier],
        run_lbs=F.lit([size.lbs for size in sizes])[tier],
    )
    run_oz = F.col("run_lbs").cast("bigint") * horizon_oz_per_weekly_lb
    is_below_target = (forecast_oz > 0) & (
        run_oz < forecast_oz.cast("decimal(32,8)") * decimal_literal(target_weeks)
    )
    sized_groups = derive(
        sized_groups,
        production_lbs=F.col("run_lbs") * F.when(is_below_target, 2).otherwise(1),
    )
    run_cover = F.when(
        forecast_oz > 0, safe_divide("production_lbs", "forecast_lbs")
    ).otherwise(float(target_weeks))
    return project(
        sized_groups,
        *GROUP_KEYS,
        "forecast_lbs",
        "position_lbs",
        group_cover=safe_divide("position_lbs", "forecast_lbs", on_zero=0),
        run_size="run_size",
        run_lbs="run_lbs",
        production_lbs="production_lbs",
        target_weeks=run_cover,
    )


def recommend_rolls(position: DataFrame, policy: CoverPolicy) -> DataFrame:
    """Recommend whole rolls to bring each SKU in a ``triggered`` color group to its target cover.

    SKUs share no capacity constraint, so each roll count takes a single division. The group is due
    in ``tufting_week``, the earliest stockout week among its SKUs that need rolls.
    """
    requirements = derive(position, wanted=rolls_to_target("position_lf", policy))
    groups = add_group_aggregates(
        requirements,
        GROUP_KEYS,
        triggered=F.bool_or(_triggers_group_run(policy)),
        tufting_week=F.min(F.when(F.col("wanted") > 0, stockout_week())),
    )
    recommendations = derive(
        groups,
        tufting_week="IF(triggered, tufting_week, NULL)",
        rolls="IF(triggered, wanted, 0)",
        recommended_lf=units_to_quantity("rolls", "roll_size"),
    )
    return derive(
        recommendations.drop("wanted"),
        recommended_lbs=carpet_pounds("recommended_lf", "face_wt"),
        updated_cover=safe_divide("position_lf + recommended_lf", "avg_lf", on_zero=0),
    )


def compare_policies(
    position: DataFrame, policies: Mapping[str, CoverPolicy]
) -> DataFrame:
    """Compute the :func:`recommend_rolls` totals per policy and planning group in a single pass."""
    policy_results = F.array(
        *(
            F.struct(
                F.lit(name).alias("policy"),
                _triggers_group_run(policy).alias("triggers"),
                rolls_to_target("position_lf", policy).alias("wanted"),
            )
            for name, policy in policies.items()
        )
    )
    groups = summarize(
        position.select(*GROUP_KEYS, "roll_size", "face_wt", F.inline(policy_results)),
        ["policy", *GROUP_KEYS],
        triggered="bool_or(triggers)",
        skus_made="count_if(wanted > 0)",
        rolls="sum(wanted)",
        recommended_lf="sum(wanted * roll_size)",
        recommended_lbs=total_carpet_pounds("wanted * roll_size", "face_wt"),
    )
    metric_columns = ["skus_made", "rolls", "recommended_lf", "recommended_lbs"]
    return summarize(
        groups,
        ["policy", "planning_group"],
        groups_triggered="count_if(triggered)",
        **{name: total(name, where="triggered") for name in metric_columns},
    )


def is_producible() -> Column:
    """Return whether a SKU has the positive forecast and roll size required for production."""
    return F.expr("avg_lf > 0 AND roll_size > 0")


def stockout_week() -> Column:
    """Return whole weeks of cover, clamped to the horizon. Requires a nonzero forecast."""
    return clamp("position_lf DIV avg_lf", 1, HORIZON_WEEKS).cast("int")


def cover_shortfall(weeks: Number, balance: Expression) -> Column:
    """Return the shortfall in feet between a SKU's balance and ``weeks`` of its average forecast."""
    return F.col("avg_lf") * decimal_literal(weeks) - as_column(balance)


def is_below_minimum_cover(balance: Expression, policy: CoverPolicy) -> Column:
    """Return whether balance / forecast is below the minimum, cross-multiplying to avoid rounding."""
    shortfall = cover_shortfall(policy.minimum, balance)
    forecast = F.col("avg_lf")
    return F.when(forecast > 0, shortfall > 0).otherwise(
        (forecast < 0) & (shortfall < 0)
    )


def rolls_to_target(balance: Expression, policy: CoverPolicy) -> Column:
    """Return the minimum number of whole rolls needed to bring a SKU's balance to its target cover."""
    shortfall = cover_shortfall(policy.target, balance)
    rolls = units_to_cover(shortfall, F.col("roll_size"), exceed=policy.exceed_target)
    return F.when(is_producible(), rolls).otherwise(0)


def _triggers_group_run(policy: CoverPolicy) -> Column:
    """Flag forecast SKUs below minimum cover or, if enabled, with a backorder that needs a new roll."""
    is_below_minimum = is_below_minimum_cover("position_lf", policy)
    if policy.backorders_trigger:
        return is_below_minimum | F.expr(
            "avg_lf <> 0 AND least(max_backorder, roll_size) > max_roll"
        )
    return is_below_minimum
