"""Demand forecasting per style, trained on the order history and evaluated on later weeks.

The model is exponential smoothing with a credibility weight. A style's level is the mean of its
past weeks, each weighted by ``decay`` per week of age. Sparse history is unreliable, so the level
of a style ordered in n weeks is scaled by n / (n + ``doubt``), where ``doubt`` is the shrinkage
constant. Both hyperparameters are shared by all styles and tuned on a holdout of the last weeks of
the training period.
"""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import week_offset
from millrace.functions.numbers import TOTAL_TYPE
from millrace.operators.aggregates import summarize, total
from millrace.operators.columns import conform_to_schema, derive, project
from millrace.operators.reshape import explode_weeks
from millrace.plans.sales.orders import get_external_orders

FORECAST_SCHEMA = f"style string, week int, actual_sy {TOTAL_TYPE}, baseline_sy double, forecast_sy double"

BASELINE_WEEKS = 26

_FORECAST_EXPR = "level * order_weeks / (order_weeks + doubt)"


class SmoothingModel(NamedTuple):
    """A fitted model: the weekly ``decay`` factor and the shrinkage constant ``doubt``."""

    decay: float
    doubt: float


@dataclass(frozen=True)
class ForecastParameters:
    """Forecast settings. Predictions begin in the week of ``start``; earlier weeks train the model."""

    start: date = date(2025, 8, 31)
    validation_weeks: int = 13
    decays: tuple[float, ...] = (0.99, 0.97, 0.93, 0.85)
    doubts: tuple[float, ...] = (0.5, 1.0, 2.0, 3.0, 5.0)

    def __post_init__(self) -> None:
        if not (self.decays and all(0 < decay < 1 for decay in self.decays)):
            raise ValueError("decays must lie between 0 and 1")
        if not (self.doubts and all(shrinkage > 0 for shrinkage in self.doubts)):
            raise ValueError("doubts must be positive")
        if self.validation_weeks < 1:
            raise ValueError("validation_weeks must be at least 1")


def aggregate_weekly_demand(order_lines: DataFrame, start_date: date) -> DataFrame:
    """Sum square yards per style and ``week`` with orders, floored at 0. Week 1 contains ``start_date``."""
    lines = derive(
        get_external_orders(order_lines), week=week_offset("entered", start_date) + 1
    )
    return summarize(lines, ["style", "week"], sy="greatest(sum(net_sy), 0)")


def fit_smoothing(demand: DataFrame, parameters: ForecastParameters) -> SmoothingModel:
    """Grid search ``decay`` and ``doubt`` in one pass for the pair with the lowest validation error.

    Falls back to the first candidate of each if there is not enough history for validation.
    """
    weeks = parameters.validation_weeks
    is_holdout = f"week > {-weeks}"
    decay_grid = derive(
        demand.where("week < 1"), decay=F.explode(F.lit(list(parameters.decays)))
    )
    style_stats = summarize(
        decay_grid,
        ["style", "decay"],
        **_build_history_aggregates(last_week=-weeks),
        first_week="min(week)",
        mean=f"{total('sy', is_holdout)}::double / {weeks}",
        mean_square=f"{total('pow(sy, 2)', is_holdout)} / {weeks}",
    ).where(f"first_week <= {-weeks}")
    candidates = derive(
        style_stats,
        doubt=F.explode(F.lit([float(shrinkage) for shrinkage in parameters.doubts])),
    )
    rmse = f"sqrt(greatest(mean_square - 2 * mean * {_FORECAST_EXPR} + pow({_FORECAST_EXPR}, 2), 0))"
    errors = summarize(
        candidates, ["decay", "doubt"], error=f"sum({rmse}::decimal(28,6))"
    )
    best = errors.orderBy("error", F.desc("decay"), "doubt").first()
    if best is None:
        return SmoothingModel(parameters.decays[0], parameters.doubts[0])
    return SmoothingModel(best["decay"], best["doubt"])


def forecast_demand(demand: DataFrame, model: SmoothingModel) -> DataFrame:
    """Return the forecast, the 26-week average baseline and the actual demand, by style and week."""
    history = derive(
        demand.where("week < 1"), decay=F.lit(model.decay), doubt=F.lit(model.doubt)
    )
    style_stats = summarize(
        history,
        ["style", "decay", "doubt"],
        baseline_sy=f"{total('sy', f'week > {-BASELINE_WEEKS}')}::double / {BASELINE_WEEKS}",
        **_build_history_aggregates(last_week=0),
    )
    weeks = explode_weeks(style_stats).join(demand, ["style", "week"], "left")
    return conform_to_schema(
        derive(weeks, actual_sy="coalesce(sy, 0)", forecast_sy=_FORECAST_EXPR),
        FORECAST_SCHEMA,
    )


def compute_forecast_rmse(forecast: DataFrame) -> DataFrame:
    """Compute the root mean squared error of the model and the baseline, averaged across styles."""
    prediction_columns = {"model_error": "forecast_sy", "baseline_error": "baseline_sy"}
    style_errors = summarize(
        forecast,
        ["style"],
        **{
            name: f"sqrt(avg(pow({column} - actual_sy, 2)))"
            for name, column in prediction_columns.items()
        },
    )
    return project(style_errors, **{name: F.avg(name) for name in prediction_columns})


def _build_history_aggregates(last_week: int) -> dict[str, str]:
    """Build the aggregate expressions for a style's ``level`` and ``order_weeks`` through ``last_week``.

    Weeks without orders have no row but count as zero demand. A new style is averaged over at least
    ``BASELINE_WEEKS``, so its first order is not mistaken for a weekly rate. The weighted values are
    summed as decimals, so the result does not depend on row order.
    """
    weighted_demand = f"(sy * pow(decay, {last_week} - week))::decimal(28,8)"
    span = f"greatest({last_week} - min(week) + 1, {BASELINE_WEEKS})"
    in_history = f"week <= {last_week}"
    return {
        "level": f"{total(weighted_demand, in_history)} * (1 - decay) / (1 - pow(decay, {span}))",
        "order_weeks": f"count_if({in_history} AND sy > 0)",
    }
