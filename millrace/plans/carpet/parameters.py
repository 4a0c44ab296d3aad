"""Configuration for a carpet planner run."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from millrace.functions.numbers import Number
from millrace.model import DEFAULT_TODAY


def _validate_decimal_scale(name: str, value: Number) -> None:
    """Check that a parameter's range and scale fit the planner's decimal types without rounding."""
    if not 0 <= value < 1000 or Decimal(str(value)) * 100 % 1:
        raise ValueError(
            f"{name} must be from 0 to 999.99 with at most two decimals, not {value}"
        )


class RunSize(NamedTuple):
    """A production run size and the inclusive range of weekly demand, in pounds, it applies to."""

    name: str
    lbs: int
    min_weekly_lbs: Number
    max_weekly_lbs: Number | None


# The mill's standard run sizes. Demand between or below the ranges falls back to the last entry.
RUN_SIZES = (
    RunSize("creel", 16700, 1500, None),
    RunSize("beam", 7000, 300, 1499),
    RunSize("half_beam", 3500, 150, 299),
    RunSize("quarter_beam", 1750, 0, 149),
)


@dataclass(frozen=True)
class CoverPolicy:
    """A color group's reorder point and the order-up-to level for its SKUs, in weeks of cover."""

    minimum: Number = 2
    target: Number = 8
    backorders_trigger: bool = True
    exceed_target: bool = False

    def __post_init__(self) -> None:
        _validate_decimal_scale("minimum", self.minimum)
        _validate_decimal_scale("target", self.target)


COVER_POLICIES = {
    "current": CoverPolicy(),
    "fallback": CoverPolicy(minimum=6, target=6),
    "spreadsheet": CoverPolicy(
        minimum=6, target=6, backorders_trigger=False, exceed_target=True
    ),
}


@dataclass(frozen=True)
class CarpetParameters:
    """Carpet planner settings. Remnants of ``roll_cutoff_ft`` or shorter are excluded from stock."""

    today: date = DEFAULT_TODAY
    roll_cutoff_ft: Number = 3
    cover: CoverPolicy = CoverPolicy()
    yarn_waste_pct: Number = 3
    run_sizes: tuple[RunSize, ...] = RUN_SIZES

    def __post_init__(self) -> None:
        _validate_decimal_scale("roll_cutoff_ft", self.roll_cutoff_ft)
        _validate_decimal_scale("yarn_waste_pct", self.yarn_waste_pct)
        if not self.run_sizes:
            raise ValueError("run_sizes must hold at least one size")
