"""Compare each staffed shift's available minutes with the minutes earned by its cuts."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import (
    QUANTITY_TYPE,
    Number,
    decimal_literal,
    safe_divide,
)
from millrace.operators.aggregates import summarize
from millrace.operators.columns import conform_to_schema, derive
from millrace.operators.joins import semi_join
from millrace.plans.shopfloor.cuts import CutParameters
from millrace.plans.shopfloor.events import (
    SCANNER_LAG_SECONDS,
    collect_machines_by_file,
    get_staffed_shifts,
)
from millrace.plans.shopfloor.productivity import EARNED_MINUTES, SHIFT
from millrace.sources.progress import FileProgress
from millrace.sources.tables import Tables
from millrace.workspace import materialize

CAPACITY_SCHEMA = f"""
    report_day date, machine string, shift int, shift_start timestamp_ntz, shift_end timestamp_ntz,
    hours {QUANTITY_TYPE}, override_hours {QUANTITY_TYPE}, available_min double, cuts bigint,
    earned_min double, efficiency double"""


class HoursOverride(NamedTuple):
    """A shift's actual hours over a range of report days. An omitted bound is open-ended."""

    machine: str
    shift: int
    hours: Number
    first_day: date | None = None
    last_day: date | None = None


@dataclass(frozen=True)
class CapacityParameters(CutParameters):
    """Capacity report parameters. If several ``overrides`` match a shift, the first one applies."""

    overrides: tuple[HoursOverride, ...] = (
        HoursOverride("C0001", 1, 7.5),
        HoursOverride("C0001", 2, 10, first_day=date(2025, 12, 1)),
    )


def get_cutting_machines(tables: Tables, checkpoint_dir: str) -> DataFrame:
    """Return the machines that have ever made a cut during one of their shifts.

    Results are checkpointed per log file and recomputed only if the shift definitions change.
    """
    shifts = get_staffed_shifts(tables.machines)
    shifts_hash = str(
        shifts.selectExpr("bit_xor(xxhash64(machine, shift, opens, length))").first()[0]
    )
    progress = FileProgress(
        tables,
        "floor_events",
        checkpoint_dir,
        "machines array<string>",
        basis=shifts_hash,
    )
    machines_by_file = collect_machines_by_file(
        progress.unread.floor_events("CUT"), tables.machines
    )
    cutting_machines = progress.record(machines_by_file).selectExpr(
        "explode(machines) AS machine"
    )
    return semi_join(tables.machines, cutting_machines, ["machine"])


def compute_shift_capacity(
    earned_minutes: DataFrame, machines: DataFrame, overrides: Sequence[HoursOverride]
) -> DataFrame:
    """Compute capacity for every staffed shift, including idle ones, on each report day with any cuts.

    Shift start and end times use the schedule's clock, not the scanner clock. An override only
    changes the available minutes. Efficiency is null when no minutes are available.
    """
    shift_totals = materialize(
        summarize(earned_minutes, SHIFT, cuts="count(*)", earned_min=EARNED_MINUTES)
    )
    # The number of distinct days is bounded by the calendar, so they fit in a single array.
    shifts = derive(
        get_staffed_shifts(machines),
        days=shift_totals.agg(F.collect_set("report_day")).scalar(),
    )
    shifts = derive(shifts, report_day="explode(days)").drop("days")
    capacity = derive(
        shifts.join(shift_totals, SHIFT, "left").fillna(0, ["cuts", "earned_min"]),
        shift_start=f"report_day::timestamp_ntz + (opens + {SCANNER_LAG_SECONDS})::interval second",
        shift_end="shift_start + length::interval second",
        override_hours=F.coalesce(
            *map(_matching_override_hours, overrides), F.lit(None).cast(QUANTITY_TYPE)
        ),
        available_min="60 * coalesce(override_hours, hours)",
        efficiency=safe_divide("earned_min", "available_min"),
    )
    return conform_to_schema(capacity, CAPACITY_SCHEMA)


def _matching_override_hours(override: HoursOverride) -> Column:
    day = F.col("report_day")
    is_match = (F.col("machine") == override.machine) & (
        F.col("shift") == override.shift
    )
    is_match &= day.between(override.first_day or day, override.last_day or day)
    return F.when(is_match, decimal_literal(override.hours).cast(QUANTITY_TYPE))
