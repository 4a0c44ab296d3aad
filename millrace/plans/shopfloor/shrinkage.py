"""Roll shrinkage in length, width and area during dyeing, coating and other processes."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import serial_between, serial_to_date
from millrace.functions.numbers import safe_divide
from millrace.functions.units import SQUARE_INCHES_PER_YARD, total_inches
from millrace.operators.aggregates import summarize, total
from millrace.operators.columns import derive, project
from millrace.operators.ranking import compute_exact_median

STYLE_PROCESS_KEYS = ["style", "process"]

_STAGES = ["before", "after"]
_DIMENSION_COLUMNS = [
    f"{stage}_{dimension}" for stage in _STAGES for dimension in ("length", "width")
]
_DETAIL_COLUMNS = ["roll", "greige_roll", "process", "user_code", "warehouse", "style"]
_MEASUREMENT_COLUMNS = [
    "measure_no",
    "measure_date",
    *_DETAIL_COLUMNS,
    *_DIMENSION_COLUMNS,
]


@dataclass(frozen=True)
class ShrinkageParameters:
    """Only measurements on or after the watermark date (``mark``) are reported."""

    mark: date = date(2025, 8, 3)


def compute_shrinkage(
    raw_measurements: DataFrame, parameters: ShrinkageParameters
) -> DataFrame:
    """Deduplicate measurements and compute their dimensions in inches and shrinkage ratios.

    A measurement is ``complete`` if all four dimensions are positive, even if implausible. Otherwise
    its areas and shrinkage ratios are null. A roll that grew has negative shrinkage.
    """
    measurements = project(
        raw_measurements.where(serial_between("measure_day", parameters.mark)),
        "measure_no",
        *_DETAIL_COLUMNS,
        measure_date=serial_to_date("measure_day"),
        **{
            column: total_inches(f"{column}_ft", f"{column}_in")
            for column in _DIMENSION_COLUMNS
        },
    ).distinct()
    measurements = derive(
        measurements, complete=f"least({', '.join(_DIMENSION_COLUMNS)}) > 0"
    )
    area_exprs = {
        f"{stage}_area": f"IF(complete, {stage}_length::decimal(12,0) * {stage}_width, NULL)"
        for stage in _STAGES
    }
    shrinkage_exprs = {
        f"{metric}_shrink": F.when(
            F.col("complete"),
            safe_divide(f"before_{metric} - after_{metric}", f"before_{metric}"),
        )
        for metric in ("length", "width", "area")
    }
    return derive(derive(measurements, **area_exprs), **shrinkage_exprs)


def summarize_by_style_and_process(measurements: DataFrame) -> DataFrame:
    """Compute the count, total square yards and median area shrinkage of complete measurements."""
    square_yard_exprs = {
        f"{stage}_sy": _square_yards_expr(total(f"{stage}_area")) for stage in _STAGES
    }
    group_totals = summarize(
        measurements,
        STYLE_PROCESS_KEYS,
        measurements="count_if(complete)",
        **square_yard_exprs,
    )
    medians = compute_exact_median(
        measurements, STYLE_PROCESS_KEYS, "area_shrink", "usual_shrink"
    )
    return group_totals.join(medians, STYLE_PROCESS_KEYS, "left")


def compare_to_median_shrinkage(
    measurements: DataFrame, summary: DataFrame
) -> DataFrame:
    """Report each measurement's shrinkage and, if complete, the median for its style and process."""
    joined = measurements.join(
        summary.select(*STYLE_PROCESS_KEYS, "usual_shrink"), STYLE_PROCESS_KEYS
    )
    return project(
        joined,
        *_MEASUREMENT_COLUMNS,
        "complete",
        **{f"{stage}_sy": _square_yards_expr(f"{stage}_area") for stage in _STAGES},
        length_shrink="length_shrink",
        width_shrink="width_shrink",
        area_shrink="area_shrink",
        usual_shrink="IF(complete, usual_shrink, NULL)",
    )


def get_incomplete_measurements(measurements: DataFrame) -> DataFrame:
    """Return the incomplete measurements, which need to be retaken."""
    return measurements.where("NOT complete").select(_MEASUREMENT_COLUMNS)


def _square_yards_expr(square_inches: str) -> str:
    return f"double({square_inches}) / {SQUARE_INCHES_PER_YARD}"
