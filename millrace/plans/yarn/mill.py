"""Open work orders in the yarn mill."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import planner_serial_to_date
from millrace.functions.series import week_column_names
from millrace.model import GROUP_KEYS, YARN_KEYS
from millrace.operators.aggregates import summarize, totals
from millrace.operators.columns import project
from millrace.operators.reshape import pivot_weeks

WORK_MEASURES = ["scheduled", "produced", "remaining", "open_lines"]


def get_open_work(steps: DataFrame, warehouse: str) -> DataFrame:
    """Return a warehouse's open work order steps. ``remaining`` is negative for overproduction."""
    open_steps = steps.where("status = 0 AND completed_day = 0 AND complete <> 'Y'")
    return project(
        open_steps.where(F.col("warehouse") == warehouse),
        "order_no",
        "process",
        *YARN_KEYS,
        "lot",
        due=planner_serial_to_date("record_day"),
        scheduled="lbs",
        produced="done_lbs",
        remaining="lbs - done_lbs",
    )


def aggregate_work_by_yarn(open_work: DataFrame, listed_yarns: DataFrame) -> DataFrame:
    """Aggregate open work per listed yarn, with zeros for yarns that have none."""
    work_totals = summarize(
        open_work,
        YARN_KEYS,
        **totals("scheduled", "produced", "remaining"),
        open_lines="count(*)",
    )
    yarns = listed_yarns.join(work_totals, YARN_KEYS, "left").fillna(0, WORK_MEASURES)
    return yarns.select(*GROUP_KEYS, *YARN_KEYS, "supplier", *WORK_MEASURES)


def aggregate_work_by_group(
    work_by_yarn: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Aggregate open work per yarn group and join its recommended orders, pivoted by week."""
    group_totals = summarize(work_by_yarn, GROUP_KEYS, **totals(*WORK_MEASURES))
    weekly_orders = pivot_weeks(
        recommendations, GROUP_KEYS, "recommended", prefix="rec_w"
    )
    return group_totals.join(weekly_orders, GROUP_KEYS, "left").fillna(
        0, week_column_names("rec_w")
    )
