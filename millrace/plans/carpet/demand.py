"""Outstanding customer demand for carpet: assignments, reservations and backorders."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import planner_serial_to_date, weeks_until_due
from millrace.functions.numbers import exact_product
from millrace.functions.text import clean_text_sql
from millrace.model import HORIZON_WEEKS, ORDER_LINE_KEYS, SKU
from millrace.operators.aggregates import per_key
from millrace.operators.columns import derive, project, union_by_name
from millrace.operators.joins import hint_merge_join_if_large
from millrace.operators.reshape import pivot_weeks

# An order line is a backorder only if all of these columns are 0.
PROGRESS_COLUMNS = ["cancel_code", "closed_day", "assigned_qty", "assigned_day"]

_HAS_NO_PROGRESS = " AND ".join(f"{name} = 0" for name in PROGRESS_COLUMNS)
_HAS_ASSIGNMENTS = "coalesce(array_size(array_compact(assignments)), 0) > 0"


def select_active_order_lines(order_lines: DataFrame) -> DataFrame:
    """Select the rows and columns needed by :func:`get_production_assignments` and :func:`get_backorders`."""
    columns = [
        *SKU,
        *ORDER_LINE_KEYS,
        "qty",
        "uom",
        "promise_day",
        *PROGRESS_COLUMNS,
        "assignments",
    ]
    return order_lines.where(f"{_HAS_NO_PROGRESS} OR {_HAS_ASSIGNMENTS}").select(
        columns
    )


def filter_reservation_candidates(
    finished_rolls: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Return the rolls, regardless of SKU, that may be reserved for one of the order lines.

    Most rolls are unreserved and have order number 0. They are kept only if an order line also
    has that number.
    """
    has_zero_order_no = (
        order_lines.where("order_no = 0").select(F.lit(True)).limit(1).scalar()
    )
    return finished_rolls.where((F.col("order_no") != 0) | has_zero_order_no)


def get_production_assignments(
    order_lines: DataFrame, finished_rolls: DataFrame
) -> DataFrame:
    """Return production assigned to order lines, split into feet ``reserved`` on rolls and ``pending``.

    Assignments are deduplicated within each line. Each one is netted against the total length of
    the rolls reserved for that line.
    """
    open_assignments_sql = (
        f"filter(assignments, a -> a IS NOT NULL AND {clean_text_sql('a.flag')} <> 'Y')"
    )
    struct_sql = """struct(coalesce(a.prod_order, 0) AS prod_order,
                      coalesce(a.promise_day, 0) AS promise_day, coalesce(a.qty, 0) AS assigned)"""
    explode_sql = (
        f"inline(array_distinct(transform({open_assignments_sql}, a -> {struct_sql})))"
    )
    assignments = order_lines.selectExpr(*SKU, *ORDER_LINE_KEYS, explode_sql)
    reserved_by_line = per_key(
        finished_rolls, ORDER_LINE_KEYS, reserved="sum(balance_ft)"
    )
    return project(
        assignments.join(reserved_by_line, ORDER_LINE_KEYS, "left").fillna(
            {"reserved": 0}
        ),
        *SKU,
        *ORDER_LINE_KEYS,
        "prod_order",
        promise_date=planner_serial_to_date("promise_day"),
        assigned="assigned",
        reserved="reserved",
        pending="greatest(assigned - reserved, 0)",
    )


def get_roll_reservations(
    finished_rolls: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Return reserved, unshipped rolls with their order line's promise date, if any."""
    reserved_rolls = finished_rolls.where("status < 7 AND order_no <> 0")
    promise_days = hint_merge_join_if_large(
        order_lines.select(*ORDER_LINE_KEYS, "promise_day")
    )
    joined = reserved_rolls.join(promise_days, ORDER_LINE_KEYS, "left")
    return project(
        joined,
        *SKU,
        *ORDER_LINE_KEYS,
        "roll",
        qty="balance_ft",
        promise_date=planner_serial_to_date("promise_day"),
    )


def get_backorders(order_lines: DataFrame) -> DataFrame:
    """Return open order lines with no stock or production assigned."""
    backorders = order_lines.where(f"{_HAS_NO_PROGRESS} AND NOT {_HAS_ASSIGNMENTS}")
    return project(
        backorders,
        *SKU,
        *ORDER_LINE_KEYS,
        "qty",
        "uom",
        promise_date=planner_serial_to_date("promise_day"),
    )


def convert_backorders_to_feet(backorders: DataFrame, specs: DataFrame) -> DataFrame:
    """Add linear feet (``lf``) to the output of :func:`get_backorders`, keeping only SKUs in ``specs``."""
    with_roll_size = backorders.join(specs.select(*SKU, "roll_size"), SKU)
    return derive(with_roll_size, lf=ordered_feet().cast("double")).drop("roll_size")


def ordered_feet() -> Column:
    """Return an order line's exact length in feet, converting quantities ordered in rolls."""
    return exact_product("qty", "IF(uom = 'RL', roll_size, 1)")


def outgoing_demand(
    assignments: DataFrame, reservations: DataFrame, backorders: DataFrame, today: date
) -> DataFrame:
    """Union assignments, reservations and backorders, adding ``source`` and the weeks until due."""
    demand = union_by_name(
        derive(assignments, source="'Production Assignment'"),
        derive(reservations, source="'Roll Reserve'"),
        derive(backorders, source="'Unassigned'"),
    )
    return project(
        demand.fillna({"qty": 0, "uom": "", "reserved": 0, "pending": 0}),
        "source",
        *SKU,
        *ORDER_LINE_KEYS,
        "qty",
        "uom",
        "reserved",
        "pending",
        "promise_date",
        weeks_out=weeks_until_due("promise_date", today),
    )


def weekly_flows(production: DataFrame, demand: DataFrame) -> DataFrame:
    """Return receipts and shipments within the horizon, with their ``flow``, ``week`` and ``qty``.

    Quantities keep their original unit: orders in rolls are not converted to feet.
    """
    flows = union_by_name(
        derive(production, flow="'production'"), derive(demand, flow="'shipments'")
    )
    return project(
        flows.where(f"weeks_out <= {HORIZON_WEEKS}"),
        "flow",
        *SKU,
        "qty",
        week="weeks_out",
    )


def pivot_weekly_flows(flows: DataFrame) -> DataFrame:
    """Pivot the output of :func:`weekly_flows` to one row per flow and SKU, one column per week."""
    return pivot_weeks(flows, ["flow", *SKU], "qty")
