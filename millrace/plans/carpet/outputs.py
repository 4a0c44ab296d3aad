"""Output schemas for the carpet planner."""

from millrace.functions.numbers import QUANTITY_TYPE, TOTAL_TYPE
from millrace.functions.series import week_schema_fields
from millrace.sources.schemas import (
    DESIGN_FIELDS,
    GROUP_FIELDS,
    SKU_FIELDS,
    YARN_FIELDS,
)

FORECAST_SCHEMA = f"{GROUP_FIELDS}, {SKU_FIELDS}, week int, sy {TOTAL_TYPE}, lf double"

ASSIGNMENTS_SCHEMA = f"""
    {SKU_FIELDS}, order_no bigint, order_line int, prod_order bigint, promise_date date,
    assigned {QUANTITY_TYPE}, reserved {TOTAL_TYPE}, pending {TOTAL_TYPE}"""

OUTGOING_DEMAND_SCHEMA = f"""
    source string, {SKU_FIELDS}, order_no bigint, order_line int, qty {QUANTITY_TYPE}, uom string,
    reserved {TOTAL_TYPE}, pending {TOTAL_TYPE}, promise_date date, weeks_out int"""

FLOWS_SCHEMA = f"flow string, {SKU_FIELDS}, {week_schema_fields(TOTAL_TYPE)}"

POSITION_SCHEMA = f"""
    {GROUP_FIELDS}, {SKU_FIELDS}, roll_size {QUANTITY_TYPE}, face_wt {QUANTITY_TYPE}, stock {TOTAL_TYPE},
    max_roll {QUANTITY_TYPE}, backorder double, max_backorder double, assigned {TOTAL_TYPE},
    reserved {TOTAL_TYPE}, on_order {TOTAL_TYPE}, avg_lf double, avg_lbs double, position_lf double,
    position_lbs double, cover double"""

PROJECTION_SCHEMA = f"""
    {SKU_FIELDS}, week int, forecast_lf double, receipts {TOTAL_TYPE}, shipments {TOTAL_TYPE},
    netted_close double, phased_open double, phased_close double"""

RECOMMENDATIONS = f"""
    {GROUP_FIELDS}, {SKU_FIELDS}, triggered boolean, rolls bigint, recommended_lf double,
    recommended_lbs double, updated_cover double"""

POLICY_COMPARISON_SCHEMA = """
    policy string, planning_group string, groups_triggered bigint, skus_made bigint, rolls bigint,
    recommended_lf double, recommended_lbs double"""

PLANNED_ORDERS_SCHEMA = (
    f"{GROUP_FIELDS}, {SKU_FIELDS}, week int, order_type string, order_lf double"
)

AVAILABILITY_SCHEMA = f"""
    order_no bigint, order_line int, {SKU_FIELDS}, promise_date date, weeks_out int, feet double,
    queued_ft double, ready_week int, firm_week int, weeks_late int"""

PLAN_OVERVIEW_SCHEMA = f"""
    {GROUP_FIELDS}, {SKU_FIELDS}, sort_no bigint, style_name string, machine_description string,
    avg_lf double, position_lf double, cover double, run_size string, group_cover double,
    rolls bigint, recommended_lf double, updated_cover double, {week_schema_fields("double")}"""

PLAN_SHEET_SCHEMA = f"""
    {PLAN_OVERVIEW_SCHEMA}, color_name string, roll_size {QUANTITY_TYPE}, face_wt {QUANTITY_TYPE}, machine string,
    epn string, stock {TOTAL_TYPE}, max_roll {QUANTITY_TYPE}, backorder double, max_backorder double,
    assigned {TOTAL_TYPE}, reserved {TOTAL_TYPE}, on_order {TOTAL_TYPE}, avg_lbs double, position_lbs double,
    recommended_lbs double, run_lbs int, production_lbs int, target_weeks double"""

CYCLE_REPORT_SCHEMA = f"""
    planning_group string, sort_no bigint, level string, color_group string, {SKU_FIELDS},
    avg_lf double, avg_lbs double, assigned double, reserved double, backorder double,
    on_order double, stock double, position_lf double, position_lbs double, rolls bigint,
    recommended_lf double, recommended_lbs double, cover double, updated_cover double,
    run_size string, target_weeks double"""

YARN_DEMAND_SCHEMA = f"{YARN_FIELDS}, week int, lbs double, lbs_per_week double"

TUFTING_DEMAND_SCHEMA = f"""
    order_ref string, due date, {DESIGN_FIELDS}, {YARN_FIELDS}, feet double, lbs double,
    dye_type string"""
