"""Carpet planner queries. Each runs on a directory of source tables with default parameters."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.columns import conform_to_schema
from millrace.plans.carpet import (
    demand,
    jobs,
    materials,
    outputs,
    position,
    replenishment,
    schedule,
    supply,
)
from millrace.plans.carpet.parameters import COVER_POLICIES
from millrace.plans.carpet.planner import CarpetPlanner
from millrace.sources.database import get_session_database
from millrace.sources.publication import read_published
from millrace.sources.tables import Tables
from millrace.workspace import new_run_folder


def carpet_planner_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the carpet planner end to end and return the published plan sheet."""
    folder = new_run_folder(spark, "carpet-plan")
    jobs.refresh_carpet_plan(Tables(spark, data_dir), folder)
    return read_published(spark, folder, "plan_sheet", outputs.PLAN_OVERVIEW_SCHEMA)


def planning_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master data issues for each planned SKU, with the affected forecast."""
    return jobs.audit_planning_list(
        Tables(spark, data_dir), new_run_folder(spark, "planning-audit")
    )


def product_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roll size, face weight and machine for each planned SKU."""
    return _create_planner(spark, data_dir).specs


def available_rolls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-quality finished rolls of planned SKUs that are available for sale."""
    return _create_planner(spark, data_dir).available_rolls


def yarn_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary yarn recipe for each planned design."""
    return _create_planner(spark, data_dir).recipes


def forecast_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned forecast, one row per planned SKU and week."""
    return jobs.load_forecast(
        Tables(spark, data_dir), new_run_folder(spark, "forecast")
    )


def forecast_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which forecast SKUs are planned and which planned SKUs have no forecast."""
    return jobs.audit_forecast(
        Tables(spark, data_dir), new_run_folder(spark, "forecast-audit")
    )


def production_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return production assigned to customers: feet already on rolls and feet still to produce."""
    return conform_to_schema(
        _create_planner(spark, data_dir).assignments, outputs.ASSIGNMENTS_SCHEMA
    )


def roll_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolls of planned SKUs reserved for order lines, with each line's due date."""
    return _create_planner(spark, data_dir).reservations


def backorder_feet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backordered lines for planned SKUs, with roll quantities converted to feet."""
    planner = _create_planner(spark, data_dir)
    return demand.convert_backorders_to_feet(
        demand.get_backorders(planner.tables.order_lines), planner.specs
    )


def outgoing_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of assignments, reserved rolls and backorders, with weeks until due."""
    return conform_to_schema(
        _create_planner(spark, data_dir).outgoing_demand, outputs.OUTGOING_DEMAND_SCHEMA
    )


def open_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest open production order for each planned SKU and each of its aliases."""
    return _create_planner(spark, data_dir).production


def latest_production_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open production orders at their SKU's highest sequence number, including ties."""
    planner = _create_planner(spark, data_dir)
    return supply.get_latest_production_with_ties(
        planner.tables.mill_orders("PRD"), planner.planned
    )


def open_tufting_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open tufting orders for planned styles and sizes."""
    planner = _create_planner(spark, data_dir)
    return supply.get_open_tufting_orders(
        planner.tables.mill_orders("TFT"), planner.planned
    )


def time_phased_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected receipts and shipments per SKU, pivoted to one column per week."""
    return conform_to_schema(
        demand.pivot_weekly_flows(_create_planner(spark, data_dir).flows),
        outputs.FLOWS_SCHEMA,
    )


def inventory_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock plus open production minus customer demand, in feet, pounds and weeks of cover."""
    return conform_to_schema(
        _create_planner(spark, data_dir).position, outputs.POSITION_SCHEMA
    )


def inventory_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each planned SKU's balance over the horizon, netted up front and phased by due week."""
    planner = _create_planner(spark, data_dir)
    projection = position.compute_inventory_projection(planner.position, planner.flows)
    return conform_to_schema(projection, outputs.PROJECTION_SCHEMA)


def group_run_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weeks of cover and the production run size for each color group."""
    return _create_planner(spark, data_dir).run_sizes


def roll_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend which color groups to produce now and how many rolls of each SKU."""
    return conform_to_schema(
        _create_planner(spark, data_dir).recommendations, outputs.RECOMMENDATIONS
    )


def cover_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the immediate production recommended by each of the three cover policies."""
    comparison = replenishment.compare_policies(
        _create_planner(spark, data_dir).position, COVER_POLICIES
    )
    return conform_to_schema(comparison, outputs.POLICY_COMPARISON_SCHEMA)


def production_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production orders scheduled over the planning horizon."""
    return conform_to_schema(
        _create_planner(spark, data_dir).planned_orders, outputs.PLANNED_ORDERS_SCHEMA
    )


def backorder_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week when stock, open production or planned orders cover each backordered line."""
    folder = new_run_folder(spark, "backorders")
    return jobs.publish_backorder_availability(Tables(spark, data_dir), folder)


def cycle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and recommendation per SKU, with color group and planning group totals."""
    return conform_to_schema(
        _create_planner(spark, data_dir).report, outputs.CYCLE_REPORT_SCHEMA
    )


def yarn_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return weekly demand in pounds per yarn for open and planned orders."""
    folder = new_run_folder(spark, "yarn-demand")
    jobs.refresh_yarn_demand(Tables(spark, data_dir), folder)
    return read_published(spark, folder, "yarn_demand", outputs.YARN_DEMAND_SCHEMA)


def immediate_yarn_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yarn demand for open orders and today's recommended rolls, excluding later runs."""
    planner = _create_planner(spark, data_dir)
    orders = schedule.build_recommended_tufting_orders(planner.recommendations)
    return conform_to_schema(
        planner.yarn_demand_for(orders), outputs.YARN_DEMAND_SCHEMA
    )


def tufting_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yarn requirements for each open or planned order."""
    return conform_to_schema(
        _create_planner(spark, data_dir).tufting_demand, outputs.TUFTING_DEMAND_SCHEMA
    )


def tufting_demand_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tufting schedule's yarn requirements, pivoted to one column per week."""
    planner = _create_planner(spark, data_dir)
    return materials.pivot_tufting_demand(
        planner.tufting_demand, planner.parameters.today
    )


def _create_planner(spark: SparkSession, data_dir: str) -> CarpetPlanner:
    return CarpetPlanner(Tables(spark, data_dir))
