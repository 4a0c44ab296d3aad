"""Jobs that run the carpet planner on source tables and publish the results."""

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.aggregates import total
from millrace.operators.columns import conform_to_schema
from millrace.plans.carpet import (
    audit,
    availability,
    demand,
    forecast,
    materials,
    outputs,
    reports,
)
from millrace.plans.carpet.parameters import CarpetParameters
from millrace.plans.carpet.planner import CarpetPlanner
from millrace.sources.database import Database
from millrace.sources.publication import Publication, publishing, read_published
from millrace.sources.relational import DatabaseTables
from millrace.sources.tables import Tables
from millrace.workspace import materialize, materialize_with_metrics


def refresh_carpet_plan(
    tables: Tables, output_dir: str, parameters: CarpetParameters = CarpetParameters()
) -> None:
    """Plan carpet production and publish the extracts, the plan and its yarn demand."""
    with publishing(tables.spark, output_dir, parameters) as publication:
        tables.require(*CarpetPlanner.INPUTS)
        planner = CarpetPlanner(tables, parameters)
        planner.will_reuse(*planner.FOR_EXTRACTS)
        publication.meanwhile(lambda: _publish_extracts(planner, publication))
        planner.keep(*planner.FOR_EXTRACTS, "schedule")
        publication.csv(
            "planned_orders",
            conform_to_schema(planner.planned_orders, outputs.PLANNED_ORDERS_SCHEMA),
        )
        publication.meanwhile(lambda: _publish_yarn_demand(planner, publication))
        publication.meanwhile(lambda: _publish_tufting_demand(planner, publication))
        sheet = conform_to_schema(
            reports.plan_sheet(planner.schedule, planner.run_sizes),
            outputs.PLAN_SHEET_SCHEMA,
        )
        publication.csv("plan_sheet", sheet.orderBy("planning_group", "sort_no"))


def refresh_yarn_demand(
    tables: Tables, output_dir: str, parameters: CarpetParameters = CarpetParameters()
) -> None:
    """Plan carpet production and publish only the yarn planner's inputs."""
    with publishing(tables.spark, output_dir, parameters) as publication:
        tables.require(*CarpetPlanner.INPUTS)
        planner = CarpetPlanner(tables, parameters)
        planner.keep(*planner.FOR_YARN)
        _publish_yarn_demand(planner, publication)


def publish_cycle_report(
    tables: Tables, output_dir: str, parameters: CarpetParameters = CarpetParameters()
) -> None:
    """Publish each SKU's inventory position and recommendation, with totals, in report order."""
    with publishing(tables.spark, output_dir, parameters) as publication:
        report = conform_to_schema(
            CarpetPlanner(tables, parameters).report, outputs.CYCLE_REPORT_SCHEMA
        )
        publication.csv("report", report.orderBy("planning_group", "sort_no"))


def publish_backorder_availability(
    tables: Tables, output_dir: str, parameters: CarpetParameters = CarpetParameters()
) -> DataFrame:
    """Publish when each backorder can be fulfilled, with metrics for late and uncovered lines."""
    with publishing(tables.spark, output_dir, parameters) as publication:
        tables.require(*CarpetPlanner.INPUTS)
        planner = CarpetPlanner(tables, parameters)
        planner.keep("products", "production", "position")
        backorders = conform_to_schema(
            planner.availability, outputs.AVAILABILITY_SCHEMA
        )
        backorders, metrics = materialize_with_metrics(
            backorders, **availability.AVAILABILITY_METRICS
        )
        publication.csv("backorders", backorders)
        publication.note(**metrics)
    return backorders


def load_forecast(tables: Tables, output_dir: str) -> DataFrame:
    """Publish the weekly forecast for planned SKUs and record the number of unmatched sheet rows."""
    with publishing(tables.spark, output_dir) as publication:
        return _publish_forecast(CarpetPlanner(tables), publication)


def audit_forecast(tables: Tables, output_dir: str) -> DataFrame:
    """Reconcile the forecast sheet with the planning list and publish the results with a summary."""
    with publishing(tables.spark, output_dir) as publication:
        matches = materialize(
            forecast.audit_forecast_matches(tables.raw("forecasts"), tables.products)
        )
        publication.csv("forecast_audit", matches)
        publication.note(**forecast.summarize_match_audit(matches))
    return matches


def audit_planning_list(tables: Tables, output_dir: str) -> DataFrame:
    """Publish and count the master data issues that would drop or misclassify a planned SKU."""
    with publishing(tables.spark, output_dir) as publication:
        planner = CarpetPlanner(tables)
        planner.keep("products", "recipes")
        issues = audit.planning_faults(
            planner.planned,
            tables.clean("products"),
            planner.specs,
            planner.recipes,
            tables.yarns,
        )
        weekly_forecast = forecast.build_weekly_forecast(planner.matched_forecast)
        findings = materialize(audit.with_forecast_at_stake(issues, weekly_forecast))
        publication.csv("findings", findings)
        publication.note(skus_per_problem=audit.skus_per_problem(findings))
    return findings


def publish_planner_extracts(
    tables: Tables, output_dir: str, parameters: CarpetParameters = CarpetParameters()
) -> DataFrame:
    """Publish the planner's six extracts and return control totals computed from the published files."""
    with publishing(tables.spark, output_dir, parameters) as publication:
        tables.require(*CarpetPlanner.DATABASE_INPUTS)
        planner = CarpetPlanner(tables, parameters)
        planner.keep("products")
        publication.table("product_specs", planner.specs)
        publication.table("available_rolls", planner.available_rolls)
        publication.table(
            "production_assignments",
            conform_to_schema(planner.assignments, outputs.ASSIGNMENTS_SCHEMA),
        )
        publication.table(
            "outgoing_demand",
            conform_to_schema(planner.outgoing_demand, outputs.OUTGOING_DEMAND_SCHEMA),
        )
        publication.table("open_production", planner.production)
        publication.table("yarn_recipes", planner.recipes)
    extract_names = audit.EXTRACT_MEASURES
    extracts = {
        name: read_published(tables.spark, output_dir, name) for name in extract_names
    }
    return audit.control_totals(extracts)


def extract_from_database(
    spark: SparkSession,
    database: Database,
    output_dir: str,
    parameters: CarpetParameters = CarpetParameters(),
    prefix: str = "",
) -> DataFrame:
    """Run :func:`publish_planner_extracts` with a database as the only source. Access is read-only."""
    tables = DatabaseTables(spark, database, CarpetPlanner.DATABASE_INPUTS, prefix)
    return publish_planner_extracts(tables, output_dir, parameters)


def _publish_extracts(planner: CarpetPlanner, publication: Publication) -> None:
    publication.table("rolls", planner.available_rolls)
    publication.table("specs", planner.specs)
    publication.table("production", planner.production)
    publication.table(
        "demand",
        conform_to_schema(planner.outgoing_demand, outputs.OUTGOING_DEMAND_SCHEMA),
    )
    publication.table(
        "weekly_flows",
        conform_to_schema(
            demand.pivot_weekly_flows(planner.flows), outputs.FLOWS_SCHEMA
        ),
    )
    _publish_forecast(planner, publication)


def _publish_forecast(planner: CarpetPlanner, publication: Publication) -> DataFrame:
    matched_forecast, metrics = materialize_with_metrics(
        planner.matched_forecast,
        unmatched_forecast_rows=total("forecast_rows", where="planning_group IS NULL"),
    )
    weekly_forecast = conform_to_schema(
        forecast.build_weekly_forecast(matched_forecast), outputs.FORECAST_SCHEMA
    )
    publication.table("forecast", weekly_forecast)
    publication.note(**metrics)
    return weekly_forecast


def _publish_tufting_demand(planner: CarpetPlanner, publication: Publication) -> None:
    tufting_demand = materialize(planner.tufting_demand)
    publication.csv(
        "tufting_demand",
        conform_to_schema(tufting_demand, outputs.TUFTING_DEMAND_SCHEMA),
    )
    demand_by_week = materials.pivot_tufting_demand(
        tufting_demand, planner.parameters.today
    )
    publication.csv("tufting_demand_by_week", demand_by_week)


def _publish_yarn_demand(planner: CarpetPlanner, publication: Publication) -> None:
    publication.table("recipes", planner.recipes)
    publication.table("yarn_demand", planner.yarn_demand)
    publication.csv(
        "yarn_demand_by_week", materials.pivot_yarn_demand(planner.yarn_demand)
    )
