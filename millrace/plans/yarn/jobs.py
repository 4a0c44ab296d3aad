"""Jobs for the yarn and mill planners, each of which reads its upstream planner's published output."""

from datetime import date

from pyspark.sql import DataFrame

from millrace.functions.dates import get_week_start_date
from millrace.operators.columns import conform_to_schema
from millrace.plans.yarn import mill, outputs, reports, specs
from millrace.plans.yarn.blends import filter_listed_yarns
from millrace.plans.yarn.parameters import MillParameters, YarnParameters
from millrace.plans.yarn.planner import YarnPlanner
from millrace.plans.yarn.supply import with_design_counts
from millrace.sources.publication import (
    Publication,
    publishing,
    read_manifest,
    read_published,
)
from millrace.sources.tables import Tables


def refresh_yarn_plan(
    tables: Tables,
    folder: str,
    carpet_folder: str,
    parameters: YarnParameters = YarnParameters(),
) -> None:
    """Plan yarn orders for the demand published in ``carpet_folder``.

    The run fails if the demand is missing or was planned in a different week. Recipes are optional;
    without them, each yarn's design count is zero.
    """
    with publishing(tables.spark, folder, parameters) as publication:
        planner, recipes = _create_planner(tables, carpet_folder, parameters)
        planner.keep_supply()
        publication.meanwhile(lambda: _publish_extracts(planner, recipes, publication))
        publication.csv(
            "balance_sheet",
            reports.build_balance_sheet(planner.balance, planner.demand, recipes),
        )
        publication.csv(
            "recommendations",
            conform_to_schema(planner.orders, outputs.RECOMMENDATIONS),
        )


def publish_yarn_report(
    tables: Tables,
    folder: str,
    carpet_folder: str,
    parameters: YarnParameters = YarnParameters(),
) -> None:
    """Publish the weekly yarn balances with subtotals and one week's orders, in report order."""
    with publishing(tables.spark, folder, parameters) as publication:
        planner, recipes = _create_planner(tables, carpet_folder, parameters)
        report = conform_to_schema(planner.report(recipes), outputs.YARN_REPORT)
        publication.csv("report", report.orderBy("planning_group", "sort_no"))


def refresh_yarn_production(
    tables: Tables,
    folder: str,
    yarn_folder: str,
    parameters: MillParameters = MillParameters(),
) -> None:
    """Publish the mill's open work, joined with the recommendations from ``yarn_folder``."""
    spark = tables.spark
    with publishing(spark, folder, parameters) as publication:
        recommendations = read_published(
            spark, yarn_folder, "recommendations", outputs.RECOMMENDATIONS
        )
        open_work = mill.get_open_work(
            tables.yarn_records("STEP"), parameters.warehouse
        )
        work_by_yarn = mill.aggregate_work_by_yarn(
            open_work, filter_listed_yarns(tables.yarns)
        )
        publication.table("open_work", open_work)
        publication.csv("by_yarn", work_by_yarn)
        publication.csv(
            "by_group",
            conform_to_schema(
                mill.aggregate_work_by_group(work_by_yarn, recommendations),
                outputs.WORK_BY_GROUP,
            ),
        )


def publish_spec_matrix(tables: Tables, folder: str) -> None:
    """Publish every process spec with its yarn's components pivoted by beam."""
    with publishing(tables.spark, folder) as publication:
        publication.table("spec_matrix", specs.build_spec_matrix(tables.yarns))


def _publish_extracts(
    planner: YarnPlanner, recipes: DataFrame, publication: Publication
) -> None:
    publication.table("stock", conform_to_schema(planner.stock, outputs.STOCK))
    publication.table(
        "pending_orders", conform_to_schema(planner.pending, outputs.PENDING_ORDERS)
    )
    publication.table("issue_adjustments", planner.adjustments)
    publication.table(
        "lot_ledger",
        conform_to_schema(
            with_design_counts(planner.lots, recipes), outputs.LOT_LEDGER
        ),
    )
    publication.table(
        "blend_demand", conform_to_schema(planner.blend_demand, outputs.BLEND_DEMAND)
    )


def _create_planner(
    tables: Tables, carpet_folder: str, parameters: YarnParameters
) -> tuple[YarnPlanner, DataFrame]:
    """Validate the inputs and return a planner for the published demand, along with the recipes."""
    spark = tables.spark
    tables.require(*YarnPlanner.INPUTS)
    _require_same_week(read_manifest(spark, carpet_folder), parameters.today)
    demand = read_published(spark, carpet_folder, "yarn_demand", outputs.CARPET_DEMAND)
    recipes = read_published(
        spark, carpet_folder, "recipes", outputs.CARPET_RECIPES, missing_ok=True
    )
    return YarnPlanner(tables, demand, parameters), recipes


def _require_same_week(upstream_manifest: dict, today: date) -> None:
    """Reject an upstream plan from another week, since week numbers are relative to the run date."""
    planned_on = upstream_manifest["parameters"].get("today")
    if planned_on and get_week_start_date(
        date.fromisoformat(planned_on)
    ) != get_week_start_date(today):
        raise ValueError(
            f"the carpet plan is of {planned_on}, not of the week of {today}"
        )
