"""Yarn queries that run on a directory of source tables with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.columns import conform_to_schema
from millrace.plans.carpet.jobs import refresh_yarn_demand
from millrace.plans.carpet.planner import CarpetPlanner
from millrace.plans.yarn import balance, blends, jobs, mill, reports, specs
from millrace.plans.yarn.planner import YarnPlanner, YarnSupply
from millrace.sources.publication import read_published
from millrace.sources.tables import Tables
from millrace.workspace import new_run_folder


def yarn_planner_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the carpet planner and the yarn planner, and return the published recommendations."""
    return read_published(
        spark, _refresh_yarn_plan(Tables(spark, data_dir)), "recommendations"
    )


def yarn_production_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the carpet, yarn and mill planners, and return the published open work by group."""
    tables = Tables(spark, data_dir)
    folder = new_run_folder(spark, "yarn-production")
    jobs.refresh_yarn_production(tables, folder, _refresh_yarn_plan(tables))
    return read_published(spark, folder, "by_group")


def yarn_issue_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity still to be issued or returned for each open yarn issue."""
    return YarnSupply(Tables(spark, data_dir)).adjustments


def top_blend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten component yarns by blend demand."""
    _, yarn_planner = _create_planners(spark, data_dir)
    return blends.get_top_components(yarn_planner.blend_demand)


def yarn_balance_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per yarn with its stock, demand, and weekly arrivals and balances."""
    carpet_planner, yarn_planner = _create_planners(spark, data_dir)
    return reports.build_balance_sheet(
        yarn_planner.balance, yarn_planner.demand, carpet_planner.recipes
    )


def yarn_spec_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the process spec matrix, and return it with one row per spec and beam."""
    folder = new_run_folder(spark, "yarn-specs")
    jobs.publish_spec_matrix(Tables(spark, data_dir), folder)
    return specs.unpivot_spec_matrix(read_published(spark, folder, "spec_matrix"))


def yarn_spec_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster yarns by their machine settings."""
    return specs.cluster_yarns(Tables(spark, data_dir).yarns)


def alike_yarns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blends with identical compositions, which are potential substitutes."""
    return blends.find_equivalent_blends(Tables(spark, data_dir).yarns)


def blend_explosion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively expand each blend into its base yarns."""
    return blends.explode_blends(Tables(spark, data_dir).yarns)


def _create_planners(
    spark: SparkSession, data_dir: str
) -> tuple[CarpetPlanner, YarnPlanner]:
    carpet_planner = CarpetPlanner(Tables(spark, data_dir))
    carpet_planner.keep(*carpet_planner.FOR_YARN)
    return carpet_planner, YarnPlanner(
        carpet_planner.tables, carpet_planner.yarn_demand
    )


def _refresh_yarn_plan(tables: Tables) -> str:
    folder = new_run_folder(tables.spark, "yarn-plan")
    refresh_yarn_demand(tables, f"{folder}/carpet")
    jobs.refresh_yarn_plan(tables, f"{folder}/yarn", f"{folder}/carpet")
    return f"{folder}/yarn"
