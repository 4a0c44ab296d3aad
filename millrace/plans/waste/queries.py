"""Waste queries that run on a directory of source tables with default parameters."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.waste import costing, jobs, tufting
from millrace.plans.waste.costing import CostingParameters
from millrace.plans.waste.jobs import MergeParameters
from millrace.sources.tables import Tables
from millrace.workspace import new_run_folder

# The history merge query runs an initial load as of this date, then an incremental load from it.
FIRST_RUN_DATE = date(2025, 12, 1)


def waste_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the waste feed with named, typed columns and each machine's type."""
    tables = Tables(spark, data_dir).with_inbox_files("waste")
    return jobs.load_waste_feed(tables, new_run_folder(spark, "waste-feed"))


def production_vs_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yarn production at standard cost, with its standard and actual waste."""
    folder = new_run_folder(spark, "production-vs-waste")
    return jobs.publish_production_vs_waste(Tables(spark, data_dir), folder)


def weekly_waste_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the weekly history of production and waste costs."""
    return jobs.backfill_cost_history(
        Tables(spark, data_dir), new_run_folder(spark, "cost-history")
    )


def waste_by_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly waste cost by process."""
    weekly_costs = jobs.build_weekly_costs_for_period(
        Tables(spark, data_dir), CostingParameters()
    )
    return costing.pivot_costs_by_process(weekly_costs)


def waste_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored pounds per week and category, with merge actions from late-arriving pages."""
    tables = Tables(spark, data_dir)
    folder = new_run_folder(spark, "waste-history")
    jobs.merge_waste_history(tables.as_of(FIRST_RUN_DATE), folder)
    return jobs.merge_waste_history(
        tables, folder, MergeParameters(since=FIRST_RUN_DATE)
    )


def tufting_waste_vs_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tufting order's waste in five categories, with its machine's standards."""
    tables = Tables(spark, data_dir)
    return tufting.compute_waste_by_order(tables.mill_orders("TFT"), tables.machines)


def tufting_waste_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variance between standard and actual tufting waste per machine."""
    return jobs.publish_tufting_waste(
        Tables(spark, data_dir), new_run_folder(spark, "tufting-waste")
    )
