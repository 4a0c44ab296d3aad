"""Stock queries. Each reads from a directory of source tables and uses default parameters."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.stock import drops, jobs
from millrace.plans.stock.drops import DropParameters
from millrace.sources.tables import Tables
from millrace.workspace import new_run_folder


def greige_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks of undyed stock per watch list style and plant, lowest first."""
    return jobs.publish_greige_report(
        Tables(spark, data_dir), new_run_folder(spark, "greige")
    )


def drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available stock of each discontinued hard-floor product."""
    return jobs.publish_drop_report(
        Tables(spark, data_dir), new_run_folder(spark, "drops")
    )


def dropping_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that the position workbooks mark as being discontinued."""
    return drops.read_discontinued_skus(Tables(spark, data_dir).inbox("positions"))


def boxed_stock_by_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unallocated cases of hard flooring and their area, per SKU and lot."""
    tables = Tables(spark, data_dir)
    return drops.on_hand_by_lot(
        tables.stock_units("CASE"), tables.products, DropParameters()
    )
