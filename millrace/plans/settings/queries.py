"""Settings queries. Each reads from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.settings import documents, jobs
from millrace.sources.tables import Tables
from millrace.workspace import new_run_folder


def settings_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every settings document into rows of section, name and value."""
    return documents.flatten(
        documents.read_documents(Tables(spark, data_dir).inbox("settings"))
    )


def settings_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each settings document against the default template and return the errors."""
    return jobs.validate_settings(
        Tables(spark, data_dir), new_run_folder(spark, "settings")
    )
