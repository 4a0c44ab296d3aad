"""Live weekly totals from incoming pages of the waste feed."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.dates import week_start
from millrace.functions.numbers import TOTAL_TYPE
from millrace.operators.aggregates import summarize, total
from millrace.operators.columns import derive
from millrace.plans.waste import feed
from millrace.streaming.live_table import LiveTable, add_to_row
from millrace.streaming.runner import start
from millrace.workspace import materialize

WEEKLY_WASTE_KEYS = ["week_start", "machine_type", "reason_category"]


def weekly_waste_table(spark: SparkSession, folder: str) -> LiveTable:
    """Return the table of entry counts and total pounds per week, machine type and reason."""
    schema = f"""week_start date, machine_type string, reason_category string, entries bigint,
                  lbs {TOTAL_TYPE}"""
    return LiveTable(spark, f"{folder}/table", schema, WEEKLY_WASTE_KEYS, add_to_row)


def quarantine_table(spark: SparkSession, folder: str) -> LiveTable:
    """Return the table of malformed pages and entries without a valid timestamp."""
    schema = "path string, entry_no int, problem string"
    return LiveTable(spark, f"{folder}/set_aside", schema, ["path", "entry_no"])


def track_weekly_waste(
    files: DataFrame, machines: DataFrame, folder: str, **trigger: Any
) -> StreamingQuery:
    """Maintain :func:`weekly_waste_table` and :func:`quarantine_table`, reading each page once.

    Late-arriving entries count toward the week in which they were entered.
    """
    table = weekly_waste_table(files.sparkSession, folder)
    quarantine = quarantine_table(files.sparkSession, folder)

    def process_batch(df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(df)
        quarantine.upsert(feed.set_aside(parsed_df), batch_id)
        valid_df = feed.get_valid_waste_entries(parsed_df, machines)
        entries_df = derive(valid_df, week_start=week_start("entered_at::date"))
        table.upsert(
            summarize(
                entries_df, WEEKLY_WASTE_KEYS, entries="count(*)", lbs=total("lbs")
            ),
            batch_id,
        )

    return start(feed.parse_pages(files), folder, process_batch, **trigger)
