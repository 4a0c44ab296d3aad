"""Shop-floor queries. Each reads from a directory of source tables and uses default parameters."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.columns import conform_to_schema
from millrace.plans.shopfloor import capacity, events, rolls
from millrace.plans.shopfloor.rolls import FeedParameters
from millrace.sources.database import get_ledger_table_name, get_session_database
from millrace.sources.publication import read_published
from millrace.sources.tables import Tables
from millrace.workspace import materialize, new_run_folder

# Incremental jobs are demonstrated with two runs: one at the start of the year, which sees only
# the records posted by then, and one today, which reprocesses from December onward.
FIRST_RUN_DATE = date(2026, 1, 1)
RELOAD_START_DATE = date(2025, 12, 1)

# The cutting history is demonstrated by publishing it on these dates, and once more today.
PUBLISH_DATES = date(2025, 10, 1), date(2025, 12, 1), date(2026, 1, 1)


def cut_shift_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cutting event with its report day, shift, length and product type."""
    tables = Tables(spark, data_dir)
    log = tables.floor_events("CUT", "CBL")
    return events.enrich_cutting_events(log, tables.machines, tables.products)


def waste_cut_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each waste cut with the machine its operator last used."""
    return events.attribute_waste(
        Tables(spark, data_dir).floor_events("CUT", "CBL", "WASTE")
    )


def roll_genealogy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cut piece with its root roll."""
    return rolls.trace_roll_genealogy(Tables(spark, data_dir).floor_events("CUT"))
