"""Data exchange queries. Each runs on a directory of source tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from millrace.sources.database import get_session_database
from millrace.sources.tables import Tables
from millrace.workspace import new_run_folder
