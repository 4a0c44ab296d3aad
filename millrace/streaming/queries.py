"""Queries that replay a full source table in micro-batches and return the resulting live table."""

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.tables import Tables
from millrace.streaming import orders, scans, waste
from millrace.streaming.runner import replay_inbox, replay_table
from millrace.workspace import new_run_folder


def stream_roll_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known location and length of each roll."""
    folder = new_run_folder(spark, "roll-status")
    events_df = replay_table(
        Tables(spark, data_dir), "floor_events", f"{folder}/landing"
    )
    scans.track_roll_status(events_df, folder).awaitTermination()
    return scans.roll_status_table(spark, folder).read()


def stream_shift_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cut counts and total feet per machine and shift."""
    tables = Tables(spark, data_dir)
    folder = new_run_folder(spark, "shift-totals")
    events_df = replay_table(tables, "floor_events", f"{folder}/landing")
    scans.track_shift_totals(events_df, tables.machines, folder).awaitTermination()
    return scans.shift_totals_table(spark, folder).read()


def stream_cut_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive cuts with the same parent roll."""
    folder = new_run_folder(spark, "cut-runs")
    events_df = replay_table(
        Tables(spark, data_dir), "floor_events", f"{folder}/landing"
    )
    scans.track_cut_runs(events_df, folder).awaitTermination()
    return scans.cut_runs_table(spark, folder).read().drop("event_day")


def stream_trailing_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 26-week order totals per style."""
    folder = new_run_folder(spark, "trailing-orders")
    lines_df = replay_table(Tables(spark, data_dir), "order_lines", f"{folder}/landing")
    orders.track_trailing_orders(lines_df, folder).awaitTermination()
    return orders.trailing_orders_table(spark, folder).read()


def stream_weekly_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly waste totals per machine type and reason."""
    tables = Tables(spark, data_dir)
    folder = new_run_folder(spark, "weekly-waste")
    pages_df = replay_inbox(tables, "waste", folder)
    waste.track_weekly_waste(pages_df, tables.machines, folder).awaitTermination()
    return waste.weekly_waste_table(spark, folder).read()
