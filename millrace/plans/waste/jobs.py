"""Waste jobs that publish files and maintain history tables. Each returns its main result."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import start_of_day
from millrace.functions.numbers import TOTAL_TYPE
from millrace.operators.aggregates import add_group_aggregates
from millrace.operators.reshape import pivot_open_categories
from millrace.plans.waste import costing, feed, tufting
from millrace.plans.waste.costing import CostingParameters
from millrace.plans.waste.feed import WastePeriod
from millrace.sources.history import HistoryTable
from millrace.sources.publication import publishing, read_published
from millrace.sources.tables import Tables
from millrace.workspace import materialize


@dataclass(frozen=True)
class MergeParameters(WastePeriod):
    """If ``since`` is set, merge only the (week, category) keys on pages modified on or after it."""

    since: date | None = None


def read_waste_entries(tables: Tables, period: WastePeriod) -> DataFrame:
    """Read the valid waste entries for a period."""
    return feed.get_valid_waste_entries(
        feed.parse_pages(tables.inbox("waste")), tables.machines, period
    )


def build_weekly_costs_for_period(
    tables: Tables, parameters: CostingParameters
) -> DataFrame:
    """Build the cost history items for every week that overlaps the period."""
    parameters = parameters.in_whole_weeks()
    production = costing.compute_production_costs(
        tables.yarn_records("TXN"), tables.yarns, parameters
    )
    return costing.compute_weekly_costs(
        production, read_waste_entries(tables, parameters), parameters
    )


def load_waste_feed(
    tables: Tables, folder: str, parameters: WastePeriod = WastePeriod()
) -> DataFrame:
    """Publish valid waste entries, and report malformed pages and invalid timestamps as rejects."""
    with publishing(tables.spark, folder, parameters) as publication:
        parsed = materialize(feed.parse_pages(tables.inbox("waste")))
        publication.csv("set_aside", feed.set_aside(parsed))
        entries = feed.get_valid_waste_entries(parsed, tables.machines, parameters)
        publication.table("entries", entries.drop("modified"))
    return read_published(tables.spark, folder, "entries")


def publish_production_vs_waste(
    tables: Tables, folder: str, parameters: CostingParameters = CostingParameters()
) -> DataFrame:
    """Publish a period's yarn production with its standard and actual waste."""
    with publishing(tables.spark, folder, parameters) as publication:
        production = costing.compute_production_costs(
            tables.yarn_records("TXN"), tables.yarns, parameters
        )
        publication.table(
            "result",
            costing.compare_standard_to_actual_waste(
                production, read_waste_entries(tables, parameters)
            ),
        )
    return read_published(tables.spark, folder, "result")


def backfill_cost_history(
    tables: Tables, folder: str, parameters: CostingParameters = CostingParameters()
) -> DataFrame:
    """Upsert every week of a period into the cost history, and publish it pivoted by item.

    Rerunning a week replaces all of its rows.
    """
    schema = "week_end date, item string, value double"
    history = HistoryTable(
        tables.spark, f"{folder}/history", schema, ["week_end", "item"]
    )
    with publishing(tables.spark, folder, parameters) as publication:
        label = f"{parameters.first}/{parameters.last}"
        load = history.upsert(
            build_weekly_costs_for_period(tables, parameters), label, replace_dates=True
        )
        snapshot = history.read(load.version)
        pivoted = pivot_open_categories(
            snapshot, "week_end", "item", "value", list(costing.SUMMARY_ITEMS)
        )
        publication.sheets("by_week", pivoted)
        publication.note(**load.counts._asdict())
    return snapshot


def merge_waste_history(
    tables: Tables, folder: str, parameters: MergeParameters = MergeParameters()
) -> DataFrame:
    """Merge new pages into the waste weight history, and publish it pivoted by category.

    Each affected (week, category) total is recomputed from all pages, so the merge is idempotent.
    The result includes each row's merge action and whether this merge introduced its category.
    """
    schema = f"week_end date, category string, lbs {TOTAL_TYPE}"
    history = HistoryTable(
        tables.spark, f"{folder}/history", schema, ["week_end", "category"]
    )
    with publishing(tables.spark, folder, parameters) as publication:
        weekly_waste = costing.aggregate_weekly_waste(
            read_waste_entries(tables, parameters.in_whole_weeks())
        )
        if parameters.since:
            weekly_waste = weekly_waste.where(
                F.col("modified") >= start_of_day(parameters.since)
            )
        label = f"since {parameters.since or 'the start'}"
        load = history.upsert(weekly_waste, label)
        publication.note(**load.counts._asdict())
        merged = history.changes(load.version)
        publication.sheets(
            "by_week", pivot_open_categories(merged, "week_end", "category", "lbs")
        )
    flagged = add_group_aggregates(
        merged, ["category"], new_category="every(action = 'inserted')"
    )
    return flagged.select("week_end", "category", "lbs", "action", "new_category")


def publish_tufting_waste(tables: Tables, folder: str) -> DataFrame:
    """Publish actual versus standard tufting waste, per order and per machine."""
    with publishing(tables.spark, folder) as publication:
        waste_by_order = materialize(
            tufting.compute_waste_by_order(tables.mill_orders("TFT"), tables.machines)
        )
        publication.table("by_order", waste_by_order)
        publication.csv(
            "by_machine", tufting.compute_variance_by_machine(waste_by_order)
        )
    return read_published(tables.spark, folder, "by_machine")
