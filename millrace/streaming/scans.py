"""Live tables from the stream of shop-floor scans."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.dates import seconds_to_timestamp
from millrace.functions.units import inches_to_feet
from millrace.operators.aggregates import per_key, summarize, totals
from millrace.operators.columns import derive, project, union_by_name
from millrace.operators.timeline import Runs, Timeline
from millrace.plans.shopfloor.events import (
    get_cutting_events,
    get_deduplicated_events,
    add_time_and_length,
)
from millrace.plans.shopfloor.productivity import SHIFT
from millrace.streaming.ledger import EventLedger
from millrace.streaming.live_table import LiveTable, replace_row
from millrace.streaming.runner import start
from millrace.workspace import materialize

MACHINE_DAY_KEYS = ["machine", "event_day"]

_EVENT_COLUMNS = ["event_id", "event_day", "hhmmss", "feet", "inches"]
_LOCATION_COLUMNS = ["code", "location", "warehouse"]


def roll_status_table(spark: SparkSession, folder: str) -> LiveTable:
    """Return the table of each roll's location and length as of its latest scan."""
    schema = """roll string, events bigint, first_seen timestamp_ntz, last_seen timestamp_ntz,
                 code string, location string, warehouse string, length_ft double,
                 _event_id bigint"""
    return LiveTable(spark, f"{folder}/table", schema, ["roll"], _merge_roll_status)


def track_roll_status(
    events_df: DataFrame, folder: str, **trigger: Any
) -> StreamingQuery:
    """Maintain :func:`roll_status_table`. Late scans are counted but never overwrite newer ones."""
    table = roll_status_table(events_df.sparkSession, folder)
    ledger = EventLedger(events_df.sparkSession, folder)

    def process_batch(df: DataFrame, batch_id: int) -> None:
        new_df, _ = ledger.admit(
            get_deduplicated_events(df, "event_day", "roll", *_LOCATION_COLUMNS),
            batch_id,
        )
        exprs = {
            "first_seen": "event_time",
            "last_seen": "event_time",
            "_event_id": "event_id",
        }
        updates_df = derive(add_time_and_length(new_df), events="1L", **exprs)
        table.upsert(_merge_roll_status(updates_df, ["roll"]), batch_id)

    scans_df = events_df.where("roll <> ''").select(
        *_EVENT_COLUMNS, "roll", *_LOCATION_COLUMNS
    )
    return start(scans_df, folder, process_batch, **trigger)


def shift_totals_table(spark: SparkSession, folder: str) -> LiveTable:
    """Return the table of cut counts and total feet per report day, machine and shift."""
    schema = """report_day date, machine string, shift int, cuts bigint, cut_ft double,
                 first_cut timestamp_ntz, last_cut timestamp_ntz, _inches bigint"""
    return LiveTable(spark, f"{folder}/table", schema, SHIFT, _merge_cut_totals)


def track_shift_totals(
    events_df: DataFrame, machines: DataFrame, folder: str, **trigger: Any
) -> StreamingQuery:
    """Maintain :func:`shift_totals_table`. Late cuts update the shift in which they occurred."""
    table = shift_totals_table(events_df.sparkSession, folder)
    ledger = EventLedger(events_df.sparkSession, folder)

    def process_batch(df: DataFrame, batch_id: int) -> None:
        shift_cuts_df = get_cutting_events(df, machines, "event_day").where(
            "shift IS NOT NULL"
        )
        new_df, _ = ledger.admit(shift_cuts_df, batch_id)
        time_exprs = {"first_cut": "event_time", "last_cut": "event_time"}
        cuts_df = derive(
            add_time_and_length(new_df), cuts="1L", _inches="inches", **time_exprs
        )
        table.upsert(_merge_cut_totals(cuts_df, SHIFT), batch_id)

    scans_df = events_df.where("code = 'CUT'").select(
        *_EVENT_COLUMNS, "machine", "code", "warehouse"
    )
    return start(scans_df, folder, process_batch, **trigger)


def cut_runs_table(spark: SparkSession, folder: str) -> LiveTable:
    """Return the table of cut runs per machine and calendar day.

    A run is a sequence of consecutive cuts with the same parent roll.
    """
    schema = """first_event_id bigint, machine string, parent_roll string, started timestamp_ntz,
                 ended timestamp_ntz, cuts bigint, cut_ft double, event_day int"""
    return LiveTable(
        spark, f"{folder}/table", schema, ["first_event_id"], _merge_cut_runs
    )


def track_cut_runs(events_df: DataFrame, folder: str, **trigger: Any) -> StreamingQuery:
    """Maintain :func:`cut_runs_table`.

    A late cut can split a run at any point, so per-run aggregates are not sufficient state.
    Instead, the cuts are stored on disk, and each batch recomputes every affected machine-day,
    starting from the run before its earliest new cut. This both extends open runs and corrects
    closed ones.
    """
    table = cut_runs_table(events_df.sparkSession, folder)
    columns = "machine string", "parent_roll string", "second bigint", "inches bigint"
    ledger = EventLedger(events_df.sparkSession, folder, *columns)

    def process_batch(df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        new_df, days = ledger.admit(
            get_deduplicated_events(df, *MACHINE_DAY_KEYS, "parent_roll"), batch_id
        )
        if days:
            runs_df = table.read(F.col("event_day").isin(days))
            old_df = _get_cuts_to_reprocess(
                ledger.before(batch_id, days), runs_df, new_df
            )
            cuts_df = union_by_name(
                derive(old_df, is_new="false"), derive(new_df, is_new="true")
            )
            table.upsert(_compute_run_updates(cuts_df), batch_id)

    scans_df = events_df.where("code = 'CUT'").select(
        *_EVENT_COLUMNS, "machine", "parent_roll"
    )
    return start(scans_df, folder, process_batch, **trigger)


def _merge_roll_status(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest = F.max(F.struct("last_seen", "_event_id", *_LOCATION_COLUMNS, "length_ft"))
    agg_df = summarize(
        rows, keys, **totals("events"), first_seen="min(first_seen)", latest=latest
    )
    return agg_df.select("*", "latest.*")


def _merge_cut_totals(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    time_exprs = {"first_cut": "min(first_cut)", "last_cut": "max(last_cut)"}
    agg_df = summarize(rows, keys, **totals("cuts", "_inches"), **time_exprs)
    return derive(agg_df, cut_ft=inches_to_feet("_inches"))


def _merge_cut_runs(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return replace_row(rows, keys).where("cuts > 0")


def _get_cuts_to_reprocess(
    stored_df: DataFrame, runs_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Return the stored cuts to reprocess for each machine-day that has new cuts.

    Reprocessing begins at the start of the run before the earliest new cut.
    """
    sort_key = F.struct(seconds_to_timestamp("second").alias("time"), "event_id")
    earliest_df = per_key(new_df, MACHINE_DAY_KEYS, earliest=F.min(sort_key))
    first_cut = "struct(started AS time, first_event_id AS event_id)"
    starts_df = project(runs_df, *MACHINE_DAY_KEYS, start=first_cut)
    since = "coalesce(max(IF(start < earliest, start, NULL)), min(earliest))"
    bounds_df = summarize(
        earliest_df.join(starts_df, MACHINE_DAY_KEYS, "left"),
        MACHINE_DAY_KEYS,
        since=since,
    )
    cuts_df = stored_df.join(materialize(bounds_df), MACHINE_DAY_KEYS).where(
        sort_key >= F.col("since")
    )
    return cuts_df.drop("since")


def _compute_run_updates(cuts_df: DataFrame) -> DataFrame:
    """Group cuts into runs. A row with zero cuts is a tombstone for a run that now starts earlier."""
    aggs = {
        "size": (F.sum, "1"),
        "run_inches": (F.sum, "inches"),
        "end": (F.max, "second"),
    }
    lag_columns = {"follows_new": "is_new"}
    runs = Runs(
        Timeline(MACHINE_DAY_KEYS),
        "parent_roll",
        "is_first",
        aggs,
        previous=lag_columns,
    )
    labelled_df = runs.label(cuts_df)
    return derive(
        labelled_df.where("is_first OR follows_new AND NOT is_new"),
        first_event_id="event_id",
        started=seconds_to_timestamp("second"),
        ended=seconds_to_timestamp("end"),
        cuts="IF(is_first, size, 0)",
        cut_ft=inches_to_feet("run_inches"),
    )
