"""Parse and deduplicate raw scan log events, and assign them to machine shifts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import (
    SECONDS_PER_DAY,
    SERIAL_EPOCH,
    seconds_to_timestamp,
    serial_between,
    serial_to_seconds,
)
from millrace.functions.units import inches_to_feet, total_inches
from millrace.model import SKU
from millrace.operators.aggregates import summarize
from millrace.operators.columns import derive, explode_entries, project, union_by_name
from millrace.operators.joins import interval_join
from millrace.operators.timeline import Timeline, with_previous

# The warehouse in which rolls are cut to order.
CUTTING_WAREHOUSE = "80"

# The scanner clock is one hour behind the clock used by the shift schedule.
SCANNER_LAG_SECONDS = 3600

# This shift is reported on the day it ends; all others are reported on the day they start.
NIGHT_SHIFT = 3


def parse_raw_events(log: DataFrame, *columns: str) -> DataFrame:
    """Return rows that have a valid timestamp, with ``second``, length in ``inches`` and ``columns``."""
    return project(
        log.where(serial_between("event_day")),
        "event_id",
        *columns,
        second=serial_to_seconds("event_day", "hhmmss"),
        inches=total_inches("feet", "inches"),
    ).where("second IS NOT NULL")


def get_deduplicated_events(log: DataFrame, *columns: str) -> DataFrame:
    """Parse the log with :func:`parse_raw_events` and drop duplicate rows."""
    return parse_raw_events(log, *columns).distinct()


def add_time_and_length(events: DataFrame) -> DataFrame:
    """Add human-readable ``event_time`` and ``length_ft`` columns."""
    return derive(
        events,
        event_time=seconds_to_timestamp("second"),
        length_ft=inches_to_feet("inches"),
    )


def get_staffed_shifts(machines: DataFrame) -> DataFrame:
    """Return each machine's staffed shifts with their start (``opens``) and ``length`` in seconds.

    ``opens`` is an offset from the report day's midnight on the scanner clock, so it can be negative.
    Only the first entry for a shift is used, and only if its start and end are valid times of day.
    """
    entries = explode_entries(machines.select("machine", "shifts"), "shifts")
    shift_entries = derive(entries, shift="entry.shift")
    first_entries = summarize(
        shift_entries, ["machine", "shift"], entry="min_by(entry, position)"
    )
    shifts = first_entries.select("machine", "entry.*").where(
        f"""hours > 0 AND least(start_sec, end_sec) >= 0
            AND greatest(start_sec, end_sec) < {SECONDS_PER_DAY}"""
    )
    overnight_offset = f"IF(end_sec <= start_sec, {SECONDS_PER_DAY}, 0)"
    return project(
        shifts,
        "machine",
        "shift",
        "hours",
        opens=f"start_sec - {SCANNER_LAG_SECONDS} - IF(shift = {NIGHT_SHIFT}, {overnight_offset}, 0)",
        length=f"end_sec - start_sec + {overnight_offset}",
    )


def assign_shifts(events: DataFrame, machines: DataFrame) -> DataFrame:
    """Add each event's ``report_day`` and ``shift``. Both are null for events outside all shifts.

    If shifts overlap, the lowest shift number takes precedence. Overlaps are resolved once per
    machine by splitting its day at every shift boundary, so an event matches at most one interval.
    """
    schedules = summarize(
        get_staffed_shifts(machines),
        ["machine"],
        shifts="sort_array(collect_list(struct(shift, opens, length)))",
        starts=f"collect_list(pmod(opens, {SECONDS_PER_DAY}))",
        ends=f"collect_list(pmod(opens + length, {SECONDS_PER_DAY}))",
    )
    bounds = (
        f"sort_array(array_union(array(0, {SECONDS_PER_DAY}), concat(starts, ends)))"
    )
    schedules = derive(schedules, bounds=bounds)
    intervals = project(
        schedules.selectExpr("*", "posexplode(bounds) AS (index, start)"),
        "machine",
        "start",
        end="get(bounds, index + 1)",
        on_duty=f"get(filter(shifts, s -> pmod(start - s.opens, {SECONDS_PER_DAY}) < s.length), 0)",
    ).where("end IS NOT NULL AND on_duty IS NOT NULL")
    joined = interval_join(
        events, intervals, "machine", f"second % {SECONDS_PER_DAY}", "start", "end"
    )
    serial_day = F.expr(f"floor((second - on_duty.opens) / {SECONDS_PER_DAY})::int")
    report_day = F.date_add(F.lit(SERIAL_EPOCH), serial_day)
    with_shifts = derive(joined, report_day=report_day, shift="on_duty.shift")
    return with_shifts.drop("on_duty")


def filter_cutting_log(log: DataFrame) -> DataFrame:
    """Filter the log to cuts (CUT) and remaining balances (CBL) in the cutting warehouse."""
    return log.where(f"code IN ('CUT', 'CBL') AND warehouse = '{CUTTING_WAREHOUSE}'")


def get_cutting_events(log: DataFrame, machines: DataFrame, *columns: str) -> DataFrame:
    """Return the deduplicated events from :func:`filter_cutting_log` with their shifts."""
    return assign_shifts(
        get_deduplicated_events(filter_cutting_log(log), "machine", *columns), machines
    )


def collect_machines_by_file(log: DataFrame, machines: DataFrame) -> DataFrame:
    """For each log ``file``, collect the ``machines`` that made a cut during one of their shifts."""
    cuts = parse_raw_events(
        filter_cutting_log(log).where("code = 'CUT'"), "machine", "file"
    )
    in_shift_cuts = assign_shifts(cuts, machines).where("shift IS NOT NULL")
    return summarize(in_shift_cuts, ["file"], machines="collect_set(machine)")


def enrich_cutting_events(
    log: DataFrame, machines: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich :func:`get_cutting_events` with event time, length in feet and product type."""
    detail_columns = ["user_code", "roll", "parent_roll", "location"]
    events = get_cutting_events(log, machines, "code", *detail_columns, *SKU)
    enriched = events.join(products.select(*SKU, "product_type"), SKU, "left")
    return add_time_and_length(enriched.fillna({"product_type": ""})).select(
        "event_id",
        "machine",
        "code",
        "event_time",
        "report_day",
        "shift",
        *detail_columns,
        "length_ft",
        "product_type",
    )


def attribute_waste(log: DataFrame) -> DataFrame:
    """Attribute each waste cut to the machine of its operator's last scan, with no lookback limit."""
    filtered_log = log.where(
        "code = 'WASTE' OR code IN ('CUT', 'CBL') AND machine <> ''"
    )
    events = get_deduplicated_events(filtered_log, "code", "machine", "user_code")
    scan_expr = "IF(code = 'WASTE', NULL, struct(machine, event_id, second))"
    operator_events = with_previous(
        events.where("user_code <> ''"), Timeline(["user_code"]), scan_expr, "source"
    )
    all_events = union_by_name(operator_events, events.where("user_code = ''"))
    return project(
        add_time_and_length(all_events.where("code = 'WASTE'")),
        "event_id",
        "user_code",
        "event_time",
        "length_ft",
        machine="source.machine",
        source_event_id="source.event_id",
        gap_seconds="second - source.second",
    )
