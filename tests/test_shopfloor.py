"""Tests for cutting (hand-calculated cases), fitted standards, and incremental jobs."""

import os
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest
from millrace.operators.columns import conform_to_schema
from millrace.plans.shopfloor import capacity, events, queries
from millrace.plans.shopfloor.rolls import ActivityFeeds, FeedParameters
from millrace.sources.tables import Tables
from tests.builders import make_scan, write_table

MONDAY = date(2026, 1, 5)
TUESDAY = date(2026, 1, 6)
SHIFTS = [
    {"shift": shift, "start_sec": start * 3600, "end_sec": end * 3600, "hours": 8}
    for shift, start, end in [(1, 7, 15), (2, 14, 22), (3, 23, 7)]
]
MACHINE = {
    "machine": "M1",
    "shifts": SHIFTS,
    "first_min": 3,
    "subsequent_min": 1,
    "speed": 20,
}


def test_shift_windows_start_one_hour_early_and_overlaps_use_lowest_shift(mill):
    scan_times = [
        "05:59:59",
        "06:00:00",
        "13:30:00",
        "14:00:00",
        "21:00:00",
        "22:00:00",
    ]
    tables = mill(
        machines=[MACHINE],
        floor_events=[
            make_scan("CUT", f"{MONDAY} {scan_time}") for scan_time in scan_times
        ],
    )
    cuts_df = events.get_cutting_events(tables.floor_events(), tables.machines).orderBy(
        "event_id"
    )
    expected = [
        (MONDAY, 3),
        (MONDAY, 1),
        (MONDAY, 1),
        (MONDAY, 2),
        (None, None),
        (TUESDAY, 3),
    ]
    assert cuts_df.select("report_day", "shift").collect() == expected


def make_two_day_mill(mill, cuts_per_day):
    scans = [
        make_scan("CUT", f"{day} 10:0{n}")
        for day in (MONDAY, TUESDAY)
        for n in range(cuts_per_day)
    ]
    return mill(machines=[MACHINE], floor_events=scans)


@pytest.fixture
def growing_log(spark, tmp_path, monkeypatch):
    """Return a function that writes a scan log file, or corrupts it if rows are omitted.

    The function returns the tables and the files opened by each run.
    """
    (log_dir := tmp_path / "floor_events.parquet").mkdir()
    write_table(log_dir / "0 columns.parquet", "floor_events", [])
    machines = [MACHINE, MACHINE | {"machine": "M2"}]
    write_table(tmp_path / "machines.parquet", "machines", machines)
    opened_files = []
    original_only_files = Tables.only_files

    def spy_only_files(tables, name, files):
        opened_files.append(
            sorted(Path(file).stem for file in files if "columns" not in file)
        )
        return original_only_files(tables, name, files)

    def write_log_file(name, rows=None):
        path = log_dir / f"{name}.parquet"
        if rows is None:
            # Corrupt the file, preserving its size and mtime, so any run that opens it fails.
            original_stat = path.stat()
            path.write_bytes(bytes(original_stat.st_size))
            os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
        else:
            write_table(path, "floor_events", rows)
        return Tables(spark, str(tmp_path)), opened_files

    monkeypatch.setattr(Tables, "only_files", spy_only_files)
    return write_log_file


def test_incremental_extract_reads_only_new_files_and_overlap_window(
    spark, growing_log, out
):
    def make_measurement(event_id, day, posted_day):
        posted_at = datetime(2026, 1, posted_day)
        return make_scan(
            "MSR", f"2026-01-{day:02d} 10:00", event_id=event_id, posted_at=posted_at
        )

    def run_extract(tables, day):
        return feeds.extract(
            tables, FeedParameters(date(2026, 1, day), MONDAY, overlap_days=2)
        )

    feeds = ActivityFeeds(spark, out)
    growing_log("a", [make_measurement(1, 5, posted_day=5)])
    tables, opened_files = growing_log("b", [make_measurement(2, 8, posted_day=8)])
    assert run_extract(tables, 8) == 0
    growing_log("a")
    tables, _ = growing_log(
        "c",
        [make_measurement(2, 8, posted_day=9), make_measurement(3, 5, posted_day=9)],
    )
    assert run_extract(tables, 10) == 1
    growing_log("b")
    tables, _ = growing_log("c", [make_measurement(4, 10, posted_day=10)])
    assert run_extract(tables, 11) == 0 and run_extract(tables, 12) == 0
    assert opened_files == [["a", "b"], ["b", "c"], ["c"], []]
    assert sorted(row.event_id for row in feeds.read().collect()) == [1, 2, 4]


def test_cutting_machine_lookup_skips_processed_files_until_shifts_change(
    growing_log, out
):
    def get_machine_ids(tables):
        return sorted(
            row.machine for row in capacity.get_cutting_machines(tables, out).collect()
        )

    tables, opened_files = growing_log(
        "a", [make_scan("CUT", "2025-09-01 10:00", machine="M2")]
    )
    assert get_machine_ids(tables) == ["M2"]
    tables, _ = growing_log("b", [make_scan("CUT", f"{MONDAY} 10:00", event_id=2)])
    assert get_machine_ids(tables) == ["M1", "M2"]
    updated_machines = [MACHINE, {"machine": "M2", "shifts": SHIFTS[2:]}]
    write_table(Path(tables.path("machines")), "machines", updated_machines)
    assert get_machine_ids(Tables(tables.spark, tables.folder)) == ["M1"]
    assert opened_files == [["a"], ["b"], ["a", "b"]]
