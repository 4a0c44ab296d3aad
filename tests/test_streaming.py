"""Tests for the streaming jobs, including replay of an uncommitted micro-batch after a restart."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import pytest

from millrace.sources.tables import Tables
from millrace.streaming import jobs, live_table, orders, runner, scans, waste
from millrace.streaming.jobs import StreamParameters
from millrace.streaming.ledger import EventLedger
from millrace.streaming.live_table import LiveTable
from tests.builders import make_scan, to_day_serial, write_table
from tests.comparison import assert_same_rows

DAY = date(2026, 1, 5)


@pytest.fixture
def follow(mill, tmp_path, out, monkeypatch):
    """Return a function that fails a stream just after an upsert and restarts it with late data."""
    shift = {"shift": 1, "start_sec": 7 * 3600, "end_sec": 15 * 3600, "hours": 8}
    tables = mill(
        machines=[{"machine": "M1", "machine_type": "Cabling", "shifts": [shift]}]
    )
    landing = tmp_path / "landing"
    landing.mkdir()
    original_upsert = LiveTable.upsert

    def upsert_then_fail(table, changes, batch_id):
        original_upsert(table, changes, batch_id)
        raise OSError("stopped")

    def run_with_restart(job, write_input, initial_data, late_data) -> None:
        parameters = StreamParameters(str(landing), batch_files=1)
        write_input(landing, "early", initial_data)
        with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
            patch.setattr(LiveTable, "upsert", upsert_then_fail)
            job(tables, out, parameters)
        write_input(landing, "late", late_data)
        job(tables, out, parameters)

    return run_with_restart


def scans_file(landing: Path, name: str, rows: list[dict]) -> None:
    write_table(landing / f"{name}.parquet", "floor_events", rows)


def make_cut(event_id, scan_time, parent="P", **columns):
    return make_scan(
        "CUT",
        f"{DAY} {scan_time}",
        event_id=event_id,
        parent_roll=parent,
        feet=10,
        **columns,
    )


def at_hour(hour):
    return datetime(2026, 1, 5, hour)


def test_late_scan_is_counted_without_overwriting_roll_location(spark, follow, out):
    latest_scan = make_cut(1, "12:00", roll="R", location="new")
    late_arriving_scan = make_scan(
        "LOC", "2025-01-01 08:00", event_id=2, roll="R", location="old"
    )
    follow(
        jobs.follow_roll_status,
        scans_file,
        [latest_scan],
        [latest_scan, late_arriving_scan],
    )
    rows = scans.roll_status_table(spark, out).read().collect()
    assert rows == [
        ("R", 2, datetime(2025, 1, 1, 8), at_hour(12), "CUT", "new", "80", 10.0)
    ]


def test_shift_totals_include_late_cuts_and_ignore_duplicates(spark, follow, out):
    late_cuts = [make_cut(1, "12:00"), make_cut(2, "07:00"), make_cut(3, "20:00")]
    follow(jobs.follow_shift_totals, scans_file, [make_cut(1, "12:00")], late_cuts)
    assert scans.shift_totals_table(spark, out).read().collect() == [
        (DAY, "M1", 1, 2, 20.0, at_hour(7), at_hour(12))
    ]


def test_late_cuts_extend_and_split_stored_runs(spark, follow, out):
    initial_cuts = [
        make_cut(1, "08:00"),
        make_cut(2, "10:00"),
        make_cut(9, "10:00", machine="M2"),
    ]
    late_cuts = [
        make_cut(2, "10:00"),
        make_cut(3, "09:00", parent="Q"),
        make_cut(4, "01:00"),
        make_cut(5, "23:00"),
    ]
    follow(jobs.follow_cut_runs, scans_file, initial_cuts, late_cuts)
    runs_df = (
        scans.cut_runs_table(spark, out)
        .read()
        .select("first_event_id", "parent_roll", "ended", "cuts")
    )
    expected = [
        (4, "P", at_hour(8), 2),
        (3, "Q", at_hour(9), 1),
        (2, "P", at_hour(23), 2),
        (9, "P", at_hour(10), 1),
    ]
    assert_same_rows(runs_df.collect(), expected)


def test_order_line_is_counted_once_in_each_of_26_sliding_windows(spark, follow, out):
    def write_order_line(landing, name, day):
        line = {
            "style": "A",
            "order_class": "EXTERNAL",
            "entry_day": to_day_serial(day),
            "net_sy": 5,
        }
        write_table(landing / f"{name}.parquet", "order_lines", [line])

    follow(jobs.follow_trailing_orders, write_order_line, "2026-01-04", "2026-01-03")
    windows = (
        orders.trailing_orders_table(spark, out)
        .read()
        .orderBy("window_start")
        .collect()
    )
    assert [row.net_sy for row in windows] == [5, *[10] * 25, 5]
    assert (windows[0].window_end, windows[-1].window_start) == (
        date(2026, 1, 3),
        date(2026, 1, 4),
    )


def test_malformed_pages_are_quarantined_without_failing_stream(spark, follow, out):
    def write_pages(landing, name, payloads):
        (landing / "waste").mkdir(exist_ok=True)
        for index, payload in enumerate(payloads):
            (landing / "waste" / f"_{name}{index}.json").write_text(payload)

    page = json.dumps(
        {"value": [{"field_9": f"{DAY}T10:00:00Z", "field_2": 4, "field_3": "M1"}]}
    )
    # The truncated page is synthetic test data.
    follow(jobs.follow_weekly_waste, write_pages, [page], [page[:-3], page, ""])
    assert waste.weekly_waste_table(spark, out).read().collect() == [
        (date(2026, 1, 4), "Cabling", "", 2, 8)
    ]
    quarantined_rows = waste.quarantine_table(spark, out).read().collect()
    assert_same_rows(
        quarantined_rows,
        [(f"waste/_late{n}.json", None, "broken page") for n in (0, 2)],
    )


def test_running_stream_discovers_new_pages(spark, mill, tmp_path, out, monkeypatch):
    monkeypatch.setattr(jobs, "LOOK_SECONDS", 1)
    tables = mill()
    parameters = StreamParameters(str(tmp_path), every="1 second")
    table = waste.weekly_waste_table(spark, out)

    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition() and not job_future.done() and time.monotonic() < deadline:
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        job_future = pool.submit(jobs.follow_weekly_waste, tables, out, parameters)
        wait_until(lambda: spark.streams.active)
        (tmp_path / "coming").mkdir()
        page = {"value": [{"field_9": f"{DAY}T10:00:00Z", "field_2": 4}]}
        (tmp_path / "coming/page.json").write_text(json.dumps(page))
        (tmp_path / "coming").rename(tmp_path / "waste")
        wait_until(lambda: Path(out, "checkpoint/commits/0").exists())
        for query in spark.streams.active:
            query.stop()
        job_future.result()
    assert [row.lbs for row in table.read().collect()] == [4]


@pytest.mark.parametrize(
    ("job", "table", "rows"),
    [
        (jobs.follow_roll_status, scans.roll_status_table, 1),
        (jobs.follow_shift_totals, scans.shift_totals_table, 1),
        (jobs.follow_cut_runs, scans.cut_runs_table, 1),
        (jobs.follow_trailing_orders, orders.trailing_orders_table, 26),
    ],
)
def test_single_file_table_is_streamed_with_default_parameters(
    spark, mill, out, job, table, rows
):
    tables = mill(
        machines=[{"machine": "M1", "shifts": [{"shift": 1, "hours": 24}]}],
        floor_events=[make_cut(1, "12:00", roll="R")],
        order_lines=[{"order_class": "EXTERNAL", "entry_day": to_day_serial(str(DAY))}],
    )
    job(tables, out)
    assert table(spark, out).read().count() == rows


@pytest.mark.parametrize("files", [1, 5])
def test_replay_batch_size_is_bounded_regardless_of_file_count(
    spark, tmp_path, monkeypatch, files
):
    (source_dir := tmp_path / "floor_events.parquet").mkdir()
    for file_index in range(files):
        scans_file(
            source_dir,
            str(file_index),
            [make_cut(n, "12:00") for n in range(file_index, 40, files)],
        )
    monkeypatch.setattr(runner, "parallelism", lambda spark: 2)
    monkeypatch.setattr(runner, "REPLAY_TASK_ROWS", 4)
    batch_sizes = []
    event_stream = runner.replay_table(
        Tables(spark, tmp_path), "floor_events", f"{tmp_path}/landing"
    )
    query = runner.start(
        event_stream,
        str(tmp_path),
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
    )
    query.awaitTermination()
    assert batch_sizes == [8] * 5


def test_new_cut_recomputes_only_from_preceding_run_onward(spark, follow, out):
    initial_cuts = [make_cut(n, f"0{n}:00", parent=str(n)) for n in range(1, 8)]
    follow(
        jobs.follow_cut_runs,
        scans_file,
        initial_cuts,
        [make_cut(9, "06:30", parent="7")],
    )
    recomputed_df = spark.read.parquet(str(max(Path(out, "table/batches").iterdir())))
    assert dict(recomputed_df.select("first_event_id", "cuts").collect()) == {
        6: 1,
        9: 2,
        7: 0,
    }
    assert scans.cut_runs_table(spark, out).read().count() == 7


@pytest.mark.parametrize(
    ("merge", "expected"),
    [
        (live_table.replace_row, [("all", 3), ("even", 2), ("odd", 3), ("once", 7)]),
        (live_table.add_to_row, [("all", 6), ("even", 2), ("odd", 4), ("once", 7)]),
    ],
)
def test_compaction_preserves_rows_and_avoids_reading_old_batches(
    spark, out, merge, expected
):
    table = LiveTable(spark, out, "key string, n long", ["key"], merge, compact_every=2)
    for batch_id in [0, 1, 2, 2, 3]:
        rows = [("all", batch_id), ("odd" if batch_id % 2 else "even", batch_id)]
        if batch_id == 0:
            rows.append(("once", 7))
        table.upsert(spark.createDataFrame(rows, "key string, n long"), batch_id)
    assert_same_rows(table.read().collect(), expected)
    batch_dir_suffixes = {
        Path(file).parent.name[-9:] for file in table.read().inputFiles()
    }
    assert batch_dir_suffixes == {"002-whole", "3-changes"}


def test_ledger_bounds_file_count_and_deduplicates_late_events_after_200_batches(
    spark, out
):
    def make_events_df(start, end):
        ids_df = spark.range(start, end, numPartitions=1)
        return ids_df.selectExpr("id AS event_id", "int(id % 2) AS event_day")

    ledger = EventLedger(spark, out)
    max_file_count = 0
    for batch_id in range(200):
        ledger.record(make_events_df(2 * batch_id, 2 * batch_id + 2), batch_id)
        max_file_count = max(
            max_file_count, len(ledger.before(batch_id + 1, [0, 1]).inputFiles())
        )
    assert max_file_count <= 16
    for _ in range(2):
        new_events_df, days = ledger.admit(
            make_events_df(0, 2).union(make_events_df(399, 401)), 200
        )
        assert (new_events_df.collect(), days) == ([(400, 0)], [0])
    assert sorted(row.event_id for row in ledger.before(201, [0, 1]).collect()) == [
        *range(401)
    ]
    assert ledger.before(201, [2]).inputFiles() == []
