"""Tests for HistoryTable: load results, file rewrites, snapshot isolation and concurrent writes."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from itertools import groupby

import pytest
from millrace.sources import filesystem
from millrace.sources.history import HistoryTable, LoadResult
from millrace.sources.versions import ConcurrentWriteError, VersionedTable
from tests.comparison import assert_same_rows

JAN = date(2026, 1, 5)
FEB = date(2026, 2, 5)
MAR = date(2026, 3, 5)
SCHEMA = "day date, name string, value double"

FIRST = [(JAN, "a", 1.0), (FEB, "a", 2.0), (FEB, "b", 3.0)]
UPDATE_ROWS = [(FEB, "a", None), (MAR, "c", 5.0)]
EXPECTED_MERGED_ROWS = [
    (JAN, "a", 1.0, "kept"),
    (FEB, "a", None, "updated"),
    (FEB, "b", 3.0, "kept"),
    (MAR, "c", 5.0, "inserted"),
]


@pytest.fixture
def cells(spark):
    return lambda rows: spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def stored(spark, cells, out):
    table = HistoryTable(spark, out, SCHEMA, ["day", "name"], rows_per_file=1)
    assert table.upsert(cells(FIRST), "first").counts == (3, 0)
    return table


def test_upsert_is_idempotent(stored, cells):
    for _ in range(2):
        assert stored.upsert(cells(UPDATE_ROWS), "second").counts == (1, 1)
        assert_same_rows(stored.changes().collect(), EXPECTED_MERGED_ROWS)
    assert stored.version() == 2


def test_single_day_upsert_rewrites_only_affected_files(spark, cells, out):
    history = HistoryTable(spark, out, SCHEMA, ["day", "name"], rows_per_file=10)
    history.upsert(
        cells([(JAN + timedelta(n), name, 1.0) for n in range(30) for name in "abc"])
    )
    history.upsert(cells([(JAN + timedelta(3), "a", 2.0)]))
    before, after = (set(history.read(version).inputFiles()) for version in (1, 2))
    assert (len(before), len(before - after), len(after - before)) == (9, 2, 2)
    assert history.read().count() == 90


def test_load_is_deduplicated_only_against_previous_load(stored, cells):
    loads = [cells([(MAR, "c", value)]) for value in (1.0, 2.0, 1.0)]
    assert [stored.upsert(load, "nightly").counts for load in loads] == [
        (1, 0),
        (0, 1),
        (0, 1),
    ]
    assert stored.upsert(loads[0].limit(0), "nightly").counts == (0, 0)
    assert {row.action for row in stored.changes().collect()} == {"kept"}


def test_upsert_detects_smallest_float_change(stored, cells):
    values = [50_000_000.0, 50_000_001.0, 50_000_001.000000007]
    results = [
        stored.upsert(cells([(MAR, "c", value), FIRST[0]]), "nightly")
        for value in values
    ]
    assert results == [
        LoadResult(2, 1, 0, 1, 0),
        LoadResult(3, 0, 1, 1, 0),
        LoadResult(4, 0, 1, 1, 0),
    ]
    assert stored.loads()[1:] == results


def test_replayed_load_id_is_noop_after_later_loads(stored, cells):
    first_result = stored.upsert(cells(UPDATE_ROWS), load_id="monday")
    assert stored.upsert(cells(UPDATE_ROWS), load_id="tuesday") == LoadResult(
        3, 0, 0, 2, 0
    )
    assert stored.upsert(cells(FIRST), load_id="monday") == first_result
    assert stored.version() == 3


def test_uncommitted_load_is_not_visible_to_readers(stored, cells, monkeypatch):
    def failing_rename(*_):
        raise OSError("stopped")

    snapshot_df = stored.read()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(filesystem, "rename", failing_rename)
        stored.upsert(cells(UPDATE_ROWS), "second")
    assert_same_rows(stored.read().collect(), FIRST)
    assert stored.upsert(cells(UPDATE_ROWS), "second").counts == (1, 1)
    assert_same_rows(stored.changes().collect(), EXPECTED_MERGED_ROWS)
    assert_same_rows(snapshot_df.collect(), FIRST)
    with pytest.raises(FileNotFoundError, match="no version 3"):
        stored.read(3)


def test_second_commit_from_same_base_version_fails(stored, cells, monkeypatch):
    original_write = VersionedTable.write

    def write_after_concurrent_upsert(table, df):
        monkeypatch.undo()
        stored.upsert(cells(UPDATE_ROWS), load_id="fast")
        return original_write(table, df)

    monkeypatch.setattr(VersionedTable, "write", write_after_concurrent_upsert)
    with pytest.raises(ConcurrentWriteError):
        stored.upsert(cells([(JAN, "a", 9.0)]), load_id="slow")
    assert_same_rows(stored.changes().collect(), EXPECTED_MERGED_ROWS)
    assert stored.upsert(cells([(JAN, "a", 9.0)]), load_id="slow") == LoadResult(
        3, 0, 1, 0, 0
    )


def test_stale_upsert_retry_succeeds_only_if_its_dates_are_unchanged(spark, cells, out):
    history = HistoryTable(spark, out, SCHEMA, ["day", "name"])
    history.upsert(cells(FIRST))
    history.upsert(cells(UPDATE_ROWS))
    with pytest.raises(ConcurrentWriteError):
        history.upsert(cells([(FEB, "b", 9.0)]), begun_on=1, retries=5)
    assert history.upsert(
        cells([(JAN, "a", 9.0)]), begun_on=1, retries=1
    ) == LoadResult(3, 0, 1, 0, 0)
    assert_same_rows(
        history.read().collect(), [(JAN, "a", 9.0), FIRST[2], *UPDATE_ROWS]
    )


def test_schema_evolution_allows_only_added_columns(spark, stored, cells, out):
    evolved_schema = f"{SCHEMA}, remark string"
    evolved_table = HistoryTable(spark, out, evolved_schema, ["day", "name"])
    assert (
        evolved_table.upsert(
            spark.createDataFrame([(*FIRST[1], "checked")], evolved_schema)
        ).changed
        == 1
    )
    expected = [(*row, remark) for row, remark in zip(FIRST, [None, "checked", None])]
    assert_same_rows(evolved_table.read().collect(), expected)
    assert_same_rows(stored.read().collect(), FIRST)
    for write in (
        lambda: stored.upsert(cells(UPDATE_ROWS)),
        lambda: stored.restore(1),
        stored.compact,
    ):
        with pytest.raises(ValueError, match="would be lost: remark string"):
            write()
    with pytest.raises(ValueError, match="would be lost: value double"):
        HistoryTable(
            spark, out, evolved_schema.replace("double", "int"), ["day", "name"]
        ).compact()
    with pytest.raises(ValueError, match="keyed by day, name"):
        HistoryTable(spark, out, evolved_schema, ["day"]).compact()


def test_exactly_one_concurrent_writer_commits_each_version(spark, out):
    table = VersionedTable(spark, out, SCHEMA, ["day"])
    with ThreadPoolExecutor(8) as pool:
        for version in range(1, 20):
            base = table.latest()
            futures = [
                pool.submit(table.commit, base, [], [], writer=n) for n in range(8)
            ]
            error_types = [type(future.exception()) for future in futures]
            assert error_types.count(ConcurrentWriteError) == 7
            assert table.latest().number == version
            assert table.latest().notes == {"writer": error_types.index(type(None))}


def test_upsert_with_replace_dates_removes_absent_keys(stored, cells):
    assert stored.upsert(cells(UPDATE_ROWS), "second", replace_dates=True).removed == 1
    assert_same_rows(
        stored.changes().collect(),
        [row for row in EXPECTED_MERGED_ROWS if row[1] != "b"],
    )


def test_upsert_rejects_null_keys(stored, cells):
    with pytest.raises(ValueError, match="null in day, name"):
        stored.upsert(cells([(JAN, None, 1.0)]))


def test_upsert_rejects_duplicate_keys(stored, cells):
    with pytest.raises(ValueError, match="1 keys of day, name come more than once"):
        stored.upsert(cells([*UPDATE_ROWS, (MAR, "c", 6.0)]))
    assert stored.version() == 1


def test_versions_and_validity_ranges_match_dict_snapshots(spark, cells, out):
    history = HistoryTable(spark, out, SCHEMA, ["day", "name"], 4)
    rng = random.Random(1)
    keys = [(JAN + timedelta(n), name) for n in range(6) for name in "ab"]
    snapshots = [{}]
    assert history.stretches().collect() == []
    for version in range(1, 9):
        updates = {key: rng.choice([None, 1.0, 2.0]) for key in rng.sample(keys, 5)}
        replaced_dates = {day for day, _ in updates} if version % 3 == 0 else ()
        snapshots.append(
            {key: v for key, v in snapshots[-1].items() if key[0] not in replaced_dates}
            | updates
        )
        updates_df = cells([(*key, value) for key, value in updates.items()])
        history.upsert(
            updates_df, load_id=str(version), replace_dates=bool(replaced_dates)
        )
    for version, snapshot in enumerate(snapshots):
        assert {
            row[:2]: row.value for row in history.read(version).collect()
        } == snapshot
    expected = []
    for key in keys:
        runs = groupby(
            range(len(snapshots)), lambda version: snapshots[version].get(key, "absent")
        )
        present_runs = [
            (list(versions), value) for value, versions in runs if value != "absent"
        ]
        expected += [
            (*key, run[0], run[-1], n > 0, value)
            for n, (run, value) in enumerate(present_runs)
        ]
    assert_same_rows(history.stretches().collect(), expected)


def test_diffs_and_date_range_reads_prune_unrelated_files(stored, cells):
    stored.upsert(cells(UPDATE_ROWS), replace_dates=True)
    (january_file,) = stored.read_days(JAN, JAN + timedelta(1)).inputFiles()
    diff_df = stored.differences(1)
    assert sorted(map(tuple, diff_df.collect())) == [
        (FEB, "a", "changed", (2.0,), (None,)),
        (FEB, "b", "removed", (3.0,), None),
        (MAR, "c", "new", None, (5.0,)),
    ]
    assert january_file not in diff_df.inputFiles()
    assert stored.differences(2).inputFiles() == []
    assert_same_rows(stored.read_days(FEB, MAR, version=1).collect(), FIRST[1:])


def test_restore_reverts_later_loads_and_keeps_their_versions_readable(stored, cells):
    bad_result = stored.upsert(
        cells([*UPDATE_ROWS, FIRST[0]]), load_id="bad", replace_dates=True
    )
    assert stored.restore(1) == LoadResult(3, new=1, changed=1, unchanged=0, removed=1)
    actions = ["kept", "updated", "inserted"]
    assert_same_rows(
        stored.changes().collect(), [(*row, a) for row, a in zip(FIRST, actions)]
    )
    assert stored.differences(1).collect() == []
    assert_same_rows(stored.read(2).collect(), [FIRST[0], *UPDATE_ROWS])
    assert (
        stored.upsert(cells(UPDATE_ROWS), load_id="bad") == bad_result
        and stored.version() == 3
    )


def test_compact_merges_adjacent_small_files_and_preserves_rows(spark, cells, out):
    history = HistoryTable(spark, out, SCHEMA, ["day", "name"], rows_per_file=10)
    loads = [[(JAN, name, 1.0) for name in "abcdef"], FIRST[1:], UPDATE_ROWS[1:]]
    for rows in loads:
        history.upsert(cells(rows))
    assert [history.compact(), history.compact()] == [4, 4]
    before, after = (set(history.read(version).inputFiles()) for version in (3, 4))
    assert (len(before), len(after), len(before & after)) == (3, 2, 1)
    expected = [
        (*row[:2], n, 4, False, row[2])
        for n, rows in enumerate(loads, 1)
        for row in rows
    ]
    assert_same_rows(history.stretches().collect(), expected)
    assert history.superseded(3) == []
    assert {f"file://{path}" for path in history.superseded(4)} == before - after
    assert_same_rows(history.read_days(MAR, MAR).collect(), UPDATE_ROWS[1:])
