"""Tests for files and directories too large for a single task. All data is synthetic."""

import csv
import io
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.sources import exports, folders
from millrace.sources.csv_records import is_inside_quotes
from millrace.streaming.runner import InboxStreamSource
from tests.comparison import assert_same_rows


def reference_quote_mask(content: str, starts_in_quotes: bool) -> list[bool]:
    """Return whether each non-quote character is inside a quoted field."""
    state = "quoted" if starts_in_quotes else "may open"
    mask = []
    for char in content:
        if char == '"':
            state = {"may open": "quoted", "quoted": "may open"}.get(state, state)
            continue
        mask.append(state == "quoted")
        if state != "quoted":
            state = "may open" if char in ",\n" else "plain"
    return mask


def test_quote_detection_matches_sequential_parser():
    rng = random.Random(0)
    for _ in range(5000):
        content = "".join(rng.choices('"",\na', k=rng.randrange(20)))
        offsets = np.flatnonzero([char != '"' for char in content])
        for starts_in_quotes in (False, True):
            actual = is_inside_quotes(content.encode(), offsets, starts_in_quotes)
            assert actual.tolist() == reference_quote_mask(content, starts_in_quotes)


@pytest.mark.parametrize("piece_bytes", [3, 101, 4096])
def test_multiline_csv_file_is_read_in_parallel(spark, tmp_path, piece_bytes):
    rng = random.Random(0)
    fragments = ["\n", "\r\n", '"', ",", "é", "7,x\n", '",', '\n"']
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(9)))) for n in range(300)
    ]
    rows.insert(150, (300, "1,looks like a record\n" * 500))
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("n", "text"), *rows])
    path = tmp_path / "large file.csv"
    path.write_bytes(f'\r\n\n{buffer.getvalue()}301,12" wide\n\n302,end'.encode())
    actual = exports.read_csv(
        spark, str(path), "n int, text string", piece_bytes=piece_bytes
    )
    actual = actual.withColumn("task", F.spark_partition_id()).collect()
    assert_same_rows(
        [row[:2] for row in actual], [*rows, (301, '12" wide'), (302, "end")]
    )
    assert len({row.task for row in actual}) > 1


def test_single_partition_export_is_read_in_parallel(spark, tmp_path):
    df = spark.range(200, numPartitions=1).withColumn("text", F.lit('two\n"lines"'))
    exports.write_csv(df, str(tmp_path), "notes", rows_per_file=30)
    actual = exports.read_export(spark, f"{tmp_path}/notes", df.schema)
    actual = actual.withColumn("task", F.spark_partition_id()).collect()
    assert_same_rows([row[:2] for row in actual], df.collect())
    assert len({row.task for row in actual}) > 1


def test_csv_files_in_directory_must_have_matching_headers(spark, tmp_path):
    files = {
        "a.csv": "\N{BYTE ORDER MARK}x,y\n1,2",
        "b.csv": '"x","y"\n3,4',
        "_c": "z",
        "d": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    assert_same_rows(
        exports.read_csv(spark, str(tmp_path), "y int").collect(), [(2,), (4,)]
    )
    (tmp_path / "e.csv").write_text("y,x\n5,6")
    with pytest.raises(Exception, match="another header in .*e.csv"):
        exports.read_csv(spark, str(tmp_path), "y int").collect()


def test_restored_inbox_uses_small_directories_and_is_listed_in_parallel(spark, mill):
    files = [{"path": f"in/{n}.json", "content": b""} for n in range(5000)]
    root = mill(inbox_files=files).with_inbox_files("in").inbox_root
    assert (
        max(
            len(dirnames) + len(filenames)
            for _, dirnames, filenames in os.walk(f"{root}/in")
        )
        <= 256
    )
    counts_df = (
        folders.list_tree(spark, f"{root}/in")
        .files.groupBy(F.spark_partition_id())
        .count()
    )
    partition_sizes = [count for _, count in counts_df.collect()]
    assert sum(partition_sizes) == 5000 and len(partition_sizes) > 1


def test_large_directory_metadata_is_fetched_in_parallel(spark, tmp_path):
    sizes = {f"{n}.json": n % 3 for n in range(21_000)} | {
        f"inner{n}/a": 1 for n in range(40)
    }
    for name, size in (sizes | {f".hidden{n}": 1 for n in range(40)}).items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * size)
    files_df = folders.list_tree(spark, str(tmp_path)).files.where(
        "touched IS NOT NULL"
    )
    actual = files_df.select("stored", "bytes", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in actual) == sorted(sizes.items())
    assert max(Counter(row[2] for row in actual).values()) < len(sizes) / 2


def test_incremental_listing_scans_only_modified_directories(spark, tmp_path):
    for name in ["a/1", "a/deep/er/2", "b/3", "gone/4", ".hidden/5"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).touch()
    known_dirs_df, listings = None, []
    for scan in range(4):
        if scan == 3:
            (tmp_path / "a/deep/er/new").mkdir()
            (tmp_path / "a/deep/er/new/6").touch()
            (tmp_path / "gone").rename(tmp_path / ".gone")
        files_df, known_dirs_df = folders.list_tree(spark, str(tmp_path), known_dirs_df)
        listings.append(sorted(row.stored[-1] for row in files_df.collect()))
    assert listings == [[*"1234"], [*"1234"], [], [*"26"]]
    assert "gone" not in {row.stored for row in known_dirs_df.collect()}


def test_new_files_are_recorded_once_and_idle_polls_write_nothing(spark, tmp_path, out):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a").touch()
    file_counts = []
    for poll in range(5):
        if poll == 4:
            (tmp_path / "in/b").touch()
        InboxStreamSource(spark, str(tmp_path), "in", out).announce(batch_files=10)
        file_counts.append(sum(len(filenames) for *_, filenames in os.walk(out)))
    assert file_counts[1] == file_counts[2] == file_counts[3] < file_counts[4]
    arrivals_df = spark.read.parquet(f"{out}/arrivals").select("path")
    assert sorted(arrivals_df.collect()) == [("in/a",), ("in/b",)]
