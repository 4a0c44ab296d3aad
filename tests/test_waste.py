"""Tests for the waste feed and its history tables. The malformed pages are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

from millrace.plans.waste import jobs
from millrace.plans.waste.costing import SUMMARY_ITEMS, CostingParameters
from millrace.plans.waste.jobs import MergeParameters
from millrace.sources.publication import (
    read_manifest,
    read_published,
    read_published_sheet,
)
from millrace.sources.tables import Tables
from tests.builders import to_day_serial
from tests.comparison import assert_same_rows

WEEK_1 = date(2025, 9, 6)
WEEK_2 = date(2025, 9, 13)


def make_entry(day, lbs, reason="Cabling"):
    return {"field_9": f"{day}T10:00:00Z", "field_2": lbs, "field_6": reason}


def make_page(name, *entries, modified=datetime(2025, 9, 20)):
    content = json.dumps({"value": entries}).encode()
    return {"path": f"waste/{name}.json", "modified": modified, "content": content}


def test_rejects_malformed_pages_and_entries_without_valid_timestamp(spark, mill, out):
    valid_page = make_page(
        "good",
        None,
        make_entry(WEEK_1, 1e3),
        make_entry("2025-09-31", 1),
        7,
        make_entry(WEEK_1, "1e3"),
    )
    malformed_payloads = {
        "cut short": valid_page["content"][:-1],
        "single quotes": valid_page["content"].replace(b'"', b"'"),
        "trailing text": valid_page["content"] + b" and more",
        "two pages": valid_page["content"] * 2,
        "more members": valid_page["content"] + b', "next": 2',
        "more pages": valid_page["content"] + b', {"seal": 0}]',
        "in a list": b"[" + valid_page["content"] + b"]",
        "no list": b'{"value": {}}',
    }
    files = [
        valid_page,
        make_page("empty"),
        *(
            make_page(name) | {"content": payload}
            for name, payload in malformed_payloads.items()
        ),
    ]
    entries_df = jobs.load_waste_feed(mill(inbox_files=files), out)
    assert_same_rows(
        entries_df.select("entry_no", "lbs").collect(), [(2, 1000), (5, None)]
    )
    expected = [
        ("waste/good.json", entry_no, "no valid time") for entry_no in (1, 3, 4)
    ]
    expected += [
        (f"waste/{name}.json", None, "broken page") for name in malformed_payloads
    ]
    assert_same_rows(read_published(spark, out, "set_aside").collect(), expected)


def test_duplicate_json_key_uses_last_value_without_affecting_other_entries(mill, out):
    page = make_page(
        "twice",
        make_entry(WEEK_1, 1),
        7,
        make_entry(WEEK_1, "2,000"),
        make_entry(WEEK_1, 0.25),
    )
    page["content"] = page["content"].replace(
        b'"field_2": 1', b'"field_2": 1, "field_2": 5'
    )
    entries_df = jobs.load_waste_feed(mill(inbox_files=[page]), out)
    assert_same_rows(
        entries_df.select("entry_no", "lbs").collect(), [(1, 5), (3, 2000), (4, 0.25)]
    )


def test_nightly_merge_updates_rows_for_changed_pages(mill, out):
    jobs.merge_waste_history(
        mill(inbox_files=[make_page("a", make_entry(WEEK_1, 5))]), out
    )
    merged_df = jobs.merge_waste_history(
        mill(inbox_files=[make_page("a", make_entry(WEEK_1, 6))]), out
    )
    assert merged_df.collect() == [(WEEK_1, "Cabling..", 6, "updated", False)]


def test_missing_feed_returns_empty_dataframe_with_schema(
    spark, empty_dir, tmp_path, out
):
    entries_df = jobs.load_waste_feed(
        Tables(spark, empty_dir, str(tmp_path / "no inbox")), out
    )
    assert entries_df.isEmpty() and ("lbs", "decimal(19,4)") in entries_df.dtypes


def test_repeated_backfill_overwrites_only_target_week(spark, mill, out):
    yarn = {"yarn_type": "N", "yarn_color": "1"}
    production_txn = yarn | {
        "kind": "TXN",
        "warehouse": "R1",
        "txn_type": "P",
        "process": "012",
        "lbs": 100,
    }

    def make_tables(reason):
        return mill(
            yarns=[yarn | {"costs": [{"warehouse": "R1", "cost": 2}]}],
            yarn_records=[
                production_txn | {"record_day": to_day_serial(str(day))}
                for day in (WEEK_1, WEEK_2)
            ],
            inbox_files=[
                make_page(
                    "a", make_entry(WEEK_1, 5, reason), make_entry(WEEK_2, 7, reason)
                )
            ],
        )

    jobs.backfill_cost_history(
        make_tables("Old"), out, CostingParameters(date(2025, 8, 31), WEEK_2)
    )
    midweek = date(2025, 9, 10)
    history_df = jobs.backfill_cost_history(
        make_tables("New"), out, CostingParameters(midweek, midweek)
    )
    assert history_df.count() == 2 * (len(SUMMARY_ITEMS) + 1)
    sheet_df = read_published_sheet(spark, out, "by_week")
    assert sheet_df.columns == ["week_end", *SUMMARY_ITEMS, "New..", "Old.."]
    weekly_costs = [
        (row.week_end, row["Actual Waste Cost"], *row[-2:])
        for row in sheet_df.collect()
    ]
    assert weekly_costs == [
        (str(WEEK_1), "10.0", None, "10.0"),
        (str(WEEK_2), "14.0", "14.0", None),
    ]
    jobs.backfill_cost_history(
        make_tables("Newer"), out, CostingParameters(midweek, midweek)
    )
    assert read_manifest(spark, out)["notes"] == {
        "inserted": 1,
        "updated": len(SUMMARY_ITEMS),
    }


def test_merging_late_pages_upserts_rows_and_adds_columns_idempotently(
    spark, mill, out
):
    since = date(2025, 10, 1)
    initial_page = make_page("early", make_entry(WEEK_1, 5), make_entry(WEEK_1, 1, ""))
    late_page = make_page(
        "late",
        make_entry(WEEK_1, "0.5"),
        make_entry(WEEK_2, 3, "New"),
        modified=datetime(2025, 10, 2),
    )
    tables = mill(inbox_files=[initial_page, late_page])
    jobs.merge_waste_history(tables.as_of(since), out)
    initial_sheet_df = read_published_sheet(spark, out, "by_week")
    assert initial_sheet_df.columns == ["week_end", "Cabling..", "Undefined"]
    for _ in range(2):
        assert_same_rows(
            jobs.merge_waste_history(
                tables, out, MergeParameters(since=since)
            ).collect(),
            [
                (WEEK_1, "Cabling..", Decimal("5.5"), "updated", False),
                (WEEK_1, "Undefined", 1, "kept", False),
                (WEEK_2, "New..", 3, "inserted", True),
            ],
        )
    assert "New.." in read_published_sheet(spark, out, "by_week").columns
