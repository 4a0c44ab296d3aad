"""Tests for the fiscal calendar, the sales jobs, and estimate and forecast accuracy."""

import math
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millrace.plans.sales import forecasting, jobs, queries
from millrace.plans.sales.forecasting import ForecastParameters
from millrace.plans.sales.rebates import RebateParameters
from millrace.sources.publication import read_manifest, read_published
from millrace.sources.tables import Tables
from tests.builders import to_day_serial, sku, make_workbook
from tests.comparison import assert_same_rows, run_reference_query


def test_calendar_covers_date_range_and_identifies_53_week_years(mill, out):
    start_date = date(2016, 1, 1)
    end_date = date(2041, 12, 31)
    rows_by_day = {
        row.day: row
        for row in jobs.publish_calendar(
            mill(), out, jobs.CalendarParameters(start_date, end_date)
        ).collect()
    }
    assert len(rows_by_day) == (end_date - start_date).days + 1
    assert {row.fiscal_year for row in rows_by_day.values() if row.week == 53} == {
        2016,
        2022,
        2028,
        2033,
        2039,
    }
    assert rows_by_day[date(2025, 12, 28)][-6:] == (
        "Jan 2026",
        202601,
        "2026 Week 1",
        "2026W01",
        "2026 Q1",
        "2026Q01",
    )
    assert (
        rows_by_day[date(2022, 12, 31)].month,
        rows_by_day[date(2022, 12, 31)].weeks_in_month,
    ) == (12, 5)
    assert rows_by_day[start_date].month_start == date(2015, 12, 27)


def test_order_history_includes_every_week_across_53_week_year(mill, out):
    running_line_attrs = {
        "running_line": "Y",
        "dye_type": "SOLUTION DYED POLY",
        "product_type": "BUILDER",
    }
    lines = [
        sku("A")
        | {"order_class": "EXTERNAL", "entry_day": to_day_serial(day), "net_sy": sy}
        for day, sy in [("2023-01-07", 5), ("2022-12-31", -3), ("2022-12-24", 7)]
    ]
    tables = mill(products=[sku("A") | running_line_attrs], order_lines=lines)
    history_df = jobs.publish_order_history(
        tables, out, jobs.OrderHistoryParameters(date(2023, 1, 1))
    )
    assert history_df.first()[4:] == (*[0] * 23, 7, 0, 5, 12)


def test_load_budgets_casts_types_and_reports_skipped_rows_and_files(spark, mill, out):
    header = ["Net Posting 02", " FY ", "Business Unit", "Business Unit", "CAT 11"]
    rows = [
        header,
        ["1,200.50", 2026.0, "007", "East", 1.5],
        ["n/a", "2025"],
        [9, "Total"],
        [9, 1899],
    ]
    files = [
        {"path": "budgets/good.xlsx", "content": make_workbook({"Sheet1": rows})},
        # Synthetic, intentionally corrupt workbook.
        {"path": "budgets/bad.xlsx", "content": b"PK"},
    ]
    ledger_df = jobs.load_budgets(mill(inbox_files=files), out)
    typed_df = ledger_df.select(
        "row_no", "fiscal_year", "unit", "unit_name", "territory", "january", "february"
    )
    expected = [
        (2, 2026, 7, "East", None, None, Decimal("1200.5")),
        (3, 2025, None, "", None, None, None),
    ]
    assert_same_rows(typed_df.collect(), expected)
    skipped = read_published(spark, out, "skipped").select("path", "row_no").collect()
    assert_same_rows(
        skipped,
        [
            ("budgets/bad.xlsx", None),
            ("budgets/good.xlsx", 4),
            ("budgets/good.xlsx", 5),
        ],
    )


@pytest.mark.usefixtures("many_partitions")
def test_single_contract_statement_is_sorted_across_output_files(spark, odd_dir, out):
    statement_df = jobs.publish_rebate_statements(
        Tables(spark, odd_dir), out, RebateParameters(contract="K1")
    )
    assert_same_rows(
        statement_df.collect(),
        [
            row
            for row in run_reference_query("rebate_statement", odd_dir).rows
            if row[0] == "K1"
        ],
    )
    files = sorted(Path(out, "statements").glob("*.parquet"))
    sort_keys = [
        key for file in files for key in pq.read_table(file)["sort_no"].to_pylist()
    ]
    assert len(files) > 1 and sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_approx_distinct_customers_is_within_tolerance_of_exact_counts(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    approx_rows = sorted(queries.approx_distinct_customers(spark, data_dir).collect())
    exact_rows = sorted(run_reference_query("exact_customer_counts", data_dir).rows)
    assert [row[:4] for row in approx_rows] == [row[:4] for row in exact_rows]
    for actual, expected in zip(approx_rows, exact_rows):
        assert actual[4:] == pytest.approx(expected[4:], rel=0.05)


def test_forecast_outperforms_mean_baseline_on_holdout_weeks(spark, sample_dir, out):
    rows = jobs.publish_demand_forecast(Tables(spark, sample_dir), out).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        run_reference_query("demand_and_baseline", sample_dir).rows,
    )
    assert all(math.isfinite(row.forecast_sy) and row.forecast_sy >= 0 for row in rows)
    styles = {row.style for row in rows}

    def compute_mean_rmse(column):
        squared_errors = dict.fromkeys(styles, 0.0)
        for row in rows:
            squared_errors[row.style] += (row[column] - float(row.actual_sy)) ** 2
        return sum(math.sqrt(total / 20) for total in squared_errors.values()) / len(
            styles
        )

    notes = read_manifest(spark, out)["notes"]
    assert notes["model_error"] == pytest.approx(compute_mean_rmse("forecast_sy"))
    assert notes["baseline_error"] == pytest.approx(compute_mean_rmse("baseline_sy"))
    assert notes["model_error"] < notes["baseline_error"]


def test_forecast_ignores_orders_after_training_period(spark, odd_dir):
    parameters = ForecastParameters()
    lines_df = Tables(spark, odd_dir).order_lines

    def run_forecast(order_lines_df):
        demand_df = forecasting.aggregate_weekly_demand(
            order_lines_df, parameters.start
        )
        model = forecasting.fit_smoothing(demand_df, parameters)
        return sorted(
            forecasting.forecast_demand(demand_df, model).drop("actual_sy").collect()
        )

    assert run_forecast(lines_df) == run_forecast(
        lines_df.where(F.col("entry_day") < to_day_serial("2025-08-31"))
    )
