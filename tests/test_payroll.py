"""Payroll tests with hand-calculated results. Employees, tax IDs and corrupt files are synthetic."""

from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal

import pytest

from millrace.operators.joins import Band
from millrace.plans.payroll import jobs, overtime, queries
from millrace.plans.payroll.benefits import BenefitPlan, DeductionParameters
from millrace.plans.payroll.enrollment import ROSTER_HEADERS
from millrace.plans.payroll.pay_data import PayDataParameters, Plant
from millrace.sources.publication import read_manifest, read_published
from millrace.sources.tables import Tables
from tests.builders import make_workbook
from tests.comparison import assert_same_rows, run_reference_query


def make_payroll_line(pay_code, hours, gross, employee=1, **overrides):
    pay_fields = {
        "pay_code": pay_code,
        "hours_paid": hours,
        "hours_worked": hours,
        "gross": gross,
    }
    employee_fields = {"employee": employee, "name": "Made Up", "tax_id": "X00001234"}
    return pay_fields | employee_fields | {"check_date": date(2025, 6, 6)} | overrides


def read_published_text(spark, output_dir):
    outputs = read_manifest(spark, output_dir)["outputs"]
    return str([read_published(spark, output_dir, name).collect() for name in outputs])


def test_premium_is_one_third_of_overtime_and_one_quarter_of_double_time(
    spark, mill, out
):
    lines = [
        make_payroll_line(1, 40, 800),
        make_payroll_line(100, 6, 180),
        make_payroll_line(102, 2, 80),
        make_payroll_line(102, 0, 0.1, employee=2),
    ]
    statements_df = jobs.publish_overtime_statements(mill(pay_lines=lines), out)
    rows = statements_df.select(
        "employee", "tax_id_last4", "tax_year", "premium"
    ).collect()
    assert_same_rows(rows, [(1, "1234", 2025, 80), (2, "1234", 2025, Decimal("0.02"))])
    assert "X00001234" not in read_published_text(spark, out)


def test_rate_audit_rounds_half_to_even_with_custom_multipliers(mill):
    lines = [
        make_payroll_line(1, 2, 20.01),
        make_payroll_line(9, 1, 30),
        make_payroll_line(1, 2, 20.03, employee=2),
        make_payroll_line(9, 1, 30, employee=2),
    ]
    audit_df = overtime.audit_rates(mill(pay_lines=lines).pay_lines, {1: 1, 9: 3})
    rows = audit_df.select(
        "employee", "status", "paid_rate", "rate_difference"
    ).collect()
    assert_same_rows(
        rows, [(1, "single", 10, 0), (2, "Multiple Rates", None, Decimal("0.02"))]
    )


def test_pay_data_report_applies_parameters_and_omits_names_and_tax_ids(
    spark, mill, out
):
    employee_fields = {"unit": 7, "on_roster": "Y", "pay_freq": "W", "sex": "F"}
    lines = [
        make_payroll_line(1, 100, 0, n, job_code=n, wages=wages, **employee_fields)
        for n, wages in enumerate([1000, 2000, 6000], 1)
    ]
    parameters = PayDataParameters(
        plants=(Plant(7, "North"),),
        weekly_snapshot=date(2025, 6, 6),
        pay_bands=(Band(9, 0),),
    )
    tables = mill(pay_lines=lines)
    report_df = jobs.publish_pay_data_report(tables, out, parameters)
    groups_df = report_df.select("establishment", "pay_band", "establishment_total")
    assert groups_df.collect() == [("North", 9, 3)] * 3
    assert {
        row.on_snapshot for row in read_published(spark, out, "line_detail").collect()
    } == {"Y"}
    published_text = read_published_text(spark, out)
    assert "Made Up" not in published_text and "1234" not in published_text


def test_state_filing_groups_employees_by_state_codes_and_rounds_half_to_even(
    spark, mill, out
):
    employees = [
        (1, 60, 100, 1000),
        (2, 60, 100, 2000),
        (3, 60, 100, 6000),
        (5, 22, 2.5, 25.0001),
    ]
    employees += [(6, 22, 2, 20.0005)]
    tables = mill(
        pay_lines=[
            make_payroll_line(
                1,
                hours,
                0,
                job,
                job_code=job,
                unit=unit,
                wages=wages,
                sex="F",
                on_roster="Y",
            )
            for job, unit, hours, wages in employees
        ],
        job_categories=[
            {"job_code": job, "job_category": category}
            for job, category in [(1, 7), (1, 9), (2, 7), (3, 7), (6, None)]
        ],
        demographic_codes=[
            {"sex": "f", "demo_code": "no"},
            {"sex": " F", "demo_code": "A10 "},
        ],
        establishments=[
            {"establishment": "Plant 60 ", "zip": code} for code in ("00501", "later")
        ],
    )
    columns = [
        "zip",
        "job_category",
        "demo_code",
        "employees",
        "hours",
        "mean_rate",
        "median_rate",
    ]
    assert_same_rows(
        jobs.publish_state_filing(tables, out).select(columns).collect(),
        [
            ("00501", 7, "A10", 3, 300, 30.0, 20.0),
            (None, None, "A10", 1, 2, 10.0, 10.0),
            (None, 0, "A10", 1, 2, 10.0002, 10.0002),
        ],
    )
    missing_keys_df = read_published(spark, out, "lookup_gaps").select(
        "lookup", "job_code", "establishment"
    )
    expected = [("job_categories", 5, ""), ("establishments", None, "Plant 22")]
    assert_same_rows(missing_keys_df.collect(), expected)
    assert "Made Up" not in read_published_text(spark, out)


def test_enrollment_exports_cast_types_and_preserve_non_ascii_text(
    spark, empty_dir, tmp_path, out
):
    tables = Tables(spark, empty_dir, str(tmp_path / "inbox"))
    assert ("employee", "bigint") in jobs.load_enrollment_exports(tables, out).dtypes
    (tmp_path / "inbox/enrollment").mkdir(parents=True)
    content = b' Employee,Name,Name\n007,"\x80\r\n\x81",b,c\r\n\n+1\n' + b"1" * 19
    (tmp_path / "inbox/enrollment/_late.CSV").write_bytes(content)
    loaded_df = jobs.load_enrollment_exports(tables, out).select(
        "tax_id", "employee", "name"
    )
    assert_same_rows(
        loaded_df.collect(), [("", 7, "€\r\n\ufffd"), *[("", None, "")] * 2]
    )


def test_deductions_follow_configured_plan_order(mill, out):
    lines = [
        {"employee": 1, "plan": plan, "amount": 5}
        for plan in ["A", "B", "B", "C", "unlisted"]
    ]
    plans = (
        BenefitPlan("C", "second"),
        BenefitPlan("B", "first"),
        BenefitPlan("A", "first"),
    )
    report_df = jobs.publish_deduction_summary(
        mill(pay_lines=lines), out, DeductionParameters(plans)
    )
    rows = report_df.select("sort_no", "plan", "amount").collect()
    assert rows == [(1, "C", 5), (2, None, 5), (3, "B", 10), (4, "A", 5), (5, None, 15)]


def test_blank_ids_never_match_and_unreadable_rosters_are_reported(spark, mill, out):
    def make_roster(header, *rows):
        return make_workbook({"FULL MONTH LIST": [*[[]] * 10, header, *rows]})

    header = list(ROSTER_HEADERS.values())
    files = {
        "rosters/good.xlsx": make_roster(
            header, [1, "X1"], [2, "X1"], [3, " "], [None, "footer"]
        ),
        "rosters/no rate.xlsx": make_roster(header[:-1], [4, "X2"]),
        "rosters/empty.xlsx": b"",
        "enrollment/a.csv": b"Tax ID,Employee\r\nX1,1\r\n,2\r\nx1,3\r\n",
    }
    tables = mill(
        inbox_files=[
            {"path": path, "content": content} for path, content in files.items()
        ]
    )
    audit_df = jobs.audit_enrollment(
        tables.with_inbox_files("rosters", "enrollment"), out
    )
    assert_same_rows(
        audit_df.select("id", "status", "description").collect(),
        [("X1", "both", "")] * 2
        + [
            ("", "billed only", None),
            ("", "enrolled only", ""),
            ("x1", "enrolled only", ""),
        ],
    )
    assert dict(read_published(spark, out, "unreadable_rosters").collect()) == {
        "rosters/no rate.xlsx": "no column named Rate",
        "rosters/empty.xlsx": "not a readable workbook",
    }


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_approx_quantile_rank_error_is_within_one_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rates = {
        row[:2]: row[2]
        for row in run_reference_query("regular_hourly_rates", data_dir).rows
    }
    estimates = queries.approx_pay_rate_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.lines for row in estimates} == {
        key: len(r) for key, r in rates.items()
    }
    for row in estimates:
        for quantile, estimate in zip([0.1, 0.5, 0.9], row[3:]):
            assert (
                bisect_left(rates[row[:2]], estimate * (1 - 1e-9)) / row.lines
                <= quantile + 0.01
            )
            assert (
                bisect_right(rates[row[:2]], estimate * (1 + 1e-9)) / row.lines
                >= quantile - 0.01
            )
