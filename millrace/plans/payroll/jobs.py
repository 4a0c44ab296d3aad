"""Payroll jobs that publish output files. Each job returns its primary output."""

from pyspark.sql import DataFrame

from millrace.plans.payroll import benefits, enrollment, overtime, pay_data
from millrace.plans.payroll.benefits import DeductionParameters
from millrace.plans.payroll.enrollment import ExportParameters
from millrace.plans.payroll.pay_data import PayDataParameters
from millrace.sources.documents import get_unreadable_files
from millrace.sources.publication import publishing, read_published
from millrace.sources.tables import Tables
from millrace.workspace import materialize


def publish_overtime_statements(tables: Tables, folder: str) -> DataFrame:
    """Publish per-paycheck premiums and yearly statements. Neither includes a full employee tax ID."""
    with publishing(tables.spark, folder) as publisher:
        premiums = materialize(overtime.compute_paycheck_premiums(tables.pay_lines))
        publisher.table("premiums", premiums)
        publisher.csv(
            "statements", overtime.build_yearly_statements(premiums, tables.pay_lines)
        )
    return read_published(tables.spark, folder, "statements")


def publish_pay_data_report(
    tables: Tables, folder: str, parameters: PayDataParameters = PayDataParameters()
) -> DataFrame:
    """Publish the pay data report with its supporting pay line and employee detail."""
    with publishing(tables.spark, folder, parameters) as publisher:
        pay_lines = materialize(
            pay_data.prefilter_pay_lines(tables.pay_lines, parameters)
        )
        publisher.table("line_detail", pay_data.line_detail(pay_lines, parameters))
        employees = materialize(pay_data.summarize_employees(pay_lines, parameters))
        publisher.table("employees", employees)
        publisher.csv("report", pay_data.build_group_report(employees, parameters))
    return read_published(tables.spark, folder, "report")


def publish_state_filing(
    tables: Tables, folder: str, parameters: PayDataParameters = PayDataParameters()
) -> DataFrame:
    """Publish the pay data report using state-defined codes, with each establishment's address.

    Also publish the coded employee records and any keys missing from the three lookup tables.
    """
    with publishing(tables.spark, folder, parameters) as publisher:
        employees = pay_data.summarize_employees(tables.pay_lines, parameters)
        code_lookups = tables.clean("job_categories"), tables.clean("demographic_codes")
        coded_employees = materialize(
            pay_data.add_state_codes(employees, *code_lookups)
        )
        publisher.table("employees", coded_employees)
        establishments = tables.clean("establishments")
        publisher.csv(
            "lookup_gaps", pay_data.lookup_gaps(coded_employees, establishments)
        )
        publisher.table(
            "filing",
            pay_data.build_state_filing(coded_employees, establishments, parameters),
        )
    return read_published(tables.spark, folder, "filing")


def publish_retirement_summary(tables: Tables, folder: str) -> DataFrame:
    """Publish each employee's retirement contributions to date."""
    with publishing(tables.spark, folder) as publisher:
        publisher.csv(
            "summary", benefits.summarize_retirement_contributions(tables.pay_lines)
        )
    return read_published(tables.spark, folder, "summary")


def publish_deduction_summary(
    tables: Tables, folder: str, parameters: DeductionParameters = DeductionParameters()
) -> DataFrame:
    """Publish the benefit deductions with their subtotals, in report order."""
    with publishing(tables.spark, folder, parameters) as publisher:
        report = benefits.summarize_deductions(tables.pay_lines, parameters)
        publisher.table("report", report.orderBy("sort_no"))
    return read_published(tables.spark, folder, "report")


def load_billing_rosters(tables: Tables, folder: str) -> DataFrame:
    """Publish the insurer's premium workbooks as one table, without failing on unreadable files."""
    with publishing(tables.spark, folder) as publisher:
        rosters = enrollment.read_rosters(tables.inbox("rosters"))
        publisher.table("roster", enrollment.format_combined_roster(rosters))
    return read_published(tables.spark, folder, "roster")


def load_enrollment_exports(
    tables: Tables, folder: str, parameters: ExportParameters = ExportParameters()
) -> DataFrame:
    """Publish a folder of CSV exports as one typed table, and list the unreadable files."""
    with publishing(tables.spark, folder, parameters) as publisher:
        records = materialize(
            enrollment.read_exports(tables.inbox(parameters.folder), parameters)
        )
        publisher.table(
            "enrollment", enrollment.cast_export_columns(records, parameters.columns)
        )
        publisher.csv("unreadable", get_unreadable_files(records))
    return read_published(tables.spark, folder, "enrollment")


def audit_enrollment(tables: Tables, folder: str) -> DataFrame:
    """Publish the billing and enrollment reconciliation, and list the unreadable rosters."""
    with publishing(tables.spark, folder) as publisher:
        rosters = materialize(enrollment.read_rosters(tables.inbox("rosters")))
        publisher.csv("unreadable_rosters", get_unreadable_files(rosters))
        enrolled = materialize(enrollment.read_enrollment(tables.inbox("enrollment")))
        publisher.table(
            "comparison", enrollment.reconcile_enrollment(rosters, enrolled)
        )
    return read_published(tables.spark, folder, "comparison")
