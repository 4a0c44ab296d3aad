"""Payroll queries. Each reads a folder of source tables and uses the default parameters."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.payroll import jobs, overtime, pay_data
from millrace.plans.payroll.pay_data import PayDataParameters
from millrace.sources.tables import Tables
from millrace.workspace import new_run_folder


def overtime_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the premium portion of each paycheck's overtime and double-time pay."""
    return overtime.compute_paycheck_premiums(Tables(spark, data_dir).pay_lines)


def overtime_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's annual overtime premium per company, with the tax ID masked."""
    return jobs.publish_overtime_statements(
        Tables(spark, data_dir), new_run_folder(spark, "overtime")
    )


def pay_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify paychecks that imply more than one base hourly rate."""
    return overtime.audit_rates(Tables(spark, data_dir).pay_lines)


def pay_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pay lines with their reporting establishment and snapshot date flag."""
    return pay_data.line_detail(Tables(spark, data_dir).pay_lines, PayDataParameters())


def employee_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paycheck count, hours, pay band and exempt status of each rostered employee."""
    return pay_data.summarize_employees(
        Tables(spark, data_dir).pay_lines, PayDataParameters()
    )


def pay_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount, hours and hourly pay by establishment, job, demographic group and pay band."""
    return jobs.publish_pay_data_report(
        Tables(spark, data_dir), new_run_folder(spark, "pay-data")
    )


def state_pay_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pay data report with state job and demographic codes and establishment addresses."""
    return jobs.publish_state_filing(
        Tables(spark, data_dir), new_run_folder(spark, "state-filing")
    )


def approx_pay_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate hourly pay quantiles per job and sex."""
    return pay_data.estimate_rate_quantiles(Tables(spark, data_dir).pay_lines)


def retirement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's retirement contributions and eligible pay to date."""
    return jobs.publish_retirement_summary(
        Tables(spark, data_dir), new_run_folder(spark, "retirement")
    )


def deduction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return benefit deductions by plan and option, with subtotals."""
    return jobs.publish_deduction_summary(
        Tables(spark, data_dir), new_run_folder(spark, "deductions")
    )


def billing_roster_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the insurer's premium workbooks into one table, with a marker for each unreadable file."""
    tables = Tables(spark, data_dir).with_inbox_files("rosters")
    return jobs.load_billing_rosters(tables, new_run_folder(spark, "rosters"))


def enrollment_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the enrollment exports (Windows-1252 CSV files) into one typed table."""
    tables = Tables(spark, data_dir).with_inbox_files("enrollment")
    return jobs.load_enrollment_exports(
        tables, new_run_folder(spark, "enrollment-exports")
    )


def enrollment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the billing rosters against the enrollment exports."""
    tables = Tables(spark, data_dir).with_inbox_files("rosters", "enrollment")
    return jobs.audit_enrollment(tables, new_run_folder(spark, "enrollment"))
