"""Calendar and sales queries. Each reads a folder of source tables and uses the default parameters."""

from pyspark.sql import DataFrame, SparkSession

from millrace.model import DEFAULT_TODAY
from millrace.plans.sales import budgets, calendar, jobs, orders, revenue
from millrace.sources.documents import get_readable_rows
from millrace.sources.tables import Tables
from millrace.workspace import new_run_folder


def fiscal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-4-4 date dimension for the years around the latest invoice."""
    return jobs.publish_calendar(
        Tables(spark, data_dir), new_run_folder(spark, "calendar")
    )


def relative_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each calendar day with its period flags relative to today."""
    days = calendar.build_sales_date_spine(Tables(spark, data_dir).invoice_lines)
    return calendar.compute_relative_periods(days, DEFAULT_TODAY)


def order_history_26_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return square yards ordered per running-line SKU in each of the last 26 weeks."""
    return jobs.publish_order_history(
        Tables(spark, data_dir), new_run_folder(spark, "order-history")
    )


def order_cube_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders by product attributes and calendar week, with subtotals and a grand total."""
    tables = Tables(spark, data_dir)
    return orders.build_order_cube(tables.order_lines, tables.products)


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net sales by category, salesperson and day."""
    return jobs.publish_daily_sales(
        Tables(spark, data_dir), new_run_folder(spark, "daily-sales")
    )


def fiscal_sales_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare net sales across the current, prior, rolling and prior-year periods."""
    invoices = Tables(spark, data_dir).invoice_lines
    periods = calendar.compute_relative_periods(
        calendar.build_sales_date_spine(invoices), DEFAULT_TODAY
    )
    return revenue.compare_periods(invoices, periods)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct customers per brand and category."""
    return revenue.estimate_distinct_customers(Tables(spark, data_dir).invoice_lines)


def monthly_budget_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the budget workbooks into one typed ledger with a column per month."""
    return jobs.load_budgets(Tables(spark, data_dir), new_run_folder(spark, "budgets"))


def sales_vs_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare net sales to budget by territory and fiscal month."""
    tables = Tables(spark, data_dir)
    ledger = get_readable_rows(budgets.read_budgets(tables.inbox("budgets")))
    return budgets.compare_sales_to_budget(tables.invoice_lines, ledger)


def rebate_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's rebate accruals by customer, with customer totals."""
    return jobs.publish_rebate_statements(
        Tables(spark, data_dir), new_run_folder(spark, "rebates")
    )


def demand_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted 20-week forecast per style, with the baseline average and actual demand."""
    return jobs.publish_demand_forecast(
        Tables(spark, data_dir), new_run_folder(spark, "demand-model")
    )
