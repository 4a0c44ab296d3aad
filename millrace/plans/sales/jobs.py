"""Sales jobs that publish files. Each job returns its main result."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from millrace.model import DEFAULT_TODAY
from millrace.operators.reshape import build_date_spine
from millrace.plans.sales import (
    budgets,
    calendar,
    forecasting,
    orders,
    rebates,
    revenue,
)
from millrace.plans.sales.forecasting import ForecastParameters
from millrace.plans.sales.orders import OrderHistoryParameters
from millrace.plans.sales.rebates import RebateParameters
from millrace.sources.documents import get_readable_rows
from millrace.sources.publication import publishing, read_published
from millrace.sources.tables import Tables
from millrace.workspace import materialize


@dataclass(frozen=True)
class CalendarParameters:
    """The calendar's date range. Defaults to the years around the latest invoice."""

    first: date | None = None
    last: date | None = None
    today: date = DEFAULT_TODAY

    def __post_init__(self) -> None:
        if (self.first is None) != (self.last is None):
            raise ValueError("give both first and last, or neither")


def publish_calendar(
    tables: Tables,
    output_dir: str,
    parameters: CalendarParameters = CalendarParameters(),
) -> DataFrame:
    """Publish the fiscal date dimension for downstream jobs, and period flags relative to today."""
    with publishing(tables.spark, output_dir, parameters) as out:
        if parameters.first and parameters.last:
            days = build_date_spine(tables.spark, parameters.first, parameters.last)
        else:
            days = materialize(calendar.build_sales_date_spine(tables.invoice_lines))
        out.table("calendar", calendar.build_fiscal_calendar(days))
        out.table(
            "relative_periods",
            calendar.compute_relative_periods(days, parameters.today),
        )
    return read_published(tables.spark, output_dir, "calendar")


def publish_order_history(
    tables: Tables,
    output_dir: str,
    parameters: OrderHistoryParameters = OrderHistoryParameters(),
) -> DataFrame:
    """Publish the weekly order history used as input to the sales forecast."""
    with publishing(tables.spark, output_dir, parameters) as out:
        history = orders.build_order_history(
            tables.order_lines, tables.products, parameters
        )
        out.csv("order_history", history)
    return read_published(tables.spark, output_dir, "order_history")


def publish_daily_sales(tables: Tables, output_dir: str) -> DataFrame:
    """Publish the sales dashboard's source table, replacing the previous version."""
    with publishing(tables.spark, output_dir) as out:
        out.table("daily_sales", revenue.aggregate_daily_sales(tables.invoice_lines))
    return read_published(tables.spark, output_dir, "daily_sales")


def load_budgets(tables: Tables, output_dir: str) -> DataFrame:
    """Publish the budget workbooks as one typed ledger, and report the skipped files and rows."""
    with publishing(tables.spark, output_dir) as out:
        rows = materialize(budgets.read_budgets(tables.inbox("budgets")))
        out.table("ledger", get_readable_rows(rows))
        out.csv(
            "skipped",
            rows.where("problem IS NOT NULL").select("path", "row_no", "problem"),
        )
    return read_published(tables.spark, output_dir, "ledger")


def publish_rebate_statements(
    tables: Tables, output_dir: str, parameters: RebateParameters = RebateParameters()
) -> DataFrame:
    """Publish the rebate statements, sorted by ``contract`` and ``sort_no``."""
    with publishing(tables.spark, output_dir, parameters) as out:
        statements = rebates.build_rebate_statements(tables.invoice_lines, parameters)
        out.table("statements", statements.orderBy("contract", "sort_no"))
    return read_published(tables.spark, output_dir, "statements")


def publish_demand_forecast(
    tables: Tables,
    output_dir: str,
    parameters: ForecastParameters = ForecastParameters(),
) -> DataFrame:
    """Fit and publish the demand forecast, recording the hyperparameters and model and baseline RMSE."""
    with publishing(tables.spark, output_dir, parameters) as out:
        demand = materialize(
            forecasting.aggregate_weekly_demand(tables.order_lines, parameters.start)
        )
        model = forecasting.fit_smoothing(demand, parameters)
        forecast = materialize(forecasting.forecast_demand(demand, model))
        out.table("forecast", forecast)
        out.note(
            **model._asdict(),
            **forecasting.compute_forecast_rmse(forecast).first().asDict()
        )
    return forecast
