"""Compute the premium portion of overtime pay, per paycheck and per year."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import (
    QUANTITY_TYPE,
    TOTAL_TYPE,
    Number,
    decimal_literal,
    safe_divide,
)
from millrace.operators.aggregates import mean_date, summarize, total
from millrace.operators.columns import conform_to_schema, derive, project
from millrace.operators.ranking import first_per_key

PAYCHECK_KEYS = ["employee", "company", "check_date", "period_end"]

# Pay codes for hours worked and their base rate multipliers.
REGULAR = 1
OVERTIME = (100, 101, 105)
DOUBLE_TIME = 102
RATE_MULTIPLIERS = {
    REGULAR: 1,
    **dict.fromkeys(OVERTIME, Decimal("1.5")),
    DOUBLE_TIME: 2,
}

FULL_WEEK_HOURS = 40

_PAYCHECK_FIELDS = "employee bigint, company string, check_date date, period_end date"

PREMIUMS_SCHEMA = f"""
    {_PAYCHECK_FIELDS}, hours_worked {TOTAL_TYPE}, ot_hours {TOTAL_TYPE}, dt_hours {TOTAL_TYPE}, ot_pay {TOTAL_TYPE},
    dt_pay {TOTAL_TYPE}, ot_adjustment {TOTAL_TYPE}, dt_adjustment {TOTAL_TYPE}, qualifying_hours {TOTAL_TYPE},
    premium double"""

RATE_AUDIT_SCHEMA = f"{_PAYCHECK_FIELDS}, status string, paid_rate {QUANTITY_TYPE}, rate_difference {QUANTITY_TYPE}"


def compute_paycheck_premiums(pay_lines: DataFrame) -> DataFrame:
    """Compute overtime (ot) and double-time (dt) hours, pay and ``premium`` per paycheck and period.

    The premium is the extra 50% of the base rate: a third of overtime pay and a quarter of
    double-time pay. Overtime pay is prorated by the share of its hours worked beyond a full
    workweek. Lines with zero hours worked are adjustments and are not prorated.
    """
    overtime_filter = f"pay_code IN {OVERTIME}"
    double_time_filter = f"pay_code = {DOUBLE_TIME}"
    paychecks = summarize(
        pay_lines.where(F.col("pay_code").isin(*RATE_MULTIPLIERS)),
        PAYCHECK_KEYS,
        hours_worked=total("hours_worked"),
        ot_hours=total("hours_paid", overtime_filter),
        dt_hours=total("hours_paid", double_time_filter),
        ot_pay=total("gross", f"{overtime_filter} AND hours_worked <> 0"),
        dt_pay=total("gross", f"{double_time_filter} AND hours_paid <> 0"),
        ot_adjustment=total("gross", f"{overtime_filter} AND hours_worked = 0"),
        dt_adjustment=total("gross", f"{double_time_filter} AND hours_worked = 0"),
    )
    premiums = derive(
        paychecks,
        qualifying_hours=f"greatest(hours_worked - {FULL_WEEK_HOURS}, 0) - dt_hours",
        qualifying_pay=safe_divide("qualifying_hours", "ot_hours", on_zero=0)
        * F.col("ot_pay"),
        premium="(qualifying_pay + ot_adjustment) / 3 + (dt_pay + dt_adjustment)::double / 4",
    )
    return conform_to_schema(premiums, PREMIUMS_SCHEMA)


def build_yearly_statements(premiums: DataFrame, pay_lines: DataFrame) -> DataFrame:
    """Sum premiums per employee and company, rounded to the nearest cent.

    Only the last four digits of the employee's tax ID are included. All statements share one
    ``tax_year``, derived by averaging their mean check dates.
    """
    employee_keys = ["employee", "company"]
    yearly_totals = summarize(
        premiums,
        employee_keys,
        premium="sum(premium::decimal(28,12))",
        paid_on=mean_date("check_date"),
    )
    employee_details = first_per_key(pay_lines, employee_keys, ["trans_no"])
    return project(
        yearly_totals.join(employee_details, employee_keys),
        *employee_keys,
        "name",
        "company_tax_id",
        tax_id_last4="right(tax_id, 4)",
        tax_year=yearly_totals.select(F.year(mean_date("paid_on"))).scalar(),
        # Round to six decimal places first so that thirds summing to half a cent are an exact tie.
        premium=f"bround(bround(premium, 6), 2)::{QUANTITY_TYPE}",
    )


def audit_rates(
    pay_lines: DataFrame, multipliers: Mapping[int, Number] = RATE_MULTIPLIERS
) -> DataFrame:
    """Check whether the lines for each paycheck and period imply one base hourly rate, several or none."""
    pay_code = F.col("pay_code")
    multiplier = F.coalesce(
        *(
            F.when(pay_code == key, decimal_literal(value))
            for key, value in multipliers.items()
        )
    )
    base_rate = F.bround(
        F.abs(F.try_divide("gross", F.col("hours_worked") * multiplier)), 2
    )
    lines_with_rate = derive(
        pay_lines.where(pay_code.isin(*multipliers)), rate=base_rate
    )
    rate_audit = derive(
        summarize(
            lines_with_rate, PAYCHECK_KEYS, lowest="min(rate)", highest="max(rate)"
        ),
        status="""CASE WHEN lowest IS NULL THEN 'none' WHEN lowest = highest THEN 'single'
                       ELSE 'Multiple Rates' END""",
        paid_rate="IF(lowest = highest, lowest, NULL)",
        rate_difference="highest - lowest",
    )
    return conform_to_schema(rate_audit, RATE_AUDIT_SCHEMA)
