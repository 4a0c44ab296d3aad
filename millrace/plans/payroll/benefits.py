"""Summaries of employee retirement contributions and benefit plan deductions."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import TOTAL_TYPE
from millrace.operators.aggregates import (
    distinct_count,
    first_non_null,
    subtotals,
    summarize,
)
from millrace.operators.columns import conform_to_schema, derive
from millrace.operators.ranking import add_row_number

RETIREMENT_CODE_RANGE = (7000, 7999)

DEDUCTIONS_SCHEMA = f"""
    sort_no bigint, row_type string, plan_group string, plan string, plan_option string,
    description string, amount {TOTAL_TYPE}, lines bigint"""


class BenefitPlan(NamedTuple):
    """A benefit plan and its subtotal group."""

    plan: str
    group: str


@dataclass(frozen=True)
class DeductionParameters:
    """The plans to include in the deduction report, in display order."""

    plans: tuple[BenefitPlan, ...] = (
        BenefitPlan("MED2", "Medical"),
        BenefitPlan("MED1", "Medical"),
        BenefitPlan("VIS1", "Ancillary"),
        BenefitPlan("DEN1", "Ancillary"),
        BenefitPlan("LIFE", "Life"),
    )

    def __post_init__(self) -> None:
        if not self.plans:
            raise ValueError("plans must list at least one plan")


def summarize_retirement_contributions(pay_lines: DataFrame) -> DataFrame:
    """Sum contributions and eligible pay to date per employee and plan, with the first non-null rate."""
    return summarize(
        pay_lines.where(F.col("pay_code").between(*RETIREMENT_CODE_RANGE)),
        ["employee", "name", "salary", "periods", "pay_code", "description"],
        rate=first_non_null("rate", order="trans_no") / 100,
        contribution=f"sum(amount)::{TOTAL_TYPE}",
        gross=f"sum(gross)::{TOTAL_TYPE}",
        checks=distinct_count("check_date"),
    )


def summarize_deductions(
    pay_lines: DataFrame, parameters: DeductionParameters
) -> DataFrame:
    """Aggregate deductions by plan, option and description, with a subtotal after each plan group."""
    plans, groups = (list(values) for values in zip(*parameters.plans))
    detail_keys = ["plan", "plan_option", "description"]
    plan_lines = pay_lines.where(F.col("plan").isin(plans))
    detail_totals = summarize(
        plan_lines, detail_keys, amount="sum(amount)", lines="count(*)"
    )
    plan_position = F.array_position(F.lit(plans), F.col("plan")).cast("int")
    report = subtotals(
        derive(
            detail_totals,
            place=plan_position,
            plan_group=F.element_at(F.lit(groups), plan_position),
        ),
        {"detail": ["plan_group", *detail_keys], "subtotal": ["plan_group"]},
        amount="sum(amount)",
        lines="sum(lines)",
        place="max(place)",
    )
    ranked = add_row_number(report, [], ["place", *map(F.asc_nulls_last, detail_keys)])
    return conform_to_schema(derive(ranked, row_type="level"), DEDUCTIONS_SCHEMA)
