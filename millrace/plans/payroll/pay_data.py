"""The annual state pay data report: pay lines aggregated by employee, then by reporting group."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import (
    QUANTITY_TYPE,
    TOTAL_TYPE,
    decimal_literal,
    safe_divide,
)
from millrace.operators.aggregates import distinct_count, summarize, totals
from millrace.operators.columns import conform_to_schema, derive, project, union_by_name
from millrace.operators.joins import (
    Band,
    get_band_label,
    flag_matches,
    join_null_safe,
    semi_join,
)
from millrace.operators.ranking import compute_exact_median, join_first_match

MAX_WEEKS = 53

# Sales workers do not record hours, so each twice-monthly paycheck is credited with this many.
SALES_JOB = "Sales Workers"
SALES_HOURS_PER_CHECK = Decimal("86.67")

# Annual wage bands. Wages that fall between two bands, such as 19999.50, match neither.
PAY_BANDS = (
    Band(1, 0, 19999),
    Band(2, 20000, 39999),
    Band(3, 40000, 59999),
    Band(4, 60000, 99999),
    Band(5, 100000),
)

REPORT_GROUP_KEYS = [
    "establishment",
    "job_code",
    "sex",
    "ethnicity_code",
    "pay_band",
    "status",
]

EMPLOYEES_SCHEMA = f"""
    employee bigint, establishment string, job_code int, sex string, ethnicity_code int,
    status string, wages {QUANTITY_TYPE}, weeks int, paychecks bigint, hours {TOTAL_TYPE}, pay_band int"""

REPORT_SCHEMA = f"""
    establishment string, job_code int, sex string, ethnicity_code int, pay_band int, status string,
    employees bigint, weeks bigint, hours {TOTAL_TYPE}, mean_rate double, median_rate double,
    remote bigint, not_remote bigint, establishment_total bigint"""

FILING_SCHEMA = """
    establishment string, address_1 string, address_2 string, city string, state string, zip string,
    industry_code int, activity string, headquarters string, filed_last_year string,
    establishment_total bigint, job_category int, demo_code string, pay_band int, status string,
    employment_type string, employees bigint, hours bigint, weeks bigint, mean_rate double,
    median_rate double, not_remote bigint, remote bigint"""

# Filing columns that have the same value on every row.
FIXED_FILING_VALUES = {
    "headquarters": "No",
    "filed_last_year": "Yes",
    "employment_type": "Full-time",
}

# Employee attributes, taken from each employee's first pay line.
_EMPLOYEE_COLUMNS = [
    "job_code",
    "job_name",
    "sex",
    "ethnicity_code",
    "employment_status",
    "wages",
    "weeks",
]


class Plant(NamedTuple):
    """A business unit that is reported as an establishment."""

    unit: int
    name: str


@dataclass(frozen=True)
class PayDataParameters:
    """Report settings. Non-field employees in a plant's business unit are assigned to that plant.

    All other employees who live in ``state`` are assigned to the remote establishment.
    """

    plants: tuple[Plant, ...] = (Plant(60, "Plant 60"), Plant(22, "Plant 22"))
    field_job_codes: tuple[int, ...] = (4,)
    state: str = "CA"
    remote_establishment: str = "Remote CA"
    weekly_snapshot: date = date(2025, 12, 19)
    twice_monthly_snapshot: date = date(2025, 12, 15)
    pay_bands: tuple[Band, ...] = PAY_BANDS


def prefilter_pay_lines(
    pay_lines: DataFrame, parameters: PayDataParameters
) -> DataFrame:
    """Select the rows and columns used by :func:`line_detail` and :func:`summarize_employees`."""
    units = [unit for unit, _ in parameters.plants]
    in_scope = F.col("unit").isin(units) | (F.col("state") == parameters.state)
    return pay_lines.where(in_scope | (F.col("on_roster") == "Y")).select(
        "trans_no",
        "employee",
        "unit",
        "state",
        "on_roster",
        "pay_freq",
        "check_date",
        "hours_paid",
        *_EMPLOYEE_COLUMNS,
    )


def get_reportable_lines(
    pay_lines: DataFrame, parameters: PayDataParameters
) -> DataFrame:
    """Return the pay lines that map to an ``establishment``, with weeks capped at ``MAX_WEEKS``."""
    is_on_site = ~F.col("job_code").isin(*parameters.field_job_codes)
    establishment = F.coalesce(
        *(
            F.when(is_on_site & (F.col("unit") == unit), name)
            for unit, name in parameters.plants
        ),
        F.when(F.col("state") == parameters.state, parameters.remote_establishment),
    )
    assigned_lines = derive(
        pay_lines, establishment=establishment, weeks=f"least(weeks, {MAX_WEEKS})"
    )
    return assigned_lines.where("establishment IS NOT NULL")


def line_detail(pay_lines: DataFrame, parameters: PayDataParameters) -> DataFrame:
    """Return reportable lines, flagging employees paid on the snapshot date for their pay frequency."""
    lines = get_reportable_lines(pay_lines, parameters)
    weekly = parameters.weekly_snapshot
    twice_monthly = parameters.twice_monthly_snapshot
    frequency = F.col("pay_freq")
    snapshot_date = F.when(frequency == "W", weekly).when(
        frequency == "S", twice_monthly
    )
    snapshot_lines = lines.where(F.col("check_date").isin(weekly, twice_monthly))
    flagged_lines = flag_matches(
        derive(lines, snapshot=snapshot_date),
        project(snapshot_lines, "employee", snapshot="check_date"),
        ["employee", "snapshot"],
        "was_paid",
    )
    return project(
        flagged_lines,
        "trans_no",
        "employee",
        "establishment",
        "check_date",
        "hours_paid",
        "weeks",
        on_snapshot="IF(was_paid, 'Y', 'N')",
    )


def summarize_employees(
    pay_lines: DataFrame, parameters: PayDataParameters
) -> DataFrame:
    """Aggregate pay lines to one row per rostered employee and establishment.

    Wages and weeks are annual totals repeated on every line, so they are taken from the first line.
    """
    lines = get_reportable_lines(pay_lines, parameters)
    employee_keys = ["employee", "establishment"]
    employees = summarize(
        lines,
        employee_keys,
        paychecks=distinct_count("check_date"),
        hours="sum(hours_paid)",
        first=F.min_by(F.struct(*_EMPLOYEE_COLUMNS), "trans_no"),
    ).select("*", "first.*")
    imputed_hours = F.col("paychecks") * decimal_literal(SALES_HOURS_PER_CHECK)
    enriched_employees = derive(
        semi_join(employees, pay_lines.where("on_roster = 'Y'"), ["employee"]),
        hours=F.when(F.col("job_name") == SALES_JOB, imputed_hours).otherwise(
            F.col("hours")
        ),
        status="IF(employment_status = 'Salary Exempt', 'Exempt', 'Non-exempt')",
        pay_band=get_band_label("wages", parameters.pay_bands),
    )
    return conform_to_schema(enriched_employees, EMPLOYEES_SCHEMA)


def build_group_report(
    employees: DataFrame, parameters: PayDataParameters
) -> DataFrame:
    """Compute headcount, hours, and mean and median hourly pay per reporting group.

    The output contains no employee identifiers. ``employees`` is read three times, so it should be
    materialized.
    """
    return conform_to_schema(
        _compute_group_metrics(employees, REPORT_GROUP_KEYS, parameters), REPORT_SCHEMA
    )


def add_state_codes(
    employees: DataFrame, job_categories: DataFrame, demographic_codes: DataFrame
) -> DataFrame:
    """Add the state's ``job_category`` and ``demo_code``, or null where a lookup has no match."""
    coded_employees = join_first_match(
        employees, job_categories, ["job_code"], "rec_no"
    )
    coded_employees = join_first_match(
        coded_employees, demographic_codes, ["sex", "ethnicity_code"], "rec_no"
    )
    return coded_employees.select(*employees.columns, "job_category", "demo_code")


def lookup_gaps(coded_employees: DataFrame, establishments: DataFrame) -> DataFrame:
    """Return the keys missing from each ``lookup``, with the number of ``employees`` affected."""
    unmatched_employees = coded_employees.join(
        establishments, "establishment", "left_anti"
    )
    missing_keys = {
        "job_categories": coded_employees.where("job_category IS NULL").select(
            "job_code"
        ),
        "demographic_codes": coded_employees.where("demo_code IS NULL").select(
            "sex", "ethnicity_code"
        ),
        "establishments": unmatched_employees.select("establishment"),
    }
    keys = union_by_name(
        *(
            df.select(F.lit(name).alias("lookup"), "*")
            for name, df in missing_keys.items()
        )
    )
    return summarize(keys, keys.columns, employees="count(*)")


def build_state_filing(
    coded_employees: DataFrame, establishments: DataFrame, parameters: PayDataParameters
) -> DataFrame:
    """Compute the :func:`build_group_report` metrics by state code, rounded, with establishment addresses.

    Employees are regrouped because several internal codes may map to one state code. Rounding is
    half-even. ``coded_employees`` is read three times, so it should be materialized.
    """
    group_keys = ["establishment", "job_category", "demo_code", "pay_band", "status"]
    metrics = _compute_group_metrics(coded_employees, group_keys, parameters)
    # Cast to ten decimal places first so floating-point division error cannot change how a tie rounds.
    rates = {
        rate: f"bround({rate}::decimal(38,10), 4)"
        for rate in ("mean_rate", "median_rate")
    }
    constant_columns = {
        name: F.lit(value) for name, value in FIXED_FILING_VALUES.items()
    }
    rounded = derive(metrics, hours="bround(hours, 0)", **rates, **constant_columns)
    return conform_to_schema(
        join_first_match(rounded, establishments, ["establishment"], "rec_no"),
        FILING_SCHEMA,
    )


def estimate_rate_quantiles(pay_lines: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of regular hourly pay per job and sex.

    The relative rank error is at most ``1 / accuracy``. Only sketches are shuffled, so skew toward
    one job adds no cost.
    """
    regular_lines = pay_lines.where("pay_code = 1 AND hours_worked > 0 AND gross > 0")
    quantiles = F.percentile_approx(
        safe_divide("gross", "hours_worked"), [0.1, 0.5, 0.9], accuracy
    )
    group_quantiles = summarize(
        regular_lines, ["job_code", "sex"], lines="count(*)", rates=quantiles
    )
    return project(
        group_quantiles,
        "job_code",
        "sex",
        "lines",
        p10="rates[0]",
        p50="rates[1]",
        p90="rates[2]",
    )


def _compute_group_metrics(
    employees: DataFrame, keys: Sequence[str], parameters: PayDataParameters
) -> DataFrame:
    group_totals = summarize(
        employees,
        keys,
        employees="count(*)",
        **totals("weeks", "hours"),
        mean_rate=safe_divide("sum(wages)", "sum(hours)"),
    )
    rates = derive(employees, rate=safe_divide("wages", "hours"))
    metrics = join_null_safe(
        group_totals,
        compute_exact_median(rates, keys, "rate", "median_rate"),
        keys,
        "left",
    )
    # There is at most one row per configured establishment, so this is small enough to broadcast.
    headcounts = summarize(employees, ["establishment"], establishment_total="count(*)")
    is_remote = F.col("establishment") == parameters.remote_establishment
    return derive(
        metrics.join(F.broadcast(headcounts), "establishment"),
        remote=F.when(is_remote, F.col("employees")).otherwise(0),
        not_remote=F.when(~is_remote, F.col("employees")),
    )
