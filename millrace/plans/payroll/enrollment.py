"""Reconcile an insurer's billing rosters with enrollment records."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import parse_number
from millrace.operators.columns import derive, project, union_by_name
from millrace.operators.joins import split_full_join
from millrace.sources.documents import (
    csv_layout,
    read_rows,
    get_readable_rows,
    sheet_layout,
)

ROSTER_SHEET = sheet_layout("FULL MONTH LIST", skip_rows=10)

# Maps output column names to their headers in a premium workbook.
ROSTER_HEADERS = {
    "subscriber_id": "Subscriber ID",
    "client_id": "Client ID",
    "last_name": "Last Name",
    "first_name": "First Name",
    "tier": "Billing Tier",
    "plan": "Plan",
    "rate": "Rate",
}

PARSE_FAILURE_PREFIX = "<PARSE FAILED> "


class ExportColumn(NamedTuple):
    """An output column and its source header. The column is a string unless ``numeric`` is set."""

    name: str
    header: str
    numeric: bool = False


@dataclass(frozen=True)
class ExportParameters:
    """The inbox folder, file encoding and columns to read for enrollment exports."""

    folder: str = "enrollment"
    encoding: str = "cp1252"
    columns: tuple[ExportColumn, ...] = (
        ExportColumn("tax_id", "Tax ID"),
        ExportColumn("employee", "Employee", numeric=True),
        ExportColumn("plan", "Plan ID"),
        ExportColumn("name", "Name"),
        ExportColumn("plan_option", "Option"),
        ExportColumn("description", "Description"),
    )


def read_rosters(files: DataFrame) -> DataFrame:
    """Read subscribers from premium workbooks, with one ``problem`` row per unreadable workbook."""
    records = read_rows(files, ROSTER_SHEET, ROSTER_HEADERS, required=ROSTER_HEADERS)
    filtered_records = records.where("problem IS NOT NULL OR subscriber_id <> ''")
    return derive(filtered_records, rate=parse_number("rate"))


def format_combined_roster(rosters: DataFrame) -> DataFrame:
    """Format :func:`read_rosters` output for reporting, flagging parse failures in ``source_file``."""
    with_source_file = derive(
        rosters,
        source_file=f"IF(problem IS NULL, '', '{PARSE_FAILURE_PREFIX}') || path",
    )
    return with_source_file.select("source_file", "row_no", *ROSTER_HEADERS)


def read_exports(
    files: DataFrame, parameters: ExportParameters = ExportParameters()
) -> DataFrame:
    """Read CSV records as strings using each file's own header. Missing columns are left blank."""
    headers = {column.name: column.header for column in parameters.columns}
    return read_rows(files, csv_layout(parameters.encoding), headers).drop("row_no")


def cast_export_columns(
    records: DataFrame, columns: Sequence[ExportColumn]
) -> DataFrame:
    """Cast readable :func:`read_exports` rows. Numeric values that are not 1 to 18 digits become null."""
    digits_pattern = F.lit(r"^[0-9]{1,18}\z")
    numeric_columns = (column.name for column in columns if column.numeric)
    casts = {
        name: F.regexp_substr(name, digits_pattern).cast("bigint")
        for name in numeric_columns
    }
    return derive(get_readable_rows(records), **casts)


def read_enrollment(files: DataFrame) -> DataFrame:
    """Read enrollment records as strings, renaming ``tax_id`` to ``id``."""
    return (
        get_readable_rows(read_exports(files))
        .drop("path")
        .withColumnRenamed("tax_id", "id")
    )


def reconcile_enrollment(rosters: DataFrame, enrolled: DataFrame) -> DataFrame:
    """Full outer join billed and enrolled records on ``id``, flagging unmatched rows in ``status``.

    Both inputs are read several times, so they should be materialized.
    """
    billed = project(get_readable_rows(rosters), "tier", "rate", id="client_id")
    matched, billed_only, enrolled_only = split_full_join(billed, enrolled, "id")
    reconciled = union_by_name(
        derive(matched, status="'both'"),
        derive(billed_only, status="'billed only'"),
        derive(enrolled_only, status="'enrolled only'"),
    )
    return reconciled.select(
        "id", "status", "tier", "rate", *enrolled.drop("id").columns
    )
