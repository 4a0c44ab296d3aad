"""Test queries on manually maintained inbox files against plain Python reference implementations."""

import csv
import io
import json
import re
import zipfile
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import accumulate
from xml.dom import minidom

import pytest

from millrace.functions.text import WHITESPACE_CHARS
from millrace.plans.payroll import queries as payroll
from millrace.plans.sales import queries as sales
from millrace.plans.settings import queries as settings
from millrace.plans.settings.documents import SettingsTemplate
from millrace.plans.stock import queries as stock
from tests.comparison import assert_same_rows, connect, run_reference_query

SHEETS = {
    "rosters": ("FULL MONTH LIST", 11),
    "positions": ("Position Report", 3),
    "budgets": ("Sheet1", 1),
}
ROSTER_HEADERS = [
    "Subscriber ID",
    "Client ID",
    "Last Name",
    "First Name",
    "Billing Tier",
    "Plan",
    "Rate",
]


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def files(data_dir, folder, extensions):
    cursor = connect(data_dir).execute(
        "SELECT path, content FROM inbox_files WHERE NOT hidden"
    )
    pattern = re.compile(rf"{folder}/.*\.({extensions})", re.IGNORECASE)
    return [
        (path, content)
        for path, content in cursor.fetchall()
        if pattern.fullmatch(path)
    ]


def read_grid(content, sheet):
    """Return non-empty cells by row and column number, or None for a non-ZIP file or missing sheet."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def get_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    sheet_rel_ids = {
        s.getAttribute("name"): s.getAttribute("r:id")
        for s in find_elements("xl/workbook.xml", "sheet")
    }
    if sheet not in sheet_rel_ids:
        return None
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    target = next(
        r.getAttribute("Target")
        for r in relationships
        if r.getAttribute("Id") == sheet_rel_ids[sheet]
    )
    string_parts = [
        part for part in archive.namelist() if part.lower().endswith("strings.xml")
    ]
    shared_strings = [
        get_text(item, "t")
        for part in string_parts
        for item in find_elements(part, "si")
    ]
    grid = defaultdict(dict)
    for cell in find_elements(f"xl/{target}", "c"):
        letters, row = re.fullmatch(r"([A-Z]+)(\d+)", cell.getAttribute("r")).groups()
        column = sum(
            (ord(letter) - 64) * 26**n for n, letter in enumerate(reversed(letters))
        )
        value = get_text(cell, "v") + get_text(cell, "t")
        value = (
            shared_strings[int(value)] if cell.getAttribute("t") == "s" else value
        ).strip(WHITESPACE_CHARS)
        if value:
            grid[int(row)][column] = value
    return grid


def read_sheet_rows(data_dir, folder):
    """Yield (path, row number, header, cells) for each row below the header row."""
    sheet, header_row = SHEETS[folder]
    for path, content in files(data_dir, folder, "xls[xmb]?"):
        grid = read_grid(content, sheet) or {}
        for row_no, cells in grid.items():
            if row_no > header_row:
                yield path, row_no, grid.get(header_row, {}), cells


def get_cell_by_header(header, cells, name, use=0):
    columns = [column for column in sorted(header) if header[column] == name]
    return cells.get(columns[use], "") if len(columns) > use else ""


def number(text):
    normalized = text.strip(WHITESPACE_CHARS).replace(",", "")
    if re.fullmatch(r"[+-]?[0-9]{1,15}(\.[0-9]+)?", normalized):
        return Decimal(normalized).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return None


def parse_integer(text):
    value = number(text)
    return int(value) if value is not None and value % 1 == 0 else None


@pytest.fixture(scope="module")
def roster(data_dir):
    rows = []
    for path, content in files(data_dir, "rosters", "xls[xmb]?"):
        header = (read_grid(content, "FULL MONTH LIST") or {}).get(11, {})
        if not set(ROSTER_HEADERS) <= set(header.values()):
            rows.append((f"<PARSE FAILED> {path}", *[None] * 8))
    for path, row_no, header, cells in read_sheet_rows(data_dir, "rosters"):
        *text_fields, rate = (
            get_cell_by_header(header, cells, name) for name in ROSTER_HEADERS
        )
        if set(ROSTER_HEADERS) <= set(header.values()) and text_fields[0]:
            rows.append((path, row_no, *text_fields, number(rate)))
    return rows


@pytest.fixture(scope="module")
def dropping(data_dir):
    rows = []
    for path, row_no, header, cells in read_sheet_rows(data_dir, "positions"):
        if get_cell_by_header(header, cells, "Active/Drop") == "DROPPING":
            sku_parts = [
                part.strip(WHITESPACE_CHARS)
                for part in get_cell_by_header(header, cells, "SKU").split("-")
            ]
            style, size, backing, color = (sku_parts + [""] * 3)[:4]
            names = [
                get_cell_by_header(header, cells, name)
                for name in ["Vendor", "Collection Name", "Color Name"]
            ]
            rows.append(
                (path, row_no, style, color, size, backing, *names, cells.get(1, ""))
            )
    return rows


@pytest.fixture(scope="module")
def ledger(data_dir):
    rows = []
    for path, row_no, header, cells in read_sheet_rows(data_dir, "budgets"):
        int_headers = ["FY", "Business Unit", "Obj Acct", "CAT 11"]
        year, unit, account, territory = (
            parse_integer(get_cell_by_header(header, cells, name))
            for name in int_headers
        )
        text_fields = get_cell_by_header(
            header, cells, "Business Unit", use=1
        ), get_cell_by_header(header, cells, "Description")
        monthly_amounts = [
            number(get_cell_by_header(header, cells, f"Net Posting {n:02d}"))
            for n in range(1, 13)
        ]
        if year is not None and 1900 <= year <= 2999:
            rows.append(
                (
                    path,
                    row_no,
                    year,
                    unit,
                    text_fields[0],
                    account,
                    text_fields[1],
                    territory,
                    *monthly_amounts,
                )
            )
    return rows


@pytest.fixture(scope="module")
def leaves(data_dir):
    """Map each settings file to its flattened (dotted name, value) pairs, or None if rejected."""

    def flatten(value, key_path):
        if isinstance(value, list):
            raise ValueError("an array")
        if isinstance(value, dict):
            return [
                leaf
                for key, child in value.items()
                for leaf in flatten(child, [*key_path, key])
            ]
        return [(".".join(key_path), value)]

    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("a repeated name")
        return dict(pairs)

    documents = {}
    for path, content in files(data_dir, "settings", "json"):
        try:
            documents[path] = flatten(
                json.loads(content, object_pairs_hook=reject_duplicate_keys), []
            )
        except ValueError:
            documents[path] = None
    return documents


def test_billing_roster(spark, data_dir, roster):
    assert any(row[1] is None for row in roster)
    assert_same_rows(payroll.billing_roster_load(spark, data_dir).collect(), roster)


@pytest.fixture(scope="module")
def exported(data_dir):
    headers = ["Tax ID", "Employee", "Plan ID", "Name", "Option", "Description"]
    return [
        (path, *((record.get(name) or "").strip(WHITESPACE_CHARS) for name in headers))
        for path, content in files(data_dir, "enrollment", "csv")
        for record in csv.DictReader(io.StringIO(content.decode("cp1252"), newline=""))
    ]


def test_enrollment_exports(spark, data_dir, exported):
    expected = [
        (*r[:2], int(r[2]) if r[2].isdigit() else None, *r[3:]) for r in exported
    ]
    assert_same_rows(
        payroll.enrollment_export_load(spark, data_dir).collect(), expected
    )


def test_enrollment_audit(spark, data_dir, roster, exported):
    enrolled = [row[1:] for row in exported]
    billed = [(row[3], row[6], row[8]) for row in roster if row[1]]
    matched_ids = {row[0] for row in billed} & {row[0] for row in enrolled} - {""}
    expected = [
        (b[0], "both", *b[1:], *e[1:])
        for b in billed
        for e in enrolled
        if b[0] == e[0] != ""
    ]
    expected += [
        (b[0], "billed only", *b[1:], *[None] * 5)
        for b in billed
        if b[0] not in matched_ids
    ]
    expected += [
        (e[0], "enrolled only", None, None, *e[1:])
        for e in enrolled
        if e[0] not in matched_ids
    ]
    assert_same_rows(payroll.enrollment_audit(spark, data_dir).collect(), expected)


def test_dropping_skus(spark, data_dir, dropping):
    assert_same_rows(stock.dropping_skus(spark, data_dir).collect(), dropping)


def test_drop_report(spark, data_dir, dropping):
    availability_by_sku = {
        row[:4]: row[4:]
        for row in run_reference_query("hard_floor_availability", data_dir).rows
    }
    expected = [
        (*row[:8], *availability_by_sku.get(row[2:6], [0.0] * 5)) for row in dropping
    ]
    assert_same_rows(stock.drop_report(spark, data_dir).collect(), expected)


def test_monthly_budget(spark, data_dir, ledger):
    assert_same_rows(sales.monthly_budget_load(spark, data_dir).collect(), ledger)


def test_sales_vs_budget(spark, data_dir, ledger):
    totals = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for row in ledger:
        for month, amount in enumerate(row[8:], 1):
            totals[row[7] or 0, row[2]][month][1] += amount or 0
    for territory, year, month, amount in run_reference_query(
        "monthly_sales", data_dir
    ).rows:
        totals[territory, year][month][0] += amount
    expected = []
    for key, monthly_totals in totals.items():
        sorted_months = sorted(monthly_totals.items())
        ytd_variances = accumulate(
            actual - budget for _, (actual, budget) in sorted_months
        )
        for (month, (actual, budget)), ytd_variance in zip(
            sorted_months, ytd_variances
        ):
            attainment = float(actual / budget) if budget else None
            expected.append(
                (*key, month, actual, budget, actual - budget, attainment, ytd_variance)
            )
    assert_same_rows(sales.sales_vs_budget(spark, data_dir).collect(), expected)


def test_settings_flatten(spark, data_dir, leaves):
    def to_typed_fields(value):
        if value is None or isinstance(value, str):
            return "null" if value is None else "string", value, None
        is_boolean = isinstance(value, bool)
        return (
            (
                "boolean",
                json.dumps(value),
                None,
            )
            if is_boolean
            else ("number", None, float(value))
        )

    expected = []
    for path, document in leaves.items():
        if document is None:
            expected.append((path, None, None, "rejected", None, None))
        for name, value in document or []:
            expected.append((path, *name.rpartition(".")[::2], *to_typed_fields(value)))
    assert_same_rows(settings.settings_flatten(spark, data_dir).collect(), expected)


def test_settings_validate(spark, data_dir, leaves):
    template = dict(SettingsTemplate().settings)

    def matches_type(value, expected_type):
        normalized = (
            value.strip(WHITESPACE_CHARS).lower() if isinstance(value, str) else None
        )
        return {
            "number": type(value) in (int, float)
            or number(normalized or "") is not None,
            "boolean": value in (0, 1)
            or normalized
            in (
                "true",
                "false",
                "yes",
                "no",
                "y",
                "n",
                "1",
                "0",
            ),
            "null": value is None or normalized in ("", "null"),
        }.get(expected_type, True)

    expected = {
        (path, "", "rejected") for path, document in leaves.items() if document is None
    }
    for path, document in leaves.items():
        if document is not None:
            name_counts = Counter(name for name, _ in document)
            expected |= {
                (path, name, "missing") for name in template if not name_counts[name]
            }
            expected |= {
                (path, name, "unexpected")
                for name in name_counts
                if name not in template
            }
            expected |= {
                (path, name, "duplicate")
                for name in name_counts
                if name_counts[name] > 1
            }
            expected |= {
                (path, n, "mistyped")
                for n, v in document
                if not matches_type(v, template.get(n))
            }
    assert_same_rows(settings.settings_validate(spark, data_dir).collect(), expected)
