"""Builders for small source tables and files. All data is synthetic."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.functions.dates import date_to_serial
from millrace.operators.columns import schema_of
from millrace.sources.schemas import SCHEMAS

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Default values for non-nullable columns. Tests can override them.
_REQUIRED_DEFAULTS = {
    "order_lines": {"order_line": 1},
    "invoice_lines": {"line_no": 1},
    "floor_events": {"posted_at": datetime(2026, 1, 23)},
    "inbox_files": {"modified": datetime(2026, 1, 23), "hidden": False},
}


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write every source table to Parquet. Tables not passed in are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_table(path: Path, name: str, rows: Sequence[Mapping]) -> None:
    """Write one table. The first column defaults to a 1-based row number, nullable ones to null."""
    schema = to_arrow_schema(schema_of(SCHEMAS[name]))
    id_field = schema[0]
    records = []
    for row_number, row in enumerate(rows, 1):
        assert set(row) <= set(schema.names), set(row) - set(schema.names)
        row_id = row_number if pa.types.is_integer(id_field.type) else str(row_number)
        records.append(
            _floats_to_decimals(
                {id_field.name: row_id, **_REQUIRED_DEFAULTS.get(name, {}), **row}
            )
        )
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def sku(style: str, color: str = "001", size: str = "1200", back: str = "01") -> dict:
    """Return the four key columns of a SKU."""
    return {"style": style, "color": color, "size": size, "back": back}


def make_scan(code: str, at: str, **columns: object) -> dict:
    """Build a scan log row at an ISO timestamp, defaulting to machine M1 in the cutting warehouse."""
    timestamp = datetime.fromisoformat(at)
    time_columns = {
        "event_day": date_to_serial(timestamp.date()),
        "hhmmss": int(f"{timestamp:%H%M%S}"),
    }
    return {"code": code, "machine": "M1", "warehouse": "80", **time_columns, **columns}


def to_day_serial(iso_date: str) -> int:
    """Convert an ISO date to a day serial."""
    return date_to_serial(date.fromisoformat(iso_date))


def make_workbook(
    sheets: Mapping[str, Sequence[Sequence]], inline: bool = False
) -> bytes:
    """Build an XLSX workbook from rows of cell values, omitting None cells and empty rows."""
    shared_strings: dict[str, int] = {}

    def cell_xml(value: object, address: str) -> str:
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        if inline:
            return f'<c r="{address}" t="inlineStr"><is>{_text_xml(value)}</is></c>'
        return f'<c r="{address}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'

    def sheet_xml(rows: Sequence[Sequence]) -> str:
        return "".join(
            f'<row r="{r}">'
            + "".join(
                cell_xml(v, f"{_column_letters(c)}{r}")
                for c, v in enumerate(row)
                if v is not None
            )
            + "</row>"
            for r, row in enumerate(rows, 1)
            if row
        )

    sheet_data = {name: sheet_xml(rows) for name, rows in sheets.items()}
    return make_xlsx_package(
        sheet_data, "".join(f"<si>{_text_xml(text)}</si>" for text in shared_strings)
    )


def make_xlsx_package(sheet_data: Mapping[str, str], shared_items: str = "") -> bytes:
    """Build an XLSX workbook from raw sheet row XML and shared string XML."""
    numbered_sheets = list(enumerate(sheet_data, 1))
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="s{n}"/>' for n, name in numbered_sheets
    )
    parts = {
        "_rels/.rels": _relationships_xml(
            [("main", "officeDocument", "xl/workbook.xml")]
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            [
                (f"s{n}", "worksheet", f"worksheets/page{n}.xml")
                for n, _ in numbered_sheets
            ]
            + [("text", "sharedStrings", "/xl/strings.xml")]
        ),
        "xl/strings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_items}</sst>',
    }
    for n, name in numbered_sheets:
        rows_xml = f"<sheetData>{sheet_data[name]}</sheetData>"
        parts[f"xl/worksheets/page{n}.xml"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}">{rows_xml}</worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def _relationships_xml(relationships: Sequence[tuple[str, str, str]]) -> str:
    items = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    return f"<Relationships>{items}</Relationships>"


def _text_xml(value: str) -> str:
    return f'<t xml:space="preserve">{escape(value)}</t>'


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _floats_to_decimals(value: object) -> object:
    """Recursively convert floats to Decimal, so tests can use float literals for decimal columns."""
    if isinstance(value, float):
        return Decimal(str(value))
    if isinstance(value, Mapping):
        return {key: _floats_to_decimals(item) for key, item in value.items()}
    return (
        [_floats_to_decimals(item) for item in value]
        if isinstance(value, list)
        else value
    )
