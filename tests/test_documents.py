"""Test reading workbooks and CSV files from the inbox. The corrupt files are synthetic."""

import pytest

from millrace.functions.text import WHITESPACE_CHARS
from millrace.sources import decoders, inbox
from millrace.sources.documents import csv_layout, read_rows
from tests.builders import make_xlsx_package, make_workbook
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("inline", [False, True])
def test_read_sheet_preserves_cell_positions_and_text(inline):
    rows = [[" 007 ", None, "a & <b>"], [], [None] * 27 + [12.5, "\N{NO-BREAK SPACE}"]]
    content = make_workbook({"Cover": [["x"]], "Data": rows}, inline)
    assert decoders.read_sheet(content, WHITESPACE_CHARS, "Data") == {
        1: {1: "007", 3: "a & <b>"},
        3: {28: "12.5"},
    }


def test_read_sheet_handles_formulas_rich_text_and_missing_cell_references():
    rich_text_xml = (
        "<si><r><t>bold</t></r><r><t> text_x000D_!</t></r><rPh><t>guide</t></rPh></si>"
    )
    cells_xml = '<c t="s"><v>0</v></c><c/><c t="str"><f>A1</f><v>result</v></c><c><v>1.0E-3</v></c>'
    content = make_xlsx_package(
        {"Data": f'<row r="4"/><row>{cells_xml}</row>'}, rich_text_xml
    )
    expected = {5: {1: "bold text\r!", 3: "result", 4: "1.0E-3"}}
    assert decoders.read_sheet(content, WHITESPACE_CHARS, "Data") == expected


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"plain text",
        make_workbook({"Data": [["x"]]})[:-30],
        make_workbook({"Other": [["x"]]}),
        make_xlsx_package({"Data": "<row>"}),
        make_xlsx_package({"Data": '<row><c t="s"><v>9</v></c></row>'}),
        make_xlsx_package({"Data": '<row><c r="?1"><v>9</v></c></row>'}),
    ],
    ids=[
        "empty",
        "text",
        "cut short",
        "other sheet",
        "bad xml",
        "bad string",
        "bad address",
    ],
)
def test_corrupt_workbook_raises_unreadable_file_error(content):
    with pytest.raises(decoders.UnreadableFileError):
        decoders.read_sheet(content, WHITESPACE_CHARS, "Data")


@pytest.mark.parametrize(
    ("header", "names"),
    [("A A B B", "A A_1 B B_2"), ("A A A_1", "A A_2 A_1"), ("a A", "a A")],
)
def test_duplicate_headers_share_one_suffix_counter(header, names):
    headers_by_index = dict(enumerate(header.split(), 1))
    assert (
        list(decoders.column_names(headers_by_index, len(headers_by_index)).values())
        == names.split()
    )


def test_read_delimited_preserves_bare_carriage_return_and_reads_unclosed_quote_to_eof():
    content = b'a\rb,c"d\\\n\n""\r\n"open,\n""end'
    expected = {1: {1: "a\rb", 2: 'c"d\\'}, 2: {}, 3: {1: 'open,\n"end'}}
    assert decoders.read_delimited(content, WHITESPACE_CHARS, "utf-8") == expected


def test_csv_columns_are_resolved_by_header_per_file(mill):
    cp1252_content = '\r\nId,Name\r\n1,"Müller, ""Jo""\r\n€"\r\n\r\n,\r\n2\r\n'.encode(
        "cp1252"
    )
    files = [
        {"path": "in/a.csv", "content": cp1252_content},
        {"path": "in/b.CSV", "content": b"X, Id \nx,03"},
    ]
    column_mapping = {"id": "Id", "name": "Name"}
    rows_df = read_rows(
        mill(inbox_files=files).inbox("in"), csv_layout("cp1252"), column_mapping
    )
    expected = [("1", 'Müller, "Jo"\r\n€'), ("", ""), ("2", ""), ("03", "")]
    assert_same_rows(rows_df.select("id", "name").collect(), expected)


def test_read_folder_skips_hidden_files(spark, tmp_path):
    root = tmp_path / "shared folder"
    (root / "in/2026").mkdir(parents=True)
    visible_files = {
        "a b%20.txt": "a",
        "2026/_c.txt": "c",
        "_march.txt": "m",
        "empty.txt": "",
    }
    for name, text in (visible_files | {".hidden.txt": "h", "2026/.lock": "l"}).items():
        (root / "in" / name).write_text(text)
    files_df = inbox.read_folder(spark, str(root), "in").selectExpr(
        "path", "content::string"
    )
    expected = [(f"in/{name}", text) for name, text in visible_files.items()]
    assert_same_rows(files_df.collect(), expected)
    assert inbox.read_folder(spark, str(root), "missing").isEmpty()


def test_reports_file_deleted_after_listing(spark, tmp_path):
    listing_df = spark.createDataFrame(
        [("in/gone.csv", None, "gone.csv")], inbox.LISTING_SCHEMA
    )
    rows_df = read_rows(
        inbox.read_file_contents(listing_df, str(tmp_path), "in"),
        csv_layout(),
        {"id": "Id"},
    )
    assert rows_df.collect() == [("in/gone.csv", "could not be opened", None, None)]


def test_inbox_round_trip_preserves_file_names_and_content(mill):
    names = [
        "a.json",
        "_b.json",
        ".c",
        "d e+f.gz",
        "../up",
        "x/y:[1]*.csv",
        "é%41",
        "名" * 300,
        "",
    ]
    tables = mill(
        inbox_files=[{"path": f"in/{name}", "content": name.encode()} for name in names]
    )
    restored_files = tables.with_inbox_files("in").inbox("in").collect()
    assert len(restored_files) == len(names)
    assert_same_rows(restored_files, tables.inbox("in").collect())
