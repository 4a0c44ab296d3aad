"""Executor-side decoders for file formats that Spark cannot parse from a column."""

import io
import json
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from itertools import count
from string import ascii_uppercase
from xml.etree import ElementTree

# Sparse table as {row number: {column number: text}}. Numbers are 1-based; blank cells are omitted.
Grid = dict[int, dict[int, str]]

_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
_ESCAPED_CHARACTER = re.compile("_x(?!d[89a-f])([0-9a-f]{4})_", re.IGNORECASE)
_CSV_FIELD = re.compile(
    r'(?:"(?P<quoted>(?:[^"]++|"")*+)"?)?(?P<plain>(?:[^,\r\n]++|\r(?!\n))*+)(?P<end>,|\r?\n|\Z)'
)
_JSON_TOKEN = re.compile(
    r"""[ \t\r\n]*(?:
        (?P<sign>[{}\[:,]) | (?P<string>"(?:[^"\\]++|\\.)*+") | (?P<boolean>true|false)
        | (?P<number>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?) | (?P<null>null)
        | (?P<end>\Z) | (?P<other>.))""",
    re.VERBOSE,
)


class UnreadableFileError(Exception):
    """Raised when a file cannot be read in its expected format. The message gives the reason."""


def read_sheet(content: bytes, blanks: str, sheet: str) -> Grid:
    """Read one sheet of an Office Open XML workbook. Numbers are kept as their raw text."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as package:
            workbook = _read_relationships(package, "")["officeDocument"]
            parts = _read_relationships(package, workbook)
            for entry in ElementTree.fromstring(package.read(workbook)).iterfind(
                ".//{*}sheet"
            ):
                if entry.get("name") == sheet:
                    rel_id = [
                        value for key, value in entry.items() if key.endswith("}id")
                    ][0]
                    shared_strings = _read_shared_strings(
                        package, parts.get("sharedStrings")
                    )
                    return _read_sheet_cells(
                        package, parts[rel_id], shared_strings, blanks
                    )
    except _CORRUPT_FILE_ERRORS as error:
        raise UnreadableFileError("not a readable workbook") from error
    raise UnreadableFileError(f"no sheet named {sheet}")


def read_delimited(content: bytes, blanks: str, encoding: str) -> Grid:
    """Parse a CSV file into a grid, skipping empty lines.

    Records end in LF or CRLF. An unterminated quoted field extends to the end of the file.
    """
    grid: Grid = {}
    fields: list[str] = []
    for match in _CSV_FIELD.finditer(content.decode(encoding, errors="replace")):
        fields.append((match["quoted"] or "").replace('""', '"') + match["plain"])
        if match["end"] != ",":
            if fields != [""] or match["quoted"] is not None:
                cells = enumerate((text.strip(blanks) for text in fields), 1)
                grid[len(grid) + 1] = {col_no: text for col_no, text in cells if text}
            fields = []
    return grid


def column_names(header: dict[int, str], num_columns: int) -> dict[int, str]:
    """Return unique names for columns 1 to ``num_columns``. Blank headers default to ColumnN.

    Duplicates get a suffix from a shared counter, skipping any that would collide with another name.
    """
    names = {
        col_no: header.get(col_no, f"Column{col_no}")
        for col_no in range(1, num_columns + 1)
    }
    reserved = set(names.values())
    seen = set()
    counter = count(1)
    for col_no, name in names.items():
        if name in seen:
            names[col_no] = next(
                candidate
                for n in counter
                if (candidate := f"{name}_{n}") not in reserved
            )
        seen.add(name)
    return names


def read_json_leaves(content: bytes) -> list[tuple[str, str, str | None]]:
    """Flatten a JSON object of any depth into one (dotted path, type, text) tuple per leaf.

    Arrays and duplicate keys within an object are rejected.
    """
    try:
        return list(_iter_json_leaves(_tokenize_json(content.decode("utf-8-sig"))))
    except ValueError as error:
        raise UnreadableFileError("not a valid JSON object") from error


def _tokenize_json(text: str) -> Iterator[tuple[str, str]]:
    for token in _JSON_TOKEN.finditer(text):
        kind = token.lastgroup
        raw_text = token[token.lastgroup]
        value = json.loads(raw_text) if kind == "string" else raw_text
        yield raw_text if kind == "sign" else kind, value


def _iter_json_leaves(
    tokens: Iterator[tuple[str, str]],
) -> Iterator[tuple[str, str, str | None]]:
    """Yield leaves using an explicit stack, avoiding the standard parser's recursion limit."""

    def expect(*kinds: str) -> tuple[str, str]:
        token = next(tokens)
        if token[0] not in kinds:
            raise ValueError(f"{token[0]} is out of place")
        return token

    expect("{")
    path, seen_keys = [], [set()]
    while seen_keys:
        kind, key = expect("}", "," if seen_keys[-1] else "string")
        if kind == "}":
            del path[-1:], seen_keys[-1]
            continue
        if kind == ",":
            _, key = expect("string")
        if key in seen_keys[-1]:
            raise UnreadableFileError("repeats a name")
        seen_keys[-1].add(key)
        expect(":")
        kind, text = expect("{", "[", "string", "number", "boolean", "null")
        if kind == "[":
            raise UnreadableFileError("holds an array")
        if kind == "{":
            path.append(key)
            seen_keys.append(set())
        else:
            value = None if kind == "null" else _ensure_utf8_encodable(text)
            yield _ensure_utf8_encodable(".".join([*path, key])), kind, value
    expect("end")


def _ensure_utf8_encodable(text: str) -> str:
    """Replace lone surrogates, which JSON can represent but UTF-8 cannot encode."""
    return text.encode(errors="replace").decode()


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        package.read(posixpath.join(folder, f"_rels/{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[rel.attrib["Type"].rpartition("/")[2]] = (
            target
        )
    return targets


def _iter_elements(
    package: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements matching ``tag`` without loading the full XML tree into memory."""
    with package.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _local_name(element.tag) == tag:
                yield element
                element.clear()


def _read_shared_strings(package: zipfile.ZipFile, part: str | None) -> list[str]:
    return (
        [_extract_rich_text(item) for item in _iter_elements(package, part, "si")]
        if part
        else []
    )


def _read_sheet_cells(
    package: zipfile.ZipFile, part: str, shared_strings: list[str], blanks: str
) -> Grid:
    grid: Grid = {}
    row_no = 0
    for row in _iter_elements(package, part, "row"):
        row_no = int(row.get("r") or row_no + 1)
        col_no = 0
        if not 0 < row_no < 2**31:
            raise ValueError(f"row {row_no} is not on a sheet")
        for cell in row:
            cell_ref = cell.get("r")
            col_no = (
                _column_letters_to_number(cell_ref.rstrip("0123456789"))
                if cell_ref
                else col_no + 1
            )
            if text := _extract_cell_text(cell, shared_strings).strip(blanks):
                grid.setdefault(row_no, {})[col_no] = text
    return grid


def _extract_cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str:
    for child in cell:
        tag = _local_name(child.tag)
        if tag == "is":
            return _extract_rich_text(child)
        if tag == "v" and child.text:
            return (
                shared_strings[int(child.text)] if cell.get("t") == "s" else child.text
            )
    return ""


def _extract_rich_text(item: ElementTree.Element) -> str:
    """Concatenate a string item's text and rich text runs, excluding phonetic guides."""
    runs = (
        node
        for child in item
        if _local_name(child.tag) != "rPh"
        for node in child.iter()
    )
    text = "".join(node.text or "" for node in runs if _local_name(node.tag) == "t")
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]


def _column_letters_to_number(letters: str) -> int:
    if not 0 < len(letters) <= 3:
        raise ValueError(f"column {letters} is not on a sheet")
    number = 0
    for letter in letters:
        number = 26 * number + ascii_uppercase.index(letter) + 1
    return number
