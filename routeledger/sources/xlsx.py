"""Executor-side parser for the raw cell values of an XLSX sheet. Spark interprets them later."""

import io
import math
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa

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
_MAX_COLUMNS = 16_384
_MAX_ROWS = 1_048_576
_ROWS_PER_BATCH = 10_000

# Columns that `unpack_sheets` appends to each file's passthrough columns.
SHEET_SCHEMA = pa.schema(
    {
        "fault": pa.string(),
        "header": pa.list_(pa.string()),
        "sheet_row": pa.int32(),
        "texts": pa.list_(pa.string()),
        "numbers": pa.list_(pa.float64()),
    }
)

SheetRow = tuple[int, list[str | None], list[float | None]]


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    tag_suffix = "}" + tag
    with archive.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.endswith(tag_suffix):
                yield element
                element.clear()


def _extract_string_text(item: ElementTree.Element) -> str:
    """Return the text of a string item, concatenating any rich text runs."""
    return "".join(
        part.text or "" for part in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _find_sheet_part(archive: zipfile.ZipFile, name: str | None) -> str | None:
    relationships = _iter_elements(
        archive, "xl/_rels/workbook.xml.rels", "Relationship"
    )
    parts = {
        rel.attrib["Id"]: posixpath.join("/xl", rel.attrib["Target"])
        for rel in relationships
    }
    for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet"):
        attributes = {key.rpartition("}")[2]: value for key, value in sheet.items()}
        if name is None or name == attributes["name"]:
            return posixpath.normpath(parts[attributes["id"]]).lstrip("/")
    return None


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> tuple[str | None, float | None]:
    """Return a cell as `(text, number)`, where `number` is None for non-numeric cells."""
    cell_type = cell.get("t", "n")
    for child in cell:
        if child.tag.endswith("}is"):
            return _extract_string_text(child) or None, None
        if child.tag.endswith("}v") and child.text:
            if cell_type == "s":
                return shared_strings[int(child.text)] or None, None
            if cell_type != "n" or not math.isfinite(number := float(child.text)):
                return child.text, None
            if child.text.isdigit():
                return str(int(child.text)), number
            return format(Decimal(repr(number + 0.0)).normalize(), "f"), number
    return None, None


def read_sheet(body: bytes, name: str | None) -> list[SheetRow] | None:
    """Read the named sheet, or the first if `name` is None. Return None if it does not exist."""
    archive = zipfile.ZipFile(io.BytesIO(body))
    part = _find_sheet_part(archive, name)
    if part is None:
        return None
    shared_strings = []
    if "xl/sharedStrings.xml" in archive.namelist():
        shared_strings = [
            _extract_string_text(item)
            for item in _iter_elements(archive, "xl/sharedStrings.xml", "si")
        ]

    rows, row_number = [], 0
    for row in _iter_elements(archive, part, "row"):
        row_number = int(row.get("r", row_number + 1))
        texts, numbers, column = [], [], 0
        for cell in row:
            column = _parse_column_number(cell.get("r", "")) or column + 1
            if not (0 < column <= _MAX_COLUMNS and 0 < row_number <= _MAX_ROWS):
                raise ValueError("cell outside the sheet")
            padding = [None] * (column - len(texts))
            texts += padding
            numbers += padding
            texts[column - 1], numbers[column - 1] = _parse_cell_value(
                cell, shared_strings
            )
        rows.append((row_number, texts, numbers))
    return rows


def unpack_sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse the `sheet` of each file's `body` into rows, passing other columns through.

    Every file gets a sentinel row 0, so empty files and files with a `fault` stay in the output.
    """
    for batch in batches:
        passthrough = batch.drop_columns(["body", "sheet"])
        for index in range(batch.num_rows):
            try:
                rows = read_sheet(
                    batch["body"][index].as_py(), batch["sheet"][index].as_py()
                )
                fault = "missing_sheet" if rows is None else None
            except _CORRUPT_FILE_ERRORS:
                rows, fault = None, "unreadable"
            rows = [(0, [], []), *(rows or [])]
            header = next(
                (texts for row_number, texts, _ in rows if row_number == 1), []
            )
            for start in range(0, len(rows), _ROWS_PER_BATCH):
                chunk = [
                    (fault, header, *row)
                    for row in rows[start : start + _ROWS_PER_BATCH]
                ]
                output_batch = passthrough.take([index] * len(chunk))
                for field, values in zip(SHEET_SCHEMA, zip(*chunk)):
                    output_batch = output_batch.append_column(
                        field, pa.array(values, field.type)
                    )
                yield output_batch
