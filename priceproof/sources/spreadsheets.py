"""Decode xlsx and CSV bytes into arrays of rows, or stream workbooks of any length row by row."""

import csv
import io
import posixpath
import re
import zipfile
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import IO
from xml.etree import ElementTree

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from priceproof.functions.python_values import per_value, flat_map_column

SHEETS_SCHEMA = "array<struct<sheet_name: string, rows: array<struct<row_ix: int, cells: array<string>>>>>"
FORMATTED_SHEETS_SCHEMA = """array<struct<
    sheet_name: string, is_1904: boolean,
    rows: array<struct<row_ix: int, cells: array<string>, formats: array<string>>>>>"""
SHEET_ROWS_SCHEMA = """
    sheet_ix INT, sheet_name STRING, is_1904 BOOLEAN,
    row_ix INT, cells ARRAY<STRING>, formats ARRAY<STRING>, reason STRING"""

UNREADABLE_WORKBOOK = "unreadable workbook"

# Maximum number of rows buffered in memory while a workbook is validated.
_MAX_BUFFERED_ROWS = 4096

# Maps a column index to the cell's value and number format.
_SparseRow = dict[int, tuple[str, str | None]]

_CELL_ADDRESS_RE = re.compile(r"([A-Z]{1,3})([1-9][0-9]{0,6})")

# Built-in date formats, keyed by number format id (ECMA-376, part 1, 18.8.30).
_BUILT_IN_DATE_FORMATS = {
    "14": "mm-dd-yy",
    "15": "d-mmm-yy",
    "16": "d-mmm",
    "17": "mmm-yy",
    "22": "m/d/yy h:mm",
}


def read_sheets(
    kind: Column, content: Column | str, with_formats: bool = False
) -> Column:
    """Decode a file of kind "workbook" or "csv" as ``SHEETS_SCHEMA``; return null for other kinds and corrupt files.

    Empty rows are skipped. Workbook rows span from column A to the last non-empty cell, with nulls
    in the gaps. A CSV file becomes a single unnamed sheet. Sheets are streamed from the archive,
    and other members, such as images, are never decompressed.

    With ``with_formats``, the result uses ``FORMATTED_SHEETS_SCHEMA``, which adds each numeric cell's format
    (custom and built-in date formats only) and whether the workbook uses the 1904 date system.
    """

    def decode_sheets(kind: str, data: bytes | None) -> list[dict] | None:
        if not data:
            return None
        try:
            return (
                _parse_workbook(data, with_formats)
                if kind == "workbook"
                else [{"rows": _parse_csv_rows(data)}]
            )
        except MemoryError:
            raise
        except Exception:
            # Corrupt files raise many different errors from the zip, compression, XML and text layers.
            return None

    content = col(content) if isinstance(content, str) else content
    decode_udf = per_value(
        decode_sheets, FORMATTED_SHEETS_SCHEMA if with_formats else SHEETS_SCHEMA
    )
    return decode_udf(kind, when(kind.isin("workbook", "csv"), content))


def read_sheet_rows(workbooks: DataFrame, with_formats: bool = False) -> DataFrame:
    """Explode each workbook's ``content`` into ``SHEET_ROWS_SCHEMA`` rows, decoded as in ``read_sheets``.

    Rows are streamed, so only a file's bytes and shared strings must fit in task memory. A corrupt workbook yields
    a single row with a ``reason``. To avoid partial output, large workbooks are validated in a separate first pass.
    """

    def iter_rows(content: bytes) -> Iterator[dict]:
        for sheet_ix, (sheet, rows) in enumerate(_iter_sheets(content, with_formats)):
            yield from (
                {"sheet_ix": sheet_ix, **sheet, **_to_dense_row(*row)} for row in rows
            )

    def read_validated_rows(content: bytes | None) -> Iterable[dict]:
        rows = iter_rows(content or b"")
        try:
            buffered_rows = list(islice(rows, _MAX_BUFFERED_ROWS))
            n_remaining = sum(1 for _ in rows)
        except MemoryError:
            raise
        except Exception:
            return [{"reason": UNREADABLE_WORKBOOK}]
        return iter_rows(content) if n_remaining else buffered_rows

    return flat_map_column(workbooks, "content", read_validated_rows, SHEET_ROWS_SCHEMA)


def _parse_csv_rows(content: bytes) -> list[dict]:
    csv.field_size_limit(max(len(content), csv.field_size_limit()))
    records = csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
    return [
        {"row_ix": row_ix, "cells": record}
        for row_ix, record in enumerate(filter(None, records))
    ]


def _parse_workbook(content: bytes, with_formats: bool) -> list[dict]:
    def merge_and_sort_rows(rows: Iterator[tuple[int, _SparseRow]]) -> list[dict]:
        merged = defaultdict(dict)
        for row_ix, sparse_row in rows:
            merged[row_ix] |= sparse_row
        return [_to_dense_row(row_ix, merged.pop(row_ix)) for row_ix in sorted(merged)]

    return [
        sheet | {"rows": merge_and_sort_rows(rows)}
        for sheet, rows in _iter_sheets(content, with_formats)
    ]


def _iter_sheets(
    content: bytes, with_formats: bool
) -> Iterator[tuple[dict, Iterator[tuple[int, _SparseRow]]]]:
    """Yield each sheet's metadata and row iterator. The rows must be consumed before advancing to the next sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:

        def read_xml(path: str) -> ElementTree.Element:
            return ElementTree.fromstring(archive.read(path))

        def iter_relationships(path: str) -> Iterator[tuple[str, str, str]]:
            folder, name = posixpath.split(path)
            for rel in read_xml(posixpath.join(folder, "_rels", f"{name}.rels")):
                target = posixpath.normpath(
                    posixpath.join("/", folder, rel.attrib["Target"])
                )
                yield rel.attrib["Id"], posixpath.basename(
                    rel.attrib["Type"]
                ), target.lstrip("/")

        workbook_path = {
            rel_type: path for _, rel_type, path in iter_relationships("")
        }["officeDocument"]
        workbook, paths, shared_strings, formats = read_xml(workbook_path), {}, [], {}
        for rel_id, rel_type, path in iter_relationships(workbook_path):
            paths[rel_id] = path
            if rel_type == "sharedStrings":
                shared_strings = [
                    _parse_rich_text(item)
                    for item in _iter_xml_elements(archive.open(path), "si")
                ]
            elif rel_type == "styles" and with_formats and path in archive.namelist():
                formats = _parse_number_formats(read_xml(path))
        is_1904 = any(
            settings.get("date1904") in ("1", "true")
            for settings in workbook.iterfind("{*}workbookPr")
        )
        for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
            (rel_id,) = (
                value for key, value in sheet.attrib.items() if key.endswith("}id")
            )
            rows = _iter_sheet_rows(
                archive.open(paths[rel_id]), shared_strings, formats
            )
            yield {"sheet_name": sheet.get("name"), "is_1904": is_1904}, rows


def _iter_xml_elements(stream: IO[bytes], tag: str) -> Iterator[ElementTree.Element]:
    """Yield the elements with the given local tag name from an XML stream, clearing each after use."""
    for _, element in ElementTree.iterparse(stream):
        if element.tag.rpartition("}")[2] == tag:
            yield element
            element.clear()


def _parse_number_formats(styles: ElementTree.Element) -> dict[str, str | None]:
    """Map each cell style index (as a string, matching the cell attribute) to its number format."""
    custom_formats = {
        fmt.get("numFmtId"): fmt.get("formatCode")
        for fmt in styles.iterfind("{*}numFmts/{*}numFmt")
    }
    format_codes = _BUILT_IN_DATE_FORMATS | custom_formats
    cell_styles = styles.iterfind("{*}cellXfs/{*}xf")
    return {
        str(style_ix): format_codes.get(style.get("numFmtId"))
        for style_ix, style in enumerate(cell_styles)
    }


def _iter_sheet_rows(
    sheet: IO[bytes], shared_strings: list[str], formats: dict[str, str | None]
) -> Iterator[tuple[int, _SparseRow]]:
    row_ix = -1
    for row in _iter_xml_elements(sheet, "row"):
        rows = defaultdict(dict)
        namespace = _get_namespace(row)
        row_ix = _parse_cell_address(f"A{row.get('r', row_ix + 2)}")[0]
        col_ix = -1
        for cell in row.findall(f"{namespace}c"):
            row_ix, col_ix = (
                _parse_cell_address(cell.get("r"))
                if cell.get("r")
                else (row_ix, col_ix + 1)
            )
            value = cell.findtext(f"{namespace}v")
            cell_type = cell.get("t", "n")
            if cell_type == "s" and value:
                value = shared_strings[int(value)]
            elif cell_type == "inlineStr":
                value = "".join(map(_parse_rich_text, cell.findall(f"{namespace}is")))
            if value:
                rows[row_ix][col_ix] = value, (
                    formats.get(cell.get("s", "0")) if cell_type == "n" else None
                )
        yield from rows.items()


def _to_dense_row(row_ix: int, sparse_row: _SparseRow) -> dict:
    cells, formats = zip(
        *(sparse_row.get(col_ix, (None, None)) for col_ix in range(max(sparse_row) + 1))
    )
    return {"row_ix": row_ix, "cells": cells, "formats": formats}


def _parse_cell_address(address: str) -> tuple[int, int]:
    """Parse a cell address such as "AB12" into zero-based row and column indices."""
    match = _CELL_ADDRESS_RE.fullmatch(address)
    if not match:
        raise ValueError(f"not a cell address: {address}")
    column = 0
    for letter in match[1]:
        column = column * 26 + ord(letter) - ord("A") + 1
    return int(match[2]) - 1, column - 1


def _parse_rich_text(item: ElementTree.Element) -> str:
    """Extract the text of a plain or rich text string item, excluding phonetic hints."""
    namespace = _get_namespace(item)
    return "".join(
        element.findtext(f"{namespace}t", "")
        for element in (item, *item.findall(f"{namespace}r"))
    )


def _get_namespace(element: ElementTree.Element) -> str:
    return element.tag[: element.tag.find("}") + 1]
