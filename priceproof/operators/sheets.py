"""Extract cells, dates and prices from workbooks, and trim long sheets to their headers and recent prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_size,
    coalesce,
    col,
    forall,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    posexplode_outer,
    sequence,
    struct,
    transform,
    when,
    zip_with,
)

from priceproof.functions.arrays import head_and_tail, pad_with_nulls
from priceproof.functions.dates import parse_date, parse_excel_date
from priceproof.operators.grids import (
    extract_grid_listings,
    find_header_position,
    stripped_cells,
)
from priceproof.operators.relational import evaluate_once, skew_join
from priceproof.sources.spreadsheets import UNREADABLE_WORKBOOK, read_sheets

# Sheets with up to WHOLE_SHEET_ROWS rows are kept in full; longer ones keep only their head and tail rows.
WHOLE_SHEET_ROWS = 15
SHEET_HEAD_ROWS = 6
SHEET_TAIL_ROWS = 5


def parse_workbooks(files: DataFrame) -> DataFrame:
    """Replace ``content`` with the parsed ``sheets``. Invalid or incomplete workbooks get a ``reason``."""
    parsed = files.select(
        "*", evaluate_once(sheets=read_sheets(lit("workbook"), "content"))
    )
    return parsed.drop("content").withColumn(
        "reason", when(isnull("sheets"), UNREADABLE_WORKBOOK)
    )


def extract_sheet_cells(rows: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Return one row per non-null cell in the output of ``read_sheet_rows``."""
    return _explode_filled_cells(rows, file_keys, "sheet_name", "cell")


def extract_date_cells(rows: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Return one row per date cell, with ``cell_date`` and ``stored_as`` (serial or text).

    Expects the output of ``read_sheet_rows`` with formats.
    """
    serial_date = parse_excel_date(
        col("cell"), get("formats", "col_ix"), col("is_1904")
    )
    cells = _explode_filled_cells(
        rows,
        file_keys,
        "cell",
        evaluate_once(serial=serial_date, written=parse_date("cell")),
    )
    with_dates = cells.selectExpr(
        "*",
        "if(serial IS NULL, 'text', 'serial') AS stored_as",
        "coalesce(serial, written) AS cell_date",
    )
    return with_dates.filter("cell_date IS NOT NULL").drop("serial", "written")


def _explode_filled_cells(
    rows: DataFrame, file_keys: Sequence[str], *columns: Column | str
) -> DataFrame:
    cells = rows.select("*", posexplode("cells").alias("col_ix", "cell")).filter(
        "cell IS NOT NULL"
    )
    return cells.select(*file_keys, "sheet_ix", "row_ix", "col_ix", *columns)


def extract_sheet_listings(rows: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Apply ``extract_grid_listings`` to the output of ``read_sheet_rows`` with formats, converting Excel serial dates.

    To avoid collecting whole sheets, each row is joined to its sheet's header and parsed as a two-row grid.
    """
    sheet_keys = [*file_keys, "sheet_ix"]
    cells = stripped_cells(
        _format_date_cells(col("cells"), col("formats"), col("is_1904"))
    )
    normalized = rows.select(
        *sheet_keys, "sheet_name", "row_ix", evaluate_once(cells=cells)
    )
    is_header_candidate = find_header_position(array("cells")) > 0
    headers = (
        normalized.filter(is_header_candidate)
        .groupBy(sheet_keys)
        .agg(F.min(struct("row_ix", "cells")).alias("head"))
    )
    grids = (
        skew_join(normalized, headers, sheet_keys)
        .filter("row_ix > head.row_ix")
        .selectExpr(
            *sheet_keys,
            "row_ix AS sheet_row",
            "sheet_name AS table_name",
            "array(head.cells, cells) AS rows"
        )
    )
    return (
        extract_grid_listings(grids, [*sheet_keys, "sheet_row"])
        .drop("row_ix")
        .withColumnRenamed("sheet_row", "row_ix")
    )


def convert_dates_to_iso(formatted_sheets: Column) -> Column:
    """Convert Excel serial dates to ISO date strings and drop the sheets' format metadata."""

    def convert_sheet(sheet: Column) -> Column:
        def convert_row(row: Column) -> Column:
            return _make_row(
                row["row_ix"],
                _format_date_cells(row["cells"], row["formats"], sheet["is_1904"]),
            )

        return struct(
            sheet["sheet_name"].alias("sheet_name"),
            transform(sheet["rows"], convert_row).alias("rows"),
        )

    return transform(formatted_sheets, convert_sheet)


def _format_date_cells(cells: Column, formats: Column, is_1904: Column) -> Column:
    def format_cell(cell: Column, number_format: Column) -> Column:
        return coalesce(
            parse_excel_date(cell, number_format, is_1904).cast("string"), cell
        )

    return coalesce(zip_with(cells, formats, format_cell), cells)


def trimmed_sheets(sheets: Column | str, profile: Column) -> Column:
    """Trim each sheet according to its source's profile.

    "sheet_edges" keeps the first and last columns (products and their latest prices) of rows where
    both are non-null. Otherwise, long sheets keep the head and tail of the rows with two or more
    values, and short sheets are kept in full, including blank rows.
    """

    def add_dimensions(sheet: Column) -> Column:
        width = array_max(transform(sheet["rows"]["cells"], array_size))
        return sheet.withField("width", width).withField(
            "height", array_max(sheet["rows"]["row_ix"]) + 1
        )

    def trim_sheet(sheet: Column) -> Column:
        rows = sheet["rows"]
        width = sheet["width"]
        height = sheet["height"]
        trimmed_rows = (
            when(profile == "sheet_edges", _keep_first_and_last_columns(rows, width))
            .when(height <= WHOLE_SHEET_ROWS, _keep_all_rows(rows, width, height))
            .otherwise(_keep_head_and_tail_rows(rows, width))
        )
        return struct(
            sheet["sheet_name"].alias("sheet_name"), trimmed_rows.alias("rows")
        )

    return transform(transform(sheets, add_dimensions), trim_sheet)


def _make_row(row_ix: Column, cells: Column) -> Column:
    return struct(row_ix.alias("row_ix"), cells.alias("cells"))


def _keep_first_and_last_columns(rows: Column, width: Column) -> Column:
    trimmed_rows = transform(
        rows,
        lambda row: _make_row(
            row["row_ix"], array(row["cells"][0], get(row["cells"], width - 1))
        ),
    )
    return F.filter(trimmed_rows, lambda row: forall(row["cells"], isnotnull))


def _keep_all_rows(rows: Column, width: Column, height: Column) -> Column:
    cells_by_row = map_from_entries(rows)
    return transform(
        sequence(lit(0), height - 1),
        lambda row_ix: _make_row(row_ix, pad_with_nulls(cells_by_row[row_ix], width)),
    )


def _keep_head_and_tail_rows(rows: Column, width: Column) -> Column:
    populated_rows = F.filter(
        rows, lambda row: array_size(array_compact(row["cells"])) >= 2
    )
    trimmed_rows = head_and_tail(populated_rows, SHEET_HEAD_ROWS, SHEET_TAIL_ROWS)
    return transform(
        trimmed_rows,
        lambda row: _make_row(row["row_ix"], pad_with_nulls(row["cells"], width)),
    )


def extract_trimmed_rows(workbooks: DataFrame) -> DataFrame:
    """One row per row that ``trimmed_sheets`` keeps of a source's workbook, and one per unreadable workbook."""
    file_columns = ["spider", "filename", "reason"]
    sheets = trimmed_sheets("sheets", col("profile"))
    return (
        workbooks.select(
            *file_columns, posexplode_outer(sheets).alias("sheet_ix", "sheet")
        )
        .select(*file_columns, "sheet_ix", "sheet.*")
        .select("*", posexplode_outer("rows").alias("out_ix", "row"))
        .filter("out_ix IS NOT NULL OR reason IS NOT NULL")
        .select(
            *file_columns, "sheet_ix", "out_ix", "sheet_name", "row.row_ix", "row.cells"
        )
    )
