"""Normalise price tables of any source and layout into dated prices per product key.

A grid is one row with ``table_name`` and ``rows``, an array of arrays of stripped, non-null cells.
Grids are unpivoted by per-row expressions, without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_remove,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    explode,
    first,
    floor,
    get,
    isnotnull,
    lag,
    lit,
    lower,
    posexplode,
    sequence,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from priceproof.functions.dates import parse_date
from priceproof.functions.prices import PRICE_COLUMNS, preferred_prices
from priceproof.functions.text import (
    has_word,
    ordered_string_agg,
    product_key,
    strip,
    replace_literal,
)
from priceproof.operators.relational import evaluate_once

# A price range counts as a price column when detecting listings, but is never used as the price.
PRINTED_PRICE_COLUMNS = (*PRICE_COLUMNS, "price_range")

_NAMED_COLUMNS = ("item", "period", "date", "table", *PRICE_COLUMNS)
_BY_ITEM, _DATES_ACROSS, _DATES_DOWN = range(3)
_ELEMENTS_PER_PART = 512


def stripped_cells(cells: Column) -> Column:
    """Strip each cell in a row and replace nulls with empty strings, as grids require."""
    return transform(cells, lambda cell: coalesce(strip(cell), lit("")))


def column_name(header: Column) -> Column:
    """Normalise a header cell for comparison: lowercase it and replace spaces with underscores."""
    return replace_literal(lower(header), " ", "_")


def find_header_position(rows: Column | str) -> Column:
    """Return the 1-based position of the first row with at least two non-empty cells, or 0 if there is none."""
    return array_position(transform(rows, _is_header_candidate), True).cast("int")


def parse_text_blocks(text: Column | str) -> Column:
    """Like ``parse_text_grids``, but also return each remaining line as the name of a grid with no rows."""
    return transform(_split_into_segments(text), _segment_to_grid)


def parse_text_grids(text: Column | str) -> Column:
    """Parse each run of consecutive lines containing "|" into a grid named by the preceding line."""
    return transform(
        F.filter(_split_into_segments(text), lambda stretch: stretch.contains("|")),
        _segment_to_grid,
    )


def _split_into_segments(text: Column | str) -> Column:
    """Split text before each line without "|". The first segment starts with an empty line instead."""
    return split(concat(lit("\n"), text), r"\n(?![^\n|]*+\|)")


def _segment_to_grid(stretch: Column) -> Column:
    rows = transform(
        split(stretch, "\n"), lambda line: stripped_cells(split(line, r"\|"))
    )
    return struct(
        substring_index(stretch, "\n", 1).alias("table_name"),
        F.filter(rows, lambda _, line_ix: line_ix > 0).alias("rows"),
    )


def _is_header_candidate(cells: Column) -> Column:
    return array_size(array_remove(cells, "")) >= 2


def extract_element_grids(
    elements: DataFrame, elements_per_part: int = _ELEMENTS_PER_PART
) -> DataFrame:
    """Return the blocks from ``extract_element_blocks`` that are tables."""
    return extract_element_blocks(elements, elements_per_part).filter("size(rows) > 0")


def extract_element_blocks(
    elements: DataFrame, elements_per_part: int = _ELEMENTS_PER_PART
) -> DataFrame:
    """Parse each file's layout elements like ``parse_text_blocks``, numbering the blocks with ``grid_ix``.

    Files are processed in parts to avoid collecting a whole file. A table continued from an earlier part
    becomes a separate grid, with its name and header forward-filled by a window over one small row per part.
    """
    part_keys = ["file_id", "part_no"]
    parts = (
        elements.filter("text IS NOT NULL")
        .groupBy(
            "file_id", floor(col("element_no") / elements_per_part).alias("part_no")
        )
        .agg(
            transform(
                _split_into_segments(ordered_string_agg("text", ["element_no"], "\n")),
                _segment_to_grid,
            ).alias("grids")
        )
    )
    last_grid = element_at("grids", -1)
    part_summaries = parts.select(
        *part_keys,
        (array_size("grids") > 1).alias("starts_table"),
        last_grid["table_name"].alias("name"),
        get(F.filter(last_grid["rows"], _is_header_candidate), 0).alias("header"),
    )
    file_window = Window.partitionBy("file_id").orderBy("part_no")
    table_window = Window.partitionBy("file_id", "table_no").orderBy("part_no")
    open_tables = (
        part_summaries.withColumn(
            "table_no", count_if("starts_table").over(file_window)
        )
        .withColumns(
            {
                field: first(field, ignorenulls=True).over(table_window)
                for field in ("name", "header")
            }
        )
        .select(
            *part_keys,
            lag(struct("name", "header")).over(file_window).alias("open_table"),
        )
    )
    grids = parts.join(open_tables.hint("merge"), part_keys).select(
        "*", posexplode("grids").alias("position", "grid")
    )
    return grids.filter("position > 0 OR size(grid.rows) > 0").selectExpr(
        "file_id",
        "shiftleft(part_no, 32) + position AS grid_ix",
        "if(position = 0, open_table.name, grid.table_name) AS table_name",
        "array_compact(array_prepend(grid.rows, if(position = 0, open_table.header, NULL))) AS rows",
    )


def sheets_to_grids(sheets: Column | str) -> Column:
    """Convert each sheet of a decoded workbook or CSV file to a grid named after the sheet."""
    return transform(
        sheets,
        lambda sheet: struct(
            sheet["sheet_name"].alias("table_name"),
            transform(sheet["rows"]["cells"], stripped_cells).alias("rows"),
        ),
    )


def extract_grid_listings(grids: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Unpivot grids to one row per dated product price, with ``keep_columns`` and the cell's ``row_ix`` and ``col_ix``.

    The header is the first row with at least two non-empty cells, and determines the layout:

    * by item: an Item column and price columns; each row is one listing.
    * dates across: an Item column; every other cell is a price, dated by its header.
    * dates down: a Date column; every other cell is a price of the product in its header.

    If the grids have a ``report_date`` column, a non-null value sets the date of all listings in that grid.
    """
    price_date = coalesce("report_date", parse_date("printed_date"))
    return _extract_listings(grids, keep_columns, "price_date", price_date)


def extract_raw_listings(grids: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Like ``extract_grid_listings``, but return the raw ``printed_date``, whether or not it can be parsed."""
    return _extract_listings(
        grids,
        keep_columns,
        "printed_date",
        coalesce(col("report_date").cast("string"), "printed_date"),
    )


def _extract_listings(
    grids: DataFrame, keep_columns: Sequence[str], date_column: str, date_expr: Column
) -> DataFrame:
    if "report_date" not in grids.columns:
        grids = grids.withColumn("report_date", lit(None).cast("date"))
    layout = col("layout")
    header = get("header", "col_ix")
    cell = get("cells", "col_ix")

    def get_cell(column: str) -> Column:
        return get("cells", _get_column_position(column))

    raw_fields = {column: get_cell(column) for column in PRICE_COLUMNS} | {
        "wtd_avg": when(layout == _BY_ITEM, get_cell("wtd_avg")).otherwise(cell),
        "table_name": when(
            _get_column_position("table") >= 0, get_cell("table")
        ).otherwise(col("table_name")),
        "product": when(layout == _DATES_DOWN, header).otherwise(get_cell("item")),
        "frequency": get_cell("period"),
        "printed_date": when(layout == _DATES_ACROSS, header).otherwise(
            get_cell("date")
        ),
    }
    listings = (
        _explode_price_cells(_detect_layout(grids, keep_columns))
        .withColumns(raw_fields)
        .filter(has_word("product"))
    )
    id_columns = [*keep_columns, "row_ix", "col_ix"]
    text_columns = (name for name in raw_fields if name != date_column)
    dated_listings = listings.select(
        *id_columns, *text_columns, evaluate_once(**{date_column: date_expr})
    ).filter(isnotnull(date_column))
    # A separate generator also keeps the generated method small enough for the JVM to compile.
    listing_key = product_key("table_name", "product", "frequency")
    return dated_listings.select(
        *id_columns,
        date_column,
        evaluate_once(listing_key=listing_key, prices=preferred_prices()),
    ).select(*id_columns, "listing_key", date_column, "prices")


def _get_column_position(column: str) -> Column:
    """Return the index of a named column in the grid, or -1 if it is missing or unused by the layout."""
    return get("positions", _NAMED_COLUMNS.index(column))


def _detect_layout(grids: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Find each grid's header, its layout and the positions of its named columns."""
    header = get("rows", "header_ix")
    column_names = transform(header, column_name)
    has_item = array_contains("names", "item")
    layout = (
        when(
            has_item & arrays_overlap("names", lit(list(PRINTED_PRICE_COLUMNS))),
            _BY_ITEM,
        )
        .when(has_item, _DATES_ACROSS)
        .when(array_contains("names", "date"), _DATES_DOWN)
    )

    def find_position(name: Column) -> Column:
        is_used = (col("layout") == _BY_ITEM) | name.isin("item", "date")
        return when(is_used, array_position("names", name).cast("int") - 1).otherwise(
            -1
        )

    return (
        grids.select(*keep_columns, "table_name", "report_date", "rows")
        .select("*", evaluate_once(header_ix=find_header_position("rows") - 1))
        .select("*", evaluate_once(header=header, names=column_names))
        .withColumn("layout", layout)
        .filter("layout IS NOT NULL")
        .withColumn("positions", transform(lit(list(_NAMED_COLUMNS)), find_position))
    )


def _explode_price_cells(grids: DataFrame) -> DataFrame:
    """Explode grids to one row per non-empty listing cell, keeping the ``cells`` of its source row."""
    layout = col("layout")
    label_ix = when(layout == _DATES_DOWN, _get_column_position("date")).otherwise(
        _get_column_position("item")
    )
    value_indices = array_remove(sequence(lit(0), array_size("header") - 1), label_ix)
    return (
        grids.withColumn(
            "listing_columns",
            when(layout == _BY_ITEM, array(label_ix)).otherwise(value_indices),
        )
        .select("*", posexplode("rows").alias("row_ix", "cells"))
        .filter("row_ix > header_ix")
        .withColumn("col_ix", explode("listing_columns"))
        .filter(get("cells", "col_ix") != "")
    )
