"""PDF layout analysis: group positioned text into titles, paragraphs, tables and footers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    array_size,
    asc,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    exists,
    forall,
    inline,
    lag,
    last,
    lead,
    least,
    length,
    lit,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from priceproof.functions.text import ordered_string_agg, strip
from priceproof.operators.pdf_tables import (
    has_amount,
    split_panels,
    find_table_captions,
)
from priceproof.sources.folders import materialize
from priceproof.sources.pdf import Decoder, plain_pdf_runs, read_text_runs

# Minimum ratio of a title's font size to the file's body font size.
_TITLE_FACTOR = 1.2
_PAGE_NUMBER_PATTERN = r"(?i)\A(?:page\s*)?[0-9]+(?:\s*(?:of|/)\s*[0-9]+)?\z"
# Alignment tolerance in ems for cells in the same column, regardless of justification.
_ALIGNMENT_EMS = 5
# Typical character width in ems.
_CHARACTER_EMS = 0.5


def extract_text_runs(pdfs: DataFrame, decoder: Decoder = plain_pdf_runs) -> DataFrame:
    """Replace ``content`` with the file's text ``runs``, or a failure ``reason``."""
    decoded = pdfs.select("*", inline(array(read_text_runs("content", decoder)))).drop(
        "content"
    )
    return decoded.withColumn(
        "reason", coalesce("reason", when(array_size("runs") == 0, "no text"))
    )


def extract_layout_elements(decoded: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Return one row per layout element of each file, numbered in reading order, in the ``pdf_elements`` schema.

    Runs that share a baseline form a line. A line is a Title if its font is large, a Footer if it is a page
    number at the bottom, and a Table row if it contains "|" or its separately positioned cells align in
    columns. Those cells are assigned to the header cell they align with, so blank cells do not shift columns.
    Consecutive Table or Text lines merge into one element, even across pages. Side-by-side tables
    are read one after the other, and each Table gets the ``caption`` above it. Window partitions are bounded
    by one file, which already fit in a single input value.
    """
    line_window = Window.partitionBy(*file_keys).orderBy("page_no", "baseline")
    is_last_on_page = ~lead("page_no").over(line_window).eqNullSafe(col("page_no"))
    is_large = col("size") >= col("body_size") * _TITLE_FACTOR
    lines = _group_runs_into_lines(decoded, file_keys).withColumn(
        "is_footer",
        is_last_on_page & ~is_large & col("text").rlike(_PAGE_NUMBER_PATTERN),
    )
    lines = split_panels(lines, file_keys).withColumn("is_large", is_large)

    reading_order_window = Window.partitionBy(*file_keys, "is_footer").orderBy("place")
    kind = (
        when(col("is_footer"), "Footer")
        .when(col("text").contains("|") | col("in_columns"), "Table")
        .when(col("is_large"), "Title")
        .otherwise("Text")
    )
    layout_key = struct("kind", "in_columns", "panel")
    continues_block = col("kind").isin("Table", "Text") & lag(layout_key).over(
        reading_order_window
    ).eqNullSafe(layout_key)
    lines = materialize(
        _flag_column_alignment(lines, file_keys)
        .withColumn("kind", kind)
        .withColumn("starts", ~continues_block)
        .withColumn("block", count_if("starts").over(reading_order_window))
        .withColumn(
            "header",
            last(when(col("starts"), col("cells")), ignorenulls=True).over(
                reading_order_window
            ),
        )
        .withColumn(
            "text",
            when(col("in_columns"), _align_cells_to_header()).otherwise(col("text")),
        )
        .withColumns(
            {"left": array_min("cells.left"), "right": array_max("cells.right")}
        )
        .select(
            *file_keys,
            "kind",
            "block",
            "starts",
            "place",
            "left",
            "right",
            "text",
            "cells"
        )
    )
    element_keys = [*file_keys, "kind", "block"]
    text = ordered_string_agg("text", ["place"], "\n")
    elements = lines.groupBy(element_keys).agg(
        F.min("place").alias("start"), text.alias("text")
    )
    element_no = row_number().over(Window.partitionBy(*file_keys).orderBy("start")) - 1
    return elements.join(
        find_table_captions(lines, file_keys), element_keys, "left"
    ).select(
        *file_keys,
        element_no.alias("element_no"),
        "start.page_no",
        "kind",
        "text",
        "caption"
    )


def _group_runs_into_lines(decoded: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Return each line's font ``size``, ``text`` and ``cells``, with each cell's left and estimated right edge.

    ``body_size`` is the most common font size in the file, by cell count.
    """
    runs = decoded.select(*file_keys, posexplode("runs").alias("run_ix", "run"))
    cells = (
        runs.select("*", "run.*")
        .repartition(*file_keys)
        .groupBy(*file_keys, "page_no", F.round(-col("y")).alias("baseline"), "x")
        .agg(
            strip(ordered_string_agg("text", ["run_ix"], "")).alias("text"),
            F.max("size").alias("size"),
        )
        .filter("text <> ''")
    )
    right_edge = col("x") + length("text") * col("size") * _CHARACTER_EMS
    cell = struct(col("x").alias("left"), right_edge.alias("right"), "text", "size")
    lines = cells.groupBy(*file_keys, "page_no", "baseline").agg(
        sort_array(collect_list(cell)).alias("cells"), F.max("size").alias("size")
    )
    font_size_window = Window.partitionBy(*file_keys, "size")
    n_cells, n_characters = (
        F.sum(count).over(font_size_window)
        for count in (array_size("cells"), length("text"))
    )
    return (
        lines.withColumn("text", array_join("cells.text", " "))
        .withColumn("use_of_size", struct(n_cells, n_characters, -col("size")))
        .withColumn(
            "body_size",
            max_by("size", "use_of_size").over(Window.partitionBy(*file_keys)),
        )
    )


def _misalignment(cell: Column, other: Column) -> Column:
    return least(
        F.abs(cell["left"] - other["left"]), F.abs(cell["right"] - other["right"])
    )


def _flag_column_alignment(lines: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Add ``in_columns``: whether a line's cells align with an adjacent row or the widest preceding row.

    A single cell counts as an otherwise blank row if the table continues below it with amounts rather than a header.
    """

    def fits_columns(cells_col: str, reference_col: str) -> Column:
        def has_aligned_cell(cell: Column) -> Column:
            return exists(
                reference_col,
                lambda other: _misalignment(cell, other)
                <= col("size") * _ALIGNMENT_EMS,
            )

        return (array_size(reference_col) > 1) & forall(cells_col, has_aligned_cell)

    def aligns_with(other_col: str) -> Column:
        return (array_size(other_col) > 1) & (
            fits_columns("cells", other_col) | fits_columns(other_col, "cells")
        )

    has_positioned_cells = (array_size("cells") > 1) & ~col("text").contains("|")
    # Titles separate tables, so partition by the running title count to avoid comparing lines across one.
    n_titles = count_if("is_large").over(
        Window.partitionBy(*file_keys).orderBy("place")
    )
    section_window = Window.partitionBy(
        *file_keys, "is_footer", "panel", "n_titles"
    ).rowsBetween(Window.unboundedPreceding, -1)
    above_window, below_window = (
        section_window.orderBy(order("place")) for order in (asc, desc)
    )
    row_cells = when(has_positioned_cells, col("cells"))
    with_context = lines.withColumn("n_titles", n_titles).withColumns(
        {
            "above": last(row_cells, ignorenulls=True).over(above_window),
            "widest": max_by(row_cells, array_size(row_cells)).over(above_window),
            "below": last(row_cells, ignorenulls=True).over(below_window),
        }
    )
    is_aligned_row = aligns_with("above") | aligns_with("widest") | aligns_with("below")
    is_sparse_row = (
        ~col("text").contains("|")
        & fits_columns("cells", "widest")
        & has_amount(col("below"))
    )
    in_columns = when(has_positioned_cells, is_aligned_row).otherwise(
        is_sparse_row
    ) & ~col("is_footer")
    return with_context.withColumn("in_columns", coalesce(in_columns, lit(False)))


def _align_cells_to_header() -> Column:
    """Format a row's ``cells`` as pipe-delimited text with one field per ``header`` cell."""

    def find_nearest_column(cell: Column) -> Column:
        candidates = transform(
            "header",
            lambda header_cell, ix: struct(
                _misalignment(cell, header_cell), ix.alias("ix")
            ),
        )
        return array_min(candidates)["ix"]

    def get_field_text(_: Column, ix: Column) -> Column:
        return array_join(
            F.filter("cells", lambda cell: find_nearest_column(cell) == ix)["text"], " "
        )

    has_all_columns = array_size("cells") == array_size("header")
    return array_join(
        when(has_all_columns, col("cells.text")).otherwise(
            transform("header", get_field_text)
        ),
        " | ",
    )
