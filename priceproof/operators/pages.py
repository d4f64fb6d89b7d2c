"""Extract visible text, tables and links from captured web pages.

Each page is parsed once, in the partition that reads it. Later steps are array expressions on that
row, so extracting lines, cells or records never shuffles page content.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_max,
    array_remove,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    expr,
    flatten,
    get,
    isnull,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
)

from priceproof.functions.arrays import head_and_tail, int_range, drop_first
from priceproof.functions.dates import parse_date
from priceproof.functions.files import resolve_url
from priceproof.functions.python_values import limit_arrow_batch_size
from priceproof.functions.text import strip, replace_literal
from priceproof.operators.grids import stripped_cells
from priceproof.operators.relational import (
    evaluate_once,
    fetch_by_id,
    get_latest_per_key,
    skew_join,
)
from priceproof.sources.html import TAIL_ROWS, read_page

# HTML elements removed along with their content, and the id of the chart block that is also removed.
NOISE_ELEMENTS = (
    "style",
    "script",
    "meta",
    "img",
    "b",
    "i",
    "u",
    "font",
    "small",
    "big",
    "center",
    "head",
    "option",
)
CHART_ID = "full-chart-content"

# Leading rows kept when truncating a long table, for price extraction and for locating controls.
PRICE_HEAD_ROWS = 25
LOCATOR_HEAD_ROWS = 5

# Number of navigation tables at the start of a generated report page.
NAVIGATION_TABLES = 3

PAGE_KEYS = ["spider", "url"]
CAPTURE_ORDER = ["fetched_at", "capture_id"]


def parse_pages(captures: DataFrame, *parts: str) -> DataFrame:
    """Replace ``html`` with a ``page`` struct holding the requested parts, with noise elements removed."""
    return _replace_html_with_page(
        captures, read_page("html", parts, lit(list(NOISE_ELEMENTS)), CHART_ID)
    )


def parse_by_profile(captures: DataFrame) -> DataFrame:
    """Parse pieces and tables like ``parse_pages``, applying each row's ``profile`` and ``trim_rows``."""
    noise_tags = lit(list(NOISE_ELEMENTS))
    excluded_tags = when(
        col("profile") == "tables_no_p", array_append(noise_tags, "p")
    ).otherwise(noise_tags)
    head_rows = when(col("trim_rows"), PRICE_HEAD_ROWS)
    return _replace_html_with_page(
        captures,
        read_page("html", ["pieces", "tables"], excluded_tags, CHART_ID, head_rows),
    )


def parse_for_locating(captures: DataFrame, *parts: str) -> DataFrame:
    """Parse like ``parse_pages``, but also remove emphasis elements and truncate every long table."""
    excluded_tags = lit([*NOISE_ELEMENTS, "em", "strong"])
    return _replace_html_with_page(
        captures,
        read_page(
            "html",
            parts,
            excluded_tags,
            CHART_ID,
            lit(LOCATOR_HEAD_ROWS),
            trim_first=False,
        ),
    )


def _replace_html_with_page(captures: DataFrame, page: Column) -> DataFrame:
    passthrough_cols = [name for name in captures.columns if name != "html"]
    return limit_arrow_batch_size(captures).select(
        *passthrough_cols, evaluate_once(page=page)
    )


def lines() -> Column:
    """Return the stripped, non-empty lines of the parsed ``page``."""
    return array_remove(
        transform(
            split(replace_literal(array_join("page.pieces", "\n"), "\r", "\n"), "\n"),
            strip,
        ),
        "",
    )


def edge_lines() -> Column:
    """Return a history's header and first and last data lines, which include the latest in either sort order."""
    return flatten(
        transform(array(lines()), lambda all_lines: head_and_tail(all_lines, 2, 1))
    )


def to_single_line(markup: Column | str) -> Column:
    """Remove line feeds, tabs and surrounding whitespace from markup."""
    return strip(replace_literal(replace_literal(markup, "\n"), "\t"))


def get_latest_captures(captures: DataFrame) -> DataFrame:
    """Return the latest ``capture_id`` per spider and URL without reading the ``html`` column."""
    return get_latest_per_key(captures, PAGE_KEYS, CAPTURE_ORDER).drop("fetched_at")


def join_latest_capture(
    units: DataFrame, captures: DataFrame, latest_captures: DataFrame | None = None
) -> DataFrame:
    """Inner-join rows to the ``capture_id`` and ``html`` of the latest capture for their spider and URL.

    Pass ``latest_captures`` to reuse an existing result of ``get_latest_captures``.
    """
    matched_units = skew_join(
        units,
        get_latest_captures(captures) if latest_captures is None else latest_captures,
        PAGE_KEYS,
    )
    return fetch_by_id(
        matched_units, captures.select("capture_id", "html"), "capture_id"
    )


def filter_captures_by_source(
    captures: DataFrame,
    routes: DataFrame,
    condition: str,
    setting_cols: Sequence[str] = (),
) -> DataFrame:
    """Keep captures whose source satisfies ``condition`` and add that source's ``setting_cols``."""
    return skew_join(
        captures, routes.filter(condition).select("spider", *setting_cols), ["spider"]
    )


def extract_text_lines(captures: DataFrame) -> DataFrame:
    """Return one row per visible line of each page."""
    parsed = parse_pages(captures.select("capture_id", "html"), "pieces")
    return parsed.select("capture_id", posexplode(lines()).alias("line_ix", "line"))


def clean_content(captures: DataFrame) -> DataFrame:
    """Replace ``html`` with the ``content`` that the row's ``profile`` selects for extraction, or a failure ``reason``."""

    def get_table_text(table: Column) -> Column:
        return array_join(
            F.slice("page.pieces", table["first_piece"] + 1, table["n_pieces"]), "\n"
        )

    profile = col("profile")
    failure = col("page.failure")
    content = (
        when(profile == "first_table", get_table_text(get("page.tables", 0)))
        .when(profile == "page_text", array_join(lines(), "\n"))
        .when(profile == "edge_lines", array_join(edge_lines(), "\n"))
        .otherwise(array_join(transform("page.tables", get_table_text), " "))
    )
    return (
        parse_by_profile(captures)
        .select("*", evaluate_once(content=content, reason=failure))
        .drop("page")
    )


def clean_captures(captures: DataFrame, routes: DataFrame) -> DataFrame:
    """Apply ``clean_content`` to all captures whose source has a text profile."""
    return clean_content(
        filter_captures_by_source(
            captures, routes, "profile <> 'named_tables'", ["profile", "trim_rows"]
        )
    )


def extract_tables(captures: DataFrame) -> DataFrame:
    """Explode ``html`` into one row per table: a grid named after its first cell, with ``is_header`` flags."""
    exploded = parse_pages(captures, "tables").select(
        "*", posexplode("page.tables").alias("table_ix", "table")
    )
    grids = exploded.select(
        "*",
        "table.rows",
        "table.is_header",
        _get_first_cell(col("table.rows")).alias("table_name"),
    )
    return grids.drop("page", "table")


def _get_first_cell(rows: Column) -> Column:
    return get(get(F.filter(rows, lambda cells: array_size(cells) > 0), 0), 0)


def extract_table_cells(captures: DataFrame) -> DataFrame:
    """Return one row per cell of every table."""
    rows = extract_tables(captures.select("capture_id", "html")).select(
        "capture_id",
        "table_ix",
        posexplode(arrays_zip("rows", "is_header")).alias("row_ix", "row"),
    )
    cells = rows.select("*", posexplode("row.rows").alias("col_ix", "cell"))
    return cells.select(
        "capture_id",
        "table_ix",
        "row_ix",
        "col_ix",
        get("row.is_header", "col_ix").alias("is_header"),
        "cell",
    )


def get_truncated_table_rows(
    captures: DataFrame, head_rows: Sequence[int]
) -> DataFrame:
    """Return the table rows that remain after truncation, for each value in ``head_rows``."""
    rows = extract_tables(captures.select("capture_id", "html")).withColumn(
        "n_rows", array_size("rows")
    )
    return (
        rows.select(
            "capture_id",
            "table_ix",
            "n_rows",
            posexplode("rows").alias("row_ix", "cells"),
        )
        .withColumn("head_rows", explode(lit(list(head_rows))))
        .filter(f"row_ix < head_rows OR row_ix >= n_rows - {TAIL_ROWS}")
        .select("capture_id", "table_ix", "head_rows", "row_ix", "n_rows", "cells")
    )


def extract_profile_grids(captures: DataFrame, trimmed: bool = True) -> DataFrame:
    """Explode ``html`` into the grids selected by the row's ``profile``, or one row with a failure ``reason``.

    If ``trimmed`` is false, long tables and histories keep all their rows.
    """
    if not trimmed:
        captures = captures.withColumn("trim_rows", lit(False))

    def build_grid(name: Column, rows: Column) -> Column:
        return struct(name.alias("table_name"), rows.alias("rows"))

    csv_rows = transform(
        edge_lines() if trimmed else lines(),
        lambda line: stripped_cells(split(line, ",")),
    )
    grids = (
        when(array_size("page.pieces") == 0, None)
        .when(
            col("profile") == "edge_lines",
            array(build_grid(lit(None).cast("string"), csv_rows)),
        )
        .otherwise(
            transform(
                _select_profile_tables(),
                lambda table: build_grid(_get_first_cell(table["rows"]), table["rows"]),
            )
        )
    )
    exploded = parse_by_profile(captures).select(
        "*", posexplode_outer(grids).alias("grid_ix", "grid")
    )
    reason = coalesce("page.failure", when(isnull("grid.rows"), "no table"))
    return exploded.select("*", "grid.*", reason.alias("reason")).drop("page", "grid")


def extract_profile_blocks(captures: DataFrame) -> DataFrame:
    """Replace ``html`` with ``blocks``: the content selected by the row's ``profile``, in page order.

    Blocks use the ``grids.parse_text_blocks`` format. A table with nested tables is only used for page layout, so its
    own text is treated as lines. A caption becomes the table name.
    """
    profile = col("profile")
    pieces = col("page.pieces")
    tables = col("page.tables")

    def get_piece_indices(table: Column) -> Column:
        return int_range(table["first_piece"], table["first_piece"] + table["n_pieces"])

    def is_grid(table: Column, table_ix: Column) -> Column:
        has_nested_table = (
            get(tables, table_ix + 1)["first_piece"]
            < table["first_piece"] + table["n_pieces"]
        )
        has_cells = array_size(flatten(table["rows"])) > 0
        return (
            has_cells
            & ~has_nested_table.eqNullSafe(True)
            & array_contains("shown", table["first_piece"])
        )

    def build_block(name: Column, rows: Column) -> Column:
        return struct(
            name.alias("table_name"), rows.cast("array<array<string>>").alias("rows")
        )

    def lines_to_blocks(text_lines: Column) -> Column:
        return transform(text_lines, lambda line: build_block(strip(line), array()))

    def build_table_entry(table: Column) -> Column:
        first_text = pieces[table["first_piece"]]
        first_cell = get(array_remove(flatten(table["rows"]), ""), 0)
        table_block = build_block(
            when(~first_cell.startswith(first_text), first_text), table["rows"]
        )
        return struct(
            table["first_piece"].alias("place"), array(table_block).alias("blocks")
        )

    def build_text_entry(piece_ix: Column) -> Column:
        return struct(
            piece_ix.alias("place"),
            lines_to_blocks(split(pieces[piece_ix], "[\r\n]")).alias("blocks"),
        )

    table_piece_indices = flatten(
        transform(_select_profile_tables(), get_piece_indices)
    )
    selected_indices = when(
        profile == "page_text", int_range(lit(0), array_size(pieces))
    ).otherwise(table_piece_indices)
    non_grid_indices = array_except(
        "shown", flatten(transform("grids", get_piece_indices))
    )
    sorted_entries = sort_array(
        concat(
            transform("grids", build_table_entry),
            transform(non_grid_indices, build_text_entry),
        )
    )
    blocks = when(profile == "edge_lines", lines_to_blocks(edge_lines())).otherwise(
        flatten(sorted_entries["blocks"])
    )
    return (
        parse_by_profile(captures)
        .select("*", evaluate_once(shown=selected_indices))
        .select("*", evaluate_once(grids=F.filter(tables, is_grid)))
        .withColumn("blocks", blocks)
        .drop("page", "shown", "grids")
    )


def _select_profile_tables() -> Column:
    return expr("if(profile = 'first_table', slice(page.tables, 1, 1), page.tables)")


def named_tables(captures: DataFrame) -> DataFrame:
    """Explode ``html`` into the tables of a generated report page, each with the page's report date.

    A valid table has its ``table_name`` in the first row, ``headers`` in the second and ``records``
    below. Invalid tables and pages without tables get a rejection ``reason``.
    """

    def filter_cells(row: Column, is_header: bool) -> Column:
        return F.filter(
            row["rows"], lambda _, col_ix: row["is_header"][col_ix] == is_header
        )

    date_link = get(F.filter("page.links", lambda link: link["in_table"]), 0)
    report_tables = drop_first("page.tables", NAVIGATION_TABLES)
    exploded = (
        _replace_html_with_page(captures, read_page("html", ["tables", "links"]))
        .withColumn("report_date_raw", strip(array_join(date_link["pieces"], "")))
        .withColumn("report_date", parse_date("report_date_raw"))
        .select("*", posexplode_outer(report_tables).alias("position", "table"))
    )
    rows = arrays_zip(
        col("table.rows").alias("rows"), col("table.is_header").alias("is_header")
    )
    parsed_tables = exploded.withColumn("flagged_rows", rows).select(
        "*",
        evaluate_once(
            table_name=get(filter_cells(get("flagged_rows", 0), True), 0),
            headers=filter_cells(get("flagged_rows", 1), True),
            records=transform(
                drop_first("flagged_rows", 2), lambda row: filter_cells(row, False)
            ),
        ),
    )
    max_record_width = zeroifnull(array_max(transform("records", array_size)))
    reason = (
        when(isnull("position"), coalesce("page.failure", lit("no table")))
        .when(isnull("table_name"), "no table name")
        .when(isnull("headers"), "no header row")
        .when(
            max_record_width != array_size("headers"),
            "records and headers differ in width",
        )
    )
    validated_tables = parsed_tables.withColumns(
        {"table_ix": col("position") + NAVIGATION_TABLES, "reason": reason}
    )
    return validated_tables.drop("page", "position", "table", "flagged_rows")


def extract_named_table_grids(captures: DataFrame) -> DataFrame:
    """Return ``named_tables`` as grids with the page's report date; undated grids get a rejection ``reason``."""
    return named_tables(captures).withColumns(
        {
            "grid_ix": col("table_ix"),
            "rows": concat(array("headers"), "records"),
            "reason": coalesce("reason", when(isnull("report_date"), "no report date")),
        }
    )


def explode_record_cells(accepted_tables: DataFrame) -> DataFrame:
    """Explode named tables into one row per record and header."""
    return (
        accepted_tables.select("*", posexplode("records").alias("record_ix", "record"))
        .select("*", posexplode("headers").alias("col_ix", "header"))
        .selectExpr(
            "capture_id",
            "table_ix",
            "record_ix + 2 AS row_ix",
            "col_ix",
            "table_name",
            "header",
            "get(record, col_ix) AS cell",
            "report_date_raw",
            "report_date",
        )
    )


def find_links_by_label(captures: DataFrame, label: str) -> DataFrame:
    """Return the absolute URL of each page's link containing the lowercase ``label``, preferring an exact match."""

    def normalize_link(link: Column) -> Column:
        text = regexp_replace(
            array_join(link["pieces"], " "), r"\p{IsWhite_Space}+", " "
        )
        return struct(link["href"].alias("href"), trim(lower(text)).alias("label"))

    links = transform("page.links", normalize_link)
    candidates = F.filter(
        links, lambda link: link["href"].isNotNull() & link["label"].contains(label)
    )
    with_candidates = parse_pages(
        captures.select("capture_id", "url", "html"), "links"
    ).select("*", evaluate_once(candidates=candidates))
    ranked_candidates = concat(
        F.filter("candidates", lambda link: link["label"] == label), "candidates"
    )
    best_links = with_candidates.select(
        "capture_id",
        "url",
        evaluate_once(
            href=get(ranked_candidates, 0)["href"],
            n_candidates=zeroifnull(array_size("candidates")),
        ),
    )
    return best_links.select(
        "capture_id",
        "url",
        resolve_url("url", "href").alias("file_url"),
        "n_candidates",
    )
