"""Rule-based extraction: match each series to its product in a document and take the latest price.

A series and a listing match if they have exactly the same words, so matching is an equi-join on
a key, after the listings have been deduplicated to the latest one per key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    struct,
    when,
)

from priceproof.functions.files import file_kind
from priceproof.functions.prices import NO_PRICE, single_price
from priceproof.functions.text import product_key
from priceproof.operators import documents, listings, mailbox, pages, pdf_layout
from priceproof.operators.grids import (
    extract_element_grids,
    extract_grid_listings,
    parse_text_grids,
)
from priceproof.operators.relational import fetch_by_id, get_latest_per_key, skew_join
from priceproof.operators.sheets import extract_sheet_listings, trimmed_sheets
from priceproof.operators.worklist import UNIT_KEYS, not_ready_reason
from priceproof.sources.folders import materialize

# Prices that differ by less than this are treated as equal.
PRICE_TOLERANCE = 0.000001

# A grid's location: the capture, file or message ID, the attachment name, and the grid index.
_GRID_POSITION_COLUMNS = ["doc_id", "attachment", "grid_ix"]
_ATTACHMENT_KEYS = [*UNIT_KEYS, "message_id", "filename"]
_WORKBOOK_KEYS = ["origin", "doc_id", "filename"]
# The key of the work unit that an email attachment belongs to.
_MAIL_WORK_KEY_EXPR = "if(unit_by = 'file', filename, 'all')"


def get_work_units(worklist: DataFrame) -> DataFrame:
    """Return the distinct work units of the ready rows, with their URL and source settings."""
    return (
        worklist.filter("readiness = 'ready'")
        .select(*UNIT_KEYS, "url", "unit_by", "profile", "trim_rows")
        .distinct()
    )


def _select_unit_grids(
    grids: DataFrame,
    doc_id_expr: str,
    attachment_expr: str = "NULL",
    report_date: str = "NULL",
) -> DataFrame:
    return grids.selectExpr(
        *UNIT_KEYS,
        f"{doc_id_expr} AS doc_id",
        f"CAST({attachment_expr} AS STRING) AS attachment",
        "grid_ix",
        "table_name",
        f"CAST({report_date} AS DATE) AS report_date",
        "rows",
        "reason",
    )


def extract_page_grids(
    units: DataFrame, captures: DataFrame, latest_captures: DataFrame | None = None
) -> DataFrame:
    """Extract grids from the latest capture of each unit's page, cleaned using the source profile."""
    return _select_unit_grids(
        pages.extract_profile_grids(
            pages.join_latest_capture(units, captures, latest_captures)
        ),
        "capture_id",
    )


def extract_report_page_grids(
    units: DataFrame, captures: DataFrame, latest_captures: DataFrame | None = None
) -> DataFrame:
    """Extract the named tables from the latest capture of each unit's generated report page."""
    grids = pages.extract_named_table_grids(
        pages.join_latest_capture(units, captures, latest_captures)
    )
    return _select_unit_grids(grids, "capture_id", report_date="report_date")


def get_current_downloads(units: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return the files from the latest fetch of each unit's URL."""
    current_file_ids = documents.get_current_file_ids(downloads)
    unit_file_ids = skew_join(
        current_file_ids, units.select(*UNIT_KEYS, "url"), ["spider", "url"]
    )
    return fetch_by_id(
        unit_file_ids.drop("url"),
        downloads.select("file_id", "filename", "content"),
        "file_id",
    )


def get_file_elements(files: DataFrame, pdf_elements: DataFrame) -> DataFrame:
    """Return the layout elements of the given files."""
    return skew_join(pdf_elements, files.select("file_id"), ["file_id"], "left_semi")


def extract_download_grids(
    units: DataFrame, downloads: DataFrame, pdf_elements: DataFrame
) -> DataFrame:
    """Extract grids from each unit's current downloads."""
    return _select_unit_grids(
        extract_grids_from_files(get_current_downloads(units, downloads), pdf_elements),
        "file_id",
    )


def extract_grids_from_files(
    files: DataFrame, pdf_elements: DataFrame, real_dates: bool = False
) -> DataFrame:
    """Replace each download's ``content`` with its grids, reading it only once. PDF grids come from layout elements."""
    grids = materialize(
        documents.extract_file_grids(documents.decode(files, real_dates))
    )
    is_pdf = col("reason").eqNullSafe(documents.NO_LAYOUT_REASON)
    pdfs = grids.filter(is_pdf).drop("grid_ix", "table_name", "rows", "reason")
    pdf_grids = skew_join(
        pdfs,
        extract_element_grids(get_file_elements(pdfs, pdf_elements)),
        ["file_id"],
        "left",
    )
    return grids.filter(~is_pdf).unionByName(
        pdf_grids.withColumn("reason", when(isnull("rows"), "no table"))
    )


def decode_attachments(
    attachments: DataFrame,
    routes: DataFrame,
    trimmed: bool = True,
    real_dates: bool = False,
) -> DataFrame:
    """Apply ``documents.decode`` to attachments and add ``work_key``: the filename, or "all" for the whole source.

    Workbooks are accepted only with the XLSX content type and, if ``trimmed`` is set, are trimmed using
    the source profile. Attachments with the PDF content type keep their bytes in ``pdf``.
    """
    is_workbook = col("kind") == "workbook"
    is_pdf = col("content_type") == mailbox.PDF_TYPE
    routed = skew_join(
        attachments, routes.select("spider", "unit_by", "profile"), ["spider"]
    ).withColumns(
        {"work_key": expr(_MAIL_WORK_KEY_EXPR), "pdf": when(is_pdf, col("content"))}
    )
    reason = (
        when(isnull("filename"), "no usable attachment")
        .when(
            is_workbook & (col("content_type") != mailbox.XLSX_TYPE),
            "workbook sent as another type",
        )
        .otherwise(col("reason"))
    )
    decoded = documents.decode(routed, real_dates).withColumn("reason", reason)
    sheets = when(is_workbook, trimmed_sheets("sheets", col("profile"))).otherwise(
        col("sheets")
    )
    return decoded.withColumn("sheets", sheets) if trimmed else decoded


def mail_grids(decoded: DataFrame) -> DataFrame:
    """Extract grids from decoded non-PDF attachments."""
    return _select_unit_grids(
        documents.extract_file_grids(decoded), "message_id", "filename"
    )


def extract_attachment_layouts(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the PDF attachments, with a ``reason`` if unreadable, and their layout elements."""
    pdfs = decoded.filter("pdf IS NOT NULL").selectExpr(
        *_ATTACHMENT_KEYS, "pdf AS content"
    )
    text_runs = materialize(pdf_layout.extract_text_runs(pdfs))
    return text_runs.drop("runs"), pdf_layout.extract_layout_elements(
        text_runs, _ATTACHMENT_KEYS
    )


def mail_pdf_grids(decoded: DataFrame) -> DataFrame:
    """Extract tables from PDF attachments, named by their captions. A PDF with no tables gets a ``reason``."""
    pdfs, elements = extract_attachment_layouts(decoded)
    tables = elements.filter("kind = 'Table'").withColumnRenamed(
        "caption", "table_name"
    )
    reason = coalesce("reason", when(isnull("text"), "no table"))
    grids = pdfs.join(tables, _ATTACHMENT_KEYS, "left").withColumns(
        {
            "grid_ix": col("element_no"),
            "rows": parse_text_grids("text")[0]["rows"],
            "reason": reason,
        }
    )
    return _select_unit_grids(grids, "message_id", "filename")


def get_unit_workbooks(
    current_downloads: DataFrame, attachments: DataFrame, routes: DataFrame
) -> DataFrame:
    """Return the workbooks from ``get_current_downloads`` and usable attachments, with unit keys and ``content``."""
    xlsx_attachments = attachments.filter(col("content_type") == mailbox.XLSX_TYPE)
    routed = skew_join(xlsx_attachments, routes.select("spider", "unit_by"), ["spider"])
    files = current_downloads.selectExpr(
        *UNIT_KEYS, "'download' AS origin", "file_id AS doc_id", "filename", "content"
    ).union(
        routed.selectExpr(
            "spider", _MAIL_WORK_KEY_EXPR, "'mail'", "message_id", "filename", "content"
        )
    )
    return files.filter(file_kind("filename") == "workbook")


def match_grids(worklist: DataFrame, grids: DataFrame) -> DataFrame:
    """Join each worklist row to the latest matching listing in its unit's grids, or set a ``reason``.

    ``grids`` includes rejected grids, to distinguish a missing document from one with no usable table.
    In the latter case, ``detail`` holds one of the rejection reasons.
    """
    grid_listings = extract_grid_listings(
        grids.filter("reason IS NULL"), [*UNIT_KEYS, *_GRID_POSITION_COLUMNS]
    )
    latest_listings = get_latest_per_key(
        grid_listings,
        [*UNIT_KEYS, "listing_key"],
        ["price_date", *_GRID_POSITION_COLUMNS, "row_ix", "col_ix"],
        ["prices"],
    )
    return _join_latest_listing(worklist, latest_listings, grids)


def match_sheet_rows(worklist: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Like ``match_grids``, for ``read_sheet_rows`` over ``get_unit_workbooks``. Never collects a whole sheet."""
    sheet_listings = extract_sheet_listings(
        sheet_rows.filter("reason IS NULL"), [*UNIT_KEYS, *_WORKBOOK_KEYS]
    )
    order_columns = ["price_date", *_WORKBOOK_KEYS, "sheet_ix", "row_ix", "col_ix"]
    return _join_latest_listing(
        worklist,
        get_latest_per_key(
            sheet_listings, [*UNIT_KEYS, "listing_key"], order_columns, ["prices"]
        ),
        sheet_rows,
    )


def _join_latest_listing(
    worklist: DataFrame, latest_listings: DataFrame, parse_results: DataFrame
) -> DataFrame:
    """Join each row to the latest listing for its key, using its unit's ``parse_results`` to explain unmatched rows."""
    has_table = bool_or(isnull("reason"))
    unit_status = parse_results.groupBy(*UNIT_KEYS).agg(
        has_table.alias("has_table"), when(~has_table, F.min("reason")).alias("detail")
    )
    matched = skew_join(
        skew_join(
            _add_listing_key(worklist),
            latest_listings,
            [*UNIT_KEYS, "listing_key"],
            "left",
        ),
        unit_status,
        UNIT_KEYS,
        "left",
    )
    missing_reason = when(isnull("has_table"), "no_document").when(
        ~col("has_table"), "no_table"
    )
    return matched.withColumn(
        "reason", coalesce(not_ready_reason(), missing_reason, _unmatched_reason())
    )


def match_feed(worklist: DataFrame, dated_rows: DataFrame) -> DataFrame:
    """Join each worklist row to the latest matching row of its tabular report, or set a ``reason``."""
    matched = skew_join(
        add_listing_lookup_keys(worklist),
        listings.get_latest_rows(dated_rows),
        listings.LISTING_KEYS,
        "left",
    )
    return matched.withColumn(
        "reason", coalesce(not_ready_reason(), _unmatched_reason())
    )


def add_listing_lookup_keys(worklist: DataFrame) -> DataFrame:
    """Add the ``report_url`` and ``listing_key`` join keys to the worklist."""
    return _add_listing_key(worklist).withColumn("report_url", col("url"))


def _add_listing_key(worklist: DataFrame) -> DataFrame:
    return worklist.withColumn("listing_key", product_key("extract_spec"))


def _unmatched_reason() -> Column:
    return when(col("listing_key") == "", "no_spec").when(
        isnull("price_date"), "no_match"
    )


def audit_stored_prices(ready_rows: DataFrame, usable_rows: DataFrame) -> DataFrame:
    """For each matched row, return the price published as of its stored date and the number of later report issues."""
    price_histories = (
        listings.deduplicate_rows(usable_rows)
        .groupBy(*listings.LISTING_KEYS)
        .agg(
            collect_list(
                when(col("price") != NO_PRICE, struct("price_date", "price"))
            ).alias("issues")
        )
    )
    issues_to_date = F.filter(
        "issues", lambda issue: issue["price_date"] <= col("end_date")
    )
    with_history = skew_join(
        add_listing_lookup_keys(ready_rows.filter("end_date IS NOT NULL")),
        price_histories,
        listings.LISTING_KEYS,
    )
    as_of_issue = array_max("known")
    return with_history.withColumn("known", issues_to_date).select(
        "line_no",
        "sic",
        "end_date",
        "last_index_price",
        as_of_issue["price_date"].alias("published_date"),
        as_of_issue["price"].alias("published_price"),
        (F.abs(as_of_issue["price"] - col("last_index_price")) < PRICE_TOLERANCE).alias(
            "agrees"
        ),
        (array_size("issues") - array_size("known")).cast("bigint").alias("n_missed"),
    )


def compare_with_model_items(matched: DataFrame, model_items: DataFrame) -> DataFrame:
    """Compare the output of ``match_feed`` with the model's item per spider and sic, and add a ``verdict``."""
    rule_results = matched.select(
        "line_no",
        "sic",
        "spider",
        col("price_date").alias("rule_date"),
        single_price("prices").alias("rule_price"),
    )
    model_results = model_items.selectExpr(
        "spider", "sic", "reply_id", "price_date AS model_date", "price AS model_price"
    )
    rule_missing = isnull("rule_date")
    model_missing = isnull("reply_id")
    verdict = (
        when(rule_missing & model_missing, "neither")
        .when(model_missing, "rule_only")
        .when(rule_missing, "model_only")
        .when(expr("NOT model_date <=> rule_date"), "date_differs")
        .when(F.abs(col("model_price") - col("rule_price")) < PRICE_TOLERANCE, "agree")
        .otherwise("price_differs")
    )
    return skew_join(rule_results, model_results, ["spider", "sic"], "left").select(
        "line_no",
        "sic",
        "rule_date",
        "rule_price",
        "model_date",
        "model_price",
        verdict.alias("verdict"),
    )
