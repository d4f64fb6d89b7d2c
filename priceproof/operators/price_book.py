"""Normalize prices from every source channel into a common quote schema and match series against them.

A quote is one dated price for one product in one document. A document is a report URL or an email
attachment's filename. By default, the grid extractors read the current documents, truncated according to
each source's profile. With ``history``, they read every ingested version in full. If ``target_urls``
(``spider``, ``url``) is given, only those URLs are parsed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from priceproof.functions.prices import single_price
from priceproof.functions.text import product_key
from priceproof.operators import documents, extraction, listings, matching, pages, typos
from priceproof.operators.grids import extract_grid_listings
from priceproof.operators.relational import fetch_by_id, get_latest_per_key, skew_join
from priceproof.operators.worklist import is_downloaded
from priceproof.sources.folders import materialize
from priceproof.sources.output import filter_accepted

PRODUCT_KEYS = ["spider", "document", "listing_key"]

GRID_KEYS = [
    "spider",
    "document",
    "origin",
    "landed_at",
    "origin_id",
    "filename",
    "grid_ix",
]
# Sort order for deduplicating quotes with the same date; the last one is kept.
RECENCY_ORDER = ["landed_at", "origin_id", "filename", "grid_ix", "row_ix", "col_ix"]
_PAGE_PROFILES = (
    "named_tables",
    "first_table",
    "all_tables",
    "tables_no_p",
    "page_text",
    "edge_lines",
)


def _filter_by_urls(
    df: DataFrame, target_urls: DataFrame | None, url_col: str = "url"
) -> DataFrame:
    if target_urls is None:
        return df
    return skew_join(
        df,
        target_urls.selectExpr("spider", f"url AS {url_col}").distinct(),
        ["spider", url_col],
        "left_semi",
    )


def extract_row_quotes(
    price_rows: DataFrame,
    routes: DataFrame,
    history: bool,
    target_urls: DataFrame | None = None,
) -> DataFrame:
    """Extract quotes from sources that deliver tabular rows; without ``history``, keep only the latest per product."""
    dated_rows = (
        filter_accepted(listings.parse_row_dates(price_rows))
        if history
        else listings.filter_latest_issues(price_rows)
    )
    rows = select_price_rows(dated_rows, routes, target_urls)
    return typed_rows_to_quotes(
        listings.normalize_rows(rows) if history else listings.get_latest_rows(rows)
    )


def select_price_rows(
    price_rows: DataFrame, routes: DataFrame, target_urls: DataFrame | None
) -> DataFrame:
    """Select the input rows for ``extract_row_quotes``."""
    sources = routes.filter("channel = 'rows'").select("spider")
    if target_urls is None:
        return skew_join(price_rows, sources, ["spider"], "left_semi")
    return _filter_by_urls(
        price_rows,
        skew_join(target_urls, sources, ["spider"], "left_semi"),
        "report_url",
    )


def typed_rows_to_quotes(typed_rows: DataFrame, notes: Sequence[str] = ()) -> DataFrame:
    """Convert typed rows to the quote schema, passing through the columns in ``notes``."""
    return typed_rows.selectExpr(
        *(
            "spider",
            "report_url AS document",
            "'rows' AS origin",
            "landed_at",
            "row_id AS origin_id",
        ),
        *(
            "'' AS filename",
            "0L AS grid_ix",
            "0 AS row_ix",
            "0 AS col_ix",
            "listing_key",
            "price_date",
            "prices",
        ),
        *notes,
    )


def _add_grid_origin(grids: DataFrame, origin: str, **column_exprs: str) -> DataFrame:
    column_exprs = {
        "origin": f"'{origin}'",
        "filename": "''",
        "grid_ix": "bigint(grid_ix)",
        **column_exprs,
    }
    if "report_date" not in grids.columns:
        column_exprs["report_date"] = "date(NULL)"
    with_origin = grids.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
    return with_origin.select(*GRID_KEYS, "table_name", "report_date", "rows", "reason")


def extract_page_grids(
    captures: DataFrame,
    routes: DataFrame,
    history: bool,
    target_urls: DataFrame | None = None,
) -> DataFrame:
    """Extract grids from web page sources, with a rejection ``reason`` for each unusable page or table."""
    return extract_grids_from_captures(
        select_captures(captures, routes, history, target_urls),
        captures,
        trimmed=not history,
    )


def select_captures(
    captures: DataFrame, routes: DataFrame, history: bool, target_urls: DataFrame | None
) -> DataFrame:
    """Select the input captures for ``extract_page_grids``, with their source settings and without ``html``."""
    versions = captures.select(*pages.PAGE_KEYS, *pages.CAPTURE_ORDER)
    versions = (
        versions
        if history
        else get_latest_per_key(versions, pages.PAGE_KEYS, pages.CAPTURE_ORDER)
    )
    sources = routes.filter(
        (col("channel") == "page") & col("profile").isin(*_PAGE_PROFILES)
    )
    with_settings = skew_join(
        versions,
        sources.select("spider", "channel", "profile", "trim_rows"),
        ["spider"],
    )
    return materialize(
        _filter_by_urls(with_settings.filter(~is_downloaded()), target_urls)
    )


def extract_grids_from_captures(
    selected_captures: DataFrame, captures: DataFrame, trimmed: bool
) -> DataFrame:
    """Extract grids from the captures returned by ``select_captures``."""
    is_report = col("profile") == "named_tables"
    report_pages, other_pages = (
        fetch_by_id(
            selected_captures.filter(condition),
            captures.select("capture_id", "html"),
            "capture_id",
        )
        for condition in (is_report, ~is_report)
    )
    origin_exprs = {
        "document": "url",
        "landed_at": "fetched_at",
        "origin_id": "capture_id",
    }
    report_grids = _add_grid_origin(
        pages.extract_named_table_grids(report_pages), "page", **origin_exprs
    )
    return report_grids.union(
        _add_grid_origin(
            pages.extract_profile_grids(other_pages, trimmed=trimmed),
            "page",
            **origin_exprs,
        )
    )


def extract_download_grids(
    downloads: DataFrame,
    pdf_elements: DataFrame,
    routes: DataFrame,
    history: bool,
    target_urls: DataFrame | None = None,
) -> DataFrame:
    """Extract grids from downloaded reports, using the last file per name and fetch; unusable files get a ``reason``."""
    return extract_grids_from_downloads(
        select_downloads(downloads, routes, history, target_urls), pdf_elements
    )


def select_downloads(
    downloads: DataFrame,
    routes: DataFrame,
    history: bool,
    target_urls: DataFrame | None,
) -> DataFrame:
    """Select the input files for ``extract_download_grids``."""
    if history:
        versions = downloads.groupBy("spider", "url", "fetched_at", "filename").agg(
            F.max("file_id").alias("file_id")
        )
    else:
        versions = documents.get_current_file_ids(downloads)
    with_settings = skew_join(
        versions,
        routes.filter("channel <> 'rows'").select("spider", "channel", "profile"),
        ["spider"],
    )
    return fetch_by_id(
        _filter_by_urls(with_settings.filter(is_downloaded()), target_urls).select(
            "file_id"
        ),
        downloads,
        "file_id",
    )


def extract_grids_from_downloads(
    files: DataFrame, pdf_elements: DataFrame
) -> DataFrame:
    """Extract grids from the files returned by ``select_downloads``."""
    grids = extraction.extract_grids_from_files(files, pdf_elements, real_dates=True)
    return _add_grid_origin(
        grids, "download", document="url", landed_at="fetched_at", origin_id="file_id"
    )


def extract_mail_grids(
    attachments: DataFrame, routes: DataFrame, history: bool
) -> DataFrame:
    """Extract grids from attachments, including PDFs, with a rejection ``reason`` for each unusable file."""
    files = attachments.filter("filename IS NOT NULL")
    decoded = materialize(
        extraction.decode_attachments(
            files, routes, trimmed=not history, real_dates=True
        )
    )
    non_pdf_or_accepted = decoded.filter("pdf IS NULL OR reason IS NULL")
    grids = extraction.mail_grids(non_pdf_or_accepted).union(
        extraction.mail_pdf_grids(decoded)
    )
    origin_exprs = {
        "document": "attachment",
        "filename": "attachment",
        "landed_at": "timestamp(NULL)",
        "origin_id": "doc_id",
    }
    return _add_grid_origin(grids, "mail", **origin_exprs)


def extract_grid_quotes(grids: DataFrame) -> DataFrame:
    """Extract quotes from accepted grids."""
    return extract_grid_listings(grids, GRID_KEYS)


def get_latest_quotes(quotes: DataFrame, notes: Sequence[str] = ()) -> DataFrame:
    """Build the price book: the latest quote per product, with its single ``price`` and the columns in ``notes``."""
    latest_quotes = get_latest_per_key(
        quotes,
        PRODUCT_KEYS,
        ["price_date", *RECENCY_ORDER],
        ["prices", "origin", *notes],
    )
    price = single_price("prices").alias("price")
    return latest_quotes.select(
        *PRODUCT_KEYS, "price_date", "prices", price, "origin", "origin_id", *notes
    )


def _lookup_scope(document_expr: str) -> Column:
    """Return a series' lookup scope: one document, or all of a mail source's attachments unless its series are per file."""
    return (
        when(F.expr("channel = 'mail' AND unit_by <> 'file'"), "")
        .otherwise(F.expr(document_expr))
        .alias("report_url")
    )


def _add_lookup_scope(quotes: DataFrame, routes: DataFrame) -> DataFrame:
    return skew_join(
        quotes, routes.select("spider", "channel", "unit_by"), ["spider"]
    ).select("*", _lookup_scope("document"))


def _build_probes(ready: DataFrame) -> DataFrame:
    return ready.select(
        "*",
        _lookup_scope("if(channel = 'mail', work_key, url)"),
        product_key("extract_spec").alias("probe"),
    )


def build_price_histories(
    ready: DataFrame, quotes: DataFrame, routes: DataFrame
) -> DataFrame:
    """Return the latest exact-match quote per ready worklist row and date, flagging those the store has missed."""
    specs = _build_probes(ready).withColumnRenamed("probe", "listing_key")
    target_listings = specs.select(*listings.LISTING_KEYS).distinct()
    matched_quotes = skew_join(
        _add_lookup_scope(quotes, routes),
        target_listings,
        listings.LISTING_KEYS,
        "left_semi",
    )
    latest_quotes = get_latest_per_key(
        matched_quotes,
        [*listings.LISTING_KEYS, "price_date"],
        RECENCY_ORDER,
        ["prices", "origin"],
    )
    return skew_join(latest_quotes, specs, listings.LISTING_KEYS).selectExpr(
        "line_no",
        "price_date",
        "sic",
        "spider",
        "prices",
        "origin",
        "origin_id",
        "price_date > end_date AS is_missed",
    )


def closest_quotes(
    ready: DataFrame, book: DataFrame, routes: DataFrame, threshold: float
) -> DataFrame:
    """Return ``listing_key``, ``method``, ``similarity``, ``price_date`` and ``price`` for each matched ready row."""
    products = materialize(
        get_latest_per_key(
            _add_lookup_scope(book, routes),
            listings.LISTING_KEYS,
            ["price_date", "document"],
            ["price"],
        )
    )
    specs = materialize(
        _build_probes(ready).select("line_no", "sic", *listings.REPORT_KEYS, "probe")
    )
    matches = specs.join(
        matching.find_closest_products(specs, products, threshold).drop("sic"),
        "line_no",
    )
    matched_quotes = skew_join(matches, products, listings.LISTING_KEYS)
    method = "if(similarity = 1, 'exact', 'closest') AS method"
    return matched_quotes.selectExpr(
        "line_no", "listing_key", method, "similarity", "price_date", "price"
    )


def best_quotes(
    ready: DataFrame,
    book: DataFrame,
    routes: DataFrame,
    threshold: float,
    notes: Sequence[str] = (),
) -> DataFrame:
    """Match like ``closest_quotes``, but prefer a product that differs only by typos to one with different words.

    Typo matches have a ``similarity`` of 1. Also returns ``n_tied`` and the price book columns in ``notes``.
    """
    latest_quotes = get_latest_per_key(
        _add_lookup_scope(book, routes),
        listings.LISTING_KEYS,
        ["price_date", "document"],
        ["price", *notes],
    )
    products = materialize(latest_quotes)
    probe_keys = [*listings.REPORT_KEYS, "probe"]
    specs = _build_probes(ready).select("line_no", "sic", *probe_keys)
    fuzzy_results = materialize(
        skew_join(
            specs,
            typos.find_best_fuzzy_matches(specs, products, listings.REPORT_KEYS),
            probe_keys,
            "left",
        )
    )
    fuzzy_matches = fuzzy_results.filter("listing_key IS NOT NULL").selectExpr(
        "line_no",
        *listings.LISTING_KEYS,
        "if(n_typos = 0, 'exact', 'misspelt') AS method",
        "1D AS similarity",
        "n_tied",
    )
    unmatched_specs = fuzzy_results.filter("listing_key IS NULL").select(specs.columns)
    candidates = skew_join(
        products,
        unmatched_specs.select(listings.REPORT_KEYS).distinct(),
        listings.REPORT_KEYS,
        "left_semi",
    )
    closest_matches = unmatched_specs.join(
        matching.find_closest_products(unmatched_specs, candidates, threshold).drop(
            "sic"
        ),
        "line_no",
    )
    matches = fuzzy_matches.union(
        closest_matches.selectExpr(
            "line_no", *listings.LISTING_KEYS, "'closest'", "similarity", "n_tied"
        )
    )
    matched_quotes = skew_join(matches, products, listings.LISTING_KEYS)
    return matched_quotes.select(
        "line_no",
        "listing_key",
        "method",
        "similarity",
        "n_tied",
        *notes,
        "price_date",
        "price",
    )


def fuzzy_match_quotes(
    ready: DataFrame, book: DataFrame, routes: DataFrame
) -> DataFrame:
    """For each ready row, return the quote of the product with the fewest typos, or a ``reason`` if none matches."""
    latest_quotes = get_latest_per_key(
        _add_lookup_scope(book, routes),
        listings.LISTING_KEYS,
        ["price_date", "document"],
        ["prices"],
    )
    products = materialize(latest_quotes)
    specs = _build_probes(ready).select(
        "line_no", "sic", *listings.REPORT_KEYS, "probe"
    )
    matches = skew_join(
        typos.find_best_fuzzy_matches(specs, products, listings.REPORT_KEYS),
        products,
        listings.LISTING_KEYS,
    )
    reason = when(col("probe") == "", "no_spec").when(isnull("listing_key"), "no_match")
    return skew_join(specs, matches, [*listings.REPORT_KEYS, "probe"], "left").select(
        "line_no",
        "sic",
        "spider",
        "listing_key",
        "n_typos",
        "n_tied",
        "price_date",
        "prices",
        reason.alias("reason"),
    )
