"""Extract quotes from documents with no declared layout or date format.

All readers here leave ``printed_date`` unparsed. Each distinct date string is resolved once per document, so a date
shared by thousands of products is parsed once and counts once when inferring the date order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    datediff,
    isnull,
    when,
    year,
)

from priceproof.functions.dates import utc_day
from priceproof.functions.files import file_kind
from priceproof.functions.text import has_word, decode_utf8
from priceproof.operators import date_orders
from priceproof.operators import price_book as book
from priceproof.operators.aligned_text import insert_column_delimiters
from priceproof.operators.date_orders import DAY_FIRST, MONTH_FIRST, UNDECIDED
from priceproof.operators.grids import extract_raw_listings
from priceproof.operators.relational import fetch_by_id, skew_join
from priceproof.operators.stacked_headers import printed_stacked_listings

DATE_IS_GUESS = "date_is_guess"

_DOCUMENT_KEY = ["spider", "document"]
_DATE_TEXT_KEY = [*_DOCUMENT_KEY, "printed_date", "landing_day"]
_HALF_YEAR_DAYS = 183
# Ignoring spans misaligns cells, so span-aware tables sort after all other grids and win ties.
_AFTER_ALL_GRIDS = 1 << 32


def delimit_text_columns(files: DataFrame) -> DataFrame:
    """Remove horizontal rules and pipe-delimit fixed-width columns in text files. Other ``content`` is unchanged."""
    text = when(file_kind("filename") == "text", decode_utf8(col("content")))
    return files.withColumn(
        "content", coalesce(insert_column_delimiters(text).cast("binary"), "content")
    )


def select_product_rows(price_rows: DataFrame) -> DataFrame:
    """Select the price rows that have a product name, adding ``document`` and ``printed_date``."""
    return price_rows.filter(has_word("product")).selectExpr(
        "*", "report_url document", "report_date printed_date"
    )


def extract_grid_quotes(grids: DataFrame) -> DataFrame:
    """Extract quotes from accepted grids, each with its unparsed ``printed_date``."""
    return extract_raw_listings(grids, book.GRID_KEYS)


def extract_spanned_quotes(
    selected_captures: DataFrame, captures: DataFrame
) -> DataFrame:
    """Like ``extract_grid_quotes``, for tables with stacked headers or row spans on pages from ``select_captures``.

    Pages without spans are not parsed. For sources with the ``first_table`` profile, only the first table is used.
    """
    html = col("html")
    pages = fetch_by_id(
        selected_captures, captures.select("capture_id", "html"), "capture_id"
    )
    spanned = pages.filter(html.rlike("(?i)(?:row|col)span")).withColumn(
        "spans_rows", html.rlike("(?i)rowspan")
    )
    return (
        printed_stacked_listings(
            spanned,
            ["spider", "url", "fetched_at", "capture_id", "profile", "spans_rows"],
        )
        .filter(
            "(spans_rows OR group_header <> '') AND (profile <> 'first_table' OR table_ix = 0)"
        )
        .selectExpr(
            *(
                "spider",
                "url AS document",
                "'page' AS origin",
                "fetched_at AS landed_at",
                "capture_id AS origin_id",
            ),
            *(
                "'' AS filename",
                f"{_AFTER_ALL_GRIDS} + table_ix AS grid_ix",
                "row_ix",
                "group_ix AS col_ix",
            ),
            *("listing_key", "printed_date", "prices"),
        )
    )


def with_arrival_time(quotes: DataFrame, messages: DataFrame) -> DataFrame:
    """Set ``landed_at`` on emailed quotes to the time their message was received."""
    arrivals = messages.selectExpr(
        "message_id AS origin_id", "received_at AS landed_at"
    )
    return skew_join(quotes.drop("landed_at"), arrivals, ["origin_id"])


def parse_date_candidates(raw_rows: DataFrame) -> DataFrame:
    """Parse the candidate dates for each distinct ``printed_date`` per document and ``landing_day``.

    A missing year defaults to the landing year, or the previous year if the date would be over half a year ahead.
    """
    date_texts = _with_landing_day(raw_rows).select(_DATE_TEXT_KEY).distinct()
    spelled_date = col("spelt")
    candidates = date_orders.add_date_candidates(
        date_texts, "printed_date", year("landing_day")
    )
    is_prior_year = col("lack_year") & (
        datediff(spelled_date, "landing_day") > _HALF_YEAR_DAYS
    )
    return candidates.withColumn(
        "spelt",
        when(is_prior_year, add_months(spelled_date, -12)).otherwise(spelled_date),
    )


def resolve_dates(candidates: DataFrame) -> DataFrame:
    """Resolve ``parse_date_candidates`` rows to a ``date_order``, ``price_date`` and ``DATE_IS_GUESS``, or a ``reason``.

    Each document's date order is inferred by vote from its unambiguous dates. If undecided, it defaults to
    month-first, unless only day-first puts the date on or before its landing day.
    """
    landing_day = col("landing_day")
    fallback_date = when(
        (col(MONTH_FIRST) > landing_day) & (col(DAY_FIRST) <= landing_day),
        col(DAY_FIRST),
    )
    orders = date_orders.infer_date_orders(candidates, _DOCUMENT_KEY)
    resolved = date_orders.settle_dates(
        candidates.withColumn("in_time", fallback_date), orders, _DOCUMENT_KEY
    )
    date = coalesce(when(col("date_order") == UNDECIDED, col("in_time")), "price_date")
    reason = when(isnull("price_date"), "no readable date").alias("reason")
    return resolved.select(
        *_DATE_TEXT_KEY,
        "date_order",
        date.alias("price_date"),
        col("is_guess").alias(DATE_IS_GUESS),
        reason,
    )


def with_resolved_dates(raw_rows: DataFrame, dates: DataFrame) -> DataFrame:
    """Join raw price rows or quotes to the accepted dates from ``resolve_dates``, dropping unmatched rows."""
    return skew_join(_with_landing_day(raw_rows), dates, _DATE_TEXT_KEY)


def _with_landing_day(df: DataFrame) -> DataFrame:
    return df.withColumn("landing_day", utc_day("landed_at"))
