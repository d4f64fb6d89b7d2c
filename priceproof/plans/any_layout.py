"""End-to-end status check for loosely configured sources, tolerating varied layouts, date formats and spellings."""

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from priceproof.operators import any_layout, listings
from priceproof.operators import price_book as book
from priceproof.operators.any_layout import DATE_IS_GUESS
from priceproof.plans.inputs import Inputs
from priceproof.plans.price_book import (
    ChannelReaders,
    FallbackStrategy,
    check_with_fallbacks,
)
from priceproof.sources.folders import materialize
from priceproof.sources.output import Output


def any_layout_status_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: dt.date | None = None,
    watchlist: DataFrame | str | None = None,
    threshold: float = 0.7,
) -> DataFrame:
    """Run the tolerant check, extended to space-aligned text, multi-row headers, localised dates and misspelt products.

    A line's match ``method`` is exact, misspelt or closest, in that order of precedence; ``n_tied`` counts the products
    tied for best match. ``date_is_guess`` flags dates whose year or field order is ambiguous in the document. Each
    channel writes its parsed ``dates`` and quarantines unparseable ones. The CSV report goes to its own directory.
    """
    matcher = partial(book.best_quotes, threshold=threshold, notes=[DATE_IS_GUESS])
    fallbacks = FallbackStrategy(
        "any_layout", _build_channels, matcher, [DATE_IS_GUESS]
    )
    return check_with_fallbacks(
        Inputs(spark, data_dir),
        Output(spark, output_dir),
        run_date,
        watchlist,
        fallbacks,
    )


def _build_channels(
    inputs: Inputs,
    routes: DataFrame,
    output: Output,
    attachments: Callable[[], DataFrame],
    wanted: DataFrame,
) -> ChannelReaders:
    def parse_dates(channel: str, raw_df: DataFrame) -> DataFrame:
        dates = any_layout.resolve_dates(
            materialize(any_layout.parse_date_candidates(raw_df))
        )
        return any_layout.with_resolved_dates(
            raw_df, output.within(channel).screen("dates", dates)
        )

    def extract_quotes(channel: str, grids: DataFrame) -> DataFrame:
        return any_layout.extract_grid_quotes(
            output.within(channel).screen("grids", grids)
        )

    def read_row_quotes() -> DataFrame:
        rows = parse_dates(
            "rows",
            any_layout.select_product_rows(
                book.select_price_rows(inputs.price_rows, routes, wanted)
            ),
        )
        return book.typed_rows_to_quotes(
            listings.get_latest_rows(rows, [DATE_IS_GUESS]), [DATE_IS_GUESS]
        )

    def read_page_quotes() -> DataFrame:
        selected_captures = book.select_captures(inputs.captures, routes, False, wanted)
        grid_quotes = extract_quotes(
            "pages",
            book.extract_grids_from_captures(
                selected_captures, inputs.captures, trimmed=True
            ),
        )
        return parse_dates(
            "pages",
            materialize(
                grid_quotes.unionByName(
                    any_layout.extract_spanned_quotes(
                        selected_captures, inputs.captures
                    )
                )
            ),
        )

    def read_download_quotes() -> DataFrame:
        files = any_layout.delimit_text_columns(
            book.select_downloads(inputs.downloads, routes, False, wanted)
        )
        grids = book.extract_grids_from_downloads(files, inputs.table("pdf_elements"))
        return parse_dates("downloads", materialize(extract_quotes("downloads", grids)))

    def read_mail_quotes() -> DataFrame:
        grids = book.extract_mail_grids(
            any_layout.delimit_text_columns(attachments()), routes, history=False
        )
        quotes = any_layout.with_arrival_time(
            extract_quotes("mail", grids), inputs.table("mail_messages")
        )
        return parse_dates("mail", materialize(quotes))

    return {
        "rows": read_row_quotes,
        "pages": read_page_quotes,
        "downloads": read_download_quotes,
        "mail": read_mail_quotes,
    }
