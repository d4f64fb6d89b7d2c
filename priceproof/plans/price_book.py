"""Jobs that combine published prices from every channel: latest prices, price histories and the tolerant check.

Each job saves the ``grids`` extracted from pages, downloads and mail, and quarantines unreadable documents.
"""

import datetime as dt
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from priceproof.operators import assignment, mailbox, reconcile
from priceproof.operators import price_book as book
from priceproof.operators.relational import skew_join
from priceproof.operators.worklist import (
    WORK_COLUMNS,
    build_worklist,
    filter_series_by_unit_type,
    not_ready_reason,
    join_assignment,
)
from priceproof.plans.inputs import Inputs
from priceproof.plans.mail import get_latest_attachments, load_searchable_mail
from priceproof.plans.status import get_report_file_count, today, load_watchlist_lines
from priceproof.sources.folders import materialize
from priceproof.sources.output import Output, run_concurrently
from priceproof.sources.record_files import write_reports

# Maps each channel name to a callable that returns its quotes.
ChannelReaders = dict[str, Callable[[], DataFrame]]

_BOOK_SCHEMA = "spider STRING, document STRING, listing_key STRING, price_date DATE, prices ARRAY<DOUBLE>, price DOUBLE"


class FallbackStrategy(NamedTuple):
    """Configuration for a status check with fallbacks.

    ``name`` is the output directory prefix, ``channels`` builds the channel readers, and ``match`` matches
    series to quotes. ``notes`` lists the boolean quote columns to include in the report.
    """

    name: str
    channels: Callable[..., ChannelReaders]
    match: Callable[[DataFrame, DataFrame, DataFrame], DataFrame]
    notes: Sequence[str] = ()


def _build_channel_readers(
    inputs: Inputs,
    routes: DataFrame,
    output: Output,
    attachments: Callable[[], DataFrame],
    history: bool = False,
    wanted: DataFrame | None = None,
) -> ChannelReaders:
    """Build a quote reader per channel for the sources in ``routes``, limited to the ``wanted`` URLs."""

    def extract_quotes(channel: str, grids: DataFrame) -> DataFrame:
        return book.extract_grid_quotes(output.within(channel).screen("grids", grids))

    def read_download_grids() -> DataFrame:
        return book.extract_download_grids(
            inputs.downloads, inputs.table("pdf_elements"), routes, history, wanted
        )

    return {
        "rows": lambda: book.extract_row_quotes(
            inputs.price_rows, routes, history, wanted
        ),
        "pages": lambda: extract_quotes(
            "pages", book.extract_page_grids(inputs.captures, routes, history, wanted)
        ),
        "downloads": lambda: extract_quotes("downloads", read_download_grids()),
        "mail": lambda: extract_quotes(
            "mail", book.extract_mail_grids(attachments(), routes, history)
        ),
    }


def price_book(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a table of the latest price of every product from every source, including those not on the watchlist."""
    inputs = Inputs(spark, data_dir)
    output = Output(spark, output_dir).within("price_book")
    routes = inputs.routes
    readers = _build_channel_readers(
        inputs,
        routes,
        output,
        lambda: get_latest_attachments(inputs, routes, output.within("mail")),
    )
    quotes = reduce(DataFrame.unionByName, run_concurrently(spark, *readers.values()))
    return output.save(
        "book", book.get_latest_quotes(quotes), sort_by=["spider", "document"]
    )


def series_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild each watchlist series' price history from all ingested data, and flag dates missing from the store."""
    inputs = Inputs(spark, data_dir)
    output = Output(spark, output_dir).within("price_history")
    ready = output.save("worklist", inputs.ready().select(*WORK_COLUMNS, "end_date"))
    routes = _get_routes_for_series(inputs, ready)

    def load_all_attachments() -> DataFrame:
        matches = mailbox.search_messages(
            load_searchable_mail(inputs, output), routes.filter("channel = 'mail'")
        )
        return mailbox.get_usable_attachments(
            mailbox.parse_matched_messages(materialize(matches), inputs.messages)
        )

    readers = _build_channel_readers(
        inputs, routes, output, load_all_attachments, history=True, wanted=ready
    )
    quotes = reduce(DataFrame.unionByName, run_concurrently(spark, *readers.values()))
    return output.save(
        "history",
        book.build_price_histories(ready, quotes, routes),
        sort_by=["line_no", "price_date"],
    )


def misspelt_spec_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract each series' latest prices from any channel, tolerating typos in the specification or product name.

    One typo is allowed per word, except in short words, words with a digit, and "frozen", "daily" or "weekly".
    ``n_typos`` counts the words with a typo, and ``n_tied`` the products that match equally well. Results are saved
    to ``items`` and unmatched rows are quarantined. A channel that cannot be read is recorded and skipped.
    """
    inputs = Inputs(spark, data_dir)
    output = Output(spark, output_dir).within("misspelt_specs")
    ready = output.screen(
        "worklist",
        inputs.worklist().select(*WORK_COLUMNS, not_ready_reason().alias("reason")),
    )
    prices, _ = _load_price_book(inputs, output, ready)
    return output.screen("items", book.fuzzy_match_quotes(ready, prices, inputs.routes))


def tolerant_status_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: dt.date | None = None,
    watchlist: DataFrame | str | None = None,
    threshold: float = 0.7,
) -> DataFrame:
    """Run the full status check, falling back to rule-based assignments and closest-product matching.

    Documents for watchlist series are read as in ``price_book``, so PDF attachments and actual workbook dates
    are used. Returns one row per watchlist line, showing whether its key was assigned by rule and the match
    ``method`` and ``similarity``. Frozen, daily and weekly products are never matched to other variants.
    A channel that cannot be read is recorded and skipped. The CSV report is written to its own directory.
    """
    strategy = FallbackStrategy(
        "tolerant",
        _build_channel_readers,
        partial(book.closest_quotes, threshold=threshold),
    )
    return check_with_fallbacks(
        Inputs(spark, data_dir),
        Output(spark, output_dir),
        run_date,
        watchlist,
        strategy,
    )


def check_with_fallbacks(
    inputs: Inputs,
    output: Output,
    run_date: dt.date | None,
    watchlist: DataFrame | str | None,
    strategy: FallbackStrategy,
) -> DataFrame:
    """Fill missing model assignments by rule, load and match the watchlist's quotes, and write the ranked report."""
    run_date = run_date or today()
    run_output = output.within(f"{strategy.name}_runs/run_date={run_date}")
    inputs = inputs.with_lines(
        run_output.screen("watchlist", load_watchlist_lines(inputs, watchlist))
    )
    inputs = inputs.with_assignments(materialize(inputs.assignments))
    catalog = materialize(inputs.catalog())

    def build_worklist_with_overrides(overrides: DataFrame) -> DataFrame:
        model_assignments = inputs.assignments.join(
            overrides, ["task", "spider", "sic"], "left_anti"
        )
        return build_worklist(
            catalog,
            inputs.routes,
            model_assignments.unionByName(overrides, allowMissingColumns=True),
        )

    # Assign categories first, since they determine which pages to read. Files can only be assigned after reading mail.
    categories = materialize(_assign_categories_by_rule(inputs, catalog))
    source_urls = materialize(
        build_worklist_with_overrides(categories).select("spider", "url").distinct()
    )
    prices, filenames = _load_price_book(
        inputs, run_output, source_urls, strategy.channels, strategy.notes
    )
    rule_assignments = run_output.save(
        "assigned_by_rule",
        categories.union(_assign_files_by_rule(inputs, catalog, filenames)),
    )
    worklist = build_worklist_with_overrides(rule_assignments)
    ready = run_output.screen(
        "worklist", worklist.select(*WORK_COLUMNS, not_ready_reason().alias("reason"))
    )
    matches = strategy.match(ready, prices, inputs.routes)

    observation = Observation()
    rated_matches = reconcile.rate_matches(
        inputs.lines,
        inputs.metadata,
        matches,
        rule_assignments.filter("assigned IS NOT NULL"),
    )
    report = run_output.save(
        "report", rated_matches.observe(observation, count("*").alias("n_rows"))
    )
    dated_report = report.withColumn("run_date", lit(run_date))
    order_by = reconcile.report_order()
    n_files = get_report_file_count(observation.get["n_rows"])
    ranked = dated_report.repartitionByRange(
        n_files, *order_by, "line_no"
    ).sortWithinPartitions(*order_by)
    write_reports(
        ranked,
        output.folder / f"{strategy.name}_status_report",
        [run_date],
        ["method", "similarity", *strategy.notes],
    )
    return report


def _get_routes_for_series(inputs: Inputs, series: DataFrame) -> DataFrame:
    return inputs.routes.join(series.select("spider").distinct(), "spider", "left_semi")


def _load_price_book(
    inputs: Inputs,
    run_output: Output,
    wanted: DataFrame,
    build_readers: Callable[..., ChannelReaders] = _build_channel_readers,
    notes: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return the price book and attachment filenames for the ``wanted`` sources and URLs, skipping failed channels."""
    routes = _get_routes_for_series(inputs, wanted)
    mail_output = run_output.within("mail")
    filename_schema = "spider STRING, filename STRING"
    readers = build_readers(
        inputs,
        routes,
        run_output,
        lambda: mail_output.save(
            "attachments", get_latest_attachments(inputs, routes, mail_output)
        ),
        wanted=wanted,
    )

    def make_save_task(channel: str) -> Callable[[], DataFrame]:
        return lambda: run_output.within(channel).save(
            "book", book.get_latest_quotes(readers[channel](), notes)
        )

    books = run_output.isolate(
        {channel: make_save_task(channel) for channel in readers}
    )
    schema = ", ".join([_BOOK_SCHEMA, *(f"{note} BOOLEAN" for note in notes)])
    prices = (
        reduce(DataFrame.union, books.values())
        if books
        else inputs.spark.createDataFrame([], schema)
    )
    return prices, (
        mail_output.read("attachments", filename_schema)
        if "mail" in books
        else inputs.spark.createDataFrame([], filename_schema)
    )


def _assign_categories_by_rule(inputs: Inputs, catalog: DataFrame) -> DataFrame:
    """Assign a category by rule, if one applies, to series for which the model chose no known category."""
    rules = inputs.table("category_rules")
    series = join_assignment(
        filter_series_by_unit_type(catalog, inputs.routes, "category"),
        inputs.assignments,
        "category",
    )
    uncategorized = assignment.flag_known_categories(series, rules).filter(
        "NOT is_listed"
    )
    categories = assignment.categorize(uncategorized, rules).join(
        catalog.select("line_no", "spider"), "line_no"
    )
    return categories.selectExpr(
        "'category' AS task", "spider", "sic", "category AS assigned"
    ).distinct()


def _assign_files_by_rule(
    inputs: Inputs, catalog: DataFrame, filenames: DataFrame
) -> DataFrame:
    """Assign the best-matching filename, if any, to series for which the model chose no received attachment."""
    series = join_assignment(
        filter_series_by_unit_type(catalog, inputs.routes, "file"),
        inputs.assignments,
        "filename",
    )
    unmatched = skew_join(series, filenames, ["spider", "filename"], "left_anti")
    best_matches = assignment.best_named_files(unmatched, filenames)
    return best_matches.selectExpr(
        "'filename' AS task", "spider", "sic", "filename AS assigned"
    ).distinct()
