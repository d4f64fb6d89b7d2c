"""Incremental updates to the price book."""

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from priceproof.functions.dates import on_or_before_utc_day
from priceproof.operators import book_changes, mailbox
from priceproof.operators import price_book as book
from priceproof.operators.book_changes import CHANGE_SCHEMA, ENTRY_SCHEMA, FEED_SCHEMA
from priceproof.plans.inputs import Inputs
from priceproof.sources.folders import materialize, scratch_scope
from priceproof.sources.merged_table import MergeOnReadTable
from priceproof.sources.output import Output, run_concurrently

# Maps each origin to its input table, arrival timestamp column and id column (increasing in insertion order).
_INPUTS_BY_ORIGIN = {
    "rows": ("price_rows", "landed_at", "row_id"),
    "page": ("page_captures", "fetched_at", "capture_id"),
    "download": ("downloads", "fetched_at", "file_id"),
    "mail": ("mail_messages", "received_at", "message_id"),
}


def price_book_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Update the price book from newly landed data for each run date and return the change log of all runs so far.

    A product is added, removed, repriced or redated. It is also removed if a newer version of its document is
    unreadable; that version is quarantined. ``run_dates`` defaults to the dates on which the model was queried; dates
    up to the last completed run are skipped. A run parses only documents that supersede others, and writes only
    their products. Use a new output directory after changing a source's route.
    """
    inputs = Inputs(spark, data_dir)
    output = Output(spark, output_dir).within("price_book_changes")
    entries = _open_entries_table(output)
    feeds = MergeOnReadTable(
        output.folder / "feeds",
        StructType.fromDDL(FEED_SCHEMA),
        book_changes.newest_versions,
    )
    for run_date in sorted(inputs.run_dates() if run_dates is None else run_dates):
        if run_date.toordinal() <= entries.version:
            continue
        with scratch_scope():
            updated_feeds, quotes = _read_feed_updates(
                inputs, feeds, run_date, output.within(f"runs/run_date={run_date}")
            )
            updated_entries = materialize(
                book_changes.compute_entry_changes(
                    entries.read(), updated_feeds, quotes
                )
            )
            changes = updated_entries.filter("change IS NOT NULL").select(
                StructType.fromDDL(CHANGE_SCHEMA).names
            )
            output.save(f"changes/run_date={run_date}", changes)
            # The entries upsert commits the run. If the feeds upsert fails, the next run just reprocesses those feeds.
            entries.upsert(updated_entries, run_date.toordinal())
            feeds.upsert(updated_feeds, run_date.toordinal())
    schema = f"run_date DATE, {CHANGE_SCHEMA}"
    if entries.version < 0:
        return spark.createDataFrame([], schema)
    return output.read("changes", schema).filter(
        col("run_date") <= dt.date.fromordinal(entries.version)
    )


def read_current_book(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the price book as of the last completed run of ``price_book_changes``."""
    return (
        _open_entries_table(Output(spark, output_dir).within("price_book_changes"))
        .read()
        .filter("prices IS NOT NULL")
    )


def _open_entries_table(output: Output) -> MergeOnReadTable:
    schema = StructType.fromDDL(ENTRY_SCHEMA)
    return MergeOnReadTable(
        output.folder / "book", schema, book_changes.newest_entries, unique_upserts=True
    )


def _read_feed_updates(
    inputs: Inputs, feeds: MergeOnReadTable, run_date: dt.date, run_output: Output
) -> tuple[DataFrame, DataFrame]:
    """Return the feeds that have changed since the last run, and their new quotes."""
    routes, known_feeds = inputs.routes, feeds.read()
    max_id_exprs = (
        F.max(when(known_feeds.origin == origin, known_feeds.origin_id)).alias(origin)
        for origin in _INPUTS_BY_ORIGIN
    )
    max_ids = known_feeds.agg(*max_id_exprs).first()

    def read_new_records(origin: str) -> DataFrame:
        table, timestamp_col, id_col = _INPUTS_BY_ORIGIN[origin]
        records = inputs.table_to_parse(table).filter(
            on_or_before_utc_day(timestamp_col, run_date)
        )
        if max_ids[origin] is None:
            return records
        is_after_last_run = ~on_or_before_utc_day(
            timestamp_col, dt.date.fromordinal(feeds.version)
        )
        # Ids increase on insert, so they catch late-arriving rows timestamped before the last run but stored after it.
        return records.filter(is_after_last_run | (col(id_col) > max_ids[origin]))

    def find_updated_feeds(
        origin: str, new_records: DataFrame, url_expr: str, timestamp_expr: str
    ) -> DataFrame:
        versions = new_records.selectExpr(
            f"'{origin}'",
            "spider",
            url_expr,
            timestamp_expr,
            _INPUTS_BY_ORIGIN[origin][2],
        )
        return materialize(
            book_changes.get_updated_feeds(
                versions.toDF(*known_feeds.columns), known_feeds
            )
        )

    def extract_quotes(channel: str, grids: DataFrame) -> DataFrame:
        return book.extract_grid_quotes(
            run_output.within(channel).screen("grids", grids)
        )

    def read_row_updates() -> tuple[DataFrame, DataFrame]:
        quotes = materialize(
            book.extract_row_quotes(read_new_records("rows"), routes, history=False)
        )
        return (
            find_updated_feeds(
                "rows",
                quotes.withColumnRenamed("origin_id", "row_id"),
                "document",
                "landed_at",
            ),
            quotes,
        )

    def read_page_updates() -> tuple[DataFrame, DataFrame]:
        updated_feeds = find_updated_feeds(
            "page", read_new_records("page"), "url", "fetched_at"
        )
        return updated_feeds, extract_quotes(
            "pages",
            book.extract_page_grids(
                read_new_records("page"), routes, False, updated_feeds
            ),
        )

    def read_download_updates() -> tuple[DataFrame, DataFrame]:
        updated_feeds = find_updated_feeds(
            "download", read_new_records("download"), "url", "fetched_at"
        )
        # A late-arriving file is read together with the other files from the same fetch.
        files = inputs.downloads.filter(on_or_before_utc_day("fetched_at", run_date))
        grids = book.extract_download_grids(
            files, inputs.table("pdf_elements"), routes, False, updated_feeds
        )
        return updated_feeds, extract_quotes("downloads", grids)

    def read_mail_updates() -> tuple[DataFrame, DataFrame]:
        searchable_messages = materialize(mailbox.searchable(read_new_records("mail")))
        run_output.quarantine(
            "mail/messages", searchable_messages.select("message_id", "reason")
        )
        matches = mailbox.search(
            searchable_messages, routes.filter("channel = 'mail'")
        ).filter("message_id IS NOT NULL")
        updated_feeds = find_updated_feeds("mail", matches, "''", "timestamp(NULL)")
        parsed_messages = mailbox.parse_matched_messages(
            updated_feeds.withColumnRenamed("origin_id", "message_id"), inputs.messages
        )
        return updated_feeds, extract_quotes(
            "mail",
            book.extract_mail_grids(
                mailbox.get_usable_attachments(parsed_messages), routes, False
            ),
        )

    updated_feeds, quotes = zip(
        *run_concurrently(
            inputs.spark,
            read_row_updates,
            read_page_updates,
            read_download_updates,
            read_mail_updates,
        )
    )
    return reduce(DataFrame.unionByName, updated_feeds), reduce(
        DataFrame.unionByName, quotes
    )
