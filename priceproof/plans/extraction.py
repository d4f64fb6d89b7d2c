"""Rule-based price extraction jobs, one per source type, and the end-to-end status check built on them.

Each job writes its matches to ``items`` and quarantines every other worklist row with a reason
(no_key, no_document, no_table, no_spec or no_match). Jobs that read documents also write their
``grids`` and quarantine rejected documents and tables. The mail jobs overwrite ``attachments``
with the latest files, trimming any workbooks.
"""

import datetime as dt
import hashlib
import threading
from collections.abc import Callable
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    to_json,
    xxhash64,
)

from priceproof.operators import extraction, pages, replies
from priceproof.operators.worklist import WORK_COLUMNS, is_downloaded, not_ready_reason
from priceproof.plans.inputs import Inputs
from priceproof.plans.mail import get_latest_attachments, store_trimmed_attachments
from priceproof.plans.status import (
    build_and_publish_report,
    today,
    load_watchlist_lines,
)
from priceproof.sources.folders import materialize
from priceproof.sources.output import Output, filter_accepted, run_concurrently
from priceproof.sources.spreadsheets import read_sheet_rows

_TABLE_PAGES_FILTER = "channel = 'page' AND profile IN ('first_table', 'all_tables', 'tables_no_p', 'page_text')"
_CSV_PAGES_FILTER = "channel = 'page' AND profile = 'edge_lines'"

_ITEM_COLUMNS = ("line_no", "sic", "spider", "price_date", "prices")
_WORKBOOK_CELL_KEYS = ("origin", "doc_id", "filename", "sheet_ix", "row_ix", "col_ix")
_OUTCOME_SCHEMA = """
    line_no BIGINT, sic STRING, spider STRING, price_date DATE, prices ARRAY<DOUBLE>, reason STRING, detail STRING"""

# Extracts prices for a set of worklist rows, writes the results and returns the items.
ExtractionMethod = Callable[[Inputs, DataFrame, Output], DataFrame]


def _is_report_page() -> Column:
    return expr("channel = 'page' AND profile = 'named_tables'") & ~is_downloaded()


def from_feeds(inputs: Inputs, work: DataFrame, output: Output) -> DataFrame:
    """Match worklist rows to their tabular reports, then write and return the items."""
    matches = extraction.match_feed(work, inputs.dated_rows)
    return output.screen(
        "items",
        matches.select(*_ITEM_COLUMNS, "row_id", "work_key", "extract_spec", "reason"),
    )


def _extract_from_grids(work: DataFrame, grids: DataFrame, output: Output) -> DataFrame:
    matches = extraction.match_grids(work, output.split("grids", grids))
    outcomes = matches.select(
        *_ITEM_COLUMNS,
        "doc_id",
        "attachment",
        "work_key",
        "extract_spec",
        "reason",
        "detail",
    )
    return output.screen("items", outcomes)


def _extract_from_report_pages(
    inputs: Inputs, work: DataFrame, output: Output, newest: DataFrame | None = None
) -> DataFrame:
    return _extract_from_grids(
        work,
        extraction.extract_report_page_grids(
            extraction.get_work_units(work), inputs.captures, newest
        ),
        output,
    )


def _extract_from_pages(
    inputs: Inputs, work: DataFrame, output: Output, newest: DataFrame | None = None
) -> DataFrame:
    return _extract_from_grids(
        work,
        extraction.extract_page_grids(
            extraction.get_work_units(work), inputs.captures, newest
        ),
        output,
    )


def _extract_from_downloads(
    inputs: Inputs, work: DataFrame, output: Output
) -> DataFrame:
    grids = extraction.extract_download_grids(
        extraction.get_work_units(work), inputs.downloads, inputs.table("pdf_elements")
    )
    return _extract_from_grids(work, grids, output)


def _extract_from_mail(
    inputs: Inputs,
    work: DataFrame,
    output: Output,
    grids: Callable = extraction.mail_grids,
) -> DataFrame:
    sources = inputs.routes.join(
        work.select("spider").distinct(), "spider", "left_semi"
    )
    return _extract_from_grids(
        work, grids(store_trimmed_attachments(inputs, sources, output)), output
    )


def _extract_from_workbooks(
    inputs: Inputs, work: DataFrame, output: Output
) -> DataFrame:
    sources = inputs.routes.join(
        work.select("spider").distinct(), "spider", "left_semi"
    )
    downloads, attachments = run_concurrently(
        inputs.spark,
        lambda: extraction.get_current_downloads(
            extraction.get_work_units(work.filter(is_downloaded())), inputs.downloads
        ),
        lambda: get_latest_attachments(inputs, sources, output),
    )
    rows = read_sheet_rows(
        extraction.get_unit_workbooks(downloads, attachments, inputs.routes),
        with_formats=True,
    )
    matches = extraction.match_sheet_rows(work, output.split("sheet_rows", rows))
    outcomes = matches.select(
        *_ITEM_COLUMNS,
        *_WORKBOOK_CELL_KEYS,
        "work_key",
        "extract_spec",
        "reason",
        "detail",
    )
    return output.screen("items", outcomes)


def _extract(
    inputs: Inputs,
    output: Output,
    method: ExtractionMethod,
    predicate: Column | str,
    assigned: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Write the worklist rows matching ``predicate``, extract their prices and return the rows and their items.

    Pass ``assigned=False`` to skip reading the model's replies when the rows need no category or file assignment.
    """
    work = output.save(
        "worklist",
        inputs.worklist(with_assignments=assigned)
        .filter(predicate)
        .select(*WORK_COLUMNS),
    )
    return work, method(inputs, work, output)


def _write_assignment_stats(work: DataFrame, output: Output) -> None:
    """Write per-source counts of the series that needed a category or file and of those the model assigned one."""
    counts = work.groupBy("spider").agg(
        count("*").alias("n_asked"), count("work_key").alias("n_assigned")
    )
    output.save("assignment_counts", counts)


def extract_feed_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up each series in its publisher's tabular report and return its latest prices."""
    inputs = Inputs(spark, data_dir)
    output = Output(spark, output_dir).within("feeds")
    return from_feeds(
        inputs, inputs.worklist().filter("channel = 'rows'"), output
    ).select(*_ITEM_COLUMNS, "row_id")


def report_page_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract prices from generated report pages, which contain multiple named tables and one report date."""
    output = Output(spark, output_dir).within("report_pages")
    _, items = _extract(
        Inputs(spark, data_dir), output, _extract_from_report_pages, _is_report_page()
    )
    return items.selectExpr(*_ITEM_COLUMNS, "doc_id AS capture_id")


def table_page_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract prices from table pages that cover all series of a URL or of an entire source."""
    output = Output(spark, output_dir).within("table_pages")
    predicate = f"{_TABLE_PAGES_FILTER} AND unit_by IN ('url', 'all')"
    _, items = _extract(
        Inputs(spark, data_dir), output, _extract_from_pages, predicate, assigned=False
    )
    return items.selectExpr(*_ITEM_COLUMNS, "doc_id AS capture_id")


def code_page_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract prices from per-product history pages, whose URLs are built from the provider code."""
    output = Output(spark, output_dir).within("code_pages")
    predicate = f"{_TABLE_PAGES_FILTER} AND unit_by = 'code'"
    _, items = _extract(
        Inputs(spark, data_dir), output, _extract_from_pages, predicate, assigned=False
    )
    return items.selectExpr(*_ITEM_COLUMNS, "doc_id AS capture_id")


def category_page_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract each series' price from the price guide page of its model-assigned category."""
    output = Output(spark, output_dir).within("category_pages")
    work, items = _extract(
        Inputs(spark, data_dir),
        output,
        _extract_from_pages,
        f"{_TABLE_PAGES_FILTER} AND unit_by = 'category'",
    )
    _write_assignment_stats(work, output)
    return items.selectExpr(
        *_ITEM_COLUMNS, "work_key AS category", "doc_id AS capture_id"
    )


def csv_page_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract prices from CSV history pages, using the header and the first and last data lines."""
    output = Output(spark, output_dir).within("csv_pages")
    _, items = _extract(
        Inputs(spark, data_dir), output, _extract_from_pages, _CSV_PAGES_FILTER
    )
    return items.selectExpr(*_ITEM_COLUMNS, "doc_id AS capture_id")


def download_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract prices from the text, CSV, workbook and PDF files in the latest fetch of each URL."""
    output = Output(spark, output_dir).within("downloads")
    _, items = _extract(
        Inputs(spark, data_dir), output, _extract_from_downloads, is_downloaded()
    )
    return items.selectExpr(*_ITEM_COLUMNS, "doc_id AS file_id")


def mail_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract prices for all series of a mail source from the attachments of its latest message."""
    output = Output(spark, output_dir).within("mail")
    _, items = _extract(
        Inputs(spark, data_dir),
        output,
        _extract_from_mail,
        "channel = 'mail' AND unit_by = 'all'",
        assigned=False,
    )
    return items.selectExpr(
        *_ITEM_COLUMNS, "doc_id AS message_id", "attachment AS filename"
    )


def mail_file_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract prices from messages with multiple attachments, matching each series only against its assigned file."""
    output = Output(spark, output_dir).within("mail_files")
    work, items = _extract(
        Inputs(spark, data_dir),
        output,
        _extract_from_mail,
        "channel = 'mail' AND unit_by = 'file'",
    )
    _write_assignment_stats(work, output)
    return items.selectExpr(
        *_ITEM_COLUMNS, "doc_id AS message_id", "attachment AS filename"
    )


def mail_pdf_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract prices from the PDFs in each mail source's latest message. The other mail jobs skip PDFs."""
    output = Output(spark, output_dir).within("mail_pdfs")
    method = partial(_extract_from_mail, grids=extraction.mail_pdf_grids)
    _, items = _extract(Inputs(spark, data_dir), output, method, "channel = 'mail'")
    return items.selectExpr(
        *_ITEM_COLUMNS, "doc_id AS message_id", "attachment AS filename"
    )


def workbook_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract prices from the current downloaded and mailed workbooks, reading each in full.

    Nothing is trimmed, so products in the middle of long sheets are found. Date-typed cells are recognised as dates.
    Each item includes its zero-based sheet, row and column index; ties on date are broken by the last file and cell.
    The job writes ``sheet_rows`` instead of grids. A series whose unit has no non-empty workbook gets no_document.
    """
    output = Output(spark, output_dir).within("whole_workbooks")
    predicate = is_downloaded() | (col("channel") == "mail")
    _, items = _extract(
        Inputs(spark, data_dir), output, _extract_from_workbooks, predicate
    )
    return items.select(*_ITEM_COLUMNS, *_WORKBOOK_CELL_KEYS)


def status_check_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: dt.date | None = None,
    watchlist: DataFrame | str | None = None,
) -> DataFrame:
    """Run the end-to-end check, from the watchlist and the landed rows, pages, files and mail to the ranked report.

    An unreadable document is quarantined and affects only its own series. Every step is checkpointed
    under ``runs/run_date=<date>/attempt=<n>``. After an interruption or an input table failure, the next
    call with the same watchlist and data directory resumes that attempt and runs only the missing
    steps. Any other call starts a new attempt. ``run_date`` only labels the output and defaults to today.
    """
    run_date, inputs, output = (
        run_date or today(),
        Inputs(spark, data_dir),
        Output(spark, output_dir),
    )
    lines = load_watchlist_lines(inputs, watchlist)
    attempt = _resume_or_create_attempt(
        output,
        run_date,
        _compute_input_fingerprint(lines, data_dir) if output_dir else "temporary",
    )
    inputs = inputs.with_lines(attempt.screen("watchlist", lines))
    work = attempt.screen(
        "worklist",
        inputs.worklist().select(*WORK_COLUMNS, not_ready_reason().alias("reason")),
    )

    outcomes, all_succeeded = _extract_all(inputs, work, attempt)
    items = filter_accepted(outcomes).select(*_ITEM_COLUMNS)
    _, report = run_concurrently(
        spark,
        lambda: output.save(
            f"price_items/run_date={run_date}", items, sort_by=["spider", "sic"]
        ),
        lambda: build_and_publish_report(
            items.withColumn("price_date_raw", lit(None)), inputs, run_date, output
        ),
    )
    if all_succeeded:
        attempt.folder.mark_complete()
    return report


def extraction_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the worklist rows that no rule can extract, each with its failure reason, for troubleshooting.

    In addition to the reasons from the individual jobs, there are no_source, not_attempted (no rule
    covers the row's source) and input_failed (the cause is in the ``failures`` table). For no_table,
    ``detail`` describes the problem with the document.
    """
    inputs = Inputs(spark, data_dir)
    output = Output(spark, output_dir).within("gaps")
    work = output.save("worklist", inputs.worklist().select(*WORK_COLUMNS))
    outcomes, _ = _extract_all(inputs, work.filter("readiness = 'ready'"), output)
    outcomes_by_line = outcomes.groupBy("line_no").agg(
        count("prices").alias("n_items"),
        F.min("reason").alias("reason"),
        F.min("detail").alias("detail"),
    )
    reason = coalesce(not_ready_reason(), "reason", lit("not_attempted"))
    unmatched_rows = work.join(outcomes_by_line, "line_no", "left").filter(
        "coalesce(n_items, 0) = 0"
    )
    return unmatched_rows.select(
        "line_no",
        "sic",
        "spider",
        "work_key",
        "extract_spec",
        reason.alias("reason"),
        "detail",
    )


def _compute_input_fingerprint(lines: DataFrame, data_dir: str) -> str:
    """Return a hash of the watchlist lines and the data directory path, independent of line order."""
    hash_sum = lines.agg(
        F.sum(xxhash64(to_json(struct("*"))).cast("decimal(28)"))
    ).first()[0]
    return hashlib.sha256(f"{hash_sum} {data_dir}".encode()).hexdigest()


def _resume_or_create_attempt(
    output: Output, run_date: dt.date, fingerprint: str
) -> Output:
    """Resume the run date's latest attempt if it is incomplete and has the same inputs; otherwise create a new one."""
    attempts = output.within(f"runs/run_date={run_date}")
    marker = f"_inputs-{fingerprint}"
    n_attempts = len(attempts.folder.names())
    attempt = attempts.within(f"attempt={n_attempts}", resume=True)
    if attempt.folder.is_complete() or not attempt.has(marker):
        attempt = attempts.within(f"attempt={n_attempts + 1}", resume=True)
        (attempt.folder / marker).mark_complete()
    return attempt


def _extract_all(
    inputs: Inputs, work: DataFrame, attempt: Output
) -> tuple[DataFrame, bool]:
    """Run all extractors concurrently. Return each row's item or ``reason``, and whether all extractors succeeded."""
    load_latest_captures = cache(
        lambda: materialize(pages.get_latest_captures(inputs.table("page_captures")))
    )
    lock = threading.Lock()

    def call_with_latest_captures(method: Callable, *args) -> DataFrame:
        with lock:
            latest_captures = load_latest_captures()
        return method(*args, latest_captures)

    pages_filter = f"{_TABLE_PAGES_FILTER} AND unit_by IN ('url', 'all', 'code', 'category') OR {_CSV_PAGES_FILTER}"
    extractors = {
        "feeds": (from_feeds, "channel = 'rows'"),
        "report_pages": (
            partial(call_with_latest_captures, _extract_from_report_pages),
            _is_report_page(),
        ),
        "pages": (
            partial(call_with_latest_captures, _extract_from_pages),
            pages_filter,
        ),
        "downloads": (_extract_from_downloads, is_downloaded()),
        "mail": (_extract_from_mail, "channel = 'mail' AND unit_by IN ('all', 'file')"),
    }

    def run_extractor(
        name: str, method: ExtractionMethod, predicate: Column | str
    ) -> DataFrame:
        output = attempt.within(name)
        if not (output.resume and output.has("items")):
            method(inputs, work.filter(predicate), output)
        return output.read("items", _OUTCOME_SCHEMA)

    completed = attempt.isolate(
        {
            name: partial(run_extractor, name, *extractor)
            for name, extractor in extractors.items()
        }
    )
    null_price_exprs = (
        "date(NULL) AS price_date",
        "CAST(NULL AS ARRAY<DOUBLE>) AS prices",
    )
    failed = (
        work.filter(predicate).selectExpr(
            *_ITEM_COLUMNS[:3],
            *null_price_exprs,
            "'input_failed' AS reason",
            "string(NULL) AS detail",
        )
        for name, (_, predicate) in extractors.items()
        if name not in completed
    )
    return reduce(DataFrame.union, [*completed.values(), *failed]), len(
        completed
    ) == len(extractors)


def stored_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stored price against the published price for the stored date, and count later publications."""
    inputs = Inputs(spark, data_dir)
    return extraction.audit_stored_prices(inputs.ready_feed_rows(), inputs.usable_rows)


def model_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's results with rule-based extraction to find series where either is wrong."""
    inputs = Inputs(spark, data_dir)
    rule_matches = extraction.match_feed(inputs.ready_feed_rows(), inputs.dated_rows)
    return extraction.compare_with_model_items(
        rule_matches, replies.get_latest_items(inputs.items(), ["spider", "sic"])
    )
