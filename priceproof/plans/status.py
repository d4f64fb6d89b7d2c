"""Build the status report and its summaries from model replies, for one run date or all of them."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, lit

from priceproof.functions.prices import single_price
from priceproof.operators import reconcile
from priceproof.operators.catalog import clean_watchlist
from priceproof.plans.inputs import Inputs
from priceproof.sources.folders import materialize
from priceproof.sources.merged_table import MergeOnReadTable
from priceproof.sources.output import (
    Output,
    run_concurrently,
    get_date_partition,
    overwrite_date_partitions,
)
from priceproof.sources.record_files import read_watchlist_csv, write_reports

REPORTS_TABLE = "status_report"
_COMPARISONS_TABLE = "comparisons"
_COMPARISON_SCHEMA = """
    run_date DATE, sic STRING, spider STRING, end_date DATE, last_index_price DOUBLE, price_date DATE,
    most_recent_price DOUBLE, price_frequency STRING, status STRING, specification STRING, priority INT,
    n_lines BIGINT, n_items BIGINT, n_stored BIGINT"""
_ROWS_PER_REPORT_FILE = 250_000


def today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def load_watchlist_lines(
    inputs: Inputs, watchlist: DataFrame | str | None
) -> DataFrame:
    """Load and clean watchlist lines from a DataFrame or CSV path, defaulting to the input table."""
    if isinstance(watchlist, str):
        watchlist = read_watchlist_csv(inputs.spark, watchlist)
    return clean_watchlist(
        inputs.table_to_parse("watchlist") if watchlist is None else watchlist
    )


def publish_reports(
    comparison_df: DataFrame, run_dates: Sequence[dt.date], output: Output
) -> DataFrame:
    """Write the comparison and CSV reports for the given run dates, leaving other date partitions unchanged.

    Returns the report rows for these dates.
    """
    observation = Observation()
    weighted_df = comparison_df.select(
        "run_date", *reconcile.REPORT_COLUMNS, *reconcile.WEIGHT_COLUMNS
    )
    overwrite_date_partitions(
        weighted_df.observe(observation, *reconcile.report_size_aggregates()),
        output.folder / _COMPARISONS_TABLE,
        run_dates,
        "parquet",
    )
    blocks_df = reconcile.split_into_blocks(
        _read_comparison(output, run_dates), **observation.get
    )
    ranked_df = reconcile.expand_sorted_report_rows(
        blocks_df, get_report_file_count(observation.get["n_rows"])
    )
    write_reports(ranked_df, output.folder / REPORTS_TABLE, run_dates)
    return reconcile.expand_report_rows(blocks_df)


def get_report_file_count(n_rows: int) -> int:
    return 2 + n_rows // _ROWS_PER_REPORT_FILE


def _read_comparison(output: Output, run_dates: Sequence[dt.date]) -> DataFrame:
    return output.read(_COMPARISONS_TABLE, _COMPARISON_SCHEMA).filter(
        col("run_date").isin(list(run_dates))
    )


def build_and_publish_report(
    extracted_df: DataFrame, inputs: Inputs, run_date: dt.date, output: Output
) -> DataFrame:
    """Publish and return the report for one run date, from items with ``prices`` and a parsed or raw date."""
    items_df = extracted_df.select(
        lit(run_date).alias("run_date"),
        "sic",
        single_price("prices").alias("price"),
        "price_date",
        expr("coalesce(price_date_raw, string(price_date)) AS price_date_raw"),
    )
    report_df = publish_reports(
        reconcile.compare_prices(inputs.lines, inputs.metadata, items_df, [run_date]),
        [run_date],
        output,
    )
    return report_df.drop("run_date")


def compare_replies(
    inputs: Inputs, run_dates: list[dt.date] | None = None
) -> DataFrame:
    """Run ``reconcile.compare_prices`` on model-extracted items for the given run dates, defaulting to the latest."""
    run_dates = (
        [max(inputs.run_dates(), default=today())] if run_dates is None else run_dates
    )
    items_df = materialize(inputs.items(run_dates).select(*reconcile.ITEM_COLUMNS))
    return reconcile.compare_prices(inputs.lines, inputs.metadata, items_df, run_dates)


def status_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: dt.date | None = None,
    watchlist: DataFrame | str | None = None,
) -> DataFrame:
    """Compare model-extracted prices for one run date with the stored prices, and write the ranked report.

    ``run_date`` defaults to the latest date with price replies. ``watchlist`` is a DataFrame or a path
    to CSV files. Invalid replies and lines without a series are quarantined and do not fail the job.
    """
    inputs = Inputs(spark, data_dir)
    output = Output(spark, output_dir)
    run_date = run_date or max(inputs.run_dates(), default=today())
    lines_df, items_df = run_concurrently(
        spark,
        lambda: output.screen(
            f"checked_lines/run_date={run_date}",
            load_watchlist_lines(inputs, watchlist),
        ),
        lambda: output.screen(
            f"checked_items/run_date={run_date}",
            inputs.checked_items([run_date]).drop("run_date"),
        ),
    )
    return build_and_publish_report(
        items_df, inputs.with_lines(lines_df), run_date, output
    )


def status_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rerun: Sequence[dt.date] = (),
) -> DataFrame:
    """Backfill the missing status reports for past run dates in a single pass.

    Dates in ``rerun`` are overwritten even if they already have a report. Returns the rows for all run dates.
    """
    inputs = Inputs(spark, data_dir)
    output = Output(spark, output_dir)
    run_dates = inputs.run_dates()
    pending_dates = [
        day
        for day in run_dates
        if day in rerun
        or not get_date_partition(output.folder / REPORTS_TABLE, day).is_complete()
    ]
    publish_reports(compare_replies(inputs, pending_dates), pending_dates, output)
    comparison_df = _read_comparison(output, run_dates)
    blocks_df = reconcile.split_into_blocks(
        comparison_df,
        **comparison_df.agg(*reconcile.report_size_aggregates()).first().asDict(),
    )
    return reconcile.expand_report_rows(blocks_df).select(
        "run_date",
        "sic",
        "spider",
        "price_date",
        "most_recent_price",
        "status",
        "priority",
    )


def status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series whose status changed between consecutive runs: warnings raised, cleared or lost."""
    inputs = Inputs(spark, data_dir)
    return reconcile.find_status_changes(compare_replies(inputs, inputs.run_dates()))


def source_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest status report by source and frequency, with subtotals, to highlight problem sources."""
    return reconcile.build_scorecard(compare_replies(Inputs(spark, data_dir)))


def approx_price_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-source quantiles of the gap between extracted and stored prices, for setting alert thresholds."""
    inputs = Inputs(spark, data_dir)
    return reconcile.estimate_gap_quantiles(inputs.items(), inputs.metadata)


def upsert_stored_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Upsert extracted prices into the table of last known prices, one run date at a time.

    The table is initialized from the stored metadata. ``run_dates`` defaults to all run dates.
    Upserts are idempotent and order-independent.
    """
    inputs = Inputs(spark, data_dir)
    output = Output(spark, output_dir)
    run_dates = inputs.run_dates() if run_dates is None else list(run_dates)
    initial_df = reconcile.build_initial_prices(inputs.metadata)
    prices_table = MergeOnReadTable(
        output.folder / "known_prices", initial_df.schema, reconcile.merge_known_prices
    )
    if prices_table.version < 0:
        prices_table.upsert(initial_df)
    updates_df = output.save(
        "price_offers",
        reconcile.build_price_updates(inputs.items(run_dates), inputs.lines),
        ["run_date"],
    )
    for run_date in run_dates:
        prices_table.upsert(
            updates_df.filter(col("run_date") == run_date).drop("run_date")
        )
    return reconcile.classify_upsert_outcomes(prices_table.read())
