"""Jobs that normalize tabular price reports and analyze each product's price history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnull, year

from priceproof.functions.dates import parse_date, utc_day
from priceproof.operators import date_orders, listings
from priceproof.plans.inputs import Inputs
from priceproof.sources.folders import materialize
from priceproof.sources.output import Output


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string in the watchlist and reports, with its parsed date and row count."""
    inputs = Inputs(spark, data_dir)
    raw_dates = (
        inputs.table("watchlist")
        .select("end_date")
        .union(inputs.table("price_rows").select("report_date"))
    )
    date_counts = (
        raw_dates.toDF("date_text")
        .dropna()
        .groupBy("date_text")
        .agg(count("*").alias("n_rows"))
    )
    return date_counts.select(
        "date_text", parse_date("date_text").alias("parsed"), "n_rows"
    )


def infer_report_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the price rows and infer their dates, including day-first, textual and yearless formats.

    Each report's ``date_order`` is inferred from its unambiguous dates. A missing year defaults to the row's
    ingestion year. Dates that rely on that default or on an undecided order are flagged, and the
    ``undecided_reports`` table lists the reports whose date order needs manual review.
    """
    rows = (
        Inputs(spark, data_dir)
        .price_rows.select("row_id", *listings.REPORT_KEYS, "report_date", "landed_at")
        .distinct()
    )
    candidates = materialize(
        date_orders.add_date_candidates(rows, "report_date", year(utc_day("landed_at")))
    )
    output = Output(spark, output_dir)
    orders = output.save(
        "date_orders", date_orders.infer_date_orders(candidates, listings.REPORT_KEYS)
    )
    is_undecided = (orders.date_order == date_orders.UNDECIDED) & (
        orders.n_ambiguous > 0
    )
    output.save("undecided_reports", orders.filter(is_undecided))
    return date_orders.settle_dates(candidates, orders, listings.REPORT_KEYS).select(
        "row_id",
        *listings.REPORT_KEYS,
        "report_date",
        "date_order",
        "price_date",
        "is_guess"
    )


def normalize_price_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and deduplicate the price rows, adding a normalized product key and the preferred prices.

    Rows without a product or a date are quarantined, and returned with ``usable`` set to false.
    """
    normalized = listings.normalize_rows(
        listings.parse_row_dates(Inputs(spark, data_dir).price_rows)
    ).distinct()
    saved_rows = Output(spark, output_dir).split("typed_rows", normalized)
    return saved_rows.withColumn("usable", isnull("reason")).drop("reason", "state")


def latest_listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and previous price of each listed product."""
    return listings.get_latest_and_previous_prices(Inputs(spark, data_dir).usable_rows)


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that a publisher restated for the same date. These explain price mismatches on matching dates."""
    return listings.find_revisions(Inputs(spark, data_dir).usable_rows)


def flat_price_streaks(
    spark: SparkSession, data_dir: str, min_dates: int = 5
) -> DataFrame:
    """Find periods in which a product's price did not change. These explain equal prices on different dates."""
    return listings.find_flat_streaks(Inputs(spark, data_dir).usable_rows, min_dates)


def publication_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weekdays on which a daily report is missing, to distinguish publisher gaps from stale stored data."""
    return listings.find_missed_issues(Inputs(spark, data_dir).table("price_rows"))


def approx_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct product count for each source, per week and overall."""
    return listings.count_weekly_listings(Inputs(spark, data_dir).usable_rows)
