"""Tests for selecting the latest prices without sorting older report issues."""

import datetime as dt

import pytest

from priceproof.operators import listings
from priceproof.operators.price_book import extract_row_quotes
from priceproof.sources.output import filter_accepted
from priceproof.sources.tables import read_table
from tests.support import assert_same_rows, march_timestamp, collect_rows, write_tables


@pytest.fixture(scope="module")
def price_rows(spark, tmp_path_factory):
    report_entries = [
        *(("north", "Rib FZN", f"3/{day}/2025") for day in range(1, 21)),
        ("north", "frozen RIB", "3/2/2025"),
        ("north", "Neck", "Mar 5, 2025"),
        ("north", "rib, frozen", "2025-03-20"),
        ("north", "-", "3/25/2025"),
        ("north", None, "3/20/2025"),
        ("north", "Neck", "soon"),
        ("north", "Neck", None),
        ("south", "Rib FZN", "3/7/2025"),
    ]
    rows = [
        dict(
            row_id=n,
            spider="feed",
            report_url=url,
            product=product,
            report_date=date,
            wtd_avg=str(n),
            landed_at=march_timestamp(26),
        )
        for n, (url, product, date) in enumerate(report_entries, start=1)
    ]
    data = write_tables(tmp_path_factory.mktemp("issues"), price_rows=rows + rows[-1:])
    return read_table(spark, data.path, "price_rows")


def test_keeps_only_issues_that_are_latest_for_at_least_one_listing(price_rows):
    latest_issues_df = listings.filter_latest_issues(price_rows)
    assert_same_rows(
        latest_issues_df.select("row_id"), [(5,), (20,), (22,), (23,), (28,), (28,)]
    )
    expected_df = listings.get_latest_rows(
        filter_accepted(listings.parse_row_dates(price_rows))
    )
    assert_same_rows(
        listings.get_latest_rows(latest_issues_df), collect_rows(expected_df)
    )


def test_watched_report_quotes_avoid_per_row_date_parsing(spark, price_rows):
    routes_df = spark.sql("SELECT 'feed' AS spider, 'rows' AS channel")
    quotes_df = extract_row_quotes(
        price_rows,
        routes_df,
        False,
        spark.sql("SELECT 'feed' AS spider, 'north' AS url"),
    )
    expected = [
        ("frozen rib", dt.date(2025, 3, 20), [23]),
        ("neck", dt.date(2025, 3, 5), [22]),
    ]
    assert_same_rows(quotes_df.select("listing_key", "price_date", "prices"), expected)
    assert (
        "RLIKE(report_date"
        not in quotes_df._jdf.queryExecution().optimizedPlan().toString()
    )
