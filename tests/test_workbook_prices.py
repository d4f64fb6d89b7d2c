"""Tests for full-workbook price extraction, using hand-written workbooks."""

import datetime as dt

import pytest

from priceproof.plans.extraction import workbook_prices
from tests.support import (
    FormattedNumber,
    assert_same_rows,
    march_timestamp,
    make_mime_message,
    read_quarantined,
    collect_rows,
    make_source_routes,
    make_watchlist_tables,
    make_workbook,
    write_tables,
)

MARCH_6 = dt.date(2025, 3, 6)
MARCH_7 = dt.date(2025, 3, 7)
HEADER = ["Item", FormattedNumber(45722), FormattedNumber(45723)]
LARGE_WORKBOOK = make_workbook(
    {
        "Notes": [["see overleaf"]],
        "Beef": [["Prices"], HEADER, *([f"cut {n}", 1, n] for n in range(5000))],
    }
)


def make_pork_workbook(*rows: list) -> bytes:
    return make_workbook({"Pork": [HEADER, *rows]})


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("output")


@pytest.fixture(scope="module")
def items(spark, tmp_path_factory, output):
    downloads = [
        ("pork", "old.xlsx", 6, make_pork_workbook(["Rib", 8, 9], ["Ham", 8, 9])),
        ("pork", "a.xlsx", 7, make_pork_workbook(["Rib", 1, 2], ["Belly", 3, None])),
        ("pork", "b.xlsx", 7, make_pork_workbook(["Rib", 4, 5], ["Rib", 4, 6])),
        # Synthetic input: a truncated download.
        ("broken", "cut.xlsx", 7, LARGE_WORKBOOK[:99]),
        ("plain", "a.csv", 7, b"Item,3/7/2025\nRib,2"),
    ]
    series = [
        ("post", None, "Beef cut 2500"),
        ("files", "pork", "Pork Rib"),
        ("files", "pork", "Pork Belly"),
        ("files", "pork", "Pork Ham"),
        ("files", "broken", "Beef cut 1"),
        ("files", "plain", "Rib"),
    ]
    data = write_tables(
        tmp_path_factory.mktemp("data"),
        **make_watchlist_tables(series),
        source_routes=make_source_routes(
            ("post", "mail", "all", "sheet_ends"), ("files", "download", "url", None)
        ),
        mail_messages=[
            {
                "message_id": 1,
                "raw": make_mime_message(
                    "post", attachments=[("long.xlsx", LARGE_WORKBOOK)]
                ),
            }
        ],
        downloads=[
            {
                "file_id": n,
                "spider": "files",
                "url": url,
                "filename": name,
                "fetched_at": march_timestamp(day),
                "content": content,
            }
            for n, (url, name, day, content) in enumerate(downloads)
        ],
    )
    return {
        row["sic"]: tuple(row.values())[3:]
        for row in collect_rows(workbook_prices(spark, data.path, str(output)))
    }


def test_extracts_middle_row_of_large_attachment_with_serial_date_header(items):
    assert items["XA0"] == (MARCH_7, [2500], "mail", 1, "long.xlsx", 1, 2502, 2)


def test_date_ties_resolve_to_last_file_and_row(items):
    assert items["XA1"] == (MARCH_7, [6], "download", 2, "b.xlsx", 0, 2, 2)


def test_blank_latest_cell_falls_back_to_previous_price(items):
    assert items["XA2"] == (MARCH_6, [3], "download", 1, "a.xlsx", 0, 2, 1)


def test_unmatched_series_are_quarantined_with_reason(spark, items, output):
    assert sorted(items) == ["XA0", "XA1", "XA2"]
    assert_same_rows(
        read_quarantined(spark, output / "whole_workbooks" / "items", "sic", "detail"),
        [
            ("XA3", None, "no_match"),
            ("XA4", "unreadable workbook", "no_table"),
            ("XA5", None, "no_document"),
        ],
    )
