"""Tests for parsing dates using the day/month order inferred from each report's unambiguous dates."""

import datetime as dt

from priceproof.plans.listings import infer_report_dates
from tests.support import assert_same_rows, write_tables

# Maps (report, expected date order) to cases of (date text, expected (month, day) in 2025, is_guess).
CASES = {
    ("london", "day_first"): [
        ("28/03/2025", (3, 28), False),
        (" Friday, 14.3.2025\xa0", (3, 14), False),
        ("3-28-2025", (3, 28), False),
        ("4/3/2025", (3, 4), False),
    ],
    ("chicago", "month_first"): [
        ("3/28/2025", (3, 28), False),
        ("4/3/2025", (4, 3), False),
    ],
    ("tied", "undecided"): [
        ("13/1/2025", (1, 13), False),
        ("1/13/2025", (1, 13), False),
        ("1/2/2025", (1, 2), True),
    ],
    ("wordy", "undecided"): [
        ("3/3/2025", (3, 3), False),
        ("MON March 3rd, 2025", (3, 3), False),
        ("wed,5TH Mar 2025", (3, 5), False),
        ("2025-03-04T10:00", (3, 4), False),
        ("Fri Mar 7", (3, 7), True),
        ("1st march", (3, 1), True),
        *(
            (text, None, False)
            for text in (
                "Feb 29",
                "13/13/2025",
                "3/4/25",
                "Month 3",
                "Friday",
                "",
                None,
            )
        ),
    ],
}


def test_infers_date_order_per_report(spark, tmp_path):
    # This timestamp falls in the following year in the session time zone.
    common_fields = {
        "spider": "feed",
        "landed_at": dt.datetime(2025, 12, 31, 23, tzinfo=dt.UTC),
    }
    rows, expected = [], []
    for (report, date_order), cases in CASES.items():
        for text, month_day, is_guess in cases:
            expected.append(
                (
                    len(rows),
                    "feed",
                    report,
                    text,
                    date_order,
                    month_day and dt.date(2025, *month_day),
                    is_guess,
                )
            )
            rows.append(
                {
                    "row_id": len(rows),
                    **common_fields,
                    "report_url": report,
                    "report_date": text,
                }
            )
    duplicate_rows = [
        row for row in rows if row["report_date"] in ("3-28-2025", "13/1/2025")
    ] * 3
    data = write_tables(tmp_path / "data", price_rows=rows + duplicate_rows)
    result = infer_report_dates(spark, data.path, str(tmp_path)).toArrow()
    assert_same_rows(result, expected)
    assert_same_rows(result, data.rows("infer_report_dates"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "undecided_reports"))[
            "report_url", "n_ambiguous"
        ],
        [("tied", 1)],
    )
