"""End-to-end tests of the status check on synthetic documents that only the lenient parsers can read."""

import datetime as dt
import random
from collections import Counter

from priceproof.operators import any_layout
from priceproof.plans.any_layout import any_layout_status_check
from tests.support import (
    assert_same_rows,
    march_timestamp,
    make_mime_message,
    read_quarantined,
    make_source_routes,
    table,
    make_watchlist_tables,
    write_tables,
)

RUN_DATE = dt.date(2025, 3, 28)

ALIGNED_TEXT = b"""Cuts
Item        Date        High   Low
Pork Belly  28/02/2025   9.0   7.0
Pork Belly  03/03/2025   8.0   6.0
Beef Shank  04/03/2025   5.0   3.0
"""

MULTI_HEADER_HTML = """<table><caption>Eggs</caption>
<tr><th rowspan=2>Item<th rowspan=2>Date<th colspan=2>Daily<th colspan=2>Weekly
<tr><th>High<th>Low<th>High<th>Low
<tr><td>Large Brown<td>Friday, March 7th, 2025<td>3<td>1<td>13<td>11</table>"""


def march_date(day: int) -> dt.date:
    return dt.date(2025, 3, day)


def test_handles_varied_layouts_date_formats_and_spellings_across_channels(
    spark, tmp_path
):
    def make_price_row(row_id: int, product: str, date: str, price: str) -> dict:
        raw_fields = {
            "table_name": "Grain",
            "product": product,
            "report_date": date,
            "wtd_avg": price,
        }
        return {
            "row_id": row_id,
            "spider": "feed",
            "report_url": "u/feed",
            "landed_at": march_timestamp(20),
            **raw_fields,
        }

    no_match = (None,) * 4
    expected = {
        ("feed", "u/feed", "Grain Winter Wheat"): (march_date(10), 2.0, "exact", False),
        ("feed", "u/feed", "Grain Wintre Wheat"): (
            march_date(10),
            2.0,
            "misspelt",
            False,
        ),
        ("feed", "u/feed", "Grain Winter Wheat usd"): (
            march_date(10),
            2.0,
            "closest",
            False,
        ),
        ("feed", "u/feed", "Grain Winter Wheat FZN"): no_match,
        ("feed", "u/feed", "Grain Barley"): no_match,
        ("files", "u/files", "Cuts Pork Belly"): (march_date(3), 7.0, "exact", False),
        ("files", "u/files", "Cuts Beef Shnak"): (
            march_date(4),
            4.0,
            "misspelt",
            False,
        ),
        ("site", "u/site", "Eggs Large Brown Daily"): (
            march_date(7),
            2.0,
            "exact",
            False,
        ),
        ("site", "u/site", "Eggs Large Brwn Weekly"): (
            march_date(7),
            12.0,
            "misspelt",
            False,
        ),
        ("post", None, "Oils Palm Olein"): (march_date(5), 6.0, "exact", True),
    }
    attachment = b"Oils\nItem        Dec 30  Mar 5\nPalm Olein  5       6\n"
    data = write_tables(
        tmp_path / "data",
        source_routes=make_source_routes(
            ("feed", "rows", "url"),
            ("files", "download", "url"),
            ("site", "page", "url", "all_tables"),
            ("post", "mail", "all"),
        ),
        **make_watchlist_tables(list(expected)),
        price_rows=[
            make_price_row(1, "Winter Wheat", "27.02.2025", "1"),
            make_price_row(2, "Winter Wheat", "10.03.2025", "2"),
            make_price_row(3, "Barley", "soon", "3"),
        ],
        downloads=[
            dict(
                file_id=1,
                spider="files",
                url="u/files",
                filename="a.txt",
                fetched_at=march_timestamp(5),
                content=ALIGNED_TEXT,
            )
        ],
        page_captures=[
            dict(
                capture_id=1,
                spider="site",
                url="u/site",
                fetched_at=march_timestamp(8),
                html=MULTI_HEADER_HTML,
            )
        ],
        mail_messages=[
            dict(
                message_id=1,
                received_at=march_timestamp(6),
                raw=make_mime_message(
                    "post", attachments=[("a.txt", attachment, "text/plain")]
                ),
            )
        ],
    )
    report_df = any_layout_status_check(spark, data.path, str(tmp_path), RUN_DATE)
    assert_same_rows(
        report_df.select(
            "line_no", "price_date", "most_recent_price", "method", "date_is_guess"
        ),
        [(line_no, *match) for line_no, match in enumerate(expected.values())],
    )
    dates_path = tmp_path / f"any_layout_runs/run_date={RUN_DATE}/rows/dates"
    assert_same_rows(
        read_quarantined(spark, dates_path, "printed_date"),
        [("soon", "no readable date")],
    )
    written_df = spark.read.csv(str(tmp_path / "any_layout_status_report"), header=True)
    assert_same_rows(
        written_df.select("method"), [(method,) for *_, method, _ in expected.values()]
    )


def test_delimits_only_text_files_without_pipes(spark):
    unchanged_rows = [
        ("a.txt", b"a  | b"),
        ("b.csv", b"a  b"),
        ("c.txt", b"\xff  b"),
        ("d.txt", None),
        ("e.txt", b""),
    ]
    files_df = table(
        spark,
        [*unchanged_rows, (None, b"a  b"), ("f.TXT", b"a  b")],
        "filename string, content binary",
    )
    assert_same_rows(
        any_layout.delimit_text_columns(files_df),
        [*unchanged_rows, (None, b"a  b"), ("f.TXT", b"a | b")],
    )


def test_resolved_dates_match_reference_majority_vote(spark):
    def date_or_none(month: int, day: int) -> dt.date | None:
        return dt.date(2025, month, day) if month <= 12 else None

    rng, rows, expected = random.Random(1), [], []
    for document in map(str, range(200)):
        pairs = {
            (rng.randint(1, 14), rng.randint(1, 14)) for _ in range(rng.randint(1, 5))
        }
        votes = Counter((first > 12, second > 12) for first, second in pairs)
        day_first_margin = votes[True, False] - votes[False, True]
        for first, second in pairs:
            text = f"{first}/{second}/2025"
            month_first = date_or_none(first, second)
            day_first = date_or_none(second, first)
            is_guess = (
                not day_first_margin and max(first, second) <= 12 and first != second
            )
            prefer_day_first = day_first_margin > 0 or (
                is_guess and day_first <= march_date(20) < month_first
            )
            rows += [("s", document, text, march_timestamp(20))] * rng.randint(1, 3)
            expected.append(
                (
                    document,
                    text,
                    (prefer_day_first and day_first) or month_first or day_first,
                    is_guess,
                )
            )
    raw_df = table(
        spark,
        rows,
        "spider string, document string, printed_date string, landed_at timestamp",
    )
    resolved_df = any_layout.resolve_dates(any_layout.parse_date_candidates(raw_df))
    assert_same_rows(
        resolved_df.select("document", "printed_date", "price_date", "date_is_guess"),
        expected,
    )
