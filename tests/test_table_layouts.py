"""Tests for layout-dependent table parsing: space-aligned text, spanning cells and PDF captions."""

import datetime as dt
import random

from priceproof.operators import pdf_layout
from priceproof.plans.documents import aligned_text_listings
from priceproof.plans.extraction import mail_pdf_prices
from tests.brute_force import files
from tests.support import (
    assert_same_rows,
    make_mime_message,
    make_pdf,
    read_quarantined,
    make_source_routes,
    table,
    make_watchlist_tables,
    write_tables,
)

MARCH_6 = dt.date(2025, 3, 6)
MARCH_7 = dt.date(2025, 3, 7)

REPORT = """\
Daily summary. Trade was slow.

Côte 𝔸
   Item            3/6/2025   3/7/2025
   Rib eye                        7.50
   Short loin 2    1,200.25
   Neck

Pork
Item  Date      Low  High  Wtd Avg
Ham   3/7/2025          3      2.5
Rib   3/7/2025    1     2"""


def test_blank_cells_in_aligned_text_do_not_shift_prices(spark, small, tmp_path):
    (tmp_path / "in").mkdir()
    # Synthetic input: the second file is deliberately invalid UTF-8.
    contents = {
        "a.TXT": REPORT.replace("\n", "\r\n").encode("utf-8-sig"),
        "b.txt": b"\xff",
        "c.txt": b"",
        "d.csv": b"",
    }
    for name, content in contents.items():
        (tmp_path / "in" / name).write_bytes(content)
    listings_df = aligned_text_listings(
        spark, small.path, str(tmp_path / "out"), files=str(tmp_path / "in")
    )
    expected = [
        (4, 2, "côte eye rib 𝔸", MARCH_7, [7.5]),
        (5, 1, "2 côte loin short 𝔸", MARCH_6, [1200.25]),
        (10, 0, "ham pork", MARCH_7, [2.5]),
        (11, 0, "pork rib", MARCH_7, [2, 1]),
    ]
    assert_same_rows(listings_df.drop("file_id"), expected)
    unreadable = [("b.txt", "not valid UTF-8"), ("c.txt", "empty file")]
    assert_same_rows(
        read_quarantined(spark, tmp_path / "out/text_reports", "filename"), unreadable
    )


def test_ragged_text_reports_match_brute_force(spark, small):
    def make_report(rng):
        widths = [rng.randint(8, 12) for _ in range(3)]
        rows = [["Item", "3/6/2025", "3/7/2025"]]
        rows += [
            [rng.choice(["Rib", "Rib eye", ""]), *rng.choices(["", "7", "$1.5"], k=2)]
            for _ in range(4)
        ]
        lines = [
            "".join(map(rng.choice([str.ljust, str.ljust, str.rjust]), row, widths))
            for row in rows
        ]
        return rng.choice(["", "Beef\n", "Two  spaces\n", " \n"]) + rng.choice(
            ["\n", "\r\n"]
        ).join(lines)

    texts = [
        None,
        "",
        "  ",
        *(
            make_report(random.Random(n)) + "\n\n" + make_report(random.Random(-n - 1))
            for n in range(500)
        ),
    ]
    expected = [
        (n, *listing)
        for n, text in enumerate(texts)
        for listing in files.parse_text_listings(text)
    ]
    reports_df = table(spark, enumerate(texts), "file_id long, text string")
    assert len(expected) > 200
    assert_same_rows(
        aligned_text_listings(spark, small.path, reports=reports_df), expected
    )


def draw_table(x, y, caption, price, pipe_delimited=False):
    """Return PDF operators that draw a captioned table in the body font, positioned by a coordinate transform."""
    rows = [[caption], ["(dollars per pound)"], ["Item", "3/7/2025"], ["Rib", price]]
    cells = (
        f"BT /F1 9 Tf {70 * column} {-14 * line} Td ({cell}) Tj ET"
        for line, row in enumerate(rows)
        for column, cell in enumerate([" | ".join(row)] if pipe_delimited else row)
    )
    return f"q 1 0 0 1 {x} {y} cm {' '.join(cells)} Q "


def test_pdf_tables_are_named_by_the_caption_above_them(spark, tmp_path):
    title = "BT /F1 16 Tf 50 760 Td (Beef) Tj ET "
    positions = {"below": (50, 600), "beside": (320, 700)}
    documents = {
        f"{name}{pipe_delimited:d}": make_pdf(
            f"{title}{draw_table(50, 700, 'Choice', '7.5', pipe_delimited)}{second_table}".encode()
        )
        for name, position in positions.items()
        for pipe_delimited in (False, True)
        for second_table in [draw_table(*position, "Select", "6.5", pipe_delimited)]
    }
    text_runs_df = pdf_layout.extract_text_runs(
        table(spark, documents.items(), "id string, content binary")
    )
    tables_df = (
        pdf_layout.extract_layout_elements(text_runs_df, ["id"])
        .filter("kind = 'Table'")
        .select("id", "caption", "text")
    )
    prices = {"Choice": 7.5, "Select": 6.5}
    expected = [
        (name, grade, f"Item | 3/7/2025\nRib | {prices[grade]}")
        for name in documents
        for grade in prices
    ]
    assert_same_rows(tables_df, expected)

    messages = (
        make_mime_message(name, attachments=[("a.pdf", content, "application/pdf")])
        for name, content in documents.items()
    )
    data = write_tables(
        tmp_path,
        source_routes=make_source_routes(
            *((name, "mail", "all") for name in documents)
        ),
        **make_watchlist_tables(
            [(name, None, f"{grade} Rib") for name in documents for grade in prices]
        ),
        mail_messages=[{"message_id": n, "raw": raw} for n, raw in enumerate(messages)],
    )
    prices_df = mail_pdf_prices(spark, data.path).select("line_no", "prices")
    assert_same_rows(prices_df, list(enumerate([[7.5], [6.5]] * len(documents))))
