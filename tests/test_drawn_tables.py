"""Tests for parsing text tables with horizontal rules and stray pipes, and PDFs with form XObjects."""

import datetime as dt

import pytest
from pyspark.sql.functions import col, inline

from priceproof.operators.any_layout import delimit_text_columns
from priceproof.operators.grids import extract_grid_listings, parse_text_grids
from priceproof.sources.pdf import plain_pdf_runs
from tests.support import make_pdf, collect_rows, table

HORIZONTAL_RULE = "-" * 30
CHOICE_TABLE = [
    "Choice",
    "Item    3/6/2025   3/7/2025",
    "Rib                     7.5",
    "Loin        4.25",
]
SELECT_TABLE = ["Select", "Item      3/5/2025", "Rib            6.5"]
EXPECTED_PRICES = [
    ("choice loin", 6, 4.25),
    ("choice rib", 7, 7.5),
    ("rib select", 5, 6.5),
]


def make_boxed_table(name: str, header: str, *rows: str) -> list[str]:
    return [name, "=" * 30, header, HORIZONTAL_RULE, *rows, HORIZONTAL_RULE]


REPORTS = {
    "plain": [*CHOICE_TABLE, "", *SELECT_TABLE],
    "boxed, without blank lines": [
        *make_boxed_table(*CHOICE_TABLE),
        *make_boxed_table(*SELECT_TABLE),
    ],
    "with carriage returns": [
        f"{line}\r"
        for line in (*make_boxed_table(*CHOICE_TABLE), *make_boxed_table(*SELECT_TABLE))
    ],
    "a rule under every line": [
        text
        for line in (*CHOICE_TABLE, *SELECT_TABLE)
        for text in (line, HORIZONTAL_RULE)
    ],
    "a rule per column": [
        *CHOICE_TABLE[:2],
        "------ ---------- ---------",
        *CHOICE_TABLE[2:],
        "",
        *SELECT_TABLE,
    ],
    "a note under the last rule": [
        *make_boxed_table(*CHOICE_TABLE),
        "All prices are in dollars per pound",
        "",
        *SELECT_TABLE,
    ],
    "a bar in the footer": [
        *CHOICE_TABLE,
        "",
        *SELECT_TABLE,
        "",
        "Price desk | Room 4",
    ],
    "tables of both kinds": [
        *CHOICE_TABLE,
        "",
        "Select",
        "Item  |  3/5/2025",
        HORIZONTAL_RULE,
        "Rib  |  6.5",
    ],
}


@pytest.fixture(scope="module")
def listed(spark):
    reports = REPORTS | {
        "unnamed": [
            *make_boxed_table(*CHOICE_TABLE),
            *make_boxed_table(*SELECT_TABLE)[2:],
        ],
        "only a rule": [HORIZONTAL_RULE],
        "empty": [],
    }
    rows = [
        (name, "a.txt", "\n".join(lines).encode()) for name, lines in reports.items()
    ]
    files_df = delimit_text_columns(
        table(
            spark,
            [*rows, ("null", "a.txt")],
            "name string, filename string, content binary",
        )
    )
    grids_df = files_df.select(
        "name", inline(parse_text_grids(col("content").cast("string")))
    )
    listings = collect_rows(extract_grid_listings(grids_df, ["name"]))
    return lambda name: sorted(
        tuple(row.values())[3:] for row in listings if row["name"] == name
    )


@pytest.mark.parametrize("name", REPORTS)
def test_extracts_all_prices_despite_horizontal_rules_and_pipes(listed, name):
    assert listed(name) == [
        (key, dt.date(2025, 3, day), [price]) for key, day, price in EXPECTED_PRICES
    ]


def test_table_after_closing_rule_does_not_inherit_previous_name_or_dates(listed):
    assert listed("unnamed") == [
        *listed("plain")[:2],
        ("rib", dt.date(2025, 3, 5), [6.5]),
    ]


@pytest.mark.parametrize("name", ["only a rule", "empty", "null"])
def test_file_without_table_yields_no_prices(listed, name):
    assert listed(name) == []


def make_pdf_with_form_xobject(content_stream: bytes) -> bytes:
    xobject = (
        b"9 0 obj\n<</Type/XObject/Subtype /Form>>\nstream\n%s\nendstream\nendobj\n"
        % content_stream
    )
    return make_pdf(b"BT /F1 9 Tf (Beef) Tj ET /X1 Do").replace(
        b"trailer", xobject + b"trailer"
    )


def test_pdf_with_text_in_form_xobject_is_rejected_instead_of_partially_parsed():
    with pytest.raises(ValueError, match="form object"):
        plain_pdf_runs(make_pdf_with_form_xobject(b"BT /F1 9 Tf (Rib | 7.5) Tj ET"))


def test_graphics_only_form_xobject_is_ignored():
    assert plain_pdf_runs(make_pdf_with_form_xobject(b"0 0 m 99 0 l S")) == [
        (1, 0, 0, 9, "Beef")
    ]
