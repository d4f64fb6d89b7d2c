"""Tests for typo-tolerant fuzzy matching. All misspellings here are deliberate."""

import datetime as dt
import random
from itertools import product

from priceproof.operators.typos import find_fuzzy_matches, find_typo_pairs
from priceproof.plans.price_book import misspelt_spec_prices
from tests.brute_force import values
from tests.support import (
    assert_same_rows,
    march_timestamp,
    read_quarantined,
    make_source_routes,
    table,
    make_watchlist_tables,
    write_tables,
)


def test_typo_pairs_match_brute_force(spark):
    words = [
        "".join(letters)
        for size in range(2, 6)
        for letters in product("aé\U00020000", repeat=size)
    ]
    words += ["frozen", "frozem", "dairy", "daily", "lot12", "lot13", "lots", "lot1"]
    vocabulary_df = table(
        spark, [("report", word) for word in words], "place string, word string"
    )
    expected = [
        ("report", left, right)
        for left, right in product(words, words)
        if values.is_typo(left, right)
    ]
    assert_same_rows(find_typo_pairs(vocabulary_df, vocabulary_df, ["place"]), expected)


def test_fuzzy_join_matches_brute_force_for_chained_and_ambiguous_typos(spark):
    rng = random.Random(1)
    words = "beef beer bear pear peer bere ebef rib ribs rub daily dairy 10 lamb lmab".split()
    probes, products = (
        {
            (rng.randrange(2), values.key(*rng.sample(words, rng.randint(1, 4))))
            for _ in range(400)
        }
        for _ in "ab"
    )
    expected = [
        (report, probe, key, n_typos)
        for (report, probe), (product_report, key) in product(probes, products)
        if report == product_report
        and (n_typos := values.n_typos(probe, key)) is not None
    ]
    assert {row[-1] for row in expected} >= {0, 1, 2, 3}
    input_dfs = table(spark, [*probes, (0, "")], "report int, probe string"), table(
        spark, products, "report int, listing_key string"
    )
    assert_same_rows(find_fuzzy_matches(*input_dfs, ["report"]), expected)


def test_numbers_frozen_and_frequency_must_match_and_only_watchlist_documents_are_read(
    spark, tmp_path
):
    products = [
        "Pork Loin 10 lb Daily",
        "Pork Lion 10 lb Daily",
        "Pork Belly FZN Daily",
        "Dairy Butter",
    ]
    specs = [
        "Prok Loin 10 lb Daily",
        "Pork Lon 10 lb Daily",
        "Porc Bely Frozen Daily",
        "dairy butter",
    ]
    specs += ["Pork Loin 12 lb Daily", "Pork Belly Frozn Daily", "Daily Butter", None]
    report_fields = {
        "spider": "feed",
        "report_url": "u",
        "report_date": "3/7/2025",
        "landed_at": march_timestamp(7),
    }
    data = write_tables(
        tmp_path / "data",
        source_routes=make_source_routes(
            ("feed", "rows", "url"),
            ("web", "page", "url", "all_tables"),
            ("post", "mail", "all"),
        ),
        **make_watchlist_tables(
            [
                *(("feed", "u", spec) for spec in specs),
                ("web", "watched", "Rib"),
                ("post", None, "Rib"),
            ]
        ),
        price_rows=[
            {"row_id": n, **report_fields, "product": name, "wtd_avg": str(n + 1)}
            for n, name in enumerate(products)
        ],
        page_captures=[
            {
                "capture_id": n,
                "spider": "web",
                "url": url,
                "fetched_at": march_timestamp(7),
            }
            for n, url in enumerate(["watched", "other"])
        ],
    )
    (tmp_path / "data/mail_messages.parquet").write_bytes(
        b"made-up damage in place of a Parquet file"
    )
    items_df = misspelt_spec_prices(spark, data.path, str(tmp_path))
    expected = [(0, 1, 1, [1.0]), (1, 1, 2, [2.0]), (2, 2, 1, [3.0]), (3, 0, 1, [4.0])]
    assert_same_rows(
        items_df.filter(items_df.price_date == dt.date(2025, 3, 7))[
            "line_no", "n_typos", "n_tied", "prices"
        ],
        expected,
    )
    output = tmp_path / "misspelt_specs"
    assert_same_rows(
        read_quarantined(spark, output / "items", "line_no"),
        [(n, "no_match") for n in range(4, 10)],
    )
    assert_same_rows(
        read_quarantined(spark, output / "pages/grids", "document"),
        [("watched", "no table")],
    )
    assert_same_rows(
        spark.read.parquet(str(output / "failures")).select("sources"), [("mail",)]
    )
