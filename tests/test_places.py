"""Tests for classifying series as foreign or domestic using a place hierarchy."""

from priceproof.plans.worklist import categorize_by_places
from tests.support import (
    assert_same_rows,
    make_source_routes,
    table,
    make_watchlist_tables,
    write_tables,
)

PLACES = [
    (1, "United States", None, True),
    (2, "Texas", 1),
    (3, "Paris", 2),
    (4, "New Mexico", 1),
    (5, "Mexico"),
    (6, "France"),
    (7, "Paris", 6),
    (8, "Normandie", 6),
    (9, "Le Havre", 8),
    (10, "Loop", 11),
    (11, "Round", 10),
    (12, None, 99),
]


def test_foreign_town_maps_to_international_category_without_explicit_rule(
    spark, tmp_path
):
    cases = [
        ("Tallow FOB LE-HAVRE", "Fats Abroad", True, "Le Havre"),
        ("Tallow New Mexico", "Fats", False, "New Mexico"),
        ("Tallow New Mexico to Mexico", "Fats Abroad", True, "Mexico"),
        ("Tallow Paris", "Fats", False, "Paris"),
        ("Tallow Paris, France", "Fats Abroad", True, "Paris"),
        ("Tallow Havre", "Fats", False, None),
        ("Tallow Loop", "Fats Abroad", True, "Loop"),
        ("Tallow overseas", "Fats Abroad", True, None),
        ("Corn Normandie", "Grains", True, "Normandie"),
        ("Salt Texas", None, False, "Texas"),
        ("", None, False, None),
    ]
    rules = [
        ("tallow", "Fats", "Fats Abroad"),
        ("corn", "Grains", None),
        ("overseas", None, None),
    ]
    data = write_tables(
        tmp_path,
        source_routes=make_source_routes(("guide", "page", "category")),
        category_rules=[
            dict(zip(("rule_no", "keyword", "category", "abroad_category"), (n, *rule)))
            for n, rule in enumerate(rules)
        ],
        **make_watchlist_tables([("guide", None, case[0]) for case in cases]),
    )
    places_df = table(
        spark, PLACES, "place_id long, name string, parent_id long, is_home boolean"
    )
    places_df.write.parquet(str(tmp_path / "places.parquet"))
    result_df = categorize_by_places(spark, data.path).select(
        "line_no", "category", "is_abroad", "place"
    )
    assert_same_rows(result_df, [(n, *case[1:]) for n, case in enumerate(cases)])
