"""Incrementally update a stored price book from new documents and report the changes.

A feed is the unit that a newer version fully replaces: a page, a download URL, or all emails from a source.
Tabulated reports are also feeds, but their new rows are appended to the existing ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, struct, when

from priceproof.operators.price_book import PRODUCT_KEYS, RECENCY_ORDER
from priceproof.operators.relational import get_latest_per_key, skew_join
from priceproof.sources.merged_table import VERSION_COLUMN

FEED_KEYS = ["origin", "spider", "url"]
FEED_SCHEMA = (
    "origin STRING, spider STRING, url STRING, landed_at TIMESTAMP, origin_id BIGINT"
)

# A product removed from the book is kept as a tombstone: an entry with no quote.
ENTRY_SCHEMA = """
    spider STRING, document STRING, listing_key STRING,
    price_date DATE, prices ARRAY<DOUBLE>, origin STRING, landed_at TIMESTAMP, origin_id BIGINT"""
CHANGE_SCHEMA = """
    spider STRING, document STRING, listing_key STRING, change STRING,
    price_date DATE, prices ARRAY<DOUBLE>, previous_date DATE, previous_prices ARRAY<DOUBLE>"""

_ARRIVAL_ORDER = ["landed_at", "origin_id"]
_QUOTE_COLUMNS = ["price_date", "prices", "origin", *_ARRIVAL_ORDER]


def newest_versions(arrivals: DataFrame) -> DataFrame:
    """Return the latest ``FEED_SCHEMA`` row for each feed."""
    return get_latest_per_key(arrivals, FEED_KEYS, _ARRIVAL_ORDER)


def newest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest stored version of each product's price book entry."""
    return get_latest_per_key(entries, PRODUCT_KEYS, [VERSION_COLUMN], _QUOTE_COLUMNS)


def get_updated_feeds(arrivals: DataFrame, known_feeds: DataFrame) -> DataFrame:
    """Return the new version of each feed updated by the arrivals, ignoring documents older than the known version."""
    known_versions = known_feeds.select(
        *FEED_KEYS, struct(*_ARRIVAL_ORDER).alias("known")
    )
    is_updated = (
        (col("origin") == "rows")
        | isnull("known")
        | (struct(*_ARRIVAL_ORDER) > col("known"))
    )
    return (
        newest_versions(arrivals)
        .join(known_versions, FEED_KEYS, "left")
        .filter(is_updated)
        .drop("known")
    )


def compute_entry_changes(
    entries: DataFrame, updated_feeds: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Return the entries inserted, updated or deleted by the ``quotes`` of ``updated_feeds``; others are unaffected.

    Rows also include the remaining ``CHANGE_SCHEMA`` columns. ``change`` is null if only the origin changed.
    """
    active = entries.filter("prices IS NOT NULL").withColumn(
        "url", expr("if(origin = 'mail', '', document)")
    )
    affected = skew_join(
        active, updated_feeds.select(FEED_KEYS), FEED_KEYS, "left_semi"
    )
    candidates = quotes.unionByName(
        affected.filter("origin = 'rows'"), allowMissingColumns=True
    )
    current = get_latest_per_key(
        candidates, PRODUCT_KEYS, ["price_date", *RECENCY_ORDER], ["prices", "origin"]
    )
    quote = struct(*_QUOTE_COLUMNS)
    old = affected.select(*PRODUCT_KEYS, quote.alias("old"))
    new = current.select(*PRODUCT_KEYS, quote.alias("new"))
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(col("new.prices") != col("old.prices"), "repriced")
        .when(col("new.price_date") != col("old.price_date"), "redated")
    )
    changes = (
        old.join(new, PRODUCT_KEYS, "full")
        .filter("NOT old <=> new")
        .withColumn("change", change_type)
    )
    return changes.selectExpr(
        *PRODUCT_KEYS,
        "new.*",
        "change",
        "old.price_date previous_date",
        "old.prices previous_prices"
    )
