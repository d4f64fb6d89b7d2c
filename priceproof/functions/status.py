"""Derive the status of a series by comparing its extracted price and date with the stored values."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, get, lit, when

from priceproof.functions.prices import NO_PRICE

# Statuses in order of increasing severity. The index of a status is its priority.
STATUSES = (
    "Nothing Extracted",
    "All Good",
    "Bundle",
    "Needs Attention: Same Price, Different Dates",
    "Needs Attention: Different Price, Same Dates",
    "Needs Attention: Different Price, Different Dates",
)
NOTHING_EXTRACTED, ALL_GOOD, BUNDLE, DATE_DIFFERS, PRICE_DIFFERS, BOTH_DIFFER = range(
    len(STATUSES)
)


def status_priority() -> Column:
    """Compute the status priority of a watchlist series left-joined to its extracted item.

    Expects ``specification``, ``last_index_price``, ``end_date`` and ``end_date_raw`` from the series,
    and ``price``, ``price_date`` and ``price_date_raw`` from the item. ``price_date_raw`` is null only
    when no item matched. Unparseable dates still match if their raw strings are equal.
    """
    same_price = col("price") == col("last_index_price")
    same_date = (col("price_date") == col("end_date")) | (
        col("price_date_raw") == col("end_date_raw")
    )
    return (
        when(col("specification").contains("Bundle"), BUNDLE)
        .when(col("price_date_raw").isNull(), NOTHING_EXTRACTED)
        .when((col("price") == NO_PRICE) | (same_price & same_date), ALL_GOOD)
        .when(same_price, DATE_DIFFERS)
        .when(same_date, PRICE_DIFFERS)
        .otherwise(BOTH_DIFFER)
    )


def status_label(priority: Column | str) -> Column:
    """Map a priority to its status label."""
    return get(lit(list(STATUSES)), priority)


def needs_attention(priority_col: str) -> Column:
    """Check whether the priority is one of the three "Needs Attention" statuses."""
    return col(priority_col) >= DATE_DIFFERS


def is_bundle(specification_col: str) -> Column:
    """Check whether a series is derived from other series and therefore not listed in any document.

    The trailing space keeps products such as "Chard Bundles" in extraction; ``status_priority`` is less strict.
    """
    return coalesce(col(specification_col).contains("Bundle "), lit(False))
