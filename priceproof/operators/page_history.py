"""Detect content and layout changes between consecutive captures of a page."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    map_from_entries,
    map_zip_with,
    min_by,
    sha2,
    struct,
    unhex,
    when,
)

from priceproof.operators.ordered import SlicedWindow
from priceproof.operators.pages import CAPTURE_ORDER, PAGE_KEYS

_CAPTURE_WINDOW = SlicedWindow(PAGE_KEYS, CAPTURE_ORDER)


def detect_content_changes(cleaned_captures: DataFrame) -> DataFrame:
    """For each non-empty capture, return whether its content ``changed`` and the time of the most recent change.

    Only a SHA-256 digest of the content is shuffled.
    """
    digests = cleaned_captures.filter("content <> ''").select(
        *PAGE_KEYS, *CAPTURE_ORDER, unhex(sha2("content", 256)).alias("digest")
    )
    with_previous = _CAPTURE_WINDOW.last_before(
        _CAPTURE_WINDOW.slice(digests), previous=struct("capture_id", "digest")
    )
    flagged = with_previous.withColumn(
        "changed", expr("NOT digest <=> previous.digest")
    )
    changed_at = when(col("changed"), col("fetched_at"))
    return _CAPTURE_WINDOW.last_before(flagged, last_change=changed_at).select(
        "capture_id",
        *PAGE_KEYS,
        col("previous.capture_id").alias("previous_capture_id"),
        "changed",
        coalesce(changed_at, "last_change").alias("same_since"),
    )


def detect_layout_drift(named_tables: DataFrame) -> DataFrame:
    """Find named tables that were added, were removed or changed headers since the page's previous capture."""
    first_headers = named_tables.groupBy(*PAGE_KEYS, *CAPTURE_ORDER, "table_name").agg(
        min_by("headers", "table_ix").alias("headers")
    )
    layouts = first_headers.groupBy(*PAGE_KEYS, *CAPTURE_ORDER).agg(
        map_from_entries(collect_list(struct("table_name", "headers"))).alias("layout")
    )
    with_previous = _CAPTURE_WINDOW.last_before(
        _CAPTURE_WINDOW.slice(layouts), previous=struct("capture_id", "layout")
    )
    header_pairs = map_zip_with(
        "previous.layout",
        "layout",
        lambda _, old, new: struct(old.alias("old_headers"), new.alias("new_headers")),
    )
    drift = when(isnull("sides.old_headers"), "added").when(
        isnull("sides.new_headers"), "removed"
    )
    return (
        with_previous.filter("previous IS NOT NULL")
        .select(
            "capture_id",
            col("previous.capture_id").alias("previous_capture_id"),
            explode(header_pairs).alias("table_name", "sides"),
        )
        .filter("NOT sides.old_headers <=> sides.new_headers")
        .select(
            "capture_id",
            "table_name",
            "previous_capture_id",
            drift.otherwise("changed").alias("drift"),
            "sides.*",
        )
    )
