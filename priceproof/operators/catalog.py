"""Build the catalog of watched series from reference data, before any documents are read."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    get,
    isnull,
    lit,
    lower,
    split,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from priceproof.functions.dates import parse_date
from priceproof.functions.status import is_bundle
from priceproof.functions.text import strip_to_null, replace_literal
from priceproof.operators.graphs import connected_components
from priceproof.operators.relational import skew_join
from priceproof.sources.folders import materialize


def clean_watchlist(watchlist: DataFrame) -> DataFrame:
    """Trim and parse the watchlist columns. Lines without a series code get a ``reason``."""
    sic = strip_to_null("sic")
    return watchlist.select(
        "line_no",
        sic.alias("sic"),
        lower(strip_to_null("spider")).alias("spider"),
        strip_to_null("end_date").alias("end_date_raw"),
        parse_date("end_date").alias("end_date"),
        strip_to_null("price_frequency").alias("price_frequency"),
        when(sic.isNull(), "no sic").alias("reason"),
    )


def flatten_metadata(index_meta: DataFrame) -> DataFrame:
    """Flatten the stored metadata of each series, appending the delivery point to its specification."""
    without_time = index_meta.withColumn(
        "index_price_end_date", substring_index("index_price_end_date", "T", 1)
    )
    return without_time.withColumn(
        "stored_date", parse_date("index_price_end_date")
    ).selectExpr(
        "index_code AS sic",
        "index_provider_id.name AS provider",
        "specification || ', ' || delivery_point AS specification",
        "price_update_url",
        "last_index_price",
        "index_price_end_date",
        "stored_date",
        "index_calculation",
        "index_provider_code",
        "delivery_point",
    )


def flatten_matchings(scrape_matchings: DataFrame) -> DataFrame:
    """Flatten the links from series to scraped products. Rows without a series code get a ``reason``."""
    sic = col("index_details_id.index_code")
    return scrape_matchings.select(
        "matching_id",
        sic.alias("sic"),
        col("scrape_details_id.description").alias("description"),
        "chain_index",
        when(sic.isNull(), "no series code").alias("reason"),
    )


def get_current_specs(matchings: DataFrame) -> DataFrame:
    """Return each series' latest matching that has a description, and the ``extract_spec`` used for extraction.

    A matching with no ``chain_index`` yet counts as the latest. The description's first
    field is dropped because it identifies the report, not the product.
    """
    recency = struct(
        isnull("chain_index").alias("is_unchained"),
        "chain_index",
        "matching_id",
        "description",
    )
    series = matchings.groupBy("sic").agg(
        F.max(when(col("description").isNotNull(), recency)).alias("newest"),
        count("*").alias("n_matchings"),
    )
    product_fields = get(split("newest.description", "\t", 2), 1)
    return series.select(
        "sic",
        "newest.matching_id",
        replace_literal(product_fields, "\t", "-").alias("extract_spec"),
        "n_matchings",
    )


def build_catalog(
    watchlist: DataFrame, metadata: DataFrame, specs: DataFrame | None = None
) -> DataFrame:
    """Inner join the watchlist with series metadata, adding ``extract_spec`` if ``specs`` is given."""
    series = metadata.select(
        "sic",
        "specification",
        "last_index_price",
        "index_price_end_date",
        "price_update_url",
        "index_provider_code",
    )
    if specs is not None:
        series = series.join(specs.select("sic", "extract_spec"), "sic", "left")
    line_cols = ["line_no", "sic", "spider", "end_date", "price_frequency"]
    # Use a sort-merge join: both sides scale with the series count, and a watchlist is far larger in memory than on disk.
    return skew_join(
        watchlist.select(*line_cols), series.hint("merge"), ["sic"]
    ).select(*line_cols, *series.columns[1:])


def audit_coverage(
    watchlist: DataFrame, metadata: DataFrame, specs: DataFrame
) -> DataFrame:
    """For each series in any input, report the first ``finding`` that prevents it from being checked."""
    watched = watchlist.groupBy("sic").agg(
        count("*").alias("n_lines"), count_distinct("spider").alias("n_spiders")
    )
    stored = metadata.select(
        "sic", "specification", "last_index_price", lit(True).alias("is_stored")
    )
    finding = (
        when(isnull("is_stored"), "no_metadata")
        .when(isnull("n_lines"), "not_watched")
        .when(col("n_lines") > 1, "repeated_line")
        .when(is_bundle("specification"), "bundle")
        .when(isnull("n_matchings"), "no_matching")
        .when(isnull("extract_spec"), "no_extract_spec")
        .when(isnull("specification"), "no_specification")
        .when(isnull("last_index_price"), "no_stored_price")
        .otherwise("ok")
    )
    counts = (
        zeroifnull(name).alias(name) for name in ("n_lines", "n_spiders", "n_matchings")
    )
    # Each side has one row per series, so these joins have no hot key.
    series = watched.join(stored, "sic", "full").join(specs, "sic", "full")
    return series.select("sic", *counts, finding.alias("finding"))


def group_linked_series(matchings: DataFrame) -> DataFrame:
    """Group series that have ever shared a description, directly or transitively.

    Each series is linked only to the lowest series code for each of its descriptions. This yields
    the same connected components as linking all pairs, with one edge per matching.
    """
    links = matchings.filter("description <> ''").select(
        "sic", lower("description").alias("product")
    )
    representatives = links.groupBy("product").agg(F.min("sic").alias("target"))
    edges = skew_join(links, representatives, ["product"]).select(
        col("sic").alias("source"), "target"
    )
    roots = connected_components(edges).withColumnRenamed("node", "sic")
    members = materialize(
        links.select("sic")
        .distinct()
        .join(roots, "sic", "left")
        .select("sic", coalesce("root", "sic").alias("root"))
    )
    groups = members.groupBy("root").agg(
        F.min("sic").alias("group_sic"), count("*").alias("group_size")
    )
    return skew_join(members, groups, ["root"]).drop("root")
