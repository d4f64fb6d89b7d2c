"""Fuzzy-match specifications to listed products and detect near-duplicate products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_intersect,
    array_join,
    ceil,
    col,
    concat,
    count,
    explode,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from priceproof.functions.text import product_key, split_words
from priceproof.operators.listings import LISTING_KEYS, REPORT_KEYS
from priceproof.operators.overlap import (
    find_closest_candidates,
    find_overlapping_pairs,
    find_similar_pairs,
)
from priceproof.operators.relational import skew_join
from priceproof.sources.folders import materialize

# Products that differ in any of these words are distinct, regardless of their similarity.
MUST_MATCH_WORDS = ("frozen", "daily", "weekly")

# Products that share a blocking key are self-joined in tiles of about this many products.
_TILE_SIZE = 256


def build_match_specs(ready_rows: DataFrame) -> DataFrame:
    """Build the matchers' ``specs`` input: worklist rows with their report keys and specification key."""
    return ready_rows.select(
        "line_no",
        "sic",
        "spider",
        col("url").alias("report_url"),
        product_key("extract_spec").alias("probe"),
    )


def _remove_words(key_col: str, words_to_remove: Column) -> Column:
    return array_join(array_except(split_words(key_col), words_to_remove), " ")


def find_closest_products(
    specs: DataFrame, products: DataFrame, threshold: float
) -> DataFrame:
    """For each worklist row, find the most similar product in its report that agrees on ``MUST_MATCH_WORDS``.

    ``products`` must have one row per listing.
    """

    def select_match_keys(df: DataFrame, key_col: str) -> DataFrame:
        required_words = array_join(
            array_intersect(lit(list(MUST_MATCH_WORDS)), split_words(key_col)), " "
        )
        return df.select(
            *REPORT_KEYS, required_words.alias("decisive"), col(key_col).alias("key")
        )

    probes = select_match_keys(specs, "probe").distinct()
    candidates = select_match_keys(products, "listing_key")
    best_matches = (
        find_closest_candidates(
            probes, candidates, [*REPORT_KEYS, "decisive"], threshold
        )
        .groupBy(*REPORT_KEYS, "probe", "similarity")
        .agg(F.min("candidate").alias("listing_key"), count("*").alias("n_tied"))
        .groupBy(*REPORT_KEYS, "probe")
        .agg(F.max(struct("similarity", "listing_key", "n_tied")).alias("best"))
    )
    return skew_join(specs, best_matches, [*REPORT_KEYS, "probe"], "left").select(
        "line_no",
        "sic",
        "best.listing_key",
        "best.similarity",
        zeroifnull("best.n_tied").alias("n_tied"),
    )


def find_closest_in_named_table(
    specs: DataFrame, products: DataFrame, threshold: float
) -> DataFrame:
    """For each worklist row, find the table whose words all occur in its specification, and the closest product there.

    ``products`` must have one row per listing and ``table_key``. The words of the table name are removed
    before comparing products, as they would inflate the similarity of every product in the table.
    """
    table_keys = [*REPORT_KEYS, "table_key"]
    probes = specs.select(*REPORT_KEYS, col("probe").alias("key")).distinct()
    tables = products.select(*REPORT_KEYS, col("table_key").alias("key")).distinct()
    longest_first = struct(-col("n_shared"), "candidate")
    table_matches = materialize(
        find_overlapping_pairs(
            probes, tables, REPORT_KEYS, need=lambda _, table_size: table_size
        )
        .groupBy(*REPORT_KEYS, "probe")
        .agg(F.min(longest_first)["candidate"].alias("table_key"))
        .withColumn("key", _remove_words("probe", split_words("table_key")))
    )

    candidates = products.select(
        *table_keys, _remove_words("listing_key", split_words("table_key")).alias("key")
    )
    pairs = find_closest_candidates(
        table_matches.select(*table_keys, "key").distinct(),
        candidates,
        table_keys,
        threshold,
    )
    listing_key = array_join(
        sort_array(concat(split_words("candidate"), split_words("table_key"))), " "
    )
    closest_first = struct(
        -col("similarity"), listing_key.alias("listing_key"), "similarity"
    )
    best_matches = pairs.groupBy(*table_keys, col("probe").alias("key")).agg(
        F.min(closest_first).alias("best")
    )
    probe_matches = skew_join(table_matches, best_matches, [*table_keys, "key"], "left")
    spec_matches = skew_join(specs, probe_matches, [*REPORT_KEYS, "probe"], "left")
    return spec_matches.select(
        "line_no", "sic", "table_key", "best.listing_key", "best.similarity"
    )


def suggest_products(
    specs: DataFrame, products: DataFrame, threshold: float
) -> DataFrame:
    """Return all similar products from any report for worklist rows with no exact match in their own report."""
    candidates = products.select(col("listing_key").alias("key")).distinct()
    # Force a sort-merge join: stored keys compress so well that Spark would broadcast millions of them.
    products = products.hint("merge")
    listings = products.withColumnRenamed("listing_key", "probe")
    unmatched_specs = materialize(
        skew_join(specs, listings, [*REPORT_KEYS, "probe"], "left_anti").drop(
            *REPORT_KEYS
        )
    )
    probes = unmatched_specs.select(col("probe").alias("key")).distinct()
    pairs = find_similar_pairs(probes, candidates, [], threshold)
    suggestions = products.join(
        pairs.withColumnRenamed("candidate", "listing_key"), "listing_key"
    )
    return (
        unmatched_specs.hint("merge")
        .join(suggestions, "probe")
        .select("line_no", *LISTING_KEYS, "sic", "similarity")
    )


def find_near_duplicate_products(products: DataFrame) -> DataFrame:
    """Find pairs of products in the same report where each has at most one word that the other lacks.

    A product's blocking keys are its full key and every variant with one word removed. Two products share
    a blocking key if and only if they are a pair, and share only one, so no false or repeated pairs arise.
    Large blocks are split into tiles to spread the self-join across tasks.
    """
    omitted_word = explode(
        array_append(split_words("listing_key"), lit(None).cast("string"))
    )
    blocking_keys = [*REPORT_KEYS, "pattern"]
    variants = products.withColumn("word", omitted_word).withColumn(
        "pattern", _remove_words("listing_key", array("word"))
    )
    n_tiles = ceil(col("count") / _TILE_SIZE).alias("n_tiles")
    blocks = (
        variants.groupBy(*blocking_keys)
        .count()
        .filter("count > 1")
        .select(*blocking_keys, n_tiles)
    )
    block_members = materialize(skew_join(variants, blocks, blocking_keys))
    left = block_members.selectExpr(
        *blocking_keys,
        "pmod(xxhash64(listing_key), n_tiles) AS tile",
        "listing_key AS key_a",
        "word AS only_a"
    )
    right = block_members.selectExpr(
        *blocking_keys,
        "explode(sequence(0, n_tiles - 1)) AS tile",
        "listing_key AS key_b",
        "word AS only_b"
    )
    pairs = left.join(right.hint("merge"), [*blocking_keys, "tile"]).filter(
        "key_a < key_b"
    )
    return pairs.select(*REPORT_KEYS, "key_a", "key_b", "only_a", "only_b")
