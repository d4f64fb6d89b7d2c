"""Typo-tolerant matching of product keys that finds every match without a cross join.

Two keys match if their differing words can be paired one-to-one, with each pair one typo apart. These word pairs
are found once per vocabulary by joining on single-character deletion variants (Mor and Fraenkel, CACM 1982).
Words linked by typos form a cluster (connected component), and matching keys have the same clusters. Candidate
pairs are therefore generated by an equi-join on the clusters and one rare word, and only those are verified.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    count,
    exists,
    explode,
    greatest,
    length,
    levenshtein,
    lit,
    overlay,
    reverse,
    sequence,
    shiftright,
    struct,
    substr,
    transform,
    xxhash64,
    zeroifnull,
)

from priceproof.functions.python_values import per_value
from priceproof.functions.text import split_words
from priceproof.operators.graphs import connected_components
from priceproof.operators.matching import MUST_MATCH_WORDS
from priceproof.operators.relational import evaluate_once, skew_join, tiled_join
from priceproof.sources.folders import materialize

# In shorter words a single edit often produces a different word: "rib" is not a typo of "rub".
MIN_LONGER_WORD_LENGTH = 4

# Hashes of this width can be summed without overflow for keys of up to eight million words.
_CLUSTER_HASH_BITS = 40


def is_typo(left: Column, right: Column) -> Column:
    """Check whether two words differ by one code point insertion, deletion, substitution or adjacent transposition.

    Words that contain a digit or are in ``MUST_MATCH_WORDS`` are never treated as typos.
    """

    def transpose_at(position: Column) -> Column:
        return overlay(left, reverse(substr(left, position, lit(2))), position, 2)

    is_long_enough = greatest(length(left), length(right)) >= MIN_LONGER_WORD_LENGTH
    is_candidate = (left != right) & (F.abs(length(left) - length(right)) <= 1)
    is_transposition = exists(
        sequence(lit(1), length(left)), lambda position: transpose_at(position) == right
    )
    return (
        is_long_enough
        & is_candidate
        & _allows_typos(left)
        & _allows_typos(right)
        & ((levenshtein(left, right) == 1) | is_transposition)
    )


def _allows_typos(word: Column) -> Column:
    return ~word.isin(*MUST_MATCH_WORDS) & ~word.rlike(r"\p{N}")


def find_typo_pairs(
    probe_words: DataFrame, listing_words: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Return every (``word``, ``listed_word``) pair across the two vocabularies that satisfies ``is_typo``."""

    def explode_deletion_variants(words: DataFrame) -> DataFrame:
        word = col("word")
        # The position past the end deletes nothing, so the original word is included.
        positions = sequence(lit(1), length(word) + 1)
        variant_hashes = transform(
            positions, lambda position: xxhash64(overlay(word, lit(""), position, 1))
        )
        eligible_words = words.filter(
            _allows_typos(word) & (length(word) >= MIN_LONGER_WORD_LENGTH - 1)
        )
        return eligible_words.select(
            *group_keys, word, explode(array_distinct(variant_hashes)).alias("stub")
        )

    candidates = skew_join(
        explode_deletion_variants(probe_words),
        explode_deletion_variants(listing_words).withColumnRenamed(
            "word", "listed_word"
        ),
        [*group_keys, "stub"],
    )
    return (
        candidates.drop("stub")
        .filter(is_typo(col("word"), col("listed_word")))
        .distinct()
    )


def find_fuzzy_matches(
    probes: DataFrame, products: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Return all matching (``probe``, ``listing_key``) pairs with equal ``group_keys``, along with ``n_typos``.

    Both columns hold product keys, and each input must be deduplicated. An empty key matches nothing.
    """
    probe_words = _explode_words(probes, "probe", group_keys)
    product_words = _explode_words(products, "listing_key", group_keys)
    vocabulary = materialize(product_words.groupBy(*group_keys, "word", "node").count())
    typo_pairs = find_typo_pairs(
        probe_words.select(*group_keys, "word").distinct(), vocabulary, group_keys
    )
    edges = materialize(
        typo_pairs.select(
            _word_node_id(group_keys, "word").alias("source"),
            _word_node_id(group_keys, "listed_word").alias("node"),
        )
    )
    clusters = materialize(connected_components(edges.toDF("source", "target")))

    # Map each probe word to the vocabulary words it can match, with their product counts.
    word_matches = (
        vocabulary.selectExpr("node AS source", "node")
        .union(edges)
        .join(vocabulary["node", "count"], "node")
    )
    match_counts = word_matches.groupBy(col("source").alias("node")).agg(
        F.sum("count").alias("reach")
    )
    rarest_word = F.min(struct(zeroifnull("reach"), "node"))["node"].alias("source")
    hashed_probes = _hash_word_clusters(
        skew_join(probe_words, match_counts, ["node"], "left"),
        clusters,
        [*group_keys, "probe"],
        rarest_word,
    )
    keyed_probes = materialize(
        skew_join(hashed_probes, word_matches.drop("count"), ["source"]).drop("source")
    )

    hashed_products = _hash_word_clusters(
        product_words, clusters, [*group_keys, "listing_key"]
    )
    candidate_products = skew_join(
        hashed_products,
        keyed_probes.select("families").distinct(),
        ["families"],
        "left_semi",
    )
    candidates = tiled_join(
        keyed_probes,
        _explode_words(candidate_products, "listing_key", group_keys),
        [*group_keys, "families", "node"],
    )
    return _verify_candidates(
        candidates.select(*group_keys, "probe", "listing_key")
    ).distinct()


def _word_node_id(group_keys: Sequence[str], word_column: str) -> Column:
    """Hash a word and its group into a node id. Collisions only add candidates to verify and never drop matches."""
    return xxhash64(*group_keys, word_column)


def _explode_words(
    df: DataFrame, key_column: str, group_keys: Sequence[str]
) -> DataFrame:
    return df.withColumn("word", explode(split_words(key_column))).withColumn(
        "node", _word_node_id(group_keys, "word")
    )


def _hash_word_clusters(
    words: DataFrame, clusters: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute an order-independent hash of each key's word clusters as the ``families`` column."""
    cluster_hash = shiftright(coalesce("root", "node"), 64 - _CLUSTER_HASH_BITS)
    return (
        skew_join(words, clusters, ["node"], "left")
        .groupBy(*keys)
        .agg(F.sum(cluster_hash).alias("families"), *aggregates)
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    probe_words = split_words("probe")
    listing_words = split_words("listing_key")
    partners = transform(
        "wrong",
        lambda word: F.filter(
            "right", lambda listing_word: is_typo(word, listing_word)
        ),
    )
    return (
        candidates.select(
            "*",
            evaluate_once(
                wrong=array_except(probe_words, listing_words),
                right=array_except(listing_words, probe_words),
            ),
        )
        .filter("size(wrong) = size(right)")
        .select("*", evaluate_once(partners=partners))
        .filter("forall(partners, words -> size(words) > 0)")
        .select(
            "*",
            evaluate_once(
                pair_off=per_value(_has_perfect_matching, "boolean")("partners")
            ),
        )
        .filter("pair_off")
        .select(*candidates.columns, array_size("wrong").alias("n_typos"))
    )


def _has_perfect_matching(partners: list[list[str]]) -> bool:
    """Check whether every word can be assigned a distinct partner, using augmenting-path bipartite matching."""
    word_by_partner, partner_by_word = {}, {}
    for start_word in range(len(partners)):
        predecessors = {}
        stack = [start_word]
        free_partner = None
        while stack and free_partner is None:
            word = stack.pop()
            for partner in partners[word]:
                if partner not in predecessors:
                    predecessors[partner] = word
                    if partner in word_by_partner:
                        stack.append(word_by_partner[partner])
                    else:
                        free_partner = partner
        if free_partner is None:
            return False
        while free_partner is not None:
            word = word_by_partner[free_partner] = predecessors[free_partner]
            partner_by_word[word], free_partner = free_partner, partner_by_word.get(
                word
            )
    return True


def find_best_fuzzy_matches(
    probes: DataFrame, products: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Return the ``listing_key`` with the lowest ``n_typos`` for each distinct ``probe`` that has a match.

    Ties are counted in ``n_tied`` and resolved to the smallest key. Most probes have no typos,
    so they are matched by an equi-join and skip the fuzzy search.
    """
    listing_keys = products.select(*group_keys, "listing_key")
    exact_lookup = listing_keys.withColumn("probe", col("listing_key"))
    joined = materialize(
        probes.select(*group_keys, "probe")
        .distinct()
        .join(exact_lookup, [*group_keys, "probe"], "left")
    )
    exact_matches = joined.filter("listing_key IS NOT NULL").selectExpr(
        "*", "0 AS n_typos", "1L AS n_tied"
    )
    unmatched = joined.filter("listing_key IS NULL").drop("listing_key")
    candidate_products = skew_join(
        listing_keys, unmatched.select(*group_keys).distinct(), group_keys, "left_semi"
    )
    best_matches = (
        find_fuzzy_matches(unmatched, candidate_products, group_keys)
        .groupBy(*group_keys, "probe", "n_typos")
        .agg(F.min("listing_key").alias("listing_key"), count("*").alias("n_tied"))
        .groupBy(*group_keys, "probe")
        .agg(F.min(struct("n_typos", "listing_key", "n_tied")).alias("best"))
    )
    return exact_matches.unionByName(
        best_matches.select(*group_keys, "probe", "best.*")
    )
