"""An exact set-similarity join on word sets that avoids an all-pairs comparison within a report.

It extends prefix filtering (Wang, Li and Feng, "Can we beat the prefix filtering?", SIGMOD 2012).
Words are sorted rarest first. The sizes of two sets determine their minimum overlap, and so how many
words of each may be unmatched: its ``slack``. The first three shared words then lie within a set's
first ``slack + 3``. Sets are therefore joined on signatures built from their sizes and triples of rare
words. That join carries only an id and a hash; the words are fetched afterwards to verify each pair.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    try_element_at,
    xxhash64,
)

from priceproof.functions.text import split_words
from priceproof.operators.relational import skew_join, materialize_for_join
from priceproof.sources.folders import materialize

# Maps probe and candidate sizes to their minimum overlap (at least 1). Must be non-decreasing in both sizes.
MinOverlapFn = Callable[[Column, Column], Column]

_SIGNATURE_WIDTH = 3

# Sets of this size or larger would have too many triples. They share one size bucket and use single-word signatures.
_LONG_SET_THRESHOLD = 24

# Narrow rows take up several times their size once the driver builds the broadcast hash table.
_MAX_BROADCAST_BYTES = 8 << 20


def find_overlapping_pairs(
    probes: DataFrame,
    candidates: DataFrame,
    group_keys: Sequence[str],
    need: MinOverlapFn,
) -> DataFrame:
    """Find probe-candidate pairs within each group that share at least the number of words given by ``need``.

    Both inputs must be unique on ``group_keys`` and ``key`` (space-separated distinct words), and are read
    twice. Returns the group keys, ``probe`` and ``candidate`` with their sizes, and ``n_shared``.
    """
    word_sets = probes.selectExpr(*group_keys, "key", "true AS is_probe").union(
        candidates.selectExpr(*group_keys, "key", "false")
    )
    sorted_sets = materialize(
        _sort_words_by_rarity(word_sets, group_keys).withColumn(
            "set_id", monotonically_increasing_id()
        )
    )
    sides = {
        "probe": sorted_sets.filter("is_probe"),
        "candidate": sorted_sets.filter("NOT is_probe"),
    }
    probe_signatures, candidate_signatures = (
        _build_signatures(df, group_keys, need, side) for side, df in sides.items()
    )
    pairs = (
        candidate_signatures.join(_prepare_join_side(probe_signatures), "signature")
        .select("probe_id", "candidate_id")
        .distinct()
    )
    for side, df in sides.items():
        set_details = df.select(
            "set_id", struct("key", *group_keys), "words", "size"
        ).hint("merge")
        pairs = pairs.join(
            set_details.toDF(
                *(f"{side}_{name}" for name in ("id", "set", "words", "size"))
            ),
            f"{side}_id",
        )
    n_shared = array_size(array_intersect("probe_words", "candidate_words")).alias(
        "n_shared"
    )
    key_cols = (col(f"{side}_set.key").alias(side) for side in sides)
    return (
        pairs.filter(
            " AND ".join(
                [
                    "true",
                    *(
                        f"probe_set.{name} = candidate_set.{name}"
                        for name in group_keys
                    ),
                ]
            )
        )
        .select(
            *(f"probe_set.{name}" for name in group_keys),
            *key_cols,
            "probe_size",
            "candidate_size",
            n_shared,
        )
        .filter(col("n_shared") >= need(col("probe_size"), col("candidate_size")))
    )


def find_similar_pairs(
    probes: DataFrame,
    candidates: DataFrame,
    group_keys: Sequence[str],
    threshold: float,
) -> DataFrame:
    """Find key pairs within each group whose Jaccard ``similarity`` is at least ``threshold`` (must be positive)."""

    def get_min_overlap(probe_size: Column, candidate_size: Column) -> Column:
        lower_bound = (
            greatest(
                (probe_size + candidate_size) / (1 + threshold),
                probe_size,
                candidate_size,
            )
            * threshold
        )
        return ceil(lower_bound - 1e-9).cast("int")

    similarity = expr(
        "try_divide(n_shared, probe_size + candidate_size - n_shared) AS similarity"
    )
    pairs = find_overlapping_pairs(
        probes, candidates, group_keys, get_min_overlap
    ).select(*group_keys, "probe", "candidate", similarity)
    return pairs.filter(col("similarity") >= threshold)


def find_closest_candidates(
    probes: DataFrame,
    candidates: DataFrame,
    group_keys: Sequence[str],
    threshold: float,
) -> DataFrame:
    """Return the pairs from ``find_similar_pairs`` that could be a probe's best match.

    Most probes have an exact match, which already has the highest possible similarity. An equi-join
    resolves those, and only the remaining probes go through the similarity join.
    """
    exact_lookup = candidates.select(*group_keys, "key", lit(1.0).alias("similarity"))
    flagged = materialize(
        probes.filter("key <> ''").join(exact_lookup, [*group_keys, "key"], "left")
    )
    exact_matches = flagged.filter("similarity = 1").selectExpr(
        *group_keys, "key AS probe", "key AS candidate", "similarity"
    )
    return exact_matches.unionByName(
        find_similar_pairs(
            flagged.filter("similarity IS NULL"), candidates, group_keys, threshold
        )
    )


def _prepare_join_side(df: DataFrame) -> DataFrame:
    """Choose the join strategy by measured size, as Spark underestimates exploded rows from their source file size."""
    return materialize_for_join(df, _MAX_BROADCAST_BYTES)[0]


def _sort_words_by_rarity(word_sets: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Sort each set's words by the number of pairs they would generate, dropping words absent from the other side."""
    occurrences = word_sets.withColumn("word", explode(split_words("key")))
    n_pairs = count_if("is_probe").cast("double") * count_if(~col("is_probe"))
    shared_words = (
        occurrences.groupBy(*group_keys, "word")
        .agg(n_pairs.alias("n_pairs"))
        .filter("n_pairs > 0")
    )
    return (
        skew_join(occurrences, _prepare_join_side(shared_words), [*group_keys, "word"])
        .groupBy(xxhash64("key").alias("sort_hint"), *group_keys, "key", "is_probe")
        .agg(sort_array(collect_list(struct("n_pairs", "word")))["word"].alias("words"))
        .select(
            *group_keys,
            "key",
            "is_probe",
            "words",
            array_size(split_words("key")).alias("size"),
        )
    )


def _build_signatures(
    word_sets: DataFrame, group_keys: Sequence[str], need: MinOverlapFn, side: str
) -> DataFrame:
    """Build one signature per set, possible partner size and possible prefix of their shared words.

    A position past the last word means there are no more shared words.
    """
    size_cols = (
        ("size", "partner_size") if side == "probe" else ("partner_size", "size")
    )
    prefixes = (
        word_sets.withColumn(
            "partner_size", explode(sequence(lit(1), lit(_LONG_SET_THRESHOLD)))
        )
        .withColumn("need", need(*map(col, size_cols)))
        .filter(
            f"need <= size(words) AND (need <= partner_size OR partner_size = {_LONG_SET_THRESHOLD})"
        )
        .selectExpr(
            "*",
            f"if(greatest(size, partner_size) < {_LONG_SET_THRESHOLD}, {_SIGNATURE_WIDTH}, 1) AS width",
            "0 AS position_0",
        )
    )
    steps = range(1, _SIGNATURE_WIDTH + 1)
    for step in steps:
        positions = f"sequence(position_{step - 1} + 1, size(words) - need + {step})"
        prefixes = prefixes.selectExpr(
            "*",
            f"explode_outer(if({step} <= width, {positions}, NULL)) AS position_{step}",
        )
        prefixes = prefixes.filter(
            f"{step} > width OR position_{step} <= greatest(size(words), position_{step - 1}) + 1"
        )
    words = concat_ws(
        " ", *(try_element_at("words", f"position_{step}") for step in steps)
    )
    signature = xxhash64(
        *(least(size_col, lit(_LONG_SET_THRESHOLD)) for size_col in size_cols),
        words,
        *group_keys,
    )
    return prefixes.select(
        col("set_id").alias(f"{side}_id"), signature.alias("signature")
    )
