"""Group near-duplicates using SimHash fingerprints and sharded BK-trees. Search is exact within the Hamming radius."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    bit_and,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    get,
    lit,
    min_by,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from priceproof.llm.bk_trees import LINK_SCHEMA, TREE_SCHEMA, build_trees, search_trees
from priceproof.llm.documents import (
    doc_key,
    materialize_join_side,
    wrap_rows,
    materialize_with_metrics,
    unwrap_rows,
)
from priceproof.llm.text import let, lower_ascii, map_windows, split_on_whitespace
from priceproof.operators.graphs import connected_components
from priceproof.operators.relational import skew_join
from priceproof.sources.folders import materialize

# Probes for trees with more than _SMALL_TREE_SIZE nodes are split into _PROBE_BATCHES batches.
_SMALL_TREE_SIZE = 32
_PROBE_BATCHES = 4


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc`` and ``fingerprint``: the bits set in more than half of its shingles' XXH64 hashes.

    Shingles are n-grams of whitespace-separated words, ASCII-lowercased and joined by spaces; duplicates
    count. A text with fewer than ``shingle_words`` words is one shingle, and one without words has fingerprint 0.
    """

    def hash_shingle(*words: Column) -> Column:
        return xxhash64(concat_ws(" ", *words))

    def compute_hashes(words: Column) -> Column:
        is_short = array_size(words).between(1, shingle_words - 1)
        return when(is_short, array(hash_shingle(words))).otherwise(
            map_windows(words, shingle_words, hash_shingle)
        )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [batch["doc"], _majority_bits(batch["hashes"])], ["doc", "fingerprint"]
            )

    hashed = docs.select(
        doc_key().alias("doc"),
        let(split_on_whitespace(lower_ascii(col("text"))), compute_hashes).alias(
            "hashes"
        ),
    )
    return hashed.mapInArrow(
        fingerprint_batches,
        StructType([hashed.schema["doc"]]).add("fingerprint", "long"),
    )


def _majority_bits(hash_lists: pa.ListArray) -> np.ndarray:
    hashes = hash_lists.flatten().to_numpy().view(np.uint64)
    lengths = hash_lists.value_lengths().to_numpy()
    non_empty = lengths > 0
    starts = (np.cumsum(lengths) - lengths)[non_empty]
    half = (lengths[non_empty] // 2).astype(np.uint64)
    result = np.zeros(len(lengths), np.uint64)
    bit_pairs = np.empty_like(hashes)
    for bit in range(32):
        # Count bits b and b + 32 in one pass, using the two halves of a 64-bit word.
        np.bitwise_and(
            np.right_shift(hashes, bit, out=bit_pairs), 1 << 32 | 1, out=bit_pairs
        )
        counts = np.add.reduceat(bit_pairs, starts)
        for position, count in ((bit, counts & 0xFFFFFFFF), (bit + 32, counts >> 32)):
            result[non_empty] |= (count > half).astype(np.uint64) << position
    return result.view(np.int64)


def shard_fingerprints(
    distinct_fingerprints: DataFrame, radius: int, max_size: int
) -> DataFrame:
    """Assign fingerprints to shards (``shard``, ``nodes``) so that every pair within ``radius`` shares a shard.

    Each shard holds 2 to ``max_size`` fingerprints. When the bits are split into radius + 1 blocks, any two
    fingerprints within the radius match on at least one block. Oversized shards, caused by a large corpus or by
    skew from near-duplicates, are split again in the same way on the bits that vary among their members.
    """
    if max_size < 2**radius:
        raise ValueError(
            f"A radius of {radius} bits needs room for {2**radius} fingerprints in a tree."
        )
    n_blocks = radius + 1
    masks = np.array(
        [
            sum(1 << bit for bit in range(block, 64, n_blocks))
            for block in range(n_blocks)
        ],
        np.uint64,
    )
    members = distinct_fingerprints.select(
        "fingerprint", lit(0).alias("shard"), lit(masks.view(np.int64)).alias("masks")
    )
    shard = xxhash64("shard", "mask", col("fingerprint").bitwiseAND(col("mask"))).alias(
        "shard"
    )
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    final_assignments = []
    while True:
        assignments = members.withColumn("mask", explode("masks")).select(
            shard, "fingerprint"
        )
        sizes = assignments.groupBy("shard").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = sizes.filter(col("size") > max_size).select(
            "shard", _block_masks(col("varying"), n_blocks)
        )
        oversized, metrics = materialize_with_metrics(oversized, n=F.count("*"))
        if not metrics["n"]:
            break
        final_assignments.append(assignments.join(oversized, "shard", "anti"))
        members = materialize(assignments.join(oversized, "shard"))
    shards = reduce(DataFrame.union, final_assignments, assignments).groupBy("shard")
    return shards.agg(sort_array(collect_set("fingerprint")).alias("nodes")).filter(
        "array_size(nodes) > 1"
    )


def _block_masks(bits: Column, n_blocks: int) -> Column:
    """Distribute the set bits of a number round-robin across ``n_blocks`` bitmasks, returned as ``masks``."""
    single_bits = lit((np.uint64(1) << np.arange(64, dtype=np.uint64)).view(np.int64))
    set_bits = F.filter(single_bits, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, i: i % n_blocks == block)
        return aggregate(
            block_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(lit(list(range(n_blocks))), build_mask).alias("masks")


def find_similarity_edges(
    distinct_fingerprints: DataFrame, radius: int, max_tree_size: int
) -> DataFrame:
    """Return edges (``source``, ``target``) that give the same connected components as all pairs within the radius.

    Executors build one tree per shard. Small trees are searched without a shuffle. Probes for larger
    trees are repartitioned across all tasks, and those trees are broadcast if their measured
    size allows it, or shuffled otherwise.
    """

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from search_trees(batch, radius)

    shards = shard_fingerprints(distinct_fingerprints, radius, max_tree_size)
    trees = materialize(
        shards.mapInArrow(lambda batches: map(build_trees, batches), TREE_SCHEMA)
    )
    size = array_size("nodes")
    small_trees = trees.filter(size <= _SMALL_TREE_SIZE)
    large_trees = trees.filter(size > _SMALL_TREE_SIZE)
    batch_size = ceil(size / _PROBE_BATCHES).cast("int")
    batches = array(
        *(
            F.slice("nodes", batch * batch_size + 1, batch_size)
            for batch in range(_PROBE_BATCHES)
        )
    )
    probes = large_trees.select("shard", explode(batches).alias("probes")).repartition(
        "shard", get("probes", 0)
    )
    searches = small_trees.withColumn("probes", col("nodes")).unionByName(
        probes.join(materialize_join_side(large_trees), "shard")
    )
    return searches.mapInArrow(search_batches, LINK_SCHEMA)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, max_tree_size: int = 4096
) -> DataFrame:
    """Return ``doc``, ``fingerprint`` and ``first`` for each row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if their fingerprints differ in at most ``radius`` bits, and each connected component
    is a group. ``first`` is the group's canonical document: the smallest ``doc_id``, nulls last, with ties broken
    by a hash of the text. Fingerprints are deduplicated before searching. ``max_tree_size`` affects
    performance but not the result.

    Null and empty texts have fingerprint 0 and therefore form one group. Long texts are not truncated.
    Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    sort_key = struct(col("doc.doc_id").isNull(), "doc")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = connected_components(
        find_similarity_edges(distinct_fingerprints, radius, max_tree_size)
    ).toDF("fingerprint", "root")
    component_members = materialize(distinct_fingerprints.join(roots, "fingerprint"))
    canonical_docs = component_members.groupBy("root").agg(
        F.min("first").alias("linked_first")
    )
    canonical_mapping = skew_join(component_members, canonical_docs, ["root"]).select(
        "fingerprint", "linked_first"
    )
    groups = distinct_fingerprints.join(canonical_mapping, "fingerprint", "left")
    groups = groups.select(
        "fingerprint", coalesce("linked_first", "first")["doc"].alias("first")
    )
    return skew_join(fingerprints, groups, ["fingerprint"]).select(
        "doc", "fingerprint", "first"
    )


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Keep only the canonical document's row, with all columns, from each ``find_near_duplicates`` group.

    If several rows contain that document, keep the one whose JSON representation sorts first.
    """
    is_canonical = col("doc") == col("first")
    doc_counts = (
        find_near_duplicates(docs, **settings)
        .groupBy("doc", is_canonical.alias("is_first"))
        .count()
    )
    duplicates = doc_counts.filter("NOT is_first OR count > 1").drop("count")
    duplicates, metrics = materialize_with_metrics(
        duplicates, n_repeated=count_if("is_first")
    )
    deduplicated = wrap_rows(docs).join(duplicates, "doc", "anti")
    if metrics["n_repeated"]:
        canonical_duplicates = wrap_rows(docs).join(
            duplicates.filter("is_first"), "doc", "semi"
        )
        deduplicated = deduplicated.union(
            canonical_duplicates.groupBy("doc").agg(min_by("row", to_json("row")))
        )
    return unwrap_rows(deduplicated)
