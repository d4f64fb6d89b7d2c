import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col

from priceproof.llm.bk_trees import build_trees, search_trees
from priceproof.llm.queries import simhash_groups
from priceproof.llm.simhash import (
    find_similarity_edges,
    drop_near_duplicates,
    find_near_duplicates,
    shard_fingerprints,
)
from tests.llm.support import (
    create_df,
    groups,
    make_edge_case_documents,
    generate_prose,
    simhash,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def find_connected_components(nodes: set[int], edges: list[dict]) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for edge in edges:
        smaller, larger = sorted(
            (components[edge["source"]], components[edge["target"]]), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}


def compute_expected_groups(rows: list[tuple]) -> list[tuple]:
    """Return each row's ID, its fingerprint and the minimum ID in its near-duplicate group."""
    fingerprints = [simhash(row[1]) for row in rows]
    group_by_fingerprint = groups(set(fingerprints), 3)
    ids_by_group = {}
    for row, fingerprint in zip(rows, fingerprints):
        ids_by_group.setdefault(group_by_fingerprint[fingerprint], set()).add(row[0])
    return [
        (
            row[0],
            fingerprint,
            min(ids_by_group[group_by_fingerprint[fingerprint]] - {None}, default=None),
        )
        for row, fingerprint in zip(rows, fingerprints)
    ]


def test_groups_match_brute_force(spark, corpus):
    expected = compute_expected_groups(
        [(doc["doc_id"], doc["text"]) for doc in read_table_rows(corpus, "documents")]
    )
    assert_same_rows(
        simhash_groups(spark, str(corpus)),
        [
            (doc_id, f"{fingerprint:016x}", first_id)
            for doc_id, fingerprint, first_id in expected
        ],
    )


@settings(deadline=None, database=None)
@given(
    st.sets(
        st.integers(-300, 300) | st.integers(-(2**63), 2**63 - 1),
        min_size=1,
        max_size=80,
    ),
    st.integers(0, 64),
)
def test_bk_tree_has_one_child_per_distance_and_connects_all_neighbours(
    fingerprints, radius
):
    trees = build_trees(
        pa.record_batch({"shard": [0, 1], "nodes": [[0], list(fingerprints)]})
    )
    _, tree = trees.to_pylist()
    tree_edges = list(zip(tree["parents"], tree["distances"]))
    assert len(set(tree_edges)) == len(tree_edges)
    for node, (parent, distance) in zip(fingerprints, tree_edges):
        assert distance == ((node ^ tree["nodes"][parent]) % 2**64).bit_count()
    batches = search_trees(trees.append_column("probes", trees["nodes"]), radius)
    similarity_edges = [edge for batch in batches for edge in batch.to_pylist()]
    assert len(similarity_edges) < len(fingerprints)
    assert find_connected_components(fingerprints, similarity_edges) == groups(
        fingerprints, radius
    )


@pytest.mark.parametrize("max_tree_size", [16, 4096])
def test_sharding_large_near_duplicate_cluster_preserves_connectivity(
    spark, max_tree_size
):
    rng = random.Random(1)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 19)]
    bit_flips = (rng.sample(variable_bits, rng.randint(0, 8)) for _ in range(700))
    fingerprints = {
        to_signed_int64(base_fingerprint ^ sum(1 << bit for bit in bits))
        for bits in bit_flips
    }
    fingerprints |= {to_signed_int64(rng.getrandbits(64)) for _ in range(300)}
    fingerprints_df = create_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    largest_shard_size = (
        shard_fingerprints(fingerprints_df, 3, max_tree_size)
        .agg(F.max(array_size("nodes")))
        .first()[0]
    )
    assert min(100, max_tree_size) <= largest_shard_size <= max_tree_size
    assert find_connected_components(
        fingerprints,
        collect_rows(find_similarity_edges(fingerprints_df, 3, max_tree_size)),
    ) == groups(fingerprints, 3)


def test_handles_edge_case_rows(spark, without_broadcasts):
    text = generate_prose(1, 3000)
    rows = [
        *make_edge_case_documents(),
        (7, text),
        (5, text.upper()),
        (6, f"{text} more"),
        (None, text),
    ]
    rows += [(8, "one"), (9, "one two")]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    expected = compute_expected_groups(rows)
    assert [first_id for _, _, first_id in expected[-6:-2]] == [5] * 4
    result_df = find_near_duplicates(docs_df).select(
        "doc.doc_id", "fingerprint", col("first.doc_id").alias("first_id")
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, to_signed_int64(fingerprint), first_id)
            for doc_id, fingerprint, first_id in expected
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (5, 8, 9, 9000, 9003, 9004, 9005, 9006, 9006, None)],
    )


def test_no_documents(spark):
    assert drop_near_duplicates(create_df(spark, [])).count() == 0
