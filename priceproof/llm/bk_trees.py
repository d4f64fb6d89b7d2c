"""Vectorized construction and search of batches of BK-trees over 64-bit fingerprints.

Each edge is labelled with the Hamming distance between parent and child, and a node has at most one child
per distance. If a probe is d bits from a node, the triangle inequality limits the search to the edges from
d - radius to d + radius (Burkhard and Keller, 1973).

A tree is stored as three parallel arrays: ``nodes`` (fingerprints, root first), ``parents`` (the index of
each node's parent) and ``distances`` (each node's distance to its parent).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

TREE_SCHEMA = (
    "shard long, nodes array<long>, parents array<int>, distances array<tinyint>"
)
LINK_SCHEMA = "source long, target long"

_N_DISTANCES = 65
# Maximum total node visits per chunk of probes, which bounds the memory used by a search.
_MAX_VISITS = 4 << 20


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened values, along with the start offset and length of each list."""
    lengths = lists.value_lengths().to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), np.cumsum(lengths) - lengths, lengths


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(shards: pa.RecordBatch) -> pa.RecordBatch:
    """Build one BK-tree per ``shard`` from its distinct ``nodes``, inserting all nodes one level at a time."""
    nodes, starts, sizes = _flatten_lists(shards["nodes"])
    roots = np.repeat(starts, sizes)
    parents = roots.copy()
    distances = np.zeros_like(roots)
    pending = np.flatnonzero(roots != np.arange(len(nodes)))
    while len(pending):
        distances[pending] = _hamming_distance(nodes[pending], nodes[parents[pending]])
        edge_keys = parents[pending] * _N_DISTANCES + distances[pending]
        _, first_indices, inverse_indices = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        child = pending[first_indices][inverse_indices]
        pending, child = pending[child != pending], child[child != pending]
        parents[pending] = child

    offsets = pa.array(np.append(starts, len(nodes)), pa.int32())
    columns = (parents - roots).astype(np.int32), distances.astype(np.int8)
    lists = (pa.ListArray.from_arrays(offsets, values) for values in columns)
    return pa.record_batch(
        [shards["shard"], shards["nodes"], *lists],
        ["shard", "nodes", "parents", "distances"],
    )


def search_trees(trees: pa.RecordBatch, radius: int) -> Iterator[pa.RecordBatch]:
    """Search each row's tree for its ``probes``, yielding edges that connect each probe to all nodes within ``radius``.

    Instead of all matching pairs, each fingerprint gets one edge to the smallest in its connected component.
    """
    nodes, starts, sizes = _flatten_lists(trees["nodes"])
    edge_keys = (
        _flatten_lists(trees["parents"])[0] + np.repeat(starts, sizes)
    ) * _N_DISTANCES + _flatten_lists(trees["distances"])[0]
    children = np.argsort(edge_keys)
    edge_keys = edge_keys[children]

    all_probes, _, n_probes = _flatten_lists(trees["probes"])
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(np.repeat(sizes, n_probes)) // _MAX_VISITS))
        + 1
    )
    for probes, frontier in zip(
        np.split(all_probes, split_points),
        np.split(np.repeat(starts, n_probes), split_points),
    ):
        matches = [np.empty((2, 0), np.int64)]
        while len(probes):
            distance = _hamming_distance(probes, nodes[frontier])
            is_match = (distance <= radius) & (distance > 0)
            matches.append(np.stack([probes[is_match], nodes[frontier[is_match]]]))
            low = np.searchsorted(
                edge_keys, frontier * _N_DISTANCES + np.maximum(distance - radius, 1)
            )
            counts = (
                np.searchsorted(
                    edge_keys,
                    frontier * _N_DISTANCES + np.minimum(distance + radius, 64),
                    "right",
                )
                - low
            )
            edge_indices = np.repeat(
                low - (np.cumsum(counts) - counts), counts
            ) + np.arange(counts.sum())
            probes = np.repeat(probes, counts)
            frontier = children[edge_indices]
        yield _spanning_edges(np.concatenate(matches, axis=1))


def _spanning_edges(pairs: np.ndarray) -> pa.RecordBatch:
    values, endpoints = np.unique(pairs.ravel(), return_inverse=True)
    roots = np.arange(len(values))
    endpoints = endpoints.reshape(pairs.shape)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = values != values[roots]
    return pa.record_batch(
        [values[is_non_root], values[roots][is_non_root]], ["source", "target"]
    )
