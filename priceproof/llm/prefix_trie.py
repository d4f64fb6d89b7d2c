"""Build a trie of conversation turns to find shared prefixes and the tokens saved by computing each only once.

Sorting conversations by their turns makes those with a common prefix adjacent. Each adjacent pair has a longest
common prefix (LCP) length, and the conversations sharing a prefix of d turns form an interval with LCPs of at
least d. Each prefix finds its left and right bounds independently, using sparse tables over the LCP array.
Every subtree statistic is a sum or minimum over that interval, so no trie traversal is needed.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    expr,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    zeroifnull,
)

from priceproof.llm.documents import materialize_join_side
from priceproof.llm.range_minima import SEARCH_KEY, find_runs
from priceproof.operators.ordered import SlicedWindow
from priceproof.operators.relational import skew_join
from priceproof.sources.folders import materialize, materialize_with_metrics

# A node is identified by the rank of its first member and its number of turns.
NODE_KEY = ["first_rank", "depth"]

_MIN_TURN = -(2**63)
_DIGEST_BYTES = 16
_IDS_PER_ROW = 1024
_TURNS_PER_SLICE = 1 << 16
# Aggregations over the boundaries between adjacent conversations in an interval.
_AGGREGATIONS = {"least_id": "min", "n_forks": "sum", "shared_tokens": "sum"}


class Trie(NamedTuple):
    """A prefix trie. ``nodes`` has one row per distinct prefix, and ``members`` has one row per conversation.

    A node covers ``n_convs`` members with consecutive ``rank`` values from ``first_rank``. Its ``conv_id`` is their
    minimum ID, and its prefix is the first ``depth`` turns of that conversation. It also has ``parent_conv_id``,
    ``n_children``, its subtree's ``n_leaves``, and the ``saved_tokens`` from computing each turn of the subtree
    once instead of once per member. Each member references its terminal node by ``NODE_KEY``.
    """

    nodes: DataFrame
    members: DataFrame


def number_turns(log: DataFrame, n_tokens: Column | None = None) -> DataFrame:
    """Convert ``log`` (``conv_id``, ``turn``, ``role``, ``text``) to ``conv_id``, ``depth``, ``digest``, ``n_tokens``.

    ``depth`` numbers each conversation's turns from 1. Null turn numbers sort first, ties are broken by role and
    text, and duplicate rows count as separate turns. A null role or text is treated as empty, and the full text is
    hashed regardless of length. ``n_tokens`` defaults to the text's UTF-8 byte length. Rows with a null
    ``conv_id`` are dropped and other columns are ignored. Empty input returns an empty DataFrame.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    turns = log.filter("conv_id IS NOT NULL").select(
        col("conv_id").cast("long").alias("conv_id"),
        coalesce(col("turn").cast("long"), lit(_MIN_TURN)).alias("turn"),
        struct(role.alias("role"), text.alias("text")).alias("content"),
        unhex(
            sha2(concat_ws(":", length(role), role, text), 256).substr(
                1, 2 * _DIGEST_BYTES
            )
        ).alias("digest"),
        zeroifnull(octet_length(text) if n_tokens is None else n_tokens)
        .cast("long")
        .alias("n_tokens"),
    )
    # Include the text in the sort only where it is needed as a tiebreaker.
    ties = materialize_join_side(
        turns.groupBy("conv_id", "turn").count().filter("count > 1")
    )
    tiebreaker = when(isnotnull("count"), col("content"))
    pruned = (
        turns.join(ties, ["conv_id", "turn"], "left")
        .withColumn("content", tiebreaker)
        .drop("count")
    )
    window = SlicedWindow(["conv_id"], ["turn", "content"])
    numbered = window.sum_before(window.slice(pruned), n_before=lit(1))
    return numbered.selectExpr("conv_id", "n_before + 1 AS depth", "digest", "n_tokens")


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    block_size: int = 4096,
    segment_turns: int = 64,
) -> Trie:
    """Build a ``Trie`` of the conversations in ``turns``, as returned by ``number_turns``.

    The root has no turn and no parent. Conversations in ``conv_ids`` that have no turns end at the root.
    Identical conversations are ranked by ID. With no conversations, the trie is empty and has no root.

    The size parameters do not affect the result. They limit each row to ``segment_turns`` turns and each search to
    ``block_size`` conversations, regardless of conversation length or how many conversations share a prefix.
    """
    if min(block_size, segment_turns) < 2:
        raise ValueError("Blocks and segments need a size of at least 2.")
    ids = (
        turns.select("conv_id")
        if conv_ids is None
        else turns.select("conv_id").union(conv_ids.select("conv_id"))
    )
    roots = (
        ids.dropna()
        .distinct()
        .selectExpr("conv_id", "0L AS depth", "X'' AS digest", "0L AS n_tokens")
    )
    sliced = turns.unionByName(roots).withColumn(
        "slice_no", floor(col("depth") / _TURNS_PER_SLICE)
    )
    prefix_sums = SlicedWindow(["conv_id"], ["depth"]).sum_before(
        sliced, tokens_before=col("n_tokens")
    )
    paths, metrics = materialize_with_metrics(
        prefix_sums.drop("slice_no"),
        n_convs=count_if(col("depth") == 0),
        longest=zeroifnull(F.max("depth")),
    )
    ranked = materialize(
        skew_join(
            paths,
            _rank_conversations(paths, metrics["longest"] + 1, segment_turns),
            ["conv_id"],
        )
    )
    convs = materialize(_longest_common_prefixes(ranked))
    intervals = materialize(
        _lcp_intervals(convs, metrics["n_convs"], block_size, segment_turns)
    )

    # Find the node where each conversation diverges from its predecessor; that node has an earlier first member.
    branch_points = convs.join(
        intervals.selectExpr("rank", "depth AS lcp", "first_rank"),
        ["rank", "lcp"],
        "left",
    )
    forks = branch_points.filter("n_turns > lcp").groupBy(
        col("first_rank").alias("rank"), col("lcp").alias("depth")
    )
    members = branch_points.selectExpr(
        "conv_id",
        "rank",
        "if(n_turns > lcp, rank, first_rank) AS first_rank",
        "n_turns AS depth",
    )
    return Trie(
        _build_nodes(
            ranked, convs, intervals, forks.agg(count("*").alias("n_later_children"))
        ),
        members,
    )


def _rank_conversations(
    paths: DataFrame, max_length: int, segment_turns: int
) -> DataFrame:
    """Assign each conversation a ``rank`` in lexicographic digest order, with prefixes before their extensions.

    Replacing each segment with its global rank preserves that order and shortens the conversations,
    so this step is repeated until each conversation fits in a single segment.
    """
    symbols = paths.selectExpr("conv_id", "depth AS place", "digest AS symbol")
    while True:
        segments = symbols.groupBy(
            "conv_id", floor(col("place") / segment_turns).alias("segment")
        ).agg(
            sort_array(collect_list(struct("place", "symbol")))["symbol"].alias(
                "symbols"
            )
        )
        if max_length <= segment_turns:
            return _add_global_rank(segments, "symbols", "conv_id").select(
                "conv_id", "rank"
            )
        ranked_segments = skew_join(
            segments,
            _add_global_rank(segments.select("symbols").distinct(), "symbols"),
            ["symbols"],
        )
        symbols = materialize(
            ranked_segments.selectExpr("conv_id", "segment AS place", "rank AS symbol")
        )
        max_length = -(-max_length // segment_turns)


def _add_global_rank(df: DataFrame, *order_by: str) -> DataFrame:
    global_window = SlicedWindow([], order_by)
    return global_window.sum_before(global_window.slice(df), rank=lit(1)).drop(
        "slice_no"
    )


def _longest_common_prefixes(ranked: DataFrame) -> DataFrame:
    """Compute each conversation's ``n_turns``, ``lcp`` with its predecessor (-1 if none) and ``shared_tokens``."""
    previous = ranked.selectExpr(
        "rank + 1 AS rank", "depth", "digest", "true AS is_shared"
    )
    first_mismatch = F.min(when(isnull("is_shared"), col("depth")))
    tokens_before_mismatch = F.min(when(isnull("is_shared"), col("tokens_before")))
    return (
        ranked.join(previous, ["rank", "depth", "digest"], "left")
        .groupBy("rank", "conv_id")
        .agg(
            F.max("depth").alias("n_turns"),
            coalesce(first_mismatch - 1, F.max("depth")).alias("lcp"),
            coalesce(tokens_before_mismatch, F.sum("n_tokens")).alias("shared_tokens"),
        )
    )


def _lcp_intervals(
    convs: DataFrame, n_convs: int, block_size: int, segment_turns: int
) -> DataFrame:
    """Aggregate over the LCP interval of each prefix (``rank``, ``depth``) shared with an adjacent conversation.

    Candidates are a conversation's prefixes at least as long as its LCP; shorter ones belong to an earlier
    conversation. Boundary n precedes the conversation of rank n. It is a fork, and adds a leaf, if the previous
    conversation continues past the common prefix. Depths are searched in ranges of one segment (``lane``), each
    containing the boundaries whose LCP reaches that range.
    """
    previous = convs.selectExpr(
        "rank + 1 AS rank", "struct(conv_id, n_turns, lcp) AS before"
    )
    boundaries = materialize(convs.join(previous, "rank"))
    cells = boundaries.selectExpr(
        f"explode(sequence(0L, lcp DIV {segment_turns})) AS lane",
        "rank AS index",
        "lcp AS value",
        "least(conv_id, before.conv_id) AS least_id",
        "bigint(lcp < before.n_turns) AS n_forks",
        "shared_tokens",
    )
    left_searches = boundaries.selectExpr(
        f"lcp DIV {segment_turns}", "rank", "-1L", "lcp"
    ).toDF(*SEARCH_KEY)
    lane_depths = f"sequence(greatest(before.lcp, lane * {segment_turns}), least(lcp, (lane + 1) * {segment_turns} - 1))"
    right_searches = (
        boundaries.filter("before.lcp <= lcp")
        .withColumn(
            "lane",
            expr(
                f"explode(sequence(before.lcp DIV {segment_turns}, lcp DIV {segment_turns}))"
            ),
        )
        .selectExpr("lane", "rank", "1L", f"explode({lane_depths})")
    )
    runs = find_runs(
        cells, left_searches.union(right_searches), _AGGREGATIONS, n_convs, block_size
    )
    return runs.groupBy(
        expr("if(direction > 0, start - 1, start) AS rank"), col("floor").alias("depth")
    ).agg(
        expr("min(start - if(direction > 0, 1, n_cells)) AS first_rank"),
        F.sum("n_cells").alias("n_others"),
        *(
            call_function(agg_func, col(name)).alias(name)
            for name, agg_func in _AGGREGATIONS.items()
        ),
    )


def _build_nodes(
    ranked: DataFrame, convs: DataFrame, intervals: DataFrame, forks: DataFrame
) -> DataFrame:
    """Build one node per distinct prefix.

    A conversation is the first member of each prefix longer than its LCP. A prefix with no interval has one member.
    """
    prefix_key = ["rank", "depth"]
    parents = intervals.selectExpr(
        "rank", "depth + 1 AS depth", "least_id AS parent_id"
    )
    return (
        skew_join(
            ranked.drop("digest"), convs.select("rank", "lcp", "n_turns"), ["rank"]
        )
        .filter("depth > lcp")
        .join(intervals, prefix_key, "left")
        .join(parents, prefix_key, "left")
        .join(forks, prefix_key, "left")
        .selectExpr(
            "coalesce(least_id, conv_id) AS conv_id",
            "depth",
            "if(depth > 0, coalesce(parent_id, conv_id), NULL) AS parent_conv_id",
            "zeroifnull(n_others) + 1 AS n_convs",
            "zeroifnull(n_later_children) + bigint(n_turns > depth) AS n_children",
            "zeroifnull(n_forks) + 1 AS n_leaves",
            "zeroifnull(shared_tokens - n_others * tokens_before) AS saved_tokens",
            "rank AS first_rank",
        )
    )


def with_end_digests(trie: Trie) -> DataFrame:
    """Add ``ends_sha256`` to each node: the SHA-256 of the sorted, comma-separated IDs of conversations ending there.

    IDs are concatenated in parallel, in chunks of bounded size. Only the hashing, which cannot be
    parallelized, streams over each node's chunks sequentially.
    """
    ids = concat_ws(",", sort_array(collect_list("conv_id")).cast("array<string>"))
    row_no = expr(f"(rank - first_rank) DIV {_IDS_PER_ROW} AS row_no")
    id_chunks = trie.members.groupBy(*NODE_KEY, row_no).agg(ids.alias("ids"))

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hash_node(node_key: tuple, rows: Iterator[tuple]) -> tuple:
            digest = hashlib.sha256()
            for *_, chunk_no, text in rows:
                digest.update(f"{',' if chunk_no else ''}{text}".encode())
            return *node_key, digest.hexdigest()

        chunk_rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for digests in batched(
            (hash_node(*group) for group in groupby(chunk_rows, lambda row: row[:2])),
            _IDS_PER_ROW,
        ):
            yield pa.record_batch(
                list(map(list, zip(*digests))), [*NODE_KEY, "ends_sha256"]
            )

    sorted_chunks = id_chunks.repartition(*NODE_KEY).sortWithinPartitions(
        *NODE_KEY, "row_no"
    )
    end_digests = sorted_chunks.mapInArrow(
        hash_partition, "first_rank long, depth long, ends_sha256 string"
    )
    return trie.nodes.join(end_digests, NODE_KEY, "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )
