"""Pack document pieces into fixed-size training sequences without splitting them further.

Best-fit bin packing is sequential, so it runs within groups of bounded size. Nearly full bins are finalized.
Underfull bins are merged hierarchically: each level combines several groups and packs their bins as items.
"""

import math
import re
from bisect import bisect_left, insort
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from priceproof.llm.documents import materialize_join_side, unwrap_rows
from priceproof.operators.ordered import SlicedWindow
from priceproof.sources.folders import materialize_with_metrics

_PLACEMENT_SCHEMA = (
    "group long, piece_no long, length long, bin long, offset long, fill long"
)
# Duplicate rows are numbered in parallel, in slices of 2 ** _SLICE_BITS pieces.
_SLICE_BITS = 20


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, largest first, to the fullest bin that has room for it.

    Returns each item's bin ID (the index of the first item placed in that bin) and its offset within the bin.
    """
    bin_ids = np.arange(len(sizes))
    offsets = np.zeros(len(sizes), np.int64)
    open_bins: list[tuple[int, int]] = []
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        best_fit = bisect_left(open_bins, (size, 0))
        remaining, bin_id = (
            open_bins.pop(best_fit) if best_fit < len(open_bins) else (capacity, item)
        )
        bin_ids[item], offsets[item] = bin_id, capacity - remaining
        if remaining > size:
            insort(open_bins, (remaining - size, bin_id))
    return bin_ids, offsets


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    min_fill: float = 0.998,
    group_size: int = 32768,
    fan_in: int = 8,
) -> DataFrame:
    """Assign each row of ``pieces`` (``length``) a ``sequence_id`` and an ``offset``, packed contiguously from 0.

    Pieces are hash-partitioned by content into groups of about ``group_size``, so each group reflects the
    corpus's length distribution and the result does not depend on input order or partitioning.
    A bin filled to ``min_fill`` is final. The rest are merged across ``fan_in`` groups per level, until
    one group remains or too many underfull bins are left to fit into fewer groups.

    A null length counts as 0, and a length above ``capacity`` raises ``ValueError``. Duplicate rows are packed
    individually. All columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are
    replaced. Empty input returns an empty DataFrame.
    """
    numbered, metrics = materialize_with_metrics(
        _add_piece_numbers(pieces), n=count("*"), longest=zeroifnull(F.max("length"))
    )
    if metrics["longest"] > capacity:
        raise ValueError(
            f"A piece of {metrics['longest']} tokens does not fit into a sequence of {capacity}."
        )

    def merge_bins(placements: pa.Table) -> pa.Table:
        return _merge_bins(placements, capacity)

    is_underfull = col("fill") < min_fill * capacity
    n_groups = max(1, math.ceil(metrics["n"] / group_size))
    placements, finalized = _assign_groups(numbered, n_groups), []
    while True:
        merged = placements.groupBy("group").applyInArrow(merge_bins, _PLACEMENT_SCHEMA)
        placements, metrics = materialize_with_metrics(
            merged, n_underfull=count_if(is_underfull & (col("offset") == 0))
        )
        next_n_groups = max(
            math.ceil(n_groups / fan_in), math.ceil(metrics["n_underfull"] / group_size)
        )
        if next_n_groups >= n_groups or metrics["n_underfull"] < 2:
            break
        finalized.append(placements.filter(~is_underfull))
        placements, n_groups = (
            placements.filter(is_underfull).withColumn(
                "group", col("group") % next_n_groups
            ),
            next_n_groups,
        )

    layout = materialize_join_side(
        reduce(DataFrame.union, finalized, placements).select(
            "piece_no", "bin", "offset"
        )
    )
    return unwrap_rows(
        numbered.join(layout, "piece_no"), sequence_id=col("bin"), offset=col("offset")
    )


def _add_piece_numbers(pieces: DataFrame) -> DataFrame:
    row = col("row")
    hashable_columns = (
        row[name]
        for name, dtype in pieces.dtypes
        if not re.search("map<|variant", dtype)
    )
    return pieces.select(struct("*").alias("row")).select(
        monotonically_increasing_id().alias("piece_no"),
        zeroifnull(row["length"]).cast("long").alias("length"),
        xxhash64(*hashable_columns).alias("content"),
        row,
    )


def _assign_groups(numbered: DataFrame, n_groups: int) -> DataFrame:
    """Assign each piece to a group and its own bin. Duplicates are salted with their copy number to avoid skew."""
    sliced = numbered.select(
        "piece_no",
        "length",
        "content",
        shiftright("piece_no", _SLICE_BITS).alias("slice_no"),
    )
    with_copy_no = SlicedWindow(["content"], ["piece_no"]).sum_before(
        sliced, copy_no=lit(1)
    )
    salted_hash = xxhash64("content", "copy_no")
    initial_bin = shiftleft("group", 32) + row_number().over(
        Window.partitionBy("group").orderBy(salted_hash)
    )
    grouped = with_copy_no.withColumn("group", pmod(salted_hash, lit(n_groups)))
    return grouped.select(
        "group", "piece_no", "length", initial_bin.alias("bin"), lit(0).alias("offset")
    )


def _merge_bins(placements: pa.Table, capacity: int) -> pa.Table:
    """Merge a group's bins using best fit. Pieces move with their bin, and a merged bin keeps its first bin's ID."""
    bin_ids, item_by_piece = np.unique(
        placements["bin"].to_numpy(), return_inverse=True
    )
    sizes = np.bincount(item_by_piece, placements["length"].to_numpy()).astype(np.int64)
    target_bins, offsets = best_fit_decreasing(sizes, capacity)
    target_by_piece = target_bins[item_by_piece]
    updated_columns = {
        "bin": bin_ids[target_by_piece],
        "offset": placements["offset"].to_numpy() + offsets[item_by_piece],
        "fill": np.bincount(target_bins, sizes).astype(np.int64)[target_by_piece],
    }
    return pa.table(
        {name: placements[name] for name in ("group", "piece_no", "length")}
        | updated_columns
    )


def concat_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` in offset order per ``sequence_id``, and collect piece ``lengths`` for attention masking."""
    pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    ids = aggregate(
        pieces["ids"], lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return packed.groupBy("sequence_id").agg(
        ids.alias("ids"), pieces["length"].alias("lengths")
    )
