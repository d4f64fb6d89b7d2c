"""Find runs of values at or above a lower bound in a distributed array, using binary search over sparse tables.

A sparse table stores the minimum of every range whose length is a power of two (Bender and Farach-Colton,
LATIN 2000), so a search covers a run of n cells in log n steps, independently of all other searches.
Each task builds the table for one block. A search that crosses a block boundary continues recursively on the
array of block minima, and ends in the first block that it cannot skip entirely.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, count, floor, nullif, struct, when

from priceproof.operators.relational import skew_join
from priceproof.sources.folders import materialize

SEARCH_KEY = ["lane", "start", "direction", "floor"]

# Maps each aggregation to its combine function and identity element.
_AGGREGATORS = {"sum": (np.add, 0), "min": (np.minimum, np.iinfo(np.int64).max)}
_SENTINEL = np.iinfo(np.int64).min


def find_runs(
    cells: DataFrame,
    searches: DataFrame,
    measures: Mapping[str, str],
    length: int,
    block_size: int,
) -> DataFrame:
    """Add the run length ``n_cells`` and the aggregated ``measures`` to each of the distinct ``SEARCH_KEY`` rows.

    ``cells`` holds the entries of one array per ``lane``: an ``index`` below ``length``, a ``value`` and a column
    for each measure, aggregated with "sum" or "min". A run extends from ``start`` in a ``direction`` of 1 or -1
    over consecutive cells with a value of at least ``floor``. It may be empty. All columns are longs.
    """
    if length <= block_size:
        return _find_runs_within_blocks(cells, searches, measures, block_size)

    direction = col("direction")
    block = floor(col("start") / block_size)
    stop = col("start") + direction * col("n_cells")
    next_block = nullif(floor(stop / block_size), block).alias("next_block")
    local_runs = materialize(
        _find_runs_within_blocks(cells, searches, measures, block_size).select(
            "*", next_block
        )
    )
    join_keys = ["lane", "next_block", "direction", "floor"]

    agg_exprs = (
        call_function(agg, col(name)).alias(name)
        for name, agg in {"value": "min", **measures}.items()
    )
    blocks = cells.groupBy("lane", floor(col("index") / block_size).alias("index"))
    full_blocks = (
        blocks.agg(*agg_exprs, count("*").alias("n"))
        .filter(col("n") == block_size)
        .drop("n")
    )
    block_searches = local_runs.select(join_keys).dropna().distinct().toDF(*SEARCH_KEY)
    block_runs = find_runs(
        full_blocks, block_searches, measures, -(-length // block_size), block_size
    )
    tail_start = stop * block_size + when(direction < 0, block_size - 1).otherwise(0)
    run = struct("n_cells", *measures)
    block_runs = materialize(
        block_runs.withColumns(
            {"next_block": col("start"), "start": tail_start, "across": run}
        )
    )

    tail_runs = _find_runs_within_blocks(
        cells, block_runs.select(SEARCH_KEY).distinct(), measures, block_size
    )
    extensions = skew_join(
        block_runs, tail_runs.select(*SEARCH_KEY, run.alias("last")), SEARCH_KEY
    ).select(*join_keys, "across", "last")
    merge_templates = {
        "sum": "{0} + across.{0} + last.{0}",
        "min": "least({0}, across.{0}, last.{0})",
    }
    cross_block_runs = local_runs.join(extensions, join_keys).selectExpr(
        *SEARCH_KEY,
        f"n_cells + across.n_cells * {block_size} + last.n_cells AS n_cells",
        *(
            f"{merge_templates[agg].format(name)} AS {name}"
            for name, agg in measures.items()
        ),
    )
    return (
        local_runs.filter("next_block IS NULL")
        .drop("next_block")
        .union(cross_block_runs)
    )


def _find_runs_within_blocks(
    cells: DataFrame, searches: DataFrame, measures: Mapping[str, str], block_size: int
) -> DataFrame:
    """Like ``find_runs``, but truncate each run at the boundary of its starting block."""

    def search_block(block_cells: pa.Table, block_searches: pa.Table) -> pa.Table:
        start, direction, lower_bounds = (
            block_searches[name].to_numpy() for name in SEARCH_KEY[1:]
        )
        positions = _compress_indexes(
            np.concatenate([block_cells["index"].to_numpy(), start])
        )
        size, (cell_positions, start_positions) = positions.max() + 1, np.split(
            positions, [block_cells.num_rows]
        )

        def build_mirrored_array(name: str, fill_value: int) -> np.ndarray:
            # Append a reversed copy so that backward searches can run as forward searches.
            dense = np.full(size + 1, fill_value)
            dense[cell_positions] = block_cells[name].to_numpy()
            return np.concatenate([dense, dense[-2::-1], [fill_value]])

        offsets = np.where(direction > 0, start_positions, 2 * size - start_positions)
        n_cells = _run_lengths(
            _build_sparse_table(build_mirrored_array("value", _SENTINEL), np.minimum),
            offsets,
            lower_bounds,
        )
        result = block_searches.select(SEARCH_KEY).append_column(
            "n_cells", pa.array(n_cells)
        )
        for name, agg in measures.items():
            combine, identity = _AGGREGATORS[agg]
            table = _build_sparse_table(build_mirrored_array(name, identity), combine)
            result = result.append_column(
                name,
                pa.array(_aggregate_ranges(table, offsets, n_cells, combine, identity)),
            )
        return result

    def group_by_block(df: DataFrame, position_col: str):
        return df.withColumn("block", floor(col(position_col) / block_size)).groupBy(
            "lane", "block"
        )

    schema = ", ".join(f"{name} long" for name in [*SEARCH_KEY, "n_cells", *measures])
    return (
        group_by_block(cells, "index")
        .cogroup(group_by_block(searches, "start"))
        .applyInArrow(search_block, schema)
    )


def _compress_indexes(indexes: np.ndarray) -> np.ndarray:
    """Renumber the indexes from 0, collapsing each gap to a single unused position."""
    distinct, inverse = np.unique(indexes, return_inverse=True)
    return np.cumsum(np.minimum(np.diff(distinct, prepend=distinct[:1]), 2))[inverse]


def _build_sparse_table(values: np.ndarray, combine: np.ufunc) -> list[np.ndarray]:
    """Build a sparse table whose level k aggregates the 2 ** k values from each position, truncated at the end."""
    levels = [values]
    while 2 * (half := 1 << (len(levels) - 1)) <= len(values):
        prev_level = levels[-1]
        levels.append(
            np.concatenate(
                [combine(prev_level[:-half], prev_level[half:]), prev_level[-half:]]
            )
        )
    return levels


def _run_lengths(
    minima: list[np.ndarray], offsets: np.ndarray, lower_bounds: np.ndarray
) -> np.ndarray:
    """Compute run lengths by binary lifting, largest step first. The trailing sentinel keeps searches in bounds."""
    positions = offsets.copy()
    for level in reversed(range(len(minima))):
        positions[minima[level][positions] >= lower_bounds] += 1 << level
    return positions - offsets


def _aggregate_ranges(
    table: list[np.ndarray],
    offsets: np.ndarray,
    n_cells: np.ndarray,
    combine: np.ufunc,
    identity: int,
) -> np.ndarray:
    positions = offsets.copy()
    result = np.full(len(offsets), identity)
    for level, range_aggregates in enumerate(table):
        step = n_cells & (1 << level)
        combine(result, range_aggregates[positions], out=result, where=step > 0)
        positions += step
    return result
