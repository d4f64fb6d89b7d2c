"""Skew-resistant joins and aggregations that stay distributed when one key holds a large share of the rows."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from priceproof.sources.folders import materialize_with_metrics

_MAX_BROADCAST_BYTES = 64 << 20
_TILE_ROWS = 256


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split hot keys.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing downstream
    relies on its partitioning. Joining rows to their own aggregate, or joining twice on one key,
    silently disables that optimization. Adding a hash of the keys as an extra join key forces
    dedicated shuffles. The decision to broadcast is left to Spark's size checks.

    An outer, semi or anti join is split on the left only, so pass the skewed side as ``left``.
    """
    key_hash = xxhash64(*keys)
    left = left.withColumn("key_hash", key_hash)
    right = right.withColumn("key_hash", key_hash)
    return left.join(right, ["key_hash", *keys], how).drop("key_hash")


def repartition_across_tasks(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but expensive rows, which Spark would otherwise assign to one task based on their size."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return rows.repartition(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions), *keys
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a salted inner or left join for keys with many rows on both sides.

    AQE sees only the size of a join's input, not its fan-out. Each key's left rows are therefore
    salted into tiles and its right rows are replicated to every tile, so tiles can be joined in parallel.
    """
    tile_counts = (
        left.groupBy(*keys)
        .agg(ceil(count("*") / _TILE_ROWS).alias("n_tiles"))
        .filter("n_tiles > 1")
    )
    n_tiles = coalesce("n_tiles", lit(1))
    salts = pmod(xxhash64(*left.columns), n_tiles), explode(
        sequence(lit(0), n_tiles - 1)
    )
    left, right = (
        skew_join(side, tile_counts, keys, "left")
        .withColumn("tile", salt)
        .drop("n_tiles")
        for side, salt in zip((left, right), salts)
    )
    return (
        repartition_across_tasks(left, *keys, "tile")
        .join(right.hint("merge"), [*keys, "tile"], how)
        .drop("tile")
    )


def materialize_for_join(
    rows: DataFrame,
    max_broadcast_bytes: int = _MAX_BROADCAST_BYTES,
    **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize the smaller side of a join and add a broadcast or sort-merge hint based on its measured size.

    Use this where Spark underestimates the size, because exploded or highly compressed rows are far
    larger than their source files. Also returns the collected metrics, including any extra ``aggregates``.
    """
    size_bytes = zeroifnull(F.sum(octet_length(to_json(struct(*rows.columns)))))
    materialized, metrics = materialize_with_metrics(
        rows, n_bytes=size_bytes, **aggregates
    )
    return (
        materialized.hint(
            "broadcast" if metrics["n_bytes"] <= max_broadcast_bytes else "merge"
        ),
        metrics,
    )


def fetch_by_id(
    requested_ids: DataFrame,
    documents: DataFrame,
    id_column: str,
    max_broadcast_bytes: int = _MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join the requested ids to the large columns of a document table, shuffling as few documents as possible.

    Ids increase in arrival order, so filtering on the id range lets the scan skip most of the history.
    If the ids can be broadcast, no documents are shuffled; otherwise only those in range are.
    """
    materialized, id_range = materialize_for_join(
        requested_ids,
        max_broadcast_bytes,
        first=F.min(id_column),
        last=F.max(id_column),
    )
    return documents.filter(
        col(id_column).between(id_range["first"], id_range["last"])
    ).join(materialized, id_column)


def get_latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the ``order_by`` and ``value_columns`` of each key's last row in ``order_by`` order; nulls sort first.

    Each task partially aggregates its rows before the shuffle. Spark uses a sort-based aggregate for
    this, and the leading hash avoids most comparisons of long, similar keys.
    """
    groups = rows.groupBy(xxhash64(*keys).alias("sort_hint"), *keys)
    return groups.agg(F.max(struct(*order_by, *value_columns)).alias("last")).select(
        *keys, "last.*"
    )


def collect_distinct_days(rows: DataFrame, day: Column) -> list[dt.date]:
    """Collect the sorted distinct dates. There is at most one per calendar day, so the result stays small."""
    return sorted(rows.agg(collect_set(day)).first()[0])


def evaluate_once(**columns: Column) -> Column:
    """Project expensive columns so that a downstream filter does not re-evaluate them.

    Predicate pushdown copies projected expressions into the filter,
    but the optimizer does not inline expressions through a generator.
    """
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )
