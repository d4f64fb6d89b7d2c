"""Graph reachability over edge lists, with an iteration count logarithmic in the longest path."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from priceproof.operators.relational import skew_join, tiled_join
from priceproof.sources.folders import materialize_with_metrics


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return every connected pair with its minimum ``depth``, given directed edges (``source``, ``target``).

    Each iteration extends the longest known paths by all known paths, which doubles the depth covered.
    """
    max_depth = 1
    paths = edges.select("source", "target").distinct().withColumn("depth", lit(1))
    while True:
        paths, metrics = materialize_with_metrics(paths, longest=F.max("depth"))
        if metrics["longest"] != max_depth:
            return paths
        prefixes = paths.filter(col("depth") == max_depth).select(
            "source", col("target").alias("via")
        )
        suffixes = paths.select(
            col("source").alias("via"),
            "target",
            (col("depth") + max_depth).alias("depth"),
        )
        extended_paths = tiled_join(prefixes, suffixes, ["via"]).drop("via")
        paths = (
            paths.unionByName(extended_paths)
            .groupBy("source", "target")
            .agg(F.min("depth").alias("depth"))
        )
        max_depth *= 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``root`` of its component, given undirected edges (``source``, ``target``).

    Nodes with no edge to another node are omitted.

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020). Each iteration relabels every
    node as the member of its neighbourhood with the smallest hash. Edges that become self-loops are
    dropped, so the graph shrinks geometrically, and a high-degree node costs only an aggregation.
    """
    root_mappings = []
    while True:
        canonical_edges = edges.filter("source <> target").selectExpr(
            "least(source, target)", "greatest(source, target)"
        )
        edges, metrics = materialize_with_metrics(
            canonical_edges.toDF("source", "target").distinct(), n=count("*")
        )
        if not metrics["n"]:
            break
        root_mappings.append(_find_min_neighbours(edges, seed=len(root_mappings)))
        for endpoint in ("source", "target"):
            relabelled = skew_join(
                edges, root_mappings[-1].toDF(endpoint, "root"), [endpoint]
            )
            edges = relabelled.drop(endpoint).withColumnRenamed("root", endpoint)
    return (
        reduce(_compose_root_mappings, reversed(root_mappings))
        if root_mappings
        else edges.toDF("node", "root")
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = (
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("root"))
        for endpoint in edges.columns
    )
    candidates = edges.select(
        explode(array(*edges.columns)).alias("node"),
        least(*hashed_endpoints).alias("lesser_end"),
    )
    return candidates.groupBy("node").agg(F.min("lesser_end")["root"].alias("root"))


def _compose_root_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = skew_join(earlier, later.toDF("root", "later_root"), ["root"], "left")
    return joined.select("node", coalesce("later_root", "root").alias("root"))
