"""Bundles: series derived from other series by a formula such as ``0.5*XA101 - XB207``."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    forall,
    inline,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract,
    sort_array,
    split,
    struct,
    substring_index,
    when,
)

from priceproof.functions.status import is_bundle
from priceproof.functions.text import replace_literal
from priceproof.operators.graphs import shortest_paths
from priceproof.operators.relational import skew_join, tiled_join
from priceproof.sources.folders import materialize, materialize_with_metrics

_TERM_PATTERN = r"\A[+-] (?:[0-9]+(?:\.[0-9]+)?\*)?[A-Z]{2}[0-9]+\z"


def parse_formula_terms(index_meta: DataFrame) -> DataFrame:
    """Parse bundle formulas into one row per term, with its signed ``weight``, ``component`` and component kind.

    A bundle whose calculation is not a valid formula yields one row with a null component.
    """
    terms = split(concat(lit("+ "), "index_calculation"), " (?=[+-] )")
    formula = when(forall(terms, lambda term: term.rlike(_TERM_PATTERN)), terms)
    raw_terms = index_meta.filter(is_bundle("specification")).select(
        col("index_code").alias("bundle"),
        col("last_index_price").alias("stored_price"),
        posexplode_outer(formula).alias("term_ix", "term"),
    )
    factor = coalesce(
        regexp_extract("term", r"([0-9.]+)\*", 1).try_cast("double"), lit(1.0)
    )
    parsed = raw_terms.withColumns(
        {
            "weight": when(col("term").startswith("-"), -factor).otherwise(factor),
            "component": substring_index(replace_literal("term", "*", " "), " ", -1),
        }
    )
    components = index_meta.select(
        col("index_code").alias("component"),
        when(is_bundle("specification"), "bundle")
        .otherwise("series")
        .alias("component_kind"),
        when(~is_bundle("specification"), col("last_index_price")).alias("price"),
    )
    return skew_join(parsed.drop("term"), components, ["component"], "left").fillna(
        {"component_kind": "unknown"}
    )


def expand_dependencies(index_meta: DataFrame) -> DataFrame:
    """Return each bundle's direct and transitive dependencies, with the shortest path length as ``depth``.

    The transitive closure covers only edges between bundles; other components are joined once.
    """
    terms = parse_formula_terms(index_meta).filter("component IS NOT NULL")
    direct_deps = materialize(
        terms.select("bundle", "component", "component_kind").distinct()
    )
    bundle_paths = shortest_paths(
        direct_deps.filter("component_kind = 'bundle'").selectExpr(
            "bundle AS source", "component AS target"
        )
    )
    transitive_deps = tiled_join(
        bundle_paths, direct_deps.withColumnRenamed("bundle", "target"), ["target"]
    ).selectExpr(
        "source AS bundle", "component", "component_kind", "depth + 1 AS depth"
    )
    all_deps = direct_deps.withColumn("depth", lit(1)).unionByName(transitive_deps)
    min_depths = all_deps.groupBy("bundle", "component", "component_kind").agg(
        F.min("depth").alias("depth")
    )
    return min_depths.select("bundle", "component", "depth", "component_kind")


def compute_bundle_prices(index_meta: DataFrame) -> DataFrame:
    """Compute each bundle's price from its components, in dependency order.

    Each iteration resolves the bundles with no pending terms and passes their prices to their dependents.
    Missing prices propagate as null. If an iteration resolves nothing, the remaining bundles depend on
    a cycle. Terms are summed in formula order, so the result does not depend on partitioning.
    """
    terms = parse_formula_terms(index_meta).withColumn(
        "is_pending", col("component_kind") == "bundle"
    )
    resolved = []
    while True:
        bundles, metrics = materialize_with_metrics(
            _sum_terms(terms),
            n_pending=count_if("is_pending"),
            n_finished=count_if(~col("is_pending")),
        )
        if not metrics["n_pending"] or not metrics["n_finished"]:
            break
        resolved.append(bundles.filter("NOT is_pending"))
        resolved_prices = resolved[-1].selectExpr(
            "bundle AS component", "computed_price", "true AS is_finished"
        )
        pending = bundles.filter("is_pending").select(
            "bundle", "stored_price", inline("terms")
        )
        terms = pending.join(resolved_prices, "component", "left").withColumns(
            {
                "price": coalesce("price", "computed_price"),
                "is_pending": expr("is_pending AND is_finished IS NULL"),
            }
        )
    outcome = (
        when(expr("terms[0].component IS NULL"), "no_formula")
        .when(col("is_pending"), "cycle")
        .when(isnull("computed_price"), "incomplete")
        .otherwise("ok")
    )
    all_bundles = reduce(DataFrame.union, resolved, bundles)
    return all_bundles.select(
        "bundle", outcome.alias("outcome"), "computed_price", "stored_price"
    )


def _sum_terms(terms: DataFrame) -> DataFrame:
    sorted_terms = sort_array(
        collect_list(struct("term_ix", "weight", "component", "price", "is_pending"))
    )
    bundles = terms.groupBy("bundle", "stored_price").agg(
        sorted_terms.alias("terms"), bool_or("is_pending").alias("is_pending")
    )
    weighted_sum = aggregate(
        "terms", lit(0.0), lambda acc, term: acc + term["weight"] * term["price"]
    )
    return bundles.withColumn("computed_price", weighted_sum)


def build_bundle_alerts(components: DataFrame, flagged: DataFrame) -> DataFrame:
    """Count each affected bundle's flagged series and pick the one with the highest priority, then lowest depth."""
    series = components.filter("component_kind = 'series'")
    affected = skew_join(
        series, flagged.withColumnRenamed("sic", "component"), ["component"]
    )
    worst = F.min(struct(-col("priority"), "depth", "component", "priority"))
    return (
        affected.groupBy("bundle")
        .agg(count("*").alias("n_flagged"), worst.alias("worst"))
        .selectExpr(
            "bundle",
            "n_flagged",
            "worst.component AS worst_component",
            "worst.priority",
            "worst.depth",
        )
    )
