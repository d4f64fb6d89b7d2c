"""Audit the overlap between a cleaning pipeline's filters in every possible order, using only Spark expressions.

The number of documents a filter removes depends on which filters ran before it. Each document is reduced to
a bitmask of the filters it fails, and documents are counted per mask. Every order is then simulated on
that small aggregate, so the texts are scanned once regardless of the number of orders.
"""

import json
from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    bit_count,
    bool_or,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    forall,
    from_json,
    get,
    getbit,
    inline,
    isnull,
    lit,
    posexplode,
    sha2,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from priceproof.llm.text import split_on_whitespace
from priceproof.operators.relational import evaluate_once, skew_join

# Sentinel for the duplicate filter, which is not a row-level predicate: a document with a lower id has the same text.
IS_DUPLICATE = "is a copy"

# Failure conditions of the default filters, as SQL predicates over a document's ``text`` and ``words``.
FILTERS = {
    "A": "size(words) < 100",
    "B": "100L * size(array_distinct(words)) < 80L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 10L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
    "E": IS_DUPLICATE,
}

# Document categories whose removals are counted separately, as SQL predicates over the labels.
LOSSES = {"good_lost": "quality = 1", "toxic_lost": "toxic = 1"}

# Six filters have 720 orders, or 276,480 steps across a part's masks. Each extra filter multiplies that by about 16.
MAX_FILTERS = 6


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, str] = FILTERS,
    losses: Mapping[str, str] = LOSSES,
    part: str = "lang",
) -> DataFrame:
    """Return filter metrics for ``docs`` (``doc_id``, ``text``) per ``part``, ``filter_order`` and 1-based ``step``.

    Within a part, ``kept`` counts the documents remaining after the step and ``removed`` those it drops. Of those
    failing its ``filter``, ``redundant`` were already removed and ``unique_fails`` fail no other filter. Each of the
    ``losses`` counts the removed documents whose ``labels`` (``doc_id``) match its predicate. ``shapley`` is the
    filter's ``removed`` summed over all orders; divide it by the number of orders to get the Shapley value.

    Null text and null parts are treated as empty strings. Text is never truncated, and duplicates are detected
    by SHA-256 across parts. Rows with the same id and text each count but are not duplicates of each other, and
    null ids sort last. A document is in a loss category if any of its labels match. Other columns are ignored.
    Empty ``docs`` produces empty output.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"An audit takes 1 to {MAX_FILTERS} filters, not {len(filters)}."
        )
    mask_counts = count_by_failure_mask(docs, labels, filters, losses, part)
    return simulate_filter_orders(mask_counts, list(filters), list(losses))


def count_by_failure_mask(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, str],
    losses: Mapping[str, str],
    part: str,
) -> DataFrame:
    """Compute ``n_docs`` and each loss count per ``part`` and ``mask``, whose nth bit is set if filter n fails."""
    filter_bits = [
        (condition, 1 << index) for index, condition in enumerate(filters.values())
    ]
    row_level_bits = (
        when(expr(condition), bit).otherwise(0)
        for condition, bit in filter_bits
        if condition != IS_DUPLICATE
    )
    normalized = docs.select(
        "doc_id",
        coalesce(col(part).cast("string"), lit("")).alias("part"),
        coalesce("text", lit("")).alias("text"),
    )
    doc_masks = normalized.select(
        "*", evaluate_once(words=split_on_whitespace(col("text")))
    ).select(
        "doc_id",
        "part",
        sum(row_level_bits, lit(0)).alias("mask"),
        unhex(sha2("text", 256)).alias("digest"),
    )
    loss_flags = array(
        *(bool_or(expr(condition)) for condition in losses.values())
    ).cast("array<boolean>")
    doc_flags = labels.groupBy("doc_id").agg(loss_flags.alias("marks"))
    doc_counts = skew_join(
        doc_masks.groupBy(*doc_masks.columns).count(), doc_flags, ["doc_id"], "left"
    )

    flagged = _flag_duplicates(
        doc_counts,
        sum(bit for condition, bit in filter_bits if condition == IS_DUPLICATE),
    )
    loss_counts = (
        F.sum(when(get("marks", i), flagged.n_docs).otherwise(0)).alias(name)
        for i, name in enumerate(losses)
    )
    return flagged.groupBy("part", "mask").agg(
        F.sum("n_docs").alias("n_docs"), *loss_counts
    )


def _flag_duplicates(doc_counts: DataFrame, duplicate_bit: int) -> DataFrame:
    """Set ``duplicate_bit`` in the mask of all but the first document with each text.

    Duplicates are pre-aggregated to one row per ``part`` and ``marks`` before the window, to avoid skew.
    """
    first_doc = F.min(struct(struct(isnull("doc_id"), "doc_id").alias("id"), "count"))
    groups = doc_counts.groupBy("digest", "part", "mask", "marks").agg(
        F.sum("count").alias("n"), first_doc.alias("first")
    )
    has_original = col("first.id") == F.min("first.id").over(
        Window.partitionBy("digest")
    )
    originals = struct("mask", col("n_originals").alias("n_docs"))
    duplicates = struct(
        col("mask").bitwiseOR(duplicate_bit).alias("mask"),
        expr("n - n_originals AS n_docs"),
    )
    return (
        groups.withColumn(
            "n_originals", when(has_original, col("first.count")).otherwise(0)
        )
        .select("part", "marks", inline(array(originals, duplicates)))
        .filter("n_docs > 0")
    )


def simulate_filter_orders(
    mask_counts: DataFrame, filter_names: list[str], losses: list[str]
) -> DataFrame:
    """Compute the ``audit_filters`` result from the ``count_by_failure_mask`` output for ``filter_names``.

    The array of all orders is a literal, which Spark broadcasts with the tasks. Each mask row expands it into one
    struct of counts per order and step. A part's arrays, at most one per mask, are then summed element-wise.
    """
    filter_indices = list(range(len(filter_names)))
    orders = from_json(
        lit(json.dumps(list(permutations(filter_indices)))), "array<array<int>>"
    )
    metric_names = ["kept", "removed", "redundant", "unique_fails", *losses]

    def add_metrics(left: Column, right: Column) -> Column:
        return struct(
            left["filter"].alias("filter"),
            *((left[name] + right[name]).alias(name) for name in metric_names),
        )

    def sum_removed(filter_index: Column) -> Column:
        filter_steps = F.filter("steps", lambda step: step["filter"] == filter_index)
        return aggregate(
            filter_steps, lit(0).cast("long"), lambda acc, step: acc + step["removed"]
        )

    def get_filter_name(filter_index: Column) -> Column:
        return get(lit(filter_names), filter_index)

    step_outcomes = flatten(
        transform(orders, lambda order: _filter_step_outcomes(order, losses))
    )
    remaining_outcomes = F.slice("cells", 2, 1 << len(filter_names))
    step_totals = aggregate(
        remaining_outcomes,
        get("cells", 0),
        lambda acc, outcomes: zip_with(acc, outcomes, add_metrics),
    )
    return (
        mask_counts.groupBy("part")
        .agg(collect_list(step_outcomes).alias("cells"))
        .select("part", evaluate_once(steps=step_totals))
        .select("*", evaluate_once(shapley=transform(lit(filter_indices), sum_removed)))
        .select("part", "shapley", posexplode("steps").alias("position", "sums"))
        .select(
            "part",
            transform(
                get(orders, (col("position") / len(filter_names)).cast("int")),
                get_filter_name,
            ).alias("filter_order"),
            (col("position") % len(filter_names) + 1).alias("step"),
            get_filter_name(col("sums.filter")).alias("filter"),
            *(f"sums.{name}" for name in metric_names),
            get("shapley", "sums.filter").alias("shapley"),
        )
    )


def _filter_step_outcomes(order: Column, losses: list[str]) -> Column:
    """Return the per-step metrics of applying the filters in ``order`` to the documents of one mask row."""
    mask = col("mask")

    def build_step(filter_index: Column, passed_previous: Column) -> Column:
        def count_when(condition: Column, count_col: str = "n_docs") -> Column:
            return when(condition, col(count_col)).otherwise(0)

        fails = getbit(mask, filter_index) == 1
        return struct(
            filter_index.alias("filter"),
            count_when(passed_previous & ~fails).alias("kept"),
            count_when(passed_previous & fails).alias("removed"),
            count_when(~passed_previous & fails).alias("redundant"),
            count_when(fails & (bit_count(mask) == 1)).alias("unique_fails"),
            *(count_when(passed_previous & fails, name).alias(name) for name in losses),
        )

    def append_step(steps: Column, filter_index: Column) -> Column:
        return array_append(
            steps,
            build_step(filter_index, forall(steps, lambda step: step["removed"] == 0)),
        )

    return aggregate(order, array_repeat(build_step(lit(0), lit(True)), 0), append_step)
