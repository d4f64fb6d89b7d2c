"""Jobs that validate recorded LLM replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, count

from priceproof.operators import element_paths, locators, replies, route_steps
from priceproof.plans.inputs import Inputs
from priceproof.sources.folders import materialize
from priceproof.sources.output import Output


def validate_replies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save valid price replies as typed items partitioned by run date, and quarantine invalid ones with their body."""
    validated_items = Inputs(spark, data_dir).checked_items()
    return (
        Output(spark, output_dir)
        .screen("reply_items", validated_items, ["run_date"])
        .drop("body")
    )


def reply_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each reply contains exactly the requested series."""
    return replies.check_completeness(Inputs(spark, data_dir).replies)


def rank_locators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidate XPaths from a page's chunks by similarity to the target element."""
    return locators.rank_candidates(
        locators.get_recorded_candidates(Inputs(spark, data_dir).replies), "reply_id"
    )


def check_locators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the ranked XPaths against their page captures, falling back to the next one when there is no match.

    The ``unlocated_elements`` table lists the page and target pairs that have no usable path and must be located again.
    """
    ranked = materialize(rank_locators(spark, data_dir).drop("similarity"))
    evaluated_paths = materialize(
        element_paths.evaluate_xpaths(
            ranked, Inputs(spark, data_dir).table("page_captures")
        )
    )
    output = Output(spark, output_dir)
    checked_paths = output.save(
        "checked_locators", element_paths.flag_used_paths(evaluated_paths)
    )
    elements = checked_paths.groupBy(element_paths.TARGET_KEYS).agg(
        count("*").alias("n_paths"), bool_or("is_used").alias("has_path")
    )
    output.save("unlocated_elements", elements.filter("NOT has_path").drop("has_path"))
    return checked_paths.select(
        *ranked.columns, "n_found", "n_any_case", "element_ix", "is_used"
    )


def route_step_elements(
    spark: SparkSession, data_dir: str, targets: DataFrame | None = None
) -> DataFrame:
    """List the elements required by each route's locate steps, with the latest known XPaths for each button.

    A route's nth generic button maps to its source's nth target. Targets come from ``targets`` (columns
    ``spider`` and ``targets``) if given, and otherwise from the recorded model requests. The result can be
    passed to ``model_element_location``.
    """
    inputs = Inputs(spark, data_dir)
    indexed_targets = (
        route_steps.get_recorded_targets(inputs.replies)
        if targets is None
        else route_steps.explode_targets(targets)
    )
    ranked = materialize(rank_locators(spark, data_dir))
    return route_steps.add_known_paths(
        route_steps.explode_step_elements(inputs.routes),
        indexed_targets,
        ranked,
        inputs.replies,
    )
