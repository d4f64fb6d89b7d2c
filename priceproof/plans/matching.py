"""Jobs that fuzzy-match series to listed products."""

from pyspark.sql import DataFrame, SparkSession

from priceproof.operators import listings, matching
from priceproof.plans.inputs import Inputs
from priceproof.sources.folders import materialize
from priceproof.sources.output import run_concurrently


def _materialize_products(inputs: Inputs, by_table: bool = False) -> DataFrame:
    """Materialize the distinct products, since the joins reuse them and they are small relative to the price rows."""
    return materialize(listings.get_distinct_products(inputs.dated_rows, by_table))


def _materialize_match_inputs(
    inputs: Inputs, by_table: bool = False
) -> list[DataFrame]:
    """Concurrently materialize the series specifications and the products of the tabular feeds."""
    specs = matching.build_match_specs(inputs.ready_feed_rows())
    return run_concurrently(
        inputs.spark,
        lambda: materialize(specs),
        lambda: _materialize_products(inputs, by_table),
    )


def match_specs_closest(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Match each series to the product in its report with the highest token overlap ratio."""
    specs, products = _materialize_match_inputs(Inputs(spark, data_dir))
    return matching.find_closest_products(specs, products, threshold)


def match_table_first(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Match in two stages: first the table named in the specification, then the closest product in that table."""
    specs, products = _materialize_match_inputs(Inputs(spark, data_dir), by_table=True)
    return matching.find_closest_in_named_table(specs, products, threshold)


def approx_spec_candidates(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Suggest similar products from any report for series that their own report no longer lists.

    The similarity search has no false negatives.
    """
    specs, products = _materialize_match_inputs(Inputs(spark, data_dir))
    return matching.suggest_products(specs, products, threshold)


def confusable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate products within a report that differ by a single word and are easily confused."""
    return matching.find_near_duplicate_products(
        _materialize_products(Inputs(spark, data_dir))
    )
