"""Jobs for bundles: series that are derived from other series and do not appear in any document."""

from pyspark.sql import DataFrame, SparkSession

from priceproof.operators import bundles, reconcile
from priceproof.plans.inputs import Inputs
from priceproof.plans.status import compare_replies


def bundle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand bundles, which may be nested, into their transitive dependencies."""
    return bundles.expand_dependencies(Inputs(spark, data_dir).table("index_meta"))


def bundle_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each bundle's price from the stored prices of its components."""
    return bundles.compute_bundle_prices(Inputs(spark, data_dir).table("index_meta"))


def bundle_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate warnings from the latest status report to the bundles that depend on the flagged series."""
    inputs = Inputs(spark, data_dir)
    return bundles.build_bundle_alerts(
        bundles.expand_dependencies(inputs.table("index_meta")),
        reconcile.get_flagged_series(compare_replies(inputs)),
    )
