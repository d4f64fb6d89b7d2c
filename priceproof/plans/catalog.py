"""Jobs that load the watchlist and the stored records and check them for consistency."""

from pyspark.sql import DataFrame, SparkSession

from priceproof.operators import catalog
from priceproof.plans.inputs import Inputs
from priceproof.plans.status import load_watchlist_lines
from priceproof.sources.output import Output
from priceproof.sources.record_files import (
    read_json_records,
    write_json_records,
    write_watchlist_csv,
)


def load_watchlist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    watchlist: DataFrame | str | None = None,
) -> DataFrame:
    """Read the hand-edited watchlist into a clean, typed table and quarantine lines without a series.

    ``watchlist`` is a path to CSV files or a DataFrame. By default, the input table is exported
    to the CSV format that analysts edit and then read back.
    """
    inputs = Inputs(spark, data_dir)
    output = Output(spark, output_dir)
    if watchlist is None:
        landing_dir = output.folder / "landed" / "watchlist"
        write_watchlist_csv(inputs.table_to_parse("watchlist"), landing_dir)
        watchlist = landing_dir.path
    return output.screen("watchlist", load_watchlist_lines(inputs, watchlist))


def _read_service_records(
    inputs: Inputs, output: Output, table: str, path: str | None
) -> DataFrame:
    if path is None:
        landing_dir = output.folder / "landed" / table
        write_json_records(inputs.table(table), landing_dir)
        path = landing_dir.path
    return read_json_records(inputs.spark, path, table)


def load_index_metadata(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Read the stored record of every series from nested JSON and flatten it.

    Without ``files``, the input table is first exported as JSON. The job fails if metadata is missing.
    """
    records = _read_service_records(
        Inputs(spark, data_dir), Output(spark, output_dir), "index_meta", files
    )
    return catalog.flatten_metadata(records)


def latest_scrape_spec(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Return the published product that each series currently maps to, as the search text used for extraction.

    Without ``files``, the input table is first exported as JSON. Matchings without a series are quarantined.
    """
    output = Output(spark, output_dir)
    records = _read_service_records(
        Inputs(spark, data_dir), output, "scrape_matchings", files
    )
    return catalog.get_current_specs(
        output.screen("matchings", catalog.flatten_matchings(records))
    )


def build_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich the watchlist with stored metadata and scrape descriptions, and write it as the catalog."""
    return Output(spark, output_dir).save("catalog", Inputs(spark, data_dir).catalog())


def coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inconsistencies between the watchlist, metadata and scrape matchings before a run starts."""
    inputs = Inputs(spark, data_dir)
    return catalog.audit_coverage(inputs.lines, inputs.metadata, inputs.specs)


def linked_series_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group series ever linked by a shared product, directly or transitively, to find duplicates and mapping errors."""
    return catalog.group_linked_series(Inputs(spark, data_dir).matchings)
