"""Jobs that map each series to its source document."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from priceproof.operators import assignment, replies, worklist
from priceproof.operators.relational import skew_join
from priceproof.plans.inputs import Inputs
from priceproof.plans.mail import get_latest_attachments
from priceproof.sources.output import Output
from priceproof.sources.tables import get_table_folder

_log = logging.getLogger(__name__)

_WORKLIST_COLUMNS = (
    "line_no",
    "sic",
    "spider",
    "extract_spec",
    "work_key",
    "url",
    "readiness",
)


def route_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a crawl route to each source on the watchlist, and log a warning for unrouted sources."""
    inputs = Inputs(spark, data_dir)
    output = Output(spark, output_dir)
    routed_df = output.save(
        "source_routing",
        worklist.assign_routes(inputs.catalog(with_specs=False), inputs.routes),
    )
    n_unrouted, example_source = (
        routed_df.filter("route IS NULL").agg(count("*"), F.min("spider")).first()
    )
    if n_unrouted:
        _log.warning(
            "%d sources, such as %r, have no route; see %s/source_routing",
            n_unrouted,
            example_source,
            output.folder.path,
        )
    return routed_df


def build_worklist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each non-bundle series the key and URL of the document that contains its price.

    Ready rows are saved as the worklist and the rest are quarantined. Returns all rows.
    """
    worklist_df = (
        Inputs(spark, data_dir)
        .worklist()
        .select(*_WORKLIST_COLUMNS, worklist.not_ready_reason().alias("reason"))
    )
    return (
        Output(spark, output_dir)
        .split("worklist", worklist_df)
        .select(*_WORKLIST_COLUMNS)
    )


def work_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the worklist into one work unit per document, and number the units within each source."""
    return worklist.number_units(Inputs(spark, data_dir).ready(with_specs=False))


def remaining_work(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the work units that the latest run left incomplete, and save their pending rows for a retry.

    Pending rows are written to the ``progress/is_done=false`` partition.
    """
    inputs = Inputs(spark, data_dir)
    ready_df = inputs.ready(with_specs=False).select(
        "line_no", "sic", *worklist.UNIT_KEYS, "url"
    )
    progress_df = worklist.flag_done_rows(
        ready_df, inputs.items(inputs.run_dates()[-1:])
    )
    return worklist.get_pending_units(
        Output(spark, output_dir).save("progress", progress_df, ["is_done"])
    )


def get_categorized_series(inputs: Inputs, with_specs: bool) -> DataFrame:
    """Return price guide series with the model-assigned ``category``, its ``reply_id`` and ``is_listed``."""
    series_df = worklist.filter_series_by_unit_type(
        inputs.catalog(with_specs), inputs.routes, "category"
    )
    assigned_df = worklist.join_assignment(
        series_df, replies.assignments(inputs.replies, ("category",)), "category"
    )
    return assignment.flag_known_categories(assigned_df, inputs.table("category_rules"))


def assign_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each price guide series to its latest model-assigned category."""
    inputs = Inputs(spark, data_dir)
    Output(spark, output_dir).quarantine(
        "category_replies", replies.find_unparseable_replies(inputs.replies, "category")
    )
    return get_categorized_series(inputs, with_specs=False).select(
        "line_no", "sic", "spider", "category", "reply_id", "is_listed"
    )


def get_attachment_filenames(inputs: Inputs, output: Output) -> DataFrame:
    """Return the latest attachment filenames for sources whose series are spread over multiple files."""
    attachments_df = get_latest_attachments(
        inputs, inputs.routes.filter("unit_by = 'file'"), output.within("mailed_files")
    )
    return attachments_df.select("spider", "filename")


def assign_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each series to its latest model-assigned attachment, and flag whether that file was received."""
    inputs = Inputs(spark, data_dir)
    output = Output(spark, output_dir)
    output.quarantine(
        "filename_replies", replies.find_unparseable_replies(inputs.replies, "filename")
    )
    series_df = worklist.filter_series_by_unit_type(
        inputs.catalog(with_specs=False), inputs.routes, "file"
    )
    assigned_df = worklist.join_assignment(
        series_df, replies.assignments(inputs.replies, ("filename",)), "filename"
    )
    received_df = get_attachment_filenames(inputs, output).withColumn(
        "is_present", lit(True)
    )
    flagged_df = skew_join(
        assigned_df, received_df, ["spider", "filename"], "left"
    ).fillna({"is_present": False})
    return flagged_df.select(
        "line_no", "sic", "spider", "filename", "reply_id", "is_present"
    )


def categorize_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize each price guide series using ordered keyword rules, without a model."""
    inputs = Inputs(spark, data_dir)
    series_df = worklist.filter_series_by_unit_type(
        inputs.catalog(), inputs.routes, "category"
    )
    return assignment.categorize(series_df, inputs.table("category_rules"))


def categorize_by_places(
    spark: SparkSession, data_dir: str, places: DataFrame | None = None
) -> DataFrame:
    """Categorize by keyword rules and a place hierarchy, mapping foreign towns to a category's international variant.

    ``places`` is a gazetteer as described in ``operators.places`` and defaults to the ``places`` table.
    """
    inputs = Inputs(spark, data_dir)
    series_df = worklist.filter_series_by_unit_type(
        inputs.catalog(), inputs.routes, "category"
    )
    gazetteer_df = (
        spark.read.parquet(get_table_folder(spark, data_dir, "places").path)
        if places is None
        else places
    )
    return assignment.categorize_with_places(
        series_df, inputs.table("category_rules"), gazetteer_df
    )


def match_files_by_name(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each series the attachment whose filename best matches its specification, without a model."""
    inputs = Inputs(spark, data_dir)
    series_df = worklist.filter_series_by_unit_type(
        inputs.catalog(), inputs.routes, "file"
    )
    return assignment.best_named_files(
        series_df, get_attachment_filenames(inputs, Output(spark, output_dir))
    )
