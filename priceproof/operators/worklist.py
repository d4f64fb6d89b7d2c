"""Build work units from the catalog, mapping each series to the document that must be read for it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    isnull,
    length,
    lit,
    nullif,
    sequence,
    sort_array,
    struct,
    substr,
    when,
)

from priceproof.functions.files import is_document_url
from priceproof.functions.status import is_bundle
from priceproof.functions.text import replace_literal
from priceproof.operators.ordered import SlicedWindow
from priceproof.operators.relational import skew_join
from priceproof.sources.folders import materialize_with_metrics

# A work unit groups all series that are extracted from the same document.
UNIT_KEYS = ["spider", "work_key"]

# Prefix that often precedes the provider code in the metadata.
CODE_LABEL = "Comcode: "

_SOURCE_SETTINGS = ("channel", "unit_by", "profile", "trim_rows")

# Worklist columns required for extraction.
WORK_COLUMNS = (
    "line_no",
    "sic",
    "extract_spec",
    *UNIT_KEYS,
    "url",
    "readiness",
    *_SOURCE_SETTINGS,
)


def assign_routes(catalog: DataFrame, routes: DataFrame) -> DataFrame:
    """Assign each spider the first route whose name contains it; a whole-mailbox source keeps its own route.

    The substring match runs as an equi-join: route names are exploded into substrings of each spider name length.
    """
    series_counts = (
        catalog.filter("spider IS NOT NULL")
        .groupBy("spider")
        .agg(count("*").alias("n_series"))
    )
    spiders, metrics = materialize_with_metrics(
        series_counts, lengths=collect_set(length("spider"))
    )
    route_name = col("route")
    substrings = (
        routes.withColumnRenamed("spider", "route")
        .withColumn(
            "length", explode(lit(sorted(metrics["lengths"])).cast("array<int>"))
        )
        .filter(col("length") <= length(route_name))
        .withColumn(
            "start", explode(sequence(lit(1), length(route_name) - col("length") + 1))
        )
        .withColumn("spider", substr(route_name, "start", "length"))
    )
    is_own_mailbox = expr("route = spider AND channel = 'mail' AND unit_by = 'all'")
    sort_key = struct((~is_own_mailbox).alias("yields"), "route_ord", "route", "steps")
    candidate_routes = skew_join(substrings, spiders, ["spider"], "left_semi")
    best_routes = candidate_routes.groupBy("spider").agg(F.min(sort_key).alias("best"))
    return spiders.join(best_routes, "spider", "left").select(
        "spider",
        "n_series",
        "best.route",
        col("spider").eqNullSafe(col("best.route")).alias("is_exact"),
        array_distinct("best.steps").alias("route_steps"),
    )


def filter_series_by_unit_type(
    catalog: DataFrame, routes: DataFrame, unit_by: str
) -> DataFrame:
    """Return the non-bundle catalog rows of sources whose documents are organised by ``unit_by``."""
    sources = routes.filter(col("unit_by") == unit_by).select("spider")
    return skew_join(
        catalog.filter(~is_bundle("specification")), sources, ["spider"], "left_semi"
    )


def join_assignment(series: DataFrame, assignments: DataFrame, task: str) -> DataFrame:
    """Left join the model's assignment, as a column named after ``task``, and its ``reply_id``."""
    task_assignments = assignments.filter(col("task") == task).select(
        "spider", "sic", col("assigned").alias(task), "reply_id"
    )
    return skew_join(series, task_assignments, ["spider", "sic"], "left")


def build_worklist(
    catalog: DataFrame, routes: DataFrame, assignments: DataFrame | None
) -> DataFrame:
    """Drop bundles and add each series' ``work_key``, ``url``, ``readiness`` and source settings.

    Without ``assignments``, ``work_key`` is null for sources that are organised by category or file.
    """
    unit_by = col("unit_by")
    sources = routes.select("spider", "base_url", *_SOURCE_SETTINGS)
    series = skew_join(
        catalog.filter(~is_bundle("specification")), sources, ["spider"], "left"
    )
    if assignments is None:
        series = series.withColumn("assigned", lit(None).cast("string"))
    else:
        task = (
            when(unit_by == "category", "category")
            .when(unit_by == "file", "filename")
            .otherwise("")
        )
        series = skew_join(
            series.withColumn("task", task),
            assignments,
            ["task", "spider", "sic"],
            "left",
        )
    work_key = (
        when(unit_by == "url", col("price_update_url"))
        .when(unit_by == "code", replace_literal("index_provider_code", CODE_LABEL))
        .when(unit_by == "all", "all")
        .otherwise(col("assigned"))
    )
    url = (
        when(unit_by == "url", col("work_key"))
        .when(unit_by.isin("code", "category"), concat("base_url", "work_key"))
        .otherwise(col("base_url"))
    )
    readiness = (
        when(unit_by.isNull(), "no_source")
        .when(isnull("work_key"), "no_key")
        .otherwise("ready")
    )
    return series.withColumn("work_key", work_key).select(
        *catalog.columns,
        *_SOURCE_SETTINGS,
        "work_key",
        url.alias("url"),
        readiness.alias("readiness"),
    )


def not_ready_reason() -> Column:
    """Return the reason a worklist row cannot be extracted, or null if it is ready."""
    return nullif(col("readiness"), lit("ready"))


def is_downloaded() -> Column:
    """Return whether a worklist row uses a download source or a report URL that points to a file."""
    is_report_file = (col("profile") == "named_tables") & is_document_url("url")
    return coalesce((col("channel") == "download") | is_report_file, lit(False))


def collect_in_line_order(*columns: str | Column) -> Column:
    """Collect a unit's rows into an array of ``(line_no, *columns)`` structs, sorted by ``line_no``."""
    return sort_array(collect_list(struct("line_no", *columns)))


def number_units(ready_rows: DataFrame) -> DataFrame:
    """Return one row per work unit with its series, its ``pass_no`` within the source and the remaining row count."""
    units = ready_rows.groupBy(*UNIT_KEYS, "url").agg(
        F.min("line_no").alias("first_line"),
        count("*").alias("n_series"),
        collect_in_line_order("sic")["sic"].alias("sics"),
    )
    window = SlicedWindow(["spider"], ["first_line"])
    sliced_units = window.slice(units)
    totals = sliced_units.groupBy("spider").agg(F.sum("n_series").alias("n_total"))
    running_totals = window.sum_before(
        sliced_units, earlier_units=lit(1), earlier_series=col("n_series")
    )
    return skew_join(running_totals, totals, ["spider"]).select(
        *UNIT_KEYS,
        "url",
        (col("earlier_units") + 1).cast("int").alias("pass_no"),
        "n_series",
        expr("n_total - earlier_series - n_series").alias("n_left"),
        "sics",
    )


def flag_done_rows(ready_rows: DataFrame, items: DataFrame) -> DataFrame:
    """Add an ``is_done`` flag that is true if an item exists for the row's spider and sic."""
    done_keys = (
        items.select("spider", "sic").distinct().withColumn("is_done", lit(True))
    )
    return skew_join(ready_rows, done_keys, ["spider", "sic"], "left").fillna(
        {"is_done": False}
    )


def get_pending_units(flagged_rows: DataFrame) -> DataFrame:
    """Return the units that have unfinished rows, each with its distinct ``pending`` series."""
    is_pending = ~col("is_done")
    units = flagged_rows.groupBy(*UNIT_KEYS).agg(
        count("*").alias("n_series"),
        count_if(is_pending).alias("n_pending"),
        sort_array(collect_set(when(is_pending, col("sic")))).alias("pending"),
    )
    return units.filter("n_pending > 0")
