"""Reconcile extracted prices with stored prices and build the status report and its derived tables."""

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    grouping,
    isnotnull,
    isnull,
    lag,
    lit,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from priceproof.functions import status
from priceproof.functions.prices import NO_PRICE
from priceproof.operators.relational import skew_join
from priceproof.operators.replies import RECENCY_ORDER

REPORT_COLUMNS = (
    "sic",
    "spider",
    "end_date",
    "last_index_price",
    "price_date",
    "most_recent_price",
    "price_frequency",
    "status",
    "specification",
    "priority",
)

ITEM_COLUMNS = ("run_date", "sic", "price", "price_date", "price_date_raw")
WEIGHT_COLUMNS = ("n_lines", "n_items", "n_stored")

_LINE_COLUMNS = ("sic", "spider", "price_frequency", "end_date", "end_date_raw")

# Maximum fan-out of a row in a single explode, and the target number of report rows per task.
_BLOCK_ROWS = 4096
_ROWS_PER_TASK = 1 << 20
_MAX_TASKS = 1 << 17


def compare_prices(
    lines: DataFrame,
    metadata: DataFrame,
    items: DataFrame,
    run_dates: Sequence[dt.date],
) -> DataFrame:
    """Assign a status to every pair of a watchlist line and an item of the same series, per run date.

    Unmatched lines and items are kept. Duplicates are collapsed into one weighted row: ``n_lines``
    identical lines, ``n_items`` identical items and ``n_stored`` catalog rows (one per line of the
    series). Downstream aggregations use these weights, so duplicates never cause join fan-out.

    Implemented as a left join plus the unmatched lines, because Spark cannot split a skewed full outer join.
    """
    line_counts = lines.groupBy(*_LINE_COLUMNS).agg(count("*").alias("n_lines"))
    stored_prices = (
        lines.groupBy("sic")
        .agg(count("*").alias("n_stored"))
        .join(metadata.select("sic", "last_index_price", "specification"), "sic")
    )
    series = skew_join(line_counts, stored_prices, ["sic"], "left")
    item_counts = items.groupBy(*ITEM_COLUMNS).agg(count("*").alias("n_items"))

    item_dates = items.groupBy("sic").agg(collect_set("run_date").alias("answered_on"))
    all_dates = lit(list(run_dates)).cast("array<date>")
    missing_dates = coalesce(array_except(all_dates, "answered_on"), all_dates)
    unmatched_lines = skew_join(series, item_dates, ["sic"], "left").select(
        *series.columns, explode(missing_dates).alias("run_date")
    )

    rows = skew_join(item_counts, series, ["sic"], "left").unionByName(
        unmatched_lines, allowMissingColumns=True
    )
    with_status = add_status(rows).withColumn("is_watched", isnotnull("n_lines"))
    return with_status.fillna(1, list(WEIGHT_COLUMNS))


def add_status(rows: DataFrame) -> DataFrame:
    """Add ``priority`` and ``status`` to series already joined to their items."""
    with_status = rows.withColumn("priority", status.status_priority()).withColumn(
        "status", status.status_label("priority")
    )
    return with_status.withColumnRenamed("price", "most_recent_price")


def rate_matches(
    lines: DataFrame, metadata: DataFrame, matches: DataFrame, keyed_by_rule: DataFrame
) -> DataFrame:
    """Assign each line a status based on its match, if any, and flag the series found in ``keyed_by_rule``."""
    with_metadata = skew_join(
        lines,
        metadata.select("sic", "last_index_price", "specification"),
        ["sic"],
        "left",
    )
    flags = keyed_by_rule.selectExpr("spider", "sic", "true AS key_by_rule")
    matched = skew_join(with_metadata, flags, ["spider", "sic"], "left").join(
        matches, "line_no", "left"
    )
    with_status = add_status(
        matched.withColumn("price_date_raw", col("price_date").cast("string"))
    )
    match_columns = [
        "key_by_rule",
        *matches.drop("line_no", "price_date", "price").columns,
    ]
    return with_status.fillna({"key_by_rule": False}).select(
        "line_no", *REPORT_COLUMNS, *match_columns
    )


def report_size_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute the size arguments of ``split_into_blocks``."""
    metrics = {
        "n_compared": count("*"),
        "n_rows": F.sum(_n_copies()),
        "most_copies": F.max(_n_copies()),
    }
    return [zeroifnull(value).alias(name) for name, value in metrics.items()]


def _n_copies() -> Column:
    return expr(" * ".join(WEIGHT_COLUMNS))


def split_into_blocks(
    comparison: DataFrame, n_compared: int, n_rows: int, most_copies: int
) -> DataFrame:
    """Split the report into blocks of ``n_copies`` identical rows, numbered from ``first_copy``.

    A series listed on n lines expands to n * n rows. Unless there are very few duplicates, they are
    split into bounded blocks and repartitioned across the cluster before being expanded.
    """
    blocks = comparison.withColumns(
        {"n_copies": _n_copies(), "first_copy": lit(0)}
    ).drop(*WEIGHT_COLUMNS)
    if n_rows - n_compared <= _BLOCK_ROWS:
        return blocks
    n_tasks = max(
        comparison.sparkSession.sparkContext.defaultParallelism,
        min(n_rows // _ROWS_PER_TASK, _MAX_TASKS),
    )
    while True:
        most_copies = max(_BLOCK_ROWS, math.ceil(most_copies / _BLOCK_ROWS))
        exploded = blocks.withColumn(
            "skipped", expr(f"explode(sequence(0, n_copies - 1, {most_copies}))")
        )
        block_exprs = {
            "n_copies": f"least(n_copies - skipped, {most_copies})",
            "first_copy": "first_copy + skipped",
        }
        blocks = exploded.withColumns(
            {name: expr(value) for name, value in block_exprs.items()}
        ).drop("skipped")
        blocks = blocks.repartition(n_tasks, *blocks.columns)
        if most_copies == _BLOCK_ROWS:
            return blocks


def expand_report_rows(blocks: DataFrame) -> DataFrame:
    """Explode blocks into individual report rows, including ``run_date``."""
    return blocks.select("*", expr("explode(sequence(1, n_copies))")).select(
        "run_date", *REPORT_COLUMNS
    )


def report_order() -> list[Column | str]:
    """Return the report's sort keys: run date, then descending priority, then tie-breakers."""
    return [
        "run_date",
        desc("priority"),
        "sic",
        "price_date",
        "most_recent_price",
        "spider",
        "end_date",
    ]


def expand_sorted_report_rows(blocks: DataFrame, n_partitions: int) -> DataFrame:
    """Like ``expand_report_rows``, but range-partitioned and sorted by ``report_order``. Duplicates may span partitions."""
    copy_no = expr(
        "explode(sequence(first_copy, first_copy + n_copies - 1)) AS copy_no"
    )
    partitioned = blocks.select(
        "run_date", *REPORT_COLUMNS, copy_no
    ).repartitionByRange(n_partitions, *report_order(), "copy_no")
    return partitioned.drop("copy_no").sortWithinPartitions(*report_order())


def build_scorecard(comparison: DataFrame) -> DataFrame:
    """Count the report's rows by status per source and frequency, per source, and in total."""
    priority = col("priority")

    def weighted_count_if(condition: Column) -> Column:
        return F.sum(when(condition, col("weight")).otherwise(0))

    weighted = comparison.selectExpr(
        "spider",
        "lower(price_frequency) AS price_frequency",
        "priority",
        "datediff(price_date, end_date) AS days_behind",
        f"{' * '.join(WEIGHT_COLUMNS)} AS weight",
    )
    # A rollup over empty input has no grand total, so always include one zero-weight row.
    zero_weight_row = comparison.sparkSession.range(1, numPartitions=1).toDF("weight")
    grain = when(grouping("spider") == 1, "total").when(
        grouping("price_frequency") == 1, "source"
    )
    counts = (
        weighted.unionByName(zero_weight_row, allowMissingColumns=True)
        .rollup("spider", "price_frequency")
        .agg(
            grain.otherwise("frequency").alias("grain"),
            F.sum("weight").alias("n_rows"),
            weighted_count_if(status.needs_attention("priority")).alias("n_attention"),
            weighted_count_if(priority == status.ALL_GOOD).alias("n_good"),
            weighted_count_if(priority == status.NOTHING_EXTRACTED).alias("n_nothing"),
            weighted_count_if(priority == status.BUNDLE).alias("n_bundle"),
            F.max("days_behind").alias("max_days_behind"),
        )
        .filter("n_rows > 0 OR grain = 'total'")
    )
    return counts.select("grain", *(name for name in counts.columns if name != "grain"))


def find_status_changes(comparison: DataFrame) -> DataFrame:
    """Find the run dates on which a watched series' highest-priority status differs from the previous run."""
    daily = (
        comparison.filter("is_watched")
        .groupBy("sic", "run_date")
        .agg(F.max("priority").alias("now"))
    )
    window = Window.partitionBy("sic").orderBy("run_date")
    changed = daily.withColumns(
        {
            "previous_run_date": lag("run_date").over(window),
            "before": lag("now").over(window),
        }
    ).filter("now <> before")
    change_type = (
        when(
            status.needs_attention("now") & ~status.needs_attention("before"), "raised"
        )
        .when(
            status.needs_attention("before") & (col("now") == status.ALL_GOOD),
            "cleared",
        )
        .when(col("now") == status.NOTHING_EXTRACTED, "lost")
        .otherwise("other")
    )
    return changed.select(
        "sic",
        "run_date",
        "previous_run_date",
        status.status_label("before").alias("previous_status"),
        status.status_label("now").alias("status"),
        change_type.alias("movement"),
    )


def get_flagged_series(comparison: DataFrame) -> DataFrame:
    """Return the series that need attention, each with its highest ``priority``."""
    return (
        comparison.filter(status.needs_attention("priority"))
        .groupBy("sic")
        .agg(F.max("priority").alias("priority"))
    )


def estimate_gap_quantiles(items: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the relative difference between extracted and stored prices, per source."""
    stored_price = col("last_index_price")
    stored_prices = metadata.filter(
        (stored_price != 0) & (F.abs(stored_price) < float("inf"))
    ).select("sic", stored_price)
    relative_gap = F.abs(col("price") - stored_price) / F.abs(stored_price)
    quantiles = (
        skew_join(items.filter(col("price") != NO_PRICE), stored_prices, ["sic"])
        .groupBy("spider")
        .agg(
            count("*").alias("n_items"),
            percentile_approx(relative_gap, [0.5, 0.9, 0.99], 1000).alias("gaps"),
        )
    )
    return quantiles.selectExpr(
        "spider", "n_items", "gaps[0] AS p50", "gaps[1] AS p90", "gaps[2] AS p99"
    )


def build_initial_prices(metadata: DataFrame) -> DataFrame:
    """Build the initial snapshot of last known prices. ``start`` preserves the initial values in later versions."""
    known_prices = metadata.selectExpr(
        "sic", "stored_date AS price_date", "last_index_price AS price"
    )
    return known_prices.selectExpr(
        "*",
        "CAST(NULL AS TIMESTAMP) AS replied_at",
        "CAST(NULL AS BIGINT) AS reply_id",
        "CAST(NULL AS INT) AS item_ix",
        "struct(price, price_date) AS start",
    )


def build_price_updates(items: DataFrame, lines: DataFrame) -> DataFrame:
    """Build upsert rows for the last known prices from items of watched series that have a price and a date."""
    priced_items = items.filter(col("price") != NO_PRICE).filter(
        "price_date IS NOT NULL"
    )
    return skew_join(
        priced_items, lines.select("sic").distinct(), ["sic"], "left_semi"
    ).selectExpr(
        "run_date",
        "sic",
        "price_date",
        "price",
        *RECENCY_ORDER,
        "CAST(NULL AS STRUCT<price: DOUBLE, price_date: DATE>) AS start",
    )


def merge_known_prices(rows: DataFrame) -> DataFrame:
    """Keep the latest price per series.

    On equal dates, an extracted price takes precedence over the stored price, whose reply columns are null.
    """
    latest = F.max(struct("price_date", *RECENCY_ORDER, "price"))
    return (
        rows.groupBy("sic")
        .agg(latest.alias("best"), F.max("start").alias("start"))
        .select("sic", "best.*", "start")
    )


def classify_upsert_outcomes(known_prices: DataFrame) -> DataFrame:
    """Label each last known price as inserted, updated or kept relative to the initial snapshot."""
    outcome = (
        when(isnull("start"), "inserted")
        .when(expr("price <=> start.price AND price_date <=> start.price_date"), "kept")
        .otherwise("updated")
    )
    return known_prices.select("sic", "price", "price_date", outcome.alias("outcome"))
