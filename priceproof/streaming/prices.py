"""Streaming jobs over published price rows and model replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, unix_date

from priceproof.functions.dates import parse_date, utc_day
from priceproof.functions.prices import PRICE_COLUMNS
from priceproof.operators import listings, reconcile, replies
from priceproof.operators.relational import get_latest_per_key, skew_join
from priceproof.plans.inputs import Inputs
from priceproof.sources.merged_table import MergeOnReadTable
from priceproof.sources.output import Output, filter_accepted, run_concurrently
from priceproof.sources.tables import repartition_if_small
from priceproof.streaming.arrivals import process_available_batches, read_table_stream
from priceproof.streaming.history import PartitionedHistory


def stream_latest_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each product's latest price as published rows arrive, and quarantine unusable rows."""
    output = Output(spark, output_dir).within("latest_prices")
    parsed_df = listings.parse_row_dates(
        read_table_stream(data_dir, "price_rows", output)
    )
    table = MergeOnReadTable(
        output.folder / "table",
        listings.get_latest_rows(parsed_df).schema,
        listings.keep_newest,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: output.quarantine(f"rows/batch_id={batch_id}", batch_df),
            lambda: table.upsert(
                listings.get_latest_rows(filter_accepted(batch_df)), batch_id
            ),
        )

    process_available_batches(parsed_df, output, process_batch)
    return table.read().select(*listings.LISTING_KEYS, "price_date", "prices", "row_id")


def stream_daily_arrivals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count deduplicated rows per source and arrival day, and how many are undated or over a day late.

    Previously seen IDs are stored in a table rather than in streaming state, so bursts of duplicates are reduced
    before the shuffle. Duplicates share the original row's day, so only the days in a batch are looked up.
    """
    output = Output(spark, output_dir).within("daily_arrivals")
    group_keys = ["spider", "landed_day"]
    unused_columns = [
        "report_url",
        "table_name",
        "product",
        "frequency",
        *PRICE_COLUMNS,
        "price_range",
    ]
    arrivals_df = (
        read_table_stream(data_dir, "price_rows", output, unused=unused_columns)
        .withColumn("landed_day", utc_day("landed_at"))
        .select(
            "row_id",
            *group_keys,
            datediff("landed_day", parse_date("report_date")).alias("days_late"),
        )
    )

    def to_counts(df: DataFrame) -> DataFrame:
        undated_expr = "bigint(days_late IS NULL) AS n_undated"
        late_expr = "if(days_late > 1, 1L, 0L) AS n_late"
        return df.selectExpr(*group_keys, "1L AS n_rows", undated_expr, late_expr)

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            *(F.sum(name).alias(name) for name in ("n_rows", "n_undated", "n_late"))
        )

    table = MergeOnReadTable(
        output.folder / "table", to_counts(arrivals_df).schema, sum_counts
    )
    history = PartitionedHistory(
        output.folder / "seen", arrivals_df.schema, shelf=unix_date("landed_day")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_df = history.add(batch_df.distinct(), batch_id)
        current_df = history_df.filter(f"batch_id = {batch_id}")
        previous_df = history_df.filter(f"batch_id < {batch_id}")
        table.upsert(
            to_counts(current_df.join(previous_df, "row_id", "left_anti")), batch_id
        )

    process_available_batches(arrivals_df, output, process_batch)
    return table.read()


def stream_reply_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each watchlist series' status as model replies arrive, and quarantine invalid replies.

    The catalog is snapshotted when the stream first starts, with every line initialized as unanswered.
    """
    inputs = Inputs(spark, data_dir)
    output = Output(spark, output_dir, resume=True).within("reply_status")
    metadata_df = inputs.metadata.select("sic", "last_index_price", "specification")
    catalog_df = output.save(
        "catalog", skew_join(inputs.lines.drop("spider"), metadata_df, ["sic"])
    )
    status_columns = ["sic", "price_date", "most_recent_price", "status"]

    def compute_status(items_df: DataFrame, how: str) -> DataFrame:
        status_df = reconcile.add_status(
            skew_join(
                catalog_df, replies.get_latest_items(items_df, ["sic"]), ["sic"], how
            )
        )
        return status_df.select("line_no", *replies.RECENCY_ORDER, *status_columns)

    unanswered_df = compute_status(inputs.items([]), "left")
    table = MergeOnReadTable(
        output.folder / "table",
        unanswered_df.schema,
        lambda df: get_latest_per_key(
            df, ["line_no"], replies.RECENCY_ORDER, status_columns
        ),
    )
    if table.version < 0:
        table.upsert(unanswered_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = output.screen(f"items/batch_id={batch_id}", batch_df)
        table.upsert(compute_status(valid_df, "inner"), batch_id + 1)

    replies_df = repartition_if_small(
        read_table_stream(data_dir, "model_replies", output, unused=["asked"]),
        data_dir,
        "model_replies",
    )
    process_available_batches(replies.price_items(replies_df), output, process_batch)
    return table.read().select(
        "line_no", "sic", "reply_id", "price_date", "most_recent_price", "status"
    )
