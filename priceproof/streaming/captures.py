"""Streaming jobs over the crawler's page captures."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    pmod,
    shiftright,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from priceproof.functions.dates import time_bucket
from priceproof.operators import pages
from priceproof.operators.grids import extract_grid_listings
from priceproof.operators.relational import skew_join
from priceproof.sources.merged_table import MergeOnReadTable
from priceproof.sources.output import Output
from priceproof.sources.tables import repartition_if_small
from priceproof.streaming.arrivals import process_available_batches, read_table_stream
from priceproof.streaming.history import PartitionedHistory

_MICROS_PER_MINUTE = 60_000_000

# IDs increase in arrival order, so a batch of captures and their replies touches only a few partitions.
_IDS_PER_PARTITION_BITS = 20
_N_PARTITIONS = 4096


def stream_page_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert prices from incoming pages into a price history, with newer captures overriding older ones."""
    output = Output(spark, output_dir).within("page_prices")
    order_columns = [*pages.CAPTURE_ORDER, "table_ix"]
    key_columns = [*pages.PAGE_KEYS, "listing_key", "price_date"]
    captures_df = repartition_if_small(
        read_table_stream(data_dir, "page_captures", output), data_dir, "page_captures"
    )
    listings_df = extract_grid_listings(
        pages.extract_tables(captures_df), [*pages.PAGE_KEYS, *order_columns]
    )
    prices_df = listings_df.withColumn("first_seen_at", col("fetched_at"))

    def merge_prices(df: DataFrame) -> DataFrame:
        latest = F.max(struct(*order_columns, "row_ix", "col_ix", "prices"))
        groups = df.groupBy(xxhash64(*key_columns).alias("sort_hint"), *key_columns)
        return groups.agg(
            latest.alias("latest"), F.min("first_seen_at").alias("first_seen_at")
        ).select("*", "latest.*")

    history = MergeOnReadTable(output.folder / "table", prices_df.schema, merge_prices)
    process_available_batches(prices_df, output, history.upsert)
    return history.read().select(*key_columns, "prices", "capture_id", "first_seen_at")


def stream_capture_replies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timely_minutes: int = 10,
) -> DataFrame:
    """Count the price replies within ``timely_minutes`` of each capture, to detect unanswered pages.

    Captures and replies can arrive out of order and days late, so their IDs and timestamps are stored in a
    table rather than in streaming state. Each batch recomputes counts only for the captures it references.
    """
    output = Output(spark, output_dir).within("capture_replies")
    captures_df = read_table_stream(
        data_dir, "page_captures", output, unused=["url", "html"]
    )
    replies_df = read_table_stream(
        data_dir, "model_replies", output, unused=["asked", "body"]
    )
    price_replies_df = replies_df.filter(
        "task = 'prices' AND capture_id IS NOT NULL"
    ).select("capture_id", "replied_at")
    events_df = captures_df.unionByName(price_replies_df, allowMissingColumns=True)
    partition_key = pmod(
        shiftright("capture_id", _IDS_PER_PARTITION_BITS), lit(_N_PARTITIONS)
    )
    history = PartitionedHistory(
        output.folder / "seen", events_df.schema, partition_key
    )

    def merge_reply_stats(df: DataFrame) -> DataFrame:
        aggs = F.max("n_replies").alias("n_replies"), F.min("first_reply_at").alias(
            "first_reply_at"
        )
        return df.groupBy(*captures_df.columns).agg(*aggs)

    schema = captures_df.selectExpr(
        "*", "0L AS n_replies", "fetched_at AS first_reply_at"
    ).schema
    table = MergeOnReadTable(output.folder / "table", schema, merge_reply_stats)
    delay_micros = unix_micros("replied_at") - unix_micros("fetched_at")
    timely_reply_at = when(
        delay_micros.between(0, timely_minutes * _MICROS_PER_MINUTE), col("replied_at")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_df = history.add(batch_df, batch_id)
        keys_df = (
            history_df.filter(f"batch_id = {batch_id}").select("capture_id").distinct()
        )
        affected_df = (
            history_df.filter("fetched_at IS NOT NULL")
            .select(*captures_df.columns)
            .join(keys_df, "capture_id")
        )
        reply_history_df = history_df.filter("replied_at IS NOT NULL").select(
            *price_replies_df.columns
        )
        joined_df = skew_join(
            reply_history_df, affected_df, ["capture_id"]
        ).unionByName(affected_df, allowMissingColumns=True)
        aggs = count(timely_reply_at).alias("n_replies"), F.min(timely_reply_at).alias(
            "first_reply_at"
        )
        table.upsert(joined_df.groupBy(*captures_df.columns).agg(*aggs), batch_id)

    process_available_batches(events_df, output, process_batch)
    return table.read()


def stream_crawl_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gap_minutes: int = 10,
) -> DataFrame:
    """Sessionize each source's page visits as they arrive, to surface crawl stalls and empty pages."""
    output = Output(spark, output_dir).within("crawl_sessions")
    visits_df = read_table_stream(data_dir, "page_captures", output).selectExpr(
        "spider",
        "fetched_at AS started_at",
        "fetched_at AS ended_at",
        "1L AS n_captures",
        "if(html <> '', 0L, 1L) AS n_empty",
    )
    gap_micros = gap_minutes * _MICROS_PER_MINUTE
    sessions = MergeOnReadTable(
        output.folder / "table",
        visits_df.schema,
        lambda df: merge_sessions(df, gap_micros),
    )
    process_available_batches(visits_df, output, sessions.upsert)
    return sessions.read()


def merge_sessions(intervals_df: DataFrame, gap_micros: int) -> DataFrame:
    """Merge each source's visit intervals that overlap or are at most ``gap_micros`` apart.

    Intervals that start in the same gap-sized time bucket always share a session. Pre-aggregating
    them limits the window input to one row per bucket, regardless of the source's volume.
    """
    aggs = (
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_captures").alias("n_captures"),
        F.sum("n_empty").alias("n_empty"),
    )
    spider_window = Window.partitionBy("spider").orderBy("slot")
    prev_max_end = F.max("ended_at").over(
        spider_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.groupBy(
            "spider", time_bucket("started_at", gap_micros).alias("slot")
        )
        .agg(*aggs)
        .withColumn(
            "after_pause",
            unix_micros("started_at") - unix_micros(prev_max_end) > gap_micros,
        )
        .withColumn("session_no", count_if("after_pause").over(spider_window))
        .groupBy("spider", "session_no")
        .agg(*aggs)
    )
