"""Input table schemas and readers. Each table is a ``<table>.parquet`` file or folder in a single data folder."""

from pyspark.sql import DataFrame, SparkSession

from priceproof.sources.folders import Folder

SCHEMAS = {
    "source_routes": """
        spider STRING, route_ord BIGINT, channel STRING, unit_by STRING, profile STRING,
        trim_rows BOOLEAN, base_url STRING, mail_term STRING, steps ARRAY<STRING>""",
    "category_rules": "rule_no BIGINT, keyword STRING, category STRING, abroad_category STRING",
    "watchlist": "line_no BIGINT, sic STRING, spider STRING, end_date STRING, price_frequency STRING, note STRING",
    "index_meta": """
        index_code STRING, specification STRING, price_update_url STRING, last_index_price DOUBLE,
        index_price_end_date STRING, index_calculation STRING, index_provider_code STRING,
        delivery_point STRING, index_provider_id STRUCT<name: STRING>""",
    "scrape_matchings": """
        matching_id BIGINT, index_details_id STRUCT<index_code: STRING>,
        scrape_details_id STRUCT<description: STRING>, chain_index INT""",
    "price_rows": """
        row_id BIGINT, spider STRING, report_url STRING, table_name STRING, product STRING,
        frequency STRING, report_date STRING, top_third STRING, bottom_third STRING,
        mostly_high STRING, mostly_low STRING, high STRING, low STRING, wtd_avg STRING,
        price_range STRING, landed_at TIMESTAMP""",
    "page_captures": "capture_id BIGINT, spider STRING, url STRING, fetched_at TIMESTAMP, html STRING",
    "downloads": "file_id BIGINT, spider STRING, url STRING, filename STRING, fetched_at TIMESTAMP, content BINARY",
    "pdf_elements": "file_id BIGINT, element_no INT, kind STRING, text STRING",
    "mail_messages": "message_id BIGINT, received_at TIMESTAMP, raw BINARY",
    "model_replies": """
        reply_id BIGINT, task STRING, spider STRING, capture_id BIGINT, replied_at TIMESTAMP,
        asked ARRAY<STRING>, body STRING""",
    "match_reviews": """
        review_id BIGINT, extract_spec STRING, table_name STRING, product STRING, frequency STRING,
        is_match BOOLEAN""",
}

# For tables that cost far more to parse than to shuffle, the bytes per core below which a scan
# leaves cores idle: Spark's minimum split size for short rows, a full row group for documents.
_MIN_BYTES_PER_CORE = {
    **dict.fromkeys(["watchlist", "price_rows", "match_reviews"], 4 << 20),
    **dict.fromkeys(
        ["page_captures", "downloads", "mail_messages", "model_replies"], 128 << 20
    ),
}

# Minimum input size that justifies the overhead of a task.
_MIN_TASK_BYTES = 128 << 10


def get_table_folder(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return an input table's location. Raises a descriptive ``FileNotFoundError`` if it is missing."""
    folder = Folder(spark, data_dir) / f"{name}.parquet"
    if not folder.exists():
        raise FileNotFoundError(
            f"The input table {name} is missing: there is nothing at {folder.path}"
        )
    return folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        get_table_folder(spark, data_dir, name).path
    )


def repartition_if_small(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition a small batch or streaming input table to parallelize parsing.

    Tables too small to keep every core busy are repartitioned by id. Larger tables keep their
    input partitioning.
    """
    size_bytes = get_table_folder(df.sparkSession, data_dir, name).size()
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(n_cores, size_bytes // _MIN_TASK_BYTES)
    if n_partitions > 1 and size_bytes < n_cores * _MIN_BYTES_PER_CORE[name]:
        return df.repartition(n_partitions, df.columns[0])
    return df
