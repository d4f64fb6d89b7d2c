"""CSV and JSON readers and writers for watchlists, service records and the status report."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StringType, StructField, StructType

from priceproof.functions.text import WHITE_SPACE, strip
from priceproof.sources.folders import Folder
from priceproof.sources.output import overwrite_date_partitions
from priceproof.sources.tables import SCHEMAS

WATCHLIST_COLUMNS = ("sic", "spider", "end_date", "price_frequency")

# Maps status report columns to their CSV headers.
REPORT_HEADERS = {
    "sic": "sic",
    "spider": "spider",
    "end_date": "Stored End Date",
    "last_index_price": "Stored Last Price",
    "price_date": "LLM Price Date",
    "most_recent_price": "LLM Price",
    "price_frequency": "price_frequency",
    "status": "status",
    "specification": "specification",
}

# RFC 4180: a header row, embedded quotes escaped by doubling, and whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_HEADER_WIDTH = 18


def write_watchlist_csv(watchlist: DataFrame, folder: Folder) -> None:
    """Write the watchlist in the CSV layout that analysts edit, with space-padded headers."""
    padded_df = watchlist.toDF(
        *(name.ljust(_HEADER_WIDTH) for name in watchlist.columns)
    )
    padded_df.write.options(**_CSV_OPTIONS).csv(
        folder.path, mode="overwrite", quoteAll=True
    )


def read_watchlist_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a watchlist CSV file or folder, returning ``line_no`` plus the first four other columns as strings.

    Surrounding whitespace and commas are stripped from headers. If there is no ``line_no`` column,
    rows are assigned ids that increase monotonically within each file.
    """
    options = {**_CSV_OPTIONS, "multiLine": True}
    raw_headers = spark.read.options(**options).csv(path).columns
    headers = [header.strip(WHITE_SPACE + ",\ufeff") for header in raw_headers]
    leading_headers = [header for header in headers if header != "line_no"][
        : len(WATCHLIST_COLUMNS)
    ]
    if set(leading_headers) != set(WATCHLIST_COLUMNS):
        raise ValueError(
            f"The watchlist at {path} must start with {WATCHLIST_COLUMNS}, not {leading_headers}"
        )

    def get_column(header: str) -> Column:
        return col(f"cell_{headers.index(header)}")

    schema = StructType([StructField(header, StringType()) for header in raw_headers])
    raw_df = (
        spark.read.options(**options)
        .csv(path, schema)
        .toDF(*(f"cell_{ix}" for ix in range(len(raw_headers))))
    )
    has_line_no = "line_no" in headers
    line_no = (
        strip(get_column("line_no")).try_cast("bigint")
        if has_line_no
        else monotonically_increasing_id() + 1
    )
    return raw_df.select(
        line_no.alias("line_no"),
        *(get_column(name).alias(name) for name in WATCHLIST_COLUMNS),
    )


def write_json_records(records: DataFrame, folder: Folder) -> None:
    """Write records as nested JSON, one per line."""
    records.write.json(folder.path, mode="overwrite")


def read_json_records(
    spark: SparkSession, path: str, table: str, multi_line: bool = False
) -> DataFrame:
    """Read JSON records with the schema of an input table.

    Each file holds one record per line or, with ``multi_line``, a single array as returned by a service.
    Missing or malformed records fail the job, since checks against incomplete metadata would be misleading.
    """
    if not Folder(spark, path).exists():
        raise FileNotFoundError(
            f"The {table} records are missing: there is nothing at {path}"
        )
    return spark.read.json(path, SCHEMAS[table], multiLine=multi_line, mode="FAILFAST")


def write_reports(
    ranked_df: DataFrame,
    folder: Folder,
    run_dates: Sequence[dt.date],
    extra_columns: Sequence[str] = (),
) -> None:
    """Write one CSV report per run date, leaving all other date partitions untouched.

    Each report consists of several files; reading them in filename order preserves the row order.
    ``extra_columns`` are appended after the standard columns.
    """
    aliased_columns = (
        f"{name} AS `{header}`" for name, header in REPORT_HEADERS.items()
    )
    overwrite_date_partitions(
        ranked_df.selectExpr("run_date", *aliased_columns, *extra_columns),
        folder,
        run_dates,
        "csv",
        **_CSV_OPTIONS,
    )
