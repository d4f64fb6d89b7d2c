"""Tests that Python worker peak memory is independent of document count and table length."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from priceproof.functions.python_values import (
    BATCH_BYTES_SETTING,
    limit_arrow_batch_size,
)
from priceproof.operators import documents, mailbox, pages
from priceproof.sources.spreadsheets import read_sheet_rows


def make_long_table(n_rows: int) -> str:
    rows = "</tr><tr>".join(
        f"<td>cut {n}</td><td>{n}.5</td><td>{n}</td>" for n in range(n_rows)
    )
    return f'<table><tr><td rowspan="0">Pork</td>{rows}</tr></table>'


def measure_max_batch_size(spark, read) -> int:
    """Return the maximum rows per Arrow batch for 300 documents of 50 kB, after applying ``read`` in a new session."""

    def get_batch_size(values: pa.Array) -> pa.Array:
        return pa.array([len(values)] * len(values))

    df = (
        spark.newSession()
        .range(300, numPartitions=1)
        .selectExpr("id", "rpad(string(id), 50000, 'x') AS html")
    )
    read(df)
    return df.agg(F.max(arrow_udf(get_batch_size, "long")("html"))).first()[0]


def test_existing_session_batch_limit_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "5000")
    limit_arrow_batch_size(session.range(1))
    assert session.conf.get(BATCH_BYTES_SETTING) == "5000"


@pytest.mark.parametrize(
    "read",
    [documents.decode, mailbox.searchable, mailbox.open_messages, pages.named_tables],
)
def test_file_mail_and_page_readers_limit_batch_size(spark, read):
    columns = (
        "html",
        "id AS message_id",
        "'a.csv' AS filename",
        "binary(html) AS content",
        "binary(html) AS raw",
    )
    assert measure_max_batch_size(spark, lambda df: read(df.selectExpr(*columns))) < 30


def test_workbook_reader_limits_batch_size(spark):
    assert (
        measure_max_batch_size(
            spark, lambda df: read_sheet_rows(df.selectExpr("binary(html) content"))
        )
        < 30
    )


def test_page_cleaning_limits_batch_size(spark):
    columns = "html", "'page_text' AS profile", "false AS trim_rows"
    assert (
        measure_max_batch_size(
            spark, lambda df: pages.clean_content(df.selectExpr(*columns))
        )
        < 30
    )
