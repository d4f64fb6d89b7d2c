"""Document keys and helpers for joining operator results back to the input rows.

A document is identified by its ``doc_id`` and ``text``, with null-safe equality. Rows that
match on both are the same document and get the same result. Rows that share only the id are
different documents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from priceproof.operators.relational import materialize_for_join

MAX_BROADCAST_SETTING = "spark.priceproof.llm.maxBroadcastBytes"
_DEFAULT_MAX_BROADCAST_BYTES = 16 << 20


def doc_key() -> Column:
    """Return a compact, non-null join key for a document that includes its ``doc_id``."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize one side of a join and compute ``metrics`` over it.

    It is broadcast if its size is within the session's ``MAX_BROADCAST_SETTING``, and shuffled otherwise.
    """
    max_bytes = int(
        rows.sparkSession.conf.get(
            MAX_BROADCAST_SETTING, str(_DEFAULT_MAX_BROADCAST_BYTES)
        )
    )
    return materialize_for_join(rows, max_bytes, **metrics)


def materialize_join_side(rows: DataFrame) -> DataFrame:
    """Like ``materialize_with_metrics``, but without metrics."""
    return materialize_with_metrics(rows)[0]


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Return the ``doc`` key and all columns nested in a ``row`` struct to avoid column name collisions."""
    return docs.select(doc_key().alias("doc"), struct("*").alias("row"))


def unwrap_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``results``, replacing existing columns of the same name."""
    row = col("row")
    for name, value in results.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def without(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs`` on the ``doc`` key, preserving all columns."""
    return unwrap_rows(
        wrap_rows(docs).join(
            materialize_join_side(excluded_docs.select("doc").distinct()), "doc", "anti"
        )
    )
