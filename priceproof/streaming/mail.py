"""Streaming job over the subscriber's mailbox."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from priceproof.operators import mailbox
from priceproof.operators.relational import skew_join
from priceproof.plans.inputs import Inputs
from priceproof.sources.file_store import IS_NEW, FileStore
from priceproof.sources.folders import materialize
from priceproof.sources.output import Output
from priceproof.sources.tables import repartition_if_small
from priceproof.streaming.arrivals import process_available_batches, read_table_stream

_STORE_SCHEMA = """
    spider STRING, filename STRING, message_id BIGINT, content_type STRING, n_bytes BIGINT, sha256 STRING,
    content BINARY"""

# Superseded mail is deleted immediately. Small partitions bound the cost per source, regardless of store size.
_TARGET_PARTITION_BYTES = 4 << 20


def stream_mail_attachments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the attachments of each mail source's latest message as messages arrive.

    A newer message replaces all of its source's files, which are physically deleted in the same batch. If
    it has no attachments, a tombstone row with a null filename is written so that late-arriving older
    messages are ignored. Unreadable messages are quarantined.
    """
    output = Output(spark, output_dir).within("mail_attachments")
    sources_df = Inputs(spark, data_dir).routes.filter("channel = 'mail'")
    folder = output.folder / "table"
    schema = StructType.fromDDL(_STORE_SCHEMA)
    store = FileStore(
        folder,
        schema,
        ["spider"],
        _filter_to_latest_message,
        max_waste=0,
        shelf_bytes=_TARGET_PARTITION_BYTES,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        searchable_df = materialize(
            mailbox.searchable(
                repartition_if_small(batch_df, data_dir, "mail_messages")
            )
        )
        output.quarantine(
            f"messages/batch_id={batch_id}",
            searchable_df.select("message_id", "reason"),
        )
        matched_df = materialize(mailbox.search(searchable_df, sources_df))
        store.upsert(
            materialize(
                mailbox.get_usable_attachments(
                    mailbox.parse_matched_messages(matched_df, batch_df)
                )
            )
        )

    process_available_batches(
        read_table_stream(data_dir, "mail_messages", output), output, process_batch
    )
    return (
        store.entries()
        .filter("filename IS NOT NULL")
        .select(*mailbox.ATTACHMENT_COLUMNS)
    )


def _filter_to_latest_message(files: DataFrame) -> DataFrame:
    latest_df = files.groupBy("spider").agg(
        F.max(struct("message_id", IS_NEW)).alias("newest")
    )
    return skew_join(
        files,
        latest_df.select("spider", "newest.*"),
        ["spider", "message_id", IS_NEW],
        "left_semi",
    )
