"""Jobs that process messages and attachments in the subscriber's mailbox."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from priceproof.operators import extraction, mailbox, pdf_layout, sheets
from priceproof.operators.relational import fetch_by_id
from priceproof.plans.inputs import Inputs
from priceproof.sources.loose_files import read_files, round_trip_through_files
from priceproof.sources.output import Output, filter_accepted
from priceproof.sources.pdf import Decoder, plain_pdf_runs


def parse_mail(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Parse ``.eml`` files into bodies and attachments, and quarantine files that are not valid messages.

    If ``files`` is omitted, the mailbox table is first written out as ``.eml`` files.
    """
    inputs = Inputs(spark, data_dir)
    output = Output(spark, output_dir)
    if files is None:
        file_rows = inputs.messages.selectExpr(
            "message_id AS file_id", "'message.eml' AS filename", "raw AS content"
        )
        eml_files = round_trip_through_files(
            file_rows, output.folder / "landed" / "mail"
        )
    else:
        eml_files = read_files(spark, files, ".eml")
    messages = eml_files.selectExpr("file_id AS message_id", "content AS raw")
    return output.screen(
        "mail_parts", mailbox.extract_message_parts(messages).drop("content")
    )


def load_searchable_mail(inputs: Inputs, output: Output) -> DataFrame:
    """Return the result of ``mailbox.searchable`` for all messages.

    With a persistent output directory, the result is cached under ``mail_words`` for each data directory,
    so that later jobs parse only new messages.
    """
    if not output.lasting_root:
        return mailbox.searchable(inputs.messages)
    cache_dir = (
        output.lasting_root
        / "mail_words"
        / f"mailbox={hashlib.sha256(str(inputs.data_dir).encode()).hexdigest()}"
    )
    message_ids = inputs.table("mail_messages").select("message_id")
    reader = inputs.spark.read.schema(mailbox.SEARCHABLE_SCHEMA)
    uncached = inputs.messages
    if cache_dir.exists():
        uncached = fetch_by_id(
            message_ids.join(reader.parquet(cache_dir.path), "message_id", "left_anti"),
            uncached,
            "message_id",
        )
    mailbox.searchable(uncached).write.parquet(cache_dir.path, mode="append")
    return reader.parquet(cache_dir.path).join(message_ids, "message_id", "left_semi")


def _find_latest_messages(
    inputs: Inputs, sources: DataFrame, output: Output
) -> DataFrame:
    """Find and save each source's latest message, and quarantine sources without one."""
    matches = mailbox.search(load_searchable_mail(inputs, output), sources)
    return output.split(
        "newest_mail",
        matches.withColumn("reason", when(isnull("message_id"), "no mail")),
    )


def get_latest_attachments(
    inputs: Inputs, sources: DataFrame, output: Output
) -> DataFrame:
    """Apply ``mailbox.get_usable_attachments`` to the latest message of each mail source."""
    latest_messages = filter_accepted(
        _find_latest_messages(inputs, sources.filter("channel = 'mail'"), output)
    )
    return mailbox.get_usable_attachments(
        mailbox.parse_matched_messages(latest_messages, inputs.messages)
    )


def store_trimmed_attachments(
    inputs: Inputs, sources: DataFrame, output: Output
) -> DataFrame:
    """Overwrite the ``attachments`` table with the decoded files from ``get_latest_attachments``.

    Workbooks are saved as trimmed sheets. Unreadable files and messages without a usable attachment are
    quarantined. Returns all files, including quarantined ones.
    """
    decoded = extraction.decode_attachments(
        get_latest_attachments(inputs, sources, output), inputs.routes
    )
    return output.split("attachments", decoded, sort_by=["spider", "filename"]).filter(
        "filename IS NOT NULL"
    )


def latest_mail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest message that matches each source's search term."""
    inputs = Inputs(spark, data_dir)
    return _find_latest_messages(inputs, inputs.routes, Output(spark, output_dir)).drop(
        "reason", "state"
    )


def save_attachments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``attachments`` table with the usable attachments of each mail source's latest message.

    Filenames are stored as column values and never used as paths, which prevents path traversal.
    """
    inputs = Inputs(spark, data_dir)
    output = Output(spark, output_dir)
    files = get_latest_attachments(inputs, inputs.routes, output)
    validated = files.withColumn(
        "reason", when(isnull("filename"), "no usable attachment")
    )
    return output.screen(
        "attachments", validated, sort_by=["spider", "filename"]
    ).select(*mailbox.ATTACHMENT_COLUMNS)


def trim_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trim the latest workbook attachments to their headers and recent prices, and save the result."""
    inputs = Inputs(spark, data_dir)
    output = Output(spark, output_dir)
    files = get_latest_attachments(inputs, inputs.routes, output).filter(
        col("content_type") == mailbox.XLSX_TYPE
    )
    rows = sheets.extract_trimmed_rows(
        sheets.parse_workbooks(
            files.join(inputs.routes.select("spider", "profile"), "spider")
        )
    )
    return output.screen(
        "trimmed_sheets", rows, sort_by=["spider", "filename", "sheet_name", "out_ix"]
    )


def mail_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the sign-in code from the latest message of each source that emails one."""
    inputs = Inputs(spark, data_dir)
    latest_messages = _find_latest_messages(
        inputs,
        inputs.routes.filter("channel <> 'mail'"),
        Output(spark, output_dir).within("sign_in"),
    )
    codes = mailbox.extract_sign_in_codes(
        mailbox.parse_matched_messages(latest_messages, inputs.messages)
    )
    return latest_messages.join(codes, "spider", "left").select(
        "spider", "message_id", "code"
    )


def read_pdf_attachments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    decoder: Decoder = plain_pdf_runs,
) -> DataFrame:
    """Parse PDF attachments into titles, text, tables and footers. Unreadable PDFs are quarantined."""
    file_keys = ["message_id", "part_ix", "filename"]
    pdfs = mailbox.extract_message_parts(Inputs(spark, data_dir).messages).filter(
        col("content_type") == mailbox.PDF_TYPE
    )
    text_runs = Output(spark, output_dir).screen(
        "pdf_text_runs",
        pdf_layout.extract_text_runs(pdfs.select(*file_keys, "content"), decoder),
    )
    return pdf_layout.extract_layout_elements(text_runs, file_keys)
