"""Jobs that process downloaded report files."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, when
from pyspark.sql.types import StructType

from priceproof.functions.dates import utc_day, within_utc_days
from priceproof.functions.files import UNSUPPORTED, file_kind
from priceproof.operators import documents, mailbox, pdf_layout, sheets
from priceproof.operators.aligned_text import extract_aligned_listings
from priceproof.operators.relational import collect_distinct_days
from priceproof.operators.sections import SectionLimits, split_into_sections
from priceproof.plans.inputs import Inputs
from priceproof.sources.file_store import IS_NEW, MAX_STALE_RATIO, FileStore
from priceproof.sources.loose_files import read_files, round_trip_through_files
from priceproof.sources.output import Output
from priceproof.sources.spreadsheets import read_sheet_rows
from priceproof.sources.tables import SCHEMAS

_WORKBOOK_KEYS = ["origin", "doc_id", "part_ix"]


def classify_downloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the landed files with the loader that each requires. Unsupported files are also quarantined."""
    files = documents.classify_files(Inputs(spark, data_dir).table("downloads"))
    flagged_files = files.withColumn(
        "reason", when(col("kind") == UNSUPPORTED, "unsupported file type")
    )
    return (
        Output(spark, output_dir)
        .split("file_kinds", flagged_files)
        .select(*files.columns)
    )


def load_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load text, CSV, workbook and PDF files from directories into one table of text documents.

    Without ``files``, the downloads are first written out as individual files, and PDFs are read from
    ``pdf_elements``. With ``files``, PDFs go through layout analysis instead. Every file either produces
    documents or is quarantined as unsupported, empty or unreadable.
    """
    inputs = Inputs(spark, data_dir)
    output = Output(spark, output_dir)
    is_pdf = file_kind("filename") == "pdf"
    if files is None:
        input_files = round_trip_through_files(
            inputs.downloads, output.folder / "landed" / "downloads"
        )
        elements = inputs.table("pdf_elements")
    else:
        input_files = read_files(spark, files)
        elements = pdf_layout.extract_layout_elements(
            pdf_layout.extract_text_runs(input_files.filter(is_pdf)), ["file_id"]
        )
        elements = output.save("pdf_elements", elements)
    non_pdf_docs = documents.build_text_documents(
        documents.decode(input_files.filter(~is_pdf))
    )
    pdf_docs = documents.build_pdf_documents(
        input_files.filter(is_pdf), split_into_sections(elements)
    )
    return output.screen("documents", non_pdf_docs.unionByName(pdf_docs)).select(
        "file_id", "doc_ix", "kind", "content"
    )


def load_text_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load text files from the downloads or a directory as ``file_id`` and ``text``, quarantining unreadable ones."""
    input_files = (
        Inputs(spark, data_dir).downloads if files is None else read_files(spark, files)
    )
    return (
        Output(spark, output_dir)
        .screen("text_reports", documents.decode_texts(input_files))
        .drop("filename")
    )


def aligned_text_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: str | None = None,
    reports: DataFrame | None = None,
) -> DataFrame:
    """Extract dated product prices from text reports with space-aligned columns. Column widths are not required.

    ``reports`` must have ``file_id`` and ``text`` columns and defaults to the result of ``load_text_reports``.
    """
    if reports is None:
        reports = load_text_reports(spark, data_dir, output_dir, files)
    return extract_aligned_listings(reports, ["file_id"])


def _materialize_workbook_rows(
    inputs: Inputs, output: Output, with_formats: bool
) -> DataFrame:
    """Store the rows of all downloaded and mailed workbooks, with the unreadable workbooks in quarantine."""
    downloads = inputs.downloads.filter(file_kind("filename") == "workbook")
    attachments = mailbox.extract_message_parts(inputs.messages).filter(
        col("content_type") == mailbox.XLSX_TYPE
    )
    files = downloads.selectExpr(
        "'download' AS origin", "file_id AS doc_id", "0 AS part_ix", "content"
    ).union(attachments.selectExpr("'mail'", "message_id", "part_ix", "content"))
    return output.screen(
        "formatted_workbooks" if with_formats else "workbooks",
        read_sheet_rows(files, with_formats),
    )


def workbook_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the cells of all downloaded and mailed workbooks in long format. Unreadable workbooks are quarantined."""
    rows = _materialize_workbook_rows(
        Inputs(spark, data_dir), Output(spark, output_dir), with_formats=False
    )
    return sheets.extract_sheet_cells(rows, _WORKBOOK_KEYS)


def workbook_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract dates from the date-typed and text cells of all workbooks. Unreadable workbooks are quarantined."""
    rows = _materialize_workbook_rows(
        Inputs(spark, data_dir), Output(spark, output_dir), with_formats=True
    )
    return sheets.extract_date_cells(rows, _WORKBOOK_KEYS)


def workbook_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract every dated product price from all workbooks, without trimming. Unreadable workbooks are quarantined."""
    rows = _materialize_workbook_rows(
        Inputs(spark, data_dir), Output(spark, output_dir), with_formats=True
    )
    return sheets.extract_sheet_listings(rows, _WORKBOOK_KEYS)


def pdf_sections(
    spark: SparkSession, data_dir: str, limits: SectionLimits = SectionLimits()
) -> DataFrame:
    """Group the layout elements of each PDF into sections that start at titles and respect the size limits."""
    return split_into_sections(Inputs(spark, data_dir).table("pdf_elements"), limits)


def refresh_downloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[dt.date] | None = None,
    max_waste: float = MAX_STALE_RATIO,
) -> DataFrame:
    """Maintain a store of current report files, in which each fetch of a URL supersedes the previous one.

    Runs one upsert for each of ``days`` (default: all), writing only files that supersede others. Upserts are
    idempotent and order-independent. The fraction of superseded bytes in the store never exceeds ``max_waste``.
    """
    files = (
        Inputs(spark, data_dir)
        .table("downloads")
        .withColumn("sha256", sha2("content", 256))
    )
    store = open_download_store(spark, output_dir, max_waste)
    for day in (
        collect_distinct_days(files, utc_day("fetched_at")) if days is None else days
    ):
        store.upsert(files.filter(within_utc_days("fetched_at", day, day)))
    return store.entries().select(
        "spider", "url", "filename", "file_id", "fetched_at", "sha256"
    )


def open_download_store(
    spark: SparkSession, output_dir: str | None, max_waste: float = MAX_STALE_RATIO
) -> FileStore:
    """Open the store that ``refresh_downloads`` maintains in ``output_dir``. Its ``files`` include their content."""
    schema = StructType.fromDDL(f"{SCHEMAS['downloads']}, sha256 STRING")
    folder = Output(spark, output_dir).folder / "current_files"
    return FileStore(folder, schema, ["spider", "url"], _keep_current_files, max_waste)


def _keep_current_files(files: DataFrame) -> DataFrame:
    join_keys = ["file_id", IS_NEW]
    return files.join(
        documents.get_current_file_ids(files, join_keys).select(*join_keys),
        join_keys,
        "left_semi",
    )
