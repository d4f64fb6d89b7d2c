"""Select the current report files and extract their text and tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode_outer,
    transform,
    when,
    zeroifnull,
)

from priceproof.functions.arrays import drop_first
from priceproof.functions.files import UNSUPPORTED, file_kind, is_document_url
from priceproof.functions.python_values import limit_arrow_batch_size
from priceproof.functions.text import ordered_string_agg, decode_utf8
from priceproof.operators.grids import sheets_to_grids, stripped_cells, parse_text_grids
from priceproof.operators.relational import evaluate_once, get_latest_per_key, skew_join
from priceproof.operators.sheets import convert_dates_to_iso
from priceproof.sources.spreadsheets import UNREADABLE_WORKBOOK, read_sheets

NO_LAYOUT_REASON = "PDF without layout elements"


def classify_files(downloads: DataFrame) -> DataFrame:
    """Return each file's size and loader ``kind``, inferred from its name."""
    return downloads.select(
        "file_id",
        "filename",
        file_kind("filename").alias("kind"),
        is_document_url("url").alias("url_is_document"),
        zeroifnull(length("content")).cast("bigint").alias("n_bytes"),
    )


def get_current_file_ids(
    downloads: DataFrame, id_cols: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Return spider, url and ``id_cols`` for the files in each URL's latest fetch, keeping the last per file name.

    File contents are not read; callers look them up by ID for the selected files.
    """
    url_keys = ["spider", "url"]
    latest_fetches = downloads.groupBy(*url_keys).agg(
        F.max("fetched_at").alias("fetched_at")
    )
    latest_files = get_latest_per_key(
        downloads, [*url_keys, "filename"], ["fetched_at", *id_cols]
    )
    return skew_join(
        latest_files, latest_fetches, [*url_keys, "fetched_at"], "left_semi"
    ).select(*url_keys, *id_cols)


def decode(files: DataFrame, real_dates: bool = False) -> DataFrame:
    """Replace ``content`` with ``kind`` and either ``text`` or ``sheets``, setting a ``reason`` on failure.

    PDFs are read separately from their layout elements and get ``NO_LAYOUT_REASON`` here. If ``real_dates``
    is set, workbook date cells are returned as ISO dates instead of serial numbers.
    """
    kind = col("kind")
    passthrough_cols = [name for name in files.columns if name != "content"]
    classified = limit_arrow_batch_size(files).withColumns(
        {"kind": file_kind("filename"), "is_empty": _is_empty()}
    )
    text = when(kind == "text", decode_utf8(col("content")))
    sheets = (
        convert_dates_to_iso(read_sheets(kind, "content", True))
        if real_dates
        else read_sheets(kind, "content")
    )
    decoded = classified.select("*", evaluate_once(text=text, sheets=sheets))
    is_undecoded = isnull("text") & isnull("sheets")
    reason = (
        when(kind == UNSUPPORTED, "unsupported file type")
        .when(col("is_empty"), "empty file")
        .when(kind == "pdf", NO_LAYOUT_REASON)
        .when(is_undecoded & (kind == "workbook"), UNREADABLE_WORKBOOK)
        .when(is_undecoded, "not valid UTF-8")
    )
    return decoded.select(
        *passthrough_cols, "kind", "text", "sheets", reason.alias("reason")
    )


def decode_texts(files: DataFrame) -> DataFrame:
    """Decode only text files, without a Python UDF. Returns ``file_id``, ``filename``, ``text`` and ``reason``."""
    texts = files.filter(file_kind("filename") == "text").withColumn(
        "text", decode_utf8(col("content"))
    )
    reason = when(_is_empty(), "empty file").when(isnull("text"), "not valid UTF-8")
    return texts.select("file_id", "filename", "text", reason.alias("reason"))


def _is_empty() -> Column:
    return zeroifnull(length("content")) == 0


def build_pdf_documents(pdfs: DataFrame, sections: DataFrame) -> DataFrame:
    """Concatenate PDF sections into ``build_text_documents`` rows, keeping binary content out of the join."""
    texts = sections.groupBy("file_id").agg(
        ordered_string_agg("content", ["section_ix"], "").alias("text")
    )
    pdf_metadata = pdfs.select("file_id", "filename", _is_empty().alias("is_empty"))
    reason = when(col("is_empty"), "empty file").when(isnull("text"), NO_LAYOUT_REASON)
    return pdf_metadata.join(texts, "file_id", "left").select(
        "file_id",
        "filename",
        lit("pdf").alias("kind"),
        reason.alias("reason"),
        when(reason.isNull(), 0).alias("doc_ix"),
        when(reason.isNull(), col("text")).alias("content"),
    )


def extract_file_texts() -> Column:
    """Return a decoded file's texts as an array: one per text file, workbook sheet or CSV record."""

    def format_sheet(rows: Column) -> Column:
        return array_join(
            transform(rows["cells"], lambda cells: array_join(cells, " ")), "\n"
        )

    def format_records(records: Column) -> Column:
        def format_record(cells: Column) -> Column:
            header = get(records, 0)
            fields = transform(
                header, lambda name, ix: concat_ws("", name, lit(": "), get(cells, ix))
            )
            return array_join(fields, "\n")

        return transform(drop_first(records, 1), format_record)

    kind = col("kind")
    tables = transform(
        "sheets.rows", lambda rows: transform(rows["cells"], stripped_cells)
    )
    return (
        when(isnotnull("reason"), None)
        .when(kind == "csv", flatten(transform(tables, format_records)))
        .when(
            kind == "workbook", array_remove(transform("sheets.rows", format_sheet), "")
        )
        .otherwise(array("text"))
    )


def build_text_documents(decoded: DataFrame) -> DataFrame:
    """Explode ``text`` and ``sheets`` into ``doc_ix`` and ``content`` rows. Rejected files keep one row."""
    exploded = decoded.select(
        "*", posexplode_outer(extract_file_texts()).alias("doc_ix", "content")
    )
    reason = coalesce("reason", when(isnull("doc_ix"), "no content"))
    return exploded.withColumn("reason", reason).drop("text", "sheets")


def extract_file_grids(decoded: DataFrame) -> DataFrame:
    """Explode ``text`` and ``sheets`` into one row per grid. Files with no grids keep one row with a ``reason``."""
    grids = when(
        isnull("reason"), coalesce(parse_text_grids("text"), sheets_to_grids("sheets"))
    )
    exploded = decoded.select("*", posexplode_outer(grids).alias("grid_ix", "grid"))
    reason = coalesce("reason", when(isnull("grid_ix"), "no table"))
    return (
        exploded.withColumn("reason", reason)
        .select("*", "grid.*")
        .drop("text", "sheets", "grid")
    )
