"""Extraction with a pluggable extractor, such as a language model.

An extractor takes a request and returns ``{"items": [{"sic", "most_recent_price", "price_date"}]}``,
as a dict or as JSON text. The request is a dict of ``spider``, ``work_key``, ``document`` and
``series``, a list of dicts of ``sic``, ``specification`` and ``recorded``, the last recorded item.
"""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    format_string,
    inline,
    isnull,
    lit,
    nullif,
    posexplode,
    reverse,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)

from priceproof.functions.files import file_kind
from priceproof.operators import documents, extraction, pages
from priceproof.operators.aligned_text import insert_column_delimiters
from priceproof.operators.chunks import merge_chunks, split_tables
from priceproof.operators.grids import (
    extract_element_blocks,
    sheets_to_grids,
    parse_text_blocks,
)
from priceproof.operators.model_calls import (
    MESSAGE_SEPARATOR,
    CallPolicy,
    Model,
    batch_series,
    call_service,
    repartition_requests,
)
from priceproof.operators.relational import get_latest_per_key, skew_join
from priceproof.operators.replies import validate_price_bodies, get_latest_items
from priceproof.operators.worklist import UNIT_KEYS, collect_in_line_order
from priceproof.sources.merged_table import VERSION_COLUMN
from priceproof.sources.output import filter_accepted

Extractor = Callable[[dict], dict | str]

_DOCUMENT_KEYS = [*UNIT_KEYS, "document_id"]

# A chunk is a part of a unit's document that fits in one request. A question is a (chunk, series) pair.
CHUNK_KEYS = [*_DOCUMENT_KEYS, "chunk_no"]
QUESTION_KEYS = [*CHUNK_KEYS, "sic"]
ANSWER_SCHEMA = """
    spider STRING, work_key STRING, document_id STRING, chunk_no BIGINT, sic STRING,
    prices ARRAY<DOUBLE>, price_date_raw STRING, reason STRING"""

PRICE_INSTRUCTIONS = """\
The message holds a JSON list of price series, each with a sic and a specification, then a market report.
For every series, find the one product in the report that its specification describes. Start from the table
that the specification names. Another table, size, pack, region or frequency is another product, and so is
frozen (FZN) as against unmarked. Leave a series out rather than guess.
Give the product's newest date and its prices on that date, from the first of these that is complete:
top and bottom third; mostly high and mostly low; high and low; weighted average. If it is listed with none, give [0.0].
Answer with JSON only: {"items": [{"sic": text, "most_recent_price": [numbers], "price_date": text}]}"""


def replay_recorded(request: dict) -> dict:
    """Replay the recorded answers. Use this extractor for dry runs and to rebuild past results."""
    return {
        "items": [
            {"sic": entry["sic"], **entry["recorded"]}
            for entry in request["series"]
            if entry["recorded"]
        ]
    }


def make_model_extractor(
    model: Model, instructions: str = PRICE_INSTRUCTIONS
) -> Extractor:
    """Create an extractor that sends the series and the document to a language model."""

    def extract(request: dict) -> str:
        series = [
            {"sic": entry["sic"], "specification": entry["specification"]}
            for entry in request["series"]
        ]
        series_json = json.dumps(series, ensure_ascii=False, separators=(",", ":"))
        return model(
            instructions, series_json + MESSAGE_SEPARATOR + request["document"]
        )

    return extract


def build_questions(
    ready_rows: DataFrame,
    recorded_items: DataFrame,
    unit_documents: DataFrame | None = None,
) -> DataFrame:
    """Build one row per unit, distinct series and document chunk, or per unit and series if no documents are given."""
    latest_recorded = get_latest_items(recorded_items, ["spider", "sic"]).selectExpr(
        "spider",
        "sic",
        "named_struct('most_recent_price', prices, 'price_date', price_date_raw) AS recorded",
    )
    distinct_series = ready_rows.select(
        *UNIT_KEYS, "sic", col("extract_spec").alias("specification")
    ).distinct()
    series = skew_join(distinct_series, latest_recorded, ["spider", "sic"], "left")
    if unit_documents is None:
        return series.selectExpr("*", "'' AS document_id", "0L AS chunk_no")
    return skew_join(series, unit_documents.select(*CHUNK_KEYS), UNIT_KEYS)


def answer(
    questions: DataFrame,
    unit_documents: DataFrame | None,
    extractor: Extractor,
    policy: CallPolicy,
) -> DataFrame:
    """Send questions to the extractor and return one ``ANSWER_SCHEMA`` row per question.

    A large unit is split into several requests. If a request fails or its response fails schema
    validation, its questions get a ``reason``. Unrequested items are ignored.
    """
    requests = batch_series(
        questions, CHUNK_KEYS, ["specification", "recorded"], policy
    )
    if unit_documents is None:
        requests = requests.withColumn("document", lit(None).cast("string"))
    else:
        requests = requests.join(unit_documents, CHUNK_KEYS)
    replies = call_service(
        repartition_requests(requests, [*CHUNK_KEYS, "request_no"], policy),
        struct(*UNIT_KEYS, "series", "document"),
        extractor,
        policy,
    )
    validated = validate_price_bodies(
        replies.select(*CHUNK_KEYS, col("series.sic").alias("sics"), "body", "error")
    )

    def lookup_item(sic: Column) -> Column:
        item = try_element_at(
            "items", nullif(-array_position("last_sic_first", sic).cast("int"), lit(0))
        )
        return struct(
            sic.alias("sic"),
            item["prices"].alias("prices"),
            item["price_date_raw"].alias("price_date_raw"),
        )

    return validated.withColumn("last_sic_first", reverse("items.sic")).select(
        *CHUNK_KEYS,
        inline(transform("sics", lookup_item)),
        coalesce("error", "reason").alias("reason")
    )


def merge_answers(answers: DataFrame) -> DataFrame:
    """Deduplicate answers, keeping the latest attempt per question."""
    return get_latest_per_key(
        answers, QUESTION_KEYS, [VERSION_COLUMN], ["prices", "price_date_raw", "reason"]
    )


def build_page_documents(units: DataFrame, captures: DataFrame) -> DataFrame:
    """Return the ``capture_id`` and cleaned ``content`` of each unit's latest page, dropping empty pages."""
    latest_captures = pages.join_latest_capture(
        units.filter("profile <> 'named_tables'"), captures
    )
    return (
        pages.clean_content(latest_captures)
        .filter("content <> ''")
        .select(*UNIT_KEYS, "capture_id", "content")
    )


def build_page_requests(ready_rows: DataFrame, captures: DataFrame) -> DataFrame:
    """Build the model prompt for each unit with a page: all its specifications as JSON, then the cleaned page."""
    entry = to_json(
        struct("sic", col("extract_spec").alias("specification")),
        {"ignoreNullFields": "false"},
    )
    entries = array_join(collect_in_line_order(entry.alias("entry"))["entry"], ",")
    specs = ready_rows.groupBy(*UNIT_KEYS).agg(
        count("*").alias("n_series"),
        concat(lit("["), entries, lit("]")).alias("specs_json"),
    )
    request = concat("specs_json", lit(MESSAGE_SEPARATOR), "content")
    with_pages = specs.join(
        build_page_documents(extraction.get_work_units(ready_rows), captures), UNIT_KEYS
    )
    return with_pages.select(
        *UNIT_KEYS, "capture_id", "n_series", "specs_json", request.alias("request")
    )


def _explode_blocks(df: DataFrame, document_id: Column, blocks: Column) -> DataFrame:
    exploded = df.select(
        *UNIT_KEYS,
        document_id.alias("document_id"),
        posexplode(blocks).alias("block_no", "block")
    )
    return exploded.select(
        *_DOCUMENT_KEYS, "block_no", "block.table_name", "block.rows"
    )


def _extract_file_blocks() -> Column:
    return when(
        isnull("reason"),
        coalesce(
            parse_text_blocks(insert_column_delimiters("text")),
            sheets_to_grids("sheets"),
        ),
    )


def extract_page_blocks(units: DataFrame, captures: DataFrame) -> DataFrame:
    """Extract lines and tables from the units' cleaned pages. A generated report yields its named tables and date."""
    document_id = format_string("capture %d", "capture_id")
    is_report = col("profile") == "named_tables"
    cleaned_pages = pages.extract_profile_blocks(
        pages.join_latest_capture(units.filter(~is_report), captures)
    )
    tables = filter_accepted(
        pages.named_tables(pages.join_latest_capture(units.filter(is_report), captures))
    )
    title = concat_ws(", ", "table_name", "report_date_raw")
    rows = concat(array("headers"), "records")
    return _explode_blocks(cleaned_pages, document_id, col("blocks")).union(
        tables.select(*UNIT_KEYS, document_id, "table_ix", title, rows)
    )


def extract_download_blocks(
    units: DataFrame, downloads: DataFrame, pdf_elements: DataFrame
) -> DataFrame:
    """Extract lines and tables from the units' current downloads."""
    document_id = format_string("file %d", "file_id")
    files = extraction.get_current_downloads(units, downloads)
    pdfs = files.filter(file_kind("filename") == "pdf").select(*UNIT_KEYS, "file_id")
    pdf_blocks = skew_join(
        extract_element_blocks(extraction.get_file_elements(pdfs, pdf_elements)),
        pdfs,
        ["file_id"],
    )
    non_pdf_blocks = _explode_blocks(
        documents.decode(files), document_id, _extract_file_blocks()
    )
    return non_pdf_blocks.union(
        pdf_blocks.select(*UNIT_KEYS, document_id, "grid_ix", "table_name", "rows")
    )


def extract_attachment_blocks(decoded: DataFrame) -> DataFrame:
    """Extract lines and tables from decoded attachments. PDFs go through layout analysis."""
    document_id = format_string("message %d: %s", "message_id", "filename")
    _, elements = extraction.extract_attachment_layouts(decoded)
    pdf_blocks = elements.select(
        "*",
        posexplode(parse_text_blocks(concat_ws("\n", "caption", "text"))).alias(
            "n", "block"
        ),
    )
    block_no = expr("shiftleft(bigint(element_no), 32) + n")
    non_pdf_blocks = _explode_blocks(
        decoded.filter("pdf IS NULL"), document_id, _extract_file_blocks()
    )
    return non_pdf_blocks.union(
        pdf_blocks.select(
            *UNIT_KEYS, document_id, block_no, "block.table_name", "block.rows"
        )
    )


def chunk_blocks(
    blocks: DataFrame,
    token_budget: int,
    token_counter: Callable[[str], int] | None = None,
) -> DataFrame:
    """Pack the units' lines and tables into chunks within a token budget, each used as a request's ``document``.

    A document is split only to fit the budget, and every part of a split table repeats its name and header.
    """
    split_blocks = split_tables(
        blocks, token_budget, token_counter, col("table_name")
    ).drop("table_name", "n_rows")
    return merge_chunks(
        split_blocks, _DOCUMENT_KEYS, ["block_no", "chunk_ix"], token_budget
    ).withColumnRenamed("chunk", "document")
