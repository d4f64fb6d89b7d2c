"""Helpers for building small test datasets and files, and for comparing results."""

import datetime as dt
import io
import zipfile
import zlib
from collections import Counter
from email.message import EmailMessage
from email.policy import SMTP
from functools import cache
from pathlib import Path
from typing import NamedTuple
from xml.sax.saxutils import escape, quoteattr

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from priceproof.operators.mailbox import XLSX_TYPE
from priceproof.sources.tables import SCHEMAS
from priceproof.statements import build_statement

# Settings that make Spark process kilobytes of test data the way a cluster processes gigabytes.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}

ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<STRING>": pa.list_(pa.string()),
    **{
        f"STRUCT<{name}: STRING>": pa.struct([(name, pa.string())])
        for name in ("name", "index_code", "description")
    },
}


class Dataset:
    """A directory of Parquet input tables, each also registered as a DuckDB view."""

    def __init__(self, data_dir: Path):
        self.path = str(data_dir)
        self._database = duckdb.connect()
        for name in SCHEMAS:
            table_path = data_dir / f"{name}.parquet"
            self._database.read_parquet(
                str(table_path / "*.parquet" if table_path.is_dir() else table_path)
            ).create_view(name)

    @cache
    def rows(self, name: str) -> list[dict]:
        """Return the rows of an input table, or the result of one of the library's SQL statements."""
        query = f"SELECT * FROM {name}" if name in SCHEMAS else build_statement(name)
        return pa.table(self._database.sql(query)).to_pylist()


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    fields = (field.strip().split(" ", 1) for field in SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        rows,
        pa.schema([(column, ARROW_TYPES[data_type]) for column, data_type in fields]),
    )


def write_tables(
    data_dir: Path, like: Dataset | None = None, **tables: list[dict]
) -> Dataset:
    """Write all input tables. Omitted tables are copied from ``like`` or left empty; missing columns are null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        rows = tables[name] if name in tables else like.rows(name) if like else []
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return Dataset(data_dir)


def march_timestamp(
    day: int, hour: int = 0, minute: int = 0, second: float = 0
) -> dt.datetime:
    """Return a UTC timestamp in March 2025."""
    return dt.datetime(2025, 3, day, tzinfo=dt.timezone.utc) + dt.timedelta(
        hours=hour, minutes=minute, seconds=second
    )


def table(spark, rows, schema: str):
    """Create a DataFrame from tuples, truncating them or padding them with nulls to fit the schema."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type).coalesce(3)


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def _normalize_value(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc)
    return "NaN" if value != value else value


def assert_same_rows(result, expected: list) -> None:
    """Assert that a DataFrame or Arrow table equals ``expected`` (dicts, or tuples in column order) as a multiset."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    columns = actual.column_names
    expected_rows = (
        [row[name] for name in columns] if isinstance(row, dict) else row
        for row in expected
    )
    expected_counts = Counter(map(_normalize_value, expected_rows))
    actual_counts = Counter(
        _normalize_value(list(row.values())) for row in actual.to_pylist()
    )
    missing = expected_counts - actual_counts
    unexpected = actual_counts - expected_counts
    if missing or unexpected:
        raise AssertionError(
            f"{columns}\n{missing.total()} missing: {sorted(missing, key=str)[:2]}"
            f"\n{unexpected.total()} surplus: {sorted(unexpected, key=str)[:2]}"
        )


class FormattedNumber(NamedTuple):
    """A numeric workbook cell and its number format: a built-in format ID or a custom format code."""

    number: float | str
    format: int | str = 14


def make_workbook(sheets: dict[str, list[list]], is_1904: bool = False) -> bytes:
    """Build an XLSX file. Cells alternate between shared and inline strings; sheet files are numbered in reverse."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    office_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared_strings = []
    formats = [0]
    parts = {}
    sheets_xml = ""
    rels_xml = ""

    def render_cell(row_ix: int, col_ix: int, value) -> str:
        cell_ref = f'r="{"A" * (col_ix // 26)}{chr(65 + col_ix % 26)}{row_ix + 1}"'
        if value is None:
            return f"<c {cell_ref}/>"
        if isinstance(value, FormattedNumber):
            formats.append(value.format)
            return f'<c {cell_ref} s="{len(formats) - 1}"><f>A1</f><v>{value.number}</v></c>'
        if not isinstance(value, str):
            return f"<c {cell_ref}><v>{value}</v></c>"
        if (row_ix + col_ix) % 2:
            return f'<c {cell_ref} t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(
            f"<si><r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r></si>"
        )
        return f'<c {cell_ref} t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_relationships(entries: str) -> str:
        package_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{package_ns}">{entries}</Relationships>'

    for sheet_id, (name, rows) in zip(range(len(sheets), 0, -1), sheets.items()):
        cells = (
            "".join(render_cell(r, c, value) for c, value in enumerate(row))
            for r, row in enumerate(rows)
        )
        rows_xml = "".join(
            f'<row r="{r + 1}">{row}</row>' for r, row in enumerate(cells)
        )
        parts[f"xl/worksheets/sheet{sheet_id}.xml"] = (
            f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="s{sheet_id}"/>'
        )
        rels_xml += f'<Relationship Id="s{sheet_id}" Type="{office_ns}/worksheet" Target="worksheets/sheet{sheet_id}.xml"/>'
    rels_xml += f'<Relationship Id="t" Type="{office_ns}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    parts["xl/sharedStrings.xml"] = f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>"
    custom_formats = {
        164 + n: code for n, code in enumerate(formats) if isinstance(code, str)
    }
    formats_xml = "".join(
        f'<numFmt numFmtId="{n}" formatCode={quoteattr(code)}/>'
        for n, code in custom_formats.items()
    )
    styles_xml = "".join(
        f'<xf numFmtId="{164 + n if 164 + n in custom_formats else fmt}"/>'
        for n, fmt in enumerate(formats)
    )
    rels_xml += f'<Relationship Id="f" Type="{office_ns}/styles" Target="styles.xml"/>'
    parts["xl/styles.xml"] = (
        f"<styleSheet {main_xmlns}><numFmts>{formats_xml}</numFmts><cellXfs>{styles_xml}</cellXfs></styleSheet>"
    )
    properties_xml = f'<workbookPr date1904="{int(is_1904)}"/>'
    parts["xl/workbook.xml"] = (
        f'<workbook {main_xmlns} xmlns:r="{office_ns}">{properties_xml}<sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = render_relationships(rels_xml)
    parts["_rels/.rels"] = render_relationships(
        f'<Relationship Id="b" Type="{office_ns}/officeDocument" Target="xl/workbook.xml"/>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, text in parts.items():
            archive.writestr(path, text)
    return buffer.getvalue()


def make_pdf(*pages: bytes) -> bytes:
    """Build a PDF with one page per content stream."""
    page_refs = b" ".join(b"%d 0 R" % (3 + 2 * n) for n in range(len(pages)))
    objects = [
        b"<</Type/Catalog/Pages 2 0 R>>",
        b"<</Type/Pages/Kids[%s]>>" % page_refs,
    ]
    for n, page in enumerate(pages):
        objects.append(b"<</Type /Page/Parent 2 0 R/Contents %d 0 R>>" % (4 + 2 * n))
        objects.append(
            b"<</Filter/FlateDecode>>\nstream\n%s\nendstream" % zlib.compress(page)
        )
    body = b"".join(
        b"%d 0 obj\n%s\nendobj\n" % entry for entry in enumerate(objects, start=1)
    )
    return b"%PDF-1.4\n" + body + b"trailer\n<</Root 1 0 R>>\n%%EOF\n"


def make_table_pdf(*lines: str | list[str]) -> bytes:
    """Build a one-page PDF. Strings are titles; lists are rows of separately placed cells, integers offset right."""
    page = "BT"
    for row_ix, line in enumerate(lines):
        page += f" /F1 {14 if isinstance(line, str) else 9} Tf"
        for col_ix, cell in enumerate([line] if isinstance(line, str) else line):
            x = 50 + 90 * col_ix + 12 * cell.isdigit()
            page += f" 1 0 0 1 {x} {700 - 20 * row_ix} Tm ({cell}) Tj" * bool(cell)
    return make_pdf(f"{page} ET".encode())


def make_watchlist_tables(series: list[tuple]) -> dict[str, list[dict]]:
    """Build the watchlist and its lookup tables from (spider, URL, product) tuples. Series n gets the sic XAn."""
    return {
        "watchlist": [
            {"line_no": n, "sic": f"XA{n}", "spider": spider, "end_date": "2025-03-06"}
            for n, (spider, _, _) in enumerate(series)
        ],
        "index_meta": [
            {"index_code": f"XA{n}", "price_update_url": url}
            for n, (_, url, _) in enumerate(series)
        ],
        "scrape_matchings": [
            {
                "matching_id": n,
                "index_details_id": {"index_code": f"XA{n}"},
                "scrape_details_id": {"description": f"report\t{product}"},
            }
            for n, (_, _, product) in enumerate(series)
        ],
    }


def make_source_routes(*routes: tuple) -> list[dict]:
    """Build source_routes rows from (spider, channel, unit_by, profile) tuples, using the spider as the mail term."""
    columns = "spider", "channel", "unit_by", "profile"
    return [
        dict(zip(columns, route), mail_term=route[0], base_url="base/")
        for route in routes
    ]


def read_quarantined(spark, table_path: Path, *columns: str):
    return spark.read.parquet(f"{table_path}/state=quarantined").select(
        *columns, "reason"
    )


def make_mime_message(
    subject: str | None,
    body: str = "Prices attached.",
    attachments: list[tuple] = (),
    sender: str = "Price Desk <Desk@publisher.example>",
    charset: str = "utf-8",
    with_html: bool = False,
) -> bytes:
    """Build a synthetic MIME message. Each attachment is (name, bytes) for XLSX, or (name, bytes, content type)."""
    message = EmailMessage(SMTP)
    message["From"] = sender
    if subject is not None:
        message["Subject"] = subject
    message.set_content(body, charset=charset, cte="quoted-printable")
    if with_html:
        message.add_alternative(f"<p>{body}</p>", subtype="html")
    for name, content, *content_types in attachments:
        maintype, subtype = (content_types[0] if content_types else XLSX_TYPE).split(
            "/"
        )
        message.add_attachment(
            content, maintype=maintype, subtype=subtype, filename=name
        )
    return message.as_bytes()
