"""Write pages as ZIP-packaged web archives (WACZ), storing each distinct payload once."""

import datetime as dt
import gzip
import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    md5,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)

from priceproof.llm.documents import materialize_join_side
from priceproof.llm.warc_reader import payload_digest
from priceproof.llm.zip_ranges import resolve_file_system
from priceproof.sources.folders import Folder

PAGE_ID_HEADER = "WARC-Page-ID"

# Member paths within a package, following the WACZ layout.
_WARC = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_DESCRIPTION = "datapackage.json"

_HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_HOST_AND_PATH = re.compile(r"(?:[a-z]+://)?(?:www\.)?([^/?#]*)([^#]*)")
# Capped because each package's index is sorted in memory.
_MAX_PACKAGE_RECORDS = 250_000
_MAX_BUFFERED_ROWS = 256


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: dt.datetime | None = None,
    min_revisit_bytes: int = 0,
    package_bytes: int = 1 << 30,
) -> DataFrame:
    """Write a WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) into packages in a new ``folder``.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest
    ``page_id`` is written as a response and the rest as revisits of it. Records are timestamped with ``captured_at``
    (default: now). Each task rolls over to a new package after ``package_bytes``; large pages are never split.

    Returns the table ``<folder>/manifest`` (``package``, ``n_records``). Always read packages via the manifest:
    it lists only the output of completed tasks, while failed or retried attempts may leave orphan files.

    Null HTML becomes an empty payload. A null URL becomes ``urn:unknown``, and spaces and control characters
    in URLs are percent-encoded. A null ``page_id`` sorts last. Duplicate rows produce duplicate records.
    Extra columns are ignored, and empty input produces no packages.
    """
    output = Folder(pages.sparkSession, folder)
    base_uri = (output / "packages").uri()
    capture_time = (captured_at or dt.datetime.now(dt.UTC)).astimezone(dt.UTC)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, _MAX_BUFFERED_ROWS)
            for batch in batches
            for i in range(0, len(batch), _MAX_BUFFERED_ROWS)
        )
        records = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        for first_record in records:
            uri = f"{base_uri}/{uuid.uuid4().hex}.wacz"
            fs, path = resolve_file_system(uri)
            fs.create_dir(path.rpartition("/")[0])
            with fs.open_output_stream(
                path, compression=None, buffer_size=1 << 20
            ) as stream:
                n_records = _write_package(
                    stream, chain([first_record], records), capture_time, package_bytes
                )
            yield pa.record_batch({"package": [uri], "n_records": [n_records]})

    manifest = _plan_records(pages, min_revisit_bytes).mapInArrow(
        write_partition, "package string, n_records long"
    )
    manifest.write.parquet((output / "manifest").path)
    return pages.sparkSession.read.schema(manifest.schema).parquet(
        (output / "manifest").path
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Assign each page a ``record_id`` and each revisit its ``original``. Only duplicate payloads are joined back."""
    payload = coalesce("html", lit("")).cast("binary")
    url = coalesce("url", lit("urn:unknown"))
    records = pages.select("page_id", url, payload, sha2(payload, 256)).toDF(
        "page_id", "url", "payload", "content"
    )
    record_hash = md5(to_json(struct("page_id", "url", "content")))
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    records = records.withColumn("record_id", record_id)

    first_record = F.min(
        struct(
            col("page_id").isNull().alias("has_no_id"), "page_id", "record_id", "url"
        )
    )
    by_content = records.filter(length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = (
        by_content.agg(first_record.alias("original"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    original = when(col("original.record_id") != col("record_id"), col("original"))
    return (
        records.join(materialize_join_side(originals), "content", "left")
        .withColumn("original", original)
        .drop("content")
    )


def _write_package(
    stream: BinaryIO,
    records: Iterator[dict],
    captured_at: dt.datetime,
    package_bytes: int,
) -> int:
    """Write records until the package is full. Each is a separate gzip member within an uncompressed ZIP entry."""
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index_lines, size, checksum = [], 0, hashlib.sha256()
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as package:
        with package.open(_WARC, "w", force_zip64=True) as warc:
            for record in records:
                url, digest = (
                    _escape_header_value(record["url"]),
                    f"sha1:{payload_digest(record['payload'])}",
                )
                data = gzip.compress(
                    _serialize_record(record, url, digest, date),
                    compresslevel=1,
                    mtime=0,
                )
                location = {
                    "filename": _WARC.removeprefix("archive/"),
                    "offset": size,
                    "length": len(data),
                }
                mime = "warc/revisit" if record["original"] else "text/html"
                entry = {
                    "url": url,
                    "mime": mime,
                    "status": 200,
                    "digest": digest,
                    **location,
                }
                index_lines.append(
                    f"{_surt_key(url)} {timestamp} {json.dumps(entry)}\n".encode()
                )
                size += warc.write(data)
                checksum.update(data)
                if size >= package_bytes or len(index_lines) >= _MAX_PACKAGE_RECORDS:
                    break
        index = b"".join(sorted(index_lines))
        package.writestr(_INDEX, index)
        resources = [
            {
                "name": path.rpartition("/")[2],
                "path": path,
                "hash": f"sha256:{sha.hexdigest()}",
                "bytes": n_bytes,
            }
            for path, sha, n_bytes in (
                (_WARC, checksum, size),
                (_INDEX, hashlib.sha256(index), len(index)),
            )
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": date,
            "resources": resources,
        }
        package.writestr(_DESCRIPTION, json.dumps(descriptor))
    return len(index_lines)


def _escape_header_value(value: object) -> str:
    return _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), str(value))


def _surt_key(url: str) -> str:
    """Return the URL in SURT form (host labels reversed), the sort key of CDXJ indexes."""
    host, path = _HOST_AND_PATH.match(url.lower()).groups()
    return f"{quote(','.join(reversed(host.split('.'))), safe=',:')}){path or '/'}"


def _serialize_record(record: dict, url: str, digest: str, date: str) -> bytes:
    original = record["original"]
    block = _HTTP_HEADERS.format(len(record["payload"])).encode() + (
        b"" if original else record["payload"]
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if record["page_id"] is not None:
        headers[PAGE_ID_HEADER] = _escape_header_value(record["page_id"])
    if original:
        headers["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        headers["WARC-Refers-To"] = original["record_id"]
        headers["WARC-Refers-To-Target-URI"] = _escape_header_value(original["url"])
        headers["WARC-Refers-To-Date"] = date
    header_text = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block)
