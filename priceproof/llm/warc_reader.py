"""Read ZIP-packaged web archives (WACZ) without extracting them.

Reading has three stages, each producing a DataFrame: list the members from the ZIP directories, locate the
records from the CDXJ indexes, and read the records. Filter the locations to fetch a subset. Large packages are
split across tasks. Unreadable data produces a row with a ``reason`` instead of failing the job; storage
errors fail the task so that Spark retries it.
"""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Callable, Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    floor,
    from_json,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    sort_array,
    stack,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from priceproof.llm.zip_ranges import STORED, resolve_file_system, members, open_range
from priceproof.operators.ordered import SlicedWindow
from priceproof.operators.relational import (
    evaluate_once,
    repartition_across_tasks,
    skew_join,
)
from priceproof.sources.folders import materialize

_MEMBER_SCHEMA = (
    "package string, name string, method int, offset long, size long, reason string"
)
_LINE_SCHEMA = "package string, line string, reason string"
_RECORD_SCHEMA = """
    package string, name string, record_offset long, record_type string, record_id string, url string,
    refers_to string, headers map<string, string>, http_headers string, payload binary, payload_digest string,
    reason string"""

_READ_ERRORS = (ValueError, EOFError, zlib.error, gzip.BadGzipFile, FileNotFoundError)
_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_ROWS, _BATCH_BYTES = 4096, 8 << 20
_SLICE_BYTES = 64 << 20


def payload_digest(payload: bytes) -> str:
    """Return the payload's base32-encoded SHA-1, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the URI (``package``) of every WACZ or ZIP file in a folder, without opening the files."""
    files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.{wacz,zip}"
    )
    return files.select(col("_metadata.file_path").alias("package"))


def list_package_members(packages: DataFrame) -> DataFrame:
    """List the members of each distinct ``package``: ``name``, compression ``method``, ``offset`` and ``size``."""

    def list_members(file: pa.NativeFile, _: dict) -> Iterator[dict]:
        return (member._asdict() for member in members(file))

    uris = repartition_across_tasks(
        packages.select("package").where("package IS NOT NULL"), "package"
    ).distinct()
    return _flat_map_packages(uris, list_members, _MEMBER_SCHEMA)


def locate_records(zip_members: DataFrame) -> DataFrame:
    """Locate the records of the WARC files in the output of ``list_package_members``.

    Each index entry yields a row with its member's columns plus ``url``, ``record_offset`` and ``record_size``.
    A member instead yields a single row with these set to null, meaning a full scan, if it is unindexed, if any
    index in its package is corrupt, or if it is ZIP-compressed and so cannot be read by byte range.
    A file that is indexed but missing from the package yields a row with a ``reason``.
    """

    def read_index_lines(file: pa.NativeFile, index: dict) -> Iterator[dict]:
        return (
            {"line": line.decode("utf-8", "replace")}
            for line in _open_member(file, index)
        )

    zip_members = materialize(zip_members)
    name = col("name")
    indexes = repartition_across_tasks(
        zip_members.where(name.rlike(r"(?i)\.cdxj?(\.gz)?$")), "package", "name"
    )
    lines = _flat_map_packages(indexes, read_index_lines, _LINE_SCHEMA).where(
        r"line IS NULL OR line RLIKE '^[^!\\s]'"
    )
    schema = "url string, filename string, offset string, length string"
    entries = lines.select(
        "package",
        evaluate_once(entry=from_json(regexp_extract("line", r" (\{.*)", 1), schema)),
    )
    entries = entries.selectExpr(
        "package",
        "regexp_replace(entry.filename, '^archive/', '') AS filename",
        "entry.url",
        "try_cast(entry.offset AS long) AS record_offset",
        "try_cast(entry.length AS long) AS record_size",
    )
    entries = materialize(entries)

    is_valid = expr(
        "coalesce(filename IS NOT NULL AND record_offset >= 0 AND record_size > 0, false)"
    )
    warcs = zip_members.where(
        name.rlike(r"(?i)\.warc(\.gz)?$") | col("reason").isNotNull()
    )
    warcs = warcs.withColumn("filename", regexp_replace(name, "^archive/", ""))
    join_keys = ["package", "filename"]
    referenced = entries.where(is_valid).select(join_keys).distinct()
    corrupt = entries.where(~is_valid).select("package").distinct()
    indexed = (
        warcs.where(col("method") == STORED)
        .join(referenced, join_keys, "semi")
        .join(corrupt, "package", "anti")
    )
    indexed = materialize(indexed)
    missing = referenced.join(warcs, join_keys, "anti").selectExpr(
        "*", "filename AS name", "'indexed file is missing' AS reason"
    )
    locations = skew_join(entries, indexed, join_keys)
    for extra_rows in (warcs.join(indexed, ["package", "offset"], "anti"), missing):
        locations = locations.unionByName(extra_rows, allowMissingColumns=True)
    return locations.drop("filename")


def find_unindexed_ranges(
    locations: DataFrame, slice_bytes: int = _SLICE_BYTES
) -> DataFrame:
    """Return the byte ranges of indexed files not covered by ``locate_records``, each as a synthetic member row.

    Crawlers often index only responses, and an index may be missing lines. Entries may repeat, overlap or extend
    past the end of the file. Boundaries shared by adjacent entries cancel out, so only gap boundaries are sorted.
    """
    member_cols = ["package", "name", "method", "offset", "size"]
    position = col("position")
    entries = locations.where("record_offset IS NOT NULL")
    start = least("record_offset", "size")
    end = start + least("record_size", col("size") - start)
    deltas = entries.select(
        *member_cols,
        stack(lit(2), start, lit(1), end, lit(-1)).alias("position", "step"),
    )
    file_ends = (
        entries.select(member_cols)
        .distinct()
        .selectExpr("*", "size AS position", "1 AS step")
    )
    bounds = (
        deltas.union(file_ends)
        .groupBy(*member_cols, position)
        .agg(F.sum("step").alias("step"))
        .where("step <> 0")
    )
    sliced = materialize(bounds.withColumn("slice_no", floor(position / slice_bytes)))

    file_window = SlicedWindow(["package", "offset"], ["position"])
    gap_start = zeroifnull("previous")
    coverage = file_window.last_before(
        file_window.sum_before(sliced, n_covering=col("step")), previous=position
    )
    gaps = coverage.where((col("n_covering") == 0) & (gap_start < position))
    return gaps.withColumns(
        {"offset": col("offset") + gap_start, "size": position - gap_start}
    ).select(member_cols)


def read_records(locations: DataFrame, range_bytes: int = 4 << 20) -> DataFrame:
    """Read the WARC records found by ``locate_records``, coalescing reads that start in the same ``range_bytes`` bucket.

    ``headers`` has lowercase keys. ``payload`` is the record block as sent, without its HTTP headers.
    ``payload_digest`` is computed from the payload; a record whose declared SHA-1 differs gets a ``reason``.
    Duplicate locations are read once.
    """

    def read_ranges(file: pa.NativeFile, member: dict) -> Iterator[dict]:
        if not member["ranges"]:
            yield from _iter_records(_open_member(file, member))
            return
        read_start = min(member["ranges"][0]["start"], member["size"])
        read_end = min(
            max(span["start"] + span["size"] for span in member["ranges"]),
            member["size"],
        )
        data = file.read_at(read_end - read_start, member["offset"] + read_start)
        for span in member["ranges"]:
            start = span["start"] - read_start
            yield _parse_single_record(data[start : start + span["size"]]) | {
                "record_offset": span["start"]
            }

    start = col("record_offset")
    byte_range = when(
        start.isNotNull(),
        struct(start.alias("start"), col("record_size").alias("size")),
    )
    bucketed = locations.withColumn("stretch", floor(start / range_bytes))
    bucketed = repartition_across_tasks(bucketed, "package", "offset", "stretch")
    reads = bucketed.groupBy(
        "package", "name", "method", "offset", "size", "reason", "stretch"
    )
    return _flat_map_packages(
        reads.agg(sort_array(collect_set(byte_range)).alias("ranges")),
        read_ranges,
        _RECORD_SCHEMA,
    )


def read_packages(packages: DataFrame, trust_indexes: bool = False) -> DataFrame:
    """Read all records from ``packages`` (``package``, a URI), including unindexed ones.

    Set ``trust_indexes`` to skip the search for unindexed records when the indexes are known to be complete.
    Duplicate packages are read once, nulls are skipped, and extra columns are ignored. An empty, missing
    or corrupt package yields a row with a ``reason``. Empty input produces empty output.
    """
    locations = locate_records(list_package_members(packages))
    if not trust_indexes:
        locations = materialize(locations)
        locations = locations.unionByName(
            find_unindexed_ranges(locations), allowMissingColumns=True
        )
    return read_records(locations)


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record each revisit refers to, if present in ``records``."""
    originals = records.where("record_type <> 'revisit'").groupBy(
        col("record_id").alias("wanted_id")
    )
    originals = originals.agg(F.min(struct(*columns)).alias("original"))
    # Records without a reference join on their own id to avoid skew on a null join key.
    keyed = records.withColumn("wanted_id", coalesce("refers_to", "record_id"))
    joined = skew_join(keyed, originals, ["wanted_id"], "left")
    return joined.withColumn(
        "original", when(col("record_type") == "revisit", col("original"))
    ).drop("wanted_id")


def _flat_map_packages(
    df: DataFrame, read: Callable[[pa.NativeFile, dict], Iterator[dict]], schema: str
) -> DataFrame:
    """Open each row's ``package`` and emit the rows yielded by ``read``, taking missing fields from the input row."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_row(row: dict) -> Iterator[dict]:
        if row.get("reason"):
            yield row
            return
        try:
            fs, path = resolve_file_system(row["package"])
            with fs.open_input_file(path) as file:
                yield from (row | result for result in read(file, row))
        except _READ_ERRORS as error:
            yield row | {"reason": str(error)}

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, n_bytes = [], 0
        input_rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for result in (result for row in input_rows for result in process_row(row)):
            pending.append(result)
            n_bytes += len(result.get("payload", b""))
            if len(pending) >= _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(pending, arrow_schema)
                pending, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(pending, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def _open_member(file: pa.NativeFile, member: dict) -> BinaryIO:
    stream = open_range(file, member["offset"], member["size"], member["method"])
    return (
        gzip.GzipFile(fileobj=stream)
        if stream.peek(2).startswith(_GZIP_MAGIC)
        else stream
    )


def _parse_single_record(data: bytes) -> dict:
    try:
        stream = io.BytesIO(
            gzip.decompress(data) if data.startswith(_GZIP_MAGIC) else data
        )
        return next(_iter_records(stream), {"reason": "no WARC record"})
    except _READ_ERRORS as error:
        return {"reason": str(error)}


def _iter_records(stream: BinaryIO) -> Iterator[dict]:
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("no WARC record")
        headers = _read_headers(stream)
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("WARC record without a length")
        yield _build_record(
            headers, _read_exactly(stream, int(headers["content-length"]))
        )


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().decode("utf-8", "replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t")
    return headers


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    """Read exactly ``size`` bytes in chunks, so a corrupt length cannot trigger a huge allocation."""
    chunks = []
    while size and (chunk := stream.read(min(size, _BATCH_BYTES))):
        chunks.append(chunk)
        size -= len(chunk)
    if size:
        raise EOFError("WARC record is cut off")
    return b"".join(chunks)


def _build_record(headers: dict[str, str], block: bytes) -> dict:
    http_headers, payload = None, block
    if headers.get("content-type", "").startswith("application/http"):
        header_bytes, _, payload = block.partition(b"\r\n\r\n")
        http_headers = header_bytes.decode("latin-1")
    record_type = headers.get("warc-type")
    digest = payload_digest(payload)
    algorithm, _, declared_digest = (
        headers.get("warc-payload-digest", "").upper().partition(":")
    )
    should_verify = (
        record_type != "revisit"
        and algorithm == "SHA1"
        and len(declared_digest) == len(digest)
    )
    return {
        "record_type": record_type,
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
        "payload_digest": digest,
        "reason": (
            "payload differs from its digest"
            if should_verify and declared_digest != digest
            else None
        ),
    }
