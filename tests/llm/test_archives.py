import base64
import gzip
import hashlib
import json
import random
import re
import zipfile

import pyarrow as pa
import pytest

from priceproof.llm.queries import archived_pages
from priceproof.llm.warc_reader import (
    list_packages,
    list_package_members,
    read_packages,
    read_records,
    locate_records,
    resolve_revisits,
    find_unindexed_ranges,
)
from priceproof.llm.warc_writer import write_packages
from priceproof.llm.zip_ranges import members, open_range
from tests.llm.support import (
    create_df,
    run_reference_sql,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(url: str, payload: bytes, digest_of: bytes | None = None) -> bytes:
    digest = base64.b32encode(hashlib.sha1(digest_of or payload).digest()).decode()
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: {url}\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
    return (
        f"{header}Content-Length: {len(payload)}\r\n\r\n".encode()
        + payload
        + b"\r\n\r\n"
    )


def write_package(
    path,
    records: dict[str, bytes],
    name="a.warc.gz",
    method=zipfile.ZIP_STORED,
    index=gzip.compress,
) -> None:
    """Write a package as a third-party tool might, with string-encoded numbers and a compressed index."""
    lines, offset = ["!meta 0 {}\n"], 0
    for url, data in records.items():
        entry = {
            "url": url,
            "filename": name,
            "offset": str(offset),
            "length": str(len(data)),
        }
        lines.append(f"key 2025 {json.dumps(entry)}\n")
        offset += len(data)
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr(f"archive/{name}", b"".join(records.values()), method)
        if index:
            archive.writestr(
                "indexes/index.cdx.gz",
                index("".join(lines).encode()),
                zipfile.ZIP_DEFLATED,
            )


def test_query_matches_reference_sql(spark, corpus):
    assert_same_rows(
        archived_pages(spark, str(corpus)), run_reference_sql(corpus, "archived_pages")
    )


def test_query_matches_python_reference(spark, corpus):
    expected, original_ids = [], {}
    for page in sorted(
        read_table_rows(corpus, "pages"), key=lambda page: page["page_id"]
    ):
        page_id = page["page_id"]
        payload = (page["html"] or "").encode()
        original_id = original_ids.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
                None,
            )
        )
    assert_same_rows(archived_pages(spark, str(corpus)), expected)


@pytest.mark.parametrize("start", [0, 5 << 30])
def test_reads_members_from_zip_and_zip64_directories(tmp_path, start):
    contents = {"é.warc": b"stored", "packed": b"deflated " * 500_000, "empty": b""}
    with open(tmp_path / "a.zip", "wb") as file:
        # A sparse file pushes all offsets beyond 32 bits without using disk space.
        file.seek(start)
        with zipfile.ZipFile(file, "w") as archive:
            archive.comment = b"PK\x05\x06 looks like an end record, but is a comment"
            for name, data in contents.items():
                archive.writestr(
                    name,
                    data,
                    zipfile.ZIP_DEFLATED if name == "packed" else zipfile.ZIP_STORED,
                )
    with pa.OSFile(str(tmp_path / "a.zip")) as file:
        actual = {
            entry.name: open_range(file, entry.offset, entry.size, entry.method).read()
            for entry in members(file)
        }
    assert actual == contents


def test_edge_case_pages_round_trip(spark, tmp_path, without_broadcasts):
    warc_like = "é\U0001f600\r\n\r\nWARC/1.1\r\n\r\n"
    rows = [
        (5, "u5", warc_like),
        (3, "a b\r\nWARC-Type: x", warc_like),
        (None, "u", warc_like),
        (1, None, None),
        (2, "u2", ""),
    ]
    rows += [(7, "u7", "long " * 1_000_000), (8, "u8", "twice"), (8, "u8", "twice")]
    rows += [(n, "", "hot") for n in range(10, 60)]
    output_dir = tmp_path / "with blank"
    manifest = write_packages(
        with_conflicting_columns(create_df(spark, rows, PAGES_SCHEMA)),
        str(output_dir),
        package_bytes=5000,
    )
    records = read_packages(manifest).selectExpr(
        "*", "cast(headers['warc-page-id'] AS long) AS page_id"
    )
    actual = resolve_revisits(records, ["page_id", "payload"]).selectExpr(
        "page_id",
        "url",
        "string(coalesce(original.payload, payload))",
        "original.page_id AS first_id",
        "reason",
    )
    urls = {1: "urn:unknown", 3: "a%20b%0D%0AWARC-Type:%20x"}
    original_ids = {5: 3, None: 3, 2: 1} | dict.fromkeys(range(11, 60), 10)
    assert_same_rows(
        actual,
        [
            (n, urls.get(n, url), html or "", original_ids.get(n), None)
            for n, url, html in rows
        ],
    )

    paths = list(output_dir.glob("packages/*.wacz"))
    assert (
        len(paths)
        == manifest.count()
        == list_packages(spark, str(output_dir)).count()
        > 3
    )
    with zipfile.ZipFile(paths[0]) as archive:
        assert archive.testzip() is None
        assert gzip.decompress(archive.read("archive/data.warc.gz")).startswith(
            b"WARC/1.1\r\n"
        )
        for resource in json.loads(archive.read("datapackage.json"))["resources"]:
            assert (
                resource["hash"]
                == f"sha256:{hashlib.sha256(archive.read(resource['path'])).hexdigest()}"
            )


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages = create_df(
        spark,
        [(1, "a", "abc"), (2, "b", "abc"), (3, "c", "abé"), (4, "d", "abé")],
        PAGES_SCHEMA,
    )
    records = read_packages(write_packages(pages, str(tmp_path), min_revisit_bytes=4))
    assert_same_rows(records.filter("record_type = 'revisit'").select("url"), [("d",)])


def test_handles_third_party_and_corrupt_packages(spark, tmp_path):
    def make_gzip_records(*urls: str) -> dict[str, bytes]:
        return {url: gzip.compress(make_warc_record(url, url.encode())) for url in urls}

    # The corruption is synthetic.
    corrupt = {
        "bad": b"\x1f\x8b noise",
        "forged": make_warc_record("forged", b"forged", digest_of=b"true"),
    }
    write_package(
        tmp_path / "indexed.wacz",
        make_gzip_records("a") | corrupt | make_gzip_records("b"),
    )
    write_package(tmp_path / "no_index.wacz", make_gzip_records("c", "d"), index=None)
    write_package(
        tmp_path / "bad_index.wacz",
        make_gzip_records("e", "f"),
        index=lambda data: gzip.compress(data)[:-12],
    )
    write_package(
        tmp_path / "deflated.zip",
        {"g": make_warc_record("g", b"g")},
        "a.warc",
        zipfile.ZIP_DEFLATED,
    )
    write_package(
        tmp_path / "renamed.wacz",
        make_gzip_records("h"),
        index=lambda data: data.replace(b"a.warc", b"b.warc"),
    )
    (tmp_path / "cut.wacz").write_bytes((tmp_path / "indexed.wacz").read_bytes()[:-30])
    extra = create_df(
        spark,
        [(None,), (f"file:{tmp_path}/indexed.wacz",), (f"{tmp_path}/gone",)],
        "package string",
    )

    locations = locate_records(
        list_package_members(list_packages(spark, str(tmp_path)).union(extra))
    )
    records = collect_rows(read_records(locations, range_bytes=100))
    assert sorted(row["payload"] for row in records if not row["reason"]) == [
        bytes([byte]) for byte in b"abcdefgh"
    ]
    failed = sorted(
        row["package"].rpartition("/")[2] for row in records if row["reason"]
    )
    assert failed == [
        "cut.wacz",
        "gone",
        "indexed.wacz",
        "indexed.wacz",
        "renamed.wacz",
    ]
    assert_same_rows(
        read_records(locations.filter("url = 'b'")).select("payload", "reason"),
        [(b"b", None)],
    )


def test_reads_unindexed_records(spark, tmp_path):
    def keep_second_entry(index: bytes) -> bytes:
        return index.splitlines()[2]

    uncompressed = {url: make_warc_record(url, url.encode()) for url in "abcd"}
    # The corruption is synthetic.
    compressed = {
        url: gzip.compress(make_warc_record(url, url.encode())) for url in "ef"
    } | {"g": b"noise"}
    write_package(
        tmp_path / "plain.wacz", uncompressed, "a.warc", index=keep_second_entry
    )
    write_package(tmp_path / "packed.wacz", compressed, index=keep_second_entry)
    records = read_packages(list_packages(spark, str(tmp_path))).selectExpr(
        "string(payload)", "reason"
    )
    assert_same_rows(
        records, [*((url, None) for url in "abcdef"), (None, "no WARC record")]
    )


def test_unindexed_ranges_match_gaps_in_index_coverage(spark, without_broadcasts):
    rng, entries, expected = random.Random(1), [], []
    for member_ix in range(40):
        member = f"package {member_ix % 3}", f"{member_ix}.warc", 0
        ranges = [
            (rng.randrange(0, 110, 5), rng.randrange(5, 30, 5))
            for _ in range(member_ix + 1)
        ]
        entries += [
            (*member, 1000 * member_ix, 100, *span)
            for span in [*ranges, ranges[0], (2**62, 2**62)]
        ]
        coverage = "".join(
            "x" if any(0 <= pos - start < size for start, size in ranges) else " "
            for pos in range(100)
        )
        expected += [
            (*member, 1000 * member_ix + gap.start(), len(gap[0]))
            for gap in re.finditer(" +", coverage)
        ]
    schema = "package string, name string, method int, offset long, size long, record_offset long, record_size long"
    assert_same_rows(
        find_unindexed_ranges(create_df(spark, entries, schema), slice_bytes=16),
        expected,
    )


def test_empty_input(spark, tmp_path):
    assert (
        read_packages(
            write_packages(create_df(spark, [], PAGES_SCHEMA), str(tmp_path))
        ).count()
        == 0
    )
